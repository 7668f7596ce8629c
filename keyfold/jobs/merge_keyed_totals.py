"""Incrementally merge daily loads of key-value pairs into a persisted totals table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, isnull, lit, unix_date

from keyfold.cli import run_query_cli
from keyfold.functions.aggregates import sum_with_initial
from keyfold.operators.incremental import StoredTotals
from keyfold.plans.staging import new_staging_path
from keyfold.sources.tables import INT_PAIRS
from keyfold.streaming.runtime import StreamJob, read_stream


def merge_keyed_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the sums and counts for the latest ``load_day`` into a persisted table and return that table.

    Each run reads the input files not yet processed for the same ``output``, regardless of the days they contain.
    Older and undated rows are merged first, as history, followed by the latest day. Spark's file source tracks the
    processed files, so each is applied exactly once across restarts and reruns. The input must be append-only: the job
    fails if the merged row count no longer reconciles with the input.
    """
    output_dir = output or new_staging_path(spark, "stored-totals")
    input_path = INT_PAIRS.path(data_dir)
    stream_df = read_stream(spark, input_path, INT_PAIRS.schema)
    totals = StoredTotals(f"{output_dir}/result", stream_df, "k", "v", "load_day")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        (latest_day,) = batch_df.agg(unix_date(F.max("load_day"))).first()
        is_latest_load = col("load_day") >= date_from_unix_date(lit(latest_day or 0))
        totals.merge(
            batch_df.filter(isnull("load_day") | ~is_latest_load), 2 * batch_id
        )
        totals.merge(batch_df.filter(is_latest_load), 2 * batch_id + 1)

    def count_input_rows() -> int:
        return spark.read.schema(INT_PAIRS.schema).parquet(input_path).count()

    n_before = count_input_rows()
    merged = StreamJob(
        spark, output_dir, stream_df.writeStream.foreachBatch(merge_batch), totals.read
    ).catch_up()
    (n_merged,) = merged.agg(sum_with_initial("n")).first()
    if n_merged != n_before and not n_before < n_merged <= count_input_rows():
        raise ValueError(
            f"Files of {input_path} were replaced or removed: it has {n_before} rows, and {n_merged} are merged"
        )
    return merged


MERGE_KEYED_TOTALS_SQL = """
SELECT k, sum(v)::BIGINT AS total, count(*) AS n,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (SELECT *, coalesce(load_day = max(load_day) OVER (), false) AS is_new FROM int_pairs) GROUP BY k
"""

if __name__ == "__main__":
    run_query_cli(merge_keyed_totals)
