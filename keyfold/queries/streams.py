"""Structured Streaming queries.

Each query processes all available files and returns its persisted result. Rerunning with the same ``output``
directory reads only new files. Without ``output``, the query starts from scratch in the shared checkpoint directory.
``files_per_batch`` splits a backlog into micro-batches, so that a restart replays only the last batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from keyfold.functions.aggregates import sum_and_count, sum_and_max
from keyfold.functions.records import person_fields
from keyfold.operators.sets import union_all
from keyfold.plans.staging import new_staging_path
from keyfold.queries.joins import JOIN_WITHIN_TIME_SQL
from keyfold.queries.keyed import COMBINE_BY_KEY_SQL
from keyfold.sources.tables import FLAG_PAIRS, INT_TABLES, INT_PAIRS, PEOPLE, Table
from keyfold.streaming.aggregates import maintain_aggregates, maintain_daily_totals
from keyfold.streaming.distinct import deduplicate_stream
from keyfold.streaming.joins import enrich_from_table, join_streams
from keyfold.streaming.runtime import read_stream


def stream_combine_by_key(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally maintains the sum and row count for each key."""
    output_dir = output or new_staging_path(spark, "key-totals")
    pairs = _read_table_stream(spark, data_dir, INT_PAIRS, files_per_batch)
    return maintain_aggregates(pairs, output_dir, "k", *sum_and_count("v")).catch_up()


STREAM_COMBINE_BY_KEY_SQL = COMBINE_BY_KEY_SQL


def stream_count_by_value(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally maintains the row count for each distinct person."""
    output_dir = output or new_staging_path(spark, "person-counts")
    people = _read_table_stream(spark, data_dir, PEOPLE, files_per_batch).select(
        *person_fields()
    )
    return maintain_aggregates(
        people, output_dir, people.columns, count("*").alias("n")
    ).catch_up()


STREAM_COUNT_BY_VALUE_SQL = (
    "SELECT name, coalesce(age, 0) AS age, count(*) AS n FROM people GROUP BY ALL"
)


def stream_union_sum_max(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally maintains the count, sum and maximum across the three integer tables, each initialized to 0."""
    output_dir = output or new_staging_path(spark, "bag-totals")
    values = union_all(
        *[
            _read_table_stream(spark, data_dir, table, files_per_batch)
            for table in INT_TABLES
        ]
    )
    return maintain_aggregates(
        values, output_dir, [], count("*").alias("n"), *sum_and_max("v")
    ).catch_up()


STREAM_UNION_SUM_MAX_SQL = """
SELECT count(*) AS n, coalesce(sum(v), 0)::BIGINT AS total, greatest(max(v), 0) AS largest
FROM (FROM ints_a UNION ALL FROM ints_b UNION ALL FROM ints_c)
"""


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintains the sum and row count per key and UTC event date. Late rows update the totals for their event date."""
    output_dir = output or new_staging_path(spark, "daily-totals")
    return maintain_daily_totals(
        _read_table_stream(spark, data_dir, INT_PAIRS, files_per_batch),
        output_dir,
        "k",
        "ts",
        "v",
    ).catch_up()


STREAM_DAILY_TOTALS_SQL = """
SELECT (ts AT TIME ZONE 'UTC')::DATE AS event_day, k, sum(v)::BIGINT AS total, count(*) AS n
FROM int_pairs WHERE ts IS NOT NULL GROUP BY ALL
"""


def stream_distinct(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicates the stream by ``pair_id``, emitting each pair exactly once no matter how late duplicates arrive."""
    output_dir = output or new_staging_path(spark, "distinct-pairs")
    pairs = _read_table_stream(spark, data_dir, INT_PAIRS, files_per_batch).drop(
        "load_day"
    )
    return deduplicate_stream(pairs, output_dir, "pair_id").catch_up()


STREAM_DISTINCT_SQL = (
    "SELECT DISTINCT pair_id, k, v, ts AT TIME ZONE 'UTC' AS ts FROM int_pairs"
)


def stream_join_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enriches pairs with their key's flags using a stream-static left join, keeping unmatched pairs."""
    output_dir = output or new_staging_path(spark, "flagged-pairs")
    pairs = _read_table_stream(spark, data_dir, INT_PAIRS, files_per_batch).select(
        "pair_id", "k", "v"
    )
    flags = FLAG_PAIRS.read(spark, data_dir).select("k", "w")
    enriched = enrich_from_table(
        pairs,
        flags,
        output_dir,
        "k",
        typical_rows=_read_pairs_snapshot(spark, data_dir),
    ).catch_up()
    return enriched.select("pair_id", "k", "v", "w", "has_right")


STREAM_JOIN_TABLE_SQL = """
SELECT pair_id, p.k, v, w, flag_id IS NOT NULL AS has_right
FROM int_pairs p LEFT JOIN flag_pairs f ON p.k IS NOT DISTINCT FROM f.k
"""


def stream_join_streams(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hours: int = 24,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Joins the integer and flag streams by key where their event times are at most ``hours`` apart."""
    output_dir = output or new_staging_path(spark, "near-pairs")
    pairs = _read_table_stream(spark, data_dir, INT_PAIRS, files_per_batch).drop(
        "load_day"
    )
    flags = _read_table_stream(spark, data_dir, FLAG_PAIRS, files_per_batch)
    snapshot = _read_pairs_snapshot(spark, data_dir)
    joined = join_streams(
        pairs,
        flags,
        output_dir,
        "k",
        "ts",
        timedelta(hours=hours),
        typical_rows=snapshot,
    ).catch_up()
    return joined.select("pair_id", "flag_id", "k", "v", "w")


STREAM_JOIN_STREAMS_SQL = JOIN_WITHIN_TIME_SQL


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None
) -> DataFrame:
    return read_stream(spark, table.path(data_dir), table.schema, files_per_batch)


def _read_pairs_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(INT_PAIRS.schema).parquet(INT_PAIRS.path(data_dir))
