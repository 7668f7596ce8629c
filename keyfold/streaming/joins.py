"""Stream-static and stream-stream joins. Join keys are null-safe, as in the batch joins.

A stream cannot be sampled, so hot keys are detected from ``typical_rows``, such as the files received so far. If that
sample is missing or empty, any key could be hot, so every key is salted into ``DEFAULT_SALT_BUCKETS`` buckets.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from keyfold.columns import ColumnNames, as_column_names
from keyfold.operators.joins import join, join_within_tolerance
from keyfold.plans.sizing import is_broadcastable
from keyfold.plans.skew import (
    CELL,
    HOT_HASH,
    LEFT_PIECES,
    find_hot_keys,
    salt_join_inputs,
    with_common_key_types,
)
from keyfold.sources.commits import commit, list_commits
from keyfold.sources.readers import empty_dataframe
from keyfold.streaming.runtime import StreamJob, append_to_parquet

DEFAULT_SALT_BUCKETS = 8


def enrich_from_table(
    stream: DataFrame,
    static_df: DataFrame,
    job_dir: str,
    keys: ColumnNames,
    *,
    typical_rows: DataFrame | None = None,
) -> StreamJob:
    """Build a job that left-joins a stream to a static table and appends the result to Parquet.

    A table too large to broadcast is salted. The job is stateless, so hot keys are recomputed on every start.
    """
    if is_broadcastable(static_df):
        return append_to_parquet(join(stream, static_df, keys, "left"), job_dir)
    stream, static_df = _salt_inputs(
        stream, static_df, keys, _plan_salt_buckets(stream, keys, typical_rows)
    )
    return append_to_parquet(
        join(stream, static_df, [*as_column_names(keys), CELL], "left").drop(CELL),
        job_dir,
    )


def join_streams(
    left: DataFrame,
    right: DataFrame,
    job_dir: str,
    keys: ColumnNames,
    time_col: str,
    tolerance: timedelta,
    *,
    typical_rows: DataFrame | None = None,
) -> StreamJob:
    """Build a job that appends each pair of rows with equal keys and ``time_col`` values at most ``tolerance`` apart.

    This is the streaming equivalent of `join_within_tolerance`. A match can arrive arbitrarily late, so the state store
    retains both streams by key, time bucket and salt. For a hot key, left rows are distributed across salt buckets and
    right rows are replicated to all of them. State cannot be repartitioned, so the salt plan is saved in ``job_dir``
    on the first start and reused on every restart.
    """
    spark = left.sparkSession
    saved_plan = list_commits(spark, f"{job_dir}/salts")
    saved_plan = (
        saved_plan[0]
        if saved_plan
        else commit(
            _plan_salt_buckets(left, keys, typical_rows),
            f"{job_dir}/salts",
            "pieces",
            0,
        )
    )
    left, right = _salt_inputs(left, right, keys, spark.read.parquet(saved_plan.path))
    return append_to_parquet(
        join_within_tolerance(
            left, right, [*as_column_names(keys), CELL], time_col, tolerance
        ).drop(CELL),
        job_dir,
    )


def _plan_salt_buckets(
    stream: DataFrame, keys: ColumnNames, typical_rows: DataFrame | None
) -> DataFrame:
    """Return the salt bucket count for each hot key, plus a null-hash row with the default for all other keys."""
    spark = stream.sparkSession
    typical_rows = (
        empty_dataframe(spark, stream.schema) if typical_rows is None else typical_rows
    )
    default_df = spark.range(1).select(
        lit(None), lit(DEFAULT_SALT_BUCKETS if typical_rows.isEmpty() else 1)
    )
    return find_hot_keys(typical_rows, keys).union(default_df).coalesce(1)


def _salt_inputs(
    left: DataFrame, right: DataFrame, keys: ColumnNames, salt_plan: DataFrame
) -> tuple[DataFrame, DataFrame]:
    default_buckets = salt_plan.filter(isnull(HOT_HASH)).first()[LEFT_PIECES]
    return salt_join_inputs(
        *with_common_key_types(left, right, keys), keys, salt_plan, default_buckets
    )
