"""Per-key event-time operators: sessionization and as-of joins."""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    pmod,
    struct,
    unix_micros,
    when,
)

from keyfold.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_column_names,
    get_top_level_columns,
    get_non_key_columns,
)
from keyfold.functions.numbers import floor_div, to_microseconds
from keyfold.operators.totals import Reducer
from keyfold.plans.segments import PART, SEGMENT, split_into_segments
from keyfold.plans.sizing import (
    repartition_by_keys,
    is_broadcastable,
    shuffle_partitions,
)
from keyfold.plans.skew import HASH, collated_keys, hash_prefixed_keys, key_hash

# Rows are counted per hash bucket. Use enough buckets that a key large enough to overload a task dominates its bucket.
_BUCKETS_PER_PARTITION = 4
_MIN_BUCKETS = 1024
# Minimum rows to justify a task, since Spark does not coalesce partitions when their number is set explicitly.
_MIN_TASK_ROWS = 100_000


def sessionize_by_key(
    df: DataFrame,
    keys: ColumnNames,
    event_time: ColumnOrName,
    value: ColumnOrName,
    max_pause: timedelta,
    reducer: Reducer = F.sum,
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Split each key's events into sessions at gaps longer than ``max_pause``. Rows with a null timestamp are dropped.

    Returns each session's 0-based ``session_no``, ``first_ts``, ``last_ts``, reduced value ``total`` and row count
    ``n``. See `totals.fold` for details on ``reducer``.

    A key's events within one period of length ``max_pause`` always share a session, so hot keys are pre-aggregated per
    period before the shuffle, and their tasks scan only one row per period. Other keys are shuffled once, without
    pre-aggregation. Large inputs are counted eagerly to identify the hot keys.
    """
    max_gap_micros = to_microseconds(max_pause)
    if max_gap_micros < 0:
        raise ValueError(f"max_pause must not be negative: {max_pause}")
    key_columns = get_top_level_columns(keys)
    event_time = as_column(event_time)
    event_columns = [
        event_time.alias("first_ts"),
        event_time.alias("last_ts"),
        as_column(value).alias("total"),
        lit(1).alias("n"),
    ]
    events = df.filter(event_time.isNotNull()).select(*key_columns, *event_columns)
    aggregates = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        reducer(col("total")).alias("total"),
        F.sum("n").alias("n"),
    ]
    start_micros = unix_micros("first_ts")
    partitioned = _preaggregate_and_partition(
        events, keys, floor_div(start_micros, max(max_gap_micros, 1)), aggregates
    )

    time_window = Window.partitionBy(*hash_prefixed_keys(keys)).orderBy("first_ts")
    cumulative_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_gap_flags = partitioned.withColumn(
        "_after_pause",
        start_micros - unix_micros(lag("last_ts").over(time_window)) > max_gap_micros,
    )
    sessionized = with_gap_flags.withColumn(
        "session_no", count_if("_after_pause").over(cumulative_window)
    )
    return repartition_by_keys(
        sessionized.groupBy(*key_columns, "session_no").agg(*aggregates),
        num_partitions,
        keys,
    )


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: ColumnNames,
    left_time: ColumnOrName,
    right_time: ColumnOrName,
    tie_break: ColumnOrName,
) -> DataFrame:
    """Join each left row to the latest right row with the same key and a timestamp at or before its own.

    Timestamp ties resolve to the greatest ``tie_break``, so a unique one makes the result deterministic. Null keys
    match each other, but null timestamps never match. Each left row appears exactly once; if it is unmatched,
    ``has_right`` is false and the right columns are null.

    To avoid generating candidate pairs, both sides are sorted into one timeline per key and the right rows are
    forward-filled. Hot keys are detected eagerly from a sample, and their timelines are scanned in segments.
    """
    right_columns = get_non_key_columns(right, keys)
    duplicate_columns = sorted({*right_columns, "has_right"} & set(left.columns))
    if duplicate_columns:
        raise ValueError(
            f"The result would have these columns twice: {duplicate_columns}"
        )
    right_struct = struct(
        as_column(right_time).alias("at"),
        as_column(tie_break).alias("rank"),
        struct(*get_top_level_columns(right_columns)).alias("row"),
    )
    right_rows = right.select(
        *get_top_level_columns(keys), right_struct.alias("_offer")
    ).withColumn("_at", col("_offer.at"))
    timeline = left.withColumn("_at", as_column(left_time))
    timeline = timeline.unionByName(
        right_rows.filter(col("_at").isNotNull()), allowMissingColumns=True
    )

    partition_keys = as_column_names(keys)
    segmented = split_into_segments(timeline, keys, col("_at"))
    if segmented is not None:
        timeline = segmented.unionByName(
            _carry_forward_right_rows(segmented, partition_keys),
            allowMissingColumns=True,
        )
        partition_keys = [*partition_keys, SEGMENT, PART]

    is_left = col("_offer").isNull()
    time_window = Window.partitionBy(*hash_prefixed_keys(partition_keys)).orderBy(
        "_at", is_left, "_offer.rank"
    )
    cumulative_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched = timeline.withColumn(
        "_match", last("_offer.row", ignorenulls=True).over(cumulative_window)
    ).filter(is_left)
    return matched.select(
        *get_top_level_columns(left.columns),
        "_match.*",
        isnotnull("_match").alias("has_right"),
    )


def _preaggregate_and_partition(
    events: DataFrame, keys: ColumnNames, period: Column, aggregates: list[Column]
) -> DataFrame:
    """Partition ``events`` by key, pre-aggregating per key and ``period`` where that reduces the shuffle size.

    Pre-aggregated rows are shuffled twice, so this only helps in hash buckets that average more than two rows per
    key and period. The resulting sessions are the same either way.
    """
    spark = events.sparkSession
    key_columns = get_top_level_columns(keys)

    def aggregate_by_period(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*key_columns, period.alias("_period"))
            .agg(*aggregates)
            .drop("_period")
        )

    if not key_columns:
        return aggregate_by_period(events)
    if is_broadcastable(events) or collated_keys(events, keys):
        return aggregate_by_period(events).repartition(*key_columns)

    num_partitions = shuffle_partitions(spark)
    hashed = events.withColumn(HASH, key_hash(events, keys))
    bucket = pmod(HASH, lit(max(_MIN_BUCKETS, _BUCKETS_PER_PARTITION * num_partitions)))
    n_periods = approx_count_distinct(col(HASH).bitwiseXOR(period), rsd=0.1).alias(
        "n_periods"
    )
    bucket_stats = (
        hashed.groupBy(bucket.alias("bucket"))
        .agg(count("*").alias("n_rows"), n_periods)
        .collect()
    )
    hot_buckets = {
        stats.bucket for stats in bucket_stats if stats.n_rows > 2 * stats.n_periods
    }
    if len(hot_buckets) == len(bucket_stats):
        return aggregate_by_period(events).repartition(*key_columns)

    hot_buckets_df = broadcast(
        spark.createDataFrame(
            pa.table({"_bucket": pa.array(sorted(hot_buckets), pa.int64())})
        )
    )
    hot_rows, other_rows = [
        hashed.join(hot_buckets_df, bucket == col("_bucket"), how)
        for how in ("semi", "anti")
    ]
    # For single events, last_ts and n can be restored after the shuffle, and nulls compress better.
    combined = aggregate_by_period(hot_rows).unionByName(
        other_rows.drop(HASH, "last_ts", "n"), allowMissingColumns=True
    )
    # Unaggregated buckets average at most two rows per period, so doubling the partitions keeps task size bounded.
    partition_cap = max(
        sum(stats.n_periods for stats in bucket_stats) // _MIN_TASK_ROWS,
        spark.sparkContext.defaultParallelism,
    )
    partitioned = combined.repartition(
        2 * min(num_partitions, partition_cap), *key_columns
    )
    return partitioned.withColumns(
        {"last_ts": coalesce("last_ts", "first_ts"), "n": coalesce("n", lit(1))}
    )


def _carry_forward_right_rows(segmented: DataFrame, keys: list[str]) -> DataFrame:
    """For each part of a hot key's segment, copy the latest right row before the segment and the latest up to its end.

    The second copy handles single-timestamp segments, whose right rows may be in another part. Copies keep their
    original timestamps, so redundant ones do not affect the result.
    """

    def get_latest_right_row() -> Column:
        return max_by(
            "_offer", when(isnotnull("_offer"), struct("_offer.at", "_offer.rank"))
        )

    latest_per_part = (
        segmented.filter(isnotnull(PART))
        .groupBy(*hash_prefixed_keys(keys), SEGMENT, PART)
        .agg(get_latest_right_row().alias("_offer"))
    )
    cross_segment_window = Window.partitionBy(*get_top_level_columns(keys)).orderBy(
        SEGMENT
    )
    candidates = array(
        *[
            get_latest_right_row().over(
                cross_segment_window.rangeBetween(Window.unboundedPreceding, end)
            )
            for end in (-1, 0)
        ]
    )
    copies = latest_per_part.withColumn("_both", candidates).select(
        *get_top_level_columns(keys),
        SEGMENT,
        PART,
        explode(array_compact("_both")).alias("_offer"),
    )
    return copies.withColumn("_at", col("_offer.at"))
