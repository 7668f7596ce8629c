"""Skew-resistant prefix sums that use only built-in operators.

The caller splits each group's sort order into consecutive range buckets, numbered in the ``RANGE_BUCKET`` column. A
running sum of the bucket totals gives each bucket's offset. Each bucket is then sorted and scanned independently, so no
task has to process a whole group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from keyfold.llm.rows import ROW_KEY
from keyfold.plans.sizing import shuffle_partitions

RANGE_BUCKET = "stretch"
ROW_ID = "row_id"
RANDOM_ORDER_COLUMNS = ("random_key", ROW_KEY, "copy")
RANGE_BUCKETS_PER_PARTITION = 8
# ``monotonically_increasing_id`` stores the partition ID above this many low-order bits.
_ROW_NUMBER_BITS = 33


def get_range_bucket_count(spark: SparkSession) -> int:
    """Return a bucket count large enough to spread even a single group evenly across shuffle partitions."""
    return RANGE_BUCKETS_PER_PARTITION * shuffle_partitions(spark)


def compute_range_bucket_totals(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and bucket, with its sum (``stretch_total``) and starting offset (``stretch_start``)."""
    totals = df.groupBy(RANGE_BUCKET, *group_cols).agg(
        F.sum(value_col).alias("stretch_total")
    )
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(RANGE_BUCKET)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return totals.withColumn(
        "stretch_start", F.sum("stretch_total").over(window) - col("stretch_total")
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over the group's preceding rows. Group columns must not be null.

    Extra columns that the caller has joined to ``totals`` (from `compute_range_bucket_totals`) propagate to every row
    in the bucket. This attaches group-level attributes without joining on the group key alone, which would be skewed
    for large groups.
    """
    totals = (
        compute_range_bucket_totals(df, group_cols, value_col)
        if totals is None
        else totals
    )
    bucket_keys = [RANGE_BUCKET, *group_cols]
    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = col("stretch_start") + F.sum(value_col).over(window) - col(value_col)
    return (
        df.join(totals, bucket_keys)
        .withColumn(output_col, prefix_sum)
        .drop(RANGE_BUCKET, "stretch_total", "stretch_start")
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``ROW_ID``. It depends on the partitioning, so materialize the result before relying on it."""
    return df.withColumn(ROW_ID, monotonically_increasing_id())


def with_random_order(df: DataFrame, seed: int) -> DataFrame:
    """Add the ``RANDOM_ORDER_COLUMNS`` and a ``RANGE_BUCKET`` that splits the random key into equal-width ranges.

    The key hashes ``ROW_KEY`` and the row's index among its duplicates, so the order is independent of partitioning
    and duplicates are distributed like distinct rows. Hashes are uniform, so the range boundaries can be determined
    without sampling.
    """
    by_partition = df.withColumns(
        {RANGE_BUCKET: shiftright(ROW_ID, _ROW_NUMBER_BITS), "one": lit(1)}
    )
    numbered = with_exclusive_prefix_sum(
        by_partition, [ROW_KEY], [ROW_ID], "one", "copy"
    ).drop("one")
    keyed = numbered.withColumn("random_key", xxhash64(lit(seed), ROW_KEY, "copy"))
    range_bits = (get_range_bucket_count(df.sparkSession) - 1).bit_length()
    return keyed.withColumn(RANGE_BUCKET, shiftright("random_key", 64 - range_bits))
