"""Range partitioning of hot keys into contiguous segments, so that ordered operations can run in parallel.

Salting would distribute a key's rows arbitrarily, but running totals and row numbers need contiguous ranges.
Each segment is scanned independently and then offset by the total of the preceding segments.
"""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, LongType, StructField, StructType

from keyfold.columns import ColumnNames, as_column_names
from keyfold.plans.sizing import is_broadcastable
from keyfold.plans.skew import (
    HOT_HASH,
    mark_hot_keys,
    sample_hot_keys,
    deterministic_salt,
)
from keyfold.plans.staging import Staging
from keyfold.values import comparable

# A segment holds about an eighth of an average shuffle partition.
SAMPLES_PER_SEGMENT = 8

SEGMENT = "_segment"
PART = "_part"
SIZE = "_size"
START = "_start"


def split_into_segments(
    df: DataFrame, keys: ColumnNames, order: Column
) -> DataFrame | None:
    """Add ``SEGMENT`` and ``PART`` columns to ``df``, or return None if no key needs splitting.

    Within a hot key, ``SEGMENT`` is non-decreasing in ``order`` (nulls first), and rows that tie in ``order``
    share a segment. A tie group too large for one task gets its own segment, salted across several ``PART`` values.
    Both columns are null for all other keys. If ``keys`` is empty, the whole table is treated as one hot key.
    """
    keys = as_column_names(keys)
    if keys and is_broadcastable(df):
        return None
    sorted_sample = sort_array(collect_list(struct(order.alias("at"))))["at"]
    sampled_boundaries = F.filter(
        sorted_sample, lambda _, index: (index + 1) % SAMPLES_PER_SEGMENT == 0
    )
    hot_keys = sample_hot_keys(df, keys, sampled_boundaries.alias("_cuts"))
    if hot_keys.num_rows == 0:
        return None

    spark = df.sparkSession
    boundary_table = _distinct_boundaries(hot_keys["_cuts"].combine_chunks())
    boundaries = _constant_array(
        spark, boundary_table["cut"], df.select(order).schema[0].dataType
    )
    result = df.withColumn("_hot", lit(True))
    if keys:
        hot_keys_df = spark.createDataFrame(hot_keys.select([HOT_HASH]))
        result = mark_hot_keys(df, hot_keys_df.withColumn("_hot", lit(True)), keys)
    result = _count_boundaries_below(result, order, boundaries, len(boundary_table))

    range_index = col("_below")
    segment, part = range_index * 2, lit(0)
    has_large_ties = pc.max(boundary_table["parts"]).as_py() > 1
    if has_large_ties:
        num_parts = get(
            _constant_array(spark, boundary_table["parts"], LongType()), range_index
        )
        in_large_tie = (num_parts > 1) & order.eqNullSafe(get(boundaries, range_index))
        segment = segment + when(in_large_tie, 1).otherwise(0)
        part = when(in_large_tie, pmod(deterministic_salt(df), num_parts)).otherwise(0)
    result = result.withColumns(
        {SEGMENT: when(col("_hot"), segment), PART: when(col("_hot"), part)}
    )
    result = result.drop("_hot", "_below")
    # The salt depends on the input partitioning, so materialize it to keep both downstream passes consistent.
    return Staging(spark, "segments").stage(result) if has_large_ties else result


def compute_start_offsets(
    df: DataFrame, group_columns: list[str], restart_on: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's row count ``SIZE`` and its ``START`` offset, the total size of the preceding groups.

    A group is a segment or a sorted range. There are only a few per shuffle partition regardless of input size,
    so the result is computed eagerly and is safe to broadcast.
    """
    sizes = df.groupBy(*group_columns).agg(F.count("*").alias(SIZE))
    table = sizes.toArrow().sort_by([(name, "ascending") for name in group_columns])
    offsets, running_totals = [], Counter()
    for row in table.to_pylist():
        partition_key = tuple(row[name] for name in restart_on)
        offsets.append(running_totals[partition_key])
        running_totals[partition_key] += row[SIZE]
    return df.sparkSession.createDataFrame(
        table.append_column(START, pa.array(offsets, pa.int64()))
    )


def _distinct_boundaries(boundaries_by_key: pa.ListArray) -> pa.Table:
    """Return distinct boundaries (``cut``), ascending. One that occurs n times for a key needs about n ``parts``."""
    flattened = boundaries_by_key.flatten()
    bounds = [comparable(bound) for bound in flattened.to_pylist()]
    part_counts = Counter()
    for (_, bound), count in Counter(
        zip(boundaries_by_key.value_parent_indices().to_pylist(), bounds)
    ).items():
        part_counts[bound] = max(part_counts[bound], count)
    indices = [
        index
        for _, index in sorted(
            {bound: index for index, bound in enumerate(bounds)}.items()
        )
    ]
    return pa.table(
        {
            "cut": flattened.take(indices),
            "parts": [part_counts[bounds[index]] for index in indices],
        }
    )


def _count_boundaries_below(
    df: DataFrame, order: Column, boundaries: Column, num_boundaries: int
) -> DataFrame:
    """Add ``_below`` by binary search over ``boundaries``. One projection per step keeps it in generated code."""
    df = df.withColumn("_below", lit(0))
    for bit in reversed(range(num_boundaries.bit_length())):
        candidate = col("_below") + (1 << bit)
        boundary = get(boundaries, candidate - 1)
        is_below = (candidate <= num_boundaries) & coalesce(
            boundary < order, order.isNotNull()
        )
        df = df.withColumn("_below", when(is_below, candidate).otherwise(col("_below")))
    # Use a generator to block predicate pushdown. A filter on the result, even one that Spark infers from a join,
    # would otherwise be pushed through every projection and grow exponentially.
    return df.withColumn("_below", explode(array("_below")))


def _constant_array(
    spark: SparkSession, values: pa.ChunkedArray, element_type: DataType
) -> Column:
    """Return a constant array as a scalar subquery, which unlike a literal does not bloat the query plan."""
    table = pa.table(
        {"values": pa.ListArray.from_arrays([0, len(values)], values.combine_chunks())}
    )
    return spark.createDataFrame(
        table, StructType([StructField("values", ArrayType(element_type))])
    ).scalar()
