"""Global sorting. Strings sort by Unicode code point, and nulls sort lowest by default."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from keyfold.columns import (
    ColumnOrName,
    ColumnNames,
    as_column_names,
    get_top_level_columns,
)
from keyfold.plans.segments import SIZE, START, compute_start_offsets
from keyfold.plans.sizing import is_broadcastable, shuffle_partitions
from keyfold.plans.skew import deterministic_salt
from keyfold.plans.staging import checkpoint

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


def sort_by(
    df: DataFrame, *order: ColumnOrName, num_ranges: int | None = None
) -> DataFrame:
    """Sort globally by range partitioning and then sorting within each partition.

    ``order`` accepts any sort expressions, such as ``F.desc("age")`` or a `user_function`. The order of tied rows is
    undefined. Salting spreads a hot sort key over adjacent partitions, whereas ``orderBy`` would send it to one task.
    """
    if num_ranges is None and not is_broadcastable(df):
        # Without an explicit count, Spark coalesces partitions by compressed size, which would undo the salting.
        num_ranges = shuffle_partitions(df.sparkSession)
    partition_args = [] if num_ranges is None else [num_ranges]
    partitioned = df.withColumn("_spread", deterministic_salt(df)).repartitionByRange(
        *partition_args, *order, "_spread"
    )
    return partitioned.drop("_spread").sortWithinPartitions(*order)


def sort_by_key(
    df: DataFrame,
    keys: ColumnNames,
    ascending: bool = True,
    *,
    tie_break: Sequence[ColumnOrName] = (),
    num_ranges: int | None = None,
) -> DataFrame:
    """Sort by all ``keys`` in the same direction. Unique ``tie_break`` columns make the order deterministic."""
    order = [
        key.asc() if ascending else key.desc() for key in get_top_level_columns(keys)
    ]
    return sort_by(df, *order, *tie_break, num_ranges=num_ranges)


def with_position(sorted_df: DataFrame, output_column: str = "pos") -> DataFrame:
    """Add a 1-based row number to a sorted DataFrame, preserving its partitioning and order.

    The sort is checkpointed eagerly, because recomputing it could choose different range boundaries and invalidate
    the per-partition row counts.
    """
    return sequence_to_positions(
        checkpoint(with_sequence(sorted_df, output_column)), output_column
    ).select(output_column, *get_top_level_columns(sorted_df.columns))


def with_sequence(sorted_df: DataFrame, output_column: str) -> DataFrame:
    """Add a monotonically increasing id to a sorted DataFrame without an extra pass. Ids have gaps between partitions."""
    return sorted_df.withColumn(output_column, monotonically_increasing_id())


def sequence_to_positions(
    materialized_df: DataFrame, sequence_column: str, within: ColumnNames = ()
) -> DataFrame:
    """Convert materialized `with_sequence` ids to consecutive 1-based positions without shuffling the rows.

    Each partition is offset by the row count of those before it. ``within`` identifies independently sorted tables.
    """
    range_keys = [*as_column_names(within), "_range"]
    rows = materialized_df.withColumn("_range", shiftright(sequence_column, _ROW_BITS))
    offsets = compute_start_offsets(
        rows, range_keys, restart_on=as_column_names(within)
    ).drop(SIZE)
    position = col(START) + col(sequence_column).bitwiseAND((1 << _ROW_BITS) - 1) + 1
    return (
        rows.join(broadcast(offsets), range_keys)
        .withColumn(sequence_column, position)
        .drop("_range", START)
    )


def top_n(df: DataFrame, limit: int, *order: ColumnOrName) -> DataFrame:
    """Return the first ``limit`` rows by ``order`` with a 1-based ``place``. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )
