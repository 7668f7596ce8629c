"""Ordered scans: running totals, row numbers and contiguous slices.

A window partitioned by key would send all rows of a hot key to one task. Instead, these operators eagerly sample the
input and scan hot keys in segments. The input is read more than once, so it must be deterministic.
To order by multiple columns, pass them as a struct.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, row_number

from keyfold.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_column_names,
    get_top_level_columns,
)
from keyfold.functions.aggregates import sum_with_initial
from keyfold.functions.numbers import floor_div
from keyfold.plans.segments import (
    PART,
    SEGMENT,
    SIZE,
    START,
    split_into_segments,
    compute_start_offsets,
)
from keyfold.plans.skew import hash_prefixed_keys


def running_total(
    df: DataFrame,
    keys: ColumnNames,
    order: ColumnOrName,
    value: ColumnOrName,
    output_column: str = "running_total",
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key in ascending ``order``, nulls first.

    Rows that tie on ``order`` share the same total, which includes all of them. Null values are ignored.
    """
    return _accumulate(
        df,
        as_column_names(keys),
        as_column(order),
        as_column(value),
        output_column,
        ties_together=True,
    )


def number_in_order(
    df: DataFrame, keys: ColumnNames, order: ColumnOrName, output_column: str = "idx"
) -> DataFrame:
    """Add a 0-based row index per key in ascending ``order``, nulls first. With no keys, the index is global.

    Tied rows get consecutive indices. Unlike ``row_number``, the index is a 64-bit integer.
    """
    counted = _accumulate(
        df,
        as_column_names(keys),
        as_column(order),
        lit(1),
        "_count",
        ties_together=False,
    )
    return counted.withColumn(output_column, col("_count") - 1).drop("_count")


def bucket_by_position(
    df: DataFrame, order: ColumnOrName, num_buckets: int
) -> DataFrame:
    """Add each row's position ``idx`` in ``order`` and its ``bucket``. Buckets are contiguous and near-equal in size."""
    _check_slices(num_buckets)
    rows, offsets, total_rows = _compute_segment_offsets(df, as_column(order))
    indexed = rows.join(broadcast(offsets), [SEGMENT, PART]).withColumn(
        "idx", _position(order)
    )
    return indexed.withColumn(
        "bucket", _slice_for_position(col("idx"), total_rows, num_buckets)
    ).drop(SEGMENT, PART, START, SIZE)


def assign_slices(
    df: DataFrame, order: ColumnOrName, num_slices: int, output_column: str = "slice"
) -> DataFrame:
    """Assign the same buckets as `bucket_by_position` without indexing every row.

    Most segments fall within a single slice and need no shuffle. Only segments that cross a slice boundary are
    shuffled and indexed.
    """
    _check_slices(num_slices)
    rows, offsets, total_rows = _compute_segment_offsets(df, as_column(order))
    first_slice, last_slice = (
        _slice_for_position(pos, total_rows, num_slices)
        for pos in (col(START), col(START) + col(SIZE) - 1)
    )
    interior_rows = rows.join(
        broadcast(
            offsets.filter(first_slice == last_slice).withColumn(
                output_column, first_slice
            )
        ),
        [SEGMENT, PART],
    )
    boundary_rows = rows.join(
        broadcast(offsets.filter(first_slice != last_slice)), [SEGMENT, PART]
    )
    boundary_rows = boundary_rows.withColumn(
        output_column, _slice_for_position(_position(order), total_rows, num_slices)
    )
    return interior_rows.unionByName(boundary_rows).drop(SEGMENT, PART, START, SIZE)


def _compute_segment_offsets(
    df: DataFrame, order: Column
) -> tuple[DataFrame, DataFrame, int]:
    """Return the segmented rows, each segment's start offset and size, and the total row count."""
    rows = split_into_segments(df, [], order)
    if rows is None:
        rows = df.withColumns({SEGMENT: lit(0), PART: lit(0)})
    offsets = compute_start_offsets(rows, [SEGMENT, PART])
    return rows, offsets, sum(segment[SIZE] for segment in offsets.collect())


def _position(order: ColumnOrName) -> Column:
    return (
        col(START)
        + row_number().over(Window.partitionBy(SEGMENT, PART).orderBy(order))
        - 1
    )


def _check_slices(num_slices: int) -> None:
    if num_slices < 1:
        raise ValueError(f"There must be at least one slice, not {num_slices}")


def _slice_for_position(position: Column, total_rows: int, num_slices: int) -> Column:
    """Return the slice containing ``position``, where slice p starts at floor(p * total_rows / num_slices)."""
    return floor_div((position + 1) * num_slices - 1, total_rows).cast("int")


def _accumulate(
    df: DataFrame,
    keys: list[str],
    order: Column,
    value: Column,
    output_column: str,
    *,
    ties_together: bool,
) -> DataFrame:
    def cumulative_sum(window: WindowSpec) -> Column:
        frame = window.rangeBetween if ties_together else window.rowsBetween
        return coalesce(
            F.sum("_value").over(frame(Window.unboundedPreceding, Window.currentRow)),
            lit(0),
        )

    segmented = split_into_segments(df, keys, order)
    if segmented is None:
        key_window = Window.partitionBy(*hash_prefixed_keys(keys)).orderBy(order)
        return (
            df.withColumn("_value", value)
            .withColumn(output_column, cumulative_sum(key_window))
            .drop("_value")
        )

    segment_keys = [*keys, SEGMENT, PART]
    rows = segmented.withColumns({"_value": value, "_is_row": lit(True)})
    segment_totals = (
        rows.filter(col(PART).isNotNull())
        .groupBy(*get_top_level_columns(segment_keys))
        .agg(sum_with_initial("_value").alias("_value"))
    )
    # This window processes one row per segment of a key. Parts of a segment of tied rows also tie with each other.
    cross_segment_window = Window.partitionBy(*get_top_level_columns(keys)).orderBy(
        *([SEGMENT] if ties_together else [SEGMENT, PART])
    )
    offsets = segment_totals.withColumn(
        "_value", cumulative_sum(cross_segment_window) - col("_value")
    )
    # Prepend each segment's offset as an extra row to avoid a join.
    segment_window = Window.partitionBy(*hash_prefixed_keys(segment_keys)).orderBy(
        "_is_row", order
    )
    scanned = rows.unionByName(offsets, allowMissingColumns=True).withColumn(
        output_column, cumulative_sum(segment_window)
    )
    return scanned.filter("_is_row").drop(SEGMENT, PART, "_value", "_is_row")
