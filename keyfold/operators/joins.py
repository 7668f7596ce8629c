"""Null-safe equi-joins that handle skew by salting hot keys.

If a side is below the broadcast threshold, Spark is left to broadcast it. Otherwise key frequencies are computed
eagerly, each hot key's rows are salted across many tasks, and the matching rows are replicated to all of them. This
also covers cases that AQE skew join handling misses: full outer joins, skew on the nullable side of an outer join, and
keys with few input rows but high fan-out.
"""

import math
import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from keyfold.columns import (
    ColumnNames,
    as_column_names,
    get_top_level_columns,
    get_non_key_columns,
)
from keyfold.functions.numbers import floor_div, to_microseconds
from keyfold.plans import skew
from keyfold.plans.sizing import is_broadcastable, shuffle_partitions

# Flag columns returned by each join type: one for each side that may be missing from an output row.
PRESENCE_FLAGS = {
    "inner": [],
    "left": ["has_right"],
    "right": ["has_left"],
    "full": ["has_left", "has_right"],
}
# Maximum number of right rows that a cross join attaches to each left row as an array within one task.
MAX_ATTACHED_ROWS = 10_000
_FIRST_COPY, _LATER_COPY, _WITNESS = range(3)


def join(
    left: DataFrame,
    right: DataFrame,
    keys: ColumnNames,
    how: str = "inner",
    *,
    null_safe: bool = True,
    suffix: str = "_right",
    left_hot: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join two DataFrames on ``keys``, also keeping unmatched rows for a ``left``, ``right`` or ``full`` join.

    Returns the join keys, the left and then right non-key columns, and ``has_left`` or ``has_right`` for each side
    that may be missing. These flags distinguish an unmatched row from a match whose values are null.

    Args:
        null_safe: Pass False for standard SQL semantics, where null keys never match.
        suffix: Appended to right column names that conflict with left ones.
        left_hot: Precomputed hot keys from `skew.find_hot_keys`, used instead of counting the keys of both inputs.
            Inner and left joins only. When provided, the left input may be a streaming DataFrame.
        num_partitions: The number of output partitions. A hot key's rows span multiple partitions.
    """
    if how not in PRESENCE_FLAGS:
        raise ValueError(f"how must be one of {list(PRESENCE_FLAGS)}, not {how!r}")
    if left_hot is not None and "has_left" in PRESENCE_FLAGS[how]:
        # If a supplied hot key were missing from the left input, its unmatched right rows would be lost.
        raise ValueError(f"A {how} join must find its own hot keys")
    keys, flags = as_column_names(keys), PRESENCE_FLAGS[how]
    right = _rename_conflicting_columns(right, get_non_key_columns(left, keys), suffix)
    output_columns = [
        *keys,
        *get_non_key_columns(left, keys),
        *get_non_key_columns(right, keys),
        *flags,
    ]
    if len(set(output_columns)) < len(output_columns):
        raise ValueError(
            f"The join would return two columns of one name: {output_columns}"
        )
    if "has_left" in flags:
        left = left.withColumn("has_left", lit(True))
    if "has_right" in flags:
        right = right.withColumn("has_right", lit(True))

    if null_safe:
        joined = _match(left, right, keys, how, left_hot, num_partitions=num_partitions)
    else:
        keys_not_null = reduce(
            operator.and_, [key.isNotNull() for key in get_top_level_columns(keys)]
        )
        joined = _match(
            left.filter(keys_not_null), right.filter(keys_not_null), keys, how, left_hot
        )
        for side, other_flag in [(left, "has_right"), (right, "has_left")]:
            if other_flag in flags:
                joined = joined.unionByName(
                    side.filter(~keys_not_null), allowMissingColumns=True
                )
        joined = _maybe_repartition(joined, num_partitions)
    joined = joined.withColumns({flag: col(flag).isNotNull() for flag in flags})
    return joined.select(*get_top_level_columns(output_columns))


def join_within_tolerance(
    left: DataFrame,
    right: DataFrame,
    keys: ColumnNames,
    time_col: str,
    tolerance: timedelta,
    *,
    suffix: str = "_right",
) -> DataFrame:
    """Inner join on ``keys`` where the ``time_col`` values differ by at most ``tolerance``. Null times never match.

    Rows are joined on key and time bucket, so each row is compared only with rows of that key that are close in time.
    """
    if tolerance < timedelta(0):
        raise ValueError(f"tolerance must not be negative: {tolerance}")
    # A right row's tolerance window spans at most two buckets of this width.
    bucket_width = max(2 * tolerance, timedelta.resolution)
    tolerance_micros = to_microseconds(tolerance)
    time_micros = unix_micros(time_col)
    first_bucket, bucket, last_bucket = (
        floor_div(time_micros + offset, to_microseconds(bucket_width))
        for offset in (-tolerance_micros, 0, tolerance_micros)
    )
    left = left.filter(col(time_col).isNotNull()).withColumn("_period", bucket)
    right = right.filter(col(time_col).isNotNull()).withColumn(
        "_period", explode(sequence(first_bucket, last_bucket))
    )
    candidates = join(
        left, right, [*as_column_names(keys), "_period"], suffix=suffix
    ).drop("_period")
    return candidates.filter(
        F.abs(time_micros - unix_micros(time_col + suffix)) <= tolerance_micros
    )


def lookup(
    df: DataFrame, table: DataFrame, keys: ColumnNames, *, hot: DataFrame | None = None
) -> DataFrame:
    """Left join ``df`` to a lookup ``table``, which must have at most one row per key. Unmatched rows get nulls."""
    return _match(df, table, as_column_names(keys), "left", hot, right_is_unique=True)


def semi_join_by_key(
    df: DataFrame, other: DataFrame, keys: ColumnNames, *, hot: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``. Duplicate keys in ``other`` have no effect."""
    distinct_keys = other.select(*get_top_level_columns(keys)).distinct()
    return _match(
        df, distinct_keys, as_column_names(keys), "semi", hot, right_is_unique=True
    )


def subtract_by_key(
    df: DataFrame, other: DataFrame, keys: ColumnNames, *, hot: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other`` (a left anti join)."""
    distinct_keys = other.select(*get_top_level_columns(keys)).distinct()
    return _match(
        df, distinct_keys, as_column_names(keys), "anti", hot, right_is_unique=True
    )


def count_matches(df: DataFrame, other: DataFrame, keys: ColumnNames) -> DataFrame:
    """Add ``n_matches``, the number of rows in ``other`` with the same key, without materializing the matched pairs."""
    counts = other.groupBy(*get_top_level_columns(keys)).agg(
        count("*").alias("n_matches")
    )
    return lookup(df, counts, keys).withColumn(
        "n_matches", coalesce("n_matches", lit(0))
    )


def join_then_reduce(
    left: DataFrame,
    right: DataFrame,
    keys: ColumnNames,
    value: str,
    group_by: ColumnNames,
) -> DataFrame:
    """Compute a left join's row count ``n`` and sum ``total`` by ``has_right`` and the right ``group_by`` columns.

    The joined rows are never materialized: both sides are pre-aggregated by key, and the aggregates are multiplied.
    """
    group_by = get_top_level_columns(group_by)
    left_totals = left.groupBy(*get_top_level_columns(keys)).agg(
        count("*").alias("_rows"), F.sum(value).alias("_total")
    )
    right_counts = right.groupBy(*get_top_level_columns(keys), *group_by).agg(
        count("*").alias("_partners")
    )
    right_counts, right_keys = skew.with_keys_renamed(right_counts, keys)
    joined = left_totals.join(right_counts, skew.same_key(keys, right_keys), "left")
    fan_out = coalesce("_partners", lit(1))
    return joined.groupBy(
        col("_partners").isNotNull().alias("has_right"), *group_by
    ).agg(
        F.sum(col("_rows") * fan_out).alias("n"),
        F.sum(col("_total") * fan_out).alias("total"),
    )


def product(left: DataFrame, right: DataFrame, *, suffix: str = "_right") -> DataFrame:
    """Return the Cartesian product (cross join) of two DataFrames.

    If a size check finds the right side small enough, it is sent to every task as one array to avoid a shuffle.
    Otherwise the product is split into tiles, each pairing one block from each side, and computed with an equi-join.
    """
    right = _rename_conflicting_columns(right, left.columns, suffix)
    right_count = right.count()
    if right_count <= MAX_ATTACHED_ROWS and is_broadcastable(right):
        right_array = right.agg(collect_list(struct("*"))).scalar()
        return left.withColumn("_partners", right_array).select(
            *get_top_level_columns(left.columns), inline("_partners")
        )

    # Square tiles minimize row replication.
    num_tiles = shuffle_partitions(left.sparkSession)
    grid_cols = min(
        num_tiles,
        math.ceil(math.sqrt(num_tiles * max(right_count, 1) / max(left.count(), 1))),
    )
    grid_rows = math.ceil(num_tiles / grid_cols)
    left, right = (
        skew.with_salt_cell(
            side, lit(grid_rows), lit(grid_cols), is_left=is_left
        ).repartition(num_tiles, skew.CELL)
        for side, is_left in [(left, True), (right, False)]
    )
    return left.join(right.hint("merge"), skew.CELL).drop(skew.CELL)


def _rename_conflicting_columns(
    right: DataFrame, existing_names: list[str], suffix: str
) -> DataFrame:
    return right.withColumnsRenamed(
        {name: name + suffix for name in right.columns if name in existing_names}
    )


def _match(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    left_hot: DataFrame | None,
    *,
    right_is_unique: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Perform a null-safe join of any type, salting hot keys if a shuffle is required."""
    if _can_skip_salting(left, right, how) or (
        left_hot is None and (left.isStreaming or right.isStreaming)
    ):
        return _maybe_repartition(
            _null_safe_join(left, right, keys, how), num_partitions
        )
    left, right = skew.with_common_key_types(left, right, keys)
    if left_hot is None and not right_is_unique:
        return _grid_salted_join(left, right, keys, how, num_partitions)
    hot_keys = skew.find_hot_keys(left, keys) if left_hot is None else left_hot
    if hot_keys.isEmpty():
        return _shuffled_join(left, right, keys, how, num_partitions)
    left, right = skew.salt_join_inputs(left, right, keys, hot_keys)
    return _shuffled_join(left, right, [*keys, skew.CELL], how, num_partitions).drop(
        skew.CELL
    )


def _grid_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    num_partitions: int | None,
) -> DataFrame:
    """Join each hot key on a grid of salt cells, splitting the left side by grid row and the right by grid column.

    A replicated row may have no match in its own cell even though it has matches in others. Only the replica in the
    first grid row or column may therefore be emitted as unmatched. To avoid false unmatched rows, the other side sends
    a marker row (`_WITNESS`) to those cells for each hot key it contains.
    """
    partition_count = num_partitions or shuffle_partitions(left.sparkSession)
    grids = skew.plan_salt_grids(left, right, keys, partition_count)
    if grids.isEmpty():
        return _shuffled_join(left, right, keys, how, num_partitions)
    grid_rows = coalesce(skew.LEFT_PIECES, lit(1))
    grid_cols = coalesce(skew.RIGHT_PIECES, lit(1))

    def add_salt(df: DataFrame, side: str) -> DataFrame:
        is_left = side == "left"
        annotated = skew.mark_hot_keys(df, grids, keys)
        is_first_copy = (
            col(skew.CELL) % grid_cols == 0 if is_left else col(skew.CELL) < grid_cols
        )
        salted = skew.with_salt_cell(annotated, grid_rows, grid_cols, is_left=is_left)
        salted = salted.withColumn(
            f"_{side}_role", when(is_first_copy, _FIRST_COPY).otherwise(_LATER_COPY)
        )
        if f"has_{side}" in PRESENCE_FLAGS[how]:
            hot_keys = annotated.filter(grid_rows * grid_cols > 1).select(
                *get_top_level_columns(keys), skew.LEFT_PIECES, skew.RIGHT_PIECES
            )
            markers = skew.with_salt_cell(
                hot_keys.distinct(), grid_rows, grid_cols, is_left=is_left, pick=lit(0)
            )
            salted = salted.unionByName(
                markers.withColumn(f"_{side}_role", lit(_WITNESS)),
                allowMissingColumns=True,
            )
        return salted.drop(skew.LEFT_PIECES, skew.RIGHT_PIECES)

    # Pin the partition count, since AQE would otherwise coalesce cells with small input but large output.
    joined = _shuffled_join(
        add_salt(left, "left"),
        add_salt(right, "right"),
        [*keys, skew.CELL],
        how,
        partition_count,
    )
    left_role = col("_left_role")
    right_role = col("_right_role")
    is_matched = (left_role != _WITNESS) & (right_role != _WITNESS)
    is_unmatched = (left_role.isNull() | right_role.isNull()) & (
        coalesce(left_role, right_role) == _FIRST_COPY
    )
    return joined.filter(is_matched | is_unmatched).drop(
        skew.CELL, "_left_role", "_right_role"
    )


def _can_skip_salting(left: DataFrame, right: DataFrame, how: str) -> bool:
    """Return whether Spark will broadcast one side, or both sides are small enough for any key to fit in one task."""
    if how == "inner":
        return is_broadcastable(right) or is_broadcastable(left)
    if how == "full":
        return is_broadcastable(right) and is_broadcastable(left)
    return is_broadcastable(left if how == "right" else right)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join using null-safe key equality, returning each key column once."""
    right, right_keys = skew.with_keys_renamed(right, keys)
    joined = left.join(right, skew.same_key(keys, right_keys), how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            dict(zip(keys, map(coalesce, get_top_level_columns(keys), right_keys)))
        )
    return joined.drop(*right_keys)


def _shuffled_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    num_partitions: int | None,
) -> DataFrame:
    """Join two large inputs with the same semantics as `_null_safe_join`.

    Rows are shuffled and sorted by key hash only, which lets Spark use radix sort. The actual keys are then compared
    for rows with equal hashes. Wrapping the keys in a struct makes that comparison null-safe.
    """

    def pack_keys(df: DataFrame, side: str) -> DataFrame:
        key_hash = skew.key_hash(df, keys).alias(f"_{side}_hash")
        key = struct(*get_top_level_columns(keys))
        df = df.select(
            key_hash,
            key.alias(f"_{side}_key"),
            *get_top_level_columns(get_non_key_columns(df, keys)),
        )
        return (
            df
            if num_partitions is None
            else df.repartition(num_partitions, f"_{side}_hash")
        )

    if skew.collated_keys(left, keys):
        return _maybe_repartition(
            _null_safe_join(left, right, keys, how), num_partitions
        )
    left_key = col("_left_key")
    right_key = col("_right_key")
    # Use between() because Spark would treat a plain equality as a join key and add it to the sort order.
    condition = (col("_left_hash") == col("_right_hash")) & left_key.between(
        right_key, right_key
    )
    joined = pack_keys(left, "left").join(pack_keys(right, "right"), condition, how)
    key = coalesce(left_key, right_key) if how in ("right", "full") else left_key
    output_columns = (
        left.columns
        if how in ("semi", "anti")
        else [*left.columns, *get_non_key_columns(right, keys)]
    )
    return joined.withColumns({name: key[name] for name in keys}).select(
        *get_top_level_columns(output_columns)
    )


def _maybe_repartition(df: DataFrame, num_partitions: int | None) -> DataFrame:
    return df if num_partitions is None else df.repartition(num_partitions)
