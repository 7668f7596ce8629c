"""Gathering the values of each key into lists.

`group_by_key` and the cogroups return one row per key, so each key's values must fit in a row, which Spark limits to
2 GB, and be of a type that can be sorted. The chunked forms have neither limit. Where only a figure per key is needed,
reduce instead of gathering.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    sort_array,
    struct,
    transform,
)

from keyfold.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_column_names,
    get_top_level_columns,
    get_non_key_columns,
)
from keyfold.functions.numbers import floor_div
from keyfold.functions.sizes import element_bytes
from keyfold.operators.scans import number_in_order
from keyfold.plans.sizing import repartition_by_keys
from keyfold.plans.skew import HASH, hash_prefixed_keys

MAX_ROW_BYTES = 2**31
_TOO_MANY_VALUES = "A key has more values than one row can hold; use group_by_key_chunked or cogroup_chunked"


class GroupTooLargeError(ValueError):
    """Raised when a key's values exceed the maximum row size."""


def group_by_key(
    df: DataFrame,
    keys: ColumnNames,
    value: ColumnOrName,
    name: str = "values",
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per key with its values in ascending order, including duplicates and nulls."""
    pairs = df.select(*get_top_level_columns(keys), as_column(value).alias("_value"))
    return cogroup({name: pairs}, keys, num_partitions=num_partitions)


def cogroup(
    dfs: Mapping[str, DataFrame],
    keys: ColumnNames,
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per key found in any input, with a sorted array column named after each input.

    Each array holds the values of the input's non-key column (structs if there are several), and is empty if the
    input lacks the key. Duplicate values are counted first, across all tasks, so the task that handles a key
    receives and sorts each distinct value only once.

    Array sizes are checked eagerly. `GroupTooLargeError` is raised if a key's combined arrays would not fit in one
    row, before any executor tries to build them.
    """
    _check_group_sizes(list(dfs.values()), keys)
    key_columns = get_top_level_columns(keys)

    def run_length_encode(index: int, df: DataFrame) -> DataFrame:
        run_length = count("*").cast("int").alias("_copies")
        value_counts = df.groupBy(
            *key_columns, _get_value_column(df, keys).alias("_item")
        ).agg(run_length)
        return value_counts.select(
            *key_columns, struct("_item", "_copies").alias(f"_run_{index}")
        )

    def collect_values(index: int) -> Column:
        sorted_runs = sort_array(collect_list(f"_run_{index}"))
        return flatten(
            transform(
                sorted_runs, lambda run: array_repeat(run["_item"], run["_copies"])
            )
        )

    all_runs = _union_by_name(
        [run_length_encode(index, df) for index, df in enumerate(dfs.values())]
    )
    # Shuffle the runs directly, since partial aggregation into arrays would not reduce their size.
    by_key = all_runs.repartition(*key_columns).groupBy(*hash_prefixed_keys(keys))
    grouped = by_key.agg(
        *[collect_values(index).alias(name) for index, name in enumerate(dfs)]
    )
    return repartition_by_keys(grouped.drop(HASH), num_partitions, keys)


def cogroup_chained(
    inner_dfs: Mapping[str, DataFrame],
    outer_dfs: Mapping[str, DataFrame],
    keys: ColumnNames,
    name: str = "groups",
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Cogroup ``inner_dfs``, then cogroup the result with ``outer_dfs``, at the cost of a single cogroup.

    The inner result has at most one row per key. Column ``name`` is therefore an array holding one struct of arrays,
    or an empty array if none of ``inner_dfs`` contains the key.
    """
    if inner_dfs.keys() & outer_dfs.keys():
        raise ValueError(
            f"Collection names must differ: {sorted(inner_dfs.keys() & outer_dfs.keys())}"
        )
    inner_columns = get_top_level_columns(list(inner_dfs))
    has_inner_values = sum(F.size(values) for values in inner_columns) > 0
    nested = F.slice(array(struct(*inner_columns)), 1, has_inner_values.cast("int"))
    grouped = cogroup({**inner_dfs, **outer_dfs}, keys, num_partitions=num_partitions)
    return grouped.select(
        *get_top_level_columns(keys),
        nested.alias(name),
        *get_top_level_columns(list(outer_dfs)),
    )


def cogroup_reduce(
    dfs: Sequence[DataFrame],
    keys: ColumnNames,
    *aggregates: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Aggregate several DataFrames by key at once, without collecting arrays or causing join fan-out.

    The aggregates run over the union of all inputs, with missing columns filled with nulls.
    """
    return repartition_by_keys(
        _union_by_name(dfs).groupBy(*get_top_level_columns(keys)).agg(*aggregates),
        num_partitions,
        keys,
    )


def group_by_key_chunked(
    df: DataFrame,
    keys: ColumnNames,
    order: ColumnOrName,
    value: ColumnOrName,
    chunk_size: int,
    name: str = "values",
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Collect each key's values in ascending ``order`` into arrays of ``chunk_size``, with a zero-based ``chunk_no``.

    Only a key's last chunk may be shorter. No task holds more than one segment of any key.
    """
    values_df = df.select(
        *get_top_level_columns(keys),
        as_column(order).alias("_order"),
        as_column(value).alias("_item"),
    )
    return cogroup_chunked(
        {name: values_df}, keys, "_order", chunk_size, num_partitions=num_partitions
    )


def cogroup_chunked(
    dfs: Mapping[str, DataFrame],
    keys: ColumnNames,
    order: str,
    chunk_size: int,
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Cogroup with no group size limit, returning one row per key and ``chunk_no`` with that chunk of every input.

    Every input must have the ``order`` column. An input's array is empty past its last chunk for the key. With
    ``num_partitions``, the result is partitioned by key and ``chunk_no``, so a key's chunks can span partitions.
    """
    if chunk_size < 1:
        raise ValueError(f"chunk_size must be at least 1, not {chunk_size}")

    def assign_chunks(index: int, df: DataFrame) -> DataFrame:
        item = struct(
            "_position",
            _get_value_column(df, [*as_column_names(keys), order]).alias("value"),
        )
        numbered = number_in_order(df, keys, order, "_position")
        numbered = numbered.withColumn(
            "chunk_no", floor_div(col("_position"), chunk_size)
        )
        return numbered.select(
            *get_top_level_columns(keys), "chunk_no", item.alias(f"_item_{index}")
        )

    items = _union_by_name(
        [assign_chunks(index, df) for index, df in enumerate(dfs.values())]
    )
    arrays = [
        sort_array(collect_list(f"_item_{index}"))["value"].alias(name)
        for index, name in enumerate(dfs)
    ]
    chunks = (
        items.groupBy(*hash_prefixed_keys(keys), "chunk_no").agg(*arrays).drop(HASH)
    )
    return repartition_by_keys(
        chunks, num_partitions, [*as_column_names(keys), "chunk_no"]
    )


def _check_group_sizes(dfs: Sequence[DataFrame], keys: ColumnNames) -> None:
    def compute_value_sizes(df: DataFrame) -> DataFrame:
        value = _get_value_column(df, keys)
        size = element_bytes(value, df.select(value).schema[0].dataType)
        return df.select(*get_top_level_columns(keys), size.alias("_size"))

    group_sizes = cogroup_reduce(
        [compute_value_sizes(df) for df in dfs], keys, F.sum("_size").alias("_size")
    )
    if group_sizes.filter(col("_size") >= MAX_ROW_BYTES).count() > 0:
        raise GroupTooLargeError(_TOO_MANY_VALUES)


def _get_value_column(df: DataFrame, keys: ColumnNames) -> Column:
    value_columns = get_top_level_columns(get_non_key_columns(df, keys))
    return value_columns[0] if len(value_columns) == 1 else struct(*value_columns)


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
