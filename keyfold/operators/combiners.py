"""User-defined mergeable aggregates, implemented as row-at-a-time or vectorized Python functions.

Values are pre-aggregated within each input partition, and only the partial states are shuffled. States are merged in
two stages, so that no task receives a hot key's states from all partitions. A grouped pandas UDF would instead shuffle
every row and send all rows of a hot key to one task.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.api.typing import DataFrameGroupBy, SeriesGroupBy
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from keyfold.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_column_names,
    get_top_level_columns,
)
from keyfold.functions.user import check_serializable
from keyfold.plans.sizing import repartition_by_keys
from keyfold.plans.skew import hash_prefixed_keys
from keyfold.values import factorize_rows, python_values

# Each task aggregates its rows in blocks of roughly this size to bound memory usage.
BLOCK_BYTES = 32 << 20
# Input partitions are assigned round-robin to this many sets. States are merged within each set, then across sets.
MERGE_SETS = 1024


@dataclass(frozen=True)
class Combiner:
    """A mergeable aggregate. The result must not depend on how values and states are ordered or grouped.

    Attributes:
        state_type: The Spark type of the state. Structs are represented as dicts and arrays as lists.
        create: Creates a state from the first value. A null is passed as None.
        add: Adds a value to a state and returns the result. May mutate the input state.
        merge: Merges two states and returns the result. May mutate either state.
        empty: Optional factory for the state of an empty input.
    """

    state_type: DataType | str
    create: Callable[[Any], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    empty: Callable[[], Any] | None = None

    def __post_init__(self):
        check_serializable(self.create, self.add, self.merge)

    @classmethod
    def from_reducer(cls, value_type: DataType | str, reducer: Callable) -> "Combiner":
        """Create a combiner from a binary reducer whose inputs and output share a type. Nulls are skipped."""

        def merge(a: Any, b: Any) -> Any:
            if a is None or b is None:
                return b if a is None else a
            return reducer(a, b)

        return cls(value_type, lambda value: value, merge, merge)

    @classmethod
    def from_zero(
        cls, state_type: DataType | str, zero: Any, add: Callable, merge: Callable
    ) -> "Combiner":
        """Create a combiner that initializes each state to a copy of ``zero``, which must be ``merge``'s identity."""
        copy_zero = partial(pickle.loads, pickle.dumps(zero))
        return cls(
            state_type, lambda value: add(copy_zero(), value), add, merge, copy_zero
        )

    def add_groups(
        self, values: pa.Array, group_ids: np.ndarray, state_type: pa.DataType
    ) -> pa.Array:
        """Aggregate values into one state per group. Group IDs must be numbered in order of first appearance."""
        return _fold_groups(values, group_ids, self.create, self.add, state_type)

    def merge_groups(self, states: pa.Array, group_ids: np.ndarray) -> pa.Array:
        """Merge partial states into one state per group."""
        return _fold_groups(
            states, group_ids, lambda state: state, self.merge, states.type
        )


@dataclass(frozen=True)
class BatchCombiner:
    """A vectorized mergeable aggregate whose functions are called once per batch, covering all keys in the batch.

    Both functions take a pandas GroupBy (over a DataFrame for structs, otherwise over a Series) and return one row or
    value per group. Columns are Arrow-backed, so nullable integers do not lose precision.

    Attributes:
        state_type: The Spark type of the state.
        add: Aggregates each group's values into a state.
        merge: Merges each group's partial states into one.
        empty: Optional factory for the state of an empty input, as in `Combiner`.
    """

    state_type: DataType | str
    add: Callable[[SeriesGroupBy | DataFrameGroupBy], pd.Series | pd.DataFrame]
    merge: Callable[[SeriesGroupBy | DataFrameGroupBy], pd.Series | pd.DataFrame]
    empty: Callable[[], Any] | None = None

    def __post_init__(self):
        check_serializable(self.add, self.merge)

    def add_groups(
        self, values: pa.Array, group_ids: np.ndarray, state_type: pa.DataType
    ) -> pa.Array:
        """Aggregate values into one state per group."""
        return _reduce_groups(values, group_ids, self.add, state_type)

    def merge_groups(self, states: pa.Array, group_ids: np.ndarray) -> pa.Array:
        """Merge partial states into one state per group."""
        return _reduce_groups(states, group_ids, self.merge, states.type)


@dataclass(frozen=True)
class PairwiseCombiner:
    """A tree reduction using a function that combines two pandas Series element-wise. Nulls are skipped.

    Each call halves the number of values for every key in a batch, so a million values take twenty calls.

    Attributes:
        state_type: The Spark type of both the input values and the result.
        reducer: The reduce function, which must be associative and commutative.
        empty: Optional factory for the state of an empty input, as in `Combiner`.
    """

    state_type: DataType | str
    reducer: Callable[[pd.Series, pd.Series], pd.Series]
    empty: Callable[[], Any] | None = None

    def __post_init__(self):
        check_serializable(self.reducer)

    def add_groups(
        self, values: pa.Array, group_ids: np.ndarray, state_type: pa.DataType
    ) -> pa.Array:
        """Aggregate values into one state per group."""
        return _reduce_pairwise(values.cast(state_type), group_ids, self.reducer)

    def merge_groups(self, states: pa.Array, group_ids: np.ndarray) -> pa.Array:
        """Merge partial states into one state per group."""
        return _reduce_pairwise(states, group_ids, self.reducer)


AnyCombiner = Combiner | BatchCombiner | PairwiseCombiner


def combine_by_key_with(
    df: DataFrame,
    keys: ColumnNames,
    value: ColumnOrName,
    combiner: AnyCombiner,
    *,
    num_partitions: int | None = None
) -> DataFrame:
    """Aggregate by key, returning one row per key with its final ``state``."""
    states = _combine(df, as_column_names(keys), value, combiner, with_total=False)
    return repartition_by_keys(states.drop("is_total"), num_partitions, keys)


def combine_with(
    df: DataFrame, value: ColumnOrName, combiner: AnyCombiner
) -> DataFrame:
    """Aggregate all rows into one ``state``. Empty input yields the combiner's empty state if defined, else no rows."""
    return rollup_with(df, [], value, combiner).select("state")


def rollup_with(
    df: DataFrame, keys: ColumnNames, value: ColumnOrName, combiner: AnyCombiner
) -> DataFrame:
    """Compute each key's ``state`` and a grand total row (null keys, ``is_total`` set) in a single pass."""
    return _combine(df, as_column_names(keys), value, combiner, with_total=True)


def _combine(
    df: DataFrame,
    keys: list[str],
    value: ColumnOrName,
    combiner: AnyCombiner,
    *,
    with_total: bool
) -> DataFrame:
    state_type = (
        DataType.fromDDL(combiner.state_type)
        if isinstance(combiner.state_type, str)
        else combiner.state_type
    )
    group_fields = df.select(
        lit(False).alias("is_total"), *get_top_level_columns(keys)
    ).schema.fields
    schema = StructType([*group_fields, StructField("state", state_type)]).toNullable()
    arrow_schema = to_arrow_schema(schema)
    block_bytes = BLOCK_BYTES

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_batches(batches, block_bytes):
            group_ids, key_columns = _group_by_leading_columns(block)
            states = combiner.add_groups(
                block["_value"], group_ids, arrow_schema.types[-1]
            )
            if keys:
                yield pa.record_batch(
                    [pa.repeat(False, len(states)), *key_columns, states], arrow_schema
                )
            if with_total:
                yield _build_total_row(
                    combiner.merge_groups(states, np.zeros(len(states), int)),
                    arrow_schema,
                )

    states = df.select(
        *get_top_level_columns(keys), as_column(value).alias("_value")
    ).mapInArrow(aggregate_partition, schema)
    states = _merge_states(
        states.select((spark_partition_id() % MERGE_SETS).alias("_set"), "*"), combiner
    ).drop("_set")
    if with_total and combiner.empty:
        empty_total = _build_total_row(
            pa.array([combiner.empty()], arrow_schema.types[-1]), arrow_schema
        )
        states = states.union(
            df.sparkSession.createDataFrame(pa.table(empty_total), schema)
        )
    return _merge_states(states, combiner)


def _merge_states(states: DataFrame, combiner: AnyCombiner) -> DataFrame:
    """Merge partial states, grouping by every column except ``state``."""

    def merge_sorted_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            group_ids, group_columns = _group_by_leading_columns(batch)
            merged = pa.record_batch(
                [*group_columns, combiner.merge_groups(batch["state"], group_ids)],
                batch.schema,
            )
            # Carry the last group over, since it may continue in the next batch.
            pending = [merged.take([len(merged) - 1])]
            yield merged[:-1]
        yield from pending

    group_keys = states.columns[:-1]
    sorted_states = states.repartition(
        *get_top_level_columns(group_keys)
    ).sortWithinPartitions(*hash_prefixed_keys(group_keys))
    return sorted_states.mapInArrow(merge_sorted_batches, states.schema)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _group_by_leading_columns(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, list[pa.Array]]:
    """Group by all columns except the last, returning each row's group ID and each group's key values."""
    group_ids = factorize_rows(batch.columns[:-1], len(batch))
    first_indices = np.flatnonzero(
        np.diff(np.maximum.accumulate(group_ids), prepend=-1)
    )
    return group_ids, [column.take(first_indices) for column in batch.columns[:-1]]


def _build_total_row(state: pa.Array, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [
            pa.array([True]),
            *[pa.nulls(1, key_type) for key_type in schema.types[1:-1]],
            state,
        ],
        schema,
    )


def _fold_groups(
    values: pa.Array,
    group_ids: np.ndarray,
    create: Callable,
    update: Callable,
    kind: pa.DataType,
) -> pa.Array:
    states = []
    for group_id, value in zip(group_ids.tolist(), python_values(values)):
        if group_id < len(states):
            states[group_id] = update(states[group_id], value)
        else:
            states.append(create(value))
    return pa.array(states, kind)


def _reduce_groups(
    values: pa.Array, group_ids: np.ndarray, agg_func: Callable, kind: pa.DataType
) -> pa.Array:
    if pa.types.is_struct(values.type):
        values = pa.table(values.flatten(), values.type.names)
    states = agg_func(
        values.to_pandas(types_mapper=pd.ArrowDtype).groupby(group_ids)
    ).sort_index()
    if not pa.types.is_struct(kind):
        return pa.array(states, kind)
    return pa.StructArray.from_arrays(
        [pa.array(states[field.name], field.type) for field in kind], fields=list(kind)
    )


def _reduce_pairwise(
    values: pa.Array, group_ids: np.ndarray, reducer: Callable
) -> pa.Array:
    valid_indices = np.flatnonzero(values.is_valid().to_numpy(zero_copy_only=False))
    group_sizes = np.bincount(
        group_ids[valid_indices], minlength=group_ids.max(initial=-1) + 1
    )
    values = values.take(
        valid_indices[np.argsort(group_ids[valid_indices], kind="stable")]
    )
    while group_sizes.max(initial=0) > 1:
        indices = np.arange(len(values))
        is_right = (
            indices - np.repeat(np.cumsum(group_sizes) - group_sizes, group_sizes)
        ) % 2 == 1
        right_indices = indices[is_right]
        results = reducer(
            values.take(right_indices - 1).to_pandas(),
            values.take(right_indices).to_pandas(),
        )
        reduced = pa.array(results, values.type, from_pandas=False)
        indices[right_indices - 1] = len(values) + np.arange(len(right_indices))
        values = pa.concat_arrays([values, reduced]).take(indices[~is_right])
        group_sizes = (group_sizes + 1) // 2
    return values.take(pa.array(np.cumsum(group_sizes) - 1, mask=group_sizes == 0))
