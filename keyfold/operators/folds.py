"""Folds with an initial value and a user-defined binary operation.

The operation is associative and commutative, so the result depends only on how many times the initial value is applied,
not on where. Initial values are therefore unioned with the input as extra rows, and a combiner reduces them all.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from keyfold.columns import ColumnOrName, ColumnNames, as_column, get_top_level_columns
from keyfold.operators.combiners import (
    AnyCombiner,
    Combiner,
    PairwiseCombiner,
    combine_by_key_with,
    combine_with,
)
from keyfold.operators.scans import assign_slices


@dataclass(frozen=True)
class BinaryOperation:
    """An associative and commutative ``function`` of two ``value_type`` values. It is never called with nulls.

    If ``vectorized`` is set, the function takes two pandas Series of equal length and combines them element-wise.
    """

    value_type: DataType | str
    function: Callable[[Any, Any], Any]
    vectorized: bool = False

    def combiner(self) -> AnyCombiner:
        """Return a combiner that reduces any number of values with this operation."""
        return (PairwiseCombiner if self.vectorized else Combiner.from_reducer)(
            self.value_type, self.function
        )


def fold_with(
    df: DataFrame,
    value: ColumnOrName,
    initial: Any,
    operation: BinaryOperation,
    slices: int | None = None,
) -> DataFrame:
    """Fold all non-null values starting from ``initial``, returning a ``total`` even for empty input.

    With ``slices``, ``initial`` is applied once per slice, including empty slices, and once more when their results
    are merged. ``initial`` is a Python value or a literal column.
    """
    if slices is not None and slices < 1:
        raise ValueError(f"slices must be at least 1, not {slices}")
    initial_rows = df.sparkSession.range(1 + (slices or 0), numPartitions=1)
    operands = _select_operands(df, [], value, operation).union(
        _select_operands(initial_rows, [], lit(initial), operation)
    )
    return combine_with(operands, "_value", operation.combiner()).toDF("total")


def fold_by_key_with(
    df: DataFrame,
    keys: ColumnNames,
    value: ColumnOrName,
    initial: Any,
    operation: BinaryOperation,
    *,
    slices: int = 1,
    order: ColumnOrName | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Fold each key's non-null values into a ``total``, applying ``initial`` once per slice that contains the key.

    Slices are contiguous, roughly equal-sized ranges of the input sorted by ``order``. With multiple slices, their
    boundaries are computed eagerly, reading only the key and order columns.
    """
    key_columns = get_top_level_columns(keys)
    slice_keys_df = df.select(*key_columns)
    if slices != 1:
        if order is None:
            raise ValueError("Folding in slices needs the order of the collection")
        keys_with_order = df.select(*key_columns, as_column(order).alias("_order"))
        slice_keys_df = assign_slices(keys_with_order, "_order", slices, "_slice").drop(
            "_order"
        )
    initial_rows = _select_operands(
        slice_keys_df.distinct(), keys, lit(initial), operation
    )
    operands = _select_operands(df, keys, value, operation).union(initial_rows)
    states = combine_by_key_with(
        operands, keys, "_value", operation.combiner(), num_partitions=num_partitions
    )
    return states.withColumnRenamed("state", "total")


def _select_operands(
    df: DataFrame, keys: ColumnNames, value: ColumnOrName, operation: BinaryOperation
) -> DataFrame:
    return df.select(
        *get_top_level_columns(keys),
        as_column(value).cast(operation.value_type).alias("_value"),
    )
