"""Helpers for converting, comparing and grouping Spark values in Python."""

import math
from typing import Any

import numpy as np
import pyarrow as pa


def python_values(array: pa.Array) -> list:
    """Convert an Arrow array to a list like ``to_pylist``, but about 10x faster for integers, booleans and strings."""
    if (
        pa.types.is_integer(array.type)
        or pa.types.is_boolean(array.type)
        or pa.types.is_string(array.type)
    ):
        values = np.full(len(array), None, object)
        values[array.is_valid().to_numpy(zero_copy_only=False)] = (
            array.drop_null().to_numpy(zero_copy_only=False)
        )
        return values.tolist()
    return array.to_pylist()


def comparable(value: Any) -> tuple:
    """Return a hashable key that groups and sorts as Spark does: nulls first, NaN last, nested values element-wise."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, tuple(map(comparable, value))
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def factorize_rows(columns: list[pa.Array], n_rows: int) -> np.ndarray:
    """Assign each row a zero-based group ID in order of first appearance, using Spark's grouping semantics."""
    group_ids = np.zeros(n_rows, np.int64)
    for column in columns:
        if pa.types.is_nested(column.type) or pa.types.is_floating(column.type):
            code_by_key = {}
            codes = np.array(
                [
                    code_by_key.setdefault(comparable(value), len(code_by_key))
                    for value in column.to_pylist()
                ],
                int,
            )
        else:
            codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
        group_ids = (
            pa.array(group_ids * n_rows + codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return group_ids
