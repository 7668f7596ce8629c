"""Per-row array arithmetic. Null elements are treated as 0, and a null array returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    least,
    lit,
    zip_with,
)

from keyfold.columns import ColumnOrName


def array_sum(array: ColumnOrName, result_type: str = "bigint") -> Column:
    """Return the sum of an array's elements, or 0 for an empty array."""
    return aggregate(
        array,
        lit(0).cast(result_type),
        lambda acc, x: acc + _cast_or_zero(x, result_type),
    )


def zip_add(
    left: ColumnOrName, right: ColumnOrName, result_type: str = "bigint"
) -> Column:
    """Add two arrays element-wise, truncating to the shorter one instead of padding as ``zip_with`` does."""
    length = least(array_size(left), array_size(right))
    return zip_with(
        F.slice(left, 1, length),
        F.slice(right, 1, length),
        lambda x, y: _cast_or_zero(x, result_type) + _cast_or_zero(y, result_type),
    )


def is_complete_array(array: ColumnOrName, length: int) -> Column:
    """Return whether an array has exactly ``length`` elements and contains no nulls."""
    return array_size(array).eqNullSafe(length) & (
        array_size(array_compact(array)) == length
    )


def _cast_or_zero(element: Column, result_type: str) -> Column:
    return coalesce(element.cast(result_type), lit(0).cast(result_type))
