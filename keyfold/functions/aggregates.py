"""Aggregate expressions shared by whole-table, keyed and streaming jobs.

Integer sums are 64-bit regardless of the input type, and ignore nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    count,
    format_string,
    get,
    greatest,
    lit,
    raise_error,
    size,
    stddev_pop,
    try_divide,
    when,
)

from keyfold.columns import ColumnOrName, as_column


def sum_with_initial(value: ColumnOrName, initial: int = 0) -> Column:
    """Return ``initial`` plus the sum of the values. Unlike ``sum``, the result is never null."""
    return coalesce(F.sum(value), lit(0)) + lit(initial)


def max_with_initial(value: ColumnOrName, initial: int | None = 0) -> Column:
    """Return the maximum of ``initial`` and the values. With the default, all-negative input returns 0."""
    return greatest(F.max(value), lit(initial))


def sum_and_count(value: ColumnOrName) -> list[Column]:
    """Return the sum ``total`` (null if there are no non-null values) and the row count ``n`` (including nulls)."""
    return [F.sum(value).alias("total"), count("*").alias("n")]


def sum_and_max(value: ColumnOrName, initial_max: int | None = 0) -> list[Column]:
    """Return the sum ``total``, starting from 0, and the maximum ``largest``, starting from ``initial_max``."""
    return [
        sum_with_initial(value).alias("total"),
        max_with_initial(value, initial_max).alias("largest"),
    ]


def summary_statistics(value: ColumnOrName) -> list[Column]:
    """Return ``n``, ``n_values``, ``smallest``, ``largest``, ``mean`` and the population ``stddev``."""
    min_value, max_value = F.min(value), F.max(value)
    return [
        count("*").alias("n"),
        count(value).alias("n_values"),
        min_value.alias("smallest"),
        max_value.alias("largest"),
        try_divide(F.sum(value), count(value)).alias("mean"),
        # Merging partial moments can introduce floating-point error even when the variance is zero.
        when(min_value == max_value, 0.0).otherwise(stddev_pop(value)).alias("stddev"),
    ]


def sum_arrays(array: ColumnOrName, length: int) -> Column:
    """Sum arrays element-wise across rows, starting from an array of ``length`` zeros.

    Extra elements and null arrays are ignored. An array with fewer than ``length`` elements fails the job.
    """
    array = as_column(array)
    error_message = format_string(
        f"Cannot fold an array of %d elements into {length}", size(array)
    )

    def get_element(index: int) -> Column:
        return when(array_size(array) < length, raise_error(error_message)).otherwise(
            get(array, index)
        )

    return F.array(*[sum_with_initial(get_element(index)) for index in range(length)])
