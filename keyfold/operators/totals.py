"""Global aggregations that return a single row. Each task pre-aggregates, so only partial results are shuffled."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    assert_true,
    col,
    concat,
    count,
    explode,
    lit,
)

from keyfold.columns import ColumnOrName, as_column
from keyfold.functions.aggregates import sum_and_max

Reducer = Callable[[Column], Column]


def count_rows(df: DataFrame) -> DataFrame:
    """Return the row count as ``n``."""
    return df.agg(count("*").alias("n"))


def reduce_values(
    df: DataFrame, value: ColumnOrName, reducer: Reducer = F.sum
) -> DataFrame:
    """Reduce all values to a single ``total``. Empty input fails the job because there is no initial value."""
    reduced = df.agg(
        reducer(as_column(value)).alias("total"), count("*").alias("_rows")
    )
    return assert_all_rows(
        reduced, col("_rows") > 0, "Cannot reduce an empty collection"
    ).drop("_rows")


def fold(
    df: DataFrame,
    value: ColumnOrName,
    initial: int = 0,
    num_slices: int | None = None,
    *,
    reducer: Reducer = F.sum,
) -> DataFrame:
    """Reduce all values together with ``initial``, returning a ``total`` even for empty input.

    With ``num_slices``, ``initial`` is applied once per slice, including empty slices, and once more in the final
    merge. ``reducer`` must be an associative and commutative aggregate, such as sum, product or max. The result is
    therefore independent of how rows are assigned to slices, so the input is never physically split.
    """
    if num_slices is not None and num_slices < 1:
        raise ValueError(f"slices must be at least 1, not {num_slices}")
    reduced = df.agg(reducer(as_column(value)).alias("_value"))
    operands = concat(
        array("_value"), array_repeat(lit(initial), 1 + (num_slices or 0))
    )
    return reduced.select(explode(operands).alias("_value")).agg(
        reducer(col("_value")).alias("total")
    )


def aggregate_sum_max(
    df: DataFrame, value: ColumnOrName, lower_bound: int | None = 0
) -> DataFrame:
    """Compute ``total`` and ``largest`` in one pass. ``largest`` is at least ``lower_bound``, unless that is None."""
    return df.agg(*sum_and_max(value, lower_bound))


def assert_all_rows(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Fail the job unless every row satisfies ``condition``. Uses a filter so column pruning cannot drop the check."""
    return df.filter(assert_true(condition, message).isNull())
