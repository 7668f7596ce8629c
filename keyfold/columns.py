"""Helpers for normalizing column arguments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

ColumnOrName = Column | str
ColumnNames = str | Sequence[str]


def as_column(column: ColumnOrName) -> Column:
    """Convert a name to a Column using Spark's rules, so ``"person.age"`` is a nested field."""
    return col(column) if isinstance(column, str) else column


def as_column_names(names: ColumnNames) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def get_top_level_columns(names: ColumnNames) -> list[Column]:
    """Return top-level columns by exact name, quoted so that dots are treated literally."""
    return [col("`" + name.replace("`", "``") + "`") for name in as_column_names(names)]


def is_integer(df: DataFrame, column: ColumnOrName) -> bool:
    """Return whether a column or expression of ``df`` has an integer type."""
    return isinstance(df.select(column).schema[0].dataType, IntegralType)


def get_non_key_columns(df: DataFrame, keys: ColumnNames) -> list[str]:
    """Return the column names of ``df`` that are not in ``keys``."""
    return [name for name in df.columns if name not in as_column_names(keys)]
