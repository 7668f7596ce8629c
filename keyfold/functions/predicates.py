"""Parameterized filter predicates."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit

from keyfold.columns import ColumnOrName, as_column

# Used when a filter does not specify a threshold.
DEFAULT_THRESHOLD = 10


@dataclass(frozen=True)
class BelowThreshold:
    """Match values strictly below a threshold, as in ``df.where(BelowThreshold(25)("v"))``. Nulls never match.

    The threshold is a literal in the query plan, so no Python object is sent to executors and the filter is pushed
    down to the file scan.
    """

    threshold: int | float = DEFAULT_THRESHOLD

    def __call__(self, value: ColumnOrName) -> Column:
        return as_column(value) < lit(self.threshold)
