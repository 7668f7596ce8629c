"""Global aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keyfold.operators import sets, totals
from keyfold.sources.tables import INT_TABLES, INTS_A


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts the rows across the three integer tables, including duplicates."""
    return totals.count_rows(
        sets.union_all(*[table.read(spark, data_dir) for table in INT_TABLES])
    )


COUNT_ROWS_SQL = "SELECT count(*) AS n FROM (FROM ints_a UNION ALL FROM ints_b UNION ALL FROM ints_c)"


def reduce_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums the values in ``ints_a``. Fails if the table is empty."""
    return totals.reduce_values(INTS_A.read(spark, data_dir), "v")


REDUCE_SUM_SQL = "SELECT sum(v)::BIGINT AS total FROM ints_a"


def fold_neutral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds ``ints_a`` and an empty input with initial value 0. Unlike reduce, fold always returns a result."""
    values = INTS_A.read(spark, data_dir)
    inputs = {"all": values, "empty": values.filter(lit(False))}
    return sets.union_all(
        *[
            totals.fold(df, "v").select(lit(kind).alias("kind"), "total")
            for kind, df in inputs.items()
        ]
    )


FOLD_NEUTRAL_SQL = """
SELECT 'all' AS kind, coalesce(sum(v), 0)::BIGINT AS total FROM ints_a
UNION ALL
SELECT 'empty', coalesce(sum(v), 0)::BIGINT FROM ints_a WHERE false
"""


def fold_seeded(
    spark: SparkSession, data_dir: str, start: int = 5, slices: int = 3
) -> DataFrame:
    """Folds ``ints_a`` in slices, using ``start`` as the initial value for each slice and for the final merge."""
    return totals.fold(INTS_A.read(spark, data_dir), "v", start, slices)


FOLD_SEEDED_SQL = (
    "SELECT (coalesce(sum(v), 0) + 5 * 3 + 5)::BIGINT AS total FROM ints_a"
)


def aggregate_sum_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the sum and maximum of ``ints_a`` in one pass, both initialized to 0."""
    return totals.aggregate_sum_max(INTS_A.read(spark, data_dir), "v")


AGGREGATE_SUM_MAX_SQL = "SELECT coalesce(sum(v), 0)::BIGINT AS total, greatest(max(v), 0) AS largest FROM ints_a"
