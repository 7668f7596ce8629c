"""Queries that run user-defined Python functions. They also serve as examples of how to write them."""

from functools import partial

import pandas as pd
from pandas.api.typing import DataFrameGroupBy, SeriesGroupBy
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from keyfold.functions.records import PERSON_DEFAULTS
from keyfold.functions.user import user_function
from keyfold.operators.combiners import BatchCombiner, rollup_with
from keyfold.operators.folds import BinaryOperation, fold_by_key_with, fold_with
from keyfold.operators.ordering import sort_by, with_position
from keyfold.sources.tables import INT_PAIRS, INTS_B, PEOPLE

# A prime small enough for the product of two remainders to fit in 64 bits.
MODULUS = 1_000_000_007


def udf_scalar(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Filter to values below ``threshold`` and compute their distance from it, using UDFs that close over it."""
    is_below_udf = user_function(
        lambda values: values < threshold, "boolean", vectorized=True
    )
    gap_udf = user_function(
        lambda values: threshold - values.astype("int64"), "bigint", vectorized=True
    )
    return (
        INTS_B.read(spark, data_dir)
        .where(is_below_udf("v"))
        .withColumn("gap", gap_udf("v"))
    )


UDF_SCALAR_SQL = "SELECT row_id, v, 10 - v::BIGINT AS gap FROM ints_b WHERE v < 10"


def udf_with_nulls(
    spark: SparkSession, data_dir: str, age_limit: int = 10
) -> DataFrame:
    """Return people with a null name or an age below ``age_limit``, youngest first, using null-aware UDFs."""
    default_age = PERSON_DEFAULTS["age"]

    def fill_age(names: pd.Series, ages: pd.Series) -> pd.Series:
        return ages.fillna(default_age)

    def matches_filter(names: pd.Series, ages: pd.Series) -> pd.Series:
        return names.isna() | (fill_age(names, ages) < age_limit)

    def format_person(names: pd.Series, ages: pd.Series) -> pd.Series:
        return (
            "Person("
            + names.fillna("null")
            + ","
            + fill_age(names, ages).astype(names.dtype)
            + ")"
        )

    null_aware_udf = partial(user_function, vectorized=True, skip_nulls=False)
    columns = ("name", "age")
    filtered = PEOPLE.read(spark, data_dir).where(
        null_aware_udf(matches_filter, "boolean")(*columns)
    )
    ordered = sort_by(
        filtered.withColumn("sort_key", null_aware_udf(fill_age, "int")(*columns)),
        "sort_key",
        "person_id",
    )
    return with_position(ordered).select(
        "pos",
        "person_id",
        null_aware_udf(format_person, "string")(*columns).alias("line"),
    )


UDF_WITH_NULLS_SQL = """
SELECT row_number() OVER (ORDER BY age, person_id) AS pos, person_id,
       'Person(' || coalesce(name, 'null') || ',' || age || ')' AS line
FROM (SELECT person_id, name, coalesce(age, 0) AS age FROM people) WHERE name IS NULL OR age < 10
"""


def fold_with_operation(
    spark: SparkSession,
    data_dir: str,
    initial: int = 5,
    key_slices: int = 4,
    table_slices: int = 3,
) -> DataFrame:
    """Compute the product of the values modulo a prime, per key and globally. Nulls and zeros are treated as 1.

    Rows are sliced in arrival order, and ``initial`` is applied once for each slice that contains the key. For the
    global product it is applied once per slice and once more in the final merge.
    """
    pairs = INT_PAIRS.read(spark, data_dir)
    factor = when(col("v") != 0, col("v")).otherwise(1)
    multiply = BinaryOperation("bigint", lambda a, b: a * b % MODULUS, vectorized=True)
    initial = initial % MODULUS
    by_key = fold_by_key_with(
        pairs, "k", factor, initial, multiply, slices=key_slices, order="pair_id"
    )
    overall = fold_with(pairs, factor, initial, multiply, table_slices).withColumn(
        "scope", lit("table")
    )
    combined = by_key.withColumn("scope", lit("key")).unionByName(
        overall, allowMissingColumns=True
    )
    return combined.select("scope", "k", col("total").alias("product"))


FOLD_WITH_OPERATION_SQL = """
WITH numbered AS (
    SELECT k, coalesce(nullif(v, 0), 1)::BIGINT AS factor, row_number() OVER (ORDER BY pair_id) - 1 AS idx,
           count(*) OVER () AS n
    FROM int_pairs
),
factors AS (
    SELECT 'key' AS scope, k, factor FROM numbered
    UNION ALL SELECT 'key', k, 5 FROM numbered GROUP BY k, idx >= n // 4, idx >= 2 * n // 4, idx >= 3 * n // 4
    UNION ALL SELECT 'table', NULL, factor FROM numbered
    UNION ALL SELECT 'table', NULL, 5 FROM range(4)
)
SELECT scope, k, list_reduce(list(factor), lambda a, b: (a * b % 1000000007 + 1000000007) % 1000000007) AS product
FROM factors GROUP BY scope, k
"""


def udaf_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, count and maximum per key and globally with a user-defined aggregate."""
    zeros = {"total": 0, "n": 0, "largest": 0}
    combiner = BatchCombiner(
        "struct<total:bigint,n:bigint,largest:int>",
        _aggregate_values,
        _merge_states,
        zeros.copy,
    )
    states = rollup_with(
        INT_PAIRS.read(spark, data_dir), "k", col("v").cast("long"), combiner
    )
    return states.select(
        when(col("is_total"), "table").otherwise("key").alias("scope"), "k", "state.*"
    )


UDAF_COMBINER_SQL = """
SELECT if(grouping(k) = 1, 'table', 'key') AS scope, k, coalesce(sum(v), 0)::BIGINT AS total, count(*) AS n,
       greatest(max(v), 0) AS largest
FROM int_pairs GROUP BY ROLLUP (k)
"""


def _aggregate_values(values: SeriesGroupBy) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "total": values.sum(),
            "n": values.size(),
            "largest": values.max().fillna(0).clip(lower=0),
        }
    )


def _merge_states(states: DataFrameGroupBy) -> pd.DataFrame:
    return states.agg({"total": "sum", "n": "sum", "largest": "max"})
