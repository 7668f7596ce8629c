"""Set and multiset operations on whole rows. Columns are matched by name, and comparisons are null-safe."""

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from keyfold.columns import ColumnNames, get_top_level_columns
from keyfold.operators.joins import subtract_by_key
from keyfold.plans.sizing import repartition_by_keys


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Does not shuffle."""
    return reduce(DataFrame.unionByName, dfs)


def distinct(df: DataFrame, *, num_partitions: int | None = None) -> DataFrame:
    """Remove duplicate rows."""
    return repartition_by_keys(df.distinct(), num_partitions, df.columns)


def subtract(df: DataFrame, other: DataFrame) -> DataFrame:
    """Remove every row that appears in ``other``, preserving duplicates among the remaining rows.

    ``[1, 1, 2, 2]`` minus ``[2]`` is ``[1, 1]``. SQL's EXCEPT would give ``[1]`` and EXCEPT ALL ``[1, 1, 2]``.
    """
    return subtract_by_key(df, other, df.columns)


def count_occurrences(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count each distinct row's occurrences per dataset, in columns named after the datasets.

    Uses a single aggregation over the union, which avoids a join and pre-aggregates frequent rows before the shuffle.
    """
    tagged = union_all(
        *[
            df.withColumn("_side", lit(side))
            for side, df in enumerate(datasets.values())
        ]
    )
    counts = [
        count_if(col("_side") == side).alias(name) for side, name in enumerate(datasets)
    ]
    return tagged.groupBy(*get_top_level_columns(tagged.columns[:-1])).agg(*counts)


def intersect(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows that appear in both DataFrames."""
    counts = count_occurrences({"_first": left, "_second": right})
    return counts.filter((col("_first") > 0) & (col("_second") > 0)).drop(
        "_first", "_second"
    )


def reconcile(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return rows whose counts ``n_a`` and ``n_b`` differ, with ``surplus = n_a - n_b``. Empty for equal multisets."""
    counts = count_occurrences({"n_a": a, "n_b": b})
    return counts.withColumn("surplus", col("n_a") - col("n_b")).filter(
        col("surplus") != 0
    )


def coverage(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct row count ``n`` for each combination of datasets (each region of their Venn diagram)."""
    membership_flags = [
        (count > 0).alias(name)
        for name, count in zip(datasets, get_top_level_columns(list(datasets)))
    ]
    return (
        count_occurrences(datasets)
        .groupBy(*membership_flags)
        .agg(F.count("*").alias("n"))
    )


def compute_pairwise_overlap(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute distinct counts, intersection and union sizes, and Jaccard similarity for all dataset pairs in one pass."""
    counts = count_occurrences(
        {f"_in_{side}": df for side, df in enumerate(datasets.values())}
    )
    membership_flags = {
        name: col(f"_in_{side}") > 0 for side, name in enumerate(datasets)
    }
    pairs = [
        struct(
            lit(left).alias("left_name"),
            lit(right).alias("right_name"),
            count_if(membership_flags[left]).alias("n_left"),
            count_if(membership_flags[right]).alias("n_right"),
            count_if(membership_flags[left] & membership_flags[right]).alias(
                "n_shared"
            ),
            count_if(membership_flags[left] | membership_flags[right]).alias("n_union"),
        )
        for left, right in combinations(datasets, 2)
    ]
    sizes = counts.agg(array(*pairs).alias("pairs")).select(inline("pairs"))
    return sizes.withColumn("jaccard", try_divide("n_shared", "n_union"))


def compute_join_sizes(
    left: DataFrame, right: DataFrame, keys: ColumnNames
) -> DataFrame:
    """Compute per-key row counts for both inputs and for their inner and full joins, without running either join."""
    keys = get_top_level_columns(keys)
    counts = count_occurrences(
        {"n_left": left.select(*keys), "n_right": right.select(*keys)}
    )
    inner_rows = col("n_left") * col("n_right")
    full_rows = when(inner_rows > 0, inner_rows).otherwise(
        col("n_left") + col("n_right")
    )
    return counts.withColumns({"inner_rows": inner_rows, "full_rows": full_rows})
