"""Single-pass approximate aggregations using fixed-size, mergeable sketches.

Whole-table sketches are merged in two stages, so no task receives a sketch from every input partition.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from keyfold.columns import ColumnOrName, ColumnNames, as_column
from keyfold.operators.sets import union_all
from keyfold.plans.sizing import repartition_by_keys
from keyfold.plans.skew import HASH, hash_prefixed_keys

MERGE_GROUPS = 256
# Sketch sizes and their expected errors.
HLL_BITS = 12  # standard error of 1.6% per key
THETA_BITS = 14  # standard error of 0.8% per dataset
QUANTILE_SKETCH_SIZE = 16384  # rank error of 0.03% at 99% confidence


def approx_distinct_by_key(
    df: DataFrame,
    keys: ColumnNames,
    value: ColumnOrName,
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return each key's row count ``n`` and approximate count of distinct non-null values, ``est_distinct``.

    HyperLogLog sketches start as short exact lists, so the many low-cardinality keys stay cheap.
    """
    estimate = hll_sketch_estimate(hll_sketch_agg(_fingerprint(value), HLL_BITS))
    estimates = df.groupBy(*hash_prefixed_keys(keys)).agg(
        count("*").alias("n"), estimate.alias("est_distinct")
    )
    return repartition_by_keys(estimates.drop(HASH), num_partitions, keys)


def approx_overlap(datasets: Mapping[str, DataFrame], value: ColumnOrName) -> DataFrame:
    """Estimate distinct counts and union and intersection sizes of the non-null values for each pair of datasets."""
    item = _fingerprint(value).alias("item")
    tagged = union_all(
        *[
            df.select(lit(side).alias("side"), item)
            for side, df in enumerate(datasets.values())
        ]
    )
    partial_sketches = _aggregate_by_merge_group(
        tagged, ["side"], theta_sketch_agg("item", THETA_BITS).alias("sketch")
    )
    sketches = {
        name: theta_union_agg(when(col("side") == side, col("sketch")), THETA_BITS)
        for side, name in enumerate(datasets)
    }
    pairs = [
        struct(
            lit(left).alias("left_name"),
            lit(right).alias("right_name"),
            theta_sketch_estimate(sketches[left]).alias("est_left"),
            theta_sketch_estimate(sketches[right]).alias("est_right"),
            theta_sketch_estimate(
                theta_union(sketches[left], sketches[right], THETA_BITS)
            ).alias("est_union"),
            theta_sketch_estimate(
                theta_intersection(sketches[left], sketches[right])
            ).alias("est_shared"),
        )
        for left, right in combinations(datasets, 2)
    ]
    return partial_sketches.agg(array(*pairs).alias("pairs")).select(inline("pairs"))


def approx_heavy_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return the heavy hitters (keys with at least ``share`` of all rows) and their estimated counts ``est_rows``.

    There are no false negatives. The error is at most ``share / 10``, so keys within that margin may be false positives.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    max_error = share / 10
    # A frequent-items sketch that tracks m keys overestimates by at most 3.5 / m of all rows, and never underestimates.
    max_items_tracked = lit(math.ceil(3.5 / max_error))
    sketch = call_function("approx_top_k_accumulate", col(key), max_items_tracked)
    partial_sketches = _aggregate_by_merge_group(
        df, [], sketch.alias("sketch"), count("*").alias("rows")
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    summary = partial_sketches.groupBy(lit(True)).agg(
        merged_sketch.alias("sketch"), F.sum("rows").alias("rows")
    )
    frequent_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(1 / (share - max_error)))
    )
    heavy_hitters = summary.select(inline(frequent_items), "rows").filter(
        col("count") / col("rows") >= share
    )
    return heavy_hitters.select(col("item").alias(key), col("count").alias("est_rows"))


def approx_percentiles(
    df: DataFrame, value: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each percentile ``pct`` of an integer column's non-null values. Empty if there are no such values."""
    values = df.select(value).filter(col(value).isNotNull())
    partial_sketches = _aggregate_by_merge_group(
        values, [], kll_sketch_agg_bigint(value, QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    # Group by a constant so that an empty input produces no rows instead of an empty sketch.
    summary = partial_sketches.groupBy(lit(True)).agg(
        kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    rows = summary.select(
        inline(arrays_zip(lit(list(percentiles)), quantiles)).alias("pct", "found")
    )
    return rows.select("pct", col("found").cast(values.schema[0].dataType).alias(value))


def _fingerprint(value: ColumnOrName) -> Column:
    """Hash non-null values so a sketch can count any type, including empty strings, which it would otherwise skip."""
    value = as_column(value)
    return when(value.isNotNull(), xxhash64(value))


def _aggregate_by_merge_group(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    return (
        df.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("_group", *keys)
        .agg(*aggregates)
    )
