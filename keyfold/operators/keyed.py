"""Reducing the values of each key.

Everything here reduces within each input partition before it shuffles, so a hot key sends only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    bit_count,
    bit_or,
    call_function,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
)

from keyfold.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_column_names,
    get_top_level_columns,
    is_integer,
)
from keyfold.functions.aggregates import (
    summary_statistics,
    sum_and_count,
    sum_with_initial,
)
from keyfold.functions.numbers import floor_div
from keyfold.operators.joins import lookup
from keyfold.operators.scans import assign_slices
from keyfold.operators.totals import Reducer
from keyfold.plans.sizing import repartition_by_keys, shuffle_partitions
from keyfold.plans.skew import hash_prefixed_keys, deterministic_salt
from keyfold.plans.staging import materialize_aggregate


def aggregate_by_key(
    df: DataFrame,
    keys: ColumnNames,
    *aggregates: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute the given aggregates for each key, optionally repartitioning the result into ``num_partitions``."""
    return repartition_by_keys(
        df.groupBy(*get_top_level_columns(keys)).agg(*aggregates), num_partitions, keys
    )


def reduce_by_key(
    df: DataFrame,
    keys: ColumnNames,
    value: ColumnOrName,
    reducer: Reducer = F.sum,
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Reduce each key's values to a single ``total``, which is null if all values are null."""
    return aggregate_by_key(
        df,
        keys,
        reducer(as_column(value)).alias("total"),
        num_partitions=num_partitions,
    )


def combine_by_key(
    df: DataFrame,
    keys: ColumnNames,
    value: ColumnOrName,
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the sum ``total`` and row count ``n`` for each key."""
    return aggregate_by_key(
        df, keys, *sum_and_count(value), num_partitions=num_partitions
    )


def fold_by_key(
    df: DataFrame,
    keys: ColumnNames,
    value: ColumnOrName,
    initial_value: int = 0,
    *,
    reducer: Reducer = F.sum,
    slices: int = 1,
    order: ColumnOrName | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Fold each key's values, applying ``initial_value`` once per slice that contains the key.

    Slices are contiguous, near-equal ranges of the input sorted by ``order``. Unlike physical partitions, they depend
    only on the data, so ``total`` is the same under any partitioning. See `totals.fold` for details on ``reducer``.
    """
    rows = df.select(
        *get_top_level_columns(keys),
        as_column(value).alias("_value"),
        lit(0).alias("_slice"),
    )
    if slices != 1:
        if order is None:
            raise ValueError("Folding in slices needs the order of the collection")
        rows = df.select(
            *get_top_level_columns(keys),
            as_column(value).alias("_value"),
            as_column(order).alias("_order"),
        )
        rows = assign_slices(rows, "_order", slices, "_slice")
    if reducer is not F.sum:
        slice_totals = rows.groupBy(*get_top_level_columns(keys), "_slice").agg(
            reducer(col("_value")).alias("_value")
        )
        with_initial = slice_totals.withColumn(
            "_value", explode(F.array("_value", lit(initial_value)))
        )
        return reduce_by_key(
            with_initial, keys, "_value", reducer, num_partitions=num_partitions
        )
    if slices <= 64:
        # A bitmask with one bit per slice avoids the second shuffle of a distinct count.
        slice_count = bit_count(
            bit_or(call_function("shiftleft", lit(1).cast("long"), col("_slice")))
        )
    else:
        slice_count = count_distinct("_slice")
    total = sum_with_initial("_value") + slice_count.cast("long") * initial_value
    return aggregate_by_key(
        rows, keys, total.alias("total"), num_partitions=num_partitions
    )


def count_by_value(df: DataFrame, *, num_partitions: int | None = None) -> DataFrame:
    """Return each distinct row with its occurrence count ``n``."""
    return aggregate_by_key(
        df, df.columns, F.count("*").alias("n"), num_partitions=num_partitions
    )


def count_elements(
    df: DataFrame, array: ColumnOrName, *, num_partitions: int | None = None
) -> DataFrame:
    """Count the occurrences (``n``) of each distinct array ``element`` and the rows that contain it (``n_rows``).

    Arrays are deduplicated within each row, so the row count needs neither row ids nor a second shuffle.
    """
    arrays = df.select(as_column(array).alias("_all"))
    array_variants = arrays.select(
        posexplode(F.array("_all", array_distinct("_all"))).alias("_form", "_elements")
    )
    elements = array_variants.select("_form", explode("_elements").alias("element"))
    counts = [
        count_if(col("_form") == index).alias(name)
        for index, name in enumerate(["n", "n_rows"])
    ]
    return aggregate_by_key(elements, "element", *counts, num_partitions=num_partitions)


def key_statistics(
    df: DataFrame,
    keys: ColumnNames,
    value: ColumnOrName,
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute summary statistics (counts, min, max, mean and dispersion) of each key's values."""
    return aggregate_by_key(
        df, keys, *summary_statistics(value), num_partitions=num_partitions
    )


def distinct_count_by_key(
    df: DataFrame,
    keys: ColumnNames,
    value: ColumnOrName,
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return each key's exact count of distinct non-null values, ``n_distinct``. Spark shuffles by key and value first."""
    return aggregate_by_key(
        df,
        keys,
        count_distinct(value).alias("n_distinct"),
        num_partitions=num_partitions,
    )


def first_by_key(
    df: DataFrame,
    keys: ColumnNames,
    order: Sequence[Column],
    limit: int = 1,
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with their 1-based row number in ``place``."""

    def limit_per_group(rows: DataFrame, group_keys: ColumnNames) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*hash_prefixed_keys(group_keys)).orderBy(*order)
        )
        return rows.withColumn("place", row_number).filter(col("place") <= limit)

    spark = df.sparkSession
    # Spark applies the group limit before the shuffle only up to this threshold. Above it, prune with a salted pass.
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salted = df.withColumn(
            "_salt", pmod(deterministic_salt(df), lit(shuffle_partitions(spark)))
        )
        df = limit_per_group(salted, [*as_column_names(keys), "_salt"]).drop(
            "_salt", "place"
        )
    return repartition_by_keys(limit_per_group(df, keys), num_partitions, keys)


def top_values_by_key(
    df: DataFrame,
    keys: ColumnNames,
    value: str,
    limit: int,
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the ``limit`` largest non-null values per key. Tied values each get their own ``place``."""
    values = df.select(*get_top_level_columns(keys), value).filter(
        col(value).isNotNull()
    )
    return first_by_key(
        values, keys, [desc(value)], limit, num_partitions=num_partitions
    )


def latest_by_key(
    df: DataFrame,
    keys: ColumnNames,
    *recency_columns: ColumnOrName,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the latest row per key, ordered by ``recency_columns``. Nulls are treated as oldest."""
    order = [as_column(column).desc_nulls_last() for column in recency_columns]
    return first_by_key(df, keys, order, num_partitions=num_partitions).drop("place")


def most_common_by_key(
    df: DataFrame, keys: ColumnNames, value: str, *, num_partitions: int | None = None
) -> DataFrame:
    """Return the most frequent non-null value per key with its count ``n``. Ties resolve to the smallest value."""
    counts = count_by_value(
        df.select(*get_top_level_columns(keys), value).filter(col(value).isNotNull())
    )
    return first_by_key(
        counts, keys, [desc("n"), asc(value)], num_partitions=num_partitions
    ).drop("place")


def group_size_histogram(df: DataFrame, keys: ColumnNames) -> DataFrame:
    """For each ``group_size``, return the number of keys (``n_keys``) and their fraction of all rows (``row_share``)."""
    sizes = aggregate_by_key(df, keys, F.count("*").alias("group_size"))
    histogram = sizes.groupBy("group_size").agg(F.count("*").alias("n_keys"))
    return histogram.withColumn(
        "row_share", col("group_size") * col("n_keys") / df.agg(F.count("*")).scalar()
    )


def filter_above_key_mean(
    df: DataFrame, keys: ColumnNames, value: ColumnOrName
) -> DataFrame:
    """Return the rows whose value is strictly greater than their key's mean, adding that mean as ``key_mean``.

    For large inputs, the means are computed eagerly.
    """
    value = as_column(value)
    rows = df.filter(value.isNotNull())
    total, count = F.sum(value), F.count("*")
    # An integer exceeds the mean if and only if it exceeds floor(mean). Using the floor avoids floating-point error.
    threshold = floor_div(total, count) if is_integer(df, value) else total / count
    means = aggregate_by_key(
        rows, keys, (total / count).alias("key_mean"), threshold.alias("_bar")
    )
    return (
        lookup(rows, materialize_aggregate(means), keys)
        .filter(value > col("_bar"))
        .drop("_bar")
    )
