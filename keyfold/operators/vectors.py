"""Element-wise array sums across rows. Null elements are treated as 0 and still count towards the array length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from keyfold.columns import ColumnOrName, ColumnNames, as_column, get_top_level_columns
from keyfold.functions.aggregates import sum_arrays, sum_with_initial
from keyfold.operators.totals import assert_all_rows
from keyfold.plans.sizing import repartition_by_keys

# Number of array positions aggregated per row. This costs one hash lookup per block instead of one per element.
BLOCK_WIDTH = 16


def sum_vectors_by_key(
    df: DataFrame,
    keys: ColumnNames,
    vector: ColumnOrName,
    *,
    num_partitions: int | None = None
) -> DataFrame:
    """Return each key's non-null array count ``n`` and element-wise ``sums``, truncated to its shortest array.

    Arrays of any length are pre-aggregated in blocks before the shuffle. Only a key's final sums are collected.
    """
    key_columns = get_top_level_columns(keys)
    vectors = df.select(*key_columns, as_column(vector).alias("_vector")).filter(
        col("_vector").isNotNull()
    )
    block_starts = sequence(
        lit(0), greatest(size("_vector") - 1, lit(0)), lit(BLOCK_WIDTH)
    )
    sums = [
        sum_with_initial(get("_vector", col("_start") + offset))
        for offset in range(BLOCK_WIDTH)
    ]
    blocks = (
        vectors.withColumn("_start", explode(block_starts))
        .groupBy(*key_columns, "_start")
        .agg(
            count("*").alias("_n"),
            F.min(size("_vector")).alias("_length"),
            array(*sums).alias("_sums"),
        )
    )
    # Every array, even an empty one, has a first block, so that block has the full count and the minimum length.
    all_sums = flatten(sort_array(collect_list(struct("_start", "_sums")))["_sums"])
    agg_exprs = [
        F.max("_n").alias("n"),
        F.slice(all_sums, 1, F.min("_length")).alias("sums"),
    ]
    return repartition_by_keys(
        blocks.groupBy(*key_columns).agg(*agg_exprs), num_partitions, keys
    )


def reduce_vectors(df: DataFrame, vector: ColumnOrName) -> DataFrame:
    """The ``total`` at each ``pos`` that all non-null arrays have. Fails if there is no array to add."""
    summed = assert_all_rows(
        sum_vectors_by_key(df, [], vector),
        col("n").isNotNull(),
        "There is no array to add",
    )
    return summed.select(posexplode("sums").alias("pos", "total"))


def fold_vectors(df: DataFrame, vector: ColumnOrName, width: int) -> DataFrame:
    """Return the ``total`` at each ``pos`` below ``width``, starting from zeros. Shorter arrays fail the job."""
    return df.agg(sum_arrays(vector, width).alias("sums")).select(
        posexplode("sums").alias("pos", "total")
    )


def fold_valid_vectors(df: DataFrame, vector: ColumnOrName, width: int) -> DataFrame:
    """Like `fold_vectors`, but skip arrays that are null or shorter than ``width`` and count them as ``n_rejected``."""
    valid_vector = when(array_size(vector) >= width, as_column(vector))
    folded = df.agg(
        sum_arrays(valid_vector, width).alias("sums"),
        count_if(valid_vector.isNull()).alias("n_rejected"),
    )
    return folded.select(posexplode("sums").alias("pos", "total"), "n_rejected")
