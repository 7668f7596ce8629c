"""Hot key detection and salting for skewed data.

Hot keys are identified by hash, so the lookup table stays small regardless of key length. It only affects
partitioning: missed keys, overestimates and hash collisions do not change the result.
"""

import operator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from keyfold.columns import ColumnNames, as_column_names, get_top_level_columns
from keyfold.plans.sizing import shuffle_partitions

SAMPLES_PER_PARTITION = 64
MAX_SAMPLES = 2_000_000
# A key is hot once it reaches 1/4 of an average shuffle partition. Each salt bucket holds about 1/16 of a partition.
SAMPLES_PER_HOT_KEY = 16
SAMPLES_PER_PIECE = 4

HASH = "_hash"
HOT_HASH = "_hot_hash"
LEFT_PIECES = "_left_pieces"
RIGHT_PIECES = "_right_pieces"
CELL = "_cell"


def deterministic_salt(df: DataFrame) -> Column:
    """Return a per-row salt for distributing a key's rows across partitions.

    Unlike ``rand()`` it is stable across task retries, so a retry neither drops nor duplicates rows. The hash
    includes the input partition ID so that duplicate rows are distributed too.
    """
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(spark_partition_id(), *get_top_level_columns(hashable_columns))


def hash_prefixed_keys(keys: ColumnNames) -> list[Column]:
    """Return the key columns prefixed with their ``HASH``, for use in a window or sort-based aggregate.

    Spark sorts on an eight-byte prefix of the first column and compares full rows only when prefixes tie. String
    keys often share a prefix; their hashes do not.
    """
    keys = get_top_level_columns(keys)
    return [xxhash64(*keys).alias(HASH), *keys] if keys else []


def collated_keys(df: DataFrame, keys: ColumnNames) -> list[str]:
    """Return the key columns that contain collated strings, which can compare equal despite different bytes."""
    return [
        name
        for name, dtype in df.select(*get_top_level_columns(keys)).dtypes
        if " collate " in dtype
    ]


def key_hash(df: DataFrame, keys: ColumnNames) -> Column:
    """Hash the key columns, excluding `collated_keys` so that equal keys always have the same hash."""
    collated = collated_keys(df, keys)
    return xxhash64(
        *get_top_level_columns(
            [key for key in as_column_names(keys) if key not in collated]
        )
        or [lit(0)]
    )


def with_common_key_types(
    left: DataFrame, right: DataFrame, keys: ColumnNames
) -> tuple[DataFrame, DataFrame]:
    """Widen the key columns of both inputs to common types so that equal keys have the same hash."""
    columns = get_top_level_columns(keys)
    types = [
        [field.dataType for field in df.select(*columns).schema] for df in (left, right)
    ]
    if types[0] == types[1]:
        return left, right
    schema = left.select(
        *[coalesce(lit(None).cast(a), lit(None).cast(b)) for a, b in zip(*types)]
    ).schema
    casts = {
        key: column.cast(field.dataType)
        for key, column, field in zip(as_column_names(keys), columns, schema)
    }
    return left.withColumns(casts), right.withColumns(casts)


def sample_hot_keys(df: DataFrame, keys: ColumnNames, agg_expr: Column) -> pa.Table:
    """Return the ``HOT_HASH`` of each hot key in ``df``, with ``agg_expr`` evaluated over its sampled rows.

    The sample size depends only on the shuffle partition count, and yields at most about four hot keys per partition.
    """
    sample_size = min(
        SAMPLES_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_SAMPLES
    )
    sample = df.sample(fraction=min(1.0, sample_size / max(df.count(), 1)), seed=0)
    key_stats = sample.groupBy(key_hash(df, keys).alias(HOT_HASH)).agg(
        count("*").alias("_hits"), agg_expr
    )
    return key_stats.filter(col("_hits") >= SAMPLES_PER_HOT_KEY).drop("_hits").toArrow()


def find_hot_keys(df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return the hot keys of a join's left input, with each key's salt bucket count in ``LEFT_PIECES``.

    The result is collected eagerly, so both sides of a join see the same hot keys.
    """
    num_buckets = ceil(count("*") / SAMPLES_PER_PIECE).alias(LEFT_PIECES)
    return df.sparkSession.createDataFrame(sample_hot_keys(df, keys, num_buckets))


def plan_salt_grids(
    left: DataFrame, right: DataFrame, keys: ColumnNames, num_partitions: int
) -> DataFrame:
    """Return a join's hot keys, with each side's salt bucket count in ``LEFT_PIECES`` and ``RIGHT_PIECES``.

    A key's cost is its input rows on both sides plus its output rows. A key can dominate the output yet be too rare
    to sample, so all key hashes are counted. As in `find_hot_keys`, the result is small and collected eagerly.
    """
    sides = [
        df.select(key_hash(df, keys), lit(n)).toDF(HOT_HASH, "side")
        for n, df in enumerate([left, right])
    ]
    counts = [
        count_if(col("side") == side).cast("double").alias(name)
        for side, name in enumerate("mn")
    ]
    m, n, cost = col("m"), col("n"), col("work")
    key_costs = (
        sides[0]
        .union(sides[1])
        .groupBy(HOT_HASH)
        .agg(*counts)
        .withColumn("work", m + n + m * n)
    )
    scaled_cost = (
        cost
        / key_costs.agg(F.sum("work")).scalar()
        * (SAMPLES_PER_PARTITION * num_partitions)
    )
    num_cells = ceil(scaled_cost / SAMPLES_PER_PIECE)
    # Square cells minimize row replication.
    grid_rows = greatest(
        least(ceil(sqrt(num_cells * m / greatest(n, lit(1)))), num_cells), lit(1)
    )
    hot_keys = key_costs.filter(
        (scaled_cost >= SAMPLES_PER_HOT_KEY) & (cost >= SAMPLES_PER_HOT_KEY)
    )
    grids = hot_keys.select(
        HOT_HASH,
        grid_rows.alias(LEFT_PIECES),
        ceil(num_cells / grid_rows).alias(RIGHT_PIECES),
    )
    return left.sparkSession.createDataFrame(grids.toArrow())


def same_key(left: ColumnNames, right: ColumnNames) -> Column:
    """Build a null-safe equi-join condition."""
    pairs = zip(get_top_level_columns(left), get_top_level_columns(right), strict=True)
    return reduce(operator.and_, (a.eqNullSafe(b) for a, b in pairs))


def with_keys_renamed(df: DataFrame, keys: ColumnNames) -> tuple[DataFrame, list[str]]:
    """Rename the key columns to internal names to avoid ambiguous references, even in a self-join."""
    renames = {key: f"_key_{index}" for index, key in enumerate(as_column_names(keys))}
    return df.withColumnsRenamed(renames), list(renames.values())


def mark_hot_keys(df: DataFrame, hot: DataFrame, keys: ColumnNames) -> DataFrame:
    """Add the non-hash columns of the small hot key table ``hot`` to ``df``, broadcasting it to avoid a shuffle."""
    return df.join(broadcast(hot), key_hash(df, keys) == col(HOT_HASH), "left").drop(
        HOT_HASH
    )


def with_salt_cell(
    df: DataFrame,
    rows: Column,
    columns: Column,
    *,
    is_left: bool,
    pick: Column | None = None,
) -> DataFrame:
    """Assign records to a ``rows`` by ``columns`` salt grid, so that each left-right pair shares exactly one ``CELL``.

    A left record is assigned one grid row and replicated across all columns, and vice versa for a right record. Cells
    are numbered in row-major order. ``pick`` is the salt expression and defaults to `deterministic_salt`.
    """
    rows = rows.cast("long")
    columns = columns.cast("long")
    buckets, replicas = (rows, columns) if is_left else (columns, rows)
    df = df.withColumn(
        "_pick",
        when(
            buckets > 1, pmod(deterministic_salt(df) if pick is None else pick, buckets)
        ).otherwise(0),
    )
    df = df.withColumn(
        "_copy", explode_outer(when(replicas > 1, sequence(lit(0), replicas - 1)))
    )
    pick = col("_pick")
    replica_index = coalesce("_copy", lit(0))
    cell = pick * columns + replica_index if is_left else replica_index * columns + pick
    return df.withColumn(CELL, cell).drop("_pick", "_copy")


def salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    keys: ColumnNames,
    hot: DataFrame,
    default_buckets: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Salt the left input and replicate the right input for a join on ``keys`` and ``CELL``.

    Each key uses its salt bucket count from ``hot``, or ``default_buckets`` if it is not listed.
    """
    num_buckets = coalesce(LEFT_PIECES, lit(default_buckets))
    return (
        with_salt_cell(
            mark_hot_keys(left, hot, keys), num_buckets, lit(1), is_left=True
        ).drop(LEFT_PIECES),
        with_salt_cell(
            mark_hot_keys(right, hot, keys), num_buckets, lit(1), is_left=False
        ).drop(LEFT_PIECES),
    )
