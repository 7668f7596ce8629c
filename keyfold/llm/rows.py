"""Late materialization helpers: process documents as narrow tables and join the full rows back once at the end."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from keyfold.plans.sizing import estimated_bytes, shuffle_partitions

ROW_KEY = "row_key"
ROW = "row"
SALTS_PER_PARTITION = 4
# Spark reads up to about this many bytes of a file in a single task, even if other cores are idle.
_BYTES_PER_SMALL_TASK = 4 << 20
_SAMPLE_MARGIN = 50
_FILTER_SLOTS = 1 << 20


def row_key(*content_cols: str) -> Column:
    """Build a key from ``doc_id`` and a hash of ``content_cols`` that identifies rows despite null or duplicate IDs."""
    null_flags = [isnull(name) for name in content_cols]
    return struct(
        col("doc_id").alias("doc_id"),
        xxhash64(*content_cols, *null_flags).alias("content"),
    ).alias(ROW_KEY)


def join_source_rows(
    results: DataFrame, docs: DataFrame, *content_cols: str
) -> DataFrame:
    """Join ``results`` to ``docs`` on ``ROW_KEY``, adding the full source row as the ``ROW`` struct.

    Source rows with the same key are interchangeable, so they are deduplicated before the shuffle.
    """
    keyed = docs.select(row_key(*content_cols), struct("*").alias(ROW))
    return results.join(keyed.groupBy(ROW_KEY).agg(F.first(ROW).alias(ROW)), ROW_KEY)


def salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_hash: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with few rows per key, using salting to handle key skew in ``df``.

    The salt is derived from ``salt_hash``, which must be deterministic. Lookup rows are replicated only to the salts
    that occur with their key, so neither sampling nor a list of hot keys is needed.
    """
    salted = df.withColumn(
        "salt",
        pmod(salt_hash, lit(SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession))),
    )
    replicated = salted.select(*keys, "salt").distinct().join(lookup, keys)
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def bloom_prefilter(df: DataFrame, key_hash: Column, members: DataFrame) -> DataFrame:
    """Keep the rows whose 64-bit ``key_hash`` may be in the single column of ``members``, without shuffling ``df``.

    The members are broadcast as a Bloom filter of bounded size. There are no false negatives, but the false positive
    rate grows with the number of members.
    """
    return df.join(*_build_bloom_filter(key_hash, members), "semi")


def with_bloom_match(
    df: DataFrame, key_hash: Column, members: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether each row would pass `bloom_prefilter`."""
    return (
        df.join(*_build_bloom_filter(key_hash, members), "left")
        .withColumn(output_col, isnotnull("slot"))
        .drop("slot", "unset")
    )


def _build_bloom_filter(
    key_hash: Column, members: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter as a broadcast table, and the join condition that tests ``key_hash`` for membership."""

    def slot_index(value: Column) -> Column:
        return pmod(shiftright(value, 18), lit(_FILTER_SLOTS))

    def bitmask(value: Column) -> Column:
        positions = [
            shiftright(value, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
        ]
        first, second, third = [
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in positions
        ]
        return first.bitwiseOR(second).bitwiseOR(third)

    member = col(members.columns[0])
    slots = members.groupBy(slot_index(member).alias("slot")).agg(
        bitwise_not(bit_or(bitmask(member))).alias("unset")
    )
    might_contain = (slot_index(key_hash) == col("slot")) & (
        bitmask(key_hash).bitwiseAND(col("unset")) == 0
    )
    return broadcast(slots), might_contain


def bounded_sample(df: DataFrame, sample_hash: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest 64-bit ``sample_hash``. Triggers a count of ``df``.

    A plain top-k would send ``max_rows`` rows from every partition to one task, so a hash threshold is applied first.
    """
    fraction = min(1.0, (2 * max_rows + _SAMPLE_MARGIN) / max(df.count(), 1))
    return (
        df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, since processing text costs far more than reading it."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimated_bytes(df) < cores * _BYTES_PER_SMALL_TASK
        else df
    )
