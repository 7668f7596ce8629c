"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

Each text is keyed by a hash of its whitespace-normalized form. The directory maps the leading bits of a key to a
bucket, which covers a key range, and doubles whenever an overflowing bucket needs another bit to split on. One task
processes each bucket, chaining texts whose keys collide and identifying duplicates by byte comparison, so hash
collisions never affect the result.

Splitting cannot separate duplicates of the same text. A bucket skewed by duplicates is salted across several
sub-buckets (``lanes``), each processed by one task, and the head rows of those lanes are merged afterwards.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from keyfold.llm.rows import (
    ROW,
    ROW_KEY,
    repartition_small_input,
    row_key,
    salted_lookup,
    join_source_rows,
)
from keyfold.llm.text import collapse_whitespace
from keyfold.plans.sizing import shuffle_partitions
from keyfold.plans.staging import Staging
from keyfold.sources.writers import write_table

KEY_BITS = 63
# The directory is broadcast and capped at 2 ** MAX_DEPTH slots. Buckets that still overflow at that depth are salted.
MAX_DEPTH = 21
BUCKET_BYTES = 128 << 20
MIN_BUCKETS_PER_PARTITION = 4
# Per-row overhead counted toward the bucket size, in addition to the text.
ENTRY_BYTES = 64


@dataclass(frozen=True)
class TextIndex:
    """An extendible hash index over document texts, stored as two tables.

    ``directory`` has one row per ``slot``. ``entries`` has one row per indexed row, sorted within its bucket; ``link``
    is the text's position in its key's collision chain. Only a text's first row in each lane (the head row) stores
    the text itself.
    """

    directory: DataFrame
    entries: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        *,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ) -> "TextIndex":
        """Index ``docs`` (``doc_id``, ``text``) at a new path. Fewer ``key_bits`` only lengthen collision chains."""
        return _build_text_index(
            docs,
            lambda df, name: write_table(df, f"{path}/{name}"),
            bucket_bytes,
            key_bits,
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TextIndex":
        """Load an existing index from ``path``."""
        return cls(
            spark.read.parquet(f"{path}/directory"),
            spark.read.parquet(f"{path}/entries"),
        )

    def members(self) -> DataFrame:
        """Return every indexed row with its duplicate group; see `find_exact_duplicates`."""
        columns = [
            f"{ROW_KEY}.doc_id",
            "keep_id",
            "group_size",
            "kept",
            "text_sha256",
            ROW_KEY,
        ]
        unsalted_df = self.entries.filter(col("lanes") == 1).withColumn(
            "kept", col("is_head")
        )
        salted_df = self.entries.filter(col("lanes") > 1).drop(
            "keep_id", "group_size", "text"
        )
        salted_df = salted_df.join(
            self._merged_heads(), ["bucket", "lane", "key", "link"]
        )
        salted_df = salted_df.withColumn("kept", col("is_head") & col("leads"))
        return unsalted_df.select(*columns).unionByName(salted_df.select(*columns))

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return each input row's ``doc_id``, whether its text is indexed (``known``) and, if so, its ``keep_id``."""
        join_keys = ["bucket", "key", "text"]
        unsalted_heads = self.entries.filter(
            col("is_head") & (col("lanes") == 1)
        ).select(*join_keys, "keep_id")
        indexed_texts = unsalted_heads.unionByName(
            self._merged_heads().filter("leads").select(*join_keys, "keep_id")
        )
        probe_df = _assign_buckets(
            _with_hash_key(docs, self.directory.first().key_bits), self.directory
        )
        joined_df = salted_lookup(
            probe_df,
            indexed_texts.withColumn("known", lit(True)),
            join_keys,
            xxhash64(ROW_KEY),
            "left",
        )
        return joined_df.select(
            f"{ROW_KEY}.doc_id", isnotnull("known").alias("known"), "keep_id"
        )

    def _merged_heads(self) -> DataFrame:
        """Return the head rows of salted buckets with group-wide aggregates. ``leads`` marks the row to keep."""
        heads = self.entries.filter(col("is_head") & (col("lanes") > 1))
        text_window = Window.partitionBy("key", "text")
        return heads.select(
            *("bucket", "lane", "key", "link", "text"),
            F.min("keep_id").over(text_window).alias("keep_id"),
            F.sum("group_size").over(text_window).alias("group_size"),
            (row_number().over(text_window.orderBy(*_doc_id_sort_order())) == 1).alias(
                "leads"
            ),
        )


def find_exact_duplicates(
    docs: DataFrame, *, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group the rows of ``docs`` whose texts are identical after collapsing whitespace. Executes eagerly.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id in its group), ``group_size``, ``kept``,
    ``text_sha256`` of the normalized text, and ``row_key``. A temporary index is built in the shared checkpoint
    directory and then deleted; use `TextIndex.build` to persist one.

    Null text is treated as empty, and null ids sort last. Duplicate rows are counted individually, and exactly one row
    per group is kept even if ids tie. Texts of any length are compared in full. Empty input produces empty output.
    """
    staging = Staging(docs.sparkSession, "text-index")
    return staging.finish(
        _build_text_index(
            docs, lambda df, _: staging.stage(df), bucket_bytes, KEY_BITS
        ).members()
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all columns unchanged."""
    return join_source_rows(
        find_exact_duplicates(docs).filter("kept").select(ROW_KEY), docs, "text"
    ).select(f"{ROW}.*")


def _build_text_index(
    docs: DataFrame,
    save: Callable[[DataFrame, str], DataFrame],
    bucket_bytes: int,
    key_bits: int,
) -> TextIndex:
    if not 0 < key_bits <= KEY_BITS or bucket_bytes < 1:
        raise ValueError(
            f"key_bits must be from 1 to {KEY_BITS}, and bucket_bytes positive"
        )
    keyed_df = _with_hash_key(docs, key_bits)
    staging = Staging(docs.sparkSession, "bucket-loads")
    prefix_loads = staging.stage(_loads_by_prefix(keyed_df))
    directory = save(
        _build_bucket_directory(prefix_loads, bucket_bytes).withColumn(
            "key_bits", lit(key_bits)
        ),
        "directory",
    )
    staging.release(prefix_loads)
    return TextIndex(
        directory,
        save(_build_bucket_entries(_assign_buckets(keyed_df, directory)), "entries"),
    )


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    normalized_df = repartition_small_input(docs.select("doc_id", "text")).select(
        row_key("text"), collapse_whitespace("text").alias("text")
    )
    key = shiftleft(
        shiftrightunsigned(xxhash64("text"), 64 - key_bits), KEY_BITS - key_bits
    )
    return normalized_df.withColumn("key", key)


def _loads_by_prefix(keyed_df: DataFrame) -> DataFrame:
    """Compute the ``load`` in bytes per ``depth`` and key ``prefix``, and the part that splitting could offload."""
    leaf_loads = keyed_df.groupBy(shiftright("key", KEY_BITS - MAX_DEPTH).alias("cell"))
    leaf_loads = leaf_loads.agg(
        F.sum(octet_length("text").cast("long") + ENTRY_BYTES).alias("load")
    )
    loads_by_depth = leaf_loads.withColumn(
        "depth", explode(sequence(lit(0), lit(MAX_DEPTH)))
    )
    prefix = call_function("shiftright", col("cell"), MAX_DEPTH - col("depth"))
    return loads_by_depth.groupBy("depth", prefix.alias("prefix")).agg(
        F.sum("load").alias("load"), (F.sum("load") - F.max("load")).alias("divisible")
    )


def _build_bucket_directory(prefix_loads: DataFrame, bucket_bytes: int) -> DataFrame:
    """Build the directory from one slot and one bucket, doubling the slots until no bucket needs to split."""
    spark = prefix_loads.sparkSession
    total_bytes = (
        prefix_loads.filter(col("depth") == 0).agg(F.sum("load")).first()[0] or 0
    )
    capacity = max(
        1,
        min(
            bucket_bytes,
            total_bytes // (MIN_BUCKETS_PER_PARTITION * shuffle_partitions(spark)),
        ),
    )
    prefixes_to_split = prefix_loads.filter(col("divisible") > capacity).select(
        "depth", "prefix", lit(True).alias("splits")
    )
    global_depth = prefixes_to_split.agg(F.max("depth") + 1).first()[0] or 0

    slot = col("slot")
    should_split = coalesce("splits", lit(False))
    directory = spark.range(1, numPartitions=1).select(
        col("id").alias("slot"), lit(0).alias("depth")
    )
    for slot_bits in range(global_depth):
        buckets = directory.withColumn("prefix", _bucket_prefix(slot_bits))
        directory = buckets.join(
            broadcast(prefixes_to_split), ["depth", "prefix"], "left"
        ).select(
            explode(array(slot * 2, slot * 2 + 1)).alias("slot"),
            (col("depth") + should_split.cast("int")).alias("depth"),
        )

    oversized_prefixes = prefix_loads.filter(col("load") > 2 * capacity)
    buckets = directory.withColumn("prefix", _bucket_prefix(global_depth)).join(
        oversized_prefixes, ["depth", "prefix"], "left"
    )
    return buckets.select(
        "slot",
        call_function("shiftleft", col("prefix"), KEY_BITS - col("depth")).alias(
            "bucket"
        ),
        col("depth").alias("local_depth"),
        lit(global_depth).alias("global_depth"),
        coalesce(ceil(col("load") / capacity), lit(1)).alias("lanes"),
    )


def _bucket_prefix(slot_bits: int) -> Column:
    return call_function("shiftright", col("slot"), slot_bits - col("depth"))


def _assign_buckets(keyed_df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each row's ``bucket``, identified by the first key in its range, and that bucket's number of ``lanes``."""
    slot = shiftright("key", KEY_BITS - directory.first().global_depth)
    return keyed_df.withColumn("slot", slot).join(
        broadcast(directory.select("slot", "bucket", "lanes")), "slot"
    )


def _build_bucket_entries(bucketed_df: DataFrame) -> DataFrame:
    """Build the entries for each bucket and lane, shuffling the texts only once and sorting once by key and text."""
    salt = pmod(xxhash64(ROW_KEY, spark_partition_id()), col("lanes"))
    partitioned_df = bucketed_df.withColumn("lane", salt).repartition("bucket", "lane")
    group_window = Window.partitionBy("key", "bucket", "lane", "text").orderBy(
        *_doc_id_sort_order()
    )
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    annotated_df = partitioned_df.withColumns(
        {
            "is_head": row_number().over(group_window) == 1,
            "keep_id": F.min(f"{ROW_KEY}.doc_id").over(full_group_window),
            "group_size": count("*").over(full_group_window),
        }
    )
    return annotated_df.select(
        *(
            "bucket",
            "lane",
            "lanes",
            "key",
            ROW_KEY,
            "is_head",
            "keep_id",
            "group_size",
        ),
        dense_rank()
        .over(Window.partitionBy("key", "bucket", "lane").orderBy("text"))
        .alias("link"),
        sha2("text", 256).alias("text_sha256"),
        when(col("is_head"), col("text")).alias("text"),
    )


def _doc_id_sort_order() -> list[Column]:
    return [col(f"{ROW_KEY}.doc_id").asc_nulls_last(), col(ROW_KEY)]
