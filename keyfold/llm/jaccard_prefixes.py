"""First stage of the Jaccard join: sort each shingle set by document frequency and choose its prefix length.

Shingles are 64-bit hashes. To count them, each block of texts shuffles its distinct shingles, as arrays, by hash range,
and receives frequencies only for those that occur in at least two documents. Even a very common shingle is therefore
sent only once per block. Counts are keyed on the leading bits of the hash. Collisions can overestimate a frequency, but
do so equally for all documents, and the join is exact under any consistent global order.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from keyfold.llm.blocks import (
    BLOCK_BYTES,
    ROW_BYTES,
    TokenizedBlock,
    to_list_array,
    lengths_to_offsets,
    sanitized_text,
)
from keyfold.llm.rows import ROW_KEY, row_key
from keyfold.plans.sizing import shuffle_partitions

MAX_MATCHES = 16
# Processing one posting of a prefix shingle costs about as much as verifying this many shingles.
POSTING_COST = 50
MIN_RANGE_BITS = 3
# Shingle counts are keyed on the hash range plus this many additional bits.
KEY_BITS = 32
# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PROFILE_SCHEMA = pa.schema(
    {
        "n_shingles": pa.int64(),
        "set_id": pa.binary(),
        "n_shared": pa.int64(),
        "shared": pa.list_(pa.int64()),
        "prefix_length": pa.int32(),
        "matches": pa.int32(),
        "anchor": pa.int64(),
    }
)


def build_shingle_profiles(
    docs: DataFrame, width: int, min_percent: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Build one shingle profile per row of ``docs``, with its ``row_key`` and ``n_shingles``.

    The other columns are null unless enough shingles occur in other documents for a link to be possible. ``shared``
    lists those ``n_shared`` shingles, rarest first. Its first ``prefix_length`` entries contain the first ``matches``
    shingles that the set has in common with any linked set. Near-duplicates usually have the same ``anchor``.

    ``set_id`` is a digest of the shared shingles and the set size, which fully determine similarity. It is therefore
    the same for exact duplicates and for texts that differ only in unique content, such as a serial number.
    """
    texts = docs.select(row_key("text"), sanitized_text())
    n_bytes = (
        texts.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0] or 0
    )
    min_blocks = math.ceil(n_bytes / block_bytes)
    dropped_bits = 64 - KEY_BITS - max(MIN_RANGE_BITS, min_blocks.bit_length() - 1)
    n_blocks = max(min_blocks, 2 * shuffle_partitions(docs.sparkSession))
    blocks = texts.withColumn(
        "block", pmod(xxhash64(ROW_KEY, spark_partition_id()), lit(n_blocks))
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        return _partition_shingle_counts(block, width, dropped_bits)

    def build_profiles(block: pa.Table, replies: pa.Table) -> pa.Table:
        return _profile_block(block, replies, width, dropped_bits, min_percent)

    partial_counts = blocks.groupBy("block").applyInArrow(
        count_shingles,
        "range bigint, sender bigint, keys array<int>, counts array<int>",
    )
    frequencies = partial_counts.groupBy("range").applyInArrow(
        _build_frequency_replies,
        "sender bigint, keys array<bigint>, frequencies array<bigint>",
    )
    schema = StructType([texts.schema[ROW_KEY], *from_arrow_schema(_PROFILE_SCHEMA)])
    return (
        blocks.groupBy("block")
        .cogroup(frequencies.groupBy("sender"))
        .applyInArrow(build_profiles, schema)
    )


def choose_prefix(
    frequencies: np.ndarray, size: int, min_overlap: int
) -> tuple[int, int]:
    """Return the prefix length with the lowest estimated cost and the number of matches it guarantees.

    ``frequencies`` holds the document frequencies of a set's shared shingles in ascending order. Any linked set
    contains at least ``min_overlap`` of these shingles. Each shingle beyond the minimal prefix adds postings but
    guarantees one more match, leaving at most ``postings / matches`` candidates to verify.
    """
    matches = np.arange(1, min(MAX_MATCHES, min_overlap) + 1)
    lengths = len(frequencies) - min_overlap + matches
    postings = np.cumsum(frequencies[: lengths[-1]] - 1)[lengths - 1]
    best = np.argmin(postings * POSTING_COST + postings / matches * size)
    return int(lengths[best]), int(matches[best])


def _build_shingle_sets(block: pa.Table, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = TokenizedBlock(pc.ascii_lower(block["text"].combine_chunks()))
    vocabulary = words.distinct.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that a text shorter than the shingle width yields one padded shingle.
    lengths = np.diff(words.bounds)
    pad_offsets = np.arange(len(lengths)) * (width - 1)
    padded = np.zeros(len(words.codes) + len(lengths) * (width - 1), np.uint64)
    padded[np.arange(len(words.codes)) + np.repeat(pad_offsets, lengths)] = hashes[
        words.codes
    ]
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingles = (
            shingles ^ padded[offset : offset + len(shingles)]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    shingles = shingles.view(np.int64)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    sets = [
        np.sort(shingles[start : start + count])
        for start, count in zip(words.bounds[:-1] + pad_offsets, counts)
    ]
    return [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sets
    ]


def _partition_shingle_counts(
    block: pa.Table, width: int, dropped_bits: int
) -> pa.Table:
    keys, counts = np.unique(
        np.concatenate(_build_shingle_sets(block, width)) >> dropped_bits,
        return_counts=True,
    )
    ranges, sizes = np.unique(keys >> KEY_BITS, return_counts=True)
    return pa.table(
        {
            "range": ranges,
            "sender": pa.repeat(block["block"][0], len(ranges)),
            "keys": to_list_array(lengths_to_offsets(sizes), keys.astype(np.int32)),
            "counts": to_list_array(lengths_to_offsets(sizes), counts.astype(np.int32)),
        }
    )


def _build_frequency_replies(received: pa.Table) -> pa.Table:
    keys = pc.list_flatten(received["keys"]).to_numpy().view(np.uint32)
    _, key_ids = np.unique(keys, return_inverse=True)
    frequencies = np.bincount(
        key_ids, pc.list_flatten(received["counts"]).to_numpy()
    ).astype(np.int64)[key_ids]
    shared = np.flatnonzero(frequencies > 1)
    offsets = np.searchsorted(
        shared, lengths_to_offsets(pc.list_value_length(received["keys"]).to_numpy())
    )
    full_keys = (received["range"][0].as_py() << KEY_BITS) + keys[shared].astype(
        np.int64
    )
    replies = {
        "keys": to_list_array(offsets, full_keys),
        "frequencies": to_list_array(offsets, frequencies[shared]),
    }
    return pa.table({"sender": received["sender"], **replies}).filter(
        np.diff(offsets) > 0
    )


def _profile_block(
    block: pa.Table, replies: pa.Table, width: int, dropped_bits: int, min_percent: int
) -> pa.Table:
    sets = _build_shingle_sets(block, width)
    reply_indices = pc.index_in(
        np.concatenate(sets) >> dropped_bits, pc.list_flatten(replies["keys"])
    )
    frequencies = (
        pc.list_flatten(replies["frequencies"])
        .take(reply_indices)
        .fill_null(1)
        .to_numpy()
    )
    bounds = pairwise(lengths_to_offsets([len(shingles) for shingles in sets]))
    profiles = [
        _build_profile(shingles, frequencies[start:end], min_percent)
        for shingles, (start, end) in zip(sets, bounds)
    ]
    return pa.Table.from_pylist(profiles, _PROFILE_SCHEMA).add_column(
        0, ROW_KEY, block[ROW_KEY]
    )


def _build_profile(
    shingles: np.ndarray, frequencies: np.ndarray, min_percent: int
) -> dict:
    size = len(shingles)
    min_overlap = -(-size * min_percent // 100)
    n_shared = np.count_nonzero(frequencies > 1)
    if size == 0 or n_shared < min_overlap:
        return {"n_shingles": size}
    order = np.argsort(frequencies, kind="stable")[size - n_shared :]
    shared = shingles[order]
    frequencies = frequencies[order]
    length, matches = choose_prefix(frequencies, size, min_overlap)
    # The anchor is a MinHash of mid-frequency shingles, which excludes document-specific edits and common phrases.
    anchor_shingles = shared[
        length
        - 1 : np.searchsorted(frequencies, 2 * frequencies[length - 1], side="right")
    ]
    return {
        "n_shingles": size,
        "set_id": xxhash.xxh3_128_digest(shared.tobytes(), seed=size),
        "n_shared": n_shared,
        "shared": shared,
        "prefix_length": length,
        "matches": matches,
        "anchor": int(anchor_shingles.min()),
    }
