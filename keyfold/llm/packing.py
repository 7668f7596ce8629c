"""Pack documents into training sequences that each mix the sources in their target proportions.

Each source is a token queue, scheduled with deficit round-robin (Shreedhar and Varghese, 1995). In every round, a
source's deficit grows by its quantum (its share of a window); the source emits the integer part as tokens and carries
the remainder forward. After ``r`` rounds it has therefore emitted ``floor(r * quantum)`` tokens. Any task can compute
the deficits for any round without replaying earlier ones, and they carry across partitions exactly as across windows.

The turns of all rounds are concatenated into one stream and split into sequences. Only the last one needs padding.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.types import BinaryType, LongType, StructType

from keyfold.llm.blocks import (
    lengths_to_offsets,
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    iter_text_blocks,
    sanitized_text,
)
from keyfold.llm.prefix_sums import (
    RANDOM_ORDER_COLUMNS,
    ROW_ID,
    RANGE_BUCKET,
    with_random_order,
    get_range_bucket_count,
    compute_range_bucket_totals,
    with_row_ids,
    with_exclusive_prefix_sum,
)
from keyfold.llm.rows import ROW_KEY, repartition_small_input, row_key
from keyfold.llm.tokenizer import (
    Encoder,
    load_tokenizer,
    cache_per_worker,
    read_tokenizer_definition,
)
from keyfold.llm.weights import WeightFunction, size_weights
from keyfold.plans.staging import Staging

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "source",
    "queued_at",
    "ids",
)


def pack_documents(
    docs: DataFrame,
    weights: WeightFunction = size_weights,
    *,
    sequence_length: int = 2048,
    window_sequences: int = 1,
    end_id: int = 1,
    seed: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split ``docs`` (``doc_id``, ``text``, ``source``) into pieces and assign them to sequences. Runs eagerly.

    Each document is encoded as its token IDs followed by ``end_id``, and each token belongs to exactly one piece. Every
    window of ``window_sequences`` sequences mixes the sources in proportion to their ``weights``, to within a few
    tokens; a larger window splits documents less often. By default, sources are weighted by token count, so all queues
    drain together. Custom weights must be positive; once a source is exhausted, the remaining sources take its share.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, ``source``, ``queued_at`` (the document's token offset in its source queue) and ``ids``
    as little-endian unsigned 32-bit integers.

    Null or empty text encodes to just ``end_id``. Null sources and document IDs are treated as regular values.
    Duplicate rows are packed separately and differ in ``queued_at``. Long texts span multiple sequences. The result
    depends on ``seed`` but not on partitioning. Empty input produces empty output.
    """
    if (
        sequence_length < 1
        or window_sequences < 1
        or not 0 <= end_id <= np.iinfo(TOKEN_ID_DTYPE).max
    ):
        raise ValueError(
            "sequence_length and window_sequences must be positive, and end_id must fit 32 bits"
        )
    spark = docs.sparkSession
    window_tokens = sequence_length * window_sequences
    staging = Staging(spark, "packing")
    tokenizer_definition = read_tokenizer_definition(tokenizer_path)
    # Store and shuffle token IDs in the smallest dtype that fits them.
    stored_type = np.min_scalar_type(
        max(load_tokenizer(tokenizer_definition).get_vocab_size(), end_id)
    ).newbyteorder("<")
    encoded_df = staging.stage(
        with_row_ids(_encode_documents(docs, tokenizer_definition, stored_type, end_id))
    )

    doc_sizes_df = encoded_df.select(
        ROW_ID, ROW_KEY, struct("source").alias("queue"), "doc_tokens"
    )
    sources_df = (
        doc_sizes_df.groupBy("queue")
        .agg(F.sum("doc_tokens").alias("source_size"))
        .select("*", "queue.source")
    )
    sources_df = staging.stage(weights(sources_df))
    n_tokens, total_weight, min_weight = sources_df.agg(
        F.sum("source_size"), F.sum("weight"), F.min("weight")
    ).first()
    if n_tokens and min_weight <= 0:
        raise ValueError(
            "Every source needs a positive weight, as all documents are packed"
        )
    quanta_df = sources_df.select(
        "queue",
        (col("weight") * window_tokens / (total_weight or 1.0)).alias("quantum"),
    )
    randomized_df = with_random_order(doc_sizes_df, seed)
    bucket_totals_df = compute_range_bucket_totals(
        randomized_df, ["queue"], "doc_tokens"
    ).join(quanta_df, "queue")
    queued_df = with_exclusive_prefix_sum(
        randomized_df,
        ["queue"],
        RANDOM_ORDER_COLUMNS,
        "doc_tokens",
        "queued_at",
        bucket_totals_df,
    )
    queued_df = staging.stage(
        queued_df.select(ROW_ID, "queue.source", "doc_tokens", "queued_at", "quantum")
    )
    staging.release(sources_df)

    rounds_per_bucket = math.ceil(
        (n_tokens or 1) / window_tokens / get_range_bucket_count(spark)
    )
    turns_df = _schedule_rounds(queued_df).withColumn(
        RANGE_BUCKET, _int_div(col("round"), rounds_per_bucket)
    )
    positioned_df = with_exclusive_prefix_sum(
        turns_df, [], ["round", "source", "queued_at", "start"], "length", "position"
    )
    return _join_token_ids(
        _split_into_sequences(positioned_df, sequence_length), encoded_df, stored_type
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into training sequences.

    Returns one row per ``sequence_id`` with ``n_tokens``, the start ``offsets`` of its pieces, and its ``ids``
    padded to ``sequence_length``.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(
        token_ids,
        sequence_length * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _encode_documents(
    docs: DataFrame, tokenizer_definition: str, stored_type: np.dtype, end_id: int
) -> DataFrame:
    texts_df = repartition_small_input(
        docs.select(row_key("text", "source"), "source", sanitized_text())
    )
    schema = (
        StructType(texts_df.drop("text").schema.fields)
        .add("doc_tokens", LongType())
        .add("ids", BinaryType())
    )
    encoder = cache_per_worker(
        docs.sparkSession, tokenizer_definition, partial(Encoder, id_type=stored_type)
    )
    return texts_df.mapInArrow(
        partial(
            _encode_batches, encoder=encoder, stored_type=stored_type, end_id=end_id
        ),
        schema,
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    *,
    encoder: Callable[[], Encoder],
    stored_type: np.dtype,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        data, offsets = to_bytes_and_offsets(encoder().encode(block["text"]))
        offsets = offsets // stored_type.itemsize
        token_ids = np.insert(data.view(stored_type), offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        binary_ids = from_bytes_and_offsets(
            token_ids, lengths_to_offsets(token_counts) * stored_type.itemsize
        ).cast(pa.binary())
        yield block.drop_columns("text").append_column(
            "doc_tokens", pa.array(token_counts)
        ).append_column("ids", binary_ids)


def _schedule_rounds(queued_df: DataFrame) -> DataFrame:
    """Return the slice (``start``, ``length``) of each document that its source emits in each ``round``.

    A source with a quantum below one token accumulates deficit and only gets a turn when it reaches a full token.
    """
    doc_start = col("queued_at")
    doc_end = col("queued_at") + col("doc_tokens")
    quantum = col("quantum")
    tokens_per_turn = greatest(quantum, lit(1.0))
    turn = col("turn")
    # Include one extra turn on each side to allow for rounding errors in the division.
    candidate_turns = sequence(
        floor(doc_start / tokens_per_turn) - 1, ceil(doc_end / tokens_per_turn)
    )
    turn_start = floor(turn * tokens_per_turn)
    turn_end = floor((turn + 1) * tokens_per_turn)
    slice_start = greatest(turn_start, doc_start)
    turns_df = queued_df.withColumn("turn", explode(candidate_turns)).select(
        *(ROW_ID, "source", "queued_at"),
        (ceil((turn + 1) * (tokens_per_turn / quantum)) - 1).alias("round"),
        (slice_start - doc_start).alias("start"),
        (least(turn_end, doc_end) - slice_start).alias("length"),
    )
    return turns_df.filter(col("length") > 0)


def _split_into_sequences(positioned_df: DataFrame, sequence_length: int) -> DataFrame:
    """Split turns at sequence boundaries and collect them into a sorted ``pieces`` array per document."""
    turn_start = col("position")
    turn_end = col("position") + col("length")
    sequence_id = col("sequence_id")
    sequence_ids = sequence(
        _int_div(turn_start, sequence_length), _int_div(turn_end - 1, sequence_length)
    )
    piece_start = greatest(turn_start, sequence_id * sequence_length)
    piece = struct(
        (col("start") + piece_start - turn_start).alias("start"),
        (least(turn_end, (sequence_id + 1) * sequence_length) - piece_start).alias(
            "length"
        ),
        sequence_id,
        (piece_start - sequence_id * sequence_length).alias("offset"),
    )
    pieces_df = positioned_df.withColumn("sequence_id", explode(sequence_ids))
    return pieces_df.groupBy(ROW_ID, "queued_at").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )


def _join_token_ids(
    doc_pieces_df: DataFrame, encoded_df: DataFrame, stored_type: np.dtype
) -> DataFrame:
    """Join each document's token IDs to its pieces, returning one row per piece. Only this step shuffles the IDs."""
    metadata_cols = [f"{ROW_KEY}.doc_id", "doc_tokens", "source", "queued_at"]
    joined_df = encoded_df.join(doc_pieces_df, ROW_ID)
    schema = joined_df.select(*metadata_cols, inline("pieces"), "ids").schema
    pieces_df = joined_df.select(*metadata_cols, "pieces", "ids").mapInArrow(
        partial(_slice_token_ids, stored_type=stored_type), schema
    )
    return pieces_df.select(*PIECE_COLUMNS)


def _slice_token_ids(
    batches: Iterator[pa.RecordBatch], *, stored_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, "ids"):
        pieces = pa.RecordBatch.from_struct_array(block["pieces"].flatten())
        metadata = block.drop_columns(["pieces", "ids"]).take(
            pc.list_parent_indices(block["pieces"])
        )
        token_ids = (
            to_bytes_and_offsets(block["ids"])[0]
            .view(stored_type)
            .astype(TOKEN_ID_DTYPE)
        )
        sliced_ids = from_bytes_and_offsets(
            token_ids,
            lengths_to_offsets(pieces["length"].to_numpy()) * TOKEN_ID_DTYPE.itemsize,
        ).cast(pa.binary())
        column_names = [*metadata.column_names, *pieces.column_names, "ids"]
        yield pa.record_batch(
            [*metadata.columns, *pieces.columns, sliced_ids], names=column_names
        )


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
