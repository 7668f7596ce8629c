import os
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from keyfold.llm import tokenizer
from keyfold.llm.packing import assemble_sequences, pack_documents
from keyfold.llm.queries import packed_pieces
from keyfold.llm.tokenizer import load_tokenizer, read_tokenizer_definition
from keyfold.llm.weights import listed_weights
from tests.llm.corpus import documents, make_document_rows, generate_text
from tests.support import (
    assert_rows_equal_unordered,
    max_partition_fraction,
    collect_rows,
    session_settings,
)


def encode_texts(texts, tokenizer_path=None):
    encoded = load_tokenizer(read_tokenizer_definition(tokenizer_path)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encoded]


def assert_contiguous(segments, sequence_length):
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(
            position, sequence_length
        )
        assert 0 < segment.length <= sequence_length - segment.offset
        position += segment.length


def assert_round_trip(spark, rows, sequence_length, tokenizer_path=None):
    segments = pack_documents(
        documents(spark, rows),
        sequence_length=sequence_length,
        tokenizer_path=tokenizer_path,
    ).collect()
    assert_contiguous(segments, sequence_length)
    reassembled = defaultdict(bytes)
    for segment in sorted(segments, key=lambda segment: segment.start):
        doc_key = segment.doc_id, segment.source, segment.doc_tokens, segment.queued_at
        assert (
            len(reassembled[doc_key]) == 4 * segment.start
            and len(segment.ids) == 4 * segment.length
        )
        reassembled[doc_key] += segment.ids
    encoded = encode_texts([text for _, text, _ in rows], tokenizer_path)
    expected = [
        (doc_id, source, len(ids), ids.tobytes())
        for (doc_id, _, source), ids in zip(rows, encoded)
    ]
    assert_rows_equal_unordered(
        [(*doc_key[:3], ids) for doc_key, ids in reassembled.items()], expected
    )


def deficit_round_robin(sizes, weights, window_size):
    """Return the source of each token in stream order, using a sequential deficit round-robin scheduler."""
    remaining = dict(sizes)
    deficits = Counter()
    token_sources = []
    while any(remaining.values()):
        for source in sorted(remaining):
            deficits[source] += Fraction(
                window_size * weights[source], sum(weights.values())
            )
            n_scheduled = min(int(deficits[source]), remaining[source])
            deficits[source], remaining[source] = (
                deficits[source] - n_scheduled,
                remaining[source] - n_scheduled,
            )
            token_sources += [source] * n_scheduled
    return token_sources


def test_query_packs_each_token_once_and_preserves_source_mix_per_sequence(
    spark, generated_dir, generated_rows
):
    tokens_by_doc = dict(
        zip(
            [row[0] for row in generated_rows],
            encode_texts([row[1] for row in generated_rows]),
        )
    )
    segments = packed_pieces(spark, str(generated_dir)).collect()
    assert_contiguous(segments, 2048)
    packed_counts = Counter()
    source_sizes = Counter()
    sequence_source_counts = Counter()
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids = tokens_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        packed_counts[segment.doc_id] += segment.length
        source_sizes[segment.source] += segment.length
        sequence_source_counts[segment.sequence_id, segment.source] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for sequence_id in range(source_sizes.total() // 2048 - 1):
        assert all(
            abs(
                sequence_source_counts[sequence_id, source]
                - 2048 * n / source_sizes.total()
            )
            <= len(source_sizes)
            for source, n in source_sizes.items()
        )


def test_handles_edge_case_rows(spark, awkward_rows):
    assert_round_trip(spark, awkward_rows, 512)


@pytest.mark.parametrize("file", [tokenizer.DEFAULT_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_across_case_punctuation_and_unicode(
    spark, monkeypatch, file
):
    monkeypatch.setattr(tokenizer, "MAX_CACHED_BYTES", 0)
    texts = [
        "So, We'll see... a.b,c",
        "a<|endoftext|>. <|ENDOFTEXT|>",
        "it!'s x#'re",
        "x",
        ".y ",
        "Ab",
        " ΣΑΣ. ß,",
    ]
    texts += ["İstanbul", "a J\N{COMBINING CARON} e\N{COMBINING ACUTE ACCENT}."]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_round_trip(
            spark,
            make_document_rows(texts * 9),
            16,
            os.path.join(os.environ["TOKENIZER_DIR"], file),
        )


def test_plain_word_fast_path_matches_tokenizer_for_each_character():
    texts = [
        f"{char} a{char}{char}b A{char}, {char}\n" for char in map(chr, range(0x600))
    ]
    encoded = tokenizer.Encoder(read_tokenizer_definition(), np.dtype("<u4")).encode(
        pa.array(texts)
    )
    assert encoded.to_pylist() == [ids[:-1].tobytes() for ids in encode_texts(texts)]


def test_deficits_carry_across_windows_and_partitions(spark, as_if_large):
    weights = {"a": 157, "b": 70, "c": 26, "rare": 3}
    rows = [(n, generate_text(n, 20), "aabc"[n % 4]) for n in range(200)] + [
        (200, generate_text(0, 30), "rare")
    ]
    segments = collect_rows(
        pack_documents(
            documents(spark, rows), listed_weights(weights), sequence_length=64
        ).drop("ids")
    )
    token_sources = [
        segment[6]
        for segment in sorted(segments, key=lambda segment: segment[4:6])
        for _ in range(segment[2])
    ]
    assert token_sources == deficit_round_robin(Counter(token_sources), weights, 64)


def test_skewed_source_is_balanced_and_result_is_independent_of_partitioning(
    spark, as_if_large
):
    docs = documents(
        spark,
        [
            (n % 900, generate_text(n % 900, 9), "hot" if n % 3 else str(n % 30))
            for n in range(1200)
        ],
    )
    segments_df = pack_documents(docs, sequence_length=128)
    assert max_partition_fraction(segments_df) < 0.2
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal_unordered(
            pack_documents(docs.repartition(5), sequence_length=128),
            collect_rows(segments_df),
        )
    assert (
        pack_documents(docs, sequence_length=128, window_sequences=16).count()
        < segments_df.count()
    )


def test_assemble_sequences_concatenates_segments_and_pads(spark):
    segments_df = pack_documents(
        documents(spark, make_document_rows([generate_text(n, 30) for n in range(9)])),
        sequence_length=100,
    )
    token_bytes = b"".join(
        ids
        for *_, ids in sorted(
            collect_rows(segments_df.select("sequence_id", "offset", "ids"))
        )
    )
    sequences = sorted(collect_rows(assemble_sequences(segments_df, 100, pad_id=7)))
    assert b"".join(ids for *_, ids in sequences) == token_bytes + b"\x07\0\0\0" * (
        100 - sequences[-1][1]
    )


def test_rejects_source_without_weight(spark):
    with pytest.raises(ValueError, match="positive weight"):
        pack_documents(
            documents(spark, make_document_rows(["text"], "unlisted")),
            listed_weights({"a": 1}),
        )
