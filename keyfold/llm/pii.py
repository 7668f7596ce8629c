"""Detect and redact personally identifiable information (PII).

Regex patterns match fixed-format PII. A skip-chain conditional random field (CRF) adds context-dependent PII, such as
names, local phone numbers and secrets. It processes whole documents, so one clear mention can label the others.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    format_string,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substr,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from keyfold.columns import ColumnOrName
from keyfold.llm.blocks import iter_text_blocks, sanitized_text
from keyfold.llm.pii_patterns import Span
from keyfold.llm.pii_surrogates import insert_surrogates
from keyfold.llm.pii_tagger import MIN_CONFIDENCE, Tagger, Tokens
from keyfold.llm.rows import bounded_sample, repartition_small_input
from keyfold.llm.text import null_to_empty

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_DETECTION_SCHEMA = pa.schema({"pattern_spans": _SPANS_TYPE, "spans": _SPANS_TYPE})
_EXAMPLE_SCHEMA = pa.schema({"text": pa.string(), "spans": _SPANS_TYPE})


def generate_surrogate_examples(
    docs: DataFrame, *, n_examples: int = 1500, passage_chars: int = 300
) -> DataFrame:
    """Generate labelled examples (``text``, ``spans``) for `fit_pii` when no manual annotations exist.

    Each example is a passage from a hash-sampled document with synthetic PII inserted. Passages are reused if the
    corpus has fewer than ``n_examples`` documents.
    """
    texts_df = docs.select(xxhash64("doc_id", "text").alias("draw"), sanitized_text())
    start = pmod("draw", greatest(length("text") - passage_chars, lit(1))) + 1
    passages_df = texts_df.withColumn(
        "text", substring("text", start.cast("int"), passage_chars)
    )
    sample_df = bounded_sample(passages_df, col("draw"), n_examples).coalesce(1)
    return sample_df.mapInArrow(
        partial(_generate_example_batches, n_examples=n_examples),
        from_arrow_schema(_EXAMPLE_SCHEMA),
    )


def fit_pii(
    examples: DataFrame, *, max_examples: int = 2000, max_example_chars: int = 10_000
) -> Tagger:
    """Train the CRF on ``examples`` with ``text`` and ``spans`` (``kind``, ``start``, ``end``). Runs eagerly.

    Training uses a hash-based sample of up to ``max_examples`` texts no longer than ``max_example_chars``. Null texts
    and spans are treated as empty. With no examples, the tagger adds nothing to the regex matches.
    """
    eligible_df = examples.select(sanitized_text(), "spans").where(
        length("text") <= max_example_chars
    )
    rows = eligible_df.orderBy(xxhash64("text")).limit(max_examples).collect()
    spans = [
        [Span(span.kind, span.start, span.end) for span in row.spans or []]
        for row in rows
    ]
    return Tagger.fit([row.text for row in rows], spans)


def find_pii(
    docs: DataFrame, tagger: Tagger, min_belief: float = MIN_CONFIDENCE
) -> DataFrame:
    """Detect PII in each row of ``docs`` (``doc_id``, ``text``). Lowering ``min_belief`` increases recall.

    Returns one row per input row: ``doc_id``, ``pattern_spans`` (regex matches) and ``spans`` (regex matches plus CRF
    predictions). Spans are sorted by start and have a ``kind``, a ``start`` and an exclusive ``end`` in code points.

    Null or empty text has no spans. Duplicate rows get identical results, and null IDs are preserved. Texts are never
    truncated and are not shuffled. Empty input produces empty output.
    """
    texts_df = repartition_small_input(docs.select("doc_id", sanitized_text()))
    schema = StructType(
        [texts_df.schema["doc_id"], *from_arrow_schema(_DETECTION_SCHEMA)]
    )
    return texts_df.mapInArrow(
        partial(_find_pii_in_batches, tagger=tagger, min_belief=min_belief), schema
    )


def redact_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Return the text with each span from `find_pii` replaced by its kind in angle brackets."""
    text = null_to_empty(text)

    def make_accumulator(redacted: Column, offset: Column) -> Column:
        return struct(redacted.alias("written"), offset.cast("int").alias("done"))

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(
            text, acc["done"] + 1, (span["start"] - acc["done"]).cast("int")
        )
        redacted = concat(
            acc["written"], preceding_text, format_string("<%s>", span["kind"])
        )
        return make_accumulator(redacted, greatest(acc["done"], span["end"]))

    def append_remaining_text(acc: Column) -> Column:
        return concat(acc["written"], substr(text, acc["done"] + 1))

    return aggregate(
        spans, make_accumulator(lit(""), lit(0)), redact_span, append_remaining_text
    )


def _generate_example_batches(
    batches: Iterator[pa.RecordBatch], *, n_examples: int
) -> Iterator[pa.RecordBatch]:
    passages = sorted(text for batch in batches for text in batch["text"].to_pylist())
    if passages:
        texts, spans = zip(
            *[
                insert_surrogates(passages[seed % len(passages)], seed)
                for seed in range(n_examples)
            ]
        )
        yield pa.record_batch([texts, spans], schema=_EXAMPLE_SCHEMA)


def _find_pii_in_batches(
    batches: Iterator[pa.RecordBatch], *, tagger: Tagger, min_belief: float
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        tokens = Tokens(block["text"])
        detections = zip(tokens.patterns, tagger.tag(tokens, min_belief))
        spans = [
            sorted(regex_spans + crf_spans, key=lambda span: span.start)
            for regex_spans, crf_spans in detections
        ]
        yield pa.record_batch(
            [tokens.patterns, spans], schema=_DETECTION_SCHEMA
        ).add_column(0, "doc_id", block["doc_id"])
