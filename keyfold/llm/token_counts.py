"""Exact token counts for texts and all their prefixes, for truncation and token budgeting.

Truncating a text changes the tokens before the cut, and a longer prefix can even have fewer tokens. `PrefixCounter`
builds a lookup table of counts in one pass, so no prefix has to be re-encoded.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from keyfold.llm.blocks import (
    WHITESPACE,
    TokenizedBlock,
    to_list_array,
    lengths_to_offsets,
    iter_text_blocks,
    sanitized_text,
)
from keyfold.llm.prefix_counter import PrefixCounter
from keyfold.llm.rows import repartition_small_input
from keyfold.llm.tokenizer import (
    supports_per_word_encoding,
    cache_per_worker,
    read_tokenizer_definition,
)

_SUMMARY_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("n_bytes", "n_tokens", "fit_chars", "fit_tokens")}
)
_PREFIX_TABLE_SCHEMA = pa.schema(
    {"text": pa.string(), "prefix_counts": pa.list_(pa.int32())}
)
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITESPACE))


def count_tokens(
    docs: DataFrame, limit: int = 2048, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Count the tokens in each row of ``docs`` (``doc_id``, ``text``) and find its truncation point for ``limit``.

    Returns one row per input row: ``doc_id``, ``n_bytes`` in UTF-8, ``n_tokens``, ``over_limit``, and the length of
    the longest prefix within the limit, in code points (``fit_chars``) and tokens (``fit_tokens``).

    No BOS or EOS tokens are added, and a special token's literal string counts as that token. All counts are 0 for
    null or empty text. Duplicate rows get identical results, and null ids are preserved. Texts of any length are
    counted in full and are not shuffled. Empty input gives empty output.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    counts_df = _map_prefix_counts(
        docs, partial(_summarise_counts, limit=limit), _SUMMARY_SCHEMA, tokenizer_path
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "fit_chars", "fit_tokens"
    )


def build_prefix_tables(
    docs: DataFrame, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_counts`` for each document.

    ``prefix_counts[i]`` is the token count of the first ``i`` code points. Persist the result to query it with the
    functions below, which need no tokenizer. Null text becomes an empty string.
    """
    return _map_prefix_counts(docs, _table, _PREFIX_TABLE_SCHEMA, tokenizer_path)


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the whole text if it is shorter.

    Applies to the output of `build_prefix_tables`.
    """
    return get(
        "prefix_counts", least(lit(n_chars), size("prefix_counts") - 1).cast("int")
    )


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens.

    Applies to the output of `build_prefix_tables`.
    """
    return array_max(
        transform(
            "prefix_counts", lambda count, n_chars: when(count <= budget, n_chars)
        )
    )


def truncate_to_budget(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens.

    Applies to the output of `build_prefix_tables`.
    """
    return left("text", longest_prefix_within(budget))


def _map_prefix_counts(
    docs: DataFrame,
    answer: Callable[[str, np.ndarray], dict],
    columns: pa.Schema,
    tokenizer_path: str | None,
) -> DataFrame:
    definition = read_tokenizer_definition(tokenizer_path)
    if not supports_per_word_encoding(definition):
        raise ValueError(
            "Prefix counts need a byte-pair tokenizer that drops white space and marks word ends"
        )
    counter = cache_per_worker(docs.sparkSession, definition, PrefixCounter)
    texts = repartition_small_input(docs.select("doc_id", sanitized_text()))
    schema = StructType([texts.schema["doc_id"], *from_arrow_schema(columns)])
    return texts.mapInArrow(
        partial(
            _map_prefix_count_batches, counter=counter, answer=answer, columns=columns
        ),
        schema,
    )


def _map_prefix_count_batches(
    batches: Iterator[pa.RecordBatch],
    *,
    counter: Callable[[], PrefixCounter],
    answer: Callable,
    columns: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        counts = _compute_prefix_counts(block["text"], counter())
        texts = block["text"].to_pylist()
        spans = pairwise(lengths_to_offsets([len(text) for text in texts]))
        rows = [
            answer(text, counts[start : end + 1] - counts[start])
            for text, (start, end) in zip(texts, spans)
        ]
        yield pa.RecordBatch.from_pylist(rows, columns).add_column(
            0, "doc_id", block["doc_id"]
        )


def _compute_prefix_counts(texts: pa.Array, counter: PrefixCounter) -> np.ndarray:
    """Compute cumulative prefix token counts across all texts.

    A word's count deltas do not depend on its position, so they are computed once per distinct word.
    """
    words = TokenizedBlock(texts)
    deltas = np.diff(
        counter.counts(" ".join([*words.distinct.to_pylist(), ""]))
    ).astype(np.int32)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    deltas_by_word = to_list_array(
        lengths_to_offsets(lengths),
        np.delete(deltas, lengths_to_offsets(lengths + 1)[1:] - 1),
    )
    lead_bytes = words.data[words.data & 0xC0 != 0x80]
    counts = np.zeros(len(lead_bytes) + 1, np.int32)
    counts[1:][_IS_WORD_BYTE[lead_bytes]] = (
        deltas_by_word.take(words.codes).flatten().to_numpy()
    )
    return np.cumsum(counts, out=counts)


def _summarise_counts(text: str, counts: np.ndarray, *, limit: int) -> dict:
    fit_chars = np.flatnonzero(counts <= limit)[-1]
    return {
        "n_bytes": len(text.encode()),
        "n_tokens": counts[-1],
        "fit_chars": fit_chars,
        "fit_tokens": counts[fit_chars],
    }


def _table(text: str, counts: np.ndarray) -> dict:
    return {"text": text, "prefix_counts": counts}
