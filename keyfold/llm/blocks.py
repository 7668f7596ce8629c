"""Helpers for processing text in Python workers in size-bounded blocks, once per distinct word in each block."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from keyfold.llm.text import null_to_empty

BLOCK_BYTES = 4 << 20
# Per-row overhead counted toward the block size, in addition to the text.
ROW_BYTES = 64
WHITESPACE = b" \t\n\x0b\x0c\r"


def sanitized_text() -> Column:
    """Return ``text`` ready for Python workers, with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(null_to_empty("text")).alias("text")


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about ``BLOCK_BYTES`` of data in ``column``. Rows are never split."""
    for batch in batches:
        block_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy() + np.int64(ROW_BYTES))
            // BLOCK_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the offsets that delimit each string."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(
    data: np.ndarray | bytes,
    offsets: np.ndarray,
    data_type: pa.DataType = pa.large_binary(),
) -> pa.Array:
    """Build an Arrow array from concatenated bytes and offsets. Inverse of `to_bytes_and_offsets`."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


class TokenizedBlock:
    """A block of texts split on ASCII ``separators`` into dictionary-encoded words.

    Word ``i`` is ``distinct[codes[i]]`` and spans ``data[starts[i]:ends[i]]``. Text ``t`` contains the words from
    ``bounds[t]`` to ``bounds[t + 1]`` (exclusive) and starts at byte offset ``byte_bounds[t]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        self.data, self.byte_bounds = to_bytes_and_offsets(texts)
        raw_bytes = self.data.tobytes()
        is_word_byte = np.frombuffer(
            raw_bytes.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        words = from_bytes_and_offsets(
            raw_bytes.translate(None, separators),
            lengths_to_offsets(self.ends - self.starts),
            pa.large_string(),
        )
        encoded = words.dictionary_encode()
        self.distinct = encoded.dictionary.cast(pa.string())
        self.codes = encoded.indices.to_numpy()

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def code_points(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets from the start of the corresponding texts."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.byte_bounds[text_indices]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuation_offsets, byte_offsets)
                - np.searchsorted(continuation_offsets, text_starts)
            )
        )
