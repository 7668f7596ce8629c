"""Load tokenizer files for the ``tokenizers`` library and encode blocks of texts with them."""

import json
import os
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

from keyfold.llm.blocks import (
    TokenizedBlock,
    to_list_array,
    to_bytes_and_offsets,
    from_bytes_and_offsets,
)

DEFAULT_FILE = "word_bpe_49k.json"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Pre-tokenizer pattern for end-of-word tokenizers: contractions, runs of letters, single digits and runs of symbols.
WORD_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
MAX_CACHED_BYTES = 24 << 20
_WORDS_PER_CALL = 500
# Words of lowercase Latin, Greek and Cyrillic letters, which normalisation and pre-tokenization leave unchanged.
_PLAIN_WORD = r"^[^\P{Ll}\x{530}-\x{10FFFF}]+$"
# Punctuation that always starts a new word after a letter, as it occurs in neither contractions nor special tokens.
_STOPS = np.isin(np.arange(256), list(b'.,!?:;")#$%&*'))

Built = TypeVar("Built")


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default from ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory.

    The file is read on the driver and its contents are sent to the executors, so they need no local copy.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
        encoding="utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_per_word_encoding(definition: str) -> bool:
    """Return whether the tokenizer lowercases, drops whitespace and marks word ends, so words encode independently."""
    config = json.loads(definition)
    normalisers = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    patterns = [
        step.get("pattern")
        for step in (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    has_word_suffix = bool(config["model"].get("end_of_word_suffix"))
    return (
        has_word_suffix
        and "Lowercase" in normalisers
        and {"Regex": WORD_PATTERN} in patterns
    )


def cache_per_worker(
    spark: SparkSession, definition: str, build: Callable[[str], Built]
) -> Callable[[], Built]:
    """Return a getter for tasks to call, which lazily runs ``build(definition)`` once per Python worker.

    Workers retain broadcast values between tasks, so the built object and any state it has cached are reused.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_or_build


class Encoder:
    """Encodes texts as packed token ids of type ``id_type``, caching per-word encodings if the tokenizer allows it."""

    def __init__(self, definition: str, id_type: np.dtype):
        self._tokenizer = load_tokenizer(definition)
        self._id_type = id_type
        self._by_word = supports_per_word_encoding(definition)
        if self._by_word:
            model = self._tokenizer.model
            vocabulary = self._tokenizer.get_vocab()
            word_end_ids = [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(model.end_of_word_suffix)
            ]
            self._is_final = np.isin(
                np.arange(max(vocabulary.values()) + 1), word_end_ids
            )
            self._plain_tokenizer = Tokenizer(model)
            byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
            ((space, _),) = byte_level.pre_tokenize_str(" ")
            self._plain_tokenizer.pre_tokenizer = Sequence(
                [byte_level, CharDelimiterSplit(space)]
            )
        self._words = pa.array([], pa.string())
        self._encodings = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, without adding special tokens."""
        if not self._by_word:
            return self._encode_each(texts)
        words = TokenizedBlock(_normalise_for_encoding(texts))
        data, word_offsets = to_bytes_and_offsets(
            self._encode_words(words.distinct).take(words.codes)
        )
        return from_bytes_and_offsets(data, word_offsets[words.bounds])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Look up distinct words in the cache, encoding and caching any misses."""
        if self._words.nbytes + self._encodings.nbytes > MAX_CACHED_BYTES:
            self._words, self._encodings = self._words[:0], self._encodings[:0]
        # The cache is the larger side, so build the lookup set from the input words and probe it with the cache.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_misses = np.flatnonzero((cache_indices < 0) & is_plain)
        other_misses = np.flatnonzero((cache_indices < 0) & ~is_plain)
        chunks = [
            words.take(plain_misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(plain_misses), _WORDS_PER_CALL)
        ]
        new_encodings = [
            *map(self._encode_run, chunks),
            self._encode_each(words.take(other_misses)),
        ]
        misses = np.concatenate([plain_misses, other_misses])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._encodings = pa.concat_arrays([self._encodings, *new_encodings])
        return self._encodings.take(cache_indices)

    def _encode_run(self, words: pa.Array) -> pa.Array:
        """Encode plain words as one string, which is much faster, then split the ids after each end-of-word token."""
        text = pc.binary_join(to_list_array([0, len(words)], words), " ").to_pylist()
        ids = np.array(
            self._plain_tokenizer.encode_batch_fast(text)[0].ids, self._id_type
        )
        return from_bytes_and_offsets(
            ids,
            np.concatenate([[0], np.flatnonzero(self._is_final[ids]) + 1])
            * ids.itemsize,
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        id_lists = pa.array(
            [encode([text])[0].ids for text in texts.to_pylist()],
            pa.large_list(pa.uint32()),
        )
        ids = id_lists.flatten().to_numpy().astype(self._id_type)
        return from_bytes_and_offsets(ids, id_lists.offsets.to_numpy() * ids.itemsize)


def _normalise_for_encoding(texts: pa.Array) -> pa.Array:
    """Normalise ``Word,`` to ``word ,``, which gives the same tokens with fewer distinct words to encode."""
    data, offsets = to_bytes_and_offsets(texts)
    is_lower = data - np.uint8(ord("a")) < 26
    upper_indices = np.flatnonzero(data[1:-1] - np.uint8(ord("A")) < 26) + 1
    upper_indices = upper_indices[
        (data[upper_indices - 1] == ord(" ")) & is_lower[upper_indices + 1]
    ]
    punct_indices = (
        np.flatnonzero(is_lower[:-1] & ~is_lower[1:] & (data[1:] != ord(" "))) + 1
    )
    punct_indices = punct_indices[_STOPS[data[punct_indices]]]
    data = data.copy()
    data[upper_indices] += ord("a") - ord("A")
    return from_bytes_and_offsets(
        np.insert(data, punct_indices, ord(" ")),
        offsets + np.searchsorted(punct_indices, offsets),
    )
