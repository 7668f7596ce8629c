import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyfold.llm import prefix_counter
from keyfold.llm.prefix_counter import PrefixCounter
from keyfold.llm.queries import token_counts
from keyfold.llm.token_counts import (
    count_tokens,
    build_prefix_tables,
    tokens_in_prefix,
    truncate_to_budget,
)
from keyfold.llm.tokenizer import load_tokenizer, read_tokenizer_definition
from tests.llm.corpus import documents, make_document_rows, generate_text
from tests.support import assert_rows_equal_unordered

# Contractions, special tokens, combining marks and jamo, and characters whose lowercase form has multiple code points.
FRAGMENTS = [
    *"aeilrstvmd'' \n!<|>.19İΣßé각😀\xa0\x85\x1c\x00中",
    *map(chr, [0x301, 0x323, 0x338, 0x1100, 0x1161, 0x11A8, 0x958, 0x93F, 0x212B]),
    *("<|endoftext|>", "<|startoftext|>", "'re", "'LL", "aaaa", "</w>", "ing", "the"),
]


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(read_tokenizer_definition())


@pytest.fixture(scope="module")
def lengths():
    tokenizer = load_tokenizer(read_tokenizer_definition())
    return lambda texts: [
        len(encoding)
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


def prefixes(text):
    return [text[:end] for end in range(len(text) + 1)]


def expected_counts(rows, lengths):
    texts = [text or "" for _, text, _ in rows]
    return [
        (row[0], len(text.encode()), n, n > 2048)
        for row, text, n in zip(rows, texts, lengths(texts))
    ]


def test_query_matches_tokenizer(spark, generated_dir, generated_rows, lengths):
    counts_df = token_counts(spark, str(generated_dir)).drop("fit_chars", "fit_tokens")
    assert_rows_equal_unordered(counts_df, expected_counts(generated_rows, lengths))


def test_handles_edge_case_rows(spark, awkward_rows, lengths):
    counts_df = count_tokens(documents(spark, awkward_rows)).drop(
        "fit_chars", "fit_tokens"
    )
    assert_rows_equal_unordered(counts_df, expected_counts(awkward_rows, lengths))


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join)
    | st.text(max_size=20)
)
def test_prefix_counts_match_tokenizer(counter, lengths, text):
    assert counter.counts(text).tolist() == lengths(prefixes(text))


def test_counts_every_vocabulary_word_alone_and_concatenated(counter, lengths):
    words = sorted(
        token.removesuffix("</w>")
        for token in load_tokenizer(read_tokenizer_definition()).get_vocab()
    )
    texts = [f"{word} {word}{suffix}" for word, suffix in zip(words, reversed(words))]
    assert [counter.counts(text)[-1] for text in texts] == lengths(texts)


def test_handles_long_combining_mark_sequence(counter, lengths):
    text = "ze" + "\N{COMBINING ACUTE ACCENT}\N{COMBINING DOT BELOW}" * 300 + "ro"
    assert counter.counts(text).tolist() == lengths(prefixes(text))


def test_step_cache_eviction_does_not_change_counts(lengths, monkeypatch):
    monkeypatch.setattr(prefix_counter, "MAX_STEPS", 7)
    assert PrefixCounter(read_tokenizer_definition()).counts(
        generate_text(0, 50)
    ).tolist() == lengths(prefixes(generate_text(0, 50)))


@pytest.mark.parametrize("budget", [0, 1, 7, 1000])
def test_finds_longest_prefix_within_budget_with_non_monotonic_counts(
    spark, lengths, budget
):
    texts = ["international trade", generate_text(0, 20), "😀 it's", ""]
    expected_fits = [
        max((end, n) for end, n in enumerate(lengths(prefixes(text))) if n <= budget)
        for text in texts
    ]
    docs = documents(spark, make_document_rows(texts))
    counts_df = count_tokens(docs, budget).select("doc_id", "fit_chars", "fit_tokens")
    assert_rows_equal_unordered(
        counts_df, [(n, *fit) for n, fit in enumerate(expected_fits)]
    )
    result_df = build_prefix_tables(docs).select(
        truncate_to_budget(budget), tokens_in_prefix(budget)
    )
    assert_rows_equal_unordered(
        result_df,
        [
            (text[:end], *lengths([text[:budget]]))
            for text, (end, _) in zip(texts, expected_fits)
        ],
    )


def test_rejects_unsupported_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(documents(spark, []), tokenizer_path=path)
