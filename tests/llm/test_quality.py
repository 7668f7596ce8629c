import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error, size, split, when, xxhash64

from keyfold.llm import quality
from keyfold.llm.quality import QualityRules, clean_documents, evaluate_quality
from keyfold.llm.queries import quality_verdicts
from keyfold.llm.rows import salted_lookup
from keyfold.sources.files import hadoop_path
from keyfold.sources.writers import write_table
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    make_document_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal_unordered, make_df, collect_rows

FOOTER = "Copyright {} by the publishers of this site, who reserve all rights"


def normalised(line):
    return " ".join(split_words(re.sub("[0-9]+", "0", line.lower())))


def expected_verdicts(rows):
    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        for line in filter(None, map(normalised, (text or "").split("\n"))):
            texts_by_host[host].add(text)
            texts_by_host_line[host, line].add(text)
    for doc_id, text, host in rows:
        words, lines = split_words(text), [
            line for line in (text or "").split("\n") if split_words(line)
        ]
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
        failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
        removed_lines = [
            line
            for line in lines
            if len(texts_by_host_line[host, normalised(line)])
            > max(5, len(texts_by_host[host]) / 100)
        ]
        n_remaining_words = len(words) - sum(
            len(split_words(line)) for line in removed_lines
        )
        depleted = bool(removed_lines) and (
            n_remaining_words < 20 or 100 * n_remaining_words < 30 * len(words)
        )
        n_symbols = sum(char in "#*$%&|<>" for char in text or "")
        metrics = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )
        yield doc_id, *metrics, failed, not failed and not depleted, depleted, len(
            removed_lines
        ), len(words) - n_remaining_words


def assert_matches_reference(spark, rows):
    assert_rows_equal_unordered(
        evaluate_quality(documents(spark, rows)).drop("clean_text", "row"),
        expected_verdicts(rows),
    )


def test_query_matches_brute_force(spark, generated_dir, generated_rows):
    assert_rows_equal_unordered(
        quality_verdicts(spark, str(generated_dir)), expected_verdicts(generated_rows)
    )


def test_handles_edge_case_rows(spark, awkward_rows):
    assert_matches_reference(spark, awkward_rows)


def test_handles_overlapping_repeated_ngrams(spark, as_if_large):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "b#", "a\n"], k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    assert_matches_reference(
        spark,
        make_document_rows(
            [
                *texts,
                "a " * 8,
                "a " * 9,
                "a " * 30_000,
                f"{LONG_TEXT}\n{LONG_TEXT[:999]}",
            ]
        ),
    )


def test_skips_sort_for_texts_without_repeated_ngrams(spark, monkeypatch):
    def fail_on_nonempty_sort(array_col):
        return when(size(array_col) > 0, raise_error("sorted")).otherwise(array_col)

    monkeypatch.setattr(F, "sort_array", fail_on_nonempty_sort)
    assert_matches_reference(
        spark,
        make_document_rows(
            [generate_text(1, 300), generate_text(2, 9), "a " * 8, "", None]
        )
        * 2,
    )


def test_removes_boilerplate_lines_per_host(spark, either_size):
    def make_page(n, n_body_words):
        return f"{generate_text(n, n_body_words)}\n\n {FOOTER.format(n).upper() if n % 2 else FOOTER.format(n)}\r"

    rows = [(n, make_page(n, 40), None) for n in range(6)] + [
        (6, make_page(6, 12), None),
        (7, make_page(7, 12), "other"),
    ]
    docs = documents(spark, rows)
    cleaned_df = clean_documents(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert_rows_equal_unordered(
        cleaned_df.select("doc_id", "text"),
        [*[(n, generate_text(n, 40) + "\n") for n in range(6)], rows[7][:2]],
    )


def test_exact_duplicates_are_not_treated_as_boilerplate(spark):
    rows = make_document_rows([f"{generate_text(1, 30)}\n{generate_text(2, 30)}"] * 50)
    assert_rows_equal_unordered(
        clean_documents(documents(spark, rows)).select("doc_id", "text", "source"), rows
    )


def test_line_frequency_threshold_scales_with_host_size(spark):
    docs = documents(
        spark,
        make_document_rows(
            [generate_text(n, 25) + ("\nHome" if n < 10 else "") for n in range(100)]
        ),
    )
    for percent, expected_removed in [(9, 10), (10, 0)]:
        verdicts_df = evaluate_quality(docs, QualityRules(max_line_percent=percent))
        assert collect_rows(verdicts_df.groupBy().sum("n_removed_lines")) == [
            (expected_removed,)
        ]


def test_removes_lines_above_ceiling_but_preserves_near_duplicates_on_large_host(
    spark, either_size
):
    above_ceiling = [f"{generate_text(n, 30)}\n{FOOTER.format(n)}" for n in range(101)]
    at_ceiling = [f"{generate_text(n, 30)}\nHome" for n in range(200, 300)]
    near_duplicates = [
        f"{generate_text(300, 40)}\n{generate_text(301, 20)} {generate_text(n, 2)} {generate_text(302, 20)}"
        for n in range(400, 510)
    ]
    filler_texts = [generate_text(n, 4) for n in range(1000, 13_000)]
    verdicts_df = evaluate_quality(
        documents(
            spark,
            make_document_rows(
                [*above_ceiling, *at_ceiling, *near_duplicates, *filler_texts]
            ),
        )
    )
    cleaned_df = verdicts_df.filter("n_removed_lines > 0").select(
        "doc_id", "clean_text"
    )
    assert_rows_equal_unordered(
        cleaned_df, [(n, generate_text(n, 30)) for n in range(101)]
    )


def test_line_ceiling_check_stages_less_data_than_input(
    spark, as_if_large, monkeypatch
):
    staged_sizes = []

    def spy_write_table(df, path):
        table = write_table(df, path)
        file_system, table_path = hadoop_path(spark, path)
        staged_sizes.append(file_system.getContentSummary(table_path).getLength())
        return table

    monkeypatch.setattr("keyfold.plans.staging.write_table", spy_write_table)
    bodies = [generate_text(n, 1000) for n in range(120)]
    docs = documents(
        spark, make_document_rows([f"{body}\n{FOOTER.format(1)}" for body in bodies])
    )
    cleaned_df = clean_documents(docs, QualityRules(max_line_percent=100))
    assert_rows_equal_unordered(cleaned_df.select("doc_id", "text"), enumerate(bodies))
    assert sum(staged_sizes) < sum(map(len, bodies)) / 4


@pytest.mark.parametrize("cramped", [False, True])
def test_near_duplicate_cluster_counts_match_full_shingle_ranking(
    spark, monkeypatch, cramped
):
    if cramped:
        monkeypatch.setattr("keyfold.llm.rows._FILTER_SLOTS", 1)
        monkeypatch.setattr("keyfold.llm.quality._MIN_BATCH_SHINGLES", 3000)
    # Synthetic pages: each footer appears on unique pages and on near-duplicates of a few articles shared across footers.
    rng, ceiling = random.Random(0), 6
    footers = [generate_text(n, 3) for n in range(60)]
    pages = [
        (
            f"{generate_text(article_seed, 40)} {generate_text(rng.getrandbits(60), rng.randint(2, 9))}",
            footer,
        )
        for n, footer in enumerate(footers)
        for article_seed in rng.choices(
            range(100 + 5 * n, 108 + 5 * n), k=rng.randint(7, 10)
        )
    ]
    words_by_page = {page: split_words(" ".join(page)) for page in pages}
    shingles_by_page = {
        page: {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}
        for page, words in words_by_page.items()
    }
    shingle_hash = xxhash64(lit("a"), split("run", " "))
    hashed_df = make_df(
        spark, set().union(*shingles_by_page.values()), "run string"
    ).select("run", shingle_hash, xxhash64(shingle_hash))
    shingle_counts = Counter(
        shingle for shingles in shingles_by_page.values() for shingle in shingles
    )
    ranks = {
        shingle: (shingle_counts[shingle], first_hash, second_hash)
        for shingle, first_hash, second_hash in collect_rows(hashed_df)
    }
    clusters_by_footer = defaultdict(set)
    for page, shingles in shingles_by_page.items():
        top_ranks = sorted((ranks[shingle] for shingle in shingles), reverse=True)[
            : len(shingles) - len(shingles) // 5
        ]
        clusters_by_footer[page[1]].add(
            min(second_hash for _, _, second_hash in top_ranks)
            if top_ranks[-1][0] > 1
            else page
        )
    assert {ceiling, ceiling + 1} <= set(map(len, clusters_by_footer.values()))

    # Exact duplicates and texts without a footer must not cause a page to count as a near-duplicate.
    pages, body_only_texts = pages + pages[::3], [body for body, _ in pages[::2]]
    docs = documents(
        spark, make_document_rows([*map("\n".join, pages), *body_only_texts])
    )
    verdicts_df = evaluate_quality(
        docs, QualityRules(max_line_percent=100, line_ceiling=ceiling)
    )
    expected = [
        (n, body)
        for n, (body, footer) in enumerate(pages)
        if len(clusters_by_footer[footer]) > ceiling
    ]
    assert_rows_equal_unordered(
        verdicts_df.filter("n_removed_lines > 0").select("doc_id", "clean_text"),
        expected,
    )


def test_infrequent_lines_are_filtered_before_lookup_shuffle(
    spark, as_if_large, monkeypatch
):
    lookup_row_counts = []

    def spy_salted_lookup(df, table, keys, scatter):
        if keys == ["line", "host"]:
            lookup_row_counts.append(df.count())
        return salted_lookup(df, table, keys, scatter)

    monkeypatch.setattr(quality, "salted_lookup", spy_salted_lookup)
    bodies = [
        "\n".join(generate_text(20 * n + line, 10) for line in range(20))
        for n in range(30)
    ]
    docs = documents(
        spark, make_document_rows([f"{body}\n{FOOTER.format(1)}" for body in bodies])
    )
    cleaned_df = clean_documents(
        docs, QualityRules(max_line_percent=100, line_ceiling=20)
    )
    assert_rows_equal_unordered(cleaned_df.select("doc_id", "text"), enumerate(bodies))
    assert lookup_row_counts == [30, 30]


def test_line_far_above_ceiling_is_detected_from_document_sample(spark, monkeypatch):
    find_originals = quality._evident_originals
    original_counts = []

    def spy_find_originals(*args):
        originals_df = find_originals(*args)
        original_counts.append(originals_df.count())
        return originals_df

    monkeypatch.setattr(quality, "_evident_originals", spy_find_originals)
    bodies = [generate_text(n, 100) for n in range(400)]
    docs = documents(spark, make_document_rows([f"{body}\nHome" for body in bodies]))
    cleaned_df = clean_documents(
        docs, QualityRules(max_line_percent=100, line_ceiling=20)
    )
    assert_rows_equal_unordered(cleaned_df.select("doc_id", "text"), enumerate(bodies))
    assert 20 < sum(original_counts) < 100


def test_every_cluster_counts_towards_ceiling_with_nulls_and_duplicate_rows(spark):
    # Synthetic pages. Those differing only in a number form one cluster, so "Over" has 11 clusters and "Level" has 10.
    def make_bodies(seed, n_originals):
        return [f"{generate_text(seed, 60)} {n}" for n in range(200)] + [
            generate_text(seed + 1 + n, 60) for n in range(n_originals)
        ]

    pages = [(f"{body}\nOver", body) for body in make_bodies(100, 10)]
    pages += [(f"{body}\nLevel",) * 2 for body in make_bodies(200, 9)] + [
        (None, None),
        ("", ""),
        (" \n", " \n"),
    ]
    rows = [
        (n % 7 or None, text, clean_text) for n, (text, clean_text) in enumerate(pages)
    ] * 2
    docs = documents(spark, [(doc_id, text, None) for doc_id, text, _ in rows])
    verdicts_df = evaluate_quality(
        docs, QualityRules(max_line_percent=100, line_ceiling=10)
    )
    assert_rows_equal_unordered(
        verdicts_df.select("doc_id", "clean_text"),
        [(doc_id, clean_text) for doc_id, _, clean_text in rows],
    )
