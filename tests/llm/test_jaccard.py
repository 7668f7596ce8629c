import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyfold.llm import jaccard, jaccard_tiles
from keyfold.llm.jaccard import drop_near_duplicates, find_near_duplicates
from keyfold.llm.jaccard_prefixes import (
    MAX_MATCHES,
    choose_prefix,
    build_shingle_profiles,
)
from keyfold.llm.queries import near_copies
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    make_document_rows,
    generate_text,
    split_words,
)
from tests.support import (
    assert_rows_equal_unordered,
    max_partition_fraction,
    collect_rows,
)


def expected_groups(rows, width, min_percent):
    def build_shingles(words):
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}

    shingle_sets = [
        build_shingles(split_words(ascii_lower(text))) for _, text, _ in rows
    ]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * min(len(a), len(b)) >= min_percent * max(len(a), len(b)):
            if (100 + min_percent) * len(a & b) >= min_percent * (len(a) + len(b)):
                degrees[i], degrees[j], merged = (
                    degrees[i] + 1,
                    degrees[j] + 1,
                    components[i] | components[j],
                )
                for member in merged:
                    components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i, row in enumerate(rows)
    ]


def assert_matches_reference(spark, rows, width, min_percent):
    groups_df = find_near_duplicates(
        documents(spark, rows), shingle_words=width, min_percent=min_percent
    )
    assert_rows_equal_unordered(
        groups_df.drop("row_key", "keep_key"), expected_groups(rows, width, min_percent)
    )


def families(seed, n_clusters, n_variants):
    """Generate document clusters with widely varying similarity by randomly editing earlier members of each cluster."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(n_clusters):
        members = [generate_text(cluster_id, rng.randint(5, 120)).split()]
        for _ in range(n_variants):
            words = list(rng.choice(members))
            for _ in range(rng.randint(0, 3)):
                position = rng.randrange(len(words))
                words[position : position + rng.randint(0, 2)] = generate_text(
                    rng.randrange(50), rng.randint(1, 2)
                ).split()
            members.append(words)
        texts += [
            " ".join(words) + rng.choice(["", " read more on our site"])
            for words in members
        ]
    rng.shuffle(texts)
    return make_document_rows(texts)


def test_query_matches_brute_force(spark, generated_dir, generated_rows):
    assert_rows_equal_unordered(
        near_copies(spark, str(generated_dir)), expected_groups(generated_rows, 4, 85)
    )


def test_handles_edge_case_rows(spark, awkward_rows):
    assert_matches_reference(spark, awkward_rows, 4, 85)


@pytest.mark.parametrize("width, min_percent", [(4, 85), (5, 80), (1, 50), (2, 100)])
def test_finds_all_similar_pairs_across_blocks(
    spark, monkeypatch, as_if_large, width, min_percent
):
    monkeypatch.setattr(jaccard, "SLAB_SETS", 4)
    monkeypatch.setattr(jaccard_tiles, "MATRIX_CELLS", 300)
    assert_matches_reference(spark, families(width, 8, 40), width, min_percent)


def test_threshold_is_inclusive_and_full_text_is_compared(spark):
    letters = list("abcdefghijklmnopqrst")
    different_suffix_text = LONG_TEXT[:150_000] + " " + generate_text(9, 8000)
    texts = [
        *map(" ".join, [letters, letters[:17], letters[4:]]),
        LONG_TEXT,
        different_suffix_text,
        "x " + LONG_TEXT,
    ]
    groups_df = find_near_duplicates(
        documents(spark, make_document_rows(texts)), shingle_words=1, min_percent=85
    )
    assert_rows_equal_unordered(
        groups_df.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 4, 3])
    )


def test_prefix_is_extended_only_while_cost_is_low():
    assert choose_prefix(np.full(1000, 2), 1000, 850) == (
        150 + MAX_MATCHES,
        MAX_MATCHES,
    )
    assert choose_prefix(np.array([2] * 154 + [10**6] * 846), 1000, 850) == (154, 4)
    assert choose_prefix(np.array([2] * 151 + [10**6] * 849), 1000, 850) == (151, 1)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.integers(0, 199), max_size=30),
    st.sets(st.integers(0, 199), max_size=30),
    st.integers(1, 200),
)
def test_similar_sets_meet_guaranteed_prefix_overlap(
    missing_a, missing_b, shingles_per_frequency
):
    a, b = (
        np.setdiff1d(np.arange(200), list(missing))
        for missing in (missing_a, missing_b)
    )
    jaccard_percent = 100 * len(np.intersect1d(a, b)) // len(np.union1d(a, b))
    (length_a, matches_a), (length_b, matches_b) = (
        choose_prefix(
            2 + shingles // shingles_per_frequency,
            len(shingles),
            -(-len(shingles) * jaccard_percent // 100),
        )
        for shingles in (a, b)
    )
    assert len(np.intersect1d(a[:length_a], b[:length_b])) >= min(matches_a, matches_b)


def test_heavy_duplication_does_not_skew_partitions(spark, as_if_large):
    docs = documents(
        spark,
        make_document_rows(
            [generate_text(0 if n % 3 == 0 else n, 12) for n in range(3000)]
        ),
    )
    groups_df = find_near_duplicates(docs)
    assert (
        max_partition_fraction(build_shingle_profiles(docs, 5, 80)) < 0.3
        and max_partition_fraction(groups_df) < 0.3
    )
    assert collect_rows(
        groups_df.filter("component_id = 0").groupBy("n_links").count()
    ) == [(999, 1000)]


def test_texts_differing_only_by_serial_number_share_set_id(spark):
    def generate_serial_variants(seed, n_words):
        return [
            f"{generate_text(seed, n_words)} no{seed}-{n} {generate_text(-seed - 9, n_words)}"
            for n in range(100)
        ]

    # The short variants are below the pairwise similarity threshold, so only an unnumbered base text can connect them.
    base_text = generate_text(3, 13)
    texts = [
        *generate_serial_variants(1, 50),
        *generate_serial_variants(2, 15),
        *[f"{base_text} a{n} b{n}" for n in range(100)],
        base_text,
    ]
    profiles_df = build_shingle_profiles(
        documents(spark, make_document_rows(texts)), 5, 80
    )
    assert profiles_df.select("set_id").dropna().distinct().count() == 4
    assert_matches_reference(spark, make_document_rows(texts), 5, 80)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    rows = [*EDGE_CASE_ROWS, (20, generate_text(2, 60) + " more", "z")]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal_unordered(
        deduped_df.select("doc_id"),
        [(n,) for n in [1, 2, 3, 4, 6, 7, 8, 9, 9, None, None, -(2**63)]],
    )
