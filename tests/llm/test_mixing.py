from collections import Counter
from fractions import Fraction

from pyspark.sql.functions import lit

from keyfold.llm.mixing import mix_documents, plan_mixture
from keyfold.llm.queries import source_mixture
from keyfold.llm.weights import round_robin_weights, listed_weights
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import (
    assert_rows_equal_unordered,
    max_partition_fraction,
    collect_rows,
    session_settings,
)

SOURCE_WEIGHTS = round_robin_weights([1, 2, 3])


def expected_sizes_and_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = {
        source: 1 + n % 3
        for n, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    targets = {}
    while unallocated := sizes.keys() - targets.keys():
        words_per_weight = Fraction(
            sizes.total() - sum(targets.values()),
            sum(weights[source] for source in unallocated),
        )
        capped_targets = {
            source: 3 * sizes[source]
            for source in unallocated
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        targets |= capped_targets or {
            source: words_per_weight * weights[source] for source in unallocated
        }
    return sizes, targets


def assert_meets_targets(plan, rows):
    sizes, targets = expected_sizes_and_targets(rows)
    plan = collect_rows(
        plan.select("doc_id", "size", "source_size", "target", "source", "taken")
    )
    expected = [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]), source)
        for doc_id, text, source in rows
    ]
    assert_rows_equal_unordered([row[:5] for row in plan], expected)
    for source, target in targets.items():
        allocations = [
            (size, n_sampled)
            for _, size, _, _, row_source, n_sampled in plan
            if row_source == source
        ]
        epochs = round(target) // max(sizes[source], 1)
        assert abs(sum(n_sampled for _, n_sampled in allocations) - target) <= 0.5
        assert all(
            epochs * size <= n_sampled <= min(epochs + 1, 3) * size
            for size, n_sampled in allocations
        )
        assert sum(n_sampled % size > 0 for size, n_sampled in allocations if size) <= 1


def skewed_rows():
    sources = (
        ["hot"] * 30
        + ["b"] * 20
        + ["C"] * 10
        + ["\uffff"] * 5
        + ["😀"] * 3
        + [None] * 2
        + ["é"]
    )
    return [
        (n, generate_text(n, 1 + n % 17), sources[n % len(sources)])
        for n in range(2000)
    ]


def test_query_meets_source_targets(spark, generated_dir, generated_rows):
    assert_meets_targets(source_mixture(spark, str(generated_dir)), generated_rows)


def test_handles_edge_case_rows(spark, awkward_rows):
    assert_meets_targets(
        plan_mixture(documents(spark, awkward_rows), SOURCE_WEIGHTS), awkward_rows
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark, as_if_large):
    rows = skewed_rows() + [(7, "the same row", "hot")] * 1000
    plan = plan_mixture(documents(spark, rows), SOURCE_WEIGHTS)
    assert_meets_targets(plan, rows)
    assert max_partition_fraction(plan) < 0.25


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, skewed_rows())
    baseline = collect_rows(plan_mixture(docs, SOURCE_WEIGHTS))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal_unordered(
            plan_mixture(docs.repartition(5), SOURCE_WEIGHTS), baseline
        )
    assert set(collect_rows(plan_mixture(docs, SOURCE_WEIGHTS, seed=1))) != set(
        baseline
    )


def test_supports_explicit_weights_and_token_counts(spark):
    docs = documents(
        spark, [(n, None, source) for n, source in enumerate(["a", "b", None] * 10)]
    )
    plan = plan_mixture(
        docs, listed_weights({"a": 1, None: 4}), size=lit(10), share=0.5
    )
    assert_rows_equal_unordered(
        plan.groupBy("source").sum("taken"), [("a", 30), ("b", 0), (None, 120)]
    )


def test_mixture_word_counts_match_plan(spark):
    rows = EDGE_CASE_ROWS + skewed_rows()[20:200]
    docs = documents(spark, rows)
    mixed_df = mix_documents(docs, SOURCE_WEIGHTS)
    word_counts = Counter()
    assert mixed_df.dtypes == docs.dtypes
    for doc_id, text, source in collect_rows(
        mixed_df.select("doc_id", "text", "source")
    ):
        assert any(
            (doc_id, source) == row[::2] and (row[1] or "").startswith(text)
            for row in rows
        )
        word_counts[doc_id] += len(split_words(text))
    assert word_counts == Counter(
        dict(
            collect_rows(
                plan_mixture(docs, SOURCE_WEIGHTS).groupBy("doc_id").sum("taken")
            )
        )
    )
