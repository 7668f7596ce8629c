"""Tests for sampling and sketch operators, validated against exact results."""

import hashlib
import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, nullif, when

from keyfold.operators import sampling, sketches
from keyfold.queries import estimates
from tests.support import (
    assert_rows_equal_unordered,
    make_df,
    collect_rows,
    count_shuffles,
    sql_rows,
)


def test_sampling_with_replacement_repeats_rows(spark):
    sampled_rows = collect_rows(
        sampling.sample(spark.range(2000), 2, with_replacement=True, seed=1)
    )
    assert (
        abs(len(sampled_rows) - 4000) < 6 * math.sqrt(4000)
        and len(set(sampled_rows)) < 2000
    )


@pytest.mark.parametrize("fraction", [0, 0.03, 0.5, 1])
def test_sample_by_id_selects_rows_by_hash(spark, fraction):
    ids = [*range(-200, 200), 2**63 - 1] * 2
    expected = [
        (i,)
        for i in ids
        if int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) < fraction * 2**32
    ]
    sampled_df = sampling.sample_by_id(
        make_df(spark, ids, "id long"), "id", fraction, 42
    )
    assert count_shuffles(sampled_df) == 0
    assert_rows_equal_unordered(sampled_df, expected)


def test_sample_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample(spark.range(1), 1.5)


def test_sample_estimates_row_count_and_sum(spark, any_dir):
    [(count, total, sum_of_squares)] = sql_rows(
        any_dir, "SELECT count(*), sum(v)::BIGINT, sum(v::DOUBLE * v) FROM ints_a"
    )
    [(sample_size, est_rows, est_total)] = collect_rows(
        estimates.sample_estimate_total(spark, any_dir)
    )
    assert est_rows == 2 * sample_size and abs(est_rows - count) <= 6 * math.sqrt(count)
    assert abs(est_total - (total or 0)) <= 6 * math.sqrt(sum_of_squares or 0)


def test_approx_distinct_strings_by_key(spark, any_dir):
    exact_counts = dict(
        sql_rows(
            any_dir,
            "SELECT k, [count(*), count(DISTINCT s)] FROM text_pairs GROUP BY k",
        )
    )
    rows = collect_rows(estimates.approx_distinct_by_key(spark, any_dir))
    assert len(rows) == len(exact_counts)
    for key, row_count, estimate in rows:
        assert row_count == exact_counts[key][0] and estimate == pytest.approx(
            exact_counts[key][1], rel=0.1
        )


def test_approx_distinct_with_high_cardinality_values(spark):
    df = spark.range(400_000).select(
        lit("hot").alias("k"), (col("id") % 150_000).alias("v")
    )
    assert collect_rows(sketches.approx_distinct_by_key(df, "k", "v")) == [
        ("hot", 400_000, pytest.approx(150_000, rel=0.1))
    ]


def test_approx_collection_overlap(spark, any_dir):
    rows = collect_rows(estimates.approx_collection_overlap(spark, any_dir))
    assert [row[:2] for row in rows] == [
        ("ints_a", "ints_b"),
        ("ints_a", "ints_c"),
        ("ints_b", "ints_c"),
    ]
    for left, right, *cardinalities in rows:
        a, b = (
            set(sql_rows(any_dir, f"SELECT v FROM {name} WHERE v IS NOT NULL"))
            for name in (left, right)
        )
        assert cardinalities == pytest.approx(
            [len(a), len(b), len(a | b), len(a & b)], rel=0.05
        )


def test_approx_overlap_beyond_sketch_capacity(spark):
    [row] = collect_rows(
        sketches.approx_overlap(
            {"a": spark.range(600_000), "b": spark.range(400_000, 900_000)}, "id"
        )
    )
    assert row[2:] == pytest.approx((600_000, 500_000, 900_000, 200_000), rel=0.05)


def assert_heavy_hitters(estimated_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        key for key, count in exact_counts.items() if count * 100 >= total
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert (
            exact_counts[key] >= 0.009 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
        )


def test_approx_heavy_hitters(spark, any_dir):
    exact_counts = dict(
        sql_rows(any_dir, "SELECT k, count(*) FROM int_pairs GROUP BY k")
    )
    assert_heavy_hitters(
        dict(collect_rows(estimates.approx_heavy_hitters(spark, any_dir))), exact_counts
    )


@pytest.mark.parametrize("heavy", [40, 100])
def test_detects_heavy_hitters_at_exact_threshold(spark, heavy):
    key = when(col("id") % 100 < heavy, nullif(col("id") % 100, lit(0))).otherwise(
        col("id") + 100
    )
    df = spark.range(200_000, numPartitions=5).select(key.cast("string").alias("k"))
    estimated_counts = dict(collect_rows(sketches.approx_heavy_keys(df, "k", 0.01)))
    assert len(estimated_counts) == heavy
    assert_heavy_hitters(estimated_counts, dict(collect_rows(df.groupBy("k").count())))


def assert_percentiles(rows, sorted_values):
    assert [pct for pct, _ in rows] == (list(range(1, 100)) if sorted_values else [])
    assert [value for _, value in rows] == sorted(value for _, value in rows)
    for pct, value in rows:
        lower_rank = bisect_left(sorted_values, value)
        upper_rank = bisect_right(sorted_values, value)
        target_rank = len(sorted_values) * pct / 100
        tolerance = len(sorted_values) / 1000 + 1
        assert (
            lower_rank < upper_rank
            and lower_rank <= target_rank + tolerance
            and upper_rank >= target_rank - tolerance
        )


def test_approx_percentiles(spark, any_dir):
    values = [
        v
        for (v,) in sql_rows(
            any_dir, "SELECT v FROM ints_a WHERE v IS NOT NULL ORDER BY v"
        )
    ]
    assert_percentiles(
        collect_rows(estimates.approx_percentiles(spark, any_dir)), values
    )


def test_approx_percentiles_beyond_sketch_capacity(spark):
    df = spark.range(2_000_000, numPartitions=20)
    assert_percentiles(
        collect_rows(sketches.approx_percentiles(df, "id", range(1, 100))),
        range(2_000_000),
    )
