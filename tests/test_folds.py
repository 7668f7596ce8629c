"""Tests for folds with user-defined operations, validated against per-slice folds in plain Python."""

import operator
import random
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyfold.operators.combiners import PairwiseCombiner
from keyfold.operators.folds import BinaryOperation, fold_by_key_with, fold_with
from tests.support import assert_rows_equal_unordered, make_df, collect_rows

PAIR_SCHEMA = "id int, k string, v int"


@pytest.fixture(params=[False, True], ids=["plain", "vectorized"])
def times(request):
    return BinaryOperation(
        "bigint", lambda a, b: a * b % 1009, vectorized=request.param
    )


@pytest.mark.parametrize("slices", [1, 7])
def test_fold_by_key_applies_initial_value_once_per_slice_containing_key(
    spark, times, slices
):
    rng = random.Random(slices)
    keys = ["hot"] * 30 + [None, *map(str, range(40))]
    pairs = [
        (n, rng.choice(keys), rng.choice([None, -4, 3, 2**31 - 1])) for n in range(300)
    ]
    partial_results = defaultdict(list)
    for slice_index in range(slices):
        rows = pairs[
            slice_index
            * len(pairs)
            // slices : (slice_index + 1)
            * len(pairs)
            // slices
        ]
        for key in {k for _, k, _ in rows}:
            partial_results[key].append(
                reduce(times.function, [v for _, k, v in rows if k == key and v], 5)
            )
    df = make_df(spark, pairs, PAIR_SCHEMA).repartition(3)
    folded = fold_by_key_with(
        df, "k", "v", 5, times, slices=slices, order="id", num_partitions=2
    )
    assert_rows_equal_unordered(
        folded,
        [
            (k, reduce(times.function, results))
            for k, results in partial_results.items()
        ],
    )
    assert folded.rdd.getNumPartitions() == 2


@pytest.mark.parametrize(
    "values, slices, total",
    [([], 3, 625), ([None], None, 5), ([2, None, -1], 2, 1009 - 250)],
)
def test_fold_applies_initial_value_once_per_slice_and_on_merge(
    spark, times, values, slices, total
):
    assert collect_rows(
        fold_with(make_df(spark, values, "v int"), "v", 5, times, slices)
    ) == [(total,)]


def test_slices_require_order_column_and_positive_count(spark, times):
    df = make_df(spark, [], PAIR_SCHEMA)
    with pytest.raises(ValueError, match="order"):
        fold_by_key_with(df, "k", "v", 5, times, slices=2)
    with pytest.raises(ValueError, match="at least 1"):
        fold_with(df, "v", 5, times, 0)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.none() | st.integers(-99, 99))))
def test_pairwise_reduction_includes_each_value_once(pairs):
    group_ids = np.array([group for group, _ in pairs], int)
    values = pa.array([v for _, v in pairs], pa.int64())
    values_by_group = [
        [v for g, v in pairs if g == group and v is not None]
        for group in range(group_ids.max(initial=-1) + 1)
    ]
    sums = PairwiseCombiner("bigint", operator.add).merge_groups(values, group_ids)
    assert sums.to_pylist() == [
        sum(group_values) if group_values else None for group_values in values_by_group
    ]


def test_pairwise_reduction_halves_batch_size_on_each_call():
    batch_sizes = []

    def add(a, b):
        batch_sizes.append(len(a))
        return a + b

    PairwiseCombiner("bigint", add).merge_groups(pa.array(range(16)), np.arange(16) % 2)
    assert batch_sizes == [8, 4, 2]


def test_pairwise_reduction_distinguishes_nan_from_null():
    values = pa.array([float("inf"), float("-inf")])
    assert np.isnan(
        PairwiseCombiner("double", operator.add)
        .merge_groups(values, np.zeros(2, int))[0]
        .as_py()
    )
