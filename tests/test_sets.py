from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from keyfold.operators import sets, totals
from keyfold.sources.readers import inclusive_range
from tests.support import (
    assert_rows_equal_unordered,
    make_df,
    get_physical_plan,
    collect_rows,
    count_shuffles,
)


def make_values_df(spark, values):
    return make_df(spark, values, "v int")


def assert_values(df, expected):
    assert_rows_equal_unordered(df, [(value,) for value in expected])


def test_union_keeps_duplicates_and_does_not_shuffle(spark):
    union_df = sets.union_all(
        make_values_df(spark, [1, 2, 3]),
        make_values_df(spark, [3, 4, 5, 6]),
        make_values_df(spark, [7, 8, 9]),
    )
    assert count_shuffles(union_df) == 0
    assert collect_rows(totals.count_rows(union_df)) == [(10,)]


def test_intersect_uses_one_shuffle_and_no_join(spark):
    intersection_df = sets.intersect(
        make_values_df(spark, [1, 2, 3, 3, 4, 5]), make_values_df(spark, [3, 4, 6])
    )
    assert count_shuffles(intersection_df) == 1 and "Join" not in get_physical_plan(
        intersection_df
    )
    assert_values(intersection_df, [3, 4])


def test_distinct_removes_duplicates(spark):
    assert_values(sets.distinct(make_values_df(spark, [1, 2, 3, 2, 4])), [1, 2, 3, 4])


def test_subtract_removes_all_matches_and_keeps_unmatched_duplicates(
    spark, either_size
):
    assert_values(
        sets.subtract(inclusive_range(spark, 1, 20), inclusive_range(spark, 1, 10)),
        range(11, 21),
    )
    assert_values(
        sets.subtract(
            make_values_df(spark, [1, 1, 2, 2, None]), make_values_df(spark, [2, None])
        ),
        [1, 1],
    )


def test_set_operations_resolve_columns_by_name(spark):
    left_df = make_df(spark, [("a", 1), ("a", 2), (None, None)], "name string, age int")
    right_df = make_df(spark, [(1, "a"), (None, None)], "age int, name string")
    assert_rows_equal_unordered(sets.subtract(left_df, right_df), [("a", 2)])
    assert_rows_equal_unordered(
        sets.intersect(left_df, right_df), [("a", 1), (None, None)]
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(*[st.lists(st.none() | st.integers(-1, 3), max_size=12)] * 2)
def test_set_operations_on_multisets_match_python_reference(spark, left, right):
    left_df = make_values_df(spark, left).repartition(3)
    right_df = make_values_df(spark, right)
    assert_values(
        sets.subtract(left_df, right_df),
        [value for value in left if value not in right],
    )
    assert_values(sets.intersect(left_df, right_df), set(left) & set(right))
    left_counts = Counter(left)
    right_counts = Counter(right)
    mismatches = [
        (v, left_counts[v], right_counts[v], left_counts[v] - right_counts[v])
        for v in {*left, *right}
        if left_counts[v] != right_counts[v]
    ]
    assert_rows_equal_unordered(sets.reconcile(left_df, right_df), mismatches)
