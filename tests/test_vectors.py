import pytest
from pyspark.errors import PySparkException

from keyfold.operators import vectors
from tests.odd_tables import INT_MAX
from tests.support import assert_rows_equal_unordered, make_df


def make_arrays_df(spark, values):
    return make_df(spark, values, "a array<int>")


@pytest.mark.parametrize(
    "values, totals",
    [
        ([[1, 2, 3], [4, 5, 6]], [5, 7, 9]),
        ([[1, 2, 3], [4, 5], None], [5, 7]),
        ([[1], []], []),
        ([[INT_MAX, None], [1, None]], [2**31, 0]),
        ([list(range(50)), list(range(33)), [1] * 48], [2 * n + 1 for n in range(33)]),
    ],
)
def test_reduce_truncates_to_shortest_array(spark, values, totals):
    assert_rows_equal_unordered(
        vectors.reduce_vectors(make_arrays_df(spark, values), "a"), enumerate(totals)
    )


@pytest.mark.parametrize("values", [[], [None]])
def test_reduce_raises_on_empty_or_all_null_input(spark, values):
    with pytest.raises(PySparkException, match="no array to add"):
        vectors.reduce_vectors(make_arrays_df(spark, values), "a").count()


@pytest.mark.parametrize(
    "values, width, totals",
    [
        ([[1, 2, 3], [4, 5, 6]], 3, [5, 7, 9]),
        ([[1, 2, 3], [4, 5, 6]], 2, [5, 7]),
        ([], 2, [0, 0]),
    ],
)
def test_fold_output_length_matches_requested_width(spark, values, width, totals):
    assert_rows_equal_unordered(
        vectors.fold_vectors(make_arrays_df(spark, values), "a", width),
        enumerate(totals),
    )


def test_fold_raises_on_short_arrays_unless_invalid_vectors_are_skipped(spark):
    df = make_arrays_df(spark, [[1], [2, None], None, []])
    with pytest.raises(PySparkException, match="Cannot fold an array of"):
        vectors.fold_vectors(df, "a", 2).collect()
    assert_rows_equal_unordered(
        vectors.fold_valid_vectors(df, "a", 2), [(0, 2, 3), (1, 0, 3)]
    )


def test_sum_by_key_truncates_to_shortest_array_per_key(spark):
    rows = [
        ("A", [1, 2]),
        ("A", [3, None, 5]),
        ("B", [1]),
        ("B", []),
        ("C", None),
        (None, [1] * 40),
    ]
    sums_df = vectors.sum_vectors_by_key(
        make_df(spark, rows, "k string, a array<int>"), "k", "a"
    )
    assert_rows_equal_unordered(
        sums_df, [("A", 2, [4, 2]), ("B", 2, []), (None, 1, [1] * 40)]
    )
