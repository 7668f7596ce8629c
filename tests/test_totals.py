import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import product

from keyfold.operators import totals
from keyfold.sources.readers import inclusive_range
from tests.odd_tables import INT_MAX
from tests.support import make_df, collect_rows


@pytest.mark.parametrize(
    "values, total", [([1, 2, 3], 6), ([INT_MAX, 1, None], 2**31), ([None], None)]
)
def test_reduce_sums_by_default(spark, values, total):
    assert collect_rows(totals.reduce_values(make_df(spark, values, "v int"), "v")) == [
        (total,)
    ]


def test_reduce_accepts_custom_aggregate_function(spark):
    assert collect_rows(
        totals.reduce_values(make_df(spark, ["b", "a"], "v string"), "v", F.min)
    ) == [("a",)]


def test_reduce_raises_on_empty_input_even_if_result_column_is_unused(spark):
    with pytest.raises(PySparkException, match="empty collection"):
        totals.reduce_values(make_df(spark, [], "v int"), "v").count()


@pytest.mark.parametrize(
    "values, start, slices, total",
    [
        ([1, 2, 3, 4, 5], 5, 3, 35),
        ([1, 2, 3, 4, 5], 5, None, 20),
        ([], 5, 3, 20),
        ([], 0, None, 0),
        ([None], 0, 2, 0),
    ],
)
def test_fold_is_independent_of_physical_partitioning(
    spark, values, start, slices, total
):
    assert collect_rows(
        totals.fold(make_df(spark, values, "v int").repartition(7), "v", start, slices)
    ) == [(total,)]


def test_fold_rejects_zero_slices(spark):
    with pytest.raises(ValueError, match="at least 1"):
        totals.fold(make_df(spark, [1], "v int"), "v", 5, 0)


def test_sum_and_max(spark):
    assert collect_rows(
        totals.aggregate_sum_max(inclusive_range(spark, 1, 100), "v")
    ) == [(5050, 100)]


@pytest.mark.parametrize("floor, largest", [(0, 0), (None, -1)])
def test_max_of_negative_values_respects_optional_lower_bound(spark, floor, largest):
    assert collect_rows(
        totals.aggregate_sum_max(make_df(spark, [-3, -2, -1], "v int"), "v", floor)
    ) == [(-6, largest)]


@pytest.mark.parametrize(
    "values, slices, total", [([3, None, 4], None, 24), ([3, 4], 3, 192), ([], 2, 8)]
)
def test_fold_with_product_reducer_and_initial_value(spark, values, slices, total):
    assert collect_rows(
        totals.fold(make_df(spark, values, "v int"), "v", 2, slices, reducer=product)
    ) == [(total,)]
