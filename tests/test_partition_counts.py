"""Tests that per-key operators honor the requested number of output partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, spark_partition_id

from keyfold.operators import grouping, keyed, sketches, vectors
from keyfold.plans.sizing import shuffle_partitions
from keyfold.queries.partitions import COUNTS_BY_KIND_SQL, copartition_results
from tests.support import assert_rows_equal_unordered, make_df, collect_rows, sql_rows

OPERATORS = {
    "key_statistics": lambda df, **kwargs: keyed.key_statistics(df, "k", "v", **kwargs),
    "distinct_count_by_key": lambda df, **kwargs: keyed.distinct_count_by_key(
        df, "k", "v", **kwargs
    ),
    "first_by_key": lambda df, **kwargs: keyed.first_by_key(
        df, "k", [asc("v")], 2, **kwargs
    ),
    "top_values_by_key": lambda df, **kwargs: keyed.top_values_by_key(
        df, "k", "v", 2, **kwargs
    ),
    "latest_by_key": lambda df, **kwargs: keyed.latest_by_key(df, "k", "v", **kwargs),
    "most_common_by_key": lambda df, **kwargs: keyed.most_common_by_key(
        df, "k", "v", **kwargs
    ),
    "approx_distinct_by_key": lambda df, **kwargs: sketches.approx_distinct_by_key(
        df, "k", "v", **kwargs
    ),
    "sum_vectors_by_key": lambda df, **kwargs: vectors.sum_vectors_by_key(
        df, "k", array("v"), **kwargs
    ),
    "cogroup_chained": lambda df, **kwargs: grouping.cogroup_chained(
        {"a": df}, {"b": df}, "k", **kwargs
    ),
    "cogroup_reduce": lambda df, **kwargs: grouping.cogroup_reduce(
        [df, df], "k", F.sum("v"), **kwargs
    ),
    "group_by_key_chunked": lambda df, **kwargs: grouping.group_by_key_chunked(
        df, "k", "v", "v", 2, **kwargs
    ),
    "cogroup_chunked": lambda df, **kwargs: grouping.cogroup_chunked(
        {"a": df.select("*", -df.v)}, "k", "v", 2, **kwargs
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_num_partitions_sets_partition_count_without_changing_rows(spark, name):
    df = make_df(spark, [(n % 7, n) for n in range(40)], "k int, v int")
    result_df = OPERATORS[name](df, num_partitions=3)
    assert result_df.rdd.getNumPartitions() == 3
    assert_rows_equal_unordered(result_df, collect_rows(OPERATORS[name](df)))


def test_num_partitions_equal_to_shuffle_partitions_is_preserved_downstream(spark):
    num_partitions = shuffle_partitions(spark)
    keys_df = spark.range(500).toDF("k")
    totals_df = keyed.reduce_by_key(
        keys_df.selectExpr("k % 500 AS k"), "k", "k", num_partitions=num_partitions
    )
    partition_ids_df = totals_df.select("k", spark_partition_id())
    expected = collect_rows(
        keys_df.repartition(num_partitions, "k").select("k", spark_partition_id())
    )
    assert_rows_equal_unordered(partition_ids_df.union(partition_ids_df), expected * 2)


def test_results_are_copartitioned_by_key(spark, any_dir):
    rows = collect_rows(copartition_results(spark, any_dir))
    assert_rows_equal_unordered(
        [row[:3] for row in rows], sql_rows(any_dir, COUNTS_BY_KIND_SQL)
    )
    assert len({(k, partition_id) for _, k, _, partition_id in rows}) == len(
        {k for _, k, _, _ in rows}
    )
    assert {partition_id for *_, partition_id in rows} <= {0, 1}


@pytest.mark.parametrize("count", [2, 8])
def test_copartitioned_results_have_no_empty_partitions(spark, generated_dir, count):
    rows = collect_rows(copartition_results(spark, str(generated_dir), count))
    non_empty_partitions = {(kind, partition_id) for kind, _, _, partition_id in rows}
    assert non_empty_partitions == {
        (kind, partition_id)
        for kind in ("distinct", "vectors", "cogroup")
        for partition_id in range(count)
    }
