"""Tests that results stay correct when lost shuffle output is recomputed with a different input row order."""

import pytest
from pyspark.sql.functions import col, rand, when

from keyfold.operators import joins, ordering, scans
from tests.support import assert_rows_equal_unordered

ROWS = [(0 if n % 3 == 0 else n, n) for n in range(3000)]


@pytest.fixture
def unsteady(spark, as_if_large):
    """Return a DataFrame with fixed partition contents but a random row order on each evaluation."""
    df = spark.range(len(ROWS)).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k"), "id"
    )
    return df.mapInPandas(
        lambda batches: (batch.sample(frac=1) for batch in batches), df.schema
    )


def collect_with_executor_loss(df):
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    partition_ids = list(range(rdd.getNumPartitions()))
    rows_before_loss = sc.runJob(rdd, list, partition_ids[::2])
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return rows_before_loss + sc.runJob(rdd, list, partition_ids[1::2])


def test_executor_loss_corrupts_randomly_salted_shuffle(unsteady):
    salted = unsteady.withColumn("salt", rand(1)).repartition(8, "salt").drop("salt")
    assert sorted(map(tuple, collect_with_executor_loss(salted))) != sorted(ROWS)


def test_salted_join_tolerates_executor_loss(spark, unsteady):
    joined = joins.join(unsteady, spark.range(2).toDF("k"), "k", "full")
    assert_rows_equal_unordered(
        collect_with_executor_loss(joined), [(k, n, True, k < 2) for k, n in ROWS]
    )


def test_skewed_sort_tolerates_executor_loss(unsteady):
    assert_rows_equal_unordered(
        collect_with_executor_loss(ordering.sort_by(unsteady, "k")), ROWS
    )


def test_with_position_tolerates_executor_loss(unsteady):
    rows = sorted(
        map(
            tuple,
            collect_with_executor_loss(
                ordering.with_position(ordering.sort_by(unsteady, "k"))
            ),
        )
    )
    assert [row[:2] for row in rows] == list(
        enumerate(sorted(k for k, _ in ROWS), start=1)
    )
    assert_rows_equal_unordered([row[1:] for row in rows], ROWS)


def test_segmented_row_numbering_tolerates_executor_loss(unsteady):
    numbered = scans.number_in_order(unsteady, "k", "id")
    assert_rows_equal_unordered(
        collect_with_executor_loss(numbered),
        [(k, n, 0 if k else n // 3) for k, n in ROWS],
    )
