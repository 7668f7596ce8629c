import random

import pytest
from pyspark.sql.functions import col, lit, when

from keyfold.operators import scans
from tests.odd_tables import MIDNIGHT, TICK
from tests.support import (
    COALESCING,
    assert_rows_equal_unordered,
    make_df,
    max_partition_fraction,
    collect_rows,
    session_settings,
    sort_key,
)

ORDERS = {
    "long": lambda n: 2**62 + n,
    "string": lambda n: chr(0xFF00 + n),
    "timestamp": lambda n: MIDNIGHT + n * TICK,
    "struct<day:int,id:long>": lambda n: (n // 50 or None, -n),
}


def tied_rows(order_type):
    """Generate rows with two hot keys, some rare keys, and many sort ties at null and at one other value."""
    rng = random.Random(1)
    make_sort_value = ORDERS[order_type]
    return [
        (
            rng.choice(["hot", "hot", None, f"cold{rng.randrange(40)}"]),
            rng.choice(
                [
                    None,
                    make_sort_value(200),
                    make_sort_value(rng.randrange(400)),
                    make_sort_value(rng.randrange(400)),
                ]
            ),
            rng.choice([None, 1, rng.randrange(-50, 50)]),
        )
        for _ in range(900)
    ]


@pytest.mark.parametrize("order_type", ORDERS)
def test_running_total_matches_python_reference(spark, as_if_large, order_type):
    rows = tied_rows(order_type)
    expected = [
        (
            key,
            sort_value,
            value,
            sum(
                v or 0
                for k, s, v in rows
                if k == key and sort_key(s) <= sort_key(sort_value)
            ),
        )
        for key, sort_value, value in rows
    ]
    df = make_df(spark, rows, f"k string, at {order_type}, v int")
    assert_rows_equal_unordered(scans.running_total(df, "k", "at", "v"), expected)


@pytest.mark.parametrize("keys", [["k"], []])
def test_tied_rows_get_consecutive_row_numbers(spark, as_if_large, keys):
    rows = tied_rows("long")
    numbered = collect_rows(
        scans.number_in_order(
            make_df(spark, rows, "k string, at long, v int"), keys, "at"
        )
    )
    assert_rows_equal_unordered([row[:3] for row in numbered], rows)
    groups = (
        [[row for row in numbered if row[0] == key] for key in {row[0] for row in rows}]
        if keys
        else [numbered]
    )
    for group in groups:
        group.sort(key=lambda row: row[3])
        assert [row[3] for row in group] == list(range(len(group)))
        assert [row[1] for row in group] == sorted(
            (row[1] for row in group), key=sort_key
        )


@pytest.mark.parametrize("copies_of_one_row", [False, True])
def test_running_total_distributes_hot_key_across_partitions(
    spark, as_if_large, copies_of_one_row
):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    order_col = key if copies_of_one_row else col("id")
    df = spark.range(30_000, numPartitions=64).select(
        key.alias("k"), order_col.alias("at")
    )
    assert max_partition_fraction(scans.running_total(df, "k", "at", lit(1))) < 0.25


WIDE_SCANS = {
    "numbers": (lambda df: scans.number_in_order(df, [], "id"), "idx = id"),
    "totals": (
        lambda df: scans.running_total(df, "k", "id", lit(1)),
        "running_total = id div 2 + 1",
    ),
    "ties": (
        lambda df: scans.running_total(df, "k", "tie", lit(1)),
        "running_total = 50 * (tie + 1)",
    ),
    "buckets": (
        lambda df: scans.bucket_by_position(df, "id", 4),
        "bucket = id div 25000",
    ),
    "slices": (lambda df: scans.assign_slices(df, "id", 4), "slice = id div 25000"),
}


@pytest.mark.parametrize("name", WIDE_SCANS)
def test_scans_can_be_planned_with_thousands_of_range_boundaries(
    spark, as_if_large, name
):
    scan, condition = WIDE_SCANS[name]
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "20000", COALESCING: "true"}
    ):
        result_df = scan(
            spark.range(100_000).selectExpr("id", "id % 2 AS k", "id div 100 AS tie")
        )
    assert result_df.filter(condition).count() == 100_000


@pytest.mark.parametrize(
    "count, buckets, expected",
    [(5, 3, [0, 1, 1, 2, 2]), (5, 4, [0, 1, 2, 3, 3]), (2, 5, [2, 4]), (0, 3, [])],
)
def test_remainder_rows_are_assigned_to_later_buckets(spark, count, buckets, expected):
    df = make_df(spark, [n * 10 for n in range(count)], "id long")
    assert_rows_equal_unordered(
        scans.bucket_by_position(df, "id", buckets),
        [(n * 10, n, b) for n, b in enumerate(expected)],
    )
    assert_rows_equal_unordered(
        scans.assign_slices(df, "id", buckets),
        [(n * 10, b) for n, b in enumerate(expected)],
    )


def test_slices_match_buckets_regardless_of_partitioning(spark):
    df = spark.range(5000).select((col("id") * col("id") * col("id")).alias("id"))
    bucketed_df = scans.bucket_by_position(df, "id", 7).drop("idx")
    assert_rows_equal_unordered(
        scans.assign_slices(df.repartition(3), "id", 7), collect_rows(bucketed_df)
    )
