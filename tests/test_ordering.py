import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from keyfold.functions.user import user_function
from keyfold.operators import ordering
from keyfold.queries.ordering import sort_by_key
from keyfold.sources.writers import write_table
from tests.support import (
    assert_rows_equal_unordered,
    make_df,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
    session_settings,
    sort_key,
)

PEOPLE = [("A", 10), ("A", 20), ("B", 40), ("C", 20)]


def test_sort_by_key(spark):
    pairs_df = make_df(
        spark, [("A", 1), ("B", 1), ("A", 2), ("C", 4)], "k string, v int"
    )
    assert [k for k, _ in collect_rows(ordering.sort_by_key(pairs_df, "k"))] == [
        "A",
        "A",
        "B",
        "C",
    ]


def test_sort_by_composite_key(spark):
    rows = [
        (("A", 1), "A"),
        (("B", 1), "B"),
        (("A", 2), "C"),
        (("C", 4), "D"),
        (("A", 10), "E"),
    ]
    sorted_df = ordering.sort_by_key(
        make_df(spark, rows, "k struct<s:string,i:int>, name string"), "k"
    )
    assert [name for _, name in collect_rows(sorted_df)] == ["A", "C", "E", "B", "D"]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("index, field", [(0, "name"), (1, "age")])
def test_sort_by_field(spark, index, field, descending):
    sorted_df = ordering.sort_by(
        make_df(spark, PEOPLE, "name string, age int"),
        desc(field) if descending else field,
    )
    assert [row[index] for row in collect_rows(sorted_df)] == sorted(
        (row[index] for row in PEOPLE), reverse=descending
    )


@pytest.mark.parametrize("ascending", [True, False])
def test_strings_sort_by_code_point_with_null_smallest(spark, ascending):
    strings = [None, "", " a", "B", "a", "～", "\U0001f600"]
    sorted_df = ordering.sort_by_key(
        make_df(spark, strings[3:] + strings[:3], "k string"),
        "k",
        ascending,
        num_ranges=3,
    )
    assert [k for (k,) in collect_rows(sorted_df)] == (
        strings if ascending else strings[::-1]
    )


def test_sort_by_udf(spark):
    count_vowels = user_function(
        lambda word: sum(letter in "aeiou" for letter in word), "int"
    )
    words_df = make_df(spark, ["queue", "sky", "tree", None], "word string")
    sorted_df = ordering.sort_by(words_df, count_vowels("word").desc(), num_ranges=2)
    assert collect_rows(sorted_df) == [("queue",), ("tree",), ("sky",), (None,)]


def test_sort_distributes_hot_key_across_range_partitions(spark):
    df = spark.range(24_000, numPartitions=48).select(
        when(col("id") % 3 > 0, col("id")).alias("k")
    )
    assert max_partition_fraction(ordering.sort_by(df, "k", num_ranges=8)) < 0.2
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert max_partition_fraction(ordering.sort_by(df, "k")) < 0.2


@pytest.mark.parametrize("ascending, num_ranges", [(True, 1), (False, 5)])
def test_positions_are_consecutive_across_range_partitions(
    spark, odd_dir, ascending, num_ranges
):
    sorted_df = sort_by_key(spark, str(odd_dir), ascending, num_ranges)
    assert "SinglePartition" not in get_physical_plan(sorted_df)
    partition_ids, positions, keys = zip(
        *collect_rows(sorted_df.select(spark_partition_id(), "pos", "k"))
    )
    assert list(partition_ids) == sorted(partition_ids) and set(partition_ids) == set(
        range(num_ranges)
    )
    assert list(positions) == list(range(1, len(positions) + 1))
    assert list(keys) == sorted(keys, key=sort_key, reverse=not ascending)


def test_positions_are_preserved_after_write_and_shuffle(spark, tmp_path):
    sorted_df = ordering.with_sequence(
        ordering.sort_by(spark.range(500), desc("id"), num_ranges=4), "pos"
    )
    reloaded_df = write_table(sorted_df, str(tmp_path / "out")).repartition(3)
    assert_rows_equal_unordered(
        ordering.sequence_to_positions(reloaded_df, "pos"),
        [(500 - pos, pos) for pos in range(1, 501)],
    )


def test_top_n_avoids_global_sort(spark):
    top_df = ordering.top_n(spark.range(1000), 2, desc("id"))
    assert "TakeOrdered" in get_physical_plan(top_df)
    assert collect_rows(top_df) == [(1, 999), (2, 998)]
