import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count, lit, struct

from keyfold.functions.arrays import array_sum
from keyfold.functions.sizes import element_bytes
from keyfold.operators import grouping
from keyfold.sources.files import stored_bytes
from keyfold.sources.writers import write_table
from tests.support import (
    assert_rows_equal_unordered,
    make_df,
    get_physical_plan,
    collect_rows,
    count_shuffles,
)


@pytest.fixture
def ints(spark):
    return make_df(
        spark, [("A", 1), ("B", 1), ("A", 1), ("A", 2), ("B", 3)], "k string, v int"
    )


@pytest.fixture
def texts(spark):
    return make_df(
        spark,
        [("A", "ABC"), ("B", "DEF"), ("A", "GHI"), ("A", "JKL"), ("B", "MNO")],
        "k string, s string",
    )


def test_group_then_sum(ints):
    grouped = grouping.group_by_key(ints, "k", "v").withColumn(
        "total", array_sum("values")
    )
    assert_rows_equal_unordered(grouped, [("A", [1, 1, 2], 4), ("B", [1, 3], 4)])


def test_group_by_key_preserves_nulls_and_duplicates(spark):
    df = make_df(
        spark, [(None, v) for v in [2, 1, None, 2, 1, None]], "k string, v int"
    )
    assert_rows_equal_unordered(
        grouping.group_by_key(df, "k", "v"), [(None, [None, None, 1, 1, 2, 2])]
    )


def test_cogroup_returns_empty_array_for_missing_side(spark, ints):
    people_df = make_df(
        spark,
        [("A", "x", 2), ("A", "x", 1), ("Z", None, None)],
        "k string, name string, age int",
    )
    assert_rows_equal_unordered(
        grouping.cogroup({"vs": ints, "people": people_df}, "k"),
        [
            ("A", [1, 1, 2], [("x", 1), ("x", 2)]),
            ("B", [1, 3], []),
            ("Z", [], [(None, None)]),
        ],
    )


def test_chained_cogroup_nests_groups_with_single_repartition(spark, ints, texts):
    flags = [
        ("A", True),
        ("B", False),
        ("A", True),
        ("A", False),
        ("B", True),
        ("Z", True),
    ]
    outer_inputs = {"ws": make_df(spark, flags, "k string, w boolean")}
    chained = grouping.cogroup_chained({"vs": ints, "ss": texts}, outer_inputs, "k")
    assert (
        "Join" not in get_physical_plan(chained)
        and get_physical_plan(chained).count("REPARTITION_BY_COL") == 1
    )
    assert_rows_equal_unordered(
        chained,
        [
            ("A", [([1, 1, 2], ["ABC", "GHI", "JKL"])], [False, True, True]),
            ("B", [([1, 3], ["DEF", "MNO"])], [False, True]),
            ("Z", [], [True]),
        ],
    )


@pytest.mark.parametrize(
    "values, kind", [([1] * 25, "int"), (["x" * 50] * 2, "string")]
)
def test_rejects_oversized_group_before_collecting_values(
    spark, monkeypatch, values, kind
):
    monkeypatch.setattr(grouping, "MAX_ROW_BYTES", 100)
    df = make_df(
        spark,
        [(n, "hot", value) for n, value in enumerate(values)],
        f"id long, k string, v {kind}",
    )
    df = df.union(
        df.withColumn("id", col("id") + 100).withColumn("k", col("id").cast("string"))
    )
    with pytest.raises(grouping.GroupTooLargeError, match="chunked"):
        grouping.group_by_key(df, "k", "v")
    assert grouping.group_by_key(df, "id", "v").count() == 2 * len(values)


def test_rejects_oversized_group_from_highly_compressed_input(spark, tmp_path):
    half_group_df = spark.range(120_000, numPartitions=2).select(
        lit("hot").alias("k"), lit("x" * 10_000).alias("s")
    )
    half_group_df = write_table(half_group_df, str(tmp_path / "half"))
    assert stored_bytes(spark, str(tmp_path)) < 1 << 20
    with pytest.raises(grouping.GroupTooLargeError):
        grouping.group_by_key(half_group_df.union(half_group_df), "k", "s")
    with pytest.raises(grouping.GroupTooLargeError):
        grouping.cogroup_chained(
            {"a": half_group_df},
            {"b": half_group_df.withColumn("s", array(struct("s")))},
            "k",
        )


def test_element_bytes_matches_spark_array_layout(spark):
    schema = "i int, s string, b boolean, r struct<name:string,ages:array<int>>, m map<string,long>"
    df = make_df(
        spark,
        [(1, "é" * 9, True, ("name", [1, 2, 3]), {"a": 1}), (None,) * 5] * 32,
        schema,
    ).coalesce(1)
    for field in df.schema:
        array_df = df.agg(collect_list(struct(field.name))[field.name])
        (row,) = array_df._jdf.queryExecution().executedPlan().executeCollect()
        ((computed_bytes,),) = collect_rows(
            df.agg(F.sum(element_bytes(col(field.name), field.dataType)))
        )
        assert computed_bytes == row.getArray(0).getSizeInBytes() - 8


def test_chunks_preserve_order_across_segments(spark, either_size):
    values = [None if n % 11 == 0 else n * 37 % 101 for n in range(1000)]
    df = make_df(
        spark,
        [("hot", n * 3, v) for n, v in enumerate(values)] + [(None, 5, 1)],
        "k string, id long, v int",
    )
    expected = [
        ("hot", start // 64, values[start : start + 64]) for start in range(0, 1000, 64)
    ] + [(None, 0, [1])]
    assert_rows_equal_unordered(
        grouping.group_by_key_chunked(df.repartition(5), "k", "id", "v", 64), expected
    )


def test_chunked_cogroup_pads_shorter_side_with_empty_arrays(spark):
    ints_df = make_df(
        spark, [("A", 3, 30), ("A", 1, 10), ("A", 2, None)], "k string, id long, v int"
    )
    texts_df = make_df(
        spark, [("A", 9, "x"), ("B", 1, "y")], "k string, id long, s string"
    )
    assert_rows_equal_unordered(
        grouping.cogroup_chunked({"vs": ints_df, "ss": texts_df}, "k", "id", 2),
        [("A", 0, [10, None], ["x"]), ("A", 1, [30], []), ("B", 0, [], ["y"])],
    )


def test_cogroup_reduce_avoids_row_fanout(ints, texts):
    summary = grouping.cogroup_reduce([ints, texts], "k", F.sum("v"), count("s"))
    assert count_shuffles(summary) == 1
    assert_rows_equal_unordered(summary, [("A", 4, 3), ("B", 4, 2)])


def test_rejects_invalid_arguments(ints):
    with pytest.raises(ValueError, match="chunk_size"):
        grouping.group_by_key_chunked(ints, "k", "v", "v", 0)
    with pytest.raises(ValueError, match="must differ"):
        grouping.cogroup_chained({"vs": ints}, {"vs": ints}, "k")
