import itertools
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when, xxhash64

from keyfold.functions.text import INT_AND_CHAR_FORMAT, render
from keyfold.operators import joins
from keyfold.plans import skew
from keyfold.plans.skew import find_hot_keys
from tests.odd_tables import MIDNIGHT, TICK
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal_unordered,
    make_df,
    max_partition_fraction,
    get_physical_plan,
    session_settings,
    count_shuffles,
)

JOIN_TYPES = ["inner", "left", "right", "full"]
LEFT = [("A", 1), ("B", 1), ("A", 2), ("C", 4)]
RIGHT = [("A", True), ("B", False), ("A", False), ("D", False)]
MATCHED = [
    ("A", 1, True),
    ("A", 1, False),
    ("A", 2, True),
    ("A", 2, False),
    ("B", 1, False),
]


def run_join(spark, left, right, how, **options):
    left = make_df(spark, left, "k string, v int")
    right = make_df(spark, right, "k string, w boolean")
    return joins.join(left, right, "k", how, **options)


def reference_join(left, right, how, keys_match=lambda a, b: a == b):
    rows = [
        (k, v, w, True, True)
        for k, v in left
        for right_key, w in right
        if keys_match(k, right_key)
    ]
    if how in ("left", "full"):
        rows += [
            (k, v, None, True, False)
            for k, v in left
            if not any(keys_match(k, right_key) for right_key, _ in right)
        ]
    if how in ("right", "full"):
        rows += [
            (k, None, w, False, True)
            for k, w in right
            if not any(keys_match(k, left_key) for left_key, _ in left)
        ]
    flag_slice = {
        "inner": slice(0),
        "left": slice(4, 5),
        "right": slice(3, 4),
        "full": slice(3, 5),
    }[how]
    return [row[:3] + row[flag_slice] for row in rows]


@pytest.mark.parametrize(
    "how, flags, unmatched",
    [
        ("inner", (), []),
        ("left", (True,), [("C", 4, None, False)]),
        ("right", (True,), [("D", None, False, False)]),
        (
            "full",
            (True, True),
            [("C", 4, None, True, False), ("D", None, False, False, True)],
        ),
    ],
)
def test_each_join_type_returns_expected_rows(spark, how, flags, unmatched):
    assert_rows_equal_unordered(
        run_join(spark, LEFT, RIGHT, how), [row + flags for row in MATCHED] + unmatched
    )


def test_distinguishes_matched_null_value_from_unmatched_row(spark):
    joined = run_join(spark, [("A", 1), ("B", 2)], [("A", None)], "left")
    assert_rows_equal_unordered(joined, [("A", 1, None, True), ("B", 2, None, False)])


@pytest.mark.parametrize("null_safe", [True, False])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_join_with_hot_keys_on_either_or_both_sides(spark, as_if_large, how, null_safe):
    def make_rows(key_counts, values):
        return [
            (key, values[n % len(values)])
            for key, count in key_counts.items()
            for n in range(count)
        ]

    # Low-cardinality values leave most of a hot key's salt buckets empty; this must not produce unmatched rows.
    left = make_rows(
        {
            "left": 90,
            None: 40,
            "right": 2,
            "lonely left": 30,
            "cold": 2,
            "cold left": 1,
        },
        [1, None],
    )
    right = make_rows(
        {
            "left": 3,
            None: 30,
            "right": 80,
            "lonely right": 30,
            "cold": 2,
            "cold right": 1,
        },
        [True, None],
    )
    expected = reference_join(
        left, right, how, lambda a, b: a == b and (null_safe or a is not None)
    )
    assert_rows_equal_unordered(
        run_join(spark, left, right, how, null_safe=null_safe), expected
    )


def keyed_rows_strategy(value_strategy):
    run_strategy = st.tuples(
        st.sampled_from([None, "", "a", "A"]),
        value_strategy,
        st.sampled_from([1, 2, 20]),
    )
    return st.lists(run_strategy, max_size=5).map(
        lambda runs: [(k, v) for k, v, count in runs for _ in range(count)]
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    keyed_rows_strategy(st.none() | st.integers(0, 3)),
    keyed_rows_strategy(st.none() | st.booleans()),
    st.sampled_from(JOIN_TYPES),
)
def test_join_matches_reference_implementation(spark, left, right, how):
    with session_settings(spark, LARGE_INPUT_CONF):
        assert_rows_equal_unordered(
            run_join(spark, left, right, how), reference_join(left, right, how)
        )


def make_skewed_df(spark, num_rows=24_000):
    return spark.range(num_rows).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k"), "id"
    )


@pytest.mark.parametrize(
    "how, hot_side",
    [("inner", "left"), ("right", "left"), ("left", "right"), ("full", "right")],
)
def test_join_distributes_hot_key_across_partitions(spark, as_if_large, how, hot_side):
    inputs = [make_skewed_df(spark), spark.range(24_000).toDF("k")]
    joined = joins.join(*(inputs if hot_side == "left" else inputs[::-1]), "k", how)
    assert "NestedLoop" not in get_physical_plan(
        joined
    ) and "Cartesian" not in get_physical_plan(joined)
    assert max_partition_fraction(joined) < 0.2


def test_anti_and_semi_joins_distribute_hot_key_across_partitions(spark, as_if_large):
    assert (
        max_partition_fraction(
            joins.subtract_by_key(
                make_skewed_df(spark), spark.range(5, 50).toDF("k"), "k"
            )
        )
        < 0.2
    )
    assert (
        max_partition_fraction(
            joins.semi_join_by_key(make_skewed_df(spark), make_skewed_df(spark), "k")
        )
        < 0.2
    )


def test_broadcasts_small_side_without_shuffle(spark):
    assert (
        count_shuffles(
            joins.join(
                make_skewed_df(spark, 10**12), spark.range(10).toDF("k"), "k", "left"
            )
        )
        == 0
    )


@pytest.mark.parametrize("threshold", ["100k", "1k"])
def test_full_join_uses_spillable_sort_merge_regardless_of_size_estimate(
    spark, threshold
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined = joins.join(
            make_skewed_df(spark), spark.range(24_000).toDF("k"), "k", "full"
        )
        assert "SortMergeJoin" in get_physical_plan(
            joined
        ) and "ShuffledHashJoin" not in get_physical_plan(joined)
        assert joined.count() == 24_000 + 7999


@pytest.mark.parametrize("how", ["inner", "full"])
def test_join_distributes_high_fanout_key_across_partitions(spark, how):
    df = spark.range(50_000).select(
        when(col("id") % 100 == 0, 0).otherwise(col("id")).alias("k"), "id"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = joins.join(df, df, "k", how)
        assert (
            joined.count() == 500**2 + 49_500 and max_partition_fraction(joined) < 0.25
        )


@pytest.mark.parametrize("null_safe", [True, False])
def test_num_partitions_does_not_reintroduce_skew(spark, either_size, null_safe):
    right = spark.range(24_000).toDF("k")
    joined = joins.join(
        make_skewed_df(spark), right, "k", "left", null_safe=null_safe, num_partitions=8
    )
    assert joined.rdd.getNumPartitions() == 8 and max_partition_fraction(joined) < 0.25


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_hash_collisions_with_hot_key_do_not_drop_rows(
    spark, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(skew, "key_hash", lambda _, keys: xxhash64(*keys) % 2)
    left = LEFT + [("hot", n) for n in range(60)]
    right = RIGHT + [("hot", True)] * 30 + [(None, None)] * 40
    assert_rows_equal_unordered(
        run_join(spark, left, right, how), reference_join(left, right, how)
    )


def test_hot_key_matches_across_integer_types(spark, as_if_large):
    int_key_df = make_df(spark, [(1, n) for n in range(50)], "k int, v int")
    long_key_df = make_df(spark, [(1, "x")], "k long, s string")
    for joined in (
        joins.join(int_key_df, long_key_df, "k"),
        joins.lookup(int_key_df, long_key_df, "k"),
    ):
        assert_rows_equal_unordered(joined, [(1, n, "x") for n in range(50)])


@pytest.mark.parametrize(
    "keys", [("0D", "-0D"), ("'Key' COLLATE UTF8_LCASE", "'kEY' COLLATE UTF8_LCASE")]
)
def test_equal_keys_with_different_binary_representations_match(
    spark, as_if_large, keys
):
    left, right = (
        spark.range(n).selectExpr(f"if(id < 99, {key}, null) AS k", "id")
        for n, key in zip([50, 1], keys)
    )
    assert (
        joins.join(left, right, "k").count()
        == joins.semi_join_by_key(left, right, "k").count()
        == 50
    )


def test_self_join_on_composite_key(spark, either_size):
    rows = [(None, 1, 7)] * 20 + [(1, None, 8), (None, None, 9)]
    df = make_df(spark, rows, "a int, `b.c` int, v int")
    joined = joins.join(df, df, ["a", "b.c"], "full")
    assert joined.columns == ["a", "b.c", "v", "v_right", "has_left", "has_right"]
    assert_rows_equal_unordered(
        joined, [(*x, y[2], True, True) for x in rows for y in rows if x[:2] == y[:2]]
    )


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="how must be"):
        run_join(spark, LEFT, RIGHT, "sideways")
    with pytest.raises(ValueError, match="its own hot keys"):
        run_join(
            spark,
            LEFT,
            RIGHT,
            "full",
            left_hot=find_hot_keys(make_df(spark, ["D"] * 20, "k string"), "k"),
        )
    with pytest.raises(ValueError, match="two columns of one name"):
        joins.join(
            run_join(spark, LEFT, RIGHT, "left"),
            make_df(spark, ["A"], "k string"),
            "k",
            "left",
        )


@pytest.mark.parametrize("tolerance", [timedelta(0), timedelta(hours=5)])
def test_join_within_tolerance_includes_boundary(spark, tolerance):
    timestamps = [
        MIDNIGHT + timedelta(hours=hours) + offset
        for hours in range(0, 31, 5)
        for offset in (0 * TICK, TICK)
    ]
    df = make_df(
        spark, [(None, ts) for ts in [*timestamps, None]], "k string, ts timestamp"
    )
    expected = [
        (None, a, b) for a in timestamps for b in timestamps if abs(a - b) <= tolerance
    ]
    assert_rows_equal_unordered(
        joins.join_within_tolerance(df, df, "k", "ts", tolerance), expected
    )


def test_cross_join_rendered_as_lines(spark, either_size):
    numbers = [1, 2, 3, 4, 4, None]
    letters = ["a", "b", "c", None]
    joined = joins.product(
        make_df(spark, numbers, "v int"), make_df(spark, letters, "c string")
    )
    assert "NestedLoop" not in get_physical_plan(
        joined
    ) and "Cartesian" not in get_physical_plan(joined)
    lines = [
        f"Int Value - {v}, Char Value - {c}"
        for v, c in itertools.product(numbers, letters)
    ]
    assert_rows_equal_unordered(
        joined.select(render(INT_AND_CHAR_FORMAT, "v", "c")),
        [(line.replace("None", "null"),) for line in lines],
    )


def test_cross_join_with_empty_side_returns_no_rows(spark, either_size):
    non_empty_df = make_df(spark, [1], "v int")
    empty_df = make_df(spark, [], "v int")
    assert (
        joins.product(non_empty_df, empty_df).isEmpty()
        and joins.product(empty_df, non_empty_df).isEmpty()
    )
