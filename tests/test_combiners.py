import math
import operator
import threading

import pytest
from pyspark import TaskContext

from keyfold.functions.user import UnserializableFunctionError
from keyfold.operators import combiners
from keyfold.operators.combiners import (
    BatchCombiner,
    Combiner,
    combine_by_key_with,
    combine_with,
    rollup_with,
)
from keyfold.sources.readers import inclusive_range
from tests.support import (
    assert_rows_equal_unordered,
    make_df,
    get_physical_plan,
    collect_rows,
    session_settings,
    count_shuffles,
)


@pytest.fixture
def tiny_batches(spark):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        yield


def make_list_combiner():
    """Return a combiner that mutates its state in place, to expose any state shared between keys."""

    def add(state, value):
        state.append(value)
        return state

    return Combiner.from_zero("array<long>", [], add, operator.iadd)


def make_count_combiner():
    return Combiner.from_zero("long", 0, lambda n, _: n + 1, operator.add)


def test_state_type_can_differ_from_value_type(spark):
    sum_and_count = Combiner(
        "total long, n long",
        create=lambda value: {"total": value, "n": 1},
        add=lambda state, value: {"total": state["total"] + value, "n": state["n"] + 1},
        merge=lambda a, b: {"total": a["total"] + b["total"], "n": a["n"] + b["n"]},
    )
    pairs_df = make_df(
        spark, [("A", 1), ("B", 1), ("A", 1), ("A", 2), ("B", 3)], "k string, v int"
    )
    states_df = combine_by_key_with(pairs_df, "k", "v", sum_and_count)
    assert count_shuffles(states_df) == 2 and get_physical_plan(states_df).rindex(
        "Exchange"
    ) < get_physical_plan(states_df).index("add_values")
    assert_rows_equal_unordered(states_df, [("A", (4, 3)), ("B", (4, 2))])


def test_reduces_with_custom_binary_function(spark):
    pairs_df = make_df(
        spark,
        [("A", None), ("A", 12), ("A", 18), ("A", None), ("B", None), ("C", 9)],
        "k string, v int",
    )
    gcd_df = rollup_with(
        pairs_df.coalesce(2), "k", "v", Combiner.from_reducer("int", math.gcd)
    )
    assert_rows_equal_unordered(
        gcd_df, [(False, "A", 6), (False, "B", None), (False, "C", 9), (True, None, 3)]
    )


def test_global_aggregation(spark):
    sum_and_max = Combiner.from_zero(
        "array<long>",
        [0, 0],
        lambda s, v: [s[0] + v, max(s[1], v)],
        lambda a, b: [a[0] + b[0], max(a[1], b[1])],
    )
    assert collect_rows(
        combine_with(inclusive_range(spark, 1, 100), "v", sum_and_max)
    ) == [([5050, 100],)]
    assert collect_rows(
        combine_with(make_df(spark, [], "v int"), "v", sum_and_max)
    ) == [([0, 0],)]


@pytest.mark.parametrize("block_bytes", [2, 10_000])
def test_early_flush_preserves_mutable_states(
    spark, monkeypatch, tiny_batches, block_bytes
):
    monkeypatch.setattr(combiners, "BLOCK_BYTES", block_bytes)
    rows = [([None, "a", "b", "c", "d"][n % 5], 2**60 + n) for n in range(60)]
    states = collect_rows(
        rollup_with(
            make_df(spark, rows, "k string, v long").coalesce(2),
            "k",
            "v",
            make_list_combiner(),
        )
    )
    expected = [
        (False, key, [v for k, v in rows if k == key]) for key in {k for k, _ in rows}
    ]
    assert_rows_equal_unordered(
        [(*row[:2], sorted(row[2])) for row in states],
        [*expected, (True, None, [v for _, v in rows])],
    )


def test_batch_combiner_is_called_once_per_block_for_all_keys(spark, tiny_batches):
    def add(grouped_values):
        return grouped_values.agg(total="sum").assign(
            rows_in_call=len(grouped_values.obj)
        )

    combiner = BatchCombiner(
        "total long, rows_in_call long", add, lambda states: states.sum()
    )
    rows = [
        ([None, "a", "b"][n % 3], None if n % 4 == 0 else 2**55 + n) for n in range(60)
    ]
    states_df = rollup_with(
        make_df(spark, rows, "k string, v long").coalesce(1), "k", "v", combiner
    )
    totals = {key: sum(v or 0 for k, v in rows if k == key) for key in (None, "a", "b")}
    expected_by_key = [(False, key, (total, 60)) for key, total in totals.items()]
    assert_rows_equal_unordered(
        states_df, [*expected_by_key, (True, None, (sum(totals.values()), 180))]
    )


def test_limits_merge_fan_in_per_task_for_hot_key(spark, monkeypatch):
    """Each state tracks how many states were merged into it in the current stage, and the maximum across stages."""

    def merge(a, b):
        stage_id = TaskContext.get().stageId()
        n_merged = sum(
            state["merged"] if state["stage"] == stage_id else 1 for state in (a, b)
        )
        return {
            "stage": stage_id,
            "merged": n_merged,
            "most": max(n_merged, a["most"], b["most"]),
            "n": a["n"] + b["n"],
        }

    monkeypatch.setattr(combiners, "MERGE_SETS", 6)
    tracing_combiner = Combiner(
        "stage int, merged int, most int, n int",
        lambda _: {"stage": -1, "merged": 0, "most": 0, "n": 1},
        None,
        merge,
    )
    states_df = rollup_with(
        spark.range(36, numPartitions=36).selectExpr("'hot' AS k", "id"),
        "k",
        "id",
        tracing_combiner,
    )
    assert collect_rows(states_df.select("state.most", "state.n")) == [(6, 36)] * 2


def test_nested_and_float_keys_match_spark_group_by(spark):
    keys = [(None, 0.0), (None, -0.0), ((None, None), 1.0), (("a", []), 1.0)] + [
        (("a", [1]), math.nan)
    ] * 2
    df = make_df(
        spark,
        [(*key, 1) for key in keys * 2],
        "k struct<s:string,a:array<int>>, x double, v int",
    ).coalesce(3)
    counts_df = combine_by_key_with(df, ["k", "x"], "v", make_count_combiner())
    assert_rows_equal_unordered(
        counts_df.drop("x"), collect_rows(df.groupBy("k", "x").count().drop("x"))
    )


def test_rejects_unserializable_functions():
    lock = threading.Lock()
    with pytest.raises(UnserializableFunctionError):
        Combiner.from_zero("long", 0, operator.add, lambda a, b: lock and a + b)
