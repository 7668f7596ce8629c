import threading

import pytest

from keyfold.functions.arrays import array_sum, is_complete_array, zip_add
from keyfold.functions.predicates import BelowThreshold
from keyfold.functions.records import person, struct_with_defaults
from keyfold.functions.text import PERSON_FORMAT, PERSON_COUNT_FORMAT, render
from keyfold.functions.user import UnserializableFunctionError, user_function
from keyfold.queries.rows import filter_parameter
from keyfold.sources.readers import inclusive_range
from tests.odd_tables import INT_MAX
from tests.support import make_df, get_physical_plan, collect_rows


def collect_values(df, column):
    return [value for (value,) in collect_rows(df.select(column))]


def test_array_arithmetic(spark):
    rows = [
        ([1, 2, 3], [4, 5, 6]),
        ([INT_MAX, None, 1], [1, 2]),
        ([], [1]),
        (None, [1]),
        ([None], None),
    ]
    df = make_df(spark, rows, "a array<int>, b array<int>")
    assert collect_values(df, zip_add("a", "b")) == [
        [5, 7, 9],
        [2**31, 2],
        [],
        None,
        None,
    ]
    assert collect_values(df, array_sum("a")) == [6, 2**31, 0, None, 0]
    assert collect_values(df, is_complete_array("a", 3)) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_below_threshold_supports_default_and_custom_values(spark):
    numbers_df = inclusive_range(spark, 1, 100)
    assert numbers_df.filter(BelowThreshold()("v")).count() == 9
    assert numbers_df.filter(BelowThreshold(25)("v")).count() == 24


def test_filter_uses_predicate_pushdown_and_column_pruning(spark, generated_dir):
    plan = get_physical_plan(filter_parameter(spark, str(generated_dir), 25))
    assert (
        "LessThan(v,25)" in plan
        and "ReadSchema: struct<pair_id:bigint,k:string,v:int>" in plan
    )


def test_person_applies_default_only_to_null_age(spark):
    df = make_df(spark, [("A", None), (None, None), ("B", -1)], "name string, age int")
    assert collect_values(df, person()) == [("A", 0), (None, 0), ("B", -1)]


def test_struct_with_defaults_rejects_unknown_fields(spark):
    with pytest.raises(ValueError, match="unknown fields"):
        struct_with_defaults({"name": "name"}, {"age": 0})


def test_render_formats_nulls_and_does_not_escape_values(spark):
    df = make_df(
        spark,
        [("A", 0, 2), (None, None, 1), ("{}%s\n", 1, 1)],
        "name string, age int, n long",
    )
    assert collect_values(
        df, render(PERSON_COUNT_FORMAT, render(PERSON_FORMAT, "name", "age"), "n")
    ) == [
        "Person - Person(A,0), Count - 2",
        "Person - Person(null,null), Count - 1",
        "Person - Person({}%s\n,1), Count - 1",
    ]
    with pytest.raises(ValueError, match="takes 2 values"):
        render(PERSON_FORMAT, "name")


@pytest.mark.parametrize("vectorized", [False, True])
def test_udf_skips_nulls_and_preserves_integer_precision(spark, vectorized):
    offset = 1
    add = user_function(lambda a, b: a + b + offset, "long", vectorized=vectorized)
    rows = [(None, 1), (2**60, 2), (1, None), (5, 5)]
    assert collect_values(
        make_df(spark, rows, "a long, b long").coalesce(1), add("a", "b")
    ) == [None, 2**60 + 3, None, 11]
    assert collect_values(
        make_df(spark, rows[:1], "a long, b long"), add("a", "b")
    ) == [None]


@pytest.mark.parametrize(
    "mapper, vectorized",
    [
        (lambda name, age: len(name or "") + (age or 0), False),
        (lambda names, ages: names.fillna("").str.len() + ages.fillna(0), True),
    ],
)
def test_udf_receives_nulls_when_skip_nulls_is_disabled(spark, mapper, vectorized):
    df = make_df(
        spark,
        [("Ann", None), (None, 2**60 + 1), (None, None), ("Bo", 3)],
        "name string, age long",
    ).coalesce(1)
    null_aware_udf = user_function(
        mapper, "long", vectorized=vectorized, skip_nulls=False
    )
    assert collect_values(df, null_aware_udf("name", "age")) == [3, 2**60 + 1, 0, 5]


def test_udf_accepts_and_returns_structs(spark):
    increment_age = user_function(
        lambda p: {"name": p["name"], "age": p["age"] + 1},
        "struct<name:string,age:int>",
    )
    df = make_df(spark, [("A", 1), None], "p struct<name:string,age:int>").coalesce(1)
    assert collect_values(df, increment_age("p")) == [("A", 2), None]


def test_udf_rejects_unserializable_bound_method_but_accepts_closure(spark):
    class UnserializableFilter:
        def __init__(self):
            self.threshold = 10
            self.lock = threading.Lock()

        def accepts(self, value):
            return value < self.threshold

    with pytest.raises(UnserializableFunctionError, match="accepts"):
        user_function(UnserializableFilter().accepts, "boolean")
    threshold = UnserializableFilter().threshold
    assert (
        inclusive_range(spark, 1, 100)
        .filter(user_function(lambda v: v < threshold, "boolean")("v"))
        .count()
        == 9
    )


def test_udf_rejects_closure_capturing_spark_session(spark):
    with pytest.raises(UnserializableFunctionError):
        user_function(lambda value: spark.range(value).count(), "long")
