"""Test sessionization and as-of joins against pure Python reference implementations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from keyfold.operators.timelines import join_as_of, sessionize_by_key
from tests.support import (
    assert_rows_equal_unordered,
    make_df,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
    shuffle_row_counts,
    count_shuffles,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
TICK = timedelta(microseconds=1)
HALF_HOUR = timedelta(minutes=30)
EVENT_SCHEMA = "k string, ts timestamp, v int"
LEFT = "k string, id int, at int"
RIGHT = "k string, since int, rank int, s string"


def expected_sessions(events, max_gap):
    sessions = defaultdict(list)
    for k, ts, v in sorted(
        (event for event in events if event[1] is not None), key=lambda event: event[1]
    ):
        if not sessions[k] or ts - sessions[k][-1][-1][0] > max_gap:
            sessions[k].append([])
        sessions[k][-1].append((ts, v))
    for k, key_sessions in sessions.items():
        for session_index, rows in enumerate(key_sessions):
            values = [v for _, v in rows if v is not None]
            yield k, session_index, rows[0][0], rows[-1][0], (
                sum(values) if values else None
            ), len(rows)


def expected_matches(left_rows, right_rows):
    for k, row_id, event_time in left_rows:
        candidates = [
            row[1:]
            for row in right_rows
            if row[0] == k and None not in (event_time, row[1]) and row[1] <= event_time
        ]
        yield k, row_id, event_time, *max(
            candidates, key=lambda row: row[:2], default=[None] * 3
        ), bool(candidates)


def test_gap_equal_to_max_gap_continues_session(spark):
    start = EPOCH - HALF_HOUR - TICK
    timestamps = [start, start + HALF_HOUR, start + 2 * HALF_HOUR + TICK]
    events_df = make_df(
        spark,
        [
            (None, timestamps[0], 1),
            (None, timestamps[1], 2),
            (None, timestamps[2], None),
            (None, None, 8),
        ],
        EVENT_SCHEMA,
    )
    sessions_df = sessionize_by_key(events_df, "k", "ts", "v", HALF_HOUR)
    assert_rows_equal_unordered(
        sessions_df,
        [
            (None, 0, timestamps[0], timestamps[1], 3, 2),
            (None, 1, timestamps[2], timestamps[2], None, 1),
        ],
    )


@pytest.mark.parametrize("minutes", [0, 7, 30])
def test_sessionize_matches_python_reference(spark, minutes):
    rng = random.Random(minutes)
    timestamps = [None, *(EPOCH + timedelta(minutes=n) for n in range(-900, 900))]
    keys = ["a", "a", "A", None]
    values = [None, -3, 2**31 - 1]
    max_gap = timedelta(minutes=minutes)
    events = [
        (rng.choice(keys), rng.choice(timestamps), rng.choice(values))
        for _ in range(500)
    ]
    sessions_df = sessionize_by_key(
        make_df(spark, events, EVENT_SCHEMA), "k", "ts", "v", max_gap
    )
    assert_rows_equal_unordered(sessions_df, expected_sessions(events, max_gap))


def test_sessionize_preaggregates_before_first_shuffle_and_sorts_once(spark):
    sessions_df = sessionize_by_key(
        make_df(spark, [("a", EPOCH, 1)] * 9, EVENT_SCHEMA),
        "k",
        "ts",
        "v",
        HALF_HOUR,
        F.max,
    )
    assert count_shuffles(sessions_df) == 2
    assert "partial_max" in get_physical_plan(sessions_df).rpartition("Exchange")[2]
    assert get_physical_plan(sessions_df).count("- Sort ") == 1


def test_sessionize_shuffles_sparse_keys_once_and_hot_key_by_time_bucket(
    spark, as_if_large
):
    sparse_df = spark.range(10_000).selectExpr(
        "id % 2000 AS k", "timestamp_seconds(id * 60) AS ts", "1 AS v"
    )
    hot_key_df = spark.range(36_000).selectExpr(
        "-1L AS k", "timestamp_seconds(id) AS ts", "1 AS v"
    )
    sessions_df = sessionize_by_key(
        sparse_df.union(hot_key_df), "k", "ts", "v", HALF_HOUR
    )
    assert sum(shuffle_row_counts(sessions_df)) < 10_500
    assert_rows_equal_unordered(
        sessions_df.groupBy("total", "n").count(), [(1, 1, 10_000), (36_000, 36_000, 1)]
    )


def test_sessionize_preaggregates_many_bursty_keys_before_shuffle(spark, as_if_large):
    events_df = spark.range(40_000).selectExpr(
        "id div 20 AS k", "timestamp_seconds(id) AS ts", "1 AS v"
    )
    assert (
        sum(shuffle_row_counts(sessionize_by_key(events_df, "k", "ts", "v", HALF_HOUR)))
        < 4_500
    )


@pytest.mark.parametrize("minutes", [0, 30])
@pytest.mark.parametrize("hot_key", ["hot", None])
def test_sessionize_matches_python_reference_with_skew_nulls_and_duplicates(
    spark, as_if_large, hot_key, minutes
):
    rng = random.Random(minutes)
    values = [None, -3, 2**31 - 1]
    max_gap = timedelta(minutes=minutes)
    timestamps = [
        None,
        *(
            EPOCH + n * HALF_HOUR + offset_us * TICK
            for n in range(-20, 20)
            for offset_us in (-1, 0, 1)
        ),
    ]
    keys = [None, "", " ", "a", "A", *map(str, range(30))]
    hot_key_timestamps = rng.sample(timestamps, 40)
    events = [
        (rng.choice(keys), rng.choice(timestamps), rng.choice(values))
        for _ in range(600)
    ]
    events += events[:60] + [
        (hot_key, rng.choice(hot_key_timestamps), rng.choice(values))
        for _ in range(600)
    ]
    sessions_df = sessionize_by_key(
        make_df(spark, events, EVENT_SCHEMA), "k", "ts", "v", max_gap
    )
    assert "Union" in get_physical_plan(sessions_df)
    assert_rows_equal_unordered(sessions_df, expected_sessions(events, max_gap))


@pytest.mark.parametrize(
    "keys", [[], ["k", "j"], ["folded"]], ids=["no key", "two keys", "collated key"]
)
@pytest.mark.parametrize("reducer", [F.sum, F.max])
def test_sessionize_small_and_large_input_plans_return_same_rows_and_schema(
    request, spark, keys, reducer
):
    events_df = spark.range(300).selectExpr(
        "if(id < 200, 0, id % 40) AS k",
        "nullif(id % 2, 0) AS j",
        "collate(if(id % 3 = 0, 'a', 'A'), 'UTF8_LCASE') AS folded",
        "timestamp_seconds(if(id < 200, id, id * id * 4)) AS ts",
        "cast(id / 4 AS decimal(10, 2)) AS v",
    )
    small_plan_df = sessionize_by_key(events_df, keys, "ts", "v", HALF_HOUR, reducer)
    request.getfixturevalue("as_if_large")
    large_plan_df = sessionize_by_key(events_df, keys, "ts", "v", HALF_HOUR, reducer)
    assert large_plan_df.schema == small_plan_df.schema
    assert_rows_equal_unordered(large_plan_df, collect_rows(small_plan_df))


@pytest.mark.parametrize(
    "events", [[], [("a", None, 1), (None, None, None)]], ids=["no rows", "no times"]
)
def test_sessionize_returns_no_rows_without_timestamps(spark, either_size, events):
    assert (
        collect_rows(
            sessionize_by_key(
                make_df(spark, events, EVENT_SCHEMA), "k", "ts", "v", HALF_HOUR
            )
        )
        == []
    )


def test_sessionize_rejects_negative_gap(spark):
    with pytest.raises(ValueError, match="negative"):
        sessionize_by_key(make_df(spark, [], EVENT_SCHEMA), "k", "ts", "v", -TICK)


@pytest.mark.parametrize("n_right", [3, 400])
@pytest.mark.parametrize(
    "times", [range(200), [*range(40), *[20] * 60, *[None] * 30]], ids=["even", "tied"]
)
def test_as_of_join_matches_python_reference(spark, either_size, times, n_right):
    rng = random.Random(n_right)
    keys = ["hot"] * 6 + [None] * 3 + ["cold"]
    left_rows = [
        (rng.choice([*keys, "alone"]), n % 300, rng.choice(times)) for n in range(900)
    ]
    right_rows = [
        (rng.choice(keys), rng.choice(times), n, rng.choice([None, f"text {n}"]))
        for n in range(n_right)
    ]
    joined_df = join_as_of(
        make_df(spark, left_rows, LEFT),
        make_df(spark, right_rows, RIGHT),
        "k",
        "at",
        "since",
        "rank",
    )
    assert_rows_equal_unordered(joined_df, expected_matches(left_rows, right_rows))


@pytest.mark.parametrize("at", ["id", "7L"], ids=["many instants", "one instant"])
def test_as_of_join_distributes_hot_key_across_partitions(spark, as_if_large, at):
    left_df = spark.range(40_000).selectExpr("'hot' AS k", "id", f"{at} AS at")
    right_df = spark.range(0, 40_000, 5).selectExpr("'hot' AS k", "id AS since")
    joined_df = join_as_of(left_df, right_df, "k", "at", "since", "since")
    assert max_partition_fraction(joined_df) < 0.35
    assert joined_df.filter("since = at - at % 5").count() == 40_000


def test_as_of_join_rejects_duplicate_column_names(spark):
    left_df = make_df(spark, [], LEFT)
    with pytest.raises(ValueError, match="twice"):
        join_as_of(left_df, left_df, "k", "at", "at", "id")
