"""Event-time queries. Late rows are ordered by event time, not arrival time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from keyfold.operators import timelines
from keyfold.sources.tables import INT_PAIRS, TEXT_PAIRS


def sessions_by_key(
    spark: SparkSession, data_dir: str, max_gap_minutes: float = 30
) -> DataFrame:
    """Sessionizes pairs by key, splitting at gaps over ``max_gap_minutes``, and returns each session's sum and count."""
    pairs = INT_PAIRS.read(spark, data_dir)
    return timelines.sessionize_by_key(
        pairs, "k", "ts", "v", timedelta(minutes=max_gap_minutes)
    )


SESSIONS_BY_KEY_SQL = """
WITH marked AS (
    SELECT k, v, ts, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY k ORDER BY ts) > 1800000000 AS after_pause
    FROM int_pairs WHERE ts IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY k ORDER BY ts) AS session_no FROM marked)
SELECT k, session_no, min(ts) AT TIME ZONE 'UTC' AS first_ts, max(ts) AT TIME ZONE 'UTC' AS last_ts,
       sum(v)::BIGINT AS total, count(*) AS n
FROM numbered GROUP BY k, session_no
"""


def join_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joins each pair to its key's latest text as of the pair's event time, breaking ties by latest arrival."""
    pairs = INT_PAIRS.read(spark, data_dir).select("pair_id", "k", "v", "ts")
    texts = TEXT_PAIRS.read(spark, data_dir).withColumnRenamed("ts", "text_ts")
    joined = timelines.join_as_of(
        pairs, texts, "k", "ts", "text_ts", tie_break="text_id"
    )
    return joined.select("pair_id", "k", "v", "text_id", "s")


JOIN_AS_OF_SQL = """
WITH spans AS (
    SELECT *, lead(ts) OVER (PARTITION BY k ORDER BY ts, text_id) AS next_ts FROM text_pairs WHERE ts IS NOT NULL
)
SELECT pair_id, p.k, v, text_id, s FROM int_pairs p
LEFT JOIN spans t ON p.k IS NOT DISTINCT FROM t.k AND t.ts <= p.ts AND p.ts < coalesce(next_ts, 'infinity')
"""
