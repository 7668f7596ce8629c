"""Grouping and cogrouping by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from keyfold.functions.aggregates import sum_with_initial
from keyfold.functions.arrays import array_sum
from keyfold.operators import grouping
from keyfold.sources.tables import FLAG_PAIRS, INT_PAIRS, TEXT_PAIRS


def group_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each key's values into a sorted array and compute its sum."""
    groups = grouping.group_by_key(INT_PAIRS.read(spark, data_dir), "k", "v", "vs")
    return groups.withColumn("total", array_sum("vs"))


GROUP_BY_KEY_SQL = """
SELECT k, list(v ORDER BY v NULLS FIRST) AS vs, coalesce(sum(v), 0)::BIGINT AS total FROM int_pairs GROUP BY k
"""


def group_by_key_chunked(
    spark: SparkSession, data_dir: str, chunk_size: int = 1000
) -> DataFrame:
    """Collect each key's values in arrival order into bounded-size arrays, which scales to groups of any size."""
    return grouping.group_by_key_chunked(
        INT_PAIRS.read(spark, data_dir), "k", "pair_id", "v", chunk_size, "vs"
    )


GROUP_BY_KEY_CHUNKED_SQL = """
SELECT k, idx // 1000 AS chunk_no, list(v ORDER BY idx) AS vs
FROM (SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY pair_id) - 1 AS idx FROM int_pairs)
GROUP BY k, chunk_no
"""


def cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup integers and strings by key, with one array column per input."""
    return grouping.cogroup(_read_cogroup_inputs(spark, data_dir), "k")


COGROUP_SQL = """
SELECT coalesce(i.k, t.k) AS k, coalesce(vs, []) AS vs, coalesce(ss, []) AS ss
FROM (SELECT k, list(v ORDER BY v NULLS FIRST) AS vs FROM int_pairs GROUP BY k) i
FULL JOIN (SELECT k, list(s ORDER BY s NULLS FIRST) AS ss FROM text_pairs GROUP BY k) t ON i.k IS NOT DISTINCT FROM t.k
"""


def cogroup_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup integers with strings, then cogroup the result with flags, nesting the first two arrays."""
    flags = FLAG_PAIRS.read(spark, data_dir).select("k", "w")
    return grouping.cogroup_chained(
        _read_cogroup_inputs(spark, data_dir), {"ws": flags}, "k", "pairs"
    )


COGROUP_CHAINED_SQL = f"""
SELECT coalesce(c.k, f.k) AS k, coalesce(pairs, []) AS pairs, coalesce(ws, []) AS ws
FROM (SELECT k, [struct_pack(vs, ss)] AS pairs FROM ({COGROUP_SQL})) c
FULL JOIN (SELECT k, list(w ORDER BY w NULLS FIRST) AS ws FROM flag_pairs GROUP BY k) f ON c.k IS NOT DISTINCT FROM f.k
"""


def cogroup_chunked(
    spark: SparkSession, data_dir: str, chunk_size: int = 1000
) -> DataFrame:
    """Cogroup integers and strings by key into bounded-size chunks, in arrival order."""
    ints = INT_PAIRS.read(spark, data_dir).select(
        "k", col("pair_id").alias("arrival"), "v"
    )
    texts = TEXT_PAIRS.read(spark, data_dir).select(
        "k", col("text_id").alias("arrival"), "s"
    )
    return grouping.cogroup_chunked(
        {"vs": ints, "ss": texts}, "k", "arrival", chunk_size
    )


COGROUP_CHUNKED_SQL = f"""
WITH texts AS (
    SELECT k, idx // 1000 AS chunk_no, list(s ORDER BY idx) AS ss
    FROM (SELECT k, s, row_number() OVER (PARTITION BY k ORDER BY text_id) - 1 AS idx FROM text_pairs)
    GROUP BY k, chunk_no
)
SELECT coalesce(i.k, t.k) AS k, coalesce(i.chunk_no, t.chunk_no) AS chunk_no, coalesce(vs, []) AS vs,
       coalesce(ss, []) AS ss
FROM ({GROUP_BY_KEY_CHUNKED_SQL}) i FULL JOIN texts t ON i.k IS NOT DISTINCT FROM t.k AND i.chunk_no = t.chunk_no
"""


def cogroup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate integers, strings and flags into one flat summary row per key."""
    return grouping.cogroup_reduce(
        [table.read(spark, data_dir) for table in (INT_PAIRS, TEXT_PAIRS, FLAG_PAIRS)],
        "k",
        sum_with_initial("v").alias("total"),
        count("s").alias("n_texts"),
        count_if("w").alias("n_true"),
        count_if(~col("w")).alias("n_false"),
    )


COGROUP_SUMMARY_SQL = """
SELECT k, coalesce(sum(v), 0)::BIGINT AS total, count(s) AS n_texts, count(*) FILTER (w) AS n_true,
       count(*) FILTER (NOT w) AS n_false
FROM (FROM int_pairs UNION ALL BY NAME FROM text_pairs UNION ALL BY NAME FROM flag_pairs) GROUP BY k
"""


def _read_cogroup_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "vs": INT_PAIRS.read(spark, data_dir).select("k", "v"),
        "ss": TEXT_PAIRS.read(spark, data_dir).select("k", "s"),
    }
