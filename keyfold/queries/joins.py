"""Join queries, including semi and anti joins. All join keys use null-safe equality."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from keyfold.functions import text
from keyfold.functions.records import person_fields
from keyfold.operators import joins, sets
from keyfold.sources.tables import (
    FLAG_PAIRS,
    GLYPHS,
    INT_PAIRS,
    INTS_C,
    KEYED_PEOPLE,
    PEOPLE,
    TEXT_PAIRS,
)


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join integers with flags by key."""
    return _join_flags(spark, data_dir, "inner")


JOIN_INNER_SQL = "SELECT p.k, v, w FROM int_pairs p JOIN flag_pairs f ON p.k IS NOT DISTINCT FROM f.k"


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join integers with flags, keeping unmatched integers."""
    return _join_flags(spark, data_dir, "left")


JOIN_LEFT_SQL = """
SELECT p.k, v, w, flag_id IS NOT NULL AS has_right
FROM int_pairs p LEFT JOIN flag_pairs f ON p.k IS NOT DISTINCT FROM f.k
"""


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join integers with flags, keeping unmatched flags."""
    return _join_flags(spark, data_dir, "right")


JOIN_RIGHT_SQL = """
SELECT f.k, v, w, pair_id IS NOT NULL AS has_left
FROM int_pairs p RIGHT JOIN flag_pairs f ON p.k IS NOT DISTINCT FROM f.k
"""


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join integers with flags, keeping unmatched rows from both sides."""
    return _join_flags(spark, data_dir, "full")


JOIN_FULL_SQL = """
SELECT coalesce(p.k, f.k) AS k, v, w, pair_id IS NOT NULL AS has_left, flag_id IS NOT NULL AS has_right
FROM int_pairs p FULL JOIN flag_pairs f ON p.k IS NOT DISTINCT FROM f.k
"""


def join_within_time(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Join integers with flags by key where their timestamps are at most ``hours`` apart."""
    pairs = INT_PAIRS.read(spark, data_dir).drop("load_day")
    flags = FLAG_PAIRS.read(spark, data_dir)
    joined = joins.join_within_tolerance(
        pairs, flags, "k", "ts", timedelta(hours=hours)
    )
    return joined.select("pair_id", "flag_id", "k", "v", "w")


JOIN_WITHIN_TIME_SQL = """
SELECT pair_id, flag_id, p.k, v, w FROM int_pairs p JOIN flag_pairs f ON p.k IS NOT DISTINCT FROM f.k
WHERE abs(epoch_us(p.ts) - epoch_us(f.ts)) <= 86400000000
"""


def join_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join ``INTS_C`` with ``GLYPHS`` and format each pair as a line of text."""
    pairs = joins.product(
        INTS_C.read(spark, data_dir).select("v"),
        GLYPHS.read(spark, data_dir).select("c"),
    )
    return pairs.withColumn("line", text.render(text.INT_AND_CHAR_FORMAT, "v", "c"))


JOIN_CROSS_SQL = """
SELECT v, c, 'Int Value - ' || coalesce(v::VARCHAR, 'null') || ', Char Value - ' || coalesce(c, 'null') AS line
FROM ints_c, glyphs
"""


def join_then_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the joined integers per flag value, with unmatched rows in a separate group."""
    return joins.join_then_reduce(
        INT_PAIRS.read(spark, data_dir), FLAG_PAIRS.read(spark, data_dir), "k", "v", "w"
    )


JOIN_THEN_REDUCE_SQL = f"""
SELECT has_right, w, count(*) AS n, sum(v)::BIGINT AS total FROM ({JOIN_LEFT_SQL}) GROUP BY ALL
"""


def join_size_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the output row count per key for a join of integers and strings, without running the join."""
    return sets.compute_join_sizes(
        INT_PAIRS.read(spark, data_dir), TEXT_PAIRS.read(spark, data_dir), "k"
    )


JOIN_SIZE_BY_KEY_SQL = """
SELECT coalesce(i.k, t.k) AS k, coalesce(i.n, 0) AS n_left, coalesce(t.n, 0) AS n_right,
       coalesce(i.n * t.n, 0) AS inner_rows, coalesce(i.n * t.n, i.n, t.n) AS full_rows
FROM (SELECT k, count(*) AS n FROM int_pairs GROUP BY k) i
FULL JOIN (SELECT k, count(*) AS n FROM text_pairs GROUP BY k) t ON i.k IS NOT DISTINCT FROM t.k
"""


def subtract_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer pairs whose key is not in ``TEXT_PAIRS`` (anti join)."""
    pairs = INT_PAIRS.read(spark, data_dir).select("pair_id", "k", "v")
    return joins.subtract_by_key(pairs, TEXT_PAIRS.read(spark, data_dir), "k")


SUBTRACT_BY_KEY_SQL = "SELECT pair_id, k, v FROM int_pairs p ANTI JOIN text_pairs t ON p.k IS NOT DISTINCT FROM t.k"


def filter_flagged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer pairs whose key has a true flag (semi join). Multiple matches do not duplicate rows."""
    pairs = INT_PAIRS.read(spark, data_dir).select("pair_id", "k", "v")
    return joins.semi_join_by_key(
        pairs, FLAG_PAIRS.read(spark, data_dir).filter("w"), "k"
    )


KEEP_FLAGGED_PAIRS_SQL = """
SELECT pair_id, k, v FROM int_pairs p SEMI JOIN (FROM flag_pairs WHERE w) f ON p.k IS NOT DISTINCT FROM f.k
"""


def match_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each person in ``KEYED_PEOPLE``, count the ``PEOPLE`` records that match on both name and age."""
    entries = KEYED_PEOPLE.read(spark, data_dir).select(
        "entry_id", *person_fields("person.name", "person.age")
    )
    return joins.count_matches(
        entries, PEOPLE.read(spark, data_dir).select(*person_fields()), ["name", "age"]
    )


MATCH_PERSON_RECORDS_SQL = """
SELECT entry_id, person.name, coalesce(person.age, 0) AS age, coalesce(p.n, 0) AS n_matches
FROM keyed_people
LEFT JOIN (SELECT name, coalesce(age, 0) AS years, count(*) AS n FROM people GROUP BY ALL) p
ON person.name IS NOT DISTINCT FROM p.name AND coalesce(person.age, 0) = p.years
"""


def _join_flags(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    pairs = INT_PAIRS.read(spark, data_dir).select("k", "v")
    return joins.join(
        pairs, FLAG_PAIRS.read(spark, data_dir).select("k", "w"), "k", how
    )
