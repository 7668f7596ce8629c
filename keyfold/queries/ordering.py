"""Global sort queries that include each row's position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from keyfold.functions.records import person_fields
from keyfold.operators import ordering
from keyfold.sources.tables import KEYED_PEOPLE, PEOPLE, TEXT_PAIRS


def sort_by_key(
    spark: SparkSession,
    data_dir: str,
    ascending: bool = False,
    num_ranges: int | None = None,
) -> DataFrame:
    """Range-partitions and sorts the text pairs by key, preserving arrival order for equal keys."""
    pairs = TEXT_PAIRS.read(spark, data_dir).select("k", "text_id", "s")
    sorted_pairs = ordering.sort_by_key(
        pairs, "k", ascending, tie_break=["text_id"], num_ranges=num_ranges
    )
    return ordering.with_position(sorted_pairs)


SORT_BY_KEY_SQL = "SELECT row_number() OVER (ORDER BY k DESC NULLS LAST, text_id) AS pos, k, text_id, s FROM text_pairs"


def sort_by_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorts ``keyed_people`` by the composite key (``k.s``, ``k.i``), then by arrival order."""
    return ordering.with_position(
        ordering.sort_by(KEYED_PEOPLE.read(spark, data_dir), "k.s", "k.i", "entry_id")
    )


SORT_BY_COMPOSITE_KEY_SQL = """
SELECT row_number() OVER (ORDER BY k.s NULLS FIRST, k.i NULLS FIRST, entry_id) AS pos, entry_id, k, person
FROM keyed_people
"""


def sort_by_field(
    spark: SparkSession, data_dir: str, field: str = "age", ascending: bool = False
) -> DataFrame:
    """Fills in defaults and sorts ``people`` by ``field``, then by arrival order."""
    people = PEOPLE.read(spark, data_dir).select("person_id", *person_fields())
    return ordering.with_position(
        ordering.sort_by(people, asc(field) if ascending else desc(field), "person_id")
    )


SORT_BY_FIELD_SQL = """
SELECT row_number() OVER (ORDER BY age DESC, person_id) AS pos, *
FROM (SELECT person_id, name, coalesce(age, 0) AS age FROM people)
"""
