"""Loading, writing, mapping and filtering rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyfold.functions import text
from keyfold.functions.predicates import BelowThreshold
from keyfold.functions.records import person, person_fields
from keyfold.operators import scans
from keyfold.plans.staging import new_staging_path
from keyfold.sources.readers import inclusive_range
from keyfold.sources.tables import INT_PAIRS, INTS_A, KEYED_PEOPLE, PEOPLE, TEXT_PAIRS
from keyfold.sources.writers import write_table


def source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads ``keyed_people`` with its declared nested schema, failing on a schema mismatch."""
    return KEYED_PEOPLE.read(spark, data_dir)


SOURCE_TABLE_SQL = "SELECT entry_id, k, person FROM keyed_people"


def source_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generates the integers from 1 to the row count of ``ints_a``, inclusive."""
    return inclusive_range(spark, 1, INTS_A.read(spark, data_dir).count())


SOURCE_RANGE_SQL = "SELECT unnest(generate_series(1, count(*))) AS v FROM ints_a"


def bucket_by_position(
    spark: SparkSession, data_dir: str, buckets: int = 3
) -> DataFrame:
    """Indexes ``ints_a`` in ``row_id`` order and splits it into contiguous buckets of near-equal size."""
    return scans.bucket_by_position(INTS_A.read(spark, data_dir), "row_id", buckets)


BUCKET_BY_POSITION_SQL = """
SELECT row_id, v, idx, ((idx >= n // 3)::INT + (idx >= 2 * n // 3)::INT) AS bucket
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS idx, count(*) OVER () AS n FROM ints_a)
"""


def sink_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Writes the text pairs to a directory and reads them back."""
    return write_table(
        TEXT_PAIRS.read(spark, data_dir),
        output or new_staging_path(spark, "text-pairs"),
    )


SINK_TABLE_SQL = "SELECT text_id, k, s, ts AT TIME ZONE 'UTC' AS ts FROM text_pairs"


def map_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattens the structs in ``keyed_people``, replacing null ages with the default."""
    keyed_people = KEYED_PEOPLE.read(spark, data_dir)
    return keyed_people.select(
        "entry_id", "k.s", "k.i", *person_fields("person.name", "person.age")
    )


MAP_PROJECT_SQL = "SELECT entry_id, k.s, k.i, person.name, coalesce(person.age, 0) AS age FROM keyed_people"


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the rows of ``ints_a`` whose value is below the predicate's default threshold."""
    return INTS_A.read(spark, data_dir).filter(BelowThreshold()("v"))


FILTER_THRESHOLD_SQL = "SELECT row_id, v FROM ints_a WHERE v < 10"


def filter_parameter(
    spark: SparkSession, data_dir: str, threshold: int = 10
) -> DataFrame:
    """Returns the pairs whose value is strictly less than ``threshold``."""
    return (
        INT_PAIRS.read(spark, data_dir)
        .filter(BelowThreshold(threshold)("v"))
        .select("pair_id", "k", "v")
    )


FILTER_PARAMETER_SQL = "SELECT pair_id, k, v FROM int_pairs WHERE v < 10"


def record_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds a person struct from each flat row, replacing null ages with the default."""
    return PEOPLE.read(spark, data_dir).select("person_id", person().alias("person"))


RECORD_DEFAULTS_SQL = (
    "SELECT person_id, {'name': name, 'age': coalesce(age, 0)} AS person FROM people"
)


def format_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formats each text pair as one untruncated line, rendering nulls as ``null``."""
    line = text.render(text.PAIR_FORMAT, col("k"), col("s"))
    return TEXT_PAIRS.read(spark, data_dir).select("text_id", line.alias("line"))


FORMAT_ROWS_SQL = """
SELECT text_id, '(' || coalesce(k, 'null') || ',' || coalesce(s, 'null') || ')' AS line FROM text_pairs
"""
