"""Set and multiset operations. All comparisons are null-safe."""

from pyspark.sql import DataFrame, SparkSession

from keyfold.functions.records import person_fields
from keyfold.operators import sets
from keyfold.sources.tables import (
    FLAG_PAIRS,
    INT_TABLES,
    INT_PAIRS,
    INTS_A,
    INTS_B,
    PEOPLE,
    TEXT_PAIRS,
    Table,
)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unions the three integer tables, keeping duplicates."""
    return sets.union_all(*_read_values(spark, data_dir, *INT_TABLES))


UNION_ALL_SQL = (
    "SELECT v FROM ints_a UNION ALL SELECT v FROM ints_b UNION ALL SELECT v FROM ints_c"
)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the distinct values in ``ints_a``."""
    return sets.distinct(INTS_A.read(spark, data_dir).select("v"))


DISTINCT_VALUES_SQL = "SELECT DISTINCT v FROM ints_a"


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicates ``people`` by name and age, treating a null age as 0."""
    return sets.distinct(PEOPLE.read(spark, data_dir).select(*person_fields()))


DISTINCT_RECORDS_SQL = "SELECT DISTINCT name, coalesce(age, 0) AS age FROM people"


def intersect_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the distinct values present in both ``ints_a`` and ``ints_b``."""
    return sets.intersect(*_read_values(spark, data_dir, INTS_A, INTS_B))


INTERSECT_DISTINCT_SQL = "SELECT v FROM ints_a INTERSECT SELECT v FROM ints_b"


def subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the values in ``ints_a`` that are not in ``ints_b`` (an anti join), keeping duplicates."""
    return sets.subtract(*_read_values(spark, data_dir, INTS_A, INTS_B))


SUBTRACT_SQL = (
    "SELECT v FROM ints_a a ANTI JOIN ints_b b ON a.v IS NOT DISTINCT FROM b.v"
)


def reconcile_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the values whose counts differ between ``ints_a`` and ``ints_b``."""
    return sets.reconcile(*_read_values(spark, data_dir, INTS_A, INTS_B))


RECONCILE_COLLECTIONS_SQL = """
SELECT coalesce(a.v, b.v) AS v, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b, n_a - n_b AS surplus
FROM (SELECT v, count(*) AS n FROM ints_a GROUP BY v) a
FULL JOIN (SELECT v, count(*) AS n FROM ints_b GROUP BY v) b ON a.v IS NOT DISTINCT FROM b.v
WHERE a.n IS DISTINCT FROM b.n
"""


def collection_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the exact distinct-value overlap and Jaccard similarity for each pair of integer tables."""
    return sets.compute_pairwise_overlap(
        {table.name: table.read(spark, data_dir).select("v") for table in INT_TABLES}
    )


COLLECTION_OVERLAP_SQL = " UNION ALL ".join(
    f"""
    SELECT *, n_shared / nullif(n_union, 0) AS jaccard FROM (
        SELECT '{left}' AS left_name, '{right}' AS right_name,
               (SELECT count(*) FROM (SELECT DISTINCT v FROM {left})) AS n_left,
               (SELECT count(*) FROM (SELECT DISTINCT v FROM {right})) AS n_right,
               (SELECT count(*) FROM (SELECT v FROM {left} INTERSECT SELECT v FROM {right})) AS n_shared,
               (SELECT count(*) FROM (SELECT v FROM {left} UNION SELECT v FROM {right})) AS n_union
    )"""
    for left, right in [
        ("ints_a", "ints_b"),
        ("ints_a", "ints_c"),
        ("ints_b", "ints_c"),
    ]
)


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts keys by which of the three pair tables contain them, showing what joins would drop."""
    tables = {"in_ints": INT_PAIRS, "in_texts": TEXT_PAIRS, "in_flags": FLAG_PAIRS}
    key_dfs = {
        name: table.read(spark, data_dir).select("k") for name, table in tables.items()
    }
    return sets.coverage(key_dfs).withColumnRenamed("n", "n_keys")


KEY_COVERAGE_SQL = """
SELECT in_ints, in_texts, in_flags, count(*) AS n_keys FROM (
    SELECT count(pair_id) > 0 AS in_ints, count(text_id) > 0 AS in_texts, count(flag_id) > 0 AS in_flags
    FROM (FROM int_pairs UNION ALL BY NAME FROM text_pairs UNION ALL BY NAME FROM flag_pairs) GROUP BY k
) GROUP BY ALL
"""


def _read_values(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [table.read(spark, data_dir).select("v") for table in tables]
