"""Report the number of occurrences of each person."""

from pyspark.sql import DataFrame, SparkSession

from keyfold.cli import run_query_cli
from keyfold.functions.records import person_fields
from keyfold.functions.text import PERSON_FORMAT, PERSON_COUNT_FORMAT, render
from keyfold.operators import keyed
from keyfold.plans.staging import new_staging_path
from keyfold.sources.tables import PEOPLE
from keyfold.sources.writers import write_table


def count_by_value(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the count and a formatted report line for each distinct person. A null age is treated as 0."""
    counts = keyed.count_by_value(PEOPLE.read(spark, data_dir).select(*person_fields()))
    report = counts.withColumn(
        "line", render(PERSON_COUNT_FORMAT, render(PERSON_FORMAT, "name", "age"), "n")
    )
    return write_table(report, output or new_staging_path(spark, "person-counts"))


COUNT_BY_VALUE_SQL = """
SELECT *, 'Person - Person(' || coalesce(name, 'null') || ',' || age || '), Count - ' || n AS line
FROM (SELECT name, coalesce(age, 0) AS age, count(*) AS n FROM people GROUP BY ALL)
"""

if __name__ == "__main__":
    run_query_cli(count_by_value)
