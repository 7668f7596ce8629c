"""Report the number of values below a threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from keyfold.cli import run_query_cli
from keyfold.functions.predicates import BelowThreshold
from keyfold.functions.text import FILTERED_COUNT_FORMAT, render
from keyfold.plans.staging import new_staging_path
from keyfold.sources.tables import INTS_A
from keyfold.sources.writers import write_table


def threshold_count_report(
    spark: SparkSession, data_dir: str, output: str | None = None, threshold: int = 10
) -> DataFrame:
    """Count the values in ``ints_a`` below the default threshold and below ``threshold``.

    Writes one row per count, labeled ``held`` and ``passed`` respectively. Both counts come from a single scan.
    """
    below_default = BelowThreshold()("v")
    below_custom = BelowThreshold(threshold)("v")
    candidates = INTS_A.read(spark, data_dir).filter(below_default | below_custom)
    counts = candidates.agg(
        count_if(below_default).alias("held"), count_if(below_custom).alias("passed")
    )
    report = counts.unpivot([], ["held", "passed"], "form", "n").withColumn(
        "line", render(FILTERED_COUNT_FORMAT, "n")
    )
    return write_table(report, output or new_staging_path(spark, "threshold-report"))


THRESHOLD_COUNT_REPORT_SQL = """
SELECT unnest(['held', 'passed']) AS form, count(*) AS n, 'Total Filtered Items - ' || count(*) AS line
FROM ints_a WHERE v < 10
"""

if __name__ == "__main__":
    run_query_cli(threshold_count_report)
