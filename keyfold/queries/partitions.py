"""Co-partitioned results for downstream partition-wise joins."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, spark_partition_id

from keyfold.operators.grouping import cogroup_reduce
from keyfold.operators.keyed import distinct_count_by_key
from keyfold.operators.vectors import sum_vectors_by_key
from keyfold.sources.tables import FLAG_PAIRS, INT_PAIRS, INT_VECTORS, TEXT_PAIRS


def copartition_results(
    spark: SparkSession, data_dir: str, num_partitions: int = 2
) -> DataFrame:
    """Computes three counts per key, co-partitioned so that a key has the same ``part_no`` in all of them.

    The counts are distinct integer values, non-null vectors, and total rows across the integer, text and flag pairs.
    """
    pairs, texts, flags = (
        table.read(spark, data_dir) for table in (INT_PAIRS, TEXT_PAIRS, FLAG_PAIRS)
    )
    key_dfs = [df.select("k") for df in (pairs, texts, flags)]
    results = {
        "distinct": distinct_count_by_key(
            pairs, "k", "v", num_partitions=num_partitions
        ).toDF("k", "n"),
        "vectors": sum_vectors_by_key(
            INT_VECTORS.read(spark, data_dir), "k", "a", num_partitions=num_partitions
        ),
        "cogroup": cogroup_reduce(
            key_dfs, "k", count("*").alias("n"), num_partitions=num_partitions
        ),
    }
    partition_id = spark_partition_id().alias("part_no")
    tagged_dfs = [
        df.select(lit(kind).alias("kind"), "k", "n", partition_id)
        for kind, df in results.items()
    ]
    return reduce(DataFrame.union, tagged_dfs)


# Omits part_no because Spark determines the partition assignment.
COUNTS_BY_KIND_SQL = """
SELECT 'distinct' AS kind, k, count(DISTINCT v) AS n FROM int_pairs GROUP BY k
UNION ALL SELECT 'vectors', k, count(*) FROM int_vectors WHERE a IS NOT NULL GROUP BY k
UNION ALL SELECT 'cogroup', k, count(*)
FROM (SELECT k FROM int_pairs UNION ALL SELECT k FROM text_pairs UNION ALL SELECT k FROM flag_pairs) GROUP BY k
"""
