"""Per-key aggregations and window queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, spark_partition_id

from keyfold.operators import keyed, ordering, scans
from keyfold.sources.tables import INT_PAIRS, TEXT_PAIRS


def reduce_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums the values of each key."""
    return keyed.reduce_by_key(INT_PAIRS.read(spark, data_dir), "k", "v")


REDUCE_BY_KEY_SQL = "SELECT k, sum(v)::BIGINT AS total FROM int_pairs GROUP BY k"


def reduce_by_key_partitioned(
    spark: SparkSession, data_dir: str, num_partitions: int = 2
) -> DataFrame:
    """Sums the values of each key into a chosen number of partitions, and tells which one holds each row."""
    totals = keyed.reduce_by_key(
        INT_PAIRS.read(spark, data_dir), "k", "v", num_partitions=num_partitions
    )
    return totals.withColumn("part_no", spark_partition_id())


def fold_by_key(
    spark: SparkSession, data_dir: str, start: int = 5, slices: int = 4
) -> DataFrame:
    """Sums values by key, adding ``start`` once per slice that contains the key. Rows are sliced in arrival order."""
    return keyed.fold_by_key(
        INT_PAIRS.read(spark, data_dir), "k", "v", start, slices=slices, order="pair_id"
    )


FOLD_BY_KEY_SQL = """
WITH numbered AS (SELECT k, v, row_number() OVER (ORDER BY pair_id) - 1 AS idx, count(*) OVER () AS n FROM int_pairs),
sliced AS (
    SELECT k, 5 + coalesce(sum(v), 0) AS total FROM numbered
    GROUP BY k, idx >= n // 4, idx >= 2 * n // 4, idx >= 3 * n // 4
)
SELECT k, sum(total)::BIGINT AS total FROM sliced GROUP BY k
"""


def combine_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the sum and row count for each key."""
    return keyed.combine_by_key(INT_PAIRS.read(spark, data_dir), "k", "v")


COMBINE_BY_KEY_SQL = (
    "SELECT k, sum(v)::BIGINT AS total, count(*) AS n FROM int_pairs GROUP BY k"
)


def key_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes counts, min, max, mean and population standard deviation for each key."""
    return keyed.key_statistics(INT_PAIRS.read(spark, data_dir), "k", "v")


KEY_STATISTICS_SQL = """
SELECT k, count(*) AS n, count(v) AS n_values, min(v) AS smallest, max(v) AS largest, avg(v) AS mean,
       stddev_pop(v) AS stddev
FROM int_pairs GROUP BY k
"""


def top_keys(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Returns the top ``count`` keys by sum, breaking ties by ascending key."""
    non_null_pairs = INT_PAIRS.read(spark, data_dir).filter(col("v").isNotNull())
    return ordering.top_n(
        keyed.reduce_by_key(non_null_pairs, "k", "v"), count, desc("total"), "k"
    )


TOP_KEYS_SQL = """
SELECT (row_number() OVER (ORDER BY sum(v) DESC, k NULLS FIRST))::INT AS place, k, sum(v)::BIGINT AS total
FROM int_pairs WHERE v IS NOT NULL GROUP BY k QUALIFY place <= 100
"""


def top_values_by_key(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Returns the ``count`` largest values for each key."""
    return keyed.top_values_by_key(
        INT_PAIRS.read(spark, data_dir), "k", "v", count
    ).select("k", "place", "v")


TOP_VALUES_BY_KEY_SQL = """
SELECT k, (row_number() OVER (PARTITION BY k ORDER BY v DESC))::INT AS place, v
FROM int_pairs WHERE v IS NOT NULL QUALIFY place <= 3
"""


def distinct_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the exact number of distinct values for each key."""
    return keyed.distinct_count_by_key(INT_PAIRS.read(spark, data_dir), "k", "v")


DISTINCT_COUNT_BY_KEY_SQL = (
    "SELECT k, count(DISTINCT v) AS n_distinct FROM int_pairs GROUP BY k"
)


def most_common_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the most frequent text value for each key."""
    return keyed.most_common_by_key(TEXT_PAIRS.read(spark, data_dir), "k", "s")


MOST_COMMON_BY_KEY_SQL = """
SELECT k, s, count(*) AS n FROM text_pairs WHERE s IS NOT NULL GROUP BY k, s
QUALIFY row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, s) = 1
"""


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the latest text record for each key by event time, breaking ties by latest arrival."""
    latest = keyed.latest_by_key(TEXT_PAIRS.read(spark, data_dir), "k", "ts", "text_id")
    return latest.select("k", "text_id", "s", "ts")


LATEST_BY_KEY_SQL = """
SELECT k, text_id, s, t.ts AT TIME ZONE 'UTC' AS ts FROM text_pairs t
QUALIFY row_number() OVER (PARTITION BY k ORDER BY t.ts DESC NULLS LAST, text_id DESC) = 1
"""


def running_total_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds a running total per key, in arrival order."""
    pairs = INT_PAIRS.read(spark, data_dir).select("pair_id", "k", "v")
    return scans.running_total(pairs, "k", "pair_id", "v")


RUNNING_TOTAL_BY_KEY_SQL = """
SELECT pair_id, k, v, coalesce(sum(v) OVER (PARTITION BY k ORDER BY pair_id), 0)::BIGINT AS running_total
FROM int_pairs
"""


def group_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures key skew by counting the keys of each group size."""
    return keyed.group_size_histogram(INT_PAIRS.read(spark, data_dir), "k")


GROUP_SIZE_HISTOGRAM_SQL = """
SELECT group_size, count(*) AS n_keys, group_size * count(*) / (SELECT count(*) FROM int_pairs) AS row_share
FROM (SELECT count(*) AS group_size FROM int_pairs GROUP BY k) GROUP BY group_size
"""


def above_key_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the pairs whose value is greater than the mean for their key."""
    return keyed.filter_above_key_mean(
        INT_PAIRS.read(spark, data_dir).select("pair_id", "k", "v"), "k", "v"
    )


ABOVE_KEY_MEAN_SQL = """
SELECT pair_id, k, v, sum(v) OVER same_key / count(v) OVER same_key AS key_mean FROM int_pairs
WINDOW same_key AS (PARTITION BY k) QUALIFY v::HUGEINT * count(v) OVER same_key > sum(v) OVER same_key
"""
