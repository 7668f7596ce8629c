"""Sampling queries, and approximate aggregations based on samples and sketches."""

from pyspark.sql import DataFrame, SparkSession

from keyfold.operators import sampling, sketches
from keyfold.sources.tables import INT_TABLES, INT_PAIRS, INTS_A, TEXT_PAIRS


def sample_deterministic(
    spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 42
) -> DataFrame:
    """Sample the pairs by a hash of their ID, so that the result is reproducible regardless of partitioning."""
    pairs = INT_PAIRS.read(spark, data_dir).select("pair_id", "k", "v")
    return sampling.sample_by_id(pairs, "pair_id", fraction, seed)


SAMPLE_REPEATABLE_SQL = """
SELECT pair_id, k, v FROM int_pairs WHERE ('0x' || substr(md5('42:' || pair_id), 1, 8))::BIGINT < 2147483648
"""


def sample_estimate_total(
    spark: SparkSession, data_dir: str, one_in: int = 2
) -> DataFrame:
    """Estimate the row count and sum of ``INTS_A`` from a random sample."""
    return sampling.estimate_total(INTS_A.read(spark, data_dir), "v", one_in)


def approx_distinct_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct strings per key without shuffling the strings."""
    return sketches.approx_distinct_by_key(TEXT_PAIRS.read(spark, data_dir), "k", "s")


def approx_collection_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in distinct values between each pair of integer tables, using one sketch per table."""
    return sketches.approx_overlap(
        {table.name: table.read(spark, data_dir) for table in INT_TABLES}, "v"
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Find the keys that account for at least a ``min_support`` fraction of all pairs, without counting every key."""
    return sketches.approx_heavy_keys(INT_PAIRS.read(spark, data_dir), "k", min_support)


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of ``INTS_A`` without sorting it."""
    return sketches.approx_percentiles(INTS_A.read(spark, data_dir), "v", range(1, 100))
