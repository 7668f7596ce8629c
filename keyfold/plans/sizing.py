"""Size checks used to choose a join or window strategy. None of them triggers a Spark job."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keyfold.columns import ColumnNames, get_top_level_columns


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> float:
    """Return the optimizer's size estimate for ``df``, or infinity for a streaming DataFrame."""
    if df.isStreaming:
        return math.inf
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``df`` is under ``spark.sql.autoBroadcastJoinThreshold``, so that any one task can hold all of it."""
    return estimated_bytes(df) <= _broadcast_threshold(df.sparkSession)


def repartition_by_keys(
    df: DataFrame, num_partitions: int | None, keys: ColumnNames
) -> DataFrame:
    """Hash-partition a final result by key, or return it unchanged if ``num_partitions`` is None.

    Repartitioning after an aggregation shuffles only aggregated rows, and keeps a low partition count from limiting
    the parallelism of the aggregation itself.
    """
    if num_partitions is None:
        return df
    columns = get_top_level_columns(keys)
    if columns and num_partitions == shuffle_partitions(df.sparkSession):
        # Spark would remove this shuffle as redundant with the aggregation's, then coalesce its small partitions.
        # A null literal makes the two partitionings distinct without changing any hash.
        columns.append(lit(None))
    return df.repartition(num_partitions, *columns)


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()
