"""Staging of intermediate results in shared storage, so that they survive executor loss."""

import functools
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from keyfold.plans.settings import session_defaults
from keyfold.plans.sizing import is_broadcastable
from keyfold.sources.files import hadoop_path
from keyfold.sources.writers import write_table

# Shuffle files are not needed once a table is written, but Spark would otherwise keep them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_staging_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(_local_temp_dir().name)
    return sc.getCheckpointDir()


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="keyfold-", ignore_cleanup_errors=True)


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the staging root."""
    return f"{get_staging_root(spark)}/keyfold-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, preserving its partitions and the row order within them."""
    spark = df.sparkSession
    staging_root = get_staging_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(staging_root)
    return df.checkpoint()


def materialize_aggregate(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large input, so that downstream joins are planned using its actual size.

    Spark estimates an aggregate to be as large as its input, and would shuffle the other side even for a few keys.
    """
    return (
        agg_df
        if is_broadcastable(agg_df)
        else write_table(agg_df, new_staging_path(agg_df.sparkSession, "aggregate"))
    )


class Staging:
    """Manager for the intermediate tables of a single job run.

    Staging a table truncates the lineage of an iterative job and gives Spark an accurate size for planning the next
    join. Tables that the job's result still depends on remain in shared storage.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._folders: dict[DataFrame, str] = {}

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new staging path and return a DataFrame that reads it back."""
        path = new_staging_path(self._spark, self._label)
        with session_defaults(self._spark, _SHUFFLE_CLEANUP_CONF):
            table = write_table(df, path)
        self._folders[table] = path
        return table

    def stage_and_measure(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like `stage`, but also return the aggregate ``metric`` observed during the write."""
        observation = Observation()
        table = self.stage(df.observe(observation, metric.alias("measure")))
        return table, observation.get["measure"]

    def union(self, *tables: DataFrame) -> DataFrame:
        """Union any number of staged tables with the same schema in a single scan."""
        return self._spark.read.schema(tables[0].schema).parquet(
            *[self._folders[table] for table in tables]
        )

    def finish(self, result: DataFrame) -> DataFrame:
        """Stage ``result`` and delete all earlier staged tables. Use when the result is much smaller than they are."""
        intermediates = list(self._folders)
        table = self.stage(result)
        self.release(*intermediates)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables. Only paths staged by this instance can be deleted."""
        for table in tables:
            file_system, path = hadoop_path(self._spark, self._folders.pop(table))
            file_system.delete(path, True)
