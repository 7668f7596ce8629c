"""Streaming file source and job runner."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyfold.plans.settings import session_defaults
from keyfold.sources.files import hadoop_path, glob_paths
from keyfold.sources.footers import validate_stored_schema, with_schema_validation
from keyfold.sources.readers import Schema, as_schema

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# RocksDB allows state to exceed executor memory. Changelog checkpointing saves only each micro-batch's changes, and
# disabling row tracking avoids an extra lookup per key. Join state format 3 uses one store per partition instead of four.
STATE_STORE_DEFAULTS = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_START_LOCK = threading.Lock()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet directory as a stream of arriving files, or a single Parquet file as a one-file stream.

    Every file must have the declared columns. Existing files are validated immediately, and new files are validated
    on read.
    """
    schema = as_schema(schema)
    file_system, fs_path = hadoop_path(spark, path)
    is_file = file_system.isFile(fs_path)
    if is_file or glob_paths(spark, f"{path}/[!_.]*", limit=1):
        validate_stored_schema(spark, path, schema)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # By default, Spark skips files modified more than a week before the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if not is_file:
        return with_schema_validation(reader.parquet(path), schema)
    # A streaming source path must be a directory or a glob, so wrap the file name in braces.
    parent_dir, separator, file_name = path.rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that is ready to start. ``result`` reads the output written so far."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the job in the background with a trigger such as ``processingTime="10 minutes"``.

        Session settings override ``STATE_STORE_DEFAULTS``. No defaults apply with a different state store provider.
        """
        writer = self.writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)
        uses_rocksdb = self.spark.conf.get(STATE_STORE, None) in (
            None,
            STATE_STORE_DEFAULTS[STATE_STORE],
        )
        # A query copies the session config on start, so the original config can be restored right afterwards.
        with _START_LOCK, session_defaults(
            self.spark, STATE_STORE_DEFAULTS if uses_rocksdb else {}
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the stored result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def append_to_parquet(stream: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that appends a stream to ``<job_dir>/result``, where Spark readers see each row exactly once."""
    spark = stream.sparkSession
    path = f"{job_dir}/result"
    writer = stream.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, job_dir, writer, lambda: spark.read.schema(stream.schema).parquet(path)
    )
