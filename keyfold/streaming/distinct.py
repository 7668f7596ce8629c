"""Streaming deduplication, for exactly-once output from at-least-once delivery."""

from pyspark.sql import DataFrame

from keyfold.streaming.runtime import StreamJob, append_to_parquet


def deduplicate_stream(stream: DataFrame, job_dir: str, id_col: str) -> StreamJob:
    """Build a job that appends only the first row received for each value of ``id_col``.

    Duplicates can arrive arbitrarily late, so the state store retains every ID. A micro-batch looks up only its own IDs.
    """
    return append_to_parquet(stream.dropDuplicates([id_col]), job_dir)
