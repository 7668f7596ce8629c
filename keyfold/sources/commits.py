"""Atomic commits of numbered Parquet directories for resumable jobs.

Each attempt writes to its own directory, which is committed by creating a marker file in it. Partial writes are
never visible, and no step deletes data or requires an atomic rename, so the protocol also works on object stores.
"""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from keyfold.sources.files import hadoop_path, glob_paths
from keyfold.sources.writers import write_table

_COMMIT_MARKER_PATTERN = re.compile(
    r"(?P<path>.*/(?P<kind>[a-z]+)_(?P<number>-?\d+)_[0-9a-f]+)/_COMMITTED"
)


class Commit(NamedTuple):
    """A committed output directory."""

    number: int
    kind: str
    path: str


def commit(df: DataFrame, root: str, kind: str, number: int) -> Commit:
    """Writes ``df`` to a new directory under ``root`` and marks it as committed."""
    path = f"{root.rstrip('/')}/{kind}_{number}_{uuid.uuid4().hex}"
    write_table(df, path)
    file_system, marker_path = hadoop_path(df.sparkSession, f"{path}/_COMMITTED")
    file_system.create(marker_path).close()
    return Commit(number, kind, path)


def list_commits(spark: SparkSession, root: str) -> list[Commit]:
    """Returns the commits under ``root``, sorted by ascending commit number."""
    matches = map(
        _COMMIT_MARKER_PATTERN.fullmatch,
        glob_paths(spark, f"{root.rstrip('/')}/*/_COMMITTED"),
    )
    return sorted(
        Commit(int(match["number"]), match["kind"], match["path"])
        for match in matches
        if match
    )
