"""A persisted table with one current row per key, maintained by idempotent upserts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from keyfold.columns import ColumnNames, as_column_names, get_top_level_columns
from keyfold.sources.commits import Commit, commit, list_commits
from keyfold.sources.files import stored_bytes
from keyfold.sources.readers import Schema, as_schema, empty_dataframe

MAX_CHANGE_FOLDERS = 32


class KeyedTable:
    """A single-writer, merge-on-read table stored as Parquet snapshot and delta directories.

    An upsert writes only its own rows. Deltas are compacted into a new snapshot once they outgrow the current one
    or become too numerous to read efficiently.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: ColumnNames, schema: Schema
    ):
        self._spark = spark
        self._path = path
        self._schema = as_schema(schema).toNullable()
        self.keys = as_column_names(keys)

    def version(self) -> int | None:
        """Returns the latest committed version, or None if there are no commits."""
        return max(
            (c.number for c in list_commits(self._spark, self._path)), default=None
        )

    def read(self) -> DataFrame:
        """Returns the current row for each key."""
        active_commits = _active_commits(list_commits(self._spark, self._path))
        if not active_commits:
            return empty_dataframe(self._spark, self._schema)
        snapshot, *deltas = active_commits
        if not deltas:
            return self._scan(snapshot)
        # A struct join key is compared field by field with null-safe equality.
        key = struct(*get_top_level_columns(self.keys)).alias("_key")
        changed = reduce(
            DataFrame.union,
            [
                self._scan(c).select(
                    key, struct("*").alias("row"), lit(c.number).alias("version")
                )
                for c in deltas
            ],
        )
        unchanged = (
            self._scan(snapshot)
            .select("*", key)
            .join(changed.select("_key"), "_key", "anti")
            .drop("_key")
        )
        if len(deltas) > 1:
            changed = changed.groupBy("_key").agg(max_by("row", "version").alias("row"))
        return unchanged.unionByName(changed.select("row.*"))

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upserts ``df``, which must contain at most one row per key.

        Versions must increase. Returns False without evaluating ``df`` if ``version`` has already been applied.
        """
        commits = list_commits(self._spark, self._path)
        if any(c.number == version for c in commits):
            return False
        if commits and version < commits[-1].number:
            raise ValueError(
                f"{self._path} is at version {commits[-1].number}; cannot apply version {version}"
            )
        # Without keys there is a single row, which every upsert replaces.
        kind = "changes" if commits and self.keys else "snapshot"
        conformed_df = df.select(*get_top_level_columns(self._schema.names)).to(
            self._schema
        )
        commits.append(commit(conformed_df, self._path, kind, version))
        if self._needs_snapshot(*_active_commits(commits)):
            commit(self.read(), self._path, "snapshot", version)
        return True

    def superseded(self) -> list[str]:
        """Returns the directories `read` no longer uses. A retention job can delete them once older readers finish."""
        commits = list_commits(self._spark, self._path)
        active_commits = _active_commits(commits)
        return [c.path for c in commits if c not in active_commits]

    def _needs_snapshot(self, snapshot: Commit, *deltas: Commit) -> bool:
        if len(deltas) < 2:
            return False
        delta_bytes = sum(stored_bytes(self._spark, delta.path) for delta in deltas)
        return len(deltas) >= MAX_CHANGE_FOLDERS or delta_bytes >= stored_bytes(
            self._spark, snapshot.path
        )

    def _scan(self, commit_info: Commit) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(commit_info.path)


def _active_commits(commits: list[Commit]) -> list[Commit]:
    """Returns the latest snapshot followed by the deltas committed after it."""
    snapshots = [c for c in commits if c.kind == "snapshot"]
    if not snapshots:
        return []
    return [snapshots[-1], *[c for c in commits if c.number > snapshots[-1].number]]
