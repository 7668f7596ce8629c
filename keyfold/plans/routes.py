"""Pre-partitioned edge tables that iterative jobs can join repeatedly without reshuffling them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit

from keyfold.plans.sizing import is_broadcastable, shuffle_partitions
from keyfold.plans.skew import (
    CELL,
    LEFT_PIECES,
    find_hot_keys,
    mark_hot_keys,
    with_salt_cell,
)


class Routes:
    """Context manager that partitions a materialized edge table by ``src``, then sorts and caches it.

    Hot source keys are salted across several partitions. Lost partitions are recomputed from the materialized table.
    A table that is small enough to broadcast is used unchanged.
    """

    def __init__(self, edges: DataFrame):
        self._links, self._hot = edges, None
        if not is_broadcastable(edges):
            self._hot = find_hot_keys(edges, "src")
            num_partitions = shuffle_partitions(edges.sparkSession)
            partitioned = self._in_cells(edges, is_left=True).repartition(
                num_partitions, "src", CELL
            )
            self._links = partitioned.sortWithinPartitions("src", CELL).persist()

    def __enter__(self) -> "Routes":
        return self

    def __exit__(self, *_) -> None:
        self._links.unpersist()

    def leaving(self, sources: DataFrame, how: str) -> DataFrame:
        """Join the edges, without shuffling them, to ``sources``, which must have at most one row per ``src``."""
        if self._hot is None:
            return self._links.join(sources, "src", how)
        if is_broadcastable(sources):
            return self._links.join(broadcast(sources), "src", how).drop(CELL)
        return self._links.join(
            self._in_cells(sources, is_left=False), ["src", CELL], how
        ).drop(CELL)

    def _in_cells(self, df: DataFrame, *, is_left: bool) -> DataFrame:
        buckets = coalesce(LEFT_PIECES, lit(1))
        return with_salt_cell(
            mark_hot_keys(df, self._hot, "src"), buckets, lit(1), is_left=is_left
        ).drop(LEFT_PIECES)
