"""Iterative graph algorithms on edge lists.

Each algorithm takes edges as ``src`` and ``dst`` columns, ignores edges with a null endpoint, and runs eagerly. Progress
is written to the shared checkpoint directory, so losing an executor costs at most a few iterations.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
)

from keyfold.functions.aggregates import sum_with_initial
from keyfold.operators.joins import lookup
from keyfold.operators.sets import union_all
from keyfold.plans.routes import Routes
from keyfold.plans.sizing import is_broadcastable
from keyfold.plans.skew import HASH, find_hot_keys, hash_prefixed_keys
from keyfold.plans.staging import Staging, materialize_aggregate

# Size of each block of edges that a task processes in memory.
LINK_BLOCK_BYTES = 64 << 20
LEVELS_PER_WRITE = 2


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each vertex ``k`` with the smallest vertex (``root``) and size (``n_keys``) of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each vertex is merged into a nearby leader, and the edges between leaders form the next, smaller graph. Each
    iteration is expected to remove at least a quarter of the vertices, so even a long chain takes O(log n) iterations.
    """
    staging = Staging(edge_list.sparkSession, "connected")
    edges = _drop_null_edges(edge_list)
    leader_mappings = []
    for iteration in count():
        leader_mappings.append(staging.stage(_choose_leaders(edges, iteration)))
        previous_edges = edges
        edges = staging.stage(_contract_edges(edges, leader_mappings[-1]))
        if iteration > 0:
            staging.release(previous_edges)
        if edges.isEmpty():
            break
    staging.release(edges)

    # Compose the mappings in reverse to start with the smallest tables and join the largest only once.
    components = leader_mappings[-1]
    for leaders in reversed(leader_mappings[:-1]):
        resolved = lookup(leaders, components.toDF("leader", "last"), "leader")
        components = resolved.select("k", coalesce("last", "leader").alias("leader"))
    if len(leader_mappings) > 1:
        components = staging.stage(components)
        staging.release(*leader_mappings)
    component_stats = components.groupBy("leader").agg(
        F.min("k").alias("root"), F.count("*").alias("n_keys")
    )
    return lookup(components, materialize_aggregate(component_stats), "leader").drop(
        "leader"
    )


def compute_pagerank(
    edge_list: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score`` of each vertex ``k`` after exactly ``iterations`` steps. Scores sum to 1.

    Edges are deduplicated. The score of a dangling vertex (no outgoing edges) is distributed over all vertices.
    """
    staging = Staging(edge_list.sparkSession, "rank")
    edges = staging.stage(_drop_null_edges(edge_list).distinct())
    endpoints = edges.select(posexplode(array("dst", "src")).alias("is_source", "k"))
    out_degrees = endpoints.groupBy("k").agg(F.sum("is_source").alias("degree"))
    # Iterations shuffle 8-byte ids instead of keys. Materialize the ids to keep them stable.
    vertices, num_vertices = staging.stage_and_measure(
        out_degrees.withColumn("id", monotonically_increasing_id()), F.count("*")
    )
    if num_vertices == 0:
        return vertices.select("k", lit(0.0).alias("score"))
    indexed_edges = staging.stage(_index_edges(edges, vertices))
    staging.release(edges)

    # A score is a uniform base score plus the damped contributions from incoming edges. Only contributions are stored.
    contributions = vertices.select("id", lit(0.0).alias("share")).limit(0)
    base_score = 1 / num_vertices
    previous = []
    damped_contribution = damping * coalesce("share", lit(0.0))
    with Routes(indexed_edges) as routes:
        for _ in range(iterations):
            by_dst = routes.leaving(
                contributions.withColumnRenamed("id", "src"), "left"
            ).groupBy(col("dst").alias("id"))
            next_contributions = by_dst.agg(
                F.sum((base_score + damped_contribution) / col("degree")).alias("share")
            )
            contributions, total = staging.stage_and_measure(
                next_contributions, sum_with_initial("share")
            )
            staging.release(*previous)
            base_score, previous = (1 - damping * total) / num_vertices, [contributions]
    staging.release(indexed_edges)
    return vertices.join(contributions, "id", "left").select(
        "k", (base_score + damped_contribution).alias("score")
    )


def find_max_out_degree_key(edge_list: DataFrame) -> DataFrame:
    """Return the vertex ``k`` with the most distinct outgoing edges (smallest on ties), or no rows if there are no edges."""
    out_degrees = (
        _drop_null_edges(edge_list)
        .groupBy("src")
        .agg(count_distinct("dst").alias("degree"))
    )
    return (
        out_degrees.orderBy(desc("degree"), "src")
        .limit(1)
        .select(col("src").alias("k"))
    )


def find_reachable_keys(edge_list: DataFrame, start: DataFrame) -> DataFrame:
    """Return every vertex ``k`` reachable from the vertices ``k`` in ``start``, with its minimum number of ``hops``.

    Runs a breadth-first search until no new vertices are found. Edges are deduplicated and partitioned once and are not
    shuffled again. Several levels are written together and share a single pass over the previously visited vertices.
    """
    staging = Staging(edge_list.sparkSession, "reachable")
    edges = staging.stage(_drop_null_edges(edge_list).distinct())
    staged_results = [staging.stage(start.select("k", lit(0).alias("hops")).distinct())]
    depth = 0
    with Routes(edges) as routes:
        while depth == (len(staged_results) - 1) * LEVELS_PER_WRITE:
            visited, frontiers = staging.union(*staged_results).select("k"), [
                staged_results[-1].filter(col("hops") == depth)
            ]
            for _ in range(LEVELS_PER_WRITE):
                outgoing_edges = routes.leaving(
                    frontiers[-1].withColumnRenamed("k", "src"), "inner"
                )
                targets = _min_hops_by_key(
                    outgoing_edges.selectExpr("dst AS k", "hops + 1 AS hops")
                )
                frontiers.append(targets.join(visited, "k", "anti"))
            newly_visited, depth = staging.stage_and_measure(
                _min_hops_by_key(union_all(*frontiers[1:])), F.max("hops")
            )
            staged_results.append(newly_visited)
    staging.release(edges)
    return staging.union(*staged_results)


def _min_hops_by_key(distances: DataFrame) -> DataFrame:
    return distances.groupBy("k").agg(F.min("hops").alias("hops"))


def _drop_null_edges(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").filter(
        col("src").isNotNull() & col("dst").isNotNull()
    )


def _hot(edges: DataFrame, end: str) -> DataFrame | None:
    return None if is_broadcastable(edges) else find_hot_keys(edges, end)


def _index_edges(edges: DataFrame, keys: DataFrame) -> DataFrame:
    """Replace ``src`` and ``dst`` with vertex ids and add the source's out-degree as ``degree``."""
    with_src_ids = lookup(
        edges, keys.select(col("k").alias("src"), "id", "degree"), "src"
    ).drop("src")
    dst_ids = keys.select(col("k").alias("dst"), col("id").alias("to"))
    return lookup(with_src_ids, dst_ids, "dst", hot=_hot(edges, "dst")).selectExpr(
        "id AS src", "to AS dst", "degree"
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each vertex a ``leader``: the lowest-hash vertex connected to it within any block of edges."""
    key_type = edges.schema["src"].dataType.simpleString()
    hashed = edges.select(
        "src",
        "dst",
        *[xxhash64(lit(seed), end).alias(f"{end}_hash") for end in ("src", "dst")],
    )
    candidates = hashed.mapInArrow(
        _propose_leaders, f"k {key_type}, leader {key_type}, leader_hash bigint"
    )
    return (
        candidates.groupBy(*hash_prefixed_keys("k"))
        .agg(min_by("leader", "leader_hash").alias("leader"))
        .drop(HASH)
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    with_leaders = lookup(edges, leaders.toDF("src", "a"), "src")
    with_leaders = lookup(
        with_leaders.drop("src"),
        leaders.toDF("dst", "b"),
        "dst",
        hot=_hot(edges, "dst"),
    )
    contracted = with_leaders.filter(~col("a").eqNullSafe(col("b")))
    return contracted.select(
        least("a", "b").alias("src"), greatest("a", "b").alias("dst")
    ).distinct()


def _propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, block_bytes = [], 0
    for batch in batches:
        block.append(batch)
        block_bytes += batch.nbytes
        if block_bytes >= LINK_BLOCK_BYTES:
            yield _find_block_leaders(pa.Table.from_batches(block))
            block, block_bytes = [], 0
    if block:
        yield _find_block_leaders(pa.Table.from_batches(block))


def _find_block_leaders(block: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        block["src"].chunks + block["dst"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate(
        [block["src_hash"].to_numpy(), block["dst_hash"].to_numpy()]
    )
    # Index vertices in hash order, so the lowest index in each component is its leader.
    hash_order = np.argsort(hashes)
    src, dst = np.argsort(hash_order)[codes].reshape(2, -1)
    parent = np.arange(len(hashes))
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    vertices = endpoints.dictionary.take(hash_order)
    return pa.record_batch(
        {
            "k": vertices,
            "leader": vertices.take(parent),
            "leader_hash": hashes[hash_order][parent],
        }
    )
