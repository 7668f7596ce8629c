import random
from pathlib import Path

import pyarrow as pa
import pytest

from keyfold.operators import links
from keyfold.plans.routes import Routes
from keyfold.plans.staging import new_staging_path
from tests.support import (
    assert_rows_equal_unordered,
    make_df,
    max_partition_fraction,
    collect_rows,
    session_settings,
)


def graph(spark, edges):
    return make_df(spark, edges, "src string, dst string")


def expected_components(edges):
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return components


def test_connected_components_merges_long_chain_across_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(links, "LINK_BLOCK_BYTES", 1)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)] + [
        ("hub", f"spoke{n}") for n in range(150)
    ]
    edges += [("", " "), ("self", "self")]
    random.Random(0).shuffle(edges)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        actual = collect_rows(
            links.find_connected_components(graph(spark, [*edges, ("half", None)]))
        )
    assert_rows_equal_unordered(
        actual,
        [
            (k, min(component), len(component))
            for component in expected_components(edges)
            for k in component
        ],
    )


@pytest.mark.parametrize("seed", range(20))
def test_block_leader_has_lowest_hash_in_component(seed):
    rng = random.Random(seed)
    hashes = rng.sample(range(1000), 60)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(50)]
    block = pa.Table.from_pylist(
        [
            {"src": a, "dst": b, "src_hash": hashes[a], "dst_hash": hashes[b]}
            for a, b in edges
        ]
    )
    expected = [
        (k, min(component, key=hashes.__getitem__))
        for component in expected_components(edges)
        for k in component
    ]
    assert_rows_equal_unordered(
        links._find_block_leaders(block).select(["k", "leader"]).to_pylist(), expected
    )


@pytest.mark.parametrize("iterations", [0, 3])
def test_pagerank_matches_reference_power_iteration(spark, either_size, iterations):
    edges = {("hub", f"k{n}") for n in range(40)} | {
        ("k1", "hub"),
        ("k2", "k2"),
        ("k3", "k1"),
        ("source", "k3"),
    }
    vertices = {vertex for edge in edges for vertex in edge}
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(iterations):
        contributions = dict.fromkeys(vertices, 0.0)
        for vertex, score in scores.items():
            targets = [dst for src, dst in edges if src == vertex] or vertices
            for target in targets:
                contributions[target] += score / len(targets)
        scores = {
            vertex: 0.15 / len(vertices) + 0.85 * value
            for vertex, value in contributions.items()
        }
    assert_rows_equal_unordered(
        links.compute_pagerank(
            graph(spark, [*edges, ("k3", "k1"), (None, "k1")]), iterations
        ),
        scores.items(),
    )


def test_reachability_follows_directed_edges_without_depth_limit(spark, either_size):
    edges = [(f"k{n}", f"k{n + 1}") for n in range(9)] + [
        ("k9", "k0"),
        ("k0", "k2"),
        ("upstream", "k0"),
    ]
    reachable_df = links.find_reachable_keys(
        graph(spark, edges), make_df(spark, ["k0", "unlinked"], "k string")
    )
    assert_rows_equal_unordered(
        reachable_df,
        [
            ("k0", 0),
            ("unlinked", 0),
            ("k1", 1),
            *[(f"k{n}", n - 1) for n in range(2, 10)],
        ],
    )


def test_edge_traversal_shuffles_only_keys_and_splits_high_degree_vertex(
    spark, as_if_large
):
    edges = spark.range(24_000).selectExpr("if(id % 3 = 0, 0, id) AS src", "id AS dst")
    with Routes(edges) as routes:
        outgoing_edges = routes.leaving(spark.range(0, 24_000, 2).toDF("src"), "inner")
        assert (
            outgoing_edges.count() == 16_000
            and max_partition_fraction(outgoing_edges) < 0.25
        )
        join_plan = (
            outgoing_edges._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("SortMergeJoin")[2]
        )
        assert join_plan.index("InMemoryTableScan") < join_plan.index("Exchange")


def test_max_out_degree_counts_distinct_edges(spark):
    edges = [("a", "x")] * 5 + [
        ("c", "x"),
        ("c", "y"),
        ("b", "b"),
        ("b", "x"),
        ("a", None),
    ]
    assert collect_rows(links.find_max_out_degree_key(graph(spark, edges))) == [("b",)]


def test_pagerank_removes_intermediate_staging_tables(spark):
    staging_root = Path(new_staging_path(spark, "any").removeprefix("file:")).parent
    existing_dirs = set(staging_root.glob("rank-*"))
    scores = links.compute_pagerank(graph(spark, [("a", "b")]), 3)
    referenced_tables = {Path(file).parent.name for file in scores.inputFiles()}
    assert {
        directory.name for directory in set(staging_root.glob("rank-*")) - existing_dirs
    } == referenced_tables
