"""Graph queries that treat keys as vertices and links as edges."""

from pyspark.sql import DataFrame, SparkSession

from keyfold.operators import links
from keyfold.sources.tables import KEY_LINKS

_LINKS_SQL = (
    "SELECT DISTINCT src, dst FROM key_links WHERE src IS NOT NULL AND dst IS NOT NULL"
)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds the connected components of the key graph, treating edges as undirected."""
    return links.find_connected_components(KEY_LINKS.read(spark, data_dir))


CONNECTED_KEYS_SQL = f"""
WITH RECURSIVE links AS ({_LINKS_SQL}),
both_ways AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
smallest(k, root) USING KEY (k) AS (
    SELECT DISTINCT src, src FROM both_ways
    UNION ALL
    SELECT dst, min(s.root) FROM smallest s JOIN both_ways ON src = s.k JOIN recurring.smallest known ON known.k = dst
    WHERE s.root < known.root GROUP BY dst
)
SELECT k, root, count(*) OVER (PARTITION BY root) AS n_keys FROM smallest
"""


def pagerank_keys(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Computes each key's PageRank score using a fixed number of iterations."""
    return links.compute_pagerank(KEY_LINKS.read(spark, data_dir), iterations)


RANK_KEYS_SQL = f"""
WITH RECURSIVE links AS ({_LINKS_SQL}),
keys AS (
    SELECT k, sum(outgoing) AS degree, count(*) OVER () AS n
    FROM (SELECT src AS k, 1 AS outgoing FROM links UNION ALL SELECT dst, 0 FROM links) GROUP BY k
),
scores AS (
    SELECT 0 AS step, k, degree, n, 1 / n AS score FROM keys
    UNION ALL
    SELECT step + 1, k, degree, n,
           0.15::DOUBLE / n + 0.85 * (coalesce(received, 0) + sum(if(degree = 0, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (SELECT dst, sum(score / degree) AS received FROM scores JOIN links ON src = k GROUP BY dst) ON dst = k
    WHERE step < 10
)
SELECT k, score FROM scores WHERE step = 10
"""


def reachable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns every key reachable from the key with the highest out-degree, with its minimum hop count."""
    edges = KEY_LINKS.read(spark, data_dir)
    return links.find_reachable_keys(edges, links.find_max_out_degree_key(edges))


REACHABLE_KEYS_SQL = f"""
WITH RECURSIVE links AS ({_LINKS_SQL}),
reached(k, hops) USING KEY (k) AS (
    (SELECT src, 0 FROM links GROUP BY src ORDER BY count(*) DESC, src LIMIT 1)
    UNION ALL
    SELECT DISTINCT dst, hops + 1 FROM reached JOIN links ON src = k
    WHERE dst NOT IN (SELECT k FROM recurring.reached)
)
SELECT k, hops FROM reached
"""
