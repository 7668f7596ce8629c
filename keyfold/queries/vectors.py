"""Array arithmetic, vector aggregation, clustering and nearest-centroid classification."""

from pyspark.sql import DataFrame, SparkSession

from keyfold.functions import arrays
from keyfold.operators import centres, vectors
from keyfold.sources.tables import INT_VECTORS

# Length of a complete measurement vector.
MEASUREMENT_WIDTH = 16


def array_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums each row's counter array."""
    return INT_VECTORS.read(spark, data_dir).select(
        "vec_id", arrays.array_sum("b").alias("total")
    )


ARRAY_SUM_SQL = "SELECT vec_id, if(b IS NULL, NULL, coalesce(list_sum(b), 0))::BIGINT AS total FROM int_vectors"


def array_zip_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds each row's measurement and counter arrays element-wise, truncating to the shorter array."""
    return INT_VECTORS.read(spark, data_dir).select(
        "vec_id", arrays.zip_add("a", "b").alias("sums")
    )


ARRAY_ZIP_ADD_SQL = """
SELECT vec_id, CASE WHEN a IS NOT NULL AND b IS NOT NULL
    THEN [coalesce(a[i + 1], 0)::BIGINT + coalesce(b[i + 1], 0) FOR i IN range(least(len(a), len(b)))] END AS sums
FROM int_vectors
"""


def vector_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums all measurement vectors element-wise, truncating to the shortest. Fails if there are none."""
    return vectors.reduce_vectors(INT_VECTORS.read(spark, data_dir), "a")


VECTOR_REDUCE_SQL = """
SELECT pos::INT AS pos, coalesce(sum(x), 0)::BIGINT AS total
FROM (SELECT unnest(range(len(a))) AS pos, unnest(a) AS x FROM int_vectors)
WHERE pos < (SELECT min(len(a)) FROM int_vectors) GROUP BY pos
"""


def vector_fold(spark: SparkSession, data_dir: str, width: int = 3) -> DataFrame:
    """Sums the counter arrays into a zero vector of length ``width``, rejecting and counting null or shorter arrays."""
    return vectors.fold_valid_vectors(INT_VECTORS.read(spark, data_dir), "b", width)


VECTOR_FOLD_SQL = """
SELECT pos::INT AS pos,
       (SELECT coalesce(sum(b[pos + 1]), 0)::BIGINT FROM int_vectors WHERE len(b) >= 3) AS total,
       (SELECT count(*) FROM int_vectors WHERE b IS NULL OR len(b) < 3) AS n_rejected
FROM range(3) positions(pos)
"""


def vector_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the count and element-wise sum of the measurement vectors for each key."""
    return vectors.sum_vectors_by_key(INT_VECTORS.read(spark, data_dir), "k", "a")


VECTOR_SUM_BY_KEY_SQL = """
SELECT k, n, [coalesce(list_sum([a[i + 1] FOR a IN vectors]), 0)::BIGINT FOR i IN range(shortest)] AS sums
FROM (
    SELECT k, count(*) AS n, min(len(a)) AS shortest, list(a) AS vectors FROM int_vectors WHERE a IS NOT NULL GROUP BY k
)
"""


def cluster_vectors(
    spark: SparkSession, data_dir: str, clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Clusters the complete measurement vectors with k-means."""
    measurements = INT_VECTORS.read(spark, data_dir)
    return centres.cluster_vectors(
        measurements, "vec_id", "a", MEASUREMENT_WIDTH, clusters, seed=seed
    )


def nearest_mean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifies each complete measurement vector by nearest centroid, using centroids of the manually labeled rows."""
    return centres.nearest_mean_labels(
        INT_VECTORS.read(spark, data_dir), "vec_id", "a", "label", MEASUREMENT_WIDTH
    )


NEAREST_MEAN_LABELS_SQL = """
WITH elements AS (
    SELECT vec_id, label, unnest(range(16)) AS pos, unnest(a) AS x FROM int_vectors
    WHERE len(a) = 16 AND list_count(a) = 16
),
means AS (SELECT label AS predicted, pos, avg(x) AS mean FROM elements WHERE label IS NOT NULL GROUP BY ALL)
SELECT vec_id, predicted, sum((x - mean) * (x - mean)) AS sq_dist FROM elements LEFT JOIN means USING (pos)
GROUP BY vec_id, predicted QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sq_dist, predicted) = 1
"""
