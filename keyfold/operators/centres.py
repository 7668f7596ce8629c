"""Nearest-centroid classification and k-means clustering.

Both operators train eagerly and use only vectors with exactly ``width`` non-null elements.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count_if,
    desc,
    get,
    lit,
    pmod,
    struct,
    xxhash64,
    zip_with,
)

from keyfold.functions.arrays import array_sum, is_complete_array
from keyfold.operators.joins import product

# Centroids are serialised with the tasks if they have at most this many elements in total (8 MB).
MAX_CENTRE_ELEMENTS = 1 << 20
CANDIDATES_PER_CLUSTER = 4


def nearest_mean_labels(
    df: DataFrame, row_id: str, vector: str, label: str, width: int
) -> DataFrame:
    """Compute each label's centroid and assign every row, labelled or not, the label of the nearest one.

    Returns the unique ``row_id``, the ``predicted`` label (the smallest on a tie), and the squared distance
    ``sq_dist`` to its centroid. Both are null if no row has a label.
    """
    points = df.filter(is_complete_array(vector, width))
    centroids = (
        points.filter(col(label).isNotNull())
        .groupBy(col(label).alias("predicted"))
        .agg(_mean_vector(vector, width))
    )
    max_centroids = MAX_CENTRE_ELEMENTS // width
    centroid_rows = centroids.orderBy("predicted").take(max_centroids + 1)
    if len(centroid_rows) > max_centroids:
        candidates = product(points.select(row_id, vector), centroids)
        best = F.min(
            struct(_squared_distance(vector, col("mean")).alias("sq_dist"), "predicted")
        )
        return (
            candidates.groupBy(row_id)
            .agg(best.alias("best"))
            .select(row_id, "best.predicted", "best.sq_dist")
        )

    predicted = lit(None)
    distance = lit(None).cast("double")
    if centroid_rows:
        nearest = _nearest_centre(
            vector, np.array([row["mean"] for row in centroid_rows])
        )
        predicted = get(
            lit([row["predicted"] for row in centroid_rows]), nearest["index"]
        )
        distance = nearest["sq_dist"]
    predicted = predicted.cast(df.schema[label].dataType)
    return points.select(
        row_id, predicted.alias("predicted"), distance.alias("sq_dist")
    )


def cluster_vectors(
    df: DataFrame,
    row_id: str,
    vector: str,
    width: int,
    clusters: int,
    *,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Run k-means and return each row's ``cluster_no`` and squared distance ``sq_dist`` to that cluster's exact mean.

    Iterates until at most a ``tolerance`` fraction of the rows would change cluster. Only the centroids and a few
    candidates per cluster are collected to the driver.

    MLlib's KMeans samples its initial centroids randomly from the candidates, and occasionally puts two true groups
    in one cluster. Merging the candidates with Ward's method avoids that and converges in fewer iterations.
    """
    if clusters < 1:
        raise ValueError(f"clusters must be at least 1, not {clusters}")
    points = df.filter(is_complete_array(vector, width)).select(row_id, vector)
    candidates = _sample_candidate_centres(
        points, row_id, vector, CANDIDATES_PER_CLUSTER * clusters, seed
    )
    if len(candidates) == 0:
        return points.select(
            row_id, lit(0).alias("cluster_no"), lit(0.0).alias("sq_dist")
        )
    initial_clusters = points.groupBy(_nearest_centre(vector, candidates)["index"]).agg(
        _mean_vector(vector, width), F.count("*").alias("n")
    )
    _, initial_means, initial_sizes = zip(*sorted(initial_clusters.collect()))
    centroids = _merge_clusters(
        np.array(initial_means), np.array(initial_sizes, float), clusters
    )

    prev_assignment = None
    while True:
        assignment = _nearest_centre(vector, centroids)["index"]
        is_reassigned = (
            lit(True) if prev_assignment is None else assignment != prev_assignment
        )
        assigned_points = points.select(
            assignment.alias("cluster_no"), is_reassigned.alias("moved"), vector
        )
        counts = [F.count("*").alias("n"), count_if("moved").alias("moved")]
        stats = (
            assigned_points.groupBy("cluster_no")
            .agg(_mean_vector(vector, width), *counts)
            .collect()
        )
        if prev_assignment is not None and sum(
            row["moved"] for row in stats
        ) <= tolerance * sum(row["n"] for row in stats):
            break
        prev_assignment = assignment
        centroids = centroids.copy()
        for cluster in stats:
            centroids[cluster["cluster_no"]] = cluster["mean"]

    # Use the previous assignment: it just passed the convergence check, and the centroids are its exact means.
    assigned_centroid = get(lit(centroids.tolist()), col("cluster_no"))
    clustered = points.withColumn("cluster_no", prev_assignment)
    return clustered.select(
        row_id,
        "cluster_no",
        _squared_distance(vector, assigned_centroid).alias("sq_dist"),
    )


def _sample_candidate_centres(
    points: DataFrame, row_id: str, vector: str, samples_per_pass: int, seed: int
) -> np.ndarray:
    """Sample vectors weighted by squared distance to the existing candidates, for as long as the error keeps halving.

    This is the oversampling of Bahmani et al., "Scalable k-means++", 2012. Each pass uses priority sampling: it keeps
    the rows with the highest distance divided by a uniform random number, which also estimates the total error
    without another pass.
    """

    def sample_points(step: int, distance: Column) -> list:
        uniform = (pmod(xxhash64(row_id, lit(seed), lit(step)), lit(2**52)) + 1) / 2**52
        scored = points.select(
            vector, distance.alias("sq_dist"), (distance / uniform).alias("priority")
        )
        return scored.orderBy(desc("priority")).take(samples_per_pass)

    sample = sample_points(0, lit(1.0))
    candidates = np.unique([row[vector] for row in sample], axis=0)
    prev_error = math.inf
    for step in count(1):
        if not sample:
            break
        sample = sample_points(step, _nearest_centre(vector, candidates)["sq_dist"])
        candidates = np.unique([*candidates, *[row[vector] for row in sample]], axis=0)
        error = sum(max(row["sq_dist"], sample[-1]["priority"]) for row in sample)
        if not 0 < error < prev_error / 2:
            break
        prev_error = error
    return candidates


def _merge_clusters(means: np.ndarray, sizes: np.ndarray, clusters: int) -> np.ndarray:
    """Apply Ward's method: repeatedly merge the two clusters whose union adds the least squared error."""
    while len(means) > clusters:
        merge_costs = (
            ((means[:, None] - means) ** 2).sum(axis=2)
            * np.outer(sizes, sizes)
            / (sizes[:, None] + sizes)
        )
        np.fill_diagonal(merge_costs, np.inf)
        target, source = np.unravel_index(merge_costs.argmin(), merge_costs.shape)
        means[target] = np.average(
            means[[target, source]], axis=0, weights=sizes[[target, source]]
        )
        sizes[target] += sizes[source]
        means = np.delete(means, source, axis=0)
        sizes = np.delete(sizes, source)
    return means


def _mean_vector(vector: str, width: int) -> Column:
    return array(*[avg(get(vector, index)) for index in range(width)]).alias("mean")


def _squared_distance(vector: str, centroid: Column) -> Column:
    return array_sum(
        zip_with(vector, centroid, lambda x, mean: (x - mean) * (x - mean)), "double"
    )


def _nearest_centre(vector: str, centroids: np.ndarray) -> Column:
    """Return the ``index`` of the nearest centroid (the first on a tie) and the squared distance ``sq_dist`` to it."""

    @arrow_udf("index int, sq_dist double")
    def nearest(vectors: pa.Array) -> pa.Array:
        points = (
            vectors.flatten()
            .to_numpy()
            .reshape(-1, centroids.shape[1])
            .astype(np.float64)
        )
        nearest_index = np.zeros(len(points), np.int32)
        min_distance = np.full(len(points), np.inf)
        for index, centroid in enumerate(centroids):
            diffs = points - centroid
            distance = np.einsum("ij,ij->i", diffs, diffs)
            nearest_index[distance < min_distance] = index
            min_distance = np.minimum(min_distance, distance)
        return pa.StructArray.from_arrays(
            [nearest_index, min_distance], ["index", "sq_dist"]
        )

    return nearest(vector)
