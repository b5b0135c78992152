"""Cluster files by word frequency, using k-means on L2-normalized count vectors."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    broadcast,
    col,
    count,
    greatest,
    lit,
    sqrt,
    transform,
    when,
    xxhash64,
)

from corpusfreq.models.features import (
    MAX_MODEL_BYTES,
    Features,
    build_file_features,
    sparse_vector,
)
from corpusfreq.operators.joins import join_lookup
from corpusfreq.scratch import materialize
from corpusfreq.sources.storage import validate_no_overlap
from corpusfreq.sources.tables import write_table

log = logging.getLogger(__name__)

# k-means has converged when no centroid moves further than this.
TOLERANCE = 1e-6


class Clusters(NamedTuple):
    files: DataFrame
    means: DataFrame
    converged: bool


def cluster_files(
    file_counts: DataFrame,
    centroids_path: str,
    k: int = 8,
    tries: int = 3,
    seed: int = 42,
    max_iterations: int = 1000,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> Clusters:
    """Fit ``k`` clusters, or one per distinct vector if there are fewer, and write the centroids.

    Returns each file's ``cluster_no`` and squared ``distance`` to its centroid, and the centroids
    as ``cluster_no``, ``word`` and ``mean``. The best of ``tries`` runs is kept. Each run continues
    until convergence or ``max_iterations``; if the best one hits that limit, ``converged`` is false
    and a warning is logged.
    """
    validate_no_overlap(file_counts.sparkSession, centroids_path, file_counts)
    counts = materialize(file_counts)
    points = _build_unit_vectors(build_file_features(counts, k, max_model_bytes))
    kmeans = KMeans(
        k=k, maxIter=max_iterations, tol=TOLERANCE, predictionCol="cluster_no"
    )
    predictions, converged = _assign_clusters(points, kmeans, range(seed, seed + tries))
    if not converged:
        log.warning("k-means has not converged after %d iterations", max_iterations)
    assignments = fill_empty_clusters(materialize(predictions.drop("features")), k)
    return Clusters(
        *_compute_centroids_and_distances(counts, assignments, centroids_path),
        converged,
    )


def _build_unit_vectors(features: Features) -> DataFrame:
    """Return each file's unit vector (``features``), original norm (``length``) and hash (``shape``)."""
    squares = transform("counts", lambda cnt: F.pow(cnt, 2))
    with_norms = features.files.withColumn(
        "squared_length", aggregate(squares, lit(0.0), lambda acc, x: acc + x)
    )
    # Divide before taking the square root so that proportional counts produce identical vectors.
    values = transform(squares, lambda square: sqrt(square / col("squared_length")))
    return materialize(
        with_norms.withColumn("values", values).select(
            "file_id",
            sqrt("squared_length").alias("length"),
            xxhash64("indices", "values").alias("shape"),
            sparse_vector(features.dimensions, col("indices"), col("values")).alias(
                "features"
            ),
        )
    )


def _assign_clusters(
    points: DataFrame, kmeans: KMeans, seeds: range
) -> tuple[DataFrame, bool]:
    if points.isEmpty():
        return points.withColumn("cluster_no", lit(0)), True
    models = [kmeans.setSeed(seed).fit(points) for seed in seeds]
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return (
        best_model.transform(points),
        best_model.summary.numIter < kmeans.getMaxIter(),
    )


def fill_empty_clusters(assignments: DataFrame, k: int) -> DataFrame:
    """Fill each empty cluster with a vector from a cluster that has multiple distinct vectors.

    Each iteration collects at most k summary rows, and usually no reassignment is needed.
    """
    while True:
        clusters = (
            assignments.groupBy("cluster_no")
            .agg(F.min("shape"), F.max("shape"))
            .collect()
        )
        used_ids = sorted(cluster_id for cluster_id, _, _ in clusters)
        candidates = [
            min_hash for _, min_hash, max_hash in clusters if min_hash != max_hash
        ]
        if len(used_ids) == k or not candidates:
            position = array_position(
                lit(used_ids).cast("array<int>"), col("cluster_no")
            )
            return assignments.withColumn(
                "cluster_no", (position - 1).cast("int")
            ).drop("shape")
        new_id = when(col("shape") == min(candidates), used_ids[-1] + 1).otherwise(
            col("cluster_no")
        )
        assignments = assignments.withColumn("cluster_no", new_id)


def _compute_centroids_and_distances(
    counts: DataFrame, assignments: DataFrame, centroids_path: str
) -> tuple[DataFrame, ...]:
    """Compute centroids and squared distances from per-word counts and the final assignments.

    Both broadcast tables have only one row per cluster.
    """
    sizes = broadcast(
        assignments.groupBy("cluster_no").agg(count("*").alias("n_files"))
    )
    normalized = join_lookup(counts, assignments, ["file_id"]).withColumn(
        "value", col("cnt") / col("length")
    )
    sums = normalized.groupBy("cluster_no", "word").agg(F.sum("value").alias("total"))
    mean = (col("total") / col("n_files")).alias("mean")
    word_means = sums.join(sizes, "cluster_no").select("cluster_no", "word", mean)
    centroids = write_table(word_means, centroids_path)
    squared_norms = centroids.groupBy("cluster_no").agg(
        F.sum(F.pow("mean", 2)).alias("squared_length")
    )
    dot_products = (
        join_lookup(normalized, centroids, ["cluster_no", "word"])
        .groupBy("file_id", "cluster_no")
        .agg(F.sum(col("value") * col("mean")).alias("dot"))
    )
    distance = greatest(1 - 2 * col("dot") + col("squared_length"), lit(0.0))
    files = dot_products.join(broadcast(squared_norms), "cluster_no")
    return files.select("file_id", "cluster_no", distance.alias("distance")), centroids
