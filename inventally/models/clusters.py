"""Discover technology sectors by running k-means on patents' IPC subclasses."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from inventally.functions.general import rounded_desc
from inventally.models.bags import BagBatch, annotate_bags, sum_over_bags
from inventally.sources.scratch import materialize

# A subclass code is one of 8 sections followed by two digits and a letter, which bounds the model size.
_N_SUBCLASSES = 8 * 100 * 26


def cluster_patents(
    patents: DataFrame, n_clusters: int = 20, tolerance: float = 0.01
) -> DataFrame:
    """Cluster the output of ``classification.patent_subclasses``, excluding patents without a subclass.

    Each patent is encoded as a unit vector over its subclasses, and duplicate vectors are fitted as one
    weighted point. Centroids are initialized from the highest-weighted subclasses. Iteration stops when
    the fraction of patents that would be reassigned is at most ``tolerance``.
    ``squared_distance`` is measured to the mean of the patent's assigned cluster.
    """
    features = F.transform("subclasses", _position).alias("features")
    vectors = materialize(
        patents.filter(F.size("subclasses") > 0).select("pct_nbr", features),
        "subclass-vectors",
    )
    weighted_points = materialize(
        vectors.groupBy("features").count(), "distinct-vectors"
    )

    def squared_distances(bags: BagBatch, centroids: np.ndarray) -> np.ndarray:
        return (
            1
            - 2 * bags.gather(centroids) / np.sqrt(bags.sizes)[:, None]
            + (centroids**2).sum(axis=0)
        )

    def lloyd_step(bags: BagBatch, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Return per-cluster vector sums, cluster sizes and the number of reassigned patents as one flat array."""
        old_labels, new_labels = (
            squared_distances(bags, centroids).argmin(axis=1) for centroids in model
        )
        weights = bags.batch["count"].to_numpy()
        membership = np.eye(n_clusters)[new_labels] * weights[:, None]
        sums = bags.scatter(membership / np.sqrt(bags.sizes)[:, None], len(model[0]))
        return np.concatenate(
            [
                sums.ravel(),
                membership.sum(axis=0),
                [weights[old_labels != new_labels].sum()],
            ]
        )

    def assign_clusters(
        bags: BagBatch, model: tuple[np.ndarray, np.ndarray]
    ) -> list[np.ndarray]:
        labels = squared_distances(bags, model[0]).argmin(axis=1)
        sq_dist_to_mean = squared_distances(bags, model[1])[
            np.arange(len(labels)), labels
        ]
        return [labels.astype(np.int32), np.maximum(sq_dist_to_mean, 0.0)]

    # Loop invariant: ``means`` holds the means of the clusters defined by ``centroids``. Every reassignment
    # reduces the sum of squared distances, so the loop terminates.
    centroids = means = _initialize_centroids(weighted_points, n_clusters)
    for iteration in count():
        totals = sum_over_bags(
            weighted_points, (centroids, means), lloyd_step, means.size + n_clusters + 1
        )
        sums, sizes, (n_reassigned,) = np.split(
            totals, [means.size, means.size + n_clusters]
        )
        if iteration and n_reassigned <= tolerance * sizes.sum():
            break
        centroids, means = means, np.where(
            sizes > 0, sums.reshape(means.shape) / np.maximum(sizes, 1), means
        )

    added_schema = (
        StructType()
        .add("cluster_id", IntegerType())
        .add("squared_distance", DoubleType())
    )
    assignments = annotate_bags(
        vectors, (centroids, means), assign_clusters, added_schema
    )
    return assignments.select(
        "pct_nbr", F.size("features").alias("n_subclasses"), *added_schema.names
    )


def _position(subclass: Column) -> Column:
    """Map a subclass code to its feature index, from A00A (0) to H99Z (the last)."""
    section, letter = (
        F.ascii(F.substring(subclass, pos, 1)) - ord("A") for pos in (1, 4)
    )
    return (section * 100 + F.substring(subclass, 2, 2).cast("int")) * 26 + letter


def _initialize_centroids(points: DataFrame, n_clusters: int) -> np.ndarray:
    top_features = (
        points.select(
            F.explode("features").alias("feature"),
            (F.col("count") / F.size("features")).alias("weight"),
        )
        .groupBy("feature")
        .agg(F.sum("weight").alias("weight"))
        .orderBy(rounded_desc("weight"), "feature")
        .take(n_clusters)
    )
    centroids = np.zeros((_N_SUBCLASSES, n_clusters))
    centroids[[row.feature for row in top_features], range(len(top_features))] = 1.0
    return centroids
