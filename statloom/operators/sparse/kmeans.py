"""k-means on all columns of a sparse binary matrix.

Individual sparse vectors make poor initial centroids, since nearly every point is closest to the one with the smallest
norm. The restarts therefore run on the leading principal components (Kumar and Kannan, 2010), and Lloyd's algorithm
refines the best clustering in the full space. There, one multiplication by A A^T gives each entity's dot product with
each cluster's sum vector, from which all distances are derived. Centroids exist only as intermediate results,
distributed across the item blocks.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.clustering.kmeans import MAX_PASSES, SETTLED_SHARE, kmeans
from statloom.operators.clustering.points import collapse, label_rows
from statloom.operators.sparse.matrix import Probe, Slabs, SparseIndicators, sum_slabs
from statloom.operators.sparse.pca import SparseComponents
from statloom.workspace import materialize

# An entity is reassigned only if another centroid is closer by more than rounding error.
_INERTIA_TOLERANCE = 1e-9


def _membership_matrix(k: int, vectors: np.ndarray) -> np.ndarray:
    return (vectors[0] == np.arange(k)[:, None]).astype(float)


@dataclass(frozen=True)
class SparseClusters:
    """A clustering of the entities, with its cluster `sizes` and `inertia` (within-cluster sum of squares)."""

    matrix: SparseIndicators
    sizes: np.ndarray
    inertia: float
    slabs: Slabs

    def members(self) -> DataFrame:
        """Return the entities with their assigned `cluster`."""
        labelled_df = self.matrix.per_entity(self.slabs, lambda vectors: vectors[:1])
        return labelled_df.withColumn("cluster", F.col("values")[0].cast("int")).drop(
            "values"
        )

    def centres(self) -> DataFrame:
        """Return the number of entities (`takers`) per item and `cluster`, omitting zero counts."""
        sums = self.matrix.per_item(
            self.slabs, partial(_membership_matrix, len(self.sizes))
        )
        cluster_counts = F.posexplode(F.col("values").cast("array<bigint>")).alias(
            "cluster", "takers"
        )
        return sums.select(*self.matrix.items.columns, cluster_counts).filter(
            "takers > 0"
        )


def _nearest_centroids(
    sizes: np.ndarray, squares: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return the index of each entity's nearest centroid.

    `vectors` holds the current labels followed by the dot products with each cluster's sum vector, and `squares` holds
    the squared norms of those sum vectors.
    """
    distances = (squares / sizes**2)[:, None] - 2 * vectors[1:] / sizes[:, None]
    return (
        distances - _INERTIA_TOLERANCE * _membership_matrix(len(sizes), vectors)
    ).argmin(axis=0, keepdims=True)


def _sizes_and_squared_norms(k: int, vectors: np.ndarray) -> np.ndarray:
    """Return each cluster's size and its sum vector's squared norm (the total of its members' dot products with it)."""
    membership = _membership_matrix(k, vectors)
    return np.array([membership.sum(axis=1), (membership * vectors[1:]).sum(axis=1)])


def _count_reassignments(k: int, nearest: Probe, vectors: np.ndarray) -> np.ndarray:
    """Return the number of entities that would be reassigned, followed by the resulting cluster sizes."""
    labels = nearest(vectors)[0]
    return np.append(
        (labels != vectors[0]).sum(), np.bincount(labels, minlength=k)
    ).astype(float)


def _reassign_clusters(
    matrix: SparseIndicators, slabs: Slabs, k: int, assign: Probe
) -> Slabs:
    """Return slabs holding each entity's new label, followed by its dot product with each new cluster's sum vector."""
    return matrix.step(
        slabs,
        lambda old: _membership_matrix(k, assign(old)),
        lambda old, new: np.vstack([assign(old), new]),
    )


def sparse_kmeans(
    components: SparseComponents, k: int, seed: int = 0
) -> SparseClusters:
    """Group the entities into k clusters, initialized from k or more principal components.

    Fewer clusters are returned only if there are fewer than k distinct vectors.
    """
    matrix = components.matrix
    coordinates_df = materialize(components.coordinates())
    points = collapse(coordinates_df, "number", "values")
    k = min(k, points.count)
    initial_labels_df = label_rows(
        coordinates_df, "values", kmeans(points, [k], seed=seed)
    )
    slabs = matrix.slabs(
        initial_labels_df.select("number", F.array("cluster").alias("values"))
    )
    if not k:
        return SparseClusters(matrix, np.zeros(0), 0.0, slabs.stored())
    nearest = np.asarray
    for _ in range(MAX_PASSES):
        slabs = _reassign_clusters(matrix, slabs, k, nearest)
        sizes, squared_norms = sum_slabs(
            slabs, partial(_sizes_and_squared_norms, k)
        ).reshape(2, k)
        nearest = partial(_nearest_centroids, sizes, squared_norms)
        n_reassigned, *next_sizes = sum_slabs(
            slabs, partial(_count_reassignments, k, nearest)
        )
        if n_reassigned <= SETTLED_SHARE * matrix.n_entities or not all(next_sizes):
            break
    else:
        warnings.warn(
            f"k-means had not settled after {MAX_PASSES} passes.", stacklevel=2
        )
    return SparseClusters(
        matrix, sizes, matrix.n_ones - (squared_norms / sizes).sum(), slabs.stored()
    )
