"""Spectral clustering of the k-nearest-neighbour graph, with edges weighted by Gaussian similarity.

The leading eigenvectors of the normalised graph are computed by block power iteration. Each step takes one shuffle;
see `products`. Shifting the steps by the roots of a Chebyshev polynomial suppresses the unwanted eigenvalues in few
iterations (Zhou, Saad, Tiago and Chelikowsky, 2006).
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.randomness import uniform
from statloom.operators.batches import as_matrix, map_vectors, sum_batches
from statloom.operators.clustering.kmeans import kmeans
from statloom.operators.clustering.neighbours import Graph, build_knn_graph
from statloom.operators.clustering.points import Points
from statloom.operators.clustering.products import TiledGraph
from statloom.operators.joins import prepare_lookup, join_skewed_lookup, total
from statloom.workspace import as_table, materialize

NEIGHBOURS = 30
REGULARISATION = 0.01
MAX_CYCLES = 30
_STEPS_PER_CYCLE = 8
# Eigenvalues from -1 up to at least this cutoff are suppressed. A lower cutoff would let the first vector dominate.
_MIN_FILTER_CUTOFF = 0.2
_RESIDUAL_TOLERANCE = 1e-3
_EPSILON = 1e-150


def _normalise_embedding(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the first k coordinates of each vector, normalised to unit length (Ng, Jordan and Weiss, 2001)."""
    return vectors[:, :k] / np.maximum(
        np.linalg.norm(vectors[:, :k], axis=1, keepdims=True), np.finfo(float).tiny
    )


def _normalised_graph(graph: Graph, gamma: float) -> DataFrame:
    """Return edges (number, neighbour, factor) in both directions, with factor = affinity / sqrt(degree_i * degree_j)."""
    weights = graph.table.select("number", "weight")
    weighted_edges = graph.edges().join(
        prepare_lookup(weights.toDF("neighbour", "neighbour_weight")), "neighbour"
    )
    affinity = (
        F.exp(-gamma * F.col("square")) * F.expr("double(weight) * neighbour_weight")
    ).alias("affinity")
    endpoints = F.expr(
        "stack(2, number, neighbour, neighbour, number) as (number, neighbour)"
    )
    edges = materialize(weighted_edges.select(endpoints, affinity).distinct())
    # A few outliers connected mostly to each other would form a perfect cluster. Regularising every degree prevents
    # this and has little effect on real clusters (Qin and Rohe, 2013).
    regulariser = (
        REGULARISATION
        * total(edges, F.sum("affinity"))
        / total(weights, F.sum("weight"))
        + _EPSILON
    )
    sums = (
        edges.groupBy("number")
        .agg(F.sum("affinity").alias("tied"), F.count("*").alias("n"))
        .join(weights, "number")
    )
    degrees = materialize(
        sums.select(
            "number",
            "n",
            (F.col("tied") + F.col("weight") * regulariser).alias("degree"),
        )
    )
    for endpoint in ("number", "neighbour"):
        edges = join_skewed_lookup(
            edges,
            degrees.withColumnRenamed("number", endpoint),
            [endpoint],
            "n",
            "inner",
        )
        edges = edges.selectExpr(
            "number", "neighbour", "affinity / sqrt(degree) as affinity"
        )
    return edges.toDF("number", "neighbour", "factor")


def _rayleigh_ritz(
    pairs: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rotation from a block of vectors to its Ritz vectors, along with the Ritz values and residual norms.

    Each `vector` in `pairs` holds a point's row of A @ V followed by its row of V, for graph matrix A and block V.
    """

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        matrix = as_matrix(batch["vector"])
        return matrix.T @ matrix

    gram = sum_batches(pairs.select("vector"), compute_gram_matrix).reshape(
        2 * width, -1
    )
    gram_values, gram_vectors = np.linalg.eigh(gram[width:, width:])
    is_independent = gram_values > 1e-12 * gram_values[-1]
    basis = gram_vectors[:, is_independent] / np.sqrt(gram_values[is_independent])
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram[width:, :width] @ basis)
    eigenvalues = eigenvalues[::-1]
    rotation = basis @ eigenvectors[:, ::-1]
    residuals = np.sqrt(
        np.abs(
            (rotation * (gram[:width, :width] @ rotation)).sum(axis=0) - eigenvalues**2
        )
    )
    return (
        np.pad(rotation, [(0, 0), (0, width - len(eigenvalues))]),
        eigenvalues,
        residuals,
    )


def _chebyshev_roots(cutoff: float) -> list[float]:
    """Return the roots of the Chebyshev polynomial scaled to the interval [-1, `cutoff`]."""
    return (
        (np.polynomial.chebyshev.chebpts1(_STEPS_PER_CYCLE) + 1) * (cutoff + 1) / 2 - 1
    ).tolist()


def leading_eigenvectors(
    graph: TiledGraph, n_components: int, seed: int = 0
) -> DataFrame:
    """Return each point's entries in the leading eigenvectors as (number, vector). The first `n_components` are accurate.

    The graph must be symmetric, with eigenvalues in [-1, 1]. Warns if the iteration does not converge.
    """
    width = 2 * n_components
    shifts = _chebyshev_roots(_MIN_FILTER_CUTOFF)
    random_columns = [
        uniform("id", seed=seed, purpose=f"eigenvector {column}") - 0.5
        for column in range(width)
    ]
    block = (
        graph.edges.sparkSession.range(graph.n_points)
        .select("id", F.array(*random_columns))
        .toDF("number", "vector")
    )
    for _ in range(MAX_CYCLES):
        pairs = materialize(graph.multiplied(block, shifts))
        rotation, eigenvalues, residuals = _rayleigh_ritz(pairs, width)
        if residuals[:n_components].max() < _RESIDUAL_TOLERANCE:
            break
        first_shift, *shifts = _chebyshev_roots(
            max(
                min(eigenvalues[-1], eigenvalues[:n_components][-1] - 0.01),
                _MIN_FILTER_CUTOFF,
            )
        )
        # Reuse the product computed for the residuals as the first step of the next cycle.
        block = pairs.withColumn(
            "vector",
            map_vectors(
                "vector", np.vstack([rotation, -first_shift * rotation]).__rmatmul__
            ),
        )
    else:
        warnings.warn(
            f"The eigenvectors had not settled after {MAX_CYCLES * _STEPS_PER_CYCLE} steps.",
            stacklevel=3,
        )
    return pairs.withColumn(
        "vector", map_vectors(F.slice("vector", width + 1, width), rotation.__rmatmul__)
    )


def spectral(
    points: Points,
    ks: Sequence[int],
    gamma: float = 1.0,
    neighbours: int = NEIGHBOURS,
    seed: int = 0,
    graph: Graph | None = None,
) -> DataFrame:
    """Return one row per point and `k`, clustered by k-means on k eigenvectors of the affinity graph.

    Affinity is exp(-gamma * distance ** 2). Pass a precomputed `graph` to skip the nearest-neighbour search.
    """
    ks = [k for k in ks if 1 <= k <= points.count]
    if max(ks, default=1) == 1:
        return kmeans(points, ks, seed=seed)
    graph = (
        graph.narrowed(neighbours)
        if graph
        else build_knn_graph(points, neighbours, seed)
    )
    coordinates = leading_eigenvectors(
        TiledGraph.of(_normalised_graph(graph, gamma), points.count), max(*ks, 10), seed
    )
    originals = graph.table.selectExpr(
        "number", "point_id", "vector as original", "weight"
    )
    embedded = as_table(originals.join(coordinates, "number").drop("number"))
    labelled = kmeans(
        Points(embedded, points.count), ks, seed=seed, view=_normalise_embedding
    )
    return labelled.drop("vector").withColumnRenamed("original", "vector")
