"""Affinity propagation (Frey and Dueck, 2007) by damped message passing on the k-nearest-neighbour graph.

Each edge stores how suitable a neighbour is as a point's exemplar (responsibility) and how available it is for that
role (availability). The edges of nearby points are co-located in a block and updated several times per pass. A block
depends on other blocks only through their support for shared candidates, so between passes Spark aggregates and
distributes only the support deltas.

An exemplar can only represent points that have it as a neighbour, so a single round splits large clusters. The
exemplars are therefore reclustered, weighted by cluster size, until their count stops decreasing (Zhang, Furtlehner
and Sebag, 2008). An index lookup then assigns each point to the nearest remaining exemplar.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.batches import as_matrix, as_single_row_batch, iter_rows
from statloom.operators.clustering.index import build_index, find_nearest_points
from statloom.operators.clustering.neighbours import Graph, build_knn_graph
from statloom.operators.clustering.points import Points
from statloom.operators.joins import prepare_lookup
from statloom.operators.reshape import union_all
from statloom.operators.tiles import Batches
from statloom.workspace import (
    as_table,
    map_concurrently,
    fits_broadcast,
    materialize,
    get_shuffle_partitions,
)

NEIGHBOURS = 20
MAX_ITERATIONS = 1000
BLOCK_POINTS = 4096
# A run has converged when at most SETTLED_SHARE of the points change exemplar status in each of SETTLED_RENEWALS
# consecutive update cycles. A cycle is the number of iterations needed to replace a damped message.
SETTLED_SHARE, SETTLED_RENEWALS = 0.002, 4
UPDATES_PER_PASS = 4
# Support deltas are quantized in steps of about this fraction of the preference; smaller deltas are not sent.
_RESOLUTION = 0.01
_ARRAY_FIELDS = {
    "bigint": ("weights", "candidates", "choices", "follows"),
    "double": (
        "similarity",
        "responsibility",
        "availability",
        "outside",
        "told",
        "news",
    ),
}
_BLOCK_SCHEMA = ", ".join(
    ["damping double, block bigint, iterations bigint, changes array<bigint>"]
    + [
        f"{name} array<{dtype}>"
        for dtype, names in _ARRAY_FIELDS.items()
        for name in names
    ]
)


@dataclass
class _Block:
    """Message-passing state for a block of points.

    Row i of `choices` lists point i and its neighbours as indices into `candidates`. For each candidate, `outside` is
    the support received from other blocks, `told` is the cumulative support sent to them, and `news` is the latest
    delta sent. `changes` counts the points whose exemplar status changed in each recent update cycle.
    """

    damping: float
    block: int
    iterations: int
    changes: np.ndarray
    weights: np.ndarray
    candidates: np.ndarray
    choices: np.ndarray
    follows: np.ndarray
    similarity: np.ndarray
    responsibility: np.ndarray
    availability: np.ndarray
    outside: np.ndarray
    told: np.ndarray
    news: np.ndarray

    @classmethod
    def of(cls, points: pa.Table, preference: float, seed: int) -> _Block:
        points = points.sort_by("number")
        node_ids = points["number"].to_numpy()
        weights = points["weight"].to_numpy()
        candidate_ids = np.column_stack(
            [node_ids, as_matrix(points["neighbours"]).astype(np.int64)]
        )
        similarity = np.insert(
            -weights[:, None] * as_matrix(points["squares"]), 0, preference, axis=1
        ).ravel()
        # Add jitter to break ties; equally good candidates would otherwise oscillate indefinitely.
        jitter = pd.util.hash_array(
            (
                pd.util.hash_array(node_ids + seed).view(np.int64)[:, None]
                + candidate_ids
            ).ravel()
        )
        similarity *= 1 + 1e-3 * jitter / 2.0**64
        candidates, choices = np.unique(candidate_ids.ravel(), return_inverse=True)
        metadata = (
            points["damping"][0].as_py(),
            points["block"][0].as_py(),
            0,
            np.full(SETTLED_RENEWALS, len(node_ids)),
        )
        messages = *np.zeros((2, len(choices))), *np.zeros((3, len(candidates)))
        return cls(
            *metadata, weights, candidates, choices, node_ids, similarity, *messages
        )

    def receive(self, candidates: np.ndarray, deltas: np.ndarray) -> None:
        """Apply the support deltas summed over all blocks for `candidates`, excluding this block's contribution."""
        indices = np.searchsorted(self.candidates, candidates)
        self.outside[indices] += deltas - self.news[indices]

    def renew(self, iterations: int) -> np.ndarray:
        """Update responsibilities and then availabilities `iterations` times, and return the block's local support."""
        shape = (len(self.weights), -1)
        points = np.arange(len(self.weights))
        choices = self.choices.reshape(shape)
        similarity = self.similarity.reshape(shape)
        responsibility = self.responsibility.reshape(shape)
        availability = self.availability.reshape(shape)
        was_exemplar = responsibility[:, 0] + availability[:, 0] > 0
        for _ in range(iterations):
            scores = similarity + availability
            best = scores.argmax(axis=1)
            max_other_scores = np.repeat(
                scores[points, best][:, None], scores.shape[1], axis=1
            )
            scores[points, best] = -np.inf
            max_other_scores[points, best] = scores.max(axis=1)
            responsibility += (1 - self.damping) * (
                similarity - max_other_scores - responsibility
            )
            support = np.column_stack(
                [responsibility[:, 0], np.maximum(responsibility[:, 1:], 0)]
            )
            local_support = np.bincount(self.choices, support.ravel())
            total_support = (local_support + self.outside)[choices]
            new_availability = np.minimum(
                total_support - support,
                np.append(np.inf, np.zeros(support.shape[1] - 1)),
            )
            availability += (1 - self.damping) * (new_availability - availability)
        is_exemplar = responsibility[:, 0] + availability[:, 0] > 0
        # A point with no exemplar among its neighbours is assigned to itself, so it remains a candidate.
        assignments = np.where(
            is_exemplar,
            0,
            np.where(total_support > 0, similarity, -np.inf)[:, 1:].argmax(axis=1) + 1,
        )
        assignments[total_support[points, assignments] <= 0] = 0
        n_changed = (
            (is_exemplar != was_exemplar).sum()
            if (total_support > 0).any()
            else len(points)
        )
        self.follows, self.changes = self.candidates[
            choices[points, assignments]
        ], np.append(self.changes[1:], n_changed)
        self.iterations += iterations
        return local_support

    def advance(self, is_alone: bool, max_iterations: int, step: float) -> None:
        """Run one pass. A block with no shared candidates needs no external updates, so it runs until convergence."""
        cycle_length = math.ceil(round(1 / (1 - self.damping), 9))
        n_cycles = UPDATES_PER_PASS if self.iterations else 1
        for _ in range(max_iterations if is_alone else n_cycles):
            support = self.renew(min(cycle_length, max_iterations - self.iterations))
            has_converged = is_alone and self.changes.max() <= SETTLED_SHARE * len(
                self.weights
            )
            if has_converged or self.iterations == max_iterations:
                break
        # Send half the delta because all blocks update simultaneously. Quantizing to `step` keeps Spark's sums exact.
        self.news = np.trunc((support - self.told) / (2 * step)) * step
        self.told += self.news


def _update_blocks(
    is_alone: bool, max_iterations: int, step: float, batches: Batches
) -> Batches:
    for row in iter_rows(batches):
        fields = {
            name: (
                np.array(value.values)
                if pa.types.is_list(value.type)
                else value.as_py()
            )
            for name, value in row.items()
            if name != "mail"
        }
        block = _Block(**fields)
        if "mail" in row and row["mail"].is_valid:
            block.receive(
                *(column.to_numpy() for column in row["mail"].values.flatten())
            )
        block.advance(is_alone, max_iterations, step)
        yield as_single_row_batch(**vars(block))


def _aggregate_messages(blocks: DataFrame, routing_table: DataFrame) -> DataFrame:
    """Sum the support deltas for each block's shared candidates. Broadcast small results to avoid shuffling blocks."""
    deltas = blocks.select(
        "damping",
        F.inline(F.arrays_zip("candidates", "news")).alias("candidate", "change"),
    )
    total_deltas = (
        deltas.where("change != 0")
        .groupBy("damping", "candidate")
        .agg(F.sum("change").alias("change"))
    )
    deltas_by_block = total_deltas.join(routing_table, "candidate").groupBy(
        "damping", "block"
    )
    messages = as_table(
        deltas_by_block.agg(
            F.collect_list(F.struct("candidate", "change")).alias("mail")
        )
    )
    return messages.hint("broadcast" if fits_broadcast(messages) else "merge")


def _iterate_until_converged(
    blocks: DataFrame,
    routing_table: DataFrame | None,
    n_points: int,
    preference: float,
    max_iterations: int,
) -> DataFrame:
    """Update the blocks for each damping value until its exemplars converge or `max_iterations` is reached.

    `routing_table` maps each shared candidate to the blocks that reference it.
    """
    step = 2.0 ** math.floor(math.log2(_RESOLUTION * abs(preference) or _RESOLUTION))
    finished = []
    run_pass = partial(_update_blocks, routing_table is None, max_iterations, step)
    max_changes = F.greatest(
        *[F.sum(F.col("changes")[cycle]) for cycle in range(SETTLED_RENEWALS)]
    )
    while True:
        blocks = materialize(blocks.mapInArrow(run_pass, _BLOCK_SCHEMA))
        progress = (
            blocks.groupBy("damping")
            .agg(max_changes > SETTLED_SHARE * n_points, F.max("iterations"))
            .collect()
        )
        unconverged = {
            damping: iterations
            for damping, is_unconverged, iterations in progress
            if is_unconverged
        }
        active_dampings = [
            damping
            for damping, iterations in unconverged.items()
            if iterations < max_iterations
        ]
        if dampings_at_limit := sorted(set(unconverged) - set(active_dampings)):
            message = f"Exemplars had not settled after {max_iterations} iterations at damping {dampings_at_limit}."
            warnings.warn(message, stacklevel=4)
        finished.append(blocks.where(~F.col("damping").isin(active_dampings)))
        if not active_dampings:
            return union_all(finished)
        blocks = blocks.where(F.col("damping").isin(active_dampings))
        blocks = blocks.join(
            _aggregate_messages(blocks, routing_table), ["damping", "block"], "left"
        )


def _select_exemplars(
    graph: Graph,
    n_points: int,
    dampings: list[float],
    preference: float,
    most: int,
    seed: int,
) -> DataFrame:
    """Run one round of affinity propagation, limited to `most` iterations.

    Return (damping, point_id, vector, weight) for each exemplar, where `weight` is the total over its assigned points.
    """
    n_blocks = math.ceil(n_points / BLOCK_POINTS)
    routing_table = None
    block = F.expr(f"number div {math.ceil(n_points / n_blocks)} as block")
    adjacency = graph.table.select("number", "weight", "neighbours", "squares", block)
    if n_blocks > 1:
        candidates = adjacency.selectExpr(
            "block", "explode(array_append(neighbours, number)) as candidate"
        ).distinct()
        shared_candidates = candidates.groupBy("candidate").count().where("count > 1")
        routing_table = prepare_lookup(
            candidates.join(shared_candidates, "candidate", "left_semi")
        )
    n_partitions = min(
        n_blocks * len(dampings), get_shuffle_partitions(adjacency.sparkSession)
    )
    partitioned = adjacency.withColumn(
        "damping", F.explode(F.lit(dampings))
    ).repartition(n_partitions, "damping", "block")
    blocks = partitioned.groupBy("damping", "block").applyInArrow(
        lambda points: pa.table(
            as_single_row_batch(**vars(_Block.of(points, preference, seed)))
        ),
        _BLOCK_SCHEMA,
    )
    assignment_cols = F.inline(F.arrays_zip("follows", "weights")).alias(
        "number", "weight"
    )
    assignments = _iterate_until_converged(
        blocks, routing_table, n_points, preference, most
    ).select("damping", assignment_cols)
    cluster_weights = assignments.groupBy("damping", "number").agg(
        F.sum("weight").alias("weight")
    )
    exemplars = cluster_weights.join(
        graph.table.select("number", "point_id", "vector"), "number"
    )
    return as_table(exemplars.select("damping", "point_id", "vector", "weight"))


def exemplar_clusters(
    points: Points,
    dampings: Sequence[float] = (0.7,),
    preference: float | None = None,
    neighbours: int = NEIGHBOURS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 0,
    graph: Graph | None = None,
) -> DataFrame:
    """Return one row per point and `damping`, with the exemplar's ID as `cluster`. Warn if a run does not converge.

    Similarity is the negative squared distance multiplied by the point's weight. A lower `preference` gives fewer
    exemplars; the default is the mean similarity of all points. Each point is assigned to its nearest exemplar.
    `neighbours` is the number of candidates a point considers per round and does not limit cluster size. Pass a
    precomputed `graph` to skip the neighbour search in the first round.
    """
    dampings = [float(damping) for damping in dict.fromkeys(dampings)]
    if points.count < 2:
        return points.table.select(
            "*",
            F.explode(F.lit(dampings)).alias("damping"),
            F.col("point_id").alias("cluster"),
        )
    preference = float(
        -2 * points.moments()[1].trace() if preference is None else preference
    )
    run_round = partial(
        _select_exemplars, preference=preference, most=max_iterations, seed=seed
    )
    graph = (
        graph.narrowed(neighbours)
        if graph
        else build_knn_graph(points, neighbours, seed)
    )
    initial_exemplars = run_round(graph, points.count, dampings)

    def assign_clusters(damping: float) -> DataFrame:
        n_candidates = points.count
        selected = initial_exemplars
        while True:
            table = selected.where(F.col("damping") == damping).drop("damping")
            exemplars = Points(table, table.count())
            if exemplars.count in (1, n_candidates):
                nearest = find_nearest_points(build_index(exemplars, seed=seed), points)
                labels = nearest.selectExpr(
                    "point_id", f"{damping}D as damping", "neighbour as cluster"
                )
                return points.table.join(labels, "point_id")
            n_candidates = exemplars.count
            selected = run_round(
                build_knn_graph(exemplars, neighbours, seed), n_candidates, [damping]
            )

    return union_all(
        map_concurrently(points.table.sparkSession, assign_clusters, dampings)
    )
