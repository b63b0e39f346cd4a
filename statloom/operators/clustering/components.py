"""Connected components by repeated local contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

Each task contracts the components formed by its own edges. When tasks assign different roots to a node, those roots
are linked in a much smaller graph, and the same step runs on that graph. The number of passes is logarithmic in the
graph's size and does not depend on its diameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import join_skewed_lookup, with_group_aggregates
from statloom.workspace import materialize

# Finish in a single task once the contracted graph has at most this many edges.
LAST_TASK_EDGES = 1_000_000
# In earlier passes, each task contracts chunks of about this many edges, regardless of partition size.
PIECE_EDGES = 2**18


def union_edges(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the components linked by each row of `edges` and return each node's root (its component's minimum node)."""
    edges = roots[edges]
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    return roots


def _contract_partition(
    salt: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield (node, root) for one partition of edges. Roots are chosen by minimum hash, so tasks tend to agree."""
    batches = list(batches)
    if not batches:
        return
    endpoints, nodes = pd.factorize(pd.concat(batches).to_numpy().ravel(), sort=True)
    order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(salt)), kind="stable"
    )
    nodes = nodes[order]
    endpoints = np.argsort(order)[endpoints].reshape(-1, 2)
    yield pd.DataFrame(
        {"node": nodes, "root": nodes[union_edges(np.arange(len(nodes)), endpoints)]}
    )


def _contract_in_chunks(
    salt: int, size: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Apply `_contract_partition` independently to each chunk of a partition sorted by node."""
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= size:
            yield from _contract_partition(salt, iter(chunk))
            chunk = []
    yield from _contract_partition(salt, iter(chunk))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in a two-column edge table. A component's ID is its minimum node."""
    edges = edges.toDF("node", "root")
    schema, levels = edges.schema, []
    while not levels or edges.count() > LAST_TASK_EDGES:
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) as (node, root)"
        )
        # Rebalancing bounds partition size: it splits a high-degree node's edges and coalesces small partitions.
        sorted_edges = symmetric_edges.hint("rebalance", "node").sortWithinPartitions(
            "node"
        )
        local_roots = sorted_edges.mapInPandas(
            partial(_contract_in_chunks, len(levels), PIECE_EDGES), schema
        )
        root_sets = materialize(
            local_roots.groupBy("node").agg(
                F.sort_array(F.collect_set("root")).alias("roots")
            )
        )
        levels.append(root_sets.selectExpr("node", "roots[0] as root"))
        root_edges = root_sets.selectExpr(
            "roots[0] as node", "explode(slice(roots, 2, size(roots))) as root"
        )
        # Deduplicate, since two roots that share many nodes need only one edge.
        edges = materialize(root_edges.distinct())
    roots = edges.coalesce(1).mapInPandas(
        partial(_contract_partition, len(levels)), schema
    )
    for level in reversed(levels):
        root_lookup = level.groupBy("root").agg(
            F.count("*").alias("n"), F.min("node").alias("least")
        )
        root_lookup = root_lookup.join(
            roots.toDF("root", "whole"), "root", "left"
        ).withColumn("whole", F.coalesce("whole", "root"))
        if level is levels[0]:
            labelled = with_group_aggregates(
                materialize(root_lookup), ["whole"], measure=True, name=F.min("least")
            )
            root_lookup = labelled.withColumn("whole", F.col("name"))
        roots = join_skewed_lookup(
            level, materialize(root_lookup), ["root"], "n", "inner"
        ).select("node", "whole")
    return roots.toDF("node", "component")
