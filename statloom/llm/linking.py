"""Find connected components per group under a pairwise predicate, without enumerating pairs or collecting a group.

A group that is too large for one task is split into blocks. Each block is first processed together with the group's
leader (its minimum id). Members connected to the leader share a component and need no further comparison with each
other, so a large group of near-duplicates is resolved in one linear pass. Only unresolved members are then compared
with every block, one tile (pair of blocks) per task. Tasks return a spanning forest, so edges never outnumber members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import join_skewed_lookup
from statloom.workspace import materialize, get_shuffle_partitions

Test = Callable[[int, np.ndarray], np.ndarray]
"""Takes the indices of a member and its candidates within a tile, and returns the indices of the matches."""
TestMaker = Callable[[pa.RecordBatch], Test]

_LINKS_PER_BATCH = 10_000


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_tile_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch["tile"].to_numpy()
            for start, end in pairwise(
                [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            ):
                yield keys[start], batch.slice(start, end - start)

    for _, parts in groupby(iter_tile_slices(), itemgetter(0)):
        yield pa.concat_batches([part for _, part in parts])


def _find_component_roots(find_matches: Test, block_ids: np.ndarray) -> np.ndarray:
    """Return the lowest index in each member's component. Two-block tiles only compare cross-block pairs."""
    roots = np.arange(len(block_ids))
    unvisited = np.ones(len(block_ids), bool)
    is_cross_block = block_ids.min() != block_ids.max()
    for root in range(len(block_ids) - 1):
        frontier, unvisited[root] = [root] if unvisited[root] else [], False
        while frontier:
            member = frontier.pop()
            candidates = np.flatnonzero(
                unvisited & (block_ids != block_ids[member])
                if is_cross_block
                else unvisited
            )
            if len(candidates):
                matches = find_matches(member, candidates)
                roots[matches], unvisited[matches] = root, False
                frontier += matches.tolist()
    return roots


def _emit_spanning_edges(
    make_test: TestMaker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_edges() -> Iterator[dict]:
        for tile in _iter_tiles(batches):
            ids = tile["id"].to_pylist()
            group = tile["group"][0].as_py()
            for member, root in zip(
                ids, _find_component_roots(make_test(tile), tile["block"].to_numpy())
            ):
                if member != ids[root]:
                    yield {"group": group, "id": member, "root": ids[root]}

    for _, chunk in groupby(
        enumerate(iter_edges()), lambda item: item[0] // _LINKS_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist([edge for _, edge in chunk])


def _link_tiles(
    assignments: DataFrame, details: DataFrame, make_test: TestMaker
) -> DataFrame:
    """Partition `assignments` (group, id, block, other) into tiles by block pair and return edges (group, id, root)."""
    tile_key = F.xxhash64(
        "group", F.least("block", "other"), F.greatest("block", "other")
    )
    keyed = assignments.join(details, "id").withColumn("tile", tile_key)
    tiles = keyed.repartition(
        get_shuffle_partitions(assignments.sparkSession), "tile"
    ).sortWithinPartitions("tile", "id")
    return materialize(
        tiles.mapInArrow(
            partial(_emit_spanning_edges, make_test),
            "group bigint, id bigint, root bigint",
        )
    )


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def link_within_groups(
    members: DataFrame, details: DataFrame, make_test: TestMaker
) -> DataFrame:
    """Return edges (id, root) that span exactly the connected components of each group under the predicate.

    `members` is a materialized DataFrame of (group, id, weight); each block holds a total weight of about 1. `details`
    has the columns that the predicate needs per id, and `make_test` builds the predicate from one tile's details.
    """
    leader = F.min("id").alias("leader")
    n_blocks = F.ceil(F.sum("weight")).alias("blocks")
    groups = materialize(
        members.groupBy("group")
        .agg(F.count("*").alias("n"), leader, n_blocks)
        .filter("n > 1")
    )
    joined = join_skewed_lookup(members, groups, ["group"], "n", "inner")
    hash_block = F.array(F.pmod(F.xxhash64("id"), "blocks"))
    block_ids = F.explode(
        F.when(
            F.col("id") == F.col("leader"), _index_sequence(F.col("blocks"))
        ).otherwise(hash_block)
    )
    assignments = joined.select("group", "id", block_ids.alias("block")).withColumn(
        "other", F.col("block")
    )
    edges = _link_tiles(assignments, details, make_test)
    if groups.filter("blocks > 1").isEmpty():
        return edges.select("id", "root")

    with_roots = joined.filter("blocks > 1").join(edges, ["group", "id"], "left")
    linked_to_leader = (F.coalesce("root", "id") == F.col("leader")).alias("settled")
    flagged = materialize(with_roots.select("group", "id", "weight", linked_to_leader))
    block_counts = flagged.groupBy("group").agg(
        F.count("*").alias("n"),
        F.ceil(F.sum(F.when(~F.col("settled"), F.col("weight")))).alias("open_blocks"),
        F.ceil(F.sum(F.when(F.col("settled"), F.col("weight")))).alias(
            "settled_blocks"
        ),
    )
    joined = join_skewed_lookup(
        flagged,
        materialize(block_counts.filter("open_blocks > 0")),
        ["group"],
        "n",
        "inner",
    )
    n_open = F.col("open_blocks")
    n_settled = F.col("settled_blocks")
    is_settled = F.col("settled")
    block = F.when(is_settled, n_open + F.pmod(F.xxhash64("id"), n_settled)).otherwise(
        F.pmod(F.xxhash64("id"), n_open)
    )
    other_blocks = F.explode(
        _index_sequence(F.when(is_settled, n_open).otherwise(n_open + n_settled))
    )
    assignments = joined.select(
        "group", "id", block.alias("block"), other_blocks.alias("other")
    )
    return edges.unionByName(_link_tiles(assignments, details, make_test)).select(
        "id", "root"
    )
