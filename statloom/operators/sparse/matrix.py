"""A sparse binary entity-by-item matrix A stored in square tiles, and its products with blocks of vectors.

Entity-indexed vectors are stored as slabs: one record per entity block, holding that block's slice of every vector.
The tiles are partitioned once (see `bands`), so a multiplication shuffles only its input vectors and partial sums.
To handle skew, hot items are pre-aggregated per band before any shuffle, and entities with many items span many tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import all_present
from statloom.operators.batches import as_single_row_batch, as_vectors, iter_rows
from statloom.operators.joins import join_skewed_lookup
from statloom.operators.ordered import number_rows
from statloom.operators.sparse.bands import (
    Address,
    Bands,
    Records,
    as_strips,
    partition_and_sort,
    kept,
)
from statloom.operators.tiles import Batches
from statloom.workspace import materialize, run_concurrently

TILE_SIDE = 4096
STEPS_PER_CHECKPOINT = 8
_SLABS_SCHEMA = "block bigint, size bigint, values binary"
_STRIPS_SCHEMA = "band bigint, target bigint, first bigint, blocks binary, sizes binary, cells binary"

Probe = Callable[[np.ndarray], np.ndarray]
"""Transforms a slab's vectors into new vectors, one per row."""


@dataclass(frozen=True)
class Slabs:
    """Cached vector blocks keyed by (partition ID, block). `steps` counts the iterations since the last checkpoint."""

    blocks: RDD
    steps: int = 0

    def stored(self) -> Slabs:
        """Return a copy checkpointed to shared storage, and unpersist the cached blocks."""
        checkpointed = kept(
            self.blocks.mapValues(np.asarray), checkpoint=True
        ).unpersist()
        self.blocks.unpersist()
        return Slabs(checkpointed)


@dataclass(frozen=True)
class _MatrixAxis:
    """The entity or item axis: its partitioning, and the checkpointed strips that map it to the other axis."""

    is_entities: bool
    bands: Bands
    strips: RDD

    def product(self, partial_sums: RDD, address: Address) -> RDD:
        # A union of RDDs with the same partitioner concatenates their corresponding partitions.
        combined = _reduce_partial_sums(
            partial_sums, self.bands, self.bands.tasks
        ).union(self.strips)
        return combined.mapPartitions(
            partial(self.bands.multiplied, self.is_entities, address)
        )


def _reduce_partial_sums(partial_sums: RDD, bands: Bands, n_partitions: int) -> RDD:
    return partition_and_sort(partial_sums, n_partitions).mapPartitions(
        bands.added_up, preservesPartitioning=True
    )


@dataclass(frozen=True)
class SparseIndicators:
    """An indicator matrix. `entities` and `items` are (name, n, number) lookup tables, where n is the nonzero count.

    Each row of `tiles` lists the nonzero `cells` for one block of `side` entities by `side` items.
    """

    entities: DataFrame
    items: DataFrame
    tiles: DataFrame
    n_entities: int
    n_items: int
    n_ones: int
    side: int

    def cells(self) -> DataFrame:
        """Return the (entity, item) indices of every nonzero cell."""
        cells = self.tiles.select("*", F.explode("cells").alias("cell"))
        side = self.side
        entity = f"entity_block * {side} + cell div {side}"
        item = f"item_block * {side} + cell % {side}"
        return cells.selectExpr(f"{entity} as entity", f"{item} as item")

    @cached_property
    def _sides(self) -> list[_MatrixAxis]:
        spark = self.tiles.sparkSession

        def build_axis(source: str, target: str, axis_size: int) -> _MatrixAxis:
            bands = Bands.plan(
                self.side, axis_size, self.n_ones, spark.sparkContext.defaultParallelism
            )
            keys = (
                f"{source}_block div {bands.span} as band",
                f"{target}_block as target",
                f"{source}_block as block",
            )
            tiles = self.tiles.selectExpr(*keys, "cells").repartition("band", "target")
            strips = tiles.sortWithinPartitions("band", "target", "block").mapInArrow(
                as_strips, _STRIPS_SCHEMA
            )
            strips = partition_and_sort(
                strips.rdd.flatMap(bands.to_every_lane), bands.tasks
            )
            return _MatrixAxis(
                source == "entity", bands, kept(strips, checkpoint=True).unpersist()
            )

        jobs = partial(build_axis, "entity", "item", self.n_entities), partial(
            build_axis, "item", "entity", self.n_items
        )
        return run_concurrently(spark, *jobs)

    def slabs(self, entries: DataFrame) -> Slabs:
        """Build slabs from a (number, values) DataFrame that has an array of the same length for every entity."""

        def serialize_block(rows: pa.Table) -> pa.Table:
            values = (
                rows.sort_by("number")["values"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(rows), -1)
            )
            return pa.table(
                as_single_row_batch(
                    block=rows["block"][0].as_py(),
                    size=len(rows),
                    values=values.T.tobytes(),
                )
            )

        entries = entries.selectExpr(
            "number",
            "cast(values as array<double>)",
            f"number div {self.side} as block",
        )
        rows = entries.groupBy("block").applyInArrow(serialize_block, _SLABS_SCHEMA).rdd
        bands = self._sides[0].bands

        def to_keyed_block(row: tuple) -> tuple:
            block, size, values = row
            return (bands.home(block), block), np.frombuffer(values).reshape(-1, size)

        return Slabs(
            kept(
                partition_and_sort(rows.map(to_keyed_block), bands.homes),
                checkpoint=True,
            )
        )

    def _named(self, lookup_df: DataFrame, blocks: RDD) -> DataFrame:
        """Join the entity or item lookup table to its entries in the vector blocks, adding them as `values`."""
        side = self.side

        def serialize_block(record: tuple) -> tuple:
            (_, block), vectors = record
            return block, vectors.shape[1], vectors.T.astype(float).tobytes()

        def deserialize_blocks(batches: Batches) -> Batches:
            for slab in iter_rows(batches):
                indices = slab["block"].as_py() * side + np.arange(slab["size"].as_py())
                values = np.frombuffer(slab["values"].as_buffer()).reshape(
                    len(indices), -1
                )
                yield pa.record_batch({"number": indices, "values": as_vectors(values)})

        slabs = lookup_df.sparkSession.createDataFrame(
            blocks.map(serialize_block), _SLABS_SCHEMA
        )
        return lookup_df.join(
            slabs.mapInArrow(deserialize_blocks, "number bigint, values array<double>"),
            "number",
        )

    def per_entity(self, slabs: Slabs, transform: Probe) -> DataFrame:
        """Return the entities with their entries in the transformed vectors as `values`."""
        return self._named(self.entities, slabs.blocks.mapValues(transform))

    def _item_parts(self, slabs: Slabs, transform: Probe, address: Address) -> RDD:
        in_lanes = self._sides[0].bands.in_lanes
        return self._sides[0].product(
            slabs.blocks.flatMap(lambda slab: in_lanes(slab[0][1], transform(slab[1]))),
            address,
        )

    def per_item(self, slabs: Slabs, transform: Probe) -> DataFrame:
        """Return the items with the transformed vectors, summed over each item's entities, as `values`."""
        bands = self._sides[1].bands
        sums = _reduce_partial_sums(
            self._item_parts(slabs, transform, bands.home), bands, bands.homes
        )
        return self._named(self.items, sums).select(*self.items.columns, "values")

    def step(
        self,
        slabs: Slabs,
        transform: Probe,
        update: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Slabs:
        """Multiply the transformed vectors by A A^T, and return new slabs computed as `update(old, product)`.

        Partial sums are added in a fixed order, so entities with the same items get bitwise identical products. The old
        slabs are unpersisted and the step's shuffle files are cleaned up; Spark can recompute both.
        """

        def update_partition(records: Iterable) -> Records:
            products = {}
            for key, vectors in records:
                if key in products:
                    yield key, update(vectors, products.pop(key)[:, : vectors.shape[1]])
                else:
                    products[key] = vectors

        bands = self._sides[0].bands
        items = self._sides[1]
        sums = _reduce_partial_sums(
            items.product(
                self._item_parts(slabs, transform, items.bands.task), bands.home
            ),
            bands,
            bands.homes,
        )
        steps = (slabs.steps + 1) % STEPS_PER_CHECKPOINT
        blocks = kept(
            sums.union(slabs.blocks).mapPartitions(
                update_partition, preservesPartitioning=True
            ),
            checkpoint=not steps,
        )
        sums.cleanShuffleDependencies(blocking=True)
        slabs.blocks.unpersist()
        return Slabs(blocks, steps)


def sum_slabs(
    slabs: Slabs, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum a fixed-size statistic over all slabs in a deterministic order, and flatten the result."""
    return np.ravel(slabs.blocks.values().map(statistic).sum())


def build_sparse_indicators(
    pairs: DataFrame, entity: str, item: str, side: int = TILE_SIDE
) -> SparseIndicators:
    """Build a matrix with a 1 for each distinct non-null pair. Entities and items are indexed from 0 in sorted order."""
    entries = materialize(
        pairs.filter(all_present(entity, item))
        .select(entity, item)
        .toDF("entity", "item")
        .distinct()
    )

    def build_lookup(column: str) -> tuple[DataFrame, int, int]:
        counts_df = entries.groupBy(F.col(column).alias("name")).agg(
            F.count("*").alias("n")
        )
        lookup_df = number_rows(counts_df, ["name"], "number").withColumn(
            "number", F.col("number") - 1
        )
        return (
            lookup_df,
            *lookup_df.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first(),
        )

    jobs = partial(build_lookup, "entity"), partial(build_lookup, "item")
    (entities, n_entities, n_ones), (items, n_items, _) = run_concurrently(
        pairs.sparkSession, *jobs
    )
    for column, lookup_df in {"entity": entities, "item": items}.items():
        entries = join_skewed_lookup(
            entries.withColumnRenamed(column, "name"), lookup_df, ["name"], "n", "inner"
        )
        entries = entries.drop("name", "n").withColumnRenamed("number", column)
    blocks = [
        F.expr(f"{column} div {side}").alias(f"{column}_block")
        for column in ("entity", "item")
    ]
    cells = F.sort_array(
        F.collect_list(F.expr(f"int(entity % {side} * {side} + item % {side})"))
    ).alias("cells")
    tiles = materialize(entries.groupBy(*blocks).agg(cells))
    return SparseIndicators(entities, items, tiles, n_entities, n_items, n_ones, side)
