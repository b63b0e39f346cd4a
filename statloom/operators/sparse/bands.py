"""Partitioning and per-task kernels for multiplying a tiled sparse matrix by dense vectors.

The blocks along each axis are grouped into a few wide ranges (bands), and the vectors are split into groups (lanes).
Each task multiplies one lane of one band, so each partial sum is shuffled once per band, regardless of how the
nonzeros are distributed across tiles.

The data is held in pair RDDs whose keys start with the partition ID. Unlike DataFrames, these keep their partitioner
when checkpointed, so the matrix and any unchanged vectors are combined with a product's sums without another shuffle.

Tasks accumulate in double precision and emit the sums in the precision of the input vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from statloom.operators.batches import as_single_row_batch
from statloom.operators.tiles import Batches

BAND_PLACES = 2**22
MOST_LANES = 6
ONES_PER_TASK = 2**18
_ENTITIES_PER_TASK = 2**19
_CELLS_PER_STRIP = 2**17

Records = Iterator[tuple[tuple[int, ...], object]]
Address = Callable[[int, int], int]
"""Maps a block and a lane to the ID of the destination partition."""


class Strip(NamedTuple):
    """A group of tiles with the same target block: their source blocks, nonzero counts and cell offsets."""

    blocks: np.ndarray
    sizes: np.ndarray
    cells: np.ndarray


def _get_partition_id(key: tuple[int, ...]) -> int:
    return key[0]


def partition_and_sort(records: RDD, n_partitions: int) -> RDD:
    """Repartition the records by the partition ID in their key, and sort each partition by key."""
    return records.repartitionAndSortWithinPartitions(n_partitions, _get_partition_id)


def kept(records: RDD, checkpoint: bool) -> RDD:
    """Persist and materialize the RDD. If `checkpoint` is set, also truncate its lineage."""
    records.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint:
        records.checkpoint()
    records.count()
    return records


def as_strips(tiles: Batches) -> Batches:
    """Pack sorted (band, target, block, cells) tile rows into strips of bounded size."""
    for batch in filter(len, tiles):
        bands, targets, blocks = (
            batch[name].to_numpy() for name in ("band", "target", "block")
        )
        sizes = batch["cells"].value_lengths().to_numpy()
        boundaries = (
            np.diff(bands)
            | np.diff(targets)
            | np.diff(sizes.cumsum() // _CELLS_PER_STRIP)
        )
        for idx in np.split(np.arange(len(batch)), 1 + np.flatnonzero(boundaries)):
            strip = Strip(
                blocks[idx],
                sizes[idx],
                batch["cells"].slice(idx[0], len(idx)).flatten().to_numpy(),
            )
            packed = {
                name: array.astype(np.int32).tobytes()
                for name, array in strip._asdict().items()
            }
            yield as_single_row_batch(
                band=int(bands[idx[0]]),
                target=int(targets[idx[0]]),
                first=int(blocks[idx[0]]),
                **packed,
            )


def _compress_sums(sums: np.ndarray) -> tuple[np.ndarray | slice, np.ndarray]:
    """Return the indices and values of the nonzero columns, or a full slice and the dense array if that is no larger."""
    indices = np.flatnonzero(sums.any(axis=0)).astype(np.min_scalar_type(sums.shape[1]))
    values = sums.take(indices, axis=1)
    return (
        (indices, values)
        if indices.nbytes + values.nbytes < sums.nbytes
        else (slice(None), sums)
    )


@dataclass(frozen=True)
class Bands:
    """The partitioning of one matrix axis: `count` bands of `span` blocks of size `side`, with `lanes` tasks per band."""

    side: int
    span: int
    count: int
    lanes: int

    @classmethod
    def plan(cls, side: int, places: int, nnz: int, cores: int) -> Bands:
        n_tasks = max(1, min(cores, math.ceil(nnz / ONES_PER_TASK)))
        n_bands = max(
            min(n_tasks, 2),
            math.ceil(n_tasks / MOST_LANES),
            math.ceil(places / BAND_PLACES),
        )
        n_lanes = max(
            math.ceil(n_tasks / n_bands),
            math.ceil(MOST_LANES * places / n_bands / BAND_PLACES),
        )
        return cls(side, max(1, math.ceil(places / side / n_bands)), n_bands, n_lanes)

    @property
    def tasks(self) -> int:
        return self.count * self.lanes

    @property
    def homes(self) -> int:
        """The number of partitions that store complete blocks (all lanes) between multiplications."""
        n_blocks = self.count * self.span
        return min(
            n_blocks,
            max(self.tasks, math.ceil(n_blocks * self.side / _ENTITIES_PER_TASK)),
        )

    def task(self, block: int, lane: int) -> int:
        return block // self.span * self.lanes + lane

    def home(self, block: int, lane: int = 0) -> int:
        return block % self.homes

    def in_lanes(self, block: int, vectors: np.ndarray) -> Records:
        """Split a block of vectors into one record per lane, keyed by the matching task of its band."""
        for lane, lane_vectors in enumerate(
            np.array_split(vectors, min(self.lanes, len(vectors)))
        ):
            yield (self.task(block, lane), block, lane, 0), (
                slice(lane_vectors.shape[1]),
                lane_vectors,
            )

    def to_every_lane(self, row: tuple) -> Records:
        """Deserialize a row from `as_strips` and replicate it to every task of its band."""
        _, target, first_block, *buffers = row
        strip = Strip(*(np.frombuffer(buffer, np.int32) for buffer in buffers))
        return (
            ((self.task(first_block, lane), target, first_block), strip)
            for lane in range(self.lanes)
        )

    def added_up(self, partial_sums: Iterable) -> Records:
        """Reduce each block's partial sums and stack its lanes vertically. The input must be sorted by key."""
        for key, block_records in groupby(partial_sums, lambda record: record[0][:2]):
            lane_sums = {}
            for (_, _, lane, _), (indices, values) in block_records:
                if lane not in lane_sums:
                    lane_sums[lane] = np.zeros(
                        (len(values), self.side),
                        np.promote_types(values.dtype, np.float32),
                    )
                lane_sums[lane][:, indices] += values
            yield key, np.vstack(list(lane_sums.values()))

    def multiplied(
        self, from_entities: bool, address: Address, records: Iterable
    ) -> Records:
        """Compute a partition's partial sums for the blocks of the other axis. Vector blocks must precede strips."""
        vectors = None
        for (is_strip, task, block), group in groupby(
            records, lambda kv: (isinstance(kv[1], Strip), *kv[0][:2])
        ):
            (band, lane), group = divmod(task, self.lanes), (
                value for _, value in group
            )
            if not is_strip:
                (values,) = group
                vectors = (
                    np.zeros((len(values), self.span, self.side), values.dtype)
                    if vectors is None
                    else vectors
                )
                vectors[:, block % self.span] = values
            elif vectors is not None:
                sums = np.zeros((len(vectors), self.side))
                for blocks, sizes, cells in group:
                    entity = cells // self.side
                    source, target = (entity, cells - entity * self.side)[
                        :: 1 if from_entities else -1
                    ]
                    source = source + np.repeat(
                        blocks.astype(np.intp) % self.span * self.side, sizes
                    )
                    target = target.astype(np.intp)
                    for total, vector in zip(sums, vectors):
                        # Accumulate element by element so that rounding does not depend on the strip boundaries.
                        np.add.at(
                            total, target, vector.take(source).astype(float, copy=False)
                        )
                yield (address(block, lane), block, lane, band), _compress_sums(
                    sums.astype(vectors.dtype, copy=False)
                )
