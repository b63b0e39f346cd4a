"""Vectorised operations on text batches stored as flat NumPy arrays, to split and hash words without Python loops."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Array operations use tens of bytes of memory per byte of text, so text is processed in chunks of about this size.
CHUNK_BYTES = 2**20

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size exceeds `limit` by at most the size of their last row."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    boundaries = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by a newline, and return the bytes and text offsets. Null counts as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    offsets = sizes_to_offsets(byte_lengths(terminated))
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values in the mask."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words delimited by ASCII whitespace."""
    return find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    windows = sliding_uint64(data)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            (windows[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            * GOLDEN_RATIO_64
            + mix(remaining.astype(np.uint64))
        )

    hashes = hash_blocks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    if len(long_spans):
        extra_blocks = (ends[long_spans] - starts[long_spans] - 1) // 8
        offsets = np.repeat(starts[long_spans], extra_blocks) + 8 * concat_ranges(
            np.ones_like(extra_blocks), extra_blocks
        )
        hashes[long_spans] += np.add.reduceat(
            hash_blocks(offsets, np.repeat(ends[long_spans], extra_blocks) - offsets),
            sizes_to_offsets(extra_blocks)[:-1],
        )
    return hashes


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets along the last axis. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        (*values.shape[:-1], len(offsets) - 1),
        np.int64 if values.dtype == bool else values.dtype,
    )
    sums[..., non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=-1, dtype=sums.dtype
    )
    return sums
