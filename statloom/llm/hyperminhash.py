"""HyperMinHash sketches of word shingles (Yu and Weber, 2017).

A set's hashes are partitioned into buckets, and each bucket stores its minimum hash in a 16-bit register: six bits for
the leading-zero count and ten for the mantissa. Most texts have too few shingles to fill every bucket, so they are
rehashed in rounds until no bucket is empty, with earlier rounds taking precedence (Dahlgaard, Knudsen and Thorup, 2017).
Two sets then match in a register with a probability equal to their Jaccard similarity, plus random collisions.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statloom.llm import buffers

NUM_BUCKETS = 256
REGISTER_BYTES = 2
_MANTISSA_BITS = 10
_HASH_BITS = 48
_EMPTY_SENTINEL = np.iinfo(np.uint64).max
# Maximum fraction of pairs exactly at the similarity threshold that LSH banding may miss.
_MAX_FALSE_NEGATIVE_RATE = 1e-5
# A pair is pruned only if its estimate is this many standard errors below the threshold.
_SAFETY_FACTOR = 5


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    A-Z is lowercased and words are split on ASCII whitespace. A text with fewer than `shingle_size` words yields one
    shingle, or none if it has no words.
    """
    data, offsets = buffers.flatten(pc.ascii_lower(texts))
    starts, ends = buffers.words(data)
    n_words = np.diff(np.searchsorted(starts, offsets))
    padded_offsets = buffers.sizes_to_offsets(n_words + shingle_size - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_hashes[buffers.concat_ranges(padded_offsets[:-1], n_words)] = (
        buffers.hash_spans(data, starts, ends)
    )
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for position in range(shingle_size):
        rolling_hashes *= buffers.GOLDEN_RATIO_64
        rolling_hashes += padded_hashes[position : position + len(rolling_hashes)]
    sizes = np.maximum(n_words - shingle_size + 1, n_words > 0)
    hashes = rolling_hashes[buffers.concat_ranges(padded_offsets[:-1], sizes)]
    offsets = buffers.sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_new = np.diff(hashes, prepend=np.uint64(0)) != 0
    is_new[offsets[:-1][sizes > 0]] = True
    return hashes[is_new], buffers.sizes_to_offsets(
        buffers.sum_segments(is_new, offsets)
    )


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build HyperMinHash sketches, returning one row of registers per set."""
    sizes = np.diff(offsets)
    min_hashes = np.full((len(sizes), NUM_BUCKETS), _EMPTY_SENTINEL, np.uint64)
    unfilled, n_rounds = np.flatnonzero(sizes), 0
    while len(unfilled):
        rounds = np.arange(n_rounds, n_rounds + n_rounds // 2 + 1, dtype=np.uint64)[
            :, None
        ]
        rehashed = buffers.mix(
            hashes[buffers.concat_ranges(offsets[unfilled], sizes[unfilled])]
            + buffers.mix(rounds)
        )
        bucket_ids = np.repeat(unfilled * NUM_BUCKETS, sizes[unfilled]) + (
            rehashed & np.uint64(NUM_BUCKETS - 1)
        ).view(np.int64)
        sort_keys = rounds << np.uint64(_HASH_BITS) | rehashed >> np.uint64(
            64 - _HASH_BITS
        )
        np.minimum.at(min_hashes.reshape(-1), bucket_ids.ravel(), sort_keys.ravel())
        unfilled = unfilled[(min_hashes[unfilled] == _EMPTY_SENTINEL).any(axis=1)]
        n_rounds = n_rounds + len(rounds)
    fraction, exponent = np.frexp(
        (min_hashes & np.uint64(2**_HASH_BITS - 1) | np.uint64(1)).astype(float)
    )
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.uint16)
    return (_HASH_BITS - exponent).astype(np.uint16) << _MANTISSA_BITS | mantissa


def leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability distribution of a register's leading-zero count for each set size."""
    load_factor = sizes[:, None] / NUM_BUCKETS
    return np.diff(np.exp(-load_factor * 0.5 ** np.arange(_HASH_BITS + 1))) / -np.expm1(
        -load_factor
    )


def estimate_jaccard(
    registers: np.ndarray,
    leading_zero_probs: np.ndarray,
    query: int,
    candidates: np.ndarray,
) -> np.ndarray:
    """Estimate the query set's Jaccard similarity to each candidate as the collision-corrected register match rate."""
    collision_rate = (
        leading_zero_probs[candidates] @ leading_zero_probs[query] / 2**_MANTISSA_BITS
    )
    match_rate = (registers[candidates] == registers[query]).sum(
        axis=1, dtype=np.uint16
    ) / NUM_BUCKETS
    return (match_rate - collision_rate) / (1 - collision_rate)


def min_candidate_estimate(threshold: float) -> float:
    """Return the minimum estimated similarity at which a candidate pair is worth verifying."""
    return threshold - _SAFETY_FACTOR * math.sqrt(
        threshold * (1 - threshold) / NUM_BUCKETS
    )


def max_band_width(threshold: float) -> int:
    """Return the maximum registers per LSH band that keeps the false negative rate at `threshold` within the limit."""
    valid_widths = (
        width
        for width in range(1, NUM_BUCKETS + 1)
        if (1 - threshold**width) ** (NUM_BUCKETS // width) <= _MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)
