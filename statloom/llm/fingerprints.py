"""Fuzzy text fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over a seven-byte window triggers a chunk boundary about once per block size. Each chunk contributes one
symbol to a signature, so an edit changes only the symbols of the affected chunks. The fingerprint format is
"block size:signature:signature at twice that size", which allows texts of somewhat different lengths to be compared.

The block size is the smallest of 3, 6, 12, ... for which 64 blocks cover the text, so texts within a factor of two in
length are always comparable. Repetitive content triggers either constantly or never, so triggers that closely follow
another are skipped, and spans without a trigger are split at fixed intervals (Muthitacharoen et al., 2001).

Signatures are never truncated. Fingerprints are computed without a shuffle and compared with built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import as_column
from statloom.llm import buffers

WINDOW_SIZE = 7
MIN_BLOCK_SIZE = 3
BLOCKS_PER_TEXT = 64
MIN_COMMON_SUBSTRING = 7

_BASE64_ALPHABET = np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8
)
_BLOCK_SIZES = MIN_BLOCK_SIZE << np.arange(40)
_MAX_HASH = np.uint64(2**64 - 1)


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Hash the window starting at each byte by mixing the bits of its base-256 value."""
    hashes = buffers.sliding_uint64(data)[:-1] << np.uint64(64 - 8 * WINDOW_SIZE)
    hashes ^= hashes >> np.uint64(32)
    hashes += np.uint64(1)
    hashes *= buffers.GOLDEN_RATIO_64
    return hashes


def _find_chunk_boundaries(
    hashes: np.ndarray, offsets: np.ndarray, block_sizes: np.ndarray
) -> np.ndarray:
    """Return the end offsets of triggering windows, skipping any within half a block of the text's previous trigger."""
    triggers = np.flatnonzero(
        hashes < np.repeat(_MAX_HASH // block_sizes.astype(np.uint64), np.diff(offsets))
    )
    text_ids = np.searchsorted(offsets, triggers, "right") - 1
    is_boundary = (np.diff(triggers, prepend=0) > block_sizes[text_ids] // 2) | (
        np.diff(text_ids, prepend=-1) > 0
    )
    return triggers[is_boundary] + WINDOW_SIZE


def _compute_signatures(
    data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, block_sizes: np.ndarray
) -> pa.Array:
    """Compute each text's signature, with one symbol per chunk. Chunks are at most two blocks long."""
    edges = np.sort(
        np.concatenate([offsets, _find_chunk_boundaries(hashes, offsets, block_sizes)])
    )
    max_sizes = 2 * block_sizes[np.searchsorted(offsets, edges[:-1], "right") - 1]
    counts = -(-np.diff(edges) // max_sizes)
    split_index = buffers.concat_ranges(np.zeros_like(counts), counts)
    max_sizes = np.repeat(max_sizes, counts)
    starts = np.repeat(edges[:-1], counts) + split_index * max_sizes
    # Salt with the split index so identical chunks don't give a run of one symbol, which unrelated texts would often share.
    salt = (max_sizes + split_index).astype(np.uint64)
    chunk_hashes = buffers.hash_spans(data, starts, np.append(starts[1:], len(data)))
    symbols = _BASE64_ALPHABET[buffers.mix(chunk_hashes + salt) >> np.uint64(58)]
    bounds = np.searchsorted(starts, offsets)
    return pa.StringArray.from_buffers(
        len(block_sizes), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(symbols)
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    data, offsets = buffers.flatten(texts)
    hashes = _rolling_hashes(data)
    # Mask windows that extend past the end of their text so they never trigger a boundary.
    hashes[
        np.maximum(offsets[1:, None] - 1 - np.arange(WINDOW_SIZE), offsets[:-1, None])
    ] = _MAX_HASH
    block_sizes = _BLOCK_SIZES[
        np.searchsorted(BLOCKS_PER_TEXT * _BLOCK_SIZES, buffers.byte_lengths(texts))
    ]
    fine, coarse = (
        _compute_signatures(data, offsets, hashes, sizes)
        for sizes in (block_sizes, 2 * block_sizes)
    )
    return pc.binary_join_element_wise(
        pa.array(block_sizes).cast(pa.string()), fine, coarse, ":"
    )


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a whole text: about 60 characters, at most 210. Null is treated as an empty string."""

    @F.arrow_udf("string")
    def piecewise_hash(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_fingerprints(texts[rows])
                for rows in buffers.iter_chunk_slices(buffers.byte_lengths(texts))
            ]
        )

    return piecewise_hash.asNondeterministic()(text)


def _signature_similarity(left: Column, right: Column) -> Column:
    """Return 1 minus the normalised edit distance, or 0 if no common substring is long enough to rule out chance."""
    min_len = F.least(F.length(left), F.length(right))
    max_len = F.greatest(F.length(left), F.length(right))
    match_len = F.greatest(
        F.lit(3), F.least(F.lit(MIN_COMMON_SUBSTRING), (min_len / 3).cast("int"))
    )
    starts = F.sequence(F.lit(1), F.length(left) - match_len + 1)
    has_match = (min_len >= match_len) & F.exists(
        starts, lambda start: F.contains(right, F.substr(left, start, match_len))
    )
    return F.when(has_match, 1 - F.levenshtein(left, right) / max_len).otherwise(0.0)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score two fingerprints: 1 if equal, 0 if unrelated or their block sizes are incompatible, null if either is null."""
    left, right = as_column(left), as_column(right)
    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        [F.split_part(side, F.lit(":"), F.lit(part)) for part in (1, 2, 3)]
        for side in (left, right)
    )
    left_size = left_size.try_cast("bigint")
    right_size = right_size.try_cast("bigint")
    same_size_score = F.greatest(
        _signature_similarity(left_fine, right_fine),
        _signature_similarity(left_coarse, right_coarse),
    )
    return (
        F.when(left == right, 1.0)
        .when(left_size == right_size, same_size_score)
        .when(
            2 * left_size == right_size, _signature_similarity(left_coarse, right_fine)
        )
        .when(
            left_size == 2 * right_size, _signature_similarity(left_fine, right_coarse)
        )
        .when(left != right, 0.0)
    )


def compare_texts(
    docs: DataFrame, text_col: str, other_cols: Mapping[str, str]
) -> DataFrame:
    """Add `fingerprint` for `text_col`, plus `<name>_fingerprint` and a `near_<name>` score per entry in `other_cols`.

    Rows are processed independently, so duplicate rows and empty inputs pass through, and identical texts get identical
    fingerprints. Null text is treated as empty. Existing columns with the same names as the outputs are replaced. Long
    texts are hashed in full, in linear time and with about 15 bytes of memory per input byte.
    """
    fingerprints = {
        "fingerprint": fingerprint(text_col),
        **{f"{name}_fingerprint": fingerprint(other_cols[name]) for name in other_cols},
    }
    similarities = {
        f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
        for name in other_cols
    }
    return docs.withColumns(fingerprints).withColumns(similarities)
