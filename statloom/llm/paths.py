"""Batched Viterbi decoding of variable-length sequences with a constant penalty for switching state.

Sequences are split into segments that are processed in lockstep, each from estimated initial scores. A state that
trails the best by the full penalty no longer depends on its history, so a wrong estimate rarely affects a segment's
final scores. Segments are recomputed from their predecessors' final scores until the initial scores converge, which
gives exactly the sequential result, usually in two iterations (Maleki, Musuvathi and Mytkowicz, 2014).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from statloom.llm import buffers

SEGMENT_STEPS = 256


def _forward_segments(
    scores: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    boundary_scores: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments' step indices and forward scores. The loop runs once per step of the longest segment."""
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max()), "left"
    )
    segments = longest_first[
        buffers.concat_ranges(np.zeros_like(active_counts), active_counts)
    ]
    steps = starts[segments] + np.repeat(np.arange(len(active_counts)), active_counts)
    lattice = scores.take(steps, axis=1)
    previous = boundary_scores[:, longest_first]
    for start, stop in pairwise(buffers.sizes_to_offsets(active_counts).tolist()):
        current = lattice[:, start:stop]
        current += np.maximum(previous[:, : stop - start], -penalty)
        current -= current.max(axis=0)
        previous = current
    return steps, lattice


def compute_forward_scores(
    scores: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    initial_scores: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Compute the score of the best path ending at each state and step, relative to the best score at that step.

    `scores` (states by steps) holds several sequences, delimited by `offsets`. If the first one continues an
    earlier chunk, `initial_scores` is the last column of that chunk's forward scores.
    """
    segment_counts = -(-np.diff(offsets) // SEGMENT_STEPS)
    segment_positions = buffers.concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    starts = np.repeat(offsets[:-1], segment_counts) + SEGMENT_STEPS * segment_positions
    lengths = np.diff(starts, append=offsets[-1])
    stale = np.arange(len(starts))
    lattice = np.empty_like(scores)
    boundary_scores = np.zeros((len(scores), len(starts)), scores.dtype)
    boundary_scores[:, :1] = initial_scores
    while len(stale):
        steps, segment_scores = _forward_segments(
            scores, starts[stale], lengths[stale], boundary_scores[:, stale], penalty
        )
        lattice[:, steps] = segment_scores
        new_boundary_scores = np.maximum(lattice[:, starts - 1], -penalty)
        stale = np.flatnonzero(
            (segment_positions > 0)
            & (new_boundary_scores != boundary_scores).any(axis=0)
        )
        boundary_scores[:, stale] = new_boundary_scores[:, stale]
    return lattice


def viterbi(
    scores: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    initial_scores: np.ndarray | float = 0.0,
    next_state: int | None = None,
) -> np.ndarray:
    """Return the state at every step of each sequence's best path. See `compute_forward_scores` for the inputs.

    If the last sequence continues in a later chunk, `next_state` is that chunk's first state. Ties are broken by the
    earliest switch, then by the lowest state index.
    """
    if not offsets[-1]:
        return np.empty(0, np.intp)
    lattice = compute_forward_scores(scores, offsets, penalty, initial_scores)
    best_states = lattice.argmax(axis=0)
    should_switch = lattice < -penalty
    if next_state is not None and not should_switch[next_state, -1]:
        best_states[-1] = next_state
    should_switch[:, offsets[offsets > 0] - 1] = True
    # Backtrack by runs: a run ends where its state is best and starts just after that state's last switch point.
    steps = np.arange(len(best_states) - 1, dtype=np.int32)
    run_starts = np.append(
        0,
        np.maximum.accumulate(should_switch[:, :-1] * (steps + 1), axis=1)[
            best_states[1:], steps
        ],
    )
    run_offsets = [len(best_states)]
    while run_offsets[-1]:
        run_offsets.append(run_starts[run_offsets[-1] - 1])
    run_offsets = np.array(run_offsets[::-1])
    return np.repeat(best_states[run_offsets[1:] - 1], np.diff(run_offsets))
