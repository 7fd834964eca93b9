"""Batched Viterbi decoding with a constant label-switching penalty."""

from itertools import pairwise

import numpy as np

from onblock.llm.batches import lengths_to_offsets


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return a label (column index) per row, maximising total score minus ``penalty`` per switch.

    The rows of ``scores`` are one or more concatenated sequences. All ``lengths`` must be positive.
    """
    offsets = lengths_to_offsets(lengths)
    deficits = _compute_score_deficits(scores, lengths, offsets, penalty)
    # Backtracking keeps a label until it reaches a row where its deficit exceeds the penalty.
    row_indices = np.arange(len(scores), dtype=np.int32)[:, None]
    last_switch_rows = np.maximum.accumulate(
        np.where(deficits < -penalty, row_indices, -1)
    )

    segment_labels = np.full(len(scores), -1)
    first_rows = offsets[:-1]
    last_rows = offsets[1:] - 1
    while len(last_rows):
        labels = deficits[last_rows].argmax(axis=1)
        segment_starts = np.maximum(last_switch_rows[last_rows, labels] + 1, first_rows)
        segment_labels[segment_starts] = labels
        unfinished = segment_starts > first_rows
        first_rows = first_rows[unfinished]
        last_rows = segment_starts[unfinished] - 1
    segment_starts = np.flatnonzero(segment_labels >= 0)
    return np.repeat(
        segment_labels[segment_starts], np.diff(segment_starts, append=len(scores))
    )


def _compute_score_deficits(
    scores: np.ndarray, lengths: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best path score ending at each row and label, minus the maximum for that row.

    Rows are grouped by time step, longest sequence first, so one slice advances every sequence.
    """
    time_steps = np.arange(len(scores)) - np.repeat(offsets[:-1], lengths)
    step_offsets = lengths_to_offsets(np.bincount(time_steps))
    packed_indices = step_offsets[time_steps] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    trellis = np.empty(scores.shape[::-1], scores.dtype)
    trellis[:, packed_indices] = scores.T
    previous = np.zeros((len(trellis), len(lengths)), scores.dtype)
    for start, end in pairwise(step_offsets.tolist()):
        current = trellis[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= np.maximum.reduce(current)
        previous = current
    return trellis.take(packed_indices, axis=1).T
