"""Content-defined anchors that route identical byte windows to the same shard.

A window's anchor is the minimum hash of its substrings of a given length (winnowing: Schleimer,
Wilkerson and Aiken, SIGMOD 2003). Identical windows share an anchor, as do most adjacent windows.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillbook.llm import hashing, ragged

_MAX_RUN = 1024
_CHUNK_BYTES = 2**15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. A run can contain duplicate windows only if ``recurs`` is set."""

    rows: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    n_bytes: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> AnchorRuns:
    """Split each row's sliding windows into runs that share an anchor."""
    change_points, anchors, entry_points = _scan_anchors(data, window, anchor_bytes)

    # Exclude windows that cross a row boundary.
    boundaries = np.union1d(change_points, offsets)
    starts = boundaries[:-1]
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    n_windows = np.maximum(
        0, np.minimum(boundaries[1:], offsets[rows + 1] - window + 1) - starts
    )

    # Cap the run length, since periodic text keeps the same anchor indefinitely.
    n_parts = -(-n_windows // _MAX_RUN)
    run_idx = np.repeat(np.arange(len(starts)), n_parts)
    part_offsets = ragged.concat_ranges(0, n_parts) * _MAX_RUN
    rows = rows[run_idx]
    starts = starts[run_idx] + part_offsets
    n_windows = np.minimum(n_windows[run_idx] - part_offsets, _MAX_RUN)

    # A window can repeat within a run only if a new occurrence of the anchor enters after the run's first window.
    recurs = np.searchsorted(entry_points, starts + n_windows) > np.searchsorted(
        entry_points, starts, "right"
    )
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
    return AnchorRuns(
        rows,
        anchors.view(np.int64),
        starts - offsets[rows],
        n_windows + window - 1,
        recurs,
    )


def _scan_anchors(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets where the anchor changes, those anchors, and the offsets of windows ending in their anchor."""
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    entry_points = [np.zeros(0, np.int64)]
    word_bytes = min(8, anchor_bytes)
    for start in range(0, len(data) - window + 1, _CHUNK_BYTES):
        words = ragged.sliding_uint64(data[start : start + _CHUNK_BYTES + window - 1])[
            :-word_bytes
        ]
        hashes = hashing.mix64(words << np.uint64(64 - 8 * word_bytes))
        hashes = _widen_spans(hashes, word_bytes, anchor_bytes, hashing.combine)
        min_hashes = _widen_spans(hashes, 1, window - anchor_bytes + 1, np.minimum)
        change_idx = np.flatnonzero(ragged.run_start_mask(min_hashes))
        change_points.append(start + change_idx)
        anchors.append(min_hashes[change_idx])
        entry_points.append(
            start + np.flatnonzero(hashes[window - anchor_bytes :] == min_hashes)
        )
    change_points, anchors, entry_points = map(
        np.concatenate, (change_points, anchors, entry_points)
    )
    is_change = ragged.run_start_mask(anchors)
    return change_points[is_change], anchors[is_change], entry_points


def _widen_spans(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
