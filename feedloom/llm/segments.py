"""Minimizer-based text segmentation that gives all occurrences of a substring the same anchor.

A window's anchor is the hash of its minimizer (Roberts et al., 2004): the fixed-width substring
that sorts first in hash order. It depends only on the window's content. A segment covers a run of
consecutive windows with the same anchor, so every window belongs to exactly one segment.
"""

from typing import NamedTuple

import numpy as np

from feedloom.llm.ragged import Ragged, is_run_start, concat_ranges
from feedloom.llm.words import (
    BYTE_MASKS,
    HASH_MULTIPLIER,
    read_uint64_windows,
    hash_spans,
)

# Longer runs are split. They only occur in text that repeats with a short period.
_WINDOWS_PER_SEGMENT = 1024

# Process very long texts in passes of this many windows to bound memory usage.
_WINDOWS_PER_PASS = 2**20


class Segments(NamedTuple):
    """Parallel arrays with one entry per segment.

    Attributes:
        rows: Row index of the source text.
        starts: Byte offset of the segment within that text.
        lengths: Segment length in bytes.
        anchors: Anchor shared by the segment's windows.
        digests: Hash of the segment's bytes.
        periodic: Whether the minimizer recurs in the segment. If not, all its windows are distinct.
    """

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    digests: np.ndarray
    periodic: np.ndarray


def split_into_segments(texts: Ragged, window_size: int, anchor_width: int) -> Segments:
    """Split texts into segments that cover every window of ``window_size`` bytes.

    At least one text must be ``window_size`` bytes or longer.
    """
    pass_starts = range(0, len(texts.values) - window_size + 1, _WINDOWS_PER_PASS)
    pass_results = (
        _run_segmentation_pass(texts, start, window_size, anchor_width)
        for start in pass_starts
    )
    return Segments(*map(np.concatenate, zip(*pass_results)))


def _run_segmentation_pass(
    texts: Ragged, start: int, window_size: int, anchor_width: int
) -> Segments:
    data = texts.values[start : start + _WINDOWS_PER_PASS + window_size - 1]
    offsets = texts.offsets - start
    minimizer_offsets = _minimizers(data, window_size, anchor_width)
    run_starts = np.flatnonzero(is_run_start(minimizer_offsets))
    anchor_offsets = minimizer_offsets[run_starts].astype(np.int64)
    anchors = hash_spans(
        data, anchor_offsets, np.full(len(anchor_offsets), anchor_width)
    )
    is_new_anchor = is_run_start(anchors)
    run_starts = run_starts[is_new_anchor]
    anchors = anchors[is_new_anchor]

    boundaries = np.concatenate([run_starts, offsets, offsets - window_size + 1])
    boundaries = np.unique(np.clip(boundaries, 0, len(minimizer_offsets)))
    segment_counts = -(-np.diff(boundaries) // _WINDOWS_PER_SEGMENT)
    first_windows = (
        np.repeat(boundaries[:-1], segment_counts)
        + concat_ranges(0, segment_counts) * _WINDOWS_PER_SEGMENT
    )
    last_windows = np.append(first_windows[1:], len(minimizer_offsets)) - 1
    row_indices = np.searchsorted(offsets, first_windows, "right") - 1
    in_bounds = last_windows + window_size <= offsets[row_indices + 1]
    row_indices = row_indices[in_bounds]
    first_windows = first_windows[in_bounds]
    last_windows = last_windows[in_bounds]

    lengths = last_windows - first_windows + window_size
    return Segments(
        row_indices,
        first_windows - offsets[row_indices],
        lengths,
        anchors[np.searchsorted(run_starts, first_windows, "right") - 1].view(np.int64),
        hash_spans(data, first_windows, lengths).view(np.int64),
        minimizer_offsets[first_windows] != minimizer_offsets[last_windows],
    )


def _minimizers(data: np.ndarray, window_size: int, anchor_width: int) -> np.ndarray:
    """Return the start offset of each window's minimizer, breaking ties by leftmost position."""
    n_substrings = len(data) - anchor_width + 1
    keys = read_uint64_windows(data)[:n_substrings] & BYTE_MASKS[min(anchor_width, 8)]
    keys *= HASH_MULTIPLIER
    keys &= ~BYTE_MASKS[4]
    keys |= np.arange(n_substrings, dtype=np.uint64)
    n_covered = 1
    keys_per_window = window_size - anchor_width + 1
    while n_covered < keys_per_window:
        step = min(n_covered, keys_per_window - n_covered)
        keys = np.minimum(keys[:-step], keys[step:])
        n_covered += step
    return keys.astype(np.uint32)
