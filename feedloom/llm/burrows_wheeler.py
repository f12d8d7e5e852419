"""Find repeated substrings of a minimum length in a text shard via the Burrows-Wheeler transform.

The LCP array is built as in Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform" (2013), but capped at that length.
The shard is treated as a cyclic string, so it needs no sentinel and may contain arbitrary bytes.
"""

import numpy as np

from feedloom.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    run_offsets,
)
from feedloom.llm.words import read_uint64_windows


def find_repeated_spans(
    segments: Ragged, copy_counts: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and end of spans covered by repeats of ``min_length`` bytes.

    Each occurrence is weighted by its segment's entry in ``copy_counts``. Substrings that cross a
    segment boundary are ignored.
    """
    size = len(segments.values)
    window_counts = np.maximum(segments.lengths - min_length + 1, 0)
    weights = np.zeros(size, np.uint8)
    weights[concat_ranges(segments.offsets[:-1], window_counts)] = np.repeat(
        np.minimum(copy_counts, 2), window_counts
    )

    suffix_array = build_suffix_array(segments.values, min_length)
    lcp = build_lcp_array(segments.values[suffix_array - 1], min_length)
    groups = Ragged(weights[suffix_array], np.flatnonzero(lcp < min_length))
    is_repeated = np.zeros(size, bool)
    is_repeated[suffix_array] = np.repeat(
        groups.sums(groups.values) > 1, groups.lengths
    )

    boundaries = np.flatnonzero(
        np.diff(is_repeated & (weights > 0), prepend=False, append=False)
    )
    starts = boundaries[::2]
    ends = boundaries[1::2] + min_length - 1
    segment_ids = np.searchsorted(segments.offsets, starts, "right") - 1
    return (
        segment_ids,
        starts - segments.offsets[segment_ids],
        ends - segments.offsets[segment_ids],
    )


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a cyclic suffix array by prefix doubling, comparing at least ``depth`` bytes."""
    size, bits = len(data), len(data).bit_length()
    keys = read_uint64_windows(np.resize(data, size + 8))[:size].byteswap()
    suffix_array = np.argsort(keys)
    keys, prefix_length = keys[suffix_array], 8
    ranks = np.empty(size, np.int64)
    positions = np.arange(size)
    while prefix_length < depth:
        ranks[suffix_array] = np.cumsum(is_run_start(keys))
        keys = ranks << bits | np.roll(ranks, -prefix_length)
        if 3 * bits < 64:
            # Packing the position into the low bits to sort is several times faster than argsort.
            keys = np.sort(keys << bits | positions)
            suffix_array = keys & (2**bits - 1)
            keys = keys >> bits
        else:
            suffix_array = np.argsort(keys)
            keys = keys[suffix_array]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Build the longest common prefix (LCP) array, capped at ``max_lcp``, with -1 at both ends.

    Level n holds the suffix array intervals of n-byte substrings. Backward extension yields the
    intervals for n + 1 bytes, and the first interval to end at a position sets its LCP to n.
    Only those advance to the next level, so each value is computed once, in ascending order.
    """
    rlbwt = _RunLengthBWT(bwt)
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[[0, -1]] = -1
    starts, ends = np.array([0]), np.array([len(bwt)])
    for level in range(max_lcp):
        starts, ends = rlbwt.extend(starts, ends)
        unvisited = np.flatnonzero(lcp[ends] == max_lcp)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = level
    return lcp


class _RunLengthBWT:
    """Run-length encoded Burrows-Wheeler transform. Repetitive text produces few runs."""

    def __init__(self, bwt: np.ndarray) -> None:
        runs = Ragged(bwt, run_offsets(bwt))
        self._offsets = runs.offsets
        self._run_at = runs.owners
        symbols = bwt[runs.offsets[:-1]]
        by_symbol = np.argsort(symbols, kind="stable")
        # The LF mapping shifts every position in a run by the same offset.
        self._shift = np.empty(len(runs), np.int64)
        self._shift[by_symbol] = (
            lengths_to_offsets(runs.lengths[by_symbol])[:-1] - runs.offsets[by_symbol]
        )
        is_same_symbol = ~is_run_start(symbols[by_symbol])[1:]
        prev_runs = by_symbol[:-1][is_same_symbol]
        next_runs = by_symbol[1:][is_same_symbol]
        self._previous = np.full(len(runs), -1)
        self._next = np.full(len(runs), len(runs))
        self._previous[next_runs], self._next[prev_runs] = prev_runs, next_runs

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all one-byte backward extensions of the given disjoint suffix array intervals."""
        first_run = self._run_at[starts]
        last_run = self._run_at[ends - 1]
        counts = last_run - first_run + 1
        runs = concat_ranges(first_run, counts)
        interval_ids = np.repeat(np.arange(len(starts)), counts)
        start_idx = np.flatnonzero(self._previous[runs] < first_run[interval_ids])
        end_idx = np.flatnonzero(self._next[runs] > last_run[interval_ids])
        start_runs = runs[start_idx]
        end_runs = runs[end_idx]
        new_starts = (
            np.maximum(self._offsets[start_runs], starts[interval_ids[start_idx]])
            + self._shift[start_runs]
        )
        new_ends = (
            np.minimum(self._offsets[end_runs + 1], ends[interval_ids[end_idx]])
            + self._shift[end_runs]
        )
        # The new intervals are also disjoint, so starts and ends can be sorted independently.
        return np.sort(new_starts), np.sort(new_ends)
