"""Minimizers (winnowing): content-defined anchors for matching identical substrings at any offset.

A window's anchor is the minimum hash of the n-grams it contains. Identical windows have the same anchor, and adjacent
windows usually share one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tallycast.llm.arrays import (
    enumerate_items,
    find_sequence_indices,
    run_offsets,
    splitmix64,
)

_POSITION_BITS = 20
MAX_WINDOW = 1 << 16
_WINDOW_BATCH_SIZE = 1 << 15
_MAX_WINDOWS_PER_SEGMENT = 512
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class MinimizerSegments(NamedTuple):
    """Byte ranges that each cover consecutive windows with the same anchor.

    A segment can contain identical windows only if it is ``periodic``, meaning its anchor occurs in it more than once.
    """

    anchors: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    periodic: np.ndarray


def find_minimizer_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
) -> Iterator[MinimizerSegments]:
    """Yield segments such that every range of ``window`` bytes within a single text belongs to exactly one segment."""
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    for chunk_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        chunk = data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + window - 1]
        hashes = splitmix64(
            _sliding_reduce(chunk.astype(np.uint64), ngram_size, _combine_hashes)
        )
        sort_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_reduce(
            sort_keys,
            window - ngram_size + 1,
            lambda left, right, _: np.minimum(left, right),
        )

        text_starts = offsets[
            slice(*np.searchsorted(offsets, [chunk_start, chunk_start + len(min_keys)]))
        ]
        boundaries = np.union1d(run_offsets(min_keys), text_starts - chunk_start)
        text_idx = find_sequence_indices(offsets, chunk_start + boundaries[:-1])
        runs = run_offsets(hashes[min_keys[boundaries[:-1]] & position_mask], text_idx)
        starts = boundaries[runs[:-1]]
        ends = np.minimum(
            boundaries[runs[1:]],
            offsets[text_idx[runs[:-1]] + 1] - chunk_start - window + 1,
        )

        run_idx, split_idx = enumerate_items(
            np.maximum(-((starts - ends) // _MAX_WINDOWS_PER_SEGMENT), 0)
        )
        starts = starts[run_idx] + split_idx * _MAX_WINDOWS_PER_SEGMENT
        ends = np.minimum(ends[run_idx], starts + _MAX_WINDOWS_PER_SEGMENT)
        anchors = hashes[min_keys[starts] & position_mask].view(np.int64)
        yield MinimizerSegments(
            anchors,
            chunk_start + starts,
            ends - starts + window - 1,
            min_keys[starts] != min_keys[ends - 1],
        )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
):
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered span on each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, reach: int) -> np.ndarray:
    return left * np.uint64(pow(_HASH_MULTIPLIER, reach, 1 << 64)) + right
