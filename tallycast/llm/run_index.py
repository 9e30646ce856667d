"""A run-length index (r-index) over byte strings, used to compute their matching statistics.

Based on Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in BWT-runs bounded space"
(2020), and Boucher et al., "PHONI: streamed matching statistics with multi-genome references" (2021).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallycast.llm.arrays import sizes_to_offsets, run_offsets

# Each suffix's sort key packs two ranks and a position into one 64-bit integer.
_POSITION_BITS = 21
MAX_SYMBOLS = 1 << _POSITION_BITS


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length encoded Burrows-Wheeler transform (BWT), with suffix array samples at both ends of each run.

    The index represents every copy of every string. Duplicates only increase run lengths, so they need no extra
    space. ``text`` stores each string once, followed by a unique terminator symbol.
    """

    text: np.ndarray
    offsets: np.ndarray
    copies: np.ndarray
    run_symbols: np.ndarray
    run_lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray
    ) -> RunLengthIndex:
        """Build an index of the strings at ``offsets`` in ``data``, with multiplicities given by ``copies``."""
        num_strings = len(copies)
        if len(data) + num_strings > MAX_SYMBOLS:
            raise ValueError(f"One index holds at most {MAX_SYMBOLS} symbols")
        symbols = data.astype(np.min_scalar_type(num_strings + 255)) + num_strings
        text = np.insert(symbols, offsets[1:], np.arange(num_strings))
        suffix_array = _build_suffix_array(text)
        bwt = text[suffix_array - 1]
        runs = run_offsets(bwt)
        heads, tails = runs[:-1], runs[1:] - 1
        lengths = np.add.reduceat(
            np.repeat(copies, np.diff(offsets) + 1)[suffix_array], heads
        )
        return cls(
            text,
            offsets,
            copies,
            bwt[heads],
            lengths,
            suffix_array[heads],
            suffix_array[tails],
        )

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte position, the length of the longest substring starting there that occurs elsewhere.

        The longest match is always with the BWT row directly above or below the suffix. All strings are traversed
        backwards, one last-to-first (LF) mapping step at a time. Within a run, the adjacent row stays adjacent and
        the match grows by one byte. At a run boundary, the new neighbour is the sampled end of the nearest run of
        the same symbol.
        """
        run_starts = sizes_to_offsets(self.run_lengths)
        symbol_order = np.argsort(self.run_symbols, kind="stable")
        lf_shifts, head_lcp, tail_lcp = np.zeros((3, len(symbol_order)), np.int64)
        lf_shifts[symbol_order] = (
            sizes_to_offsets(self.run_lengths[symbol_order])[:-1]
            - run_starts[symbol_order]
        )
        prev_runs = symbol_order[:-1]
        next_runs = symbol_order[1:]
        boundary_lcp = _common_prefix_lengths(
            self.text,
            self.last_samples[prev_runs] - 1,
            self.first_samples[next_runs] - 1,
        )
        tail_lcp[prev_runs] = head_lcp[next_runs] = boundary_lcp

        sizes = np.diff(self.offsets)
        longest_first = np.argsort(-sizes)
        rows = sizes_to_offsets(self.copies)[longest_first]
        ends = self.offsets[longest_first + 1]
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        match_lengths = np.zeros(self.offsets[-1], np.int64)
        for step in range(1, sizes.max() + 1):
            num_active = np.count_nonzero(sizes >= step)
            rows = rows[:num_active]
            run = np.searchsorted(run_starts, rows, side="right") - 1
            lcp_above = np.where(
                rows == run_starts[run], head_lcp[run], lcp_above[:num_active] + 1
            )
            lcp_below = np.where(
                rows + 1 == run_starts[run + 1],
                tail_lcp[run],
                lcp_below[:num_active] + 1,
            )
            match_lengths[ends[:num_active] - step] = np.maximum(lcp_above, lcp_below)
            rows = rows + lf_shifts[run]
        return match_lengths


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes whose ranks are still tied."""
    ranks = text.astype(np.int64)
    suffix_array = np.empty(len(text), np.int64)
    tied = rows = np.arange(len(text))
    prefix_length = 1
    while len(tied):
        keys = (
            ranks[tied] << _POSITION_BITS
            | ranks.take(tied + prefix_length, mode="clip")
        ) << _POSITION_BITS | tied
        keys.sort()
        suffix_array[rows] = tied = keys & (MAX_SYMBOLS - 1)
        keys >>= _POSITION_BITS
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        ranks[tied] = np.maximum.accumulate(rows * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        rows = rows[still_tied]
        prefix_length = 2 * prefix_length
    return suffix_array


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of the suffixes at each pair of distinct positions."""
    lengths = np.zeros(len(left), np.int64)
    pairs, length = np.arange(len(left)), 0
    while len(pairs):
        matching = np.flatnonzero(text[left] == text[right])
        pairs = pairs[matching]
        left = left[matching] + 1
        right = right[matching] + 1
        length = length + 1
        lengths[pairs] = length
    return lengths
