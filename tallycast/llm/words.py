"""Vectorized word tokenization and hashing that ignores case and punctuation."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import regex

from tallycast.llm.arrays import sizes_to_offsets, chunk_slices, splitmix64

LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class TokenizedTexts:
    """Concatenated texts stored as case-folded code points, with 0 for non-word characters.

    Word ``i`` is ``codes[starts[i]:ends[i]]``. Text ``t`` begins at ``text_starts[t]`` and contains the words
    ``offsets[t]:offsets[t + 1]``.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[str], alphabet: str = LETTERS_AND_DIGITS
    ) -> TokenizedTexts:
        """Tokenize ``texts`` into runs of the regex character class ``alphabet``."""
        joined = " ".join(["", *texts, ""])
        codes = _build_case_folding_table(alphabet)[
            np.frombuffer(joined.encode("utf-32-le"), "<u4")
        ]
        is_word_char = codes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(
            codes,
            boundaries[::2],
            boundaries[1::2],
            text_starts,
            np.searchsorted(boundaries[::2], text_starts),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.codes, self.starts, self.ends)


def hash_ranges(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit polynomial hash of each ``codes[start:end]``. Starts and ends must both be ascending."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_slice in chunk_slices(
        np.diff(starts, append=ends[-1:]), _HASH_BATCH_SIZE
    ):
        batch_start = starts[batch_slice][0]
        batch_end = ends[batch_slice][-1]
        prefix_sums = np.zeros(batch_end - batch_start + 1, np.uint64)
        np.cumsum(
            codes[batch_start:batch_end] * _powers(_HASH_BASE, batch_end - batch_start),
            out=prefix_sums[1:],
        )
        left = starts[batch_slice] - batch_start
        right = ends[batch_slice] - batch_start
        hashes[batch_slice] = splitmix64(
            (prefix_sums[right] - prefix_sums[left])
            * _powers(_INVERSE_HASH_BASE, batch_end - batch_start)[left]
        )
    return hashes.view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return _compute_powers(base, max(count, 2 * _HASH_BATCH_SIZE))[:count]


@lru_cache(maxsize=2)
def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@cache
def _build_case_folding_table(alphabet: str) -> np.ndarray:
    """Build a lookup table that maps each code point to its case-folded form, or to 0 if it is not in ``alphabet``."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    characters = (
        np.arange(len(table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for match in regex.finditer(f"{alphabet}+", characters):
        table[match.start() : match.end()] = [
            ord(character.casefold()[0]) for character in match[0]
        ]
    return table
