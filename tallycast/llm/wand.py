"""Block-max WAND retrieval of all entries that reach a fixed score threshold, vectorized across queries.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd

from tallycast.llm.arrays import (
    enumerate_items,
    sizes_to_offsets,
    find_sequence_indices,
    run_offsets,
)

# Floating-point sums depend on summation order; this tolerance keeps rounding errors from pruning valid results.
_SCORE_TOLERANCE = 1e-9
_SCORING_BATCH_SIZE = 1 << 13


class TieredIndex:
    """A two-tier index for a fixed threshold that retrieves each entry by its rarer terms only.

    A passage contains most common words, so their posting lists would make its cursors visit nearly every entry. Each
    entry therefore defers its most frequent terms, up to a total weight of ``deferred_share`` of the threshold, to a
    forward index. WAND runs over the remaining terms and assumes all deferred terms match, so there are no false
    negatives. The retrieved candidates are then rescored exactly.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        threshold: float,
        deferred_share: float = 0.7,
    ):
        """Index one posting per term hash and entry. ``threshold`` must be positive and ``deferred_share`` below 1."""
        vocabulary, terms, doc_freqs = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        self._vocabulary = pd.Index(vocabulary)
        self.no_term = len(vocabulary)
        self._threshold = threshold
        order = np.lexsort((terms, -doc_freqs[terms], entries))
        terms = terms[order]
        entries = entries[order]
        weights = weights[order]
        is_deferred = (
            pd.Series(weights).groupby(entries).cumsum().to_numpy()
            <= deferred_share * threshold
        )

        self._needed = threshold - np.bincount(entries, weights * is_deferred)
        normalized_weights = weights / self._needed[entries]
        self._inverted = BlockMaxIndex(
            terms[~is_deferred], entries[~is_deferred], normalized_weights[~is_deferred]
        )
        self._lists = self._inverted.term_numbers(np.arange(self.no_term + 1))
        self._forward_terms = terms[is_deferred]
        self._forward_weights = weights[is_deferred]
        self._forward_offsets = sizes_to_offsets(
            np.bincount(entries[is_deferred], minlength=len(self._needed))
        )

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return the term id of each term hash, or ``no_term`` if it is not indexed."""
        return _lookup_term_ids(self._vocabulary, terms)

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) that reaches the threshold. See ``BlockMaxIndex.search`` for details."""
        key_stride = self.no_term + 1
        query_keys = (
            np.sort(queries, axis=1) + np.arange(len(queries))[:, None] * key_stride
        ).ravel()
        for hits in batched(
            self._inverted.search(self._lists[queries], 1.0), _SCORING_BATCH_SIZE
        ):
            query_idx, entry_idx, normalized_scores = map(np.array, zip(*hits))
            hit_idx, positions = enumerate_items(
                self._forward_offsets[entry_idx + 1] - self._forward_offsets[entry_idx]
            )
            postings = self._forward_offsets[entry_idx[hit_idx]] + positions
            posting_keys = (
                self._forward_terms[postings] + query_idx[hit_idx] * key_stride
            )
            is_in_query = (
                query_keys.take(np.searchsorted(query_keys, posting_keys), mode="clip")
                == posting_keys
            )
            deferred_scores = np.bincount(
                hit_idx, self._forward_weights[postings] * is_in_query, len(hits)
            )
            scores = normalized_scores * self._needed[entry_idx] + deferred_scores
            is_match = scores >= self._threshold - _SCORE_TOLERANCE
            yield from zip(
                query_idx[is_match].tolist(),
                entry_idx[is_match].tolist(),
                scores[is_match].tolist(),
            )


class BlockMaxIndex:
    """Concatenated posting lists split into blocks, with the maximum weight of each list and block.

    Each list ends with a zero-weight sentinel posting past the last entry, and one extra list holds only a sentinel.
    A cursor is a posting's position in entry order, so sorting cursors orders them by their current entry.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block_size: int = 4,
    ):
        """Index one posting per term hash and entry. Entries are numbered from 0."""
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        self._vocabulary = pd.Index(vocabulary)
        self.no_term = len(vocabulary)
        sentinel_entry = int(entries.max(initial=-1)) + 1
        sentinel_terms = np.arange(self.no_term + 1)
        term_ids = np.append(term_ids, sentinel_terms)
        entries = np.append(entries, np.full(len(sentinel_terms), sentinel_entry))
        order = np.lexsort((entries, term_ids))
        term_ids = term_ids[order]
        self._entries = entries[order]
        self._weights = np.append(weights, np.zeros(len(sentinel_terms)))[order]

        list_offsets = run_offsets(term_ids)
        self._block_offsets = run_offsets(
            term_ids, enumerate_items(np.diff(list_offsets))[1] // block_size
        )
        self._block_lasts = self._entries[self._block_offsets[1:] - 1]
        self._block_maxima = np.maximum.reduceat(
            self._weights, self._block_offsets[:-1]
        )

        self._postings = np.argsort(self._entries, kind="stable")
        self._cursors = np.argsort(self._postings).astype(np.int32)
        self._first_cursors = self._cursors[list_offsets[:-1]]
        self._cursor_entries = self._entries[self._postings]
        self._cursor_blocks = find_sequence_indices(self._block_offsets, self._postings)
        list_maxima = np.maximum.reduceat(self._weights, list_offsets[:-1])
        self._cursor_maxima = list_maxima[term_ids[self._postings]] * (
            self._cursor_entries < sentinel_entry
        )
        self._cursors_past = np.searchsorted(
            self._cursor_entries, np.arange(sentinel_entry), side="right"
        ).astype(np.int32)

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return the term id (posting list index) of each term hash, or ``no_term`` if it is not indexed."""
        return _lookup_term_ids(self._vocabulary, terms)

    def search(
        self, queries: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) whose score reaches ``threshold``, which must be positive.

        Each query is a row of term ids, with duplicates counted once. The score is the sum of their weights.
        """
        threshold -= _SCORE_TOLERANCE
        active_queries = np.arange(len(queries))
        cursors = self._open_cursors(queries)
        while True:
            # The pivot is the first entry at which the cumulative upper bound of the lists reaches the threshold.
            cursors.sort(axis=1)
            reaches_threshold = (
                np.cumsum(self._cursor_maxima.take(cursors), axis=1) >= threshold
            )
            if not (has_pivot := reaches_threshold[:, -1]).all():
                active_queries = active_queries[has_pivot]
                cursors = cursors[has_pivot]
                reaches_threshold = reaches_threshold[has_pivot]
            if not len(active_queries):
                return
            rows = np.arange(len(active_queries))
            pivots = self._cursor_entries[
                cursors[rows, reaches_threshold.argmax(axis=1)]
            ]
            is_leading = cursors < self._cursors_past[pivots, None]
            n_leading = is_leading.argmin(axis=1)
            query_starts = sizes_to_offsets(n_leading)[:-1]
            leading_cursors = cursors[is_leading].astype(np.intp)
            cursor_pivots = np.repeat(pivots, n_leading)

            # If the block-max bound is below the threshold, no entry can match until a block ends or another list joins.
            blocks = _advanced(
                self._cursor_blocks[leading_cursors], self._block_lasts, cursor_pivots
            )
            is_candidate = (
                np.add.reduceat(self._block_maxima[blocks], query_starts) >= threshold
            )
            next_list_entry = self._cursor_entries[cursors[rows, n_leading]]
            skip_to = np.minimum(
                np.minimum.reduceat(self._block_lasts[blocks], query_starts) + 1,
                next_list_entry,
            )
            postings = np.maximum(
                self._postings[leading_cursors], self._block_offsets[blocks]
            )
            postings = _advanced(
                postings,
                self._entries,
                np.repeat(np.where(is_candidate, pivots, skip_to), n_leading),
            )

            is_scored = self._entries[postings] == cursor_pivots
            scores = np.add.reduceat(self._weights[postings] * is_scored, query_starts)
            is_match = scores >= threshold
            yield from zip(
                active_queries[is_match].tolist(),
                pivots[is_match].tolist(),
                scores[is_match].tolist(),
            )
            cursors[is_leading] = self._cursors[postings + is_scored]

    def _open_cursors(self, queries: np.ndarray) -> np.ndarray:
        """Open a cursor at the start of each distinct term's list. Each row ends with at least one exhausted cursor."""
        terms = np.sort(
            np.pad(queries, ((0, 0), (0, 1)), constant_values=self.no_term), axis=1
        )
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = self.no_term
        terms.sort(axis=1)
        return self._first_cursors.take(
            terms[:, : (terms == self.no_term).argmax(axis=1).max(initial=0) + 1]
        )


def _lookup_term_ids(vocabulary: pd.Index, terms: np.ndarray) -> np.ndarray:
    term_ids = vocabulary.get_indexer(terms)
    return np.where(term_ids < 0, len(vocabulary), term_ids).astype(np.int32)


def _advanced(
    places: np.ndarray, entries: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Advance each index in ``places``, in place, until the entry it points to is at least its target."""
    pending = np.flatnonzero(entries[places] < targets)
    while len(pending):
        places[pending] = next_positions = places[pending] + 1
        pending = pending[np.flatnonzero(entries[next_positions] < targets[pending])]
    return places
