"""Block-max WAND over an inverted index (Ding and Suel, 2011), vectorised across queries.

Blocks are aligned on entry IDs (Dimopoulos, Nepomnyachiy and Suel, 2013), so summing a query's block maxima
prunes most blocks up front, and WAND runs on the rest. An entry's lowest-weight (non-essential) terms, such as stop
words, are omitted from the posting lists and assumed present in every upper bound. Scores are still exact.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd

from shelfline.llm.arrays import (
    isin_sorted,
    distinct,
    list_sums,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)

ENTRIES_PER_BLOCK = 4
# Maximum total weight of an entry's non-essential terms, as a fraction of the threshold.
NON_ESSENTIAL_SHARE = 0.3

_MAX_BOUNDS_PER_BATCH = 2**19
_ROUNDING_TOLERANCE = 1e-7


class BlockMaxIndex:
    """Inverted index that finds all entries whose weights for a query's terms sum to at least ``threshold``.

    It is built from postings, each with an entry ID (contiguous from 0), a term hash and a weight.
    """

    def __init__(
        self,
        entry_ids: np.ndarray,
        term_hashes: np.ndarray,
        weights: np.ndarray,
        threshold: float,
    ) -> None:
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._vocabulary, term_ids = np.unique(term_hashes, return_inverse=True)
        weight_order = np.lexsort((weights, entry_ids))
        entry_ids = entry_ids[weight_order]
        self._terms = term_ids[weight_order]
        self._weights = weights[weight_order]
        self._entry_offsets = sizes_to_offsets(np.bincount(entry_ids))
        self._n_entries = len(self._entry_offsets) - 1

        is_essential = (
            _cumsum_per_list(self._weights, self._entry_offsets)
            > NON_ESSENTIAL_SHARE * threshold
        )
        non_essential_sums = list_sums(
            self._weights * ~is_essential, self._entry_offsets
        )
        self._needed = self._threshold - np.maximum.reduceat(
            non_essential_sums, range(0, self._n_entries, ENTRIES_PER_BLOCK)
        )

        postings = (self._terms * self._n_entries + entry_ids)[is_essential]
        order = np.argsort(postings)
        self._postings = postings[order]
        term_ids, entry_ids = np.divmod(self._postings, self._n_entries)
        block_starts = np.flatnonzero(
            run_start_mask(term_ids) | run_start_mask(entry_ids // ENTRIES_PER_BLOCK)
        )
        self._block_numbers = entry_ids[block_starts] // ENTRIES_PER_BLOCK
        self._block_maxima = np.maximum.reduceat(
            self._weights[is_essential][order], block_starts
        )
        self._block_offsets = np.append(block_starts, len(entry_ids))
        self._term_offsets = np.searchsorted(
            term_ids[block_starts], np.arange(len(self._vocabulary) + 1)
        )

    def terms_of(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each hash, or -1 if it is not in the vocabulary."""
        return self._lookup.get_indexer(term_hashes)

    def search(
        self,
        query_ids: np.ndarray,
        term_ids: np.ndarray,
        required_pairs: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ID, entry ID and score of every match for the given (query ID, term ID) pairs.

        The (query ID, entry ID) pairs in ``required_pairs`` are returned regardless of their score.
        """
        n_terms = len(self._vocabulary)
        query_terms = distinct(query_ids * n_terms + term_ids)
        batch_ids = query_terms // (
            n_terms * max(_MAX_BOUNDS_PER_BATCH // len(self._needed), 1)
        )
        batches = np.split(query_terms, np.flatnonzero(run_start_mask(batch_ids))[1:])
        candidates = np.concatenate(
            [
                self._pivots(*self._live_blocks(*np.divmod(batch, n_terms)))
                for batch in batches
            ]
        )

        required_keys = (
            distinct(required_pairs[0] * self._n_entries + required_pairs[1])
            if required_pairs
            else candidates[:0]
        )
        candidates = distinct(np.concatenate([candidates, required_keys]))
        query_ids, entry_ids = np.divmod(candidates, self._n_entries)
        sizes = np.diff(self._entry_offsets)[entry_ids]
        postings = concat_ranges(self._entry_offsets[entry_ids], sizes)
        in_query = isin_sorted(
            np.repeat(query_ids, sizes) * n_terms + self._terms[postings], query_terms
        )
        scores = list_sums(self._weights[postings] * in_query, sizes_to_offsets(sizes))
        is_match = (scores >= self._threshold) | isin_sorted(candidates, required_keys)
        return query_ids[is_match], entry_ids[is_match], scores[is_match]

    @cached_property
    def _lookup(self) -> pd.Index:
        return pd.Index(self._vocabulary)

    def _live_blocks(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query ID, block) pairs where the query's block-max upper bound reaches the threshold."""
        sizes = self._term_offsets[term_ids + 1] - self._term_offsets[term_ids]
        query_ids = np.repeat(query_ids, sizes)
        blocks = concat_ranges(self._term_offsets[term_ids], sizes)
        block_numbers = self._block_numbers[blocks]
        query_block_keys = (query_ids - query_ids[:1]) * len(
            self._needed
        ) + block_numbers
        is_live = (
            np.bincount(query_block_keys, self._block_maxima[blocks])[query_block_keys]
            >= self._needed[block_numbers]
        )
        return query_ids[is_live], blocks[is_live]

    def _pivots(self, query_ids: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Run WAND with one cursor per block, and return the encoded (query ID, entry ID) candidates to score.

        With a query's cursors sorted by entry ID, the pivot is the first whose cumulative block maxima reach the
        threshold. If the first cursor is on the pivot entry, it is a candidate. Otherwise earlier cursors skip to it.
        """
        candidates = [np.empty(0, np.int64)]
        cursors = self._block_offsets[blocks]
        while len(blocks):
            entry_ids = self._postings[cursors] % self._n_entries
            order = np.argsort(query_ids * self._n_entries + entry_ids)
            query_ids = query_ids[order]
            blocks = blocks[order]
            cursors = cursors[order]
            entry_ids = entry_ids[order]
            block_numbers = self._block_numbers[blocks]
            starts = np.flatnonzero(
                run_start_mask(query_ids) | run_start_mask(block_numbers)
            )
            offsets = np.append(starts, len(blocks))

            meets_threshold = (
                _cumsum_per_list(self._block_maxima[blocks], offsets)
                >= self._needed[block_numbers]
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, entry_ids, self._n_entries), starts
            )
            is_aligned = entry_ids[starts] == pivots
            candidates.append(
                (query_ids[starts] * self._n_entries + pivots)[is_aligned]
            )

            skips = np.repeat(pivots + is_aligned, np.diff(offsets)) - entry_ids
            is_active = entry_ids + skips < self._n_entries
            to_advance = np.flatnonzero(is_active & (skips > 0))
            cursors[to_advance] = np.searchsorted(
                self._postings, self._postings[cursors[to_advance]] + skips[to_advance]
            )
            is_active &= cursors < self._block_offsets[blocks + 1]
            query_ids = query_ids[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]
        return np.concatenate(candidates)


def _cumsum_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the cumulative sum within each list. All lists must be non-empty."""
    totals = np.cumsum(values)
    return totals - np.repeat((totals - values)[offsets[:-1]], np.diff(offsets))
