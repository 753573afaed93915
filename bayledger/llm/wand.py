"""An inverted index with block-max WAND search, vectorized over a batch of queries.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), but with a
fixed threshold instead of top-k, so every item that reaches the threshold is returned. Each query
has one cursor per term's posting list. Each iteration advances the cursors of all queries at once.
"""

import numpy as np
import pandas as pd

from bayledger.llm.arrays import parent_indices, concat_ranges, find_runs

# Upper bounds are floating-point sums, and rounding must never push one below the true score.
_SCORE_TOLERANCE = 1e-6


class BlockMaxIndex:
    """An index of (term hash, item id, impact) postings. A score is the sum of matching impacts."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ):
        term_ids, vocabulary = pd.factorize(terms)
        self._vocabulary = pd.Index(vocabulary)
        # End every posting list with a sentinel item, so that a cursor never runs off its list.
        self._end = int(items.max(initial=-1)) + 1
        term_ids = np.concatenate([term_ids, np.arange(len(vocabulary))])
        items = np.concatenate([items, np.full(len(vocabulary), self._end)])
        keys = self._key(term_ids, items)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = items[order]
        self._impacts = np.concatenate([impacts, np.zeros(len(vocabulary))])[order]

        self._term_starts, lengths = find_runs(term_ids[order])
        self._term_max = np.maximum.reduceat(self._impacts, self._term_starts)
        is_block_start = (concat_ranges(0, lengths) % block_size == 0) | (
            self._items == self._end
        )
        is_block_end = np.roll(is_block_start, -1)
        self._block_max = np.maximum.reduceat(
            self._impacts, np.flatnonzero(is_block_start)
        )
        self._block_keys, self._block_last = (
            self._keys[is_block_end],
            self._items[is_block_end],
        )

    def _key(self, major_key: np.ndarray, items: np.ndarray) -> np.ndarray:
        return major_key * (self._end + 1) + items

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return the term id of each term hash, or -1 if it is not in the vocabulary."""
        return self._vocabulary.get_indexer(terms)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> pd.DataFrame:
        """Return all ``query, item, score`` matches with a score of at least ``threshold``.

        ``queries`` and ``terms`` are parallel arrays of (query, term id) pairs. Duplicate terms
        within a query count once.
        """
        n_terms = max(len(self._vocabulary), 1)
        queries, terms = np.divmod(pd.unique(queries * n_terms + terms), n_terms)
        items = self._items[self._term_starts[terms]]
        results = [(queries[:0], items[:0], self._impacts[:0])]
        while len(queries):
            order = np.argsort(self._key(queries, items), kind="stable")
            queries = queries[order]
            terms = terms[order]
            items = items[order]
            query_starts, counts = find_runs(queries)
            query_indices = parent_indices(counts)
            pivots = self._pivots(terms, items, query_starts, counts, threshold)

            # Only cursors at or before the pivot can contribute to its score.
            leading = np.flatnonzero(items <= pivots[query_indices])
            leading_queries = query_indices[leading]
            leading_terms = terms[leading]
            pivot_keys = self._key(leading_terms, pivots[leading_queries])
            blocks = np.searchsorted(self._block_keys, pivot_keys)
            upper_bounds = np.bincount(
                leading_queries, self._block_max[blocks], len(query_starts)
            )
            is_candidate = upper_bounds >= threshold - _SCORE_TOLERANCE

            should_score = is_candidate[leading_queries]
            positions = np.searchsorted(self._keys, pivot_keys[should_score])
            matched_impacts = self._impacts[positions] * (
                self._keys[positions] == pivot_keys[should_score]
            )
            scores = np.bincount(
                leading_queries[should_score], matched_impacts, len(query_starts)
            )
            is_hit = is_candidate & (scores >= threshold)
            results.append(
                (queries[query_starts][is_hit], pivots[is_hit], scores[is_hit])
            )

            # If the block-max bound is too low, skip to the nearest block boundary or next cursor.
            n_leading = np.bincount(leading_queries, minlength=len(query_starts))
            next_cursor = items.take(query_starts + n_leading, mode="clip")
            targets = np.where(n_leading < counts, next_cursor, self._end)
            np.minimum.at(targets, leading_queries, self._block_last[blocks] + 1)
            targets[is_candidate] = pivots[is_candidate] + 1
            next_positions = np.searchsorted(
                self._keys, self._key(leading_terms, targets[leading_queries])
            )
            items[leading] = self._items[next_positions]

            is_active = (items < self._end) & (pivots[query_indices] >= 0)
            queries = queries[is_active]
            terms = terms[is_active]
            items = items[is_active]
        columns = map(np.concatenate, zip(*results))
        return pd.DataFrame(dict(zip(["query", "item", "score"], columns)))

    def _pivots(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        query_starts: np.ndarray,
        counts: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Return each query's first item whose summed term maxima reach the threshold, or -1."""
        max_impacts = self._term_max[terms]
        prefix_sums = np.cumsum(max_impacts)
        pivot_indices = np.searchsorted(
            prefix_sums,
            prefix_sums[query_starts]
            - max_impacts[query_starts]
            + threshold
            - _SCORE_TOLERANCE,
        )
        return np.where(
            pivot_indices < query_starts + counts,
            items.take(pivot_indices, mode="clip"),
            -1,
        )
