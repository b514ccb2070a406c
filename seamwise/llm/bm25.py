"""A BM25 inverted index that uses block-max WAND to find all entries that meet a score threshold.

The search follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011).
Blocks cover the same entries in every posting list, as in Dimopoulos et al. (SIGIR 2013). Block upper bounds can
therefore be summed for a batch of queries at once, and cursors skip blocks that cannot reach the threshold.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd

from seamwise.llm.arrays import (
    distinct,
    gather_indices,
    sizes_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)

K1 = 1.2
B = 0.75
ENTRIES_PER_BLOCK = 4

_BOUNDS_BATCH_SIZE = 2**14
_ROUNDING_TOLERANCE = 1e-9


def inverse_document_frequency(doc_freq: np.ndarray, n_docs: int) -> np.ndarray:
    return np.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5))


class Bm25Index:
    """Inverted index over entries, each a non-empty array of word hashes.

    A score is the entry's BM25 score for the query's distinct words, normalised by the entry's score against
    itself. It is 1 if the query contains all of the entry's words, so one threshold works for entries of any length.
    """

    def __init__(self, entries: list[np.ndarray], idf: pd.Series, mean_length: float):
        self._vocabulary = idf.index
        lengths = np.array([len(entry) for entry in entries])
        terms = self._vocabulary.get_indexer(np.concatenate(entries))
        pairs, tf = np.unique(
            terms * len(entries) + offsets_to_row_indices(sizes_to_offsets(lengths)),
            return_counts=True,
        )
        term, entry = np.divmod(pairs, len(entries))
        weight = (
            idf.to_numpy()[term]
            * tf
            * (K1 + 1)
            / (tf + K1 * (1 - B + B * lengths[entry] / mean_length))
        )
        self_score = np.bincount(entry, weight)
        self._pairs = pairs
        self._pair_impacts = weight / self_score[entry]

        # Entries with similar self-scores have similar impacts, so sorting by self-score keeps block maxima tight.
        self._entry_at = np.argsort(self_score, kind="stable")
        slot = np.argsort(self._entry_at)[entry]
        order = np.lexsort((slot, term))
        term, self._slots, self._impacts = (
            term[order],
            slot[order],
            self._pair_impacts[order],
        )
        term_range = np.arange(len(idf) + 1)
        self._lists = np.searchsorted(term, term_range)
        self._list_maxima = np.zeros(len(idf))
        np.maximum.at(self._list_maxima, term, self._impacts)

        block_starts = run_offsets(term, self._slots // ENTRIES_PER_BLOCK)[:-1]
        self._blocks = self._slots[block_starts] // ENTRIES_PER_BLOCK
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._block_lists = np.searchsorted(term[block_starts], term_range)
        self._n_blocks = -(-len(entries) // ENTRIES_PER_BLOCK)

    def term_ids(self, words: np.ndarray) -> np.ndarray:
        """Return the term ID of each word, or -1 if it is out of vocabulary."""
        return self._vocabulary.get_indexer(words)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, entry, score) for all scores of at least `threshold`. `terms[i]` belongs to `queries[i]`."""
        threshold -= _ROUNDING_TOLERANCE
        pairs = distinct(queries << 32 | terms)
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        offsets = run_offsets(queries)
        batch_size = max(1, _BOUNDS_BATCH_SIZE // self._n_blocks)
        for start in range(0, len(offsets) - 1, batch_size):
            batch_offsets = offsets[start : start + batch_size + 1]
            is_candidate = (
                self._block_bounds(
                    terms[batch_offsets[0] : batch_offsets[-1]], batch_offsets
                )
                >= threshold
            )
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                query_terms = terms[batch_offsets[row] : batch_offsets[row + 1]]
                candidate_blocks = np.flatnonzero(is_candidate[row]).tolist()
                for slot, score in self._wand(query_terms, candidate_blocks, threshold):
                    yield int(queries[batch_offsets[row]]), int(
                        self._entry_at[slot]
                    ), score

    def best_score(
        self, queries: np.ndarray, terms: np.ndarray, entries: range
    ) -> float:
        """Return the highest score of `entries` for any query, with no threshold. See `search` for the query format."""
        pairs = distinct(queries << 32 | terms)
        queries = pairs >> 32
        keys = (pairs & 0xFFFFFFFF) * len(self._entry_at)
        max_score = 0.0
        for entry in entries:
            pos = np.searchsorted(self._pairs, keys + entry, "right") - 1
            found = self._pairs[pos] == keys + entry
            max_score = max(
                max_score,
                float(
                    np.bincount(queries[found], self._pair_impacts[pos[found]], 1).max()
                ),
            )
        return max_score

    def _block_bounds(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score against the entries in each block."""
        term_idx, pos = gather_indices(self._block_lists, terms)
        flat_idx = (offsets_to_row_indices(offsets) * self._n_blocks)[
            term_idx
        ] + self._blocks[pos]
        bounds = np.bincount(
            flat_idx, self._block_maxima[pos], (len(offsets) - 1) * self._n_blocks
        )
        return bounds.reshape(-1, self._n_blocks)

    def _wand(
        self, terms: np.ndarray, candidate_blocks: list[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Traverse one query's posting lists with WAND. A cursor is (slot, position, list end, list max impact)."""
        slots = memoryview(self._slots)
        impacts = memoryview(self._impacts)
        starts = self._lists[terms]
        ends = self._lists[terms + 1]
        max_impacts = self._list_maxima[terms]
        cursors = sorted(
            zip(
                self._slots[starts].tolist(),
                starts.tolist(),
                ends.tolist(),
                max_impacts.tolist(),
            )
        )
        while (
            pivot := bisect_left(
                list(accumulate(cursor[3] for cursor in cursors)), threshold
            )
        ) < len(cursors):
            next_candidate = bisect_left(
                candidate_blocks, cursors[pivot][0] // ENTRIES_PER_BLOCK
            )
            if next_candidate == len(candidate_blocks):
                return
            target = max(
                cursors[pivot][0], candidate_blocks[next_candidate] * ENTRIES_PER_BLOCK
            )
            if cursors[0][0] == target:
                score = sum(
                    impacts[pos] for slot, pos, _, _ in cursors if slot == target
                )
                if score >= threshold:
                    yield target, score
                target += 1
            n_lagging = bisect_left(cursors, (target,))
            lagging, cursors = cursors[:n_lagging], cursors[n_lagging:]
            for _, pos, end, max_impact in lagging:
                if (pos := bisect_left(slots, target, pos, end)) < end:
                    cursors.append((slots[pos], pos, end, max_impact))
            cursors.sort()
