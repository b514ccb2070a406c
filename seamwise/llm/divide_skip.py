"""T-occurrence search using DivideSkip, from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (ICDE 2008).

A set that matches the query appears in at least T of the posting lists of the query's shingles. The longest lists
(fewer than T) are deferred. The short lists are merged with a heap, skipping sets that cannot occur often enough.
Each remaining candidate is looked up in the long lists by binary search until it reaches the required overlap or
can be pruned.

There are two adaptations for NumPy: identical posting lists are deduplicated into one weighted list, and the heap
advances by a page of set IDs at a time instead of a single ID.
"""

import heapq
import math
from bisect import bisect_left

import numpy as np

from seamwise.llm.arrays import (
    gather_indices,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from seamwise.llm.shingles import JaccardSimilarity
from seamwise.llm.words import Hashes

PAGE_SETS = 128
# The paper's coefficient for splitting the lists: T / (MU log2(longest list length) + 1) are treated as long.
MU = 0.0085

_LISTS_PER_PROBE = 24


class InvertedLists:
    """An inverted index over non-empty shingle sets, with posting lists numbered from shortest to longest."""

    def __init__(self, sets: Hashes, similarity: JaccardSimilarity):
        self._similarity = similarity
        self._set_sizes = sets.sizes
        order = np.argsort(sets.values, kind="stable")
        set_ids = offsets_to_row_indices(sets.offsets)[order]
        list_offsets = run_offsets(sets.values[order])
        self._shingles = sets.values[order[list_offsets[:-1]]]

        signatures = np.add.reduceat(
            mix64(set_ids.astype(np.uint64) + np.uint64(1)), list_offsets[:-1]
        )
        _, unique_indices, shingle_to_list = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        length_order = np.argsort(np.diff(list_offsets)[unique_indices], kind="stable")
        self._list_of_shingle = np.argsort(length_order)[shingle_to_list]
        list_ids, positions = gather_indices(list_offsets, unique_indices[length_order])
        self._members = set_ids[positions]
        self._offsets = sizes_to_offsets(np.bincount(list_ids))
        self._sorted_pairs = list_ids * len(self._set_sizes) + self._members

    def search(self, query: np.ndarray, id_limit: int) -> np.ndarray:
        """Return the IDs below `id_limit` of sets similar to `query`, whose shingles must be sorted and distinct."""
        positions = np.searchsorted(self._shingles, query).clip(
            max=len(self._shingles) - 1
        )
        matched_lists = np.sort(
            self._list_of_shingle[positions[self._shingles[positions] == query]]
        )
        threshold = self._similarity.least_overlap(len(query))
        if len(matched_lists) < threshold or not id_limit:
            return matched_lists[:0]
        runs = run_offsets(matched_lists)
        list_ids = matched_lists[runs[:-1]]
        weights = np.diff(runs)

        max_length = self._offsets[list_ids[-1] + 1] - self._offsets[list_ids[-1]]
        max_long_weight = min(
            threshold - 1, threshold / (MU * math.log2(max_length) + 1)
        )
        n_short = int(np.searchsorted(runs, len(matched_lists) - max_long_weight))
        min_weight = threshold - (len(matched_lists) - int(runs[n_short]))
        candidates, overlaps = self._merge_skip(
            list_ids[:n_short], weights[:n_short], min_weight, id_limit
        )
        overlap_needed = (
            self._similarity.required_overlap(len(query), self._set_sizes[candidates])
            - overlaps
        )
        return self._probe(
            list_ids[n_short:], weights[n_short:], candidates, overlap_needed
        )

    def _merge_skip(
        self, list_ids: np.ndarray, weights: np.ndarray, min_weight: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set IDs below `id_limit` whose total list weight is at least `min_weight`, and those totals.

        Each heap entry is a cursor: (page of the next set ID, position, end of the list, weight).
        """
        postings = memoryview(self._members)
        starts = self._offsets[list_ids]
        ends = self._offsets[list_ids + 1]
        pages = self._members[starts] // PAGE_SETS
        heap = list(
            zip(pages.tolist(), starts.tolist(), ends.tolist(), weights.tolist())
        )
        heapq.heapify(heap)
        weighted_chunks = []
        while heap and heap[0][0] * PAGE_SETS < id_limit:
            # Pop cursors until their total weight reaches min_weight. Earlier pages cannot contain a match.
            popped, weight = [], 0
            while heap and (weight < min_weight or heap[0][0] == popped[-1][0]):
                popped.append(heapq.heappop(heap))
                weight += popped[-1][3]
            if weight < min_weight:
                break
            page = popped[-1][0]
            on_same_page = popped[0][0] == page
            for _, pos, end, weight in popped:
                next_pos = bisect_left(
                    postings, (page + on_same_page) * PAGE_SETS, pos, end
                )
                if on_same_page:
                    weighted_chunks.append((self._members[pos:next_pos], weight))
                if next_pos < end:
                    heapq.heappush(
                        heap, (postings[next_pos] // PAGE_SETS, next_pos, end, weight)
                    )
        if not weighted_chunks:
            return list_ids[:0], weights[:0]
        chunks, chunk_weights = zip(*weighted_chunks)
        totals = np.bincount(
            np.concatenate(chunks), np.repeat(chunk_weights, list(map(len, chunks)))
        )[:id_limit]
        candidates = np.flatnonzero(totals >= min_weight)
        return candidates, totals[candidates].astype(np.int64)

    def _probe(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        candidates: np.ndarray,
        overlap_needed: np.ndarray,
    ) -> np.ndarray:
        """Probe the long posting lists and return the candidates that reach their required overlap."""
        for start in range(0, len(list_ids), _LISTS_PER_PROBE):
            pending = np.flatnonzero(
                (overlap_needed > 0) & (overlap_needed <= weights[start:].sum())
            )
            if not len(pending):
                break
            batch = slice(start, start + _LISTS_PER_PROBE)
            pairs = list_ids[batch, None] * len(self._set_sizes) + candidates[pending]
            is_present = (
                self._sorted_pairs.take(
                    np.searchsorted(self._sorted_pairs, pairs), mode="clip"
                )
                == pairs
            )
            overlap_needed[pending] -= weights[batch] @ is_present
        return candidates[overlap_needed <= 0]
