"""Determine which pieces can be adjacent in byte-pair encoding (BPE) output.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, encoded in isolation, yields
the same two pieces (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", CIAA 2024). BPE is
therefore a finite-state constraint whose state is the last piece. Its billion transitions are computed on demand.
"""

import numpy as np
import pandas as pd

from seamwise.llm.arrays import GOLDEN_RATIO

_CACHE_BITS = 21


class MergeOrder:
    """BPE merge history for `symbols`, which maps every piece and every character of a piece to its ID.

    For each symbol, it stores the costs of its merges in order, and the leftmost and rightmost symbols before each
    merge. `is_reachable` is false for pieces whose text does not encode to the piece itself.
    """

    def __init__(self, symbols: dict[str, int], scores: dict[str, float]):
        self._n_symbols = len(symbols)
        shape = len(symbols), max(map(len, symbols))
        self._costs = np.full(shape, np.inf, np.float32)
        self._left_edges = np.zeros(shape, np.int32)
        self._right_edges = np.zeros(shape, np.int32)
        self.is_reachable = np.zeros(len(symbols), bool)
        for text, symbol in symbols.items():
            costs, stages = _trace_merges(text, scores)
            self._costs[symbol, : len(costs)] = costs
            self._left_edges[symbol, : len(stages)] = [
                symbols[parts[0]] for parts in stages
            ]
            self._right_edges[symbol, : len(stages)] = [
                symbols[parts[-1]] for parts in stages
            ]
            self.is_reachable[symbol] = len(stages[-1]) == 1
        pair_costs = {
            symbols[piece[:split]] * len(symbols) + symbols[piece[split:]]: -score
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._pairs = pd.Index(list(pair_costs), np.int64)
        self._pair_costs = np.array([*pair_costs.values(), np.inf], np.float32)
        self._cache = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each right symbol can follow its left symbol, caching results in a fixed-size hash table."""
        if self._cache is None:
            self._cache = np.full(2**_CACHE_BITS, -1)
        pair_keys = left * self._n_symbols + right
        slots = (
            pair_keys.view(np.uint64) * GOLDEN_RATIO >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._cache[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            codes, unique_keys = pd.factorize(pair_keys[misses])
            is_allowed = self._stay_apart(*np.divmod(unique_keys, self._n_symbols))
            self._cache[slots[misses]] = entries[misses] = (
                pair_keys[misses] << 1 | is_allowed[codes]
            )
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges (lowest cost, then leftmost) and return True where none crosses the boundary."""
        is_allowed = np.zeros(len(left), bool)
        pair_idx = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pair_idx):
            edges = (
                self._right_edges[left, left_step].astype(np.int64),
                self._left_edges[right, right_step],
            )
            boundary_cost = self._pair_costs[
                self._pairs.get_indexer(edges[0] * self._n_symbols + edges[1])
            ]
            left_cost = self._costs[left, left_step]
            right_cost = self._costs[right, right_step]
            crosses_boundary = (boundary_cost < left_cost) & (
                boundary_cost <= right_cost
            )
            fully_merged = np.isinf(left_cost) & np.isinf(right_cost)
            is_allowed[pair_idx[fully_merged & ~crosses_boundary]] = True
            left_step = left_step + (left_cost <= right_cost)
            right_step = right_step + (left_cost > right_cost)
            active = ~crosses_boundary & ~fully_merged
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            left_step = left_step[active]
            right_step = right_step[active]
        return is_allowed


def _trace_merges(
    text: str, scores: dict[str, float]
) -> tuple[list[float], list[list[str]]]:
    """Run BPE on `text` and return the merge costs and the segmentations before the first merge and after each."""
    costs, stages = [], [parts := list(text)]
    while candidates := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in scores
    ]:
        cost, pos = min(candidates)
        costs.append(cost)
        stages.append(
            parts := [*parts[:pos], parts[pos] + parts[pos + 1], *parts[pos + 2 :]]
        )
    return costs, stages
