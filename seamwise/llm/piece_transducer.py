"""SentencePiece encoding as the shortest path through a weighted finite-state transducer.

The transducer is a cascade of four stages:

1. the model's `Normalizer`;
2. the lexicon, a trie that consumes characters, emits a piece at any terminal node, and returns to its root;
3. for a BPE model, its `MergeOrder`, which gives infinite weight to a piece that cannot follow the previous one;
4. byte fallback, which encodes an out-of-vocabulary character as the pieces of its UTF-8 bytes.

Composing it with a text gives a lattice with one state per position. The encoding is the minimum-weight path, i.e.
the shortest path in the tropical semiring. A piece's weight is its negated score. For a unigram model, this selects
the most likely segmentation. For BPE, scores are ranks and not additive, but only the correct encoding has finite
weight.
"""

from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from seamwise.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    pack_lists,
    concat_ranges,
    run_offsets,
)
from seamwise.llm.merge_order import MergeOrder
from seamwise.llm.piece_model import SPACE_MARK, Decoder, Normalizer, PieceModel
from seamwise.llm.word_cache import WordCache

# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0

_CODE_BITS = 21


class Arcs(NamedTuple):
    """Lattice arcs. Each consumes the characters from `start` to `end` and emits `symbol`."""

    start: np.ndarray
    end: np.ndarray
    symbol: np.ndarray


class PieceTransducer:
    """A compiled SentencePiece model."""

    def __init__(self, model: PieceModel):
        self.decode = Decoder(model)
        self._normalizer = Normalizer(model)
        # The last symbol is a sentinel for characters not found in any piece. As a lone surrogate, it never merges.
        tokens = dict.fromkeys(
            chain(model.ids, chain.from_iterable(model.ids), "\ud800")
        )
        symbols = {token: symbol for symbol, token in enumerate(tokens)}
        self._ids = np.array([model.ids.get(token, -1) for token in symbols])
        unknown_score = min(model.scores.values()) - UNKNOWN_PENALTY
        self._weights = -np.array(
            [model.scores.get(token, unknown_score) for token in symbols]
        )
        self._merge_order = MergeOrder(symbols, model.scores) if model.is_bpe else None
        self._byte_ids = np.array(model.byte_ids)
        self._unknown_id = model.unknown_id

        pieces = [
            token
            for token in symbols
            if not model.is_bpe or self._merge_order.is_reachable[symbols[token]]
        ]
        prefixes = dict.fromkeys(
            piece[:size] for piece in pieces for size in range(1, len(piece) + 1)
        )
        nodes = {"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        # A node's id is the index of its incoming arc.
        self._trie = pd.Index(
            [nodes[prefix[:-1]] << _CODE_BITS | ord(prefix[-1]) for prefix in prefixes]
        )
        self._symbol_at = np.full(len(prefixes) + 1, -1)
        self._symbol_at[[nodes[piece] for piece in pieces]] = [
            symbols[piece] for piece in pieces
        ]
        self._symbol_at[-1] = len(symbols) - 1

        self._words_stay_apart = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in model.ids
        )
        self._words = WordCache(np.min_scalar_type(len(model.surfaces)))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's piece ids. All paths converge at word boundaries, so words are encoded independently."""
        data, offsets = self._normalizer.apply(texts)
        word_starts = (data == ord(" ")) & self._words_stay_apart
        word_starts[1:] &= (data[:-1] != ord(" ")) & (
            data[:-1] != SPACE_MARK.encode()[-1]
        )
        ids, offsets = self._words.encode(
            data, offsets, word_starts, self._encode_words
        )
        return pack_lists(ids.astype(np.int32), offsets)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codepoints = np.frombuffer(
            "".join(words).replace(" ", SPACE_MARK).encode("utf-32-le"), np.uint32
        )
        offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64))
        path = self._shortest_path(self._compose(codepoints, offsets), len(codepoints))
        ids, id_offsets = self._fall_back(
            self._ids[path.symbol], codepoints[path.start]
        )
        return ids, id_offsets[np.searchsorted(path.start, offsets)]

    def _compose(self, codepoints: np.ndarray, offsets: np.ndarray) -> Arcs:
        """Build the lattice for a batch of words by traversing the lexicon trie from all positions at once."""
        is_word_end = np.zeros(len(codepoints) + 1, bool)
        is_word_end[offsets] = True
        start = np.arange(len(codepoints))
        node = np.full(len(codepoints), -1)
        arcs = []
        while len(start):
            end = start + (len(arcs) + 1)
            node = self._trie.get_indexer(node << _CODE_BITS | codepoints[end - 1])
            symbol = self._symbol_at[node]
            # A trie miss produces an arc only for a single character.
            emitted = np.flatnonzero(
                (symbol >= 0) & (node >= 0) if arcs else symbol >= 0
            )
            arcs.append((start[emitted], end[emitted], symbol[emitted]))
            active = np.flatnonzero((node >= 0) & ~is_word_end[end])
            start, node = start[active], node[active]
        return Arcs(*map(np.concatenate, zip(*reversed(arcs))))

    def _shortest_path(self, arcs: Arcs, n_positions: int) -> Arcs:
        """Return the arcs of the shortest path, in order. Ties at a state go to the longest incoming arc.

        The lattice is split into segments at positions that no arc crosses, and all segments are processed
        together, one character per step. With a BPE merge order, a text has a unique encoding, so only one piece
        ending at each position can have finite weight. One state per position is therefore still sufficient.
        """
        n_states = n_positions + 1
        n_crossing = np.cumsum(
            np.bincount(arcs.start + 1, minlength=n_states)
            - np.bincount(arcs.end, minlength=n_states)
        )
        boundaries = np.flatnonzero(n_crossing == 0)
        depth = np.arange(n_positions) - boundaries[offsets_to_row_indices(boundaries)]
        step = depth[arcs.end - 1].astype(np.min_scalar_type(depth.max()))
        order = np.argsort(step, kind="stable")
        start, end, symbol = (column[order] for column in arcs)
        has_predecessor = depth[start] > 0
        weight = self._weights[symbol]

        distance = np.full(n_states, np.inf)
        best_arc = np.full(n_states, len(order))
        step_offsets = run_offsets(step[order]).tolist()
        for first, stop in zip(step_offsets, step_offsets[1:]):
            inner = first + np.flatnonzero(has_predecessor[first:stop])
            weight[inner] += distance[start[inner]]
            if self._merge_order:
                weight[
                    inner[
                        ~self._merge_order.allows(
                            symbol[best_arc[start[inner]]], symbol[inner]
                        )
                    ]
                ] = np.inf
            np.minimum.at(distance, end[first:stop], weight[first:stop])
            shortest = first + np.flatnonzero(
                weight[first:stop] == distance[end[first:stop]]
            )
            np.minimum.at(best_arc, end[shortest], shortest)

        on_path = np.zeros(n_states, bool)
        position = boundaries[1:]
        while len(position):
            on_path[position] = True
            arc = best_arc[position]
            position = start[arc[has_predecessor[arc]]]
        path = best_arc[on_path]
        return Arcs(start[path], end[path], symbol[path])

    def _fall_back(
        self, ids: np.ndarray, codepoints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters, returning the output ids and each arc's offset into them.

        A model without byte pieces emits one unknown piece per run of unknown characters.
        """
        unknown = np.flatnonzero(ids < 0)
        sizes = np.ones(len(ids), np.int64)
        if len(self._byte_ids):
            sizes[unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], codepoints[unknown], "right"
            )
            fallback_ids = self._byte_ids[
                np.frombuffer(
                    codepoints[unknown].tobytes().decode("utf-32-le").encode(), np.uint8
                )
            ]
        else:
            sizes[unknown[1:][np.diff(unknown) == 1]] = 0
            fallback_ids = self._unknown_id
        offsets = sizes_to_offsets(sizes)
        output_ids = np.repeat(ids, sizes)
        output_ids[concat_ranges(offsets[unknown], sizes[unknown])] = fallback_ids
        return output_ids, offsets
