"""Text normalisation using a precompiled SentencePiece character map, such as NFKC.

The model file stores the map as the trie size, the trie, and the null-terminated replacement strings. The trie is
a double array of 32-bit units, in which the transition from state s on byte b is unit `s ^ b`.
"""

import numpy as np
import pyarrow as pa

from seamwise.llm.arrays import (
    sizes_to_offsets,
    pack_bytes,
    concat_ranges,
    unpack_bytes,
)

# Bit layout of a unit. If the top bit is set, it stores the offset of its state's replacement, not a transition.
_UNIT_BYTES = 4
_OUTPUT_FLAG = 1 << 31
_LABEL_MASK = 0xFF
_HAS_LEAF_FLAG = 1 << 8
_EXTENDED_OFFSET_FLAG = 1 << 9
_OFFSET_SHIFT = 10
_EXTENDED_OFFSET_FACTOR = 256


class CharacterMap:
    """Applies replacement rules using leftmost-longest matching, leaving unmatched text unchanged."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:_UNIT_BYTES], "little")
        units = np.frombuffer(
            compiled, "<u4", trie_bytes // _UNIT_BYTES, _UNIT_BYTES
        ).astype(np.int64)
        self._labels = units & (_OUTPUT_FLAG | _LABEL_MASK)
        self._ends_rule = units & _HAS_LEAF_FLAG != 0
        self._targets = np.arange(len(units)) ^ (units >> _OFFSET_SHIFT) * np.where(
            units & _EXTENDED_OFFSET_FLAG, _EXTENDED_OFFSET_FACTOR, 1
        )
        self._output_starts = units & ~_OUTPUT_FLAG
        self._outputs = np.frombuffer(
            compiled, np.uint8, offset=_UNIT_BYTES + trie_bytes
        )
        self._output_ends = np.flatnonzero(self._outputs == 0)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = unpack_bytes(texts)
        matches = self._longest_matches(data, offsets)
        starts, ends, outputs = matches[:, _select_leftmost_matches(*matches[:2])]

        # For each input byte, compute the offset and length of its output in the concatenated input and replacements.
        sources = np.arange(len(data))
        sizes = np.ones(len(data), np.int64)
        sizes[concat_ranges(starts, ends - starts)] = 0
        sizes[starts] = (
            self._output_ends[np.searchsorted(self._output_ends, outputs)] - outputs
        )
        sources[starts] = len(data) + outputs
        return pack_bytes(
            np.concatenate([data, self._outputs])[concat_ranges(sources, sizes)],
            sizes_to_offsets(sizes)[offsets],
        )

    def _longest_matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start, end and replacement offset of the longest match at each character.

        The trie traversal is vectorised over all start positions.
        """
        is_text_end = np.zeros(len(data) + 1, bool)
        is_text_end[offsets] = True
        ends, outputs = np.zeros((2, len(data)), np.int64)
        start = pos = np.flatnonzero(data & 0xC0 != 0x80)
        state = np.full(len(start), self._targets[0])
        while len(start):
            transition = state ^ data[pos]
            exists = self._labels[transition] == data[pos]
            start = start[exists]
            pos = pos[exists] + 1
            transition = transition[exists]
            state = self._targets[transition]
            matched = self._ends_rule[transition]
            ends[start[matched]], outputs[start[matched]] = (
                pos[matched],
                self._output_starts[state[matched]],
            )
            active = ~is_text_end[pos]
            start = start[active]
            pos = pos[active]
            state = state[active]
        starts = np.flatnonzero(ends)
        return np.stack([starts, ends[starts], outputs[starts]])


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the leftmost non-overlapping matches. Only those starting inside another need checking."""
    selected, last_end = np.ones(len(starts), bool), 0
    for prev in np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]).tolist():
        if selected[prev]:
            last_end = ends[prev]
        selected[prev + 1] = starts[prev + 1] >= last_end
    return selected
