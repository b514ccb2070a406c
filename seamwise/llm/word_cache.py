"""Word-level tokenization cache.

Most tokenizers never emit a token that spans a word boundary, so token ids can be reused for repeated words.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seamwise.llm.arrays import pack_bytes, slices_by_size, unpack_bytes
from seamwise.llm.words import hash_spans

MAX_WORDS = 500_000
MAX_WORD_BYTES = 48
SLICE_BYTES = 2**20

_NUM_SLOTS = 2**21
_TOKENIZE_BATCH_BYTES = 2**16

# Maps a list of words to their concatenated token ids and per-word offsets.
Tokenize = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class WordCache:
    """Caches the token ids of up to `MAX_WORDS` short words in Arrow arrays, with the empty word at index 0.

    The cache is direct-mapped: each word hashes to one slot, and the stored word is compared to detect collisions.
    """

    def __init__(self, id_type: np.dtype):
        self._id_type = np.dtype(id_type)
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([b""], pa.large_binary())
        self._slots = None

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        word_starts: np.ndarray,
        tokenize: Tokenize,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. `word_starts` is a mask of each word's first byte."""
        is_boundary = np.append(word_starts, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_bytes(data, boundaries).dictionary_encode()
        ids, id_offsets = unpack_bytes(
            self._look_up(words.dictionary, tokenize).take(words.indices)
        )
        return (
            ids.view(self._id_type),
            id_offsets[np.searchsorted(boundaries, offsets)] // self._id_type.itemsize,
        )

    def _look_up(self, words: pa.Array, tokenize: Tokenize) -> pa.Array:
        """Return the packed token ids for each of the distinct `words`, tokenizing any cache misses."""
        self._make_room()
        data, offsets = unpack_bytes(words)
        slots = hash_spans(data.tobytes(), offsets[:-1], np.diff(offsets)).view(
            np.int64
        ) & (_NUM_SLOTS - 1)
        entries = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        new_ids = self._tokenize_all(words.take(misses), tokenize)
        gather_indices = np.arange(len(words))
        gather_indices[misses] = len(words) + np.arange(len(misses))
        packed_ids = pa.concat_arrays([self._ids.take(entries), new_ids]).take(
            gather_indices
        )

        is_cacheable = (entries[misses] == 0) & (
            np.diff(offsets)[misses] <= MAX_WORD_BYTES
        )
        to_cache = np.flatnonzero(is_cacheable)[: MAX_WORDS - len(self._words)]
        self._slots[slots[misses[to_cache]]] = len(self._words) + np.arange(
            len(to_cache)
        )
        self._words = pa.concat_arrays([self._words, words.take(misses[to_cache])])
        self._ids = pa.concat_arrays([self._ids, new_ids.take(to_cache)])
        return packed_ids

    def _make_room(self) -> None:
        """Allocate slots lazily and, when full, evict the newest entries, since frequent words tend to appear early."""
        if self._slots is None:
            self._slots = np.zeros(_NUM_SLOTS, np.int32)
        if len(self._words) >= MAX_WORDS:
            n_retained = MAX_WORDS * 7 // 8
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
            self._slots[self._slots >= n_retained] = 0

    def _tokenize_all(self, words: pa.Array, tokenize: Tokenize) -> pa.Array:
        chunks = [self._ids[:0]]
        for word_slice in slices_by_size(unpack_bytes(words)[1], _TOKENIZE_BATCH_BYTES):
            ids, offsets = tokenize(
                words[word_slice].to_numpy(zero_copy_only=False).tolist()
            )
            chunks.append(
                pack_bytes(
                    ids.astype(self._id_type),
                    offsets * self._id_type.itemsize,
                    pa.large_binary(),
                )
            )
        return pa.concat_arrays(chunks)
