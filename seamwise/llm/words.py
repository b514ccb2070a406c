"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from seamwise.llm.arrays import GOLDEN_RATIO, mix64, unpack_bytes

# An alphabet maps each byte to a character class. A word is a run of one class, and class 0 marks separators.
# All non-ASCII characters are treated as letters.
NON_BLANK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
ALPHANUMERIC_OR_SYMBOLS = bytes(
    is_non_blank + is_alnum for is_non_blank, is_alnum in zip(NON_BLANK, ALPHANUMERIC)
)

_LANE_BYTES = 8
_LONG_WORD_BYTES = 4 * _LANE_BYTES
_LANE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(_LANE_BYTES + 1)], np.uint64)


class Hashes(NamedTuple):
    """One hash sequence per text, stored as a flat array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        return self.values[self.offsets[text_index] : self.offsets[text_index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def hash_words(texts: pa.Array, alphabet: bytes) -> Hashes:
    """Hash the words of each text in order, after lowercasing ASCII letters."""
    data, offsets = unpack_bytes(texts)
    content = data.tobytes()
    char_classes = np.frombuffer(content.translate(alphabet), np.uint8)
    is_boundary = np.empty(len(content) + 1, bool)
    np.not_equal(char_classes[1:], char_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(char_classes[boundaries[:-1]] != 0)
    starts = boundaries[word_runs]
    return Hashes(
        hash_spans(content.lower(), starts, boundaries[word_runs + 1] - starts),
        np.searchsorted(starts, offsets),
    )


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each window of `n` consecutive words."""
    count = max(0, len(word_hashes) - n + 1)
    ngram_hashes = word_hashes[:count].copy()
    for shift in range(1, n):
        ngram_hashes *= GOLDEN_RATIO
        ngram_hashes += word_hashes[shift : shift + count]
    return mix64(ngram_hashes)


def hash_spans(content: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash all spans in vectorized 8-byte steps. The few long spans are hashed individually with xxHash."""
    lanes = np.ndarray(
        len(content) + 1, "<u8", content + bytes(_LANE_BYTES), strides=(1,)
    )
    first_lanes = lanes[starts] & _LANE_MASKS[np.minimum(sizes, _LANE_BYTES)]
    hashes = mix64(first_lanes + sizes.astype(np.uint64) * GOLDEN_RATIO)
    pending = np.flatnonzero(sizes > _LANE_BYTES)
    for offset in range(_LANE_BYTES, _LONG_WORD_BYTES, _LANE_BYTES):
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                lanes[starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining, _LANE_BYTES)]
            )
        )
        pending = pending[remaining > _LANE_BYTES]
    for span_index, start, size in zip(
        pending.tolist(), starts[pending].tolist(), sizes[pending].tolist()
    ):
        hashes[span_index] = xxhash.xxh3_64_intdigest(content[start : start + size])
    return hashes
