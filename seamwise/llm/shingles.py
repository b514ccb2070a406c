"""Word shingle sets for comparing documents by Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from seamwise.llm.arrays import mix64, sizes_to_offsets, concat_ranges, row_sums
from seamwise.llm.words import NON_BLANK, Hashes, hash_ngrams, hash_words

# Composite key of a shingle set: two independent 64-bit sums of its shingle hashes, and its size.
SET_KEY = ["set_hash", "set_check", "n_shingles"]
SET_KEY_SCHEMA = ", ".join(f"{name} BIGINT" for name in SET_KEY)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two documents match if their sets of `n_words`-word shingles have a Jaccard index of at least `percent`%."""

    n_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the percentage must be above 0 and at most 100"
            )

    def least_overlap(self, size):
        """Return the minimum number of shingles that a set of this size must share with any matching set."""
        return -(-self.percent * size // 100)

    def required_overlap(self, size, other_size):
        """Return the minimum number of shingles that two sets of these sizes must share to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def shingle_sets(self, texts: pa.Array) -> Hashes:
        """Return each text's sorted, distinct shingles. Texts under `n_words` words yield one, or none if blank."""
        words = hash_words(texts, NON_BLANK)
        pad_size = self.n_words - 1
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_size), 0)
        counts = np.maximum(words.sizes - pad_size, np.sign(words.sizes))
        shingles = hash_ngrams(padded, self.n_words)[
            concat_ranges(words.offsets[:-1] + pad_size * np.arange(len(texts)), counts)
        ]
        offsets = sizes_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        np.not_equal(shingles[1:], shingles[:-1], out=is_first[1:-1])
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return Hashes(
            shingles[unique_indices], np.searchsorted(unique_indices, offsets)
        )


def set_keys(sets: Hashes) -> np.ndarray:
    """Return one row of `SET_KEY` values per set."""
    sums = [
        row_sums(values, sets.offsets).view(np.int64)
        for values in (sets.values, mix64(sets.values))
    ]
    return np.column_stack([*sums, sets.sizes])
