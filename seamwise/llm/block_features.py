"""Feature extraction for the block labeller: tag path, hashed bag of words, size and position."""

import numpy as np
import pyarrow as pa

from seamwise.llm.arrays import sizes_to_offsets, offsets_to_row_indices
from seamwise.llm.html_blocks import FEATURE_BITS, Block
from seamwise.llm.words import ALPHANUMERIC_OR_SYMBOLS, hash_words

WORD_BUCKETS = 32
N_PATH_FEATURES = 2 * len(FEATURE_BITS)


def extract_block_features(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per block, and the row offsets of each page."""
    blocks = [block for page in pages for block in page]
    offsets = sizes_to_offsets([len(page) for page in pages])
    raw_features = [
        (len(block.text), block.link_chars, block.shared_depth, *block.element[1:])
        for block in blocks
    ]
    n_chars, link_chars, shared_depth, element_bits, path_bits, depth, *node_ids = (
        np.array(raw_features, np.int64).reshape(-1, 9).T
    )
    tag_path = [
        bits[:, None] >> np.arange(len(FEATURE_BITS)) & 1
        for bits in (element_bits, path_bits)
    ]

    words = hash_words(
        pa.array([block.text for block in blocks], pa.large_string()),
        ALPHANUMERIC_OR_SYMBOLS,
    )
    flat_idx = offsets_to_row_indices(words.offsets) * WORD_BUCKETS + (
        words.values.view(np.int64) & (WORD_BUCKETS - 1)
    )
    counts = np.bincount(flat_idx, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )

    page_idx = offsets_to_row_indices(offsets)
    unlinked_chars = n_chars - link_chars
    page_unlinked_chars = (
        np.bincount(page_idx, unlinked_chars, len(pages))[page_idx] + 1
    )
    layout = [
        np.log1p(words.sizes) / 4,
        link_chars / np.maximum(n_chars, 1),
        np.minimum(depth, 8) / 8,
        np.minimum(depth - shared_depth, 3) / 3,
        np.clip(np.roll(depth, 1) - shared_depth, 0, 3)
        / 3
        * (np.arange(len(blocks)) > offsets[page_idx]),
        *(
            _sum_nested_unlinked_text(page_idx, node_ids, unlinked_chars)
            / page_unlinked_chars
        ),
    ]
    return (
        np.column_stack(
            [*tag_path, counts / (words.sizes[:, None] + 4), *layout]
        ).astype(np.float32),
        offsets,
    )


def _sum_nested_unlinked_text(
    page_idx: np.ndarray, node_ids: list[np.ndarray], unlinked_chars: np.ndarray
) -> np.ndarray:
    """Count unlinked characters in each block's element, parent and grandparent, down to two levels below each."""
    element, parent, grandparent = node_ids
    _, node_idx = np.unique(
        np.concatenate([page_idx << 32 | ids for ids in node_ids]), return_inverse=True
    )
    deduplicated_chars = np.concatenate(
        [
            unlinked_chars,
            unlinked_chars * (parent != element),
            unlinked_chars * (grandparent != parent),
        ]
    )
    return np.bincount(node_idx, deduplicated_chars)[node_idx].reshape(
        len(node_ids), -1
    )
