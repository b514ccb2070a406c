"""Extract the main text of web pages with a recurrent block labeller.

As in Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (WWW 2020), a
bidirectional LSTM processes all blocks of a page in order, so each is classified with the whole page as context.
"""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamwise.llm.arrays import sizes_to_offsets, concat_ranges
from seamwise.llm.block_features import extract_block_features
from seamwise.llm.html_blocks import split_blocks
from seamwise.llm.lstm import BidirectionalLstm
from seamwise.llm.page_examples import SyntheticPageGenerator, labels_from_markup
from seamwise.llm.sampling import bounded_sample
from seamwise.llm.workers import apply_in_slices, sanitize_text

N_SYNTHETIC_PAGES = 1500
# Longer pages yield separate head and tail training sequences of this length. Extraction always uses the full page.
TRAINING_BLOCKS = 48


@dataclass(frozen=True)
class BlockLabeller:
    network: BidirectionalLstm

    @classmethod
    def fit(cls, sample: list[str]) -> "BlockLabeller":
        """Train on the sampled pages that have article markup, plus synthetic pages built from the sample's words."""
        pages = [split_blocks(page) for page in sample]
        examples = [
            (blocks, labels)
            for blocks in pages
            if (labels := labels_from_markup(blocks))
        ]
        generator = SyntheticPageGenerator(
            [
                word
                for blocks in pages
                for block in blocks
                for word in block.text.split()
            ]
        )
        examples += [generator.compose() for _ in range(N_SYNTHETIC_PAGES)]
        features, offsets = extract_block_features([blocks for blocks, _ in examples])
        targets = np.concatenate([labels for _, labels in examples])

        sizes = np.minimum(np.diff(offsets), TRAINING_BLOCKS)
        is_long = np.diff(offsets) > TRAINING_BLOCKS
        starts = np.append(offsets[:-1], offsets[1:][is_long] - TRAINING_BLOCKS)
        sizes = np.append(sizes, sizes[is_long])
        rows = concat_ranges(starts, sizes)
        return cls(
            BidirectionalLstm.fit(
                features[rows], sizes_to_offsets(sizes), targets[rows]
            )
        )

    def __call__(self, pages: pa.Array) -> list[str]:
        page_blocks = [split_blocks(page) for page in pages.to_pylist()]
        features, offsets = extract_block_features(page_blocks)
        is_main = np.split(self.network.logits(features, offsets) > 0, offsets[1:-1])
        return [
            " ".join(block.text for block in compress(blocks, mask))
            for blocks, mask in zip(page_blocks, is_main)
        ]


def train_block_labeller(
    pages: DataFrame, max_pages: int = 300, max_page_bytes: int = 100_000
) -> BlockLabeller:
    """Fit a labeller on up to `max_pages` pages of at most `max_page_bytes` each, sampled by the hash of `html`.

    If no page is usable, the labeller is trained on synthetic pages only.
    """
    usable = pages.select(sanitize_text("html").alias("html")).filter(
        F.octet_length("html").between(1, max_page_bytes)
    )
    return BlockLabeller.fit(
        [
            row.html
            for row in bounded_sample(
                usable, "html", max_pages, pages.count()
            ).collect()
        ]
    )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add a `text` column with the blocks of the full `html` classified as main content, joined by spaces.

    Character references are decoded and whitespace is collapsed. Malformed HTML is parsed on a best-effort basis.
    Null pages, empty pages and pages without main content produce an empty string. Every row is processed
    independently, including duplicates, and empty input produces empty output. Other columns are preserved, but an
    existing `text` column is overwritten.
    """
    return pages.withColumn(
        "text",
        apply_in_slices(
            pages.sparkSession, labeller, sanitize_text("html"), "STRING", 2**21
        ),
    )
