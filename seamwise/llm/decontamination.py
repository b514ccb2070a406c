"""Detect benchmark items that have leaked into training documents.

Each document is split into overlapping passages, and each passage queries a BM25 index of the items, their
questions and their answers. Candidates scoring above the threshold are verified by the n-gram overlap of their
question and answer with the document. A copy that is fragmented or omits the rare words can score below any
threshold, so items that share enough n-grams with the document are also verified.
The index is broadcast, so the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamwise.llm.arrays import (
    distinct,
    gather_indices,
    sizes_to_offsets,
    offsets_to_row_indices,
    pack_lists,
    unpack_lists,
)
from seamwise.llm.bm25 import Bm25Index, inverse_document_frequency
from seamwise.llm.words import ALPHANUMERIC, Hashes, hash_ngrams, hash_words
from seamwise.llm.workers import apply_in_slices, sanitize_text
from seamwise.scratch import materialize

LEAKS_TYPE = (
    "ARRAY<STRUCT<item_id: BIGINT, verdict: STRING, bm25_share: DOUBLE, "
    "question_overlap: DOUBLE, answer_overlap: DOUBLE>>"
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection.

    stride: the number of words between passage starts; passages are twice this long. Longer items are indexed in
        chunks of at most this size, so each chunk of a copy is fully contained in some passage.
    min_share: the fraction of a chunk's BM25 self-score that a passage must reach to retrieve it. Leaks that
        score lower are still found by n-gram matching.
    ngram: the n-gram size. A word of an item is matched if it is in an n-gram that also occurs in the document.
    min_overlap: the fraction of matched words at which a question or answer counts as leaked.
    min_item_words: the minimum item length. Shorter items are skipped because they can match by chance.
    min_part_words: the matched words required to report a question without its answer, or vice versa.
    min_copy_words: this many matched words within an item window twice as long count as a leak, regardless of
        item length. The leak is attributed to each part that contains at least half this many of them.
    """

    stride: int = 64
    min_share: float = 0.5
    ngram: int = 5
    min_overlap: float = 0.5
    min_item_words: int = 3
    min_part_words: int = 10
    min_copy_words: int = 50

    def __post_init__(self):
        if (
            min(self.stride, self.ngram, self.min_item_words, self.min_copy_words) < 1
            or not 0 < self.min_share <= 1
        ):
            raise ValueError(
                "sizes must be positive, and min_share above 0 and at most 1"
            )


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split (item_id, text) rows into (item_id, question, answer).

    If the text has multiple sentences or lines, the last one is the answer. Otherwise the answer is empty.
    """
    text = sanitize_text("text")
    question = F.coalesce(
        F.nullif(F.regexp_extract(text, r"(?s)^.*(?:[.?!]\s|\n)(?=\S)", 0), F.lit("")),
        text,
    )
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    index_words: int = 2_000_000,
) -> DataFrame:
    """Add a `leaks` column listing the `items` (item_id, question, answer) found in `text`, sorted by item_id.

    A leak's verdict is `question_and_answer`, `question` or `answer`; the overlap is null for a part with no words.
    Matching ignores case and punctuation. Each broadcast index is limited to roughly `index_words` words. A larger
    benchmark is sharded and searched in multiple passes that share global statistics, so the result is the same.

    Each row is evaluated independently and in full, including duplicates. `leaks` is empty if the text is null or
    empty, or if there are no items. Items are deduplicated, and a null item_id is reported as null. Other columns
    pass through, but an existing `leaks` column is overwritten.
    """
    result_df = documents.withColumn("leaks", F.array().cast(LEAKS_TYPE))
    for pass_idx, finder in enumerate(_build_leak_finders(items, rules, index_words)):
        shard_leaks = apply_in_slices(
            documents.sparkSession, finder, sanitize_text("text"), LEAKS_TYPE
        )
        result_df = (materialize(result_df) if pass_idx else result_df).withColumn(
            "leaks", F.sort_array(F.concat("leaks", shard_leaks))
        )
    return result_df


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, leaving all columns unchanged."""
    annotated_df = find_leaks(
        documents.select("text", F.struct("*").alias("document")), items, rules
    )
    return annotated_df.where(F.size("leaks") == 0).select("document.*")


class LeakFinder:
    """A search index over one shard of benchmark items, with the word hashes needed to verify candidates."""

    def __init__(
        self, items: pa.Table, idf: pd.Series, mean_length: float, rules: LeakRules
    ):
        self._rules = rules
        self._item_ids = items["item_id"].to_pylist()
        self._question_sizes = items["n_question"].to_pylist()
        words, offsets = unpack_lists(items["words"].combine_chunks())
        self._words = Hashes(words.view(np.uint64), offsets)
        chunks_by_item = [self._pieces(item_idx) for item_idx in range(items.num_rows)]
        self._first_piece = sizes_to_offsets([len(chunks) for chunks in chunks_by_item])
        self._item_of_piece = offsets_to_row_indices(self._first_piece).tolist()
        self._index = Bm25Index(
            [chunk for chunks in chunks_by_item for chunk in chunks], idf, mean_length
        )

        ngrams = hash_ngrams(self._words.values, rules.ngram)
        self._item_of_word = offsets_to_row_indices(offsets)
        starts = np.flatnonzero(
            self._item_of_word[: len(ngrams)] == self._item_of_word[rules.ngram - 1 :]
        )
        unique_ngrams, counts = np.unique(ngrams[starts], return_counts=True)
        self._grams = pd.Index(unique_ngrams)
        self._gram_lists = sizes_to_offsets(counts)
        self._gram_starts = starts[np.argsort(ngrams[starts])]

    def __call__(self, texts: pa.Array) -> list[list[tuple]]:
        words = hash_words(texts, ALPHANUMERIC)
        return [
            list(self._verify(words.of(doc_idx), scores))
            for doc_idx, scores in enumerate(self._retrieve(words))
        ]

    def _pieces(self, item_idx: int) -> list[np.ndarray]:
        """Return the chunks to index for the full item and for each part long enough to be a leak on its own."""
        item_words = self._words.of(item_idx)
        parts = np.split(item_words, [self._question_sizes[item_idx]])
        texts = [
            item_words,
            *(
                part
                for part in parts
                if max(1, self._rules.min_part_words) <= len(part) < len(item_words)
            ),
        ]
        return [
            chunk
            for text in texts
            for chunk in np.array_split(text, -(-len(text) // self._rules.stride))
        ]

    def _retrieve(self, words: Hashes) -> list[dict[int, float]]:
        """For each document, return a mapping from candidate item index to its best normalized passage score."""
        query_ids, term_ids, passage_to_doc = self._passages(words)
        candidates = [{} for _ in words.sizes]
        for passage_idx, chunk_idx, score in self._index.search(
            query_ids, term_ids, self._rules.min_share
        ):
            scores, item_idx = (
                candidates[passage_to_doc[passage_idx]],
                self._item_of_piece[chunk_idx],
            )
            scores[item_idx] = max(score, scores.get(item_idx, 0.0))
        for doc_idx, item_indices in self._sharing_ngrams(words):
            if missed_items := [
                item_idx
                for item_idx in item_indices
                if item_idx not in candidates[doc_idx]
            ]:
                query_ids, term_ids, _ = self._passages(
                    Hashes(
                        words.of(doc_idx), sizes_to_offsets([len(words.of(doc_idx))])
                    )
                )
                for item_idx in missed_items:
                    chunk_indices = range(*self._first_piece[item_idx : item_idx + 2])
                    candidates[doc_idx][item_idx] = self._index.best_score(
                        query_ids, term_ids, chunk_indices
                    )
        return candidates

    def _passages(self, words: Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split documents into passage queries and return (query IDs, term IDs, document index of each passage)."""
        stride = self._rules.stride
        term_ids = self._index.term_ids(words.values)
        hit_positions = np.flatnonzero(term_ids >= 0)
        doc_indices = offsets_to_row_indices(words.offsets)[hit_positions]
        passage_offsets = sizes_to_offsets(np.maximum(1, -(-words.sizes // stride) - 1))
        # Passages overlap: each word belongs to the passage starting at its stride and to the previous one.
        first_passage = passage_offsets[doc_indices]
        passage_ids = (
            first_passage + (hit_positions - words.offsets[doc_indices]) // stride
        )
        query_ids = np.concatenate(
            [
                np.minimum(passage_ids, passage_offsets[doc_indices + 1] - 1),
                np.maximum(passage_ids - 1, first_passage),
            ]
        )
        return (
            query_ids,
            np.tile(term_ids[hit_positions], 2),
            offsets_to_row_indices(passage_offsets),
        )

    def _sharing_ngrams(self, words: Hashes) -> Iterator[tuple[int, list[int]]]:
        """Yield (document index, item indices) for items whose shared n-grams cover enough words to be a leak."""
        rules, n = self._rules, self._rules.ngram
        min_matched = np.floor(self._words.sizes * rules.min_overlap).clip(
            max=rules.min_part_words
        )
        min_matched = min_matched.clip(max=rules.min_copy_words)
        ngram_ids = self._grams.get_indexer(hash_ngrams(words.values, n))
        hit_positions = np.flatnonzero(ngram_ids >= 0)
        doc_indices = np.searchsorted(words.offsets, hit_positions, "right") - 1
        for doc_idx in distinct(
            doc_indices[hit_positions + n <= words.offsets[doc_indices + 1]]
        ).tolist():
            doc_ngrams = ngram_ids[
                words.offsets[doc_idx] : words.offsets[doc_idx + 1] - n + 1
            ]
            starts = np.sort(
                self._gram_starts[
                    gather_indices(
                        self._gram_lists, distinct(doc_ngrams[doc_ngrams >= 0])
                    )[1]
                ]
            )
            item_indices, item_offsets = np.unique(
                self._item_of_word[starts], return_index=True
            )
            # Each n-gram contributes only the words not already covered by the previous one.
            n_matched = np.add.reduceat(
                np.minimum(np.diff(starts, prepend=-n), n), item_offsets
            )
            yield doc_idx, item_indices[n_matched >= min_matched[item_indices]].tolist()

    def _verify(
        self, doc_words: np.ndarray, scores: dict[int, float]
    ) -> Iterator[tuple]:
        doc_ngrams = {}
        for item_idx, score in scores.items():
            item_words = self._words.of(item_idx)
            n = min(self._rules.ngram, len(item_words))
            if n not in doc_ngrams:
                doc_ngrams[n] = set(hash_ngrams(doc_words, n).tolist())
            ngram_hits = [
                ngram in doc_ngrams[n] for ngram in hash_ngrams(item_words, n).tolist()
            ]
            match_mask, split_indices = np.convolve(ngram_hits, np.ones(n)) > 0, [
                self._question_sizes[item_idx]
            ]
            if verdict := self._verdict(match_mask, split_indices):
                overlaps = [
                    float(part.mean()) if len(part) else None
                    for part in np.split(match_mask, split_indices)
                ]
                yield self._item_ids[item_idx], verdict, round(score, 9), *overlaps

    def _verdict(self, match_mask: np.ndarray, split_indices: list[int]) -> str:
        """Return the verdict naming the leaked parts of an item, or an empty string if too few words match."""
        rules, names = self._rules, ("question", "answer")
        parts = {
            name: mask
            for name, mask in zip(names, np.split(match_mask, split_indices))
            if len(mask)
        }
        copy_masks = zip(
            names, np.split(self._in_long_copies(match_mask), split_indices)
        )
        copied = [
            name for name, mask in copy_masks if 2 * mask.sum() >= rules.min_copy_words
        ]
        leaked = [
            name
            for name, mask in parts.items()
            if name in copied or mask.mean() >= rules.min_overlap
        ]
        has_enough_matches = (
            len(leaked) == len(parts)
            or sum(parts[name].sum() for name in leaked) >= rules.min_part_words
        )
        return "_and_".join(leaked) if copied or has_enough_matches else ""

    def _in_long_copies(self, match_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the matched words that fall in a sliding window with at least `min_copy_words` matches."""
        window = np.ones(2 * self._rules.min_copy_words)
        is_dense = np.convolve(match_mask, window) >= self._rules.min_copy_words
        return match_mask & (np.convolve(is_dense, window, "valid") > 0)


def _build_leak_finders(
    items: DataFrame, rules: LeakRules, index_words: int
) -> Iterator[LeakFinder]:
    """Yield one LeakFinder per shard of items, each using term statistics from the full benchmark."""
    hashed_cols = {
        name: apply_in_slices(
            items.sparkSession, _hash_word_lists, sanitize_text(name), "ARRAY<BIGINT>"
        )
        for name in ("question", "answer")
    }
    hashed_df = materialize(
        items.select("item_id", "question", "answer")
        .distinct()
        .withColumns(hashed_cols)
        .select(
            "item_id",
            F.size("question").alias("n_question"),
            F.concat("question", "answer").alias("words"),
        )
        .where(F.size("words") >= rules.min_item_words)
    )
    size = F.size("words")
    n_items, n_words, n_chunks = hashed_df.agg(
        F.count("*"), F.sum(size), F.sum(F.ceil(size / rules.stride))
    ).first()
    term = F.explode(F.array_distinct("words")).alias("term")
    n_shards = -(-(n_words or 0) // index_words)
    for shard in range(n_shards):
        shard_df = hashed_df.where(
            F.pmod(F.xxhash64("item_id", "words"), F.lit(n_shards)) == shard
        )
        doc_freqs = (
            hashed_df.select(term)
            .groupBy("term")
            .count()
            .join(shard_df.select(term).distinct(), "term")
            .toArrow()
        )
        if doc_freqs.num_rows:
            weights = inverse_document_frequency(doc_freqs["count"].to_numpy(), n_items)
            idf = pd.Series(
                weights, doc_freqs["term"].to_numpy().view(np.uint64)
            ).sort_index()
            yield LeakFinder(shard_df.toArrow(), idf, n_words / n_chunks, rules)


def _hash_word_lists(texts: pa.Array) -> pa.Array:
    words = hash_words(texts, ALPHANUMERIC)
    return pack_lists(words.values.view(np.int64), words.offsets)
