"""Write and read a corpus as binary shards of token ids.

`FOLDER/shards` holds the shard files, in the format defined in `token_shards`. `FOLDER/parts` is a small table of
each partition's starting token offset in the corpus. It is written last, so it also serves as a completion marker.
"""

import json
import string
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, compress, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from seamwise.filesystem import join_path
from seamwise.llm.arrays import (
    sizes_to_offsets,
    pack_lists,
    concat_ranges,
    unpack_bytes,
)
from seamwise.llm.token_shards import HEADER_BYTES, ShardHeader, TokenShard, pack_shard
from seamwise.llm.word_cache import SLICE_BYTES, WordCache
from seamwise.llm.workers import row_slices, ship_package_to_executors, sanitize_text

SHARD_TOKENS = 2**22

_PARTS_SCHEMA = "part BIGINT, part_start BIGINT"
_VISIBLE_ASCII = range(ord("!"), ord("~") + 1)
# UTF-8 lead bytes of accented Latin and Cyrillic letters. The only non-letters that share them are U+00D7 and U+00F7.
_LETTER_LEAD_BYTES = b"\xc3\xc4\xc5\xd0\xd1"
# Latin, Greek and Cyrillic letters with an optional leading space. These are letters in every Unicode version.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ώА-я]+\z"


class TextEncoder:
    """Encodes batches of texts using a `tokenizers` tokenizer file, appending `end_id` to each text.

    If `special_tokens_as_text` is set, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self, tokenizer_path: str, end_id: int, special_tokens_as_text: bool = False
    ):
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special_tokens_as_text = special_tokens_as_text
        self._end_id = end_id
        self._token_bytes = _token_sizes(self._tokenizer)
        self._id_type = np.dtype(
            "<u2" if max(end_id, len(self._token_bytes) - 1) < 2**16 else "<u4"
        )
        self._added_bytes = "".join(
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ).encode()
        self._words = (
            WordCache(self._id_type)
            if _respects_word_boundaries(tokenizer_json)
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        if self._words:
            data, offsets = unpack_bytes(texts)
            ids, offsets = self._words.encode(
                data, offsets, _word_starts(data, self._added_bytes), self._encode_words
            )
        else:
            ids, offsets = self._encode_texts(texts.to_pylist())
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets. Plain words are single pre-tokens, so they skip pre-tokenization."""
        word_array = pa.array(words, pa.string())
        is_plain = pc.match_substring_regex(word_array, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        tokens = chain.from_iterable(
            map(
                self._tokenizer.model.tokenize,
                _to_byte_level_strings(word_array.filter(is_plain)),
            )
        )
        plain_ids = np.fromiter(map(attrgetter("id"), tokens), self._id_type)
        ids = np.concatenate(
            [plain_ids, self._encode_joined(list(compress(words, ~is_plain)))]
        )

        encode_order = np.argsort(~is_plain, kind="stable")
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            unpack_bytes(word_array.take(encode_order))[1],
        )
        inverse_order = np.argsort(encode_order)
        sizes = np.diff(offsets)[inverse_order]
        return ids[concat_ranges(offsets[inverse_order], sizes)], sizes_to_offsets(
            sizes
        )

    def _encode_joined(self, words: list[str]) -> np.ndarray:
        """Encode words, joining them wherever the tokenizer would split them again, as continuous text is faster."""
        run_starts = [
            i
            for i, word in enumerate(words)
            if not i or word[0] != " " or words[i - 1][-1].isspace()
        ]
        return self._encode_texts(
            [
                "".join(words[start:end])
                for start, end in pairwise([*run_starts, len(words)])
            ]
        )[0]

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Set this here because it is lost when the tokenizer is serialized to another process.
        self._tokenizer.encode_special_tokens = self._special_tokens_as_text
        # Avoid the batch methods, which would start one thread per machine core in every task.
        id_lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), self._id_type
        ), sizes_to_offsets(list(map(len, id_lists)))


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: TextEncoder,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize the `text` column and write the token ids to a new `folder` in ascending `doc_id` order.

    A shard is closed once it reaches `shard_tokens` tokens, and documents are never split across shards. Using
    Spark's text writer means any file system is supported and failed tasks leave no partial output. That writer
    names the files `part-*.txt` and appends a newline to each, even though they are binary.

    Null or empty text produces only the end id. Rows are not deduplicated. Null doc_ids sort first, and ties are
    broken by a hash of the text. Other columns are ignored. An empty DataFrame produces no tokens.
    """
    spark = documents.sparkSession
    ship_package_to_executors(spark)
    df = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    # Rows with equal doc_id and text are interchangeable, so the source partition id can spread them across ranges.
    df = df.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = df.repartitionByRange(
        "doc_id", "text_hash", "origin"
    ).sortWithinPartitions("doc_id", "text_hash")
    pack_partition = partial(
        _pack_part,
        encoder=spark.sparkContext.broadcast(encoder),
        shard_tokens=shard_tokens,
    )
    shards = sorted_df.select("doc_id", sanitize_text("text").alias("text")).mapInArrow(
        pack_partition, "content BINARY"
    )
    writer = shards.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(join_path(folder, "shards"), compression="none")

    headers = _read_shard_files(spark, folder).select(
        F.substring("content", 1, HEADER_BYTES).alias("header")
    )
    part_sizes = (
        headers.mapInArrow(_read_headers, "part BIGINT, n BIGINT")
        .groupBy("part")
        .agg(F.sum("n").alias("n"))
    )
    # There is only one row per write task, so an unpartitioned window is safe.
    part_start = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        join_path(folder, "parts")
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids_crc32) for each document under `folder`, plus `ids` if `with_ids` is set.

    `start` is the document's token offset in the corpus. The checksum covers its ids as little-endian 32-bit integers.
    """
    ship_package_to_executors(spark)
    schema = (
        "part BIGINT, doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    )
    documents = _read_shard_files(spark, folder).mapInArrow(
        partial(_unpack_shards, with_ids=with_ids),
        f"{schema}, ids ARRAY<BIGINT>" if with_ids else schema,
    )
    part_offsets = spark.read.schema(_PARTS_SCHEMA).parquet(join_path(folder, "parts"))
    joined_df = documents.join(part_offsets, "part").withColumn(
        "start", F.col("start") + F.col("part_start")
    )
    return joined_df.drop("part", "part_start")


def _respects_word_boundaries(tokenizer_json: str) -> bool:
    """Return whether the tokenizer splits only on the byte-level regex, so no token crosses `_word_starts`."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type", "BPE") == "BPE"
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(_is_word_local_token, config["added_tokens"]))
    )


def _is_word_local_token(added_token: dict) -> bool:
    """Return whether an added token is context-independent, not purely alphabetic, and has no spaces or newlines."""
    content = added_token["content"]
    is_context_sensitive = any(
        map(added_token.get, ("lstrip", "rstrip", "single_word"))
    )
    return (
        not is_context_sensitive
        and not content.isalpha()
        and set(content).isdisjoint(" \n")
    )


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary uses one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _to_byte_level_strings(words: pa.Array) -> list[str]:
    """Convert words to the byte-level alphabet: visible bytes map to themselves, the rest to U+0100 onwards."""
    code_points = np.arange(256, dtype="<u2")
    is_invisible = (
        (code_points <= 0x20)
        | (code_points >= 0x7F) & (code_points <= 0xA0)
        | (code_points == 0xAD)
    )
    code_points[is_invisible] = 0x100 + np.arange(is_invisible.sum())
    data, offsets = unpack_bytes(words)
    return (
        np.insert(code_points[data], offsets[1:], ord(" "))
        .tobytes()
        .decode("utf-16-le")
        .split()
    )


def _word_starts(data: np.ndarray, no_split_bytes: bytes) -> np.ndarray:
    """Return a mask of the bytes where the byte-level regex always starts a pre-token, regardless of wider context.

    These are a space next to a visible character, ASCII punctuation after a letter, and both sides of a newline
    between visible characters. Punctuation in `no_split_bytes` is excluded.
    """
    content = data.tobytes()

    def byte_mask(byte_values: Iterable[int]) -> np.ndarray:
        return np.frombuffer(
            content.translate(np.isin(np.arange(256), list(byte_values)).tobytes()),
            bool,
        )

    def shift_right(mask: np.ndarray) -> np.ndarray:
        return np.pad(mask, (1, 0))[:-1]

    is_visible = byte_mask(_VISIBLE_ASCII)
    is_lead = byte_mask(_LETTER_LEAD_BYTES)
    after_letter = shift_right(
        byte_mask(string.ascii_letters.encode())
        | shift_right(is_lead) & ~byte_mask("×÷".encode())
    )
    after_visible = after_letter | shift_right(is_visible)
    before_visible = np.pad(is_visible | is_lead, (0, 1))[1:]
    spaces = (data == ord(" ")) & (after_visible | before_visible)
    punctuation = (
        byte_mask(set(string.punctuation.encode()) - set(no_split_bytes)) & after_letter
    )
    newlines = (data == ord("\n")) & after_visible & before_visible
    return spaces | punctuation | newlines | shift_right(newlines)


def _pack_part(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    encoded_chunks = (
        (batch["doc_id"][row_slice], *encoder.value.encode(batch["text"][row_slice]))
        for batch in batches
        for row_slice in row_slices(batch["text"], min(SLICE_BYTES, shard_tokens))
    )
    tokens_written = 0
    while chunks := _take_tokens(encoded_chunks, shard_tokens):
        doc_ids, ids, sizes = zip(*chunks)
        ids = np.concatenate(ids)
        offsets = sizes_to_offsets(np.concatenate(sizes))
        content = pack_shard(
            pa.concat_arrays(doc_ids),
            ids,
            offsets,
            TaskContext.get().partitionId(),
            tokens_written,
        )
        yield pa.record_batch({"content": [content]})
        tokens_written += len(ids)


def _take_tokens(encoded_chunks: Iterator[tuple], tokens_needed: int) -> list[tuple]:
    """Take (doc_ids, ids, sizes) chunks until they total at least `tokens_needed` tokens or the input is exhausted."""
    chunks = []
    while tokens_needed > 0 and (chunk := next(encoded_chunks, None)):
        chunks.append(chunk)
        tokens_needed -= len(chunk[1])
    return chunks


def _read_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(join_path(folder, "shards"))
        .filter("length > 0")
        .select("content")
    )


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = [
            ShardHeader.from_buffer(header) for header in batch["header"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(
            [{"part": header.part, "n": header.n_tokens} for header in headers]
        )


def _unpack_shards(
    batches: Iterator[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for content in chain.from_iterable(batch["content"] for batch in batches):
        shard = TokenShard(content.as_buffer())
        ids, offsets = shard.ids.astype("<u4"), shard.offsets()
        columns = {
            "part": np.full(len(shard), shard.header.part),
            "doc_id": shard.doc_ids(),
            "start": shard.header.start_in_part + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
            ],
        }
        yield pa.record_batch(
            columns
            | ({"ids": pack_lists(ids.astype(np.int64), offsets)} if with_ids else {})
        )
