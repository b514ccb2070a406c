"""Test the named queries against simple reference implementations on the shared tables."""

import html
import math
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seamwise.llm import queries
from seamwise.llm.tables import get_tokenizer_path
from tests.comparing import rows
from tests.llm import test_jaccard_join, test_personal_data, test_pivot_search


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return read(data_dir, "documents", "doc_id", "text")


def read(data_dir: str, table_name: str, key_column: str, value_column: str) -> dict:
    columns = (
        pq.read_table(f"{data_dir}/{table_name}.parquet")
        .sort_by(key_column)
        .to_pydict()
    )
    return dict(zip(columns[key_column], columns[value_column]))


def tokenize(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def test_benchmark_leaks(spark, data_dir, texts):
    benchmark_items = [
        " ".join(tokenize(text))
        for text in read(data_dir, "benchmark", "item_id", "text").values()
    ]
    normalized_texts = {
        doc_id: " ".join(tokenize(text)) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, sum(item in text for item in benchmark_items))
        for doc_id, text in normalized_texts.items()
    ]
    assert (
        rows(queries.benchmark_leaks(spark, data_dir), "doc_id", "n_items") == expected
    )
    assert any(n_items for _, n_items in expected)


def test_license_scan(spark, data_dir, texts):
    phrases = {
        "mit": "under the mit license",
        "apache-2": "apache license version 2",
        "cc-by-nc": "cc by nc",
    }
    actual = rows(queries.license_scan(spark, data_dir))
    for (doc_id, text), row in zip(texts.items(), actual, strict=True):
        words = tokenize(text)
        ngrams = [" ".join([*words[pos : pos + 4], ""]) for pos in range(len(words))]
        matches = {
            pos: label
            for label in phrases
            for pos, ngram in enumerate(ngrams)
            if ngram.startswith(f"{phrases[label]} ")
        }
        labels = ",".join(sorted(set(matches.values())))
        assert row[:6] == (
            doc_id,
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )
        assert set(matches.values()) <= set(row[6].split(",")) and (row[7] > 0) == bool(
            row[6]
        )
    assert any("gpl-3" in row[6] for row in actual)


def test_personal_data_spans(spark, data_dir, texts):
    result_df = queries.personal_data_spans(spark, data_dir)
    actual = rows(result_df.selectExpr("*", "base_sha256 = sha2(spans, 256)"))
    for (doc_id, text), row in zip(texts.items(), actual, strict=True):
        spans = test_personal_data.reference_spans(text)
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in test_personal_data.REFERENCE_PATTERNS
        ]
        assert row[:5] == (doc_id, *counts) and row[-1]
        assert row[6] == ",".join(":".join(map(str, span)) for span in spans)


def test_token_file_index(spark, data_dir, texts):
    reference_tokenizer = Tokenizer.from_file(
        get_tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    )
    expected = []
    start = 0
    for doc_id, encoded in zip(
        texts,
        reference_tokenizer.encode_batch(
            list(texts.values()), add_special_tokens=False
        ),
    ):
        ids = np.array([*encoded.ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert rows(queries.token_file_index(spark, data_dir)) == expected


def test_nearest_vectors(spark, data_dir):
    embeddings = read(data_dir, "embeddings", "vec_id", "embedding")
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding in embeddings.items()
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0
    }
    assert rows(
        queries.nearest_vectors(spark, data_dir)
    ) == test_pivot_search.brute_force_knn(vectors, query_vectors, 5)


def test_quality_scores(spark, data_dir, texts):
    labels = read(data_dir, "labels", "doc_id", "quality")
    actual = rows(queries.quality_scores(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in texts
    ]
    assert all(predicted == (score >= 0.7) for *_, score, predicted in actual)
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in actual
        if held_out and doc_id in labels
    ]
    assert np.mean(is_correct) > 0.95


def test_near_duplicate_components(spark, data_dir, texts):
    actual = rows(queries.near_duplicate_components(spark, data_dir))
    assert sorted(actual, key=str) == test_jaccard_join.brute_force_clusters(
        list(texts.items())
    )


def test_page_main_text(spark, data_dir):
    pages = read(data_dir, "pages", "page_id", "html")
    articles = {
        page_id: re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        for page_id, page in pages.items()
    }
    expected = {
        page_id: " ".join(html.unescape(re.sub("<[^>]*>", " ", text)).split())
        for page_id, text in articles.items()
    }
    actual = rows(queries.page_main_text(spark, data_dir), "page_id", "text", "n_chars")
    assert actual == [(page_id, text, len(text)) for page_id, text in expected.items()]


def test_piece_ids(spark, data_dir, texts):
    encoded = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL_FILE)
    ).encode(list(texts.values()))
    assert rows(queries.piece_ids(spark, data_dir)) == [
        (doc_id, len(ids), True, ids) for doc_id, ids in zip(texts, encoded)
    ]
