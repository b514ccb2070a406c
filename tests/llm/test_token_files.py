import math
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seamwise.llm import word_cache
from seamwise.llm.elias_fano import EliasFano
from seamwise.llm.tables import get_tokenizer_path
from seamwise.llm.token_files import TextEncoder, read_token_files, write_token_files
from seamwise.llm.token_shards import TokenShard
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_prose, table


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_tokenizer_path("byte_bpe_50k.json"), end_id=0)


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)).map(sorted))
@settings(deadline=None, database=None)
def test_elias_fano_round_trips_sorted_integers(numbers):
    deserialized = EliasFano.from_buffer(b"x" + EliasFano.encode(numbers).to_bytes(), 1)
    assert deserialized.take(range(len(numbers))).tolist() == numbers


def test_elias_fano_has_near_optimal_size_and_supports_random_access():
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 2000, 50_000)
    sizes[777] = 20_000_000
    offsets = np.cumsum(sizes)
    encoded = EliasFano.encode(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < 2.3 + math.log2(
        offsets[-1] / len(offsets)
    )
    indices = rng.permutation(len(offsets))
    assert (encoded.take(indices) == offsets[indices]).all()
    with pytest.raises(IndexError):
        encoded.take([len(offsets)])
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize(
    "name, as_text",
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(name, as_text, monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_WORDS", 100)
    rng = Random(5)
    fragments = [
        *"    \n\t  \x85\x1c'sé日1.,;:!?Z×÷Ж<|$-",
        "the",
        " Seam",
        "'ll",
        "<|endoftext|>",
    ]
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = as_text
    encoder = TextEncoder(get_tokenizer_path(name), 70_000, as_text)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(1000)
        ]
        expected = [
            [*encoded.ids, 70_000]
            for encoded in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        ids, sizes = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(sizes)[:-1])
        ] == expected


def test_encoder_matches_reference_for_all_code_points_through_cyrillic(encoder):
    texts = [
        f"{char} a{char}b {char}{char}, é{char}\n{char}'s a'{char}\n\n{char}"
        for char in map(chr, range(0x530))
    ]
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for text in texts
    ]
    ids, sizes = encoder.encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(sizes)[:-1])
    ] == expected


def test_token_files_contain_all_documents_in_id_order(spark, encoder, tmp_path):
    rng = Random(6)
    records = [
        (rng.randrange(-500, 500), random_prose(rng, rng.randrange(200)))
        for _ in range(300)
    ]
    records += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (-(2**63), "least"),
        (2**63 - 1, random_prose(rng, 50_000)),
    ]
    records += [(7, "again")] * 3
    docs_df = table(
        spark,
        [(*record, 1) for record in records],
        "doc_id BIGINT, text STRING, start INT",
    )
    write_token_files(docs_df, str(tmp_path), encoder, shard_tokens=3000)
    actual = rows(
        read_token_files(spark, str(tmp_path)),
        "start",
        "n_tokens",
        "doc_id",
        "ids",
        "ids_crc32",
    )

    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = [
        (
            doc_id,
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
        )
        for doc_id, text in records
    ]
    starts, sizes, doc_ids, ids, checksums = map(list, zip(*actual))
    assert sorted(zip(doc_ids, ids), key=str) == sorted(expected, key=str)
    assert doc_ids == [None, *sorted(doc_ids[1:])]
    assert sizes == list(map(len, ids)) and starts == [0, *np.cumsum(sizes)[:-1]]
    assert checksums == [
        zlib.crc32(np.array(token_ids, "<u4").tobytes()) for token_ids in ids
    ]

    shards = [
        TokenShard(np.memmap(path, mode="r"))
        for path in sorted((tmp_path / "shards").glob("part-*"))
    ]
    assert len(shards) > 8
    assert [
        shard[index].tolist() for shard in shards for index in range(len(shard))
    ] == ids


def test_empty_table_yields_no_documents(spark, encoder, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []
