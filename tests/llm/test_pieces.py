from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from seamwise.llm.pieces import compile_piece_model, decode_pieces, encode_pieces
from seamwise.llm.tables import get_tokenizer_path
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_prose, table


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path("piece_bpe_32k.model")


def edge_case_texts(reference: SentencePieceProcessor) -> list[str]:
    rng = Random(19)
    pieces = [
        reference.id_to_piece(i).replace("▁", " ")
        for i in range(reference.vocab_size())
    ]
    symbols = [*"      ▁\n\t\x00aaeen=-*.1é日😀𐀀́", "<s>", "<0x41>"]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(12)))
        for parts in (pieces, pieces[:900], symbols) * 1000
    ]
    return texts + [char * length for char in " a=" for length in range(70)]


def test_encode_and_decode_match_sentencepiece(path):
    reference = SentencePieceProcessor(model_file=path)
    tokenizer = compile_piece_model(path)
    texts = edge_case_texts(reference)
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert tokenizer.decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]
    rng = Random(20)
    random_ids = [
        [1, *rng.choices(range(3, 600), k=rng.randrange(6)), rng.choice([0, 2])]
        for _ in range(2000)
    ]
    assert tokenizer.decode(pa.array(random_ids)).to_pylist() == reference.decode(
        random_ids
    )


@pytest.mark.parametrize(
    "unigram, prefix, collapse, fallback",
    [
        (True, True, True, True),
        (False, False, True, False),
        (True, False, False, False),
    ],
)
def test_matches_sentencepiece_across_model_settings(
    path, tmp_path, unigram, prefix, collapse, fallback
):
    model = model_format.ModelProto.FromString(Path(path).read_bytes())
    rng = Random(21)
    del model.pieces[1500:28705]
    if unigram:
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece in model.pieces[259:]:
            piece.score = -rng.randrange(2000, 12_000) / 1024
    if not fallback:
        del model.pieces[3:259]
    model.trainer_spec.byte_fallback = fallback
    (
        model.normalizer_spec.add_dummy_prefix,
        model.normalizer_spec.remove_extra_whitespaces,
    ) = (prefix, collapse)
    (model_path := tmp_path / "changed.model").write_bytes(model.SerializeToString())
    reference = SentencePieceProcessor(model_file=str(model_path))
    tokenizer = compile_piece_model(str(model_path))
    texts = edge_case_texts(reference)
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize(
    "rules, prefix, collapse",
    [("nmt_nfkc", True, True), ("nmt_nfkc_cf", True, False), ("nfkc", False, False)],
)
def test_normalization_matches_sentencepiece(path, tmp_path, rules, prefix, collapse):
    model = model_format.ModelProto.FromString(Path(path).read_bytes())
    rules_model = model_format.ModelProto.FromString(
        SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    )
    del model.pieces[1500:28705]
    model.normalizer_spec.precompiled_charsmap = (
        rules_model.normalizer_spec.precompiled_charsmap
    )
    (
        model.normalizer_spec.add_dummy_prefix,
        model.normalizer_spec.remove_extra_whitespaces,
    ) = (prefix, collapse)
    (model_path := tmp_path / "mapped.model").write_bytes(model.SerializeToString())
    reference = SentencePieceProcessor(model_file=str(model_path))
    tokenizer = compile_piece_model(str(model_path))

    rng = Random(23)
    chars = "  ▁\t\n\x00\x01\xa0​　aeEßＡﬁ㈱¨ﷺｶﾞ̣́̂̈́각"
    texts = ["".join(rng.choices(chars, k=rng.randrange(8))) for _ in range(5000)]
    texts += [
        "".join(map(chr, range(start, start + 64))) for start in range(0, 0xD800, 64)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference.encode(texts)
    assert tokenizer.decode(tokenizer.encode(pa.array(["ﬁancé"]))).to_pylist() == [
        "fiancé"
    ]
    assert tokenizer.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_rejects_model_with_user_defined_pieces_or_denormalization_rules(
    path, tmp_path
):
    model = model_format.ModelProto.FromString(Path(path).read_bytes())
    model.denormalizer_spec.precompiled_charsmap = b"any"
    model.pieces[-1].type = model.pieces[-1].USER_DEFINED
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="rules for decoding or user-defined"):
        compile_piece_model(str(tmp_path / "other.model"))


def test_edge_case_rows_round_trip(spark, path):
    reference = SentencePieceProcessor(model_file=path)
    tokenizer = compile_piece_model(path)
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "a▁b",
        random_prose(Random(22), 100_000),
    ]
    documents_df = table(spark, enumerate(texts)).selectExpr("*", "'mine' AS ids")
    decoded_df = decode_pieces(encode_pieces(documents_df, tokenizer), tokenizer)
    actual = rows(decoded_df, "doc_id", "ids", "round_trips", "text")
    inputs = enumerate(text or "" for text in texts)
    assert actual == [
        (i, reference.encode(text), "▁" not in text, text.replace("▁", " "))
        for i, text in inputs
    ]
    assert encode_pieces(documents_df.limit(0), tokenizer).collect() == []
    assert tokenizer.encode(pa.array(["", ""])).to_pylist() == [[], []]

    edge_cases_df = table(
        spark,
        [(0, None), (1, []), (2, [None]), (3, [10**6])],
        "doc_id BIGINT, ids ARRAY<INT>",
    )
    assert rows(decode_pieces(edge_cases_df, tokenizer), "doc_id", "text") == [
        (0, ""),
        (1, ""),
        (2, " ⁇ "),
        (3, " ⁇ "),
    ]
