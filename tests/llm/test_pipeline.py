from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from seamwise.llm.queries import PIECE_MODEL_FILE
from seamwise.llm.tables import SCHEMAS, get_tokenizer_path
from tests.comparing import rows
from tests.llm.corpus import random_prose, table, words


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, list[str]]:
    rng = Random(23)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = random_prose(rng, 30)
    texts = [random_prose(rng, 150) for _ in range(200)] + [
        " | ".join(words(rng, 80)) for _ in range(60)
    ]
    # The email address is synthetic test data.
    texts[5] += " write to ann@example.org"
    texts += [
        texts[0],
        f"{texts[1]} more",
        f"{random_prose(rng, 100)} {benchmark_text}",
    ]
    tables = {
        "documents": [
            (doc_id, text, "en", None, len(text)) for doc_id, text in enumerate(texts)
        ],
        "labels": [(doc_id, int(doc_id < 200), 0) for doc_id in range(20, 250)],
        "benchmark": [(0, benchmark_text)],
    }
    for name, records in tables.items():
        table(spark, records, SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir), texts


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, corpus):
    corpus_dir, texts = corpus
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL_FILE)
    )
    clean_texts = [text.replace("ann@example.org", "<EMAIL>") for text in texts[:200]]
    actual = rows(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "text", "n_chars", "ids"
    )
    assert actual == [
        (doc_id, text, len(text), reference_tokenizer.encode(text))
        for doc_id, text in enumerate(clean_texts)
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_input_schema_on_empty_table(spark, corpus, name, stage):
    docs_df = table(spark, [], SCHEMAS["documents"]).withColumn("document", F.lit(1))
    result_df = stage(spark, docs_df, corpus[0])
    assert (
        result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
        and result_df.collect() == []
    )
    assert (
        len(result_df.columns) == len(docs_df.columns)
        or name == corpus_pipeline.STAGES[-1][0]
    )


def test_all_null_rows_pass_through_later_stages(spark, corpus):
    docs_df = table(spark, [(None,) * 5] * 2, SCHEMAS["documents"])
    for _, stage in corpus_pipeline.STAGES[2:]:
        docs_df = stage(spark, docs_df, corpus[0])
    assert rows(docs_df) == [(*(None,) * 5, [], True, 0)] * 2
