"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, PII redaction and tokenization.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the input table
directory. All stages except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamwise.llm.decontamination import drop_contaminated, split_items
from seamwise.llm.jaccard_join import drop_near_duplicates
from seamwise.llm.personal_data import redact_personal_data
from seamwise.llm.pieces import compile_piece_model, encode_pieces
from seamwise.llm.quality import drop_low_quality, train_quality_model
from seamwise.llm.queries import PIECE_MODEL_FILE
from seamwise.llm.tables import read_corpus_table, get_tokenizer_path
from seamwise.llm.workers import limit_arrow_batches
from seamwise.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the `labels` table.

    Null text is scored as an empty string, and duplicate rows get the same prediction.
    If there are no usable labels, all rows are kept.
    """
    limit_arrow_batches(spark)
    return drop_low_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest doc_id per group.

    Rows with no words or a null doc_id are not grouped and are always kept.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the `benchmark` table. Rows with null or empty text are kept."""
    limit_arrow_batches(spark)
    return drop_contaminated(
        docs, split_items(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. All rows are kept, and null text stays null."""
    limit_arrow_batches(spark)
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, adding or replacing `ids`, `round_trips` and `n_tokens`.

    All rows are kept, and null text produces no token IDs.
    """
    limit_arrow_batches(spark)
    encoded = encode_pieces(
        docs, compile_piece_model(get_tokenizer_path(PIECE_MODEL_FILE))
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
