"""Schemas and a Parquet reader for the corpus tables, and path lookup for tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from seamwise.filesystem import join_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    # Human-annotated labels (0 or 1) for a subset of the documents.
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    # Evaluation items that must be excluded from training data.
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `data_dir/name.parquet`, widening narrower numeric types to match its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
