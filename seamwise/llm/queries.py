"""Named queries that apply the corpus operators to a directory of tables.

Queries that read documents or pages call `limit_arrow_batches` on the session.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamwise.llm.decontamination import find_leaks, split_items
from seamwise.llm.jaccard_join import jaccard_components
from seamwise.llm.licenses import scan_licenses
from seamwise.llm.main_text import extract_main_text, train_block_labeller
from seamwise.llm.personal_data import HIGH_CONFIDENCE_RECOGNIZERS, find_personal_data
from seamwise.llm.pieces import compile_piece_model, encode_pieces
from seamwise.llm.pivot_search import PivotIndex, quantize
from seamwise.llm.quality import MIN_SCORE, score_quality, train_quality_model
from seamwise.llm.tables import read_corpus_table, get_tokenizer_path
from seamwise.llm.token_files import TextEncoder, read_token_files, write_token_files
from seamwise.llm.workers import limit_arrow_batches
from seamwise.scratch import scratch_folder

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the leaked items and the question and answer overlap."""
    items = split_items(read_corpus_table(spark, data_dir, "benchmark"))
    leaks = F.transform(
        "leaks", lambda leak: F.concat_ws(":", leak["item_id"], leak["verdict"])
    )
    max_scores = [
        F.coalesce(F.array_max(f"leaks.{name}"), F.lit(0.0)).alias(name)
        for name in ("bm25_share", "question_overlap", "answer_overlap")
    ]
    return find_leaks(_texts(spark, data_dir), items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        _array_size(F.col("leaks")).alias("n_items"),
        *max_scores,
        F.array_join(leaks, ",").alias("leaked_items"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document. The base metrics cover plain phrase matches only."""
    matches = F.col("license_scan.matches")
    phrase_matches = F.filter(matches, lambda match: match["form"] == "phrase")

    def format_labels(license_matches: Column) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(license_matches["label"])), ","
        )

    return scan_licenses(_texts(spark, data_dir)).select(
        "doc_id",
        "license_scan.n_words",
        _array_size(phrase_matches).alias("n_base"),
        F.array_min(phrase_matches["start_word"]).alias("first_word"),
        F.array_max(phrase_matches["start_word"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["confidence"]), F.lit(0.0)).alias("score"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest for the high-confidence kinds."""
    kinds = [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter(
            "personal_data", lambda span: span["kind"].isin(*selected_kinds)
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(_texts(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("personal_data")).alias("spans"),
        F.coalesce(F.array_max("personal_data.score"), F.lit(0.0)).alias("top_score"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary token files, then read back each document's location and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        _texts(spark, data_dir),
        output_dir,
        TextEncoder(get_tokenizer_path(BYTE_TOKENIZER_FILE), end_id=0),
    )
    return read_token_files(spark, output_dir, with_ids=False)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, ranked by inner product after quantization."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return PivotIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of the 25% holdout set."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    documents = _texts(spark, data_dir)
    model = train_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = F.col("quality_score")
    return score_quality(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= MIN_SCORE).cast("int").alias("predicted"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of exact and near duplicates, and its number of direct matches."""
    return jaccard_components(_texts(spark, data_dir))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate and markup."""
    limit_arrow_batches(spark)
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = encode_pieces(
        _texts(spark, data_dir),
        compile_piece_model(get_tokenizer_path(PIECE_MODEL_FILE)),
    )
    return encoded.select(
        "doc_id", _array_size(F.col("ids")).alias("n_tokens"), "round_trips", "ids"
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batches(spark)
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(values: Column) -> Column:
    return F.size(values).cast("bigint")
