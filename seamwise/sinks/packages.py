"""Package each stitched bundle as a portable, self-describing folder with the inputs needed to restitch it.

    packages/bundle_id=42/
      chunks.json
      data/chunks/chunk_00_2025-01-01_2025-03-16.csv
      reference_weekly.csv
      daily_stitched.csv
      quality.json

Every CSV file has a provenance sidecar file.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamwise.filesystem import join_path
from seamwise.functions.text import first_matching_label
from seamwise.named_files import list_files, with_content, write_files
from seamwise.options import (
    DEFAULT_CHUNK_FOLDER,
    MANIFEST_FILE,
    PROVENANCE_SUFFIX,
    QUALITY_FILE,
    REFERENCE_FILE,
    SERIES_FILE,
)
from seamwise.sinks.documents import json_text, extract_key_from_path, keyed_path
from seamwise.sinks.markdown import bundle_markdown, file_markdown
from seamwise.sinks.quality_json import quality_documents
from seamwise.sinks.tables import replacing
from seamwise.sources.manifests import REFERENCE_IDX

SUBFOLDER = "packages"


def write_packages(
    exports: DataFrame, provenance: DataFrame, csv_documents: DataFrame, folder: str
) -> None:
    """Write one package per bundle to `folder/packages`, replacing any existing output.

    `exports` holds the `file_provenance`, `chunk_idx` and `csv_text` of every file the bundles need.
    `provenance` holds their `bundle_provenance` records, and `csv_documents` holds their series.
    """

    def to_manifest_entry(chunk: Column) -> Column:
        field_mapping = {
            "index": "chunk_idx",
            "start": "chunk_first",
            "end": "chunk_last",
            "url": "source_url",
        }
        name = _chunk_name(
            chunk["chunk_idx"], chunk["chunk_first"], chunk["chunk_last"]
        )
        return F.struct(
            *(chunk[field].alias(key) for key, field in field_mapping.items()),
            name.alias("filename"),
        )

    def to_file_rows(rows: DataFrame, *names_and_contents: Column | str) -> DataFrame:
        files = rows.select(
            "bundle_id",
            F.explode(F.create_map(*names_and_contents)).alias("name", "content"),
        )
        return files.select(keyed_path("bundle_id", F.col("name")), "content")

    chunk_name = _chunk_name(
        F.col("chunk_idx"), F.col("first_date"), F.col("last_date")
    )
    export_name = F.when(F.col("chunk_idx") == REFERENCE_IDX, REFERENCE_FILE).otherwise(
        chunk_name
    )
    manifest = json_text(F.transform("chunks", to_manifest_entry))
    outputs = [
        to_file_rows(
            exports,
            export_name,
            "csv_text",
            _sidecar_name(export_name),
            file_markdown(),
        ),
        to_file_rows(
            provenance,
            F.lit(MANIFEST_FILE),
            manifest,
            _sidecar_name(F.lit(SERIES_FILE)),
            bundle_markdown(),
        ),
        to_file_rows(csv_documents, F.lit(SERIES_FILE), "csv"),
        to_file_rows(quality_documents(provenance), F.lit(QUALITY_FILE), "report"),
    ]
    with replacing(provenance.sparkSession, folder, SUBFOLDER) as path:
        write_files(reduce(DataFrame.union, outputs), path)


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per package file, with metadata derived only from the files themselves.

    Copied downloads have a `sha256` checksum and the `source_file_id` from their provenance sidecar.
    `n_records` is the number of entries in a manifest or data rows in a series.
    """
    root = join_path(folder, SUBFOLDER)
    name = F.col("file_name")
    kind = F.col("kind")
    text = F.col("content").cast("string")
    names_by_kind = {
        "manifest": MANIFEST_FILE,
        "reference": REFERENCE_FILE,
        "series": SERIES_FILE,
        "quality": QUALITY_FILE,
    }
    kind_rules = {
        label: name == expected for label, expected in names_by_kind.items()
    } | {"provenance": name.endswith(PROVENANCE_SUFFIX)}
    files = (
        list_files(spark, root)
        .select(
            "path",
            extract_key_from_path().alias("bundle_id"),
            F.regexp_replace("path", r"\A[^/]*/", "").alias("file_name"),
        )
        .withColumn("kind", first_matching_label(kind_rules, "chunk"))
    )
    file_id = F.regexp_extract(text, r"(?md)^- File id: (\S+)$", 1).try_cast("bigint")
    source_ids = with_content(files.filter(kind == "provenance"), root).select(
        F.col("path").alias("sidecar"), file_id.alias("recorded_id")
    )
    n_lines = F.regexp_count(text, F.lit("\n")) - 1
    n_records = F.when(kind == "manifest", F.json_array_length(text)).when(
        kind == "series", n_lines
    )
    is_copy = kind.isin("chunk", "reference")
    metadata_cols = {
        "sha256": F.when(is_copy, F.sha2("content", 256)),
        "n_records": n_records.cast("bigint"),
    }
    file_metadata = with_content(files, root).withColumns(
        {**metadata_cols, "sidecar": _sidecar_name(F.col("path"))}
    )
    return file_metadata.join(source_ids.hint("merge"), "sidecar", "left").select(
        "bundle_id",
        name,
        kind,
        F.when(is_copy, F.col("recorded_id")).alias("source_file_id"),
        *metadata_cols,
    )


def _chunk_name(chunk_idx: Column, first_date: Column, last_date: Column) -> Column:
    pattern = f"{DEFAULT_CHUNK_FOLDER}/chunk_%02d_%s_%s.csv"
    return F.format_string(
        pattern, chunk_idx, first_date.cast("string"), last_date.cast("string")
    )


def _sidecar_name(csv_name: Column) -> Column:
    return F.regexp_replace(csv_name, r"\.csv\z", PROVENANCE_SUFFIX)
