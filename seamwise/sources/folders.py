"""Read download folders into the `export_files` and `bundles` table schemas.

    root/
      42/                           a bundle; its id is derived from the folder name
        chunks.json                 its manifest, with paths that are absolute or relative to this folder
        data/chunks/chunk_00_2025-01-01_2025-03-16.csv
        data/chunks/reference_weekly.csv

If a folder name is a number or ends in `=number`, that number is the id; any other name is hashed. With
`one_bundle`, the root itself is the bundle folder and has id 0. Both tables get a `working_folder` column.
Empty files and files whose names start with an underscore or a dot are included.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamwise.filesystem import HadoopPath, join_path
from seamwise.named_files import list_files, with_content
from seamwise.options import MANIFEST_FILE, PROVENANCE_SUFFIX, REFERENCE_FILE
from seamwise.scratch import materialize
from seamwise.sources.tables import NOTES_TYPE

ROOT_BUNDLE_ID = 0

_CSV_PATTERN = r"(?i)\.csv\z"
_PACKED_MANIFEST_GLOB = "part-*.json"


def read_export_folder(
    spark: SparkSession, root: str, locale: str | None = None, one_bundle: bool = False
) -> DataFrame:
    """Read every CSV file under `root` as an `export_files` row.

    The locale for slash-separated dates comes from the provenance sidecar file, falling back to `locale`.
    `file_id` is a hash of path and content, so it is stable until the file changes.
    """
    files = _list_files(spark, root, one_bundle)
    sidecar_locale = F.nullif(
        F.regexp_extract(_text(), r"(?md)^- Locale: (\S+)$", 1), F.lit("")
    )
    locales = with_content(
        files.filter(F.col("path").endswith(PROVENANCE_SUFFIX)), root
    ).select(F.col("path").alias("sidecar"), sidecar_locale.alias("hl"))
    sidecar_path = F.regexp_replace("path", _CSV_PATTERN, PROVENANCE_SUFFIX)
    exports = files.filter(F.col("path").rlike(_CSV_PATTERN)).withColumn(
        "sidecar", sidecar_path
    )
    null_string = F.lit(None).cast("string")
    return with_content(exports.join(locales, "sidecar", "left"), root).select(
        F.xxhash64("bundle_name", "file_path", "content").alias("file_id"),
        _bundle_id(F.col("bundle_name")).alias("bundle_id"),
        "file_path",
        F.col("file_name").alias("original_name"),
        null_string.alias("source_url"),
        F.coalesce("hl", F.lit(locale)).alias("hl"),
        null_string.alias("fetch_method"),
        F.col("modified_at").alias("downloaded_at"),
        _text().alias("csv_text"),
        _working_folder(spark, root),
    )


def read_bundle_folder(
    spark: SparkSession,
    root: str,
    manifest_name: str = MANIFEST_FILE,
    reference_name: str = REFERENCE_FILE,
    one_bundle: bool = False,
) -> DataFrame:
    """Return a `bundles` row for every folder under `root` that contains a manifest or a reference export.

    Both are matched by file name at any depth. A JSON file directly in the root is treated as the manifest of the
    bundle with that name, so a flat folder of manifests also works. Packed manifests from planning are read too.
    """
    files = _list_files(spark, root, one_bundle)
    name = F.col("file_name")
    is_root_manifest = (
        (F.col("bundle_name") == "")
        & name.endswith(".json")
        & ~name.startswith("part-")
        & F.lit(not one_bundle)
    )
    bundle_name = F.when(
        is_root_manifest, F.regexp_replace(name, r"\.json\z", "")
    ).otherwise(F.col("bundle_name"))
    manifest_files = with_content(
        files.filter(is_root_manifest | (name == manifest_name)), root
    ).select(
        bundle_name.alias("bundle_name"),
        "file_path",
        _text().alias("text"),
        "modified_at",
    )
    if (
        not one_bundle
        and HadoopPath(
            spark, packed_glob := join_path(root, _PACKED_MANIFEST_GLOB)
        ).matches_any()
    ):
        packed_manifests = spark.read.json(
            packed_glob, schema="request_id STRING, manifest STRING", mode="FAILFAST"
        )
        manifest_files = manifest_files.union(
            packed_manifests.select("request_id", F.lit(""), "manifest", F.lit(None))
        )
    manifests = manifest_files.groupBy("bundle_name").agg(
        F.min_by("text", "file_path").alias("manifest_json"),
        F.min("modified_at").alias("planned_at"),
    )
    references = (
        files.filter(name == reference_name)
        .groupBy("bundle_name")
        .agg(
            F.min("file_path").alias("found_path"),
            F.min("modified_at").alias("fetched_at"),
        )
    )
    return manifests.join(references, "bundle_name", "full").select(
        _bundle_id(F.col("bundle_name")).alias("bundle_id"),
        "manifest_json",
        F.coalesce("found_path", F.lit(reference_name)).alias("reference_path"),
        F.least("planned_at", "fetched_at").alias("created_at"),
        F.lit(None).cast(NOTES_TYPE).alias("notes"),
        "bundle_name",
        _working_folder(spark, root),
    )


def _list_files(spark: SparkSession, root: str, one_bundle: bool) -> DataFrame:
    """Snapshot the file listing and add `bundle_name`, the bundle-relative `file_path` and `file_name`."""
    path_pattern = r"(?s)\A()(.*)" if one_bundle else r"(?s)\A(?:([^/]*)/)?(.*)"
    return materialize(list_files(spark, root)).withColumns(
        {
            "bundle_name": F.regexp_extract("path", path_pattern, 1),
            "file_path": F.regexp_extract("path", path_pattern, 2),
            "file_name": F.substring_index("path", "/", -1),
        }
    )


def _text() -> Column:
    return F.make_valid_utf8(F.col("content").cast("string"))


def _working_folder(spark: SparkSession, root: str) -> Column:
    subfolder = F.nullif(F.col("bundle_name"), F.lit(""))
    return F.concat_ws("/", F.lit(HadoopPath(spark, root).absolute()), subfolder).alias(
        "working_folder"
    )


def _bundle_id(name: Column) -> Column:
    parsed_id = F.regexp_extract(name, r"(?:\A|=)(0|-?[1-9][0-9]*)\z", 1).try_cast(
        "bigint"
    )
    return F.when(name == "", ROOT_BUNDLE_ID).otherwise(
        F.coalesce(parsed_id, F.xxhash64(name))
    )
