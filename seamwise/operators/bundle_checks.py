"""Checks that reconcile a bundle's manifest with its downloaded files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamwise.functions.paths import resolve_path
from seamwise.functions.text import first_matching_label
from seamwise.keys import BUNDLE_FILE_KEY
from seamwise.operators.file_checks import current_exports
from seamwise.sources.exports import download_order
from seamwise.sources.manifests import (
    listed_files,
    manifest_entries,
    resolve_required_files,
)


def missing_files(bundles: DataFrame, files: DataFrame) -> DataFrame:
    """Return the files from `resolve_required_files` that were never downloaded.

    `only_first_arrived` flags bundles with only the first of several chunks, which suggests that the browser
    blocked multiple downloads.
    """
    arrived = (
        files.select(*BUNDLE_FILE_KEY).distinct().withColumn("has_arrived", F.lit(True))
    )
    max_arrived_idx = F.max(F.when(F.col("has_arrived"), F.col("chunk_idx"))).over(
        Window.partitionBy("bundle_id")
    )
    return (
        resolve_required_files(bundles)
        .join(arrived, BUNDLE_FILE_KEY, "left")
        .withColumn(
            "only_first_arrived",
            max_arrived_idx.eqNullSafe(0) & (F.col("n_entries") > 1),
        )
        .filter("has_arrived IS NULL")
        .drop("has_arrived", "n_entries")
    )


def resolve_paths(bundles: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve each entry and reference to an absolute path and join the latest download that resolves to it.

    Rows read from the tables have no `working_folder`, so it defaults to `/bundles/ID`.
    """

    def with_resolved_path(df: DataFrame) -> DataFrame:
        default_folder = F.concat_ws("/", F.lit("/bundles"), "bundle_id")
        folder = (
            F.col("working_folder")
            if "working_folder" in df.columns
            else default_folder
        )
        return df.withColumn("resolved_path", resolve_path(F.col("file_path"), folder))

    path_key = ["bundle_id", "resolved_path"]
    latest_files = (
        with_resolved_path(files)
        .groupBy(*path_key)
        .agg(F.max(download_order())["file_id"].alias("file_id"))
    )
    joined = with_resolved_path(listed_files(bundles)).join(
        latest_files, path_key, "left"
    )
    return joined.select(
        "bundle_id", "chunk_idx", "file_path", "resolved_path", "file_id"
    )


def verify_chunk_windows(bundles: DataFrame, files: DataFrame) -> DataFrame:
    """Check that each manifest entry's file contains daily data for exactly the entry's window."""
    first, last, start, end = (
        F.col(name) for name in ("first_date", "last_date", "start_date", "end_date")
    )
    verdict = first_matching_label(
        {
            "missing": F.col("file_id").isNull(),
            "unreadable": first.isNull(),
            "weekly": F.col("resolution") == "weekly",
            "no_window": start.isNull() | end.isNull(),
            "wrong_window": (first < start) | (last > end),
            "partial": (first > start) | (last < end),
        },
        otherwise="ok",
    )
    coverage = current_exports(files).select(
        *BUNDLE_FILE_KEY, "file_id", first, last, "resolution"
    )
    return (
        manifest_entries(bundles)
        .join(coverage, BUNDLE_FILE_KEY, "left")
        .select(
            "bundle_id", "chunk_idx", "file_id", first, last, verdict.alias("verdict")
        )
    )


def match_unlisted_downloads(bundles: DataFrame, files: DataFrame) -> DataFrame:
    """Match each entry that has no file to the latest unlisted daily export with the same bundle and window.

    Only unlisted files are parsed, and they are aggregated to one row per window before the join.
    """
    window_key = ["bundle_id", "start_date", "end_date"]
    unlisted = files.join(
        resolve_required_files(bundles).select(*BUNDLE_FILE_KEY),
        BUNDLE_FILE_KEY,
        "left_anti",
    )
    candidates = (
        current_exports(unlisted)
        .filter("resolution != 'weekly'")
        .withColumnsRenamed({"first_date": "start_date", "last_date": "end_date"})
        .groupBy(*window_key)
        .agg(
            F.count("*").alias("n_candidates"),
            F.max_by(F.struct("file_id", "file_path"), download_order()).alias("stray"),
        )
    )
    unmatched_entries = manifest_entries(bundles).join(
        files.select(*BUNDLE_FILE_KEY).distinct(), BUNDLE_FILE_KEY, "left_anti"
    )
    return unmatched_entries.join(candidates, window_key, "left").select(
        "bundle_id",
        "chunk_idx",
        F.col("file_path").alias("wanted_path"),
        F.zeroifnull("n_candidates").alias("n_candidates"),
        F.col("stray.file_id").alias("stray_file_id"),
        F.col("stray.file_path").alias("stray_path"),
    )


def get_arrivals(exports: DataFrame) -> DataFrame:
    """Return the path, download time and `is_usable` flag of each parsed export."""
    return exports.select(
        *BUNDLE_FILE_KEY,
        "file_id",
        "downloaded_at",
        F.col("fault").isNull().alias("is_usable")
    )


def bundle_readiness(bundles: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Count the paths each bundle requires for stitching, and how many have arrived and are usable.

    `arrivals` must contain only the latest download for each path.
    """
    return (
        resolve_required_files(bundles)
        .filter("n_entries > 0")
        .select(*BUNDLE_FILE_KEY)
        .distinct()
        .join(arrivals, BUNDLE_FILE_KEY, "left")
        .groupBy("bundle_id")
        .agg(
            F.count("*").alias("n_needed"),
            F.count("file_id").alias("n_arrived"),
            F.count_if("is_usable").alias("n_usable"),
        )
        .withColumn("is_ready", F.col("n_usable") == F.col("n_needed"))
    )
