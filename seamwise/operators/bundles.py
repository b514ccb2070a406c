"""Operators for bundles: working folders containing a manifest, its chunk exports and a full-range reference.

A valid bundle is stitched like any other dataset, using its `bundle_id` as the `dataset_id`. Only required files
are processed, so the manifest bounds the work per bundle regardless of how many other files the folder contains.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamwise.functions.arrays import has_repeats
from seamwise.functions.text import first_matching_label
from seamwise.keys import BUNDLE_FILE_KEY, SERIES_KEY
from seamwise.operators.file_checks import with_profile
from seamwise.sources.exports import (
    current_files,
    export_values,
    line_value,
    parse_exports,
)
from seamwise.sources.manifests import REFERENCE_IDX, resolve_required_files


def bundle_exports(bundles: DataFrame, files: DataFrame) -> DataFrame:
    """Parse the latest download of each required file, for bundles that have a manifest.

    `file_id` is null for files that were never downloaded.
    """
    required_files = resolve_required_files(bundles.filter("manifest_json IS NOT NULL"))
    return _with_exports(
        required_files.select(*BUNDLE_FILE_KEY, "n_entries", "chunk_idx"), files
    )


def single_exports(bundles: DataFrame, files: DataFrame) -> DataFrame:
    """Parse and profile the latest download for each single-file bundle, which needs no stitching."""
    required_files = bundles.filter("manifest_json IS NULL").select(
        "bundle_id", F.col("reference_path").alias("file_path")
    )
    return with_profile(_with_exports(required_files, files))


def single_series(exports: DataFrame) -> DataFrame:
    """Return the unscaled values of `single_exports`, averaging duplicates of the same term and date."""
    return (
        export_values(exports, "bundle_id", "resolution", "file_id")
        .groupBy("bundle_id", "term", "obs_date", "resolution", "file_id")
        .agg(F.avg("index_value").alias("index_value"))
        .select("bundle_id", "term", "obs_date", "index_value", "resolution", "file_id")
    )


def failed_single_exports(exports: DataFrame) -> DataFrame:
    """Return the `single_exports` that produce no values, with the failure reason."""
    reason = F.when(F.col("file_id").isNull(), "missing").otherwise(F.col("fault"))
    return exports.filter("fault IS NOT NULL").select(
        *BUNDLE_FILE_KEY, "file_id", reason.alias("reason")
    )


def bundle_outcomes(exports: DataFrame) -> DataFrame:
    """Validate each bundle in `bundle_exports`, returning "ok" or its first error and lowest affected chunk index."""
    is_reference = F.col("chunk_idx") == REFERENCE_IDX
    bundle_window = Window.partitionBy("bundle_id")
    flagged = exports.select(
        "bundle_id",
        "chunk_idx",
        "n_entries",
        "terms",
        F.col("file_id").isNull().alias("is_missing"),
        F.col("fault").isNotNull().alias("is_unreadable"),
        (
            has_repeats(F.col("terms")) | has_repeats(F.col("dated_lines.obs_date"))
        ).alias("has_repeats"),
    ).withColumns(
        {
            "first_terms": F.max(F.when(F.col("chunk_idx") == 0, F.col("terms"))).over(
                bundle_window
            ),
            "reference_terms": F.max(F.when(is_reference, F.col("terms"))).over(
                bundle_window
            ),
        }
    )

    def min_chunk_idx(condition: Column) -> Column:
        return F.min(F.when(~is_reference & condition, F.col("chunk_idx")))

    chunk_errors = {
        "missing_chunk": min_chunk_idx(F.col("is_missing")),
        "unreadable_chunk": min_chunk_idx(F.col("is_unreadable")),
        "duplicate_cell": min_chunk_idx(F.col("has_repeats")),
        "missing_term": min_chunk_idx(
            F.size(F.array_except("first_terms", "terms")) > 0
        ),
    }
    outcome = first_matching_label(
        {
            "bad_manifest": F.max("n_entries").isNull(),
            "no_chunks": F.max("n_entries") == 0,
            **{code: chunk_idx.isNotNull() for code, chunk_idx in chunk_errors.items()},
            "missing_reference": F.bool_or(is_reference & F.col("is_missing")),
            "unreadable_reference": F.bool_or(is_reference & F.col("is_unreadable")),
            "no_shared_terms": min_chunk_idx(
                F.arrays_overlap("terms", "reference_terms")
            ).isNull(),
        },
        otherwise="ok",
    )
    return flagged.groupBy("bundle_id").agg(
        outcome.alias("outcome"), F.coalesce(*chunk_errors.values()).alias("chunk_idx")
    )


def filter_stitchable_exports(exports: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Filter `bundle_exports` to bundles that can be stitched. The result is the input to the operators below."""
    return exports.join(
        outcomes.filter("outcome = 'ok'").select("bundle_id"), "bundle_id", "left_semi"
    )


def chunk_exports(valid_exports: DataFrame) -> DataFrame:
    return valid_exports.filter(F.col("chunk_idx") != REFERENCE_IDX)


def reference_exports(valid_exports: DataFrame) -> DataFrame:
    return valid_exports.filter(F.col("chunk_idx") == REFERENCE_IDX)


def bundle_chunks(valid_exports: DataFrame) -> DataFrame:
    """Convert chunk files to packed `chunks`. Manifest indexes are contiguous, so linking them needs no join."""
    is_first = F.col("chunk_idx") == 0
    return _explode_term_columns(chunk_exports(valid_exports)).select(
        *SERIES_KEY,
        "chunk_idx",
        F.map_from_arrays("obs_date", "index_value").alias("readings"),
        F.when(~is_first, F.col("chunk_idx") - 1).alias("prev_chunk_idx"),
        F.when(is_first, F.sequence(F.lit(0), F.col("n_entries") - 1)).alias("chain"),
    )


def bundle_reference(valid_exports: DataFrame) -> DataFrame:
    """Convert reference files to series. Duplicate rows are kept and count toward the weekly means."""
    term_columns = _explode_term_columns(reference_exports(valid_exports)).repartition(
        *SERIES_KEY
    )
    return term_columns.select(
        *SERIES_KEY, F.inline(F.arrays_zip("obs_date", "index_value"))
    )


def bundle_terms(valid_exports: DataFrame) -> DataFrame:
    """Return each bundle's distinct `terms` in order of first appearance: by chunk, then by column."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk_idx", "terms")))
    return (
        chunk_exports(valid_exports)
        .groupBy("bundle_id")
        .agg(F.array_distinct(F.flatten(sorted_chunks["terms"])).alias("terms"))
    )


def quality_reports(stitching: DataFrame, calibration: DataFrame) -> DataFrame:
    """Combine `stitch_quality` and `calibration_quality` into one row per bundle, each as a map keyed by term."""

    def collect_by_term(quality: DataFrame, name: str, *metric_cols: str) -> DataFrame:
        entries = F.sort_array(F.collect_list(F.struct("term", F.struct(*metric_cols))))
        return (
            rekey_by_bundle(quality)
            .groupBy("bundle_id")
            .agg(F.map_from_entries(entries).alias(name))
        )

    return (
        collect_by_term(stitching, "stitching", "median_ratio", "std_ratio", "n_joins")
        .join(
            collect_by_term(calibration, "calibration", "scalar", "daily_weekly_corr"),
            "bundle_id",
            "full",
        )
        .withColumns(
            {
                name: F.coalesce(name, F.create_map())
                for name in ("stitching", "calibration")
            }
        )
    )


def rekey_by_bundle(df: DataFrame) -> DataFrame:
    """Rename `dataset_id` back to `bundle_id` in the output of a dataset operator."""
    return df.withColumnRenamed("dataset_id", "bundle_id")


def _with_exports(required_files: DataFrame, files: DataFrame) -> DataFrame:
    return parse_exports(
        required_files.join(current_files(files).hint("merge"), BUNDLE_FILE_KEY, "left")
    ).drop("csv_text")


def _explode_term_columns(exports: DataFrame) -> DataFrame:
    """Explode exports to one row per file and term, with `obs_date` and `index_value` as parallel arrays."""
    values = F.transform(
        "dated_lines", lambda line: line_value(line, F.col("term_pos"))
    )
    return exports.select("*", F.posexplode("terms").alias("term_pos", "term")).select(
        F.col("bundle_id").alias("dataset_id"),
        "term",
        "chunk_idx",
        "n_entries",
        F.col("dated_lines.obs_date").alias("obs_date"),
        values.alias("index_value"),
    )
