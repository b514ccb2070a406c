"""Lineage records describing the source of each export and the inputs to each stitched series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamwise.functions.text import (
    join_matching_labels,
    first_matching_label,
    is_null_or_empty,
)
from seamwise.functions.urls import form_decode, get_raw_query_param
from seamwise.operators.bundles import (
    bundle_terms,
    rekey_by_bundle,
    chunk_exports,
    reference_exports,
)
from seamwise.options import StitchOptions

REQUIRED_FIELDS = ("source_url", "fetch_method", "original_name")


def file_provenance(
    profiled_exports: DataFrame, geos: DataFrame, *extra_cols: str | Column
) -> DataFrame:
    """Build a lineage record for each profiled export with a dated line, listing any missing required fields.

    `extra_cols` are passed through from the exports and appended after the record's own columns.
    """
    missing_fields = join_matching_labels(
        {name: is_null_or_empty(F.col(name)) for name in REQUIRED_FIELDS}
    )
    return with_geography(profiled_exports.filter("n_dated > 0"), geos).select(
        "file_id",
        "bundle_id",
        "file_path",
        "source_url",
        _download_date(),
        "fetch_method",
        "original_name",
        F.array_join("terms", ",").alias("terms"),
        "geography",
        "first_date",
        "last_date",
        "n_dated",
        "resolution",
        missing_fields.alias("missing_fields"),
        *extra_cols,
    )


def bundle_provenance(
    bundles: DataFrame,
    valid_exports: DataFrame,
    reports: DataFrame,
    column_metadata: DataFrame,
    geos: DataFrame,
    options: StitchOptions,
) -> DataFrame:
    """Build a lineage record for each stitched bundle: source, date range, processing, chunks, metrics and notes.

    The URL and fetch method come from the reference export, which was requested for the full range. `reports` holds
    each bundle's `stitching` and `calibration` metrics, and `column_metadata` is the output of `series_columns`.
    """
    source = with_geography(reference_exports(valid_exports), geos).select(
        "bundle_id",
        F.col("file_id").alias("reference_file_id"),
        F.col("file_path").alias("reference_path"),
        "source_url",
        _download_date(),
        "fetch_method",
        "geography",
        F.lit(processing_steps(options)).alias("processing"),
    )
    notes = bundles.select(
        "bundle_id", F.col("notes.exogeneity").alias("exogeneity_note"), "notes.history"
    )
    return (
        source.join(bundle_terms(valid_exports), "bundle_id")
        .join(column_metadata, "bundle_id")
        .join(_series_range(valid_exports), "bundle_id")
        .join(_chunk_map(valid_exports), "bundle_id")
        .join(reports, "bundle_id", "left")
        .join(notes, "bundle_id")
    )


def chunk_provenance(bundle_records: DataFrame) -> DataFrame:
    """Flatten `bundle_provenance` records to one row per chunk."""
    return bundle_records.select(
        "bundle_id",
        F.inline("chunks"),
        "reference_file_id",
        "series_first",
        "series_last",
        "n_dates",
        F.size("terms").cast("bigint").alias("n_terms"),
        "exogeneity_note",
    )


def export_columns() -> Column:
    """Build the `columns` metadata for a parsed export: the date column, then each term on the file's own scale."""
    term_columns = F.transform(
        "terms", lambda term: _column_metadata(term, "raw_index", F.col("file_id"))
    )
    return F.array_prepend(term_columns, _date_column_metadata()).alias("columns")


def series_columns(valid_exports: DataFrame, calibration: DataFrame) -> DataFrame:
    """Build the `columns` metadata for each bundle's stitched series from its `calibration_quality` output."""
    first_chunks = valid_exports.filter("chunk_idx = 0").selectExpr(
        "bundle_id", "file_id AS first_id", "terms AS first_terms"
    )
    references = reference_exports(valid_exports).selectExpr(
        "bundle_id", "file_id AS reference_id"
    )
    scalars = (
        rekey_by_bundle(calibration.filter("n_weeks > 0"))
        .groupBy("bundle_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "scalar"))).alias(
                "scalars"
            )
        )
    )

    def build_term_metadata(term: Column) -> Column:
        scalar = F.col("scalars")[term]
        is_stitched = F.array_contains("first_terms", term)
        meaning = first_matching_label(
            {"calibrated_index": scalar.isNotNull(), "stitched_index": is_stitched},
            "unscaled_mean",
        )
        scale_file_id = F.when(scalar.isNotNull(), F.col("reference_id")).when(
            is_stitched, F.col("first_id")
        )
        formula = F.when(
            is_stitched, "mean over chunks of (value * chunk scale)"
        ).otherwise("mean over chunks of value")
        return _column_metadata(
            term,
            meaning,
            scale_file_id,
            scalar,
            F.concat_ws(" * ", scalar.cast("string"), formula),
        )

    joined = (
        bundle_terms(valid_exports)
        .join(first_chunks, "bundle_id")
        .join(references, "bundle_id")
    )
    columns = F.array_prepend(
        F.transform("terms", build_term_metadata), _date_column_metadata()
    )
    return joined.join(scalars, "bundle_id", "left").select(
        "bundle_id", columns.alias("columns")
    )


def column_rows(file_records: DataFrame, bundle_records: DataFrame) -> DataFrame:
    """Explode the `columns` metadata of file and bundle records to one row per document and column."""
    exports = file_records.selectExpr(
        "'export' AS document_kind", "file_id AS document_id", "columns"
    )
    documents = exports.union(
        bundle_records.selectExpr("'series'", "bundle_id", "columns")
    )
    exploded = documents.select(
        "*", F.posexplode("columns").alias("column_pos", "described")
    )
    return exploded.select("document_kind", "document_id", "column_pos", "described.*")


def processing_steps(options: StitchOptions) -> list[str]:
    """Return human-readable descriptions of the processing steps applied to the exported values."""
    zero_handling = {
        "mask": "leaving out days with a zero",
        "floor": "counting zeros as 0.5",
    }[options.zero_policy]
    scale_description = {
        "chain": "the running product of those ratios",
        "compound": "its ratio times the square of the previous scale",
    }[options.scale_mode]
    week_range = {"end": "Monday-to-Sunday", "start": "Sunday-to-Saturday"}[
        options.week_label
    ]
    return [
        "Read <1 as 0.5 and dropped lines without a real date",
        f"Measured the median ratio between neighbouring chunks on their overlap, {zero_handling}",
        f"Multiplied each chunk by {scale_description}",
        "Averaged the chunks on each date, without filling gaps",
        f"Multiplied each term by the median ratio of the reference to its {week_range} means",
    ]


def with_geography(files: DataFrame, geos: DataFrame) -> DataFrame:
    """Add `geography`: the name of the geo requested in `source_url`, or null if the URL is null."""
    geo_name = F.when(is_null_or_empty(F.col("geo")), "worldwide").otherwise(
        F.coalesce("geo_name", "geo")
    )
    return (
        files.withColumn(
            "geo", form_decode(get_raw_query_param(F.col("source_url"), "geo"))
        )
        .join(geos.select("geo", "geo_name"), "geo", "left")
        .withColumn("geography", F.when(F.col("source_url").isNotNull(), geo_name))
    )


def _column_metadata(
    name, meaning, scale_file_id=None, scalar=None, formula=None, units="index"
) -> Column:
    """Build the metadata struct for one CSV column. `scale_file_id` identifies the file that defines its scale."""
    return F.struct(
        F.lit(name).alias("column_name"),
        F.lit(meaning).alias("meaning"),
        F.lit(units).alias("units"),
        F.lit(scale_file_id).cast("bigint").alias("scale_file_id"),
        F.lit(scalar).cast("double").alias("scalar"),
        F.lit(formula).cast("string").alias("formula"),
    )


def _date_column_metadata() -> Column:
    return _column_metadata("date", "calendar_date", units="ISO")


def _series_range(valid_exports: DataFrame) -> DataFrame:
    days = (
        chunk_exports(valid_exports)
        .select("bundle_id", F.explode("dated_lines.obs_date").alias("day"))
        .distinct()
    )
    return days.groupBy("bundle_id").agg(
        F.min("day").alias("series_first"),
        F.max("day").alias("series_last"),
        F.count("*").alias("n_dates"),
    )


def _chunk_map(valid_exports: DataFrame) -> DataFrame:
    """Collect each bundle's chunk metadata into a sorted array, bounded in size at one element per manifest entry."""
    chunk = F.struct(
        "chunk_idx",
        "file_id",
        "file_path",
        "original_name",
        "source_url",
        _download_date(),
        F.array_min("dated_lines.obs_date").alias("chunk_first"),
        F.array_max("dated_lines.obs_date").alias("chunk_last"),
    )
    chunk_metadata = chunk_exports(valid_exports).select(
        "bundle_id", chunk.alias("chunk")
    )
    return chunk_metadata.groupBy("bundle_id").agg(
        F.sort_array(F.collect_list("chunk")).alias("chunks")
    )


def _download_date() -> Column:
    return F.col("downloaded_at").cast("date").alias("download_date")
