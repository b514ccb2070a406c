"""Queries that turn manifests and downloaded files into published series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamwise.jobs import bundles as jobs
from seamwise.jobs.ingest import ingest_manifests
from seamwise.operators import bundle_checks
from seamwise.operators.bundles import bundle_exports, bundle_terms, chunk_exports
from seamwise.operators.provenance import chunk_provenance, column_rows
from seamwise.options import MAX_TERMS
from seamwise.scratch import scratch_folder
from seamwise.sinks.quality_json import read_quality_json, write_quality_json
from seamwise.sinks.wide_csv import read_wide_csv, write_wide_csv
from seamwise.sources.exports import export_values
from seamwise.sources.tables import read_table, read_tables


def read_manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks listed in each valid manifest, in chain order."""
    return ingest_manifests(
        read_table(spark, data_dir, "bundles"), scratch_folder(spark, "entries")
    )


def resolve_manifest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each manifest entry and reference to a file, regardless of path format."""
    return bundle_checks.resolve_paths(*_read_bundles_and_files(spark, data_dir))


def missing_chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required files missing from each bundle. The reference has `chunk_idx` -1."""
    missing = bundle_checks.missing_files(*_read_bundles_and_files(spark, data_dir))
    return missing.select(
        "bundle_id", "chunk_idx", "file_path", "url", "only_first_arrived"
    )


def verify_chunk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each chunk file contains daily data for the window declared in its manifest."""
    return bundle_checks.verify_chunk_windows(*_read_bundles_and_files(spark, data_dir))


def match_stray_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each missing chunk to an unlisted download that covers its window but was never renamed."""
    return bundle_checks.match_unlisted_downloads(
        *_read_bundles_and_files(spark, data_dir)
    )


def union_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the unscaled values of each bundle's readable chunk files into one long-format table."""
    chunks = chunk_exports(bundle_exports(*_read_bundles_and_files(spark, data_dir)))
    return export_values(chunks, "bundle_id", "chunk_idx")


def validate_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each bundle with a manifest can be stitched, and report the blocking error if not."""
    return jobs.validate_bundles(
        *_read_bundles_and_files(spark, data_dir), scratch_folder(spark, "outcomes")
    )


def stitch_export_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one calibrated daily series per valid bundle and term from manifests and CSV exports."""
    output_dir = scratch_folder(spark, "bundles")
    return jobs.stitch_bundles(
        *_read_bundles_and_files(spark, data_dir),
        output_dir,
        quality_folder=output_dir,
        packed=True,
    )


def export_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each bundle's wide CSV file and return its lines, with the header and first five values."""
    output_dir = scratch_folder(spark, "csv")
    with jobs.bundle_run(*_read_bundles_and_files(spark, data_dir)) as run:
        write_wide_csv(run.bundle_series, bundle_terms(run.sound), output_dir)
    value_cols = {
        f"value_{position + 1}": F.get("values", position)
        for position in range(MAX_TERMS)
    }
    return read_wide_csv(spark, output_dir).withColumns(value_cols).drop("values")


def export_quality_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each bundle's JSON quality report and return its metrics, one row per term."""
    output_dir = scratch_folder(spark, "quality")
    with jobs.bundle_run(*_read_bundles_and_files(spark, data_dir)) as run:
        write_quality_json(run.reports, output_dir)
    return read_quality_json(spark, output_dir)


def publish_single_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the unmodified series of bundles that are fully covered by a single export."""
    inputs = read_tables(spark, data_dir, "bundles", "export_files", "geos")
    return jobs.publish_single_downloads(*inputs, scratch_folder(spark, "singles"))


def stitched_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file of each chunk in each stitched bundle, with the series' date range and reference."""
    inputs = read_tables(spark, data_dir, "bundles", "export_files", "geos")
    return chunk_provenance(
        jobs.record_bundle_provenance(
            *inputs, scratch_folder(spark, "lineage"), packed=True
        )
    )


def provenance_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documented meaning, units and derivation of each column in every export and stitched series."""
    bundles, files, geos = read_tables(
        spark, data_dir, "bundles", "export_files", "geos"
    )
    output_dir = scratch_folder(spark, "columns")
    return column_rows(
        jobs.record_file_provenance(files, geos, output_dir, packed=True),
        jobs.record_bundle_provenance(bundles, files, geos, output_dir, packed=True),
    )


def package_bundle_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package each stitched bundle as a self-contained directory and return the documents written."""
    inputs = read_tables(spark, data_dir, "bundles", "export_files", "geos")
    return jobs.package_bundles(*inputs, scratch_folder(spark, "packages"))


def _read_bundles_and_files(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "bundles", "export_files")
