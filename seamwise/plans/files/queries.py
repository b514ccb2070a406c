"""Queries that ingest and audit downloaded files."""

from pyspark.sql import DataFrame, SparkSession

from seamwise.jobs.bundles import record_file_provenance
from seamwise.jobs.ingest import ingest_exports
from seamwise.operators import file_checks
from seamwise.operators.source_checks import verify_sources
from seamwise.scratch import scratch_folder
from seamwise.sources.exports import current_files, deduplicate_files, parse_exports
from seamwise.sources.tables import read_table


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all readable CSV exports into one long-format table of dated values."""
    return ingest_exports(
        _read_export_files(spark, data_dir), scratch_folder(spark, "exports")
    )


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's parse status, coverage, dropped data and peak."""
    return file_checks.audit_files(_read_export_files(spark, data_dir))


def audit_source_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors in each file's source URL that silently change the data returned."""
    return file_checks.audit_source_urls(_read_export_files(spark, data_dir))


def verify_export_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each export matches the terms, geo, date range and resolution in its source URL."""
    return verify_sources(
        file_checks.current_exports(_read_export_files(spark, data_dir)),
        read_table(spark, data_dir, "geos"),
    )


def detect_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files with slash-separated dates, flagging those whose day/month order contradicts their locale."""
    return file_checks.detect_date_order(_read_parsed_exports(spark, data_dir))


def dropped_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines dropped during ingestion because their date can't be parsed."""
    return file_checks.dropped_lines(_read_parsed_exports(spark, data_dir))


def normalize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header cell to its normalized term and flag duplicates within a file."""
    return file_checks.header_terms(_read_parsed_exports(spark, data_dir))


def duplicate_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current files with duplicate data, usually caused by renaming the wrong download."""
    return file_checks.duplicate_downloads(
        parse_exports(current_files(_read_export_files(spark, data_dir)))
    )


def file_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a provenance record for each usable export, listing any missing required fields."""
    geos = read_table(spark, data_dir, "geos")
    records = record_file_provenance(
        _read_export_files(spark, data_dir),
        geos,
        scratch_folder(spark, "provenance"),
        packed=True,
    )
    return records.drop("hl", "columns")


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def _read_parsed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_exports(deduplicate_files(_read_export_files(spark, data_dir)))
