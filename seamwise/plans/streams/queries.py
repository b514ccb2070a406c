"""Queries that run a stream until all available input is processed, then return its output table."""

from pyspark.sql import DataFrame, SparkSession

from seamwise.jobs.refresh import series_table
from seamwise.scratch import scratch_folder
from seamwise.sources.tables import read_table, stream_table, stream_tables
from seamwise.streaming import downloads, intake, series


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files and return the values from the latest download for each path."""
    folder = scratch_folder(spark, "ingest")
    downloads.start_export_ingest(
        stream_table(spark, data_dir, "export_files"), folder
    ).awaitTermination()
    return downloads.values_table(spark, folder).read()


def stream_bundle_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle's received file count and whether it is ready for stitching."""
    folder = scratch_folder(spark, "readiness")
    files = stream_table(spark, data_dir, "export_files")
    bundles = read_table(spark, data_dir, "bundles")
    downloads.start_readiness(files, bundles, folder).awaitTermination()
    return downloads.readiness_table(spark, folder).read()


def stream_calibrated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calibrated daily series incrementally. The result matches a batch run over all rows."""
    folder = scratch_folder(spark, "series")
    inputs = stream_tables(spark, data_dir, "chunk_readings", "weekly_readings")
    series.start_calibrated_series(*inputs, folder).awaitTermination()
    return series_table(spark, folder).read()


def stream_seam_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for short overlaps and extreme ratios that no later download has resolved."""
    folder = scratch_folder(spark, "alerts")
    series.start_seam_alerts(
        *stream_tables(spark, data_dir, "chunk_readings"), folder
    ).awaitTermination()
    return series.alerts_table(spark, folder).read()


def stream_intake_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, lateness and data quality metrics for the readings of each download date."""
    folder = scratch_folder(spark, "intake")
    intake.start_intake_monitor(
        stream_table(spark, data_dir, "chunk_readings"), folder
    ).awaitTermination()
    return intake.intake_table(spark, folder).read()
