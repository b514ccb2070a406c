"""Data quality queries for seams and series."""

from pyspark.sql import DataFrame, SparkSession

from seamwise.jobs.datasets import diagnose_datasets
from seamwise.jobs.modelling import train_seam_model
from seamwise.operators import (
    calibration,
    seam_checks,
    series_checks,
    stitching,
    uncertainty,
    week_labels,
)
from seamwise.operators.readings import current_chunks
from seamwise.plans.inputs import (
    read_chunks,
    read_chunks_and_reference,
    read_compared,
    read_scaled,
    read_stitched,
)
from seamwise.scratch import scratch_folder
from seamwise.sources.tables import read_table, read_tables

# Default train/test cutoff for `seam_fault_classifier`: manual reviews from this timestamp onward are held out.
HELD_OUT_FROM = "2026-05-01 00:00:00"


def stitch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each series' seam ratios."""
    return stitching.stitch_quality(read_scaled(spark, data_dir))


def calibration_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' calibration scalar and how well its weekly means fit the reference."""
    return calibration.calibration_quality(read_compared(spark, data_dir))


def daily_reference_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily values with their weekly reference to assess whether they add information."""
    return calibration.reference_correlations(read_compared(spark, data_dir)).drop(
        "daily_weekly_corr"
    )


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each series' ratio spread and correlations against the standard thresholds."""
    chunks, reference = read_chunks_and_reference(spark, data_dir)
    return series_checks.quality_gates(stitching.scale_chunks(chunks), reference)


def quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize noisy and suspect series by window configuration and country, to help choose a configuration."""
    datasets, geos = read_tables(spark, data_dir, "datasets", "geos")
    return series_checks.quality_rollup(quality_gates(spark, data_dir), datasets, geos)


def stitch_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all errors and warnings from stitching and calibration."""
    inputs = read_tables(
        spark, data_dir, "datasets", "chunk_readings", "weekly_readings"
    )
    return diagnose_datasets(*inputs, scratch_folder(spark, "findings"))


def overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap between adjacent chunks, flagging overlaps shorter than three days."""
    return seam_checks.overlap_audit(read_chunks(spark, data_dir))


def seam_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the discontinuity at each seam, both after stitching and in the naive baseline."""
    return seam_checks.seam_jumps(read_scaled(spark, data_dir))


def misaligned_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shift of up to three days that best aligns each chunk with the previous one."""
    return seam_checks.misaligned_chunks(read_chunks(spark, data_dir))


def seam_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seam ratio quantiles for each window configuration."""
    seams = stitching.seam_ratios(read_scaled(spark, data_dir))
    return seam_checks.ratio_quantiles(read_table(spark, data_dir, "datasets"), seams)


def scale_confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each series' final scale."""
    return uncertainty.scale_confidence_bands(read_scaled(spark, data_dir))


def seam_fault_classifier(
    spark: SparkSession, data_dir: str, test_from: str = HELD_OUT_FROM
) -> DataFrame:
    """Train on manual reviews to predict each seam's discontinuity probability, so the riskiest are reviewed first."""
    inputs = read_tables(spark, data_dir, "chunk_readings", "seam_reviews")
    return train_seam_model(*inputs, scratch_folder(spark, "model"), test_from)


def lag_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure lag-1 autocorrelation and within-week flatness to detect upsampled weekly data."""
    return series_checks.lag_autocorrelation(read_stitched(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals with missing values for each requested date range and term."""
    datasets, chunk_rows = read_tables(spark, data_dir, "datasets", "chunk_readings")
    return series_checks.series_gaps(datasets, current_chunks(chunk_rows))


def detect_week_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each series' reference dates mark the start or the end of the week."""
    chunks, reference = read_chunks_and_reference(spark, data_dir, same_partitions=True)
    series = stitching.scaled_readings(stitching.scale_chunks(chunks))
    return week_labels.detect_week_label(series, reference)


def calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each series' drift from its reference as seam errors accumulate over time."""
    return series_checks.calibration_drift(read_compared(spark, data_dir))
