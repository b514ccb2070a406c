"""Queries for each step of turning delivered readings into stitched and calibrated daily series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seamwise.jobs import datasets as jobs
from seamwise.jobs.refresh import refresh_series, diff_series
from seamwise.keys import SERIES_KEY
from seamwise.operators import (
    calibration,
    indexes,
    joint_scales,
    stitching,
    week_labels,
)
from seamwise.options import StitchOptions
from seamwise.plans.inputs import (
    read_calibrated,
    read_chunks,
    read_chunks_and_reference,
    read_compared,
    read_reference,
    read_scaled,
    read_stitched,
)
from seamwise.scratch import scratch_folder
from seamwise.sources.tables import read_table, read_tables

# Default publication timestamp of the baseline that `refresh_calibrated_series` compares against.
LAST_PUBLISHED = "2026-04-01 00:00:00"


def overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both chunks' values for each overlapping date, with their ratio where both are positive."""
    return stitching.overlap_pairs(read_chunks(spark, data_dir))


def seam_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median ratio between adjacent chunks, and the scale as the cumulative product of those ratios."""
    return stitching.seam_ratios(read_scaled(spark, data_dir)).drop("has_term")


def rescale_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its chunk's scale factor and its value in the first chunk's units."""
    return stitching.rescale_chunks(read_scaled(spark, data_dir))


def stitch_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch chunks into one continuous daily series per dataset and term, in the first chunk's units."""
    return read_stitched(spark, data_dir)


def stitch_floor_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch chunks with zeros treated as 0.5 in the ratios, which helps with low-volume terms."""
    return stitching.stitch(
        read_chunks(spark, data_dir), StitchOptions(zero_policy="floor")
    ).drop("n_chunks")


def compound_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's chained and compound scales. The compound scale is null for a series that diverges."""
    chained = read_scaled(spark, data_dir).withColumnRenamed("scale", "chain_scale")
    compound = F.when(~F.col("has_run_away"), F.col("scale")).alias("compound_scale")
    return stitching.compound_scale(chained).select(
        *SERIES_KEY, "chunk_idx", "chain_scale", compound
    )


def stitch_compound_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch chunks with the cumulative scale applied twice, for comparison with legacy series built that way."""
    chunk_rows = read_table(spark, data_dir, "chunk_readings")
    options = StitchOptions(scale_mode="compound")
    return jobs.stitch_datasets(
        chunk_rows, scratch_folder(spark, "compound"), options
    ).drop("n_chunks")


def merge_latest_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge chunks without rescaling, keeping the latest chunk's value per date, as a naive baseline."""
    return stitching.merge_latest(read_chunks(spark, data_dir))


def joint_chunk_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one scale factor per chunk jointly across all overlaps and terms."""
    return joint_scales.joint_chunk_scales(read_chunks(spark, data_dir))


def stitch_joint_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch chunks using jointly fitted scales, preserving the proportions between a dataset's terms."""
    return joint_scales.stitch_jointly(read_chunks(spark, data_dir))


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows of each stitched series in date order."""
    row_no = F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("obs_date"))
    return read_stitched(spark, data_dir).select(
        *SERIES_KEY, row_no.alias("row_no"), "obs_date", "index_value"
    )


def shared_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each term is in its dataset's chunks, reference or both. Only terms in both are calibrated."""
    return calibration.match_terms(*read_chunks_and_reference(spark, data_dir))


def weekly_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each stitched series' weekly means with its weekly reference values."""
    return calibration.align_weeks(read_compared(spark, data_dir))


def upsample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample the weekly reference to daily rows by repeating each week's value."""
    return calibration.upsample_daily(
        calibration.reference_weeks(read_reference(spark, data_dir))
    )


def calibrate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each dataset's stitched series to the scale of its weekly reference."""
    inputs = read_tables(spark, data_dir, "chunk_readings", "weekly_readings")
    return jobs.calibrate_datasets(*inputs, scratch_folder(spark, "series"))


def calibrate_week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the stitched series against references that label each week by its starting Sunday."""
    return read_calibrated(spark, data_dir, StitchOptions(week_label="start")).drop(
        "is_calibrated"
    )


def calibrate_detected_week_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each dataset using its detected week label, for collections that mix week-start and week-end labels."""
    chunks, reference = read_chunks_and_reference(spark, data_dir, same_partitions=True)
    series = stitching.scaled_readings(stitching.scale_chunks(chunks))
    return week_labels.calibrate_by_detected_label(series, reference)


def term_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calibrated term's daily share of its dataset's total interest."""
    return indexes.term_share(
        read_compared(spark, data_dir),
        read_table(spark, data_dir, "chunk_readings").count(),
    )


def peak_normalize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the calibrated series to a peak of 100 per dataset, matching the scale of an export."""
    return indexes.peak_normalize(read_calibrated(spark, data_dir))


def publish_strict_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish in strict mode and report, per dataset, what was published or which blocking check failed."""
    inputs = read_tables(
        spark, data_dir, "datasets", "chunk_readings", "weekly_readings"
    )
    return jobs.publish_strict(*inputs, scratch_folder(spark, "strict"))


def refresh_calibrated_series(
    spark: SparkSession, data_dir: str, published_at: str = LAST_PUBLISHED
) -> DataFrame:
    """Diff the refreshed series against the table built from rows loaded before `published_at`."""
    inputs = read_tables(spark, data_dir, "chunk_readings", "weekly_readings")
    folder = scratch_folder(spark, "refresh")
    baseline = refresh_series(*inputs, folder, loaded_before=published_at)
    return diff_series(baseline, refresh_series(*inputs, folder))
