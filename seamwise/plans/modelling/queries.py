"""Queries for backtesting stitching against known series and assessing daily series as model features."""

from pyspark.sql import DataFrame, SparkSession

from seamwise.jobs.modelling import cluster_weekday_shapes, write_covariates
from seamwise.operators import backtest, patterns
from seamwise.operators.stitching import scaled_readings
from seamwise.plans.inputs import read_compared, read_scaled, read_stitched
from seamwise.scratch import scratch_folder
from seamwise.sources.tables import read_table, read_tables


def covariate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily target to every term's calibrated value and the first term's share."""
    inputs = read_tables(
        spark,
        data_dir,
        "daily_targets",
        "datasets",
        "chunk_readings",
        "weekly_readings",
    )
    return write_covariates(*inputs, scratch_folder(spark, "covariates"))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' day-of-week profile, which weekly data can't capture."""
    return patterns.weekday_profile(scaled_readings(read_scaled(spark, data_dir)))


def weekday_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series into four groups by day-of-week profile."""
    return cluster_weekday_shapes(
        read_table(spark, data_dir, "chunk_readings"), scratch_folder(spark, "clusters")
    )


def spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a series is at least twice its local baseline, and match them to known volatile periods."""
    spikes = patterns.spike_days(scaled_readings(read_scaled(spark, data_dir)))
    return patterns.explain_spikes(
        spikes, *read_tables(spark, data_dir, "datasets", "geos", "volatile_periods")
    )
