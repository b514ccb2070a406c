"""Backtests of the stitching method against series with known ground truth.

Each target is split into export-like chunks and reconstructed with the same operators used for real exports.
Each combination of overlap width and method is a separate series, keyed through the term column, so a sweep
over several widths still runs in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamwise.functions.stats import round_metric
from seamwise.keys import DATASET_KEY, SERIES_KEY
from seamwise.operators.calibration import calibrate
from seamwise.operators.hot_groups import exact_median
from seamwise.operators.indexes import peak_index
from seamwise.operators.readings import collect_readings, order_chunks
from seamwise.operators.stitching import latest_value, rescale_chunks, scale_chunks
from seamwise.operators.targets import (
    TARGET_DAY,
    coarsen,
    slice_into_windows,
    weekly_peak_index,
)
from seamwise.options import DEFAULT_CHUNK_DAYS, DEFAULT_OVERLAP_DAYS
from seamwise.scratch import materialize
from seamwise.tasks import spread

SWEEP_OVERLAPS = (3, 7, 15, 30)


def recovery_errors(
    targets: DataFrame,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
    overlaps: Sequence[int] = (DEFAULT_OVERLAP_DAYS,),
) -> DataFrame:
    """Compute the mean relative error of stitching and of naive concatenation, per dataset and overlap width."""
    targets = materialize(targets)
    n_sliced = targets.count() * len(set(overlaps))
    n_recovered = 2 * n_sliced
    chunk_readings = (
        slice_into_windows(targets, chunk_days, overlaps)
        .withColumns(
            {
                "term": F.col("overlap_days"),
                "index_value": coarsen(F.col("index_value")),
            }
        )
        .groupBy(*SERIES_KEY, "chunk_idx")
        .agg(collect_readings())
    )
    chunks = materialize(order_chunks(chunk_readings, SERIES_KEY))
    weeks = materialize(weekly_peak_index(targets).filter("peak > 0"))
    overlap_term = F.explode(F.lit(sorted(set(overlaps)))).alias("term")
    reference = weeks.select(
        *DATASET_KEY, overlap_term, F.col("week_end").alias("obs_date"), "index_value"
    )
    ground_truth = (
        targets.filter("units > 0")
        .join(weeks.select(*DATASET_KEY, "peak").distinct().hint("merge"), DATASET_KEY)
        .select(*TARGET_DAY, peak_index(F.col("units"), F.col("peak")).alias("truth"))
    )
    is_stitched = F.col("term.is_stitched")
    scaled = scale_chunks(spread(chunks, SERIES_KEY, n_sliced))
    merged = (
        rescale_chunks(_expand_by_method(scaled, n_recovered))
        .groupBy(*SERIES_KEY, "obs_date")
        .agg(F.avg("scaled_value").alias("stitched"), latest_value().alias("naive"))
        .withColumn(
            "index_value",
            F.when(is_stitched, F.col("stitched")).otherwise(F.col("naive")),
        )
    )
    recovered = calibrate(merged, _expand_by_method(reference, n_recovered))

    relative_error = F.abs(F.col("index_value") - F.col("truth")) / F.col("truth")
    errors = (
        spread(recovered, TARGET_DAY, n_recovered)
        .join(ground_truth.hint("merge"), TARGET_DAY)
        .groupBy(*DATASET_KEY, F.col("term.width").alias("term"))
        .agg(
            F.count_if(is_stitched).alias("n_days"),
            round_metric(F.avg(F.when(is_stitched, relative_error))).alias(
                "stitched_error"
            ),
            round_metric(F.avg(F.when(~is_stitched, relative_error))).alias(
                "naive_error"
            ),
        )
    )
    chunk_counts = chunks.groupBy(*SERIES_KEY).agg(F.count("*").alias("n_chunks"))
    return chunk_counts.join(errors, SERIES_KEY).withColumnRenamed(
        "term", "overlap_days"
    )


def overlap_width_sweep(
    targets: DataFrame,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
    overlaps: Sequence[int] = SWEEP_OVERLAPS,
) -> DataFrame:
    """Summarize the required download count and the stitching error for each overlap width."""
    overlap_key = ["overlap_days"]
    errors = materialize(
        recovery_errors(targets, chunk_days, overlaps).select(
            *overlap_key, "n_chunks", "stitched_error"
        )
    )
    totals = errors.groupBy(*overlap_key).agg(
        F.count("*").alias("n_series"),
        F.sum("n_chunks").alias("n_chunks"),
        F.avg("stitched_error").alias("mean_error"),
        F.max("stitched_error").alias("max_error"),
    )
    return totals.join(
        exact_median(errors, overlap_key, "stitched_error", "median_error"),
        overlap_key,
        "left",
    ).select(
        *overlap_key, "n_series", "n_chunks", "mean_error", "median_error", "max_error"
    )


def _expand_by_method(df: DataFrame, n_days: int) -> DataFrame:
    """Duplicate each series per method, with (width, is_stitched) as its term, partitioned for `n_days` in total."""
    terms = [
        F.struct(F.col("term").alias("width"), F.lit(flag).alias("is_stitched"))
        for flag in (True, False)
    ]
    return spread(df.withColumn("term", F.explode(F.array(*terms))), SERIES_KEY, n_days)
