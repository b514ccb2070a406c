"""Data quality checks for stitched series: grades, gaps, and agreement with the reference."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamwise.functions.dates import days_in_range, iso_weekday
from seamwise.functions.stats import (
    count_non_null_pairs,
    nearly_equal,
    pearson,
    round_metric,
)
from seamwise.functions.text import first_matching_label
from seamwise.keys import DATASET_KEY, SERIES_KEY
from seamwise.operators.calibration import compare_weeks, reference_correlations
from seamwise.operators.hot_groups import exact_median
from seamwise.operators.joins import join_per_series
from seamwise.operators.places import with_country
from seamwise.operators.readings import non_null_dates
from seamwise.operators.stitching import scaled_readings, stitch_quality
from seamwise.scratch import materialize

# Thresholds for the standard deviation of a series' seam ratios.
TYPICAL_STD = 0.10
NOISY_STD = 0.15

# Thresholds for correlation with the reference: too low indicates a fault, too high indicates no daily signal.
SUSPECT_CORR = 0.3
EXPECTED_CORR = (0.5, 0.8)
REDUNDANT_CORR = 0.95

DAYS_PER_YEAR = 365
ALL = "ALL"


def quality_gates(scaled: DataFrame, reference: DataFrame) -> DataFrame:
    """Grade each series on its seam ratio standard deviation and its weekly and daily correlation with the reference."""
    correlations = reference_correlations(
        compare_weeks(scaled_readings(scaled), reference)
    )
    metrics = join_per_series(stitch_quality(scaled), correlations, "left")
    std_ratio = F.col("std_ratio")
    return metrics.select(
        *SERIES_KEY,
        std_ratio,
        "daily_weekly_corr",
        "daily_corr",
        first_matching_label(
            {"typical": std_ratio < TYPICAL_STD, "noisy": std_ratio > NOISY_STD},
            "borderline",
        ).alias("ratio_grade"),
        correlation_grade(F.col("daily_weekly_corr")).alias("weekly_grade"),
        correlation_grade(F.col("daily_corr")).alias("daily_grade"),
    )


def correlation_grade(correlation: Column) -> Column:
    return first_matching_label(
        {
            "unknown": correlation.isNull(),
            "suspect": correlation < SUSPECT_CORR,
            "expected": correlation.between(*EXPECTED_CORR),
            "no_new_information": correlation > REDUNDANT_CORR,
        },
        otherwise="borderline",
    )


def quality_rollup(gates: DataFrame, datasets: DataFrame, geos: DataFrame) -> DataFrame:
    """Count noisy and suspect series by window design and country, with `ALL` rows for the totals."""
    group_key = ["design", "country"]
    dataset_dims = with_country(datasets, geos).select(
        *DATASET_KEY,
        F.concat_ws("/", "chunk_days", "overlap_days").alias("design"),
        "country",
    )
    graded = materialize(
        gates.select(*DATASET_KEY, "std_ratio", "ratio_grade", "daily_grade").join(
            dataset_dims, DATASET_KEY
        )
    )
    for name in group_key:
        graded = graded.withColumn(name, F.explode(F.array(name, F.lit(ALL))))
    counts = graded.groupBy(*group_key).agg(
        F.count("*").alias("n_series"),
        F.count_distinct("dataset_id").alias("n_datasets"),
        F.count_if(F.col("ratio_grade") == "noisy").alias("n_noisy"),
        F.count_if(F.col("daily_grade") == "suspect").alias("n_suspect"),
    )
    return counts.join(
        exact_median(graded, group_key, "std_ratio", "median_std_ratio"), group_key
    )


def lag_autocorrelation(series: DataFrame) -> DataFrame:
    """Compute lag-1 autocorrelation and the share of unchanged days within weeks. Both are near 1 for upsampled weekly data."""
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("obs_date")
    is_next_day = F.datediff("obs_date", F.lag("obs_date").over(date_window)) == 1
    prev_value = F.col("day_before")
    current_value = F.col("index_value")
    is_flat = F.when(
        iso_weekday(F.col("obs_date")) > 1, nearly_equal(prev_value, current_value)
    )
    return (
        series.withColumn(
            "day_before", F.when(is_next_day, F.lag(current_value).over(date_window))
        )
        .groupBy(*SERIES_KEY)
        .agg(
            count_non_null_pairs(prev_value, current_value).alias("n_pairs"),
            pearson(prev_value, current_value).alias("autocorr"),
            F.avg(is_flat.cast("double")).alias("flat_share"),
        )
    )


def series_gaps(datasets: DataFrame, chunks: DataFrame) -> DataFrame:
    """Find runs of consecutive days in each requested range where no chunk has a value for a requested term.

    Gaps are derived from adjacent entries in each series' sorted dates, which avoids generating a date spine.
    """
    observed_dates = chunks.groupBy(*SERIES_KEY).agg(
        F.flatten(F.collect_list(non_null_dates())).alias("dates")
    )
    start = F.col("start_date")
    end = F.col("end_date")
    requested_series = datasets.filter(start <= end).select(
        *DATASET_KEY,
        start,
        end,
        F.explode(F.array_distinct(F.array_compact("terms"))).alias("term"),
    )
    dates_in_range = F.sort_array(
        F.filter(F.coalesce("dates", F.array()), lambda day: day.between(start, end))
    )
    adjacent_dates = F.arrays_zip(
        F.array_prepend("inside", F.date_sub(start, 1)).alias("before"),
        F.array_append("inside", F.date_add(end, 1)).alias("after"),
    )
    gap_start = F.date_add("before", 1)
    gap_end = F.date_sub("after", 1)
    return (
        requested_series.hint("merge")
        .join(observed_dates, SERIES_KEY, "left")
        .withColumn("inside", dates_in_range)
        .select(*SERIES_KEY, F.inline(adjacent_dates))
        .filter(gap_start <= gap_end)
        .select(
            *SERIES_KEY,
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            days_in_range(gap_start, gap_end).alias("n_days"),
        )
    )


def calibration_drift(weekly_comparison: DataFrame) -> DataFrame:
    """Measure each series' drift from its reference over time, which a single scalar cannot correct.

    A week's residual is ln(week_ratio / scalar). Dividing by the scalar shifts all residuals equally, so the
    slope is independent of it, and the largest absolute residual occurs at the minimum or maximum ratio.
    """
    ratio = F.col("week_ratio")
    scalar = F.median(ratio)
    slope = F.regr_slope(F.ln(ratio), F.unix_date("week_end"))
    return (
        weekly_comparison.filter(ratio.isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_weeks"),
            round_metric(slope * DAYS_PER_YEAR).alias("drift_per_year"),
            round_metric(
                F.greatest(F.ln(F.max(ratio) / scalar), -F.ln(F.min(ratio) / scalar))
            ).alias("max_residual"),
        )
        .filter("n_weeks > 1")
    )
