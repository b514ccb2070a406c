"""Metrics derived from series on a common scale: peak indexes and term shares."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamwise.functions.stats import safe_fraction
from seamwise.keys import DATASET_KEY, SERIES_KEY
from seamwise.operators.calibration import with_scalar
from seamwise.operators.joins import join_per_series
from seamwise.operators.weeks import DAYS_PER_WEEK, unpack_days
from seamwise.options import PEAK_INDEX
from seamwise.tasks import spread


def peak_index(value: Column, peak: Column) -> Column:
    """Rescale `value` so that `peak` maps to 100. Return null unless the peak is positive."""
    return safe_fraction(PEAK_INDEX * value, peak)


def peak_normalize(calibrated: DataFrame) -> DataFrame:
    """Rescale calibrated series so that the `peak` across all of a dataset's terms is 100, as in an export."""
    values = calibrated.filter("is_calibrated")
    series_peaks = values.groupBy(*SERIES_KEY).agg(
        F.max("index_value").alias("own_peak")
    )
    peaks = series_peaks.withColumn(
        "peak", F.max("own_peak").over(Window.partitionBy(*DATASET_KEY))
    )
    index_value = peak_index(F.col("index_value"), F.col("peak"))
    return join_per_series(values, peaks).select(
        *SERIES_KEY, "obs_date", "peak", index_value.alias("index_value")
    )


def term_share(
    weekly_comparison: DataFrame, n_readings: int | None = None
) -> DataFrame:
    """Compute each term's share of its dataset's daily total, excluding uncalibrated terms (no common scale).

    Aggregates the weekly arrays from `compare_weeks` to avoid shuffling or sorting daily rows. `n_readings` is the
    approximate number of daily values and is used to size the partitions; if omitted, the session settings apply.
    """
    week_key = [*DATASET_KEY, "week_end"]
    week_window = Window.partitionBy(*week_key)
    daily_values = [F.col("values")[day_idx] for day_idx in range(DAYS_PER_WEEK)]
    calibrated = (
        with_scalar(weekly_comparison)
        .filter("is_calibrated")
        .withColumn(
            "values", F.array(*[value * F.col("scalar") for value in daily_values])
        )
    )
    partitioned = (
        calibrated.repartition(*week_key)
        if n_readings is None
        else spread(calibrated, week_key, n_readings)
    )
    weeks = partitioned.withColumns(
        {
            "totals": F.array(
                *[F.sum(value).over(week_window) for value in daily_values]
            ),
            "counts": F.array(
                *[F.count(value).over(week_window) for value in daily_values]
            ),
        }
    )
    return unpack_days(weeks, day_total="totals").select(
        *SERIES_KEY,
        "obs_date",
        "day_total",
        F.col("n_values").alias("n_terms"),
        safe_fraction(F.col("index_value"), F.col("day_total")).alias("term_share"),
    )
