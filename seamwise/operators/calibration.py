"""Calibration of stitched series to the scale of their full-range weekly reference.

Both sides are averaged by week, and each series is multiplied by the median of reference / series mean over
its valid weeks, meaning those where both are positive. `series` and `reference` have the schema (dataset_id, term,
obs_date, index_value). `compare_weeks` joins them, and the other operators consume its output.

The only join is on the series key, so inputs already partitioned by it are not shuffled again.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamwise.functions.dates import week_end
from seamwise.functions.stats import count_non_null_pairs, pearson, positive_ratio
from seamwise.keys import SERIES_KEY
from seamwise.operators.stitching import scale_chunks, scaled_readings
from seamwise.operators.weeks import pack_weeks, slot_date, unpack_days
from seamwise.options import DEFAULT_OPTIONS, StitchOptions, WeekLabel


def stitch_and_calibrate(
    chunks: DataFrame, reference: DataFrame, options: StitchOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Stitch packed chunks into series and calibrate them against the reference."""
    return calibrate(
        scaled_readings(scale_chunks(chunks, options)), reference, options.week_label
    )


def calibrate(
    series: DataFrame, reference: DataFrame, week_label: WeekLabel = "end"
) -> DataFrame:
    """Rescale each series to the reference's units, adding `scalar` and `is_calibrated`."""
    return apply_calibration(compare_weeks(series, reference, week_label))


def compare_weeks(
    series: DataFrame, reference: DataFrame, week_label: WeekLabel = "end"
) -> DataFrame:
    """Pack each series by week and join the reference, adding `ref_value` and, for valid weeks, `week_ratio`.

    `is_shared_term` and `is_shared_week` indicate whether the series and the week exist in the reference.
    Each series' reference is joined as a single map with about 52 entries per year.
    """
    by_week = F.map_from_entries(F.collect_list(F.struct("week_end", "ref_value")))
    packed = (
        reference_weeks(reference, week_label)
        .groupBy(*SERIES_KEY)
        .agg(by_week.alias("by_week"))
    )
    ref_value = F.col("by_week")[F.col("week_end")]
    comparison_cols = {
        "is_shared_term": F.col("by_week").isNotNull(),
        "is_shared_week": F.array_contains(F.map_keys("by_week"), F.col("week_end")),
        "ref_value": ref_value,
        "week_ratio": positive_ratio(ref_value, F.col("mean_value")),
    }
    joined = pack_weeks(series, week_label).join(
        packed.hint("merge"), SERIES_KEY, "left"
    )
    return joined.withColumns(comparison_cols).drop("by_week")


def with_scalar(compared: DataFrame) -> DataFrame:
    """Add each series' `scalar` to its weekly rows. With no valid week, it is 1 and `is_calibrated` is false."""
    with_median = compared.withColumn(
        "measured", F.median("week_ratio").over(Window.partitionBy(*SERIES_KEY))
    )
    calibration_cols = {
        "scalar": F.coalesce("measured", F.lit(1.0)),
        "is_calibrated": F.col("measured").isNotNull(),
    }
    return with_median.withColumns(calibration_cols).drop("measured")


def apply_calibration(compared: DataFrame) -> DataFrame:
    """Unpack to daily rows and multiply each series by its scalar. Series with no valid week are unchanged."""
    index_value = (F.col("index_value") * F.col("scalar")).alias("index_value")
    return unpack_days(with_scalar(compared)).select(
        *SERIES_KEY, "obs_date", index_value, "scalar", "is_calibrated"
    )


def calibration_quality(compared: DataFrame) -> DataFrame:
    """Compute the valid week count, scalar and weekly correlation for each series found in the reference."""
    return (
        compared.filter("is_shared_term")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("week_ratio").alias("n_weeks"),
            F.coalesce(F.median("week_ratio"), F.lit(1.0)).alias("scalar"),
            _weekly_correlation(F.lit(True)),
        )
    )


def reference_correlations(compared: DataFrame) -> DataFrame:
    """Correlate each series with its reference, over weekly means and over `n_days` daily values.

    A good stitch has a weekly correlation near 1. If `daily_corr` is also near 1, daily values add no information.
    """
    daily = F.col("index_value")
    weekly = F.col("ref_value")
    return (
        compared.filter("is_shared_term")
        .select("*", F.posexplode_outer("values").alias("slot", "index_value"))
        .groupBy(*SERIES_KEY)
        .agg(
            _weekly_correlation(F.col("slot") == 0),
            count_non_null_pairs(daily, weekly).alias("n_days"),
            pearson(daily, weekly).alias("daily_corr"),
        )
    )


def align_weeks(compared: DataFrame) -> DataFrame:
    """Return the weeks present in both the series and the reference, with both means and their ratio."""
    return compared.filter("is_shared_week").select(
        *SERIES_KEY,
        "week_end",
        "n_days",
        F.col("mean_value").alias("stitched_mean"),
        "ref_value",
        "week_ratio"
    )


def reference_weeks(reference: DataFrame, week_label: WeekLabel = "end") -> DataFrame:
    """Aggregate to one `ref_value` per series and `week_end`, regardless of which day labels the export's weeks."""
    week = week_end(F.col("obs_date"), week_label).alias("week_end")
    return reference.groupBy(*SERIES_KEY, week).agg(
        F.avg("index_value").alias("ref_value")
    )


def upsample_daily(weeks: DataFrame) -> DataFrame:
    """Repeat each `reference_weeks` row for all seven days of its week. The result is not real daily data."""
    days = F.explode(F.sequence(slot_date(F.lit(0)), F.col("week_end")))
    return weeks.select(*SERIES_KEY, days.alias("obs_date"), "week_end", "ref_value")


def match_terms(chunks: DataFrame, reference: DataFrame) -> DataFrame:
    """Flag each series from either input with `in_chunks` and `in_reference`. Calibration requires both."""
    tagged_keys = chunks.select(*SERIES_KEY, F.lit(True).alias("is_chunk")).unionByName(
        reference.select(*SERIES_KEY, F.lit(False).alias("is_chunk"))
    )
    return tagged_keys.groupBy(*SERIES_KEY).agg(
        F.bool_or("is_chunk").alias("in_chunks"),
        F.bool_or(~F.col("is_chunk")).alias("in_reference"),
    )


def _weekly_correlation(is_first_in_week: Column) -> Column:
    valid_mean = F.when(
        is_first_in_week & F.col("week_ratio").isNotNull(), F.col("mean_value")
    )
    return pearson(valid_mean, F.col("ref_value")).alias("daily_weekly_corr")
