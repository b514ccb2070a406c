"""Patterns that require daily resolution: day-of-week seasonality and single-day spikes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamwise.functions.arrays import array_median, let, expand_struct
from seamwise.functions.stats import nearly_equal, round_metric, safe_fraction
from seamwise.keys import DATASET_KEY, SERIES_KEY
from seamwise.operators.periods import join_overlapping_periods
from seamwise.operators.weeks import DAYS_PER_WEEK, pack_weeks, slot_date
from seamwise.scratch import materialize
from seamwise.tasks import spread

# A spike is at least SPIKE_RATIO times the median of the days within BASELINE_DAYS on either side.
SPIKE_RATIO = 2
BASELINE_DAYS = 2 * DAYS_PER_WEEK
MIN_BASELINE_VALUES = 14


def weekday_profile(series: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each weekday's ratio to its weekly mean, over complete weeks."""
    relative_value = F.col("value") / F.col("mean_value")
    return (
        pack_weeks(series)
        .filter((F.col("n_days") == DAYS_PER_WEEK) & (F.col("mean_value") > 0))
        .select(
            *SERIES_KEY,
            "mean_value",
            F.posexplode_outer("values").alias("slot", "value")
        )
        .groupBy(*SERIES_KEY, (F.col("slot") + 1).alias("iso_weekday"))
        .agg(
            F.count("*").alias("n_weeks"),
            F.avg(relative_value).alias("mean_relative"),
            round_metric(F.stddev_pop(relative_value)).alias("std_relative"),
        )
    )


def spike_days(series: DataFrame) -> DataFrame:
    """Find days with a value at least `SPIKE_RATIO` times their `baseline`, the median of the surrounding days.

    Surrounding values are collected once per week. `floor` is a lower bound on any baseline with enough values,
    so the median is computed only for the few days that could reach the threshold.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("week_end"))
    baseline_window = series_window.rangeBetween(-BASELINE_DAYS, BASELINE_DAYS)
    value = F.col("index_value")
    min_spike_value = SPIKE_RATIO * F.col("floor")
    return (
        pack_weeks(series)
        .withColumn("days", F.array_compact(F.transform("values", _dated_value)))
        .withColumn("nearby", F.flatten(F.collect_list("days").over(baseline_window)))
        .withColumn(
            "floor",
            F.get(F.sort_array("nearby.index_value"), MIN_BASELINE_VALUES // 2 - 1),
        )
        .select(*SERIES_KEY, "nearby", "floor", F.inline("days"))
        .filter(
            (value > 0)
            & ((value >= min_spike_value) | nearly_equal(value, min_spike_value))
        )
        .select(
            *SERIES_KEY,
            "obs_date",
            value,
            expand_struct(F.struct(_baseline().alias("baseline")))
        )
        .withColumn(
            "spike_ratio", round_metric(safe_fraction(value, F.col("baseline")))
        )
        .filter(F.col("spike_ratio") >= SPIKE_RATIO)
    )


def explain_spikes(
    spikes: DataFrame, datasets: DataFrame, geos: DataFrame, periods: DataFrame
) -> DataFrame:
    """Add the lowest `period_id` among the volatile periods covering each spike's date and geo, or null if none."""
    spike_key = [*SERIES_KEY, "obs_date"]
    obs_date = F.col("obs_date")
    materialized = materialize(spikes)
    n_spikes = materialized.count()
    dataset_geos = datasets.select(*DATASET_KEY, "geo").hint("merge")
    spike_geos = spread(materialized.select(*spike_key), DATASET_KEY, n_spikes).join(
        dataset_geos, DATASET_KEY, "left"
    )
    matches = join_overlapping_periods(spike_geos, obs_date, obs_date, geos, periods)
    spike_periods = (
        spread(matches, spike_key, n_spikes)
        .groupBy(*spike_key)
        .agg(F.min("period_id").alias("period_id"))
    )
    enriched = spread(materialized, spike_key, n_spikes).join(
        spike_periods.hint("merge"), spike_key, "left"
    )
    return enriched.select(*spikes.columns, "period_id")


def _dated_value(value: Column, slot: Column) -> Column:
    return F.when(
        value.isNotNull(),
        F.struct(slot_date(slot).alias("obs_date"), value.alias("index_value")),
    )


def _baseline() -> Column:
    nearby = F.filter(
        "nearby",
        lambda day: F.abs(F.datediff(day["obs_date"], "obs_date")).between(
            1, BASELINE_DAYS
        ),
    )
    return let(
        nearby["index_value"],
        lambda values: F.when(
            F.size(values) >= MIN_BASELINE_VALUES, array_median(values)
        ),
    )
