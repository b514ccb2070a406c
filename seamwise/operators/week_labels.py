"""Detect whether a reference's Sunday dates mark the start or the end of each week.

Exports don't specify this, and with the wrong label the weeks compared in calibration overlap by only one
day. Each series is therefore evaluated under both labels, and the one with the higher correlation is selected.
"""

from typing import get_args

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamwise.functions.dates import week_end
from seamwise.functions.stats import pearson, positive_ratio, round_metric
from seamwise.functions.text import first_matching_label
from seamwise.keys import DATASET_KEY, SERIES_KEY
from seamwise.operators.joins import join_per_series
from seamwise.operators.weeks import pack_weeks, unpack_days
from seamwise.options import WeekLabel

# A label is selected only if its correlation exceeds the other's by more than this margin.
LABEL_MARGIN = 1e-6


def detect_week_label(series: DataFrame, reference: DataFrame) -> DataFrame:
    """Return each series' weekly correlation under both labels, and the best-fitting label or `unknown`."""
    margin = round_metric(_start_label_margin())
    label = first_matching_label(
        {"start": margin > LABEL_MARGIN, "end": margin < -LABEL_MARGIN}, "unknown"
    )
    return _evaluate_both_labels(series, reference).select(
        *SERIES_KEY, "end_corr", "start_corr", label.alias("week_label")
    )


def calibrate_by_detected_label(series: DataFrame, reference: DataFrame) -> DataFrame:
    """Calibrate each series using the `week_label` that best fits its dataset.

    An export has a single label, so correlation margins are summed across its terms, defaulting to `end` when
    inconclusive. Terms missing from the reference get a null label and pass through unchanged.
    """
    is_week_start = (
        round_metric(
            F.sum(_start_label_margin()).over(Window.partitionBy(*DATASET_KEY))
        )
        > LABEL_MARGIN
    )
    label = first_matching_label({"start": is_week_start}, "end")
    labelled = _evaluate_both_labels(series, reference).withColumn("week_label", label)
    label_scalar = F.when(
        F.col("week_label") == "start", F.col("start_scalar")
    ).otherwise(F.col("end_scalar"))
    scalar = F.coalesce(label_scalar, F.lit(1.0))
    return join_per_series(unpack_days(pack_weeks(series)), labelled, "left").select(
        *SERIES_KEY,
        "obs_date",
        (F.col("index_value") * scalar).alias("index_value"),
        scalar.alias("scalar"),
        "week_label",
    )


def _evaluate_both_labels(series: DataFrame, reference: DataFrame) -> DataFrame:
    """Compute the weekly correlation and scalar per label for series present in both inputs, in one pass over each."""
    labels = get_args(WeekLabel)

    def compute_weekly_means(days: DataFrame) -> DataFrame:
        obs_date = F.col("obs_date")
        weeks = [
            F.struct(
                F.lit(label).alias("label"), week_end(obs_date, label).alias("week_end")
            )
            for label in labels
        ]
        labelled_days = days.select(
            *SERIES_KEY, "index_value", F.inline(F.array(*weeks))
        )
        return labelled_days.groupBy(*SERIES_KEY, "label", "week_end").agg(
            F.avg("index_value").alias("mean_value")
        )

    def build_metrics(label: WeekLabel) -> list[Column]:
        ratio = F.when(F.col("label") == label, F.col("week_ratio"))
        return [
            pearson(
                F.when(ratio.isNotNull(), F.col("mean_value")), F.col("ref_value")
            ).alias(f"{label}_corr"),
            F.coalesce(F.median(ratio), F.lit(1.0)).alias(f"{label}_scalar"),
        ]

    # The two labels end their weeks on different weekdays, so they can share a map without key collisions.
    by_week = F.map_from_entries(
        F.collect_list(F.struct("week_end", "mean_value"))
    ).alias("by_week")
    reference_lookup = compute_weekly_means(reference).groupBy(*SERIES_KEY).agg(by_week)
    return (
        join_per_series(
            compute_weekly_means(unpack_days(pack_weeks(series))), reference_lookup
        )
        .withColumn("ref_value", F.col("by_week")[F.col("week_end")])
        .withColumn(
            "week_ratio", positive_ratio(F.col("ref_value"), F.col("mean_value"))
        )
        .groupBy(*SERIES_KEY)
        .agg(*[metric for label in labels for metric in build_metrics(label)])
    )


def _start_label_margin() -> Column:
    return F.col("start_corr") - F.col("end_corr")
