"""Data quality checks for the seams between consecutive chunks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamwise.functions.arrays import array_mean
from seamwise.functions.stats import round_metric
from seamwise.keys import CHUNK_KEY, DATASET_KEY, SERIES_KEY
from seamwise.operators.joins import join_per_series
from seamwise.operators.readings import chunk_dates
from seamwise.operators.series_checks import NOISY_STD
from seamwise.operators.stitching import latest_value, rescale_chunks, with_previous

MIN_OVERLAP_DAYS = 3

# Days compared on each side of a seam to measure a jump. A full week cancels out day-of-week effects.
JUMP_DAYS = 7

MAX_SHIFT_DAYS = 3
MIN_SHIFT_PAIRS = 5

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def overlap_audit(chunks: DataFrame) -> DataFrame:
    """Count the dates each chunk shares with the previous chunk, across all terms and regardless of value."""
    chunk_window = Window.partitionBy(*DATASET_KEY).orderBy("chunk_idx")
    shared_dates = F.array_intersect(F.lag("dates").over(chunk_window), "dates")
    return (
        chunk_dates(chunks, F.map_keys("readings"))
        .select(
            *CHUNK_KEY,
            F.lag("chunk_idx").over(chunk_window).alias("prev_chunk_idx"),
            F.size(shared_dates).cast("bigint").alias("n_shared_dates"),
        )
        .filter("prev_chunk_idx IS NOT NULL")
        .withColumn("is_short", F.col("n_shared_dates") < MIN_OVERLAP_DAYS)
    )


def seam_alerts(seams: DataFrame) -> DataFrame:
    """Return the series in `seam_ratios` with a short overlap, an unmeasured seam, or high-variance ratios."""
    return (
        seams.groupBy(*SERIES_KEY)
        .agg(
            F.count_if(F.col("n_overlap") < MIN_OVERLAP_DAYS).alias("n_short"),
            F.count_if(F.col("n_valid") == 0).alias("n_unmeasured"),
            round_metric(F.stddev_pop("ratio")).alias("std_ratio"),
        )
        .filter(
            (F.col("n_short") > 0)
            | (F.col("n_unmeasured") > 0)
            | (F.col("std_ratio") > NOISY_STD)
        )
    )


def seam_jumps(scaled: DataFrame) -> DataFrame:
    """Measure the level shift at each seam, for both the stitched and the naively concatenated series.

    A jump is the mean of the week starting on the seam date divided by the mean of the previous week.
    The seams are repartitioned by series, which avoids shuffling the daily rows.
    """
    seam_dates = (
        scaled.filter("prev_chunk_idx IS NOT NULL")
        .groupBy(*CHUNK_KEY)
        .agg(F.min(F.array_min(F.map_keys("readings"))).alias("seam_date"))
    )
    seams = scaled.select(*SERIES_KEY, F.explode("chain").alias("chunk_idx")).join(
        seam_dates.hint("merge"), CHUNK_KEY
    )
    daily_values = (
        rescale_chunks(scaled)
        .groupBy(*SERIES_KEY, "obs_date")
        .agg(F.avg("scaled_value").alias("stitched"), latest_value().alias("naive"))
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list(F.struct("obs_date", "stitched", "naive")).alias("days"))
    )

    def days_from_seam(day: Column) -> Column:
        return F.datediff(day["obs_date"], "seam_date")

    def compute_jump(field: str) -> Column:
        mean_after = array_mean(
            F.filter("around", lambda day: days_from_seam(day) >= 0)[field]
        )
        mean_before = array_mean(
            F.filter("around", lambda day: days_from_seam(day) < 0)[field]
        )
        return F.try_divide(mean_after, mean_before).alias(f"{field}_jump")

    days_near_seam = F.filter(
        "days", lambda day: days_from_seam(day).between(-JUMP_DAYS, JUMP_DAYS - 1)
    )
    return (
        join_per_series(seams, daily_values, "left")
        .withColumn("around", F.sort_array(days_near_seam))
        .select(
            *SERIES_KEY,
            "chunk_idx",
            "seam_date",
            compute_jump("stitched"),
            compute_jump("naive"),
        )
    )


def misaligned_chunks(chunks: DataFrame) -> DataFrame:
    """Find the date shift, within `MAX_SHIFT_DAYS`, that best aligns each chunk with the previous chunk.

    Two exports of the same days differ by a constant factor, so the standard deviation of their log ratios
    is near zero at the correct alignment. All terms are pooled because an export has a single scale.
    """
    current_dates = F.map_keys("readings")
    shifts = F.sequence(F.lit(-MAX_SHIFT_DAYS), F.lit(MAX_SHIFT_DAYS))
    shift_stats = (
        with_previous(chunks)
        .withColumns(
            {
                "reach_first": F.date_sub(F.array_min(current_dates), MAX_SHIFT_DAYS),
                "reach_last": F.date_add(F.array_max(current_dates), MAX_SHIFT_DAYS),
            }
        )
        .select("*", F.explode("prev_readings").alias("prev_date", "prev_value"))
        .filter(
            "prev_value > 0 AND prev_date >= reach_first AND prev_date <= reach_last"
        )
        .withColumn("shift", F.explode(shifts))
        .withColumn("own_value", F.col("readings")[F.date_sub("prev_date", "shift")])
        .filter("own_value > 0")
        .groupBy(*CHUNK_KEY, "shift")
        .agg(
            round_metric(
                F.stddev_pop(F.ln(F.col("prev_value") / F.col("own_value")))
            ).alias("spread"),
            F.count("*").alias("n_pairs"),
        )
        .filter(F.col("n_pairs") >= MIN_SHIFT_PAIRS)
    )
    best = F.min(
        F.struct("spread", F.abs("shift").alias("distance"), "shift", "n_pairs")
    )
    return (
        shift_stats.groupBy(*CHUNK_KEY)
        .agg(
            F.max(F.when(F.col("shift") == 0, F.col("spread"))).alias(
                "unshifted_spread"
            ),
            best["shift"].alias("best_shift"),
            best["spread"].alias("best_spread"),
            best["n_pairs"].alias("n_pairs"),
        )
        .filter("unshifted_spread IS NOT NULL")
    )


def ratio_quantiles(datasets: DataFrame, seams: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the measured `seam_ratios` per window design (chunk and overlap length)."""
    design_cols = ["chunk_days", "overlap_days"]
    return (
        seams.filter("n_valid > 0")
        .join(datasets.select(*DATASET_KEY, *design_cols), DATASET_KEY)
        .groupBy(*design_cols)
        .agg(
            F.count("*").alias("n_seams"),
            F.percentile_approx("ratio", list(_QUANTILES.values())).alias("quantiles"),
        )
        .select(
            *design_cols,
            "n_seams",
            *[F.col("quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )
