"""Stitch independently scaled, overlapping chunks into one series on the first chunk's scale.

A seam is the boundary between a chunk and its predecessor. Its ratio is the median of previous value /
current value over the days where both are positive; the median makes it robust to spikes in the
overlap. A chunk's scale is the cumulative product of the ratios.

All operators here work on chunks partitioned by series. The output of `current_chunks` already is, after
two upstream shuffles; other inputs need one shuffle. This key limits skew: a popular term is distributed
across its datasets, and a wide dataset across its terms.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seamwise.functions.arrays import array_median, positive_ratios
from seamwise.functions.stats import positive_ratio, round_metric
from seamwise.keys import SERIES_KEY
from seamwise.operators.readings import explode_readings
from seamwise.operators.weeks import pack_weeks, unpack_days
from seamwise.options import BELOW_ONE_VALUE, DEFAULT_OPTIONS, StitchOptions, ZeroPolicy

# Compound scales are squared at every seam. A series outside these bounds is treated as diverged.
MIN_COMPOUND_SCALE = 1e-100
MAX_COMPOUND_SCALE = 1e100


def stitch(chunks: DataFrame, options: StitchOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Return the stitched series, with `n_chunks` counting the values averaged on each date."""
    return merge_mean(scale_chunks(chunks, options))


def scale_chunks(
    chunks: DataFrame, options: StitchOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Add the `measure_seams` columns, each chunk's `scale` and the series-level divergence flag `has_run_away`."""
    seams = measure_seams(chunks, options.zero_policy)
    return (
        compound_scale(seams)
        if options.scale_mode == "compound"
        else chain_scale(seams)
    )


def with_previous(chunks: DataFrame) -> DataFrame:
    """Add `prev_readings` (the term's readings in the immediately preceding chunk) and `in_first_chunk`."""
    chunk_window = _chunk_order_window()
    is_adjacent = F.lag("chunk_idx").over(chunk_window) == F.col("prev_chunk_idx")
    return chunks.withColumns(
        {
            "prev_readings": F.when(is_adjacent, F.lag("readings").over(chunk_window)),
            "in_first_chunk": F.first("prev_chunk_idx")
            .over(_cumulative_chunk_window())
            .isNull(),
        }
    )


def measure_seams(chunks: DataFrame, zero_policy: ZeroPolicy = "mask") -> DataFrame:
    """Add `n_overlap` (shared date count), `pair_ratios`, `n_valid` (their count) and `ratio` (their median).

    The ratio defaults to 1 when there is no valid pair. It is always 1 for a term missing from the first
    chunk, because that term has no baseline scale.
    """
    prev_readings = F.col("prev_readings")
    current_readings = F.col("readings")
    n_overlap = F.zeroifnull(F.array_size(_shared_dates())).cast("bigint")
    if zero_policy == "floor":
        prev_readings = _floor_zeros(prev_readings)
        current_readings = _floor_zeros(current_readings)
    ratio = F.when(F.col("in_first_chunk"), array_median(F.col("pair_ratios")))
    return (
        with_previous(chunks)
        .withColumns(
            {
                "n_overlap": n_overlap,
                "pair_ratios": positive_ratios(prev_readings, current_readings),
            }
        )
        .withColumns(
            {
                "n_valid": F.size("pair_ratios").cast("bigint"),
                "ratio": F.coalesce(ratio, F.lit(1.0)),
            }
        )
        .drop("prev_readings")
    )


def chain_scale(seams: DataFrame) -> DataFrame:
    """Set each chunk's scale to the cumulative product of the seam ratios."""
    scale = F.product("ratio").over(_cumulative_chunk_window())
    return seams.withColumns({"scale": scale, "has_run_away": F.lit(False)})


def compound_scale(seams: DataFrame) -> DataFrame:
    """Set each chunk's scale to its ratio times the previous scale squared: ratios 2, 2 give 1, 2, 8.

    A seam with no valid pairs carries the previous scale forward. `ratio` is overwritten with scale /
    previous scale, which is what the quality metrics describe in this mode.
    """
    measured_ratios = F.collect_list(F.when(F.col("n_valid") > 0, F.col("ratio"))).over(
        _cumulative_chunk_window()
    )
    scale = F.aggregate(
        "measured_ratios", F.lit(1.0), lambda acc, ratio: acc * acc * ratio
    )
    return (
        seams.withColumn("measured_ratios", measured_ratios)
        .withColumn("scale", scale)
        .drop("measured_ratios")
        .withColumn(
            "ratio",
            F.try_divide(
                "scale", F.lag("scale", default=1.0).over(_chunk_order_window())
            ),
        )
        .withColumn(
            "has_run_away",
            F.bool_or(_is_out_of_range()).over(Window.partitionBy(*SERIES_KEY)),
        )
    )


def runaway_series(scaled: DataFrame) -> DataFrame:
    """Return each series whose compound scale diverged, with its first out-of-range chunk."""
    out_of_range = scaled.filter(F.col("has_run_away") & _is_out_of_range())
    return out_of_range.groupBy(*SERIES_KEY).agg(F.min("chunk_idx").alias("chunk_idx"))


def rescale_chunks(scaled: DataFrame) -> DataFrame:
    """Explode chunks to one row per reading with its `scaled_value`, excluding diverged series."""
    return (
        scaled.filter("NOT has_run_away")
        .select(*SERIES_KEY, "chunk_idx", explode_readings(), "scale")
        .withColumn("scaled_value", F.col("index_value") * F.col("scale"))
    )


def scaled_readings(scaled: DataFrame) -> DataFrame:
    """Return the scaled values in the series schema, still with one row per chunk and date."""
    return rescale_chunks(scaled).select(
        *SERIES_KEY, "obs_date", F.col("scaled_value").alias("index_value")
    )


def merge_mean(scaled: DataFrame) -> DataFrame:
    """Average the scaled values of all chunks per date. Includes zeros, ignores nulls and leaves gaps unfilled."""
    days = unpack_days(pack_weeks(scaled_readings(scaled)))
    return days.select(
        *SERIES_KEY, "obs_date", "index_value", F.col("n_values").alias("n_chunks")
    )


def merge_latest(chunks: DataFrame) -> DataFrame:
    """Build the naive baseline: for each date, the unscaled value from the latest chunk that has one."""
    return (
        chunks.select(*SERIES_KEY, "chunk_idx", explode_readings())
        .groupBy(*SERIES_KEY, "obs_date")
        .agg(
            latest_value().alias("index_value"),
            F.max(_non_null_chunk_idx()).alias("source_chunk_idx"),
        )
    )


def latest_value() -> Column:
    """Return an aggregate expression for the last non-null unscaled value in chunk order."""
    return F.max_by("index_value", _non_null_chunk_idx())


def overlap_pairs(chunks: DataFrame) -> DataFrame:
    """Return the inputs to each seam ratio: both values on each shared date, and their ratio where valid."""
    obs_date = F.col("obs_date")
    return (
        with_previous(chunks)
        .withColumn("obs_date", F.explode(_shared_dates()))
        .select(
            *SERIES_KEY,
            "chunk_idx",
            "obs_date",
            F.col("prev_readings")[obs_date].alias("prev_value"),
            F.col("readings")[obs_date].alias("own_value"),
        )
        .withColumn(
            "pair_ratio", positive_ratio(F.col("prev_value"), F.col("own_value"))
        )
    )


def seam_ratios(scaled: DataFrame) -> DataFrame:
    """Return one row per first-chunk term and subsequent chunk, including chunks where the term is missing.

    Columns: the series key, chunk_idx, prev_chunk_idx, has_term, n_overlap, n_valid, ratio, scale.
    """
    return (
        _fill_missing_chunks(scaled)
        .select(
            *SERIES_KEY,
            "chunk_idx",
            F.lag("chunk_idx").over(_chunk_order_window()).alias("prev_chunk_idx"),
            "has_term",
            "n_overlap",
            "n_valid",
            "ratio",
            F.product("ratio").over(_cumulative_chunk_window()).alias("scale"),
        )
        .filter("prev_chunk_idx IS NOT NULL")
    )


def stitch_quality(scaled: DataFrame) -> DataFrame:
    """Compute the median, standard deviation and count of each series' ratios, including those defaulted to 1."""
    ratio = F.when(F.col("is_seam"), F.col("ratio"))
    return (
        _fill_missing_chunks(scaled)
        .groupBy(*SERIES_KEY)
        .agg(
            F.coalesce(F.median(ratio), F.lit(1.0)).alias("median_ratio"),
            F.zeroifnull(round_metric(F.stddev_pop(ratio))).alias("std_ratio"),
            F.count(ratio).alias("n_joins"),
        )
    )


def _fill_missing_chunks(scaled: DataFrame) -> DataFrame:
    """Return a row for each first-chunk term in every chunk of its dataset.

    The first chunk's row is exploded into a placeholder for each chunk in its chain, then aggregated with the
    term's actual rows. This preserves the seams an inner join would drop and avoids a shuffle.
    """
    is_actual_row = F.col("slot") == F.col("chunk_idx")

    def get_or_default(col_name: str, default: float) -> Column:
        return F.coalesce(
            F.max(F.when(is_actual_row, F.col(col_name))), F.lit(default)
        ).alias(col_name)

    return (
        scaled.filter("in_first_chunk AND NOT has_run_away")
        .withColumn("slot", F.explode(F.coalesce("chain", F.array("chunk_idx"))))
        .groupBy(*SERIES_KEY, "slot")
        .agg(
            F.bool_or(~is_actual_row).alias("is_seam"),
            F.bool_or(is_actual_row).alias("has_term"),
            get_or_default("n_overlap", 0),
            get_or_default("n_valid", 0),
            get_or_default("ratio", 1.0),
        )
        .withColumnRenamed("slot", "chunk_idx")
    )


def _is_out_of_range() -> Column:
    return ~F.col("scale").between(MIN_COMPOUND_SCALE, MAX_COMPOUND_SCALE)


def _non_null_chunk_idx() -> Column:
    return F.when(F.col("index_value").isNotNull(), F.col("chunk_idx"))


def _shared_dates() -> Column:
    return F.array_intersect(F.map_keys("prev_readings"), F.map_keys("readings"))


def _floor_zeros(readings: Column) -> Column:
    return F.transform_values(
        readings, lambda _, value: F.when(value == 0, BELOW_ONE_VALUE).otherwise(value)
    )


def _chunk_order_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("chunk_idx")


def _cumulative_chunk_window() -> WindowSpec:
    return _chunk_order_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
