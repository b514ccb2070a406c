"""Data quality checks for missing, malformed, revised or high-volume delivered readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamwise.functions.arrays import (
    array_mean,
    array_median,
    has_repeats,
    positive_pairs,
    expand_struct,
)
from seamwise.functions.dates import days_in_range
from seamwise.functions.stats import round_metric
from seamwise.functions.text import decode_value, first_matching_label
from seamwise.keys import CHUNK_KEY, DATASET_KEY, SERIES_KEY
from seamwise.operators.places import dataset_places
from seamwise.operators.readings import (
    chunk_cells,
    chunk_dates,
    pack_downloads,
    non_null_dates,
    with_readings,
)
from seamwise.operators.windows import expand_windows

# At or below this median, a term's values are too coarse to give stable ratios.
SPARSE_MEDIAN = 5

LATE_AFTER = "INTERVAL 24 HOURS"
HEAVY_HITTER_SHARE = 0.005

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%, using 8 KB per group.
_SKETCH_BITS = 14


def refetch_worklist(datasets: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the planned windows in which some date has no value, labelled as missing or incomplete chunks."""
    start = F.col("start_date")
    end = F.col("end_date")
    n_covered = F.zeroifnull(
        F.array_size(F.filter("dates", lambda day: day.between(start, end)))
    )
    return (
        expand_windows(datasets)
        .join(chunk_dates(chunks, non_null_dates()), CHUNK_KEY, "left")
        .select(
            *CHUNK_KEY,
            start,
            end,
            (days_in_range(start, end) - n_covered).alias("n_missing_days"),
            first_matching_label(
                {"missing": F.col("dates").isNull()}, "incomplete"
            ).alias("reason"),
        )
        .filter("n_missing_days > 0")
    )


def redownload_revisions(chunk_rows: DataFrame) -> DataFrame:
    """Compare each download of a chunk with the previous one to measure the source's sampling noise.

    `level_ratio` is the change in scale, and `mean_revision` is the mean absolute difference after rescaling.
    """
    chunk_window = Window.partitionBy(*CHUNK_KEY)
    repeated_downloads = (
        chunk_rows.select(*CHUNK_KEY, "fetched_at")
        .distinct()
        .withColumn(
            "download_no", F.row_number().over(chunk_window.orderBy("fetched_at"))
        )
        .withColumn("n_downloads", F.count("*").over(chunk_window))
        .filter("n_downloads > 1")
    )
    join_key = [*CHUNK_KEY, "download_no", "term"]
    current = with_readings(
        pack_downloads(chunk_rows, CHUNK_KEY).join(
            repeated_downloads, [*CHUNK_KEY, "fetched_at"]
        )
    )
    previous = current.withColumn("download_no", F.col("download_no") + 1).select(
        *join_key, F.col("readings").alias("older")
    )
    level_ratio = array_median(
        F.transform("pairs", lambda pair: pair["left"] / pair["right"])
    )
    revisions = F.transform(
        "pairs", lambda pair: F.abs(pair["left"] - F.col("level_ratio") * pair["right"])
    )
    return (
        current.join(previous, join_key)
        .select(
            *join_key, positive_pairs(F.col("older"), F.col("readings")).alias("pairs")
        )
        .select("*", expand_struct(F.struct(level_ratio.alias("level_ratio"))))
        .select(
            *join_key,
            F.size("pairs").cast("bigint").alias("n_pairs"),
            "level_ratio",
            round_metric(array_mean(revisions)).alias("mean_revision"),
        )
    )


def sparse_terms(chunks: DataFrame) -> DataFrame:
    """Compute each series' share of zeros and of values in (0, 1), and flag search volume too low to stitch well."""
    value = F.col("index_value")
    frequency = F.col("frequency")

    def share_where(condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, frequency).otherwise(0)), F.sum(frequency)
        )

    return (
        chunk_cells(chunks)
        .groupBy(*SERIES_KEY, value)
        .agg(F.count(value).alias("frequency"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum(frequency).alias("n_values"),
            share_where(value == 0).alias("zero_share"),
            share_where((value > 0) & (value < 1)).alias("below_one_share"),
            F.percentile(value, 0.5, frequency).alias("median_value"),
        )
        .withColumn("is_sparse", F.col("median_value") <= SPARSE_MEDIAN)
    )


def count_cell_values(df: DataFrame) -> DataFrame:
    """Return each distinct raw cell value with its decoded number and row count."""
    value_counts = df.groupBy("raw_value").agg(F.count("*").alias("n_rows"))
    return value_counts.select(
        "raw_value", decode_value(F.col("raw_value")).alias("index_value"), "n_rows"
    )


def undated_rows(df: DataFrame) -> DataFrame:
    return df.filter("obs_date IS NULL").drop("obs_date")


def undecodable_cells(df: DataFrame) -> DataFrame:
    """Return the dated rows whose raw value cannot be decoded to a number."""
    return df.filter(
        F.col("obs_date").isNotNull() & decode_value(F.col("raw_value")).isNull()
    )


def conflicting_cells(downloads: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return one row per value where a packed download has multiple non-null values for the same term and date."""
    term_key = [*key_cols, "fetched_at", "term"]
    return (
        downloads.filter(has_repeats(F.col("cells.obs_date")))
        .select(*term_key, F.inline("cells"))
        .filter("index_value IS NOT NULL")
        .withColumn(
            "n_numbers", F.count("*").over(Window.partitionBy(*term_key, "obs_date"))
        )
        .filter("n_numbers > 1")
        .drop("n_numbers")
    )


def ingestion_stats_by_download(chunk_rows: DataFrame) -> DataFrame:
    """Count the total, late, undated and undecodable rows in each download."""
    return chunk_rows.groupBy(*CHUNK_KEY, "fetched_at").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("loaded_at") > F.col("fetched_at") + F.expr(LATE_AFTER)).alias(
            "n_late"
        ),
        F.count_if(F.col("obs_date").isNull()).alias("n_undated"),
        F.count_if(decode_value(F.col("raw_value")).isNull()).alias("n_undecoded"),
    )


def term_coverage(datasets: DataFrame, chunk_rows: DataFrame) -> DataFrame:
    """Count rows per geo and month, with approximate distinct counts of terms and datasets.

    HyperLogLog sketches are fixed-size and merged before the shuffle, so a skewed geo costs no more than others.
    """
    month = F.trunc("obs_date", "month").alias("month_start")
    per_series = (
        chunk_rows.filter("obs_date IS NOT NULL")
        .groupBy(*SERIES_KEY, month)
        .agg(F.count("*").alias("n_rows"))
    )
    # Hash the terms first because the sketch ignores empty strings.
    return (
        per_series.join(dataset_places(datasets), DATASET_KEY)
        .groupBy("geo", "month_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64("term"), _SKETCH_BITS)
            ).alias("approx_terms"),
            F.hll_sketch_estimate(F.hll_sketch_agg("dataset_id", _SKETCH_BITS)).alias(
                "approx_datasets"
            ),
        )
    )


def find_heavy_hitter_terms(
    chunk_rows: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the terms with at least `min_share` of all rows. Partial aggregation keeps exact counts cheap."""
    total_rows = chunk_rows.agg(F.count("*")).scalar()
    term_counts = chunk_rows.groupBy("term").agg(F.count("*").alias("n_rows"))
    return term_counts.filter(F.col("n_rows") / total_rows >= min_share)
