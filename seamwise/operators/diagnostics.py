"""Stitching and calibration errors and warnings, reported as rows.

A failure in one dataset must not block the others, so nothing here raises. Each finding has a `dataset_id`, a
`severity` and a `code`, plus a `chunk_idx` or `term` where applicable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamwise.functions.text import first_matching_label
from seamwise.keys import CHUNK_KEY, DATASET_KEY, SERIES_KEY
from seamwise.operators.joins import join_per_series
from seamwise.operators.seam_checks import overlap_audit
from seamwise.operators.series_checks import NOISY_STD
from seamwise.operators.stitching import seam_ratios
from seamwise.operators.windows import expand_windows

ERRORS = (
    "no_chunks",
    "missing_chunk",
    "missing_term",
    "no_shared_terms",
    "runaway_scale",
)

# Codes that block a dataset from strict publication, most severe first.
BLOCKING_CODES = (*ERRORS, "short_overlap", "noisy_ratios")


def stitch_findings(scaled: DataFrame, calibration: DataFrame) -> DataFrame:
    """Return seam and calibration findings from scaled chunks and `calibration_quality`."""
    terms = scaled.select(*SERIES_KEY, "in_first_chunk", "has_run_away").distinct()
    terms = join_per_series(terms, calibration.select(*SERIES_KEY, "n_weeks"), "left")
    is_unmatched = F.col("n_weeks").isNull() & ~F.col("has_run_away")
    term_checks = {
        "late_term": ~F.col("in_first_chunk"),
        "not_in_reference": is_unmatched,
        "no_valid_week": F.col("n_weeks") == 0,
        "runaway_scale": F.col("has_run_away"),
    }
    seam_checks = {
        "missing_term": ~F.col("has_term"),
        "no_valid_overlap": F.col("n_valid") == 0,
    }
    datasets = terms.groupBy(*DATASET_KEY).agg(
        F.bool_and(is_unmatched).alias("shares_nothing")
    )
    return (
        _build_findings(terms, term_checks)
        .unionByName(_build_findings(seam_ratios(scaled), seam_checks))
        .unionByName(
            _build_findings(overlap_audit(scaled), {"short_overlap": F.col("is_short")})
        )
        .unionByName(
            _build_findings(datasets, {"no_shared_terms": F.col("shares_nothing")})
        )
    )


def delivery_findings(datasets: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return findings for planned datasets and windows with no delivered data."""
    delivered = chunks.select(*CHUNK_KEY).distinct()
    empty_datasets = datasets.select(*DATASET_KEY).join(
        chunks.select(*DATASET_KEY).distinct(), DATASET_KEY, "left_anti"
    )
    empty_windows = (
        expand_windows(datasets)
        .select(*CHUNK_KEY)
        .join(delivered, CHUNK_KEY, "left_anti")
    )
    return _build_findings(empty_datasets, {"no_chunks": F.lit(True)}).unionByName(
        _build_findings(empty_windows, {"missing_chunk": F.lit(True)})
    )


def noise_findings(stitching: DataFrame) -> DataFrame:
    """Return findings for series in `stitch_quality` whose `std_ratio` exceeds `NOISY_STD`."""
    return _build_findings(stitching, {"noisy_ratios": F.col("std_ratio") > NOISY_STD})


def withheld_datasets(findings: DataFrame) -> DataFrame:
    """Return the datasets blocked from strict publication, with the most severe code as `outcome`."""
    most_severe = first_matching_label(
        {code: F.bool_or(F.col("code") == code) for code in BLOCKING_CODES}
    )
    return (
        findings.filter(F.col("code").isin(*BLOCKING_CODES))
        .groupBy(*DATASET_KEY)
        .agg(most_severe.alias("outcome"))
    )


def _build_findings(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Emit one finding for each row of `df` and each check whose condition is true for that row."""

    def col_or_null(name: str, data_type: str) -> Column:
        return (
            F.col(name)
            if name in df.columns
            else F.lit(None).cast(data_type).alias(name)
        )

    codes = F.array(*[F.when(condition, code) for code, condition in checks.items()])
    severity = first_matching_label({"error": F.col("code").isin(*ERRORS)}, "warning")
    return (
        df.withColumn("code", F.explode(codes))
        .filter("code IS NOT NULL")
        .select(
            *DATASET_KEY,
            severity.alias("severity"),
            "code",
            col_or_null("chunk_idx", "int"),
            col_or_null("term", "string")
        )
    )
