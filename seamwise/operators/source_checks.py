"""Validate the contents of each export against its recorded source URL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamwise.functions.dates import days_in_range
from seamwise.functions.text import (
    first_matching_label,
    header_term,
    split_terms,
    strip,
)
from seamwise.functions.urls import asked_range, form_decode, get_raw_query_param
from seamwise.operators.provenance import with_geography
from seamwise.operators.weeks import DAYS_PER_WEEK
from seamwise.options import MAX_DAILY_DAYS
from seamwise.scratch import materialize


def verify_sources(export_profiles: DataFrame, geos: DataFrame) -> DataFrame:
    """Check the terms, geography, date range and resolution of each profiled export with dated rows against its URL.

    A check is null if the URL or header lacks the information it needs. The verdict is `mismatch` if any check
    fails, `unverified` if the URL has no terms or no date range, and `verified` otherwise.
    """
    url = F.col("source_url")
    requested_terms = F.col("asked")
    requested_terms_expr = F.array_remove(
        F.transform(
            split_terms(form_decode(get_raw_query_param(url, "q"))), header_term
        ),
        "",
    )
    start, end = asked_range(url)
    is_weekly = F.col("resolution") == "weekly"
    max_offset_days = F.greatest(
        F.abs(F.datediff("first_date", start)), F.abs(F.datediff("last_date", end))
    )
    checked = materialize(
        with_geography(export_profiles.filter("n_dated > 0"), geos)
        .withColumn("asked", requested_terms_expr)
        .select(
            "file_id",
            "geography",
            F.array_distinct(
                F.flatten(F.transform("headers", _parenthesized_suffixes))
            ).alias("endings"),
            F.when(
                F.size(requested_terms) > 0,
                F.size(F.array_except(requested_terms, "terms")),
            ).alias("n_missing_terms"),
            F.when(
                F.size(requested_terms) > 0,
                F.size(F.array_except("terms", requested_terms)),
            ).alias("n_extra_terms"),
            (
                max_offset_days <= F.when(is_weekly, DAYS_PER_WEEK - 1).otherwise(0)
            ).alias("range_ok"),
            (is_weekly == (days_in_range(start, end) > MAX_DAILY_DAYS)).alias(
                "resolution_ok"
            ),
        )
    )
    geo_checks = (
        checked.withColumn("geo_name", F.explode("endings"))
        .join(geos, "geo_name", "left_semi")
        .groupBy("file_id")
        .agg(F.bool_and(F.col("geo_name") == F.col("geography")).alias("place_ok"))
    )
    has_failed = F.expr(
        "n_missing_terms > 0 OR n_extra_terms > 0 OR NOT (place_ok AND range_ok AND resolution_ok)"
    )
    is_unverified = F.expr("n_missing_terms IS NULL OR range_ok IS NULL")
    verdict = first_matching_label(
        {"mismatch": has_failed, "unverified": is_unverified}, "verified"
    ).alias("verdict")
    return checked.join(geo_checks, "file_id", "left").select(
        "file_id",
        "n_missing_terms",
        "n_extra_terms",
        "place_ok",
        "range_ok",
        "resolution_ok",
        verdict,
    )


def _parenthesized_suffixes(cell: Column) -> Column:
    """Extract every NAME for which the cell ends in `: (NAME)`. A name may itself contain that pattern."""
    return F.regexp_extract_all(strip(cell), F.lit(r"(?s): \((?=(.*)\)\z)"), 1)
