"""Data quality audits for downloaded files: content profiles, source URL checks and duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamwise.functions.arrays import let
from seamwise.functions.dates import (
    SLASH_DATE_PATTERN,
    is_month_first,
    parse_locale_date,
)
from seamwise.functions.text import (
    join_matching_labels,
    decode_value,
    first_matching_label,
    split_terms,
)
from seamwise.functions.urls import asked_range, form_decode, get_raw_query_param
from seamwise.keys import BUNDLE_FILE_KEY
from seamwise.operators.hot_groups import with_group_totals
from seamwise.options import MAX_TERMS
from seamwise.scratch import materialize
from seamwise.sources.exports import (
    current_files,
    deduplicate_files,
    line_value,
    parse_exports,
)


def with_profile(exports: DataFrame) -> DataFrame:
    """Add counts, date range, peak and resolution to parsed exports; all null unless the status is ok."""
    dates = F.col("dated_lines.obs_date")
    n_terms = F.array_size("terms")
    n_dated = F.array_size("dated_lines").cast("bigint")
    numeric_values = F.array_compact(
        F.transform(F.flatten("dated_lines.cells"), decode_value)
    )
    profile = {
        "n_terms": n_terms,
        "n_dated": n_dated,
        "n_dropped": F.array_size("dropped_lines").cast("bigint"),
        "n_null_cells": n_terms * n_dated - F.array_size("numbers"),
        "first_date": F.array_min(dates),
        "last_date": F.array_max(dates),
        "peak": F.array_max("numbers"),
        "resolution": F.when(F.col("status") == "ok", _infer_resolution(dates)),
    }
    return (
        exports.withColumn("numbers", numeric_values)
        .withColumns(profile)
        .drop("numbers")
    )


def current_exports(files: DataFrame) -> DataFrame:
    """Parse and profile the latest download for each path."""
    return with_profile(parse_exports(current_files(files)))


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status and profile, and whether it is the latest download for its path."""
    latest_files = current_files(
        files.select(*BUNDLE_FILE_KEY, "downloaded_at", "file_id")
    )
    latest_flags = latest_files.select("file_id", F.lit(True).alias("is_newest"))
    profiles = with_profile(parse_exports(deduplicate_files(files)))
    return profiles.join(latest_flags, "file_id", "left").select(
        "file_id",
        "status",
        F.col("is_newest").isNotNull().alias("is_current"),
        "n_terms",
        "n_dated",
        "n_dropped",
        "n_null_cells",
        "first_date",
        "last_date",
        "peak",
        "resolution",
    )


def audit_source_urls(files: DataFrame) -> DataFrame:
    """Parse the query parameters of each file's source URL and flag mistakes that silently change the data."""
    url = F.col("source_url")
    requested_range = F.col("asked_range")
    start, end = asked_range(url)
    is_preset = F.coalesce(
        (requested_range == "all") | requested_range.startswith("today"), F.lit(False)
    )
    findings = join_matching_labels(
        {
            "preset_range": is_preset,
            "bad_range": start.isNull() & ~is_preset,
            "plus_for_space": get_raw_query_param(url, "date").contains("+"),
            "empty_geo": F.col("geo") == "",
            "no_terms": F.col("n_terms") == 0,
            "too_many_terms": F.col("n_terms") > MAX_TERMS,
        }
    )
    query_params = {
        "asked_range": form_decode(get_raw_query_param(url, "date")),
        "geo": form_decode(get_raw_query_param(url, "geo")),
        "n_terms": F.size(split_terms(form_decode(get_raw_query_param(url, "q")))),
    }
    return (
        files.select("file_id", "source_url")
        .distinct()
        .withColumns(query_params)
        .select(
            "file_id",
            start.alias("start_date"),
            end.alias("end_date"),
            "geo",
            "n_terms",
            F.when(url.isNull(), "no_url").otherwise(findings).alias("findings"),
        )
    )


def detect_date_order(exports: DataFrame) -> DataFrame:
    """Detect the day/month order that parses the most slash dates in each export and compare it to the locale's."""

    def count_valid_dates(month_first: bool) -> Column:
        valid_dates = F.filter(
            "slashed",
            lambda text: parse_locale_date(text, F.lit(month_first)).isNotNull(),
        )
        return F.size(valid_dates).cast("bigint")

    date_cells = F.concat("dated_lines.date_text", "dropped_lines.date_text")
    count_diff = F.col("n_day_first") - F.col("n_month_first")
    detected = first_matching_label(
        {"day_first": count_diff > 0, "month_first": count_diff < 0}, "ambiguous"
    )
    expected = first_matching_label(
        {"month_first": is_month_first(F.col("hl"))}, "day_first"
    )
    return (
        exports.withColumn(
            "slashed", F.filter(date_cells, lambda text: text.rlike(SLASH_DATE_PATTERN))
        )
        .filter(F.size("slashed") > 0)
        .withColumns(
            {
                "n_day_first": count_valid_dates(False),
                "n_month_first": count_valid_dates(True),
            }
        )
        .select(
            "file_id",
            F.size("slashed").cast("bigint").alias("n_slash"),
            "n_day_first",
            "n_month_first",
            detected.alias("detected_order"),
            expected.alias("locale_order"),
            ((count_diff != 0) & (detected != expected)).alias("is_conflict"),
        )
    )


def dropped_lines(exports: DataFrame) -> DataFrame:
    """Return the line number and date text of each export line dropped for lacking a valid date."""
    lines = exports.select("file_id", F.inline("dropped_lines"))
    return lines.select("file_id", "line_no", "date_text")


def header_terms(exports: DataFrame) -> DataFrame:
    """Return each export header with its parsed term, flagging headers in a file that map to the same term."""
    term = F.col("terms")[F.col("term_pos")]
    is_collision = F.size(F.array_remove("terms", term)) < F.size("terms") - 1
    headers = exports.select(
        "file_id", "terms", F.posexplode("headers").alias("term_pos", "header")
    )
    return headers.select(
        "file_id",
        "term_pos",
        "header",
        term.alias("term"),
        is_collision.alias("is_collision"),
    )


def duplicate_downloads(exports: DataFrame) -> DataFrame:
    """Find parsed exports with identical terms, dates and values, regardless of layout.

    Files are compared by content hash, so only one small row per file is shuffled.
    """

    def serialize_cells(line: Column) -> Column:
        return F.transform(
            "terms",
            lambda term, pos: F.concat_ws(
                ":",
                line["obs_date"],
                term,
                F.coalesce(line_value(line, pos).cast("string"), F.lit("")),
            ),
        )

    # Terms cannot contain colons or newlines, so different contents never serialize to the same string.
    content = F.array_join(
        F.array_distinct(
            F.sort_array(F.flatten(F.transform("dated_lines", serialize_cells)))
        ),
        "\n",
    )
    digests = materialize(
        exports.filter("fault IS NULL").select(
            "file_id", *BUNDLE_FILE_KEY, F.sha2(content, 256).alias("digest")
        )
    )
    aggregations = {
        "first_file_id": (F.min, F.col("file_id")),
        "n_files": (F.sum, F.lit(1)),
    }
    return (
        with_group_totals(digests, ["digest"], "file_id", aggregations)
        .filter("n_files > 1")
        .drop("digest")
    )


def _infer_resolution(dates: Column) -> Column:
    """Infer the resolution from the smallest gap between distinct dates, since headers are unreliable."""
    gaps = let(
        F.sort_array(F.array_distinct(dates)),
        lambda sorted_dates: F.transform(
            sorted_dates, lambda day, i: F.datediff(day, F.get(sorted_dates, i - 1))
        ),
    )
    return let(
        F.array_min(gaps),
        lambda gap: first_matching_label(
            {"daily": gap == 1, "weekly": gap == 7}, "other"
        ),
    )
