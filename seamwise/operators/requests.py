"""Validate user-entered requests and plan their downloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamwise.functions.arrays import expand_struct
from seamwise.functions.dates import days_in_range, parse_ymd
from seamwise.functions.text import first_matching_label, split_terms
from seamwise.functions.urls import (
    DEFAULT_BASE_URL,
    build_comparison_params,
    build_download_url,
)
from seamwise.operators.places import place
from seamwise.operators.windows import expand_windows, window_count, window_dates
from seamwise.options import (
    DEFAULT_CHUNK_DAYS,
    DEFAULT_CHUNK_FOLDER,
    DEFAULT_LOCALE,
    DEFAULT_OVERLAP_DAYS,
    MAX_DAILY_DAYS,
    MAX_HOURLY_DAYS,
    MAX_TERMS,
    REFERENCE_FILE,
)


def validate_requests(
    raw_requests: DataFrame, keep_empty_geo: bool = False, limit_terms: bool = True
) -> DataFrame:
    """Parse `plan_requests` rows, apply defaults and add a `status`: ok, or the first validation error.

    The planning operators in this module take this table as input and use only its accepted rows.
    """
    settings = F.struct(
        parse_ymd(F.col("start_text")).alias("start_date"),
        parse_ymd(F.col("end_text")).alias("end_date"),
        F.coalesce("chunk_days", F.lit(DEFAULT_CHUNK_DAYS)).alias("chunk_days"),
        F.coalesce("overlap_days", F.lit(DEFAULT_OVERLAP_DAYS)).alias("overlap_days"),
        split_terms(F.col("terms_text")).alias("terms"),
        F.coalesce("hl", F.lit(DEFAULT_LOCALE)).alias("hl"),
        F.regexp_replace(
            F.coalesce("out_dir", F.lit(DEFAULT_CHUNK_FOLDER)), r"/+\z", ""
        ).alias("out_dir"),
        first_matching_label(
            {"weekly": F.col("wanted").rlike(r"(?iU)\A\s*weekly\s*\z")}, "daily"
        ).alias("wanted_resolution"),
    )
    status = first_matching_label(
        {
            "no_terms": F.size("terms") == 0,
            "too_many_terms": (F.size("terms") > MAX_TERMS) & F.lit(limit_terms),
            "bad_date": F.col("start_date").isNull() | F.col("end_date").isNull(),
            "overlap_too_long": F.col("chunk_days") <= F.col("overlap_days"),
            "chunk_too_long": F.col("chunk_days") > MAX_DAILY_DAYS,
            "negative_overlap": F.col("overlap_days") < 0,
        },
        otherwise="ok",
    )
    url_params = build_comparison_params(
        F.col("geo"), F.array_join("terms", ","), F.col("hl"), keep_empty_geo
    )
    cleaned = raw_requests.select(
        "request_id", "submitted_at", "geo", expand_struct(settings)
    )
    return cleaned.withColumns({"status": status, "url_parameters": url_params})


def filter_accepted(requests: DataFrame) -> DataFrame:
    return requests.filter("status = 'ok'")


def rejected_requests(raw_requests: DataFrame, limit_terms: bool = True) -> DataFrame:
    """Return the original `plan_requests` rows that fail validation, with the rejection `reason`."""
    invalid = validate_requests(raw_requests, limit_terms=limit_terms).filter(
        "status != 'ok'"
    )
    return raw_requests.join(
        invalid.select("request_id", F.col("status").alias("reason")), "request_id"
    )


def route_resolution(requests: DataFrame) -> DataFrame:
    """Add the native resolution of a single download, whether stitching is needed, and the number of downloads."""
    n_days = F.col("n_days")
    native_resolution = first_matching_label(
        {"hourly": n_days <= MAX_HOURLY_DAYS, "daily": n_days <= MAX_DAILY_DAYS},
        "weekly",
    )
    needs_stitching = (F.col("wanted_resolution") == "daily") & (
        n_days > MAX_DAILY_DAYS
    )
    return (
        filter_accepted(requests)
        .withColumn("n_days", days_in_range(F.col("start_date"), F.col("end_date")))
        .filter(n_days > 0)
        .withColumns(
            {
                "native_resolution": native_resolution,
                "needs_stitching": needs_stitching,
                "n_downloads": F.when(
                    needs_stitching, window_count(n_days) + 1
                ).otherwise(1),
            }
        )
    )


def chunk_manifests(requests: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Return one row per window of each accepted request, with its download URL and output path."""
    windows = with_chunk_addresses(expand_windows(filter_accepted(requests)), base_url)
    return windows.select(
        "request_id", "chunk_idx", "start_date", "end_date", "url", "file_path"
    )


def with_chunk_addresses(
    windows: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Add `url` and `file_path` to windows that include their request's settings."""
    start = F.col("start_date")
    end = F.col("end_date")
    return windows.withColumns(
        {
            "url": build_download_url(start, end, F.col("url_parameters"), base_url),
            "file_path": _chunk_path(F.col("chunk_idx"), start, end),
        }
    )


def manifest_documents(
    requests: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Build each accepted request's `manifest`, an ordered array of its windows in the manifest file schema."""

    def build_entry(chunk_idx: Column) -> Column:
        start, end = window_dates(chunk_idx).values()
        return F.struct(
            chunk_idx.alias("index"),
            start.alias("start"),
            end.alias("end"),
            build_download_url(start, end, F.col("url_parameters"), base_url).alias(
                "url"
            ),
            _chunk_path(chunk_idx, start, end).alias("filename"),
        )

    placeholders = F.array_repeat(
        F.lit(0), window_count(days_in_range(F.col("start_date"), F.col("end_date")))
    )
    return filter_accepted(requests).select(
        "request_id",
        F.transform(placeholders, lambda _, i: build_entry(i)).alias("manifest"),
    )


def download_worklist(
    requests: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Expand each request into its downloads: a single export, or a weekly reference followed by the chunks.

    Adds `download_no`, `kind`, `url` and `file_path`, and replaces the request's date range with the download's.
    `file_path` is null for a single export because the user chooses its file name.
    """
    download_no = F.col("download_no")
    kind = F.col("kind")
    date_cols = {
        name: F.when(kind == "chunk", window_date).otherwise(F.col(name))
        for name, window_date in window_dates(download_no - 1).items()
    }
    start = F.col("start_date")
    end = F.col("end_date")
    reference_path = F.concat("out_dir", F.lit(f"/{REFERENCE_FILE}"))
    file_path = F.when(kind == "chunk", _chunk_path(download_no - 1, start, end)).when(
        kind == "reference", reference_path
    )
    return (
        route_resolution(requests)
        .withColumn(
            "download_no", F.explode(F.sequence(F.lit(0), F.col("n_downloads") - 1))
        )
        .withColumn(
            "kind",
            first_matching_label(
                {"single": ~F.col("needs_stitching"), "reference": download_no == 0},
                "chunk",
            ),
        )
        .withColumns(date_cols)
        .withColumns(
            {
                "url": build_download_url(
                    start, end, F.col("url_parameters"), base_url
                ),
                "file_path": file_path,
            }
        )
    )


def shared_downloads(requests: DataFrame) -> DataFrame:
    """Find downloads shared by multiple requests, ignoring term order, locale and output directory.

    A request never lists the same date range twice, so the row count equals the request count.
    """
    term_set = F.array_join(F.sort_array(F.array_distinct("terms")), ",")
    return (
        download_worklist(requests.withColumn("term_set", term_set))
        .groupBy(place(), "term_set", "start_date", "end_date")
        .agg(
            F.count("*").alias("n_requests"),
            F.min(F.struct("submitted_at", "request_id"))["request_id"].alias(
                "first_request_id"
            ),
        )
        .filter("n_requests > 1")
    )


def _chunk_path(chunk_idx: Column, start: Column, end: Column) -> Column:
    padded_idx = F.concat(
        F.when(chunk_idx < 10, "0").otherwise(""), chunk_idx.cast("string")
    )
    file_stem = F.concat_ws(
        "_", F.lit("chunk"), padded_idx, start.cast("string"), end.cast("string")
    )
    return F.concat("out_dir", F.lit("/"), file_stem, F.lit(".csv"))
