"""Queries that plan downloads and their output paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamwise.jobs import planning
from seamwise.operators import periods, requests, windows
from seamwise.scratch import scratch_folder
from seamwise.sinks.documents import read_documents
from seamwise.sources.tables import read_table, read_tables


def audit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's effective settings and status: ok, or its first validation error."""
    return _read_validated_requests(spark, data_dir).select(
        "request_id",
        "status",
        "start_date",
        "end_date",
        "chunk_days",
        "overlap_days",
        F.array_join("terms", ",").alias("terms"),
        F.size("terms").alias("n_terms"),
    )


def split_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request's cleaned terms into one row per term, with its position in the request."""
    return _read_validated_requests(spark, data_dir).select(
        "request_id", F.posexplode("terms").alias("term_pos", "term")
    )


def route_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each request needs a single download or stitched daily chunks."""
    return requests.route_resolution(_read_validated_requests(spark, data_dir)).select(
        "request_id",
        "n_days",
        "native_resolution",
        "wanted_resolution",
        "needs_stitching",
        "n_downloads",
    )


def plan_chunk_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each accepted request's overlapping windows, with their URLs and file names."""
    raw_requests = read_table(spark, data_dir, "plan_requests")
    return planning.write_manifests(
        raw_requests, scratch_folder(spark, "manifests"), packed=True
    )


def write_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON manifest for each accepted request and read it back."""
    folder = scratch_folder(spark, "manifests")
    planning.write_manifests(
        read_table(spark, data_dir, "plan_requests"), folder, packed=True
    )
    return read_documents(
        spark, folder, "manifests", "request_id", "manifest", packed=True
    )


def plan_download_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downloads each request needs: a single export, or a weekly reference plus daily chunks."""
    return planning.write_worklist(
        read_table(spark, data_dir, "plan_requests"), scratch_folder(spark, "worklist")
    )


def plan_term_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request's terms into batches of at most five that share its most requested term as an anchor."""
    return planning.write_term_batches(
        read_table(spark, data_dir, "plan_requests"), scratch_folder(spark, "batches")
    )


def shared_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downloads shared by multiple requests, to avoid duplicate calls to the rate-limited source."""
    return requests.shared_downloads(_read_validated_requests(spark, data_dir))


def volatile_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the planned chunk overlaps that fall in a known volatile period."""
    geos, volatile_periods = read_tables(spark, data_dir, "geos", "volatile_periods")
    return periods.volatile_overlaps(
        _read_validated_requests(spark, data_dir), geos, volatile_periods
    )


def replan_around_volatile_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each accepted request's windows to minimize the number of overlaps that intersect a volatile period."""
    geos, volatile_periods = read_tables(spark, data_dir, "geos", "volatile_periods")
    return periods.replan_windows(
        _read_validated_requests(spark, data_dir), geos, volatile_periods
    )


def expand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned date range of every chunk in each dataset."""
    planned_windows = windows.expand_windows(read_table(spark, data_dir, "datasets"))
    return planned_windows.select("dataset_id", "chunk_idx", "start_date", "end_date")


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_requests(read_table(spark, data_dir, "plan_requests"))
