"""Planning jobs that turn `plan_requests` rows into lists of exports to download."""

from functools import partial

from pyspark.sql import DataFrame

from seamwise.functions.urls import DEFAULT_BASE_URL
from seamwise.operators.requests import (
    chunk_manifests,
    download_worklist,
    manifest_documents,
    rejected_requests,
    validate_requests,
)
from seamwise.operators.term_batches import batch_requests, term_batches
from seamwise.options import MANIFEST_FILE
from seamwise.sinks.documents import write_documents
from seamwise.sinks.tables import run_concurrently, write_table, write_tables


def write_manifests(
    raw_requests: DataFrame,
    folder: str,
    base_url: str = DEFAULT_BASE_URL,
    packed: bool = False,
) -> DataFrame:
    """Plan and return the date windows for every request. Overwrites these outputs in `folder`:

    manifests           a JSON array of windows per valid request, as `request_id=N/chunks.json` unless `packed`
    windows             the same windows as a table
    rejected_requests   requests that failed validation, with the reason
    """
    requests = _repartition_requests(raw_requests)
    windows, *_ = run_concurrently(
        raw_requests.sparkSession,
        partial(write_table, chunk_manifests(requests, base_url), folder, "windows"),
        partial(
            write_table, rejected_requests(raw_requests), folder, "rejected_requests"
        ),
        partial(
            write_documents,
            manifest_documents(requests, base_url),
            folder,
            "manifests",
            MANIFEST_FILE,
            packed,
        ),
    )
    return windows


def write_worklist(
    raw_requests: DataFrame, folder: str, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Build and return the download worklist for all requests. Overwrites these tables in `folder`:

    worklist            one row per download
    rejected_requests   requests that failed validation, with the reason
    """
    worklist = download_worklist(_repartition_requests(raw_requests), base_url).select(
        "request_id",
        "download_no",
        "kind",
        "start_date",
        "end_date",
        "url",
        "file_path",
    )
    return write_tables(
        folder, worklist=worklist, rejected_requests=rejected_requests(raw_requests)
    )["worklist"]


def write_term_batches(raw_requests: DataFrame, folder: str) -> DataFrame:
    """Split each request's terms into batches that fit in one export and return them. Overwrites in `folder`:

    term_batches            one row per request and batch
    plan_requests.parquet   the same batches as requests, so `folder` can be the input to another planning job
    rejected_requests       requests that failed a check other than the term limit
    """
    batches = write_table(
        term_batches(validate_requests(raw_requests, limit_terms=False)),
        folder,
        "term_batches",
    )
    request_tables = {"plan_requests.parquet": batch_requests(batches, raw_requests)}
    write_tables(
        folder,
        **request_tables,
        rejected_requests=rejected_requests(raw_requests, limit_terms=False)
    )
    return batches


def _repartition_requests(raw_requests: DataFrame) -> DataFrame:
    """Validate and rebalance requests. Each expands to many wide rows, so file size understates the tasks needed."""
    return validate_requests(raw_requests).hint("rebalance")
