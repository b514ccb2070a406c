"""Streaming jobs over `export_files` that maintain the latest export values and bundle readiness for stitching."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seamwise.filesystem import join_path
from seamwise.keys import BUNDLE_FILE_KEY
from seamwise.operators.bundle_checks import get_arrivals, bundle_readiness
from seamwise.scratch import cached
from seamwise.sinks.keyed_table import KeyedTable
from seamwise.sinks.tables import append_new, run_concurrently
from seamwise.sources.exports import (
    current_files,
    deduplicate_files,
    export_values,
    parse_exports,
    unreadable_files,
)
from seamwise.streaming.runner import start_stream

_PATH_COLUMNS = "bundle_id BIGINT, file_path STRING"


def values_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of values from the latest download for each path."""
    columns = "line_no INT, term_pos INT, file_id BIGINT, term STRING, obs_date DATE, index_value DOUBLE"
    return KeyedTable(
        spark,
        join_path(folder, "current_values"),
        BUNDLE_FILE_KEY,
        f"{_PATH_COLUMNS}, {columns}",
    )


def readiness_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of required, arrived and usable file counts per bundle, with a readiness flag."""
    schema = "bundle_id BIGINT, n_needed BIGINT, n_arrived BIGINT, n_usable BIGINT, is_ready BOOLEAN"
    return KeyedTable(spark, join_path(folder, "readiness"), ["bundle_id"], schema)


def start_export_ingest(
    files: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates `values_table` and appends unreadable files to `folder/quarantine`."""
    return start_stream(
        files,
        lambda batch, _: process_ingest_batch(batch, folder),
        folder,
        "ingest",
        every,
    )


def start_readiness(
    files: DataFrame, bundles: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start updating `readiness_table`. New bundles are inserted first so they appear before any file arrives."""
    spark = bundles.sparkSession
    new_bundles = bundles.join(
        readiness_table(spark, folder).read(), "bundle_id", "left_anti"
    )
    _update_readiness(new_bundles, bundles, folder)
    return start_stream(
        files,
        lambda batch, _: process_readiness_batch(batch, bundles, folder),
        folder,
        "readiness",
        every,
    )


def process_ingest_batch(files: DataFrame, folder: str) -> None:
    """Replace the values of every path whose latest download is in `files`."""
    spark = files.sparkSession
    ingested_paths = _arrivals_table(spark, folder, "ingested_paths")
    with cached(parse_exports(deduplicate_files(files))) as exports, cached(
        _get_latest_arrivals(exports, ingested_paths)
    ) as latest_arrivals:
        latest_exports = exports.join(latest_arrivals, "file_id", "left_semi")
        run_concurrently(
            spark,
            partial(
                values_table(spark, folder).replace,
                latest_exports,
                export_values(latest_exports, *BUNDLE_FILE_KEY, "file_id"),
            ),
            partial(ingested_paths.replace, latest_arrivals, latest_arrivals),
            partial(
                append_new, unreadable_files(exports), folder, "quarantine", ["file_id"]
            ),
        )


def process_readiness_batch(files: DataFrame, bundles: DataFrame, folder: str) -> None:
    """Record the arrival of `files` and recompute readiness for their bundles."""
    arrived_paths = _arrivals_table(files.sparkSession, folder, "arrived_paths")
    with cached(
        _get_latest_arrivals(parse_exports(current_files(files)), arrived_paths)
    ) as latest_arrivals:
        arrived_paths.replace(latest_arrivals, latest_arrivals)
        _update_readiness(latest_arrivals, bundles, folder)


def _update_readiness(updates: DataFrame, bundles: DataFrame, folder: str) -> None:
    spark = bundles.sparkSession
    affected_keys = updates.select("bundle_id").distinct()
    arrivals = _arrivals_table(spark, folder, "arrived_paths").read(affected_keys)
    readiness_table(spark, folder).replace(
        affected_keys,
        bundle_readiness(bundles.join(affected_keys, "bundle_id"), arrivals),
    )


def _get_latest_arrivals(exports: DataFrame, state_table: KeyedTable) -> DataFrame:
    """Return the latest download for each path in `exports`, across both `exports` and `state_table`."""
    return current_files(
        get_arrivals(exports).unionByName(
            state_table.read(exports.select(*BUNDLE_FILE_KEY).distinct())
        )
    )


def _arrivals_table(spark: SparkSession, folder: str, name: str) -> KeyedTable:
    schema = f"{_PATH_COLUMNS}, file_id BIGINT, downloaded_at TIMESTAMP_NTZ, is_usable BOOLEAN"
    return KeyedTable(
        spark, join_path(folder, name), BUNDLE_FILE_KEY, schema, clustered=True
    )
