"""Jobs that load exports and manifests into tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamwise.keys import BUNDLE_FILE_KEY
from seamwise.operators.bundle_checks import resolve_paths
from seamwise.scratch import cached
from seamwise.sinks.tables import (
    append_new,
    exclude_existing_keys,
    run_concurrently,
    write_table,
    write_tables,
)
from seamwise.sources.exports import (
    deduplicate_files,
    export_values,
    parse_exports,
    unreadable_files,
)
from seamwise.sources.manifests import invalid_manifests, manifest_entries

_FILE_KEY = ["file_id"]


def ingest_exports(files: DataFrame, folder: str) -> DataFrame:
    """Incrementally load new `export_files` rows into `folder` and return the full `values` table. Appends to:

    values       one row per file, dated line and term
    quarantine   files that yield no values, with the reason
    files        one row per file with its status, line counts and dropped line numbers

    `files` is written last and tracks which files have been processed. A single task writes all values of a file,
    so a failure can't leave it partially loaded, and the next run completes the tables without adding duplicates.
    """
    with cached(
        parse_exports(
            exclude_existing_keys(deduplicate_files(files), folder, "files", _FILE_KEY)
        )
    ) as exports:
        new_values = export_values(exports, "file_id", "bundle_id").select(
            "file_id",
            "line_no",
            "term_pos",
            "bundle_id",
            "term",
            "obs_date",
            "index_value",
        )
        all_values, _ = run_concurrently(
            files.sparkSession,
            partial(append_new, new_values, folder, "values", _FILE_KEY),
            partial(
                append_new, unreadable_files(exports), folder, "quarantine", _FILE_KEY
            ),
        )
        file_report = exports.select(
            "file_id",
            *BUNDLE_FILE_KEY,
            "status",
            F.array_size("dated_lines").alias("n_dated"),
            F.array_size("dropped_lines").alias("n_dropped"),
            F.col("dropped_lines.line_no").alias("dropped_line_nos"),
        )
        append_new(file_report, folder, "files", _FILE_KEY)
    return all_values


def ingest_manifests(bundles: DataFrame, folder: str) -> DataFrame:
    """Parse the manifests in `bundles` and return their entries. Overwrites these tables in `folder`:

    entries             one row per chunk, in chain order
    invalid_manifests   manifests that failed validation, with the reason
    """
    tables = write_tables(
        folder,
        entries=manifest_entries(bundles),
        invalid_manifests=invalid_manifests(bundles),
    )
    return tables["entries"]


def record_resolved_paths(
    bundles: DataFrame, files: DataFrame, folder: str
) -> DataFrame:
    """Write and return the `resolved_paths` table, which maps each manifest entry and reference to its file."""
    return write_table(resolve_paths(bundles, files), folder, "resolved_paths")
