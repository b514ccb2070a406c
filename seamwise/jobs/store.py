"""Stores that keep the latest download of each chunk and reference, and accept out-of-order deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seamwise.filesystem import join_path
from seamwise.keys import CHUNK_KEY, DATASET_KEY
from seamwise.operators.delivery_checks import (
    conflicting_cells,
    undated_rows,
    undecodable_cells,
)
from seamwise.operators.readings import (
    as_readings,
    estimate_cells,
    merge_partial_downloads,
    get_latest_downloads,
    pack_downloads,
)
from seamwise.sinks.keyed_table import KeyedTable
from seamwise.sinks.tables import append_new, run_concurrently

_KEY_TYPES = {"dataset_id": "BIGINT", "chunk_idx": "INT"}
_DOWNLOAD_COLUMNS = """
    fetched_at TIMESTAMP_NTZ, term STRING,
    cells ARRAY<STRUCT<obs_date: DATE, index_value: DOUBLE>>, has_dates BOOLEAN"""


class DownloadStore:
    """Packed downloads in `folder/downloads`, keyed by `key_cols` with one download per key."""

    def __init__(self, spark: SparkSession, folder: str, key_cols: list[str]):
        schema = ", ".join(
            [*(f"{name} {_KEY_TYPES[name]}" for name in key_cols), _DOWNLOAD_COLUMNS]
        )
        self._folder = folder
        self._unit = key_cols
        self._table = KeyedTable(
            spark, join_path(folder, "downloads"), key_cols, schema, clustered=True
        )

    def read(self, datasets: DataFrame | None = None) -> DataFrame:
        """Return the stored downloads, optionally filtered to the `dataset_id`s in `datasets`."""
        return self._table.read(datasets)

    def merge(self, delivery: DataFrame) -> None:
        """Idempotently upsert a delivery into the store.

        A newer download replaces all rows for its key, an additional part of the stored download is merged into
        it, and an older download is ignored.
        """
        affected_keys = self._units_of(delivery)
        n_cells = delivery.count()
        downloads = pack_downloads(as_readings(delivery), self._unit, n_cells)
        if not self._table.is_new():
            existing = self._table.read(affected_keys)
            downloads = merge_partial_downloads(existing, downloads, self._unit)
            n_cells += estimate_cells(existing, self._unit)
        self._table.replace(
            affected_keys,
            get_latest_downloads(downloads, self._unit, n_cells),
            n_values=n_cells,
        )

    def apply(self, delivery: DataFrame) -> None:
        """`merge` a delivery and append its data quality issues to these tables in the store's folder:

        undated_rows        rows without a date, which can't be stored
        undecodable_cells   rows whose cell can't be parsed as a number
        conflicting_cells   conflicting values for the same cell, which are averaged on read
        """
        readings = as_readings(delivery)

        def merge_and_report_conflicts() -> None:
            affected_keys = None if self._table.is_new() else self._units_of(readings)
            self.merge(readings)
            append_new(
                conflicting_cells(self._table.read(affected_keys), self._unit),
                self._folder,
                "conflicting_cells",
            )

        run_concurrently(
            delivery.sparkSession,
            merge_and_report_conflicts,
            partial(append_new, undated_rows(readings), self._folder, "undated_rows"),
            partial(
                append_new,
                undecodable_cells(readings),
                self._folder,
                "undecodable_cells",
            ),
        )

    def _units_of(self, delivery: DataFrame) -> DataFrame:
        return delivery.select(*self._unit).distinct()


def chunk_store(spark: SparkSession, folder: str) -> DownloadStore:
    """Return the store for `chunk_readings` rows, located in `folder/chunks`."""
    return DownloadStore(spark, join_path(folder, "chunks"), CHUNK_KEY)


def reference_store(spark: SparkSession, folder: str) -> DownloadStore:
    """Return the store for `weekly_readings` rows, located in `folder/references`."""
    return DownloadStore(spark, join_path(folder, "references"), DATASET_KEY)
