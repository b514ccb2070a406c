"""Build deduplicated chunks and reference series from raw ingested cells.

The input has one cell per row and may be late, duplicated, partial, or superseded by a newer download. The
first aggregation packs the cells into one row per download and term, so duplicates are removed map-side
and every later shuffle moves one row per export column instead of one per day. The size of a packed row
is bounded by one column of one export, regardless of dataset or term skew.

Each table is scanned once and its values are shuffled twice: once for packing, then by series. The latest
downloads and the chunk order are computed from the keys of the packed rows only. Rows are counted up front
to bound the data per task; Parquet can answer that count without reading values.
A table is only scanned repeatedly if its row groups are too large for one task; each scan then keeps a subset of cells.

    downloads   dataset_id, [chunk_idx,] fetched_at, term, cells, has_dates
    chunks      dataset_id, chunk_idx, term, readings, prev_chunk_idx, chain
    series      dataset_id, term, obs_date, index_value

`cells` is the set of (date, value) pairs and `readings` is a map from date to value. On a dataset's first
chunk, `prev_chunk_idx` is null and `chain` lists all of the dataset's chunks in order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamwise.functions.arrays import mean_by_date
from seamwise.functions.membership import bloom_might_contain
from seamwise.functions.text import decode_value
from seamwise.keys import CHUNK_KEY, DATASET_KEY, SERIES_KEY, is_key_not_null
from seamwise.operators.joins import join_skewed
from seamwise.tasks import split_large_partitions, spread, repartition_keys

# Approximate maximum cells per export column: 90 days for a chunk, five years of weeks for a reference.
_CHUNK_CELLS = 90
_REFERENCE_CELLS = 260


def as_readings(weekly_rows: DataFrame) -> DataFrame:
    """Rename the date column of raw reference rows to match raw chunk rows."""
    return weekly_rows.withColumnRenamed("ref_date", "obs_date")


def pack_downloads(
    rows: DataFrame, scope_key: list[str], n_cells: int | None = None
) -> DataFrame:
    """Aggregate cells into one row per download and term. `scope_key` identifies the chunk or dataset a download covers.

    Downloads with no dated cells are kept because they still supersede older ones. The aggregation sorts all
    cells in a task, so large partitions are split first. `n_cells` is an optional upper bound on the size of `rows`.
    """
    group_key = [*scope_key, "fetched_at", "term"]
    has_date = F.col("obs_date").isNotNull()
    return (
        split_large_partitions(rows, group_key, n_cells)
        .filter(is_key_not_null(group_key))
        .withColumn("index_value", decode_value(F.col("raw_value")))
        .groupBy(*group_key)
        .agg(
            F.collect_set(F.when(has_date, F.struct("obs_date", "index_value"))).alias(
                "cells"
            )
        )
        # Derive has_dates from cells so that a plan branch needing only the flag reuses the same scan and shuffle.
        .withColumns({"cells": F.sort_array("cells"), "has_dates": F.size("cells") > 0})
    )


def estimate_cells(downloads: DataFrame, scope_key: list[str]) -> int:
    """Estimate the number of cells in packed downloads from their row count."""
    return downloads.count() * (
        _CHUNK_CELLS if scope_key == CHUNK_KEY else _REFERENCE_CELLS
    )


def get_latest_downloads(
    downloads: DataFrame, scope_key: list[str], n_cells: int | None = None
) -> DataFrame:
    """Return the latest download per `scope_key`. Each download has its own scale, so they must never be mixed."""
    n_cells = estimate_cells(downloads, scope_key) if n_cells is None else n_cells
    max_fetched_at = F.max("fetched_at").over(Window.partitionBy(*scope_key))
    return (
        spread(downloads, scope_key, n_cells)
        .withColumn("newest", max_fetched_at)
        .filter("fetched_at = newest")
        .drop("newest")
    )


def merge_partial_downloads(
    existing: DataFrame, incoming: DataFrame, scope_key: list[str]
) -> DataFrame:
    """Union two tables of packed downloads, merging and deduplicating the cells of downloads present in both."""
    return (
        existing.unionByName(incoming)
        .groupBy(*scope_key, "fetched_at", "term")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("cells")))).alias(
                "cells"
            ),
            F.bool_or("has_dates").alias("has_dates"),
        )
    )


def with_readings(downloads: DataFrame) -> DataFrame:
    """Keep rows that have dates and replace `cells` with `readings`, the mean of the distinct values per date."""
    readings = mean_by_date(F.col("cells"))
    return (
        downloads.filter("has_dates")
        .withColumn("readings", readings)
        .drop("cells", "has_dates")
    )


def explode_readings() -> Column:
    """Return a generator expression that explodes `readings` into (obs_date, index_value) rows.

    The maps are never empty. Using `explode_outer` avoids the size filter that Spark would otherwise infer,
    which would evaluate each map twice.
    """
    return F.explode_outer("readings").alias("obs_date", "index_value")


def non_null_dates() -> Column:
    """Return the dates in `readings` that have a non-null value."""
    return F.map_keys(F.map_filter("readings", lambda _, value: value.isNotNull()))


def collect_readings() -> Column:
    """Return an aggregate expression that builds the `readings` map. Dates must be unique within each group."""
    return F.map_from_entries(
        F.collect_list(F.struct("obs_date", "index_value"))
    ).alias("readings")


def order_chunks(
    distinct_chunks: DataFrame, partition_key: list[str] = DATASET_KEY
) -> DataFrame:
    """Add `prev_chunk_idx` and `chain` to a table with one row per chunk. Chunk indexes may have gaps.

    Chunk windows advance by at least a day, so chunks per dataset are bounded: about 7,300 over 20 years.
    """
    chunk_window = Window.partitionBy(*partition_key).orderBy("chunk_idx")
    unbounded_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_chunk_idx = F.lag("chunk_idx").over(chunk_window)
    return distinct_chunks.withColumns(
        {
            "prev_chunk_idx": prev_chunk_idx,
            "chain": F.when(
                prev_chunk_idx.isNull(),
                F.collect_list("chunk_idx").over(unbounded_window),
            ),
        }
    )


def link_chunks(chunk_readings: DataFrame) -> DataFrame:
    """`chunks` from (dataset_id, chunk_idx, term, readings) rows."""
    return chunk_readings.join(
        order_chunks(chunk_readings.select(*CHUNK_KEY).distinct()), CHUNK_KEY
    )


def build_chunks(downloads: DataFrame, n_cells: int | None = None) -> DataFrame:
    """Build `chunks` from packed downloads, partitioned by series. `n_cells` sizes the tasks and is estimated if omitted."""
    n_cells = estimate_cells(downloads, CHUNK_KEY) if n_cells is None else n_cells
    latest = repartition_keys(
        _latest_download_terms(downloads, CHUNK_KEY, n_cells), DATASET_KEY, n_cells
    )
    return _join_latest_by_series(downloads, order_chunks(latest), CHUNK_KEY, n_cells)


def build_reference(downloads: DataFrame, n_cells: int | None = None) -> DataFrame:
    """Build the reference series from each dataset's latest full-range download, keeping the exported dates."""
    n_cells = estimate_cells(downloads, DATASET_KEY) if n_cells is None else n_cells
    latest = _latest_download_terms(downloads, DATASET_KEY, n_cells)
    return _join_latest_by_series(downloads, latest, DATASET_KEY, n_cells).select(
        *SERIES_KEY, explode_readings()
    )


def current_chunks(
    chunk_rows: DataFrame, selected_datasets: DataFrame | None = None
) -> DataFrame:
    """Build `chunks` from raw chunk rows, optionally filtered to `selected_datasets`."""
    n_cells = chunk_rows.count()
    return build_chunks(
        _pack_selected_datasets(chunk_rows, CHUNK_KEY, selected_datasets, n_cells),
        n_cells,
    )


def current_reference(
    weekly_rows: DataFrame,
    selected_datasets: DataFrame | None = None,
    n_chunk_rows: int = 0,
) -> DataFrame:
    """Build the reference series from raw full-range rows, optionally filtered to `selected_datasets`.

    Pass `n_chunk_rows` to co-partition the result with the chunks, so that joining them needs no shuffle.
    """
    n_cells = weekly_rows.count()
    return build_reference(
        _pack_selected_datasets(
            as_readings(weekly_rows), DATASET_KEY, selected_datasets, n_cells
        ),
        max(n_cells, n_chunk_rows),
    )


def chunk_cells(chunks: DataFrame) -> DataFrame:
    """Explode packed chunks into one row per dataset, chunk, term and date."""
    return chunks.select(*CHUNK_KEY, "term", explode_readings())


def chunk_dates(chunks: DataFrame, term_dates: Column) -> DataFrame:
    """Return each chunk's `dates`, the union of `term_dates` across its terms. Terms usually share the same dates."""
    return chunks.groupBy(*CHUNK_KEY).agg(
        F.array_distinct(F.flatten(F.collect_set(term_dates))).alias("dates")
    )


def _latest_download_terms(
    downloads: DataFrame, scope_key: list[str], n_cells: int
) -> DataFrame:
    """Return `fetched_at` and the `terms` with dates for the latest download per `scope_key`, if it has such terms."""
    latest = F.max(F.struct("fetched_at", "terms"))
    download_terms = downloads.select(
        *scope_key,
        "fetched_at",
        F.when(F.col("has_dates"), F.col("term")).alias("term")
    )
    return (
        repartition_keys(download_terms, scope_key, n_cells)
        .groupBy(*scope_key, "fetched_at")
        .agg(F.collect_list("term").alias("terms"))
        .groupBy(*scope_key)
        .agg(latest["fetched_at"].alias("fetched_at"), latest["terms"].alias("terms"))
        .filter(F.size("terms") > 0)
    )


def _join_latest_by_series(
    downloads: DataFrame, latest: DataFrame, scope_key: list[str], n_cells: int
) -> DataFrame:
    """Return the terms selected by `_latest_download_terms`, with their `readings` and any extra columns of `latest`.

    Uses a union and an aggregation so both sides share one shuffle by series. A join would partition by all join keys.
    """
    join_key = [*SERIES_KEY, *scope_key[len(DATASET_KEY) :], "fetched_at"]
    latest_terms = (
        latest.withColumn("term", F.explode("terms"))
        .drop("terms")
        .withColumn("is_current", F.lit(True))
    )
    unioned = with_readings(downloads).unionByName(
        latest_terms, allowMissingColumns=True
    )
    agg_exprs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in join_key
    ]
    return (
        spread(unioned, SERIES_KEY, n_cells)
        .groupBy(*join_key)
        .agg(*agg_exprs)
        .filter("is_current")
        .drop("fetched_at", "is_current")
    )


def _pack_selected_datasets(
    rows: DataFrame,
    scope_key: list[str],
    selected_datasets: DataFrame | None,
    n_cells: int,
) -> DataFrame:
    """Pack the selected datasets (all if None). A Bloom filter prunes at the scan; a semi join then drops false positives."""
    if selected_datasets is None:
        return pack_downloads(rows, scope_key, n_cells)
    dataset_id = F.col("dataset_id").cast("bigint")
    candidates = rows.filter(
        bloom_might_contain(
            dataset_id, selected_datasets.select(dataset_id), selected_datasets.count()
        )
    )
    return join_skewed(
        pack_downloads(candidates, scope_key, n_cells),
        selected_datasets.select(*DATASET_KEY),
        DATASET_KEY,
        "left_semi",
    )
