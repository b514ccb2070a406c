"""Streaming ingestion metrics for `chunk_readings`: volume, late rows and malformed rows per download date."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seamwise.filesystem import join_path
from seamwise.keys import CHUNK_KEY
from seamwise.operators.delivery_checks import ingestion_stats_by_download
from seamwise.scratch import cached
from seamwise.sinks.keyed_table import KeyedTable
from seamwise.streaming.runner import start_stream

_COUNT_COLUMNS = ("n_rows", "n_downloads", "n_late", "n_undated", "n_undecoded")
_DOWNLOAD_KEY = [*CHUNK_KEY, "fetched_at"]


def intake_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of counts per `fetch_date`. Duplicate and superseded rows are included."""
    schema = ", ".join(
        ["fetch_date DATE", *(f"{name} BIGINT" for name in _COUNT_COLUMNS)]
    )
    return KeyedTable(spark, join_path(folder, "intake"), ["fetch_date"], schema)


def start_intake_monitor(
    chunk_rows: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates `intake_table`, with no cutoff for late-arriving rows."""
    return start_stream(
        chunk_rows, partial(intake_batch, folder=folder), folder, "intake", every
    )


def intake_batch(chunk_rows: DataFrame, batch_id: int, folder: str) -> None:
    """Add one micro-batch to the running counts.

    Incrementing is not idempotent, so the counts are committed together with the batch id. Downloads are
    marked as seen only after that commit, so a failure between the two writes cannot cause an undercount.
    """
    spark = chunk_rows.sparkSession
    counts_table = intake_table(spark, folder)
    seen_table = _seen_downloads_table(spark, folder)
    download_stats = ingestion_stats_by_download(chunk_rows).withColumn(
        "fetch_date", F.col("fetched_at").cast("date")
    )
    with cached(download_stats) as downloads:
        download_keys = downloads.select(*_DOWNLOAD_KEY)
        fetch_dates = downloads.select("fetch_date").distinct()
        if counts_table.progress != {"batch_id": batch_id}:
            seen_downloads = seen_table.read(download_keys).withColumn(
                "n_downloads", F.lit(0)
            )
            increments = (
                downloads.join(seen_downloads, _DOWNLOAD_KEY, "left")
                .fillna(1, "n_downloads")
                .select("fetch_date", *_COUNT_COLUMNS)
            )
            sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
            totals = (
                counts_table.read(fetch_dates)
                .unionByName(increments)
                .groupBy("fetch_date")
                .agg(*sum_exprs)
            )
            counts_table.replace(fetch_dates, totals, progress={"batch_id": batch_id})
        seen_table.replace(download_keys, download_keys)


def _seen_downloads_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "dataset_id BIGINT, chunk_idx INT, fetched_at TIMESTAMP_NTZ"
    return KeyedTable(
        spark,
        join_path(folder, "seen_downloads"),
        _DOWNLOAD_KEY,
        schema,
        clustered=True,
    )
