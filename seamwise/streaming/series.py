"""Streaming jobs over raw readings that maintain calibrated series and open seam alerts.

A new chunk can change every later scale factor in its dataset, and a new reference can change every value.
Each micro-batch is therefore merged into the download stores, and the affected datasets are recomputed from
them using the same operators as the batch jobs. Each stream requires its own folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seamwise.filesystem import join_path
from seamwise.jobs.refresh import series_table
from seamwise.jobs.store import chunk_store, reference_store
from seamwise.keys import DATASET_KEY
from seamwise.operators.calibration import stitch_and_calibrate
from seamwise.operators.readings import as_readings, build_chunks, build_reference
from seamwise.operators.seam_checks import seam_alerts
from seamwise.operators.stitching import scale_chunks, seam_ratios
from seamwise.options import DEFAULT_OPTIONS, StitchOptions
from seamwise.scratch import cached
from seamwise.sinks.keyed_table import KeyedTable
from seamwise.sinks.tables import run_concurrently
from seamwise.streaming.runner import start_stream


def alerts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of series with a short or unmeasured seam, or high variance in their ratios."""
    schema = "dataset_id BIGINT, term STRING, n_short BIGINT, n_unmeasured BIGINT, std_ratio DOUBLE"
    return KeyedTable(spark, join_path(folder, "alerts"), DATASET_KEY, schema)


def start_calibrated_series(
    chunk_rows: DataFrame,
    weekly_rows: DataFrame,
    folder: str,
    every: str | None = None,
    options: StitchOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Start a query that updates `series_table`. The inputs are unioned so the table has a single writer."""
    readings = chunk_rows.unionByName(
        as_readings(weekly_rows), allowMissingColumns=True
    )
    return start_stream(
        readings,
        lambda batch, _: process_series_batch(batch, folder, options),
        folder,
        "series",
        every,
    )


def start_seam_alerts(
    chunk_rows: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates `alerts_table`. An alert is cleared as soon as later rows resolve its cause."""
    return start_stream(
        chunk_rows,
        lambda batch, _: process_alerts_batch(batch, folder),
        folder,
        "alerts",
        every,
    )


def process_series_batch(
    readings: DataFrame, folder: str, options: StitchOptions = DEFAULT_OPTIONS
) -> None:
    """Merge chunk rows and reference rows (null `chunk_idx`) into their stores and recompute affected datasets."""
    spark = readings.sparkSession
    chunks = chunk_store(spark, folder)
    references = reference_store(spark, folder)
    run_concurrently(
        spark,
        partial(chunks.merge, readings.filter("chunk_idx IS NOT NULL")),
        partial(references.merge, readings.filter("chunk_idx IS NULL")),
    )
    with cached(readings.select(*DATASET_KEY).distinct()) as affected_keys:
        series = stitch_and_calibrate(
            build_chunks(chunks.read(affected_keys)),
            build_reference(references.read(affected_keys)),
            options,
        )
        series_table(spark, folder).replace(affected_keys, series)


def process_alerts_batch(chunk_rows: DataFrame, folder: str) -> None:
    spark = chunk_rows.sparkSession
    chunks = chunk_store(spark, folder)
    chunks.merge(chunk_rows)
    with cached(chunk_rows.select(*DATASET_KEY).distinct()) as affected_keys:
        seams = seam_ratios(scale_chunks(build_chunks(chunks.read(affected_keys))))
        alerts_table(spark, folder).replace(affected_keys, seam_alerts(seams))
