"""Incremental refresh of a published table of calibrated series."""

import uuid
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamwise.filesystem import join_path
from seamwise.functions.stats import nearly_equal
from seamwise.functions.text import first_matching_label
from seamwise.keys import DATASET_KEY, SERIES_KEY
from seamwise.operators.calibration import stitch_and_calibrate
from seamwise.operators.readings import as_readings, current_chunks, current_reference
from seamwise.options import DEFAULT_OPTIONS, StitchOptions
from seamwise.scratch import materialize
from seamwise.sinks.keyed_table import KeyedTable
from seamwise.sinks.tables import write_table
from seamwise.tasks import spread

_SERIES_SCHEMA = "dataset_id BIGINT, term STRING, obs_date DATE, index_value DOUBLE, is_calibrated BOOLEAN"


def series_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of calibrated series in `folder/current_series`, whose rows are replaced by dataset key."""
    return KeyedTable(
        spark, join_path(folder, "current_series"), DATASET_KEY, _SERIES_SCHEMA
    )


def refresh_series(
    chunk_rows: DataFrame,
    weekly_rows: DataFrame,
    folder: str,
    loaded_before: str | None = None,
    options: StitchOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Incrementally refresh and return `series_table`, using all rows or only those loaded before a cutoff.

    A ledger in `folder/applied` stores the count and digest of each dataset's input rows, and each table commit
    references its ledger. Only datasets that differ from that ledger are recomputed. Late-arriving rows are therefore
    picked up regardless of `loaded_at`, a repeated refresh is a no-op, and an interrupted one is safe to retry.
    """
    spark = chunk_rows.sparkSession
    ledger_dir = join_path(folder, "applied")
    table = series_table(spark, folder)
    if loaded_before:
        chunk_rows, weekly_rows = (
            df.filter(_is_loaded_before(loaded_before))
            for df in (chunk_rows, weekly_rows)
        )
    changed = ledger = materialize(_fingerprint_datasets(chunk_rows, weekly_rows))
    if committed := table.progress:
        if committed["options"] != asdict(options):
            raise ValueError(
                f"the table was made with {committed['options']}; other options need another folder"
            )
        if "ledger" in committed:
            changed = materialize(
                _find_changed_datasets(
                    ledger,
                    spark.read.parquet(join_path(ledger_dir, committed["ledger"])),
                )
            )
    if not changed.isEmpty():
        ledger_id = uuid.uuid4().hex
        watermark = (
            write_table(ledger, ledger_dir, ledger_id)
            .selectExpr("string(max(last_load) + INTERVAL 1 MICROSECOND)")
            .first()
        )
        chunks = current_chunks(chunk_rows, changed)
        reference = current_reference(weekly_rows, changed)
        progress = {
            "ledger": ledger_id,
            "loaded_before": watermark[0],
            "options": asdict(options),
        }
        table.replace(
            changed, stitch_and_calibrate(chunks, reference, options), progress
        )
    return table.read()


def diff_series(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two versions of a series table and label each row as inserted, deleted, updated or unchanged.

    Each version must have one row per series and date. Rows are matched after a single shuffle by series key, in
    which the repeated keys compress well. A join would also partition by date, splitting up each series.
    """
    row_key = [*SERIES_KEY, "obs_date"]
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_kind = first_matching_label(
        {
            "inserted": F.col("in_old").isNull(),
            "deleted": F.col("in_new").isNull(),
            "unchanged": old_value.eqNullSafe(new_value)
            | nearly_equal(old_value, new_value),
        },
        otherwise="updated",
    )
    old_rows, new_rows = (
        df.select(
            *row_key,
            F.col("index_value").alias(f"{version}_value"),
            F.lit(True).alias(f"in_{version}"),
        )
        for version, df in (("old", old), ("new", new))
    )
    combined = spread(
        old_rows.unionByName(new_rows, allowMissingColumns=True),
        SERIES_KEY,
        max(old.count(), new.count()),
    )
    agg_exprs = [
        F.max(name).alias(name) for name in combined.columns if name not in row_key
    ]
    return (
        combined.groupBy(*row_key)
        .agg(*agg_exprs)
        .select(*row_key, old_value, new_value, change_kind.alias("change_kind"))
    )


def _fingerprint_datasets(chunk_rows: DataFrame, weekly_rows: DataFrame) -> DataFrame:
    """Return a fingerprint per dataset that changes when any of its input rows is inserted, updated or deleted."""
    readings = chunk_rows.unionByName(
        as_readings(weekly_rows), allowMissingColumns=True
    )
    row_hash = F.xxhash64("chunk_idx", "term", "obs_date", "raw_value", "fetched_at")
    return readings.groupBy(*DATASET_KEY).agg(
        F.count("*").alias("n_rows"),
        F.sum(row_hash.cast("decimal(20, 0)")).alias("digest"),
        F.max("loaded_at").alias("last_load"),
    )


def _find_changed_datasets(ledger: DataFrame, previous_ledger: DataFrame) -> DataFrame:
    """Return the datasets that appear in only one ledger or whose fingerprints differ between the two."""
    fingerprint_counts = (
        ledger.unionByName(previous_ledger)
        .groupBy(*DATASET_KEY, "n_rows", "digest")
        .count()
    )
    return fingerprint_counts.filter("count = 1").select(*DATASET_KEY).distinct()


def _is_loaded_before(timestamp: str) -> Column:
    return F.col("loaded_at") < F.lit(timestamp).cast("timestamp_ntz")
