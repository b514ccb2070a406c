"""Readers for the cleaned inputs shared by several named queries."""

from pyspark.sql import DataFrame, SparkSession

from seamwise.operators.calibration import compare_weeks, stitch_and_calibrate
from seamwise.operators.readings import current_chunks, current_reference
from seamwise.operators.stitching import scale_chunks, scaled_readings, stitch
from seamwise.options import DEFAULT_OPTIONS, StitchOptions
from seamwise.sources.tables import read_table, read_tables


def read_chunks(
    spark: SparkSession, data_dir: str, filter_keys: DataFrame | None = None
) -> DataFrame:
    return current_chunks(read_table(spark, data_dir, "chunk_readings"), filter_keys)


def read_reference(
    spark: SparkSession, data_dir: str, filter_keys: DataFrame | None = None
) -> DataFrame:
    return current_reference(
        read_table(spark, data_dir, "weekly_readings"), filter_keys
    )


def read_chunks_and_reference(
    spark: SparkSession,
    data_dir: str,
    filter_keys: DataFrame | None = None,
    same_partitions: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read the chunks and the reference in one session, sized for the table with more cells."""
    chunk_rows, weekly_rows = read_tables(
        spark, data_dir, "chunk_readings", "weekly_readings"
    )
    n_chunk_rows = chunk_rows.count() if same_partitions else 0
    return current_chunks(chunk_rows, filter_keys), current_reference(
        weekly_rows, filter_keys, n_chunk_rows
    )


def read_stitched(
    spark: SparkSession, data_dir: str, filter_keys: DataFrame | None = None
) -> DataFrame:
    return stitch(read_chunks(spark, data_dir, filter_keys))


def read_scaled(
    spark: SparkSession, data_dir: str, filter_keys: DataFrame | None = None
) -> DataFrame:
    return scale_chunks(read_chunks(spark, data_dir, filter_keys))


def read_compared(
    spark: SparkSession, data_dir: str, filter_keys: DataFrame | None = None
) -> DataFrame:
    chunks, reference = read_chunks_and_reference(spark, data_dir, filter_keys)
    return compare_weeks(scaled_readings(scale_chunks(chunks)), reference)


def read_calibrated(
    spark: SparkSession, data_dir: str, options: StitchOptions = DEFAULT_OPTIONS
) -> DataFrame:
    return stitch_and_calibrate(
        *read_chunks_and_reference(spark, data_dir, same_partitions=True), options
    )
