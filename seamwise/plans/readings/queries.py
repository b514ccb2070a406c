"""Queries on the state and quality of the delivered readings, before stitching."""

from pyspark.sql import DataFrame, SparkSession

from seamwise.jobs.store import chunk_store, reference_store
from seamwise.operators import delivery_checks
from seamwise.operators.calibration import reference_weeks
from seamwise.operators.readings import (
    chunk_cells,
    current_chunks,
    build_reference,
    with_readings,
)
from seamwise.plans.inputs import read_chunks
from seamwise.scratch import scratch_folder
from seamwise.sources.tables import read_table, read_tables


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned value per dataset, chunk, term and date, from each chunk's latest download."""
    store = chunk_store(spark, scratch_folder(spark, "store"))
    store.apply(read_table(spark, data_dir, "chunk_readings"))
    return chunk_cells(with_readings(store.read()))


def current_weekly_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned reference value per dataset, term and week, from each dataset's latest download."""
    store = reference_store(spark, scratch_folder(spark, "store"))
    store.apply(read_table(spark, data_dir, "weekly_readings"))
    return reference_weeks(build_reference(store.read()))


def decode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw cell value in the chunks with its parsed number and occurrence count."""
    return delivery_checks.count_cell_values(
        read_table(spark, data_dir, "chunk_readings")
    )


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the planned chunks that are missing or incomplete and should be downloaded again."""
    datasets, chunk_rows = read_tables(spark, data_dir, "datasets", "chunk_readings")
    return delivery_checks.refetch_worklist(datasets, current_chunks(chunk_rows))


def redownload_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each chunk's values changed between consecutive downloads."""
    return delivery_checks.redownload_revisions(
        read_table(spark, data_dir, "chunk_readings")
    )


def sparse_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero and near-zero values per series, and flag series too sparse for stable ratios."""
    return delivery_checks.sparse_terms(read_chunks(spark, data_dir))


def distinct_term_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of terms and datasets per geography and month."""
    return delivery_checks.term_coverage(
        *read_tables(spark, data_dir, "datasets", "chunk_readings")
    )


def heavy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms with at least 0.5% of delivered rows: good anchor candidates, and the likeliest to be redundant."""
    heavy_hitters = delivery_checks.find_heavy_hitter_terms(
        read_table(spark, data_dir, "chunk_readings")
    )
    return heavy_hitters.withColumnRenamed("n_rows", "approx_rows")
