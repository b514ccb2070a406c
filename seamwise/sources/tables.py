"""Read the input tables from a folder of Parquet files using fixed schemas."""

from pyspark.sql import DataFrame, SparkSession

from seamwise.filesystem import HadoopPath, join_path
from seamwise.tasks import get_packing_session

NOTES_TYPE = "STRUCT<exogeneity: STRING, history: ARRAY<STRING>>"

SCHEMAS = {
    # A raw, user-entered request.
    "plan_requests": """
        request_id BIGINT, start_text STRING, end_text STRING, chunk_days INT, overlap_days INT,
        geo STRING, terms_text STRING, hl STRING, out_dir STRING, wanted STRING,
        submitted_at TIMESTAMP_NTZ""",
    # A working folder: its optional chunk manifest and the path of its full-range export.
    "bundles": f"""
        bundle_id BIGINT, manifest_json STRING, reference_path STRING, created_at TIMESTAMP_NTZ,
        notes {NOTES_TYPE}""",
    # A downloaded file. Rows with the same file_id are duplicates.
    "export_files": """
        file_id BIGINT, bundle_id BIGINT, file_path STRING, original_name STRING, source_url STRING,
        hl STRING, fetch_method STRING, downloaded_at TIMESTAMP_NTZ, csv_text STRING""",
    # A planned comparison whose exports are ingested as rows.
    "datasets": """
        dataset_id BIGINT, geo STRING, terms ARRAY<STRING>, start_date DATE, end_date DATE,
        chunk_days INT, overlap_days INT, created_at TIMESTAMP_NTZ""",
    # A cell of a daily chunk export.
    "chunk_readings": """
        dataset_id BIGINT, chunk_idx INT, term STRING, obs_date DATE, raw_value STRING,
        fetched_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ""",
    # A cell of a dataset's full-range export.
    "weekly_readings": """
        dataset_id BIGINT, term STRING, ref_date DATE, raw_value STRING,
        fetched_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ""",
    # A dataset's daily target variable, in absolute units. Later rows supersede earlier ones.
    "daily_targets": "dataset_id BIGINT, obs_date DATE, units BIGINT, recorded_at TIMESTAMP_NTZ",
    # A manual visual review of one seam.
    "seam_reviews": """
        review_id BIGINT, dataset_id BIGINT, chunk_idx INT, verdict STRING, reviewed_at TIMESTAMP_NTZ""",
    # A country, or a region with its country as parent.
    "geos": "geo STRING, geo_name STRING, parent_geo STRING",
    # A known period of unusual interest. A null geo means it applies globally.
    "volatile_periods": "period_id BIGINT, geo STRING, period_name STRING, first_date DATE, last_date DATE",
}

# Raw cell-level tables, which have far more rows than their file sizes suggest.
_CELL_TABLES = {"chunk_readings", "weekly_readings"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `data_dir/name.parquet`, which may be a single file or a folder."""
    return read_tables(spark, data_dir, name)[0]


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables in one session from `get_session_for_tables`, since a join runs in the session of its left side."""
    session = get_session_for_tables(spark, data_dir, *names)
    return [_scan(session, data_dir, name) for name in names]


def get_session_for_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> SparkSession:
    """Return `spark`, or a copy with higher parallelism if the cell-level tables in `names` require it."""
    row_counts = [
        _scan(spark, data_dir, name).count() for name in names if name in _CELL_TABLES
    ]
    return get_packing_session(spark, max(row_counts)) if row_counts else spark


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a folder, whereas a glob pattern can also match a single file.
    return reader.parquet(join_path(data_dir, f"{{{name}.parquet}}"))


def stream_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables as streams in a session sized for the first micro-batch, which includes all existing files."""
    existing_tables = [
        name
        for name in names
        if HadoopPath(spark, join_path(data_dir, f"{name}.parquet")).exists()
    ]
    session = get_session_for_tables(spark, data_dir, *existing_tables)
    return [stream_table(session, data_dir, name) for name in names]


def _scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )
