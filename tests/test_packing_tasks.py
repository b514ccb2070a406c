"""Scan and packing task counts must scale with the number of input cells, keeping task size bounded."""

import re
import uuid
from argparse import Namespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from seamwise.cli import Call
from seamwise.keys import CHUNK_KEY
from seamwise.operators.readings import pack_downloads
from seamwise.plans.catalog import named_queries
from seamwise.sources.tables import read_table, stream_tables
from tests.builders import (
    arrow_table,
    chunk,
    dataset,
    day,
    append_input_file,
    timestamp_at,
    weekly,
)
from tests.comparing import assert_same_rows, run_reference_sql
from tests.test_physical_plans import executed_plan
from tests.test_task_sizes import parse_partition_counts

CHUNK_SHUFFLE_KEYS = "dataset_id, chunk_idx, fetched_at, term"
REFERENCE_SHUFFLE_KEYS = "dataset_id, fetched_at, term"
CELLS_PER_FILE = 50

STITCHING_QUERIES = [
    "sort_series",
    "lag_autocorrelation",
    "stitch_chunks",
    "calibrate_week_start",
    "stitch_floor_zeros",
]
JOINING_QUERIES = [
    "series_gaps",
    "seam_ratio_quantiles",
    "refetch_worklist",
]
REFERENCE_QUERIES = [
    "calibrate_week_start",
    "weekly_alignment",
    "quality_gates",
    "shared_terms",
    "upsample_weekly",
]


@pytest.fixture(scope="module")
def n_files(spark) -> int:
    return 3 * spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def data_dir(n_files, tmp_path_factory) -> str:
    """Write one chunk file per dataset, each holding two chunks with a zero in their overlap."""
    input_dir = tmp_path_factory.mktemp("packed")
    values = range(CELLS_PER_FILE // 2)
    for i in range(n_files):
        append_input_file(
            input_dir,
            "chunk_readings",
            chunk(0, 0, values, dataset_id=i) + chunk(1, 15, values, dataset_id=i),
        )
    append_input_file(
        input_dir,
        "weekly_readings",
        [row for i in range(n_files) for row in weekly(range(1, 7), dataset_id=i)],
    )
    append_input_file(input_dir, "datasets", [dataset(i) for i in range(n_files)])
    append_input_file(
        input_dir,
        "daily_targets",
        [(i, day(n), n + 1, timestamp_at()) for i in range(n_files) for n in values],
    )
    return str(input_dir)


@pytest.fixture
def session(spark):
    """Return a session with few shuffle partitions, where one file's cells fill a packing task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.seamwise.rowsPerTask", CELLS_PER_FILE // 2)
    return session


def shuffle_partition_counts(df, keys: str) -> set[int]:
    return set(parse_partition_counts(re.sub(r"#\w+", "", executed_plan(df)), keys))


@pytest.mark.parametrize("name", STITCHING_QUERIES)
def test_scan_and_packing_task_counts_scale_with_cell_count(
    session, data_dir, n_files, name
):
    result_df = named_queries()[name](session, data_dir)
    assert shuffle_partition_counts(result_df, CHUNK_SHUFFLE_KEYS) == {n_files}

    sc = session.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        assert_same_rows(result_df, run_reference_sql(name, data_dir))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # Only scan stages have no parent stage.
    scan_stages = [
        tracker.getStageInfo(job.stageIds[0]) for job in jobs if len(job.stageIds) == 1
    ]
    assert max(stage.numTasks for stage in scan_stages) == n_files


@pytest.mark.parametrize("name", JOINING_QUERIES)
def test_joins_preserve_packing_partition_count(session, data_dir, n_files, name):
    assert shuffle_partition_counts(
        named_queries()[name](session, data_dir), CHUNK_SHUFFLE_KEYS
    ) == {n_files}


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_reference_partition_count_scales_when_chunk_table_is_small(
    session, n_files, tmp_path, name
):
    append_input_file(tmp_path, "chunk_readings", chunk(0, 0, [1, 2, 3]))
    for i in range(n_files):
        append_input_file(
            tmp_path, "weekly_readings", weekly(range(CELLS_PER_FILE), dataset_id=i)
        )
    assert (
        read_table(session, str(tmp_path), "weekly_readings").rdd.getNumPartitions()
        == n_files
    )
    assert shuffle_partition_counts(
        named_queries()[name](session, str(tmp_path)), REFERENCE_SHUFFLE_KEYS
    ) == {n_files}


def test_cli_command_reads_all_tables_in_tuned_session(session, data_dir, n_files):
    datasets_df, cells_df = Call(spark=session, args=Namespace(data=data_dir)).tables(
        "datasets", "chunk_readings"
    )
    assert shuffle_partition_counts(
        datasets_df.join(pack_downloads(cells_df, CHUNK_KEY), "dataset_id"),
        CHUNK_SHUFFLE_KEYS,
    ) == {n_files}


@pytest.mark.parametrize("name", ["stream_calibrated_series", "stream_seam_alerts"])
def test_stream_packing_partition_count_scales_with_backlog(
    session, data_dir, n_files, monkeypatch, name
):
    partition_counts = set()
    original_init = DataFrameWriter.__init__

    def capture_partition_counts(writer, df):
        partition_counts.update(shuffle_partition_counts(df, CHUNK_SHUFFLE_KEYS))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_partition_counts)
    named_queries()[name](session, data_dir)
    assert partition_counts == {n_files}


def test_stream_can_start_before_source_table_exists(session, tmp_path):
    (cells_df,) = stream_tables(session, str(tmp_path), "chunk_readings")
    assert cells_df.isStreaming and cells_df.sparkSession is session


def test_small_file_with_many_rows_is_split_across_scan_tasks(session, tmp_path):
    zero_rows = [
        row
        for i in range(800)
        for row in chunk(0, 0, [0] * CELLS_PER_FILE, dataset_id=i)
    ]
    write_options = {
        "row_group_size": 1000,
        "compression": "none",
        "use_dictionary": False,
    }
    pq.write_table(
        arrow_table("chunk_readings", zero_rows),
        tmp_path / "chunk_readings.parquet",
        **write_options
    )
    partition_sizes_df = (
        read_table(session, str(tmp_path), "chunk_readings")
        .groupBy(F.spark_partition_id())
        .count()
    )
    row_counts = [partition["count"] for partition in partition_sizes_df.collect()]
    assert sum(row_counts) == len(zero_rows) and max(row_counts) <= len(zero_rows) / 4


def test_aqe_does_not_coalesce_packing_partitions_to_default_parallelism(
    session, data_dir
):
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    packed_df = pack_downloads(
        read_table(session, data_dir, "chunk_readings"), CHUNK_KEY
    )
    partition_ids = {
        row.task
        for row in packed_df.withColumn("task", F.spark_partition_id()).collect()
    }
    assert len(partition_ids) > 1.5 * session.sparkContext.defaultParallelism


def test_large_table_read_inherits_session_conf_without_mutating_it(
    session, data_dir, n_files
):
    conf_overrides = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "3m",
        "spark.sql.shuffle.partitions": str(2 * n_files),
    }
    for name, value in conf_overrides.items():
        session.conf.set(name, value)
    original_conf = session.conf.getAll
    cells_df = read_table(session, data_dir, "chunk_readings")
    assert cells_df.rdd.getNumPartitions() == n_files
    assert conf_overrides.items() <= cells_df.sparkSession.conf.getAll.items()
    assert session.conf.getAll == original_conf


def test_small_table_read_reuses_caller_session(spark, data_dir):
    assert read_table(spark, data_dir, "chunk_readings").sparkSession is spark
