"""Tests that packing the cells of a single large Parquet row group is split across multiple tasks."""

import re
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from seamwise import tasks
from seamwise.plans.catalog import named_queries
from tests.builders import chunk, append_input_file, weekly
from tests.comparing import assert_same_rows, run_reference_sql
from tests.test_physical_plans import executed_plan

N_DATASETS = 12
N_PARTS = 4


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write two 600-row tables, each as a single row group, with a zero in every dataset's chunk overlap."""
    input_dir = tmp_path_factory.mktemp("row groups")
    dataset_ids = range(N_DATASETS)
    chunks = [
        chunk(chunk_idx, 15 * chunk_idx, range(25), dataset_id=i)
        for chunk_idx in (0, 1)
        for i in dataset_ids
    ]
    append_input_file(
        input_dir,
        "chunk_readings",
        [row for chunk_rows in chunks for row in chunk_rows],
    )
    append_input_file(
        input_dir,
        "weekly_readings",
        [row for i in dataset_ids for row in weekly(range(50), dataset_id=i)],
    )
    return str(input_dir)


@pytest.fixture
def session(spark):
    """Return a session in which a packing task with more than 150 rows counts as oversized."""
    session = spark.newSession()
    session.conf.set("spark.seamwise.rowsPerTask", 25)
    return session


def test_single_row_group_is_split_across_tasks_and_matches_reference_sql(
    session, data_dir
):
    df = named_queries()["stitch_floor_zeros"](session, data_dir)
    sc = session.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        assert_same_rows(df, run_reference_sql("stitch_floor_zeros", data_dir))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # Only a scan has no parent stage, so a single-stage job must be a scan.
    assert [
        tracker.getStageInfo(job.stageIds[0]).numTasks
        for job in jobs
        if len(job.stageIds) == 1
    ] == [N_PARTS]


@pytest.mark.parametrize(
    "name", ["upsample_weekly", "redownload_revisions", "stream_seam_alerts"]
)
def test_reference_check_and_streaming_queries_also_split_row_group(
    session, data_dir, monkeypatch, name
):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    plans.append(executed_plan(named_queries()[name](session, data_dir)))
    bucket_ids = re.findall(
        rf"pmod\(xxhash64\([^)]*fetched_at[^)]*\), {N_PARTS}\) = (\d+)", "".join(plans)
    )
    assert set(map(int, bucket_ids)) == set(range(N_PARTS))


@pytest.mark.parametrize("n_rows", [600, 3000])
def test_split_limits_partition_size_and_preserves_duplicates_and_null_keys(
    session, n_rows
):
    input_df = session.range(n_rows, numPartitions=1).selectExpr(
        "nullif(id DIV 2, 0) AS key"
    )
    split_df = tasks.split_large_partitions(input_df, ["key"])
    assert split_df.sort("key").collect() == input_df.collect()
    assert (
        max(
            row["count"]
            for row in split_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 200
    )


@pytest.mark.parametrize("n_rows", [0, 600])
def test_small_partitions_are_not_split(session, n_rows):
    balanced_df = session.range(n_rows, numPartitions=N_PARTS)
    assert tasks.split_large_partitions(balanced_df, ["id"]) is balanced_df
