"""Task counts must scale with the number of readings, keeping task size bounded."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from seamwise.operators import joint_scales
from seamwise.operators.readings import chunk_cells, current_chunks
from seamwise.plans.catalog import named_queries
from tests.builders import (
    chunk,
    dataset,
    day,
    append_input_file,
    timestamp_at,
    table,
    weekly,
)
from tests.comparing import rows
from tests.test_physical_plans import executed_plan

SESSION_PARTITIONS = 1
SERIES_KEYS = "dataset_id, term"
N_DAYS = 40

SERIES_QUERIES = [
    "seam_jumps",
    "merge_latest_chunk",
    "calibrate_detected_week_label",
    "detect_week_label",
    "sort_series",
    "stitch_joint_scales",
    "peak_normalize_series",
    "lag_autocorrelation",
    "stream_calibrated_series",
    "spike_days",
    "refresh_calibrated_series",
    "joint_chunk_scales",
    "stitch_chunks",
    "leading_terms_by_month",
    "merge_datasets_by_anchor",
    "calibrate_week_start",
    "term_share",
    "stitch_floor_zeros",
    "covariate_table",
]
REFERENCE_QUERIES = [
    "calibrate_detected_week_label",
    "detect_week_label",
    "peak_normalize_series",
    "calibrate_week_start",
]
CHUNK_ORDER_QUERIES = [
    "calibrate_detected_week_label",
    "detect_week_label",
    "sort_series",
    "peak_normalize_series",
    "lag_autocorrelation",
    "stitch_chunks",
    "calibrate_week_start",
    "stitch_floor_zeros",
]
# Partition keys for queries that shuffle their daily values again downstream.
DOWNSTREAM_SHUFFLE_KEYS = {
    "leading_terms_by_month": "dataset_id",
    "merge_datasets_by_anchor": "dataset_id",
    "term_share": "dataset_id, week_end",
    "covariate_table": "dataset_id, obs_date",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write more datasets than the default parallelism, each spanning `N_DAYS` days."""
    input_dir = tmp_path_factory.mktemp("sized")
    dataset_ids = range(spark.sparkContext.defaultParallelism + 1)
    chunks = [
        chunk(chunk_idx, 15 * chunk_idx, range(1, 26), dataset_id=i)
        for i in dataset_ids
        for chunk_idx in (0, 1)
    ]
    append_input_file(
        input_dir,
        "chunk_readings",
        [row for chunk_rows in chunks for row in chunk_rows],
    )
    append_input_file(
        input_dir,
        "weekly_readings",
        [
            row
            for i in dataset_ids
            for row in weekly(range(1, N_DAYS + 1), dataset_id=i)
        ],
    )
    append_input_file(
        input_dir,
        "daily_targets",
        [
            (i, day(n), n + 1, timestamp_at())
            for i in dataset_ids
            for n in range(N_DAYS)
        ],
    )
    append_input_file(
        input_dir, "datasets", [dataset(i, last=N_DAYS - 1) for i in dataset_ids]
    )
    for name in ("geos", "volatile_periods"):
        append_input_file(input_dir, name, [])
    return str(input_dir)


@pytest.mark.parametrize("name", SERIES_QUERIES)
def test_partition_count_scales_with_daily_value_count(
    spark, data_dir, monkeypatch, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", SESSION_PARTITIONS)
    session.conf.set("spark.seamwise.rowsPerTask", N_DAYS)
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    plans.append(executed_plan(named_queries()[name](session, data_dir)))
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\), (\w+)",
        re.sub(r"#\w+", "", "".join(plans)),
    )

    for expected_keys in {SERIES_KEYS, DOWNSTREAM_SHUFFLE_KEYS.get(name, SERIES_KEYS)}:
        partition_counts = [
            int(n)
            for keys, n, origin in shuffles
            if keys == expected_keys and origin.startswith("REPARTITION")
        ]
        assert (
            partition_counts
            and min(partition_counts) > spark.sparkContext.defaultParallelism
        )
    # Only the few spike days are shuffled as individual rows, for the join with volatile periods.
    assert any(keys == f"{SERIES_KEYS}, obs_date" for keys, _, _ in shuffles) == (
        name == "spike_days"
    )


def test_only_overlapping_days_are_unpacked_to_link_chunks(spark):
    records = chunk(0, 0, [1, 2, 3, 4]) + chunk(1, 2, [6, 8, 9, 9]) + chunk(2, 20, [5])
    chunks_df = current_chunks(table(spark, "chunk_readings", records))
    unpacked_df = chunk_cells(joint_scales._overlapping_readings(chunks_df)).filter(
        "obs_date IS NOT NULL"
    )
    assert rows(unpacked_df, "chunk_idx", "obs_date") == [
        (0, day(2)),
        (0, day(3)),
        (1, day(2)),
        (1, day(3)),
    ]
    assert rows(joint_scales.joint_chunk_scales(chunks_df)) == [
        (1, 0, 0, 1),
        (1, 1, 0, 0.5),
        (1, 2, 2, 1),
    ]


@pytest.fixture
def plans_of(spark, data_dir, monkeypatch):
    """Capture a query's write and result plans for a given `rows_per_task`, with expression IDs stripped."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(executed_plan(df))
        original_init(writer, df)

    def get_query_plans(name: str, rows_per_task: int = N_DAYS) -> str:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", 2)
        session.conf.set("spark.seamwise.rowsPerTask", rows_per_task)
        plans.clear()
        plans.append(executed_plan(named_queries()[name](session, data_dir)))
        return re.sub(r"#\w+", "", "".join(plans))

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return get_query_plans


def parse_partition_counts(plans: str, keys: str) -> list[int]:
    return [
        int(n)
        for n in re.findall(rf"Exchange hashpartitioning\({keys}, (\d+)\)", plans)
    ]


@pytest.mark.parametrize("name", CHUNK_ORDER_QUERIES)
def test_chunk_selection_and_ordering_partition_counts_scale_with_input_size(
    plans_of, name
):
    baseline_plans = plans_of(name)
    scaled_plans = plans_of(name, rows_per_task=1)
    for keys in ("dataset_id, chunk_idx", "dataset_id"):
        assert max(parse_partition_counts(scaled_plans, keys)) > max(
            parse_partition_counts(baseline_plans, keys)
        )


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_reference_is_copartitioned_with_series(plans_of, name):
    partition_counts = parse_partition_counts(plans_of(name), SERIES_KEYS)
    assert len(partition_counts) > 1 and len(set(partition_counts)) == 1


def test_micro_batch_write_partition_count_scales_with_cell_count(spark, plans_of):
    plans = plans_of("stream_calibrated_series")
    for keys in ("dataset_id, chunk_idx", "key_bucket"):
        assert (
            min(parse_partition_counts(plans, keys))
            > spark.sparkContext.defaultParallelism
        )


def test_spike_period_join_is_not_limited_by_session_shuffle_partitions(
    spark, plans_of
):
    partition_counts = parse_partition_counts(
        plans_of("spike_days"), f"{SERIES_KEYS}, obs_date"
    )
    assert min(partition_counts) >= spark.sparkContext.defaultParallelism


def test_dataset_merge_shuffles_by_month_with_scaled_partition_count(spark, plans_of):
    plans = plans_of("merge_datasets_by_anchor")
    assert not re.findall(r"Exchange hashpartitioning\([^)]*obs_date", plans)
    for keys in ("geo, month_start", "geo, term, month_start"):
        assert (
            min(parse_partition_counts(plans, keys))
            > spark.sparkContext.defaultParallelism
        )
