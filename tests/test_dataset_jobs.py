"""Tests for the outputs written by the jobs that process delivered readings."""

import pytest
from pyspark.sql import functions as F

from seamwise.filesystem import HadoopPath
from seamwise.jobs import datasets as jobs
from seamwise.jobs.modelling import write_covariates
from seamwise.jobs.refresh import refresh_series, diff_series, series_table
from seamwise.jobs.store import chunk_store, reference_store
from seamwise.operators.readings import chunk_cells, build_chunks, build_reference
from seamwise.options import StitchOptions
from seamwise.plans.series.queries import LAST_PUBLISHED, refresh_calibrated_series
from tests.builders import chunk, dataset, day, timestamp_at, table, weekly
from tests.comparing import (
    assert_same_rows,
    rows,
    run_reference_sql,
    read_parquet_rows,
    is_clustered_and_sorted,
)


def readings(spark, chunk_records, weekly_records):
    return table(spark, "chunk_readings", chunk_records), table(
        spark, "weekly_readings", weekly_records
    )


def test_calibration_writes_sorted_series_and_quality_metrics(spark, tmp_path):
    chunk_records = (
        chunk(0, 0, [2] * 30)[::-1]
        + chunk(1, 25, [4] * 30)
        + chunk(0, 0, [1] * 9, dataset_id=2)
    )
    inputs = readings(
        spark, chunk_records, weekly([6, 6]) + weekly([1], "coffee", dataset_id=2)
    )
    jobs.calibrate_datasets(*inputs, str(tmp_path))
    assert is_clustered_and_sorted(tmp_path / "series", "dataset_id", "obs_date")
    assert read_parquet_rows(tmp_path / "stitch_quality") == [
        (1, "tea", 0.5, 0, 1),
        (2, "tea", 1, 0, 0),
    ]
    assert read_parquet_rows(tmp_path / "calibration_quality") == [
        (1, "tea", 2, 3, None)
    ]
    assert read_parquet_rows(tmp_path / "no_shared_terms") == [(2,)]


def test_diverging_compound_scale_is_reported(spark, tmp_path):
    records = [
        row
        for i in range(15)
        for row in chunk(i, i, [1, 2], "doubling") + chunk(i, i, [5, 5], "level")
    ]
    options = StitchOptions(scale_mode="compound")
    series_df = jobs.stitch_datasets(
        table(spark, "chunk_readings", records), str(tmp_path), options
    )
    assert set(rows(series_df, "term", "index_value")) == {("level", 5)}
    assert read_parquet_rows(tmp_path / "runaway_series") == [(1, "doubling", 9)]
    assert read_parquet_rows(tmp_path / "stitch_quality") == [(1, "level", 1, 0, 14)]


def test_publish_strict_withholds_failing_datasets_and_records_findings(
    spark, tmp_path
):
    levels = {1: [2, 2, 2], 2: [2, 2, 8], 3: [2, 2]}
    chunk_records = [
        row
        for key in levels
        for i, level in enumerate(levels[key])
        for row in chunk(i, 3 * i, [level] * 6, "tea", key)
    ]
    inputs = readings(
        spark,
        chunk_records,
        [row for key in levels for row in weekly([4], dataset_id=key)],
    )
    publication_df = jobs.publish_strict(
        table(spark, "datasets", map(dataset, levels)), *inputs, str(tmp_path)
    )
    assert rows(publication_df) == [
        (1, "published", 1, 12, 48),
        (2, "noisy_ratios", 0, 0, None),
        (3, "missing_chunk", 0, 0, None),
    ]
    assert read_parquet_rows(tmp_path / "published", "dataset_id") == [(1,)] * 12
    assert read_parquet_rows(
        tmp_path / "withheld", "dataset_id", "code", "chunk_idx"
    ) == [
        (2, "noisy_ratios", None),
        (3, "missing_chunk", 2),
    ]


def test_covariates_are_written_sorted_with_legend(spark, tmp_path):
    targets = table(
        spark,
        "daily_targets",
        [(1, day(offset), 7, timestamp_at()) for offset in range(20, -1, -1)],
    )
    datasets = table(
        spark, "datasets", [dataset(1, ["tea", "coffee", "tea"]), dataset(2)]
    )
    covariates = write_covariates(
        targets,
        datasets,
        *readings(spark, chunk(0, 0, [2]), weekly([6])),
        str(tmp_path),
    )
    assert rows(covariates)[0] == (1, day(0), 7, 6, None, 6, None, None, 0.5)
    assert is_clustered_and_sorted(tmp_path / "covariates", "dataset_id", "obs_date")
    share_row, *term_rows = read_parquet_rows(
        tmp_path / "covariate_legend", "column_name", "term", "formula"
    )
    assert term_rows == [
        ("value_1", "tea", None),
        ("value_2", "coffee", None),
        ("value_3", "tea", None),
    ]
    assert share_row[2].startswith("value_1 / (value_1 + value_2")


def test_chunk_store_handles_out_of_order_and_replayed_batches(spark, tmp_path):
    undated_row = {**chunk(0, 0, [1], fetched=5)[0], "obs_date": None}
    batch_1 = (
        chunk(0, 0, [10, 20], fetched=5)
        + chunk(1, 0, [1, 2], fetched=5)
        + [undated_row]
    )
    batch_2 = (
        chunk(0, 1, [40, "junk"], fetched=5)
        + chunk(0, 0, [99] * 4, fetched=1)
        + chunk(1, 3, [7], fetched=9)
    )
    store = chunk_store(spark, str(tmp_path))
    for batch in (batch_1, batch_2, batch_2 + batch_1):
        store.apply(table(spark, "chunk_readings", batch))

    assert rows(
        chunk_cells(build_chunks(store.read())), "chunk_idx", "obs_date", "index_value"
    ) == [
        (0, day(0), 10),
        (0, day(1), 30),
        (0, day(2), None),
        (1, day(3), 7),
    ]
    assert read_parquet_rows(tmp_path / "chunks/undated_rows", "raw_value") == [("1",)]
    assert read_parquet_rows(tmp_path / "chunks/undecodable_cells", "raw_value") == [
        ("junk",)
    ]
    assert read_parquet_rows(
        tmp_path / "chunks/conflicting_cells", "obs_date", "index_value"
    ) == [(day(1), 20), (day(1), 40)]


def test_reference_store_overwrites_entire_dataset(spark, tmp_path):
    store = reference_store(spark, str(tmp_path))
    for batch in (
        weekly([1, 2], "coffee") + weekly([3], dataset_id=2),
        weekly([5], fetched=1),
    ):
        store.apply(table(spark, "weekly_readings", batch))
    assert rows(build_reference(store.read())) == [
        (1, "tea", day(6), 5),
        (2, "tea", day(6), 3),
    ]


def test_refresh_rewrites_only_changed_datasets_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    initial_records = chunk(0, 0, [1, 2, 3]) + chunk(0, 0, [5], dataset_id=2)
    output_dir = str(tmp_path)
    old_df = refresh_series(*readings(spark, initial_records, []), output_dir)
    initial_parts = set(tmp_path.glob("current_series/parts/*"))
    inputs = readings(spark, initial_records + chunk(0, 1, [2, 9, 4], fetched=1), [])

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "create_text", raise_interrupted)
        refresh_series(*inputs, output_dir)
    assert_same_rows(series_table(spark, output_dir).read(), old_df)
    refresh_series(*inputs, output_dir)
    new_df = refresh_series(*inputs, output_dir)

    assert rows(
        diff_series(old_df, new_df), "dataset_id", "obs_date", "change_kind"
    ) == [
        (1, day(0), "deleted"),
        (1, day(1), "unchanged"),
        (1, day(2), "updated"),
        (1, day(3), "inserted"),
        (2, day(0), "unchanged"),
    ]
    new_parts = set(tmp_path.glob("current_series/parts/*")) - initial_parts
    assert [read_parquet_rows(part / "rows", "dataset_id") for part in new_parts] == [
        [(1,)] * 3
    ] * 2
    assert (
        series_table(spark, output_dir).progress["loaded_before"]
        == "2026-01-01 01:00:00.000001"
    )
    with pytest.raises(ValueError, match="other options"):
        refresh_series(*inputs, output_dir, options=StitchOptions(zero_policy="floor"))


def test_refresh_processes_rows_regardless_of_load_time(spark, tmp_path):
    base_records = chunk(0, 0, [1], fetched=5) + chunk(
        0, 0, [2], dataset_id=2, fetched=5
    )
    refresh_series(
        *readings(spark, base_records + chunk(0, 0, [4], dataset_id=4), []),
        str(tmp_path),
    )
    late_inputs = readings(
        spark,
        base_records + chunk(0, 0, [3], dataset_id=3, fetched=5),
        weekly([7], fetched=1),
    )
    assert rows(
        refresh_series(*late_inputs, str(tmp_path)), "dataset_id", "index_value"
    ) == [(1, 7), (2, 2), (3, 3)]


def test_refresh_old_and_new_values_match_batch_results(spark, messy_dir):
    changes_df = refresh_calibrated_series(spark, str(messy_dir))
    cutoff_filters = dict.fromkeys(
        ["chunk_readings", "weekly_readings"], f"loaded_at < '{LAST_PUBLISHED}'"
    )
    for version, excluded_kind, filters in (
        ("old", "inserted", cutoff_filters),
        ("new", "deleted", {}),
    ):
        snapshot_df = changes_df.filter(F.col("change_kind") != excluded_kind)
        assert_same_rows(
            snapshot_df.select(
                "dataset_id",
                "term",
                "obs_date",
                F.col(f"{version}_value").alias("index_value"),
            ),
            run_reference_sql("calibrate_series", messy_dir, **filters).drop_columns(
                "is_calibrated"
            ),
        )
