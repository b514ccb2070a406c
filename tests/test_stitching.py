"""Tests for stitching and calibration, covering hand-computed examples and invariants."""

import math

import pytest
from pyspark.sql import functions as F

from seamwise.operators.calibration import (
    calibrate,
    calibration_quality,
    compare_weeks,
    stitch_and_calibrate,
)
from seamwise.operators.readings import chunk_cells, current_chunks, current_reference
from seamwise.operators.stitching import (
    merge_latest,
    scale_chunks,
    seam_ratios,
    stitch,
    stitch_quality,
)
from seamwise.options import StitchOptions
from seamwise.sources.wide import pack_wide_chunks, unpivot_series
from tests.builders import chunk, day, table, weekly
from tests.comparing import rows

TRUE_VALUES = [10, 20, 25, 10, 20, 15, 20, 40, 50, 60, 80, 100]
THREE_CHUNKS = (
    chunk(0, 0, [40, 80, 100, 40, 80, 60])
    + chunk(1, 3, [20, 40, 30, 40, 80, 100])
    + chunk(2, 6, TRUE_VALUES[6:])
)
THREE_WEEKS = chunk(0, 0, [10] * 7 + [20] * 7 + [40] * 7)


@pytest.fixture
def chunks(spark):
    return lambda records: current_chunks(table(spark, "chunk_readings", records))


@pytest.fixture
def reference(spark):
    return lambda records: current_reference(table(spark, "weekly_readings", records))


def values(series_df):
    return [
        value
        for *_, value in rows(
            series_df, "dataset_id", "term", "obs_date", "index_value"
        )
    ]


def test_newer_download_replaces_entire_chunk(chunks):
    stale_rows = chunk(0, 0, [1, 2, 3]) + chunk(0, 0, [4], "coffee") + chunk(1, 0, [5])
    null_date_rows = [{**row, "obs_date": None} for row in chunk(1, 0, [6], fetched=1)]
    assert rows(
        chunk_cells(chunks(stale_rows + chunk(0, 1, [9], fetched=1) + null_date_rows))
    ) == [(1, 0, "tea", day(1), 9)]


def test_cell_value_is_mean_of_distinct_numeric_readings(chunks):
    readings = (
        chunk(0, 0, [10, "junk", 0]) * 3
        + chunk(0, 0, ["10.0", None, "-0"])
        + chunk(0, 0, [20, "", 3])
    )
    assert values(chunk_cells(chunks(readings))) == [15, None, 1.5]


@pytest.mark.parametrize(
    ("scale_mode", "expected", "quality"),
    [
        ("chain", [4 * value for value in TRUE_VALUES], (2, 0, 2)),
        (
            "compound",
            [40, 80, 100, 40, 80, 60, 120, 240, 300, 480, 640, 800],
            (3, 1, 2),
        ),
    ],
)
def test_scale_modes_differ_on_three_chunks(chunks, scale_mode, expected, quality):
    options = StitchOptions(scale_mode=scale_mode)
    assert values(stitch(chunks(THREE_CHUNKS), options)) == expected
    assert rows(stitch_quality(scale_chunks(chunks(THREE_CHUNKS), options))) == [
        (1, "tea", *quality)
    ]


def test_merge_latest_takes_latest_non_null_value(chunks):
    assert values(merge_latest(chunks(THREE_CHUNKS + chunk(3, 11, [None])))) == [
        40,
        80,
        100,
        20,
        40,
        30,
        *TRUE_VALUES[6:],
    ]


@pytest.mark.parametrize(
    ("scale_mode", "scales"), [("chain", [2, 2, 1]), ("compound", [2, 2, 2])]
)
def test_seam_without_valid_pairs_carries_scale_forward(chunks, scale_mode, scales):
    readings = (
        chunk(0, 0, [8]) + chunk(1, 0, [4, 0]) + chunk(5, 1, [7, 3]) + chunk(6, 2, [6])
    )
    seams_df = seam_ratios(
        scale_chunks(chunks(readings), StitchOptions(scale_mode=scale_mode))
    )
    assert rows(seams_df, "chunk_idx", "prev_chunk_idx", "n_valid", "scale") == list(
        zip([1, 5, 6], [0, 1, 5], [1, 0, 1], scales)
    )


def test_only_adjacent_chunks_are_compared(chunks):
    readings = (
        chunk(0, 0, [8])
        + chunk(1, 0, [6], "coffee")
        + chunk(2, 0, [2])
        + chunk(2, 0, [3], "coffee")
    )
    seams_df = seam_ratios(scale_chunks(chunks(readings)))
    assert rows(seams_df, "term", "chunk_idx", "has_term", "ratio") == [
        ("tea", 1, False, 1),
        ("tea", 2, True, 1),
    ]
    assert values(stitch(chunks(readings))) == [4.5, 5]


@pytest.mark.parametrize(
    ("zero_policy", "n_valid", "ratio"), [("mask", 4, 3), ("floor", 5, 4)]
)
def test_zero_policy_determines_valid_pairs(chunks, zero_policy, n_valid, ratio):
    readings = chunk(0, 0, [8, 8, 8, 8, 8, 8, -8]) + chunk(
        1, 0, [8, 4, 2, 1, 0, None, 1]
    )
    seams_df = seam_ratios(
        scale_chunks(chunks(readings), StitchOptions(zero_policy=zero_policy))
    )
    assert rows(seams_df, "n_overlap", "n_valid", "ratio") == [(7, n_valid, ratio)]


def test_stitch_includes_zeros_ignores_nulls_and_preserves_gaps(chunks):
    readings = (
        chunk(0, 0, [0, None, None]) + chunk(1, 0, [10, 10, None]) + chunk(1, 4, [1])
    )
    assert rows(stitch(chunks(readings)), "obs_date", "index_value", "n_chunks") == [
        (day(0), 5, 2),
        (day(1), 10, 1),
        (day(2), None, 0),
        (day(4), 1, 1),
    ]


@pytest.mark.parametrize(("week_label", "scalar"), [("end", 2.5), ("start", 35 / 26)])
def test_week_label_determines_which_days_are_compared(
    chunks, reference, week_label, scalar
):
    calibrated_df = calibrate(
        stitch(chunks(THREE_WEEKS)), reference(weekly([25, 50, 100])), week_label
    )
    assert values(calibrated_df) == pytest.approx(
        [scalar * float(row["raw_value"]) for row in THREE_WEEKS]
    )


def test_terms_without_valid_weeks_are_left_uncalibrated(chunks, reference):
    series_df = stitch(
        chunks(
            chunk(0, 0, [4], "absent")
            + chunk(0, 0, [4], "one week")
            + chunk(0, 0, [4], "zeros")
        )
    )
    reference_df = reference(weekly([8], "one week") + weekly([0, 9], "zeros"))
    assert rows(
        calibrate(series_df, reference_df), "term", "index_value", "is_calibrated"
    ) == [
        ("absent", 4, False),
        ("one week", 8, True),
        ("zeros", 4, False),
    ]
    assert rows(calibration_quality(compare_weeks(series_df, reference_df))) == [
        (1, "one week", 1, 2, None),
        (1, "zeros", 0, 1, None),
    ]


def test_unrounded_chunks_recover_ground_truth_regardless_of_scale(chunks, reference):
    ground_truth = [
        30 + 10 * math.sin(offset / 20) + offset % 7 + 60 * (offset == 65)
        for offset in range(196)
    ]
    readings = [
        row
        for chunk_idx, scale in enumerate([0.7, 13, 0.02, 1])
        for row in chunk(
            chunk_idx,
            45 * chunk_idx,
            [scale * value for value in ground_truth[45 * chunk_idx :][:75]],
        )
    ]
    weekly_means = [
        sum(ground_truth[start : start + 7]) / 7 for start in range(0, 196, 7)
    ]
    assert values(
        stitch_and_calibrate(chunks(readings), reference(weekly(weekly_means)))
    ) == pytest.approx(ground_truth)


def test_stitch_is_independent_of_other_datasets_and_row_order(chunks):
    other_dataset_rows = [
        {**row, "dataset_id": 2, "raw_value": "3"} for row in THREE_CHUNKS
    ]
    series_df = stitch(chunks((THREE_CHUNKS + other_dataset_rows)[::-1]))
    assert values(series_df.filter(F.col("dataset_id") == 1)) == [
        4 * value for value in TRUE_VALUES
    ]


def test_wide_dataframes_are_stitched_and_calibrated(spark):
    first_df = table(
        spark,
        "date DATE, `a.b` INT, tea INT",
        [(day(0), 10, 1), (day(1), 20, 2), (None, 5, 5)],
    )
    second_df = table(
        spark,
        "date DATE, tea DOUBLE, `a.b` INT",
        [(day(1), 4, 10), (day(2), math.nan, 15)],
    )
    reference_df = unpivot_series(table(spark, "date DATE, `a.b` INT", [(day(6), 40)]))
    assert values(
        stitch_and_calibrate(pack_wide_chunks([first_df, second_df]), reference_df)
    ) == [20, 40, 60, 1, 2, None]


def test_invalid_option_and_empty_chunk_list_raise_value_error():
    with pytest.raises(ValueError, match="middle"):
        StitchOptions(week_label="middle")
    with pytest.raises(ValueError, match="at least one"):
        pack_wide_chunks([])
