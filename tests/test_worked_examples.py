"""Tests for named queries using small input tables and hand-calculated expected results."""

import json
from math import log

import pytest
from pyspark.sql import functions as F

from seamwise.operators.series_checks import correlation_grade
from seamwise.plans.catalog import named_queries
from seamwise.sources.tables import SCHEMAS
from tests.builders import (
    bundle,
    chunk,
    dataset,
    day,
    append_input_file,
    export_file,
    export_text,
    timestamp_at,
    request,
    table,
    weekly,
)
from tests.comparing import rows

GEOS = [
    {"geo": "XA", "geo_name": "Nowhere"},
    {"geo": "XA-R1", "geo_name": "North: (old)", "parent_geo": "XA"},
]
# After calibration, tea is [20, 60] and mate is [5, null]. "other" has no weekly reference.
TWO_TERMS = {
    "chunk_readings": chunk(0, 0, [10, 30])
    + chunk(0, 0, [10, None], "mate")
    + chunk(0, 0, [99, 99], "other"),
    "weekly_readings": weekly([40]) + weekly([5], "mate"),
}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a named query and asserts on its sorted rows. Omitted tables are empty."""

    def assert_query_result(
        query_name: str, expected: list[tuple], *columns: str, **tables: list[dict]
    ) -> None:
        for table_name in SCHEMAS:
            append_input_file(
                tmp_path / query_name, table_name, tables.get(table_name, [])
            )
        actual = rows(
            named_queries()[query_name](spark, str(tmp_path / query_name)), *columns
        )
        approx_rows = [
            [pytest.approx(x, abs=1e-8) if isinstance(x, float) else x for x in row]
            for row in actual
        ]
        assert list(map(tuple, approx_rows)) == expected

    return assert_query_result


def make_target_rows(
    units_by_day: dict[int, int | None], recorded_offset: float = 0
) -> list[dict]:
    common_fields = {"dataset_id": 1, "recorded_at": timestamp_at(recorded_offset)}
    return [
        {**common_fields, "obs_date": day(offset), "units": units}
        for offset, units in units_by_day.items()
    ]


def make_chunks_with_ratios(dataset_id: int, second_ratio: float) -> list[dict]:
    """Build three chunks with seam ratios 1 and `second_ratio`, whose standard deviation is half their difference."""
    chunks = [[10, 10], [10, 10 * second_ratio], [10, 10]]
    return [
        row
        for idx, values in enumerate(chunks)
        for row in chunk(idx, idx, values, dataset_id=dataset_id)
    ]


def test_resolution_changes_after_7_and_89_days(check):
    requests = [request(n, str(day(0)), str(day(n - 1))) for n in (0, 7, 8, 89, 90)]
    requests.append(request(91, str(day(0)), str(day(90)), wanted=" Weekly "))
    expected = [
        (7, 7, "hourly", "daily", False, 1),
        (8, 8, "daily", "daily", False, 1),
        (89, 89, "daily", "daily", False, 1),
        (90, 90, "weekly", "daily", True, 3),
        (91, 91, "weekly", "weekly", False, 1),
    ]
    check("route_resolution", expected, plan_requests=requests)


def test_ratio_grade_boundaries_and_rollup(check):
    readings = [
        row
        for i, ratio in enumerate([1.198, 1.2, 1.3, 1.302])
        for row in make_chunks_with_ratios(i, ratio)
    ]
    grades = [
        (0.099, "typical"),
        (0.1, "borderline"),
        (0.15, "borderline"),
        (0.151, "noisy"),
    ]
    check("quality_gates", grades, "std_ratio", "ratio_grade", chunk_readings=readings)
    by_country = [
        ("ALL", 3, 3, 1, 0, 0.15),
        ("XA", 2, 2, 0, 0, 0.125),
        ("worldwide", 1, 1, 1, 0, 0.151),
    ]
    expected = [
        (design, *metrics) for design in ("6/3", "ALL") for metrics in by_country
    ]
    datasets = [dataset(1, geo="XA"), dataset(2, geo="XA-R1"), dataset(3)]
    check(
        "quality_rollup",
        expected,
        chunk_readings=readings,
        datasets=datasets,
        geos=GEOS,
    )


def test_correlation_grade_boundaries(spark):
    expected = [
        (None, "unknown"),
        (0.299, "suspect"),
        (0.3, "borderline"),
        (0.499, "borderline"),
        (0.5, "expected"),
    ]
    expected += [
        (0.8, "expected"),
        (0.801, "borderline"),
        (0.95, "borderline"),
        (0.951, "no_new_information"),
    ]
    assert (
        rows(
            table(spark, "r DOUBLE", expected).withColumn(
                "grade", correlation_grade(F.col("r"))
            )
        )
        == expected
    )


def test_reports_missing_files(check):
    manifest = json.dumps([{"filename": "a"}, {"filename": "./b", "url": "u"}])
    files = [
        export_file(1, None, "a"),
        export_file(2, "", "b"),
        export_file(3, "", "weekly.csv", bundle_id=2),
    ]
    expected = [(1, -1, "weekly.csv", None, True), (1, 1, "./b", "u", True)]
    check(
        "missing_chunk_files",
        expected,
        bundles=[bundle(1, manifest), bundle(2, None)],
        export_files=files,
    )


def test_resolves_manifest_paths(check):
    paths = ["./x//a.csv/", "/bundles/1/y/../x/a.csv", "../../..", "x/A.csv"]
    files = [export_file(1, "", "x/./a.csv"), export_file(2, "", "/bundles/1/x/a.csv")]
    files.append(export_file(3, "", "x/a.csv", bundle_id=2))
    bundles = [
        bundle(1, json.dumps([{"path": path} for path in paths])),
        bundle(2, "broken", "x/a.csv"),
    ]
    expected = [
        (1, -1, "/bundles/1/weekly.csv", None),
        *((1, idx, "/bundles/1/x/a.csv", 2) for idx in (0, 1)),
    ]
    expected += [
        (1, 2, "/", None),
        (1, 3, "/bundles/1/x/A.csv", None),
        (2, -1, "/bundles/2/x/a.csv", 3),
    ]
    columns = "bundle_id", "chunk_idx", "resolved_path", "file_id"
    check(
        "resolve_manifest_paths",
        expected,
        *columns,
        bundles=bundles,
        export_files=files * 2,
    )


def test_correlates_daily_values_with_weekly_reference(check):
    # Daily values [0, 2, 2, 4] are paired with weekly reference values [1, 1, 3, 3].
    tables = {
        "chunk_readings": chunk(0, 5, [0, 2, 2, 4, None]),
        "weekly_readings": weekly([1, 3]),
    }
    check("daily_reference_correlation", [(1, "tea", 4, 0.5**0.5)], **tables)


def test_peak_normalization_and_term_share_use_all_calibrated_terms(check):
    keys = [(1, term, day(offset)) for term in ("mate", "tea") for offset in (0, 1)]
    check(
        "peak_normalize_series",
        [(*key, 60, x) for key, x in zip(keys, [25 / 3, None, 100 / 3, 100])],
        **TWO_TERMS,
    )
    shares = [(25, 2, 0.2), (60, 1, None), (25, 2, 0.8), (60, 1, 1)]
    check("term_share", [key + share for key, share in zip(keys, shares)], **TWO_TERMS)


def test_autocorrelation_excludes_pairs_across_gaps(check):
    # The pairs are (1, 1), (1, 3) and (3, 3), and the middle one spans two weeks.
    readings = chunk(0, 5, [1, 1, 3, 3, None, 9])
    check("lag_autocorrelation", [(1, "tea", 3, 0.5, 1)], chunk_readings=readings)


def test_stitching_removes_seam_jump(check):
    readings = chunk(0, 0, [10] * 10) + chunk(1, 7, [40] * 10)
    check("seam_jumps", [(1, "tea", 1, day(7), 1, 4)], chunk_readings=readings)


def test_sort_series_assigns_row_numbers_by_date(check):
    expected = [(day(0), 5, 1), (day(1), 3, 2), (day(4), 1, 3)]
    readings = chunk(0, 4, [1]) + chunk(0, 0, [5, 3])
    check(
        "sort_series",
        expected,
        "obs_date",
        "index_value",
        "row_no",
        chunk_readings=readings,
    )


def test_upsampling_repeats_weekly_value_for_each_day(check):
    expected = [(1, "tea", day(offset), day(6), 0.5) for offset in range(7)]
    expected += [(1, "tea", day(offset), day(13), None) for offset in range(7, 14)]
    check("upsample_weekly", expected, weekly_readings=weekly(["<1", "junk"]))


def test_merge_rescales_values_to_base_dataset(check):
    series = [
        (1, "tea", [10, 10]),
        (2, "tea", [40]),
        (2, "mate", [8]),
        (3, "cocoa", [1]),
    ]
    check(
        "merge_datasets_by_anchor",
        [
            ("", "mate", day(0), "tea", 2, 1),
            ("", "tea", day(0), "tea", 10, 2),
            ("", "tea", day(1), "tea", 10, 1),
        ],
        chunk_readings=[
            row
            for dataset_id, term, values in series
            for row in chunk(0, 0, values, term, dataset_id)
        ],
        weekly_readings=[
            row
            for dataset_id, term, values in series
            for row in weekly(values[:1], term, dataset_id)
        ],
        datasets=[dataset(1), dataset(2), dataset(3)],
    )


def test_detects_spike_at_twice_baseline(check):
    period = {
        "period_id": 5,
        "geo": "XA",
        "period_name": "sale",
        "first_date": day(7),
        "last_date": day(7),
    }
    tables = {
        "datasets": [dataset(1, geo="XA-R1")],
        "geos": GEOS,
        "volatile_periods": [period],
    }
    readings = chunk(0, 0, [10] * 7 + [20, 19] + [10] * 6) + chunk(
        0, 0, [10] * 13 + [99], "too short"
    )
    check(
        "spike_days",
        [(1, "tea", day(7), 20, 10, 2, 5)],
        chunk_readings=readings,
        **tables,
    )


def test_detects_chunk_misaligned_by_one_day(check):
    values = [1, 8, 2, 9, 3, 7, 4, 5]
    readings = chunk(0, 0, values) + chunk(1, 1, [2 * value for value in values])
    check(
        "misaligned_chunks",
        [(-1, 0, 8)],
        "best_shift",
        "best_spread",
        "n_pairs",
        chunk_readings=readings,
    )


def test_groups_consecutive_missing_days_into_gaps(check):
    expected = [
        (1, "mate", day(0), day(5), 6),
        (1, "tea", day(0), day(0), 1),
        (1, "tea", day(2), day(3), 2),
    ]
    datasets = [dataset(1, ["tea", "mate", "tea"], last=5)]
    check(
        "series_gaps",
        expected,
        datasets=datasets,
        chunk_readings=chunk(0, 1, [0, None]) + chunk(1, 4, [1, 1, 1]),
    )


def test_calibration_drift_when_ratio_doubles_weekly(check):
    tables = {
        "chunk_readings": chunk(0, 0, [10] * 21),
        "weekly_readings": weekly([10, 20, 40]),
    }
    check("calibration_drift", [(1, "tea", 3, log(2) * 365 / 7, log(2))], **tables)


def test_detects_sunday_label_as_week_start(check):
    levels = [10, 50, 20, 80, 30]
    tables = {
        "chunk_readings": chunk(0, 6, [x for x in levels for _ in range(7)]),
        "weekly_readings": weekly(levels),
    }
    check("detect_week_label", [(1, "start")], "start_corr", "week_label", **tables)


def test_detects_duplicate_downloads_regardless_of_csv_layout(check):
    base_csv = export_text(0, {"a": [1], "b": ["<1"]})
    texts = [base_csv, 'b,"a",Date\r\n0.5,1,2024-01-01', base_csv.replace("a:", "A:")]
    files = [export_file(i, text, bundle_id=i) for i, text in enumerate(texts)]
    check(
        "duplicate_downloads",
        [(0, 0, "0.csv", 0, 2), (1, 1, "1.csv", 0, 2)],
        export_files=files * 2,
    )


def test_validates_exports_against_source_urls(check):
    daily_csv = export_text(0, {"tea": [1, 2]})
    weekly_csv = export_text(6, {"tea": [1] * 13}, 7)
    cases = [
        (
            daily_csv,
            f"?date={day(0)}+{day(1)}&geo=XA&q=tea:%20x,%20,tea",
            (0, 0, True, True, True, "verified"),
        ),
        (daily_csv, "?geo=XA&q=Tea,mate", (2, 1, True, None, None, "mismatch")),
        (daily_csv, None, (None, None, None, None, None, "unverified")),
        (
            daily_csv.replace("Nowhere", "North: (old)"),
            "?q=tea",
            (0, 0, False, None, None, "mismatch"),
        ),
        (
            weekly_csv,
            f"?date={day(0)}+{day(89)}&geo=XA&q=tea",
            (0, 0, True, True, True, "verified"),
        ),
        (
            weekly_csv,
            f"?date={day(0)}+{day(83)}&geo=XA",
            (None, None, True, False, False, "mismatch"),
        ),
    ]
    files = [
        export_file(i, text, source_url=url) for i, (text, url, _) in enumerate(cases)
    ]
    check(
        "verify_export_sources",
        [(i, *case[2]) for i, case in enumerate(cases)],
        export_files=files,
        geos=GEOS,
    )
