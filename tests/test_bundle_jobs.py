"""Test the output files written by the bundle jobs."""

import csv
import json

import pytest

from seamwise.jobs import bundles as jobs
from seamwise.sinks.quality_json import read_quality_json
from seamwise.sinks.wide_csv import read_wide_csv
from tests.builders import bundle, day, export_file, export_text, timestamp_at, table
from tests.comparing import rows, read_parquet_rows

MANIFEST = json.dumps([{"filename": "a.csv"}, {"filename": "b.csv"}])
SPECIAL_CHARS_TERM = 'thé, "vert"'
SOURCE_URL = "https://index.example/explore?geo=XA"
FILES = [
    export_file(
        1,
        export_text(0, {"tea": [10, 20], "odd": [0, 0]}),
        "a.csv",
        original_name="time|line.csv",
    ),
    export_file(
        2,
        export_text(1, {"odd": [0, "junk"], "tea": [10, 15], "late": [1, 2]}),
        "b.csv",
    ),
    export_file(
        3,
        export_text(6, {"tea": [40], "odd": [5]}, 7),
        "weekly.csv",
        source_url=SOURCE_URL,
    ),
    export_file(4, "superseded", "a.csv", downloaded_at=timestamp_at(-1)),
    export_file(5, export_text(6, {"tea": [3, 4]}, 7), "weekly.csv", bundle_id=3),
]
BUNDLES = [
    bundle(
        1,
        MANIFEST,
        notes={"exogeneity": "Category level.", "history": ["First version"]},
    ),
    bundle(2, MANIFEST),
    bundle(3, None),
    bundle(4, None),
]


@pytest.fixture(scope="module")
def inputs(spark):
    quoted_header = '"thé, ""vert"": (Nowhere)"'
    files = [
        {**file, "csv_text": file["csv_text"].replace("odd: (Nowhere)", quoted_header)}
        for file in FILES
    ]
    return table(spark, "bundles", BUNDLES), table(spark, "export_files", files)


@pytest.fixture(scope="module")
def geos(spark):
    return table(spark, "geos", [("XA", "Aland", None)])


@pytest.fixture(scope="module")
def stitched(inputs, tmp_path_factory):
    """Stitch bundles into a directory containing a user file and stale outputs, and return its path."""
    output_dir = tmp_path_factory.mktemp("stitched")
    for path in (
        "notes.txt",
        "csv/bundle_id=1/part-0.csv",
        "csv/bundle_id=2/part-0.csv",
        "series/part-0.parquet",
    ):
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_text("left over")
    jobs.stitch_bundles(*inputs, str(output_dir), str(output_dir))
    return output_dir


def test_writes_one_wide_csv_per_valid_bundle(stitched):
    (csv_path,) = (stitched / "csv").glob("*/*.csv")
    assert csv_path.parent.name == "bundle_id=1"
    assert list(csv.reader(csv_path.read_text(encoding="utf-8").splitlines())) == [
        ["date", "tea", SPECIAL_CHARS_TERM, "late"],
        ["2024-01-01", "20.0", "0.0", ""],
        ["2024-01-02", "40.0", "0.0", "1.0"],
        ["2024-01-03", "60.0", "", "2.0"],
    ]


def test_writes_one_json_report_per_valid_bundle(stitched):
    (report_path,) = (stitched / "quality").glob("bundle_id=1/*.json")
    assert json.loads(report_path.read_text(encoding="utf-8")) == {
        "stitching": {
            "tea": {"median_ratio": 2, "std_ratio": 0, "n_joins": 1},
            SPECIAL_CHARS_TERM: {"median_ratio": 1, "std_ratio": 0, "n_joins": 1},
        },
        "calibration": {
            "tea": {"scalar": 2, "daily_weekly_corr": None},
            SPECIAL_CHARS_TERM: {"scalar": 1, "daily_weekly_corr": None},
        },
    }


def test_records_errors_and_warnings(stitched):
    assert read_parquet_rows(stitched / "outcomes") == [
        (1, "ok", None),
        (2, "missing_chunk", 0),
    ]
    assert read_parquet_rows(
        stitched / "warnings", "bundle_id", "code", "chunk_idx", "term"
    ) == [
        (1, "late_term", None, "late"),
        (1, "no_valid_overlap", 1, SPECIAL_CHARS_TERM),
        (1, "no_valid_week", None, SPECIAL_CHARS_TERM),
        (1, "not_in_reference", None, "late"),
        (1, "short_overlap", 1, None),
    ]


def test_rerun_archives_previous_outputs_and_preserves_user_files(stitched):
    assert len(read_parquet_rows(stitched / "series")) == 8
    assert (stitched / "notes.txt").exists()
    assert len(list(stitched.glob("_replaced/**/part-0.*"))) == 3


def test_writes_empty_outputs_when_no_bundle_is_valid(spark, inputs, tmp_path):
    assert jobs.stitch_bundles(
        inputs[0], table(spark, "export_files"), str(tmp_path), str(tmp_path)
    ).isEmpty()
    assert read_wide_csv(spark, str(tmp_path)).isEmpty()
    assert read_quality_json(spark, str(tmp_path)).isEmpty()


def test_strict_validation_fails_only_on_invalid_bundles(inputs, tmp_path):
    bundles_df, files_df = inputs
    jobs.validate_bundles(
        bundles_df.filter("bundle_id != 2"), files_df, str(tmp_path), strict=True
    )
    with pytest.raises(jobs.FaultyBundlesError, match="1 missing_chunk"):
        jobs.validate_bundles(bundles_df, files_df, str(tmp_path), strict=True)
    assert len(read_parquet_rows(tmp_path / "outcomes")) == 2


def test_strict_stitching_records_errors_and_writes_no_series(inputs, tmp_path):
    with pytest.raises(
        jobs.FaultyBundlesError, match="1 missing_chunk, 1 short_overlap"
    ):
        jobs.stitch_bundles(*inputs, str(tmp_path), strict=True)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["outcomes", "warnings"]


def test_single_downloads_are_published_with_provenance(inputs, geos, tmp_path):
    series_df = jobs.publish_single_downloads(*inputs, geos, str(tmp_path))
    assert rows(series_df) == [
        (3, "tea", day(6), 3, "weekly", 5),
        (3, "tea", day(13), 4, "weekly", 5),
    ]
    assert read_parquet_rows(
        tmp_path / "single_provenance", "bundle_id", "file_id"
    ) == [(3, 5)]
    assert read_parquet_rows(tmp_path / "single_failures", "bundle_id", "reason") == [
        (4, "missing")
    ]


def test_writes_markdown_provenance_for_each_valid_file(inputs, geos, tmp_path):
    jobs.record_file_provenance(inputs[1], geos, str(tmp_path))
    documents = {
        path.parent.name: path.read_text("utf-8")
        for path in tmp_path.glob("file_documents/*/*.md")
    }
    assert sorted(documents) == [f"file_id={file_id}" for file_id in (1, 2, 3, 5)]
    lines = documents["file_id=3"].splitlines()
    assert {
        "# Provenance of weekly.csv",
        f"- Address: {SOURCE_URL}",
        "- Place: Aland",
    } <= set(lines)
    assert "- Fetched by: not recorded" in lines


def test_bundle_provenance_includes_chunks_metrics_and_notes(inputs, geos, tmp_path):
    (record,) = jobs.record_bundle_provenance(*inputs, geos, str(tmp_path)).collect()
    assert (record.terms, record.geography, record.n_dates) == (
        ["tea", SPECIAL_CHARS_TERM, "late"],
        "Aland",
        3,
    )
    (provenance_path,) = tmp_path.glob("bundle_documents/bundle_id=1/*.provenance.md")
    assert {
        r"| 0 | 2024-01-01 | 2024-01-02 | a.csv | time\|line.csv |",
        "| tea | 2.0 | 0.0 | 1 |",
        "| tea | 2.0 | undefined |",
        "Category level.",
        "- First version",
    } <= set(provenance_path.read_text("utf-8").splitlines())
