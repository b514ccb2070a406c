"""End-to-end tests from planning through on-disk working directories to packaged output."""

import hashlib
import json

import pytest

from seamwise.jobs import bundles as jobs
from seamwise.jobs.ingest import ingest_exports
from seamwise.jobs.planning import write_manifests
from seamwise.operators.bundle_checks import resolve_paths
from seamwise.operators.provenance import column_rows
from seamwise.sinks.quality_json import read_quality_json
from seamwise.sinks.wide_csv import read_wide_csv
from seamwise.sources.folders import read_bundle_folder, read_export_folder
from seamwise.sources.manifests import manifest_entries
from seamwise.sources.tables import read_tables
from tests.builders import bundle, day, export_file, export_text, request, table
from tests.comparing import assert_same_rows, rows, run_reference_sql, read_parquet_rows


def read_folders(spark, root):
    return read_bundle_folder(spark, str(root)), read_export_folder(spark, str(root))


def test_planned_folders_are_stitched_after_download(spark, tmp_path):
    root = tmp_path / "my plans 100%" / "manifests"
    download_dirs = {1: "./_data//.hidden", 2: f"{root}/request_id=2/x/../data"}
    requests = [
        request(key, str(day(0)), str(day(89)), out_dir=path)
        for key, path in download_dirs.items()
    ]
    for window in write_manifests(
        table(spark, "plan_requests", requests), str(root.parent)
    ).collect():
        working_dir = root / f"request_id={window.request_id}"
        download_path = (working_dir / window.file_path).resolve()
        download_path.parent.mkdir(parents=True, exist_ok=True)
        values = [10 + window.chunk_idx] * (
            (window.end_date - window.start_date).days + 1
        )
        download_path.write_text(
            export_text((window.start_date - day(0)).days, {"tea": values})
        )
        (working_dir / "reference_weekly.csv").write_text(
            export_text(6, {"tea": [50] * 13}, 7)
        )

    inputs = read_folders(spark, root)
    out_dir = str(tmp_path / "out")
    assert resolve_paths(*inputs).filter("file_id IS NOT NULL").count() == 6
    series = jobs.stitch_bundles(*inputs, out_dir, out_dir, packed=True)
    assert rows(series) == [
        (key, "tea", day(i), pytest.approx(50))
        for key in download_dirs
        for i in range(90)
    ]
    csv_df = read_wide_csv(spark, out_dir, packed=True).selectExpr(
        "bundle_id", "obs_date", "values[0] AS index_value"
    )
    assert rows(csv_df) == rows(series.drop("term"))
    assert rows(
        read_quality_json(spark, out_dir, packed=True), "bundle_id", "scalar"
    ) == [(1, 5), (2, 5)]


def test_packed_manifests_are_read_as_bundles(spark, tmp_path):
    windows = write_manifests(
        table(spark, "plan_requests", [request(1), request(-2)]),
        str(tmp_path),
        packed=True,
    )
    entries = manifest_entries(read_bundle_folder(spark, str(tmp_path / "manifests")))
    assert_same_rows(
        entries.withColumnRenamed("bundle_id", "request_id").select(windows.columns),
        windows,
    )


def test_hidden_and_empty_files_are_not_skipped(spark, tmp_path):
    (bundle_dir := tmp_path / "downloads" / "7").mkdir(parents=True)
    for name, text in {
        "empty.csv": "",
        "_b.csv": "Day,tea\n2024-01-01,5",
        ".c.CSV": "Day,tea\n2024-01-01,6",
    }.items():
        (bundle_dir / name).write_text(text)
    values = ingest_exports(
        read_export_folder(spark, str(bundle_dir.parent)), str(tmp_path)
    )
    assert rows(values, "bundle_id", "index_value") == [(7, 5), (7, 6)]
    assert read_parquet_rows(tmp_path / "quarantine", "file_path", "reason") == [
        ("empty.csv", "empty")
    ]


def test_packages_include_source_files_and_stitch_identically_after_move(
    spark, messy, messy_dir, tmp_path
):
    (tmp_path / "packages" / "bundle_id=1").mkdir(parents=True)
    (tmp_path / "packages" / "bundle_id=1" / "stale.csv").write_text("left over")
    inputs = read_tables(spark, str(messy_dir), "bundles", "export_files", "geos")
    actual = rows(jobs.package_bundles(*inputs, str(tmp_path)))

    csv_texts = {file["file_id"]: file["csv_text"] for file in messy["export_files"]}
    expected = {}
    for chunk in (
        run_reference_sql("stitched_provenance", messy_dir)
        .sort_by("chunk_idx")
        .to_pylist()
    ):
        files = expected.setdefault(
            chunk["bundle_id"], {"quality.json": ("quality", None, None, None)}
        )
        files["chunks.json"] = "manifest", None, None, chunk["chunk_idx"] + 1
        files["daily_stitched.csv"] = "series", None, None, chunk["n_dates"]
        name = (
            "data/chunks/chunk_{chunk_idx:02d}_{chunk_first}_{chunk_last}.csv".format(
                **chunk
            )
        )
        sources = {
            name: ("chunk", chunk["file_id"]),
            "reference_weekly.csv": ("reference", chunk["reference_file_id"]),
        }
        for name, (kind, file_id) in sources.items():
            files[name] = (
                kind,
                file_id,
                hashlib.sha256(csv_texts[file_id].encode()).hexdigest(),
                None,
            )
        files |= {
            f"{name[:-4]}.provenance.md": ("provenance", None, None, None)
            for name in files
            if name.endswith(".csv")
        }
    assert actual == sorted(
        (key, name, *details)
        for key, files in expected.items()
        for name, details in files.items()
    )
    bundle_ids = run_reference_sql("validate_bundles", messy_dir)[
        "bundle_id"
    ].to_pylist()
    assert read_parquet_rows(tmp_path / "left_out", "bundle_id") == sorted(
        (key,) for key in bundle_ids if key not in expected
    )

    moved_dir = (tmp_path / "packages").rename(tmp_path / "elsewhere")
    restitched_df = jobs.stitch_bundles(
        *read_folders(spark, moved_dir), str(tmp_path / "again")
    )
    assert_same_rows(
        restitched_df, run_reference_sql("stitch_export_bundles", messy_dir)
    )


def test_provenance_describes_every_column(spark, tmp_path):
    files = [
        export_file(1, export_text(0, {"tea": [10, 20], "mate": [1, 1]}), "a"),
        export_file(
            2, export_text(1, {"late": [1, 2], "mate": [1, 1], "tea": [10, 15]}), "b"
        ),
        export_file(3, "tea,Week,,tea\n40,2024-01-07,1,40", "weekly.csv"),
    ]
    bundles = table(
        spark, "bundles", [bundle(1, json.dumps([{"path": "a"}, {"path": "b"}]))]
    )
    inputs = table(spark, "export_files", files), table(spark, "geos"), str(tmp_path)
    columns_df = column_rows(
        jobs.record_file_provenance(*inputs),
        jobs.record_bundle_provenance(bundles, *inputs),
    )
    assert rows(
        columns_df.filter("document_id = 3"),
        "column_pos",
        "column_name",
        "meaning",
        "scale_file_id",
    ) == [
        (0, "date", "calendar_date", None),
        *[
            (column_pos, term, "raw_index", 3)
            for column_pos, term in enumerate(["tea", "", "tea"], 1)
        ],
    ]
    series_columns = rows(columns_df.filter("document_kind = 'series'"))
    assert [(*row[2:8], bool(row[8])) for row in series_columns] == [
        (0, "date", "calendar_date", "ISO", None, None, False),
        (1, "tea", "calibrated_index", "index", 3, 2, True),
        (2, "mate", "stitched_index", "index", 1, None, True),
        (3, "late", "unscaled_mean", "index", None, None, True),
    ]
    document = (
        tmp_path / "bundle_documents" / "bundle_id=1" / "daily_stitched.provenance.md"
    ).read_text()
    assert f"| tea | calibrated_index | index | {series_columns[1][8]} |" in document
    assert (
        "| mate | raw_index | index |"
        in (tmp_path / "file_documents/file_id=1/export.provenance.md").read_text()
    )
