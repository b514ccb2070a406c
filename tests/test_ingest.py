"""Tests for reading exports and manifests from tables and directories. The malformed inputs are synthetic."""

import json

import pytest

from seamwise.jobs import ingest
from seamwise.jobs.bundles import validate_bundles
from seamwise.sources.exports import export_values, parse_exports
from seamwise.sources.folders import read_bundle_folder, read_export_folder
from tests.builders import bundle, day, export_file, export_text, table
from tests.comparing import rows, read_parquet_rows

CSV_BODY = "Day,tea\n2024-01-01,5\n"


def parse_export_texts(spark, texts):
    return parse_exports(
        table(
            spark,
            "export_files",
            [export_file(i, text) for i, text in enumerate(texts)],
        )
    )


def test_well_formed_export_yields_one_row_per_cell(spark):
    text = export_text(0, {"tea": [63, 100], "coffee": ["<1", 0]})
    assert rows(export_values(parse_export_texts(spark, [text]))) == [
        (4, 0, "tea", day(0), 63),
        (4, 1, "coffee", day(0), 0.5),
        (5, 0, "tea", day(1), 100),
        (5, 1, "coffee", day(1), 0),
    ]


def test_unparseable_files_get_expected_fault_codes(spark):
    faults = {
        None: "empty",
        "\N{BOM} \r\n": "empty",
        "Month,tea\n2024-01,5": "no_header",
        "Day;tea\n2024-01-01;5": "no_header",
        "a\nb\nc\nd\n" + CSV_BODY: "no_header",
        "\n\n\nd\n" + CSV_BODY: "no_header",
        "a\nb\nc\n\n \n" + CSV_BODY: None,
        "a,b,c,d\n" + CSV_BODY: None,
        CSV_BODY + "footer,with,commas": "wide_line",
        "Day\n2024-01-01": "no_terms",
        "Day,tea\nsoon,5": "no_dated_lines",
    }
    assert rows(parse_export_texts(spark, faults), "file_id", "fault") == list(
        enumerate(faults.values())
    )


def test_parses_any_number_of_terms_before_and_after_date_column(spark):
    text = '\N{BOM}a,"b, ""c"": (x, y)", DATE ,d,e,f,g,week\r\n1,2, 2/1/2024 ,3,4,5,6\r\n1,2\r\n'
    assert rows(
        export_values(parse_export_texts(spark, [text])),
        "term_pos",
        "term",
        "obs_date",
        "index_value",
    ) == [
        (term_pos, term, day(1), value)
        for term_pos, (term, value) in enumerate(
            zip(["a", 'b, "c"', *"defg", "week"], [1, 2, 3, 4, 5, 6, None])
        )
    ]


def test_ingest_is_idempotent_even_after_interruption(spark, tmp_path, monkeypatch):
    files = [export_file(1, CSV_BODY + "Last period is incomplete\n")] * 2 + [
        export_file(2, "<html>")
    ]
    original_append_new = ingest.append_new

    def fail_before_ledger_write(df, output_dir, name, key):
        if name == "files":
            raise InterruptedError
        return original_append_new(df, output_dir, name, key)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "append_new", fail_before_ledger_write)
        ingest.ingest_exports(table(spark, "export_files", files), str(tmp_path))
    for _ in range(2):
        values = ingest.ingest_exports(
            table(spark, "export_files", [*files, export_file(3, CSV_BODY)]),
            str(tmp_path),
        )

    assert rows(values, "file_id", "index_value") == [(1, 5), (3, 5)]
    assert read_parquet_rows(tmp_path / "quarantine", "file_id", "reason") == [
        (2, "no_header")
    ]
    assert read_parquet_rows(tmp_path / "files", "file_id", "dropped_line_nos") == [
        (1, [3]),
        (2, None),
        (3, []),
    ]


def test_manifests_are_read_in_array_order_or_quarantined(spark, tmp_path):
    valid = '[{"index": 5, "path": "a"}, {"index": 0, "path": "x", "file\\u006eame": "b", "start": 20240101}]'
    invalid = [
        '{"filename": "a"}',
        '[{"filename": "a"}',
        '[{"filename": "a"}] x',
        '[{"filename": "a"}, {"path": 1}]',
    ]
    manifests = [valid, "[]", None, *invalid]
    entries = ingest.ingest_manifests(
        table(spark, "bundles", map(bundle, range(9), manifests)), str(tmp_path)
    )
    assert rows(entries) == [
        (0, 0, "a", None, None, None),
        (0, 1, "b", None, None, None),
    ]
    assert read_parquet_rows(tmp_path / "invalid_manifests", "bundle_id", "reason") == [
        *[(bundle_id, "not_a_json_array") for bundle_id in (3, 4, 5)],
        (6, "entry_without_file"),
    ]


def test_accepts_well_formed_manifests_and_rejects_malformed(spark, tmp_path):
    notes = ['1, "note": 2', '"' + "x" * 21_000_000 + '"', '"' + '\\"' * 200_000 + '"']
    notes += ["1" * 1200, "[" * 1500 + "]" * 1500]
    valid = [f'[{{"filename": "a", "note": {note}}}]' for note in notes]
    valid += [
        '[{"filename": "b", "filename": "a"}]',
        '[{"filename": {"s": 1}, "path": "a", "url": 1}]',
    ]
    base = '[{"filename": "a"}]'
    invalid = [
        f'{base},"end of manifest"',
        f'{base},[{{"is_end":true}}]]',
        f"{base},{base}",
        f"{base}]",
    ]
    invalid += ["", "null", "[{'filename': 'a'}]", '[{"filename": "a", "n": NaN}]']
    invalid += ['[{"filename": "a"}, 1]', "[null]", '["a"]']
    bundles = table(spark, "bundles", map(bundle, range(99), valid + invalid))
    entries = ingest.ingest_manifests(bundles, str(tmp_path))
    assert rows(entries) == [
        (bundle_id, 0, "a", None, None, None) for bundle_id in range(len(valid))
    ]
    reasons = [
        reason
        for _, reason in read_parquet_rows(
            tmp_path / "invalid_manifests", "bundle_id", "reason"
        )
    ]
    assert reasons == ["not_a_json_array"] * 8 + ["entry_without_file"] * 3
    outcomes = rows(
        validate_bundles(bundles, table(spark, "export_files"), str(tmp_path)),
        "bundle_id",
        "outcome",
    )
    assert [outcome for _, outcome in outcomes] == ["missing_chunk"] * len(valid) + [
        "bad_manifest"
    ] * len(invalid)


def test_folders_are_read_as_bundles_and_files(spark, tmp_path):
    root = tmp_path / "my downloads"
    manifest = json.dumps([{"filename": "data/time line (1) 50%.csv"}])
    contents = {
        "7/chunks.json": manifest,
        "7/other.json": "{}",
        "7/data/time line (1) 50%.csv": CSV_BODY,
        "7/data/reference_weekly.csv": CSV_BODY,
        "bundle_id=8/reference_weekly.csv": CSV_BODY,
        "9.json": manifest,
    }
    for path, text in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(text)

    assert rows(
        read_export_folder(spark, str(root)), "bundle_id", "file_path", "csv_text"
    ) == [
        (7, "data/reference_weekly.csv", CSV_BODY),
        (7, "data/time line (1) 50%.csv", CSV_BODY),
        (8, "reference_weekly.csv", CSV_BODY),
    ]
    assert rows(
        read_bundle_folder(spark, str(root)),
        "bundle_id",
        "manifest_json",
        "reference_path",
    ) == [
        (7, manifest, "data/reference_weekly.csv"),
        (8, None, "reference_weekly.csv"),
        (9, manifest, "reference_weekly.csv"),
    ]
