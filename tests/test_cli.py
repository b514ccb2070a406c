"""Test the CLI, its Spark session configuration and its scratch directories."""

import json
from types import SimpleNamespace
from unittest.mock import create_autospec

import pytest

from seamwise import cli
from seamwise.scratch import SHARED_FOLDER_SETTING, materialize, shared_folder
from seamwise.session import PERFORMANCE_DEFAULTS, tune_session
from seamwise.sources.tables import read_table
from tests.builders import export_text
from tests.comparing import read_parquet_rows


def test_plan_one_plans_request_from_cli_args(spark, capsys):
    args = [
        "plan-one",
        "--start=2024-09-29",
        "--end=2026-03-15",
        "--terms=tea",
        "--chunk-folder=data/",
    ]
    assert cli.main(args) == 0
    assert (
        json.loads(capsys.readouterr().out)[-1]["filename"]
        == "data/chunk_08_2026-01-22_2026-03-15.csv"
    )
    with pytest.raises(SystemExit, match="chunk_too_long"):
        cli.main([*args, "--chunk-days=90"])


def test_stitches_working_directory_into_single_csv(spark, tmp_path):
    work_dir = tmp_path / "my study"
    (work_dir / "data").mkdir(parents=True)
    (work_dir / "chunks.json").write_text(
        json.dumps([{"filename": "data/a.csv"}, {"path": "data/b b.csv"}])
    )
    (work_dir / "data/a.csv").write_text(export_text(0, {"tea": [10, 20]}))
    (work_dir / "reference_weekly.csv").write_text(export_text(6, {"tea": [40]}, 7))
    args = ["--folder", str(work_dir), "--out", str(tmp_path / "out")]
    assert cli.main(["validate", "--strict", *args]) == 1

    (work_dir / "data/b b.csv").write_text(export_text(1, {"tea": [10, 15]}))
    assert cli.main(["stitch-bundles", *args]) == 0
    (csv_path,) = tmp_path.glob("out/csv/bundle_id=0/*.csv")
    assert (
        csv_path.read_text()
        == "date,tea\n2024-01-01,20.0\n2024-01-02,40.0\n2024-01-03,60.0\n"
    )


def test_named_queries_can_be_listed_and_saved(
    spark, messy, messy_dir, tmp_path, capsys
):
    assert cli.main(["list"]) == 0
    assert "audit_requests" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "audit_requests",
                "--data",
                str(messy_dir),
                "--save",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert len(read_parquet_rows(tmp_path / "audit_requests")) == len(
        messy["plan_requests"]
    )


@pytest.mark.parametrize(
    "name", [name for name in cli.COMMANDS if name not in ("query", "plan-one")]
)
def test_each_command_calls_job_with_matching_signature(
    spark, messy_dir, tmp_path, monkeypatch, name
):
    modules = [
        "bundles",
        "datasets",
        "ingest",
        "modelling",
        "planning",
        "downloads",
        "intake",
        "series",
    ]
    mocks = []
    for job in [*modules, "refresh_series", "chunk_store", "reference_store"]:
        mocks.append(create_autospec(getattr(cli, job)))
        monkeypatch.setattr(cli, job, mocks[-1])
    option_values = {
        "--out": str(tmp_path),
        "--model": str(tmp_path),
        "--test-from": "2026-05-01",
    }
    args = [
        f"{option}={value}"
        for option, value in option_values.items()
        if option in cli.COMMANDS[name][1]
    ]
    assert cli.main([name, "--data", str(messy_dir), *args]) == 0
    assert any(mock.mock_calls for mock in mocks)


def test_tune_session_preserves_user_config(spark):
    session, (config_key, *_) = spark.newSession(), PERFORMANCE_DEFAULTS
    session.conf.set(config_key, "7m")
    assert tune_session(session).conf.get(config_key) == "7m"


def test_read_table_does_not_modify_session_config(spark, messy_dir):
    session = spark.newSession()
    original_config = session.conf.getAll
    read_table(session, str(messy_dir), "geos")
    assert session.conf.getAll == original_config


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:").strip("/")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_cluster_requires_shared_folder_setting():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: "hdfs:///shared"}, sparkContext=cluster_context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
