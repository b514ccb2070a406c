"""Compare each stream with its reference SQL after out-of-order input, a mid-batch failure and a restart."""

from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from seamwise.filesystem import HadoopPath
from seamwise.jobs.refresh import series_table
from seamwise.sources.tables import read_table, stream_table
from seamwise.streaming import downloads, intake, series
from tests.builders import chunk, append_input_file, table
from tests.comparing import assert_same_rows, rows, run_reference_sql


class StreamSpec(NamedTuple):
    start: Callable
    result: Callable
    streamed: tuple[str, ...]
    static: tuple[str, ...] = ()


STREAMS = {
    "stream_ingest_exports": StreamSpec(
        downloads.start_export_ingest, downloads.values_table, ("export_files",)
    ),
    "stream_bundle_readiness": StreamSpec(
        downloads.start_readiness,
        downloads.readiness_table,
        ("export_files",),
        ("bundles",),
    ),
    "stream_calibrated_series": StreamSpec(
        series.start_calibrated_series,
        series_table,
        ("chunk_readings", "weekly_readings"),
    ),
    "stream_seam_alerts": StreamSpec(
        series.start_seam_alerts, series.alerts_table, ("chunk_readings",)
    ),
    "stream_intake_monitor": StreamSpec(
        intake.start_intake_monitor, intake.intake_table, ("chunk_readings",)
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_failure_and_restart(
    spark, messy, messy_dir, tmp_path, monkeypatch, name
):
    stream = STREAMS[name]
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    original_create_text = HadoopPath.create_text

    def append_half_of_input(offset):
        for source in stream.streamed:
            append_input_file(input_dir, source, messy[source][offset::2])

    def process_available_data():
        input_dfs = [
            stream_table(spark, str(input_dir), source) for source in stream.streamed
        ]
        input_dfs += [
            read_table(spark, str(messy_dir), source) for source in stream.static
        ]
        stream.start(*input_dfs, output_dir).awaitTermination()

    def fail_after_commit(path, text):
        original_create_text(path, text)
        if spark.streams.active:
            raise InterruptedError

    append_half_of_input(1)
    process_available_data()
    append_half_of_input(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(HadoopPath, "create_text", fail_after_commit)
        process_available_data()
    process_available_data()

    assert_same_rows(
        stream.result(spark, output_dir).read(), run_reference_sql(name, messy_dir)
    )


def test_alert_is_cleared_when_missing_chunk_arrives(spark, tmp_path):
    def process_batch(records):
        series.process_alerts_batch(
            table(spark, "chunk_readings", records), str(tmp_path)
        )
        return rows(series.alerts_table(spark, str(tmp_path)).read())

    assert process_batch(chunk(0, 0, [5] * 6) + chunk(2, 6, [5] * 6)) == [
        (1, "tea", 1, 1, 0)
    ]
    assert process_batch(chunk(1, 3, [5] * 6)) == []
