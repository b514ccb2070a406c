"""Tests for full table overwrites, replacement by key and write atomicity."""

from random import Random

import pytest
from pyspark.errors import PySparkException

from seamwise.filesystem import HadoopPath
from seamwise.sinks import keyed_table
from seamwise.sinks.keyed_table import KeyedTable
from seamwise.sinks.tables import write_table
from tests.builders import table
from tests.comparing import rows

KEY_SCHEMA = "owner BIGINT, name STRING"
SCHEMA = f"{KEY_SCHEMA}, amount INT"


def test_failed_write_leaves_existing_table_intact(spark, tmp_path):
    existing_df = write_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(PySparkException, match="stopped"):
        write_table(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id"),
            str(tmp_path),
            "numbers",
        )
    assert rows(existing_df) == [(0,), (1,), (2,)]
    assert rows(write_table(spark.range(1), str(tmp_path), "numbers")) == [(0,)]


def test_random_upserts_and_deletes_match_dict_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 3)
    target_table = KeyedTable(spark, str(tmp_path), ["owner", "name"], SCHEMA)
    rng, expected = Random(5), {}
    assert rows(target_table.read()) == []

    # Compaction merges the small batches and skips the large first one until a larger batch arrives.
    for batch_id, rows_per_key in enumerate([3000, 2, 2, 2, 2, 9000, 2, 2]):
        keys = rng.sample([(owner, name) for owner in range(3) for name in "ab"], 3)
        updates = {
            key: rng.sample(range(10**9), rows_per_key) for key in keys[1:]
        } | {keys[0]: []}
        records = [(*key, amount) for key in updates for amount in updates[key]]
        target_table.replace(
            table(spark, KEY_SCHEMA, keys),
            table(spark, SCHEMA, records),
            progress=batch_id,
        )
        expected |= updates
        assert rows(target_table.read()) == sorted(
            (*key, amount) for key in expected for amount in expected[key]
        )
        assert target_table.progress == batch_id

    assert rows(target_table.read(table(spark, "owner INT", [(1,), (7,)]))) == rows(
        target_table.read().filter("owner = 1")
    )
    assert len(target_table.unused_parts()) >= 8 - 3


def test_commit_file_is_never_overwritten(spark, tmp_path):
    path = HadoopPath(spark, str(tmp_path / "1.json"))
    path.create_text("first é")
    with pytest.raises(FileExistsError):
        path.create_text("second")
    assert path.read_text() == "first é"
