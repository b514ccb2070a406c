"""Tests for intermediate tables materialized in the shared scratch directory."""

import pytest

from seamwise import scratch
from tests.comparing import rows


@pytest.mark.parametrize("n_passes", [0, 4])
def test_iterate_retains_only_latest_intermediate_table(
    spark, tmp_path, monkeypatch, n_passes
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: tmp_path.as_uri())
    initial_df = scratch.materialize(spark.range(1))
    table_counts = []

    def is_done(df):
        table_counts.append(len(list(tmp_path.iterdir())))
        return df.first().id == n_passes

    result_df = scratch.iterate(
        initial_df, lambda df: df.selectExpr("id + 1 AS id"), is_done
    )
    assert (rows(initial_df), rows(result_df)) == ([(0,)], [(n_passes,)])
    assert table_counts == [2] * (n_passes + 1)
