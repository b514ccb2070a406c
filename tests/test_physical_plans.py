"""Tests for the physical plan properties that the design relies on at scale."""

import re

import pytest

from seamwise import scratch
from seamwise.plans.catalog import named_queries
from seamwise.sinks.wide_csv import csv_documents
from tests.builders import day, table

CORE_QUERIES = [
    "stitch_chunks",
    "seam_ratios",
    "calibrate_week_start",
    "quality_gates",
    "term_share",
    "seam_jumps",
    "audit_export_files",
    "volatile_overlaps",
    "replan_around_volatile_periods",
    "resolve_manifest_paths",
    "series_gaps",
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins and AQE disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    session = spark.newSession()
    for name, value in {
        **settings,
        "spark.sql.maxMetadataStringLength": "1000",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def plan_of(session, data_root):
    return lambda name: executed_plan(
        named_queries()[name](session, str(data_root / "sf0.001"))
    )


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_core_queries_avoid_python_udfs_and_unscalable_operators(plan_of, name):
    assert not re.findall(
        "Python|Cartesian|NestedLoop|SinglePartition|Broadcast|ShuffledHashJoin",
        plan_of(name),
    )


@pytest.mark.parametrize(
    "name", ["calibrate_week_start", "quality_gates", "detect_week_label", "seam_jumps"]
)
def test_chunk_readings_are_scanned_only_once(plan_of, name):
    assert len(re.findall("FileScan.*chunk_readings", plan_of(name))) == 1


@pytest.mark.parametrize(
    "name, n_scans, n_exchanges",
    [("stitch_chunks", 1, 4), ("calibrate_week_start", 2, 7)],
)
def test_plan_has_expected_scan_and_exchange_counts(
    plan_of, name, n_scans, n_exchanges
):
    """Each table's values are shuffled once for packing and once by series. Other exchanges shuffle only keys."""
    plan = plan_of(name)
    assert (plan.count("FileScan"), len(re.findall(r"- Exchange ", plan))) == (
        n_scans,
        n_exchanges,
    )


def test_csv_export_shuffles_daily_rows_once(session):
    series_df = table(
        session,
        "bundle_id BIGINT, term STRING, obs_date DATE, index_value DOUBLE",
        [(1, "a", day(0), 1.0)],
    )
    terms_df = table(session, "bundle_id BIGINT, terms ARRAY<STRING>", [(1, ["a"])])
    assert executed_plan(csv_documents(series_df, terms_df)).count("Exchange") == 2


def test_calibration_does_not_shuffle_daily_rows(plan_of):
    plan = plan_of("calibrate_week_start")
    assert not re.findall(r"Exchange hashpartitioning\([^)]*(obs_date|week_end)", plan)
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(dataset_id#\w+, term#\w+, \d+\)", plan
            )
        )
        == 2
    )


def test_term_share_shuffles_by_week_instead_of_day(plan_of):
    plan = plan_of("term_share")
    assert not re.findall(r"Exchange hashpartitioning\([^)]*obs_date", plan)
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*week_end", plan)) == 1


@pytest.mark.parametrize("name", ["detect_week_label"])
def test_alternatives_are_compared_in_one_pass(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("Window [product("), plan.count("partial_bit_or(")) == (1, 1)


def test_export_columns_are_reduced_to_edges_before_term_joins(plan_of, monkeypatch):
    plans, original_new_table = [], scratch._new_table

    def capture_plan(df):
        plans.append(executed_plan(df))
        return original_new_table(df)

    monkeypatch.setattr(scratch, "_new_table", capture_plan)
    plan_of("anchor_chain_levels")
    term_join_plans = [
        plan for plan in plans if re.search(r"Join \[geo#\w+, (via_)?term#\w+\]", plan)
    ]
    assert term_join_plans and not any("readings#" in plan for plan in term_join_plans)


@pytest.mark.parametrize("name", ["missing_chunk_files", "audit_source_urls"])
def test_path_and_url_checks_do_not_read_file_contents(plan_of, name):
    assert "csv_text" not in plan_of(name)
