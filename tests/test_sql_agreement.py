"""Compare each named query with its reference SQL on the supplied tables and on heavily corrupted ones."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from seamwise.plans.catalog import named_queries
from seamwise.plans.sql import sql_names
from tests.comparing import assert_same_rows, run_reference_sql

QUERIES = named_queries()

# These are tested against brute force, a round trip, worked examples or held-out data elsewhere.
QUERIES_WITHOUT_SQL = {
    "anchor_chain_levels",
    "distinct_term_coverage",
    "joint_chunk_scales",
    "package_bundle_folders",
    "plan_term_batches",
    "provenance_columns",
    "refresh_calibrated_series",
    "replan_around_volatile_periods",
    "resolve_manifest_paths",
    "scale_confidence_bands",
    "seam_fault_classifier",
    "seam_ratio_quantiles",
    "stitch_joint_scales",
    "verify_export_sources",
    "weekday_shape_clusters",
}


@pytest.fixture(scope="module")
def folders(data_root, messy_dir):
    return {"supplied": data_root / "sf0.001", "messy": messy_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since query planning dominates runtime on tables this small."""

    def run_query(name, tables):
        return QUERIES[name](spark, str(folders[tables])).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_matches_sql"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
@pytest.mark.parametrize("tables", ["supplied", "messy"])
def test_query_matches_sql(results, folders, name, tables):
    expected = run_reference_sql(name, folders[tables])
    assert expected.num_rows or tables == "supplied"
    assert_same_rows(results[name, tables].result(), expected)


def test_only_listed_queries_lack_reference_sql():
    assert set(QUERIES) - set(sql_names()) == QUERIES_WITHOUT_SQL
