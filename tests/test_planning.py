"""Tests for request validation, chunk windows, manifests and replanning around volatile periods."""

import json
from datetime import date, timedelta
from functools import cache
from itertools import groupby, pairwise
from random import Random

from seamwise.jobs.planning import write_manifests, write_term_batches, write_worklist
from seamwise.operators.periods import window_starts
from seamwise.operators.requests import chunk_manifests, validate_requests
from seamwise.plans.requests.queries import replan_around_volatile_periods
from seamwise.sources.manifests import manifest_entries
from seamwise.sources.tables import read_table
from tests.builders import bundle, day, request, table
from tests.comparing import assert_same_rows, rows, run_reference_sql, read_parquet_rows


def run_validation(spark, records, **options):
    return validate_requests(table(spark, "plan_requests", records), **options)


def test_long_request_is_split_into_nine_windows_with_urls(spark):
    windows = rows(
        chunk_manifests(
            run_validation(spark, [request(1, geo="XA", terms_text="tea, green tea")])
        )
    )
    assert len(windows) == 9
    assert windows[0][2:] == (
        date(2024, 9, 29),
        date(2024, 12, 12),
        "https://index.example/explore?date=2024-09-29%202024-12-12&geo=XA&q=tea%2Cgreen%20tea&hl=en-GB",
        "data/chunks/chunk_00_2024-09-29_2024-12-12.csv",
    )
    assert windows[-1][1:4] == (8, date(2026, 1, 22), date(2026, 3, 15))


def test_window_generation_stops_at_end_date(spark):
    requests = [
        request(n_days, str(day(0)), str(day(n_days - 1)))
        for n_days in (0, 1, 75, 76, 135, 136)
    ]
    counts_df = (
        chunk_manifests(run_validation(spark, requests)).groupBy("request_id").count()
    )
    assert rows(counts_df) == [(1, 1), (75, 1), (76, 2), (135, 2), (136, 3)]


def test_empty_geo_can_be_kept_in_url(spark):
    assert (
        "&geo=&q="
        in chunk_manifests(run_validation(spark, [request(1)], keep_empty_geo=True))
        .first()
        .url
    )


def test_manifests_round_trip(spark, tmp_path):
    write_manifests(table(spark, "plan_requests", [request(9)]), str(tmp_path))
    raw_requests = [
        request(1, out_dir='my "files"/'),
        request(2, chunk_days=90),
        request(3, "2024-02-01", "2024-01-01"),
    ]
    windows_df = write_manifests(
        table(spark, "plan_requests", raw_requests), str(tmp_path)
    )

    files = sorted((tmp_path / "manifests").glob("*/chunks.json"))
    assert [file.parent.name for file in files] == ["request_id=1", "request_id=3"]
    manifest, empty_manifest = (file.read_text() for file in files)
    assert json.loads(empty_manifest) == []
    assert [list(entry) for entry in json.loads(manifest)] == [
        ["index", "start", "end", "url", "filename"]
    ] * 9
    entries_df = manifest_entries(table(spark, "bundles", [bundle(1, manifest)]))
    assert_same_rows(
        entries_df.withColumnRenamed("bundle_id", "request_id").select(
            windows_df.columns
        ),
        windows_df,
    )
    assert read_parquet_rows(
        tmp_path / "rejected_requests", "request_id", "chunk_days", "reason"
    ) == [(2, 90, "chunk_too_long")]


def test_packed_manifests_are_written_as_json_lines(spark, tmp_path):
    write_manifests(
        table(spark, "plan_requests", [request(1), request(2)]),
        str(tmp_path),
        packed=True,
    )
    lines = [
        line
        for file in (tmp_path / "manifests").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert sorted(
        (record["request_id"], len(record["manifest"]))
        for record in map(json.loads, lines)
    ) == [(1, 9), (2, 9)]


def test_worklist_orders_reference_before_chunks(spark, tmp_path):
    raw_requests = [
        request(n_days, str(day(0)), str(day(n_days - 1))) for n_days in (89, 90)
    ] + [request(1, terms_text=",")]
    worklist_df = write_worklist(
        table(spark, "plan_requests", raw_requests), str(tmp_path)
    )
    assert rows(worklist_df, "request_id", "download_no", "kind") == [
        (89, 0, "single"),
        (90, 0, "reference"),
        (90, 1, "chunk"),
        (90, 2, "chunk"),
    ]
    assert read_parquet_rows(tmp_path / "rejected_requests", "reason") == [
        ("no_terms",)
    ]


def test_long_term_lists_are_batched_into_valid_requests(spark, tmp_path):
    raw_requests = [
        request(1, terms_text="a,b,c,b,d,e,f"),
        request(2, terms_text="e", geo="", wanted="weekly"),
    ]
    raw_requests += [
        request(3, terms_text="c,b", geo="XA"),
        request(4, "never", terms_text="a,b,c,d,e,f"),
    ]
    assert rows(
        write_term_batches(table(spark, "plan_requests", raw_requests), str(tmp_path))
    ) == [
        (1, 0, "e", "e,a,b,c,d", 5, 10),
        (1, 1, "e", "e,f", 2, 10),
        (2, 0, "e", "e", 1, 1),
        (3, 0, "b", "b,c", 2, 10),
    ]
    assert read_parquet_rows(
        tmp_path / "rejected_requests", "request_id", "reason"
    ) == [(4, "bad_date")]
    assert read_parquet_rows(
        tmp_path / "plan_requests.parquet", "original_request_id"
    ) == [(1,), (1,), (2,), (3,)]
    windows_df = chunk_manifests(
        validate_requests(read_table(spark, str(tmp_path), "plan_requests"))
    )
    assert rows(windows_df.groupBy("request_id").count(), "count") == [(9,)] * 4


def min_blocked_seams(n_days, overlap_days, blocked_starts):
    """Return the minimum number of blocked seams over all plans, using memoized exhaustive search."""

    @cache
    def min_cost_from(start):
        if n_days - start < 90:
            return 0
        return min(
            (next_start in blocked_starts) + min_cost_from(next_start)
            for next_start in range(start + 1, start + 90 - overlap_days)
        )

    return [min_cost_from(start) for start in reversed(range(n_days))][-1]


def test_window_starts_minimize_blocked_seams(spark):
    rng, cases = Random(3), []
    for _ in range(150):
        n_days = rng.randint(1, 400)
        chunk_days = rng.randint(1, 89)
        overlap_days = rng.randrange(chunk_days)
        interval_starts = rng.sample(range(400), rng.randint(0, 9))
        blocked_starts = {
            start + i
            for start in interval_starts
            for i in range(overlap_days + rng.randint(1, 30))
        }
        cases.append((n_days, chunk_days, overlap_days, sorted(blocked_starts)))
    ranges_df = table(
        spark, "n_days INT, chunk_days INT, overlap_days INT, blocked ARRAY<INT>", cases
    )
    for n_days, _, overlap_days, blocked_starts, starts in ranges_df.select(
        "*", window_starts()
    ).collect():
        assert len(set(blocked_starts).intersection(starts[1:])) == min_blocked_seams(
            n_days, overlap_days, set(blocked_starts)
        )
        assert n_days - starts[-1] < 90


def test_replanned_windows_cover_date_range_and_avoid_volatile_periods(
    spark, messy, messy_dir
):
    requests_by_id = {
        row["request_id"]: row
        for row in run_reference_sql("accepted_requests", messy_dir).to_pylist()
    }
    baseline_windows = {
        tuple(row.values())
        for row in run_reference_sql("plan_chunk_manifests", messy_dir).to_pylist()
    }
    volatile_chunk_keys = {
        (row["request_id"], row["chunk_idx"])
        for row in run_reference_sql("volatile_overlaps", messy_dir).to_pylist()
    }
    parent_by_geo = {geo["geo"]: geo.get("parent_geo") for geo in messy["geos"]}
    replanned_windows = sorted(
        replan_around_volatile_periods(spark, str(messy_dir)).collect()
    )

    assert {window.request_id for window in replanned_windows} == set(requests_by_id)
    assert (
        sum(window.is_volatile for window in replanned_windows)
        < len(volatile_chunk_keys) / 2
    )
    for request_id, group in groupby(
        replanned_windows, lambda window: window.request_id
    ):
        windows = list(group)
        request_row = requests_by_id[request_id]
        applicable_geos = (
            None,
            request_row["geo"],
            parent_by_geo.get(request_row["geo"]),
        )
        periods = [
            (p["first_date"], p["last_date"])
            for p in messy["volatile_periods"]
            if p["geo"] in applicable_geos
        ]
        assert (windows[0].start_date, windows[-1].end_date) == (
            request_row["start_date"],
            request_row["end_date"],
        )
        for window in windows:
            assert timedelta(0) <= window.end_date - window.start_date < timedelta(89)
            assert window.is_moved == (window[:6] not in baseline_windows)
            assert not window.is_moved or request_id in dict(volatile_chunk_keys)
        for prev_window, window in pairwise(windows):
            assert (prev_window.end_date - window.start_date).days + 1 == request_row[
                "overlap_days"
            ]
            assert window.is_volatile == any(
                first_date <= min(last_date, prev_window.end_date)
                and last_date >= window.start_date
                for first_date, last_date in periods
            )
