"""Tests for queries with no SQL equivalent, checked against brute-force results or held-out labels."""

import math
import statistics
from collections import defaultdict
from itertools import combinations, permutations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seamwise.jobs.modelling import (
    cluster_weekday_shapes,
    score_new_seams,
    train_seam_model,
)
from seamwise.operators import joint_scales, shape_clusters
from seamwise.operators.joint_scales import fit_scales, stitch_jointly
from seamwise.operators.readings import current_chunks
from seamwise.operators.uncertainty import band_factors
from seamwise.plans.comparison.queries import anchor_chain_levels
from seamwise.plans.quality.queries import (
    HELD_OUT_FROM,
    scale_confidence_bands,
    seam_ratio_quantiles,
)
from seamwise.plans.readings.queries import distinct_term_coverage
from seamwise.plans.series.queries import joint_chunk_scales, stitch_joint_scales
from seamwise.sources.tables import read_table, read_tables
from tests import builders
from tests.builders import table
from tests.comparing import assert_same_rows, rows, run_reference_sql, read_parquet_rows

SEAMS_TYPE = pa.list_(pa.struct({"seed": pa.int64(), "ratios": pa.list_(pa.float64())}))


def group_records(records, *key_columns):
    groups = defaultdict(list)
    for record in records:
        groups[tuple(record[name] for name in key_columns)].append(record)
    return groups


@pytest.fixture(scope="module")
def readings(messy_dir):
    return run_reference_sql("current_readings", messy_dir).to_pylist()


@pytest.fixture(scope="module")
def positive(readings):
    return [reading for reading in readings if (reading["index_value"] or 0) > 0]


@pytest.fixture(scope="module")
def planned(messy):
    return {
        row["dataset_id"]: {**row, "geo": row.get("geo") or ""}
        for row in messy["datasets"]
    }


def join_datasets(records, datasets):
    return [
        {**datasets[record["dataset_id"]], **record}
        for record in records
        if record["dataset_id"] in datasets
    ]


def test_joint_scales_match_weighted_least_squares(
    spark, messy_dir, readings, positive
):
    ratios = defaultdict(list)
    for (dataset_id, *_), day_readings in group_records(
        positive, "dataset_id", "term", "obs_date"
    ).items():
        for a, b in combinations(
            sorted(day_readings, key=lambda reading: reading["chunk_idx"]), 2
        ):
            edge = (dataset_id, a["chunk_idx"]), (dataset_id, b["chunk_idx"])
            ratios[edge].append(a["index_value"] / b["index_value"])
    chunks = sorted(group_records(readings, "dataset_id", "chunk_idx"))
    equations, targets, components = (
        np.zeros((len(ratios), len(chunks))),
        [],
        {chunk: {chunk} for chunk in chunks},
    )
    for equation, ((a, b), edge_ratios) in zip(equations, ratios.items()):
        weight = math.sqrt(len(edge_ratios))
        equation[[chunks.index(a), chunks.index(b)]] = -weight, weight
        targets.append(weight * math.log(statistics.median(edge_ratios)))
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    log_scales = dict(zip(chunks, np.linalg.lstsq(equations, targets, rcond=None)[0]))

    fitted = rows(joint_chunk_scales(spark, str(messy_dir)))
    assert [row[:3] for row in fitted] == [
        (*chunk, min(components[chunk])[1]) for chunk in chunks
    ]
    expected = [
        math.exp(log_scales[chunk] - log_scales[min(components[chunk])])
        for chunk in chunks
    ]
    assert [row[3] for row in fitted] == pytest.approx(expected, rel=1e-9)


def test_joint_scales_of_long_chain_equal_cumulative_product():
    rng = np.random.default_rng(0)
    chunk_ids = np.arange(1000)
    ratios = rng.lognormal(0, 0.2, 999)
    weights = rng.integers(1, 400, 999)
    _, scales = fit_scales(chunk_ids, chunk_ids[:-1], chunk_ids[1:], weights, ratios)
    assert scales == pytest.approx([1, *np.cumprod(ratios)], rel=1e-10)


def test_fit_scales_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(joint_scales, "_STEPS_PER_CHUNK", 1)
    rng = np.random.default_rng(0)
    chunk_ids = np.arange(100)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_scales(
            chunk_ids,
            chunk_ids[:-1],
            chunk_ids[1:],
            rng.lognormal(0, 4, 99),
            rng.lognormal(0, 1, 99),
        )


def test_joint_stitching_averages_scaled_readings(spark, messy_dir, readings):
    scales = {
        row[:2]: row[3] for row in rows(joint_chunk_scales(spark, str(messy_dir)))
    }
    expected = []
    for key, day_readings in group_records(
        readings, "dataset_id", "term", "obs_date"
    ).items():
        non_null = [
            reading for reading in day_readings if reading["index_value"] is not None
        ]
        scaled = [
            reading["index_value"] * scales[key[0], reading["chunk_idx"]]
            for reading in non_null
        ]
        expected.append(
            (*key, statistics.mean(scaled) if scaled else None, len(scaled))
        )
    stitched_df = stitch_joint_scales(spark, str(messy_dir))
    assert_same_rows(stitched_df, table(spark, stitched_df.schema.toDDL(), expected))


def test_term_without_valid_overlap_uses_scale_of_other_terms(spark):
    columns = [
        (0, 0, [8, 8], "common"),
        (1, 1, [2, 2], "common"),
        (0, 0, [1, 0], "rare"),
        (1, 1, [0, 1], "rare"),
    ]
    chunks = current_chunks(
        table(
            spark,
            "chunk_readings",
            [row for args in columns for row in builders.chunk(*args)],
        )
    )
    rare_rows = rows(
        stitch_jointly(chunks).filter("term = 'rare'"), "obs_date", "index_value"
    )
    assert [value for _, value in rare_rows] == pytest.approx([1, 0, 4])


def test_anchor_levels_match_brute_force_search_over_term_pairs(
    spark, messy_dir, positive, planned
):
    expected = []
    for (geo,), geo_readings in group_records(
        join_datasets(positive, planned), "geo"
    ).items():
        ratios = defaultdict(list)
        for export in group_records(geo_readings, "dataset_id", "chunk_idx").values():
            columns = defaultdict(dict)
            for reading in export:
                columns[reading["term"]][reading["obs_date"]] = reading["index_value"]
            for a, b in permutations(columns, 2):
                if overlap := columns[a].keys() & columns[b].keys():
                    ratios[a, b].append(
                        sum(map(columns[b].get, overlap))
                        / sum(map(columns[a].get, overlap))
                    )
        occurrences = [
            term for term, _ in group_records(geo_readings, "term", "dataset_id")
        ]
        visited = {
            min(occurrences, key=lambda term: (-occurrences.count(term), term)): (
                0,
                None,
                1.0,
            )
        }
        while frontier := [
            (a, b) for a, b in ratios if a in visited and b not in visited
        ]:
            hops, _, parent, term = min(
                (visited[a][0], -len(ratios[a, b]), a, b) for a, b in frontier
            )
            visited[term] = (
                hops + 1,
                parent,
                visited[parent][2] * statistics.median(ratios[parent, term]),
            )
        expected += [(geo, term, *details) for term, details in visited.items()]

    levels_df = anchor_chain_levels(spark, str(messy_dir))
    assert max(hops for _, _, hops, _, _ in expected) > 1
    assert_same_rows(levels_df, table(spark, levels_df.schema.toDDL(), expected))


def test_anchor_levels_traverse_100_hop_chain(spark, tmp_path):
    columns = [
        builders.chunk(0, 0, [1 + step], f"t{i + step:03d}", i)
        for i in range(101)
        for step in (0, 1)
    ]
    builders.append_input_file(
        tmp_path, "chunk_readings", [row for column in columns for row in column]
    )
    builders.append_input_file(tmp_path, "datasets", map(builders.dataset, range(101)))
    levels = rows(
        anchor_chain_levels(spark, str(tmp_path)), "term", "hops", "relative_level"
    )
    assert levels == [(f"t{i:03d}", abs(i - 1), 2.0 ** (i - 1)) for i in range(102)]


def test_confidence_bands_match_naive_bootstrap(spark, messy_dir):
    rng = np.random.default_rng(1)
    valid_pairs = [
        pair
        for pair in run_reference_sql("overlap_pairs", messy_dir).to_pylist()
        if pair["pair_ratio"]
    ]
    pairs_by_seam = group_records(valid_pairs, "dataset_id", "term", "chunk_idx")
    seams = group_records(
        run_reference_sql("seam_ratios", messy_dir).sort_by("chunk_idx").to_pylist(),
        "dataset_id",
        "term",
    )
    bands = rows(scale_confidence_bands(spark, str(messy_dir)))

    assert [band[:2] for band in bands] == sorted(seams)
    n_accurate = 0
    for dataset_id, term, final_scale, low, high in bands:
        scales = np.ones(10_000)
        for seam in seams[dataset_id, term]:
            ratios = sorted(
                pair["pair_ratio"]
                for pair in pairs_by_seam[dataset_id, term, seam["chunk_idx"]]
            ) or [1]
            scales *= np.median(rng.choice(ratios, (len(scales), len(ratios))), axis=1)
        bounds = np.quantile(scales, [0.02, 0.08, 0.92, 0.98]) * (
            1 + np.array([-1e-9, 1e-9] * 2)
        )
        assert final_scale == pytest.approx(
            seams[dataset_id, term][-1]["scale"], rel=1e-12
        )
        assert 0 < low <= high
        n_accurate += bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
    assert n_accurate >= 0.95 * len(bands)


def test_confidence_band_has_zero_width_when_each_seam_has_constant_ratio():
    series = pa.array(
        [[], [{"seed": -1, "ratios": [0.3] * 4}, {"seed": 2, "ratios": [7.0] * 5}], []],
        SEAMS_TYPE,
    )
    for batch in (series, series[:1]):
        assert next(band_factors([batch])).to_pylist() == [{"low": 1, "high": 1}] * len(
            batch
        )


def test_ratio_quantiles_have_at_most_one_percent_rank_error(spark, messy_dir, planned):
    valid_seams = [
        seam
        for seam in run_reference_sql("seam_ratios", messy_dir).to_pylist()
        if seam["n_valid"]
    ]
    seams_by_design = group_records(
        join_datasets(valid_seams, planned), "chunk_days", "overlap_days"
    )
    quantiles = rows(seam_ratio_quantiles(spark, str(messy_dir)))
    assert [row[:3] for row in quantiles] == sorted(
        (*design, len(seams)) for design, seams in seams_by_design.items()
    )
    for chunk_days, overlap_days, n, *estimates in quantiles:
        ratios = sorted(
            seam["ratio"] for seam in seams_by_design[chunk_days, overlap_days]
        )
        for q, estimate in zip((0.05, 0.5, 0.95), estimates):
            allowed = ratios[
                max(math.floor((q - 0.01) * n) - 1, 0) : math.ceil((q + 0.01) * n)
            ]
            assert allowed[0] - 1e-12 <= estimate <= allowed[-1] + 1e-12


def test_approximate_coverage_is_close_to_exact_distinct_counts(
    spark, messy, messy_dir, planned
):
    dated = [
        {**row, "month": row["obs_date"].replace(day=1)}
        for row in messy["chunk_readings"]
        if row["obs_date"]
    ]
    monthly_groups = group_records(join_datasets(dated, planned), "geo", "month")
    coverage = rows(distinct_term_coverage(spark, str(messy_dir)))
    assert [row[:3] for row in coverage] == sorted(
        (*key, len(records)) for key, records in monthly_groups.items()
    )
    for geo, month, _, *estimates in coverage:
        exact_counts = [
            len(group_records(monthly_groups[geo, month], name))
            for name in ("term", "dataset_id")
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def run_clustering(spark, shapes, n_partitions=2):
    df = table(
        spark, "id INT, shape ARRAY<DOUBLE>", enumerate(np.asarray(shapes).tolist())
    )
    clustered = rows(
        shape_clusters.cluster_shapes(df.repartition(n_partitions)).drop(
            "shape", "centre"
        )
    )
    return np.array([row[1] for row in clustered]), np.array(
        [row[2] for row in clustered]
    )


def within_cluster_sum_of_squares(shapes, labels):
    return sum(
        shapes[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def test_clustering_cost_matches_brute_force_optimum(spark):
    shapes = np.random.default_rng(4).normal(1, 0.2, (7, 7))
    min_cost = min(
        within_cluster_sum_of_squares(shapes, np.array([0, *labels]))
        for labels in product(range(4), repeat=6)
    )
    _, distances = run_clustering(spark, shapes)
    assert (distances**2).sum() == pytest.approx(min_cost)


def test_clustering_finds_small_outlier_cluster_regardless_of_partitioning(spark):
    y_true = np.repeat([0, 1, 2, 3], [2000, 1000, 500, 3])
    shapes = np.diag([1, 1, 1, 30, 0, 0, 0])[y_true] + np.random.default_rng(5).normal(
        0, 0.2, (len(y_true), 7)
    )
    labels, distances = run_clustering(spark, shapes)
    centroids = np.array([shapes[labels == label].mean(axis=0) for label in range(4)])
    centroid_distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(shapes)), labels]
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert within_cluster_sum_of_squares(
        shapes, labels
    ) <= within_cluster_sum_of_squares(shapes, y_true)
    assert run_clustering(spark, shapes[::-1], 5)[0].tolist() == labels[::-1].tolist()


@pytest.mark.parametrize("n_distinct", [0, 1, 3])
def test_each_distinct_shape_gets_own_cluster_when_fewer_than_k(spark, n_distinct):
    labels, distances = run_clustering(
        spark, np.repeat(np.eye(7)[:n_distinct], 2, axis=0)
    )
    assert sorted(labels) == sorted([*range(n_distinct)] * 2)
    assert not distances.any()


def test_clustering_job_covers_all_non_sparse_series(spark, messy_dir, tmp_path):
    members = cluster_weekday_shapes(
        read_table(spark, str(messy_dir), "chunk_readings"), str(tmp_path)
    )
    profiles = group_records(
        run_reference_sql("weekday_profile", messy_dir).to_pylist(),
        "dataset_id",
        "term",
    )
    sparsity = group_records(
        run_reference_sql("sparse_terms", messy_dir).to_pylist(),
        "dataset_id",
        "term",
        "is_sparse",
    )
    assert rows(members, "dataset_id", "term") == sorted(
        key for key in profiles if (*key, False) in sparsity
    )
    assert read_parquet_rows(
        tmp_path / "cluster_centres", "cluster_id", "n_series"
    ) == rows(members.groupBy("cluster_id").count())


def test_seam_model_meets_held_out_auc_threshold_and_can_be_reloaded(
    spark, data_root, tmp_path
):
    readings_df, reviews = read_tables(
        spark, str(data_root / "sf0.01"), "chunk_readings", "seam_reviews"
    )
    scored_df = train_seam_model(readings_df, reviews, str(tmp_path), HELD_OUT_FROM)
    held_out = group_records(
        scored_df.filter("split_name = 'test'").collect(), "verdict"
    )
    auc = statistics.mean(
        (1 + np.sign(stepped.fault_score - smooth.fault_score)) / 2
        for stepped, smooth in product(held_out["stepped",], held_out["smooth",])
    )
    assert auc >= 0.8
    assert read_parquet_rows(tmp_path / "seam_model_quality", "area_under_roc") == [
        (pytest.approx(auc),)
    ]
    rescored_df = score_new_seams(readings_df, str(tmp_path), str(tmp_path / "later"))
    assert_same_rows(rescored_df, scored_df.select(rescored_df.columns))


def test_held_out_labels_do_not_leak_into_seam_model(spark, messy_dir, tmp_path):
    readings_df, reviews = read_tables(
        spark, str(messy_dir), "chunk_readings", "seam_reviews"
    )
    is_test = F.col("reviewed_at") >= HELD_OUT_FROM
    flipped = (
        reviews.filter(is_test)
        .replace({"smooth": "stepped", "stepped": "smooth"})
        .union(reviews.filter(~is_test))
    )
    original_scores, flipped_scores = (
        train_seam_model(
            readings_df, labels, str(tmp_path / str(i)), HELD_OUT_FROM
        ).drop("verdict")
        for i, labels in enumerate([reviews, flipped])
    )
    assert_same_rows(original_scores, flipped_scores)
    seams = run_reference_sql("overlap_audit", messy_dir).select(
        ["dataset_id", "chunk_idx"]
    )
    assert_same_rows(
        original_scores.filter("fault_score BETWEEN 0 AND 1").select(
            seams.column_names
        ),
        seams,
    )


def test_seam_scores_are_constant_when_training_data_lacks_a_class(
    spark, messy_dir, tmp_path
):
    readings_df, reviews = read_tables(
        spark, str(messy_dir), "chunk_readings", "seam_reviews"
    )
    scored_df = train_seam_model(
        readings_df,
        reviews.filter("verdict != 'stepped'"),
        str(tmp_path),
        HELD_OUT_FROM,
    )
    assert set(rows(scored_df, "fault_score")) == {(0.5,)}
    assert set(
        rows(
            score_new_seams(readings_df, str(tmp_path), str(tmp_path / "later")),
            "fault_score",
        )
    ) == {(0.5,)}
