"""Cross-dataset comparison, which works around the limit of five terms per export.

Two datasets for the same geo can be normalized to a common scale through a shared term. A geo's anchor is
the term that appears in the most datasets. The data tends to be skewed toward one geo and one anchor, so both
are reduced with partial aggregation, and readings are partitioned by them only in combination with the month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamwise.functions.arrays import array_sum, let, positive_pairs, positive_ratios
from seamwise.functions.stats import to_significant_digits
from seamwise.keys import CHUNK_KEY, DATASET_KEY, SERIES_KEY
from seamwise.operators.components import connected_components
from seamwise.operators.hot_groups import exact_median, with_group_totals
from seamwise.operators.joins import join_per_series
from seamwise.operators.places import dataset_places, place
from seamwise.operators.readings import collect_readings, explode_readings
from seamwise.scratch import iterate, materialize
from seamwise.tasks import spread, repartition_keys

GEO_TERM_KEY = ["geo", "term"]
DEFAULT_TOP_TERMS = 10


def merge_by_anchor(calibrated: DataFrame, datasets: DataFrame) -> DataFrame:
    """Merge datasets into one series per geo and term, on the scale of the geo's base dataset.

    The base is the dataset with the most positive anchor values. Each dataset is multiplied by the median ratio
    of the base's anchor values to its own, or dropped if there is no date on which both are positive. Values are
    packed by month for the shuffle, and partitions are sized by value count.
    """
    months = materialize(
        calibrated.filter("is_calibrated AND index_value IS NOT NULL")
        .groupBy(*SERIES_KEY, F.trunc("obs_date", "month").alias("month_start"))
        .agg(
            collect_readings(),
            F.count("*").alias("n_days"),
            F.count_if(F.col("index_value") > 0).alias("n_positive"),
        )
    )
    n_values = _sum_column(months, "n_days")
    factors = _anchor_factors(months, dataset_places(datasets), n_values)
    scaled = spread(months, DATASET_KEY, n_values).join(
        factors.hint("merge"), DATASET_KEY
    )
    month_key = [*GEO_TERM_KEY, "month_start"]
    return (
        spread(scaled, month_key, n_values)
        .select(*month_key, "anchor_term", "factor", explode_readings())
        .groupBy(*month_key, "obs_date", "anchor_term")
        .agg(
            F.avg(F.col("index_value") * F.col("factor")).alias("index_value"),
            F.count("*").alias("n_datasets"),
        )
        .drop("month_start")
    )


def select_top_terms(merged: DataFrame, top_n: int = DEFAULT_TOP_TERMS) -> DataFrame:
    """Return the top terms per geo and month from `merge_by_anchor`. Each task emits only its local `top_n`."""
    rounded_mean = to_significant_digits(F.col("mean_value"))
    rank = F.row_number().over(
        Window.partitionBy("geo", "month_start").orderBy(rounded_mean.desc(), "term")
    )
    return (
        merged.groupBy(*GEO_TERM_KEY, F.trunc("obs_date", "month").alias("month_start"))
        .agg(F.count("*").alias("n_days"), F.avg("index_value").alias("mean_value"))
        .select(
            "geo",
            "month_start",
            rank.alias("term_rank"),
            "term",
            "n_days",
            "mean_value",
        )
        .filter(F.col("term_rank") <= top_n)
    )


def comparable_groups(datasets: DataFrame) -> DataFrame:
    """Group datasets that are linked, directly or transitively, by a shared geo, term and date.

    Linked pairs are never enumerated. For each geo and term, a gaps-and-islands pass over the distinct start dates
    merges overlapping ranges, and each dataset gets one edge to the minimum dataset ID in its island.
    """
    start_key = [*GEO_TERM_KEY, "start_date"]
    term_ranges = datasets.filter("start_date <= end_date").select(
        *DATASET_KEY,
        place(),
        "start_date",
        "end_date",
        F.explode(F.array_distinct(F.array_compact("terms"))).alias("term")
    )
    start_date_window = Window.partitionBy(*GEO_TERM_KEY).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        start_date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands = (
        term_ranges.groupBy(*start_key)
        .agg(F.max("end_date").alias("end_date"), F.min("dataset_id").alias("least_id"))
        .withColumn("follows_gap", F.col("start_date") > prev_max_end)
        .withColumn("stretch", F.count_if("follows_gap").over(start_date_window))
        .select(
            *start_key,
            F.min("least_id")
            .over(Window.partitionBy(*GEO_TERM_KEY, "stretch"))
            .alias("other")
        )
    )
    roots = connected_components(
        term_ranges.join(islands, start_key).select(
            F.col("dataset_id").alias("node"), "other"
        )
    )
    grouped = datasets.join(
        roots.withColumnRenamed("node", "dataset_id"), DATASET_KEY, "left"
    ).select(*DATASET_KEY, F.coalesce("root", "dataset_id").alias("group_id"))
    with_sizes = with_group_totals(
        grouped, ["group_id"], "dataset_id", {"group_size": (F.sum, F.lit(1))}
    )
    return with_sizes.select(*DATASET_KEY, "group_id", "group_size")


def anchor_chain_levels(chunks: DataFrame, datasets: DataFrame) -> DataFrame:
    """Compute each term's level relative to its geo's anchor by chaining terms that were exported together.

    A chunk supports a pair of terms if both have positive values on the same date. The pair's step is the
    median, over supporting chunks, of the ratio of their sums on those dates. A term's level is the
    product of the steps along its path from the anchor.

    Term columns are self-joined only within an export, and are aggregated to one edge per term pair before any
    join on term. The graph search then runs on those edges only.
    """
    positive_readings = F.map_filter("readings", lambda _, value: value > 0)
    term_columns = materialize(
        chunks.join(dataset_places(datasets), DATASET_KEY)
        .select(*CHUNK_KEY, *GEO_TERM_KEY, positive_readings.alias("readings"))
        .filter(F.size("readings") > 0)
    )
    anchors = _select_anchors(
        term_columns.groupBy(*GEO_TERM_KEY).agg(
            F.count_distinct("dataset_id").alias("n_datasets")
        )
    )
    return _propagate_levels(anchors, _term_edges(term_columns))


def _anchor_factors(months: DataFrame, places: DataFrame, n_values: int) -> DataFrame:
    """Return (dataset_id, geo, anchor_term, factor) for datasets whose positive anchor dates overlap their base's."""
    per_series = (
        repartition_keys(
            months.select(*SERIES_KEY, "n_positive"), DATASET_KEY, n_values
        )
        .groupBy(*SERIES_KEY)
        .agg(F.sum("n_positive").alias("n_positive"))
        .join(places.hint("merge"), DATASET_KEY)
    )
    per_term = per_series.groupBy(*GEO_TERM_KEY).agg(
        F.count("*").alias("n_datasets"),
        F.min_by("dataset_id", F.struct(-F.col("n_positive"), "dataset_id")).alias(
            "base_id"
        ),
    )
    anchors = materialize(_select_anchors(per_term))
    anchor_series = per_series.join(anchors, GEO_TERM_KEY).select(
        *SERIES_KEY, "geo", "base_id"
    )
    candidates = months.join(anchors.select("term"), "term", "left_semi")
    anchor_months = materialize(
        join_per_series(
            spread(candidates, SERIES_KEY, _sum_column(candidates, "n_days")),
            anchor_series,
        )
    )
    n_anchor_values = _sum_column(anchor_months, "n_days")
    month_key = ["geo", "month_start"]
    base = anchor_months.filter("dataset_id = base_id").select(
        *month_key, F.col("readings").alias("base_readings")
    )
    ratios = positive_ratios(F.col("base_readings"), F.col("readings")).alias("ratios")
    compared = (
        spread(anchor_months, month_key, n_anchor_values)
        .join(base.hint("merge"), month_key)
        .select(*SERIES_KEY, "geo", ratios)
    )
    return (
        spread(compared, DATASET_KEY, n_anchor_values)
        .withColumn("ratio", F.explode_outer("ratios"))
        .groupBy(*DATASET_KEY, "geo", F.col("term").alias("anchor_term"))
        .agg(F.median("ratio").alias("factor"))
        .filter("factor IS NOT NULL")
    )


def _sum_column(df: DataFrame, col_name: str) -> int:
    return df.agg(F.sum(col_name)).first()[0] or 0


def _term_edges(term_columns: DataFrame) -> DataFrame:
    """Build (geo, term, via_term, n_chunks, step) edges in both directions for term pairs with a supporting chunk."""
    edge_key = [*GEO_TERM_KEY, "via_term"]
    via_columns = term_columns.select(
        *CHUNK_KEY,
        F.col("term").alias("via_term"),
        F.col("readings").alias("via_readings")
    )
    chunk_step = let(
        positive_pairs(F.col("readings"), F.col("via_readings")),
        lambda pairs: F.try_divide(array_sum(pairs["left"]), array_sum(pairs["right"])),
    )
    term_pairs = term_columns.join(via_columns.hint("merge"), CHUNK_KEY).filter(
        "term != via_term"
    )
    steps = materialize(
        term_pairs.select(*edge_key, chunk_step.alias("chunk_step"))
    ).filter("chunk_step IS NOT NULL")
    chunk_counts = steps.groupBy(*edge_key).agg(F.count("*").alias("n_chunks"))
    return chunk_counts.join(
        exact_median(steps, edge_key, "chunk_step", "step"), edge_key
    )


def _propagate_levels(anchors: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate levels from the anchors by breadth-first search until the frontier is empty.

    Each iteration replaces one state table holding the visited terms (`hops` and `is_latest` set) and remaining edges.
    """
    initial_frontier = anchors.selectExpr(
        *GEO_TERM_KEY, "0 AS hops", "1D AS relative_level", "true AS is_latest"
    )
    final_state = iterate(
        initial_frontier.unionByName(edges, allowMissingColumns=True),
        _next_hop,
        lambda state: state.filter("is_latest").isEmpty(),
    )
    return final_state.filter("hops IS NOT NULL").select(
        *GEO_TERM_KEY, "hops", "via_term", "relative_level"
    )


def _next_hop(state: DataFrame) -> DataFrame:
    """Advance one hop via each new term's best-supported edge, and drop the edges into the current frontier."""
    latest = state.filter("is_latest")
    edges = state.filter("hops IS NULL").drop("hops", "relative_level", "is_latest")
    remaining_edges = edges.join(
        latest.select(*GEO_TERM_KEY), GEO_TERM_KEY, "left_anti"
    )
    frontier = latest.selectExpr(
        "geo", "term AS via_term", "hops + 1 AS hops", "relative_level"
    )
    level = F.col("relative_level") * F.col("step")
    best_edge = F.min(F.struct(-F.col("n_chunks"), "via_term", level.alias("level")))
    next_frontier = (
        remaining_edges.join(frontier, ["geo", "via_term"])
        .groupBy(*GEO_TERM_KEY, "hops")
        .agg(
            best_edge["via_term"].alias("via_term"),
            best_edge["level"].alias("relative_level"),
        )
        .withColumn("is_latest", F.lit(True))
    )
    visited = (
        state.filter("hops IS NOT NULL")
        .withColumn("is_latest", F.lit(False))
        .select(*next_frontier.columns)
    )
    return visited.union(next_frontier).unionByName(
        remaining_edges, allowMissingColumns=True
    )


def _select_anchors(per_term: DataFrame) -> DataFrame:
    """Select the row with the highest `n_datasets` per geo, breaking ties by term in code point order."""
    details = F.struct(*[name for name in per_term.columns if name != "geo"])
    anchor = F.min_by(details, F.struct(-F.col("n_datasets"), "term"))
    return per_term.groupBy("geo").agg(anchor.alias("anchor")).select("geo", "anchor.*")
