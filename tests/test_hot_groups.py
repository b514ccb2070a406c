"""Tests for the operators that handle large, skewed groups, checked against plain Python."""

import statistics
from random import Random

from pyspark.sql import functions as F

from seamwise.functions.membership import bloom_might_contain
from seamwise.operators.components import connected_components
from seamwise.operators.hot_groups import exact_median, with_group_totals
from seamwise.operators.joins import join_skewed
from tests.builders import table
from tests.comparing import rows


def test_exact_median_handles_ties_clustered_values_and_wide_ranges(spark):
    rng = Random(7)
    samplers = [
        lambda: rng.randrange(3),
        lambda: rng.gauss(0, 1e6),
        lambda: 1 + rng.random() * 1e-12,
        lambda: rng.choice([-1, 1]) * 10.0 ** rng.randint(-200, 200),
    ]
    sizes = [1, 2, 3, 4, 10, 501, 2000]
    groups = [
        [float(sampler()) for _ in range(size)]
        for sampler in samplers
        for size in sizes
    ]
    records = [
        (key, value) for key, group in enumerate(groups) for value in [*group, None]
    ]
    medians_df = exact_median(
        table(spark, "key INT, value DOUBLE", records), ["key"], "value", "median"
    )
    assert rows(medians_df) == list(enumerate(map(statistics.median, groups)))


def test_group_totals_handle_group_with_more_rows_than_salt_buckets(spark):
    records = [("hot", row_id) for row_id in range(5, 5005)] + [("cold", 1)]
    aggregations = {"least": (F.min, F.col("id")), "size": (F.sum, F.lit(1))}
    result_df = with_group_totals(
        table(spark, "key STRING, id INT", records), ["key"], "id", aggregations
    )
    assert rows(result_df.groupBy("key", "least", "size").count()) == [
        ("cold", 1, 1, 1),
        ("hot", 5, 5000, 5000),
    ]


def test_skewed_partition_is_split_even_when_joined_to_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 50_000, numPartitions=8).selectExpr(
        "id", "IF(id % 50 = 0, id, 1) AS key"
    )
    joined_df = join_skewed(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "inner"
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_handles_long_chain_star_cycle_and_self_loop(spark):
    chain = Random(2).sample(range(60), 60)
    star_edges = [(5000, leaf) for leaf in range(1000, 3000)]
    edges = [*zip(chain, chain[1:]), *star_edges, (-1, -2), (-2, -1), (900, 900)]
    expected = [
        (-1, -2),
        *[(node, 0) for node in range(1, 60)],
        *[(node, 1000) for node in [*range(1001, 3000), 5000]],
    ]
    assert (
        rows(connected_components(table(spark, "node BIGINT, other BIGINT", edges)))
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 100)
    filtered_df = spark.range(100_000).filter(
        bloom_might_contain(F.col("id"), keys_df, 1000)
    )
    assert (
        filtered_df.filter("id % 100 = 0").count() == 1000
        and filtered_df.count() < 9000
    )
