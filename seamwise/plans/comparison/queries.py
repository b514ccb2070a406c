"""Queries that normalize terms from different datasets to a common scale."""

from pyspark.sql import DataFrame, SparkSession

from seamwise.operators import anchors
from seamwise.plans.inputs import read_calibrated, read_chunks
from seamwise.sources.tables import read_table


def merge_datasets_by_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one daily series per geo and term, normalized to a common scale using the geo's anchor term."""
    return anchors.merge_by_anchor(
        read_calibrated(spark, data_dir), read_table(spark, data_dir, "datasets")
    )


def leading_terms_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms per geo and month by anchor-normalized interest."""
    return anchors.select_top_terms(merge_datasets_by_anchor(spark, data_dir))


def comparable_dataset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group datasets that can be normalized to a common scale through shared terms and dates."""
    return anchors.comparable_groups(read_table(spark, data_dir, "datasets"))


def anchor_chain_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's level relative to its geo's anchor, chaining through terms exported together."""
    return anchors.anchor_chain_levels(
        read_chunks(spark, data_dir), read_table(spark, data_dir, "datasets")
    )
