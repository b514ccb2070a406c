"""Convert exports already loaded as wide DataFrames, with a date column and one numeric column per term."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamwise.keys import CHUNK_KEY
from seamwise.operators.readings import collect_readings, link_chunks


def unpivot_series(df: DataFrame, date_column: str = "date") -> DataFrame:
    """Unpivot a wide DataFrame into a series table. `dataset_id` defaults to 0 if the column is missing."""
    terms = [name for name in df.columns if name not in ("dataset_id", date_column)]
    dataset_id = F.col("dataset_id") if "dataset_id" in df.columns else F.lit(0)
    cells = [
        F.struct(
            F.lit(term).alias("term"),
            _quoted_column(term).cast("double").alias("index_value"),
        )
        for term in terms
    ]
    return (
        df.select(
            dataset_id.cast("bigint").alias("dataset_id"),
            _quoted_column(date_column).cast("date").alias("obs_date"),
            F.inline(F.array(*cells)),
        )
        .filter("obs_date IS NOT NULL")
        .select(
            "dataset_id",
            "term",
            "obs_date",
            F.nanvl("index_value", F.lit(None)).alias("index_value"),
        )
    )


def pack_wide_chunks(dfs: Sequence[DataFrame], date_column: str = "date") -> DataFrame:
    """Build packed `chunks` from one wide DataFrame per chunk, in stitching order. Dates must be unique per chunk."""
    if not dfs:
        raise ValueError("at least one chunk is needed")
    indexed_dfs = [
        unpivot_series(df, date_column).withColumn("chunk_idx", F.lit(i))
        for i, df in enumerate(dfs)
    ]
    return link_chunks(
        reduce(DataFrame.unionByName, indexed_dfs)
        .groupBy(*CHUNK_KEY, "term")
        .agg(collect_readings())
    )


def _quoted_column(name: str) -> Column:
    """Return an escaped column reference, since term names may contain dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")
