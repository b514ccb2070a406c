"""Look up the geo and country that each dataset was downloaded for."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamwise.functions.text import first_matching_label, is_null_or_empty


def place() -> Column:
    """Return `geo` as a non-null join and grouping key, using an empty string for worldwide."""
    return F.coalesce("geo", F.lit("")).alias("geo")


def dataset_places(datasets: DataFrame) -> DataFrame:
    return datasets.select("dataset_id", place())


def with_country(df: DataFrame, geos: DataFrame) -> DataFrame:
    """Add `country`: the country code for `geo`, "worldwide" if it is null or empty, or "unknown" if not in `geos`."""
    countries = geos.select(
        "geo", F.coalesce("parent_geo", "geo").alias("listed_country")
    )
    fallback = first_matching_label(
        {
            "worldwide": is_null_or_empty(F.col("geo")),
            "unknown": F.col("listed_country").isNull(),
        }
    )
    joined = df.join(countries, "geo", "left")
    return joined.withColumn("country", F.coalesce(fallback, "listed_country")).drop(
        "listed_country"
    )
