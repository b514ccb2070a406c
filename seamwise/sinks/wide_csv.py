"""Export each bundle's series as one CSV document with a date column and one column per term.

Terms vary by bundle, so a single pivot or header cannot cover all bundles. Rows are formatted as strings instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamwise.functions.csv import quote_cell
from seamwise.options import SERIES_FILE
from seamwise.sinks.documents import read_documents, write_documents

SUBFOLDER = "csv"


def csv_documents(series: DataFrame, terms: DataFrame) -> DataFrame:
    """Return (bundle_id, csv), with CSV rows sorted by date and columns taken from each bundle's `terms` array.

    Daily rows are shuffled once, by bundle. Lines and documents are then assembled within each partition.
    """
    header = F.concat_ws(",", F.lit("date"), F.transform("terms", quote_cell))
    cells = F.transform(
        "terms",
        lambda term: F.coalesce(F.col("by_term")[term].cast("string"), F.lit("")),
    )
    line = F.struct("obs_date", F.concat_ws(",", "obs_date", cells).alias("text"))
    return (
        series.repartition("bundle_id")
        .groupBy("bundle_id", "obs_date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "index_value"))).alias(
                "by_term"
            )
        )
        .join(terms.withColumn("header", header).hint("merge"), "bundle_id")
        .groupBy("bundle_id", "header")
        .agg(F.sort_array(F.collect_list(line))["text"].alias("lines"))
        .select(
            "bundle_id", F.concat_ws("\n", "header", "lines", F.lit("")).alias("csv")
        )
    )


def write_wide_csv(
    series: DataFrame, terms: DataFrame, folder: str, packed: bool = False
) -> None:
    """Write the `csv_documents` as `folder/csv/bundle_id=N/daily_stitched.csv`, or packed."""
    write_documents(
        csv_documents(series, terms), folder, SUBFOLDER, SERIES_FILE, packed
    )


def read_wide_csv(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read the CSV data rows as bundle_id, row_no (1-based), header_line, obs_date and a `values` array."""
    cells = F.split("line", ",")
    values = F.transform(
        F.slice(cells, 2, F.size(cells)),
        lambda cell: F.when(cell != "", cell.cast("double")),
    )
    return (
        read_documents(spark, folder, SUBFOLDER, "bundle_id", "csv", packed)
        .withColumn("header_line", F.substring_index("csv", "\n", 1))
        .select(
            "bundle_id",
            "header_line",
            F.posexplode(F.split("csv", "\n")).alias("row_no", "line"),
        )
        .filter("row_no > 0 AND line != ''")
        .select(
            "bundle_id",
            "row_no",
            "header_line",
            cells[0].cast("date").alias("obs_date"),
            values.alias("values"),
        )
    )
