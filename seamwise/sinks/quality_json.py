"""Read and write each bundle's JSON quality report, which holds stitching and calibration metrics by term."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamwise.functions.arrays import expand_struct
from seamwise.options import QUALITY_FILE
from seamwise.sinks.documents import json_text, read_documents, write_documents

SUBFOLDER = "quality"

_SCHEMA = """
    stitching MAP<STRING, STRUCT<median_ratio: DOUBLE, std_ratio: DOUBLE, n_joins: BIGINT>>,
    calibration MAP<STRING, STRUCT<scalar: DOUBLE, daily_weekly_corr: DOUBLE>>"""


def quality_documents(reports: DataFrame) -> DataFrame:
    """Serialize reports to JSON as (bundle_id, report) rows. Undefined correlations become JSON null."""
    return reports.select(
        "bundle_id", json_text(F.struct("stitching", "calibration")).alias("report")
    )


def write_quality_json(reports: DataFrame, folder: str, packed: bool = False) -> None:
    """Write the `quality_documents` as `folder/quality/bundle_id=N/quality.json`, or packed."""
    write_documents(quality_documents(reports), folder, SUBFOLDER, QUALITY_FILE, packed)


def read_quality_json(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read quality reports as one row per bundle and term. Metrics are null where a map lacks the term."""
    term = F.col("term")
    return (
        read_documents(spark, folder, SUBFOLDER, "bundle_id", "report", packed)
        .select(
            "bundle_id",
            expand_struct(F.from_json("report", _SCHEMA, {"mode": "FAILFAST"})),
        )
        .withColumn(
            "term",
            F.explode(
                F.array_union(F.map_keys("stitching"), F.map_keys("calibration"))
            ),
        )
        .withColumns({name: F.col(name)[term] for name in ("stitching", "calibration")})
        .select("bundle_id", term, "stitching.*", "calibration.*")
    )
