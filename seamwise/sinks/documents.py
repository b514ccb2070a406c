"""Read and write one document per key, as individual files or packed into JSON Lines.

Individual files are easier to browse. The packed format avoids the small files problem in runs with
millions of documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from seamwise.filesystem import join_path
from seamwise.named_files import list_files, with_content, write_files
from seamwise.sinks.tables import replacing


def write_documents(
    documents: DataFrame, folder: str, name: str, file_name: str, packed: bool = False
) -> None:
    """Write (key, document) rows to subfolder `name`, replacing any existing documents.

    A document is either a string or a nested value serialized as JSON. Each is written to
    `name/key=value/file_name` or, if `packed`, to a JSON Lines record containing the key and the document.
    """
    key_col, body_col = documents.columns
    text = (
        F.col(body_col)
        if isinstance(documents.schema[body_col].dataType, StringType)
        else json_text(F.col(body_col))
    )
    with replacing(documents.sparkSession, folder, name) as path:
        if packed:
            documents.write.json(path)
        else:
            write_files(
                documents.select(
                    keyed_path(key_col, F.lit(file_name)), text.alias("content")
                ),
                path,
            )


def read_documents(
    spark: SparkSession,
    folder: str,
    name: str,
    key_col: str,
    body_col: str,
    packed: bool = False,
) -> DataFrame:
    """Read the output of `write_documents` as (key, body) rows. Nested documents are returned as JSON strings."""
    path = join_path(folder, name)
    if packed:
        return spark.read.json(
            path, schema=f"{key_col} BIGINT, {body_col} STRING", mode="FAILFAST"
        )
    files = with_content(list_files(spark, path), path)
    return files.select(
        extract_key_from_path().alias(key_col),
        F.col("content").cast("string").alias(body_col),
    )


def json_text(value: Column) -> Column:
    """Serialize a nested value as newline-terminated JSON, including null fields."""
    return F.concat(F.to_json(value, {"ignoreNullFields": "false"}), F.lit("\n"))


def keyed_path(key_col: str, file_name: Column) -> Column:
    return F.concat(
        F.lit(f"{key_col}="), F.col(key_col).cast("string"), F.lit("/"), file_name
    ).alias("path")


def extract_key_from_path() -> Column:
    return F.regexp_extract("path", r"=(-?[0-9]+)/", 1).cast("bigint")
