"""Helpers for building small test DataFrames. All text is synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "  a  b ",
    "Ünï 日本語 😀\x00\r\n",
    "a" * 3000,
    "<|endoftext|> </s> it's",
]

_SYLLABLES = "an ba ce di en fo gu ha in jo ka le mi no or pu ré sa ti un".split()
_SHORT_WORDS = "the of and to a in is it".split()


def table(
    spark: SparkSession, records, schema: str = TEXTS_SCHEMA, n_partitions: int = 2
) -> DataFrame:
    row_type = pa.struct(to_arrow_schema(DataType.fromDDL(schema)))
    arrow_table = pa.Table.from_batches(
        [pa.RecordBatch.from_struct_array(pa.array(list(records), row_type))]
    )
    return spark.createDataFrame(arrow_table).coalesce(n_partitions)


def words(rng: Random, n_words: int) -> list[str]:
    def random_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return [
        rng.choice(_SHORT_WORDS) if rng.random() < 0.3 else random_word()
        for _ in range(n_words)
    ]


def random_prose(rng: Random, n_words: int) -> str:
    return " ".join(
        word + rng.choices(["", ",", "."], [10, 1, 1])[0]
        for word in words(rng, n_words)
    )
