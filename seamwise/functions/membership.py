"""Bloom filter for cheaply prefiltering rows at scan time, before an exact join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
# Caps the filter at 8 MB. Exceeding its capacity only increases the false positive rate.
MAX_WORDS = 2**20


def bloom_might_contain(key: Column, keys_df: DataFrame, expected_keys: int) -> Column:
    """Test whether `key` might be in `keys_df`, with no false negatives and a false positive rate of about 1/16.

    `keys_df` must have a single column of the same type as `key`. Spark builds the single-hash Bloom filter
    in a subquery, so `keys_df` can be any size.
    """
    n_words = min(MAX_WORDS, 1 + expected_keys * BITS_PER_KEY // 64)

    def get_bit_position(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        return F.pmod(F.shiftright(hashed, 6), F.lit(n_words)).cast(
            "int"
        ), hashed.bitwiseAND(63).cast("int")

    word, bit = get_bit_position(keys_df[0])
    masks = keys_df.select(
        word.alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("bits"),
    )
    zero_words = keys_df.sparkSession.range(0, n_words, 1, 1).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words = (
        masks.unionByName(zero_words)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitmap = words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"])
    word, bit = get_bit_position(key)
    return F.getbit(F.get(bitmap.scalar(), word), bit) == 1
