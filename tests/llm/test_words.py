import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seamwise.llm.licenses import scan_licenses
from seamwise.llm.sampling import bounded_sample
from seamwise.llm.words import ALPHANUMERIC, NON_BLANK, hash_words
from seamwise.llm.workers import BATCH_BYTES, BATCH_BYTES_SETTING, limit_arrow_batches
from tests.comparing import rows


@pytest.mark.parametrize(
    "alphabet, pattern",
    [
        (NON_BLANK, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["non_blank", "alphanumeric"],
)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aAbÉé\x00\x1c_1 \n\x0b", "abcdefgh", "abcdefgh" * 4])
        ).map("".join)
    )
)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(alphabet, pattern, texts):
    expected = [re.findall(pattern, text.encode().lower()) for text in texts]
    hashed = hash_words(pa.array(["sliced off", *texts])[1:], alphabet)
    assert hashed.sizes.tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    assert (
        len(set(zip(all_words, hashed.values)))
        == len(set(all_words))
        == len(set(hashed.values))
    )


def test_operator_tolerates_invalid_utf8(spark):
    # Synthetic test data with a deliberately invalid UTF-8 byte.
    invalid_utf8_df = spark.sql("SELECT CAST(X'6120FF2062' AS STRING) AS text")
    assert rows(scan_licenses(invalid_utf8_df), "license_scan.n_words") == [(3,)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        rows(bounded_sample(spark.range(0, 5000, 1, n_partitions), "id", 20, 5000))
        for n_partitions in (1, 7)
    ]
    assert (
        samples[0]
        == samples[1]
        == rows(spark.range(5000).orderBy(F.pmod(F.xxhash64("id"), 2**62)).limit(20))
    )


def test_limits_arrow_batch_size_unless_set_by_user(spark):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    session = spark.newSession()
    limit_arrow_batches(session)
    texts_df = session.range(0, 200, 1, 1).selectExpr(
        "repeat(string(id), 50000) AS text"
    )
    mapped_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches),
        "n BIGINT",
    )
    for sizes_df in (
        mapped_df,
        texts_df.select(F.arrow_udf(get_batch_bytes, "bigint")("text").alias("n")),
    ):
        assert max(rows(sizes_df))[0] < 1.1 * BATCH_BYTES
    session.conf.set(BATCH_BYTES_SETTING, "7m")
    limit_arrow_batches(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "7m"
