"""Helpers for sampling and collecting bounded amounts of data to the driver for model fitting."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**62
_SAMPLING_MARGIN = 4
_COLLECT_PARTITIONS = 16


def bounded_sample(df: DataFrame, key: str, size: int, approx_count: int) -> DataFrame:
    """Sample at most `size` of about `approx_count` rows by lowest `key` hash, independent of partitioning.

    Rows above a hash threshold are filtered out at the scan, so the final sort doesn't grow with the table.
    """
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    threshold = min(
        _HASH_RANGE,
        _HASH_RANGE
        * _SAMPLING_MARGIN
        * (size + _SAMPLING_MARGIN)
        // max(approx_count, 1),
    )
    return df.filter(key_hash < threshold).orderBy(key_hash, *df.columns).limit(size)


def collect_bounded(df: DataFrame) -> pa.Table:
    """Collect a DataFrame of bounded size as an Arrow table, in a few batches regardless of its partition count.

    Switches the process to the system memory pool, since Arrow's default pool would retain many times the result size.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    return df.repartition(_COLLECT_PARTITIONS).toArrow()
