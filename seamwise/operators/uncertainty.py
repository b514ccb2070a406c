"""Estimate the uncertainty in a series' final scale, which is chained from short, noisy overlaps."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamwise.keys import SERIES_KEY
from seamwise.tasks import travels

BAND_QUANTILES = (0.05, 0.95)

# With this many replicates, the standard error of each confidence bound is 0.7 percentage points.
REPLICATES = 1000

_POOL_SIZE = 2**15
_SERIES_BATCH_SIZE = 64


def scale_confidence_bands(scaled: DataFrame) -> DataFrame:
    """Return each multi-chunk series' `final_scale` with bootstrap confidence bounds `scale_low` and `scale_high`.

    Sampling is seeded by each seam's key, so the result is deterministic across partitionings and task retries.
    """
    seed = F.xxhash64(*SERIES_KEY, "chunk_idx")
    seam = F.struct(seed.alias("seed"), F.sort_array("pair_ratios").alias("ratios"))
    per_series = (
        scaled.filter("in_first_chunk")
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(F.array_size("chain")).alias("n_chunks"),
            F.max_by("scale", "chunk_idx").alias("final_scale"),
            F.sort_array(F.collect_list(F.when(F.col("n_valid") > 1, seam))).alias(
                "seams"
            ),
        )
        .filter("n_chunks > 1")
    )
    return per_series.withColumn(
        "factors", F.arrow_udf(band_factors, "low DOUBLE, high DOUBLE")("seams")
    ).select(
        *SERIES_KEY,
        "final_scale",
        (F.col("final_scale") * F.col("factors.low")).alias("scale_low"),
        (F.col("final_scale") * F.col("factors.high")).alias("scale_high"),
    )


@travels
def band_factors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield confidence bounds as multiples of the measured scale, for series given as lists of (seed, sorted ratios).

    Resampling is vectorized over all seams in a batch of series. Each seam indexes into the resample pool for
    its pair count, using an offset and stride derived from its seed.
    """
    rank_pools = {}
    slices = (
        batch.slice(offset, _SERIES_BATCH_SIZE)
        for batch in batches
        for offset in range(0, len(batch), _SERIES_BATCH_SIZE)
    )
    for series in slices:
        seeds, ratio_lists = series.flatten().flatten()
        seeds = seeds.to_numpy()[:, None]
        pair_counts = ratio_lists.value_lengths().to_numpy()
        pool_indices = (
            seeds + ((seeds >> 32) | 1) * np.arange(REPLICATES)
        ) % _POOL_SIZE
        seam_factors = np.empty(pool_indices.shape)
        for n in np.unique(pair_counts).tolist():
            seam_indices = np.flatnonzero(pair_counts == n)
            ratios = ratio_lists.take(seam_indices).flatten().to_numpy().reshape(-1, n)
            if n not in rank_pools:
                rank_pools[n] = _sample_median_ranks(n)
            middle_sums = sum(
                np.take_along_axis(ratios, ranks[pool_indices[seam_indices]], axis=1)
                for ranks in rank_pools[n]
            )
            seam_factors[seam_indices] = middle_sums / (
                ratios[:, [(n - 1) // 2]] + ratios[:, [n // 2]]
            )
        n_seams = series.value_lengths().to_numpy()
        factors = np.ones((len(series), REPLICATES))
        factors[n_seams > 0] = np.multiply.reduceat(
            seam_factors, (np.cumsum(n_seams) - n_seams)[n_seams > 0]
        )
        yield pa.StructArray.from_arrays(
            list(np.quantile(factors, BAND_QUANTILES, axis=1, method="nearest")),
            ["low", "high"],
        )


def _sample_median_ranks(n: int) -> np.ndarray:
    """Sample the lower and upper median indices into `n` sorted values for a pool of bootstrap resamples.

    Uniform order statistics follow beta distributions, so no resample needs to be materialized or sorted.
    """
    rng, rank = np.random.default_rng(n), (n + 1) // 2
    upper = lower = rng.beta(rank, n - rank + 1, _POOL_SIZE)
    if n % 2 == 0:
        upper = 1 - (1 - lower) * rng.random(_POOL_SIZE) ** (1 / (n - rank))
    return np.minimum(np.stack([lower, upper]) * n, n - 1).astype(np.int32)
