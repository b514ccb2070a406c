"""A single stitching and calibration pass whose results a job can reuse for multiple outputs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from seamwise.operators.calibration import (
    apply_calibration,
    calibration_quality,
    compare_weeks,
)
from seamwise.operators.diagnostics import stitch_findings
from seamwise.operators.stitching import scale_chunks, scaled_readings, stitch_quality
from seamwise.options import DEFAULT_OPTIONS, StitchOptions
from seamwise.scratch import cached


@dataclass(frozen=True)
class StitchRun:
    """Scaled chunks and their weekly comparison with the reference, both cached and partitioned by series."""

    scaled: DataFrame
    compared: DataFrame

    @property
    def series(self) -> DataFrame:
        return apply_calibration(self.compared).drop("scalar")

    @property
    def stitching(self) -> DataFrame:
        return stitch_quality(self.scaled)

    @property
    def calibration(self) -> DataFrame:
        return calibration_quality(self.compared)

    @property
    def findings(self) -> DataFrame:
        return stitch_findings(self.scaled, self.calibration)


@contextmanager
def stitch_run(
    chunks: DataFrame, reference: DataFrame, options: StitchOptions = DEFAULT_OPTIONS
) -> Iterator[StitchRun]:
    """Yield a `StitchRun` that reads and shuffles the inputs only once.

    Data is cached in packed form and exploded into daily rows only on write.
    """
    with (
        cached(scale_chunks(chunks, options).drop("pair_ratios")) as scaled,
        cached(
            compare_weeks(scaled_readings(scaled), reference, options.week_label)
        ) as compared,
    ):
        yield StitchRun(scaled, compared)
