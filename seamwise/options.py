"""Stitching options and the limits imposed by the export source."""

from dataclasses import dataclass
from typing import Literal, get_args

ZeroPolicy = Literal["mask", "floor"]
ScaleMode = Literal["chain", "compound"]
WeekLabel = Literal["end", "start"]

# Per-export limits: five terms, 7 days at hourly resolution and 89 days at daily resolution.
MAX_TERMS = 5
MAX_HOURLY_DAYS = 7
MAX_DAILY_DAYS = 89

# Every export is scaled to this peak. Interest too low to round to 1 is shown as "<1".
PEAK_INDEX = 100.0
BELOW_ONE_TEXT = "<1"
BELOW_ONE_VALUE = 0.5

# Default request parameters.
DEFAULT_CHUNK_DAYS = 75
DEFAULT_OVERLAP_DAYS = 15
DEFAULT_LOCALE = "en-GB"
DEFAULT_CHUNK_FOLDER = "data/chunks"

# Default file names for a bundle's manifest and full-range export.
MANIFEST_FILE = "chunks.json"
REFERENCE_FILE = "reference_weekly.csv"

# Output file names. A CSV file's provenance document replaces ".csv" with PROVENANCE_SUFFIX.
SERIES_FILE = "daily_stitched.csv"
QUALITY_FILE = "quality.json"
PROVENANCE_SUFFIX = ".provenance.md"


@dataclass(frozen=True)
class StitchOptions:
    """Options for stitching and calibrating chunks.

    zero_policy: `mask` excludes days with a zero from a seam's ratio; `floor` treats zeros as 0.5,
        which retains more days for rare terms. Zeros in the series itself are preserved either way.
    scale_mode: `chain` multiplies the seam ratios, which aligns chunks where they overlap.
        `compound` applies the cumulative scale twice at every seam; it exists only to reproduce
        legacy series built that way.
    week_label: `end` for references dated by the Sunday that ends a Monday-to-Sunday week,
        `start` for those dated by the Sunday that starts a Sunday-to-Saturday week.
    """

    zero_policy: ZeroPolicy = "mask"
    scale_mode: ScaleMode = "chain"
    week_label: WeekLabel = "end"

    def __post_init__(self) -> None:
        for value, literal_type in (
            (self.zero_policy, ZeroPolicy),
            (self.scale_mode, ScaleMode),
            (self.week_label, WeekLabel),
        ):
            if value not in get_args(literal_type):
                raise ValueError(f"{value!r} is not one of {get_args(literal_type)}")


DEFAULT_OPTIONS = StitchOptions()
