"""Split date ranges into overlapping windows.

Window i starts i * (chunk_days - overlap_days) days into the range and spans chunk_days days. The sequence
stops at the first window that reaches the end of the range. Both mappings, range to windows and day to
windows, are computed arithmetically, so neither needs a loop or a range join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamwise.functions.dates import days_in_range


def window_count(n_days: Column) -> Column:
    """Count the windows in a range of `n_days`, using the row's `chunk_days` and `overlap_days`."""
    n_to_cover_range = 1 + F.greatest(
        F.lit(0), F.ceil(F.try_divide(n_days - _window_length(), _step()))
    )
    # With a negative overlap, the range can end in the gap after a window.
    n_starts_in_range = 1 + F.floor(F.try_divide(n_days - 1, _step()))
    is_valid = (n_days > 0) & (_window_length() > 0) & (_step() > 0)
    return (
        F.when(is_valid, F.least(n_to_cover_range, n_starts_in_range))
        .otherwise(0)
        .cast("int")
    )


def window_dates(chunk_idx: Column) -> dict[str, Column]:
    """Return the `start_date` and `end_date` of window `chunk_idx`, clipped to the row's date range."""
    start_offset = chunk_idx * _step()
    end_offset = F.least(
        start_offset + _window_length() - 1, F.datediff("end_date", "start_date")
    )
    return {
        "start_date": F.date_add("start_date", start_offset.cast("int")),
        "end_date": F.date_add("start_date", end_offset.cast("int")),
    }


def expand_windows(ranges: DataFrame) -> DataFrame:
    """Explode ranges to one row per window, adding `chunk_idx` and setting `start_date` and `end_date` to its bounds."""
    n_windows = window_count(days_in_range(F.col("start_date"), F.col("end_date")))
    chunk_indices = F.when(n_windows > 0, F.sequence(F.lit(0), n_windows - 1))
    return ranges.withColumn("chunk_idx", F.explode(chunk_indices)).withColumns(
        window_dates(F.col("chunk_idx"))
    )


def assign_windows(days: DataFrame, series_key: list[str]) -> DataFrame:
    """Repeat each row for every window that contains its `obs_date`, adding `chunk_idx`.

    Windows are defined over each series' date range, using its rows' `chunk_days` and `overlap_days`.
    """
    series_window = Window.partitionBy(*series_key)
    first_date = F.min("obs_date").over(series_window)
    with_offsets = days.withColumns(
        {
            "offset": F.datediff("obs_date", first_date),
            "n_days": days_in_range(first_date, F.max("obs_date").over(series_window)),
        }
    )
    first_idx = F.greatest(
        F.lit(0), F.ceil((F.col("offset") - _window_length() + 1) / _step())
    ).cast("int")
    last_idx = F.least(
        F.floor(F.col("offset") / _step()), window_count(F.col("n_days")) - 1
    ).cast("int")
    chunk_indices = F.when(first_idx <= last_idx, F.sequence(first_idx, last_idx))
    return with_offsets.select(
        *days.columns, F.explode(chunk_indices).alias("chunk_idx")
    )


def _window_length() -> Column:
    return F.col("chunk_days").cast("bigint")


def _step() -> Column:
    return _window_length() - F.col("overlap_days")
