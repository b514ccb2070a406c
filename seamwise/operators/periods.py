"""Match date ranges to known volatile periods and plan chunk overlaps that avoid them.

A ratio measured during a sales week or a holiday is dominated by a few extreme days, so overlaps in these
periods are unreliable for stitching chunks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamwise.functions.dates import days_in_range
from seamwise.functions.urls import DEFAULT_BASE_URL
from seamwise.operators.requests import filter_accepted, with_chunk_addresses
from seamwise.operators.windows import expand_windows, window_dates
from seamwise.options import MAX_DAILY_DAYS

_BLOCK_DAYS = 64


def join_overlapping_periods(
    ranges: DataFrame, start: Column, end: Column, geos: DataFrame, periods: DataFrame
) -> DataFrame:
    """Join each row to the periods for its `geo` where `first_date <= end` and `last_date >= start`.

    A period applies to its own geo and that geo's subregions, or globally if its geo is null. Both sides
    are binned into fixed-size date blocks, which turns the range join into an equi-join on geo and block.
    """
    min_date = F.least(start, end)
    applicable_geos = F.array_distinct(F.array(F.lit(None), "geo", "parent_geo"))
    range_blocks = (
        ranges.join(geos.select("geo", "parent_geo"), "geo", "left")
        .withColumn("place", F.explode(applicable_geos))
        .withColumn(
            "block",
            F.explode(F.sequence(_block(min_date), _block(F.greatest(start, end)))),
        )
    )
    period_blocks = periods.filter("first_date <= last_date").select(
        "period_id",
        "period_name",
        "first_date",
        "last_date",
        F.col("geo").alias("period_place"),
        F.explode(
            F.sequence(_block(F.col("first_date")), _block(F.col("last_date")))
        ).alias("period_block"),
    )
    # To avoid duplicates, match a pair that shares several blocks only in the first of them.
    join_conditions = [
        F.col("place").eqNullSafe(F.col("period_place")),
        F.col("block") == F.col("period_block"),
        F.col("block") == _block(F.greatest(min_date, "first_date")),
        F.col("first_date") <= end,
        F.col("last_date") >= start,
    ]
    joined = range_blocks.join(period_blocks, join_conditions)
    return joined.select(
        *ranges.columns, "period_id", "period_name", "first_date", "last_date"
    )


def volatile_overlaps(
    requests: DataFrame, geos: DataFrame, periods: DataFrame
) -> DataFrame:
    """Find periods that intersect both windows of a planned seam, flagging those that extend beyond the overlap."""
    overlap_start = F.col("start_date")
    overlap_end = F.date_add("start_date", F.col("overlap_days") - 1)
    seams = expand_windows(filter_accepted(requests)).filter("chunk_idx > 0")
    shared_days = days_in_range(
        F.greatest(overlap_start, "first_date"), F.least(overlap_end, "last_date")
    )
    return join_overlapping_periods(
        seams, overlap_start, overlap_end, geos, periods
    ).select(
        "request_id",
        "chunk_idx",
        "period_id",
        "period_name",
        shared_days.alias("shared_days"),
        (
            (F.col("first_date") < overlap_start) | (F.col("last_date") > overlap_end)
        ).alias("is_cut"),
    )


def replan_windows(
    requests: DataFrame,
    geos: DataFrame,
    periods: DataFrame,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Build manifests whose chunk overlaps avoid volatile periods wherever possible.

    Windows keep the requested overlap, stay short enough for daily resolution, and cover the full range. A plan
    that intersects no period is unchanged. `is_moved` flags windows that differ from the default plan,
    and `is_volatile` flags those whose overlap could not be moved out of a volatile period.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    ranges = (
        filter_accepted(requests)
        .withColumn("n_days", days_in_range(start, end))
        .filter("n_days > 0")
    )
    first_blocked = F.greatest(
        F.datediff("first_date", start) - F.col("overlap_days") + 1, F.lit(0)
    )
    last_blocked = F.datediff(F.least("last_date", end), start)
    # Day offsets within each request's range at which no window should start.
    intervals = F.collect_set(F.array(first_blocked, last_blocked))
    blocked_offsets = (
        join_overlapping_periods(ranges, start, end, geos, periods)
        .filter(first_blocked <= last_blocked)
        .groupBy("request_id")
        .agg(
            F.flatten(
                F.transform(intervals, lambda bounds: F.sequence(bounds[0], bounds[1]))
            ).alias("blocked")
        )
    )
    next_start = F.get("starts", F.col("chunk_idx") + 1)
    new_start = F.date_add(start, "offset")
    new_end = F.coalesce(F.date_add(start, next_start + F.col("overlap_days") - 1), end)
    default_dates = window_dates(F.col("chunk_idx"))
    windows = (
        ranges.join(blocked_offsets, "request_id", "left")
        .withColumn("blocked", F.coalesce("blocked", F.array()))
        .withColumn("starts", window_starts())
        .select("*", F.posexplode_outer("starts").alias("chunk_idx", "offset"))
        .withColumns(
            {
                "start_date": new_start,
                "end_date": new_end,
                "is_moved": (new_start != default_dates["start_date"])
                | (new_end != default_dates["end_date"]),
                "is_volatile": (F.col("chunk_idx") > 0)
                & F.array_contains("blocked", F.col("offset")),
            }
        )
    )
    return with_chunk_addresses(windows, base_url).select(
        "request_id",
        "chunk_idx",
        "start_date",
        "end_date",
        "url",
        "file_path",
        "is_moved",
        "is_volatile",
    )


def window_starts() -> Column:
    """Compute a range's window start offsets from `n_days`, `chunk_days`, `overlap_days` and `blocked`.

    Each start is the unblocked day closest to one default step after the previous start. If every candidate is
    blocked, the longest allowed step is used, which minimises the number of starts on blocked days.
    """
    step = F.col("chunk_days") - F.col("overlap_days")

    def append_next_start(starts: Column, _: Column) -> Column:
        prev_start = F.element_at(starts, -1)
        days_left = F.col("n_days") - prev_start
        target = prev_start + step
        max_start = prev_start + MAX_DAILY_DAYS - F.col("overlap_days")
        allowed = F.array_except(F.sequence(prev_start + 1, max_start), "blocked")
        nearest = F.array_max(
            F.transform(
                allowed, lambda day: F.struct(-F.abs(day - target), day.alias("day"))
            )
        )["day"]
        return (
            F.when(days_left <= F.col("chunk_days"), starts)
            .when(~F.array_contains("blocked", target), F.array_append(starts, target))
            .when(days_left <= MAX_DAILY_DAYS, starts)
            .otherwise(F.array_append(starts, F.coalesce(nearest, max_start)))
        )

    # A short step stops before blocked days that the next must skip, so any two steps cover at least one default step.
    max_steps = 2 * F.ceil(F.col("n_days") / step).cast("int")
    return F.aggregate(
        F.array_repeat(F.lit(0), max_steps),
        F.array(F.lit(0)).cast("array<int>"),
        append_next_start,
    )


def _block(day: Column) -> Column:
    return F.floor(F.unix_date(day) / _BLOCK_DAYS)
