"""Pack daily series into one row per week.

    weeks   dataset_id, term, week_end, values, counts, present, n_days, mean_value

`values` holds the seven daily values in order, and `counts` the number of values averaged for each. `present`
is a bitmask of the days that have a row, which distinguishes nulls from gaps. Packing merges overlapping chunks
and resamples to weeks in one aggregation, leaving a seventh of the rows for downstream stages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamwise.functions.arrays import array_mean
from seamwise.functions.dates import week_end
from seamwise.keys import SERIES_KEY
from seamwise.options import WeekLabel

DAYS_PER_WEEK = 7


def pack_weeks(series: DataFrame, week_label: WeekLabel = "end") -> DataFrame:
    """Aggregate a series into `weeks`, first averaging rows that share a date. Partial weeks are treated as full."""
    week_end_date = week_end(F.col("obs_date"), week_label)
    day_idx = DAYS_PER_WEEK - 1 - F.datediff(week_end_date, "obs_date")

    def aggregate_by_day(agg_func: str) -> Column:
        return F.array(
            *[
                F.expr(f"{agg_func}(IF(slot = {i}, index_value, NULL))")
                for i in range(DAYS_PER_WEEK)
            ]
        )

    return (
        series.withColumns({"week_end": week_end_date, "slot": day_idx})
        .groupBy(*SERIES_KEY, "week_end")
        .agg(
            aggregate_by_day("avg").alias("values"),
            aggregate_by_day("count").alias("counts"),
            F.expr("bit_or(shiftleft(1, slot))").alias("present"),
        )
        .withColumns(
            {
                "n_days": F.size(F.array_compact("values")).cast("bigint"),
                "mean_value": array_mean(F.col("values")),
            }
        )
    )


def unpack_days(weeks: DataFrame, **array_cols: str) -> DataFrame:
    """Explode weeks to one row per day present, adding `obs_date`, `index_value` and `n_values`.

    Each keyword argument maps an output column to the seven-element array column that supplies its daily value.
    """
    day_idx = F.col("slot")
    daily_cols = {
        name: F.get(array_col, day_idx)
        for name, array_col in {"n_values": "counts", **array_cols}.items()
    }
    return (
        weeks.select("*", F.posexplode_outer("values").alias("slot", "index_value"))
        .filter(F.bit_get("present", day_idx) == 1)
        .withColumns({"obs_date": slot_date(day_idx), **daily_cols})
        .drop("values", "counts", "present", "slot")
    )


def slot_date(day_idx: Column) -> Column:
    """Return the date for a zero-based index into `values`."""
    return F.date_add("week_end", day_idx - (DAYS_PER_WEEK - 1))
