"""Row-level array and map arithmetic, evaluated in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` or its lambdas reference it repeatedly."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct's fields into columns, evaluating the struct once per row.

    With a plain projection, predicate pushdown would duplicate the expression in every filter on a field.
    """
    return F.inline(F.array(struct_col))


def array_sum(numbers: Column) -> Column:
    """Return the sum of an array. Elements must be non-null."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(numbers: Column) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    return let(
        F.array_compact(numbers),
        lambda non_null: F.try_divide(array_sum(non_null), F.size(non_null)),
    )


def array_stddev(numbers: Column) -> Column:
    """Return the population standard deviation of an array, or null if it is empty. Elements must be non-null."""
    return let(
        array_mean(numbers),
        lambda mean: F.sqrt(
            array_mean(F.transform(numbers, lambda x: (x - mean) ** 2))
        ),
    )


def array_median(numbers: Column) -> Column:
    """Return the exact median of an array, or null if it is empty. Elements must be non-null."""

    def median_of_sorted(values: Column) -> Column:
        size = F.size(values)
        return (
            F.get(values, F.shiftright(size - 1, 1))
            + F.get(values, F.shiftright(size, 1))
        ) / 2

    return let(F.sort_array(numbers), median_of_sorted)


def has_repeats(items: Column) -> Column:
    return F.size(F.array_distinct(items)) < F.size(items)


def mean_by_date(readings: Column) -> Column:
    """Aggregate a sorted array of (obs_date, index_value) structs into a map of date to mean value."""

    def average_group(start: Column, end: Column) -> Column:
        values = F.transform(
            F.sequence(start, end - 1), lambda i: readings[i]["index_value"]
        )
        return F.struct(
            readings[start]["obs_date"].alias("obs_date"),
            array_mean(values).alias("index_value"),
        )

    group_ends = F.filter(
        F.sequence(F.lit(1), F.size(readings)),
        lambda i: ~F.get(readings, i)["obs_date"].eqNullSafe(
            readings[i - 1]["obs_date"]
        ),
    )
    daily_means = let(
        group_ends,
        lambda ends: F.transform(
            ends, lambda end, k: average_group(F.zeroifnull(F.get(ends, k - 1)), end)
        ),
    )
    return F.map_from_entries(
        F.when(has_repeats(readings["obs_date"]), daily_means).otherwise(readings)
    )


def positive_pairs(left: Column, right: Column) -> Column:
    """Return an array of (left, right) structs for keys with a positive value in both maps."""
    return _combine_positive_values(
        left, right, lambda a, b: F.struct(a.alias("left"), b.alias("right"))
    )


def positive_ratios(left: Column, right: Column) -> Column:
    """Return an array of left / right ratios for keys with a positive value in both maps."""
    return _combine_positive_values(left, right, lambda a, b: a / b)


def _combine_positive_values(
    left: Column, right: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    combined = F.map_zip_with(
        left, right, lambda _, a, b: F.when((a > 0) & (b > 0), combine(a, b))
    )
    return F.coalesce(F.array_compact(F.map_values(combined)), F.array())
