"""Strict date parsing and week arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seamwise.options import WeekLabel

_YEAR_MONTH_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-(?:0?[1-9]|1[0-2])-[0-9]{1,2}\z"
SLASH_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

# The only locale whose exports use month-first dates.
MONTH_FIRST_LOCALE = "en-US"

_LAST_WEEKDAY = {"end": "SUN", "start": "SAT"}


def parse_ymd(text: Column) -> Column:
    """Strictly parse a yyyy-M-d date, returning null for invalid input."""
    return F.when(text.rlike(_YEAR_MONTH_DAY_PATTERN), text.try_cast("date"))


def parse_iso(text: Column) -> Column:
    """Strictly parse a yyyy-MM-dd date, returning null for invalid input."""
    return F.when(F.length(text) == len("yyyy-MM-dd"), parse_ymd(text))


def parse_locale_date(text: Column, month_first: Column) -> Column:
    """Parse yyyy-M-d or a slash date (M/d/yyyy if `month_first`, else d/M/yyyy), returning null for invalid input."""
    reordered = F.regexp_replace(
        text,
        F.lit(SLASH_DATE_PATTERN),
        F.when(month_first, "$3-$1-$2").otherwise("$3-$2-$1"),
    )
    return F.when(text.contains("/"), parse_ymd(reordered)).otherwise(parse_ymd(text))


def is_month_first(locale: Column) -> Column:
    return locale.eqNullSafe(MONTH_FIRST_LOCALE)


def days_in_range(start_date: Column, end_date: Column) -> Column:
    """Return the number of days in an inclusive date range."""
    return F.datediff(end_date, start_date) + 1


def week_end(day: Column, week_label: WeekLabel = "end") -> Column:
    """Return the last day of the week containing `day`: Sunday, or Saturday if weeks start on Sunday."""
    return F.next_day(F.date_sub(day, 1), _LAST_WEEKDAY[week_label])


def iso_weekday(day: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1
