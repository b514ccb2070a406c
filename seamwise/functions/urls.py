"""Helpers for building and parsing export download URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seamwise.functions.dates import parse_iso
from seamwise.functions.text import is_null_or_empty

DEFAULT_BASE_URL = "https://index.example/explore"

# Replacements that convert the form encoding produced by `url_encode` to URL percent-encoding.
_FORM_TO_PERCENT = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def percent_encode(text: Column) -> Column:
    """Percent-encode `text` as UTF-8, leaving only ASCII letters, digits and `_.-~/` unescaped."""
    encoded = F.url_encode(text)
    for form, percent in _FORM_TO_PERCENT.items():
        encoded = F.replace(encoded, F.lit(form), F.lit(percent))
    return encoded


def form_decode(text: Column) -> Column:
    """Decode `+` as a space and percent escapes as UTF-8. Malformed escapes are left unchanged."""
    return F.url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def get_raw_query_param(url: Column, name: str) -> Column:
    """Return the undecoded value of the first query parameter called `name`, or null if it is missing."""
    query = F.regexp_extract(url, r"(?s)\?(.*)", 1)
    return F.get(F.regexp_extract_all(query, F.lit(rf"(?:\A|&){name}=([^&]*)"), 1), 0)


def asked_range(url: Column) -> tuple[Column, Column]:
    """Parse the start and end dates from a URL's `date` parameter. Both are null if either is missing or invalid."""
    date_param = form_decode(get_raw_query_param(url, "date"))
    start, end = (
        parse_iso(F.regexp_extract(date_param, r"\A(\S+) (\S+)\z", group))
        for group in (1, 2)
    )
    return F.when(end.isNotNull(), start), F.when(start.isNotNull(), end)


def build_comparison_params(
    geo: Column, terms: Column, locale: Column, keep_empty_geo: bool = False
) -> Column:
    """Build the query parameters shared by all download URLs for a request.

    Worldwide requests omit `geo` because an empty value can break the page. Set `keep_empty_geo` to
    include it anyway, to match URLs that were recorded with an empty `geo`.
    """
    empty_geo = "&geo=" if keep_empty_geo else ""
    geo_param = F.when(is_null_or_empty(geo), empty_geo).otherwise(
        F.concat(F.lit("&geo="), percent_encode(geo))
    )
    return F.concat(
        geo_param,
        F.lit("&q="),
        percent_encode(terms),
        F.lit("&hl="),
        percent_encode(locale),
    )


def build_download_url(
    start: Column, end: Column, params: Column, base_url: str = DEFAULT_BASE_URL
) -> Column:
    """Build the download URL for a date range, using `params` from `build_comparison_params`."""
    return F.concat(
        F.lit(f"{base_url}?date="),
        start.cast("string"),
        F.lit("%20"),
        end.cast("string"),
        params,
    )
