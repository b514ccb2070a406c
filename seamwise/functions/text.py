"""Text cleaning for user input and exports: whitespace, term lists, headers and index values."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from seamwise.options import BELOW_ONE_TEXT, BELOW_ONE_VALUE

_PLAIN_NUMBER = r"(?U)\A\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*\z"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. The built-in `trim` removes only spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def is_blank(text: Column) -> Column:
    return ~text.rlike(r"(?U)\S")


def is_null_or_empty(text: Column) -> Column:
    return text.isNull() | (text == "")


def split_terms(text: Column) -> Column:
    """Split a comma-separated list into stripped, non-blank terms, preserving order and duplicates."""
    terms = F.transform(F.split(F.coalesce(text, F.lit("")), ","), strip)
    return F.array_remove(terms, "")


def header_term(cell: Column) -> Column:
    """Extract the term from a header cell such as `rain boots: (Some Place)`."""
    return strip(F.substring_index(cell, ":", 1))


def decode_value(text: Column) -> Column:
    """Parse an exported cell as a double: `<1` becomes 0.5, and anything else but a plain decimal becomes null.

    A direct cast would also accept `NaN`, `inf` and `1d`. Nearly all cells are well-formed and take a
    fast path that skips the regex.
    """
    is_integer = F.octet_length(text).between(1, 3) & (
        F.btrim(text, F.lit(string.digits)) == ""
    )
    normalized = F.replace(text, F.lit(BELOW_ONE_TEXT), F.lit(str(BELOW_ONE_VALUE)))
    # Adding zero normalizes -0.0 to 0.0 so that they are treated as the same value.
    parsed = F.regexp_extract(normalized, _PLAIN_NUMBER, 1).try_cast("double") + 0.0
    return (
        F.when(text == BELOW_ONE_TEXT, BELOW_ONE_VALUE)
        .when(is_integer, text.try_cast("int").cast("double"))
        .when(normalized.rlike(_PLAIN_NUMBER), parsed)
    )


def first_matching_label(
    conditions: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or `otherwise` if none match."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()],
        F.lit(otherwise)
    )


def join_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated labels whose conditions are true, or an empty string if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )
