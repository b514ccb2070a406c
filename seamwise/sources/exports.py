"""Parsing of CSV exports.

An export has up to three preamble lines, a header such as `Day,term: (Place),...` and one line per
date. Preambles, column counts, quoting and date formats vary by file, so no single CSV reader
configuration works. Each file is parsed within its own row using built-in expressions, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamwise.functions.arrays import let, expand_struct
from seamwise.functions.csv import split_cells
from seamwise.functions.dates import is_month_first, parse_locale_date
from seamwise.functions.text import (
    decode_value,
    first_matching_label,
    header_term,
    is_blank,
    strip,
)
from seamwise.keys import BUNDLE_FILE_KEY

# Accepted header names for the date column (case-insensitive).
DATE_HEADERS = ("day", "week", "date")
MAX_PREAMBLE_LINES = 3

_LINE_BREAK = r"\r?\n"
_BYTE_ORDER_MARK = "\N{BOM}"
# Limit the header search to the first MAX_PREAMBLE_LINES lines plus the next non-blank line.
_HEADER_CANDIDATES = rf"(?U)\A(?:[^\n]*+\n){{0,{MAX_PREAMBLE_LINES}}}\s*+[^\n]*+\n?"


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate by `file_id`. Duplicates within a partition are dropped before the shuffle."""
    return files.dropDuplicates(["file_id"])


def download_order() -> Column:
    """Return a sort key that orders a path's downloads from oldest to newest."""
    return F.struct("downloaded_at", "file_id")


def current_files(files: DataFrame) -> DataFrame:
    """Return the latest download for each path, even if it is unreadable."""
    payload = F.struct(*[name for name in files.columns if name not in BUNDLE_FILE_KEY])
    latest_files = files.groupBy(*BUNDLE_FILE_KEY).agg(
        F.max_by(payload, download_order()).alias("newest")
    )
    return latest_files.select(*BUNDLE_FILE_KEY, "newest.*")


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse each row's `csv_text`, using its locale `hl` for the day/month order of slash-separated dates. Adds:

    status          empty, no_header, wide_line (a line has more cells than the header) or ok
    headers, terms  the non-date header cells, as raw text and as extracted terms
    dated_lines     (line_no, date_text, obs_date, cells) for each line with a valid date
    dropped_lines   the same fields for the remaining non-blank lines
    fault           why the file yields no values: its status, no_terms or no_dated_lines; otherwise null

    The four arrays are null unless the status is ok.
    """
    text = F.regexp_replace(
        F.coalesce("csv_text", F.lit("")), rf"\A{_BYTE_ORDER_MARK}", ""
    )
    body = F.struct(
        _drop_date_cell(F.col("header")).alias("headers"),
        _parse_body_lines(text).alias("lines"),
    )
    status = first_matching_label(
        {
            "empty": is_blank(text),
            "no_header": F.col("header").isNull(),
            "wide_line": F.exists(
                "lines", lambda line: F.size(line["cells"]) > F.size("headers")
            ),
        },
        otherwise="ok",
    )
    is_ok = F.col("status") == "ok"
    failure_reason = first_matching_label(
        {
            "no_terms": F.size("headers") == 0,
            "no_dated_lines": F.size("dated_lines") == 0,
        }
    )
    return (
        files.select("*", expand_struct(_parse_header(text)))
        .select("*", expand_struct(body))
        .withColumn("status", status)
        .select(
            *files.columns,
            "status",
            F.when(is_ok, F.col("headers")).alias("headers"),
            F.when(is_ok, F.transform("headers", header_term)).alias("terms"),
            F.when(
                is_ok, F.filter("lines", lambda line: line["obs_date"].isNotNull())
            ).alias("dated_lines"),
            F.when(
                is_ok, F.filter("lines", lambda line: line["obs_date"].isNull())
            ).alias("dropped_lines"),
        )
        .withColumn("fault", F.when(is_ok, failure_reason).otherwise(F.col("status")))
    )


def line_value(line: Column, term_pos: Column) -> Column:
    """Return a parsed line's value for one term, or null if the cell is missing or not numeric."""
    return decode_value(F.get(line["cells"], term_pos))


def export_values(exports: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode parsed exports to long format: `passthrough_cols`, line_no, term_pos, term, obs_date, index_value."""
    return (
        exports.filter("fault IS NULL")
        .select(
            *passthrough_cols, "terms", F.explode_outer("dated_lines").alias("line")
        )
        .select(
            *passthrough_cols,
            "line",
            F.posexplode_outer("terms").alias("term_pos", "term"),
        )
        .select(
            *passthrough_cols,
            "line.line_no",
            "term_pos",
            "term",
            "line.obs_date",
            line_value(F.col("line"), F.col("term_pos")).alias("index_value"),
        )
    )


def unreadable_files(exports: DataFrame) -> DataFrame:
    """Return the parsed exports that yield no values, with the failure reason and raw text."""
    unreadable = exports.filter("fault IS NOT NULL")
    return unreadable.select(
        "file_id", *BUNDLE_FILE_KEY, F.col("fault").alias("reason"), "csv_text"
    )


def _parse_header(text: Column) -> Column:
    """Return (header_no, header, date_no) with 1-based positions, or null if there is no header."""
    date_header_pattern = rf"(?iU)\A\s*(?:{'|'.join(DATE_HEADERS)})\s*\z"

    def build_header_struct(line_no: Column, cells: Column) -> Column:
        date_no = F.array_position(
            F.transform(cells, lambda cell: cell.rlike(date_header_pattern)), True
        )
        return F.struct(
            line_no.alias("header_no"),
            cells.alias("header"),
            date_no.cast("int").alias("date_no"),
        )

    lines = F.split(F.regexp_extract(text, _HEADER_CANDIDATES, 0), _LINE_BREAK)
    candidates = F.transform(
        lines,
        lambda line, i: let(
            split_cells(line), lambda cells: build_header_struct(i + 1, cells)
        ),
    )
    return F.get(F.filter(candidates, lambda candidate: candidate["date_no"] > 0), 0)


def _parse_body_lines(text: Column) -> Column:
    def build_line_struct(line_no: Column, cells: Column) -> Column:
        return let(
            strip(F.get(cells, F.col("date_no") - 1)),
            lambda date_text: F.struct(
                line_no.alias("line_no"),
                date_text.alias("date_text"),
                parse_locale_date(date_text, is_month_first(F.col("hl"))).alias(
                    "obs_date"
                ),
                _drop_date_cell(cells).alias("cells"),
            ),
        )

    def parse_line(line: Column, i: Column) -> Column:
        is_body = (i >= F.col("header_no")) & ~is_blank(line)
        return F.when(
            is_body,
            let(split_cells(line), lambda cells: build_line_struct(i + 1, cells)),
        )

    return F.array_compact(F.transform(F.split(text, _LINE_BREAK), parse_line))


def _drop_date_cell(cells: Column) -> Column:
    return F.filter(cells, lambda _, i: i != F.col("date_no") - 1)
