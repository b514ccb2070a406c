"""Render provenance records as Markdown sidecar files for the data they describe."""

from collections.abc import Callable
from operator import itemgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

from seamwise.functions.text import is_null_or_empty

NOT_RECORDED = "not recorded"


def file_markdown() -> Column:
    """Render a `file_provenance` record as Markdown. The record must also have `hl` (locale) and `columns`."""
    metadata = _render_key_values(
        {
            "File id": F.col("file_id"),
            "Address": F.col("source_url"),
            "Locale": F.col("hl"),
            "Downloaded on": F.col("download_date"),
            "Fetched by": F.col("fetch_method"),
            "Name when downloaded": F.col("original_name"),
            "Terms": F.col("terms"),
            "Place": F.col("geography"),
            "Range": F.concat_ws(" to ", "first_date", "last_date"),
            "Dated lines": F.col("n_dated"),
            "Resolution": F.col("resolution"),
            "Units": F.lit(
                "index, with one peak of 100 shared by the terms of this file"
            ),
            "Processing": F.lit("none"),
        }
    )
    return _render_document(
        F.col("file_path"), {"Download": metadata, "Columns": _render_columns_table()}
    )


def bundle_markdown() -> Column:
    """Render a `bundle_provenance` record as Markdown."""
    metadata = {
        "Address": F.col("source_url"),
        "Downloaded on": F.col("download_date"),
        "Fetched by": F.col("fetch_method"),
        "Reference": F.col("reference_path"),
        "Terms": F.array_join("terms", ", "),
        "Place": F.col("geography"),
        "Range": F.concat_ws(" to ", "series_first", "series_last"),
        "Dates": F.col("n_dates"),
        "Resolution": F.lit("daily"),
        "Units": F.lit(
            "the index of the reference, not clipped to 100, in one column per term"
        ),
    }
    sections = {
        "Series": _render_key_values(metadata),
        "Columns": _render_columns_table(
            Formula=lambda column: _display_value(column["formula"], "none")
        ),
        "Processing": _render_bullets(F.col("processing")),
        "Chunks": _table(
            F.col("chunks"),
            {
                "Chunk": lambda chunk: chunk["chunk_idx"],
                "First date": lambda chunk: chunk["chunk_first"],
                "Last date": lambda chunk: chunk["chunk_last"],
                "File": lambda chunk: chunk["file_path"],
                "Name when downloaded": lambda chunk: chunk["original_name"],
            },
        ),
        "Stitching": _table(
            F.map_entries("stitching"),
            {
                "Term": lambda entry: entry["key"],
                "Median ratio": lambda entry: entry["value"]["median_ratio"],
                "Ratio spread": lambda entry: entry["value"]["std_ratio"],
                "Joins": lambda entry: entry["value"]["n_joins"],
            },
        ),
        "Calibration": _table(
            F.map_entries("calibration"),
            {
                "Term": lambda entry: entry["key"],
                "Scalar": lambda entry: entry["value"]["scalar"],
                "Weekly correlation": lambda entry: _display_value(
                    entry["value"]["daily_weekly_corr"], "undefined"
                ),
            },
        ),
        "Exogeneity": F.col("exogeneity_note"),
        "History": _render_bullets(F.col("history")),
    }
    return _render_document(F.concat_ws(" ", F.lit("bundle"), "bundle_id"), sections)


def _render_columns_table(**extra_columns: Callable[[Column], Column]) -> Column:
    fields = {"Column": "column_name", "Meaning": "meaning", "Units": "units"}
    return _table(
        F.col("columns"),
        {heading: itemgetter(field) for heading, field in fields.items()}
        | extra_columns,
    )


def _render_document(subject: Column, sections: dict[str, Column]) -> Column:
    parts = [
        F.concat(F.lit(f"\n## {heading}\n\n"), _display_value(body), F.lit("\n"))
        for heading, body in sections.items()
    ]
    return F.concat(
        F.lit("# Provenance of "), _to_single_line(subject), F.lit("\n"), *parts
    ).alias("markdown")


def _render_key_values(fields: dict[str, Column]) -> Column:
    return F.concat_ws(
        "\n",
        *[
            F.concat(F.lit(f"- {label}: "), _to_single_line(value))
            for label, value in fields.items()
        ],
    )


def _render_bullets(items: Column) -> Column:
    return F.array_join(
        F.transform(
            F.array_compact(items),
            lambda item: F.concat(F.lit("- "), _to_single_line(item)),
        ),
        "\n",
    )


def _table(items: Column, columns: dict[str, Callable[[Column], Column]]) -> Column:
    def render_row(item: Column) -> Column:
        cells = [
            F.replace(_to_single_line(getter(item)), F.lit("|"), F.lit(r"\|"))
            for getter in columns.values()
        ]
        return F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))

    header = f"| {' | '.join(columns)} |\n|{'---|' * len(columns)}"
    return F.concat_ws("\n", F.lit(header), F.transform(items, render_row))


def _to_single_line(value: Column) -> Column:
    return F.translate(_display_value(value), "\n\r", " ")


def _display_value(value: Column, default: str = NOT_RECORDED) -> Column:
    text = value.cast("string")
    return F.when(is_null_or_empty(text), default).otherwise(text)
