"""Parsing and quoting for CSV lines with an unknown number of fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a field's quoted prefix. Possessive quantifiers avoid expensive backtracking on long fields.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"?'
_CELL_AFTER_COMMA = rf",((?:{_QUOTED})?[^,]*+)"


def split_cells(line: Column) -> Column:
    """Split a CSV line into fields, unquoting any that are double-quoted."""
    quoted_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CELL_AFTER_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def quote_cell(text: Column) -> Column:
    """Format `text` as a CSV field, quoting it only if it contains a comma or a double quote."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"]'), quoted).otherwise(text)


def _unquote(cell: Column) -> Column:
    content, suffix = (
        F.regexp_extract(cell, rf"(?s)\A{_QUOTED}(.*)", group) for group in (1, 2)
    )
    return F.when(
        cell.startswith('"'),
        F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(cell)
