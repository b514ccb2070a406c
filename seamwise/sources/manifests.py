"""Parsing of JSON manifests, which list a bundle's chunk files in stitching order.

A manifest is valid if it is a JSON array of objects that each specify a file by `filename`, falling back to
`path`. An entry's array position is its chunk index; its `index` key is not trusted. For duplicate keys,
the last value is used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamwise.functions.arrays import let, expand_struct
from seamwise.functions.dates import parse_iso
from seamwise.functions.paths import relativize_path

# Sentinel chunk index for a bundle's full-range reference export.
REFERENCE_IDX = -1

# Prepended to every JSON string before parsing. This distinguishes strings from numbers coerced to strings,
# and prevents manifest keys from colliding with internal keys.
_STRING_PREFIX = "s"
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_END_SENTINEL = '{"is_end":true}'
_ENTRY_KEYS = ("filename", "path", "start", "end", "url")
_ENTRY_TYPE = f"STRUCT<{', '.join(f'{_STRING_PREFIX}{key}: STRING' for key in _ENTRY_KEYS)}, is_end: BOOLEAN>"
_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}


def parse_manifests(bundles: DataFrame) -> DataFrame:
    """Add `entries`, an array of (file_path, start_date, end_date, url); null without a valid manifest."""
    entries = let(
        F.transform(
            _parse_json_array(
                F.col("manifest_json"), _ENTRY_TYPE, lambda last: last["is_end"]
            ),
            _parse_entry,
        ),
        lambda parsed: F.when(
            F.forall(parsed, lambda entry: entry["file_path"].isNotNull()), parsed
        ),
    )
    return bundles.select("*", expand_struct(F.struct(entries.alias("entries"))))


def manifest_entries(bundles: DataFrame) -> DataFrame:
    """Explode each valid manifest into one row per entry."""
    exploded = parse_manifests(bundles).select(
        "bundle_id", F.posexplode("entries").alias("chunk_idx", "entry")
    )
    return exploded.select("bundle_id", "chunk_idx", "entry.*")


def invalid_manifests(bundles: DataFrame) -> DataFrame:
    """Return the bundles whose manifest is invalid, with the failure reason and raw JSON."""
    is_array = _parse_json_array(
        F.col("manifest_json"), "STRING", lambda last: last == _END_SENTINEL
    ).isNotNull()
    reason = F.when(is_array, "entry_without_file").otherwise("not_a_json_array")
    invalid = parse_manifests(bundles).filter(
        "manifest_json IS NOT NULL AND entries IS NULL"
    )
    return invalid.select("bundle_id", reason.alias("reason"), "manifest_json")


def resolve_required_files(bundles: DataFrame) -> DataFrame:
    """Return `listed_files` with paths normalized for lookup.

    Bundles read from a table already use exact paths. Those with a `working_folder` may use any equivalent path.
    """
    required_files = listed_files(bundles)
    if "working_folder" not in bundles.columns:
        return required_files
    path = relativize_path(F.col("file_path"), F.col("working_folder"))
    return required_files.withColumn("file_path", path).drop("working_folder")


def listed_files(bundles: DataFrame) -> DataFrame:
    """List each bundle's manifest entries and its reference (as chunk `REFERENCE_IDX`).

    `working_folder` is kept if present. `n_entries` is the manifest length, or null without a valid manifest.
    """
    null_date = F.lit(None).cast("date")
    reference = _entry_struct(
        F.col("reference_path"), null_date, null_date, F.lit(None).cast("string")
    )
    all_entries = F.coalesce(F.array_prepend("entries", reference), F.array(reference))
    bundle_cols = [
        name for name in ("bundle_id", "working_folder") if name in bundles.columns
    ]
    return (
        parse_manifests(bundles)
        .select(
            *bundle_cols,
            F.array_size("entries").alias("n_entries"),
            F.posexplode(all_entries).alias("pos", "entry"),
        )
        .select(
            *bundle_cols,
            "n_entries",
            (F.col("pos") + REFERENCE_IDX).alias("chunk_idx"),
            "entry.*",
        )
    )


def _parse_json_array(
    text: Column, element_type: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse `text`, prefixing its strings. Return null unless it is exactly one JSON array of `element_type`.

    The JSON parser stops after the first value, so a sentinel is appended to verify that all input was consumed.
    """
    prefixed = F.regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_PREFIX}$1')
    wrapped = F.concat(F.lit("["), prefixed, F.lit(f",[{_END_SENTINEL}]]"))
    return let(
        F.from_json(wrapped, f"ARRAY<ARRAY<{element_type}>>", _JSON_PARSER_OPTIONS),
        lambda pair: F.when(
            (F.size(pair) == 2) & is_sentinel(F.get(F.get(pair, 1), 0)), pair[0]
        ),
    )


def _parse_entry(element: Column) -> Column:
    def get_string(key: str) -> Column:
        value = element[_STRING_PREFIX + key]
        return F.when(value.startswith(_STRING_PREFIX), F.substr(value, F.lit(2)))

    file_path = F.coalesce(get_string("filename"), get_string("path"))
    return _entry_struct(
        file_path,
        parse_iso(get_string("start")),
        parse_iso(get_string("end")),
        get_string("url"),
    )


def _entry_struct(file_path: Column, start: Column, end: Column, url: Column) -> Column:
    return F.struct(
        file_path.alias("file_path"),
        start.alias("start_date"),
        end.alias("end_date"),
        url.alias("url"),
    )
