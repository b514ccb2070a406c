"""File path normalization, so that equivalent paths compare equal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seamwise.functions.arrays import let


def resolve_path(path: Column, working_folder: Column) -> Column:
    """Return the absolute path with empty, `.` and `..` segments resolved. All other characters are literal."""

    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(0)))
        next_stack = F.when(segment == "..", parent).otherwise(
            F.array_append(stack, segment)
        )
        return F.when(segment.isin("", "."), stack).otherwise(next_stack)

    absolute = F.when(path.startswith("/"), path).otherwise(
        F.concat(working_folder, F.lit("/"), path)
    )
    segments = F.aggregate(
        F.split(absolute, "/"), F.array().cast("array<string>"), apply_segment
    )
    return F.concat(F.lit("/"), F.array_join(segments, "/"))


def relativize_path(path: Column, working_folder: Column) -> Column:
    """Return the resolved path relative to `working_folder` if it is under that folder, otherwise as absolute."""
    prefix = F.concat(working_folder, F.lit("/"))
    return let(
        resolve_path(path, working_folder),
        lambda p: F.when(
            p.startswith(prefix), F.substr(p, F.length(prefix) + 1)
        ).otherwise(p),
    )
