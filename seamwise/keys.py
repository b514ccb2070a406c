"""The columns that identify the things this library works on."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One comparison of a few terms over one range. Its exports share scales; datasets never do.
DATASET_KEY = ["dataset_id"]

# One planned window of a dataset, downloaded as one export.
CHUNK_KEY = ["dataset_id", "chunk_idx"]

# One term of one dataset. The calendar bounds its size, so it is the unit that tasks work on.
SERIES_KEY = ["dataset_id", "term"]

# The place where a download was saved. A later download to it replaces the earlier one.
BUNDLE_FILE_KEY = ["bundle_id", "file_path"]


def is_key_not_null(key: list[str]) -> Column:
    """Whether no part of the key is null.

    Joins infer this filter anyway, but each for its own keys. Stating it once at the source keeps the
    branches of a plan identical, so that they share one scan and one shuffle.
    """
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key))
