"""Upserts and deletes on plain Parquet, for tables that are updated incrementally across runs.

    folder/parts/<name>/rows     rows written by one commit
    folder/parts/<name>/keys     keys upserted or deleted by that commit
    folder/commits/<number>.json the table's active parts, oldest first, and the writer's progress

The cost of a write is proportional to the rows it replaces. Writes are atomic: they become visible only
once their commit file exists, so an interruption leaves either the old or the new version. Files are never
modified or deleted, so a DataFrame from `read` remains a valid snapshot; `unused_parts` lists what a
retention policy may delete. Concurrent writers are not supported.
"""

import json
import logging
import uuid
from bisect import bisect_left
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamwise.filesystem import HadoopPath, join_path
from seamwise.functions.membership import bloom_might_contain
from seamwise.operators.joins import join_skewed
from seamwise.sinks.tables import write_tables
from seamwise.tasks import spread

# Each row stores a hash bucket of its leading key column, so lookups can skip entire row groups.
NUM_BUCKETS = 16384

# Once a table has this many parts, the next write compacts the newer ones into its own part.
MAX_PARTS = 8

_log = logging.getLogger(__name__)


class KeyedTable:
    """A Parquet table that supports upserts and deletes by key. A key may have any number of rows.

    A `clustered` table adds a shuffle to every write in exchange for much faster key lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: list[str],
        schema: str,
        clustered: bool = False,
    ):
        self._spark = spark
        self._folder = folder
        self._key = key
        self._clustered = clustered
        self._empty = spark.createDataFrame([], f"{schema}, key_bucket INT").limit(0)

    @property
    def progress(self) -> Any:
        """The input progress recorded by the latest commit, or None if there are no commits."""
        return self._last_commit()["progress"]

    def is_new(self) -> bool:
        return not self._last_commit()["parts"]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by `keys`, which holds the key columns or a prefix of them."""
        parts = self._last_commit()["parts"]
        rows = self._merge(parts)
        if keys is not None and parts:
            rows = join_skewed(
                rows.filter(self._may_match(keys)), keys, keys.columns, "left_semi"
            )
        return rows.select(*self._empty.columns).drop("key_bucket")

    def replace(
        self, keys: DataFrame, rows: DataFrame, progress: Any = None, n_values: int = 0
    ) -> None:
        """Replace all rows matching `keys` with `rows` and record `progress`. `keys` must cover every key in `rows`.

        `n_values` estimates the number of values in `rows`. It sizes the clustering tasks, except during compaction.
        """
        last_commit = self._last_commit()
        compaction_start = _find_compaction_start(
            [part["bytes"] for part in last_commit["parts"]]
        )
        retained_parts = last_commit["parts"][:compaction_start]
        parts_to_compact = last_commit["parts"][compaction_start:]
        keys = keys.select(*self._key)
        rows = rows.withColumn("key_bucket", self._bucket()).to(self._empty.schema)
        if parts_to_compact:
            rows = rows.unionByName(
                join_skewed(self._merge(parts_to_compact), keys, self._key, "left_anti")
            )
        if self._clustered:
            has_size_estimate = n_values and not parts_to_compact
            rows = (
                spread(rows, ["key_bucket"], n_values)
                if has_size_estimate
                else rows.hint("rebalance", "key_bucket")
            )
            rows = rows.sortWithinPartitions("key_bucket", *self._key)
        tables = {"rows": rows}
        if retained_parts:
            all_keys = reduce(
                DataFrame.unionByName,
                [self._keys_of(part) for part in parts_to_compact],
                keys,
            )
            tables["keys"] = all_keys.distinct()
        part_name = uuid.uuid4().hex
        write_tables(self._part_folder(part_name), **tables)
        part = {
            "name": part_name,
            "bytes": HadoopPath(self._spark, self._part_folder(part_name)).size(),
        }
        number = last_commit["number"] + 1
        new_commit = {
            "number": number,
            "parts": [*retained_parts, part],
            "progress": progress,
        }
        self._commit_file(number).create_text(json.dumps(new_commit))
        _log.info(
            "Committed change %d of %s (%d bytes)", number, self._folder, part["bytes"]
        )

    def unused_parts(self) -> list[str]:
        """List part folders not referenced by the latest commit, left by compaction or interrupted writes."""
        active_names = {part["name"] for part in self._last_commit()["parts"]}
        existing_names = HadoopPath(
            self._spark, join_path(self._folder, "parts")
        ).child_names()
        return [
            self._part_folder(name)
            for name in existing_names
            if name not in active_names
        ]

    def _merge(self, parts: list[dict]) -> DataFrame:
        """Merge consecutive parts, dropping rows whose key was upserted or deleted by a later part."""
        if len(parts) < 2:
            return self._rows_of(parts[0]) if parts else self._empty
        rows = [
            self._rows_of(part).withColumn("part_no", F.lit(i))
            for i, part in enumerate(parts)
        ]
        keys = [
            self._keys_of(part).withColumn("part_no", F.lit(i))
            for i, part in enumerate(parts)
            if i
        ]
        latest = (
            reduce(DataFrame.unionByName, keys)
            .groupBy(*self._key)
            .agg(F.max("part_no").alias("latest_no"))
        )
        return (
            join_skewed(reduce(DataFrame.unionByName, rows), latest, self._key, "left")
            .filter("latest_no IS NULL OR part_no = latest_no")
            .drop("part_no", "latest_no")
        )

    def _may_match(self, keys: DataFrame) -> Column:
        """Build a scan predicate for `keys`. Collects at most `NUM_BUCKETS` bucket counts to the driver.

        Bucket pruning skips row groups for small key sets. The Bloom filter reduces shuffle volume for large ones.
        """
        leading_keys = keys.select(self._leading_key().alias(self._key[0]))
        bucket_counts = dict(leading_keys.groupBy(self._bucket()).count().collect())
        if not bucket_counts:
            return F.lit(False)
        in_buckets = F.expr(f"key_bucket IN ({', '.join(map(str, bucket_counts))})")
        return in_buckets & bloom_might_contain(
            self._leading_key(), leading_keys, sum(bucket_counts.values())
        )

    def _leading_key(self) -> Column:
        key_field = self._empty.schema[self._key[0]]
        return F.col(key_field.name).cast(key_field.dataType)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._leading_key()), F.lit(NUM_BUCKETS)).cast("int")

    def _rows_of(self, part: dict) -> DataFrame:
        return self._spark.read.schema(self._empty.schema).parquet(
            self._part_folder(part["name"], "rows")
        )

    def _keys_of(self, part: dict) -> DataFrame:
        schema = self._empty.select(*self._key).schema
        return self._spark.read.schema(schema).parquet(
            self._part_folder(part["name"], "keys")
        )

    def _part_folder(self, *names: str) -> str:
        return join_path(self._folder, "parts", *names)

    def _commit_file(self, number: int) -> HadoopPath:
        return HadoopPath(
            self._spark, join_path(self._folder, "commits", f"{number:012d}.json")
        )

    def _last_commit(self) -> dict:
        """Load the latest commit. Numbers are contiguous from 1, so binary search avoids a directory listing."""

        def is_missing(number: int) -> bool:
            return not self._commit_file(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        last = bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            json.loads(self._commit_file(last).read_text())
            if last
            else {"number": 0, "parts": [], "progress": None}
        )


def _find_compaction_start(sizes: list[int]) -> int:
    """Start compaction at the oldest part no larger than all newer ones combined, so large parts are rarely rewritten."""
    if len(sizes) < MAX_PARTS:
        return len(sizes)
    return next(
        (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
        len(sizes) - 1,
    )
