"""Candidate generation for the Jaccard similarity join, using an exact prefix filter over the whole corpus.

With shingles ordered by ascending frequency, two sets that share T shingles must share one within their prefixes,
the first size - T + 1 shingles of each (Chaudhuri et al., ICDE 2006). Most documents have a prefix that occurs
nowhere else, so they have no matches. For the rest, each prefix shingle is replaced by its hub, a blocking key that
identifies one of the sets containing it. Matching sets share a hub, and a group of near duplicates has only a few.

Shingles are shuffled once, in packed arrays, and none of the three stages materializes a long posting list:

1. Each chunk of documents emits its distinct shingles, with local counts, to their hash buckets. Postings for
   shingles that repeat within the chunk go into a local index, which is routed back only to that chunk.
2. Each bucket sums the local counts and returns global counts to the chunks for shingles found in multiple sets.
3. Each chunk joins its local index with the global counts and computes the prefixes.

Shingles are identified only by their bucket and 32 more hash bits. A collision inflates a shingle's frequency
equally for all sets, so it can add a false positive candidate but never causes a false negative.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamwise.llm.arrays import (
    GOLDEN_RATIO,
    gather_indices,
    mix64,
    pack_bytes,
    pack_lists,
    run_offsets,
    unpack_bytes,
)
from seamwise.llm.shingles import SET_KEY, SET_KEY_SCHEMA, JaccardSimilarity, set_keys
from seamwise.llm.workers import SLICE_SIZE, row_slices, ship_package_to_executors

SHINGLES_PER_TASK = 2**20

# Three row types share one schema. A holder is the 16-bit, chunk-local ID of a set that contains the shingle.
#
#                 bucket      holders                         counts               extra
#   local count   bucket ID   first holder in chunk           sets in chunk
#   global count  bucket ID   first holder in chunk           sets in all chunks   hubs
#   local index   negative    holders of repeated shingles    shingle buckets      the chunk's set keys
_PACKED_DTYPES = {"shingles": np.uint32, "holders": np.uint16, "counts": np.uint32}
_MANY_SETS = 2**15
_SCHEMA = "bucket BIGINT, chunk BIGINT, shingles BINARY, holders BINARY, counts BINARY, extra BINARY"
_HASH_BITS = 32


def find_hubs(
    texts: DataFrame, similarity: JaccardSimilarity, n_shingles: int, task_shingles: int
) -> DataFrame:
    """Return `SET_KEY` and `hubs` for each candidate set, given a `text` column with `n_shingles` shingles in total.

    Each chunk and each bucket contains about `task_shingles` shingles.
    """
    ship_package_to_executors(texts.sparkSession)
    n_buckets = 1 + n_shingles // task_shingles
    emit_counts = partial(
        _emit_shingle_counts,
        similarity=similarity,
        n_buckets=n_buckets,
        task_shingles=task_shingles,
    )

    def compute_prefixes(rows: pa.Table) -> pa.Table:
        return _apply_prefix_filter(rows, similarity)

    # Sorting colocates duplicates in one chunk and keeps chunk boundaries deterministic across task retries.
    local_counts = (
        texts.select("text")
        .sortWithinPartitions(F.xxhash64("text"))
        .mapInArrow(emit_counts, _SCHEMA)
    )
    global_counts = local_counts.groupBy("bucket").applyInArrow(
        _aggregate_shingle_counts, _SCHEMA
    )
    prefix_schema = f"{SET_KEY_SCHEMA}, hubs ARRAY<BIGINT>, totals ARRAY<BIGINT>"
    prefixes = global_counts.groupBy("chunk").applyInArrow(
        compute_prefixes, prefix_schema
    )
    # A set duplicated across chunks yields the same row in each. Those duplicates alone don't make a shingle shared.
    shared_hubs = F.filter(
        "hubs", lambda _, i: F.col("totals")[i] > F.col("count")
    ).alias("hubs")
    return (
        prefixes.groupBy(*prefixes.columns)
        .count()
        .select(*SET_KEY, shared_hubs)
        .where(F.size("hubs") > 0)
    )


def _emit_shingle_counts(
    batches: Iterator[pa.RecordBatch],
    similarity: JaccardSimilarity,
    n_buckets: int,
    task_shingles: int,
) -> Iterator[pa.RecordBatch]:
    for chunk_idx, (keys, set_ids, shingles) in enumerate(
        _iter_chunks(batches, similarity, task_shingles)
    ):
        chunk = TaskContext.get().partitionId() << 32 | chunk_idx
        bucket = (shingles >> np.uint64(_HASH_BITS)) * np.uint64(
            n_buckets
        ) >> np.uint64(_HASH_BITS)
        shingle_ids = _make_shingle_ids(bucket, shingles.astype(np.uint32))
        sorted_ids = np.sort(shingle_ids)
        is_repeated = (
            pd.Series(shingle_ids)
            .isin(sorted_ids[1:][sorted_ids[1:] == sorted_ids[:-1]])
            .to_numpy()
        )

        local_index = {
            "shingles": shingles[is_repeated],
            "holders": set_ids[is_repeated],
            "counts": bucket[is_repeated],
        }
        local_index = {
            name: [values.astype(_PACKED_DTYPES[name]).tobytes()]
            for name, values in local_index.items()
        }
        yield _make_record_batch(
            bucket=[-1 - chunk], chunk=[chunk], extra=[keys.tobytes()], **local_index
        )

        repeated = (
            pd.Series(set_ids[is_repeated])
            .groupby(shingle_ids[is_repeated], sort=False)
            .agg(["min", "size"])
        )
        shingle_ids = np.concatenate(
            [shingle_ids[~is_repeated], repeated.index.to_numpy()]
        )
        holders = np.concatenate(
            [set_ids[~is_repeated], repeated["min"].astype(np.uint16)]
        )
        counts = np.concatenate(
            [
                np.ones(len(shingle_ids) - len(repeated), np.uint32),
                repeated["size"].astype(np.uint32),
            ]
        )
        bucket = (shingle_ids >> _HASH_BITS).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(bucket, kind="stable")
        offsets = run_offsets(bucket[order])
        packed = _pack(
            offsets,
            shingles=shingle_ids[order].astype(np.uint32),
            holders=holders[order],
            counts=counts[order],
        )
        yield _make_record_batch(
            bucket=bucket[order[offsets[:-1]]],
            chunk=np.full(len(offsets) - 1, chunk),
            **packed,
        )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity, task_shingles: int
) -> Iterator[tuple]:
    """Yield (distinct set keys, set ID of each shingle, shingles) for each chunk."""
    pending, seen, size = [], set(), 0
    for texts in (
        batch["text"].slice(start, _MANY_SETS)
        for batch in batches
        for start in range(0, len(batch), _MANY_SETS)
    ):
        for rows in row_slices(texts, min(SLICE_SIZE, task_shingles)):
            sets = similarity.shingle_sets(texts[rows])
            keys = set_keys(sets)
            new_sets = {
                key: row
                for row, key in enumerate(map(tuple, keys.tolist()))
                if key not in seen and key[-1]
            }
            new_rows = np.fromiter(new_sets.values(), np.int64)
            set_ids, indices = gather_indices(sets.offsets, new_rows)
            pending.append(
                (
                    keys[new_rows],
                    (set_ids + len(seen)).astype(np.uint16),
                    sets.values[indices],
                )
            )
            seen.update(new_sets)
            if (size := size + len(indices)) >= task_shingles or len(
                seen
            ) >= _MANY_SETS:
                chunk, pending, seen, size = (
                    tuple(map(np.concatenate, zip(*pending))),
                    [],
                    set(),
                    0,
                )
                yield chunk
    if size:
        yield tuple(map(np.concatenate, zip(*pending)))


def _aggregate_shingle_counts(rows: pa.Table) -> pa.Table:
    """Return the global count and hub of each shared shingle, per chunk. Local index rows pass through unchanged."""
    bucket = rows["bucket"][0].as_py()
    if bucket < 0:
        return rows
    (shingles, holders, counts), offsets = _unpack(rows)
    # Sorting shingles with their positions packed into the low bits is much faster than an argsort.
    sort_keys = np.sort(
        shingles.astype(np.uint64) << np.uint64(32)
        | np.arange(len(shingles), dtype=np.uint64)
    )
    order = sort_keys.astype(np.uint32)
    group_offsets = run_offsets(sort_keys >> np.uint64(32))
    group_ids, indices = gather_indices(
        group_offsets,
        np.flatnonzero(
            (np.diff(group_offsets) > 1) | (counts[order[group_offsets[:-1]]] > 1)
        ),
    )
    order = order[indices]
    group_starts = run_offsets(group_ids)[:-1]

    source_rows = np.searchsorted(offsets, order, "right") - 1
    labels = mix64(
        rows["chunk"].to_numpy()[source_rows].view(np.uint64) * GOLDEN_RATIO
        + holders[order]
    )
    hubs = np.minimum.reduceat(labels.view(np.int64), group_starts)
    totals = (
        np.add.reduceat(counts[order], group_starts, dtype=np.int64)
        .clip(max=2**32 - 1)
        .astype(np.uint32)
    )

    input_order = np.argsort(order)
    order = order[input_order]
    group_ids = group_ids[input_order]
    source_rows = source_rows[input_order]
    offsets = run_offsets(source_rows)
    packed = _pack(
        offsets,
        shingles=shingles[order],
        holders=holders[order],
        counts=totals[group_ids],
        extra=hubs[group_ids],
    )
    chunks = rows["chunk"].to_numpy()[source_rows[offsets[:-1]]]
    return pa.Table.from_batches(
        [
            _make_record_batch(
                bucket=np.full(len(chunks), bucket), chunk=chunks, **packed
            )
        ]
    )


def _apply_prefix_filter(rows: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    is_local_index = rows["bucket"].to_numpy() < 0
    local_index = rows.filter(is_local_index)
    global_counts = rows.filter(~is_local_index)
    keys = pd.DataFrame(
        _unpack_extra(local_index).reshape(-1, len(SET_KEY)), columns=SET_KEY
    )
    (repeated_shingles, repeated_holders, repeated_buckets), _ = _unpack(local_index)

    (shingles, first_holders, totals), offsets = _unpack(global_counts)
    shingle_ids = _make_shingle_ids(
        np.repeat(global_counts["bucket"].to_numpy(), np.diff(offsets)), shingles
    )
    repeated_idx = pd.Index(shingle_ids).get_indexer(
        _make_shingle_ids(repeated_buckets, repeated_shingles)
    )
    singleton_idx = np.delete(np.arange(len(shingle_ids)), repeated_idx)
    indices = np.concatenate([singleton_idx, repeated_idx])
    holders = np.concatenate([first_holders[singleton_idx], repeated_holders])
    postings = {
        "holder": holders.astype(np.int64),
        "total": totals[indices],
        "hub": _unpack_extra(global_counts)[indices],
    }

    # A prefix excludes a set's T - 1 most frequent shingles, so it is enough to count in descending frequency order.
    ranked = pd.DataFrame(postings).groupby(list(postings)).size()[::-1]
    cumulative = (
        ranked.groupby(level="holder")
        .cumsum()
        .reset_index(name="n_from_end")
        .join(keys, on="holder")
    )
    in_prefix = cumulative[
        cumulative["n_from_end"] >= similarity.least_overlap(cumulative["n_shingles"])
    ]
    pairs = in_prefix.groupby([*SET_KEY, "hub"], as_index=False)["total"].max()
    offsets = run_offsets(*(pairs[name].to_numpy() for name in SET_KEY))
    key_columns = {name: pairs[name].to_numpy()[offsets[:-1]] for name in SET_KEY}
    list_columns = {
        f"{name}s": pack_lists(pairs[name].to_numpy(np.int64), offsets)
        for name in ("hub", "total")
    }
    return pa.table(key_columns | list_columns)


def _make_shingle_ids(buckets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return buckets.astype(np.int64) << _HASH_BITS | shingles


def _pack(offsets: np.ndarray, **arrays: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: pack_bytes(array, offsets * array.itemsize, pa.large_binary())
        for name, array in arrays.items()
    }


def _unpack(rows: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each `_PACKED_DTYPES` column as a flat array, along with the row offsets."""
    unpacked = {
        name: unpack_bytes(rows[name].combine_chunks()) for name in _PACKED_DTYPES
    }
    arrays = [unpacked[name][0].view(dtype) for name, dtype in _PACKED_DTYPES.items()]
    return arrays, unpacked["shingles"][1] // arrays[0].itemsize


def _unpack_extra(rows: pa.Table) -> np.ndarray:
    return unpack_bytes(rows["extra"].combine_chunks())[0].view(np.int64)


def _make_record_batch(bucket, chunk, **payload) -> pa.RecordBatch:
    key_columns = {
        "bucket": pa.array(bucket).cast(pa.int64()),
        "chunk": pa.array(chunk, pa.int64()),
    }
    empty = [b""] * len(bucket)
    arrays = {
        name: pa.array(payload.get(name, empty), pa.binary())
        for name in [*_PACKED_DTYPES, "extra"]
    }
    return pa.record_batch(key_columns | arrays)
