"""Exact similarity self-join of documents on the Jaccard index of their word shingles.

1. Documents with identical shingle sets are deduplicated, with the first as the representative.
2. A prefix filter (`shingle_hubs`) selects candidate sets and assigns each a few hubs. Matching sets share a hub.
3. Sets are grouped by their most frequent hub. In a group too large for one block, the sets near its core all match
   each other (`cliques`), so their links are counted without pairwise comparison.
4. A group's clique and its remaining sets are indexed separately, in blocks of bounded size. Each set also probes
   the earlier blocks it shares a hub with, except those of its own clique, and a block's probes are split into
   batches of bounded size (`wave`). Every remaining candidate pair is therefore compared exactly once, and a skewed
   group is spread over many tasks.
5. `divide_skip` finds the links within each cell, i.e. each (block, wave) partition. A cell emits a link count per
   set and a spanning forest, never the matching pairs.
6. Connected components merges the forests and the cliques.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamwise.functions.membership import bloom_might_contain
from seamwise.llm.arrays import make_struct_array
from seamwise.llm.cliques import build_clique_edges, filter_near_core, find_cores
from seamwise.llm.divide_skip import InvertedLists
from seamwise.llm.shingle_hubs import SHINGLES_PER_TASK, find_hubs
from seamwise.llm.shingles import SET_KEY, SET_KEY_SCHEMA, JaccardSimilarity, set_keys
from seamwise.llm.words import Hashes
from seamwise.llm.workers import apply_in_slices, sanitize_text
from seamwise.operators.components import connected_components
from seamwise.operators.joins import join_skewed
from seamwise.scratch import materialize

SHINGLES_PER_BLOCK = 2**20
# Approximate cap on sets per block, since the cost of a block is quadratic in its number of sets.
SETS_PER_BLOCK = 512

_NODE_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"


def jaccard_components(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = SHINGLES_PER_BLOCK,
    task_shingles: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for every (doc_id, text) row.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash.
    `component_id` is the minimum doc_id in the connected component, and `n_links` counts the other rows that match
    this one directly, including exact duplicates. `block_shingles` and `task_shingles` bound the work per step and
    do not affect the result.

    Null, empty or blank text has no shingles and no links. A row with a null doc_id has no links and a null
    component. Rows that share a doc_id are each compared on their own text, and all are returned. Other columns
    are ignored, and empty input produces empty output.
    """
    components = _assign_components(
        documents, similarity, block_shingles, task_shingles
    )
    return components.select(
        "node.doc_id",
        "n_shingles",
        F.col("root.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row per `jaccard_components` component, the one with the minimum doc_id, preserving all columns.

    Rows without links are all kept, and nearly all of them bypass the shuffle.
    """
    components = _assign_components(
        documents, similarity, SHINGLES_PER_BLOCK, SHINGLES_PER_TASK
    )
    linked = materialize(
        components.filter("n_links > 0")
        .selectExpr("node", "node = root AS stays")
        .distinct()
    )
    rows = documents.select(_node_key().alias("node"), F.struct("*").alias("document"))
    maybe_linked = bloom_might_contain(
        F.col("node"), linked.select("node"), linked.count()
    )
    joined = rows.filter(maybe_linked).join(linked, "node", "left")
    outputs = [
        rows.filter(~maybe_linked),
        joined.filter("stays IS NULL"),
        joined.filter("stays").dropDuplicates(["node"]),
    ]
    unlinked, false_positives, representatives = (
        df.select("document.*") for df in outputs
    )
    return unlinked.union(false_positives).union(representatives)


def _node_key() -> Column:
    """Build the (doc_id, text_hash) key used to identify and order documents."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _assign_components(
    documents: DataFrame,
    similarity: JaccardSimilarity,
    block_shingles: int,
    task_shingles: int,
) -> DataFrame:
    """Return (node, n_shingles, root, n_links) for every input row."""
    rows = documents.select(
        _node_key().alias("node"), sanitize_text("text").alias("text")
    )
    key = apply_in_slices(
        rows.sparkSession,
        partial(_compute_set_keys, similarity=similarity),
        F.col("text"),
        SET_KEY_SCHEMA,
    )
    members = materialize(rows.withColumn("key", key).select("node", "key.*"))
    has_id = F.col("node.doc_id").isNotNull()
    is_eligible = has_id & (F.col("n_shingles") > 0)
    sets = (
        members.filter(is_eligible)
        .groupBy(*SET_KEY)
        .agg(F.min("node").alias("node"), F.count("*").alias("copies"))
    )

    n_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = materialize(
        sets.join(
            find_hubs(rows.filter(has_id), similarity, n_shingles, task_shingles),
            SET_KEY,
        )
    )
    block_assignments = _assign_blocks(
        materialize(_group_by_hub(candidates, block_shingles)), rows, similarity
    )
    cells = _lookup_set_texts(block_assignments, rows).join(
        _seat(block_assignments), "node"
    )

    def search_cell(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, similarity)

    schema = f"node {_NODE_TYPE}, other {_NODE_TYPE}, n_links BIGINT"
    cell_edges = cells.groupBy("block", "wave").applyInArrow(search_cell, schema)
    edges = materialize(
        cell_edges.unionByName(
            build_clique_edges(block_assignments.filter("NOT team.is_loose"))
        )
    )
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_near"))
    roots = connected_components(edges.select("node", "other"))
    set_components = sets.join(
        link_counts.join(roots, "node", "left"), "node", "left"
    ).select(
        *SET_KEY,
        F.lit(True).alias("takes_part"),
        F.coalesce("root", "node").alias("root"),
        (F.col("copies") - 1 + F.coalesce("n_near", F.lit(0))).alias("n_links"),
    )
    members = members.withColumn("takes_part", is_eligible)
    joined = join_skewed(members, set_components, [*SET_KEY, "takes_part"], "left")
    return joined.selectExpr(
        "node",
        "n_shingles",
        "coalesce(root, node) AS root",
        "coalesce(n_links, 0) AS n_links",
    )


def _lookup_set_texts(sets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return one row per node in `sets`, plus a few Bloom filter false positives that a join on `node` removes."""
    return rows.filter(
        bloom_might_contain(F.col("node"), sets.select("node"), sets.count())
    ).dropDuplicates(["node"])


def _group_by_hub(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Return (node, copies, hubs, load, group, n_parts, part), where `group` is the set's most frequent hub.

    This keeps near-duplicates in the same group even if some of them also have rare hubs.
    """
    node_hubs = candidates.select("node", F.explode("hubs").alias("hub"))
    top_hubs = (
        join_skewed(node_hubs, node_hubs.groupBy("hub").count(), ["hub"], "inner")
        .groupBy("node")
        .agg(F.max(F.struct("count", "hub"))["hub"].alias("group"))
    )
    load = (F.col("n_shingles") / block_shingles + 1 / SETS_PER_BLOCK).cast(
        "decimal(18, 9)"
    )
    return _split_by_load(
        candidates.select("node", "copies", "hubs", load.alias("load")).join(
            top_hubs, "node"
        ),
        "group",
        "part",
    )


def _assign_blocks(
    groups: DataFrame, rows: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Add each set's `team` (its group's clique or non-clique subgroup) and `block`. Cliques sort first."""
    subgroup = F.struct("is_loose", "group")
    large_groups = groups.filter("n_parts > 1")
    if large_groups.isEmpty():
        subgroups = groups.withColumn("is_loose", F.lit(True)).withColumn(
            "team", subgroup
        )
    else:
        sample_texts, texts = (
            _lookup_set_texts(sets, rows).join(sets.select("node", "group"), "node")
            for sets in (large_groups.filter("part = 0"), large_groups)
        )
        near_core = filter_near_core(
            texts, find_cores(sample_texts, similarity), similarity
        ).withColumn("is_loose", F.lit(False))
        flagged = (
            groups.drop("n_parts", "part")
            .join(near_core, "node", "left")
            .fillna({"is_loose": True})
        )
        subgroups = materialize(
            _split_by_load(
                materialize(flagged.withColumn("team", subgroup)), "team", "part"
            )
        )
    return subgroups.select(
        "node",
        "copies",
        "hubs",
        "load",
        "group",
        "team",
        F.struct("team", "part").alias("block"),
    )


def _find_candidate_blocks(homes: DataFrame) -> DataFrame:
    """Return (block, node, copies, load) for each set and every earlier block outside its clique that shares a hub.

    Subgroups (`team`) are looked up first, so a clique's members are never joined to its own blocks.
    """
    node_hubs = homes.withColumn("hub", F.explode("hubs"))
    probes = node_hubs.withColumnsRenamed({"team": "own_team", "block": "home"})
    probe_subgroups = join_skewed(
        probes, node_hubs.select("hub", "team").distinct(), ["hub"], "inner"
    )
    candidates = probe_subgroups.filter(
        "team < own_team OR (team = own_team AND team.is_loose AND home.part > 0)"
    )
    return (
        join_skewed(
            candidates,
            node_hubs.select("hub", "team", "block").distinct(),
            ["hub", "team"],
            "inner",
        )
        .filter("block < home")
        .select("block", "node", "copies", "load")
        .distinct()
    )


def _seat(homes: DataFrame) -> DataFrame:
    """Return (block, wave, node, copies, is_indexed), assigning each candidate to cells as an indexed set or probe."""
    # Wave 0 is reserved for a block's self-join, which cliques don't need.
    probes = materialize(
        _split_by_load(_find_candidate_blocks(homes), "block", "wave").withColumn(
            "wave", F.col("wave") + 1
        )
    )
    build_side = join_skewed(
        homes, probes.select("block", "wave").distinct(), ["block"], "inner"
    )
    columns = "block", "wave", "node", "copies"
    indexed = (
        homes.filter("team.is_loose")
        .withColumn("wave", F.lit(0))
        .select(*columns)
        .union(build_side.select(*columns))
    )
    return indexed.withColumn("is_indexed", F.lit(True)).union(
        probes.select(*columns, F.lit(False))
    )


def _split_by_load(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add a salt column `name` that splits each key into `n_parts` buckets, each with a total `load` up to about 1."""
    bucket_counts = rows.groupBy(key).agg(
        F.ceil(F.sum("load")).cast("bigint").alias("n_parts")
    )
    salt = F.pmod(F.xxhash64("node", F.lit(name)), F.col("n_parts"))
    return join_skewed(rows, bucket_counts, [key], "inner").withColumn(name, salt)


def _compute_set_keys(texts: pa.Array, similarity: JaccardSimilarity) -> pa.Array:
    return make_struct_array(
        **dict(zip(SET_KEY, set_keys(similarity.shingle_sets(texts)).T.copy()))
    )


def _search_cell(cell: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """For each set with a link in this cell, return its local component's minimum node and its matching row count."""
    cell = cell.sort_by([("is_indexed", "descending")]).combine_chunks()
    sets = similarity.shingle_sets(cell["text"].chunk(0))
    n_indexed = int(cell["is_indexed"].to_numpy().sum())
    index = InvertedLists(
        Hashes(sets.values[: sets.offsets[n_indexed]], sets.offsets[: n_indexed + 1]),
        similarity,
    )

    doc_ids, text_hashes = (field.to_numpy() for field in cell["node"].flatten())
    nodes = make_struct_array(doc_id=doc_ids, text_hash=text_hashes)
    copies = cell["copies"].to_numpy()
    sort_order = np.lexsort((text_hashes, doc_ids))
    root_rank = np.argsort(sort_order)
    n_links = np.zeros(len(cell), np.int64)
    for query in range(n_indexed if cell["wave"][0].as_py() else 1, len(cell)):
        if len(matches := index.search(sets.of(query), min(query, n_indexed))):
            n_links[matches] += copies[query]
            n_links[query] += copies[matches].sum()
            merge_mask = np.zeros(len(cell), bool)
            merge_mask[root_rank[matches]] = merge_mask[root_rank[query]] = True
            root_rank[merge_mask[root_rank]] = merge_mask.argmax()
    return pa.table(
        {"node": nodes, "other": nodes.take(sort_order[root_rank]), "n_links": n_links}
    ).filter(n_links > 0)
