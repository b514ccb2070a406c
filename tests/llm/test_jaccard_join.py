from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seamwise.llm import divide_skip, jaccard_join
from seamwise.llm.jaccard_join import drop_near_duplicates, jaccard_components
from seamwise.llm.shingle_hubs import find_hubs
from seamwise.llm.shingles import JaccardSimilarity
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_prose, table, words


def shingles(text: str | None, n: int = 5) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + n]) for i in range(max(1, len(tokens) - n + 1))}
        if tokens
        else set()
    )


def build_adjacency_lists(sets: list[set], threshold_pct: int = 75) -> list[list[int]]:
    postings = defaultdict(list)
    for set_id, shingle_set in enumerate(sets):
        for shingle in shingle_set:
            postings[shingle].append(set_id)
    overlaps = [
        Counter(other_id for shingle in shingle_set for other_id in postings[shingle])
        for shingle_set in sets
    ]

    def is_similar(a: int, b: int) -> bool:
        return a != b and 100 * overlaps[a][b] >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlaps[a][b]
        )

    return [
        sorted(b for b in candidates if is_similar(a, b))
        for a, candidates in enumerate(overlaps)
    ]


def brute_force_clusters(records: list[tuple]) -> list[tuple]:
    sets = [shingles(text) for _, text in records]
    adjacency = build_adjacency_lists(
        [set() if doc_id is None else s for (doc_id, _), s in zip(records, sets)]
    )
    labels, previous = [doc_id for doc_id, _ in records], None
    while labels != previous:
        previous, labels = labels, [
            min([label, *(labels[i] for i in neighbors)])
            for label, neighbors in zip(labels, adjacency)
        ]
    return sorted(
        zip(
            (doc_id for doc_id, _ in records),
            map(len, sets),
            labels,
            map(len, adjacency),
        ),
        key=str,
    )


def apply_random_edits(rng: Random, original: list[str], n_edits: int) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
    return edited


@pytest.mark.parametrize(
    "n_words, percent", [(1, 30), (1, 75), (2, 50), (5, 75), (1, 100)]
)
def test_divide_skip_matches_brute_force(n_words, percent, monkeypatch):
    monkeypatch.setattr(divide_skip, "PAGE_SETS", 8)
    rng = Random(11)
    originals = [words(rng, size) for size in (20, 40, 40, 90, 150)]
    texts = [
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randrange(8)))
        for _ in range(200)
    ]
    similarity = JaccardSimilarity(n_words, percent)
    sets = similarity.shingle_sets(pa.array(texts))
    index = divide_skip.InvertedLists(sets, similarity)
    for query_id, expected in enumerate(
        build_adjacency_lists([shingles(text, n_words) for text in texts], percent)
    ):
        assert index.search(sets.of(query_id), query_id).tolist() == [
            i for i in expected if i < query_id
        ]


def test_components_and_link_counts_match_brute_force_when_split_into_many_cells(spark):
    rng = Random(12)
    original, passage, revision, long_text = (
        words(rng, n) for n in (90, 60, 100, 6000)
    )
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randrange(6)))
        for _ in range(150)
    ]
    texts += [" ".join(passage + words(rng, rng.randrange(40))) for _ in range(60)]
    texts += [
        " ".join(revision := apply_random_edits(rng, revision, 2)) for _ in range(25)
    ]
    texts += [random_prose(rng, 50) for _ in range(50)] + [
        " ".join(original).replace("a", "A").replace(" ", "\n")
    ] * 40
    texts += [
        " ".join(long_text),
        " ".join(apply_random_edits(rng, long_text, 90)),
        "one two",
        "One  two",
        "one two three",
    ]
    # Boundary cases: the first pair's Jaccard similarity (3/4) just meets the threshold; the second's (2/3) does not.
    texts += [
        "p q r s t u v",
        "p q r s t u v w",
        "k l m n o p",
        "k l m n o p z",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    records = list(zip(rng.sample(range(-100, 1000), len(texts)), texts))
    records += [records[0], (records[1][0], texts[170]), (None, texts[0])]
    documents_df = table(spark, records, n_partitions=3).withColumn(
        "node", F.lit("mine")
    )
    components_df = jaccard_components(
        documents_df, block_shingles=3000, task_shingles=5000
    )
    assert sorted(rows(components_df), key=str) == brute_force_clusters(records)


def make_near_duplicates(original: list[str], n: int) -> list[str]:
    """Return `n` variants with one word replaced. Each pair shares a replacement and therefore has its own hub."""

    def make_variant(i: int) -> str:
        pos = i // 2 % len(original)
        return " ".join(
            [*original[:pos], f"w{i // 2}", *original[pos + 1 :], *["more"] * (i % 2)]
        )

    return [make_variant(i) for i in range(n)]


@pytest.fixture
def seat_counts(monkeypatch) -> list[int]:
    """Record the number of text-to-cell assignments made by each join."""
    counts, original_seat = [], jaccard_join._seat

    def count_assignments(*args):
        assignments_df = original_seat(*args)
        counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(jaccard_join, "_seat", count_assignments)
    return counts


def test_large_near_duplicate_cluster_is_exact_without_all_pairs_comparison(
    spark, seat_counts
):
    rng = Random(15)
    original = words(rng, 120)
    texts = make_near_duplicates(original, 240) + [
        " ".join(apply_random_edits(rng, original, n)) for n in (2, 2, 3, 3, 3, 4, 4, 6)
    ]
    records = list(enumerate(texts + texts[:3] + texts[-3:]))
    components_df = jaccard_components(table(spark, records), block_shingles=3000)
    assert sorted(rows(components_df), key=str) == brute_force_clusters(records)
    assert seat_counts[0] < 3 * len(texts)


def test_pipeline_deduplicates_large_cluster_without_similarity_search(
    spark, seat_counts
):
    texts = make_near_duplicates(words(Random(16), 120), 1200)
    assert rows(
        corpus_pipeline.deduplicate(spark, table(spark, enumerate(texts)), "")
    ) == [(0, texts[0])]
    assert seat_counts == [0]


def test_documents_sharing_only_boilerplate_are_not_candidates(spark):
    rng = Random(13)
    boilerplate = random_prose(rng, 30)
    duplicate = random_prose(rng, 100)
    texts = [f"{boilerplate} {random_prose(rng, 60)}" for _ in range(100)] + [
        duplicate,
        f"{duplicate} more",
    ]
    hubs_df = find_hubs(
        table(spark, enumerate(texts + texts[:5])),
        JaccardSimilarity(),
        10_000,
        task_shingles=2000,
    )
    (size_a, hubs_a), (size_b, hubs_b) = rows(hubs_df, "n_shingles", "hubs")
    assert (size_a, size_b) == (96, 97) and hubs_a == hubs_b


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = random_prose(Random(14), 80)
    expected = [
        (None, text, "a"),
        (1, None, "b"),
        (1, None, "b"),
        (2, text, "c"),
        (7, "alone", "d"),
    ]
    duplicates = [(2, text, "c"), (3, text, "e"), (5, f"{text} more", "f")]
    documents_df = table(
        spark, duplicates + expected, "doc_id BIGINT, text STRING, stays STRING"
    )
    assert rows(drop_near_duplicates(documents_df)) == expected
