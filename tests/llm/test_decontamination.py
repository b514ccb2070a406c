from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest

from seamwise.llm.bm25 import K1, B, Bm25Index, inverse_document_frequency
from seamwise.llm.decontamination import drop_contaminated, find_leaks, split_items
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_prose, table

ITEMS_SCHEMA = "item_id BIGINT, question STRING, answer STRING"


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.6, 1.0])
def test_wand_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    entries = [
        (rng.zipf(1.3, rng.integers(1, 30)) % 300).astype(np.uint64) for _ in range(101)
    ]
    queries = [set(rng.zipf(1.3, 60) % 400) for _ in range(150)] + [
        set(entry) for entry in entries[:20]
    ]
    doc_freqs = pd.Series(Counter(word for entry in entries for word in set(entry)))
    idf = pd.Series(
        inverse_document_frequency(doc_freqs.to_numpy(), len(entries)),
        doc_freqs.index.astype(np.uint64),
    )
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = K1 * (1 - B + B * len(entry) / 15)
        weights = {
            word: idf[word] * tf * (K1 + 1) / (tf + length_norm)
            for word, tf in Counter(entry).items()
        }
        for query_id, query in enumerate(queries):
            normalized_score = sum(
                weight for word, weight in weights.items() if word in query
            ) / sum(weights.values())
            if normalized_score >= threshold:
                expected[query_id, entry_id] = normalized_score

    index = Bm25Index(entries, idf, 15)
    query_ids, words = np.array(
        [(i, word) for i, query in enumerate(queries) for word in query], np.int64
    ).T
    term_ids = index.term_ids(words.astype(np.uint64))
    hits = index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


@pytest.fixture(scope="module")
def planted(spark):
    rng = Random(2)
    items = [
        (item_id, random_prose(rng, 30), random_prose(rng, 6)) for item_id in range(30)
    ]
    items += [
        (30, random_prose(rng, 300), random_prose(rng, 20)),
        (31, random_prose(rng, 4), random_prose(rng, 40)),
    ]
    items += [
        (32, "what is 17 times 3", None),
        (33, "the", ""),
        (34, None, None),
        items[0],
    ]

    def pad_text(text: str, n_prefix_words: int = 100) -> str:
        return f"{random_prose(rng, n_prefix_words)} {text} {random_prose(rng, 100)}"

    def format_item(item_id: int) -> str:
        return f"{items[item_id][1]} {items[item_id][2]}"

    edited = format_item(3).split()
    edited[12] = "changed"
    cases = [
        (pad_text(format_item(0)), [(0, "question_and_answer")]),
        (
            pad_text(format_item(1).replace("a", "A").replace(" ", " -\n"), 30_000),
            [(1, "question_and_answer")],
        ),
        (pad_text(items[2][1]), [(2, "question")]),
        (pad_text(" ".join(edited)), [(3, "question_and_answer")]),
        (pad_text(" ".join(rng.sample(format_item(4).split(), 36))), []),
        (
            pad_text(f"{format_item(6)} {format_item(5)}"),
            [(5, "question_and_answer"), (6, "question_and_answer")],
        ),
        (pad_text(format_item(30)), [(30, "question_and_answer")]),
        (pad_text(items[31][2]), [(31, "answer")]),
        ("What is 17 times 3?", [(32, "question")]),
        *(
            (pad_text(format_item(7), offset), [(7, "question_and_answer")])
            for offset in range(0, 140, 7)
        ),
        *(
            (text, [])
            for text in [*EDGE_CASE_TEXTS, *(random_prose(rng, 500) for _ in range(20))]
        ),
    ]
    return (
        table(spark, enumerate(text for text, _ in cases)),
        table(spark, items, ITEMS_SCHEMA),
        [leaks for _, leaks in cases],
    )


def test_finds_leaks_regardless_of_position_or_index_sharding(planted):
    documents_df, items_df, expected = planted
    actual = rows(find_leaks(documents_df, items_df), "doc_id", "leaks")
    assert [
        [(leak.item_id, leak.verdict) for leak in leaks] for _, leaks in actual
    ] == expected
    assert tuple(actual[0][1][0])[2:] == (1.0, 1.0, 1.0)
    assert tuple(actual[8][1][0])[2:] == (1.0, 1.0, None)
    assert (
        rows(find_leaks(documents_df, items_df, index_words=800), "doc_id", "leaks")
        == actual
    )


def collect_leaks(spark, texts: list[str], items: list[tuple]) -> list[list]:
    leaks_df = find_leaks(
        table(spark, enumerate(texts)), table(spark, items, ITEMS_SCHEMA)
    )
    return [leaks for _, leaks in rows(leaks_df, "doc_id", "leaks")]


def numbered_words(prefix: str, stop: int, start: int = 0) -> str:
    """Return a string of distinct synthetic words, such as "q0 q1 q2"."""
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_detects_short_question_or_answer_without_rest_of_item(spark):
    items = [
        (0, numbered_words("q", 15), numbered_words("a", 40)),
        (1, numbered_words("r", 40), numbered_words("b", 15)),
    ]
    items += [(2, numbered_words("s", 9), numbered_words("c", 40))]
    texts = [
        f"{numbered_words('x', 60)} {part} {numbered_words('y', 100)}"
        for part in (items[0][1], items[1][2], items[2][1])
    ]
    assert collect_leaks(spark, texts, items) == [
        [(0, "question", 1.0, 1.0, 0.0)],
        [(1, "answer", 1.0, 0.0, 1.0)],
        [],
    ]


def test_detects_leaks_with_low_bm25_scores(spark):
    items = [
        (0, numbered_words("q", 30), numbered_words("a", 40)),
        (1, f"{numbered_words('c', 10)} {numbered_words('r', 10)}", "yes"),
    ]
    items += [
        (item_id, " ".join(numbered_words("c", 10).split()[::-1]), f"no{item_id}")
        for item_id in range(2, 8)
    ]
    fragmented_text = f" {numbered_words('x', 200)} ".join(
        numbered_words("q", i + 6, i) for i in range(0, 30, 6)
    )
    (fragmented_leak,), (low_idf_leak,) = collect_leaks(
        spark, [fragmented_text, numbered_words("c", 10)], items
    )
    assert fragmented_leak == (0, "question", 0.2, 1.0, 0.0)
    assert (
        low_idf_leak.item_id,
        low_idf_leak.verdict,
        low_idf_leak.question_overlap,
    ) == (1, "question", 0.5)
    assert 0 < low_idf_leak.bm25_share < 0.5


def test_detects_long_excerpts_regardless_of_item_length(spark):
    cases = [
        (numbered_words("q", 220, 80), ["question"]),
        (numbered_words("a", 220, 80), ["answer"]),
        (
            " changed ".join(
                numbered_words("q", i + 19, i) for i in range(80, 220, 20)
            ),
            ["question"],
        ),
        (
            f"{numbered_words('q', 300, 275)} {numbered_words('a', 25)}",
            ["question_and_answer"],
        ),
        *((numbered_words("q", i + 50, i), ["question"]) for i in range(0, 251, 5)),
        (numbered_words("q", 129, 80), []),
        (" ".join(numbered_words("q", i + 5, i) for i in range(0, 300, 25)), []),
    ]
    texts = [
        f"{numbered_words('x', 100)} {text} {numbered_words('y', 100)}"
        for text, _ in cases
    ]
    actual = collect_leaks(
        spark, texts, [(0, numbered_words("q", 300), numbered_words("a", 300))]
    )
    assert [[leak.verdict for leak in leaks] for leaks in actual] == [
        verdicts for _, verdicts in cases
    ]
    assert actual[0] == [(0, "question", 1.0, 140 / 300, 0.0)]


def test_drop_contaminated_preserves_duplicate_rows_and_colliding_columns(spark):
    records = [
        (1, "one two three four", "mine"),
        (None, "clean", "mine"),
        (None, "clean", "mine"),
        (2, None, None),
    ]
    documents_df = table(spark, records, "doc_id BIGINT, text STRING, leaks STRING")
    items_df = table(spark, [(None, "one two three", "four")], ITEMS_SCHEMA)
    assert rows(drop_contaminated(documents_df, items_df)) == records[1:]
    assert drop_contaminated(documents_df, items_df.limit(0)).count() == 4


def test_split_items_uses_last_sentence_or_line_as_answer(spark):
    texts = ["Why? Because.", "One. Two\nThree", "Only one.", None]
    items_df = split_items(
        table(spark, enumerate(texts), "item_id BIGINT, text STRING")
    )
    assert rows(items_df) == [
        (0, "Why? ", "Because."),
        (1, "One. Two\n", "Three"),
        (2, "Only one.", ""),
        (3, "", ""),
    ]
