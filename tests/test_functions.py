"""Tests for column functions, checked against Python standard library equivalents where available."""

import csv
import statistics
from datetime import date
from random import Random
from urllib.parse import quote, unquote_plus

import pytest
from pyspark.sql import functions as F

from seamwise.functions.arrays import array_mean, array_median
from seamwise.functions.csv import quote_cell, split_cells
from seamwise.functions.dates import parse_iso, parse_locale_date, parse_ymd, week_end
from seamwise.functions.stats import pearson
from seamwise.functions.text import decode_value, header_term, split_terms
from seamwise.functions.urls import form_decode, percent_encode, get_raw_query_param
from tests.builders import day, table


@pytest.fixture
def evaluate(spark):
    def run(column_fn, inputs, data_type="STRING"):
        df = table(spark, f"x {data_type}", [(value,) for value in inputs])
        return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]

    return run


def random_texts(alphabet, count=400):
    rng = Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(count)]


def test_decode_value_parses_only_plain_numbers(evaluate):
    valid = {
        "0": 0,
        "100": 100,
        "<1": 0.5,
        " <1\t": 0.5,
        "<15": 0.55,
        "007": 7,
        "+8": 8,
        "-3.25": -3.25,
        "\xa04": 4,
    }
    invalid = [
        None,
        "",
        "junk",
        "NaN",
        "inf",
        "1d",
        "1e2",
        ".5",
        "5.",
        "12%",
        "< 1",
        "1 2",
        "٣",
    ]
    assert evaluate(decode_value, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_split_terms_preserves_order_and_duplicates(evaluate):
    assert evaluate(split_terms, [" a, ,b,a ", "\tx y\n", ",,", None]) == [
        ["a", "b", "a"],
        ["x y"],
        [],
        [],
    ]


def test_header_term_truncates_at_first_colon(evaluate):
    assert evaluate(header_term, ["tea: (Aland)", " a: b: (c)", "bare", ": (x)"]) == [
        "tea",
        "a",
        "bare",
        "",
    ]


def test_split_cells_matches_csv_module(evaluate):
    lines = random_texts('a ,,""\\é')
    assert evaluate(split_cells, lines) == [next(csv.reader([line])) for line in lines]


def test_split_cells_handles_very_long_cells(evaluate):
    cell = 'a,"' * 100_000
    assert evaluate(lambda text: split_cells(quote_cell(text)), [cell]) == [[cell]]


def test_percent_encode_matches_urllib(evaluate):
    texts = random_texts([*"a /~*+%&,_.-é🍵", "%2F", "%7E"])
    assert evaluate(percent_encode, texts) == [quote(text) for text in texts]


def test_form_decode_matches_urllib(evaluate):
    texts = random_texts([*"x+%-é", "%20", "%2B", "%25", "%C3%A9", "%g1"])
    assert evaluate(form_decode, texts) == [unquote_plus(text) for text in texts]


def test_get_raw_query_param_distinguishes_empty_from_missing(evaluate):
    urls = [
        "x?geo=A&geo=B",
        "x?q=1&geo=",
        "x?xgeo=A&geo",
        "x&geo=A",
        "x?q=?geo=A",
        None,
    ]
    assert evaluate(lambda url: get_raw_query_param(url, "geo"), urls) == [
        "A",
        "",
        None,
        None,
        None,
        None,
    ]


def test_date_parsers_reject_invalid_dates_and_trailing_characters(evaluate):
    texts = [
        "2024-02-29",
        "2024-2-9",
        "2023-02-29",
        "2024-02-09 ",
        "2024-02",
        "2024-02-09T00",
        "0000-01-01",
    ]
    assert evaluate(parse_ymd, texts) == [
        date(2024, 2, 29),
        date(2024, 2, 9),
        *[None] * 5,
    ]
    assert evaluate(parse_iso, texts) == [date(2024, 2, 29), *[None] * 6]


@pytest.mark.parametrize(
    ("month_first", "expected"),
    [(True, [date(2024, 3, 4), None]), (False, [date(2024, 4, 3), date(2024, 12, 31)])],
)
def test_parse_locale_date_respects_month_first(evaluate, month_first, expected):
    assert (
        evaluate(
            lambda text: parse_locale_date(text, F.lit(month_first)),
            ["3/4/2024", "31/12/2024"],
        )
        == expected
    )


def test_week_end_supports_sunday_as_last_or_first_day(evaluate):
    days = [day(0), day(5), day(6), day(7)]
    assert evaluate(week_end, days, "DATE") == [day(6), day(6), day(6), day(13)]
    assert evaluate(lambda column: week_end(column, "start"), days, "DATE") == [
        day(5),
        day(5),
        day(12),
        day(12),
    ]


def test_array_statistics(evaluate):
    assert evaluate(
        array_median, [[8, 1, 4, 2], [3, 1, 9], [7], [], None], "ARRAY<DOUBLE>"
    ) == [3, 3, 7, None, None]
    assert evaluate(array_mean, [[1, None, 2], [None], None], "ARRAY<DOUBLE>") == [
        1.5,
        None,
        None,
    ]


def test_pearson_is_null_when_either_column_has_no_variance(spark):
    groups = {
        "sound": [(1, 2), (2, 1), (4, 9), (None, 50), (50, None)],
        "flat": [(1, 5), (2, 5)],
        "flat but for noise": [(1, 0.1 + 0.2), (2, 0.3)],
        "single": [(1, 2), (3, None)],
    }
    df = table(
        spark,
        "name STRING, a DOUBLE, b DOUBLE",
        [(name, *pair) for name in groups for pair in groups[name]],
    )
    result = dict(df.groupBy("name").agg(pearson(F.col("a"), F.col("b"))).collect())
    assert result == {
        **dict.fromkeys(groups),
        "sound": round(statistics.correlation([1, 2, 4], [2, 1, 9]), 9),
    }
