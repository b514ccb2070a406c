import re
from random import Random

import pyarrow as pa
import pytest

from seamwise.llm.license_markup import TokenAutomaton
from seamwise.llm.license_templates import TEMPLATES
from seamwise.llm.licenses import LicenseScanner, scan_licenses
from seamwise.llm.words import ALPHANUMERIC, hash_words
from tests.comparing import rows
from tests.llm.corpus import table

BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. * Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY"""
NO_ENDORSEMENT_CLAUSE = """3. Neither the name of Example Ltd nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""


def test_automaton_matches_equivalent_regexes():
    templates = {
        "a b": "ab",
        "a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> a": "a(bc?)?a",
        'b <<var;name="x";words="1-3">> c c': "b.{1,3}cc",
        'c <<var;match="a|b b|">> a <<var;words="0-2">>': "c(a|bb|)a.{0,2}",
        '<<var;match=".+">> <<beginOptional>>d<<endOptional>> d a': "d?da",
    }
    rng = Random(3)
    texts = ["".join(rng.choices("abcd", k=rng.randrange(12))) for _ in range(400)]
    words = hash_words(pa.array([" ".join(text) for text in texts]), ALPHANUMERIC)
    expected = {}
    for offset, text in zip(words.offsets.tolist(), texts):
        for template_id, pattern in enumerate(templates.values()):
            spans = [
                (start, end)
                for start in range(len(text))
                for end in range(start, len(text) + 1)
            ]
            expected |= {
                (offset + a, template_id): offset + b
                for a, b in spans
                if re.fullmatch(pattern, text[a:b])
            }
    matches = TokenAutomaton(list(templates)).find(words)
    assert {
        (start, template_id): end for start, end, template_id in zip(*matches)
    } == expected


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "<<var>>",
        "a <<b>>",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        TokenAutomaton([markup])


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Distributed under the terms of the MIT licence", {"mit"}),
        (
            "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
            "version 2 of the License",
            {"gpl-2"},
        ),
        ("under the GNU Lesser General Public License v3.0", {"lgpl-3"}),
        ("under the GNU General Private License, version 3", set()),
        (
            "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
            {"cc-by-sa"},
        ),
        ("Licensed under CC BY-NC-SA 4.0", {"cc-by-nc", "cc-by-nc-sa"}),
        (BSD_LICENSE_TEXT.format(""), {"bsd-2-clause"}),
        (BSD_LICENSE_TEXT.format(NO_ENDORSEMENT_CLAUSE), {"bsd-3-clause"}),
        (
            BSD_LICENSE_TEXT.format("").replace("are permitted", "are not permitted"),
            set(),
        ),
        ("Apache License, Version 20", set()),
    ],
    ids=lambda value: str(value)[:30],
)
def test_required_license_text_must_match_exactly(text, labels):
    (scan,) = LicenseScanner(TEMPLATES)(pa.array([text])).to_pylist()
    assert {match["label"] for match in scan["matches"]} == labels


def test_handles_edge_case_rows_and_column_name_collision(spark):
    texts = [
        None,
        "",
        "CC BY",
        "NC",
        "word " * 300_000 + "cc-by-nc",
        "CC BY NC",
        "CC BY NC",
    ]
    documents_df = table(spark, enumerate(texts)).selectExpr("*", "1 AS license_scan")
    actual = rows(
        scan_licenses(documents_df),
        "doc_id",
        "license_scan.n_words",
        "license_scan.matches.start_word",
    )
    assert [row[1:] for row in actual] == [
        (0, []),
        (0, []),
        (2, []),
        (1, []),
        (300_003, [300_000]),
        (3, [0]),
        (3, [0]),
    ]
    assert scan_licenses(documents_df.limit(0)).collect() == []
