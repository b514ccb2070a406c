"""Tests for chat templates and conversation formatting. All chat turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seamwise.llm.chat import digest_conversations, format_conversations
from seamwise.llm.chat_formats import INSTRUCTION_BRACKETS, ROLE_HEADERS, ChatFormat
from seamwise.llm.template_compiler import Template
from seamwise.llm.template_syntax import Constant, Name, TemplateError, Write
from tests.comparing import rows
from tests.llm.corpus import table

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def expected_digest(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    "source, expected",
    [
        ("{{ 1 + 7 % 4 - -2 }} {{ 'a' ~ n + 1 ~ '}}' }}", "6 a3}}"),
        (
            "{% for x in xs[1:] %}{{ loop.index }}{{ x | upper }}{{ ',' if not loop.last }}{% endfor %}",
            "1B,2C",
        ),
        (
            "{% if n > 2 %}a{% elif n in [1, 2] and 'z' not in xs %}b{% else %}c{% endif %}",
            "b",
        ),
        ("a \n{#- note -#} b {{- absent or xs[-1] -}} \n d{{ absent.key[3] }}", "abcd"),
        ("{% set m = n + 1 %}{% for x in xs %}{% set m = 0 %}{% endfor %}{{ m }}", "3"),
        (
            r"{{ xs | join('\n') | replace('b', '-') }} {{ absent | default(xs | length) }}",
            "a\n-\nc 3",
        ),
        ("{{ xs.__class__ }}{{ n.real }}{{ 'a'['upper'] }}", ""),
    ],
)
def test_renders_supported_template_syntax(source, expected):
    variables = {"n": 2, "xs": ["a", "b", "c"]}
    assert (
        Template(source).render(**variables).text
        == Template(source, variables).render().text
        == expected
    )


def test_constant_folding():
    source = "<{{ open | upper }}{% if wide and 1 < 2 %}{{ 1 + 1 }}{% else %}{{ x }}{% endif %}>{{ wide and y }}"
    assert Template(source, {"open": "s", "wide": True}).tree == (
        Write(Constant("<S2>")),
        Write(Name("y")),
    )
    assert Template("{{ a }}{% set a = 2 %}{{ a }}", {"a": 1}).render().text == "12"


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('x') }}",
        "{{ x | attr('y') }}",
        "{% import 'os' %}",
        "{{ 9 * 9 }}",
        "{{ '%9s' % 1 }}",
        "{% if x %}",
    ]
    + ["{% endfor %}", "{{ x", "{{ }}", "{{ x %}", "{% for 1 in x %}{% endfor %}"],
)
def test_rejects_malformed_or_unsafe_templates(source):
    with pytest.raises(TemplateError):
        Template(source)


def test_records_generation_spans_and_appends_generation_prompt():
    messages = [
        {"role": "user", "text": "Hi 😀"},
        {"role": "assistant", "text": "Hello"},
    ]
    rendered = INSTRUCTION_BRACKETS.compile(add_generation_prompt=True).render(
        messages=messages
    )
    assert rendered == ("<s>[INST] Hi 😀 [/INST][REPLY]Hello</s>[REPLY]", [(29, 34)])
    nested = "a{% generation %}b{% generation %}c{% endgeneration %}{% endgeneration %}"
    assert Template(nested).render().generated == [(1, 3)]


@pytest.mark.parametrize("chat_format", [INSTRUCTION_BRACKETS, ROLE_HEADERS])
@given(st.data())
@settings(deadline=None, database=None)
def test_escaping_prevents_turn_injection(chat_format, data):
    controls = chat_format.control_strings
    parts = [
        *controls,
        *(control[1:] for control in controls),
        *(control[:-1] for control in controls),
        *"\\ \n[<]>",
    ]
    text = st.lists(st.sampled_from(parts), max_size=6).map("".join)
    turns = data.draw(
        st.lists(
            st.tuples(st.sampled_from(["user", "assistant"]) | text, text), max_size=5
        )
    )
    rendered = chat_format.compile().render(
        messages=[{"role": role, "text": text} for role, text in turns]
    )
    assert list(chat_format.read_turns(rendered.text)) == turns
    assert not any(
        control in chat_format.escape(text) for _, text in turns for control in controls
    )
    loss_texts = [
        chat_format.unescape(rendered.text[start:end])
        for start, end in rendered.generated
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_edge_case_and_long_conversations_round_trip(spark):
    conversations = {
        None: [(0, "user", "no id")],
        1: [
            (None, "system", "first"),
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "user", ""),
        ],
        2: [
            (turn, ("user", "assistant")[turn % 2], f"turn {turn} </s>")
            for turn in range(50)
        ],
        3: [(0, "assistant", "long " * 100_000)] + [(0, "user", "again")] * 20,
    }
    records = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ][::-1]
    turns_df = table(spark, records, TURNS_SCHEMA).withColumn("section", F.lit("mine"))
    assert [
        row[:5] for row in rows(digest_conversations(turns_df, example_turns=8))
    ] == [
        (
            conv_id,
            *expected_digest([(role or "", text or "") for _, role, text in turns]),
        )
        for conv_id, turns in conversations.items()
    ]
    assert format_conversations(turns_df, example_turns=8).count() == 1 + 1 + 7 + 3
    assert digest_conversations(turns_df.limit(0)).collect() == []


LOOP_POSITION_TEMPLATE = """
    {%- set mark = "#" %}<s>
    {%- for m in messages %}{{ mark ~ loop | tojson }}{% generation %}{{ m.text }}{% endgeneration %}{% endfor %}
    {%- if add_generation_prompt %}{{ mark }}{% endif -%}
"""
PREVIOUS_MESSAGE_TEMPLATE = "{% for m in messages %}{{ messages[loop.index0 - 1].text }}>{{ m.text }} {% endfor %}"


@pytest.mark.parametrize(
    "source, n_parts",
    [(LOOP_POSITION_TEMPLATE, [4, 1, 1, 3]), (PREVIOUS_MESSAGE_TEMPLATE, [1, 1, 1, 1])],
)
def test_splits_only_long_conversations_and_parts_concatenate_to_full_output(
    spark, source, n_parts
):
    chat_format = ChatFormat(source, (), "")
    turn_ids = {
        None: [None, -1, *range(10)],
        1: [1023, 1024],
        2: [0, 10, 20, 30],
        3: [5] * 9,
    }
    records = [
        (conv_id, n, "user", f"t{i:02}")
        for conv_id, ids in turn_ids.items()
        for i, n in enumerate(ids)
    ]
    examples = format_conversations(
        table(spark, records[::-1], TURNS_SCHEMA), chat_format, True, example_turns=4
    ).collect()
    for conv_id, n_expected in zip(turn_ids, n_parts):
        parts = sorted(
            example[1:] for example in examples if example.conv_id == conv_id
        )
        full_text, spans = "", []
        for _, _, text, loss_spans, _ in parts:
            spans += [
                (len(full_text) + start, len(full_text) + end)
                for start, end in loss_spans
            ]
            full_text += text
        messages = [
            {"role": role, "text": text}
            for row_conv_id, _, role, text in records
            if row_conv_id == conv_id
        ]
        assert (full_text, spans) == chat_format.compile(
            add_generation_prompt=True
        ).render(messages=messages)
        assert len(parts) == n_expected


def test_splitting_preserves_formatted_length(spark):
    messages = [
        {"role": ("user", "assistant")[turn % 2], "text": f"turn {turn}"}
        for turn in range(1030)
    ]
    turns_df = table(
        spark,
        [(1, turn, *message.values()) for turn, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    (digest,) = digest_conversations(turns_df).collect()
    assert digest.formatted_chars == len(
        INSTRUCTION_BRACKETS.compile().render(messages=messages).text
    )


def test_render_errors_are_isolated_per_conversation(spark):
    failing_format = ChatFormat("{{ messages[1].text + '!' }}", (), "")
    turns_df = table(
        spark,
        [(1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b")],
        TURNS_SCHEMA,
    )
    (_, failed_text, error), valid_row = rows(
        format_conversations(turns_df, failing_format), "conv_id", "text", "error"
    )
    assert failed_text is None and error and valid_row == (2, "b!", None)
