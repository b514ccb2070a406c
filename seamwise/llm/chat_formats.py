"""Chat formats, each defined by a template, its reserved control strings and a regex that parses its output."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from seamwise.llm.template_compiler import Template, as_text

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatFormat:
    """A format for rendering conversations as text and parsing them back.

    source: the template source. Its context holds `messages`, each with a `role` and a `text`, and the `constants`.
    control_strings: special tokens that message content must not be able to inject. The template's `escape` filter
        escapes them.
    turn_pattern: a regex matching one rendered turn. The last matched group is the text. The role is the group
        named `role` or, if that group did not match, the name of the last matched group.
    """

    source: str
    control_strings: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    def compile(self, add_generation_prompt: bool = False) -> Template:
        constants = {**self.constants, "add_generation_prompt": add_generation_prompt}
        return Template(self.source, constants, {"escape": self.escape})

    def escape(self, text: Any) -> str:
        """Double every backslash and insert a backslash after the first character of every control string."""
        return self._needs_escape.sub(r"\g<0>\\", as_text(text))

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse rendered text and yield (role, text) for each turn."""
        for match in re.finditer(self.turn_pattern, formatted, re.DOTALL):
            role = match.groupdict().get("role")
            yield (
                match.lastgroup if role is None else self.unescape(role)
            ), self.unescape(match[match.lastindex])

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        start_patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.control_strings
        ]
        return re.compile("|".join([r"\\", *start_patterns]))


INSTRUCTION_BRACKETS = ChatFormat(
    source="""
        {{- bos_token }}
        {%- for message in messages %}
            {%- if message.role == "user" %}
                {{- "[INST] " ~ message.text | escape ~ " [/INST]" }}
            {%- elif message.role == "assistant" -%}
                [REPLY]{% generation %}{{ message.text | escape }}{% endgeneration %}{{ eos_token }}
            {%- else -%}
                [ROLE]{{ message.role | escape }}[/ROLE]{{ message.text | escape }}{{ eos_token }}
            {%- endif %}
        {%- endfor %}
        {%- if add_generation_prompt %}[REPLY]{% endif -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[/ROLE]",
    ),
    turn_pattern=(
        r"\[INST\] (?P<user>.*?) \[/INST\]|\[REPLY\](?P<assistant>.*?)</s>|\[ROLE\](?P<role>.*?)\[/ROLE\](.*?)</s>"
    ),
    constants={"bos_token": "<s>", "eos_token": "</s>"},
)

ROLE_HEADERS = ChatFormat(
    source="""
        {%- for message in messages -%}
            <|start|>{{ message.role | escape }}<|message|>
            {%- if message.role == "assistant" %}
                {%- generation %}{{ message.text | escape }}{% endgeneration %}
            {%- else %}
                {{- message.text | escape }}
            {%- endif -%}
            <|end|>
        {%- endfor %}
        {%- if add_generation_prompt %}<|start|>assistant<|message|>{% endif -%}
    """,
    control_strings=("<|start|>", "<|message|>", "<|end|>"),
    turn_pattern=r"<\|start\|>(?P<role>.*?)<\|message\|>(.*?)<\|end\|>",
)
