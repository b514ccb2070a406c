"""Parser for the chat template language, a small subset of Jinja syntax.

    {{ expression }}                                    outputs a value
    {% if a %} {% elif b %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}          supports loop.index, index0, first, last and length
    {% set name = expression %}
    {% generation %} {% endgeneration %}                marks the text the model is trained to generate
    {# comment #}

A minus sign inside a delimiter, as in `{%-` or `-}}`, strips whitespace on that side. Expressions support strings,
integers, true, false, none, lists, names, `a.b`, `a[b]`, `a[1:]`, `a | filter(arguments)`, `%`, `+`, `-`, `~`,
comparisons, `in`, `not`, `and`, `or` and `a if b else c`. Calls, imports, macros and ranges are not supported.
"""

import ast
import re
from collections import deque
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or cannot be rendered for a conversation."""


class Constant(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Operation(NamedTuple):
    """An operator or filter applied to its operands. Filter names are prefixed with `|`."""

    operator: str
    operands: tuple


class Conditional(NamedTuple):
    """A short-circuiting conditional expression. A None branch evaluates to the condition's value."""

    condition: Any
    if_true: Any
    if_false: Any


class Write(NamedTuple):
    value: Any


class Assign(NamedTuple):
    name: str
    value: Any


class If(NamedTuple):
    condition: Any
    body: tuple
    otherwise: tuple


class For(NamedTuple):
    name: str
    items: Any
    body: tuple


class Generation(NamedTuple):
    body: tuple


_STRING = r""" "(?:\\.|[^"\\])*" | '(?:\\.|[^'\\])*' """
_TAG = re.compile(
    rf"""\{{\#(-?) .*? (-?)\#\}} | \{{([{{%])(-?) ((?:{_STRING}|[^"'])*?) (-?)([}}%])\}}""",
    re.VERBOSE | re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING} | \w+ | [=!<>]= | \S", re.VERBOSE | re.DOTALL)
_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("~",),
    ("+", "-"),
    ("%",),
)


def parse_template(source: str) -> tuple:
    """Parse a template into a tuple of statement nodes."""
    statements, _ = _block(_pieces(source), ())
    return statements


def _pieces(source: str) -> deque:
    """Split the source into parsed `Write` statements and one `_Tokens` stream per `{% %}` tag."""
    segments, pos, trim_start = deque(), 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[pos : tag and tag.start()]
        if open_delimiter := re.search(r"\{[{%#]", text):
            raise TemplateError(f"{open_delimiter[0]} is never closed")
        text = text.lstrip() if trim_start else text
        segments.append(
            Write(Constant(text.rstrip() if tag and (tag[1] or tag[4]) else text))
        )
        if tag is None:
            break
        pos = tag.end()
        trim_start = bool(tag[2] or tag[6])
        if tag[3] and tag[3] + tag[7] not in ("{}", "%%"):
            raise TemplateError(f"the braces of {tag[0]} don't match")
        if tag[3]:
            tokens = _Tokens(tag[5])
            segments.append(
                Write(tokens.last_expression()) if tag[3] == "{" else tokens
            )
    return segments


def _block(
    segments: deque, end_keywords: tuple[str, ...]
) -> tuple[tuple, "_Tokens | None"]:
    """Parse until a tag starts with one of `end_keywords`, and return the statements and that tag."""
    statements = []
    while segments:
        segment = segments.popleft()
        if isinstance(segment, _Tokens) and segment.peek() in end_keywords:
            return tuple(statements), segment
        statements.append(
            _statement(segment, segments) if isinstance(segment, _Tokens) else segment
        )
    if end_keywords:
        raise TemplateError(f"{end_keywords[-1]} is missing")
    return tuple(statements), None


def _parse_closed_block(segments: deque, end_keyword: str) -> tuple:
    body, tag = _block(segments, (end_keyword,))
    tag.expect(end_keyword, "")
    return body


def _statement(tag: "_Tokens", segments: deque):
    keyword = tag.take()
    if keyword == "if":
        return _parse_conditional(tag, segments)
    if keyword == "for":
        return For(
            tag.name(),
            tag.expect("in").last_expression(),
            _parse_closed_block(segments, "endfor"),
        )
    if keyword == "set":
        return Assign(tag.name(), tag.expect("=").last_expression())
    if keyword == "generation":
        tag.expect("")
        return Generation(_parse_closed_block(segments, "endgeneration"))
    raise TemplateError(f"unexpected tag {keyword!r}")


def _parse_conditional(tag: "_Tokens", segments: deque) -> If:
    condition = tag.last_expression()
    body, end_tag = _block(segments, ("elif", "else", "endif"))
    keyword = end_tag.take()
    if keyword == "elif":
        return If(condition, body, (_parse_conditional(end_tag, segments),))
    end_tag.expect("")
    return If(
        condition,
        body,
        _parse_closed_block(segments, "endif") if keyword == "else" else (),
    )


class _Tokens:
    """Token stream and recursive descent parser for one tag. The empty string marks the end of input."""

    def __init__(self, source: str):
        self._source = source.strip()
        self._tokens = deque(_TOKEN.findall(source))

    def peek(self) -> str:
        return self._tokens[0] if self._tokens else ""

    def take(self) -> str:
        return self._tokens.popleft() if self._tokens else ""

    def accept(self, token: str) -> bool:
        return self.peek() == token and bool(self.take())

    def expect(self, *tokens: str) -> "_Tokens":
        for token in tokens:
            if (found := self.take()) != token:
                raise TemplateError(
                    f"expected {token or 'the end'} but found {found or 'the end'} in {self._source!r}"
                )
        return self

    def name(self) -> str:
        if not (name := self.take()).isidentifier():
            raise TemplateError(
                f"expected a name but found {name or 'the end'} in {self._source!r}"
            )
        return name

    def last_expression(self):
        node = self._expression()
        self.expect("")
        return node

    def _expression(self):
        node = self._disjunction()
        if self.accept("if"):
            return Conditional(
                self._disjunction(),
                node,
                self._expression() if self.accept("else") else Constant(None),
            )
        return node

    def _disjunction(self):
        node = self._conjunction()
        return (
            Conditional(node, None, self._disjunction()) if self.accept("or") else node
        )

    def _conjunction(self):
        node = self._negation()
        return (
            Conditional(node, self._conjunction(), None) if self.accept("and") else node
        )

    def _negation(self):
        return (
            Operation("not", (self._negation(),))
            if self.accept("not")
            else self._binary(0)
        )

    def _binary(self, level: int):
        if level == len(_PRECEDENCE_LEVELS):
            return self._postfix(self._atom())
        node = self._binary(level + 1)
        while self.peek() in _PRECEDENCE_LEVELS[level]:
            operator = self.take()
            if operator == "not":
                self.expect("in")
                operator = "not in"
            node = Operation(operator, (node, self._binary(level + 1)))
        return node

    def _postfix(self, node):
        if self.accept("."):
            return self._postfix(Operation("item", (node, Constant(self.name()))))
        if self.accept("|"):
            name = self.name()
            return self._postfix(
                Operation(
                    f"|{name}", (node, *(self._listed(")") if self.accept("(") else ()))
                )
            )
        if self.accept("["):
            bounds = [Constant(None) if self.peek() == ":" else self._expression()]
            if self.accept(":"):
                bounds.append(
                    Constant(None) if self.peek() == "]" else self._expression()
                )
            self.expect("]")
            return self._postfix(
                Operation("item" if len(bounds) == 1 else "slice", (node, *bounds))
            )
        return node

    def _atom(self):
        if self.accept("("):
            node = self._expression()
            self.expect(")")
            return node
        if self.accept("["):
            return Operation("list", self._listed("]"))
        if self.accept("-"):
            return Operation("-", (Constant(0), self._postfix(self._atom())))
        if self.peek().isdecimal():
            return Constant(int(self.take()))
        if self.peek()[:1] in ("'", '"'):
            return Constant(
                ast.literal_eval(self.take().replace("\n", r"\n").replace("\r", r"\r"))
            )
        name = self.name()
        return (
            Constant(_LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else Name(name)
        )

    def _listed(self, end_token: str) -> tuple:
        nodes = []
        while not self.accept(end_token):
            nodes.append((self.expect(",") if nodes else self)._expression())
        return tuple(nodes)
