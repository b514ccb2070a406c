"""Chat template compiler: constant-folds the syntax tree and compiles the result to nested Python closures.

Templates are sandboxed. Source is never passed to `eval`, `a.b` is only a dict lookup, and templates can run only
the operations below. They cannot access attributes, modules or files, and can loop only over lists that are passed
in or written as literals.
"""

import json
import operator
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

from seamwise.llm.template_syntax import (
    Assign,
    Conditional,
    Constant,
    For,
    Generation,
    If,
    Name,
    Operation,
    TemplateError,
    Write,
    parse_template,
)

_EVALUATION_ERRORS = (TypeError, ValueError, ArithmeticError)


def as_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    """Look up a key or index, returning None if it is missing."""
    if isinstance(container, dict):
        return container.get(key)
    if (
        isinstance(container, (list, str))
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    ):
        return container[key]
    return None


_OPERATIONS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: as_text(left) + as_text(right),
    "in": lambda value, container: value in container,
    "not in": lambda value, container: value not in container,
    "not": operator.not_,
    "list": lambda *values: list(values),
    "item": _get_item,
    "slice": lambda values, start, stop: (
        values[start:stop] if isinstance(values, (list, str)) else None
    ),
    "|capitalize": lambda value: as_text(value).capitalize(),
    "|default": lambda value, fallback: fallback if value is None else value,
    "|join": lambda values, separator="": as_text(separator).join(map(as_text, values)),
    "|length": len,
    "|lower": lambda value: as_text(value).lower(),
    "|replace": lambda value, old, new: as_text(value).replace(old, new),
    "|tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "|trim": lambda value: as_text(value).strip(),
    "|upper": lambda value: as_text(value).upper(),
}


class RenderResult(NamedTuple):
    """Rendered text and the (start, end) code point offsets of each generation block."""

    text: str
    generated: list[tuple[int, int]]


class Template:
    """A compiled template. `constants` are values known at compile time; custom `filters` must be pure functions."""

    def __init__(
        self,
        source: str,
        constants: Mapping[str, Any] | None = None,
        filters: Mapping[str, Callable] | None = None,
    ):
        self._operations = _OPERATIONS | {
            f"|{name}": function for name, function in (filters or {}).items()
        }
        parsed = parse_template(source)
        assigned_names = set(_bound_names(parsed))
        self._constants = {
            name: value
            for name, value in (constants or {}).items()
            if name not in assigned_names
        }
        self._defaults = {
            name: value
            for name, value in (constants or {}).items()
            if name in assigned_names
        }
        self.tree = self._fold_block(parsed)
        self._steps = [self._statement(statement) for statement in self.tree]

    def render(self, **variables: Any) -> RenderResult:
        return _run_steps(self._steps, self._defaults | variables)

    def only_loop_over(self, name: str) -> int | None:
        """Return the index of the top-level loop over `name` if that is the variable's only use, otherwise None."""
        if (
            name in _bound_names(self.tree)
            or list(_referenced_names(self.tree)).count(name) != 1
        ):
            return None
        for i, statement in enumerate(self.tree):
            match statement:
                case For(_, Name(items)) if items == name:
                    return i
        return None

    def render_part(
        self, name: str, values: list, start: int, length: int
    ) -> RenderResult:
        """Render `values` as the slice at offset `start` of the list `name`, which has `length` items in total.

        The first part includes the output before the loop and the last includes the output after it, so
        concatenating the parts gives the full result.
        """
        if (loop_idx := self.only_loop_over(name)) is None:
            raise TemplateError(f"the template needs all {name} at once")
        scope = self._defaults | {name: _ListSlice(values, start, length)}
        start_step = loop_idx if start else 0
        stop_step = loop_idx + 1 if start + len(values) < length else None
        # Later parts still need the variables assigned before the loop.
        _run_steps(self._steps[:start_step], scope)
        return _run_steps(self._steps[start_step:stop_step], scope)

    def _fold_block(self, statements: tuple) -> tuple:
        """Constant-fold each statement and merge adjacent constant writes."""
        folded = []
        for statement in (
            part for statement in statements for part in self._fold_statement(statement)
        ):
            match folded[-1:], statement:
                case _, Write(Constant("" | None)):
                    pass
                case [Write(Constant(previous))], Write(Constant(current)):
                    folded[-1] = Write(Constant(as_text(previous) + as_text(current)))
                case _:
                    folded.append(statement)
        return tuple(folded)

    def _fold_statement(self, statement) -> tuple:
        match statement:
            case Write(value) | Assign(_, value):
                return (statement._replace(value=self._fold(value)),)
            case If(condition, body, else_body):
                condition = self._fold(condition)
                body = self._fold_block(body)
                else_body = self._fold_block(else_body)
                if isinstance(condition, Constant):
                    return body if condition.value else else_body
                return (If(condition, body, else_body),)
            case For(name, items, body):
                return (For(name, self._fold(items), self._fold_block(body)),)
            case Generation(body):
                return (Generation(self._fold_block(body)),)

    def _fold(self, expression):
        match expression:
            case Name(name) if name in self._constants:
                return Constant(self._constants[name])
            case Conditional():
                condition, if_true, if_false = map(self._fold, expression)
                if isinstance(condition, Constant):
                    return (if_true if condition.value else if_false) or condition
                return Conditional(condition, if_true, if_false)
            case Operation(name, operands):
                if name not in self._operations:
                    raise TemplateError(f"unknown filter {name[1:]!r}")
                operands = tuple(map(self._fold, operands))
                if all(isinstance(operand, Constant) for operand in operands):
                    try:
                        return Constant(
                            self._operations[name](
                                *(operand.value for operand in operands)
                            )
                        )
                    except _EVALUATION_ERRORS as exc:
                        raise TemplateError(str(exc)) from exc
                return Operation(name, operands)
        return expression

    def _block(self, statements: tuple) -> Callable:
        steps = [self._statement(statement) for statement in statements]

        def run_all(scope: dict, output: _OutputBuffer) -> None:
            for step in steps:
                step(scope, output)

        return steps[0] if len(steps) == 1 else run_all

    def _statement(self, statement) -> Callable:
        """Compile a statement to a function that takes (scope, output)."""
        match statement:
            case Write(value):
                value = self._expression(value)
                return lambda scope, output: output.write(as_text(value(scope)))
            case Assign(name, value):
                value = self._expression(value)
                return lambda scope, output: scope.update({name: value(scope)})
            case If(condition, body, else_body):
                condition = self._expression(condition)
                body = self._block(body)
                else_body = self._block(else_body)
                return lambda scope, output: (body if condition(scope) else else_body)(
                    scope, output
                )
            case For(name, items, body):
                return _compile_loop(name, self._expression(items), self._block(body))
            case Generation(body):
                return _compile_generation(self._block(body))

    def _expression(self, expression) -> Callable:
        """Compile an expression to a function that evaluates it in a given scope."""
        match expression:
            case Constant(value):
                return lambda scope: value
            case Name(name):
                return lambda scope: scope.get(name)
            case Conditional(condition, None, other):
                condition, other = self._expression(condition), self._expression(other)
                return lambda scope: condition(scope) or other(scope)
            case Conditional(condition, other, None):
                condition, other = self._expression(condition), self._expression(other)
                return lambda scope: condition(scope) and other(scope)
            case Conditional():
                condition, if_true, if_false = map(self._expression, expression)
                return lambda scope: (
                    if_true(scope) if condition(scope) else if_false(scope)
                )
            case Operation(name, operands):
                function = self._operations[name]
                operands = [self._expression(operand) for operand in operands]
                return lambda scope: function(*[operand(scope) for operand in operands])


class _OutputBuffer:
    def __init__(self):
        self.parts: list[str] = []
        self.generated: list[tuple[int, int]] = []
        self.length = 0

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class _ListSlice(list):
    """A list slice that tracks its `start` offset and the `length` of the full list."""

    def __init__(self, values: list, start: int, length: int):
        super().__init__(values)
        self.start, self.length = start, length


def _run_steps(steps: list[Callable], scope: dict) -> RenderResult:
    output = _OutputBuffer()
    try:
        for step in steps:
            step(scope, output)
    except _EVALUATION_ERRORS as exc:
        raise TemplateError(str(exc)) from exc
    return RenderResult("".join(output.parts), output.generated)


def _compile_loop(name: str, items: Callable, body: Callable) -> Callable:
    """Compile a for loop. Each iteration has its own scope, so assignments are local to that iteration."""

    def run(scope: dict, output: _OutputBuffer) -> None:
        values = items(scope) or []
        if not isinstance(values, list):
            raise TypeError("only lists can be looped over")
        start, length = (
            (values.start, values.length)
            if isinstance(values, _ListSlice)
            else (0, len(values))
        )
        for i, value in enumerate(values, start):
            loop = {
                "index0": i,
                "index": i + 1,
                "first": i == 0,
                "last": i + 1 == length,
                "length": length,
            }
            body(scope | {name: value, "loop": loop}, output)

    return run


def _compile_generation(body: Callable) -> Callable:
    """Compile a generation block. Nested generation blocks are merged into the outermost span."""

    def run(scope: dict, output: _OutputBuffer) -> None:
        start = output.length
        n_prior_spans = len(output.generated)
        body(scope, output)
        output.generated[n_prior_spans:] = [(start, output.length)]

    return run


def _referenced_names(node: Any) -> Iterator[str]:
    if isinstance(node, Name):
        yield node.name
    elif isinstance(node, tuple) and not isinstance(node, Constant):
        for child in node:
            yield from _referenced_names(child)


def _bound_names(statements: tuple) -> Iterator[str]:
    for statement in statements:
        if isinstance(statement, (Assign, For)):
            yield from (statement.name, "loop")
        yield from _bound_names(
            getattr(statement, "body", ()) + getattr(statement, "otherwise", ())
        )
