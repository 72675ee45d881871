"""Compile chat templates into Python closures.

A template consists of a prefix, one loop over ``messages``, and a suffix. The loop accesses one message at a time, so
any range of turns can be rendered independently. Names are resolved at compile time, and only to the supplied constants
and the fields of a turn. Templates are therefore sandboxed: they cannot access Python objects or call functions other
than those listed here, and their run time is bounded by their length.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from shopstrata.llm import template_syntax as syntax
from shopstrata.llm.template_syntax import (
    Body,
    Constant,
    Expression,
    Print,
    TemplateError,
)

_MESSAGE_FIELDS = ("role", "content")
_LOOP_FIELDS = {
    "index0": lambda turn: turn.position,
    "index": lambda turn: turn.position + 1,
    "first": lambda turn: turn.position == 0,
    "last": lambda turn: turn.position == turn.length - 1,
    "length": lambda turn: turn.length,
}
_FUNCTIONS = {
    **{
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
    },
    **{"+": operator.add, "-": operator.sub, "not": operator.not_},
    **{
        "trim": str.strip,
        "lower": str.lower,
        "upper": str.upper,
        "capitalize": str.capitalize,
        "length": len,
    },
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: f"{left}{right}",
    "in": lambda item, container: item in container,
}


class Turn(NamedTuple):
    """A message with its zero-based ``position`` and the ``length`` of its conversation."""

    role: str
    content: str
    position: int
    length: int


@dataclass
class RenderBuffer:
    """Accumulates rendered text. ``loss_spans`` holds the (start, end) code point offsets of generation block output."""

    pieces: list[str] = field(default_factory=list)
    size: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


@dataclass(frozen=True)
class ChatTemplate:
    """A template's ``source``, the ``control_strings`` handled by its ``escape`` filter, and its named constants.

    ``escape`` doubles backslashes and inserts one after the first character of each control string, so the output
    contains no control strings and ``unescape`` can reverse it. Characters passed as its argument are also escaped.
    """

    source: str
    control_strings: Sequence[str] = ()
    constants: Mapping[str, str | int | bool | None] = field(default_factory=dict)

    def compile(self) -> Callable[[Iterable[Turn]], RenderBuffer]:
        """Return a function that renders consecutive turns of one conversation."""
        render_turn = _compile_body(self.folded(), self._functions())

        def render(turns: Iterable[Turn]) -> RenderBuffer:
            buffer = RenderBuffer()
            for turn in turns:
                render_turn(turn, buffer)
            return buffer

        return render

    def folded(self) -> Body:
        """Return the statements to execute for each turn after constant folding."""
        folder = _ConstantFolder(self.constants, self._functions())
        try:
            statements = folder.body(syntax.parse(self.source), may_loop=True)
        except RecursionError:
            raise TemplateError("The chat template is nested too deeply.") from None
        loop_indices = [
            index
            for index, statement in enumerate(statements)
            if isinstance(statement, syntax.ForMessages)
        ]
        if len(loop_indices) != 1:
            raise TemplateError("A chat template needs exactly one loop over messages.")
        prefix, suffix = (
            (syntax.If(syntax.Variable((loop_field,)), block, ()),) if block else ()
            for loop_field, block in (
                ("first", statements[: loop_indices[0]]),
                ("last", statements[loop_indices[0] + 1 :]),
            )
        )
        return (*prefix, *statements[loop_indices[0]].body, *suffix)

    def _functions(self) -> dict[str, Callable]:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise TemplateError(
                "A control string needs at least two characters and no backslash."
            )
        second_char_patterns = [
            f"{re.escape(control[1])}(?<={re.escape(control[:2])})(?={re.escape(control[2:])})"
            for control in self.control_strings
        ]

        @lru_cache
        def get_escape_pattern(characters: str) -> re.Pattern:
            return re.compile(
                "|".join([*map(re.escape, "\\" + characters), *second_char_patterns])
            )

        def escape(text: str, characters: str = "") -> str:
            return get_escape_pattern(characters).sub(r"\\\g<0>", text)

        return {**_FUNCTIONS, "escape": escape}


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass
class _ConstantFolder:
    """Resolves names, evaluates constant expressions, eliminates dead branches and merges adjacent literals."""

    constants: Mapping[str, object]
    functions: Mapping[str, Callable]
    message: str | None = None
    in_generation: bool = False

    def body(self, statements: Body, may_loop: bool = False) -> Body:
        folded = []
        for statement in (
            folded_node
            for node in statements
            for folded_node in self._statement(node, may_loop)
        ):
            match folded[-1:], statement:
                case [Print(Constant(previous_text))], Print(Constant(text)):
                    folded[-1] = Print(Constant(f"{previous_text}{text}"))
                case _:
                    folded.append(statement)
        return tuple(folded)

    def _statement(self, statement, may_loop: bool) -> Body:
        match statement:
            case Print(value):
                return (Print(self._expression(value)),)
            case syntax.If(test, body, else_body):
                if isinstance(test := self._expression(test), Constant):
                    return self.body(body if test.value else else_body, may_loop)
                return (syntax.If(test, self.body(body), self.body(else_body)),)
            case syntax.Generation(body) if not self.in_generation:
                return (
                    syntax.Generation(
                        _ConstantFolder(
                            self.constants, self.functions, self.message, True
                        ).body(body)
                    ),
                )
            case syntax.ForMessages(name, body) if may_loop:
                return (
                    syntax.ForMessages(
                        name,
                        _ConstantFolder(self.constants, self.functions, name).body(
                            body
                        ),
                    ),
                )
        raise TemplateError("Loops and generation blocks cannot be nested.")

    def _expression(self, expression: Expression) -> Expression:
        match expression:
            case syntax.Variable([name]) if name in self.constants:
                return Constant(self.constants[name])
            case syntax.Variable([self.message, name]) if name in _MESSAGE_FIELDS:
                return syntax.Variable((name,))
            case syntax.Variable(["loop", name]) if (
                self.message and name in _LOOP_FIELDS
            ):
                return syntax.Variable((name,))
            case syntax.Variable(path):
                raise TemplateError(
                    f"A chat template cannot use {'.'.join(path)} here."
                )
            case syntax.Call("and" | "or" as name, [left, right]):
                if isinstance(left := self._expression(left), Constant):
                    return (
                        left
                        if bool(left.value) == (name == "or")
                        else self._expression(right)
                    )
                return syntax.Call(name, (left, self._expression(right)))
            case syntax.Call(name, _) if name not in self.functions:
                raise TemplateError(f"There is no filter {name}.")
            case syntax.Call(name, arguments):
                arguments = tuple(map(self._expression, arguments))
                if all(isinstance(argument, Constant) for argument in arguments):
                    return Constant(
                        _apply(
                            name,
                            self.functions[name],
                            [argument.value for argument in arguments],
                        )
                    )
                return syntax.Call(name, arguments)
            case syntax.Conditional(test, if_true, if_false):
                if isinstance(test := self._expression(test), Constant):
                    return self._expression(if_true if test.value else if_false)
                return syntax.Conditional(
                    test, self._expression(if_true), self._expression(if_false)
                )
        return expression


def _apply(name: str, function: Callable, arguments: list) -> object:
    try:
        return function(*arguments)
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"The chat template misuses {name}: {error}.") from None


def _compile_expression(
    expression: Expression, functions: Mapping[str, Callable]
) -> Callable[[Turn], object]:
    match expression:
        case Constant(value):
            return lambda turn: value
        case syntax.Variable([name]):
            return _LOOP_FIELDS.get(name) or operator.attrgetter(name)
        case syntax.Call("and", arguments):
            left, right = (
                _compile_expression(argument, functions) for argument in arguments
            )
            return lambda turn: left(turn) and right(turn)
        case syntax.Call("or", arguments):
            left, right = (
                _compile_expression(argument, functions) for argument in arguments
            )
            return lambda turn: left(turn) or right(turn)
        case syntax.Call(name, arguments):
            function = functions[name]
            compiled_args = [
                _compile_expression(argument, functions) for argument in arguments
            ]
            return lambda turn: _apply(
                name, function, [arg(turn) for arg in compiled_args]
            )
        case syntax.Conditional(test, if_true, if_false):
            condition, then_branch, else_branch = (
                _compile_expression(node, functions)
                for node in (test, if_true, if_false)
            )
            return lambda turn: (
                then_branch(turn) if condition(turn) else else_branch(turn)
            )


def _compile_body(
    body: Body, functions: Mapping[str, Callable]
) -> Callable[[Turn, RenderBuffer], None]:
    steps = [_compile_statement(statement, functions) for statement in body]

    def run(turn: Turn, buffer: RenderBuffer) -> None:
        for step in steps:
            step(turn, buffer)

    return steps[0] if len(steps) == 1 else run


def _compile_statement(
    statement, functions: Mapping[str, Callable]
) -> Callable[[Turn, RenderBuffer], None]:
    match statement:
        case Print(expression):
            evaluate = _compile_expression(expression, functions)

            def run(turn: Turn, buffer: RenderBuffer) -> None:
                buffer.pieces.append(text := str(evaluate(turn)))
                buffer.size += len(text)

        case syntax.If(test, body, else_body):
            condition = _compile_expression(test, functions)
            then_branch = _compile_body(body, functions)
            else_branch = _compile_body(else_body, functions)

            def run(turn: Turn, buffer: RenderBuffer) -> None:
                (then_branch if condition(turn) else else_branch)(turn, buffer)

        case syntax.Generation(body):
            render_body = _compile_body(body, functions)

            def run(turn: Turn, buffer: RenderBuffer) -> None:
                start = buffer.size
                render_body(turn, buffer)
                buffer.loss_spans.append((start, buffer.size))

    return run
