"""Parser for chat templates, which use a small subset of Jinja syntax.

* ``{{ value }}`` prints and ``{# ... #}`` is a comment. A ``-`` just inside any tag strips the adjacent whitespace.
* ``{% for message in messages %}``, ``{% if %}``, ``{% elif %}`` and ``{% else %}`` work as in Jinja.
* ``{% generation %}`` and ``{% endgeneration %}`` enclose the text that the model is trained to generate.
* Values are strings, integers, ``true``, ``false``, ``none`` and names such as ``loop.first`` or ``message['role']``.
  From lowest to highest precedence, the operators are ``if else``, ``or``, ``and``, ``not``, comparisons and ``in``,
  ``+ - ~``, ``%``, and ``| filter(arguments)``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from shopstrata.errors import SettingsError

_TAG_START = re.compile(r"\{([{%#])(-?)")
_TOKEN = re.compile(
    r"""\s*(-?[}%]\}|\w+|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[=!<>]=|[-+~%|.,<>()\[\]])""",
    re.DOTALL,
)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_KEYWORD_VALUES = {"true": True, "false": False, "none": None}
_PRECEDENCE = {
    "or": 1,
    "and": 2,
    **dict.fromkeys("== != < <= > >= in".split(), 4),
    "+": 5,
    "-": 5,
    "~": 5,
    "%": 6,
}
_NOT_PRECEDENCE = 3
_END = ""


class TemplateError(SettingsError):
    """Raised when a chat template is malformed or accesses something outside its sandbox."""


@dataclass(frozen=True)
class Constant:
    value: str | int | bool | None


@dataclass(frozen=True)
class Variable:
    path: tuple[str, ...]


@dataclass(frozen=True)
class Call:
    """A call to an operator or a filter."""

    function: str
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    test: Expression
    if_true: Expression
    if_false: Expression


@dataclass(frozen=True)
class Print:
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    body: Body
    otherwise: Body


@dataclass(frozen=True)
class Generation:
    body: Body


@dataclass(frozen=True)
class ForMessages:
    name: str
    body: Body


Expression = Constant | Variable | Call | Conditional
Body = tuple[Print | If | Generation | ForMessages, ...]


def parse(source: str) -> Body:
    return _Parser(source).body(_END)[0]


def _tokens(source: str) -> Iterator[tuple[str | Constant, int]]:
    """Yield each token with its source position. Text between tags is yielded as a ``Constant``."""
    pos, strip = 0, False
    while True:
        tag = _TAG_START.search(source, pos)
        text = source[pos : tag.start() if tag else None]
        text = text.lstrip() if strip else text
        if text := text.rstrip() if tag and tag[2] else text:
            yield Constant(text), pos
        if not tag:
            yield _END, len(source)
            return
        if tag[1] == "#":
            if (end := source.find("#}", tag.end())) < 0:
                raise _make_syntax_error(source, tag.start(), "the comment has no end")
            pos, strip = end + 2, source[end - 1] == "-"
            continue
        token, pos = f"{{{tag[1]}", tag.end()
        yield token, pos
        while not token.endswith("}"):
            if not (token_match := _TOKEN.match(source, pos)):
                raise _make_syntax_error(
                    source, pos, "the tag has no end or holds an unknown sign"
                )
            token, pos = token_match[1], token_match.end()
            strip = token in ("-}}", "-%}")
            yield token[strip:], pos


def _make_syntax_error(source: str, pos: int, message: str) -> TemplateError:
    line = source.count("\n", 0, pos) + 1
    return TemplateError(f"Line {line} of the chat template: {message}.")


class _Parser:
    def __init__(self, source: str):
        self._source = source
        self._tokens = _tokens(source)
        self._next, self._place = next(self._tokens)

    def body(self, *end_keywords: str) -> tuple[Body, str]:
        """Parse up to a tag that starts with one of ``end_keywords``. Return the statements and the matched keyword."""
        statements = []
        while (token := self._take()) != _END:
            if isinstance(token, Constant):
                statements.append(Print(token))
            elif token == "{{":
                statements.append(Print(self._expression()))
                self._expect("}}")
            elif (keyword := self._take()) in end_keywords:
                return tuple(statements), keyword
            else:
                statements.append(self._statement(keyword))
        if _END not in end_keywords:
            raise self._problem(f"{end_keywords[-1]} is missing")
        return tuple(statements), _END

    def _statement(self, keyword: str) -> If | Generation | ForMessages:
        if keyword == "if":
            test = self._expression()
            self._expect("%}")
            body, end_keyword = self.body("elif", "else", "endif")
            if end_keyword == "endif":
                self._expect("%}")
                return If(test, body, ())
            return If(
                test,
                body,
                (
                    (self._statement("if"),)
                    if end_keyword == "elif"
                    else self._enclosed("endif")
                ),
            )
        if keyword == "generation":
            return Generation(self._enclosed("endgeneration"))
        if keyword == "for":
            name = self._take()
            self._expect("in", "messages")
            return ForMessages(name, self._enclosed("endfor"))
        raise self._problem(f"{keyword!r} is not expected here")

    def _enclosed(self, end_keyword: str) -> Body:
        self._expect("%}")
        body, _ = self.body(end_keyword)
        self._expect("%}")
        return body

    def _expression(self) -> Expression:
        value = self._operation(0)
        if not self._accept("if"):
            return value
        return Conditional(
            self._operation(0),
            value,
            self._expression() if self._accept("else") else Constant(""),
        )

    def _operation(self, parent_precedence: int) -> Expression:
        value = (
            Call("not", (self._operation(_NOT_PRECEDENCE),))
            if self._accept("not")
            else self._filtered()
        )
        while _PRECEDENCE.get(self._next, 0) > parent_precedence:
            operator = self._take()
            value = Call(operator, (value, self._operation(_PRECEDENCE[operator])))
        return value

    def _filtered(self) -> Expression:
        value = self._atom()
        while self._accept("|"):
            name, arguments = self._take(), [value]
            if self._accept("("):
                arguments.append(self._expression())
                while self._accept(","):
                    arguments.append(self._expression())
                self._expect(")")
            value = Call(name, tuple(arguments))
        return value

    def _atom(self) -> Expression:
        token = self._take()
        if token == "(":
            value = self._expression()
            self._expect(")")
            return value
        if token.startswith(("'", '"')):
            return Constant(
                re.sub(
                    r"\\(.)",
                    lambda escape: _ESCAPES.get(escape[1], escape[1]),
                    token[1:-1],
                )
            )
        if token.isdecimal() or token.lower() in _KEYWORD_VALUES:
            return Constant(
                int(token) if token.isdecimal() else _KEYWORD_VALUES[token.lower()]
            )
        if not token.isidentifier():
            raise self._problem(f"a value is expected before {token!r}")
        path = [token]
        while self._next in (".", "["):
            is_subscript = self._take() == "["
            path.append(self._take().strip("'\""))
            if is_subscript:
                self._expect("]")
        return Variable(tuple(path))

    def _take(self) -> str | Constant:
        token = self._next
        self._next, self._place = next(self._tokens, (_END, self._place))
        return token

    def _accept(self, token: str) -> bool:
        return self._next == token and bool(self._take())

    def _expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self._accept(token):
                raise self._problem(f"{token!r} is expected")

    def _problem(self, message: str) -> TemplateError:
        return _make_syntax_error(self._source, self._place, message)
