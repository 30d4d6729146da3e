"""Parse the subset of Jinja used by chat templates into an abstract syntax tree (AST).

Supported statements are ``{{ value }}``, ``if``/``elif``/``else``, ``for``, ``set`` and ``generation``, which marks
the text to train on. ``{# ... #}`` is a comment, and a ``-`` inside a delimiter strips whitespace on that side.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_STRING = r""""(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'"""
_TAG_START = re.compile(r"\{([{%#])(-?)")
_TOKEN = re.compile(
    rf"\s*(?:(?P<close>-[}}%]\}}\s*|[}}%]\}})|(?P<string>{_STRING})|(?P<number>\d+)|(?P<name>not\s+in\b|[^\W\d]\w*)"
    r"|(?P<symbol>[=!<>]=|//|[-+~%<>=|.,:()\[\]]))",
    re.DOTALL,
)
_COMMENT_END = re.compile(r"-#\}\s*|#\}")
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "\\": "\\", "'": "'", '"': '"'}
_LITERALS = {
    "true": True,
    "false": False,
    "none": None,
    "True": True,
    "False": False,
    "None": None,
}
# Infix operators, from lowest to highest precedence.
_COMPARISONS = ("==", "!=", "<", "<=", ">", ">=", "in", "not in")
_PRECEDENCE_LEVELS = (("or",), ("and",), _COMPARISONS, ("+", "-"), ("~",), ("//", "%"))


class TemplateError(ValueError):
    """Raised when a template cannot be parsed or fails to render a conversation."""


class Node(NamedTuple):
    """An AST node for a statement or expression. ``value`` holds a constant, or the name the node binds or calls."""

    kind: str
    value: object = None
    children: tuple["Node", ...] = ()


class _Token(NamedTuple):
    kind: str
    text: str
    offset: int


def _make_syntax_error(source: str, offset: int, message: str) -> TemplateError:
    return TemplateError(
        f"Line {source.count('\n', 0, offset) + 1} of the template: {message}."
    )


def _tokens(source: str) -> Iterator[_Token]:
    pos = 0
    while tag_start := _TAG_START.search(source, pos):
        text = source[pos : tag_start.start()]
        yield _Token("text", text.rstrip() if tag_start[2] else text, pos)
        pos = tag_start.end()
        if tag_start[1] == "#":
            if not (match := _COMMENT_END.search(source, pos)):
                raise _make_syntax_error(source, pos, "the comment is not closed")
            pos = match.end()
            continue
        yield _Token("symbol", "{" + tag_start[1], pos)
        while (match := _TOKEN.match(source, pos)) and match.lastgroup != "close":
            kind, pos = match.lastgroup, match.end()
            yield _Token(
                kind,
                match[kind] if kind == "string" else " ".join(match[kind].split()),
                pos,
            )
        if not match:
            raise _make_syntax_error(
                source, pos, f"cannot read {source[pos : pos + 12]!r}"
            )
        yield _Token("symbol", match["close"].strip().removeprefix("-"), pos)
        pos = match.end()
    yield _Token("text", source[pos:], pos)
    yield _Token("end", "the end", len(source))


def _make_call_node(name: str, *arguments: Node) -> Node:
    return Node("call", name, arguments)


class _Parser:
    """Recursive descent parser. Operators, filters and tests become call nodes that the compiler resolves by name."""

    def __init__(self, source: str):
        self._source = source
        self._tokens = list(_tokens(source))[::-1]

    def _take(self, *candidates: str) -> str | None:
        """Consume the next token if it is one of the given symbols or keywords."""
        token = self._tokens[-1]
        return (
            self._tokens.pop().text
            if token.kind in ("symbol", "name") and token.text in candidates
            else None
        )

    def _take_kind(self, kind: str) -> str | None:
        return self._tokens.pop().text if self._tokens[-1].kind == kind else None

    def _fail(self, expected: str) -> None:
        token = self._tokens[-1]
        raise _make_syntax_error(
            self._source, token.offset, f"expected {expected} but found {token.text}"
        )

    def _expect(self, expected: str) -> str:
        return self._take(expected) or self._fail(expected)

    def _name(self) -> str:
        return self._take_kind("name") or self._fail("a name")

    def block(self, *end_tags: str) -> tuple[Node, str | None]:
        """Parse statements until one of ``end_tags`` is reached. Return the block and the matched tag name."""
        statements = []
        while True:
            if (text := self._take_kind("text")) is not None:
                statements.append(Node("write", children=(Node("constant", text),)))
            elif self._take("{{"):
                statements.append(Node("write", children=(self._expression(),)))
                self._expect("}}")
            elif not self._take("{%"):
                return (
                    self._fail(end_tags[-1])
                    if end_tags
                    else (Node("block", children=tuple(statements)), None)
                )
            elif end_tag := self._take(*end_tags):
                return Node("block", children=tuple(statements)), end_tag
            else:
                statements.append(self._statement())
                self._expect("%}")

    def _body(self, *end_tags: str) -> tuple[Node, str]:
        self._expect("%}")
        return self.block(*end_tags)

    def _statement(self) -> Node:
        match self._take("if", "for", "set", "generation") or self._fail("a statement"):
            case "if":
                return self._branches()
            case "for":
                name, _ = self._name(), self._expect("in")
                return Node("for", name, (self._infix(), self._body("endfor")[0]))
            case "set":
                name, _ = self._name(), self._expect("=")
                return Node("set", name, (self._expression(),))
            case _:
                return Node("generation", children=(self._body("endgeneration")[0],))

    def _branches(self) -> Node:
        condition, (body, end_tag), else_body = (
            self._expression(),
            self._body("elif", "else", "endif"),
            Node("block"),
        )
        if end_tag != "endif":
            else_body = (
                self._branches() if end_tag == "elif" else self._body("endif")[0]
            )
        return Node("if", children=(condition, body, else_body))

    def _expression(self) -> Node:
        value = self._infix()
        if not self._take("if"):
            return value
        condition = self._infix()
        return Node(
            "if",
            children=(
                condition,
                value,
                self._expression() if self._take("else") else Node("constant"),
            ),
        )

    def _infix(self, level: int = 0) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return (
                _make_call_node("-", Node("constant", 0), self._infix(level))
                if self._take("-")
                else self._postfix()
            )
        if _PRECEDENCE_LEVELS[level] == _COMPARISONS and self._take("not"):
            return _make_call_node("not", self._infix(level))
        left = self._infix(level + 1)
        while symbol := self._take(*_PRECEDENCE_LEVELS[level]):
            operands = left, self._infix(level + 1)
            left = (
                Node(symbol, children=operands)
                if symbol in ("and", "or")
                else _make_call_node(symbol, *operands)
            )
            if symbol in _COMPARISONS:
                break
        return left

    def _postfix(self) -> Node:
        value = self._atom()
        while symbol := self._take(".", "[", "|", "is"):
            if symbol == "[":
                value = self._subscript(value)
            elif symbol == "|":
                value = _make_call_node(
                    f"|{self._name()}",
                    value,
                    *(self._list(")") if self._take("(") else ()),
                )
            elif symbol == "is":
                negated = self._take("not")
                test = _make_call_node(f"is {self._name()}", value)
                value = _make_call_node("not", test) if negated else test
            elif (name := self._name()) and self._take("("):
                value = _make_call_node(f".{name}()", value, *self._list(")"))
            else:
                value = _make_call_node("[]", value, Node("constant", name))
        return value

    def _subscript(self, value: Node) -> Node:
        start = stop = Node("constant")
        if not self._take(":"):
            start = self._expression()
            if self._take("]"):
                return _make_call_node("[]", value, start)
            self._expect(":")
        if not self._take("]"):
            stop, _ = self._expression(), self._expect("]")
        return _make_call_node("[:]", value, start, stop)

    def _list(self, closing_bracket: str) -> list[Node]:
        items = []
        while not self._take(closing_bracket):
            if items:
                self._expect(",")
            items.append(self._expression())
        return items

    def _atom(self) -> Node:
        if text := self._take_kind("string"):
            return Node(
                "constant",
                re.sub(
                    r"\\(.)", lambda match: _ESCAPES.get(match[1], match[0]), text[1:-1]
                ),
            )
        if digits := self._take_kind("number"):
            return Node("constant", int(digits))
        if self._take("["):
            return _make_call_node("[,]", *self._list("]"))
        if self._take("("):
            inner, _ = self._expression(), self._expect(")")
            return inner
        name = self._take_kind("name") or self._fail("a value")
        if name in _LITERALS:
            return Node("constant", _LITERALS[name])
        return (
            _make_call_node(f"{name}()", *self._list(")"))
            if self._take("(")
            else Node("variable", name)
        )


def parse_template(source: str) -> Node:
    """Parse a template into a block node. Raise `TemplateError` with the line number on invalid syntax."""
    return _Parser(source).block()[0]
