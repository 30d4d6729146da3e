"""Compile a template's abstract syntax tree (AST) into Python closures, with constant folding.

Templates ship with third-party models, so they run in a sandbox: no source code is evaluated, dot access only reads
message fields, only allowlisted functions can be called, and loops only iterate over the supplied lists.
"""

import json
import operator
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import quote

from fadeaway.llm.template_syntax import Node, TemplateError

# Exceptions that the functions below raise for an invalid template expression, such as adding a number to a string.
_EVALUATION_ERRORS = (TypeError, ValueError, ArithmeticError)


@dataclass(frozen=True)
class MessageSlice:
    """A view of the messages at ``positions`` in a conversation that is rendered in chunks.

    Only the ``known`` messages can be read, and loops iterate only over this chunk's ``own`` range.
    """

    positions: range
    own: range
    known: Mapping[int, dict]
    is_last: bool

    def __len__(self) -> int:
        return len(self.positions)

    def __getitem__(self, index: int | slice) -> "dict | Excerpt":
        if isinstance(index, slice):
            return replace(self, positions=self.positions[index])
        if self.positions[index] not in self.known:
            raise TemplateError(
                "Outside its loop, only the first and last message of a long conversation can be read."
            )
        return self.known[self.positions[index]]


@dataclass(slots=True)
class RenderBuffer:
    """Accumulates rendered text and the spans marked as generated, as code point offsets."""

    pieces: list[str] = field(default_factory=list)
    size: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)
    # Start and stop offsets of a `MessageSlice`'s text; the prefix and suffix belong to the first and last chunks.
    own: tuple[int, int | None] | None = None


def _to_text(value: object) -> str:
    if value is None or isinstance(value, str | int):
        return "" if value is None else str(value)
    raise TemplateError("Only texts and numbers can be written; use tojson or join.")


def _get_item(container: object, key: object) -> object:
    """Return a field or element, or ``None`` if it does not exist."""
    if isinstance(container, dict):
        return container.get(key)
    in_bounds = (
        isinstance(key, int)
        and container is not None
        and -len(container) <= key < len(container)
    )
    return container[key] if in_bounds else None


def _raise_template_error(reason: str) -> None:
    raise TemplateError(reason)


_FUNCTIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "//": operator.floordiv,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "not": operator.not_,
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "[]": _get_item,
    "[:]": lambda items, start, stop: items[start:stop],
    "[,]": lambda *items: list(items),
    "is defined": lambda value: value is not None,
    "is none": lambda value: value is None,
    "is string": lambda value: isinstance(value, str),
    "|default": lambda value, fallback: fallback if value is None else value,
    "|first": lambda items: _get_item(items, 0),
    "|last": lambda items: _get_item(items, -1),
    "|join": lambda items, separator="": _to_text(separator).join(map(_to_text, items)),
    "|length": len,
    "|string": _to_text,
    "|tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "|trim": str.strip,
    "|urlencode": lambda text: quote(text, safe=""),
    **{
        f"|{name}": getattr(str, name)
        for name in ("capitalize", "lower", "replace", "title", "upper")
    },
    **{
        f".{name}()": getattr(str, name)
        for name in "endswith lstrip replace rstrip split startswith strip".split()
    },
    "raise_exception()": _raise_template_error,
}


def _get_assigned_names(node: Node) -> set[str]:
    """Return the names a statement may assign in the enclosing scope. Loop assignments are local to each iteration."""
    if node.kind == "set":
        return {node.value}
    return (
        set().union(*map(_get_assigned_names, node.children))
        if node.kind in ("block", "if", "generation")
        else set()
    )


def _is_constant_text(node: Node) -> bool:
    return (
        node.kind == "write"
        and node.children[0].kind == "constant"
        and isinstance(node.children[0].value, str)
    )


def _fold_block(statements: tuple[Node, ...], known: Mapping[str, object]) -> Node:
    """Flatten nested blocks, merge adjacent string literals, and propagate assigned constants."""
    folded = []
    for statement in statements:
        statement = fold_constants(statement, known)
        for child in statement.children if statement.kind == "block" else (statement,):
            known = {
                name: known[name] for name in known.keys() - _get_assigned_names(child)
            }
            if child.kind == "set" and child.children[0].kind == "constant":
                known[child.value] = child.children[0].value
            if _is_constant_text(child) and folded and _is_constant_text(folded[-1]):
                text = folded.pop().children[0].value + child.children[0].value
                child = Node("write", children=(Node("constant", text),))
            if not _is_constant_text(child) or child.children[0].value:
                folded.append(child)
    return Node("block", children=tuple(folded))


def fold_constants(node: Node, known: Mapping[str, object]) -> Node:
    """Return an equivalent AST with the ``known`` variables substituted and constant expressions evaluated.

    Unreachable branches are removed. A call that fails is left unfolded, so it raises only if reached at render time.
    """
    if node.kind == "block":
        return _fold_block(node.children, known)
    if node.kind == "variable" and node.value in known:
        return Node("constant", known[node.value])
    if node.kind == "for":
        body_constants = {
            name: known[name] for name in known.keys() - {node.value, "loop"}
        }
        return node._replace(
            children=tuple(map(fold_constants, node.children, (known, body_constants)))
        )
    children = tuple(fold_constants(child, known) for child in node.children)
    is_constant = [child.kind == "constant" for child in children]
    if node.kind == "if" and is_constant[0]:
        return children[1] if children[0].value else children[2]
    if node.kind in ("and", "or") and is_constant[0]:
        return (
            children[1]
            if bool(children[0].value) == (node.kind == "and")
            else children[0]
        )
    if node.kind == "call" and all(is_constant) and node.value in _FUNCTIONS:
        try:
            return Node(
                "constant", _FUNCTIONS[node.value](*(child.value for child in children))
            )
        except _EVALUATION_ERRORS:
            pass
    return node._replace(children=children)


# Evaluates a node, given the variables in scope and the output buffer.
Closure = Callable[[dict, RenderBuffer], object]


def _iter_loop_items(
    items: object, buffer: RenderBuffer
) -> Iterator[tuple[int, object]]:
    """Yield an ``(index, item)`` pair for each loop iteration."""
    if not isinstance(items, MessageSlice):
        yield from enumerate(items)
        return
    if buffer.own is not None:
        raise TemplateError(
            "A long conversation is rendered in parts, so the template may loop over it only once."
        )
    buffer.own = buffer.size if items.own.start else 0, None
    yield from (
        (items.positions.index(pos), items.known[pos])
        for pos in items.own
        if pos in items.positions
    )
    buffer.own = buffer.own[0], None if items.is_last else buffer.size


def _compile_loop(name: str, iterable: Closure, body: Closure) -> Closure:
    def render_loop(scope, buffer):
        items = iterable(scope, buffer)
        for i, item in _iter_loop_items(() if items is None else items, buffer):
            loop_vars = {
                "index0": i,
                "index": i + 1,
                "first": not i,
                "last": i == len(items) - 1,
                "length": len(items),
            }
            body(scope | {name: item, "loop": loop_vars}, buffer)

    return render_loop


def _compile_block(*statements: Closure) -> Closure:
    def render_block(scope, buffer):
        for statement in statements:
            statement(scope, buffer)

    return statements[0] if len(statements) == 1 else render_block


def _compile_write(value: Closure) -> Closure:
    def write(scope, buffer):
        text = _to_text(value(scope, buffer))
        buffer.pieces.append(text)
        buffer.size += len(text)

    return write


def _compile_generation(body: Closure) -> Closure:
    def render_generation(scope, buffer):
        start = buffer.size
        prior_span_count = len(buffer.spans)
        body(scope, buffer)
        buffer.spans[prior_span_count:] = [(start, buffer.size)]

    return render_generation


def _compile_call(name: str, arguments: list[Closure]) -> Closure:
    if name not in _FUNCTIONS:
        raise TemplateError(f"Templates cannot use {name}.")
    function = _FUNCTIONS[name]
    return lambda scope, buffer: function(
        *[argument(scope, buffer) for argument in arguments]
    )


def compile_node(node: Node) -> Closure:
    """Recursively compile a node into a closure, so that rendering never traverses the AST."""
    value = node.value
    match node.kind, [compile_node(child) for child in node.children]:
        case "constant", []:
            return lambda scope, buffer: value
        case "variable", []:
            return lambda scope, buffer: scope.get(value)
        case "set", [result]:
            return lambda scope, buffer: scope.update({value: result(scope, buffer)})
        case "and", [left, right]:
            return lambda scope, buffer: left(scope, buffer) and right(scope, buffer)
        case "or", [left, right]:
            return lambda scope, buffer: left(scope, buffer) or right(scope, buffer)
        case "if", [condition, then, otherwise]:
            return lambda scope, buffer: (
                then if condition(scope, buffer) else otherwise
            )(scope, buffer)
        case "call", arguments:
            return _compile_call(value, arguments)
        case "for", [source, body]:
            return _compile_loop(value, source, body)
        case kind, children:
            return {
                "block": _compile_block,
                "write": _compile_write,
                "generation": _compile_generation,
            }[kind](*children)


def render(
    program: Closure, messages: list[dict] | MessageSlice
) -> tuple[str, list[tuple[int, int]]]:
    """Render a conversation, or one chunk of it, and return the text with the spans marked as generated."""
    buffer = RenderBuffer()
    try:
        program({"messages": messages}, buffer)
    except _EVALUATION_ERRORS as error:
        raise TemplateError(str(error)) from error
    text = "".join(buffer.pieces)
    if not isinstance(messages, MessageSlice):
        return text, [(start, stop) for start, stop in buffer.spans if start < stop]
    offset, end, _ = slice(
        *(buffer.own or (0, 0 if messages.own.start else None))
    ).indices(len(text))
    clipped_spans = (
        (max(start, offset) - offset, min(stop, end) - offset)
        for start, stop in buffer.spans
    )
    return text[offset:end], [
        (start, stop) for start, stop in clipped_spans if start < stop
    ]
