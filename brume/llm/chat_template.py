"""A small, sandboxed template language for conversations, compiled to Python closures.

    {{ expression }}                         writes a value
    {% for name in expression %} {% endfor %}
    {% if expression %} {% elif %} {% else %} {% endif %}
    {% generation %} {% endgeneration %}     marks text that a model is trained to write

Expressions know names, ``name.field``, quoted text, ``==``, ``!=``, ``+``, ``not``,
``and``, ``or``, parentheses, and the filters ``escape`` and ``trim``. Nothing else can be
reached: no calls, no attributes of Python objects.

``compile_template`` parses the source into a tree, folds constant parts, and returns a
function from variables to a stream of (text, trained) pieces. A loop draws its items one
by one, so a conversation of any length is written in bounded memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

#: Strings with a meaning for chat formats. ``escape`` keeps them out of texts.
CONTROL = ("<|start|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]")
_CONTROL_BODY = "|".join(re.escape(c[1:]) for c in CONTROL)
_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_CONTROL_BODY})")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL_BODY})")

Piece = tuple[str, bool]
Render = Callable[[dict], Iterator[Piece]]


def escape(text: str) -> str:
    """One more backslash behind the first character of each control string."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undoes ``escape``, for every text."""
    return _UNESCAPE.sub(r"\1\2", text)


FILTERS: Mapping[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip}

_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|([A-Za-z_]\w*)|(==|!=|[+().|]))")


class TemplateError(ValueError):
    """The template's source is wrong."""


class _Expression:
    """Recursive descent over one expression; yields trees of ('text', s), ('name', n) and so on."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append(found.groups())
            at = found.end()

    def peek(self) -> str | None:
        return next((t for t in self.tokens[0] if t is not None), None) if self.tokens else None

    def take(self, wanted: str | None = None) -> tuple:
        if not self.tokens or wanted and self.peek() != wanted:
            raise TemplateError(f"expected {wanted or 'more'}, found {self.peek()!r}")
        return self.tokens.pop(0)

    def whole(self) -> tuple:
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.peek()!r}")
        return tree

    def _chain(self, word: str, part: Callable[[], tuple]) -> tuple:
        tree = part()
        while self.peek() == word:
            self.take()
            tree = _fold((word, tree, part()))
        return tree

    def either(self) -> tuple:
        return self._chain("or", lambda: self._chain("and", self.negated))

    def negated(self) -> tuple:
        if self.peek() == "not":
            self.take()
            return _fold(("not", self.negated()))
        return self.compared()

    def compared(self) -> tuple:
        left = self._chain("+", self.filtered)
        if self.peek() in ("==", "!="):
            sign = self.take()[2]
            return _fold((sign, left, self._chain("+", self.filtered)))
        return left

    def filtered(self) -> tuple:
        tree = self.atom()
        while self.peek() in (".", "|"):
            sign, name = self.take()[2], self.take()[1]
            if name is None or sign == "|" and name not in FILTERS:
                raise TemplateError(f"no such {'field' if sign == '.' else 'filter'}")
            tree = ("field", tree, name) if sign == "." else _fold(("filter", tree, name))
        return tree

    def atom(self) -> tuple:
        text, name, sign = self.take()
        if text is not None:
            return ("constant", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), text[1:-1]))
        if name is not None:
            return ("name", name)
        if sign != "(":
            raise TemplateError(f"unexpected {sign!r}")
        tree = self.either()
        self.take(")")
        return tree


_OPERATIONS: Mapping[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: f"{a}{b}",
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}


def _fold(tree: tuple) -> tuple:
    """Replaces an operation on constants by its value."""
    parts = [t for t in tree[1:] if isinstance(t, tuple)]
    return ("constant", _value(tree)({})) if all(p[0] == "constant" for p in parts) else tree


def _value(tree: tuple) -> Callable[[dict], Any]:
    """The closure that computes an expression from the variables."""
    kind = tree[0]
    if kind == "constant":
        return lambda _: tree[1]
    if kind == "name":
        return lambda scope: scope.get(tree[1], "")
    inner = _value(tree[1])
    if kind == "field":
        return lambda scope: inner(scope).get(tree[2], "")
    if kind == "filter":
        change = FILTERS[tree[2]]
        return lambda scope: change(inner(scope))
    if kind == "not":
        return lambda scope: not inner(scope)
    other, operation = _value(tree[2]), _OPERATIONS[kind]
    return lambda scope: operation(inner(scope), other(scope))


def _blocks(source: str) -> list[tuple[str, str]]:
    """The source as ('text', ...), ('write', expression) and ('tag', words)."""
    found, at = [], 0
    for tag in _TAGS.finditer(source):
        if tag.start() > at:
            found.append(("text", source[at : tag.start()]))
        found.append(("write", tag[1]) if tag[1] is not None else ("tag", tag[2].strip()))
        at = tag.end()
    return found + ([("text", source[at:])] if at < len(source) else [])


def _parse(blocks: list[tuple[str, str]], ends: tuple[str, ...]) -> tuple[list[tuple], str]:
    """Nodes up to one of the tags ``ends``, and that tag."""
    nodes: list[tuple] = []
    while blocks:
        kind, body = blocks.pop(0)
        if kind == "text":
            nodes.append(("write", ("constant", body)))
        elif kind == "write":
            nodes.append(("write", _Expression(body).whole()))
        else:
            word, _, rest = body.partition(" ")
            if word in ends:
                return nodes, body
            if word == "for":
                name, _, items = rest.partition(" in ")
                inner, _ = _parse(blocks, ("endfor",))
                nodes.append(("for", name.strip(), _Expression(items).whole(), inner))
            elif word == "if":
                nodes += _parse_if(blocks, rest)
            elif word == "generation":
                nodes.append(("generation", _parse(blocks, ("endgeneration",))[0]))
            else:
                raise TemplateError(f"unexpected tag {body!r}")
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return nodes, ""


def _parse_if(blocks: list[tuple[str, str]], condition: str) -> list[tuple]:
    """One ``if`` node, or the chosen branch where the condition is constant."""
    test = _Expression(condition).whole()
    then, end = _parse(blocks, ("elif", "else", "endif"))
    other: list[tuple] = []
    if end.startswith("elif"):
        other = _parse_if(blocks, end[4:])
    elif end == "else":
        other, _ = _parse(blocks, ("endif",))
    if test[0] == "constant":
        return then if test[1] else other
    return [("if", test, then, other)]


def _merged(nodes: list[tuple]) -> list[tuple]:
    """Joins neighbouring constant texts."""
    out: list[tuple] = []
    for node in nodes:
        if node[0] == "write" and node[1][0] == "constant" and out and out[-1][0] == "write" and out[-1][1][0] == "constant":
            out[-1] = ("write", ("constant", f"{out[-1][1][1]}{node[1][1]}"))
        else:
            out.append(node)
    return out


def _render(nodes: list[tuple], trained: bool) -> Render:
    """The closure that writes a list of nodes."""
    steps = [_step(n, trained) for n in _merged(nodes)]

    def run(scope: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return run


def _step(node: tuple, trained: bool) -> Render:
    kind = node[0]
    if kind == "write":
        value = _value(node[1])
        return lambda scope: iter(((str(value(scope)), trained),))
    if kind == "generation":
        return _render(node[1], True)
    if kind == "if":
        test, then, other = _value(node[1]), _render(node[2], trained), _render(node[3], trained)
        return lambda scope: then(scope) if test(scope) else other(scope)
    name, items, body = node[1], _value(node[2]), _render(node[3], trained)

    def loop(scope: dict) -> Iterator[Piece]:
        for item in items(scope):
            yield from body(scope | {name: item})

    return loop


def compile_template(source: str) -> Callable[..., Iterator[Piece]]:
    """A function from named variables to the stream of (text, trained) pieces."""
    run = _render(_parse(_blocks(source), ())[0], False)

    def render(**variables: str | Iterable) -> Iterator[Piece]:
        return run(variables)

    return render
