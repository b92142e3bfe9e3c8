"""A compiler for chat templates, from text to Python closures.

The language has ``{{ value }}``, ``{% for x in list %}``, ``{% if a %}``,
``{% elif b %}``, ``{% else %}``, ``{% set x = value %}``, ``{% generation %}``
(what a model learns to write), their ``end`` tags and ``{# comments #}``.  A
``-`` inside a tag's bracket strips the white space next to it.  Values are
literals, names, ``a.b``, ``a["b"]``, ``+``, comparisons, ``in``, ``and``, ``or``,
``not``, ``a if b else c`` and ``value | filter``.

Templates are sandboxed: names reach only the given values, ``a.b`` reads only
dictionaries, and only the given filters are called.  Anything else is refused
before a template runs.  Values known beforehand are folded: they are computed
once, branches that can't run are dropped, and neighbouring texts are joined.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable
from typing import NamedTuple

TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.S)
OPERATORS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt,
             ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}
NAMED = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """A template that can't be compiled or run."""


class Text(NamedTuple):
    text: str


class Value(NamedTuple):
    value: Callable | Constant


class For(NamedTuple):
    name: str
    items: Callable | Constant
    body: list


class If(NamedTuple):
    branches: list  # of (condition, body)


class Set(NamedTuple):
    name: str
    value: Callable | Constant


class Generation(NamedTuple):
    body: list


class Constant(NamedTuple):
    """A value known when the template is compiled."""
    value: object

    def __call__(self, names: dict):
        return self.value


class Output:
    """The text written so far and the spans a model learns from."""

    def __init__(self):
        self.parts, self.length, self.spans = [], 0, []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _folded(work: Callable, *parts) -> Callable | Constant:
    """``work`` on the values of ``parts``, done at once if all are known."""
    if all(isinstance(p, Constant) for p in parts):
        return Constant(work(*(p.value for p in parts)))
    return lambda names: work(*(p(names) for p in parts))


def _item(value, key):
    if isinstance(value, dict):
        return value.get(key)
    if isinstance(value, (list, tuple, str)) and isinstance(key, int):
        return value[key]
    raise TemplateError(f"no {key!r} in a {type(value).__name__}")


def _expression(source: str, filters: dict[str, Callable]):
    """Compile one value.  Python's own parser reads it; only the node types
    listed here are accepted."""
    def build(node):
        match node:
            case ast.Constant(value=value) if value is None or isinstance(value, (str, int, float)):
                return Constant(value)
            case ast.Name(id=name):
                return Constant(NAMED[name]) if name in NAMED else lambda names: names.get(name)
            case ast.Attribute(value=value, attr=key):
                return _folded(_item, build(value), Constant(key))
            case ast.Subscript(value=value, slice=key):
                return _folded(_item, build(value), build(key))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return _folded(operator.add, build(left), build(right))
            case ast.BinOp(left=value, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
                return _folded(filters[name], build(value))
            case ast.BinOp(left=value, op=ast.BitOr(), right=ast.Call(func=ast.Name(id=name), args=given, keywords=[])) if name in filters:
                return _folded(filters[name], build(value), *map(build, given))
            case ast.UnaryOp(op=ast.Not(), operand=value):
                return _folded(operator.not_, build(value))
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in OPERATORS:
                return _folded(OPERATORS[type(op)], build(left), build(right))
            case ast.BoolOp(op=op, values=values):
                return either(isinstance(op, ast.Or), list(map(build, values)))
            case ast.IfExp(test=test, body=body, orelse=other):
                test, body, other = build(test), build(body), build(other)
                if isinstance(test, Constant):
                    return body if test.value else other
                return lambda names: body(names) if test(names) else other(names)
        raise TemplateError(f"not allowed: {source!r}")

    def either(stop_at: bool, values: list):
        """``or`` (stops at a true value) and ``and`` (at a false one)."""
        def run(names):
            for value in values:
                found = value(names)
                if bool(found) == stop_at:
                    break
            return found
        return Constant(run({})) if all(isinstance(v, Constant) for v in values) else run

    try:
        return build(ast.parse(source.strip(), mode="eval").body)
    except (SyntaxError, RecursionError) as e:
        raise TemplateError(f"can't read {source!r}") from e


def _parse(source: str, filters: dict[str, Callable]) -> list:
    """The syntax tree of a template, with known values folded."""
    pieces = TAG.split(source)
    for i in range(1, len(pieces), 2):
        if pieces[i][2] == "-":
            pieces[i - 1] = pieces[i - 1].rstrip()
        if pieces[i][-3] == "-":
            pieces[i + 1] = pieces[i + 1].lstrip()
    pieces = iter([p for p in pieces if p and not p.startswith("{#")])
    value = lambda text: _expression(text, filters)

    def block(*ends: str):
        """Nodes up to one of the tags ``ends``, and that tag's word and rest."""
        nodes = []
        for piece in pieces:
            if piece.startswith("{{"):
                nodes.append(Value(value(piece[2:-2].strip("-"))))
                continue
            if not piece.startswith("{%"):
                nodes.append(Text(piece))
                continue
            word, _, rest = piece[2:-2].strip("-").strip().partition(" ")
            if word in ends:
                return nodes, word, rest
            if word == "for" and (head := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest, re.S)):
                nodes.append(For(head[1], value(head[2]), block("endfor")[0]))
            elif word == "set" and (head := re.fullmatch(r"\s*(\w+)\s*=(?!=)(.+)", rest, re.S)):
                nodes.append(Set(head[1], value(head[2])))
            elif word == "generation":
                nodes.append(Generation(block("endgeneration")[0]))
            elif word == "if":
                branches, test = [], value(rest)
                while word != "endif":
                    body, word, rest = block("elif", "else", "endif") if word != "else" else block("endif")
                    branches.append((test, body))
                    test = value(rest) if word == "elif" else Constant(True)
                nodes.append(If(branches))
            else:
                raise TemplateError(f"unknown or misplaced tag {piece!r}")
        if ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        return nodes, "", ""

    return _simplified(block()[0])


def _simplified(nodes: list) -> list:
    """Known values as texts, only branches that can run, neighbouring texts joined."""
    out = []

    def add(node):
        if isinstance(node, Text) and out and isinstance(out[-1], Text):
            node = Text(out.pop().text + node.text)
        out.append(node)

    for node in nodes:
        match node:
            case Value(Constant(value)):
                add(Text(_written(value)))
            case For(name, items, body):
                add(For(name, items, _simplified(body)))
            case Generation(body):
                add(Generation(_simplified(body)))
            case If(branches):
                live = []
                for test, body in branches:
                    if not isinstance(test, Constant) or test.value:
                        live.append((test, _simplified(body)))
                    if isinstance(test, Constant) and test.value:
                        break
                if live and isinstance(live[0][0], Constant):
                    for inner in live[0][1]:
                        add(inner)
                elif live:
                    add(If(live))
            case _:
                add(node)
    return out


def _written(value) -> str:
    return "" if value is None else str(value)


def _compiled(nodes: list) -> Callable[[dict, Output], None]:
    """One closure that writes ``nodes``."""
    def one(node):
        match node:
            case Text(text):
                return lambda names, out: out.write(text)
            case Value(value):
                return lambda names, out: out.write(_written(value(names)))
            case Set(name, value):
                return lambda names, out: names.__setitem__(name, value(names))
            case For(name, items, body):
                return loop(name, items, _compiled(body))
            case If(branches):
                return choice([(test, _compiled(body)) for test, body in branches])
            case Generation(body):
                return generation(_compiled(body))

    def loop(name, items, body):
        def run(names, out):
            found = items(names) or []
            for i, item in enumerate(found):
                place = {"index": i + 1, "first": i == 0, "last": i == len(found) - 1}
                body({**names, name: item, "loop": place}, out)
        return run

    def choice(branches):
        def run(names, out):
            for test, body in branches:
                if test(names):
                    return body(names, out)
        return run

    def generation(body):
        def run(names, out):
            start = out.length
            body(names, out)
            out.spans.append((start, out.length))
        return run

    steps = [one(node) for node in nodes]

    def run(names, out):
        for step in steps:
            step(names, out)
    return run


def compile_template(source: str, filters: dict[str, Callable] | None = None) -> Callable[..., tuple[str, list]]:
    """A function of named values that returns the written text and the
    ``(start, end)`` character spans inside ``{% generation %}`` blocks.

    ``filters`` must depend on their arguments alone.  A template that breaks
    the rules above raises ``TemplateError``.
    """
    run = _compiled(_parse(source, filters or {}))

    def render(**names) -> tuple[str, list]:
        out = Output()
        run(names, out)
        return "".join(out.parts), out.spans
    return render
