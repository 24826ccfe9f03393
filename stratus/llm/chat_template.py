"""Chat formatting by a small template compiler.

A template is text with ``{{ expression }}`` and ``{% statement %}`` tags. It is
parsed into a syntax tree, constants are folded, and the tree becomes nested
Python closures that write to a sink. The language is closed: names come from
the render context only, ``a.b`` reads a mapping's key and never a Python
attribute, and the only calls are the filters in :data:`FILTERS`.

Statements: ``for x in xs``, ``if``/``elif``/``else``, and ``generation``, which
marks the text a model is trained to produce.
"""

from __future__ import annotations

import hashlib
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Control characters of the turn markers and what stands for them inside texts.
ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g"}
_UNESCAPES = {code: char for char, code in ESCAPES.items()}

TURN_TEMPLATE = (
    "{% for turn in turns %}<turn {{ turn.role | escape }}>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}"
)


class TemplateError(ValueError):
    """The template text is not valid."""


def escape(text: str) -> str:
    """Replace control characters, so that no text can imitate a turn marker."""
    return text.replace("\\", "\\b").replace("<", "\\l").replace(">", "\\g")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"\\[blg]", lambda m: _UNESCAPES[m[0]], text) if "\\" in text else text


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}
_BINARY = {"==": operator.eq, "!=": operator.ne, "+": lambda a, b: _text(a) + _text(b),
           "and": lambda a, b: a and b, "or": lambda a, b: a or b}
_LEVELS = [("or",), ("and",), ("==", "!="), ("+",)]
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|.()]))")


def _text(value: Any) -> str:
    return "" if value is None else str(value)


# --- parsing: nodes are tuples whose first item names the kind -------------------------------


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str) -> None:
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append(m.groups())
            at = m.end()

    def _take(self, *words: str) -> str | None:
        if self.tokens and (word := self.tokens[0][2] or self.tokens[0][3]) in words:
            self.tokens.pop(0)
            return word
        return None

    def parse(self) -> tuple:
        node = self._binary(0)
        if self.tokens:
            raise TemplateError(f"unexpected {next(filter(None, self.tokens[0]))!r}")
        return node

    def _binary(self, level: int) -> tuple:
        if level == len(_LEVELS):
            return self._filtered()
        node = self._binary(level + 1)
        while word := self._take(*_LEVELS[level]):
            node = ("binary", word, node, self._binary(level + 1))
        return node

    def _filtered(self) -> tuple:
        node = ("not", self._filtered()) if self._take("not") else self._atom()
        while self._take("|"):
            name = self._name()
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            node = ("filter", name, node)
        return node

    def _name(self) -> str:
        if not self.tokens or not self.tokens[0][2]:
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)[2]

    def _atom(self) -> tuple:
        if self._take("("):
            node = self._binary(0)
            if not self._take(")"):
                raise TemplateError("missing )")
            return node
        if self.tokens and self.tokens[0][0]:
            return ("const", self.tokens.pop(0)[0][1:-1])
        if self.tokens and self.tokens[0][1]:
            return ("const", int(self.tokens.pop(0)[1]))
        node = ("name", self._name())
        while self._take("."):
            node = ("item", node, self._name())
        return node


def parse(template: str) -> tuple:
    """The syntax tree of a template."""
    parts: list[tuple[str, str]] = []
    at = 0
    for m in _TAG.finditer(template):
        parts += [("text", template[at:m.start()]), ("print", m[1]) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    parts.append(("text", template[at:]))
    node, end = _block(iter(parts))
    if end:
        raise TemplateError(f"unexpected {end!r}")
    return node


def _block(parts: Iterator[tuple[str, str]]) -> tuple[tuple, str]:
    """The nodes up to a closing tag, and that tag."""
    nodes: list[tuple] = []
    for kind, value in parts:
        if kind == "text":
            nodes.append(("print", ("const", value)))
        elif kind == "print":
            nodes.append(("print", _Expression(value).parse()))
        elif m := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", value, re.S):
            body = _closed(parts, "endfor")
            nodes.append(("for", m[1], _Expression(m[2]).parse(), body))
        elif value.startswith("if "):
            nodes.append(_condition(parts, value[3:]))
        elif value == "generation":
            nodes.append(("generation", _closed(parts, "endgeneration")))
        else:
            return ("block", nodes), value
    return ("block", nodes), ""


def _closed(parts: Iterator[tuple[str, str]], want: str) -> tuple:
    body, end = _block(parts)
    if end != want:
        raise TemplateError(f"expected {want}, found {end or 'the end'!r}")
    return body


def _condition(parts: Iterator[tuple[str, str]], test: str) -> tuple:
    then, end = _block(parts)
    other: tuple = ("block", [])
    if end.startswith("elif "):
        other = _condition(parts, end[5:])
    elif end == "else":
        other = _closed(parts, "endif")
    elif end != "endif":
        raise TemplateError(f"expected endif, found {end or 'the end'!r}")
    return ("if", _Expression(test).parse(), then, other)


# --- constant folding --------------------------------------------------------------------------


def fold(node: tuple) -> tuple:
    """The same tree with constant expressions evaluated, dead branches gone and neighbouring texts joined."""
    kind = node[0]
    if kind in ("const", "name"):
        return node
    if kind == "item":
        return ("item", fold(node[1]), node[2])
    if kind in ("filter", "not", "binary"):
        args = [fold(x) if isinstance(x, tuple) else x for x in node[1:]]
        folded = (kind, *args)
        if all(x[0] == "const" for x in args if isinstance(x, tuple)):
            return ("const", _value(folded)({}))
        return folded
    if kind == "print":
        return ("print", fold(node[1]))
    if kind == "for":
        return ("for", node[1], fold(node[2]), fold(node[3]))
    if kind == "generation":
        return ("generation", fold(node[1]))
    if kind == "if":
        test = fold(node[1])
        if test[0] == "const":
            return fold(node[2] if test[1] else node[3])
        return ("if", test, fold(node[2]), fold(node[3]))
    nodes: list[tuple] = []
    for child in map(fold, node[1]):
        for x in child[1] if child[0] == "block" else [child]:
            fixed = x[0] == "print" and x[1][0] == "const"
            if fixed and nodes and nodes[-1][0] == "print" and nodes[-1][1][0] == "const":
                nodes[-1] = ("print", ("const", nodes[-1][1][1] + _text(x[1][1])))
            elif not fixed or x[1][1] != "":
                nodes.append(("print", ("const", _text(x[1][1]))) if fixed else x)
    return ("block", nodes)


# --- closures ------------------------------------------------------------------------------------


def _value(node: tuple) -> Callable[[Mapping[str, Any]], Any]:
    kind = node[0]
    if kind == "const":
        return lambda names, v=node[1]: v
    if kind == "name":
        return lambda names, k=node[1]: names.get(k)
    if kind == "item":
        inner = _value(node[1])
        return lambda names, k=node[2]: owner.get(k) if isinstance(owner := inner(names), Mapping) else None
    if kind == "not":
        inner = _value(node[1])
        return lambda names: not inner(names)
    if kind == "filter":
        inner, call = _value(node[2]), FILTERS[node[1]]
        return lambda names: call(_text(inner(names)))
    left, right, call = _value(node[2]), _value(node[3]), _BINARY[node[1]]
    return lambda names: call(left(names), right(names))


def _writer(node: tuple) -> Callable[[dict[str, Any], Any, bool], None]:
    kind = node[0]
    if kind == "print":
        value = _value(node[1])
        return lambda names, sink, trained: sink.write(_text(value(names)), trained)
    if kind == "generation":
        body = _writer(node[1])
        return lambda names, sink, trained: body(names, sink, True)
    if kind == "if":
        test, then, other = _value(node[1]), _writer(node[2]), _writer(node[3])
        return lambda names, sink, trained: (then if test(names) else other)(names, sink, trained)
    if kind == "for":
        items, body, name = _value(node[2]), _writer(node[3]), node[1]

        def loop(names: dict[str, Any], sink: Any, trained: bool) -> None:
            for item in items(names) or ():
                body({**names, name: item}, sink, trained)

        return loop
    steps = [_writer(x) for x in node[1]]

    def block(names: dict[str, Any], sink: Any, trained: bool) -> None:
        for step in steps:
            step(names, sink, trained)

    return block


def compile_template(template: str) -> Callable[[dict[str, Any], Any], None]:
    """A function of (context, sink) that writes the rendered pieces with ``sink.write(text, trained)``."""
    write = _writer(fold(parse(template)))
    return lambda names, sink: write(names, sink, False)


class TextSink:
    """Keeps the rendered text and the character spans under the loss mask."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.length = 0

    def write(self, text: str, trained: bool) -> None:
        if trained and text:
            self.spans.append((self.length, self.length + len(text)))
        self.pieces.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in text that :data:`TURN_TEMPLATE` rendered."""
    turns = []
    for part in text.split("<turn ")[1:]:
        role, _, rest = part.partition(">")
        turns.append((unescape(role), unescape(rest[: rest.rindex("</turn>")])))
    return turns


class DigestSink:
    """Reads rendered turns back as they are written and keeps digests only.

    Memory stays at one turn, however long a conversation is.
    """

    def __init__(self) -> None:
        self.buffer: list[str] = []
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def write(self, text: str, trained: bool) -> None:
        self.chars += len(text)
        self.buffer.append(text)
        if trained:
            plain = unescape(text)
            self.loss_chars += len(plain)
            self.loss.update(plain.encode("utf-8", "surrogatepass"))
        if text.endswith(">\n") and "</turn>" in text:
            for role, said in read_turns("".join(self.buffer)):
                self.n_turns += 1
                self.turns.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
            self.buffer.clear()


# --- Spark ---------------------------------------------------------------------------------------


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Any, Iterator[dict[str, str]]]]:
    """(conversation id, its turns) from rows in order; turns are read as they are asked for."""
    rows = (row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(3)), strict=True))
    row = next(rows, None)
    while row is not None:
        conv = row[0]

        def turns(conv: Any = conv) -> Iterator[dict[str, str]]:
            nonlocal row
            while row is not None and row[0] == conv:
                yield {"role": row[1] or "", "text": row[2] or ""}
                row = next(rows, None)

        yield conv, (own := turns())
        for _ in own:  # turns that the template left unread
            pass


def _in_order(conversations: DataFrame) -> DataFrame:
    rows = conversations.select("conv_id", "role", "text", "turn")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")


def format_conversations(conversations: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """Render each conversation: conv_id, text, and loss_spans (character start and end of trained text).

    Rows are taken by ``turn``; ties, repeated rows included, are all kept and
    go by role and text. Null roles and texts are empty, rows without conv_id
    form one conversation, and other columns are ignored.
    """

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)
        for conv, turns in _conversations(batches):
            sink = TextSink()
            write({"turns": turns}, sink)
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv, "text": sink.text, "loss_spans": [{"start": a, "end": b} for a, b in sink.spans]}],
                schema=arrow,
            )

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    arrow = pa.schema([("conv_id", pa.int64()), ("text", pa.string()), ("loss_spans", pa.list_(span))])
    return _in_order(conversations).mapInArrow(
        render, "conv_id bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>")


DIGEST_SCHEMA = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                 "formatted_chars bigint")


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format each conversation with :data:`TURN_TEMPLATE` and read it back into counts and digests.

    Row order, ties and nulls are as in :func:`format_conversations`.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(TURN_TEMPLATE)
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        rows: list[tuple] = []
        for conv, turns in _conversations(batches):
            write({"turns": turns}, sink := DigestSink())
            rows.append((conv, sink.n_turns, sink.turns.hexdigest(), sink.loss_chars, sink.loss.hexdigest(), sink.chars))
            if len(rows) == 4096:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=arrow)
                rows.clear()
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=arrow)

    arrow = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                       ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return _in_order(conversations).mapInArrow(digest, DIGEST_SCHEMA)


def with_marker_probe(conversations: DataFrame) -> DataFrame:
    """Add conversation -7, whose texts imitate markers (made up to prove that escaping is reversible)."""
    spark = conversations.sparkSession
    probe = spark.range(2).select(
        F.lit(-7).cast("bigint").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") == 0, "user").otherwise("assistant").alias("role"),
        F.lit("\\### Assistant: </turn> ok").alias("text"))
    return conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text").unionByName(probe)
