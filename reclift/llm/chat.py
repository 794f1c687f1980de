"""Chat formatting with a compiled template language.

A template holds literal text, ``{{ value }}`` and the blocks ``for``, ``if`` /
``elif`` / ``else`` and ``generation``. It is parsed into a syntax tree, constant
parts are folded, and the tree becomes nested Python closures. The language is
sandboxed: values are strings, booleans and message fields, and the only
operations are ``+``, ``==``, ``!=``, ``and``, ``or``, ``not`` and the filters of
``FILTERS``; nothing can reach Python objects.

A ``generation`` block marks the text that a model learns to produce.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclift.llm.tables import slices

CHAT_TEMPLATE = (
    "{% for message in messages %}"
    "{{ '<|im_start|>' + message.role | line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}"
    "{{ '<|im_end|>' }}\n"
    "{% endfor %}")

TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """Keep ``<|`` out of a text: a backslash goes between, one more if some are there."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """Like :func:`escape`, for a text that must stay on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS = {"escape": escape, "line": escape_line, "trim": str.strip, "upper": str.upper, "lower": str.lower}

Render = Callable[[dict, list], None]
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|[A-Za-z_][\w.]*|==|!=|[+|()])")


class TemplateError(ValueError):
    """The template is not part of the language."""


def _tokens(source: str) -> list[str]:
    found, at = [], 0
    source = source.rstrip()
    while at < len(source):
        match = _TOKEN.match(source, at)
        if not match:
            raise TemplateError(f"cannot read {source[at:]!r}")
        found.append(match[1])
        at = match.end()
    return found


class _Expression:
    """Recursive descent over one expression; nodes are ('const', v), ('name', path) or (op, ...)."""

    LEVELS = (("or",), ("and",), ("==", "!="), ("+",))

    def __init__(self, source: str):
        self.rest = _tokens(source)
        self.tree = self.binary(0)
        if self.rest:
            raise TemplateError(f"unexpected {self.rest[0]!r}")

    def take(self, *wanted: str) -> str | None:
        return self.rest.pop(0) if self.rest and self.rest[0] in wanted else None

    def binary(self, level: int) -> tuple:
        if level == len(self.LEVELS):
            return self.filtered()
        left = self.binary(level + 1)
        while op := self.take(*self.LEVELS[level]):
            left = _fold((op, left, self.binary(level + 1)))
        return left

    def filtered(self) -> tuple:
        value = self.single()
        while self.take("|"):
            name = self.rest.pop(0) if self.rest else ""
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            value = _fold(("filter", value, ("const", name)))
        return value

    def single(self) -> tuple:
        if self.take("not"):
            return _fold(("not", self.filtered()))
        if self.take("("):
            value = self.binary(0)
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
            return value
        if not self.rest:
            raise TemplateError("a value is missing")
        token = self.rest.pop(0)
        if token[0] in "'\"":
            return ("const", re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], token[1:-1]))
        if token in ("true", "false"):
            return ("const", token == "true")
        if not re.match(r"[A-Za-z_]", token) or "__" in token:
            raise TemplateError(f"unexpected {token!r}")
        return ("name", tuple(token.split(".")))


def _fold(node: tuple) -> tuple:
    """A node whose operands are all constant becomes its value."""
    if all(part[0] == "const" for part in node[1:]):
        return ("const", _value(node)({}))
    return node


def _value(node: tuple) -> Callable[[dict], object]:
    kind = node[0]
    if kind == "const":
        constant = node[1]
        return lambda scope: constant
    if kind == "name":
        first, *path = node[1]

        def look(scope):
            value = scope.get(first, "")
            for part in path:
                value = value.get(part, "") if isinstance(value, dict) else ""
            return "" if value is None else value
        return look
    parts = [_value(part) for part in node[1:]]
    if kind == "not":
        return lambda scope: not parts[0](scope)
    left, right = parts
    return {
        "+": lambda scope: str(left(scope)) + str(right(scope)),
        "==": lambda scope: left(scope) == right(scope),
        "!=": lambda scope: left(scope) != right(scope),
        "and": lambda scope: left(scope) and right(scope),
        "or": lambda scope: left(scope) or right(scope),
        "filter": lambda scope: FILTERS[right(scope)](str(left(scope))),
    }[kind]


def parse(template: str) -> list[tuple]:
    """Syntax tree of a template: text, output, for, if and generation nodes."""
    root: list[tuple] = []
    stack: list[tuple[str, list]] = [("", root)]
    at = 0
    for match in [*_TAG.finditer(template), None]:
        text = template[at:match.start() if match else len(template)]
        body = stack[-1][1]
        if text:
            _add_text(body, text)
        if match is None:
            break
        at = match.end()
        if match[1] is not None:
            tree = _Expression(match[1]).tree
            if tree[0] == "const":
                _add_text(body, str(tree[1]))
            else:
                body.append(("output", tree))
            continue
        word, _, rest = match[2].strip().partition(" ")
        if word == "for":
            loop = re.fullmatch(r"\s*(\w+)\s+in\s+(\w+)\s*", rest)
            if not loop:
                raise TemplateError(f"cannot read loop {rest!r}")
            inner: list[tuple] = []
            body.append(("for", loop[1], loop[2], inner))
        elif word == "if":
            inner = []
            branches = [(_Expression(rest).tree, inner)]
            body.append(("if", branches))
        elif word in ("elif", "else"):
            if stack[-1][0] != "if":
                raise TemplateError(f"{word} outside if")
            stack.pop()
            inner = []
            stack[-1][1][-1][1].append((_Expression(rest).tree if word == "elif" else ("const", True), inner))
            word = "if"
        elif word == "generation":
            inner = []
            body.append(("generation", inner))
        elif word.startswith("end") and word[3:] == stack[-1][0] and len(stack) > 1:
            stack.pop()
            continue
        else:
            raise TemplateError(f"unexpected {word!r}")
        stack.append((word, inner))
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]} is not closed")
    return root


def _add_text(body: list[tuple], text: str) -> None:
    if body and body[-1][0] == "text":
        text = body.pop()[1] + text
    body.append(("text", text))


def compile_nodes(nodes: list[tuple]) -> Render:
    """Closure that appends (text, learnt) pieces for a list of nodes to a list."""
    steps: list[Render] = []
    for kind, *parts in nodes:
        if kind == "text":
            steps.append(lambda scope, out, text=parts[0]: out.append((text, scope["learnt"])))
        elif kind == "output":
            steps.append(lambda scope, out, value=_value(parts[0]): out.append((str(value(scope)), scope["learnt"])))
        elif kind == "generation":
            steps.append(lambda scope, out, run=compile_nodes(parts[0]): run({**scope, "learnt": True}, out))
        elif kind == "for":
            def loop(scope, out, name=parts[0], source=parts[1], run=compile_nodes(parts[2])):
                for item in scope.get(source) or ():
                    run({**scope, name: item}, out)
            steps.append(loop)
        else:
            def choose(scope, out, branches=[(_value(test), compile_nodes(inner)) for test, inner in parts[0]]):
                for test, run in branches:
                    if test(scope):
                        return run(scope, out)
            steps.append(choose)

    def render(scope: dict, out: list) -> None:
        for step in steps:
            step(scope, out)
    return render


def compile_template(template: str) -> Callable[..., list[tuple[str, bool]]]:
    """Function from template variables to the pieces (text, learnt) of the output."""
    render = compile_nodes(parse(template))

    def run(**variables) -> list[tuple[str, bool]]:
        out: list[tuple[str, bool]] = []
        render({**variables, "learnt": False}, out)
        return [piece for piece in out if piece[0]]
    return run


def format_turns(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Format every row of ``turns`` (conv_id, turn, role, text) by the template's loop.

    Returns conv_id, turn, and ``pieces``, a list of (text, learnt). The output of
    a conversation is its pieces in order of turn, then role, then text, so that a
    conversation of any length is never held as a whole. Null roles and texts
    count as empty, repeated rows are formatted each, and other columns are not returned.
    The template must be one loop over ``messages``.
    """
    nodes = parse(template)
    if len(nodes) != 1 or nodes[0][0] != "for":
        raise TemplateError("the template must be one loop over messages")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        kind = pa.list_(pa.struct([("text", pa.string()), ("learnt", pa.bool_())]))
        for batch in slices(batches, "text"):
            pieces = [[{"text": t, "learnt": g} for t, g in render(messages=[{"role": role or "", "text": text or ""}])]
                      for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, kind)],
                                             names=["conv_id", "turn", "role", "text", "pieces"])

    types = {f.name: f.dataType.simpleString() for f in turns.schema}
    return turns.select("conv_id", "turn", "role", "text").mapInArrow(
        run, f"conv_id {types['conv_id']}, turn {types['turn']}, role string, text string, "
             "pieces array<struct<text: string, learnt: boolean>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum each up in one row.

    ``formatted`` comes from :func:`format_turns` with the default template. The
    turns are parsed from the output text alone. Returns conv_id, n_turns,
    turns_sha256 (role, line break, text, line break per turn), loss_chars and
    loss_sha256 (all learnt text, unescaped) and formatted_chars. Rows of a
    conversation pass one task in order, a batch at a time.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        current, seen, done = None, False, []

        def close():
            done.append([current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars])

        for batch in batches:
            kinds[0] = batch.schema.field(0).type
            for conv, pieces in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not seen or conv != current:
                    if seen:
                        close()
                    current, seen = conv, True
                    n_turns, loss_chars, chars = 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                output = "".join(p["text"] for p in pieces)
                chars += len(output)
                for role, text in TURN.findall(output):
                    n_turns += 1
                    turns.update(f"{unescape_line(role)}\n{unescape(text)}\n".encode())
                learnt = unescape("".join(p["text"] for p in pieces if p["learnt"]))
                loss_chars += len(learnt)
                loss.update(learnt.encode())
            if len(done) >= 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)
                done.clear()
        if seen:
            close()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)

    conv_type = formatted.schema["conv_id"].dataType.simpleString()
    ordered = (formatted.repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", F.col("text"))
               .select("conv_id", "pieces"))
    return ordered.mapInArrow(run, f"conv_id {conv_type}, n_turns long, turns_sha256 string, "
                                   "loss_chars long, loss_sha256 string, formatted_chars long")
