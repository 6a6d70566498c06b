"""Secrets in texts: known key formats, and literals assigned to names that suggest a secret.

Besides three formats that a pattern can tell, a light lexer reads source and
configuration syntax (``name = "literal"``, ``"name": 'literal'``, ``name: type = "literal"``,
``NAME=literal``, ``name := other``) into pairs of names and literals. A name that is assigned to another passes its
literal on, so in ``a = "x9..."`` followed by ``db_password = a`` the first literal is
the secret. Literals are scored by the most telling name they reach and by
how little they look like words.
"""

from __future__ import annotations


import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.session import ship_package

#: Kinds of span, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Texts without any of these, in lower case, need no look by ASSIGN.
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
#: How much a part of a target name says about the literal assigned to it, from 0 to 1.
NAME_WEIGHTS = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "pass": 0.8, "secret": 1.0, "token": 0.9,
                "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "private": 0.7, "auth": 0.7, "bearer": 0.8,
                "signing": 0.7, "encryption": 0.7, "salt": 0.6, "key": 0.5}
#: Least score of a literal that is reported.
LEAST_SCORE = 0.5

_VALUE = re.compile(r"""(?:[:=]=?|:=|=>)[ \t]*(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([A-Za-z_][A-Za-z0-9_.]*+)(?![A-Za-z0-9_.(\[+/=-])|(?=[^\s"'{\[,;]))""")
_NAME_END = re.compile(r"""([A-Za-z_][A-Za-z0-9_.-]*)["'\]]?[ \t]*$""")
#: What may stand between ``name:`` and ``=``, and names with a type as in ``var name type =``.
_TYPE = re.compile(r"""[ \t]*[A-Za-z_&*\[][^\n:="]*""")
_DECLARED = re.compile(r"""\b(?:var|const)[ \t]+([A-Za-z_][A-Za-z0-9_]*)[ \t]+[A-Za-z_*\[][^\s:="]*[ \t]*$""")
#: An unquoted value ends at a space, or where the next setting on the line begins.
_BARE = re.compile(r"""(?:[^\s&?,;]|[&?,;](?!["']?[A-Za-z0-9_.-]+["']?[:=]))*+""")
_LINE_END = re.compile(r"[ \t]*(?:[ \t](?:#|;|//)[^\n]*)?(?:\r?\n|\Z)")
#: Values that stand for something else: variables and templates; calls and elements, if their bracket is closed on the line.
_EXPRESSION = re.compile(r"\$\{|\$\(|\$[A-Za-z_]\w*$|\{\{|<[^>\n]*>$|%\(")
_CALL = re.compile(r"[A-Za-z_][A-Za-z0-9_.:>-]*([(\[])")
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_.]*")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Span(NamedTuple):
    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def known_formats(text: str) -> list[Span]:
    """Spans of the three known formats; within a kind they do not overlap."""
    found = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def name_weight(name: str) -> float:
    """How sensitive a target name is: the weight of its most telling part."""
    parts = [w.lower() for w in _WORD.findall(name)]
    joined = [a + b for a, b in zip(parts, parts[1:])]
    return max((NAME_WEIGHTS.get(w, 0.0) for w in parts + joined), default=0.0)


def randomness(literal: str) -> float:
    """From 0 to 1: entropy of the characters, less for literals of a single kind of character."""
    if len(literal) < 6 or " " in literal.strip():
        return 0.0
    counts = Counter(literal)
    entropy = -sum(c / len(literal) * math.log2(c / len(literal)) for c in counts.values())
    kinds = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w]"))
    return min(1.0, entropy / 4) * min(1.0, 0.4 + 0.3 * kinds)


def _target(text: str, at: int) -> str | None:
    """The name that ends before the operator at ``at``, however long it is."""
    reach = 64
    while True:
        start = max(0, at - reach)
        m = _NAME_END.search(text[start:at])
        if m is None or m.start() > 0 or start == 0:
            return m[1] if m else None
        reach *= 2


def _stretch(text: str, at: int) -> int:
    """Where the stretch before ``at`` begins that holds no line end, operator or double quote, however long it is."""
    reach = 64
    while True:
        start = max(0, at - reach)
        last = max(text.rfind(c, start, at) for c in '\n:="')
        if last >= 0 or start == 0:
            return last + 1
        reach *= 2


def _typed_target(text: str, at: int) -> str | None:
    """The name whose type ends before the ``=`` at ``at``, if there is one on that line."""
    if text[at] != "=":
        return None
    first = _stretch(text, at)
    if first > 1 and text[first - 1] == ":" and _TYPE.fullmatch(text, first, at):
        return _target(text, first - 1 - (text[first - 2] in "?!"))
    before = text[first:at]
    m = _DECLARED.search(before) if "var" in before or "const" in before else None
    return m[1] if m else None


def _reads_as_name(text: str, start: int, end: int, operator: int) -> bool:
    """Whether an unquoted value is rather the name of something: words, outside the lines of a settings file."""
    if not _IDENTIFIER.fullmatch(text, start, end):
        return False
    value = text[start:end]
    words = _WORD.findall(value)
    if sum(map(len, words)) < 3 * len(words) or (re.search("[0-9]", value) and not re.search("[_.]", value)):
        return False
    if not _LINE_END.match(text, end):
        return True
    first = _stretch(text, operator)
    line = text[first:operator] if first == 0 or text[first - 1] == "\n" else ""  # else the name does not begin its line
    if text[operator] == "=":  # NAME=value
        return start != operator + 1 or not re.fullmatch(r"(?:export |set )?[A-Za-z_][A-Za-z0-9_.-]*", line)
    return value != value.lower() or not re.fullmatch(r"[ \t]*(?:- )?[A-Za-z_][A-Za-z0-9_.-]*", line)


class _Ahead(dict):
    """The next place of a character from a position on; positions only grow, so the text is read once for each character."""

    def __init__(self, text: str):
        super().__init__()
        self.text = text

    def find(self, char: str, at: int) -> int:
        if self.get(char, -1) < at:
            found = self.text.find(char, at)
            self[char] = found if found >= 0 else len(self.text)
        return self[char]


def _is_call(ahead: _Ahead, start: int) -> bool:
    m = _CALL.match(ahead.text, start)
    if not m:
        return False
    closed = ahead.find(")" if m[1] == "(" else "]", m.end())
    return closed < len(ahead.text) and closed < ahead.find("\n", m.end())


def _bare_value(ahead: _Ahead, start: int, stop: int, operator: int) -> tuple[int, int] | None:
    """The unquoted literal from ``start`` to ``stop``, unless source code or prose would go on there.

    With spaces around the operator the value must fill its line, up to a comment;
    ``NAME=value`` ends at the first space, as in a shell.
    """
    text, end = ahead.text, stop
    while end > start and text[end - 1] in ",;\"')}]":
        end -= 1
    closed = end < stop or text[stop:stop + 1] in ("&", "?", ",", ";") or start == operator + 1 and text[operator] == "="
    if end == start or not (closed or _LINE_END.match(text, stop)) or _EXPRESSION.match(text, start) or _is_call(ahead, start):
        return None
    return None if _reads_as_name(text, start, end, operator) else (start, end)


def assigned_literals(text: str) -> list[Span]:
    """Literals that reach a sensitive name, by assignment or through other names."""
    if "=" not in text and ":" not in text:
        return []
    literals: dict[str, tuple[int, int]] = {}  # by name, as last assigned
    scores: dict[tuple[int, int], float] = {}
    ahead = _Ahead(text)
    stop = covered = 0  # ends of the last unquoted run, and of the last secret in one
    for m in _VALUE.finditer(text):
        names = [n for n in (_target(text, m.start()), _typed_target(text, m.start())) if n is not None]
        if not names:
            continue
        group = m.lastindex
        where = m.span(group) if group in (1, 2) else literals.get(m[3]) if group else None
        if where is None and m.start() >= covered:
            start = m.start(3) if group else m.end()
            if start >= stop:
                stop = _BARE.match(text, start).end()
            where = _bare_value(ahead, start, stop, m.start())
        for name in names:
            if where is None:
                literals.pop(name, None)
                continue
            literals[name] = where
            weight = name_weight(name)
            if weight:
                scores[where] = max(scores.get(where, 0.0), weight * randomness(text[where[0]:where[1]]))
                if scores[where] >= LEAST_SCORE:
                    covered = max(covered, where[1])
    return [Span(a, 3, b) for (a, b), score in scores.items() if score >= LEAST_SCORE]


def find_secrets(text: str | None) -> list[Span]:
    """All spans of a text by start, then kind; positions count code points, ends are exclusive."""
    text = text or ""
    return sorted(known_formats(text) + assigned_literals(text))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every text: ``(<id_col>, spans)``, spans an array of ``(kind, start, end)`` in order.

    NULL texts count as empty and have none. Repeated rows are scanned each on
    its own. Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for t in tables:
            found = [[(KINDS[s.kind], s.start, s.end) for s in find_secrets(x.as_py())] for x in t.column(1)]
            yield pa.record_batch([t.column(0), pa.array(found, kind)], ["id", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(batches, "id long, spans array<struct<kind: string, start: long, end: long>>").withColumnRenamed("id", id_col)


def redact_text(text: str, mask: str = "[REDACTED]") -> str:
    """The text with each run of overlapping secrets replaced by ``mask``; of assignments, the value alone goes."""
    spans = []
    for s in find_secrets(text):
        m = ASSIGN.match(text, s.start) if s.kind == 0 else None
        spans.append(m.span(2) if m else (s.start, s.end))
    kept, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, end)
    return "".join(kept) + text[at:]


def redact(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The same rows and columns with secrets masked in ``text_col``; ``length_col``, if present, follows.

    Texts without secrets, NULL ones too, stay as they are.
    """
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_col)

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            texts = pa.array([None if (text := x.as_py()) is None else redact_text(text) for x in t.column(at)], t.schema.field(at).type)
            yield t.set_column(at, t.schema.field(at), texts)

    clean = docs.mapInArrow(batches, docs.schema)
    if length_col in docs.columns:
        changed = F.length(text_col).cast(docs.schema[length_col].dataType)
        clean = clean.withColumn(length_col, F.coalesce(changed, length_col))
    return clean


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in all documents: counts of the known formats, a digest of their spans, and all spans."""
    spans = scan(spark.read.parquet(f"{source_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(found: Column | str) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return spans.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
                        listed("spans").alias("spans"), count("literal").alias("n_literal"))
