"""Scan of texts for credentials.

Three patterns find credentials by their form.  A small lexer adds those that only
the surrounding code gives away: it reads assignments of source and configuration
syntax as pairs of a name and a literal, follows names that are assigned to
other names, and scores each literal by the names it ends up under.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snapflat.llm.passages import documents
from snapflat.sources.tables import read_table

KINDS = ("assign", "access", "hex", "named")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_OPERATOR = re.compile(r":=|=>|[:=]")
_NAME = re.compile(r"""([A-Za-z_][\w.-]{0,99})["'\])]{0,2}[\x20\t]*\Z""", re.A)
_VALUE = re.compile(r"""[\x20\t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"',;(){}\[\]]+))""")
_REFERENCE = re.compile(r"[$]?\{?([A-Za-z_][\w.]*)\}?", re.A)
#: A type between a name and its value.  Names of types are capitalised but for the built-in ones.
_TYPE = r"""[&*]{0,2}(?:'\w+[\x20\t]+)?(?:mut[\x20\t]+)?(?:[A-Za-z_]\w*+(?:\.|::)){0,4}
    (?:(?:str|string|bytes?|char|int|float|bool|any|object|unknown|undefined|null|list|dict|tuple|set|type)\b|[A-Z][A-Z0-9_]*+[a-z]\w*+|None\b)
    (?:\[[^\]\n=]{0,80}\]{1,3}|<[^>\n=]{0,80}>{1,3}){0,3}[?!]?"""
_TYPED = re.compile(rf"""[\x20\t]*({_TYPE}(?:[\x20\t]*\|[\x20\t]*{_TYPE}){{0,5}})
    (?:[\x20\t]+=(?=[\x20\t]+\S)|[\x20\t]*=(?=[\x20\t]*["']))""", re.A | re.X)
#: The same without a colon, as in Go.
_TYPE_BEHIND = re.compile(r"""(?:\bvar[\x20\t]+(\w+)[\x20\t]+[*\[\]]{0,4}[A-Za-z_][\w.]*
    |\b(?!(?:var|let|const|static|final|auto)\b)(\w+)[\x20\t]+[*\[\]]{0,4}(?:string|byte|rune))[\x20\t]*\Z""", re.A | re.X)
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(r"(?i)x{4,}|change.?me|example|placeholder|your[_-]|dummy|<.*>|\$\{.*\}|\*{3,}")

#: How much a part of a name says that its value is secret.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "credentials": 3,
    "token": 2, "apikey": 3, "bearer": 2, "private": 1, "key": 1, "auth": 1, "api": 1, "access": 1, "signing": 1,
}
LEAST_SCORE = 4
LEAST_LENGTH = 8


def _score(name: str, value: str) -> int:
    """Weight of the name's parts, and of a value that looks random rather than worded."""
    if len(value) < LEAST_LENGTH or _PLACEHOLDER.search(value) or " " in value:
        return 0
    named = sum(SENSITIVE.get(part.lower(), 0) for part in set(_PARTS.findall(name)))
    kinds = sum(bool(re.search(c, value)) for c in ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9]"))
    return named + (kinds >= 2) + (kinds >= 3) if named > 1 else 0


def named_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that are assigned, directly or through other names, to a sensitive name."""
    literals: dict[str, tuple[int, int]] = {}
    found = set()
    done = 0
    for operator in _OPERATOR.finditer(text):
        if operator.start() < done:
            continue
        before = max(0, operator.start() - 104), operator.start()
        name = _NAME.search(text, *before)
        if not name:
            continue
        own, end, kind = name[1], operator.end(), ""
        if operator[0] == ":" and (typed := _TYPED.match(text, end)):
            end = done = typed.end()
            kind = typed[1]
        elif operator[0] == "=" and (typed := _TYPE_BEHIND.search(text, *before)):
            own = typed[1] or typed[2]
        value = _VALUE.match(text, end)
        if not value:
            continue
        span = value.span(value.lastindex)
        reference = _REFERENCE.fullmatch(text, *span) if value.lastindex == 3 else None
        if reference:
            span = literals.get(reference[1], span if any(c.isdigit() for c in reference[1]) else None)
        if span:
            literals[own] = span
            # A type such as SecretStr tells as much as a name.
            if _score(f"{own} {kind}", text[slice(*span)]) >= LEAST_SCORE:
                found.add(span)
    return sorted(found)


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """Start, index of the kind in :data:`KINDS` and end of every credential, in order."""
    text = text or ""
    spans = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_LENGTH]
        spans += [(a, 3, b) for a, b in named_literals(text) if not any(s <= a and b <= e for s, _, e in spans)]
    return sorted(spans)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_secrets(t.as_py()) for t in batch["text"]]
        counts = [pa.array([sum(k == kind for _, k, _ in spans) for spans in found], pa.int64()) for kind in range(len(KINDS))]
        base = [sha256(_written([s for s in spans if s[1] < 3]).encode()).hexdigest() for spans in found]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *counts[:3], pa.array(base, pa.string()), pa.array(map(_written, found), pa.string()), counts[3]],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_named"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Credentials in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns per row ``doc_id``, the number of
    spans of each kind, ``spans`` as ``kind:start:end`` in code points (end exclusive) joined by commas, and
    ``base_sha256``, the digest of the same text for the three pattern kinds alone.  A null text is empty.
    """
    return documents(docs).mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_named long")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the credentials found in it."""
    return scan_secrets(read_table(spark, base, "documents"))
