"""Find credentials in texts.

One Aho-Corasick pass over a text finds every keyword at once. Only where a
keyword stands is a regular expression tried, anchored there. Tokens that carry
a checksum in their last characters are kept only if it is right. Long
hexadecimal runs have no keyword; a direct search finds them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Kinds of secrets, in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "checked")
BASE_KINDS = KINDS[:3]

# Lower-case keywords and the kind each one may start.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
    "apikey": "assign", "api_key": "assign",
    "akia": "access",
    # Prefixes of access tokens whose last six characters are a checksum.
    "ghp_": "checked", "gho_": "checked", "ghu_": "checked", "ghs_": "checked", "ghr_": "checked",
    "npm_": "checked",
}
# A value assigned to a keyword, matched in the text with A-Z lower-cased.
ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
MIN_VALUE, MIN_ACCESS = 6, 20
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
]))


class Span(NamedTuple):
    """A secret: its kind and its place in code points, end exclusive."""

    kind: str
    start: int
    end: int


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def _checksum(body: str) -> str:
    """CRC-32 of a token's random part in base 62, six digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def find_secrets(text: str | None, automaton: ahocorasick.Automaton) -> list[Span]:
    """All secrets of a text, ordered by start and then kind; none in a null or empty text.

    Within a kind, matches are taken from the left and never overlap; a match that
    is too short to be a secret is dropped but still uses up its characters.
    """
    if not text:
        return []
    # Only A-Z change, so places in the lower-cased text are places in the text.
    lowered = text.encode().lower().decode()
    found = [Span("hex", *m.span()) for m in HEX.finditer(text)]
    free = dict.fromkeys(KINDS, 0)
    for last, (length, kind) in automaton.iter(lowered):
        start = last + 1 - length
        if start < free[kind]:
            continue
        if kind == "assign":
            match = ASSIGNED.match(lowered, start)
            good = match and len(match[1]) >= MIN_VALUE
        elif kind == "access":
            match = ACCESS.match(text, start)
            good = match and len(match[0]) >= MIN_ACCESS
        else:
            match = CHECKED.match(text, start)
            good = match and _checksum(match[1]) == match[2]
        if match:
            free[kind] = match.end()
        if good:
            found.append(Span(kind, *match.span()))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def with_secrets(documents: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """``documents`` with the secrets of every whole text as an array of (kind, start, end).

    An existing column named ``spans`` is replaced. A null text has no secrets.
    """
    source = documents.drop(spans)
    schema = T.StructType([*source.schema.fields, T.StructField(spans, SPANS)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[s._asdict() for s in find_secrets(t, automaton)] for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, spans])

    return source.mapInArrow(scan, schema)


def mask_secrets(documents: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; other columns are unchanged.

    Overlapping secrets of different kinds are masked as one. Texts without
    secrets, null texts and empty texts stay as they are.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            place = batch.schema.get_field_index(text)
            masked = [_masked(t, find_secrets(t, automaton), mask) for t in batch.column(place).to_pylist()]
            columns = list(batch.columns)
            columns[place] = pa.array(masked, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return documents.mapInArrow(scan, documents.schema)


def _masked(text: str | None, spans: list[Span], mask: str) -> str | None:
    if not spans:
        return text
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at:span.start], mask]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])
