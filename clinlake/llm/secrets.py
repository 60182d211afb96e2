"""Find credentials in texts: known forms, and strings too random to be language.

The known forms are assignments (``password=...``), cloud access keys and long
hexadecimal runs.  Other credentials have no fixed form, so a window slides
over every long candidate string and its Shannon entropy is kept up to date
from character counts, one character in and one out.  A window counts when
its entropy exceeds the limit of the string's character class.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clinlake.llm.text import per_slice

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
JOINTS = "+/_=-"

# Strings that look random but are public identifiers or placeholders.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUID
    r"[0-9+/_=-]+",  # numbers and rulers
    r"([A-Za-z]+[-_/])*[A-Za-z]+",  # words, also joined ones
    r".*(EXAMPLE|example|XXXX|xxxx).*",  # placeholders
)


class CharacterClass(NamedTuple):
    """Strings wholly of ``pattern`` are random if ``limit`` bits per character are exceeded."""

    pattern: str
    limit: float


CLASSES = (CharacterClass(r"[0-9a-fA-F]+", 3.0), CharacterClass(r"[A-Za-z0-9+/_=-]+", 3.75))
WINDOW = 20


def random_span(value: str, window: int, limit: float) -> tuple[int, int] | None:
    """From the first to the last window of ``value`` whose entropy exceeds ``limit``; None if there is none.

    With counts c in a window of w characters the entropy is log2(w) - sum(c * log2(c)) / w, so
    a step changes two terms of the sum only.
    """
    weight = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, most, first, last = 0.0, (math.log2(window) - limit) * window, None, 0
    for i, char in enumerate(value):
        n = counts.get(char, 0)
        counts[char] = n + 1
        if i >= window:
            gone = value[i - window]
            m = counts[gone]
            counts[gone] = m - 1
            if gone != char:
                total += weight[n + 1] - weight[n] + weight[m - 1] - weight[m]
        else:
            total += weight[n + 1] - weight[n]
        if i >= window - 1 and total < most:
            first = i - window + 1 if first is None else first
            last = i + 1
    return None if first is None else (first, last)


class Scanner:
    """Finds the spans of one text; holds the compiled allow-list."""

    def __init__(self, allowed: tuple[str, ...] = ALLOWED, window: int = WINDOW,
                 classes: tuple[CharacterClass, ...] = CLASSES):
        self.allowed = re.compile("|".join(f"(?:{x})" for x in allowed) or r"(?!)")
        self.window = window
        self.classes = [(re.compile(c.pattern), c.limit) for c in classes]

    def known(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(start, rank of the kind, end) of the known forms."""
        if ":" in text or "=" in text:
            for m in ASSIGN.finditer(text):
                if m.end(2) - m.start(2) >= 12:
                    yield m.start(), 0, m.end()
        for rank, pattern in ((1, ACCESS), (2, HEX)):
            for m in pattern.finditer(text):
                yield m.start(), rank, m.end()

    def pieces(self, text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, str]]:
        """Start and characters of what the known forms leave of each candidate, without the sign that joined them."""
        joined: list[list[int]] = []
        for start, _, end in found:
            if joined and start <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], end)
            else:
                joined.append([start, end])
        # Candidates and known spans are both in order, so each is passed once.
        following = 0
        for m in CANDIDATE.finditer(text):
            at = m.start()
            while following < len(joined) and joined[following][1] <= at:
                following += 1
            known = []
            while following < len(joined) and joined[following][0] < m.end():
                known.append(joined[following])
                if joined[following][1] > m.end():
                    break  # the next candidate may touch it too
                following += 1
            for start, end in [*known, (m.end(), m.end())]:
                first = at + (at > m.start() and text[at:at + 1] in JOINTS)
                last = start - (start < m.end() and text[start - 1:start] in JOINTS)
                if last - first >= self.window:
                    yield first, text[first:last]
                at = max(at, end)

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """All spans by start, then kind; random strings only outside the known forms."""
        found = sorted(self.known(text))
        random = []
        for start, value in self.pieces(text, found):
            if self.allowed.fullmatch(value):
                continue
            limit = next((limit for pattern, limit in self.classes if pattern.fullmatch(value)), None)
            if limit is not None and (span := random_span(value, self.window, limit)):
                random.append((start + span[0], 3, start + span[1]))
        return sorted(found + random)


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 scanner: Scanner | None = None) -> DataFrame:
    """The id of every row and its ``secrets``: kind, start and end (exclusive) in characters.

    Null and empty texts have an empty list.  Repeated rows are kept, other columns are dropped.
    """
    scanner = scanner or Scanner()
    ids = docs.select(id_column, text_column).toDF("id", "text")

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in scanner.spans(text)] if text else []
                for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, _ARROW_SPANS)], ["id", "secrets"])

    schema = T.StructType([ids.schema["id"], T.StructField("secrets", SPANS)])
    return ids.mapInArrow(per_slice(scan, "text"), schema).withColumnRenamed("id", id_column)


def redact(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    """``text`` with every span, overlapping ones joined, replaced by ``mask``."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, text_column: str = "text", mask: str = "[secret]",
                   scanner: Scanner | None = None) -> DataFrame:
    """All rows and columns, with every secret in the text replaced by ``mask``; null texts stay null."""
    scanner = scanner or Scanner()

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text and redact(text, scanner.spans(text), mask) for text in batch.column(text_column).to_pylist()]
        at = batch.schema.get_field_index(text_column)
        return batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(per_slice(clean, text_column), docs.schema)
