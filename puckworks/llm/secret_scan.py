"""Secrets in text: known forms, and strings that look random.

Known forms are assignments to password-like names, access key ids and long
hexadecimal strings. Beyond these, a window slides over every long string of
one character class. Its Shannon entropy is kept up to date from the counts of
the characters that enter and leave, and stretches above the class's threshold
are reported, unless the string is on the allow list.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KnownForm(NamedTuple):
    kind: str
    pattern: re.Pattern[str]
    group: int  # the group whose length decides
    length: int


KNOWN_FORMS = (
    KnownForm("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 6),
    KnownForm("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    KnownForm("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)


class CharacterClass(NamedTuple):
    kind: str
    pattern: re.Pattern[str]
    window: int
    bits: float  # entropy per character from which a window looks random


#: Letters and digits that change places more than once, unlike a word with a number.
_MIXED = r"(?<![0-9A-Za-z])(?!(?:[A-Za-z]+[0-9]*|[0-9]+[A-Za-z]*)(?![0-9A-Za-z]))"

#: Random base64 text reaches about 4.3 bits in 24 characters, words about 3.6.
#: The thresholds for 16 characters are passed by 99% of random strings of the alphabet.
CLASSES = (
    CharacterClass("random_hex", re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{24,}|[0-9A-F]{24,})(?![0-9A-Za-z])"), 24, 3.0),
    CharacterClass("random_base64", re.compile(r"[A-Za-z0-9+/_-]{24,}"), 24, 4.0),
    CharacterClass("random_short_hex", re.compile(_MIXED + r"(?:[0-9a-f]{16,}|[0-9A-F]{16,})(?![0-9A-Za-z])"), 16, 2.6),
    CharacterClass("random_one_case", re.compile(_MIXED + r"(?:[0-9a-z]{16,}|[0-9A-Z]{16,})(?![0-9A-Za-z])"), 16, 3.0),
    CharacterClass("random_letters_digits", re.compile(_MIXED + r"[0-9A-Za-z]{16,}(?![0-9A-Za-z])"), 16, 3.3),
)

#: Strings that look random and are harmless: ids in UUID form, sample keys, paths and names made of words.
ALLOWED = re.compile(
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|.*(?:EXAMPLE|example).*"
    r"|[^0-9]*|[0-9]*"
    r"|(?:[A-Za-z]+|[0-9]+)(?:[/_+-]+(?:[A-Za-z]+|[0-9]+))*[/_+-]*"
)


def random_stretches(text: str, window: int, bits: float) -> list[tuple[int, int]]:
    """Stretches of ``text`` covered by windows of at least ``bits`` entropy per character."""
    # entropy = log2(w) - sum(c * log2(c)) / w over the counts c in the window
    weight = [0.0, *(c * math.log2(c) for c in range(1, window + 1))]
    most = (math.log2(window) - bits) * window
    counts: dict[str, int] = {}
    total, stretches = 0.0, []
    for i, entering in enumerate(text):
        if i >= window:  # first, so that no count exceeds the window
            c = counts[leaving := text[i - window]]
            counts[leaving] = c - 1
            total += weight[c - 1] - weight[c]
        c = counts.get(entering, 0)
        counts[entering] = c + 1
        total += weight[c + 1] - weight[c]
        if i >= window - 1 and total <= most + 1e-9:
            start = i - window + 1
            if stretches and start <= stretches[-1][1]:
                stretches[-1] = (stretches[-1][0], i + 1)
            else:
                stretches.append((start, i + 1))
    return stretches


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known forms, by start and then by kind."""
    found = []
    for kind, form in enumerate(KNOWN_FORMS):
        found += [(m.start(), kind, m.end()) for m in form.pattern.finditer(text) if len(m[form.group]) >= form.length]
    return sorted(found)


def random_strings(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of random-looking stretches; kinds count on from the known forms.

    A string in which one class has found a stretch is left alone by the later ones.
    """
    found: list[tuple[int, int, int]] = []
    taken = bytearray(len(text))
    for kind, chars in enumerate(CLASSES, len(KNOWN_FORMS)):
        for m in chars.pattern.finditer(text):
            if not ALLOWED.fullmatch(m[0]) and taken.find(1, m.start(), m.end()) < 0:
                for a, b in random_stretches(m[0], chars.window, chars.bits):
                    found.append((m.start() + a, kind, m.start() + b))
                    taken[m.start() + a : m.start() + b] = b"\1" * (b - a)
    return found


_KINDS = [x.kind for x in (*KNOWN_FORMS, *CLASSES)]


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{_KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each whole text.

    Columns: doc_id; n_assign, n_access and n_hex, the counts of the known
    forms; base_sha256, a digest of their spans; and spans, all spans as
    ``kind:start:end`` joined by commas, in order of start (code points, end
    exclusive). Random stretches inside a known form are not listed again. Missing and empty texts have none; repeated rows repeat.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

    def row(text: str | None) -> tuple[int, int, int, str, str]:
        known = known_secrets(text or "")
        kinds = [kind for _, kind, _ in known]
        digest = hashlib.sha256(_written(known).encode()).hexdigest()
        inside = lambda x: any(start <= x[0] and x[2] <= end for start, _, end in known)
        new = [x for x in random_strings(text or "") if not inside(x)]
        return kinds.count(0), kinds.count(1), kinds.count(2), digest, _written(sorted(known + new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in schema.split(", ")]
        types = [pa.int64()] * 3 + [pa.string()] * 2
        for batch in batches:
            rows = [row(x.as_py()) for x in batch.column("text")]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
