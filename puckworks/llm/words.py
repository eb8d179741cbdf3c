"""Words of many texts at once, as numpy arrays over their joined bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer text is taken alone.
CHUNK_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: An odd multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, at least ``size`` of each."""
    if len(_POWERS[0]) < size:
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(max(size, CHUNK_BYTES + 1), factor, np.uint64)
            factors[0] = 1
            _POWERS[i] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS[0], _POWERS[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _LOWER[data]


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (with the end last)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what is made from a batch at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most CHUNK_BYTES together, or of one text."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, numbers: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from one running sum over all bytes.

    Another table of 256 ``numbers``, which stand for the bytes, gives another hash.
    """
    powers, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    values = data.astype(np.uint64) + np.uint64(1) if numbers is None else numbers[data]
    np.cumsum(values * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """Words of a range of texts: byte positions, hashes, and the words before each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray  # number of the first word of each text, with the total last

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
        """Words between ASCII white space, with A-Z lower-cased unless ``lower`` is off."""
        data = lowered(data) if lower else data
        inner = ~_SPACE[data]
        begins, ends = inner.copy(), inner.copy()
        begins[1:] &= ~inner[:-1]
        ends[:-1] &= ~inner[1:]
        filled = np.diff(offsets) > 0  # a word also begins and ends where its text does
        first, last = offsets[:-1][filled], offsets[1:][filled] - 1
        begins[first], ends[last] = inner[first], inner[last]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        return cls(data, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def words_of(texts: pa.Array, lower: bool = True) -> Iterator[tuple[int, int, Words]]:
    """(first text, end, their words) for ranges of the given texts."""
    data, offsets = joined_bytes(texts)
    for first, last in chunks(offsets):
        part = offsets[first : last + 1]
        yield first, last, Words.of(data[part[0] : part[-1]], part - part[0], lower)
