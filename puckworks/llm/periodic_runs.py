"""Stretches of text that repeat the same words over and over, found in a grammar.

Re-Pair replaces frequent pairs of neighbouring words by new symbols, again and
again, until no pair is frequent; what is left is joined two by two. Every
symbol then stands for a stretch of words made of two parts. A run of repeated
words lies within some symbol and crosses the border of its two parts, so it is
enough to look for runs at that one border, once per symbol, however often the
symbol occurs. The runs found are carried over to all its places, and those
inside a longer run of the same period are dropped.

All texts of a batch are compressed side by side, in numpy arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckworks.llm.words import Words, mixed, slices, words_of

#: Periods a run must hold, and words it must have.
REPEATS, SHORTEST = 4, 6
#: Occurrences from which a pair gets a symbol. In a run, each pair occurs at least so often.
FREQUENT = 3

_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Symbols(NamedTuple):
    """Occurrences of symbols: what they stand for, and the word numbers of start, border and end."""

    names: np.ndarray
    starts: np.ndarray
    borders: np.ndarray
    ends: np.ndarray


def frequent_pairs(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Name and number of occurrences of the pair that begins at each symbol; 0 where a text ends."""
    pairs = mixed((names[:-1] * _LEFT) ^ mixed(names[1:] + _RIGHT) ^ text[:-1].astype(np.uint64) * _RIGHT)
    pairs[text[:-1] != text[1:]] = 0
    order = np.argsort(pairs)
    cuts = np.flatnonzero(np.diff(pairs[order], prepend=~pairs[order[:1]]))
    often = np.empty(len(pairs), np.int64)
    often[order] = np.repeat(np.diff(cuts, append=len(pairs)), np.diff(cuts, append=len(pairs)))
    often[pairs == 0] = 0
    return pairs, often


def replaced_pairs(pairs: np.ndarray, often: np.ndarray) -> np.ndarray:
    """Places of the pairs that are replaced now: the most frequent among those that overlap."""
    # Pairs as frequent as each other go by name, which is the same order everywhere.
    padded = np.concatenate([[0], often, [0]]), np.concatenate([[np.uint64(0)], pairs, [np.uint64(0)]])
    beats = lambda n, p: (often > n) | ((often == n) & (pairs >= p))
    wins = (often >= FREQUENT) & beats(padded[0][:-2], padded[1][:-2]) & beats(padded[0][2:], padded[1][2:])
    places = np.flatnonzero(wins)
    # Of equal symbols in a row, each pair overlaps the next: take every other one.
    new = np.diff(places, prepend=-2) != 1
    first = np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))
    return places[(np.arange(len(places)) - first) % 2 == 0]


def grammar(words: np.ndarray, firsts: np.ndarray) -> Iterator[Symbols]:
    """All symbols of the texts' grammars, turn by turn.

    ``words`` holds the word ids of all texts in a row, and ``firsts`` the
    place of each text's first word, with the total last.
    """
    starts = np.arange(len(words))
    ends, names = starts + 1, words
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    settled = []  # symbols of texts that have no frequent pair left
    while len(names) > 1:
        pairs, often = frequent_pairs(names, text)
        at = replaced_pairs(pairs, often)
        going = np.zeros(len(firsts), bool)
        going[text[at]] = True
        done = ~going[text]
        settled.append((text[done], starts[done], ends[done]))
        if not len(at):
            break
        yield Symbols(pairs[at], starts[at], starts[at + 1], ends[at + 1])
        names, ends = names.copy(), ends.copy()
        names[at], ends[at] = pairs[at], ends[at + 1]
        left = ~done
        left[at + 1] = False
        names, starts, ends, text = names[left], starts[left], ends[left], text[left]
    else:
        settled.append((text, starts, ends))
    text, starts, ends = map(np.concatenate, zip(*settled))
    order = np.argsort(starts)
    text, starts, ends = text[order], starts[order], ends[order]
    while len(text):  # join what is left two by two
        place = np.arange(len(text)) - np.searchsorted(text, text)
        second = np.flatnonzero(place % 2 == 1)
        if not len(second):
            return
        # These stand in one place each, which serves as their name.
        yield Symbols(starts[second].astype(np.uint64), starts[second - 1], starts[second], ends[second])
        ends[second - 1] = ends[second]
        left = place % 2 == 0
        text, starts, ends = text[left], starts[left], ends[left]


class Stretches:
    """Comparison of stretches of words by running sums of their hashes."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        powers = np.full(len(words) + 1, _LEFT)
        powers[0] = 1
        self.powers = np.cumprod(powers, dtype=np.uint64)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mixed(words) * self.powers[:-1], out=self.sums[1:])

    def squares(self, starts: np.ndarray, periods: np.ndarray) -> np.ndarray:
        """Whether the first ``periods`` words of each stretch come twice in a row. May err for yes, never for no."""
        middle = starts + periods
        first, second = self.sums[middle] - self.sums[starts], self.sums[middle + periods] - self.sums[middle]
        return first * self.powers[periods] == second

    def extent(self, start: int, period: int, low: int, high: int) -> tuple[int, int]:
        """The stretch around ``start`` in which words ``period`` apart are the same, between two limits."""
        words, begin, end, step = self.words, start, start, 64
        while end + period < high:
            stop = min(end + step, high - period)
            same = words[end:stop] == words[end + period : stop + period]
            if not same.all():
                end += int(same.argmin())
                break
            end, step = stop, 2 * step
        step = 64
        while begin > low:
            stop = max(begin - step, low)
            same = words[stop:begin] == words[stop + period : begin + period]
            if not same.all():
                begin -= int(same[::-1].argmin())
                break
            begin, step = stop, 2 * step
        return begin, end + period


#: Borders and periods that are looked at together.
_TRIED = 1 << 20


def _candidates(stretches: Stretches, found: Symbols, ahead: bool) -> tuple[np.ndarray, np.ndarray]:
    """(symbol, period) where the words next to the border, on one side, come twice in a row."""
    room = (found.ends - found.borders if ahead else found.borders - found.starts) // 2
    longest = np.minimum(room, (found.ends - found.starts) // REPEATS)
    before = np.concatenate([[0], np.cumsum(longest)])
    words, hits = stretches.words, [(np.empty(0, np.int64), np.empty(0, np.int64))]
    first = 0
    while first < len(longest):
        last = max(first + 1, int(np.searchsorted(before, before[first] + _TRIED, "right")) - 1)
        symbol = np.repeat(np.arange(first, last), longest[first:last])
        period = np.arange(before[first], before[last]) - before[symbol] + 1
        border = found.borders[symbol]
        same = words[border] == words[border + period] if ahead else words[border - 1] == words[border - 1 - period]
        symbol, period, border = symbol[same], period[same], border[same]
        square = stretches.squares(border if ahead else border - 2 * period, period)
        hits.append((symbol[square], period[square]))
        first = last
    return tuple(map(np.concatenate, zip(*hits)))


def crossing_runs(stretches: Stretches, found: Symbols) -> Iterator[tuple[int, int, int, int]]:
    """(symbol, start, length, period) of the runs across the border of each symbol."""
    for ahead in (True, False):
        symbols, periods = _candidates(stretches, found, ahead)
        cuts = np.flatnonzero(np.diff(symbols, prepend=-1, append=-1)).tolist() if len(symbols) else []
        for first, last in zip(cuts, cuts[1:]):
            symbol, own = int(symbols[first]), periods[first:last]
            low, border, high = int(found.starts[symbol]), int(found.borders[symbol]), int(found.ends[symbol])
            i = 0
            while i < len(own):
                period = int(own[i])
                start, end = stretches.extent(border if ahead else border - 2 * period, period, low, high)
                if end - start >= max(SHORTEST, REPEATS * period):
                    yield symbol, start, end - start, period
                # Longer periods whose two copies lie in this stretch repeat the same words.
                inside = (end - border if ahead else border - start) // 2
                i = max(i + 1, int(np.searchsorted(own, inside, "right")))


def maximal_runs(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in the texts, by start and then period."""
    stretches, found = Stretches(words), []
    for symbols in grammar(words, firsts):
        order = np.argsort(symbols.names, kind="stable")
        cuts = np.flatnonzero(np.diff(symbols.names[order], prepend=~symbols.names[order[:1]]))
        once = Symbols(*(x[order[cuts]] for x in symbols))
        ends = np.append(cuts[1:], len(order))
        for symbol, start, length, period in crossing_runs(stretches, once):
            places = symbols.starts[order[cuts[symbol] : ends[symbol]]]
            own = np.empty((len(places), 3), np.int64)
            own[:] = 0, length, period
            own[:, 0] = places + (start - once.starts[symbol])
            found.append(own)
    if not found:
        return np.empty((0, 3), np.int64)
    runs = np.unique(np.concatenate(found), axis=0)
    start, length, period = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))].T
    # Within a period, a part of a run ends no later than something that began before it.
    reach = np.maximum.accumulate(start + length + period * (len(words) + 1))
    part = np.append(False, (start + length + period * (len(words) + 1))[1:] <= reach[:-1])
    runs = np.stack([start, length, period], axis=1)[~part]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: Words, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the words outside repetitions, joined by one space, and where each text begins (with the end last).

    Of each run only the first period is kept.
    """
    edges = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    text = np.repeat(np.arange(len(words.firsts) - 1), np.diff(words.firsts))[kept]
    starts, ends = words.starts[kept], words.ends[kept]
    follows = np.diff(text, prepend=-1) == 0  # has a kept word before it in its text
    data = words.data.copy()
    data[starts[follows] - 1] = 0x20  # white space stands before every such word
    marks = np.zeros(len(data) + 1, np.int8)
    marks[starts - follows] += 1
    marks[ends] -= 1
    sizes = np.bincount(text, ends - starts + follows, len(words.firsts) - 1).astype(np.int64)
    return data[np.cumsum(marks[:-1], dtype=np.int8) > 0], np.concatenate([[0], np.cumsum(sizes)])


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each whole text.

    A run is a stretch in which words a period apart are the same, with at
    least four periods and six words, that cannot be made longer. Columns:
    doc_id; n_runs; start, length, period and exponent_milli (a thousand times
    length by period) of the longest run, null if there is none; runs_sha256, a
    digest of all runs as lines ``start,length,period``; collapsed_sha256, a
    digest of the text without repetitions, words joined by one space; and
    runs, all of them. Words are what stands between ASCII white space, and
    count from 0. Missing and empty texts have no runs; repeated rows repeat.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    names = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256", "runs"]
    digest = lambda data: hashlib.sha256(data).hexdigest()

    def rows(words: Words) -> Iterator[tuple]:
        runs = maximal_runs(words.hashes, words.firsts)
        data, offsets = collapsed(words, runs)
        cuts = np.searchsorted(runs[:, 0], words.firsts)
        for i, first in enumerate(words.firsts[:-1].tolist()):
            own = [(start - first, length, period) for start, length, period in runs[cuts[i] : cuts[i + 1]].tolist()]
            top = min(own, key=lambda r: (-r[1], r[0], r[2]), default=None)
            longest = (*top, 1000 * top[1] // top[2]) if top else (None,) * 4
            written = "".join(f"{a},{n},{q}\n" for a, n, q in own).encode()
            yield len(own), *longest, digest(written), digest(data[offsets[i] : offsets[i + 1]]), [dict(zip(("start", "length", "period"), r)) for r in own]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [row for _, _, words in words_of(batch.column("text"), lower=False) for row in rows(words)]
            kinds = [*[pa.int64()] * 5, pa.string(), pa.string(), pa.list_(run)]
            columns = [pa.array([r[i] for r in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    whole = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, f"doc_id long, {whole}, runs array<struct<start: long, length: long, period: long>>")
