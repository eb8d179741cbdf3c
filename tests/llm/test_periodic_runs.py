"""Runs of repeated words against a search of every period, on texts made here."""

from __future__ import annotations

import hashlib
import random

import pytest
from puckworks.llm.periodic_runs import find_runs


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs, by comparing each word with the one a period on."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                own = words[start : i + q]
                smaller = any(own[p:] == own[:-p] for p in range(1, q))
                if i > start and len(own) >= max(6, 4 * q) and not smaller:
                    found.append((start, len(own), q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_repetitions(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts(seed: int) -> list[str]:
    """Short texts of few words, many of them periodic in part."""
    rng, found = random.Random(seed), []
    for _ in range(400):
        words: list[str] = []
        for _ in range(rng.randrange(8)):
            unit = rng.choices(["a", "B", "b", "çé"], k=rng.randrange(1, 7))
            words += (unit * 9)[: rng.randrange(1, 9 * len(unit))] if rng.random() < 0.6 else rng.choices("abcdefgh", k=8)
        found.append(rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t ", "\n"]).join(words))
    return found


ODD = [None, "", " \n", "one", "a " * 5, "a " * 6, "x y " * 40_000, "漢字 " * 7 + "end", "no-break space " * 6, "a b a b a b a b " * 3]


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_equal_a_search_of_every_period(spark, seed):
    rows = list(enumerate([*ODD, *texts(seed)])) + [(4, "a " * 5)]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(found) == len(rows)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in found:
        words = [w for w in (dict(rows)[r["doc_id"]] or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = [(0, 80_000, 2)] if len(words) == 80_000 else every_run(words)
        assert [tuple(x) for x in r["runs"]] == runs and r["n_runs"] == len(runs)
        top = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (r["start"], r["length"], r["period"]) == top
        assert r["exponent_milli"] == (1000 * top[1] // top[2] if runs else None)
        assert r["runs_sha256"] == digest("".join(f"{a},{n},{q}\n" for a, n, q in runs))
        assert r["collapsed_sha256"] == digest(without_repetitions(words, runs))
