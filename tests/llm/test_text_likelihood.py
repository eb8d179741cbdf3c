"""Text probabilities: plain word counts by hand, and a model that must beat them on held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from puckworks.llm import text_likelihood
from puckworks.llm.text_likelihood import Model, Tokens, score_texts
from puckworks.llm.words import Words

PLACES = ["river", "harbour", "meadow", "castle", "bridge", "market"]


def story(seed: int) -> str:
    """Sentences in which each word tells much about the next, and one name that comes back."""
    rng = random.Random(seed)
    name = f"Name{seed}"
    return " ".join(f"{name} walked to the {rng.choice(PLACES)} and came back from there." for _ in range(rng.randrange(1, 12)))


@pytest.mark.parametrize("coded", [text_likelihood.CODED, 8])
def test_scores(spark, monkeypatch, coded):
    monkeypatch.setattr(text_likelihood, "CODED", coded)
    rows = [(i, story(i), 1.0) for i in range(600)]
    rows += [(700, None, 0.0), (701, "", 0.0), (702, " \n", 0.0), (None, "the river", 0.0), (5, story(5), 0.0), (703, "the " * 70_000, 0.0)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(4)).collect()
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + [None]
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, text, _ in rows if not out(i) for w in tokens(text))
    total, texts = sum(counts.values()), {i: tokens(text) for i, text, _ in rows}
    assert len(found) == len(rows)
    for r in found:
        own = texts[r["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (out(r["doc_id"]), len(own), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in own) and r["base_score"] == pytest.approx(base, rel=1e-9)
        assert r["score"] < 0
    held = [r for r in found if r["held_out"] and r["doc_id"] < 600]
    assert sum(r["score"] for r in held) > 0.7 * sum(r["base_score"] for r in held)


def test_chances_of_all_next_words_add_up_to_one():
    names = np.arange(40, dtype=np.uint64) * np.uint64(1 << 50)
    model = Model(1000, 40, names, np.arange(1, 41))
    rng = np.random.default_rng(1)
    model.weights = rng.uniform(-0.2, 0.6, model.weights.shape).astype(np.float32)
    model.after = rng.standard_normal(len(model.after)).astype(np.float32)
    before, total = rng.choice(names[1:], 30), 0.0
    for word in [*names, np.uint64(7)]:  # the last one stands for all rare words
        own = np.append(before, word)
        tokens = Tokens(own, np.zeros(31, int), np.zeros(31, int))
        total += 10 ** model.coded_score(tokens, model.leaves(own))[-1]
    assert total == pytest.approx(1, abs=1e-4)


def test_long_texts_are_cut_into_pieces():
    sizes = [0, 3 * text_likelihood.PIECE + 5, 2]
    hashes = np.arange(1, sum(sizes) + 1, dtype=np.uint64)
    none = np.empty(0, np.int64)
    tokens = Tokens.of(Words(none, none, none, hashes, np.concatenate([[0], np.cumsum(sizes)])))
    parts = list(tokens.parts())
    assert len(parts) > 1 and np.array_equal(np.concatenate([p.names for p in parts]), tokens.names)
    assert all(np.bincount(p.piece).max() <= text_likelihood.PIECE for p in parts)
