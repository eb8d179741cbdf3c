"""How likely each text is, by a language model that mixes predictions of bits.

Every common word has a code of a few bits, short for the most common ones, and
each bit is a question in a binary tree. Several predictors answer it from what
they counted in a context: the whole corpus, the corpus after the same word,
the text so far, and the text so far after the same word. Their answers are
added up in the logistic domain, with weights that depend on how much the text
has shown so far, and a last map corrects what the sum gets wrong. Weights and map are learnt
online, from each bit in turn, on a small sample.

Rare words share one code. Which of them it is follows from the text, if it
was there before, or else from the counts of the corpus, which Spark joins.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckworks.llm.intermediate import stored
from puckworks.llm.languages import held_out
from puckworks.llm.words import Words, slices, words_of

#: Words with a code of their own: the most common ones.
CODED = 1 << 16
#: Counters of the corpus for bits after the same word; contexts share them by hash.
SLOTS = 1 << 20
#: Tokens after which the counts of a text begin anew, which bounds memory.
PIECE = 1 << 13
#: Most texts, and most bytes of each, from which the weights are learnt.
SAMPLE, SAMPLE_BYTES = 256, 8_192
#: Bits between two updates of the weights, and the size of an update.
STEP, RATE = 256, 0.003
#: Places of the correcting map, from certainly 0 to certainly 1, in steps of half a unit.
PLACES = 33

END = 0  # stands for the end of a text among word hashes
_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LOG10 = 1 / np.log(10)
_AMOUNT = np.log2(np.arange(1, 33)).astype(np.int8)


def code_tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Huffman codes: the offset of each leaf's path, and the paths as node * 2 + bit."""
    order = np.argsort(counts, kind="stable")
    leaves, joined = deque(zip(counts[order].tolist(), order.tolist())), deque()
    size = len(counts)
    parent, side = np.zeros(2 * size, np.int64), np.zeros(2 * size, np.int64)
    for node in range(size, 2 * size - 1):
        weight = 0
        for bit in (0, 1):
            least = leaves if leaves and (not joined or leaves[0] <= joined[0]) else joined
            own, child = least.popleft()
            parent[child], side[child] = node, bit
            weight += own
        joined.append((weight, node))
    at, leaf, steps = np.arange(size), np.arange(size), []
    while len(at := at[inner := at < 2 * size - 2]):
        leaf = leaf[inner]
        steps.append((leaf, (parent[at] - size) * 2 + side[at]))
        at = parent[at]
    if not steps:
        return np.zeros(size + 1, np.int64), np.zeros(0, np.int32), np.zeros(1, np.float32)
    leaf, path = map(np.concatenate, zip(*steps))
    path = path[np.argsort(leaf, kind="stable")].astype(np.int32)
    leaf = np.sort(leaf)
    passed = np.bincount(path, counts[leaf], 2 * (size - 1)).reshape(-1, 2) + 0.5
    return np.searchsorted(leaf, np.arange(size + 1)), path, np.log(passed[:, 1] / passed[:, 0]).astype(np.float32)


def told_before(keys: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the earlier bits under the same key say of each bit, as log odds, and how much they are (0 to 5)."""
    places = np.uint64(len(keys).bit_length())
    packed = np.sort(keys << places | np.arange(len(keys), dtype=np.uint64))
    at = (packed & ((np.uint64(1) << places) - np.uint64(1))).view(np.int64)
    packed >>= places
    first = np.flatnonzero(np.diff(packed, prepend=~packed[:1]))
    start = np.repeat(first.astype(np.int32), np.diff(first, append=len(keys)))
    own = bits[at]
    ones = np.cumsum(own, dtype=np.int32) - own
    ones -= ones[start]
    count = np.arange(len(keys), dtype=np.int32) - start
    odds, amount = np.empty(len(keys), np.float32), np.empty(len(keys), np.int8)
    odds[at] = _log_odds((count - ones).astype(np.float32), ones.astype(np.float32))
    amount[at] = _AMOUNT[np.minimum(count, 31)]
    return odds, amount


@dataclass
class Tokens:
    """Tokens of texts in a row: word hashes, and the text and piece of each."""

    names: np.ndarray
    text: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Tokens:
        names = np.insert(words.hashes, words.firsts[1:], np.uint64(END))
        sizes = np.diff(words.firsts) + 1
        text = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return cls(names, text, np.cumsum(place % PIECE == 0) - 1)

    def parts(self) -> Iterator[Tokens]:
        """Whole pieces, a few at a time."""
        first = 0
        while first < len(self.names):
            last = first + 2 * PIECE
            last = int(np.searchsorted(self.piece, self.piece[last])) if last < len(self.names) else len(self.names)
            yield Tokens(self.names[first:last], self.text[first:last], self.piece[first:last] - self.piece[first])
            first = last


@dataclass
class Model:
    """What the corpus has taught: codes, counts, weights and the correcting map."""

    total: int  # tokens
    known: int  # distinct tokens
    words: np.ndarray  # hashes of the coded words, sorted
    counts: np.ndarray
    after: np.ndarray = field(default_factory=lambda: np.zeros(SLOTS, np.float32))  # log odds
    #: For each predictor and, last, for none: a weight by how much the text has told.
    weights: np.ndarray = field(default_factory=lambda: np.repeat(np.float32([[0.3]] * 4 + [[0]]), 24, axis=1))
    map: np.ndarray = field(default_factory=lambda: np.tile(np.arange(PLACES) / 2 - 8, (4, 1)).astype(np.float32))

    def __post_init__(self) -> None:
        rare = self.total - int(self.counts.sum())
        self.offsets, self.path, self.odds = code_tree(np.append(self.counts, max(rare, 1)))

    def leaves(self, names: np.ndarray) -> np.ndarray:
        """The code of each token; the last one is that of all rare words."""
        place = np.minimum(np.searchsorted(self.words, names), len(self.words) - 1)
        return np.where(self.words[place] == names, place, len(self.words))

    def questions(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Token number, node, bit and corpus counter of each bit of the tokens' codes."""
        sizes = self.offsets[leaves + 1] - self.offsets[leaves]
        token = np.repeat(np.arange(len(leaves)), sizes)
        step = self.path[np.arange(len(token)) + np.repeat(self.offsets[leaves] - (np.cumsum(sizes) - sizes), sizes)]
        previous = np.append(len(self.words) + 1, leaves[:-1]).astype(np.uint32)
        node = step >> 1
        slot = (previous[token] * np.uint32(0x9E3779B1) ^ node.astype(np.uint32)) * np.uint32(0x85EBCA6B)
        return token, node, (step & 1).astype(np.int8), slot >> np.uint32(33 - SLOTS.bit_length())

    def inputs(self, piece: np.ndarray, leaves: np.ndarray, asked: tuple, after: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """What each predictor says of each bit, as log odds, and which weights apply."""
        token, node, bit, _ = asked
        key = (piece[token] * np.int64(len(self.words) + 1) + node).astype(np.uint64)
        so_far, amount = told_before(key, bit)
        previous = np.append(0, leaves[:-1] + 1).astype(np.uint64)[token]
        mixed = (key * _FACTORS[0] ^ previous * _FACTORS[1]) * _FACTORS[0]
        after_same, amount_after = told_before(mixed >> np.uint64(len(token).bit_length()), bit)
        return [self.odds[node], after, so_far, after_same], np.minimum(amount_after, 3) * np.int8(6) + amount

    def mix(self, x: Iterable[np.ndarray], gate: np.ndarray) -> np.ndarray:
        mixed = self.weights[-1][gate]
        for answers, weight in zip(x, self.weights):
            mixed += answers * weight[gate]
        return np.clip(mixed, -30, 30)

    def corrected(self, mixed: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """The mean of the log odds and what the map makes of them."""
        place = np.clip(2 * mixed + PLACES // 2, 0, PLACES - 1.001)
        low = place.astype(np.int16)
        share, at = place - low, (gate // 6).astype(np.int16) * PLACES + low
        flat = self.map.ravel()
        return (mixed + flat[at] * (1 - share) + flat[at + 1] * share) / 2

    def learn(self, texts: list[str], zeros: np.ndarray, ones: np.ndarray) -> None:
        """Learn weights and map from a sample, given the corpus counters, which hold the sample too."""
        seen = np.full((2, *self.map.shape), 20.0) * _chance(np.stack([-self.map, self.map]))
        for turn in ("weights", "map"):
            for _, _, words in words_of(pa.array(texts, pa.string())):
                tokens = Tokens.of(words)
                leaves = self.leaves(tokens.names)
                token, node, bit, slot = asked = self.questions(leaves)
                # A text is not told what only it has taught.
                own = tokens.text[token] * SLOTS + slot.astype(np.int64)
                _, group = np.unique(own, return_inverse=True)
                n0, n1 = (counts[slot] - np.bincount(group, bit == b)[group] for b, counts in enumerate((zeros, ones)))
                x, gate = self.inputs(tokens.piece, leaves, asked, _log_odds(np.maximum(n0, 0), np.maximum(n1, 0)))
                if turn == "weights":
                    for first in range(0, len(bit), STEP):
                        some = slice(first, first + STEP)
                        said = [answers[some] for answers in x]
                        error = RATE * (bit[some] - _chance(self.mix(said, gate[some])))
                        for weight, answers in zip(self.weights, [*said, 1]):
                            weight += np.bincount(gate[some], error * answers, len(weight)).astype(np.float32)
                else:
                    place = np.clip(np.rint(2 * self.mix(x, gate) + PLACES // 2), 0, PLACES - 1).astype(np.int64)
                    np.add.at(seen, (bit, gate // 6, place), 1)
        self.map = np.log(seen[1] / seen[0]).astype(np.float32)

    def coded_score(self, tokens: Tokens, leaves: np.ndarray) -> np.ndarray:
        """Log10 probability of each token's code, given the tokens before it."""
        token, node, bit, slot = asked = self.questions(leaves)
        x, gate = self.inputs(tokens.piece, leaves, asked, self.after[slot])
        odds = self.corrected(self.mix(x, gate), gate)
        odds *= 1 - 2 * bit
        # Each token has a bit at least, as two codes are always there.
        return np.add.reduceat(np.log(1 + np.exp(odds)), np.flatnonzero(np.diff(token, prepend=-1))) * -_LOG10


def _chance(odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * odds)


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4))).astype(np.float32)


def _rare_words(tokens: Tokens, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Log10 probability of each rare token as far as its piece tells, and (piece, word, times) of distinct ones."""
    piece, names = tokens.piece[rare], tokens.names[rare]
    order = np.lexsort((names, piece))
    first = np.flatnonzero((np.diff(piece[order], prepend=-1) != 0) | (np.diff(names[order], prepend=np.uint64(END)) != 0))
    times = np.diff(first, append=len(order))
    earlier = np.empty(len(order), np.int64)  # the same word, earlier in the piece
    earlier[order] = np.arange(len(order)) - np.repeat(first, times)
    start = np.searchsorted(piece, piece)
    before = np.arange(len(order)) - start
    again = earlier > 0
    repeats = np.cumsum(again) - again
    repeats -= repeats[start] if len(start) else 0
    chance = np.where(again, (repeats + 0.5) * earlier / np.maximum(before, 1), before - repeats + 0.5) / (before + 1)
    return np.log10(chance), piece[order[first]], names[order[first]], times


def _train_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, words in words_of(batch.column("text")):
            names, counts = np.unique(np.append(words.hashes, np.full(len(words.firsts) - 1, END, np.uint64)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts)], ["word", "count"])


def train(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model of all given texts, and their word counts (word, count)."""
    spark, texts = docs.sparkSession, docs.select("text")
    counts = stored(texts.mapInArrow(_train_words, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")))
    known, total = counts.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    # The end of a text always has a code.
    common = counts.orderBy(F.col("word") != END, F.desc("count"), "word").limit(CODED).toArrow()
    words, often = common["word"].to_numpy().view(np.uint64), common["count"].to_numpy()
    if not len(words):
        words, often = np.array([END], np.uint64), np.array([0])
    order = np.argsort(words)
    model = Model(total, known, words[order], often[order])
    shared = spark.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = shared.value, np.zeros(2 * SLOTS, np.int64)
        for batch in batches:
            for _, _, words in words_of(batch.column("text")):
                for part in Tokens.of(words).parts():
                    _, _, bit, slot = model.questions(model.leaves(part.names))
                    seen += np.bincount(slot * np.uint32(2) + bit.astype(np.uint32), minlength=2 * SLOTS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(seen[used])], ["counter", "count"])

    # Counters are few, whatever the size of the corpus.
    found = texts.mapInArrow(count, "counter int, count long").groupBy("counter").agg(F.sum("count").alias("count")).toArrow()
    seen = np.zeros(2 * SLOTS, np.float32)
    seen[found["counter"].to_numpy()] = found["count"].to_numpy()
    zeros, ones = seen.reshape(-1, 2).T
    small = docs.where(F.octet_length("text").between(1, SAMPLE_BYTES))
    sample = small.orderBy(F.xxhash64("doc_id", "text")).limit(SAMPLE).select("text").collect()
    model.after = _log_odds(zeros, ones)
    model.learn([r["text"] for r in sample], zeros, ones)
    return model, counts


def score_texts(docs: DataFrame) -> DataFrame:
    """The probability of each whole text under a model of the corpus.

    The model learns from all documents that are not held out. Columns:
    doc_id, held_out, n_tokens (words and one end), n_known (those that
    training has seen), train_tokens (tokens of all training texts),
    base_score (log10 probability if words were drawn by their counts, plus one, alone), score
    (log10 probability under the model) and bits_per_byte. Words are what
    stands between ASCII white space, with A-Z lower-cased. Missing and empty
    texts consist of their end; repeated rows give repeated results.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(7, 2).alias("held_out"), "text")
    model, counts = train(docs.where(~F.col("held_out")))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    base = np.log10((model.counts + 1) / (model.total + model.known + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            for first, _, words in words_of(batch.column("text")):
                for part in Tokens.of(words).parts():
                    leaves = model.leaves(part.names)
                    coded, rare = leaves < len(model.words), np.flatnonzero(leaves == len(model.words))
                    score = model.coded_score(part, leaves)
                    own, piece, names, times = _rare_words(part, rare)
                    score[rare] += own
                    starts = np.flatnonzero(np.diff(part.piece, prepend=-1))
                    sums = lambda x: pa.array(np.add.reduceat(x, starts))
                    text = pa.array(part.text[starts] + first)
                    cuts = pa.array(np.searchsorted(piece, np.arange(len(starts) + 1)), pa.int32())
                    columns = [
                        *(batch.column(c).take(text) for c in ("row", "doc_id", "held_out", "n_bytes")),
                        sums(np.ones(len(leaves), np.int64)),
                        sums((np.append(model.counts, 0)[leaves] > 0).astype(np.int64)),
                        sums(np.append(base, 0)[leaves] * coded),
                        sums(score),
                        pa.ListArray.from_arrays(cuts, pa.array(names.view(np.int64))),
                        pa.ListArray.from_arrays(cuts, pa.array(times, pa.int64())),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    schema = "row long, doc_id long, held_out boolean, n_bytes long, n_tokens long, n_known long, base_score double, score double, words array<long>, times array<long>"
    pieces = stored(docs.select("*", F.monotonically_increasing_id().alias("row"), size).mapInArrow(run, schema))

    # Rare words are common nowhere, so none of them weighs on one task.
    rare = pieces.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", F.col("w.words").alias("word"), "w.times")
    often = F.coalesce("count", F.lit(0)) + 1
    among_all, among_rare = model.total + model.known + 1, model.total - int(model.counts.sum()) + model.known - int((model.counts > 0).sum()) + 1
    looked_up = rare.join(counts, "word", "left").select(
        "row",
        F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0).alias("n_known"),
        (F.col("times") * F.log10(often / among_all)).alias("base_score"),
        F.log10(often / among_rare).alias("score"),
    )
    together = pieces.drop("words", "times").unionByName(looked_up, allowMissingColumns=True)
    once, added = ("doc_id", "held_out", "n_bytes"), ("n_tokens", "n_known", "base_score", "score")
    found = together.groupBy("row").agg(*(F.max(c).alias(c) for c in once), *(F.sum(c).alias(c) for c in added))
    return found.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
