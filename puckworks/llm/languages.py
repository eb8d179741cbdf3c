"""Language identification with string kernels.

Two texts are as alike as the sets of short byte sequences they hold: for each
length n the kernel is the number of shared n-grams over the geometric mean of
the set sizes, and the kernels of all lengths are blended. A Nyström
approximation expresses the kernel by a set of landmark texts, and kernel
ridge regression fits one output per language against the rest. The outputs
are linear in the n-gram sets, so the landmarks fold into one matrix, and a
batch of texts is scored by one product with it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puckworks.llm.rows import whole_row
from puckworks.llm.words import joined_bytes, lowered, slices

#: Columns of the n-gram sets by n; longer n-grams share columns by hash.
COLUMNS = {1: 1 << 8, 2: 1 << 14, 3: 1 << 15}
#: Most texts that training reads, landmarks among them, and the ridge penalty.
SAMPLE, LANDMARKS, PENALTY = 2_400, 300, 1e-2
#: Most bytes of all texts that training reads.
SAMPLE_BYTES = 64 << 20
#: Parts in which a group is thinned out before a sample is drawn from it.
PARTS = 64
#: Texts scored in one product, and columns of the landmarks in one product of the training.
BATCH, STRIP = 128, 1 << 12

UNKNOWN = "und"


def ngram_sets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row per text: for each n, 1 / sqrt(set size) in the columns of its n-grams."""
    rows = np.zeros((len(offsets) - 1, sum(COLUMNS.values())), np.float32)
    grams, first = np.zeros(len(data), np.uint32), 0
    for n, columns in COLUMNS.items():
        grams = grams[: len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1 :] if len(data) >= n else grams[:0]
        keys = grams if n == 1 else (grams * np.uint32(0x9E3779B1)) >> np.uint32(33 - columns.bit_length())
        for row, start, end in zip(rows[:, first : first + columns], offsets[:-1], offsets[1:]):
            row[keys[start : max(start, end - n + 1)]] = 1
            size = np.count_nonzero(row)
            if size:
                row *= size**-0.5
        first += columns
    return rows


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = joined_bytes(texts)
    for start in range(0, len(texts), BATCH):
        own = offsets[start : start + BATCH + 1]
        yield ngram_sets(lowered(data[own[0] : own[-1]]), own - own[0])


@dataclass
class LanguageModel:
    """Outputs of each language as a linear function of the n-gram sets."""

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: Sequence[str], languages: Sequence[str]) -> LanguageModel:
        """Fit on labelled texts; the first ones, in turn by language, are the landmarks."""
        names = sorted(set(languages))
        if not names:
            return cls([], np.zeros((sum(COLUMNS.values()), 0), np.float32))
        target = np.where(np.array(languages)[:, None] == names, 1.0, -1.0)
        turn: Counter[str] = Counter()
        order = np.argsort([turn.update([x]) or turn[x] for x in languages], kind="stable")
        first = pa.array([texts[i] for i in order[:LANDMARKS]], pa.string())
        landmarks, row = np.empty((len(first), sum(COLUMNS.values())), np.float32), 0
        for x in _sets(first):
            landmarks[row : row + len(x)] = x
            row += len(x)
        del x
        kernel = np.concatenate([x @ landmarks.T for x in _sets(pa.array(texts, pa.string()))]).astype(np.float64) / len(COLUMNS)
        # Products in double precision take a few columns at a time, so that no second copy of the landmarks is made.
        strips = [landmarks[:, start : start + STRIP] for start in range(0, landmarks.shape[1], STRIP)]
        among = sum(x @ x.T for x in (strip.astype(np.float64) for strip in strips)) / len(COLUMNS)
        values, vectors = np.linalg.eigh(among)
        useful = values > 1e-6 * values[-1]
        whiten = vectors[:, useful] / np.sqrt(values[useful])
        mapped = kernel @ whiten
        # Every language weighs the same, however many texts it has.
        weight = np.sqrt(len(languages) / len(names) / np.array([turn[x] for x in languages]))[:, None]
        left, right = mapped * weight, target * weight
        solved = np.linalg.solve(left.T @ left + PENALTY * len(languages) * np.eye(mapped.shape[1]), left.T @ right)
        outputs = whiten @ solved / len(COLUMNS)
        return cls(names, np.concatenate([(strip.T @ outputs).astype(np.float32) for strip in strips]))

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """One row per text and one column per language, about 1 for the right one and -1 for others."""
        return np.concatenate([x @ self.weights for x in _sets(texts)]) if len(texts) else np.zeros((0, len(self.languages)))


def first_of_each(rows: DataFrame, group: str, most: int) -> DataFrame:
    """The ``most`` rows of each group with the smallest hashes in ``key``, numbered by ``turn``.

    Each part of a group first keeps four times its expected share, so no task
    sees a whole group, however common it is.
    """
    turn = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy("key"))
    parts = rows.withColumn("part", F.pmod("key", F.lit(PARTS)))
    few = parts.withColumn("turn", turn(group, "part")).where(F.col("turn") <= 4 * -(-most // PARTS)).drop("part")
    return few.withColumn("turn", turn(group)).where(F.col("turn") <= most)


def within_bytes(rows: DataFrame, order: str, most: int = SAMPLE_BYTES) -> DataFrame:
    """The rows of a small sample whose texts, taken in some order, fit into ``most`` bytes.

    Only sizes are put in order here; longer texts are passed over whole.
    """
    sizes = rows.select(order, F.octet_length("text").alias("size")).where(F.col("size") <= most // 8)
    total = F.sum("size").over(Window.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.join(F.broadcast(sizes.withColumn("total", total).where(F.col("total") <= most).select(order).distinct()), order, "left_semi")


def training_sample(docs: DataFrame, usable: Column, most: int = SAMPLE) -> tuple[list[str], list[str]]:
    """At most ``most`` usable labelled texts, of SAMPLE_BYTES together, as evenly over the languages as they allow."""
    labelled = docs.where(usable & F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    key = F.xxhash64("doc_id").alias("key")
    chosen = first_of_each(labelled.select("lang", key), "lang", most).orderBy("turn", "key").limit(most)
    rows = labelled.select("lang", "text", key).join(F.broadcast(chosen.select("key").distinct()), "key", "left_semi")
    found = within_bytes(rows, "key").orderBy("key").limit(most).collect()
    return [r["text"] for r in found], [r["lang"] for r in found]


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def _predict(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (as ``row``) with lang_pred and score, by a model trained on ``docs``."""
    model = LanguageModel.fit(*training_sample(docs, ~held_out(4, 2)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            readable = batch.column("readable").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            names, scores = np.full(len(readable), UNKNOWN, object), np.zeros(len(readable))
            outputs = model.outputs(batch.column("text").filter(pa.array(readable)))
            if len(outputs):
                names[readable] = np.array(model.languages, object)[outputs.argmax(axis=1)]
                scores[readable] = np.clip((outputs.max(axis=1) + 1) / 2, 0, 1)
            columns = [batch.column("row"), pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "lang_pred", "score"])

    own = whole_row(docs)
    schema = docs.select(own, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.select(own, "text", has_letter().alias("readable")).mapInArrow(run, schema)


def has_letter(text: str = "text") -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """The language of each whole text.

    A model is trained on the labelled documents (``lang``) that are not held
    out. Columns: doc_id, held_out, lang_pred and score (0 to 1, how clearly
    the text speaks for its language). Texts that are missing or have no
    letter get ``und`` and score 0, as do all texts if no document has a
    label. Repeated rows give repeated results.
    """
    docs = docs.select(F.col("doc_id").cast("long"), held_out(4, 2).alias("held_out"), "text", "lang")
    return _predict(docs).select("row.doc_id", "row.held_out", "lang_pred", "score")


def drop_unknown(docs: DataFrame) -> DataFrame:
    """The documents whose text has a letter, with their columns; a missing ``lang`` is filled in.

    If no document has a label to learn from, ``lang`` stays as it is.
    """
    found = _predict(docs).where(has_letter("row.text"))
    predicted = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred"))
    lang = F.coalesce("row.lang", predicted).alias("lang")
    return found.select(*(lang if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns))
