"""Passages that stand in more than one document, found by content-defined chunks.

A gear hash rolls over the bytes of each text. A chunk ends where the hash is
the largest among its neighbours, so the borders depend on the text around
them and not on their position: what is inserted before a passage moves its
chunks along unchanged. Chunks are compared by digest, and neighbouring ones
that recur elsewhere make up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puckworks.llm.words import chunks, joined_bytes, mixed, span_hashes

#: Bytes the gear hash looks back on, and bytes on either side of a border with a smaller hash.
REACH = 16
#: Shortest shared stretch that is reported. Fifty words have at least some 200 bytes
#: and lose up to two chunks where they join other text.
SHORTEST = 100

#: Numbers that stand for bytes in the second half of a chunk's 128-bit digest.
_SECOND = mixed(np.arange(1001, 1257, dtype=np.uint64))

_GEAR = (mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)


#: Columns that hold a chunk's digest.
DIGEST = ("digest", "digest_2")


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The 16-bit gear hash at each byte: hash = 2 * hash + gear[byte], which forgets after 16 bytes."""
    hashes = _GEAR[data]
    step = 1
    while step < REACH:  # sums over 2, 4, 8 and 16 bytes
        hashes[step:] = hashes[step:] + (hashes[:-step] << np.uint16(step))
        step *= 2
    return hashes


def borders(data: np.ndarray) -> np.ndarray:
    """Positions after which a chunk ends, as far as the bytes around them tell."""
    if len(data) <= 2 * REACH + 1:
        return np.empty(0, np.int64)
    hashes = gear_hashes(data)
    largest, step = hashes, 1
    while step < REACH:  # the largest of the next 2, 4, 8 and 16 hashes
        largest = np.maximum(largest[:-step], largest[step:])
        step *= 2
    middle = hashes[REACH:-REACH]
    last = (middle > largest[: len(middle)]) & (middle >= largest[REACH + 1 : REACH + 1 + len(middle)])
    ends = np.flatnonzero(last) + REACH + 1
    return ends[(data[ends] & 0xC0) != 0x80]  # never inside a character


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(text number, first and last character, two halves of a digest) of the chunks of all texts."""
    data, offsets = joined_bytes(texts)
    for first, last in chunks(offsets):
        own = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        found = borders(part)
        text = np.searchsorted(own, found, "right") - 1
        # Borders count only if every byte they depend on is of their own text.
        inside = (found - own[text] > 2 * REACH) & (own[np.minimum(text + 1, len(own) - 1)] - found >= REACH)
        cuts = np.union1d(found[inside], own)
        starts, ends = cuts[:-1], cuts[1:]
        characters = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
        text = np.searchsorted(own, starts, "right") - 1
        origin = characters[own[text]]
        digests = (span_hashes(part, starts, ends, numbers).view(np.int64) for numbers in (None, _SECOND))
        yield text + first, characters[starts] - origin, characters[ends] - origin, *digests


def _chunked(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id"), batch.column("row")
            for text, start, end, *digest in text_chunks(batch.column("text")):
                text = pa.array(text)
                columns = [ids.take(text), rows.take(text), pa.array(start, pa.int32()), pa.array(end, pa.int32()), *map(pa.array, digest)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "start", "end", *DIGEST])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), "text")
    return rows.mapInArrow(run, "doc_id long, row long, start int, end int, digest long, digest_2 long")


def repeated_passages(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Passages of each document that other documents hold as well.

    Columns: doc_id, start and end (characters, end exclusive), copies (the
    fewest occurrences of any of its chunks), first_doc_id (the smallest id
    that holds its chunks) and kept (whether this document is that one, so
    that the passage may stay here and go elsewhere). A shared stretch is cut
    into several passages where the smallest id changes, so each part of it is
    kept in some document. Stretches of at least ``shortest`` characters are
    found up to the chunk borders, within some 80 characters of their true
    ends. What recurs only within one document is
    left alone. Missing and empty texts have no passages; repeated rows are
    copies of each other.
    """
    once = F.min("row") < F.max("row")
    seen = _chunked(docs).groupBy(*DIGEST).agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"), once.alias("across"))
    found = _chunked(docs).join(seen.where("across").drop("across"), list(DIGEST)).drop(*DIGEST)
    in_text = Window.partitionBy("row").orderBy("start")
    apart = F.col("start") != F.lag("end", 1, -1).over(in_text)
    other_holder = ~F.col("first").eqNullSafe(F.lag("first").over(in_text))
    marked = found.withColumn("apart", apart.cast("int")).withColumn("begins", (apart | other_holder).cast("int"))
    runs = marked.withColumn("stretch", F.sum("apart").over(in_text)).withColumn("run", F.sum("begins").over(in_text))
    passages = runs.groupBy("row", "stretch", "run").agg(
        F.first("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("copies").alias("copies"),
        F.first("first").alias("first_doc_id"),
    )
    length = F.sum(F.col("end") - F.col("start")).over(Window.partitionBy("row", "stretch"))
    return passages.withColumn("length", length).where(F.col("length") >= shortest).select(
        "doc_id", "start", "end", "copies", "first_doc_id", F.col("doc_id").eqNullSafe(F.col("first_doc_id")).alias("kept")
    )
