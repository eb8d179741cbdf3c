"""Byte-level BPE encoding and decoding with a rank queue.

A text is cut into pre-tokens, and the bytes of each pre-token are merged
pairwise, lowest merge rank first and leftmost first within a rank. The queue
that finds the next pair keeps one bucket of linked-list positions per rank
and a two-level bitmap of the ranks whose bucket is in use: finding the first
set bit gives the next rank in constant time, so a pre-token of any length
costs little more than its number of merges. Entries whose symbols have
changed since they were queued are skipped when they come up.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import chain
from typing import Any

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckworks.llm.rows import whole_row
from puckworks.llm.words import slices

#: How text is cut into pre-tokens before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens in each of the two halves of a task's memory (see Memory).
REMEMBERED = 150_000
#: Longest pre-token that is remembered, in characters. Longer ones rarely recur.
LONGEST = 24

_LEAF_BITS = 8
_LEAF_MASK = (1 << _LEAF_BITS) - 1


class RankQueue:
    """Positions queued by merge rank; the lowest rank and position come first."""

    __slots__ = ("buckets", "leaves", "root")

    def __init__(self) -> None:
        self.root = 0  # bit i: leaf i has a rank in use
        self.leaves: dict[int, int] = {}  # bit j of leaf i: the bucket of rank i * 256 + j is in use
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        leaf = rank >> _LEAF_BITS
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & _LEAF_MASK)
        self.root |= 1 << leaf

    def pop(self) -> tuple[int, int]:
        """The next (rank, position); something must be queued, that is, ``root`` not 0."""
        root = self.root
        leaf = (root & -root).bit_length() - 1
        bits = self.leaves[leaf]
        low = bits & -bits
        rank = leaf << _LEAF_BITS | low.bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket) if len(bucket) > 1 else bucket.pop()
        if not bucket:
            bits ^= low
            self.leaves[leaf] = bits
            if not bits:
                self.root = root ^ 1 << leaf
        return rank, position


class Memory(dict):
    """Results of ``compute`` by pre-token, worked out when first asked for.

    When the newer half is full, it takes the place of the older one. What is
    asked for again moves on to the new half, so common pre-tokens stay. Long
    ones are worked out each time, which bounds the size of all that is kept.
    """

    def __init__(self, compute: Callable[[bytes], Any], half: int = REMEMBERED) -> None:
        super().__init__()
        self.compute, self.half = compute, half
        self.older: dict[str, Any] = {}

    def __missing__(self, piece: str) -> Any:
        if len(piece) > LONGEST:
            return self.compute(piece.encode())
        found = self.older.get(piece)
        if found is None:
            found = self.compute(piece.encode())
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[piece] = found
        return found


class ByteBpe:
    """Encoder and decoder over a table of token bytes and ranks."""

    def __init__(self, rank_file: bytes, remembered: int = REMEMBERED) -> None:
        self.memory = Memory(self.merge, remembered)
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one pre-token."""
        ranks = self.ranks
        whole = ranks.get(piece)
        if whole is not None:
            return (whole,)
        size = len(piece)
        end = list(range(1, size + 1))  # end of the symbol that starts here
        before = list(range(-1, size - 1))  # start of the symbol to the left
        # Rank of the pair that starts here; None if it is no merge or its first symbol is merged away.
        pairs = [ranks.get(piece[i : i + 2]) for i in range(size - 1)]
        pairs.append(None)
        queue = RankQueue()
        push, pop = queue.push, queue.pop
        for i, rank in enumerate(pairs):
            if rank is not None:
                push(rank, i)
        while queue.root:
            rank, left = pop()
            if pairs[left] != rank:
                continue
            right = end[left]
            end[left] = stop = end[right]
            pairs[right] = None
            if stop < size:
                before[stop] = left
                pairs[left] = rank = ranks.get(piece[left : end[stop]])
                if rank is not None:
                    push(rank, left)
            else:
                pairs[left] = None
            if left:
                start = before[left]
                pairs[start] = rank = ranks.get(piece[start:stop])
                if rank is not None:
                    push(rank, start)
        ids, i = [], 0
        while i < size:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return tuple(ids)

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; none for an empty or missing one."""
        return list(chain.from_iterable(map(self.memory.__getitem__, self.split(text or ""))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_coders: dict[tuple[bytes, int], ByteBpe] = {}


def coder(rank_file: bytes, remembered: int = REMEMBERED) -> ByteBpe:
    """The coder of a rank file, kept by the Python worker from task to task."""
    key = hashlib.sha256(rank_file).digest(), remembered
    if key not in _coders:
        _coders[key] = ByteBpe(rank_file, remembered)
    return _coders[key]


def read_rank_file(path: str | None = None) -> bytes:
    """A rank file (lines of base64 token and rank); by default the one in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode(docs: DataFrame, text: str = "text", ids: str = "input_ids", rank_file: str | None = None) -> DataFrame:
    """Replace ``text`` by the column ``ids``, an array of its token ids.

    Other columns stay, except one already named ``ids``. Missing and empty
    texts give an empty array. The whole text is encoded, whatever its length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_rank_file(rank_file))
    own = whole_row(docs, but=(text, ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(shared.value)
        for batch in slices(batches):
            column = pa.array(map(bpe.encode, batch.column("given").to_pylist()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), column], ["row", "made"])

    schema = docs.select(own, F.array().cast("array<int>").alias("made")).schema
    return docs.select(own, F.col(text).alias("given")).mapInArrow(run, schema).select("row.*", F.col("made").alias(ids))


def decode(docs: DataFrame, ids: str = "input_ids", text: str = "text", rank_file: str | None = None) -> DataFrame:
    """Replace the array column ``ids`` by the binary column ``text`` of the bytes it stands for.

    A missing array gives empty bytes; an id outside the table raises KeyError.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_rank_file(rank_file))
    own = whole_row(docs, but=(text, ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(shared.value)
        for batch in slices(batches):
            column = pa.array([bpe.decode(x or []) for x in batch.column("given").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), column], ["row", "made"])

    schema = docs.select(own, F.lit(b"").alias("made")).schema
    return docs.select(own, F.col(ids).alias("given")).mapInArrow(run, schema).select("row.*", F.col("made").alias(text))


def round_trip_digests(docs: DataFrame, rank_file: str | None = None, remembered: int = 500_000) -> DataFrame:
    """Encode each text, decode the ids, and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space) and decoded_sha256 (of the decoded bytes). Only the digests leave
    the task, so the ids of the corpus are never stored or shuffled. Repeated
    rows give repeated results; a missing text counts as empty. ``remembered``
    trades memory (some 200 MB a task at the default) for fewer merges.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_rank_file(rank_file))

    def digests(bpe: ByteBpe, text: str | None) -> tuple[int, str, str]:
        ids = bpe.encode(text)
        written = hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        return len(ids), written, hashlib.sha256(bpe.decode(ids)).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(shared.value, remembered)
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        for batch in batches:
            rows = [digests(bpe, x.as_py()) for x in batch.column("text")]
            counts, written, decoded = zip(*rows) if rows else ((), (), ())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(written, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
