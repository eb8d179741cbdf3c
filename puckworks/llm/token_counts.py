"""Token counts by byte-pair merging, without producing ids.

The symbols of a pre-token form a linked list; a heap holds its adjacent
pairs by merge rank. Popping the lowest pair again and again merges the list,
and the count is the number of initial symbols less the number of merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckworks.llm.byte_pairs import SPLIT_PATTERN, Memory


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the tokenizer described by a JSON file would."""

    def __init__(self, vocabulary: str) -> None:
        self.memory = Memory(self.merged)
        described = json.loads(vocabulary)
        merges = (m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.symbols = byte_symbols()
        self.split = regex.compile(SPLIT_PATTERN).findall
        special = sorted((t["content"] for t in described["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def merged(self, piece: bytes) -> int:
        """Initial symbols of one pre-token less the merges they undergo."""
        symbols: list[str | None] = [self.symbols[b] for b in piece]
        size, ranks = len(symbols), self.ranks
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        merges = 0
        while heap:
            _, left, a, b = heappop(heap)
            right = after[left]
            if symbols[left] != a or right >= size or symbols[right] != b:
                continue  # one of the two has been merged meanwhile
            merges += 1
            joined = a + b
            symbols[left], symbols[right] = joined, None
            after[left] = beyond = after[right]
            if beyond < size:
                before[beyond] = left
                if (pair := (joined, symbols[beyond])) in ranks:
                    heappush(heap, (ranks[pair], left, *pair))
            if (start := before[left]) >= 0 and (pair := (symbols[start], joined)) in ranks:
                heappush(heap, (ranks[pair], start, *pair))
        return size - merges

    def count(self, text: str | None) -> int:
        """Tokens of a whole text. A special token's string in the text is one token."""
        text = text or ""
        if self.special is None or not (found := self.special.findall(text)):
            return sum(map(self.memory.__getitem__, self.split(text)))
        parts = self.special.split(text)
        return len(found) + sum(sum(map(self.memory.__getitem__, self.split(part))) for part in parts)


_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, limit: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Sizes of whole texts: doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit).

    ``vocabulary`` is the path of a tokenizer's JSON file, by default the one
    in $TOKENIZER_DIR. Missing texts count as empty; repeated rows give
    repeated results.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        described = shared.value
        if described not in _counters:
            _counters[described] = TokenCounter(described)
        counter = _counters[described]
        for batch in batches:
            counts = pa.array([counter.count(x.as_py()) for x in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
