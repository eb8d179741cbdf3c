"""Nearest neighbours by cosine, as a join of matrix blocks.

Vectors are packed into blocks and quantised to int8. The product of a query
block and a candidate block gives every cosine within a known error, so only
pairs that may still be among the nearest are computed again from the original
vectors in double precision. Each task keeps the best of what it has seen per
query, and the lists of all tasks are merged at the end. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block, queries that meet a block at once, and pairs that are computed again at once.
BLOCK, STRIP, PAIRS = 8_192, 256, 16_384

_BLOCK_SCHEMA = "width int, ids binary, vectors binary"


def finite_parts(vectors: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """Rows (id, vector) in double precision whose vector is there and has no null or non-finite part."""
    parts = F.col(vector).cast("array<double>")
    finite = F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select(F.col(vector_id).cast("long").alias("id"), parts.alias("vector")).where(parts.isNotNull() & finite)


def usable(vectors: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """Rows (id, vector) whose vector has a direction: no null or non-finite part, not all zero."""
    return finite_parts(vectors, vector_id, vector).where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        frame = batch.to_pandas()
        for width, same in frame.groupby(frame["vector"].map(len)):
            for start in range(0, len(same), BLOCK):
                part = same.iloc[start : start + BLOCK]
                vectors = np.stack(part["vector"].to_numpy()).astype(np.float64)
                row = {"width": [width], "ids": [part["id"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()]}
                yield pa.RecordBatch.from_pydict(row, pa.schema([("width", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))


class Block:
    """A block's vectors at unit length, with int8 codes and the error these make."""

    def __init__(self, width: int, ids: bytes, vectors: bytes) -> None:
        self.ids = np.frombuffer(ids, np.int64)
        original = np.frombuffer(vectors).reshape(-1, width)
        original = original / np.abs(original).max(axis=1, keepdims=True)  # keeps squares in range
        self.unit = original / np.sqrt((original * original).sum(axis=1, keepdims=True))
        self.scale = np.abs(self.unit).max(axis=1) / 127
        self.codes = np.rint(self.unit / self.scale[:, None]).astype(np.int8)
        self.error = np.sqrt(((self.unit - self.codes * self.scale[:, None]) ** 2).sum(axis=1))


class Nearest:
    """The best candidates so far of each query of one block, as a heap with the worst on top."""

    def __init__(self, queries: Block, k: int) -> None:
        self.queries, self.k = queries, k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]  # (score, -id)
        self.floor = np.full(len(queries.ids), -np.inf)  # score of the k-th best, by query

    def meet(self, block: Block) -> None:
        """Take in the candidates of another block, for a strip of queries at a time."""
        # Sums of int8 products up to 1,000 dimensions are exact in float32, which multiplies fastest.
        codes = block.codes.astype(np.float32).T
        for first in range(0, len(self.queries.ids), STRIP):
            rows, columns = self.possible(slice(first, first + STRIP), block, codes)
            for start in range(0, len(rows), PAIRS):
                i, j = rows[start : start + PAIRS] + first, columns[start : start + PAIRS]
                self.keep(i, block.ids[j], (self.queries.unit[i] * block.unit[j]).sum(axis=1))

    def possible(self, strip: slice, block: Block, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query of the strip, candidate) that may be among the nearest, by the codes' error bounds."""
        q = self.queries
        error = q.error[strip, None]
        cosine = q.codes[strip].astype(np.float32) @ codes * q.scale[strip, None] * block.scale
        slack = error + block.error * (1 + error) + 1e-6
        own = q.ids[strip, None] == block.ids
        floor = self.floor[strip]
        if len(block.ids) > self.k:
            least = np.where(own, -np.inf, cosine - slack)
            floor = np.maximum(floor, np.partition(least, -self.k, axis=1)[:, -self.k])
        return np.nonzero((cosine + slack >= floor[:, None]) & ~own)

    def keep(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        for row, found in zip(rows.tolist(), zip(scores.tolist(), (-ids).tolist())):
            heap = self.heaps[row]
            if len(heap) < self.k:
                heappush(heap, found)
            else:
                heappushpop(heap, found)
            if len(heap) == self.k:
                self.floor[row] = heap[0][0]

    def result(self) -> pd.DataFrame:
        found = [(query, -i, score) for query, heap in zip(self.queries.ids.tolist(), self.heaps) for score, i in heap]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest candidates of each query by cosine: query_id, rank, vec_id, score.

    Candidates with the query's own id take no part; ties go to the smaller
    id; a query with fewer candidates gets all of them. Vectors that are null,
    zero or hold a null or non-finite part are left out on both sides, and so
    are pairs of different length. Repeated query rows count once, repeated
    candidate rows each time.
    """
    slots = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = usable(queries, vector_id, vector).dropDuplicates().mapInArrow(_packed, _BLOCK_SCHEMA)
    offered = usable(candidates, vector_id, vector).mapInArrow(_packed, _BLOCK_SCHEMA)
    # The slots form a grid: a query block goes to each slot of one row, a candidate block to each of
    # one column. With some 50 candidates a query, this many rows keep the copies fewest.
    rows = max(1, round((slots / 50) ** 0.5))
    columns = -(-slots // rows)
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")
    asked = asked.select("width", dealt(rows).alias("row"), spread(columns).alias("column"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    offered = offered.select("width", spread(rows).alias("row"), dealt(columns).alias("column"), "ids", "vectors")

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, key = None, None
        for frame in frames:
            for row in frame.itertuples():
                if key != (row.width, row.query_ids):
                    if current is not None:
                        yield current.result()
                    key = (row.width, row.query_ids)
                    current = Nearest(Block(row.width, row.query_ids, row.query_vectors), k)
                current.meet(Block(row.width, row.ids, row.vectors))
        if current is not None:
            yield current.result()

    # Copying blocks to the slots makes them far larger than Spark expects, so neither side may be broadcast.
    lists = asked.join(offered.hint("merge"), ["row", "column", "width"]).drop("row", "column").mapInPandas(best, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return lists.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
