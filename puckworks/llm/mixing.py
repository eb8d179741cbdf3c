"""Mixing sources to target weights by Pfair scheduling.

Each source is cut into blocks of equal size. With target weight w, block k of
a source is released at slot floor((k - 1) / w) and due by slot ceil(k / w);
in every slot the released block with the earliest deadline goes next. As long
as no source has run out, each is then less than one block away from its
target share at any point of the order.

Weights are taken exactly, as whole numbers of a common unit. One task walks
through the blocks, never through documents, and remembers one block of each
source; the documents then look up the slot of their block.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puckworks.llm.intermediate import stored
from puckworks.llm.rows import whole_row

#: Bytes of text in a block.
BLOCK_BYTES = 64 * 1024
#: Documents that are numbered together, on average.
NUMBERED = 20_000
#: Blocks that are handed on at once.
BATCH = 50_000
#: Columns that hold the place of a document in the mixed order.
PLACE = ("mix_slot", "mix_key")


def whole_weights(weights: Sequence[float]) -> list[int]:
    """Whole numbers in exactly the proportions of ``weights``."""
    ratios = [float(w).as_integer_ratio() for w in weights]
    unit = max((d for _, d in ratios), default=1)  # all denominators are powers of two
    return [n * (unit // d) for n, d in ratios]


def block_order(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int]]:
    """(number of the source, number of its block) in the order of the slots, for sources of so many blocks."""
    whole = whole_weights(weights)
    total, done, slot = sum(whole), [0] * len(whole), 0
    waiting = [(0, source) for source, n in enumerate(blocks) if n]  # a heap by release
    ready: list[tuple[int, int]] = []  # a heap by deadline
    while waiting or ready:
        if not ready:  # the slots of sources that have run out are passed over
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source = heappop(waiting)
            heappush(ready, (-(-(done[source] + 1) * total // whole[source]), source))
        _, source = heappop(ready)
        yield source, done[source]
        done[source] += 1
        if done[source] < blocks[source]:
            heappush(waiting, (done[source] * total // whole[source], source))
        slot += 1


def tempered_weight(size: Column, exponent: float = 0.7) -> Column:
    """A weight that grows with a power of a source's size, which lifts small sources."""
    return F.pow(size.cast("double"), F.lit(exponent))


def _order_key() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def _slots(sources: DataFrame) -> DataFrame:
    """The slot of every block, from the columns source, weight and blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column("sources").to_pylist():
                names = pa.array([s["source"] for s in row], pa.string())
                weights = [s["weight"] for s in row]
                total = sum(weights)
                shares = pa.array([w / total for w in weights], pa.float64())
                order, slot = block_order(weights, [s["blocks"] for s in row]), 0
                while some := list(islice(order, BATCH)):
                    source, block = (pa.array(x, pa.int64()) for x in zip(*some))
                    slots = pa.array(range(slot, slot + len(some)), pa.int64())
                    yield pa.RecordBatch.from_arrays([names.take(source), shares.take(source), block, slots], ["block_source", "share", "nth", "slot"])
                    slot += len(some)

    together = sources.agg(F.sort_array(F.collect_list(F.struct("source", "weight", "blocks"))).alias("sources"))
    return together.mapInArrow(run, "block_source string, share double, nth long, slot long")


def schedule(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The place of every document in the mixed order.

    ``weights`` maps each source to its target weight; by default
    :func:`tempered_weight` of its bytes of text. Columns: doc_id, source,
    share (the source's weight as a fraction of all), block (number within the
    source), slot (place of the block among all blocks) and order_key. Reading
    by (slot, order_key) gives the mix. Within a source the order is
    pseudo-random but fixed; repeated rows share one place. A document belongs
    to the block in which it ends.

    Every document gets a slot. Once a source has run out, the others go on at
    their relative weights. Documents without a source are a source of their
    own (None). A source that ``weights`` lacks raises an error when the
    result is computed; an empty table needs no weights and gives no rows.
    """
    if weights and not all(0 < w < float("inf") for w in weights.values()):
        raise ValueError("every source needs a finite weight above zero")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    rows = stored(docs.select("doc_id", "source", _order_key().alias("order_key"), size.alias("size")))
    # Ranges of the key cut each source into parts that tasks number side by side.
    ranges = -(-rows.count() // NUMBERED)
    rows = rows.withColumn("part", F.expr(f"shiftright((shiftright(order_key, 32) + 2147483648) * {ranges}L, 32)"))
    sums = rows.groupBy("source", "part").agg(F.sum("size").alias("bytes"))

    sources = sums.groupBy("source").agg(F.sum("bytes").alias("bytes"))
    if weights is None:
        sources = sources.withColumn("weight", tempered_weight(F.col("bytes")))
    else:
        given = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "given_source string, given double")
        missing = F.raise_error(F.concat(F.lit("no weight for source "), F.coalesce("source", F.lit("NULL"))))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("given_source")), "left").withColumn("weight", F.coalesce("given", missing.cast("double")))
    slots = _slots(sources.withColumn("blocks", F.expr(f"(bytes - 1) div {block_bytes} + 1")))

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("start_source"), F.col("part").alias("start_part"), F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "part").orderBy("order_key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = rows.withColumn("end", F.sum("size").over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("start_source")) & (F.col("part") == F.col("start_part"))
    )
    blocks = ends.withColumn("block", F.expr(f"(start + end - 1) div {block_bytes}"))
    placed = blocks.join(slots, F.col("source").eqNullSafe(F.col("block_source")) & (F.col("block") == F.col("nth")))
    return placed.select("doc_id", "source", "share", "block", "slot", "order_key")


def arrange(docs: DataFrame, weights: Mapping[str | None, float] | None = None, places: bool = False) -> DataFrame:
    """All documents, written out in the mixed order: partitions and rows follow it.

    Spark may read the files of a stored table in another order. With
    ``places`` the columns mix_slot and mix_key are added (or replaced), and
    sorting by them gives the mix again. The order depends on doc_id, source
    and text alone, so the same documents get the same places each time.
    """
    order = schedule(docs, weights).select("slot", "order_key").dropDuplicates(["order_key"])
    placed = docs.select(whole_row(docs, but=PLACE if places else ()), _order_key().alias("order_key")).join(order, "order_key")
    added = [F.col(own).alias(name) for own, name in zip(("slot", "order_key"), PLACE)] if places else []
    return placed.repartitionByRange("slot", "order_key").sortWithinPartitions("slot", "order_key").select("row.*", *added)
