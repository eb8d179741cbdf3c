"""Documents whose word shingles overlap: a Jaccard join over count vectors.

Each distinct shingle set gets a sketch, its smallest hashes, and a count
vector, the number of its shingles in each of 64 hash groups. Two sets can
share no more shingles than the sum of the coordinate minima of their vectors,
so a tree over the vectors finds the pairs that may be similar enough, and
those are verified on the full sets.

Sets meet where their sketches share a hash. Sketches leave out their most
common hashes, in an order all sets agree on, so that a passage found in many
documents does not bring them all together. At a similarity of 0.8, two
sketches share so many hashes that a link is missed with a probability below
one in a billion (see SKETCH).

Links are sought in two turns. The first verifies, for each set, only the
closest candidates in its part of the tree; this joins groups of near copies without listing all their
pairs. The second verifies every remaining candidate pair whose two sets are
not in one component yet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puckworks.llm.components import connected
from puckworks.llm.intermediate import stored
from puckworks.llm.rows import whole_row
from puckworks.llm.shingles import shingle_sets
from puckworks.llm.words import slices

#: Hashes of a sketch, and how many of the most common ones it leaves out. Each
#: of the 32 smallest hashes of two similar sets is in both with probability
#: 0.8, and fewer than 10 are with a probability below 1e-9. Leaving out 9
#: therefore keeps at least one hash in common.
SKETCH, LEFT_OUT = 32, 9
#: Coordinates of a count vector.
GROUPS = 64
#: Counters for common hashes, and how many common hashes are broadcast.
TRACKED, COMMON = 32_768, 10_000
#: Sets that are compared in one place; those of larger groups meet in pairs of parts.
PART = 2_048
#: Points of a leaf of the tree, and closest candidates of a set in the first turn.
LEAF, CLOSEST = 32, 2
#: Pairs of vectors compared at once.
PAIRS = 8_192

_SIMILAR = 0.8
_OVERFLOW = 255


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, id, sketch and count vector of each document's shingle set."""
    for batch in slices(batches):
        sizes, ids, sketches, counts = [], [], [], []
        for found in shingle_sets(batch.column("text")):
            sizes.append(len(found))
            # The sum of evenly spread hashes, mixed with the size, stands for the set.
            ids.append(int(_signed(found.sum(keepdims=True) ^ (np.uint64(len(found)) << np.uint64(40)))[0]) if len(found) else 0)
            sketches.append(_signed(found[:SKETCH]))
            grouped = np.bincount((found & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
            counts.append(np.minimum(grouped, _OVERFLOW).astype(np.uint8).tobytes())
        columns = [
            batch.column("doc_id"),
            batch.column("text_key"),
            pa.array(sizes, pa.int64()),
            pa.array(ids, pa.int64()),
            pa.array(sketches, pa.list_(pa.int64())),
            pa.array(counts, pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "set_id", "sketch", "counts"])


class CountTree:
    """Points in boxes of a few each, made by splitting at the median of the widest coordinate."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray) -> None:
        self.counts, self.sizes = counts, sizes
        self.leaves: list[np.ndarray] = []
        pending = [np.arange(len(counts))]
        while pending:
            points = pending.pop()
            if len(points) <= LEAF:
                self.leaves.append(points)
                continue
            own = counts[points]
            widest = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
            order = points[np.argsort(own[:, widest], kind="stable")]
            pending += [order[: len(order) // 2], order[len(order) // 2 :]]

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index pairs of points in the same box or in two that follow each other."""
        for own, following in zip(self.leaves, [*self.leaves[1:], self.leaves[0][:0]]):
            a, b = np.triu_indices(len(own), 1)
            yield np.concatenate([own[a], np.repeat(own, len(following))]), np.concatenate([own[b], np.tile(following, len(own))])

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index pairs of points whose boxes may hold similar sets, each pair once."""
        upper = np.stack([self.counts[x].max(axis=0) for x in self.leaves])
        fewest = np.array([self.sizes[x].min() for x in self.leaves])
        for i, own in enumerate(self.leaves):
            a, b = np.triu_indices(len(own), 1)
            yield own[a], own[b]
            bound = np.minimum(upper[i], upper[i + 1 :]).sum(axis=1, dtype=np.int64)
            bound[(upper[i + 1 :] == _OVERFLOW).any(axis=1) | (upper[i] == _OVERFLOW).any()] = np.iinfo(np.int64).max // 16
            close = np.flatnonzero(9 * bound >= 4 * (fewest[i] + fewest[i + 1 :])) + i + 1
            if len(close):
                others = np.concatenate([self.leaves[j] for j in close])
                yield np.repeat(own, len(others)), np.tile(others, len(own))


def _pairs_within(cuts: np.ndarray, counts: np.ndarray, sizes: np.ndarray, nearby: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows between the same two cuts; a tree thins them out where there are many rows."""
    starts, lengths = cuts[:-1], np.diff(cuts)
    for length in np.unique(lengths):
        places = starts[lengths == length]
        if length <= LEAF:
            a, b = np.triu_indices(length, 1)
            yield (places[:, None] + a).ravel(), (places[:, None] + b).ravel()
            continue
        for start in places:
            tree = CountTree(counts[start : start + length], sizes[start : start + length])
            for a, b in tree.neighbours() if nearby else tree.pairs():
                yield a + start, b + start


def possible_pairs(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]], keys: np.ndarray, counts: np.ndarray, sizes: np.ndarray, sketches: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The given index pairs that may be similar, with the upper bound of their similarity.

    Two sets meet under every hash that both their sketches offer. They are
    given only under the first of these.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for all_a, all_b in pairs:
        for start in range(0, len(all_a), PAIRS):
            a, b = all_a[start : start + PAIRS], all_b[start : start + PAIRS]
            both, fewer = sizes[a] + sizes[b], np.minimum(sizes[a], sizes[b])
            overlap = np.minimum(counts[a], counts[b]).sum(axis=1, dtype=np.uint16).astype(np.int64)
            if both.max(initial=0) > _OVERFLOW:
                over = (counts[a] == _OVERFLOW).any(axis=1) | (counts[b] == _OVERFLOW).any(axis=1)
                overlap[over] = fewer[over]
            near = np.flatnonzero(9 * overlap >= 4 * both)
            a, b, overlap, both, fewer = a[near], b[near], overlap[near], both[near], fewer[near]
            same = (sketches[a][:, :, None] == sketches[b][:, None, :]) & (sketches[a] != 0)[:, :, None]
            offered = same[:, : SKETCH - LEFT_OUT, : SKETCH - LEFT_OUT].any(axis=2)
            first = sketches[a, offered.argmax(axis=1)] == keys[a]
            near = first & ((fewer < SKETCH) | (same.any(axis=2).sum(axis=1) > LEFT_OUT))
            found.append((a[near], b[near], (overlap / (both - overlap))[near]))
    return tuple(map(np.concatenate, zip(*found)))


def _closest(a: np.ndarray, b: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Which pairs are among the first CLOSEST of one of their two points."""
    point, pair = np.concatenate([a, b]), np.tile(np.arange(len(a)), 2)
    order = np.lexsort((pair, -bound[pair], point))
    starts = np.flatnonzero(np.diff(point[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return np.unique(pair[order[place < CLOSEST]])


def _compare(first_turn: bool):
    """A task's work: go through the members of one place after another and give their possible pairs."""

    def pairs(rows: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
        ids, keys, roots, parts, sizes = (rows.column(c).to_numpy() for c in ("set_id", "key", "root", "part", "n_shingles"))
        counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.uint8).reshape(-1, GROUPS)
        offered = rows.column("sketch").combine_chunks()
        lengths = pa.compute.list_value_length(offered).to_numpy(zero_copy_only=False)
        sketches = np.zeros((rows.num_rows, SKETCH), np.int64)
        sketches[np.arange(SKETCH) < lengths[:, None]] = offered.flatten().to_numpy()
        # Where two parts of a block meet, each has been compared within itself elsewhere.
        meeting = np.repeat(np.minimum.reduceat(parts, cuts[:-1]) != np.maximum.reduceat(parts, cuts[:-1]), np.diff(cuts))

        def apart() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for a, b in _pairs_within(cuts, counts, sizes, nearby=first_turn):
                open_ = (roots[a] != roots[b]) & ((parts[a] != parts[b]) | ~meeting[a])
                yield a[open_], b[open_]

        a, b, bound = possible_pairs(apart(), keys, counts, sizes, sketches)
        chosen = _closest(a, b, bound) if first_turn else slice(None)
        a, b = ids[a[chosen]], ids[b[chosen]]
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the last place, which may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            place = np.stack([rows.column("key").to_numpy(), rows.column("meeting").to_numpy()])
            cuts = np.concatenate([[0], np.flatnonzero((np.diff(place, axis=1) != 0).any(axis=0)) + 1])
            held = rows.slice(cuts[-1])
            if len(cuts) > 1:
                yield pairs(rows.slice(0, cuts[-1]), cuts)
        if held is not None and held.num_rows:
            yield pairs(held, np.array([0, held.num_rows]))

    return run


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("a_set"), batch.column("b_set")):
            x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= 100 * _SIMILAR * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [x for x in shingle_sets(batch.column("text")) if len(x)]
        ids = [int(_signed(x.sum(keepdims=True) ^ (np.uint64(len(x)) << np.uint64(40)))[0]) for x in found]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())], ["set_id", "hashes"])


def _same_document(a: DataFrame, b: DataFrame) -> Column:
    """Whether two rows are of one document; documents without an id are told apart by their text."""
    return (a["text_key"] == b["text_key"]) & a["doc_id"].eqNullSafe(b["doc_id"])


def _with_text_key(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text", *more)


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs that are links, read from the texts of the sets they name."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    needed = sets.join(named, "set_id", "left_semi").select("first.*").distinct()
    texts = docs.join(needed, _same_document(docs, needed), "left_semi").select("text")
    full = stored(texts.mapInArrow(_full_sets, "set_id long, hashes binary").dropDuplicates(["set_id"]))
    side = lambda name: full.select(F.col("set_id").alias(name), F.col("hashes").alias(f"{name}_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_set", "b_set").mapInArrow(_similar, "a long, b long")


def _members(blocks: DataFrame, sets: DataFrame, meeting: Column) -> DataFrame:
    """Members of each block with what is compared, those of one meeting side by side."""
    rows = blocks.withColumn("meeting", meeting).join(sets.select("set_id", "n_shingles", "counts", "sketch"), "set_id")
    return rows.repartition("key", "meeting").sortWithinPartitions("key", "meeting")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and n_shingles of each document, and the first document of its group (no_id, doc_id, text_key).

    ``docs`` has the columns of :func:`_with_text_key`. See :func:`find_near_copies`.
    """
    schema = "doc_id long, text_key long, n_shingles long, set_id long, sketch array<long>, counts binary"
    described = stored(docs.select("doc_id", "text_key", "text").mapInArrow(_describe, schema))
    itself = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    filled = described.where("n_shingles > 0")
    what = F.struct("n_shingles", "sketch", "counts")
    sets = stored(filled.groupBy("set_id").agg(F.min(itself).alias("first"), F.any_value(what).alias("what")).select("set_id", "first", "what.*"))

    hashes = sets.select("set_id", F.explode("sketch").alias("key"))
    common = hashes.agg(F.expr(f"approx_top_k(key, {COMMON}, {TRACKED})").alias("top")).select(F.explode("top").alias("top"))
    common = F.broadcast(common.where("top.count > 2").select(F.col("top.item").alias("key"), F.col("top.count").alias("often")))
    by_rarity = F.sort_array(F.collect_list(F.struct(F.coalesce("often", F.lit(0)).alias("often"), "key")))
    ranked = hashes.join(common, "key", "left").groupBy("set_id").agg(by_rarity["key"].alias("sketch"))
    sets = stored(sets.drop("sketch").join(ranked, "set_id"))
    keys = sets.select("set_id", F.explode(F.slice("sketch", 1, SKETCH - LEFT_OUT)).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    blocks = keys.join(shared, "key").withColumn("parts", F.ceil(F.col("members") / PART))
    blocks = stored(blocks.withColumn("part", F.pmod(F.xxhash64("set_id"), "parts")).drop("members"))

    first = _members(blocks.withColumn("root", F.col("set_id")), sets, F.col("part"))
    tried = stored(first.mapInArrow(_compare(True), "a long, b long").distinct())
    roots = connected(_verified(tried, sets, docs))

    rooted = blocks.join(roots, F.col("set_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_id")).drop("node")
    split = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    # A part meets every part of its block once, itself included.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    open_blocks = rooted.join(split, "key", "left_semi").withColumn("other", other)
    meeting = F.least("part", "other") * F.col("parts") + F.greatest("part", "other")
    rest = _members(open_blocks, sets, meeting).mapInArrow(_compare(False), "a long, b long").distinct()
    more = _verified(stored(rest.join(tried, ["a", "b"], "left_anti")), sets, docs)
    roots = connected(more.union(roots.select("node", "root")))

    grouped = sets.select("set_id", "first").join(roots, F.col("set_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("group"))
    named = grouped.join(smallest, "root").select("set_id", "group")
    columns = ("doc_id", "text_key", "n_shingles", "group")
    return filled.join(named, "set_id").select(*columns).union(described.where("n_shingles = 0").withColumn("group", itself).select(*columns))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """Groups of documents that are linked by similar texts.

    Two documents are linked if the Jaccard similarity of their sets of
    5-word shingles is at least 0.8. Columns: doc_id, n_shingles (size of the
    set) and component_id, the smallest doc_id that links lead to. Texts of
    fewer than five words have one shingle; texts without words, and missing
    ones, have none and are linked with nothing. Equal sets are one set, so
    exact copies cost one row each. Documents without an id link others like
    any document, but name a group only if it has no id at all.
    """
    return near_copy_groups(_with_text_key(docs)).select("doc_id", "n_shingles", F.col("group.doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents left when each group of :func:`find_near_copies` keeps one: that of the smallest id.

    A group without ids keeps one as well. If the row that stays is repeated,
    its repetitions stay.
    """
    rows = _with_text_key(docs, whole_row(docs))
    first = (F.col("text_key") == F.col("group.text_key")) & F.col("doc_id").eqNullSafe(F.col("group.doc_id"))
    dropped = near_copy_groups(rows).where(F.col("n_shingles") > 0).where(~first).select("doc_id", "text_key")
    dropped = dropped.select(*(F.col(c).alias(c) for c in dropped.columns))
    return rows.join(dropped, _same_document(rows, dropped), "left_anti").select("row.*")
