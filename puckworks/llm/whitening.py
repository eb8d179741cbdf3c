"""Whitening of vectors: their main components, each with unit variance.

The components are the leading eigenvectors of the vectors' covariance, found
by the Jacobi-Davidson method. The covariance is never formed: Spark multiplies
it with a few vectors at a time, centring every row first, and only such thin
products reach Spark's driver. There, Rayleigh-Ritz picks the best estimates
from a search space, and projected correction equations, solved by MINRES,
show where to extend it. An estimate is locked once its residual is as small as
double precision allows; the others go on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckworks.llm.intermediate import stored
from puckworks.llm.neighbours import finite_parts

#: An entry c becomes the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Bytes of a block of rows that is worked on at once.
BLOCK_BYTES = 4 << 20
#: Most vectors of the search space, and most MINRES steps of a correction.
SPACE, INNER = 96, 12
#: Residual of a locked component, as a fraction of the largest eigenvalue.
PRECISION = 1e-13
#: Turns after which a fit that does not settle is given up.
TURNS = 500

Product = Callable[[np.ndarray], np.ndarray]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows of one length, as whole numbers."""
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy()
        ids, parts = batch.column("id"), batch.column("vector").flatten().to_numpy()
        ends = np.cumsum(lengths)
        for width in np.unique(lengths[lengths > 0]).tolist():
            own = np.flatnonzero(lengths == width)
            step = max(1, BLOCK_BYTES // (8 * width))
            for some in (own[i : i + step] for i in range(0, len(own), step)):
                entries = parts[(ends[some] - width)[:, None] + np.arange(width)]
                whole = np.floor(SCALE * entries).astype(np.int64) + SHIFT
                columns = [
                    pa.array([width], pa.int32()),
                    pa.array([len(some)], pa.int64()),
                    pa.array([ids.take(pa.array(some))], pa.list_(pa.int64())),
                    pa.array([whole.tobytes()], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["width", "n", "ids", "entries"])


def _matrix(entries: pa.Scalar, width: int) -> np.ndarray:
    return np.frombuffer(entries.as_buffer(), np.int64).reshape(-1, width)


def _summed(blocks: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``work`` over all blocks; tasks add up their own blocks, and Spark what they give."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for entries in batch.column("entries"):
                part = work(_matrix(entries, width)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    parts = blocks.select("entries").mapInArrow(run, f"place int, value {kind}")
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows)])


def minres(product: Product, right: np.ndarray, steps: int, enough: float) -> np.ndarray:
    """Solve ``product(x) = right`` for a symmetric product, all columns side by side.

    Stops after ``steps`` products, or when every column's residual has
    fallen to the fraction ``enough``.
    """
    divided = lambda x, by: np.divide(x, by, out=np.zeros_like(x), where=by > 1e-300)
    size = np.linalg.norm(right, axis=0)
    found, before, now = np.zeros_like(right), np.zeros_like(right), divided(right, np.broadcast_to(size, right.shape))
    way, earlier_way = np.zeros_like(right), np.zeros_like(right)
    cos, sin = [np.ones_like(size)] * 2, [np.zeros_like(size)] * 2  # the rotations before the last, and the last
    left, beta = size.copy(), np.zeros_like(size)
    for _ in range(steps):
        new = product(now) - beta * before
        alpha = (now * new).sum(axis=0)
        new -= alpha * now
        after = np.linalg.norm(new, axis=0)
        third, rest = sin[0] * beta, cos[0] * beta
        second, first = cos[1] * rest + sin[1] * alpha, cos[1] * alpha - sin[1] * rest
        pivot = np.hypot(first, after)
        cos, sin = [cos[1], divided(first, pivot)], [sin[1], divided(after, pivot)]
        earlier_way, way = way, divided(now - second * way - third * earlier_way, np.broadcast_to(pivot, right.shape))
        found += cos[1] * left * way
        left = -sin[1] * left
        before, now, beta = now, divided(new, np.broadcast_to(after, right.shape)), after
        if (np.abs(left) <= enough * size).all():
            break
    return found


def _added(space: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``more`` that ``space`` lacks."""
    more = more / np.maximum(np.linalg.norm(more, axis=0), 1e-300)
    for _ in range(2):
        more = more - space @ (space.T @ more)
        left, sizes, _ = np.linalg.svd(more, full_matrices=False)
        more = left[:, sizes > 1e-10]
    return more


def leading_components(product: Product, width: int, count: int, space: int = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their unit eigenvectors (columns) of a symmetric product."""
    count = min(count, width)
    most = min(width, max(space, 4 * count))
    basis = _added(np.zeros((width, 0)), np.random.default_rng(1).standard_normal((width, min(width, 2 * count))))
    image = product(basis)
    for turn in range(1, TURNS):
        small = basis.T @ image
        values, turned = np.linalg.eigh((small + small.T) / 2)
        values, turned = values[::-1], turned[:, ::-1]
        best = basis @ turned[:, :count]
        residual = image @ turned[:, :count] - best * values[:count]
        open_ = np.linalg.norm(residual, axis=0) > PRECISION * max(values[0], 0)
        if not open_.any() or basis.shape[1] == width:
            return values[:count], best / np.linalg.norm(best, axis=0)
        # Each correction is sought at right angles to all estimates, locked ones included.
        outside = lambda x: x - best @ (best.T @ x)
        shifted = lambda x: outside(product(outside(x)) - x * values[:count][open_])
        change = minres(shifted, -outside(residual[:, open_]), INNER, 0.5**turn)
        if basis.shape[1] + change.shape[1] > most and most < width:
            basis, image = basis @ turned[:, : 2 * count], image @ turned[:, : 2 * count]
        new = _added(basis, outside(change))
        if not new.shape[1]:  # the corrections are lost in rounding: try any other direction
            new = _added(basis, np.random.default_rng(turn).standard_normal((width, 1)))
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"no {count} components to double precision after {TURNS} turns")


class Whitening(NamedTuple):
    """What a fit learns: the rows' number and sums, and the components with their eigenvalues."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def apply(self, entries: np.ndarray) -> np.ndarray:
        return (entries - self.sums / self.n) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, entries: np.ndarray) -> pa.Array:
        """Exact sums of squares of n * x - S; null where a 64-bit number can't hold one."""
        apart = self.n * entries - self.sums
        if float(np.abs(apart).max(initial=0)) ** 2 * apart.shape[1] < 2**62:
            return pa.array((apart * apart).sum(axis=1))
        whole = (apart.astype(object) ** 2).sum(axis=1)
        return pa.array([x if x < 2**63 else None for x in whole], pa.int64())


def fit(blocks: DataFrame, width: int, n: int, count: int) -> Whitening:
    sums = _summed(blocks, width, lambda x: x.sum(axis=0), "long")
    mean = sums / n

    def product(vectors: np.ndarray) -> np.ndarray:
        def work(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ vectors)

        return _summed(blocks, width, work, "double").reshape(vectors.shape) / n

    trace = float(_summed(blocks, width, lambda x: ((x - mean) ** 2).sum(keepdims=True), "double")[0]) / n
    values, vectors = leading_components(product, width, count)
    varied = values > 1e-12 * trace
    return Whitening(n, sums, values[varied], vectors[:, varied], trace)


def whiten(vectors: DataFrame, count: int = 8, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's place along the ``count`` main components, scaled to unit variance.

    One row per vector and component: vec_id, component (from 1, by falling
    variance), n (vectors of the fit), deviation (sum of squares of n * x - S,
    for whole-number entries x with sums S; null beyond 64 bits), whitened,
    explained (the component's share of all variance) and identity_error (how
    far the covariance of the result is from the identity, at most).

    Vectors that are null, empty or hold a null or non-finite entry are left
    out, and so are those of another length than most. Repeated rows count each
    time. Components without variance are left out, so equal vectors give no
    rows, and neither does an empty table.
    """
    rows = finite_parts(vectors, vector_id, vector)
    blocks = stored(rows.mapInArrow(_packed, "width int, n long, ids array<long>, entries binary"))
    common = blocks.groupBy("width").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, n = common
    blocks = blocks.where(F.col("width") == width)
    fitted = fit(blocks, width, n, count)
    found = len(fitted.values)

    def spread(x: np.ndarray) -> np.ndarray:
        own = np.hstack([fitted.apply(x), np.ones((len(x), 1))])
        return own.T @ own

    if not found:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = _summed(blocks, width, spread, "double").reshape(found + 1, found + 1) / n
    covariance = sums[:found, :found] - np.outer(sums[found, :found], sums[found, :found])
    error = float(np.abs(covariance - np.eye(found)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, entries in zip(batch.column("ids"), batch.column("entries")):
                x = _matrix(entries, width)
                each = pa.array(np.repeat(np.arange(len(x)), found))
                constant = lambda value, kind: pa.array(np.full(len(each), value), kind)
                columns = [
                    ids.values.take(each),
                    pa.array(np.tile(np.arange(1, found + 1), len(x)), pa.int32()),
                    constant(n, pa.int64()),
                    fitted.deviations(x).take(each),
                    pa.array(fitted.apply(x).ravel()),
                    pa.array(np.tile(fitted.values / fitted.trace, len(x))),
                    constant(error, pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return blocks.select("ids", "entries").mapInArrow(run, schema)
