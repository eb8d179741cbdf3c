"""Exact nearest neighbours of every row, by cells of a tree over the points.

Points are dealt to the cells of a k-d tree. Each row first searches its own
cell, which gives a distance that its neighbours can't exceed. It then visits
only cells that reach into that distance. No row meets all others, and a
cell's work is split where many rows visit it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puckworks.session import written

# Rows of a cell, on average; most cells; and the points that shape them.
CELL, CELLS, SHAPED_BY = 1_000, 8_192, 65_536
# Searching rows that visit a cell together, and rows compared at once.
VISITORS, STRIP = 20_000, 256


def _cells(sample: np.ndarray, count: int) -> list[tuple[int, float, int]]:
    """A tree with about ``count`` cells: (dimension, cut, right child) by node; a negative dimension is a cell."""
    nodes: list[tuple[int, float, int]] = []

    def grow(points: np.ndarray, share: float) -> None:
        place = len(nodes)
        nodes.append((-1, 0.0, 0))
        if share < 2 or len(points) < 2:
            return
        widest = int(np.argmax(np.ptp(points, axis=0)))
        cut = float(np.median(points[:, widest]))
        left = points[:, widest] < cut
        if not left.any():  # equal points can't be told apart
            return
        grow(points[left], share * left.mean())
        right = len(nodes)
        grow(points[~left], share * (1 - left.mean()))
        nodes[place] = (widest, cut, right)

    grow(sample, count)
    return nodes


def _cell_of(points: np.ndarray, nodes: list[tuple[int, float, int]]) -> np.ndarray:
    cell, pending = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
    while pending:
        node, rows = pending.pop()
        dimension, cut, right = nodes[node]
        if dimension < 0:
            cell[rows] = node
        elif len(rows):
            left = points[rows, dimension] < cut
            pending += [(node + 1, rows[left]), (right, rows[~left])]
    return cell


def _closest(members: pd.DataFrame, visitors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` members closest to each visitor that belong to others: row, other, distance."""
    found = []
    if len(members) and len(visitors):
        there, owners, ids = np.stack(members["point"].to_numpy()), members["owner"].to_numpy(), members["row"].to_numpy()
        for first in range(0, len(visitors), STRIP):
            some = visitors.iloc[first : first + STRIP]
            apart = sum((a[:, None] - b) ** 2 for a, b in zip(np.stack(some["point"].to_numpy()).T, there.T))
            apart[some["owner"].to_numpy()[:, None] == owners] = np.inf
            best = np.argpartition(apart, k - 1, axis=1)[:, :k] if len(there) > k else np.tile(np.arange(len(there)), (len(some), 1))
            row, far = np.repeat(some["row"].to_numpy(), best.shape[1]), np.take_along_axis(apart, best, axis=1).ravel()
            found.append(pd.DataFrame({"row": row, "other": ids[best.ravel()], "distance": np.sqrt(far)})[np.isfinite(far)])
    return pd.concat(found) if found else pd.DataFrame({"row": [], "other": [], "distance": []})


def nearest_of_others(df: DataFrame, keys: Sequence[str], owner: str, point: str, k: int, prefix: str, cell: int = CELL) -> DataFrame:
    """The ``k`` rows closest to each row whose ``owner`` is another, by Euclidean distance of ``point``.

    Columns: the row's ``keys``, rank (from 1), the other row's keys with
    ``prefix``, and distance. Rows with fewer others get all of them. Rows
    without an owner, or with a NULL in their point, take no part. Ties go to
    either row.
    """
    whole = df.where(F.col(owner).isNotNull() & F.forall(point, lambda x: x.isNotNull()))
    rows = written(whole.select(*keys, F.col(owner).alias("owner"), F.col(point).alias("point"), F.monotonically_increasing_id().alias("row")))
    sample = [r["point"] for r in rows.orderBy(F.xxhash64("point", *keys)).limit(SHAPED_BY).select("point").collect()]
    cells = min(CELLS, -(-rows.count() // cell))
    nodes = _cells(np.array(sample), cells) if sample else [(-1, 0.0, 0)]

    @F.pandas_udf("long")
    def cell_of(points: pd.Series) -> pd.Series:
        return pd.Series(_cell_of(np.stack(points.to_numpy()), nodes) if len(points) else [], dtype="int64")

    placed = rows.select("row", "owner", "point", cell_of("point").alias("node"))
    # A cell of many equal points can't be cut, so its rows are dealt out.
    crowded = placed.groupBy("node").agg(F.ceil(F.count("*") / (4 * cell)).alias("parts"))
    placed = written(placed.join(crowded, "node").withColumn("part", F.pmod(F.xxhash64("row"), "parts")).drop("parts"))
    search = "row long, other long, distance double"
    at_home = written(placed.groupBy("node", "part").applyInPandas(lambda own: _closest(own, own, k), search))

    size = len(sample[0]) if sample else 0
    box = [F.array(*(f(F.col("point")[i]) for i in range(size))).alias(name) for f, name in ((F.min, "low"), (F.max, "high"))]
    boxes = [tuple(r) for r in placed.groupBy("node", "part").agg(*box).collect()] if size else []  # one per cell
    lows, highs = np.array([b[2] for b in boxes]), np.array([b[3] for b in boxes])

    @F.pandas_udf("array<int>")
    def reached(points: pd.Series, reach: pd.Series) -> pd.Series:
        return pd.Series([np.flatnonzero((np.maximum(np.maximum(lows - p, p - highs), 0) ** 2).sum(axis=1) < r * r) for p, r in zip(points, reach)])

    # Fewer than k others at home: any distance may do.
    limits = at_home.groupBy("row").agg(F.when(F.count("*") >= k, F.max("distance")).alias("reach"))
    reach = F.coalesce("reach", F.lit(float("inf")))
    named = df.sparkSession.createDataFrame([(i, b[0], b[1]) for i, b in enumerate(boxes)], "cell int, node long, part long")
    visits = placed.join(limits, "row", "left").withColumn("cell", F.explode(reached("point", reach)))
    visits = visits.withColumnsRenamed({"node": "home", "part": "home_part"}).join(named, "cell")
    visits = written(visits.where("node != home OR part != home_part").select("row", "owner", "point", "node", "part"))
    groups = visits.groupBy("node", "part").agg(F.ceil(F.count("*") / VISITORS).alias("groups"))
    visitors = visits.join(groups, ["node", "part"]).withColumn("group", F.pmod(F.xxhash64("row"), "groups"))
    visitors = visitors.select(*(F.col(x).alias(x) for x in ("node", "part", "group", "row", "owner", "point")))  # columns apart from the members'
    members = placed.join(groups, ["node", "part"]).withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).drop("groups")
    place = ("node", "part", "group")
    away = members.groupBy(*place).cogroup(visitors.groupBy(*place)).applyInPandas(lambda m, v: _closest(m, v, k), search)

    rank = F.row_number().over(Window.partitionBy("row").orderBy("distance", "other"))
    best = at_home.unionByName(away).withColumn("rank", rank).where(F.col("rank") <= k)
    others = rows.select(F.col("row").alias("other"), *(F.col(x).alias(f"{prefix}{x}") for x in keys))
    return best.join(rows.select("row", *keys), "row").join(others, "other").select(*keys, "rank", *(f"{prefix}{x}" for x in keys), "distance")
