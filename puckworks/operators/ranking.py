"""Sorting, top-k and top-k per group.

A global top-k is ``orderBy(...).limit(k)``, which Spark runs as a per-task
top-k followed by one small merge. Top-k per group uses ``row_number`` over
a partitioned window filtered to ``<= k``; Spark inserts a group limit before
the shuffle, so each task forwards at most ``k`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, metric: str, k: int, tie_break: Sequence[str] = (), rank_col: str | None = None) -> DataFrame:
    """The ``k`` rows with the highest ``metric`` (NULLs last); ties by ``tie_break`` ascending.

    With ``rank_col`` the result carries its 1-based position.
    """
    order = [F.col(metric).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in tie_break]]
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # At most k rows remain, so one window over them is cheap.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    metric: str,
    k: int,
    tie_break: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` rows with the highest ``metric`` within each group, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(
        F.col(metric).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in tie_break]
    )
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
