"""Cohort-relative scores: min-max normalisation and the defensive score.

Minimum and maximum come from one global aggregate evaluated as a scalar
subquery, so the rows are never gathered into a single partition (as an
unpartitioned window would) and the per-row arithmetic stays in codegen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weights of the defensive score: blocks, takeaways, (1 - giveaways), hits.
DEFENSIVE_WEIGHTS: Mapping[str, float] = {
    "blocked": 0.3,
    "takeaway": 0.3,
    "giveaway": 0.2,
    "hits": 0.2,
}


def minmax_normalize(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add ``out = (x - min) / (max - min)`` for each ``out -> x`` of ``columns``.

    Minimum and maximum are taken over all rows of ``df``; when they are
    equal (including a single row) every norm is 0.
    """
    bounds = df.agg(
        *[F.min(F.col(x).cast("double")).alias(f"min_{out}") for out, x in columns.items()],
        *[F.max(F.col(x).cast("double")).alias(f"max_{out}") for out, x in columns.items()],
    )
    # One scalar subquery returns every bound at once.
    b = bounds.select(F.struct(*bounds.columns).alias("b")).scalar()
    norms: dict[str, Column] = {}
    for out, x in columns.items():
        lo, hi = b.getField(f"min_{out}"), b.getField(f"max_{out}")
        v = F.col(x).cast("double")
        norms[out] = F.when(hi == lo, F.lit(0.0)).otherwise((v - lo) / (hi - lo))
    return df.withColumns(norms)


def defensive_score(
    blocked: Column, takeaway: Column, giveaway: Column, hits: Column,
    weights: Mapping[str, float] = DEFENSIVE_WEIGHTS,
) -> Column:
    """Weighted sum of normalised rates; fewer giveaways score higher."""
    return (
        F.lit(weights["blocked"]) * blocked
        + F.lit(weights["takeaway"]) * takeaway
        + F.lit(weights["giveaway"]) * (F.lit(1.0) - giveaway)
        + F.lit(weights["hits"]) * hits
    )


def with_defensive_score(
    df: DataFrame,
    blocked: str,
    takeaways: str,
    giveaways: str,
    hits: str,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Normalise the four defensive rates over ``df`` and score every row."""
    normed = minmax_normalize(
        df,
        {"blocked_norm": blocked, "takeaway_norm": takeaways, "giveaway_norm": giveaways, "hits_norm": hits},
    )
    scored = normed.withColumn(
        "defensive_score",
        defensive_score(F.col("blocked_norm"), F.col("takeaway_norm"), F.col("giveaway_norm"), F.col("hits_norm")),
    )
    if keys is None:
        return scored
    return scored.select(*keys, "blocked_norm", "takeaway_norm", "giveaway_norm", "hits_norm", "defensive_score")
