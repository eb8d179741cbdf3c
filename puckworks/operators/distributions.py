"""Per-group distributions: box-plot numbers, kernel densities, quantiles.

Values are first reduced to distinct ``(group, value, count)`` rows, which
Spark combines inside every map task. Everything after works on those
counts, so a group's work grows with its number of distinct values, not its
number of rows, and no group is ever gathered into one task as raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
WHISKER_IQR = 1.5


def value_counts(df: DataFrame, group: str, value: str) -> DataFrame:
    """Distinct (group, value) pairs with their row counts; NULL values dropped."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(group, F.col(value).cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def exact_quartiles(counts: DataFrame, group: str) -> DataFrame:
    """n, q1, median, q3 per group, interpolating at rank ``p * (n - 1)``.

    Works on :func:`value_counts` output: Spark's exact ``percentile`` takes
    a frequency argument, so each distinct value is stored once with its count.
    """
    qs = F.percentile(F.col("v"), F.array(*[F.lit(p) for p in QUARTILES]), F.col("cnt"))
    return counts.groupBy(group).agg(F.sum("cnt").alias("n"), qs.alias("_q")).select(
        group,
        F.col("n").cast("bigint").alias("n"),
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Count, quartiles, Tukey whiskers and outlier count of ``value`` per ``group``.

    Whiskers are the furthest values within ``1.5 * IQR`` of the quartiles;
    outliers are the rows outside that fence. Repeated values all count.
    """
    counts = value_counts(df, group, value)
    q = exact_quartiles(counts, group).withColumn("iqr", F.col("q3") - F.col("q1"))
    fenced = counts.join(F.broadcast(q.select(group, "q1", "q3", "iqr")), group)
    lo = F.col("q1") - F.lit(WHISKER_IQR) * F.col("iqr")
    hi = F.col("q3") + F.lit(WHISKER_IQR) * F.col("iqr")
    inside = (F.col("v") >= lo) & (F.col("v") <= hi)
    whiskers = fenced.groupBy(group).agg(
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("cnt")).otherwise(F.lit(0))).cast("bigint").alias("outliers"),
    )
    return q.join(whiskers, group).select(
        group, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def kernel_density(df: DataFrame, group: str, value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of ``value`` per ``group`` on an even grid.

    Bandwidth ``h = 1.06 * min(sd, IQR / 1.34) * n^(-1/5)`` (sd alone when the
    IQR is 0); the grid runs from ``min - 2h`` to ``max + 2h`` inclusive.
    Groups with fewer than two values or no spread are skipped. Each
    distinct value adds ``count * kernel`` to every grid point, and the sums
    are combined per task before the shuffle.
    """
    counts = value_counts(df, group, value)
    quart = exact_quartiles(counts, group).select(group, "median", (F.col("q3") - F.col("q1")).alias("iqr"))
    # Sums around the median keep their digits where the values lie close together.
    away = F.col("v") - F.col("median")
    moments = counts.join(quart.select(group, "median"), group).groupBy(group).agg(
        F.sum("cnt").alias("n"),
        F.sum(F.col("cnt") * away).alias("s1"),
        F.sum(F.col("cnt") * away * away).alias("s2"),
        F.min("v").alias("vmin"),
        F.max("v").alias("vmax"),
    )
    n = F.col("n").cast("double")
    # Sample variance from the two moment sums; clipped at 0 against rounding.
    var = F.greatest((F.col("s2") - F.col("s1") * F.col("s1") / n) / (n - 1), F.lit(0.0))
    stats = (
        moments.join(quart, group)
        .where((F.col("n") >= 2) & (F.col("vmax") > F.col("vmin")))
        .withColumn("sd", F.sqrt(var))
        .where(F.col("sd") > 0)
        .withColumn(
            "spread",
            F.when(F.col("iqr") > 0, F.least(F.col("sd"), F.col("iqr") / F.lit(1.34))).otherwise(F.col("sd")),
        )
        .withColumn("h", F.lit(1.06) * F.col("spread") * F.pow(n, F.lit(-0.2)))
        .withColumn("lo", F.col("vmin") - 2 * F.col("h"))
        .withColumn("step", (F.col("vmax") - F.col("vmin") + 4 * F.col("h")) / F.lit(points - 1))
        .select(group, "n", "h", "lo", "step")
    )
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index")
    contrib = (
        counts.join(stats, group)
        .select(group, "v", "cnt", "n", "h", "lo", "step", grid)
        .withColumn("x", F.col("lo") + F.col("grid_index") * F.col("step"))
        .withColumn("z", (F.col("x") - F.col("v")) / F.col("h"))
        .withColumn("k", F.col("cnt") * F.exp(-0.5 * F.col("z") * F.col("z")))
    )
    norm = F.col("h") * F.lit(math.sqrt(2 * math.pi)) * F.col("n")
    return (
        contrib.groupBy(group, "grid_index", "x", "n", "h")
        .agg(F.sum("k").alias("_ksum"))
        .select(group, F.col("grid_index").cast("int"), "x", (F.col("_ksum") / norm).alias("density"))
    )


def approx_quartiles(df: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quartiles per group in one streaming pass.

    ``percentile_approx`` keeps a bounded sketch per group and task; with the
    default accuracy each returned value is a real value whose rank is
    within ``n / accuracy`` of the requested one.
    """
    v = F.col(value).cast("double")
    qs = F.percentile_approx(v, list(QUARTILES), accuracy)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
        .select(
            group,
            F.col("n").cast("bigint").alias("n"),
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )
