"""Joins between facts, dimensions and lookup lists.

No side is hinted for broadcast. Spark broadcasts a side that its statistics or
the finished shuffle show to be below ``spark.sql.autoBroadcastJoinThreshold``,
and splits skewed partitions otherwise, so building a plan runs no job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Column | Sequence[str] | str,
    how: str = "left",
) -> DataFrame:
    """Left join to a small lookup; an unknown code gives NULL lookup columns."""
    return df.join(lookup, on, how)


def keep_known(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` exists in ``parent`` (a semi-join; NULL keys drop)."""
    return df.join(parent.select(key), key, "left_semi")


def missing_in(df: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Rows of ``df`` with a non-NULL key that has no parent row (an anti-join)."""
    parent_keys = parent.select(F.col(parent_key).alias(child_key)).where(F.col(child_key).isNotNull())
    return df.where(F.col(child_key).isNotNull()).join(parent_keys, child_key, "left_anti")
