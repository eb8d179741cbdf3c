"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL key part before hashing.
NULL_KEY_PART = "_null_"


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the key parts as text, joined by ``-``.

    Integer ids are written as plain decimal digits, so player 1, game 2,
    team 3 hashes ``1-2-3``.
    """
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
