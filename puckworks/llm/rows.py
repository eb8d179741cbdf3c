"""Whole rows of a table as one column, which keeps their names apart from an operator's own."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_row(docs: DataFrame, but: Collection[str] = ()) -> Column:
    """The columns of ``docs``, save those in ``but``, as a struct named ``row``; ``row.*`` gives them back."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in but)).alias("row")
