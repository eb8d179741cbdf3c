"""Keep one row per key.

A row is chosen by an ordering tuple; the remaining columns, in schema order,
break ties, so the survivor never depends on file layout, partition count or
task timing. The choice is a grouped ``min``/``max`` over a struct rather
than a ``row_number`` window: the aggregate is combined inside every map task
before the shuffle, so a hot key that holds a large share of all rows sends
at most one row per task across the network instead of all of them to one
reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PACK = "_chosen"

# Words of 64 bits that tell which keys may be repeated: 2 MB, which tell a million repeated keys from nearly all others.
_BITS, WORDS = "_repeat_bits", 1 << 18


def keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] = (),
    largest: bool = False,
) -> DataFrame:
    """One row per distinct ``keys`` (NULLs group together).

    The kept row has the smallest (or, with ``largest``, the largest) value
    of ``(*order, *remaining columns)``. Column order is preserved.
    """
    rest = [c for c in df.columns if c not in keys]
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c) for c in rest]
    pick = F.max if largest else F.min
    chosen = df.groupBy(*keys).agg(pick(F.struct(*fields)).alias(_PACK))
    return chosen.select(*[F.col(c) if c in keys else F.col(f"{_PACK}.{c}").alias(c) for c in df.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Keep the row with the latest ``ts`` per key; a NULL time ranks above every time."""
    return keep_one_per_key(df, keys, [F.col(ts).isNull(), F.col(ts)], largest=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Keep the row with the earliest ``ts`` per key; NULL times rank last."""
    return keep_one_per_key(df, keys, [F.col(ts).isNull(), F.col(ts)], largest=False)


def best_per_key(df: DataFrame, keys: Sequence[str], metric: str) -> DataFrame:
    """Keep the row with the highest ``metric`` per key; a NULL metric ranks above numbers."""
    return keep_one_per_key(df, keys, [F.col(metric).isNull(), F.col(metric)], largest=True)


def _repeat_bits(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row with an array of ``WORDS`` words of 64 bits: a bit is set if keys that hash to it stand in several rows."""
    # 40 bits tell keys apart nearly as well as 64, and less is shuffled.
    repeated = df.groupBy(F.xxhash64(*keys).bitwiseAND((1 << 40) - 1).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    words = repeated.groupBy(_word(F.col("_hash")).alias("id")).agg(F.expr("bit_or(shiftleft(1L, cast(_hash & 63 AS int)))").alias("bits"))
    every = df.sparkSession.range(0, WORDS, 1, 1).join(words, "id", "left")
    in_order = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(F.transform(in_order, lambda word: word["bits"]).alias(_BITS))


def _word(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 6).bitwiseAND(WORDS - 1)


def with_repeats(df: DataFrame, keys: Sequence[str], among: DataFrame, name: str) -> DataFrame:
    """``df`` with a column ``name``: whether a row's ``keys`` may stand in several rows of ``among``.

    It is true for all repeated keys (NULLs are equal to each other) and a few
    others. Only hashes of the keys are counted and shuffled. Those that repeat
    mark bits of an array of fixed size, which every task gets, so full rows
    stay where they are, however many keys repeat.
    """
    hashed = F.xxhash64(*keys)
    marked = F.getbit(F.get(_BITS, _word(hashed).cast("int")), hashed.bitwiseAND(63).cast("int")) == 1
    return df.crossJoin(_repeat_bits(among, keys)).select(*df.columns, marked.alias(name))


def split_by_repeats(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``keys`` stand in no other row, and the rest: all rows of repeated keys and a few others.

    Equal keys always end up on the same side (see :func:`with_repeats`).
    """
    tested = with_repeats(df, keys, df, "_repeated")
    return tested.where(~F.col("_repeated")).drop("_repeated"), tested.where("_repeated").drop("_repeated")


def drop_repeats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of :func:`keep_one_per_key`, for tables in which most keys stand in one row.

    Only rows whose key may be repeated are compared; all others pass as they are.
    """
    single, rest = split_by_repeats(df, keys)
    return single.unionByName(keep_one_per_key(rest, keys))


def chosen_row_ids(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Ids of the rows :func:`keep_one_per_key` keeps, for tagging the rest.

    ``row_id`` must be unique per row; it only separates exact copies, which
    the ordering cannot tell apart. Returns one ``row_id`` per key.
    """
    rest = [c for c in df.columns if c not in keys and c != row_id]
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c) for c in rest] + [F.col(row_id)]
    chosen = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias(_PACK))
    return chosen.select(F.col(f"{_PACK}.{row_id}").alias(row_id))
