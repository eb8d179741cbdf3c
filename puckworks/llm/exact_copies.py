"""Exact deduplication that takes very frequent texts out before the shuffle.

A frequent-items sketch (Misra-Gries counters, merged over all tasks) names
the digests that may be very common. Their exact counts are verified, and the
verified ones are broadcast, so that their rows are settled where they are
read. Only the remaining digests are shuffled, and none of them is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puckworks.llm.intermediate import stored
from puckworks.llm.rows import whole_row

#: Counters of the sketch, and the most digests that are ever broadcast.
TRACKED, BROADCAST = 16_384, 1_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: str = "text") -> Column:
    """SHA-256 (hex) of a text with A-Z lower-cased; a missing text counts as empty.

    ``lower`` changes letters beyond A-Z too, so it serves only texts in
    which every character is one byte.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    one_byte = F.octet_length(whole) == F.char_length(whole)
    return F.sha2(F.when(one_byte, F.lower(whole)).otherwise(F.translate(whole, _UPPER, _LOWER)), 256)


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the copy that stays of its group of equal texts.

    Columns: doc_id, keep_id (the largest id of the group), group_size, kept
    and text_sha256. Missing and empty texts form one group. Of repeated rows
    with the same id and text, one is kept. A null id loses to any other.
    """
    digests = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.unhex(text_digest(text)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    best = F.max(F.struct("doc_id", "row")).alias("best")
    tally = [F.count("*").alias("group_size"), best]

    # Counters are kept on a 64-bit hash; the exact counts below are by digest.
    frequent = F.expr(f"approx_top_k(xxhash64(digest), {BROADCAST}, {TRACKED})")
    candidates = digests.agg(frequent.alias("top")).select(F.explode("top.item").alias("hash"))
    suspects = digests.join(F.broadcast(candidates), F.xxhash64("digest") == F.col("hash"), "left_semi")
    winners = stored(suspects.groupBy("digest").agg(*tally).where("group_size > 1").orderBy(F.desc("group_size")).limit(BROADCAST))

    settled = digests.join(F.broadcast(winners), "digest")
    others = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    grouped = others.join(others.groupBy("digest").agg(*tally), "digest")
    return settled.unionByName(grouped).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("best.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that :func:`find_copies` keeps, with all their columns."""
    kept = find_copies(docs, doc_id, text).where("kept").select(F.col("doc_id").alias("keep_id"), F.col("text_sha256").alias("keep_sha"))
    rows = docs.select(whole_row(docs), F.col(doc_id).alias("id"), text_digest(text).alias("sha"))
    found = rows.join(kept, (F.col("sha") == F.col("keep_sha")) & F.col("id").eqNullSafe(F.col("keep_id")), "left_semi")
    # Repeated rows of one id and text are still together here.
    first = F.row_number().over(Window.partitionBy("sha", "id").orderBy(F.lit(1)))
    return found.withColumn("first", first).where("first = 1").select("row.*")
