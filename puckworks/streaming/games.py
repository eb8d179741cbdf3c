"""Continuous upserts of game records into the cleaned game table.

An arriving record replaces the stored record of its game when its start
time is later, or when it has no start time and the stored one has; on an
equal time (both missing included) the stored record stays. Records carry
their arrival position, so within a batch the first of several equal
records wins exactly as if they had arrived one by one. Each batch
re-decides only the games it names; the others are carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from puckworks import schemas
from puckworks.operators import dedup
from puckworks.plans import models
from puckworks.plans.incremental import matching
from puckworks.sources.raw import missing_to_null
from puckworks.streaming.ledger import BatchLedger, run_available

c = F.col


def _winner_order(order: str) -> list:
    # Later start first, a missing start above any time, then earliest arrival.
    return [c("game_datetime_utc").isNull(), c("game_datetime_utc"), -c(order)]


def upsert_game_stream(spark: SparkSession, records: DataFrame, root: str, order: str) -> DataFrame:
    """Run the stream of raw game ``records`` to the end and return the cleaned game table.

    ``records`` is a streaming DataFrame with the raw game columns and the
    arrival position ``order``. Progress is checkpointed under ``root``.
    """
    ledger = BatchLedger(spark, f"{root}/ledger")
    raw_cols = [f.name for f in schemas.RAW_GAME.fields]
    probe = models.convert_game(models.src_game(spark.createDataFrame([], schemas.RAW_GAME)))
    table_schema = T.StructType(probe.schema.fields + [T.StructField(order, T.LongType())])

    def process(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        arrived = missing_to_null(batch.select(*raw_cols, c(order).cast("long").alias(order)))
        incoming = models.convert_game(models.src_game(arrived), keep=[order])
        stored = ledger.read_latest("games", table_schema)
        ids = incoming.select("game_id").distinct()
        untouched = matching(stored, ids, "game_id", "left_anti").select(*table_schema.fieldNames())
        contenders = matching(stored, ids, "game_id", "left_semi").select(*table_schema.fieldNames())
        contenders = contenders.unionByName(incoming.select(*table_schema.fieldNames()))
        decided = dedup.keep_one_per_key(contenders, ["game_id"], _winner_order(order), largest=True)
        current = untouched.unionByName(decided.select(*table_schema.fieldNames()))
        ledger.commit(batch_id, {"games": ledger.write(batch_id, "games", current)})

    run_available(records, process, f"{root}/checkpoint")
    return ledger.read_latest("games", table_schema).drop(order)
