"""Player pictures from fetched player JSON files.

Each fetched file is one JSON object. Only three keys are read, with a
declared schema: ``playerId`` (a number or text), ``headshot`` and
``heroImage``. Everything else in the object, including nested objects and
long biographies, is skipped by the parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckworks import schemas

# JSON parsing options: keys must match exactly; numbers read into a string
# field keep their plain decimal text.
_JSON_OPTIONS = {"mode": "PERMISSIVE"}


def player_pictures_from_json(files: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per fetched file: player id as text, headshot and hero image URLs.

    Repeats are kept; a missing key or JSON null gives NULL.
    """
    parsed = F.from_json(F.col(payload), schemas.PICTURE_PAYLOAD, _JSON_OPTIONS)
    return files.select(parsed.alias("_p")).select(
        F.col("_p.playerId").alias("player_id"),
        F.col("_p.headshot").alias("headshot"),
        F.col("_p.heroImage").alias("heroimage"),
    )


def one_picture_per_player(pics: DataFrame) -> DataFrame:
    """Reduce picture records to one per player id before joining to players.

    Which record survives among a player's several files is the smallest
    (headshot, heroimage) pair, so the choice is stable.
    """
    return (
        pics.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.min(F.struct("headshot", "heroimage")).alias("_p"))
        .select(F.col("player_id").alias("_pic_player_id"), "_p.headshot", "_p.heroimage")
    )
