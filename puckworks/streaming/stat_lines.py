"""Continuous ingestion of skater stat lines, with season totals kept current.

Lines arrive as a stream carrying their arrival position (``order``). The
first line of a raw key (game, player, team text) in arrival order is the
taken line; every later line of that key, in the same batch or any later
one, is a repeat. A taken line is converted and checked by the ten validity
rules: passing lines are appended to the cleaned table, failing lines and
repeats go to the quarantine with their reason.

Most keys stand in one line. Hashes tell which lines may share theirs with
another line of the batch or one taken before; only these are compared and
shuffled, all others pass as they are. The first line per key is a grouped
``min`` of the position, combined inside each task, so a hot key never gathers
its lines into one task. The list of taken keys is stored by season, and a
batch reads it for the seasons of its own games only. Results do not depend on
how the stream is cut into batches.

With game and team dimensions given, each batch also refreshes the season
table. Its own lines are summed up and added to the sums of earlier batches,
which are committed together with the lines they count, so totals are never
double counted on a replay and no line is read again. Lines whose game isn't
known yet are summed up by game, and join their season once it is. A game that
is moved to another season later keeps its lines in the one they were added to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from puckworks import schemas
from puckworks.operators import aggregate
from puckworks.operators.dedup import split_by_repeats
from puckworks.operators.filters import first_failed_rule, passes_all, stat_line_rules
from puckworks.plans import models
from puckworks.session import written
from puckworks.sources.raw import missing_to_null
from puckworks.streaming.ledger import BatchLedger, run_available

c = F.col
KEYS = list(models.STAT_LINE_KEYS)


def season_text(game_id: Column) -> Column:
    """The four digits a game id begins with, which name its season; ``none`` for any other id."""
    digits = F.regexp_extract(game_id, r'^"?(\d{4})', 1)
    return F.when(digits != "", digits).otherwise("none")


def taken_keys(ledger: BatchLedger, arrived: DataFrame) -> DataFrame:
    """Raw keys that earlier batches have taken, of the seasons that ``arrived`` touches."""
    fields = [T.StructField(k, T.StringType()) for k in [*KEYS, "season"]]
    seasons = [r[0] for r in arrived.select(season_text(c("game_id"))).distinct().collect()]  # four digits each
    return ledger.read_all("taken_keys", T.StructType(fields)).where(c("season").isin(seasons)).select(*KEYS)


def repeated_lines(arrived: DataFrame, taken_before: DataFrame, order: str) -> DataFrame:
    """Positions of the lines whose key is taken, by an earlier line of ``arrived`` or in ``taken_before``."""
    before = taken_before.select(*KEYS, F.lit(None).cast("long").alias(order), F.lit(True).alias("_before"))
    own = arrived.select(*KEYS, order, F.lit(False).alias("_before"))
    _, shared = split_by_repeats(before.unionByName(own), KEYS)
    firsts = shared.groupBy(*KEYS).agg(F.min(order).alias(order), F.max("_before").alias("_before")).where(~c("_before"))
    return shared.where(~c("_before")).select(order).join(firsts.select(order), order, "left_anti")


@dataclass
class StatLineStream:
    """Outputs of a stat-line stream under one ledger root."""

    spark: SparkSession
    ledger: BatchLedger
    order: str
    cleaned_schema: T.StructType
    quarantine_schema: T.StructType
    season_schema: T.StructType | None = None

    def cleaned(self) -> DataFrame:
        """Kept lines with the cleaned stat-line columns."""
        return self.ledger.read_all("kept", self.cleaned_schema).drop(self.order)

    def quarantine(self) -> DataFrame:
        """Repeated and invalid lines as loaded, with ``reason``."""
        return self.ledger.read_all("quarantine", self.quarantine_schema)

    def season_totals(self) -> DataFrame:
        """Current season table (only when dimensions were given)."""
        return self.ledger.read_latest("season", self.season_schema)


# Sums of lines by season, or by game as long as the game is unknown.
SUM_KEYS = [*aggregate.SEASON_KEYS, "unknown_game"]


def _with_game(rows: DataFrame, games: DataFrame, game: str) -> DataFrame:
    """``rows`` with ``season_start`` of their game, or its id as ``unknown_game``."""
    known = games.select(c("game_id").alias("_game"), "season_start", F.lit(True).alias("_known"))
    found = rows.join(known, c(game) == c("_game"), "left")
    return found.withColumn("unknown_game", F.when(c("_known").isNull(), c(game))).drop("_game", "_known")


def line_sums(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Sums of cleaned lines by :data:`SUM_KEYS`."""
    facts = models.stat_line_facts(lines).where(c("game_id").isNotNull())
    return aggregate.season_sums(_with_game(facts, games, "game_id"), SUM_KEYS)


def added_sums(sums: DataFrame, more: DataFrame, games: DataFrame) -> DataFrame:
    """``sums`` and ``more`` together; those of games that have become known join their season."""
    late = _with_game(sums.where(c("unknown_game").isNotNull()).drop("season_start").withColumnRenamed("unknown_game", "_late"), games, "_late")
    parts = sums.where(c("unknown_game").isNull()).unionByName(late.drop("_late")).unionByName(more)
    return aggregate.merged_sums(parts, SUM_KEYS)


def season_rows(sums: DataFrame, teams: DataFrame) -> DataFrame:
    """The season table of known games and teams."""
    known = sums.where(c("unknown_game").isNull()).join(teams.select("team_id"), "team_id")
    return aggregate.season_rates(aggregate.games_counted(known))


def ingest_stat_lines(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    order: str,
    games: DataFrame | None = None,
    teams: DataFrame | None = None,
) -> StatLineStream:
    """Run the stream of raw ``lines`` to the end of what is available.

    ``lines`` is a streaming DataFrame with the raw stat-line columns and the
    arrival position ``order``. Progress is checkpointed under ``root``; a
    restart with the same root resumes without losing or repeating lines.
    With ``games`` (dim_game) and ``teams`` (dim_team) the season table is
    maintained as well.
    """
    ledger = BatchLedger(spark, f"{root}/ledger")
    raw_cols = [f.name for f in schemas.RAW_GAME_SKATER_STATS.fields]
    probe = models.convert_stat_line(
        models.src_game_skater_stats(spark.createDataFrame([], schemas.RAW_GAME_SKATER_STATS))
    )
    cleaned_schema = T.StructType(probe.schema.fields + [T.StructField(order, T.LongType())])
    quarantine_schema = T.StructType(
        schemas.RAW_GAME_SKATER_STATS.fields + [T.StructField("reason", T.StringType())]
    )
    season_schema = None
    if games is not None and teams is not None:
        # Every batch reads them.
        games, teams = written(games.select("game_id", "season_start")), written(teams.select("team_id"))
        sums_schema = line_sums(probe, games).schema
        season_schema = season_rows(line_sums(probe, games), teams).schema

    def process(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        arrived = missing_to_null(batch.select(*raw_cols, c(order).cast("long").alias(order)))
        # The batch is read by several outputs; keep it in executor memory for this batch only.
        arrived.persist()
        repeats = repeated_lines(arrived, taken_keys(ledger, arrived), order).withColumn("_repeat", F.lit(True)).persist()
        try:
            repeats.count()  # Spark knows their size from here on, and can spare the lines a shuffle.
            marked = arrived.join(repeats, order, "left")
            carried = marked.select(*raw_cols, order, "_repeat", *[c(x).alias(f"_raw_{x}") for x in raw_cols])
            converted = models.convert_stat_line(
                models.src_game_skater_stats(carried), keep=[order, "_repeat", *[f"_raw_{x}" for x in raw_cols]]
            )
            rules = stat_line_rules()
            kept = converted.where(c("_repeat").isNull() & passes_all(rules))
            reason = F.when(c("_repeat").isNotNull(), F.lit("duplicate")).otherwise(first_failed_rule(rules))
            rejected = converted.select(*[c(f"_raw_{x}").alias(x) for x in raw_cols], reason.alias("reason")).where(
                c("reason").isNotNull()
            )
            outputs = {
                "kept": ledger.write(batch_id, "kept", kept.select(*cleaned_schema.fieldNames())),
                "quarantine": ledger.write(batch_id, "quarantine", rejected),
                "taken_keys": ledger.write(
                    batch_id,
                    "taken_keys",
                    marked.where(c("_repeat").isNull()).select(*KEYS, season_text(c("game_id")).alias("season")),
                    ["season"],
                ),
            }
            if season_schema is not None:
                outputs |= _refresh_seasons(batch_id, outputs["kept"]["path"])
            ledger.commit(batch_id, outputs)
        finally:
            repeats.unpersist()
            arrived.unpersist()

    def _refresh_seasons(batch_id: int, batch_kept_path: str) -> dict:
        # Batches that ran without dimensions have left their lines to be counted.
        uncounted = ledger.read_all("kept", cleaned_schema, after=ledger.newest("season_sums"))
        new = spark.read.schema(cleaned_schema).parquet(batch_kept_path).unionByName(uncounted)
        sums = added_sums(ledger.read_latest("season_sums", sums_schema), line_sums(new, games), games)
        stored = ledger.write(batch_id, "season_sums", sums)
        current = season_rows(spark.read.schema(sums_schema).parquet(stored["path"]), teams)
        return {"season_sums": stored, "season": ledger.write(batch_id, "season", current)}

    run_available(lines, process, f"{root}/checkpoint")
    return StatLineStream(spark, ledger, order, cleaned_schema, quarantine_schema, season_schema)
