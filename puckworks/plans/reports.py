"""Diagnostic reports over the warehouse: probes, lookups, orphans, rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckworks.operators import dedup, joins
from puckworks.operators.filters import first_failed_rule, stat_line_rules
from puckworks.plans import models
from puckworks.plans.warehouse import Warehouse

c = F.col


def shared_franchises(wh: Warehouse) -> DataFrame:
    """Franchises that more than one team row belongs to, with the row count."""
    return (
        wh.cleaned_team_info.where(c("franchise_id").isNotNull())
        .groupBy("franchise_id")
        .agg(F.count(F.lit(1)).alias("team_count"))
        .where(c("team_count") > 1)
    )


def winning_team_values(wh: Warehouse) -> DataFrame:
    """Distinct non-NULL winner values of parsed outcomes (spots unexpected outcome text)."""
    return wh.cleaned_game.where(c("winning_team").isNotNull()).select("winning_team").distinct()


def traded_player_seasons(wh: Warehouse) -> DataFrame:
    """Players with season rows for two or more teams, and their games over those rows."""
    return (
        wh.agg_player_season_stats.where(c("player_id").isNotNull())
        .groupBy("player_id", "season_start")
        .agg(
            F.count(F.lit(1)).alias("team_count"),
            F.sum("games_played").alias("games_played_total"),
        )
        .where(c("team_count") >= 2)
    )


def approx_games_played(wh: Warehouse, lg_size: int = 12) -> DataFrame:
    """Estimated distinct games per (player, team, season) from mergeable sketches.

    A sketch holds a group's few games as a short list and grows to at most
    ``2 ** lg_size`` registers, so small groups stay cheap and a huge one
    (rows without a player, say) stays bounded.
    """
    joined = models.season_facts(wh.fct_player_game_stats, wh.dim_game, wh.dim_team)
    return joined.groupBy("player_id", "team_id", "season_start").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("game_id", lg_size)), F.lit(1)).cast("double").alias(
            "approx_games_played"
        )
    )


def lookup_misses(wh: Warehouse) -> DataFrame:
    """Codes of players and teams that match no lookup row, with the rows holding each."""
    players = wh.cleaned_player_info
    countries = wh.country_mapping.select(c("code").alias("code"))
    states = wh.state_mapping.select(c("abbr").alias("code"))
    logos = wh.team_logos.select(c("id").cast("string").alias("code"))

    def misses(kind: str, values: DataFrame, lookup: DataFrame) -> DataFrame:
        orphan = values.where(c("code").isNotNull()).join(lookup, "code", "left_anti")
        return orphan.groupBy("code").agg(F.count(F.lit(1)).alias("occurrences")).select(
            F.lit(kind).alias("kind"), "code", "occurrences"
        )

    return (
        misses("nationality", players.select(c("nationality").alias("code")), countries)
        .unionByName(misses("birth_state_province", players.select(c("birth_state_province").alias("code")), states))
        .unionByName(misses("team_id", wh.cleaned_team_info.select(c("team_id").cast("string").alias("code")), logos))
    )


def orphan_references(wh: Warehouse) -> DataFrame:
    """How many rows each join silently drops or leaves unnamed; all four kinds always appear."""
    facts = wh.fct_player_game_stats

    def count(kind: str, rows: DataFrame) -> DataFrame:
        return rows.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(kind).alias("kind"), "rows")

    pics = wh.player_pics.select(c("player_id").alias("_text_id")).where(c("_text_id").isNotNull())
    player_text = wh.dim_player.select(c("player_id").cast("string").alias("_text_id"))
    return (
        count("unknown_team", joins.missing_in(wh.cleaned_game_skater_stats, wh.dim_team, "team_id", "team_id"))
        .unionByName(count("unknown_game", joins.missing_in(facts, wh.dim_game, "game_id", "game_id")))
        .unionByName(count("unknown_player", joins.missing_in(facts, wh.dim_player, "player_id", "player_id")))
        .unionByName(count("picture_without_player", pics.join(player_text, "_text_id", "left_anti")))
    )


def quarantine_stat_lines(raw_stats: DataFrame) -> DataFrame:
    """Every raw stat line that does not reach the cleaned table, with the reason.

    A line that is not the one kept for its raw key is a ``duplicate``; a
    kept line that fails a validity rule gets the first failing rule's name
    (rules in the order of :func:`~puckworks.operators.filters.stat_line_rules`).
    Lines whose key stands in no other line only need the rules. Among the
    others the kept ones are found by a row id: a list of one id per key is
    joined with the lines, so a key with many copies is never gathered into
    one task. Output columns are the raw columns plus ``reason``.
    """
    rid, keys, raw_cols = "_row_id", list(models.STAT_LINE_KEYS), list(raw_stats.columns)
    single, repeated = dedup.split_by_repeats(raw_stats.withColumn(rid, F.monotonically_increasing_id()), keys)
    kept = dedup.chosen_row_ids(repeated, keys, rid).withColumn("_kept", F.lit(True))
    tagged = single.withColumn("_kept", F.lit(True)).unionByName(repeated.join(kept, rid, "left"))
    carried = tagged.select(*raw_cols, *[c(x).alias(f"_raw_{x}") for x in raw_cols], "_kept")
    converted = models.convert_stat_line(
        models.src_game_skater_stats(carried), keep=[*[f"_raw_{x}" for x in raw_cols], "_kept"]
    )
    reason = F.when(c("_kept").isNull(), F.lit("duplicate")).otherwise(first_failed_rule(stat_line_rules()))
    return (
        converted.select(*[c(f"_raw_{x}").alias(x) for x in raw_cols], reason.alias("reason"))
        .where(c("reason").isNotNull())
    )
