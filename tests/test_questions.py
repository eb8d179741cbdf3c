"""Dashboard questions and data checks against results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from puckworks.plans import dashboard, quality, reports
from puckworks.plans.warehouse import built_warehouse

SEASON = {
    "player_id": "long", "team_id": "long", "season_start": "long", "games_played": "long", "total_toi_min": "double",
    "total_takeaways": "long", "total_giveaways": "long", "total_blocked": "long", "total_hits": "long",
    "takeaways_per_60mins": "double", "giveaways_per_60mins": "double", "blocked_shots_per_60minute": "double",
    "hits_per_60minute": "double", "total_goals": "long", "total_assists": "long", "total_points": "long",
    "total_shots": "long", "goals_per_60minute": "double", "assists_per_60minute": "double",
    "total_pp_points": "long", "total_pp_minutes": "double", "total_pp_points_per_60minute": "double",
    "total_sh_points": "long", "total_sh_minutes": "double", "total_sh_points_per_60minute": "double",
}


class GivenTables:
    """A warehouse that consists of given tables."""

    def __init__(self, **tables):
        self.__dict__.update(tables)

    def model(self, name):
        return getattr(self, name)


@pytest.fixture(scope="module")
def league(spark):
    """Three made-up players; player 2 defends best, player 3 scores most."""

    def season(player, team, year, goals, assists, defence, power_play, short_handed):
        row = dict.fromkeys(SEASON, 1) | {"player_id": player, "team_id": team, "season_start": year, "games_played": 50}
        row |= {"goals_per_60minute": goals, "assists_per_60minute": assists, "giveaways_per_60mins": 1.0}
        row |= dict.fromkeys(("takeaways_per_60mins", "blocked_shots_per_60minute", "hits_per_60minute"), defence)
        row |= {"total_pp_points_per_60minute": power_play, "total_sh_points_per_60minute": short_handed}
        return tuple(float(row[c]) if kind == "double" else row[c] for c, kind in SEASON.items())

    seasons = [
        season(1, 1, 2001, 2.0, 1.0, 0, 5, 1),
        season(1, 2, 2002, 1.0, 1.0, 0, 7, 2),
        season(2, 1, 2001, 0.5, 0.5, 4, 6, 9),
        season(3, 2, 2002, 1.5, 2.0, 1, 1, 4),
    ]
    board = spark.createDataFrame(seasons, ", ".join(f"{c} {kind}" for c, kind in SEASON.items()))
    players = [(1, "Ann Ace", "Center"), (2, "Bo Bee", "Defenseman"), (3, "Cy Cee", "Center")]
    return GivenTables(
        leaderboard_season_level_stats=board,
        dim_player=spark.createDataFrame(players, "player_id long, full_name string, primary_position string"),
        dim_team=spark.createDataFrame([(1, "A", "a.png"), (2, "B", "b.png"), (3, "C", None)], "team_id long, team_name string, team_pic_url string"),
        player_pics=spark.createDataFrame([("3", "h9", "x9"), ("3", "h3", "x3"), ("2", "h2", None)], "player_id string, headshot string, heroimage string"),
        player_teams=spark.createDataFrame([(1, 3), (1, 2), (1, 1), (2, 1), (3, 2)], "player_id long, team_id long"),
    )


def test_best_seasons(league):
    best = dashboard.best_offensive_season(league).collect()
    assert [(r["player_id"], r["season_start"], r["total_points_per_60minute"]) for r in best] == [(3, 2002, 3.5)]
    assert (best[0]["full_name"], best[0]["team_pic_url"], best[0]["headshot"], best[0]["heroimage"]) == ("Cy Cee", "b.png", "h3", "x3")
    best = dashboard.best_defensive_season(league).collect()
    assert [(r["player_id"], r["headshot"]) for r in best] == [(2, "h2")] and best[0]["defensive_score"] == pytest.approx(1.0)


def test_ranking_within_each_season(league):
    ranked = dashboard.season_top10_offense(league).orderBy("season_start", "rank").collect()
    assert [(r["season_start"], r["rank"], r["player_id"]) for r in ranked] == [(2001, 1, 1), (2001, 2, 2), (2002, 1, 3), (2002, 2, 1)]


def test_best_careers_and_profiles(league):
    best = dashboard.best_offensive_career(league).collect()
    assert [(r["player_id"], r["avg_points_per_60min"], r["team_names"]) for r in best] == [(3, 3.5, ["B"])]
    assert [(r["player_id"], r["team_names"]) for r in dashboard.best_defensive_career(league).collect()] == [(2, ["A"])]
    scores = {r["player_id"]: r["defensive_score"] for r in dashboard.career_defensive_scores(league).collect()}
    assert sorted(scores, key=scores.get) == [1, 3, 2]
    profiles = {r["player_id"]: r for r in dashboard.player_career_profile(league).collect()}
    # The mean of two season rates, and a team without a qualifying season.
    assert profiles[1]["avg_points_per_60min"] == 2.5 and profiles[1]["team_names"] == ["A", "B", "C"]
    assert (profiles[1]["season_from"], profiles[1]["season_to"], profiles[1]["games_played"], profiles[1]["headshot"]) == (2001, 2002, 100, None)


def test_special_teams_rank_each_players_best_season(league):
    ranked = lambda top: [(r["rank"], r["player_id"], r["season_start"]) for r in top.orderBy("rank").collect()]
    assert ranked(dashboard.top_power_play(league)) == [(1, 1, 2002), (2, 2, 2001), (3, 3, 2002)]
    assert ranked(dashboard.top_penalty_kill(league)) == [(1, 2, 2001), (2, 3, 2002), (3, 1, 2002)]


def test_profile_lookups(league):
    assert sorted(map(tuple, dashboard.player_pictures(league, 3).collect())) == [(3, "h3", "x3"), (3, "h9", "x9")]
    assert [r[0] for r in dashboard.player_position(league, 2).collect()] == ["Defenseman"]
    teams = dashboard.career_teams(league, 1).collect()
    assert sorted(map(tuple, teams)) == [("A", "a.png"), ("B", "b.png"), ("C", None)]


@pytest.fixture(scope="module")
def faulty(spark):
    """Tables with one planted violation of each kind of check."""
    lines = [(1, 1, 1, 1, 1, 2, 0, 0, 0, 100, 0), (1, None, 1, 0, 0, 0, 0, 0, 0, 3900, 1), (1, 2, 7, 0, 0, 0, 0, 0, 0, 10, 0)]
    games = [(1, 2001, "R", "home", "REG", "LEFT", 1, 2), (1, 1999, "X", "home", "REG", "LEFT", 3, 3)]
    return GivenTables(
        cleaned_game_skater_stats=spark.createDataFrame(
            lines, "game_id long, player_id long, team_id long, goals long, assists long, power_play_goals long, power_play_assists long, "
            "short_handed_goals long, short_handed_assists long, time_on_ice long, penalty_minutes long"),
        cleaned_game=spark.createDataFrame(
            games, "game_id long, season_start long, game_type string, winning_team string, win_type string, home_rink_side_start string, "
            "away_team_id long, home_team_id long"),
        cleaned_player_info=spark.createDataFrame(
            [(1, "C", "L", 6, 1, 500)], "player_id long, primary_position string, shoots_or_catches_side string, height_feet long, "
            "height_inches long, weight_pounds long"),
        cleaned_team_info=spark.createDataFrame(
            [(1, 10, "A", "Aa", "AAA", "/1"), (2, 11, "A", "Bb", "BBB", "/2")], "team_id long, franchise_id long, team_location string, "
            "team_nickname string, team_abbreviation string, team_api_link string"),
        fct_player_game_stats=spark.createDataFrame(
            [("f1", 1, 1, 1), ("f2", 9, 1, 1), ("f3", 9, 5, 1)], "skater_game_fact_id string, player_id long, game_id long, team_id long"),
        dim_game=spark.createDataFrame([(1,)], "game_id long"),
        dim_player=spark.createDataFrame([(1,)], "player_id long"),
        dim_team=spark.createDataFrame([(1,)], "team_id long"),
        player_pics=spark.createDataFrame([("1",), ("12",), (None,)], "player_id string"),
    )


def test_quality_report_reads_each_table_at_most_twice(spark, sf0001):
    wh = built_warehouse(spark, sf0001)
    plan = quality.quality_report(wh)._jdf.queryExecution().optimizedPlan().toString()
    key = wh.fct_player_game_stats._jdf.queryExecution().optimizedPlan().toString().split("#")[0].split()[-1].strip("[")
    assert 1 <= sum(key in line for line in plan.splitlines() if "Relation" in line) <= 2


def test_unique_keys_are_not_dealt_out_whole(spark):
    # A table in which nearly every key stands in one row.
    ids = F.concat(F.lit("a long key that hardly ever repeats "), F.greatest("id", F.lit(3)))
    facts = spark.range(20_000).select(ids.alias("skater_game_fact_id"))
    declared = tuple(chk for chk in quality.DECLARED_CHECKS if chk.name == "unique:fct_player_game_stats.skater_game_fact_id")
    found = quality.check_failures(GivenTables(fct_player_game_stats=facts), declared)
    assert [r["failures"] for r in found.collect()] == [1]
    # Whole keys are compared only if their hash repeats.
    assert "_repeat_bits" in found._jdf.queryExecution().optimizedPlan().toString()


def test_quality_report_finds_what_is_planted(faulty):
    report = quality.quality_report(faulty).collect()
    assert len(report) == len(quality.DECLARED_CHECKS) == 50
    assert {r["check_name"]: (r["failures"], r["status"]) for r in report if r["failures"]} == {
        "not_null:cleaned_game_skater_stats.player_id": (1, "error"),
        "unique:cleaned_game.game_id": (1, "error"),
        "unique:cleaned_team_info.team_location": (1, "error"),
        "accepted_range:cleaned_game.season_start": (1, "error"),
        "accepted_range:cleaned_player_info.weight_pounds": (1, "warn"),
        "accepted_values:cleaned_game.game_type": (1, "error"),
        "relationship:cleaned_team_info.team_id": (1, "error"),
        "relationship:fct_player_game_stats.player_id": (2, "error"),
        "relationship:fct_player_game_stats.game_id": (1, "error"),
        "distinct_opponents:cleaned_game.away_team_id+home_team_id": (1, "error"),
        "special_teams_subtotals:cleaned_game_skater_stats.goals+assists": (1, "error"),
        "ice_time_budget:cleaned_game_skater_stats.time_on_ice+penalty_minutes": (1, "error"),
    }


def test_offending_rows_of_each_check(faulty):
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(quality.not_null_failures(faulty)) == [("player_id", 1, None, 1)]
    assert rows(quality.unique_failures(faulty)) == [("cleaned_game", "game_id", "1", 2), ("cleaned_team_info", "team_location", "A", 2)]
    assert rows(quality.relationship_failures(faulty)) == [
        ("cleaned_team_info.team_id", 2, 1), ("fct_player_game_stats.game_id", 5, 1), ("fct_player_game_stats.player_id", 9, 2),
    ]
    assert rows(quality.accepted_range_failures(faulty)) == [
        ("cleaned_game", "season_start", 1999, 1, "error"), ("cleaned_player_info", "weight_pounds", 500, 1, "warn"),
    ]
    assert [r["time_on_ice"] for r in quality.special_teams_subtotals_failures(faulty).collect()] == [100]
    assert [r["time_on_ice"] for r in quality.ice_time_budget_failures(faulty).collect()] == [3900]


def test_orphan_references(faulty):
    found = dict(map(tuple, reports.orphan_references(faulty).collect()))
    assert found == {"unknown_team": 1, "unknown_game": 1, "unknown_player": 2, "picture_without_player": 1}


def test_stored_profiles_spare_player_files_and_facts(spark, sf0001):
    wh = built_warehouse(spark, sf0001)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    season, career = plan(dashboard.best_offensive_season(wh)), plan(dashboard.best_defensive_career(wh))
    assert "from_json" not in season + career and "skater_game_fact_id" not in career
    facts = wh.fct_player_game_stats.select("player_id", "team_id").distinct()
    assert wh.player_teams.exceptAll(facts).count() == facts.exceptAll(wh.player_teams).count() == 0
