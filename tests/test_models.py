"""Models and dashboard rules on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from puckworks import schemas
from puckworks.operators import aggregate, dedup, distributions, scoring
from puckworks.operators.filters import CohortFilter
from puckworks.plans import dashboard, models, reports
from puckworks.plans.warehouse import Warehouse

STAT_COLS = [f.name for f in schemas.RAW_GAME_SKATER_STATS.fields]


def stat_line(game="1", player="10", team="1", toi=1000, goals=0, assists=0, **kw):
    base = dict.fromkeys(STAT_COLS, 0)
    base.update(game_id=game, player_id=player, team_id=team, time_on_ice=toi, goals=goals, assists=assists,
                shots=1, hits="1", takeaways="0", giveaways="0", blocked="0", even_time_on_ice=0,
                short_handed_time_on_ice=0, power_play_time_on_ice=0)
    base.update(kw)
    return tuple(base[c] for c in STAT_COLS)


def stats_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_GAME_SKATER_STATS)


def test_game_dedup_keeps_latest_and_null_first(spark):
    rows = [
        ("1", "20002001", "R", dt.datetime(2001, 1, 1, 1), 1, 2, 1, 2, "home win REG", "left", "A", "x", "z", -5, "EST"),
        ("1", "20002001", "R", dt.datetime(2001, 1, 1, 19), 1, 2, 1, 3, "home win REG", "left", "A", "x", "z", -5, "EST"),
        ("2", "20002001", "R", dt.datetime(2001, 1, 1, 19), 1, 2, 1, 3, "home win REG", "left", "A", "x", "z", -5, "EST"),
        ("2", "20002001", "R", None, 1, 2, 4, 0, "away win OT", "NA", "A", "x", "z", -5, "EST"),
    ]
    out = {r["game_id"]: r for r in models.cleaned_game(spark.createDataFrame(rows, schemas.RAW_GAME)).collect()}
    assert out[1]["game_datetime_utc"].hour == 19 and out[1]["home_team_goals"] == 3
    assert out[2]["game_datetime_utc"] is None and out[2]["winning_team"] == "away"


def test_player_dedup_keeps_earliest_birth(spark):
    base = ("7", "robin", "lee", "NA", "Town", "C")
    rows = [
        base + (dt.datetime(1991, 1, 1), "NA", "6' 1\"", "NA", "200", "L"),
        base + (dt.datetime(1990, 1, 1), "NA", "6' 1\"", "NA", "190", "L"),
        base + (None, "NA", "6' 1\"", "NA", "180", "L"),
    ]
    out = models.cleaned_player_info(spark.createDataFrame(rows, schemas.RAW_PLAYER_INFO)).collect()
    assert len(out) == 1 and out[0]["birth_date"].year == 1990 and out[0]["weight_pounds"] == 190


def test_invalid_survivor_removes_key(spark):
    # Both lines share a raw key; the survivor (smallest remaining columns)
    # has a negative ice time, so the key yields nothing.
    df = stats_df(spark, [stat_line(toi=-1), stat_line(toi=500)])
    assert models.cleaned_game_skater_stats(df).count() == 0


def test_validity_boundaries(spark):
    rows = [
        stat_line(game="1", toi=0), stat_line(game="2", toi=3900), stat_line(game="3", toi=3901),
        stat_line(game="4", toi=-1), stat_line(game="5", toi=None),
        stat_line(game="6", toi=3780, penalty_minutes=2), stat_line(game="7", toi=3780, penalty_minutes=3),
        stat_line(game="8", face_off_taken=42), stat_line(game="9", face_off_taken=43),
        stat_line(game="10", goals=1, power_play_goals=2), stat_line(game="11", hits="NA"),
    ]
    kept = sorted(r["game_id"] for r in models.cleaned_game_skater_stats(stats_df(spark, rows)).collect())
    assert kept == [1, 2, 6, 8, 11]


def test_repeats_among_single_rows(spark):
    lines = [("1", None, 5, "a"), ("1", None, 3, "b"), ("1", None, 3, "b"), (None, None, 2, None), ("2", "x", None, "c"),
             (None, None, None, "d"), ("2", "y", 1, "e"), ("3", "x", 7, "f"), ("3", "x", 7, "f")]
    table = spark.createDataFrame(lines, "k string, l string, v int, w string")
    for parts in (1, 5):
        kept = dedup.drop_repeats(table.repartition(parts), ["k", "l"])
        assert sorted(map(tuple, kept.collect()), key=repr) == sorted(
            [("1", None, 3, "b"), (None, None, None, "d"), ("2", "x", None, "c"), ("2", "y", 1, "e"), ("3", "x", 7, "f")], key=repr)
    assert dedup.drop_repeats(table.limit(0), ["k", "l"]).count() == 0


def test_only_rows_of_repeated_keys_are_shuffled(spark):
    table = spark.range(20_000).select(F.when(F.col("id") < 300, F.col("id") % 100).otherwise(F.col("id")).cast("string").alias("k"), "id")
    single, rest = dedup.split_by_repeats(table, ["k"])
    assert single.count() + rest.count() == 20_000
    assert single.groupBy("k").count().where("count > 1").isEmpty() and single.join(rest, "k").isEmpty()
    assert 300 <= rest.count() < 350
    assert dedup.drop_repeats(table, ["k"]).agg(F.count("*"), F.sum("id")).first() == (19_800, sum(range(100)) + sum(range(300, 20_000)))
    # However many keys repeat, single rows are not sorted or dealt out.
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "1")
    try:
        single.collect()
        plan = single._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "BroadcastNestedLoopJoin" in plan and "SortMergeJoin" not in plan.split("BroadcastExchange")[0]


def test_quarantine_reasons_and_count_law(spark, odd_dir):
    rows = [stat_line(game="1"), stat_line(game="1"), stat_line(game="2", toi=4000),
            stat_line(game="3", face_off_taken=43), stat_line(game="4", goals=0, short_handed_goals=1)]
    q = reports.quarantine_stat_lines(stats_df(spark, rows))
    assert sorted(r["reason"] for r in q.collect()) == ["duplicate", "faceoffs", "sh_goals", "toi_range"]
    # Law on the odd tables: rejected plus kept equals all raw lines.
    wh = Warehouse(spark, odd_dir)
    raw = wh.raw_game_skater_stats
    assert reports.quarantine_stat_lines(raw).count() + wh.cleaned_game_skater_stats.count() == raw.count()


def season_rows(spark, lines):
    cleaned = models.cleaned_game_skater_stats(stats_df(spark, lines))
    teams = spark.createDataFrame([(1, 1, "A", None, "AA"), (2, 2, "B", None, "BB")],
                                  "team_id long, franchise_id long, team_name string, team_pic_url string, "
                                  "team_abbreviation string")
    games = spark.createDataFrame([(int(g), 2005) for g in range(1, 200)], "game_id long, season_start long")
    facts = models.fct_player_game_stats(cleaned, teams)
    return models.agg_player_season_stats(facts, games, teams)


def test_games_are_counted_before_the_shuffle(spark):
    # Ids 7 and "7" are the same game, in two lines.
    lines = [stat_line(game=g, goals=1) for g in ("7", '"7"', "8")] + [stat_line(game="9", player=None)]
    table = season_rows(spark, lines)
    assert {r["player_id"]: (r["games_played"], r["total_goals"]) for r in table.collect()} == {10: (2, 3), None: (1, 0)}
    totals = aggregate.season_totals(spark.createDataFrame([], "season_start long, " + ", ".join(f"{x} long" for x in models.FACT_COLUMNS)))
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_all_null_hits_sum_null_rate_zero(spark):
    rows = season_rows(spark, [stat_line(game=str(g), hits="NA") for g in range(1, 4)]).collect()
    assert rows[0]["total_hits"] is None and rows[0]["hits_per_60minute"] == 0.0


def test_qualifier_thresholds_and_trades(spark):
    # 48 games, 12 goals, 18 assists qualifies; 11 goals does not; a 30 + 30 trade does not.
    good = [stat_line(game=str(g), player="1", goals=1 if g <= 12 else 0, assists=1 if g <= 18 else 0)
            for g in range(1, 49)]
    short = [stat_line(game=str(g), player="2", goals=1 if g <= 11 else 0, assists=1) for g in range(1, 49)]
    trade = [stat_line(game=str(g), player="3", team="1" if g <= 30 else "2", goals=1, assists=1)
             for g in range(1, 61)]
    season = season_rows(spark, good + short + trade)
    board = models.leaderboard_season_level_stats(season)
    assert sorted(r["player_id"] for r in board.collect()) == [1]
    assert season.where("player_id = 3").count() == 2


def test_defensive_score_one_row_and_bounds(spark):
    one = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0)], "b double, t double, g double, h double")
    assert scoring.with_defensive_score(one, "b", "t", "g", "h").first()["defensive_score"] == 0.2
    many = spark.createDataFrame([(float(i), float(i % 3), float(i % 5), 1.0) for i in range(20)],
                                 "b double, t double, g double, h double")
    for r in scoring.with_defensive_score(many, "b", "t", "g", "h").collect():
        assert 0.0 <= r["defensive_score"] <= 1.0 and r["hits_norm"] == 0.0


def test_box_stats_match_numpy(spark, sf001):
    import numpy as np

    wh = Warehouse(spark, sf001)
    cohort = dashboard.regulars_cohort(wh)
    got = {r["primary_position"]: r for r in dashboard.position_box_stats(wh).collect()}
    values: dict[str, list[float]] = {}
    for r in cohort.collect():
        if r["total_points_per_60_minute"] is not None:
            values.setdefault(r["primary_position"], []).append(r["total_points_per_60_minute"])
    assert set(got) == set(values)
    for pos, vs in values.items():
        v = np.array(vs)
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        row = got[pos]
        assert row["n"] == len(v)
        assert abs(row["q1"] - q1) < 1e-9 and abs(row["median"] - med) < 1e-9 and abs(row["q3"] - q3) < 1e-9
        assert row["lower_whisker"] == v[v >= lo].min() and row["upper_whisker"] == v[v <= hi].max()
        assert row["outliers"] == int(((v < lo) | (v > hi)).sum())


def test_density_integrates_to_one(spark, sf001):
    wh = Warehouse(spark, sf001)
    dens = dashboard.position_density(wh).toPandas()
    for _, g in dens.groupby("primary_position"):
        g = g.sort_values("grid_index")
        area = float(((g["density"].values[1:] + g["density"].values[:-1]) / 2 * (g["x"].diff().values[1:])).sum())
        assert len(g) == 100 and abs(area - 1.0) < 0.05


def test_approx_quantiles_rank_bound(spark, sf001):
    wh = Warehouse(spark, sf001)
    approx = {r["primary_position"]: r for r in dashboard.approx_position_quantiles(wh).collect()}
    cohort = dashboard.regulars_cohort(wh).collect()
    for pos, row in approx.items():
        v = sorted(r["total_points_per_60_minute"] for r in cohort
                   if r["primary_position"] == pos and r["total_points_per_60_minute"] is not None)
        n = len(v)
        assert row["n"] == n and row["q1"] <= row["median"] <= row["q3"]
        for p, val in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == val]
            assert any(abs(rk - p * n) <= 0.01 * n + 1 for rk in ranks)


def test_approx_games_played_error_bound(spark, sf001):
    wh = Warehouse(spark, sf001)
    exact = {(r["player_id"], r["team_id"], r["season_start"]): r["games_played"]
             for r in wh.agg_player_season_stats.collect()}
    approx = reports.approx_games_played(wh).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["player_id"], r["team_id"], r["season_start"])]
        assert r["approx_games_played"] >= 1 and abs(r["approx_games_played"] - e) <= 0.15 * e


def test_special_teams_best_season_before_filter(spark, sf001):
    wh = Warehouse(spark, sf001)
    best = dashboard.best_power_play_seasons(wh)
    seasons = [r["season_start"] for r in best.select("season_start").distinct().collect()]
    middle = sorted(seasons)[len(seasons) // 2]
    f = CohortFilter(season_from=middle, season_to=middle)
    top = dashboard.top_power_play(wh, f, k=1000).collect()
    # Every listed season is the player's overall best, and lies inside the filter.
    best_by_player = {r["player_id"]: r["season_start"] for r in best.collect()}
    assert all(r["season_start"] == middle == best_by_player[r["player_id"]] for r in top)
    ranks = [r["rank"] for r in top]
    assert ranks == list(range(1, len(top) + 1))


def test_season_totals_add_up_to_facts(spark, sf001):
    wh = Warehouse(spark, sf001)
    joined = models.season_facts(wh.fct_player_game_stats, wh.dim_game, wh.dim_team)
    goals_facts = joined.agg(F.sum("goals")).first()[0]
    goals_season = wh.agg_player_season_stats.agg(F.sum("total_goals")).first()[0]
    assert goals_facts == goals_season
    assert wh.leaderboard_season_level_stats.join(wh.agg_player_season_stats, list(aggregate.SEASON_KEYS),
                                                  "left_anti").count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    wh = Warehouse(spark, odd_dir)
    a = sorted(map(tuple, wh.agg_player_season_stats.collect()), key=repr)
    shuffled = Warehouse(spark, odd_dir, inputs={
        "raw_game_skater_stats": wh.raw_game_skater_stats.repartition(7, "goals"),
        "raw_game": wh.raw_game.repartition(3),
    })
    b = sorted(map(tuple, shuffled.agg_player_season_stats.collect()), key=repr)
    assert a == b


def test_distributions_skip_groups_without_spread(spark):
    # Rounding can give equal values like 0.17 a variance just above zero.
    df = spark.createDataFrame([("A", 0.17)] * 3 + [("B", 1.0), ("B", 2.0), ("C", 5.0)], "g string, v double")
    dens = distributions.kernel_density(df, "g", "v", 10)
    assert sorted({r["g"] for r in dens.collect()}) == ["B"]
