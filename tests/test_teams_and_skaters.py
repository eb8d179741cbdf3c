"""Questions about teams and skaters against small tables worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from puckworks.operators.nearest import nearest_of_others
from puckworks.plans.models import convert_game

GAMES = "game_id long, season_start long, game_type string, game_datetime_utc timestamp_ntz, home_team_id long, away_team_id long, home_team_goals long, away_team_goals long, winning_team string, win_type string"
LINES = "game_id long, player_id long, team_id long, goals long, assists long, time_on_ice long"
SEASONS = "player_id long, team_id long, season_start long, games_played long, total_points long, total_toi_min double"


class GivenTables:
    """A warehouse that consists of given tables."""

    def __init__(self, spark, **tables):
        self.spark = spark
        self.__dict__.update(tables)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def game(i, home, away, score=(2, 1), won="home", kind="REG", season=2010, game_type="R", day=None):
    start = dt.datetime(season, 10, 1) + dt.timedelta(days=i if day is None else day)
    return (i, season, game_type, start, home, away, *score, won, kind)


# ------------------------------------------------------------ teams


# ------------------------------------------------------------ games of skaters


# ------------------------------------------------------------ seasons of skaters


def careers(spark, changed=0):
    """Skaters with a steady talent and luck in each season; ``changed`` alters the results of the last one."""
    rng, found = random.Random(5), []
    for player in range(300):
        talent = rng.uniform(0.5, 3.5)
        for season in (2001, 2002, 2003, 2005, 2006):
            points = max(0, round(1000 / 60 * (talent + rng.gauss(0, 0.5))))
            found.append((player, 1, season, rng.choice([20, 60, 70]), points + changed * (season == 2006) * rng.randrange(99), 1000.0))
    found += [(None, 1, 2005, 60, 40, 1000.0), (900, 1, None, 60, 40, 1000.0), (901, 1, 2005, 60, 0, 0.0)]
    return GivenTables(spark, agg_player_season_stats=spark.createDataFrame(found, SEASONS))


def nearest_distances(points, owners, k):
    apart = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    apart[owners[:, None] == owners] = np.inf
    return [sorted(x for x in row if x < np.inf)[:k] for row in apart]


@pytest.mark.parametrize("cell", [20, 1000])
def test_nearest_rows_equal_all_pairs(spark, cell):
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.random((300, 3)), rng.normal(0.5, 0.01, (200, 3)), np.full((150, 3), 0.25)])  # spread, dense and equal ones
    owners = rng.integers(0, 120, len(points))
    table = spark.createDataFrame([(i, int(o), p.tolist()) for i, (o, p) in enumerate(zip(owners, points))] + [(900, 1, [None] * 3), (901, None, [0.0] * 3)], "id long, who long, at array<double>")
    found = defaultdict(list)
    for r in nearest_of_others(table.repartition(4), ["id"], "who", "at", 4, "near_", cell).orderBy("id", "rank").collect():
        found[r["id"]].append(r)
    assert sorted(found) == list(range(len(points)))
    for i, want in enumerate(nearest_distances(points, owners, 4)):
        assert [r["distance"] for r in found[i]] == pytest.approx(want, abs=1e-12)
        others = [r["near_id"] for r in found[i]]
        assert len(set(others)) == 4 and all(owners[o] != owners[i] for o in others)
        assert [np.linalg.norm(points[i] - points[o]) for o in others] == pytest.approx(want, abs=1e-12)


def test_few_rows_have_all_others_as_neighbours(spark):
    table = spark.createDataFrame([(1, 1, [0.0]), (2, 1, [0.1]), (3, 2, [0.5])], "id long, who long, at array<double>")
    found = nearest_of_others(table, ["id"], "who", "at", 5, "near_")
    assert [tuple(r)[:3] for r in found.orderBy("id", "rank").collect()] == [(1, 1, 3), (2, 1, 3), (3, 1, 2), (3, 2, 1)]
    assert nearest_of_others(table.limit(0), ["id"], "who", "at", 5, "near_").count() == 0


# ------------------------------------------------------------ forecasts of games and ratings of skaters


def played_seasons(order, changed_from=None, seasons=(2008, 2009, 2010), teams_in=12, seed=5):
    """Games of made-up seasons. In a fixed order of teams the smaller id wins; otherwise the home team wins 55% of games."""
    rng, found = random.Random(seed), []
    for season in seasons:
        for i in range(300):
            home, away = rng.sample(range(1, teams_in + 1), 2)
            won = home < away if order else rng.random() < 0.55
            day = i // 3
            if season == seasons[-1] and changed_from is not None and day >= changed_from:
                won = not won
            found.append(game(len(found), home, away, (2, 1) if won else (1, 2), "home" if won else "away", season=season, day=day))
    return found


def squared_error(found):
    return np.mean([(r["home_win_probability"] - r["home_won"]) ** 2 for r in found.values() if r["home_won"] is not None])
