"""Row predicates: stat-line validity rules and the dashboard cohort filter."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most seconds a skater can be on the ice in one game (regulation plus a
# full overtime) and the most face-offs one skater has taken in a game.
MAX_GAME_SECONDS = 3900
MAX_FACE_OFFS = 42


def stat_line_rules(
    max_seconds: int = MAX_GAME_SECONDS, max_face_offs: int = MAX_FACE_OFFS
) -> list[tuple[str, Column]]:
    """The ten validity rules of a cleaned skater stat line, in reporting order.

    Column names are those of the cleaned table. A rule whose operand is NULL
    evaluates to NULL, which callers treat as failed.
    """
    c = F.col
    return [
        ("toi_range", c("time_on_ice").between(0, max_seconds)),
        ("toi_with_penalties", (c("time_on_ice") + c("penalty_minutes") * 60) <= max_seconds),
        ("faceoffs", c("face_off_taken") <= max_face_offs),
        ("pp_goals", c("power_play_goals") <= c("goals")),
        ("sh_goals", c("short_handed_goals") <= c("goals")),
        ("pp_assists", c("power_play_assists") <= c("assists")),
        ("sh_assists", c("short_handed_assists") <= c("assists")),
        ("even_time", c("even_time_on_ice") <= c("time_on_ice")),
        ("sh_time", c("short_handed_time_on_ice") <= c("time_on_ice")),
        ("pp_time", c("power_play_time_on_ice") <= c("time_on_ice")),
    ]


def passes_all(rules: Sequence[tuple[str, Column]]) -> Column:
    """True only when every rule is true; NULL counts as failed."""
    out = F.lit(True)
    for _, rule in rules:
        out = out & F.coalesce(rule, F.lit(False))
    return out


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule that is not true, or NULL when all pass."""
    expr = None
    for name, rule in rules:
        failed = ~F.coalesce(rule, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def filter_valid_stat_lines(df: DataFrame) -> DataFrame:
    """Stat lines that pass every validity rule."""
    return df.where(passes_all(stat_line_rules()))


@dataclass(frozen=True)
class CohortFilter:
    """The dashboard's filter: an inclusive season range, positions and teams.

    ``None`` means "every value": every season present, every non-NULL
    position label, every non-NULL team name. A NULL season, label or name
    never matches, as in an SQL ``BETWEEN`` / ``IN`` list.
    """

    season_from: int | None = None
    season_to: int | None = None
    positions: tuple[str, ...] | None = None
    teams: tuple[str, ...] | None = None

    def season_predicate(self, season: Column) -> Column:
        pred = season.isNotNull()
        if self.season_from is not None:
            pred = pred & (season >= F.lit(self.season_from))
        if self.season_to is not None:
            pred = pred & (season <= F.lit(self.season_to))
        return pred

    def position_predicate(self, position: Column) -> Column:
        if self.positions is None:
            return position.isNotNull()
        return position.isin(*self.positions) if self.positions else F.lit(False)

    def team_predicate(self, team_name: Column) -> Column:
        if self.teams is None:
            return team_name.isNotNull()
        return team_name.isin(*self.teams) if self.teams else F.lit(False)

    def predicate(
        self,
        season: str = "season_start",
        position: str = "primary_position",
        team_name: str | None = "team_name",
    ) -> Column:
        pred = self.season_predicate(F.col(season)) & self.position_predicate(F.col(position))
        if team_name is not None:
            pred = pred & self.team_predicate(F.col(team_name))
        return pred


ALL = CohortFilter()
