"""The declared data checks of the warehouse and the quality report.

Fifty checks are declared on the built tables (:data:`DECLARED_CHECKS`).
``quality_report`` evaluates all of them as one plan, in which rows that fail
and keys to compare are counted together. The result has one row per
check with its failure count, severity and status.

The per-family functions (``not_null_failures`` ...) return the offending
rows themselves, for inspecting a failure.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puckworks.operators import checks
from puckworks.operators.dedup import with_repeats
from puckworks.plans.warehouse import Warehouse

c = F.col

ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Check:
    """One declared check on a built table."""

    table: str
    kind: str
    columns: tuple[str, ...]
    severity: str = ERROR
    values: tuple[str, ...] = ()
    low: int | None = None
    high: int | None = None
    parent: tuple[str, str] | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.table}.{'+'.join(self.columns)}"


def _not_null(table: str, *cols: str) -> list[Check]:
    return [Check(table, "not_null", (col,)) for col in cols]


def _unique(table: str, *cols: str) -> list[Check]:
    return [Check(table, "unique", (col,)) for col in cols]


# Accepted code lists; NULL always passes.
GAME_TYPES = ("A", "P", "R")
WINNING_SIDES = ("home", "away")
WIN_TYPES = ("REG", "OT")
RINK_SIDES = ("LEFT", "RIGHT")
POSITION_CODES = ("C", "D", "G", "LW", "RW")
HANDEDNESS = ("L", "R")

DECLARED_CHECKS: tuple[Check, ...] = tuple(
    # skater stat lines
    _not_null("cleaned_game_skater_stats", "game_id", "player_id", "team_id")
    + [Check("cleaned_game_skater_stats", "unique_combination", ("game_id", "player_id", "team_id"))]
    # games
    + _unique("cleaned_game", "game_id")
    + _not_null("cleaned_game", "game_id")
    + [
        Check("cleaned_game", "relationship", ("game_id",), parent=("dim_game", "game_id")),
        Check("cleaned_game", "accepted_range", ("season_start",), low=2000, high=2020),
        Check("cleaned_game", "accepted_values", ("game_type",), values=GAME_TYPES),
        Check("cleaned_game", "accepted_values", ("winning_team",), values=WINNING_SIDES),
        Check("cleaned_game", "accepted_values", ("win_type",), values=WIN_TYPES),
        Check("cleaned_game", "accepted_values", ("home_rink_side_start",), values=RINK_SIDES),
    ]
    # players
    + _unique("cleaned_player_info", "player_id")
    + _not_null("cleaned_player_info", "player_id")
    + [
        Check("cleaned_player_info", "relationship", ("player_id",), parent=("dim_player", "player_id")),
        Check("cleaned_player_info", "accepted_values", ("primary_position",), values=POSITION_CODES),
        Check("cleaned_player_info", "accepted_values", ("shoots_or_catches_side",), values=HANDEDNESS),
        Check("cleaned_player_info", "accepted_range", ("height_feet",), WARN, low=4, high=8),
        Check("cleaned_player_info", "accepted_range", ("height_inches",), WARN, low=0, high=11),
        Check("cleaned_player_info", "accepted_range", ("weight_pounds",), WARN, low=100, high=400),
    ]
    # teams
    + _not_null(
        "cleaned_team_info",
        "team_id", "franchise_id", "team_location", "team_nickname", "team_abbreviation", "team_api_link",
    )
    + _unique("cleaned_team_info", "team_id", "team_location", "team_abbreviation", "team_api_link")
    + [
        Check("cleaned_team_info", "relationship", ("team_id",), parent=("dim_team", "team_id")),
        Check("cleaned_team_info", "unique_combination", ("team_location", "team_nickname", "team_abbreviation")),
    ]
    # fact
    + [Check("fct_player_game_stats", "unique_combination", ("player_id", "game_id", "team_id"))]
    + _unique("fct_player_game_stats", "skater_game_fact_id")
    + _not_null("fct_player_game_stats", "skater_game_fact_id", "player_id", "game_id", "team_id")
    + [
        Check("fct_player_game_stats", "relationship", ("player_id",), parent=("dim_player", "player_id")),
        Check("fct_player_game_stats", "relationship", ("game_id",), parent=("dim_game", "game_id")),
        Check("fct_player_game_stats", "relationship", ("team_id",), parent=("dim_team", "team_id")),
    ]
    # dimensions
    + _unique("dim_game", "game_id") + _not_null("dim_game", "game_id")
    + _unique("dim_player", "player_id") + _not_null("dim_player", "player_id")
    + _unique("dim_team", "team_id") + _not_null("dim_team", "team_id")
    # cross-column rules
    + [
        Check("cleaned_game", "distinct_opponents", ("away_team_id", "home_team_id")),
        Check("cleaned_game_skater_stats", "special_teams_subtotals", ("goals", "assists")),
        Check("cleaned_game_skater_stats", "ice_time_budget", ("time_on_ice", "penalty_minutes")),
    ]
)

_ROW_KINDS = {"not_null", "accepted_values", "accepted_range", "distinct_opponents",
              "special_teams_subtotals", "ice_time_budget"}
_UNIQUE_KINDS = {"unique", "unique_combination"}


def _offending(check: Check) -> Column:
    """Predicate of a row that fails a single-row check."""
    col = c(check.columns[0])
    if check.kind == "not_null":
        return col.isNull()
    if check.kind == "accepted_values":
        return col.isNotNull() & ~col.isin(*check.values)
    if check.kind == "accepted_range":
        return col.isNotNull() & ~col.between(check.low, check.high)
    if check.kind == "distinct_opponents":
        return F.coalesce(c("away_team_id") == c("home_team_id"), F.lit(False))
    if check.kind == "special_teams_subtotals":
        over = (
            (c("power_play_goals") > c("goals"))
            | (c("short_handed_goals") > c("goals"))
            | (c("power_play_assists") > c("assists"))
            | (c("short_handed_assists") > c("assists"))
        )
        return F.coalesce(over, F.lit(False))
    if check.kind == "ice_time_budget":
        budget = c("time_on_ice") + c("penalty_minutes") * 60
        return F.coalesce(~budget.between(0, 3900), F.lit(False))
    raise ValueError(check.kind)


def _meta(check: Check) -> list[Column]:
    return [
        F.lit(check.name).alias("check_name"),
        F.lit(check.table).alias("table_name"),
        F.lit(",".join(check.columns)).alias("column_name"),
        F.lit(check.kind).alias("check_type"),
        F.lit(check.severity).alias("severity"),
    ]


def check_failures(wh: Warehouse, declared: tuple[Check, ...] = DECLARED_CHECKS) -> DataFrame:
    """Failure count of every declared check, one row per check; each table is read at most twice.

    Each row gives entries of a check's number and a key: one per single-row
    check that it fails, one per relationship with its id there (so does each
    parent row), and one per uniqueness check. Tasks count equal entries before
    the shuffle. Unique keys, of which there is one in nearly every row, are
    first dealt out as hashes only, and give an entry only if their hash repeats.
    """
    unique: dict[str, list[Column]] = {}
    entries: dict[str, list[Column]] = {}
    for i, chk in enumerate(declared):

        def entry(columns: Sequence[str], parent: bool = False) -> Column:
            key = F.array(*(c(x).cast("string") for x in columns)).cast("array<string>")
            return F.struct(F.lit(i).alias("number"), key.alias("key"), F.lit(parent).alias("parent"), F.lit(chk.kind in _UNIQUE_KINDS).alias("unique"))

        # A single NULL is no key; in a combination NULLs are equal.
        known = lambda columns: F.lit(True) if len(columns) > 1 else c(columns[0]).isNotNull()
        if chk.kind in _ROW_KINDS:
            own = F.when(_offending(chk), entry(()))
        else:
            own = F.when(known(chk.columns), entry(chk.columns))
        entries.setdefault(chk.table, []).append(own)
        if chk.kind in _UNIQUE_KINDS:
            unique.setdefault(chk.table, []).append(own)
        if chk.parent:
            parent, field = chk.parent
            entries.setdefault(parent, []).append(F.when(known((field,)), entry((field,), parent=True)))

    def read(of: dict[str, list[Column]]) -> DataFrame:
        parts = [wh.model(table).select(F.explode(F.array(*own)).alias("e")).where(c("e").isNotNull()).select("e.*") for table, own in of.items()]
        return reduce(DataFrame.unionByName, parts)

    found = read(entries)
    if unique:
        found = with_repeats(found, ["number", "key"], read(unique), "repeated").where(~c("unique") | c("repeated"))
    keys = found.groupBy("number", "unique", "key").agg(F.count_if(~c("parent")).alias("rows"), F.max("parent").alias("parent"))
    failures = F.when(c("unique"), F.count_if(c("rows") > 1)).otherwise(F.sum(F.when(~c("parent"), c("rows"))))
    counts = keys.groupBy("number", "unique").agg(failures.alias("failures")).drop("unique")
    names = F.explode(F.array(*(F.struct(F.lit(i).alias("number"), *_meta(chk)) for i, chk in enumerate(declared))))
    named = keys.sparkSession.range(1).select(names.alias("m")).select("m.*").join(counts, "number", "left")
    return named.withColumn("failures", F.coalesce("failures", F.lit(0))).drop("number")


def quality_report(wh: Warehouse, declared: tuple[Check, ...] = DECLARED_CHECKS) -> DataFrame:
    """One row per declared check: failures, severity and pass / warn / error status."""
    failures = check_failures(wh, declared)
    status = (
        F.when(c("failures") == 0, F.lit("pass"))
        .when(c("severity") == F.lit(WARN), F.lit("warn"))
        .otherwise(F.lit("error"))
    )
    return failures.withColumn("status", status)


# ------------------------------------------------------------ offending rows per family


def _for_declared(kind: str, failures: Callable[[Check], DataFrame]) -> DataFrame:
    """The failures of every declared check of one kind, together."""
    return reduce(DataFrame.unionByName, [failures(chk) for chk in DECLARED_CHECKS if chk.kind == kind])


def _where(chk: Check) -> list[Column]:
    return [F.lit(chk.table).alias("table_name"), F.lit(chk.columns[0]).alias("column_name")]


def not_null_failures(wh: Warehouse) -> DataFrame:
    """Stat lines whose game, player or team id is NULL, one row per NULL id column."""
    stats = wh.cleaned_game_skater_stats.select("game_id", "player_id", "team_id")
    parts = [checks.check_not_null(stats, col).select(F.lit(col).alias("column_name"), *stats.columns) for col in stats.columns]
    return reduce(DataFrame.unionByName, parts)


def unique_failures(wh: Warehouse) -> DataFrame:
    """Repeated non-NULL values of every column declared unique."""

    def failures(chk: Check) -> DataFrame:
        value = c(chk.columns[0]).cast("string").alias("value")
        return checks.check_unique(wh.model(chk.table), chk.columns[0]).select(*_where(chk), value, "occurrences")

    return _for_declared("unique", failures)


def unique_combination_failures(wh: Warehouse) -> DataFrame:
    """Repeated key tuples, written as text joined by ``|`` with NULL as ``NULL``."""

    def failures(chk: Check) -> DataFrame:
        text = F.concat_ws("|", *[F.coalesce(c(x).cast("string"), F.lit("NULL")) for x in chk.columns])
        repeated = checks.check_unique_combination(wh.model(chk.table), chk.columns)
        return repeated.select(F.lit(chk.table).alias("table_name"), text.alias("key_values"), "occurrences")

    return _for_declared("unique_combination", failures)


def relationship_failures(wh: Warehouse) -> DataFrame:
    """Child ids with no parent row, per declared relation, with their row counts."""

    def failures(chk: Check) -> DataFrame:
        column, (parent, field) = chk.columns[0], chk.parent
        orphans = checks.check_relationship(wh.model(chk.table), column, wh.model(parent), field)
        relation = F.lit(f"{chk.table}.{column}").alias("relation")
        return orphans.select(relation, c(column).cast("bigint").alias("value"), "occurrences")

    return _for_declared("relationship", failures)


def accepted_values_failures(wh: Warehouse) -> DataFrame:
    """Values outside their accepted code list, with counts."""

    def failures(chk: Check) -> DataFrame:
        column = chk.columns[0]
        outside = checks.check_accepted_values(wh.model(chk.table), column, chk.values)
        return outside.select(*_where(chk), c(column).alias("value"), "occurrences")

    return _for_declared("accepted_values", failures)


def accepted_range_failures(wh: Warehouse) -> DataFrame:
    """Values outside their inclusive range, with counts and the check's severity."""

    def failures(chk: Check) -> DataFrame:
        column = chk.columns[0]
        outside = checks.check_accepted_range(wh.model(chk.table), column, chk.low, chk.high)
        severity = F.lit(chk.severity).alias("severity")
        return outside.select(*_where(chk), c(column).cast("bigint").alias("value"), "occurrences", severity)

    return _for_declared("accepted_range", failures)


def distinct_opponents_failures(wh: Warehouse) -> DataFrame:
    return checks.check_distinct_opponents(wh.cleaned_game)


def special_teams_subtotals_failures(wh: Warehouse) -> DataFrame:
    return checks.check_special_teams_subtotals(wh.cleaned_game_skater_stats)


def ice_time_budget_failures(wh: Warehouse) -> DataFrame:
    return checks.check_ice_time_budget(wh.cleaned_game_skater_stats)
