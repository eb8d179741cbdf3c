"""The warehouse: every model of one source folder, built lazily or stored.

``Warehouse(spark, source_dir)`` exposes each model as a lazy DataFrame built
from the raw exports. Nothing runs until an action, and Catalyst plans each
question as one job over the raw files, pruning unused columns into the
parquet scans.

``build_warehouse`` stores the ten models in dependency order, each read back
from its stored copy before the next model uses it, so later models start
from written tables instead of re-running the whole lineage.
"""

from __future__ import annotations

import hashlib
import threading
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckworks.operators.profile import profile_columns
from puckworks.plans import models
from puckworks.session import warehouse_dir
from puckworks.sources.exports import load_exports
from puckworks.sources.pictures import player_pictures_from_json
from puckworks.sources.files import list_source_files
from puckworks.sources.raw import RawTables
from puckworks.sources.store import TableStore

# Stored models in dependency order.
STORED_MODELS = (
    "cleaned_game",
    "cleaned_game_skater_stats",
    "cleaned_player_info",
    "cleaned_team_info",
    "dim_game",
    "dim_player",
    "dim_team",
    "fct_player_game_stats",
    "agg_player_season_stats",
    "leaderboard_season_level_stats",
)

# Tables a build also stores to answer profile questions without parsing player
# files or scanning all facts.
PROFILE_TABLES = ("player_pics", "player_teams")

# Raw inputs a build reads; their file listing identifies a source snapshot.
BUILD_INPUTS = (
    "raw_game",
    "raw_game_skater_stats",
    "raw_player_info",
    "raw_team_info",
    "country_mapping",
    "state_mapping",
    "team_logos",
    "player_json",
)

# Season tables are partitioned by season so cohort filters prune files.
PARTITIONING = {
    "agg_player_season_stats": ("season_start",),
    "leaderboard_season_level_stats": ("season_start",),
}


class Warehouse:
    """Lazy models of one source folder of raw exports."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        raw: RawTables | None = None,
        inputs: dict[str, DataFrame] | None = None,
    ):
        """``inputs`` replaces named raw inputs (for example a batch of new
        stat lines) with given DataFrames; all other inputs come from the folder."""
        self.spark = spark
        self.source_dir = source_dir
        self.source = raw or RawTables(spark, source_dir)
        self.inputs = dict(inputs or {})

    def _raw(self, name: str) -> DataFrame:
        return self.inputs[name] if name in self.inputs else self.source.raw(name)

    def _lookup(self, name: str) -> DataFrame:
        return self.inputs[name] if name in self.inputs else self.source.lookup(name)

    # raw inputs ----------------------------------------------------------
    @cached_property
    def raw_game(self) -> DataFrame:
        return self._raw("raw_game")

    @cached_property
    def raw_game_skater_stats(self) -> DataFrame:
        return self._raw("raw_game_skater_stats")

    @cached_property
    def raw_player_info(self) -> DataFrame:
        return self._raw("raw_player_info")

    @cached_property
    def raw_team_info(self) -> DataFrame:
        return self._raw("raw_team_info")

    @cached_property
    def country_mapping(self) -> DataFrame:
        return self._lookup("country_mapping")

    @cached_property
    def state_mapping(self) -> DataFrame:
        return self._lookup("state_mapping")

    @cached_property
    def team_logos(self) -> DataFrame:
        return self._lookup("team_logos")

    @cached_property
    def player_pics(self) -> DataFrame:
        if "player_pics" in self.inputs:
            return self.inputs["player_pics"]
        return player_pictures_from_json(self.source.exported("player_json"))

    # models -------------------------------------------------------------
    @cached_property
    def cleaned_game(self) -> DataFrame:
        return models.cleaned_game(self.raw_game)

    @cached_property
    def cleaned_game_skater_stats(self) -> DataFrame:
        return models.cleaned_game_skater_stats(self.raw_game_skater_stats)

    @cached_property
    def cleaned_player_info(self) -> DataFrame:
        return models.cleaned_player_info(self.raw_player_info)

    @cached_property
    def cleaned_team_info(self) -> DataFrame:
        return models.cleaned_team_info(self.raw_team_info)

    @cached_property
    def dim_game(self) -> DataFrame:
        return models.dim_game(self.cleaned_game)

    @cached_property
    def dim_player(self) -> DataFrame:
        return models.dim_player(self.cleaned_player_info, self.country_mapping, self.state_mapping)

    @cached_property
    def dim_team(self) -> DataFrame:
        return models.dim_team(self.cleaned_team_info, self.team_logos)

    @cached_property
    def fct_player_game_stats(self) -> DataFrame:
        return models.fct_player_game_stats(self.cleaned_game_skater_stats, self.dim_team)

    @cached_property
    def agg_player_season_stats(self) -> DataFrame:
        return models.agg_player_season_stats(self.fct_player_game_stats, self.dim_game, self.dim_team)

    @cached_property
    def leaderboard_season_level_stats(self) -> DataFrame:
        return models.leaderboard_season_level_stats(self.agg_player_season_stats)

    @cached_property
    def player_teams(self) -> DataFrame:
        """Every team each player has game facts for."""
        return self.fct_player_game_stats.select("player_id", "team_id").distinct()

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)


class StoredWarehouse(Warehouse):
    """A warehouse whose models are stored as they are first asked for.

    Each model is written to the table store and read back, so the models
    built after it read a written table rather than recomputing its lineage.
    """

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore | None = None, **kw):
        super().__init__(spark, source_dir, **kw)
        self.store = store or TableStore(spark, warehouse_dir(spark))

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        return self.store.replace(df, name, PARTITIONING.get(name))

    def __getattribute__(self, name: str):
        value = super().__getattribute__(name)
        if name in STORED_MODELS:
            stored = self.__dict__.setdefault("_stored_models", {})
            if name not in stored:
                stored[name] = self._stored(name, value)
            return stored[name]
        return value


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per named table as one distributed union of single-row counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ReadWarehouse(Warehouse):
    """A warehouse whose models and profile tables are read from a completed build in a store."""

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore, **kw):
        super().__init__(spark, source_dir, **kw)
        self.store = store

    def __getattribute__(self, name: str):
        if name in STORED_MODELS + PROFILE_TABLES:
            cache = self.__dict__.setdefault("_read_models", {})
            if name not in cache:
                cache[name] = self.store.read(name)
            return cache[name]
        return super().__getattribute__(name)


BUILD_MARKER = "_build_complete"
LOOKUPS = ("country_mapping", "state_mapping", "team_logos")
_builds: dict[tuple[str, str], ReadWarehouse] = {}
_build_lock = threading.Lock()


class _StoredLookups(RawTables):
    """Raw exports from the source folder, lookup lists from their stored copies."""

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore):
        super().__init__(spark, source_dir)
        self.store = store

    def lookup(self, name: str) -> DataFrame:
        return self.store.read(name)


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Digest of the input files' paths, sizes and modification times.

    Only the listing is read (one row per file), never file contents, so
    the cost does not grow with the data volume.
    """
    raw = RawTables(spark, source_dir)
    listing = list_source_files(spark, [raw.path(n) for n in BUILD_INPUTS])
    rows = sorted((r["path"], r["length"], str(r["modificationTime"])) for r in listing.collect())
    return hashlib.sha256(repr(rows).encode()).hexdigest()[:24]


def snapshot_store(spark: SparkSession, source_dir: str, root: str | None = None) -> tuple[str, TableStore]:
    """The store holding builds of the current snapshot of ``source_dir``."""
    fingerprint = source_fingerprint(spark, source_dir)
    return fingerprint, TableStore(spark, f"{root or warehouse_dir(spark)}/builds/{fingerprint}")


def build_into(spark: SparkSession, source_dir: str, store: TableStore, inputs: dict[str, DataFrame] | None = None) -> None:
    """Store the lookups, the ten models in dependency order, the profile tables and the quality report.

    ``inputs`` replaces raw tables of the folder, as in :class:`Warehouse`.
    Each table is replaced all-or-nothing and the build counts as complete
    only when its marker is written last, so a build stopped midway and
    started again ends in the same state as an uninterrupted one.
    """
    from puckworks.plans.quality import quality_report

    raw = RawTables(spark, source_dir)
    for name in LOOKUPS:
        store.replace(raw.lookup(name), name)
    wh = StoredWarehouse(spark, source_dir, store=store, raw=_StoredLookups(spark, source_dir, store), inputs=inputs)
    for name in STORED_MODELS:
        wh.model(name)  # stored when first asked for
    for name in PROFILE_TABLES:
        if name not in wh.inputs:
            store.replace(wh.model(name), name)
    store.replace(quality_report(wh), "quality_report")
    store.replace(spark.createDataFrame([(store.root,)], "build string"), BUILD_MARKER)


def build_from_exports(spark: SparkSession, export_dir: str, lookup_dir: str, store: TableStore) -> DataFrame:
    """Load CSV exports and saved player files, and build all models from them.

    ``lookup_dir`` holds the lookup lists. Everything is stored in ``store``,
    where the same exports give the same tables each time. Returns a profile
    of every loaded column (see :func:`~puckworks.operators.profile.profile_columns`).
    """
    loaded = load_exports(spark, export_dir, store)
    build_into(spark, lookup_dir, store, inputs=loaded)
    return reduce(DataFrame.unionByName, [profile_columns(table, name) for name, table in loaded.items()])


def built_warehouse(spark: SparkSession, source_dir: str, root: str | None = None, rebuild: bool = False) -> ReadWarehouse:
    """The warehouse of the current snapshot of ``source_dir``, building it if needed.

    Builds are stored per snapshot under ``<warehouse>/builds/<fingerprint>``.
    Questions asked of the result read the stored models, as a dashboard
    reads the tables its scheduled build wrote.
    """
    fingerprint, store = snapshot_store(spark, source_dir, root)
    key = (spark.sparkContext.applicationId, store.root)
    with _build_lock:
        if key in _builds and not rebuild:
            return _builds[key]
        if rebuild or not store.exists(BUILD_MARKER):
            build_into(spark, source_dir, store)
        wh = ReadWarehouse(spark, source_dir, store, raw=_StoredLookups(spark, source_dir, store))
        _builds[key] = wh
        return wh
