"""Merges, refreshes and streams on rows without keys, and after a stop."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from puckworks.operators.distributions import kernel_density
from puckworks.plans import models
from puckworks.plans.warehouse import Warehouse
from puckworks.sources.raw import RawTables, missing_to_null
from puckworks.streaming.ledger import BatchLedger
from puckworks.streaming.stat_lines import ingest_stat_lines, taken_keys


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def halves(df):
    """Two parts of a table; repeated rows fall on either side."""
    marked = df.withColumn("_half", F.monotonically_increasing_id() % 2).cache()
    return marked.where("_half = 0").drop("_half"), marked.where("_half = 1").drop("_half")


def file_times(store, table):
    return {p: p.stat().st_mtime_ns for p in Path(store.path(table)).rglob("*.parquet")}


def test_ledger_commits_after_a_stop_during_the_marker(spark, tmp_path):
    ledger = BatchLedger(spark, str(tmp_path))
    (tmp_path / "commits" / "000000000000-stopped" / "_temporary").mkdir(parents=True)
    assert not ledger.is_committed(0)
    ledger.commit(0, {"x": ledger.write(0, "x", spark.range(3))})
    again = BatchLedger(spark, str(tmp_path))
    assert again.is_committed(0) and not again.is_committed(1)
    assert again.read_all("x", spark.range(1).schema).count() == 3


def test_equal_values_have_no_density(spark):
    df = spark.createDataFrame([("a", 0.17)] * 3 + [("b", 1.0), ("b", 2.0)], "g string, v double")
    assert {r["g"] for r in kernel_density(df, "g", "v", 5).collect()} == {"b"}


def test_stat_line_stream_goes_on_after_a_restart(spark, sf0001, tmp_path):
    raw = RawTables(spark, sf0001).exported("raw_game_skater_stats")
    numbered = raw.withColumn("arrival", F.monotonically_increasing_id()).cache()
    half, source = numbered.count() // 2, str(tmp_path / "lines")
    early = numbered.orderBy("arrival").limit(half)
    # The later part sends some of the earlier lines again.
    later = numbered.join(early, "arrival", "left_anti").unionByName(early.limit(200).withColumn("arrival", F.col("arrival") + (1 << 50)))

    def run(part):
        part.coalesce(1).write.mode("append").parquet(source)
        return ingest_stat_lines(spark, spark.readStream.schema(numbered.schema).parquet(source), str(tmp_path / "root"), "arrival")

    run(early)
    found = run(later)
    keys = list(models.STAT_LINE_KEYS)
    lines = missing_to_null(numbered)
    firsts = lines.join(lines.groupBy(*keys).agg(F.min("arrival").alias("arrival")).select("arrival"), "arrival", "left_semi")
    assert rows(found.cleaned()) == rows(models.cleaned_game_skater_stats(firsts.drop("arrival")))
    assert found.cleaned().count() + found.quarantine().count() == numbered.count() + 200

    one = numbered.where("game_id LIKE '2010%'").limit(1)
    files = taken_keys(found.ledger, one)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in files and "2010" in files


def test_season_totals_go_on_without_the_lines_counted_before(spark, sf0001, tmp_path):
    numbered = RawTables(spark, sf0001).exported("raw_game_skater_stats").withColumn("arrival", F.monotonically_increasing_id()).cache()
    half, source = numbered.count() // 2, str(tmp_path / "lines")
    early = numbered.orderBy("arrival").limit(half)
    wh = Warehouse(spark, sf0001)
    late = wh.dim_game.where("season_start IS NOT NULL").first()["season_start"]

    def run(part, games):
        part.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(numbered.schema).parquet(source)
        return ingest_stat_lines(spark, stream, str(tmp_path / "root"), "arrival", games=games, teams=wh.dim_team)

    # The games of one season become known only after some of their lines have come.
    run(early, wh.dim_game.where(F.col("season_start") != late))
    for file in (tmp_path / "root" / "ledger" / "kept").rglob("*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    found = run(numbered.join(early, "arrival", "left_anti"), wh.dim_game)

    lines = missing_to_null(numbered)
    firsts = lines.groupBy(*models.STAT_LINE_KEYS).agg(F.min("arrival").alias("arrival")).select("arrival")
    taken = lines.join(firsts, "arrival", "left_semi").drop("arrival")
    want = Warehouse(spark, sf0001, inputs={"raw_game_skater_stats": taken}).agg_player_season_stats
    assert rows(found.season_totals()) == rows(want)
