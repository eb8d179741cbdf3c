"""Column expressions on small hand-built rows, including edge values."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from puckworks import schemas
from puckworks.functions import labels
from puckworks.functions.keys import surrogate_key
from puckworks.functions.rates import Rate, div_half_up, guarded_percentage, with_rates
from puckworks.plans import models


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_title_case_names(spark):
    # Made-up names for the test.
    assert one(spark, labels.title_case, "anne-marie") == "Anne-Marie"
    assert one(spark, labels.title_case, "mcFOO") == "Mcfoo"
    assert one(spark, labels.title_case, "o'brien") == "O'brien"
    assert one(spark, labels.title_case, " émile  o.k. ") == " Émile  O.K. "
    row = spark.createDataFrame([("anne-marie", "mcFOO"), ("robin", None)], "a string, b string").select(
        labels.full_name(F.col("a"), F.col("b")).alias("n")
    )
    assert [r["n"] for r in row.collect()] == ["Anne-Marie Mcfoo", None]


def test_labels_exact_and_null(spark):
    df = spark.createDataFrame([("C",), ("LW",), ("c",), ("X",), (None,)], "p string")
    got = [r[0] for r in df.select(labels.position_label(F.col("p"))).collect()]
    assert got == ["Center", "Left Wing", None, None, None]


def test_weekday_name(spark):
    assert one(spark, labels.weekday_name, dt.datetime(2024, 1, 7, 23, 30), "v timestamp_ntz") == "Sunday"


def test_surrogate_key(spark):
    df = spark.createDataFrame([(1, 2, 3)], "p long, g long, t long")
    key = df.select(surrogate_key(F.col("p"), F.col("g"), F.col("t"))).first()[0]
    assert key == "453e406dcee4d18174d4ff623f52dcd8"


def test_div_half_up_signs(spark):
    rows = [(5, 2), (-5, 2), (7, 3), (-7, 3), (1, -2), (0, 5)]
    df = spark.createDataFrame(rows, "n long, d long").select(div_half_up(F.col("n"), F.col("d")).alias("q"))
    assert [r["q"] for r in df.collect()] == [3, -3, 2, -2, -1, 0]


def test_game_zero_guards(spark):
    df = spark.createDataFrame([(1, 0, 0)], "g long, s long, t long")
    row = with_rates(df.withColumn("eff", guarded_percentage(F.col("g"), F.col("s"))), [Rate("gpm", F.col("g"), "t", 2)]).first()
    assert row["eff"] == 100.0
    assert row["gpm"] == 60.0


def test_season_rate_decimal_steps(spark):
    # 7 goals in 7 seconds: minutes 0.116667, quotient 3599.989714 -> 3599.99.
    df = spark.createDataFrame([(7, 7), (1, 0), (None, 100)], "n long, s long")
    out = with_rates(df, [Rate("r", F.col("n"), "s", 2, per60=True, zero_as="minute")])
    assert [r["r"] for r in out.collect()] == [3599.99, 60.0, None]


def test_rates_of_very_large_groups_are_exact(spark):
    # Ten million hits, as a group without a player id may gather.
    df = spark.createDataFrame([(10_000_000, 3_000_000_000), (-7, 7)], "n long, s long")
    out = with_rates(df, [Rate("r", F.col("n"), "s", 2, per60=True, zero_as="minute")])
    assert [r["r"] for r in out.collect()] == [12.0, -3599.99]


def test_rates_match_brute_force(spark):
    # Every (count, seconds) pair in a grid against exact Python rationals.
    from fractions import Fraction

    def half_up(x: Fraction, places: int) -> Fraction:
        scaled = x * 10**places
        whole = (scaled.numerator * 2 + scaled.denominator) // (2 * scaled.denominator)
        return Fraction(whole, 10**places)

    pairs = [(n, s) for n in range(0, 30, 3) for s in list(range(1, 400, 7)) + [3599, 3600, 3601, 36000]]
    df = spark.createDataFrame(pairs, "n long, s long")
    out = with_rates(df, [Rate("r", F.col("n"), "s", 2, per60=True, zero_as="minute")]).collect()
    for row in out:
        minutes = half_up(Fraction(row["s"], 60), 6)
        expected = half_up(half_up(Fraction(row["n"] * 60) / minutes, 6), 2)
        assert row["r"] == float(expected), (row["n"], row["s"])


def test_rates_half_way_between_two_places(spark):
    # 0.125, 1.125 and 0.0625 per minute.
    df = spark.createDataFrame([(1, 480), (9, 480), (-1, 480), (1, 960), (125, 60_000)], "n long, s long")
    out = with_rates(df, [Rate("two", F.col("n"), "s", 2), Rate("three", F.col("n"), "s", 3)]).collect()
    assert [r["two"] for r in out] == [0.13, 1.13, -0.13, 0.06, 0.13]
    assert [r["three"] for r in out] == [0.125, 1.125, -0.125, 0.063, 0.125]


def test_generated_code_of_facts_can_be_compiled(spark, capsys):
    # The JVM never compiles methods above 8,000 bytes, which makes every row some ten times slower.
    raw = spark.createDataFrame([], schemas.RAW_GAME_SKATER_STATS)
    cleaned = models.convert_stat_line(models.src_game_skater_stats(raw)).schema
    lines = spark.createDataFrame([tuple(None for _ in cleaned)], cleaned)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans have no code before they run
    try:
        models.fct_player_game_stats(lines, spark.range(5).select(F.col("id").alias("team_id"))).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8_000
