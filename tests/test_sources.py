"""Readers, writers and the table store, on files the tests write themselves."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile

import pytest
from pyspark.sql import types as T

from puckworks import jobs, schemas
from puckworks.plans.warehouse import STORED_MODELS, build_from_exports
from puckworks.session import warehouse_dir
from puckworks.sources import files
from puckworks.sources.pictures import player_pictures_from_json
from puckworks.sources.raw import RawTables, missing_to_null
from puckworks.sources.store import TableStore

SMALL = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("height", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("at", T.TimestampNTZType()),
    T.StructField("n", T.LongType()),
])


def test_standard_csv_quotes_missing_and_timestamps(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("id,height,note,at,n\n")
        fh.write('1,"6\' 2""",NA,2016-10-19T00:30:00Z,5\n')
        fh.write("2,,x,2016-10-19T00:30:00,\n")
    rows = files.scan_csv(spark, folder, SMALL).orderBy("id").collect()
    assert rows[0]["height"] == "6' 2\"" and rows[0]["note"] is None
    assert rows[0]["at"] == dt.datetime(2016, 10, 19, 0, 30)
    assert rows[1]["height"] is None and rows[1]["n"] is None


def test_standard_csv_fails_on_bad_type(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("id,height,note,at,n\n1,a,b,2016-10-19T00:30:00,notanumber\n")
    with pytest.raises(Exception):
        files.scan_csv(spark, folder, SMALL).collect()


def test_raw_gzip_csv_keeps_quotes_and_na(spark):
    folder = tempfile.mkdtemp()
    with gzip.open(os.path.join(folder, "a.csv.gz"), "wt") as fh:
        fh.write("id,height,note,at,n\n")
        fh.write('"1",NA,,2016-10-19T00:30:00,3\n')
    row = files.scan_csv_gzip(spark, folder, SMALL).first()
    assert row["id"] == '"1"' and row["height"] == "NA" and row["note"] is None and row["n"] == 3


def test_pictures_from_json_payloads(spark):
    # Made-up player files for the test.
    payloads = [
        ('{"playerId": 8000001, "headshot": "h1", "bio": "long text", "draft": {"year": 2001}}',),
        ('{"playerId": "8000002", "headshot": "h2", "heroImage": null, "heroimage": "wrong case"}',),
        ('{"headshot": "h3", "heroImage": "x3"}',),
    ]
    df = spark.createDataFrame(payloads, "payload string")
    rows = [tuple(r) for r in player_pictures_from_json(df).collect()]
    assert rows == [("8000001", "h1", None), ("8000002", "h2", None), (None, "h3", "x3")]


def test_store_replace_and_read_back(spark):
    store = TableStore(spark, tempfile.mkdtemp())
    assert not store.exists("t")
    store.replace(spark.createDataFrame([(1, "a")], "k long, v string"), "t")
    store.replace(spark.createDataFrame([(2, "b"), (3, "c")], "k long, v string"), "t", ["v"])
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(2, "b"), (3, "c")]
    assert store.read("t").columns == ["k", "v"]
    empty = store.replace(spark.createDataFrame([], "k long, v string"), "e", ["v"])
    assert empty.count() == 0 and store.read("e").columns == ["k", "v"]


def test_failed_write_keeps_previous_version(spark):
    store = TableStore(spark, tempfile.mkdtemp())
    store.replace(spark.createDataFrame([(1,)], "k long"), "t")
    bad = spark.createDataFrame([("x",)], "s string").selectExpr("CAST(s AS BIGINT) AS k")
    with pytest.raises(Exception):
        store.replace(bad, "t")
    assert [r["k"] for r in store.read("t").collect()] == [1]


def test_raw_tables_turn_markers_into_null(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    exported = raw.exported("raw_player_info")
    cleaned = raw.raw("raw_player_info")
    assert exported.count() == cleaned.count()
    for name in schemas.text_columns(schemas.RAW_PLAYER_INFO):
        assert cleaned.where(f"{name} = 'NA' OR {name} = ''").count() == 0


def test_lookup_codes_may_read_like_a_missing_value(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("code,country\nNA,Namibia\n")
    assert tuple(files.scan_csv(spark, folder, schemas.COUNTRY_MAPPING, missing="").first()) == ("NA", "Namibia")


def test_gzip_csv_keeps_surrounding_spaces(spark):
    path = os.path.join(tempfile.mkdtemp(), "out")
    files.write_csv_gzip(spark.createDataFrame([(" a ",)], "code string"), path)
    assert files.scan_csv_gzip(spark, path, T.StructType([T.StructField("code", T.StringType())])).first()["code"] == " a "


def write_delivery(folder: str, city: str) -> str:
    """CSV exports of one game each way, made up for the test, with the given birth city, and a player file."""
    text = {
        "raw_game": "game_id,season,type,date_time_gmt,away_team_id,home_team_id,away_goals,home_goals,outcome,home_rink_side_start,venue,venue_link,venue_time_zone_id,venue_time_zone_offset,venue_time_zone_tz\n"
        '2010020001,20102011,R,2010-10-08T01:02:03.456789,1,2,1,2,home win REG,left," The ""Ice"", Hall\nNorth ",/v/null,Zone,-5,EST\n',
        "raw_player_info": "player_id,first_name,last_name,nationality,birth_city,primary_position,birth_date,birth_state_province,height,height_cm,weight,shoots_catches\n"
        f'7,Zoë,Hall,NA,{city},C,1990-01-02T00:00:00,,"6\' 2""",188,200,L\n',
        "raw_team_info": "team_id,franchise_id,short_name,team_name,abbreviation,link\n1,10,North,Owls,NOR,/1\n2,20,South,Foxes,SOU,/2\n",
        "raw_game_skater_stats": ",".join(schemas.RAW_GAME_SKATER_STATS.names) + "\n2010020001,7,2,900,1,1,3,NA,0,0,2,0,0,1,,0,0,1,1,800,50,50\n",
    }
    os.makedirs(f"{folder}/player_json/a/b")
    for name, content in text.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as fh:
            fh.write(content)
    with open(f"{folder}/player_json/a/b/7.json", "w") as fh:
        fh.write('{"playerId": 7,\n "headshot": "h"}')
    return folder


def test_build_from_exports(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp())
    delivery = write_delivery(tempfile.mkdtemp(), '" Łódź, ""Old"" Town "')
    profile = lambda: sorted(map(tuple, build_from_exports(spark, delivery, sf0001, store).collect()))
    tables = lambda: {n: sorted(map(tuple, store.read(n).collect()), key=repr) for n in (*STORED_MODELS, "raw_game", "player_pics")}
    first = profile()
    assert len(first) == sum(len(s) for n, s in schemas.RAW_SCHEMAS.items() if n != "player_json") + 3
    found = {r[:2]: r[2:] for r in first}
    assert found["raw_team_info", "team_id"] == (2, 0, 2) and found["raw_player_info", "nationality"] == (1, 1, 0)
    assert found["raw_game_skater_stats", "hits"] == (1, 1, 0) and found["player_pics", "heroimage"] == (1, 1, 0)
    assert store.read("raw_game").first()["venue"] == ' The "Ice", Hall\nNorth '
    assert store.read("raw_game").first()["date_time_gmt"].microsecond == 456789
    assert store.read("dim_player").first()["birth_city"] == ' Łódź, "Old" Town '
    assert tuple(store.read("player_pics").first()) == ("7", "h", None)
    assert store.read("agg_player_season_stats").first()["total_points"] == 2
    before = tables()
    assert profile() == first and tables() == before


def test_stored_raw_tables_and_lookups(spark, odd_dir):
    store, given = TableStore(spark, warehouse_dir(spark)), RawTables(spark, odd_dir)
    same = lambda a, b: a.schema.names == b.schema.names and a.exceptAll(b).count() == b.exceptAll(a).count() == 0
    for name in ("raw_game_skater_stats", "raw_game", "raw_player_info", "raw_team_info"):
        returned = getattr(jobs, f"load_{name}")(spark, odd_dir)
        assert same(returned, store.read(name)) and same(returned, missing_to_null(given.exported(name)))
    listed = jobs.load_lookups(spark, odd_dir)
    assert all(same(store.read(name), given.exported(name)) for name in schemas.LOOKUP_SCHEMAS)
    assert {r["lookup"]: r["count"] for r in listed.groupBy("lookup").count().collect()} == {
        "country": given.exported("country_mapping").count(),
        "state": given.exported("state_mapping").count(),
        "team_logo": given.exported("team_logos").count(),
    }


def test_stored_teams_are_one_file_in_order(spark, odd_dir):
    stored = jobs.cleaned_team_info(spark, odd_dir)
    ids = [r["team_id"] for r in stored.collect()]
    assert len(stored.inputFiles()) == 1 and ids == sorted(ids)
