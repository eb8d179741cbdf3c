"""Each query with a DuckDB statement of its result matches that statement.

The statements live beside the plans as ``<query>.sql`` and read the raw
tables registered under their own names.
"""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

import puckworks.plans
from puckworks import jobs
from tests.conftest import normalized_rows

SQL_DIR = Path(puckworks.plans.__file__).parent
ORACLES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
TABLES = ("raw_game", "raw_game_skater_stats", "raw_player_info", "raw_team_info", "player_json",
          "team_logos", "country_mapping", "state_mapping")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", ORACLES)
def test_query_matches_oracle(spark, sf001, name):
    sql = (SQL_DIR / f"{name}.sql").read_text()
    expected = duck(sf001).execute(sql).fetch_df()
    got = getattr(jobs, name)(spark, sf001)
    assert list(got.columns) == list(expected.columns)
    exp_rows = expected.astype(object).where(expected.notna(), None).to_dict("records")
    got_rows = [r.asDict() for r in got.collect()]
    assert len(got_rows) == len(exp_rows)
    assert normalized_rows(got_rows, got.columns) == normalized_rows(exp_rows, got.columns)
