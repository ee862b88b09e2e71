"""Jobs that have a DuckDB statement of their result agree with it.

The statements live beside the code they check (``*.sql`` files in the
library) and read the input tables as views named after them.
"""

from __future__ import annotations

from datetime import timezone

import duckdb
import pytest

from riskloom.oracles import ORACLE_SQL
from riskloom.plans import jobs, runs
from tests.conftest import data_dir

TABLES = ["feed_pages", "feed_exports", "csv_rows", "watchlist", "runs"]

JOBS = {
    "feed_pull_report": jobs.feed_pull_report,
    "csv_drop_records": jobs.csv_drop_records,
    "latest_snapshot": runs.latest_snapshot_job,
}


def _norm(v):
    if hasattr(v, "tzinfo") and hasattr(v, "hour") and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def _duckdb_rows(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted(tuple(_norm(v) for v in r) for r in cur.fetchall())


def test_every_statement_has_a_job():
    assert set(ORACLE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, folder, name):
    tables = data_dir(folder)
    cols, want = _duckdb_rows(tables, ORACLE_SQL[name])
    got_df = JOBS[name](spark, tables)
    assert got_df.columns == cols
    got = sorted(tuple(_norm(v) for v in r) for r in got_df.collect())
    assert got == want
