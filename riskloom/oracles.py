"""DuckDB statements of some job results, used by the tests as an
independent check. Each statement reads the input tables as views named
after them and lives beside the code of the job it checks."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent

ORACLE_FILES = {
    "feed_pull_report": "sources/feed_pull_report.sql",
    "csv_drop_records": "sources/csv_drop_records.sql",
    "latest_snapshot": "plans/latest_snapshot.sql",
}


def oracle(name: str) -> str:
    return (_HERE / ORACLE_FILES[name]).read_text()


ORACLE_SQL = {name: oracle(name) for name in ORACLE_FILES}
