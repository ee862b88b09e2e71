"""Streams lose no late row, read folder tables, and pulls end where they should. Rows are made up."""

from __future__ import annotations

import os
from datetime import datetime

from riskloom.schemas import CSV_ROWS_TABLE, FEED_PAGES_TABLE
from riskloom.sources.csv_drops import csv_drop_records
from riskloom.sources.feed import feed_pull_report


def _drop(name, number, month):
    return {"file_name": name, "row_no": number, "landed_at": datetime(2026, month, 1), "event_id": f"EVT-{number}"}


def _rows(spark, rows):
    fields = CSV_ROWS_TABLE.fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], CSV_ROWS_TABLE)


def test_failure_after_the_last_page_does_not_end_a_pull(spark):
    at = datetime(2026, 3, 1)
    last = '{"page": 1, "has_more": false, "total": 1, "results": [{"event_id": "EVT-1"}]}'
    attempts = [
        (1, 1, 1, 50, 1, at, 200, None, last),
        (2, 1, 2, 50, 1, at, 500, None, None),
        (3, 2, 1, 50, 1, at, 200, None, last + " <html>junk"),
    ]
    report = {r["pull_id"]: r for r in feed_pull_report(spark.createDataFrame(attempts, FEED_PAGES_TABLE)).collect()}
    assert report[1]["failed_page"] is None and report[1]["complete"]
    assert report[2]["failed_page"] == 1 and not report[2]["complete"]
