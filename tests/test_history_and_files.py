"""Published score history, reports over stored runs, and files read from storage."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timezone

import pytest

from riskloom.operators import cleaning, history, reports
from riskloom.plans import jobs, runs
from riskloom.plans.pipeline import RiskRun
from riskloom.schemas import PROFILE_COLUMNS, RECORD_FIELDS
from riskloom.session import new_work_dir
from riskloom.sources.csv_drops import read_csv_drop_files
from riskloom.sources.exports import broken_exports, feed_export_records, read_export_files

RUNS = "run_id string, as_of timestamp, status string"
PROFILES = "run_id string, company_name string, risk_score double, risk_level string"


@pytest.fixture(scope="module")
def published(spark):
    days = [datetime(2026, 1, day, tzinfo=timezone.utc) for day in (1, 2, 3, 4)]
    status = ["completed", "failed", "completed", "completed"]
    rows = [
        ("r1", "Acme Ltd", 40.0, "MEDIUM"),
        ("r1", "Acme Ltd", 40.0, "MEDIUM"),
        ("r2", "Acme", 99.0, "HIGH"),
        ("r3", "ACME", 50.1, "MEDIUM"),
        ("r3", "Acme", 50.1, "MEDIUM"),
        ("r3", "Borea", 10.0, "LOW"),
        ("r4", "Acme", 75.3, "HIGH"),
        ("r4", "Cirro", 80.0, "HIGH"),
        ("r4", "Borea", 12.0, "LOW"),
    ]
    return spark.createDataFrame(rows, PROFILES), spark.createDataFrame(list(zip(["r1", "r2", "r3", "r4"], days, status)), RUNS)


@pytest.fixture(scope="module")
def small_run(spark):
    """A run over seven made-up reports of two companies, one of them rejected."""
    when = datetime(2026, 8, 1, tzinfo=timezone.utc)
    rows = []
    for i, severity in enumerate(["5", "4", "3", "2", "1", "5", "high"]):
        values = {"company_name": "Acme" if i < 5 else "Borea", "category": "fraud", "severity": severity, "confidence": "0.7"}
        values |= {"published_at": "2026-07-20T10:30:00Z", "description": f"report {'abcdefg'[i]}"}
        rows.append(("csv", "a.csv", 0, i + 1, i + 1, when, *[values.get(f) for f in RECORD_FIELDS]))
    schema = "origin string, batch string, page int, pos long, ingest_order long, arrived_at timestamp, "
    return RiskRun(spark.createDataFrame(rows, schema + ", ".join(f"{f} string" for f in RECORD_FIELDS)))


def test_history_follows_spellings_and_skips_failed_runs(published):
    got = {(r.run_id, r.company_key): (r.company_name, r.score_change) for r in history.company_score_history(*published).collect()}
    assert got == {
        ("r1", "acme"): ("Acme Ltd", None),
        ("r3", "acme"): ("ACME", 10.1),
        ("r3", "borea"): ("Borea", None),
        ("r4", "acme"): ("Acme", 25.2),
        ("r4", "borea"): ("Borea", 2.0),
        ("r4", "cirro"): ("Cirro", None),
    }


def test_watchlist_hears_only_of_changed_bands(spark, published):
    entries = [("a", "acme"), ("a", "ACME"), ("b", " Acme"), ("b", "Borea"), ("b", "Cirro"), ("c", None)]
    watchlist = spark.createDataFrame(entries, "list_name string, company_query string")
    got = [tuple(r) for r in history.watchlist_level_changes(*published, watchlist).collect()]
    assert got == [("a", "acme", "Acme", 50.1, "MEDIUM", 75.3, "HIGH")]
    profiles, all_runs = published
    assert history.watchlist_level_changes(profiles, all_runs.where("run_id = 'r1'"), watchlist).count() == 0


def test_reject_rate_counts_utc_days(spark):
    late = datetime(2026, 1, 1, 23, 30, tzinfo=timezone.utc)
    rows = [("api", late, None), ("api", late, "severity"), ("csv", late, None)]
    checked = spark.createDataFrame(rows, "origin string, arrived_at timestamp, reject_code string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = sorted(tuple(r) for r in cleaning.reject_rate_by_day(checked).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [("api", date(2026, 1, 1), 2, 1, 0.5), ("csv", date(2026, 1, 1), 1, 0, 0.0)]


def test_reject_rate_adds_up_to_all_rejects(spark, odd_tables):
    days = jobs.reject_rate_by_source_day(spark, odd_tables).collect()
    run = RiskRun.from_tables(spark, odd_tables)
    assert sum(r.rejected for r in days) == run.rejected.count()
    assert sum(r.records for r in days) == run.raw.count()


def test_repairs_suggest_the_company_meant(spark):
    profiles = spark.createDataFrame(
        [("Acme", 10.0, "LOW", 1, ["legal"], None)],
        "company_name string, risk_score double, risk_level string, event_count long, top_categories array<string>, country string",
    )
    entries = [(1, "w", "ACME"), (2, "w", " Acme "), (3, "w", "Acme Ltd"), (4, "w", "Other"), (5, "w", None), (6, "w", " , ")]
    watchlist = spark.createDataFrame(entries, "watch_id long, list_name string, company_query string")
    got = {r.watch_id: (r.query_key, r.suggested_name, r.risk_level) for r in reports.watchlist_repairs(profiles, watchlist).collect()}
    found = ("acme", "Acme", "LOW")
    assert got == {2: found, 3: found, 4: ("other", None, None), 5: (None, None, None), 6: (None, None, None)}


def test_reports_over_the_stored_run(spark, small_run):
    run = small_run
    snap = runs.Snapshot(new_work_dir(spark, "stored"))
    runs.publish_snapshot(run, snap)
    stored = runs.latest_published_run(spark, snap)
    keyed = lambda df: sorted(tuple(r[c] for c in PROFILE_COLUMNS) for r in df.collect())
    assert keyed(reports.list_companies(stored.profiles)) == keyed(reports.list_companies(run.profiles))
    points, scores = defaultdict(float), {}
    for row in reports.score_breakdown(stored.scored, stored.profiles).collect():
        points[row.company_name] += row.points
        scores[row.company_name] = row.risk_score
    assert sorted(scores) == ["Acme", "Borea"]
    assert all(abs(points[name] - score) <= 0.0051 for name, score in scores.items())


def test_killed_run_is_restarted_once(spark, small_run):
    run = small_run
    snap = runs.Snapshot(new_work_dir(spark, "killed"))

    def killed(*args):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        runs.publish_snapshot(run, snap, writer=killed)
    stopped = runs.interrupted_runs(snap.history(spark)).first().run_id
    assert runs.restart_interrupted_run(run, snap).first().replaces_run == stopped
    assert runs.interrupted_runs(snap.history(spark)).count() == 0
    assert sorted(r.status for r in snap.history(spark).collect()) == ["completed", "failed"]


def test_csv_files_bind_by_their_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('event_id,company_name,description\nE1,Acme,"two\nlines, ""quoted"""\nE2,Borea,x\n')
    (tmp_path / "b.csv").write_text("company_name,extra,event_id\nCirro,?,E3\n")
    rows = read_csv_drop_files(spark, str(tmp_path)).collect()
    got = sorted((r.file_name[-5:], r.row_no, r.event_id, r.company_name, r.description, r.country) for r in rows)
    assert got == [
        ("a.csv", 1, "E1", "Acme", 'two\nlines, "quoted"', None),
        ("a.csv", 2, "E2", "Borea", "x", None),
        ("b.csv", 1, "E3", "Cirro", None, None),
    ]


def test_export_files_from_storage(spark, tmp_path):
    (tmp_path / "good.json").write_text('﻿[\n{"event_id": "E1", "severity": 3}, {"event_id": "E2"}]\n', encoding="utf-8")
    (tmp_path / "cut.json").write_text('[{"event_id": "E1"')
    files = read_export_files(spark, str(tmp_path))
    assert sorted((r.pos, r.event_id, r.severity) for r in feed_export_records(files).collect()) == [(0, "E1", "3"), (1, "E2", None)]
    assert [r.file_name[-8:] for r in broken_exports(files).collect()] == ["cut.json"]
