"""Round trips through every output format, and published runs."""

from __future__ import annotations

from datetime import timezone

import pytest

from riskloom.plans import runs, sinks
from riskloom.plans.pipeline import RiskRun
from riskloom.schemas import PROFILE_COLUMNS, SCORED_COLUMNS
from riskloom.session import new_work_dir


@pytest.fixture(scope="module")
def run(spark, odd_tables):
    return RiskRun.from_tables(spark, odd_tables)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_json_round_trip(spark, run):
    out = new_work_dir(spark, "json")
    sinks.write_scored_and_profiles(run.scored, run.profiles, out, "json")
    back = sinks.read_profiles(spark, out, "json")
    assert _rows(back, PROFILE_COLUMNS) == _rows(run.profiles, PROFILE_COLUMNS)
    assert _rows(sinks.read_scored(spark, out, "json"), SCORED_COLUMNS) == _rows(run.scored, SCORED_COLUMNS)


def test_csv_round_trip_keeps_text(spark, run):
    out = new_work_dir(spark, "csv")
    sinks.write_scored_and_profiles(run.scored, run.profiles, out, "csv")
    back = sinks.read_profiles(spark, out, "csv")
    want = sinks.flatten_profiles(run.profiles)
    assert _rows(back, PROFILE_COLUMNS) == _rows(want, PROFILE_COLUMNS)
    scored_back = sinks.read_scored(spark, out, "csv")
    assert _rows(scored_back, SCORED_COLUMNS) == _rows(run.scored, SCORED_COLUMNS)


def test_parquet_round_trip_in_another_zone(spark, run):
    out = new_work_dir(spark, "parquet")
    sinks.write_scored_and_profiles(run.scored, run.profiles, out, "parquet")
    want = _rows(run.scored, SCORED_COLUMNS)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        back = sinks.read_scored(spark, out, "parquet")
        got = sorted(tuple(r[c] for c in SCORED_COLUMNS) for r in back.selectExpr(
            *[f"cast(unix_micros({c}) as bigint) as {c}" if c == "published_at" else c for c in SCORED_COLUMNS]
        ).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want_micros = sorted(tuple(r[c] for c in SCORED_COLUMNS) for r in run.scored.selectExpr(
        *[f"cast(unix_micros({c}) as bigint) as {c}" if c == "published_at" else c for c in SCORED_COLUMNS]
    ).collect())
    assert got == want_micros and len(want) == len(got)


def test_empty_tables_still_readable(spark, run):
    out = new_work_dir(spark, "empty")
    for fmt in sinks.FORMATS:
        sinks.write_scored_and_profiles(run.scored.limit(0), run.profiles.limit(0), f"{out}/{fmt}", fmt)
        assert sinks.read_profiles(spark, f"{out}/{fmt}", fmt).count() == 0


def test_publish_then_latest(spark, run):
    snap = runs.Snapshot(new_work_dir(spark, "snap"))
    with pytest.raises(runs.NoSnapshotError):
        runs.latest_snapshot(snap.history(spark))
    first = runs.publish_snapshot(run, snap).first()
    second = runs.publish_snapshot(run, snap).first()
    assert first.status == second.status == "completed"
    latest = runs.latest_snapshot(snap.history(spark)).first()
    assert latest.run_id == max(first.run_id, second.run_id)
    stored = spark.read.parquet(snap.history_path)
    assert sorted((r.run_id, r.status) for r in stored.collect()) == sorted((r.run_id, "completed") for r in (first, second))
    first_profiles = spark.read.parquet(f"{snap.root}/{first.run_dir}/company_profiles/parquet")
    assert _rows(first_profiles, PROFILE_COLUMNS) == _rows(run.profiles, PROFILE_COLUMNS)
    summary = spark.read.json(f"{snap.root}/{first.run_dir}/ingest_summary").first()
    assert summary.received_records == summary.valid_records + summary.rejected_records + summary.duplicate_records


def test_failed_write_never_becomes_latest(spark, run):
    snap = runs.Snapshot(new_work_dir(spark, "snap_fail"))
    good = runs.publish_snapshot(run, snap).first()
    calls = {"n": 0}

    def flaky(df, path, fmt, mode="overwrite"):
        calls["n"] += 1
        if calls["n"] == 4:
            raise OSError("disk full (simulated)")
        sinks.write_table(df, path, fmt, mode)

    with pytest.raises(OSError):
        runs.publish_snapshot(run, snap, writer=flaky)
    history = snap.history(spark)
    assert history.where("status = 'failed'").count() == 1
    assert spark.read.parquet(snap.history_path).count() == 2
    assert runs.latest_snapshot(history).first().run_id == good.run_id


def test_killed_run_is_found_by_its_start(spark, run):
    snap = runs.Snapshot(new_work_dir(spark, "snap_killed"))

    def killed(*_):
        raise KeyboardInterrupt  # leaves no outcome, as a killed process would

    with pytest.raises(KeyboardInterrupt):
        runs.publish_snapshot(run, snap, writer=killed)
    assert runs.interrupted_runs(snap.history(spark)).count() == 1


def test_restart_replaces_interrupted_run(spark, run):
    snap = runs.Snapshot(new_work_dir(spark, "snap_restart"))
    from datetime import datetime

    started = datetime(2026, 8, 2, 12, 0, tzinfo=timezone.utc)
    snap.append_history(runs._history_row(spark, "20260802T120000000000Z", "run_20260802T120000000000Z", started, None, started, "running", "schedule"))
    row = runs.restart_interrupted_run(run, snap).first()
    assert row.replaces_run == "20260802T120000000000Z" and row.status == "completed"
    latest = runs.latest_snapshot(snap.history(spark)).first()
    assert latest.run_id == row.run_id
    rerun = spark.read.parquet(f"{snap.root}/{row.run_dir}/company_profiles/parquet")
    expected = run.at(started).profiles
    assert _rows(rerun, PROFILE_COLUMNS) == _rows(expected, PROFILE_COLUMNS)
