"""Outlook, source withdrawal, backtest and band periods against full recomputation."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from riskloom.operators.history import company_score_history, risk_level_periods
from riskloom.operators.outlook import company_score_outlook
from riskloom.operators.withdrawal import source_withdrawal_impact
from riskloom.plans.backtest import FOLLOWING, TEST_DATES, score_backtest
from riskloom.plans.pipeline import RiskRun
from riskloom.session import load_table
from riskloom.settings import EXAMPLE_AS_OF
from tests import brute_force
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def run(spark, tables):
    return RiskRun.from_tables(spark, tables)


@pytest.fixture(scope="module")
def valid(tables):
    return brute_force.run(tables, EXAMPLE_AS_OF)["validated"]


def _profiles(valid, as_of):
    """Profiles by company key."""
    found = brute_force.resolve(valid, as_of)
    by_name = {p["company_name"]: p for p in found["profiles"]}
    return {key: by_name[name] for key, name in found["canonical"].items()}


def test_outlook_equals_profiles_of_every_day(run, valid):
    last = max(v["published_at"] for v in valid) + timedelta(days=32)
    want, before, day = set(), {}, EXAMPLE_AS_OF
    while day <= max(last, EXAMPLE_AS_OF + timedelta(days=32)):
        now = {p["company_name"]: (p["risk_score"], p["risk_level"]) for p in _profiles(valid, day).values()}
        want |= {(name, day.date(), *own) for name, own in now.items() if before.get(name) != own}
        before, day = now, day + timedelta(days=1)
    found = [tuple(r) for r in company_score_outlook(run.survivors, EXAMPLE_AS_OF).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_outlook_of_one_event(spark):
    rows = [("Solo", 5, 1.0, datetime(2026, 7, 31, 12, tzinfo=timezone.utc))]
    one = spark.createDataFrame(rows, "company_name string, severity int, confidence double, published_at timestamp")
    found = sorted((r.from_day, r.risk_score) for r in company_score_outlook(one, EXAMPLE_AS_OF).collect())
    assert found == [(date(2026, 8, 3), 100.0), (date(2026, 8, 8), 80.0), (date(2026, 8, 31), 60.0)]
    assert company_score_outlook(one.where("false"), EXAMPLE_AS_OF).collect() == []


def test_withdrawal_equals_a_run_without_each_source(run, valid):
    before, want = _profiles(valid, EXAMPLE_AS_OF), {}
    for source in {v["source"] for v in valid} - {None}:
        after = _profiles([v for v in valid if v["source"] != source], EXAMPLE_AS_OF)
        for key, old in before.items():
            new = after.get(key, dict(risk_score=None, risk_level=None, event_count=0))
            if new["risk_level"] != old["risk_level"]:
                parts = [p[c] for p in (old, new) for c in ("risk_score", "risk_level", "event_count")]
                want[source, key] = (old["company_name"], *parts)
    found = source_withdrawal_impact(run.validated, EXAMPLE_AS_OF).collect()
    assert want and len(found) == len(want) and {(r.source, r.company_key): tuple(r)[2:] for r in found} == want


def test_backtest_equals_a_run_at_each_date(run, valid):
    survivors = brute_force.resolve(valid, EXAMPLE_AS_OF)["survivors"]
    want = {}
    for at in TEST_DATES:
        known = [v for v in valid if v["arrived_at"] <= at]
        told = {v["incident_key"] for v in known}
        new = [s["company_key"] for s in survivors if at < s["published_at"] <= at + FOLLOWING and s["incident_key"] not in told]
        levels = {key: p["risk_level"] for key, p in _profiles(known, at).items()}
        for level in ("LOW", "MEDIUM", "HIGH"):
            own = {key for key, found in levels.items() if found == level}
            hit = own & set(new)
            want[at.date(), level] = (len(own), len(hit), sum(key in own for key in new), len(hit) / len(own) if own else 0.0)
    found = score_backtest(run.validated).collect()
    assert len(found) == 18 and {(r.test_date, r.risk_level): tuple(r)[2:] for r in found} == want


def test_backtest_without_records_has_empty_bands(run):
    found = score_backtest(run.validated.where("false")).collect()
    assert len(found) == 18 and {tuple(r)[2:] for r in found} == {(0, 0, 0, 0.0)}


def test_periods_follow_the_published_history(spark, tables):
    profiles, runs = load_table(spark, tables, "run_profiles"), load_table(spark, tables, "runs")
    history = sorted(company_score_history(profiles, runs).collect(), key=lambda r: (r.company_key, r.run_id))
    want = []
    for key, rows in groupby(history, key=lambda r: r.company_key):
        series = [list(own) for _, own in groupby(rows, key=lambda r: r.risk_level)]
        for own, following in zip(series, [*series[1:], None]):
            until = following[0].as_of if following else None
            want.append((key, own[0].run_id, own[0].as_of, until, own[0].risk_level, own[-1].company_name, len(own), max(r.risk_score for r in own)))
    found = [tuple(r) for r in risk_level_periods(profiles, runs).collect()]
    assert want and sorted(found, key=lambda r: r[:2]) == want
    assert risk_level_periods(profiles.where(F.lit(False)), runs).collect() == []
