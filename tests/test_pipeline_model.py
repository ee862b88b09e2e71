"""The Spark run against the plain-Python model, table by table."""

from __future__ import annotations

from datetime import timezone

import pytest

from riskloom.plans.pipeline import RiskRun
from riskloom.settings import EXAMPLE_AS_OF
from tests import brute_force
from tests.conftest import data_dir


def _utc(ts):
    return None if ts is None else ts.replace(tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def both(request, spark):
    tables = data_dir(request.param)
    return RiskRun.from_tables(spark, tables), brute_force.run(tables, EXAMPLE_AS_OF)


def test_raw_union_order(both):
    run, model = both
    got = {(r.origin, r.batch, r.page, r.pos): r.ingest_order for r in run.raw.collect()}
    want = {(r["origin"], r["batch"], r["page"], r["pos"]): r["ingest_order"] for r in model["raw"]}
    assert got == want


def test_raw_fields(both):
    run, model = both
    fields = brute_force.FIELDS
    got = {r.ingest_order: tuple(r[f] for f in fields) for r in run.raw.collect()}
    want = {r["ingest_order"]: tuple(r[f] for f in fields) for r in model["raw"]}
    assert got == want


def test_rejects(both):
    run, model = both
    got = {(r.origin, r.batch, r.page, r.pos): (r.reject_code, r.reason) for r in run.rejected.collect()}
    want = {(r["origin"], r["batch"], r["page"], r["pos"]): (r["reject_code"], r["reason"]) for r in model["rejected"]}
    assert got == want


def test_validated(both):
    run, model = both
    cols = ["ingest_order", "event_id", "company_name", "company_key", "category", "severity", "confidence",
            "country", "source", "description", "incident_key"]
    got = {r.ingest_order: tuple(r[c] for c in cols) + (_utc(r.published_at),) for r in run.validated.collect()}
    want = {r["ingest_order"]: tuple(r[c] for c in cols) + (r["published_at"],) for r in model["validated"]}
    assert got == want


def test_canonical_names(both):
    run, model = both
    got = {r.company_key: r.company_name for r in run.canonical.collect()}
    assert got == model["canonical"]


def test_survivors_and_duplicates(both):
    run, model = both
    got = {r.incident_key: (r.ingest_order, r.company_name, r.group_size) for r in run.survivors.collect()}
    want = {r["incident_key"]: (r["ingest_order"], r["company_name"], r["group_size"]) for r in model["survivors"]}
    assert got == want
    got_d = {r.ingest_order: (r.survivor_order, r.company_name) for r in run.duplicates.collect()}
    want_d = {r["ingest_order"]: (r["survivor_order"], r["company_name"]) for r in model["duplicates"]}
    assert got_d == want_d


def test_scored(both):
    run, model = both
    got = {r.incident_key: (r.days_old, r.recency_weight, r.event_risk_score) for r in run.scored.collect()}
    want = {r["incident_key"]: (r["days_old"], r["recency_weight"], r["event_risk_score"]) for r in model["scored"]}
    assert got == want


def test_profiles(both):
    run, model = both
    got = {r.company_name: (r.risk_score, r.risk_level, r.event_count, list(r.top_categories), r.country)
           for r in run.profiles.collect()}
    want = {p["company_name"]: (p["risk_score"], p["risk_level"], p["event_count"], p["top_categories"], p["country"])
            for p in model["profiles"]}
    assert got == want


def test_summary(both):
    run, model = both
    row = run.summary.collect()[0]
    assert row.received_records == len(model["raw"])
    assert row.rejected_records == len(model["rejected"])
    assert row.duplicate_records == len(model["duplicates"])
    assert row.valid_records == len(model["survivors"])
    assert row.companies_processed == len(model["profiles"])
    assert row.received_records == row.valid_records + row.rejected_records + row.duplicate_records
