"""Scoring rules and report queries on small made-up event rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from riskloom.operators import reports, scoring
from riskloom.plans.pipeline import RiskRun
from riskloom.schemas import COMPANY_PROFILE

AS_OF = datetime(2026, 8, 3, tzinfo=timezone.utc)
SURVIVOR_SCHEMA = (
    "incident_key string, event_id string, company_name string, category string, severity int, "
    "confidence double, published_at timestamp, country string, source string, description string, ingest_order bigint"
)


def _events(spark, rows):
    """rows: (company, category, severity, confidence, days_before_as_of, country)."""
    data = []
    for i, (company, category, sev, conf, days, country) in enumerate(rows):
        published = (AS_OF - timedelta(days=days)).replace(tzinfo=None)
        data.append((f"k{i}", None, company, category, sev, conf, published, country, None, None, i + 1))
    return spark.createDataFrame(data, SURVIVOR_SCHEMA)


def test_event_score_examples(spark):
    scored = scoring.scored_events(_events(spark, [("A", "fraud_reputation", 4, 0.5, 2, None), ("B", "financial", 5, 1.0, 1, None)]), AS_OF)
    assert [r.event_risk_score for r in scored.orderBy("ingest_order").collect()] == [40.0, 100.0]


def test_event_score_is_rounded_once(spark):
    scored = scoring.scored_events(_events(spark, [("A", "financial", 5, 0.12344999999999, 1, None), ("A", "financial", 5, 0.12345, 1, None)]), AS_OF)
    assert [r.event_risk_score for r in scored.orderBy("ingest_order").collect()] == [12.34, 12.35]


def test_recency_buckets(spark):
    ages = [-1, 5, 7, 8, 20, 30, 31, 60]
    scored = scoring.scored_events(_events(spark, [("A", "financial", 1, 1.0, d, None) for d in ages]), AS_OF)
    got = [(r.days_old, r.recency_weight) for r in scored.orderBy("ingest_order").collect()]
    assert got == [(-1, 1.0), (5, 1.0), (7, 1.0), (8, 0.8), (20, 0.8), (30, 0.8), (31, 0.6), (60, 0.6)]


def test_age_counts_calendar_days(spark):
    late_evening = datetime(2026, 8, 2, 23, 59)
    df = spark.createDataFrame([("k", late_evening)], "incident_key string, published_at timestamp")
    row = scoring.recency_weights(df, datetime(2026, 8, 3, 0, 1, tzinfo=timezone.utc)).first()
    assert row.days_old == 1


def test_null_input_gives_null_score(spark):
    row = spark.range(1).select(
        scoring.event_risk_score(F.lit(5), F.lit(None).cast("double"), F.lit(1.0)).alias("s")
    ).first()
    assert row.s is None


def test_company_score_uses_top_five_and_counts_all(spark):
    rows = [("A", "financial", 5, 1.0, 1, "India")] * 5 + [("A", "fraud_reputation", 1, 1.0, 1, None)] * 2
    profiles = scoring.company_profiles(scoring.scored_events(_events(spark, rows), AS_OF)).collect()
    assert len(profiles) == 1
    p = profiles[0]
    assert (p.risk_score, p.risk_level, p.event_count, list(p.top_categories), p.country) == (
        100.0, "HIGH", 7, ["financial", "fraud_reputation"], "India",
    )


def test_fewer_than_five_events(spark):
    rows = [("A", "financial", 3, 0.5, 1, None), ("A", "financial", 4, 0.6, 1, None)]
    p = scoring.company_profiles(scoring.scored_events(_events(spark, rows), AS_OF)).first()
    assert p.risk_score == 39.0 and p.risk_level == "LOW" and p.country is None


def test_ties_in_categories_and_countries(spark):
    rows = [
        ("A", "leadership", 1, 0.5, 1, "Japan"),
        ("A", "financial", 1, 0.5, 1, "India"),
        ("A", "cybersecurity", 1, 0.5, 1, None),
        ("A", "supply_chain", 1, 0.5, 1, None),
    ]
    p = scoring.company_profiles(scoring.scored_events(_events(spark, rows), AS_OF)).first()
    assert list(p.top_categories) == ["cybersecurity", "financial", "leadership"]
    assert p.country == "India"


@pytest.mark.parametrize("score,level", [(39.99, "LOW"), (40.0, "MEDIUM"), (69.99, "MEDIUM"), (70.0, "HIGH"), (10.0, "LOW"), (90.0, "HIGH")])
def test_risk_levels(spark, score, level):
    assert spark.range(1).select(scoring.risk_level(F.lit(score))).first()[0] == level


def _profiles(spark, scores, countries=None):
    countries = countries or [None] * len(scores)
    rows = [(f"C{i}", s, "LOW", 1, ["financial"], c) for i, (s, c) in enumerate(zip(scores, countries))]
    df = spark.createDataFrame(rows, COMPANY_PROFILE)
    return df.withColumn("risk_level", scoring.risk_level(F.col("risk_score")))


def test_score_statistics(spark):
    row = reports.score_statistics(_profiles(spark, [10.0, 20.0, 40.0, 80.0])).first()
    assert (row.mean, row.median, row.std_dev, row.p90, row["count"]) == (37.5, 30.0, 26.81, 68.0, 4)


def test_score_statistics_empty(spark):
    row = reports.score_statistics(_profiles(spark, [])).first()
    assert (row.mean, row.median, row.std_dev, row.p90, row["count"]) == (0.0, 0.0, 0.0, 0.0, 0)


def test_risk_level_counts_always_three(spark):
    got = {r.risk_level: (r.companies, r.share) for r in reports.risk_level_counts(_profiles(spark, [])).collect()}
    assert got == {"LOW": (0, 0.0), "MEDIUM": (0, 0.0), "HIGH": (0, 0.0)}
    got = {r.risk_level: r.companies for r in reports.risk_level_counts(_profiles(spark, [10.0, 75.0, 80.0])).collect()}
    assert got == {"LOW": 1, "MEDIUM": 0, "HIGH": 2}


def test_list_companies(spark):
    profiles = _profiles(spark, [75.0, 90.0, 80.0, 80.0, 20.0], ["India", "USA", None, "india", "India"])
    high = reports.list_companies(profiles, risk_level="high", limit=3).collect()
    assert [(r.rank, r.company_name) for r in high] == [(1, "C1"), (2, "C2"), (3, "C3")]
    india = reports.list_companies(profiles, country="INDIA", minimum_score=20).collect()
    assert sorted(r.company_name for r in india) == ["C0", "C3", "C4"]
    with pytest.raises(ValueError):
        reports.list_companies(profiles, risk_level="urgent")
    with pytest.raises(ValueError):
        reports.list_companies(profiles, limit=0)
    with pytest.raises(ValueError):
        reports.list_companies(profiles, minimum_score=101)


def test_top_companies_breaks_ties_by_name(spark):
    top = reports.top_companies(_profiles(spark, [50.0, 50.0, 60.0]), 2).collect()
    assert [(r.rank, r.company_name) for r in top] == [(1, "C2"), (2, "C0")]


def test_search_events_needs_two_filters(spark):
    scored = scoring.scored_events(_events(spark, [("Acme", "cybersecurity", 4, 0.9, 3, "India")]), AS_OF)
    with pytest.raises(ValueError, match="at least two filters"):
        reports.search_events(scored, start_date=AS_OF - timedelta(days=30), end_date=AS_OF)
    with pytest.raises(ValueError):
        reports.search_events(scored, company="acme")
    assert reports.search_events(scored, company="ACME", min_score=0).count() == 1
    assert reports.search_events(scored, category="cyber", min_score=0).count() == 0
    assert reports.search_events(scored, country="usa", min_score=0).count() == 0


def test_search_date_bounds_are_inclusive_instants(spark):
    scored = scoring.scored_events(_events(spark, [("Acme", "financial", 1, 1.0, 3, None)]), AS_OF)
    published = (AS_OF - timedelta(days=3))
    assert reports.search_events(scored, company="acme", start_date=published, end_date=published).count() == 1
    assert reports.search_events(scored, company="acme", end_date=published - timedelta(seconds=1)).count() == 0


def test_lookup_is_exact_ignoring_case(spark):
    profiles = _profiles(spark, [50.0])
    queries = spark.createDataFrame([(1, "c0"), (2, " C0 "), (3, None), (4, "C0 Ltd")], "watch_id long, company_query string")
    got = {r.watch_id: r.found for r in reports.lookup_companies(profiles, queries).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_statistics_need_no_join(spark, small_tables):
    run = RiskRun.from_tables(spark, small_tables)
    slim, full = reports.score_statistics(run.levels), reports.score_statistics(run.profiles)
    assert slim.collect() == full.collect()
    assert "Join" not in slim._jdf.queryExecution().executedPlan().toString()
