"""Ready-made jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the input tables
(``feed_pages``, ``csv_rows``, ``feed_exports``, ``watchlist``, ``runs`` as
``<name>.parquet``) and returns a lazy DataFrame. Jobs that score use the
reference time ``EXAMPLE_AS_OF``; build a ``RiskRun`` directly for others.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import aliases, cleaning, history, outlook, reports, resolution, scoring, withdrawal
from riskloom.plans.pipeline import RiskRun
from riskloom.session import load_table, write_side_output
from riskloom.sources import csv_drops, exports, feed
from riskloom.sources.union import fallback_event_union, raw_event_union

# Parameters of the example searches and listings.
SEARCH_COMPANY = "korvane freight systems"
SEARCH_START = datetime(2026, 7, 1, tzinfo=timezone.utc)
SEARCH_END = datetime(2026, 7, 15, tzinfo=timezone.utc)
EARLIER_AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def _run(spark: SparkSession, tables_dir: str) -> RiskRun:
    return RiskRun.from_tables(spark, tables_dir)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_event_union(load_table(spark, tables_dir, "feed_pages"), load_table(spark, tables_dir, "csv_rows"))


# Sources


def feed_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_page_records(load_table(spark, tables_dir, "feed_pages"))


def feed_pull_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_pull_report(load_table(spark, tables_dir, "feed_pages"))


def feed_export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of readable export files; the others go to the side output ``broken_exports``."""
    write_side_output(broken_exports(spark, tables_dir), "broken_exports")
    recs = exports.feed_export_records(load_table(spark, tables_dir, "feed_exports"))
    return recs.select(*exports.EXPORT_RECORD_COLUMNS)


def broken_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.broken_exports(load_table(spark, tables_dir, "feed_exports"))


def csv_drop_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_drops.csv_drop_records(load_table(spark, tables_dir, "csv_rows"))


def raw_event_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir)


def fallback_event_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fallback_event_union(load_table(spark, tables_dir, "feed_exports"), load_table(spark, tables_dir, "csv_rows"))


# Cleaning and validation


def clean_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_company_names(_raw(spark, tables_dir))


def company_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.company_match_keys(_raw(spark, tables_dir))


def standardize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.standardize_categories(_raw(spark, tables_dir))


def alias_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aliases.alias_proposals(_raw(spark, tables_dir))


def standardize_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.standardize_countries(_raw(spark, tables_dir))


def clean_optional_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_optional_texts(_raw(spark, tables_dir))


def coerce_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.coerce_severities(_raw(spark, tables_dir))


def coerce_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.coerce_confidences(_raw(spark, tables_dir))


def parse_published_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_published_ats(_raw(spark, tables_dir))


def incident_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.incident_keys(_raw(spark, tables_dir))


def validated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).validated


def rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).rejected


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return cleaning.reject_reason_counts(run.checked, run.rejected)


def reject_rate_by_source_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.reject_rate_by_day(cleaning.checked_records(_raw(spark, tables_dir)))


def arrival_lag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.arrival_lag_summary(_run(spark, tables_dir).validated)


# Resolution


def canonical_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).canonical


def incident_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).survivors


def incident_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).duplicates


def reused_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolution.reused_event_ids(_run(spark, tables_dir).validated)


def cross_source_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolution.cross_source_incidents(_run(spark, tables_dir).validated)


def batch_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return resolution.batch_quality_report(run.checked, run.rejected, run.validated, run.survivors)


# Scoring


def recency_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return scoring.recency_weights(run.survivors, run.as_of, run.policy)


def scored_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).scored


def top_five_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return scoring.top_events(run.scored, run.policy)


def company_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return scoring.company_risk_scores(scoring.top_events(run.scored, run.policy))


def company_risk_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return scoring.company_risk_levels(scoring.company_risk_scores(scoring.top_events(run.scored, run.policy)))


def company_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.company_event_counts(scoring.company_mix(_run(spark, tables_dir).survivors))


def company_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.company_top_categories(scoring.company_mix(_run(spark, tables_dir).survivors))


def company_modal_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.company_modal_country(scoring.company_mix(_run(spark, tables_dir).survivors))


def company_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).profiles


def level_changes_between_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return scoring.level_changes(run.at(EARLIER_AS_OF).profiles, run.profiles)


def company_score_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return outlook.company_score_outlook(run.survivors, run.as_of, run.policy)


def source_withdrawal_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return withdrawal.source_withdrawal_impact(run.validated, run.as_of, run.policy)


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).summary


# Reports


def top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_companies(_run(spark, tables_dir).levels)


def list_companies_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.list_companies(_run(spark, tables_dir).profiles, risk_level="high", limit=3)


def list_companies_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.list_companies(_run(spark, tables_dir).profiles, country="united states", minimum_score=40)


def watchlist_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.watchlist_lookup(_run(spark, tables_dir).profiles, load_table(spark, tables_dir, "watchlist"))


def watchlist_high_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.watchlist_high_risk(watchlist_lookup(spark, tables_dir))


def search_events_company_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.search_events(
        _run(spark, tables_dir).scored, company=SEARCH_COMPANY, start_date=SEARCH_START, end_date=SEARCH_END
    )


def search_events_category_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.search_events(_run(spark, tables_dir).scored, category="CYBERSECURITY", min_score=60)


def search_events_too_few_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A search with only a date range: refused with an argument error before any table is read."""
    filters = {"start_date": SEARCH_START, "end_date": SEARCH_END}
    reports.require_two_filters(**filters)
    return reports.search_events(_run(spark, tables_dir).scored, **filters).select("incident_key")


def score_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.score_statistics(_run(spark, tables_dir).levels)


def risk_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_level_counts(_run(spark, tables_dir).levels)


def category_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_risk_summary(_run(spark, tables_dir).scored)


def thin_evidence_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.thin_evidence_companies(_run(spark, tables_dir).profiles)


def country_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_risk_summary(_run(spark, tables_dir).profiles)


def watchlist_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.watchlist_repairs(_run(spark, tables_dir).profiles, load_table(spark, tables_dir, "watchlist"))


# History of published runs


def company_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.company_score_history(load_table(spark, tables_dir, "run_profiles"), load_table(spark, tables_dir, "runs"))


def risk_level_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.risk_level_periods(load_table(spark, tables_dir, "run_profiles"), load_table(spark, tables_dir, "runs"))


def watchlist_level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.watchlist_level_changes(
        load_table(spark, tables_dir, "run_profiles"), load_table(spark, tables_dir, "runs"), load_table(spark, tables_dir, "watchlist")
    )
