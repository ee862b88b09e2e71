"""Declared schemas and column orders of every table the engine produces."""

from __future__ import annotations

from pyspark.sql import types as T

RECORD_FIELDS = (
    "event_id",
    "company_name",
    "category",
    "severity",
    "confidence",
    "published_at",
    "country",
    "source",
    "description",
)

# One raw record as served by the API: every field read as text.
RAW_RECORD = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])

# One API response page. Header fields and elements of results are read as text,
# so that an odd value never costs the others.
FEED_PAGE = T.StructType(
    [
        T.StructField("total", T.StringType()),
        T.StructField("has_more", T.StringType()),
        T.StructField("results", T.ArrayType(T.StringType())),
    ]
)

FEED_PAGES_TABLE = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("pull_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

CSV_ROWS_TABLE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    + [T.StructField(f, T.StringType()) for f in RECORD_FIELDS]
)

RAW_UNION_COLUMNS = (
    "origin",
    "batch",
    "page",
    "pos",
    "ingest_order",
    "arrived_at",
) + RECORD_FIELDS

RECORD_ID = ("origin", "batch", "page", "pos")

VALIDATED_COLUMNS = (
    "origin",
    "batch",
    "page",
    "pos",
    "ingest_order",
    "arrived_at",
    "event_id",
    "company_name",
    "company_key",
    "category",
    "severity",
    "confidence",
    "published_at",
    "country",
    "source",
    "description",
    "incident_key",
)

REJECTED_COLUMNS = ("origin", "batch", "page", "pos", "reject_code", "reason") + RECORD_FIELDS

SURVIVOR_COLUMNS = (
    "incident_key",
    "origin",
    "batch",
    "page",
    "pos",
    "ingest_order",
    "arrived_at",
    "event_id",
    "company_name",
    "company_key",
    "category",
    "severity",
    "confidence",
    "published_at",
    "country",
    "source",
    "description",
    "group_size",
)

SCORED_COLUMNS = (
    "incident_key",
    "event_id",
    "company_name",
    "category",
    "severity",
    "confidence",
    "published_at",
    "country",
    "source",
    "description",
    "ingest_order",
    "days_old",
    "recency_weight",
    "event_risk_score",
)

SCORED_EVENT = T.StructType(
    [
        T.StructField("incident_key", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("ingest_order", T.LongType()),
        T.StructField("days_old", T.IntegerType()),
        T.StructField("recency_weight", T.DoubleType()),
        T.StructField("event_risk_score", T.DoubleType()),
    ]
)

PROFILE_COLUMNS = ("company_name", "risk_score", "risk_level", "event_count", "top_categories", "country")

COMPANY_PROFILE = T.StructType(
    [
        T.StructField("company_name", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("top_categories", T.ArrayType(T.StringType())),
        T.StructField("country", T.StringType()),
    ]
)

COMPANY_PROFILE_FLAT = T.StructType(
    [
        T.StructField("company_name", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("top_categories", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

SCORED_EVENT_FLAT = SCORED_EVENT

SUMMARY_COLUMNS = (
    "status",
    "received_records",
    "valid_records",
    "rejected_records",
    "duplicate_records",
    "companies_processed",
)

RUN_HISTORY = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_dir", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
