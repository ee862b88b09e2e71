"""Cleaning and validation of raw records.

One projection computes every cleaned field and the first failing check;
valid records and rejects are two filters of it. A bad value never stops a
job: it only sets a reject code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import (
    category_from_key,
    category_lookup_key,
    country_from_squished,
    folded_company_name,
    folded_squished_description,
    null_unless_text,
    squish,
    strip_whitespace,
)
from riskloom.functions.typed import decimal_text_value, integer_text_value, published_from_squished, utc_day_number
from riskloom.schemas import RECORD_FIELDS, RECORD_ID, REJECTED_COLUMNS, VALIDATED_COLUMNS
from riskloom.settings import REJECT_REASONS

_ID = list(RECORD_ID)


# Per-field views of the checked projection; column pruning keeps only the
# steps each view needs.


def clean_company_names(raw: DataFrame) -> DataFrame:
    return checked_records(raw).select(*_ID, "company_name", F.col("c_company_name").alias("company_clean"))


def company_match_keys(raw: DataFrame) -> DataFrame:
    named = checked_records(raw).where(F.col("c_company_name").isNotNull())
    return named.select(*_ID, F.col("c_company_name").alias("company_clean"), F.col("c_company_key").alias("company_key"))


def standardize_categories(raw: DataFrame) -> DataFrame:
    return checked_records(raw).select(*_ID, F.col("category").alias("category_raw"), F.col("c_category").alias("category"))


def standardize_countries(raw: DataFrame) -> DataFrame:
    return checked_records(raw).select(*_ID, F.col("country").alias("country_raw"), F.col("c_country").alias("country"))


def clean_optional_texts(raw: DataFrame) -> DataFrame:
    return checked_records(raw).select(*_ID, *[F.col(f"c_{c}").alias(c) for c in ("event_id", "source", "description")])


def coerce_severities(raw: DataFrame) -> DataFrame:
    return checked_records(raw).select(*_ID, F.col("severity").alias("severity_raw"), F.col("c_severity").alias("severity"))


def coerce_confidences(raw: DataFrame) -> DataFrame:
    return checked_records(raw).select(
        *_ID, F.col("confidence").alias("confidence_raw"), F.col("c_confidence").alias("confidence")
    )


def parse_published_ats(raw: DataFrame) -> DataFrame:
    return checked_records(raw).select(
        *_ID, F.col("published_at").alias("published_raw"), F.col("c_published_at").alias("published_at")
    )


def incident_keys(raw: DataFrame) -> DataFrame:
    checked = checked_records(raw)
    keyed = checked.where(F.col("c_company_key").isNotNull() & F.col("c_category").isNotNull())
    return keyed.select(*_ID, "incident_key")


def checked_records(raw: DataFrame) -> DataFrame:
    """Raw records with every cleaned field (``c_`` prefix), the incident
    key and the first failing check as reject_code/reason.

    The work is split into successive projections so that each squished or
    regex-rewritten value is computed once and then referenced: a
    conditional such as "x unless x is empty" would otherwise evaluate x in
    both the test and the result. Catalyst keeps the steps apart because
    merging them would repeat those expensive expressions.
    """
    base = raw.select(
        "*",
        F.regexp_replace(squish("company_name"), r"^[ ,]+|[ ,]+$", "").alias("_company"),
        category_lookup_key("category").alias("_category"),
        strip_whitespace("severity").alias("_severity"),
        strip_whitespace("confidence").alias("_confidence"),
        squish("published_at").alias("_published"),
        squish("event_id").alias("_event_id"),
        squish("source").alias("_source"),
        squish("description").alias("_description"),
        squish("country").alias("_country"),
    )
    typed_ = base.select(
        *raw.columns,
        F.when(F.col("_company") != "", F.col("_company")).alias("c_company_name"),
        category_from_key("_category").alias("c_category"),
        integer_text_value("_severity").alias("_severity_value"),
        decimal_text_value("_confidence").alias("_confidence_value"),
        published_from_squished("_published").alias("c_published_at"),
        *[null_unless_text(f"_{c}").alias(f"c_{c}") for c in ("event_id", "source", "description")],
        country_from_squished("_country").alias("c_country"),
    )
    folded = typed_.select(
        *raw.columns,
        "c_company_name",
        "c_category",
        F.when(F.col("_severity_value").between(1, 5), F.col("_severity_value")).alias("c_severity"),
        F.when(F.col("_confidence_value").between(0.0, 1.0), F.col("_confidence_value") + F.lit(0.0)).alias("c_confidence"),
        "c_published_at",
        "c_event_id",
        "c_source",
        "c_description",
        "c_country",
        folded_company_name("c_company_name").alias("_folded_company"),
        folded_squished_description("c_description").alias("_folded_description"),
    )
    keyed = folded.select(
        "*",
        F.when(F.col("_folded_company") != "", F.col("_folded_company"))
        .otherwise(F.lower("c_company_name"))
        .alias("c_company_key"),
    )
    code = F.lit(None).cast("string")
    reason = F.lit(None).cast("string")
    for field, text in reversed(REJECT_REASONS):
        failed = F.col(f"c_{field}").isNull()
        code = F.when(failed, F.lit(field)).otherwise(code)
        shown = F.lit(text) if field == "company_name" else F.concat(F.lit(text), F.coalesce(F.col(field), F.lit("null")))
        reason = F.when(failed, shown).otherwise(reason)
    return keyed.select(
        *raw.columns,
        "c_company_name",
        "c_category",
        "c_severity",
        "c_confidence",
        "c_published_at",
        "c_event_id",
        "c_source",
        "c_description",
        "c_country",
        "c_company_key",
        F.concat_ws("|", "c_company_key", "c_category", "_folded_description").alias("incident_key"),
        code.alias("reject_code"),
        reason.alias("reason"),
    )


def without_accepted_text(checked: DataFrame) -> DataFrame:
    """Checked records that keep the original field texts of rejects only;
    a valid record's cleaned fields say all that later steps need."""
    rejected = F.col("reject_code").isNotNull()
    return checked.withColumns({c: F.when(rejected, F.col(c)) for c in RECORD_FIELDS})


def validated_from_checked(checked: DataFrame) -> DataFrame:
    valid = checked.where(F.col("reject_code").isNull())
    return valid.select(
        "origin",
        "batch",
        "page",
        "pos",
        "ingest_order",
        "arrived_at",
        F.col("c_event_id").alias("event_id"),
        F.col("c_company_name").alias("company_name"),
        F.col("c_company_key").alias("company_key"),
        F.col("c_category").alias("category"),
        F.col("c_severity").alias("severity"),
        F.col("c_confidence").alias("confidence"),
        F.col("c_published_at").alias("published_at"),
        F.col("c_country").alias("country"),
        F.col("c_source").alias("source"),
        F.col("c_description").alias("description"),
        "incident_key",
    ).select(*VALIDATED_COLUMNS)


def rejected_from_checked(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reject_code").isNotNull()).select(*REJECTED_COLUMNS)


def validated_events(raw: DataFrame) -> DataFrame:
    """Raw records passing all five required-field checks, typed and cleaned."""
    return validated_from_checked(checked_records(raw))


def rejected_events(raw: DataFrame) -> DataFrame:
    """Raw records failing a check, unchanged, with the first failure."""
    return rejected_from_checked(checked_records(raw))


def reject_reason_counts(raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rejects per (origin, reject_code) and their share of the origin's raw records."""
    per_origin = raw.groupBy("origin").agg(F.count(F.lit(1)).alias("raw_records"))
    counts = rejected.groupBy("origin", "reject_code").agg(F.count(F.lit(1)).alias("rejects"))
    return counts.join(per_origin, "origin").select(
        "origin", "reject_code", "rejects", (F.col("rejects") / F.col("raw_records")).alias("share")
    )


def reject_rate_by_day(checked: DataFrame) -> DataFrame:
    """Records, rejects and their share per origin and UTC day of arrival."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), utc_day_number(F.col("arrived_at")).cast("int"))
    per_day = checked.groupBy("origin", day.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("records"), F.count("reject_code").alias("rejected")
    )
    return per_day.withColumn("reject_share", F.col("rejected") / F.col("records"))
