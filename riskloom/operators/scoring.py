"""Event and company risk scores.

Event score: severity x 20 x confidence x recency weight, capped at 100 and
rounded to cents, computed in decimal so rounding is exact. Company score:
the mean of the company's five best event scores, taken in integer cents.
Per-company work starts from aggregates (a top-5 limit that Spark applies
before the shuffle, and counts per company, category and country), so one
very large company does not overload a task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.typed import utc_day_number
from riskloom.schemas import PROFILE_COLUMNS, SCORED_COLUMNS
from riskloom.settings import DEFAULT_POLICY, ScoringPolicy


def _as_of_literal(as_of: datetime) -> Column:
    return F.lit(as_of).cast("timestamp")


def days_old(published_at: Column, as_of: datetime) -> Column:
    """UTC calendar days from published_at to as_of (negative if later)."""
    return (utc_day_number(_as_of_literal(as_of)) - utc_day_number(published_at)).cast("int")


def recency_weight(age: Column, policy: ScoringPolicy = DEFAULT_POLICY) -> Column:
    weight = F.lit(policy.stale_weight)
    for max_age, w in reversed(policy.recency_buckets):
        weight = F.when(age <= max_age, F.lit(w)).otherwise(weight)
    return F.when(age.isNotNull(), weight)


def event_risk_score(severity: Column, confidence: Column, weight: Column, policy: ScoringPolicy = DEFAULT_POLICY) -> Column:
    """round(min(cap, severity x factor x confidence x weight), 2), halves
    away from zero; null when any input is null."""
    # these types' product has 35 digits, so Spark keeps all of them
    exact = (
        (severity * F.lit(int(policy.severity_factor))).cast("decimal(9,0)")
        * confidence.cast("decimal(18,17)")
        * weight.cast("decimal(6,3)")
    )
    capped = F.when(exact > F.lit(policy.score_cap), F.lit(policy.score_cap).cast("decimal(12,2)")).otherwise(exact)
    return F.when(exact.isNotNull(), F.round(capped, 2).cast("double"))


def recency_weights(survivors: DataFrame, as_of: datetime, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    age = days_old(F.col("published_at"), as_of)
    return survivors.select(
        "incident_key", "published_at", age.alias("days_old"), recency_weight(age, policy).alias("recency_weight")
    )


def scored_events(survivors: DataFrame, as_of: datetime, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each surviving incident with its age, recency weight and score."""
    age = days_old(F.col("published_at"), as_of)
    aged = survivors.withColumn("days_old", age).withColumn("recency_weight", recency_weight(F.col("days_old"), policy))
    scored = aged.withColumn(
        "event_risk_score",
        event_risk_score(F.col("severity"), F.col("confidence"), F.col("recency_weight"), policy),
    )
    return scored.select(*SCORED_COLUMNS)


def top_events(scored: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each company's best events by score, first seen winning ties."""
    order = Window.partitionBy("company_name").orderBy(F.desc("event_risk_score"), F.asc("ingest_order"))
    ranked = scored.select(
        "company_name", "incident_key", "event_risk_score", F.row_number().over(order).alias("rank")
    )
    return ranked.where(F.col("rank") <= policy.top_events).select(
        "company_name", "rank", "incident_key", "event_risk_score"
    )


def floor_div(x: Column, y: Column) -> Column:
    """Integer division rounding down, exact for positive divisors."""
    return ((x - F.pmod(x, y)) / y).cast("long")


def mean_in_cents(cents_sum: Column, n: Column) -> Column:
    """Mean of integer cents rounded half up, back in currency units."""
    return (floor_div(F.lit(2) * cents_sum + n, F.lit(2) * n) / F.lit(100.0)).cast("double")


def _cents(score: Column) -> Column:
    return F.round(score * F.lit(100)).cast("long")


def company_risk_scores(top: DataFrame) -> DataFrame:
    """Mean of each company's top event scores, exact in hundredths."""
    per_company = top.groupBy("company_name").agg(
        F.sum(_cents(F.col("event_risk_score"))).alias("cents"), F.count(F.lit(1)).alias("n")
    )
    return per_company.select(
        "company_name",
        mean_in_cents(F.col("cents"), F.col("n")).alias("risk_score"),
        F.col("n").cast("int").alias("scored_events_used"),
    )


def risk_level(score: Column, policy: ScoringPolicy = DEFAULT_POLICY) -> Column:
    return (
        F.when(score >= policy.high_from, F.lit("HIGH"))
        .when(score >= policy.medium_from, F.lit("MEDIUM"))
        .when(score.isNotNull(), F.lit("LOW"))
    )


def company_risk_levels(scores: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    return scores.select("company_name", "risk_score", risk_level(F.col("risk_score"), policy).alias("risk_level"))


def company_mix(events: DataFrame) -> DataFrame:
    """Incident counts per (company, category, country): the small
    aggregate every per-company count below is taken from."""
    return events.groupBy("company_name", "category", "country").agg(F.count(F.lit(1)).alias("n"))


def company_event_counts(mix: DataFrame) -> DataFrame:
    return mix.groupBy("company_name").agg(F.sum("n").cast("long").alias("event_count"))


def company_top_categories(mix: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Up to three categories by incident count, then name."""
    per_category = mix.groupBy("company_name", "category").agg(F.sum("n").alias("n"))
    ranked = per_category.groupBy("company_name").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg_n"), F.col("category")))).alias("c")
    )
    return ranked.select(
        "company_name",
        F.transform(F.slice("c", 1, policy.top_categories), lambda x: x.getField("category")).alias("top_categories"),
    )


def company_modal_country(mix: DataFrame) -> DataFrame:
    """Most frequent non-null country, smallest name among ties; null when
    the company has no country at all."""
    per_country = mix.groupBy("company_name", "country").agg(F.sum("n").alias("n"))
    return per_country.groupBy("company_name").agg(
        F.min_by(
            "country",
            F.when(F.col("country").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("country"))),
        ).alias("country")
    )


def company_profiles(scored: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Score, band, incident count, top categories and modal country."""
    return profiles_from_parts(top_events(scored, policy), company_mix(scored), policy)


def profiles_from_parts(top: DataFrame, mix: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Profiles from each company's best events and its incident counts."""
    levels = company_risk_levels(company_risk_scores(top), policy)
    profile = (
        levels.join(company_event_counts(mix), "company_name")
        .join(company_top_categories(mix, policy), "company_name")
        .join(company_modal_country(mix), "company_name", "left")
    )
    return profile.select(*PROFILE_COLUMNS)


def ranked_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.orderBy(F.desc("risk_score"), F.asc("company_name"))


def level_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Companies whose band differs between two profile tables."""
    b = before.select("company_name", F.col("risk_score").alias("score_before"), F.col("risk_level").alias("level_before"))
    a = after.select("company_name", F.col("risk_score").alias("score_after"), F.col("risk_level").alias("level_after"))
    joined = b.join(a, "company_name")
    return joined.where(F.col("level_before") != F.col("level_after")).select(
        "company_name", "score_before", "level_before", "score_after", "level_after"
    )
