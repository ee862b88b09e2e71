"""Questions asked of company profiles and scored events.

Filters are plain column predicates, so Catalyst pushes what it can into a
Parquet scan of a published snapshot; top-k queries plan as a partial
sort-and-limit per task followed by a small final merge.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.text import clean_company_name, company_match_key
from riskloom.operators.scoring import mean_in_cents
from riskloom.schemas import PROFILE_COLUMNS
from riskloom.settings import DEFAULT_POLICY, RISK_LEVELS


def _ranked(df: DataFrame, limit: int) -> DataFrame:
    """Best ``limit`` rows by score then name, with rank 1..limit.

    The limit runs first (a per-task top-k), so the numbering window sees
    at most ``limit`` rows.
    """
    top = df.orderBy(F.desc("risk_score"), F.asc("company_name")).limit(limit)
    order = Window.orderBy(F.desc("risk_score"), F.asc("company_name"))
    return top.withColumn("rank", F.row_number().over(order))


def top_companies(profiles: DataFrame, n: int = 10) -> DataFrame:
    """The n riskiest companies with their band."""
    if n <= 0:
        raise ValueError("n must be positive")
    return _ranked(profiles, n).select("rank", "company_name", "risk_score", "risk_level")


def list_companies(
    profiles: DataFrame,
    risk_level: str | None = None,
    country: str | None = None,
    minimum_score: float | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Profiles matching every given filter, best first.

    risk_level is compared upper-cased and must be a known band; country is
    compared lower-cased against the modal country (null counts as '', no
    aliases); minimum_score is inclusive in 0..100; limit must be positive.
    With a limit the result carries a rank column.
    """
    cond = F.lit(True)
    if risk_level is not None:
        level = risk_level.upper()
        if level not in RISK_LEVELS:
            raise ValueError(f"risk_level must be one of {', '.join(RISK_LEVELS)}")
        cond = cond & (F.col("risk_level") == level)
    if country is not None:
        cond = cond & (F.lower(F.coalesce(F.col("country"), F.lit(""))) == country.lower())
    if minimum_score is not None:
        if not 0 <= minimum_score <= 100:
            raise ValueError("minimum_score must be between 0 and 100")
        cond = cond & (F.col("risk_score") >= F.lit(float(minimum_score)))
    matched = profiles.where(cond)
    if limit is None:
        return matched.select(*PROFILE_COLUMNS)
    if limit <= 0:
        raise ValueError("limit must be positive")
    return _ranked(matched, limit).select("rank", *PROFILE_COLUMNS)


def lookup_companies(profiles: DataFrame, queries: DataFrame, query_col: str = "company_query") -> DataFrame:
    """Each query row with the profile whose name equals it ignoring case.

    Exact match after lower-casing both sides: no trimming or suffix
    removal. ``found`` tells whether a profile matched.
    """
    keyed = profiles.select(F.lower("company_name").alias("_name_key"), *PROFILE_COLUMNS)
    joined = queries.join(keyed, F.lower(F.col(query_col)) == F.col("_name_key"), "left")
    return joined.withColumn("found", F.col("_name_key").isNotNull()).drop("_name_key")


def watchlist_lookup(profiles: DataFrame, watchlist: DataFrame) -> DataFrame:
    found = lookup_companies(profiles, watchlist)
    return found.select(
        "watch_id",
        "list_name",
        "company_query",
        "found",
        "company_name",
        "risk_score",
        "risk_level",
        "event_count",
        "country",
    )


def watchlist_high_risk(lookup: DataFrame) -> DataFrame:
    """Per watch list, the matched companies in the HIGH band."""
    high = lookup.where(F.col("found") & (F.col("risk_level") == "HIGH"))
    return high.groupBy("list_name", "company_name").agg(
        F.count(F.lit(1)).alias("entries"), F.max("risk_score").alias("risk_score")
    )


def watchlist_repairs(profiles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watch-list entries that match no company as typed, with the company
    whose match key equals theirs, if there is one."""
    missed = watchlist_lookup(profiles, watchlist).where(~F.col("found")).select("watch_id", "list_name", "company_query")
    keyed = missed.withColumn("query_key", company_match_key(clean_company_name("company_query")))
    named = profiles.select(
        company_match_key("company_name").alias("query_key"), F.col("company_name").alias("suggested_name"), "risk_level"
    )
    return keyed.join(named, "query_key", "left").select(*keyed.columns, "suggested_name", "risk_level")


def score_breakdown(scored: DataFrame, profiles: DataFrame, top: int = DEFAULT_POLICY.top_events) -> DataFrame:
    """The events behind each company's score and the points each one gives.

    Both tables come from one published run. A company's points add up to
    its score before rounding.
    """
    order = Window.partitionBy("company_name").orderBy(F.desc("event_risk_score"), F.asc("ingest_order"))
    driving = scored.withColumn("event_rank", F.row_number().over(order)).where(F.col("event_rank") <= top)
    shared = F.count(F.lit(1)).over(Window.partitionBy("company_name"))
    pointed = driving.withColumn("points", F.col("event_risk_score") / shared)
    return pointed.join(profiles.select("company_name", "risk_score", "risk_level"), "company_name").select(
        "company_name", "event_rank", "risk_score", "risk_level", "incident_key", "category", "published_at",
        "severity", "confidence", "recency_weight", "event_risk_score", "points",
    )


def require_two_filters(**filters: object) -> None:
    """Refuse an event search with fewer than two filters; a date range counts as one."""
    dates = {"start_date", "end_date"}
    given = {"date range" if name in dates else name for name, value in filters.items() if value is not None}
    if len(given) < 2:
        raise ValueError("at least two filters are needed; a date range counts as one")


def search_events(
    scored: DataFrame,
    company: str | None = None,
    category: str | None = None,
    min_score: float | None = None,
    country: str | None = None,
    start_date: datetime | None = None,
    end_date: datetime | None = None,
) -> DataFrame:
    """Scored events matching at least two filters (a date range counts once).

    Text filters ignore case and apply no aliases; min_score is inclusive
    in 0..100; both date bounds are inclusive instants.
    """
    require_two_filters(
        company=company, category=category, min_score=min_score, country=country, start_date=start_date, end_date=end_date
    )
    cond = F.lit(True)
    if company is not None:
        cond = cond & (F.lower("company_name") == company.lower())
    if category is not None:
        cond = cond & (F.lower("category") == category.lower())
    if country is not None:
        cond = cond & (F.lower(F.coalesce(F.col("country"), F.lit(""))) == country.lower())
    if min_score is not None:
        if not 0 <= min_score <= 100:
            raise ValueError("min_score must be between 0 and 100")
        cond = cond & (F.col("event_risk_score") >= F.lit(float(min_score)))
    if start_date is not None:
        cond = cond & (F.col("published_at") >= F.lit(start_date).cast("timestamp"))
    if end_date is not None:
        cond = cond & (F.col("published_at") <= F.lit(end_date).cast("timestamp"))
    return scored.where(cond)


def _round_half_up(x, digits: int = 2):
    scale = 10**digits
    return (F.floor(F.round(x * F.lit(scale), 6) + F.lit(0.5)) / F.lit(float(scale))).cast("double")


def score_statistics(profiles: DataFrame) -> DataFrame:
    """Mean, median, population standard deviation, p90 and count of
    company scores, each rounded to cents; all zero with no companies.

    Scores have two decimals in 0..100, so the exact percentile aggregate
    holds at most 10,001 distinct values whatever the number of companies.
    The mean is exact: a sum of integer cents.
    """
    cents = F.round(F.col("risk_score") * 100).cast("long")
    stats = profiles.agg(
        F.sum(cents).alias("s"),
        F.count(F.lit(1)).alias("count"),
        F.median("risk_score").alias("median"),
        F.stddev_pop("risk_score").alias("std_dev"),
        F.percentile("risk_score", 0.9).alias("p90"),
    )
    n = F.col("count")
    mean = F.when(n > 0, mean_in_cents(F.col("s"), n))
    return stats.select(
        F.coalesce(mean.cast("double"), F.lit(0.0)).alias("mean"),
        F.coalesce(_round_half_up(F.col("median")), F.lit(0.0)).alias("median"),
        F.coalesce(_round_half_up(F.col("std_dev")), F.lit(0.0)).alias("std_dev"),
        F.coalesce(_round_half_up(F.col("p90")), F.lit(0.0)).alias("p90"),
        F.col("count").cast("long").alias("count"),
    )


def risk_level_counts(profiles: DataFrame) -> DataFrame:
    """Companies per band, always the three bands, with their share."""
    counts = profiles.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("risk_level") == lvl).alias(lvl) for lvl in RISK_LEVELS],
    )
    stacked = counts.select(
        "total",
        F.explode(F.array(*[F.struct(F.lit(lvl).alias("risk_level"), F.col(lvl).alias("companies")) for lvl in RISK_LEVELS])).alias("b"),
    )
    return stacked.select(
        F.col("b.risk_level").alias("risk_level"),
        F.col("b.companies").cast("long").alias("companies"),
        F.when(F.col("total") > 0, F.col("b.companies") / F.col("total")).otherwise(F.lit(0.0)).alias("share"),
    )


def category_risk_summary(scored: DataFrame, high_from: float = 70.0) -> DataFrame:
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("company_name").alias("companies"),
        F.avg("event_risk_score").alias("mean_score"),
        F.max("event_risk_score").alias("max_score"),
        F.count_if(F.col("event_risk_score") >= high_from).alias("high_events"),
    )


def thin_evidence_companies(profiles: DataFrame, min_events: int = 5) -> DataFrame:
    return profiles.where(F.col("event_count") < min_events).select(
        "company_name", "event_count", "risk_score", "risk_level"
    )


def country_risk_summary(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("country").agg(
        F.count(F.lit(1)).alias("companies"),
        F.avg("risk_score").alias("mean_score"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high"),
        F.count_if(F.col("risk_level") == "MEDIUM").alias("medium"),
        F.count_if(F.col("risk_level") == "LOW").alias("low"),
    )


def arrival_lag_summary(validated: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Per origin: how late valid records arrive after publication."""
    lag_seconds = (F.unix_micros("arrived_at") - F.unix_micros("published_at")) / F.lit(1_000_000.0)
    return (
        validated.select("origin", lag_seconds.alias("lag"))
        .groupBy("origin")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("lag") > late_after_days * 86400).alias("late_records"),
            F.count_if(F.col("lag") < 0).alias("early_records"),
            (F.max("lag") / F.lit(86400.0)).alias("max_lag_days"),
        )
    )
