"""Which companies' risk bands rest on one news source.

Withdrawing a source changes only incidents whose surviving report came from
it: the best report from elsewhere takes its place, or the incident goes. So
each incident needs its two best reports of different sources, and nothing is
scored once per source. A company's five best events without a source are
among its ten best, if no source holds more than five of those.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.resolution import canonical_company_names, completeness
from riskloom.operators.scoring import days_old, event_risk_score, mean_in_cents, recency_weight, risk_level
from riskloom.session import store_table
from riskloom.settings import DEFAULT_POLICY, ScoringPolicy


def _two_best_reports(validated: DataFrame, as_of: datetime, policy: ScoringPolicy) -> DataFrame:
    """Per incident: the surviving report's source and score in cents, and the
    score of the best report from any other source (null if there is none)."""
    weight = recency_weight(days_old(F.col("published_at"), as_of), policy)
    cents = F.round(event_risk_score(F.col("severity"), F.col("confidence"), weight, policy) * 100).cast("long")
    report = F.struct(
        (3 - completeness("event_id", "country", "source")).alias("missing"), F.col("ingest_order").alias("seen"), "source", cents.alias("cents")
    )
    of_source = validated.groupBy("company_key", "incident_key", "source").agg(F.min(report).alias("report"))
    best = Window.partitionBy("company_key", "incident_key").orderBy("report")
    two = of_source.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= 2)
    return two.groupBy("company_key", "incident_key").agg(
        F.max(F.when(F.col("rank") == 1, F.col("report"))).alias("first"), F.max(F.when(F.col("rank") == 2, F.col("report.cents"))).alias("other_cents")
    ).select("company_key", "first.source", "first.cents", "other_cents")


def _best(events: DataFrame, keys: list[str], score: str, n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score))
    return events.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).drop("rank")


def _mean_of_best(scores: str, policy: ScoringPolicy) -> Column:
    top = F.slice(F.sort_array(scores, asc=False), 1, policy.top_events)
    total = F.aggregate(top, F.lit(0).cast("long"), lambda done, x: done + x)
    return F.when(F.size(scores) > 0, mean_in_cents(total, F.size(top)))


def source_withdrawal_impact(validated: DataFrame, as_of: datetime, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per source and company whose band would differ, or that would
    have no incident left, had the source's records never arrived.

    Records without a source always stay.
    """
    n = policy.top_events
    incidents = store_table(_two_best_reports(validated, as_of, policy), "two_best_reports")
    top = _best(_best(incidents, ["company_key", "source"], "cents", n), ["company_key"], "cents", 2 * n)
    top = top.groupBy("company_key").agg(F.collect_list(F.struct("source", "cents")).alias("top"))
    of_source = incidents.groupBy("company_key", "source").agg(F.count(F.lit(1)).alias("held"), F.count("other_cents").alias("replaced"))
    events = of_source.groupBy("company_key").agg(F.sum("held").alias("events_before"))

    replacing = _best(incidents.where("source IS NOT NULL AND other_cents IS NOT NULL"), ["company_key", "source"], "other_cents", n)
    replacing = replacing.groupBy("company_key", "source").agg(F.collect_list("other_cents").alias("others"))
    pairs = of_source.where("source IS NOT NULL").join(replacing, ["company_key", "source"], "left")
    both = pairs.join(top, "company_key").join(events, "company_key")

    staying = F.filter("top", lambda e: ~e["source"].eqNullSafe(F.col("source")))
    both = both.withColumns({
        "all_scores": F.col("top.cents"),
        "left_scores": F.concat(F.transform(staying, lambda e: e["cents"]), F.coalesce("others", F.array().cast("array<bigint>"))),
    })
    scored = both.withColumns({"score_before": _mean_of_best("all_scores", policy), "score_after": _mean_of_best("left_scores", policy)})
    scored = scored.withColumns({"level_before": risk_level(F.col("score_before"), policy), "level_after": risk_level(F.col("score_after"), policy)})
    changed = scored.where(~F.col("level_before").eqNullSafe(F.col("level_after")))
    names = canonical_company_names(validated).select("company_key", "company_name")
    return changed.join(names, "company_key").select(
        "source",
        "company_key",
        "company_name",
        "score_before",
        "level_before",
        "events_before",
        "score_after",
        "level_after",
        (F.col("events_before") - F.col("held") + F.col("replaced")).alias("events_after"),
    )
