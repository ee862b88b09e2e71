"""How company scores fall as known events age.

With nothing new arriving, a company's score changes only on days when one of
its events passes an age limit. Events published on one day age together, so
no more than the five best of each day ever count, and all events beyond the
last age limit are alike. That leaves a short list per company, however many
events it has.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.typed import utc_day_number
from riskloom.operators.scoring import days_old, event_risk_score, mean_in_cents, risk_level
from riskloom.settings import DEFAULT_POLICY, ScoringPolicy


def company_score_outlook(survivors: DataFrame, as_of: datetime, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each company's score and band on the day of ``as_of``, and again from
    every later day on which the score differs from the day before."""
    limits = [max_age + 1 for max_age, _ in policy.recency_buckets]
    weights = [*[weight for _, weight in policy.recency_buckets], policy.stale_weight]

    def cents(weight: float) -> Column:
        return F.round(event_risk_score(F.col("severity"), F.col("confidence"), F.lit(weight), policy) * 100).cast("long")

    age = F.least(days_old(F.col("published_at"), as_of), F.lit(limits[-1]))
    events = survivors.select("company_name", age.alias("age"), F.array(*map(cents, weights)).alias("cents"))
    best = Window.partitionBy("company_name", "age").orderBy(F.desc("cents"))
    kept = events.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= policy.top_events)
    companies = kept.groupBy("company_name").agg(F.collect_list(F.struct("age", "cents")).alias("events"))

    changes = F.flatten(F.transform("events", lambda e: F.array(*[F.lit(limit) - e["age"] for limit in limits])))
    days = F.array_distinct(F.concat(F.array(F.lit(0)), F.filter(changes, lambda day: day > 0)))

    def total(day: Column) -> Column:
        """Sum of the best scores ``day`` days after ``as_of``."""

        def score(event: Column) -> Column:
            passed = sum([(event["age"] + day >= limit).cast("int") for limit in limits], F.lit(0))
            return F.get(event["cents"], passed)

        top = F.slice(F.sort_array(F.transform("events", score), asc=False), 1, policy.top_events)
        return F.aggregate(top, F.lit(0).cast("long"), lambda done, x: done + x)

    used = F.least(F.size("events"), F.lit(policy.top_events)).alias("used")
    totals = F.transform(days, lambda day: F.struct(day.alias("day"), total(day).alias("total")))
    scores = companies.select("company_name", used, F.inline(totals)).withColumn("risk_score", mean_in_cents(F.col("total"), F.col("used")))
    before = F.lag("risk_score").over(Window.partitionBy("company_name").orderBy("day"))
    changed = scores.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("risk_score")))
    first_day = utc_day_number(F.lit(as_of).cast("timestamp"))
    return changed.select(
        "company_name",
        F.date_from_unix_date((first_day + F.col("day")).cast("int")).alias("from_day"),
        "risk_score",
        risk_level(F.col("risk_score"), policy).alias("risk_level"),
    )
