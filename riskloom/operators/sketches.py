"""Cheap estimates for dashboards: distinct companies, score quantiles and
companies with a large share of incidents.

All are single aggregations with bounded partial state per task:
HyperLogLog++ registers, Greenwald-Khanna summaries and per-company counts
combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.pipeline import RiskRun

QUANTILES = (0.1, 0.5, 0.9, 0.99)


def approx_distinct_companies(validated: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct company keys (HyperLogLog++) and exact row count."""
    return validated.agg(
        F.approx_count_distinct("company_key", rsd).cast("long").alias("companies"),
        F.count(F.lit(1)).alias("records"),
    )


def approx_score_quantiles(profiles: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate risk-score quantiles; rank error at most n / accuracy."""
    probs = F.array(*[F.lit(q) for q in quantiles])
    values = profiles.agg(F.percentile_approx("risk_score", probs, accuracy).alias("v"))
    exploded = values.select(F.posexplode("v").alias("i", "value"))
    return exploded.select(F.element_at(probs, F.col("i") + 1).alias("q"), "value")


def heavy_hitters(events: DataFrame, min_share: float = 0.01, key: str = "company_name") -> DataFrame:
    """Companies holding at least ``min_share`` of all events, with counts.

    Counts per company are combined in each task before the shuffle, so a
    company with a third of all rows costs one partial count per task; the
    result holds at most 1 / min_share rows.
    """
    counts = events.groupBy(key).agg(F.count(F.lit(1)).alias("est_events"))
    total = events.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_events") >= total * F.lit(min_share)).select(key, "est_events")


def approx_distinct_companies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_companies(RiskRun.from_tables(spark, tables_dir).validated)


def approx_company_score_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_score_quantiles(RiskRun.from_tables(spark, tables_dir).profiles)


def heavy_hitter_companies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitters(RiskRun.from_tables(spark, tables_dir).survivors)
