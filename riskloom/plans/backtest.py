"""Does the risk score predict trouble?

Companies are banded at past dates on what was known then, and the incidents
of the following weeks are counted in each band. All dates share one pass over
the records.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.resolution import completeness
from riskloom.plans.pipeline import RiskRun
from riskloom.plans.restatement import restated_score_history
from riskloom.settings import DEFAULT_POLICY, RISK_LEVELS, ScoringPolicy

#: The first day of each month from February to July 2026.
TEST_DATES = tuple(datetime(2026, month, 1, tzinfo=timezone.utc) for month in range(2, 8))
FOLLOWING = timedelta(days=30)


def _new_incidents(validated: DataFrame, dates: tuple[datetime, ...], following: timedelta) -> DataFrame:
    """Per test date and company: incidents published within ``following``
    after the date that no record known by then reports."""
    rank = F.struct(3 - completeness("event_id", "country", "source"), "ingest_order")
    incidents = validated.groupBy("company_key", "incident_key").agg(
        F.min_by("published_at", rank).alias("published_at"), F.min("arrived_at").alias("known_at")
    )
    spans = F.array(*[
        F.struct(F.lit(f"{date:%Y-%m-%d}").alias("run_id"), F.lit(date).cast("timestamp").alias("start"), F.lit(date + following).cast("timestamp").alias("end"))
        for date in dates
    ])
    within = F.filter(spans, lambda s: (F.col("published_at") > s["start"]) & (F.col("published_at") <= s["end"]) & (F.col("known_at") > s["start"]))
    return incidents.select("company_key", F.explode(within["run_id"]).alias("run_id")).groupBy("run_id", "company_key").agg(F.count(F.lit(1)).alias("new"))


def score_backtest(
    validated: DataFrame, dates: tuple[datetime, ...] = TEST_DATES, following: timedelta = FOLLOWING, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Companies, companies hit and new incidents per test date and band.

    ``dates`` are distinct midnights in UTC. Each has a row for every band,
    also for empty ones.
    """
    spark = validated.sparkSession
    tests = spark.createDataFrame([(f"{date:%Y-%m-%d}", date, "completed") for date in dates], "run_id string, as_of timestamp, status string")
    banded = restated_score_history(validated, tests, policy).select("run_id", "company_key", "risk_level")
    followed = banded.join(_new_incidents(validated, dates, following), ["run_id", "company_key"], "left")
    counts = followed.groupBy("run_id", "risk_level").agg(
        F.count(F.lit(1)).alias("companies"), F.count("new").alias("companies_hit"), F.sum("new").alias("new_incidents")
    )
    every = tests.select("run_id", F.explode(F.array(*map(F.lit, RISK_LEVELS))).alias("risk_level"))
    filled = every.join(counts, ["run_id", "risk_level"], "left").fillna(0, ["companies", "companies_hit", "new_incidents"])
    share = F.when(F.col("companies") > 0, F.col("companies_hit") / F.col("companies")).otherwise(F.lit(0.0))
    return filled.select(F.to_date("run_id").alias("test_date"), "risk_level", "companies", "companies_hit", "new_incidents", share.alias("hit_share"))


def score_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test the score over the landed API pages and CSV drops."""
    return score_backtest(RiskRun.from_tables(spark, tables_dir).validated)
