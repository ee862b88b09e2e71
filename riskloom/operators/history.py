"""Company scores as earlier runs published them.

Only completed runs count: a failed or running one may have left part of its
profiles behind. Companies are followed by their match key, so a new spelling
doesn't break a company's line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.text import clean_company_name, company_match_key


def _completed(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") == "completed").select("run_id", "as_of").distinct()


def _published(run_profiles: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run of ``runs`` and company key, with the columns of ``runs``.

    Of several names with one key, the one with the highest score stands for
    it, then the least name.
    """
    cleaned = run_profiles.select("run_id", "company_name", "risk_score", "risk_level", clean_company_name("company_name").alias("_clean"))
    keyed = cleaned.where(F.col("_clean").isNotNull()).withColumn("company_key", company_match_key("_clean"))
    best = F.min(F.struct((-F.col("risk_score")).alias("order"), "company_name", "risk_score", "risk_level")).alias("best")
    chosen = keyed.join(runs.select("run_id"), "run_id", "left_semi").groupBy("run_id", "company_key").agg(best)
    return chosen.join(runs, "run_id").select(
        *runs.columns, "company_key", "best.company_name", "best.risk_score", "best.risk_level"
    )


def company_score_history(run_profiles: DataFrame, runs: DataFrame) -> DataFrame:
    """Each company's score and band in every completed run that has it, and
    the change since the completed run before that had it (null in its first)."""
    earlier = F.lag("risk_score").over(Window.partitionBy("company_key").orderBy("run_id"))
    return _published(run_profiles, _completed(runs)).withColumn("score_change", F.round(F.col("risk_score") - earlier, 2))


def risk_level_periods(run_profiles: DataFrame, runs: DataFrame) -> DataFrame:
    """Since when, until when and how high each company stood in each band.

    A period is an unbroken series of a company's published rows in one band.
    Completed runs without the company don't break it. ``until_as_of`` is the
    time of the run that started the next period, null for the latest one.
    """
    by_run = Window.partitionBy("company_key").orderBy("run_id")
    level_before = F.lag("risk_level").over(by_run)
    published = _published(run_profiles, _completed(runs)).withColumn("starts", (~F.col("risk_level").eqNullSafe(level_before)).cast("int"))
    periods = published.withColumn("period", F.sum("starts").over(by_run)).groupBy("company_key", "period").agg(
        F.min(F.struct("run_id", "as_of", "risk_level")).alias("first"),
        F.max(F.struct("run_id", "company_name")).alias("last"),
        F.count(F.lit(1)).alias("runs"),
        F.max("risk_score").alias("peak_score"),
    )
    next_start = F.lead("first.as_of").over(Window.partitionBy("company_key").orderBy("period"))
    return periods.select(
        "company_key",
        F.col("first.run_id").alias("from_run"),
        F.col("first.as_of").alias("from_as_of"),
        next_start.alias("until_as_of"),
        "first.risk_level",
        "last.company_name",
        "runs",
        "peak_score",
    )


def watchlist_level_changes(run_profiles: DataFrame, runs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watched companies whose band differs between the two newest completed runs.

    An entry watches the company whose name in the newer run equals it
    ignoring case. Several entries of a list for one company give one row.
    """
    newest = _completed(runs).select("run_id").orderBy(F.desc("run_id")).limit(2)
    newest = newest.withColumn("age", F.row_number().over(Window.orderBy(F.desc("run_id"))))
    row = F.struct("company_name", "risk_score", "risk_level")
    pairs = _published(run_profiles, newest).groupBy("company_key").agg(
        F.max(F.when(F.col("age") == 2, row)).alias("before"), F.max(F.when(F.col("age") == 1, row)).alias("after")
    )
    changed = pairs.where(F.col("before.risk_level") != F.col("after.risk_level")).select(
        "company_key",
        F.col("after.company_name").alias("company_name"),
        F.col("before.risk_score").alias("score_before"),
        F.col("before.risk_level").alias("level_before"),
        F.col("after.risk_score").alias("score_after"),
        F.col("after.risk_level").alias("level_after"),
    )
    watched = watchlist.select("list_name", F.lower("company_query").alias("_query")).distinct()
    return changed.join(watched, F.lower("company_name") == F.col("_query")).select("list_name", *changed.columns)
