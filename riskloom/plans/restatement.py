"""What past runs would show under today's rules.

A run sees only the records that had arrived by its reference time, so its
survivors, names and counts may differ from today's. Instead of one pass over
the records per run, every record is placed once at the first run that sees
it. From there each fact holds for a span of runs: a report survives until a
better one is known, its recency weight drops on known days, and a spelling's
count stands until the next record. Scores are kept per company and dyadic
stretch of runs (see ``riskloom.streaming.alerts``), five for each, so a long
history of a large company never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.typed import utc_day_number
from riskloom.operators.scoring import event_risk_score, risk_level
from riskloom.plans.pipeline import RiskRun
from riskloom.session import load_table, store_table
from riskloom.settings import DEFAULT_POLICY, ScoringPolicy
from riskloom.sources.ordering import with_dense_order
from riskloom.streaming.alerts import best_per_node, mean_of_best, survivor_spans

RESTATED_COLUMNS = ("run_id", "as_of", "company_key", "company_name", "risk_score", "risk_level", "event_count")


class _RunDays:
    """Finds how many runs lie before a moment, by its day.

    The table has one row per calendar day from the first run to the last, so
    it is small enough to broadcast however many records or runs there are.
    """

    def __init__(self, times: DataFrame):
        day = utc_day_number("as_of")
        per_day = times.groupBy(day.alias("day")).agg(F.min("t").alias("before"), F.array_sort(F.collect_list("as_of")).alias("within"))
        span = times.agg(F.min(day).alias("first"), (F.max(day) + 1).alias("last"), F.count(F.lit(1)).alias("n")).first()
        self.first, self.last, self.runs = span["first"] or 0, span["last"] or 0, span["n"]
        days = times.sparkSession.range(self.first, self.last + 1).select(F.col("id").cast("int").alias("day")).join(per_day, "day", "left")
        later = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
        before = F.coalesce(F.min("before").over(later), F.lit(self.runs))
        self.days = store_table(days.select("day", before.alias("before"), F.coalesce("within", F.array().cast("array<timestamp>")).alias("within")), "run_days")

    def _on(self, rows: DataFrame, day: Column) -> DataFrame:
        clamped = F.least(F.greatest(day, F.lit(self.first)), F.lit(self.last))
        return rows.withColumn("day", clamped).join(F.broadcast(self.days), "day")

    def before_moment(self, rows: DataFrame, moment: str, name: str) -> DataFrame:
        """Add the number of runs whose time is earlier than ``moment``."""
        earlier = F.size(F.filter("within", lambda t: t < F.col(moment)))
        return self._on(rows, utc_day_number(moment)).withColumn(name, F.col("before") + earlier).drop("day", "before", "within")

    def before_day(self, rows: DataFrame, day: Column, name: str) -> DataFrame:
        """Add the number of runs earlier than the start of ``day``."""
        return self._on(rows, day).withColumn(name, F.col("before")).drop("day", "before", "within")


def _scored_spans(spans: DataFrame, days: _RunDays, policy: ScoringPolicy) -> DataFrame:
    """Survivor spans cut where the recency weight changes, with their score in cents."""
    weights = [*[w for _, w in policy.recency_buckets], policy.stale_weight]
    published = utc_day_number("published_at")
    cuts = [F.col("lo")]
    for i, (max_age, _) in enumerate(policy.recency_buckets):
        spans = days.before_day(spans, published + max_age + 1, f"cut{i}")
        cuts.append(F.greatest("lo", F.least("hi", F.col(f"cut{i}"))))
    cuts.append(F.col("hi"))
    parts = []
    for start, end, weight in zip(cuts, cuts[1:], weights):
        score = event_risk_score(F.col("severity"), F.col("confidence"), F.lit(weight), policy)
        parts.append(F.struct(start.alias("lo"), end.alias("hi"), F.round(score * 100).cast("long").alias("cents")))
    return spans.select("company_key", F.inline(F.array(*parts))).where("lo < hi")


def restated_score_history(validated: DataFrame, runs: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per completed run and company that had a valid record by its as_of.

    ``validated`` are today's validated records and ``runs`` the run history.
    """
    completed = runs.where(F.col("status") == "completed").select("run_id", "as_of").distinct()
    times = store_table(with_dense_order(completed.select("as_of").distinct(), ["as_of"], "t").withColumn("t", F.col("t") - 1), "run_times")
    days = _RunDays(times)
    slim = validated.select(
        "company_key", "company_name", "incident_key", "arrived_at", "ingest_order", "event_id", "country", "source", "severity", "confidence", "published_at"
    )
    placed = store_table(days.before_moment(slim, "arrived_at", "t").where(F.col("t") < days.runs), "placed_records")
    spans = store_table(survivor_spans(placed, days.runs), "survivor_spans")

    levels = max(1, days.runs.bit_length())
    nodes = best_per_node(_scored_spans(spans, days, policy), levels, policy)
    covered = F.sequence(F.expr("shiftleft(i, L)"), F.expr("shiftleft(i + 1, L) - 1"))
    scores = (
        nodes.select("company_key", "top", F.explode(covered).alias("t"))
        .groupBy("company_key", "t")
        .agg(F.flatten(F.collect_list("top")).alias("scores"))
        .select("company_key", "t", mean_of_best("scores", policy).alias("risk_score"))
    )

    so_far = Window.partitionBy("company_key").orderBy("t")
    first_known = spans.groupBy("company_key", "incident_key").agg(F.min("lo").alias("t"))
    new_events = first_known.groupBy("company_key", "t").agg(F.count(F.lit(1)).alias("new"))
    counted = scores.join(new_events, ["company_key", "t"], "left").withColumn("event_count", F.sum("new").over(so_far))

    of_spelling = Window.partitionBy("company_key", "company_name").orderBy("t")
    spellings = placed.groupBy("company_key", "company_name", "t").agg(F.count(F.lit(1)).alias("n"), F.min("ingest_order").alias("seen"))
    standing = spellings.select(
        "company_key",
        "company_name",
        F.struct((-F.sum("n").over(of_spelling)).alias("n"), F.min("seen").over(of_spelling).alias("seen")).alias("rank"),
        "t",
        (F.coalesce(F.lead("t").over(of_spelling), F.lit(days.runs)) - 1).alias("until"),
    )
    standing = standing.withColumn("t", F.explode(F.sequence("t", "until")))
    names = standing.groupBy("company_key", "t").agg(F.min_by("company_name", "rank").alias("company_name"))

    restated = counted.join(names, ["company_key", "t"]).withColumn("risk_level", risk_level(F.col("risk_score"), policy))
    return restated.join(completed.join(times, "as_of"), "t").select(*RESTATED_COLUMNS)


def restated_score_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restate all completed runs over the landed API pages and CSV drops."""
    return restated_score_history(RiskRun.from_tables(spark, tables_dir).validated, load_table(spark, tables_dir, "runs"))
