"""Daily category counts with a lateness allowance, independent of batching.

Valid events arrive in arrived_at order. An event's watermark is the latest
arrival strictly before its own, minus the allowance; an event whose
publication day ended at or before its watermark is late: it is not counted
and goes to a side output. Defining the watermark per distinct arrival time,
rather than per micro-batch, makes the result the same whatever the batch
boundaries. The previous arrival is found with a distributed dense order
over distinct arrival times and a join on position, never a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.typed import utc_date, utc_day_number
from riskloom.plans.pipeline import RiskRun
from riskloom.session import store_table, write_side_output
from riskloom.sources.ordering import with_dense_order


def event_watermarks(events: DataFrame, allowance_seconds: int = 3 * 86400) -> DataFrame:
    """Events with ``watermark``: latest earlier arrival minus the allowance."""
    arrivals = with_dense_order(events.select("arrived_at").distinct(), ["arrived_at"], "i")
    previous = arrivals.select((F.col("i") + 1).alias("i"), F.col("arrived_at").alias("previous_arrival"))
    marks = arrivals.join(previous, "i", "left").select(
        "arrived_at",
        F.timestamp_micros(F.unix_micros("previous_arrival") - F.lit(allowance_seconds * 1_000_000)).alias("watermark"),
    )
    return events.join(marks, "arrived_at")


def classify_lateness(events: DataFrame, allowance_seconds: int = 3 * 86400) -> DataFrame:
    """Events with their UTC day and whether they arrived too late."""
    marked = event_watermarks(events, allowance_seconds)
    day_end = F.timestamp_seconds((utc_day_number("published_at") + 1).cast("long") * 86400)
    return marked.select(
        "*",
        utc_date("published_at").alias("day"),
        (F.col("watermark").isNotNull() & (day_end <= F.col("watermark"))).alias("late"),
    )


def daily_category_counts(events: DataFrame, allowance_seconds: int = 3 * 86400) -> tuple[DataFrame, DataFrame]:
    """(counts per day and category, late events with their day and category)."""
    fields = ["origin", "batch", "page", "pos", "arrived_at", "published_at", "day", "category", "watermark"]
    classified = store_table(classify_lateness(events, allowance_seconds).select(*fields, "late"), "lateness")
    counts = classified.where(~F.col("late")).groupBy("day", "category").agg(F.count(F.lit(1)).alias("events"))
    return counts, classified.where(F.col("late")).select(*fields)


def daily_category_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per day and category; late events go to the side output ``late_events``."""
    counts, late = daily_category_counts(RiskRun.from_tables(spark, tables_dir).validated)
    write_side_output(late, "late_events")
    return counts
