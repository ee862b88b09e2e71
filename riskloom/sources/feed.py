"""Records of the paged events API, from landed page-fetch attempts.

Each row of the input is one HTTP attempt to fetch one page of one pull
(one traversal of the feed). A traversal takes pages in increasing number,
each from its lowest-numbered good attempt; the first page without a good
attempt ends the pull, and so does a loaded page that says there is no more.

The rules are decided on a slim page-level table (one row per page), and
only the bodies of loaded pages are parsed in full and exploded into
records, so the record-sized data is shuffled once, on the unique fetch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.json_text import parse_json_text
from riskloom.schemas import FEED_PAGE, RAW_RECORD, RECORD_FIELDS

FEED_RECORD_COLUMNS = ("pull_id", "page", "pos", "fetched_at") + RECORD_FIELDS


def page_attempts(pages: DataFrame) -> DataFrame:
    """One row per attempt with its page header and whether it is good.

    Good: HTTP 200 and a body that parses as a JSON object whose
    ``results`` is an array.
    """
    parsed = pages.select(
        "fetch_id",
        "pull_id",
        "page",
        "attempt",
        "fetched_at",
        "http_status",
        F.when(F.col("http_status") == 200, parse_json_text(F.col("body"), FEED_PAGE)).alias("h"),
    )
    return parsed.select(
        "fetch_id",
        "pull_id",
        "page",
        "attempt",
        "fetched_at",
        F.coalesce(F.col("h.results").isNotNull(), F.lit(False)).alias("good"),
        (F.col("h.has_more") == "true").alias("has_more"),
        F.col("h.total").try_cast("long").alias("total"),
        F.size(F.col("h.results")).alias("n_results"),
    )


def page_outcomes(pages: DataFrame) -> DataFrame:
    """One row per (pull_id, page) present in the input, with the chosen
    attempt and whether the traversal loaded the page."""
    return attempt_outcomes(page_attempts(pages))


def attempt_outcomes(attempts: DataFrame) -> DataFrame:
    """``page_outcomes`` of attempts whose headers were read before."""
    chosen = F.struct("attempt", "fetch_id", "fetched_at", "has_more", "total", "n_results")
    per_page = attempts.groupBy("pull_id", "page").agg(
        F.min(F.when(F.col("good"), chosen)).alias("chosen"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("good")).alias("failed_attempts"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    pull = Window.partitionBy("pull_id")
    first_bad = F.min(F.when(F.col("chosen").isNull(), F.col("page"))).over(pull)
    first_end = F.min(
        F.when(F.col("chosen").isNotNull() & ~F.coalesce(F.col("chosen.has_more"), F.lit(False)), F.col("page"))
    ).over(pull)
    big = F.lit(2**31 - 1)
    loaded = (
        F.col("chosen").isNotNull()
        & (F.col("page") < F.coalesce(first_bad, big))
        & (F.col("page") <= F.coalesce(first_end, big))
    )
    return per_page.select(
        "pull_id",
        "page",
        "chosen",
        "attempts",
        "failed_attempts",
        "first_fetch",
        "last_fetch",
        loaded.alias("loaded"),
        (F.col("chosen").isNull() & (F.col("page") == first_bad) & (first_bad < F.coalesce(first_end, big))).alias("ended_pull"),
    )


def loaded_pages(pages: DataFrame) -> DataFrame:
    """pull_id, page, fetch_id, fetched_at and record count of every page
    the traversal loaded."""
    return page_outcomes(pages).where("loaded").select(
        "pull_id",
        "page",
        F.col("chosen.fetch_id").alias("fetch_id"),
        F.col("chosen.fetched_at").alias("fetched_at"),
        F.col("chosen.n_results").alias("n_results"),
    )


def feed_records_of(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """Records of the chosen attempts (fetch_id plus any page columns to
    carry along), parsed from the attempts' bodies."""
    carried = [c for c in chosen.columns if c != "fetch_id"]
    joined = chosen.join(pages.select("fetch_id", "body"), "fetch_id")
    elements = joined.select(*carried, F.posexplode(parse_json_text(F.col("body"), FEED_PAGE).getField("results")).alias("pos", "element"))
    # an element that isn't an object has no fields
    exploded = elements.select(*carried, "pos", F.from_json("element", RAW_RECORD).alias("r"))
    return exploded.select(
        *carried,
        F.col("pos").cast("int").alias("pos"),
        *[F.col("r").getField(f).alias(f) for f in RECORD_FIELDS],
    )


def feed_page_records(pages: DataFrame) -> DataFrame:
    """One row per record of every loaded page, fields as text.

    Columns: pull_id, page, pos (0-based index in the page's results),
    fetched_at of the loaded attempt and the nine record fields.
    """
    chosen = loaded_pages(pages).select("fetch_id", "pull_id", "page", "fetched_at")
    return feed_records_of(pages, chosen).select(*FEED_RECORD_COLUMNS)


def feed_pull_report(pages: DataFrame) -> DataFrame:
    """Per pull: attempts, failures, loaded pages and records, the declared
    total, the page that ended the pull on failure, and fetch time span."""
    outcomes = page_outcomes(pages)
    first_loaded = F.min_by(F.col("chosen.total"), F.when(F.col("loaded"), F.col("page")))
    return outcomes.groupBy("pull_id").agg(
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("failed_attempts").cast("long").alias("failed_attempts"),
        F.count_if("loaded").alias("pages_loaded"),
        F.coalesce(F.sum(F.when(F.col("loaded"), F.col("chosen.n_results"))), F.lit(0)).cast("long").alias(
            "records_loaded"
        ),
        first_loaded.cast("long").alias("declared_total"),
        F.min(F.when(F.col("ended_pull"), F.col("page"))).alias("failed_page"),
        F.min(F.when(F.col("ended_pull"), F.col("page"))).isNull().alias("complete"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )
