"""Entity resolution and duplicate removal over validated records.

Company names are unified per company key by majority vote (duplicates
vote), and each incident keeps one whole report: the most complete one,
first seen winning ties. Both choices are aggregations, so Spark combines
rows before the shuffle and a hot company or incident never floods a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.schemas import SURVIVOR_COLUMNS
from riskloom.session import store_table

#: Rows of marks that are sent to all tasks: 134 MB, for a billion records.
MOST_STRETCHES = 262_144

_SURVIVOR_FIELDS = [c for c in SURVIVOR_COLUMNS if c not in ("incident_key", "group_size")]


def completeness(*cols: str) -> Column:
    """How many of the given optional fields are present."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNotNull().cast("int")
    return total


def canonical_company_names(validated: DataFrame) -> DataFrame:
    """One display name per company key: the most frequent spelling, the
    one seen first among equally frequent ones."""
    spellings = validated.groupBy("company_key", "company_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("ingest_order").alias("first_seen")
    )
    return spellings.groupBy("company_key").agg(
        F.min_by("company_name", F.struct((-F.col("n")).alias("neg_n"), F.col("first_seen"))).alias("company_name"),
        F.count(F.lit(1)).alias("name_variants"),
        F.sum("n").alias("event_rows"),
    )


def survivor_choice(validated: DataFrame) -> DataFrame:
    """Per incident key: the survivor's fields (raw company name) and the
    number of validated reports of the incident.

    The survivor has the most of event_id, country and source present,
    then the lowest ingest_order. Taking the minimum of a struct whose
    first fields are that rank keeps the whole row and needs no window.
    """
    rank_first = F.struct(
        (3 - completeness("event_id", "country", "source")).alias("missing"),
        F.col("ingest_order").alias("first_seen"),
        *[F.col(c) for c in _SURVIVOR_FIELDS],
    )
    chosen = validated.groupBy("incident_key").agg(
        F.min(rank_first).alias("s"), F.count(F.lit(1)).alias("group_size")
    )
    return chosen.select("incident_key", *[F.col("s").getField(c).alias(c) for c in _SURVIVOR_FIELDS], "group_size")


def _marks(records: DataFrame, name: str) -> DataFrame:
    """One bit per record: each row has the bits of 4,096 consecutive ingest_orders (``stretch``).

    The table is sent to all tasks, so that no record is shuffled to learn its
    mark. Only above ``MOST_STRETCHES`` does Spark choose how to join it.
    """
    bit = F.expr("shiftleft(1L, cast(ingest_order & 63 AS int))")
    numbered = records.where(F.col("ingest_order").isNotNull())
    words = numbered.select(F.expr("shiftright(ingest_order, 6)").alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    slot = F.expr("cast(word & 63 AS int)").alias("slot")
    found = words.groupBy(F.expr("shiftright(word, 6)").alias("stretch")).agg(F.map_from_entries(F.collect_list(F.struct(slot, "bits"))).alias("found"))
    all_bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0).cast("long")))
    marks = store_table(found.select("stretch", all_bits.alias("bits")), name)
    return F.broadcast(marks) if marks.count() <= MOST_STRETCHES else marks


def with_mark(records: DataFrame, marks: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether the record is marked."""
    found = records.withColumn("stretch", F.expr("shiftright(ingest_order, 12)")).join(marks, "stretch", "left")
    word = "bits[cast(shiftright(ingest_order, 6) & 63 AS int)]"
    is_set = F.expr(f"coalesce(shiftright({word}, cast(ingest_order & 63 AS int)) & 1 = 1, ingest_order IS NULL)")
    return found.withColumn(name, is_set).drop("stretch", "bits")


def contested_records(validated: DataFrame) -> DataFrame:
    """Marks of the records that may share their incident with others.

    Only hashes and numbers are shuffled for it. Keys with equal hashes only
    mark more records than needed.
    """
    hashed = validated.select(F.xxhash64("incident_key").alias("hash"), "ingest_order")
    several = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    return _marks(hashed.join(several, "hash", "left_semi"), "contested_records")


def renamed_records(validated: DataFrame, canonical: DataFrame) -> DataFrame:
    """Marks of the records that may spell their company otherwise than its display name."""
    shown = canonical.select("company_key", F.col("company_name").alias("shown"))
    spellings = validated.select("company_key", "company_name").distinct().join(shown, "company_key", "left")
    spelling = F.xxhash64("company_key", "company_name").alias("hash")
    others = spellings.where(~F.col("company_name").eqNullSafe(F.col("shown"))).select(spelling).distinct()
    return _marks(validated.select(spelling, "ingest_order").join(others, "hash", "left_semi"), "renamed_records")


def incident_survivors(validated: DataFrame, canonical: DataFrame, contested: DataFrame | None = None) -> DataFrame:
    """One whole report per incident key with its company's display name.

    An incident's only report survives as it is; only the others are shuffled
    to be compared. Likewise only reports with another spelling than the
    display name are shuffled to get it. ``contested`` is the result of
    ``contested_records``.
    """
    known = with_mark(validated, contested_records(validated) if contested is None else contested, "contested")
    alone = known.where("NOT contested").withColumn("group_size", F.lit(1).cast("long"))
    chosen = survivor_choice(known.where("contested")).unionByName(alone.select("incident_key", *_SURVIVOR_FIELDS, "group_size"))
    spelled = with_mark(chosen, renamed_records(validated, canonical), "renamed")
    named = spelled.where("renamed").drop("company_name").join(canonical.select("company_key", "company_name"), "company_key")
    return named.select(*SURVIVOR_COLUMNS).unionByName(spelled.where("NOT renamed").select(*SURVIVOR_COLUMNS))


def survivor_orders(survivors: DataFrame) -> DataFrame:
    return survivors.select(
        "incident_key", F.col("ingest_order").alias("survivor_order"), "group_size"
    )


def with_outcome(validated: DataFrame, survivors: DataFrame) -> DataFrame:
    """Validated rows with their incident's survivor order and group size."""
    return validated.join(survivor_orders(survivors), "incident_key")


def incident_duplicates(
    validated: DataFrame, survivors: DataFrame, canonical: DataFrame, contested: DataFrame | None = None
) -> DataFrame:
    """Reports that lost to their incident's survivor.

    With ``contested``, the result of ``contested_records``, only reports that
    may have lost are shuffled.
    """
    if contested is not None:
        validated = with_mark(validated, contested, "contested").where("contested").drop("contested")
    # an incident with one report has no loser
    losers = with_outcome(validated, survivors.where(F.col("group_size") > 1)).where(F.col("ingest_order") != F.col("survivor_order"))
    named = losers.drop("company_name").join(canonical.select("company_key", "company_name"), "company_key")
    return named.select(
        "origin",
        "batch",
        "page",
        "pos",
        "ingest_order",
        "incident_key",
        "company_name",
        "event_id",
        "group_size",
        "survivor_order",
    )


def reused_event_ids(validated: DataFrame) -> DataFrame:
    """Source event ids that label at least two distinct incidents."""
    with_id = validated.where(F.col("event_id").isNotNull())
    counted = with_id.groupBy("event_id").agg(
        F.count_distinct("incident_key").alias("incidents"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("company_key").alias("companies"),
    )
    return counted.where(F.col("incidents") >= 2)


def cross_source_incidents(validated: DataFrame) -> DataFrame:
    """How incidents split between API-only, CSV-only and both."""
    per_key = validated.groupBy("incident_key").agg(
        F.count_if(F.col("origin") == "api").alias("api_rows"),
        F.count_if(F.col("origin") == "csv").alias("csv_rows"),
    )
    api = F.col("api_rows") > 0
    csv = F.col("csv_rows") > 0
    return per_key.agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(api & ~csv).alias("api_only"),
        F.count_if(csv & ~api).alias("csv_only"),
        F.count_if(api & csv).alias("both"),
        F.count_if(F.col("api_rows") >= 2).alias("repeated_in_api"),
    )


def batch_quality_report(raw: DataFrame, rejected: DataFrame, validated: DataFrame, survivors: DataFrame) -> DataFrame:
    """Per (origin, batch): records, rejects, duplicates, survivors and
    arrival span. Every raw record has exactly one of the three outcomes, so
    a valid record that is no survivor is a duplicate.

    ``raw`` needs one row per raw record with origin, batch and arrived_at;
    the materialised checked records serve without reading the sources
    again."""
    per_valid = validated.groupBy("origin", "batch").agg(F.count(F.lit(1)).alias("valid"))
    per_survivor = survivors.groupBy("origin", "batch").agg(F.count(F.lit(1)).alias("survivors"))
    per_reject = rejected.groupBy("origin", "batch").agg(F.count(F.lit(1)).alias("rejected"))
    per_raw = raw.groupBy("origin", "batch").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("arrived_at").alias("earliest_arrival"),
        F.max("arrived_at").alias("latest_arrival"),
    )
    joined = per_raw
    for counts in (per_reject, per_valid, per_survivor):
        joined = joined.join(counts, ["origin", "batch"], "left")
    return joined.select(
        "origin",
        "batch",
        "records",
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
        (F.coalesce("valid", F.lit(0)) - F.coalesce("survivors", F.lit(0))).alias("duplicates"),
        F.coalesce("survivors", F.lit(0)).alias("survivors"),
        "earliest_arrival",
        "latest_arrival",
    )
