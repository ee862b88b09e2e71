"""Category and country spellings that the alias lists don't know yet.

``alias_proposals`` finds them and proposes what each may mean;
``alias_update_impact`` shows which profiles would change if new category
aliases were adopted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import category_lookup_key, clean_optional_text, country_lookup_key, incident_key
from riskloom.operators import cleaning, resolution, scoring
from riskloom.schemas import VALIDATED_COLUMNS
from riskloom.session import store_table
from riskloom.settings import CATEGORY_ALIASES, COUNTRY_ALIASES, DEFAULT_POLICY, ScoringPolicy

IMPACT_COLUMNS = ("company_key", "company_name", "score_before", "level_before", "events_before", "score_after", "level_after", "events_after")
PROPOSAL_COLUMNS = ("field", "spelling", "records", "first_arrival", "nearest", "proposed", "similarity")


def recovered_events(checked: DataFrame, aliases: DataFrame) -> DataFrame:
    """Records that were rejected for their category alone and that ``aliases``
    (spelling, category) would make valid, as validated events.

    A spelling is looked up like the built-in ones. If several rows give one
    spelling, the least category counts; spellings known already change nothing.
    """
    known = aliases.select(category_lookup_key("spelling").alias("_key"), F.col("category").alias("_category"))
    meant = known.where("_key <> '' AND _category IS NOT NULL").groupBy("_key").agg(F.min("_category").alias("_category"))
    others = [F.col(f"c_{field}").isNotNull() for field in ("severity", "confidence", "published_at")]
    rejected = checked.where((F.col("reject_code") == "category") & others[0] & others[1] & others[2])
    # an inner join without a hint: Spark broadcasts the aliases only if they are small
    found = rejected.withColumn("_key", category_lookup_key("category")).join(meant, "_key")
    key = incident_key("c_company_key", "_category", "c_description")
    fixed = found.withColumns({"c_category": F.col("_category"), "incident_key": key, "reject_code": F.lit(None).cast("string")})
    return cleaning.validated_from_checked(fixed)


def _keyed_profiles(validated: DataFrame, as_of: datetime, policy: ScoringPolicy) -> DataFrame:
    canonical = store_table(resolution.canonical_company_names(validated), "affected_names")
    scored = scoring.scored_events(resolution.incident_survivors(validated, canonical), as_of, policy)
    profiles = scoring.company_profiles(scored, policy).select("company_name", "risk_score", "risk_level", "event_count")
    return profiles.join(canonical.select("company_key", "company_name"), "company_name")


def alias_update_impact(checked: DataFrame, aliases: DataFrame, as_of: datetime, policy: ScoringPolicy = DEFAULT_POLICY) -> DataFrame:
    """Companies whose score, band or event count changes with the aliases.

    Only companies with a recovered record can change, so both results are
    computed from these companies' records alone. A company that has no profile
    before has nulls there.
    """
    recovered = store_table(recovered_events(checked, aliases), "recovered_events")
    affected = recovered.select("company_key").distinct()
    before = store_table(cleaning.validated_from_checked(checked).join(affected, "company_key", "left_semi").select(*VALIDATED_COLUMNS), "affected_events")
    names = {"risk_score": "score", "risk_level": "level", "event_count": "events"}
    old = _keyed_profiles(before, as_of, policy).drop("company_name")
    new = _keyed_profiles(before.unionByName(recovered), as_of, policy)
    both = new.withColumnsRenamed({c: f"{n}_after" for c, n in names.items()}).join(
        old.withColumnsRenamed({c: f"{n}_before" for c, n in names.items()}), "company_key", "left"
    )
    changed = F.lit(False)
    for name in names.values():
        changed = changed | ~F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after"))
    return both.where(changed).select(*IMPACT_COLUMNS)


def _trigrams(key: Column) -> Column:
    """Distinct substrings of three characters, with two spaces before the key and one after."""
    padded = F.concat(F.lit("  "), key, F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, 3)))


def _unknown_spellings(raw: DataFrame, field: str, key: Column, listed: dict[str, str]) -> DataFrame:
    keyed = raw.where(clean_optional_text(field).isNotNull()).select(key.alias("spelling"), "arrived_at")
    unknown = keyed.where((F.col("spelling") != "") & ~F.col("spelling").isin(*listed))
    return unknown.groupBy(F.lit(field).alias("field"), "spelling").agg(
        F.count(F.lit(1)).alias("records"), F.min("arrived_at").alias("first_arrival")
    )


def alias_proposals(
    raw: DataFrame, categories: dict[str, str] = CATEGORY_ALIASES, countries: dict[str, str] = COUNTRY_ALIASES, least: float = 0.3
) -> DataFrame:
    """Unknown category and country keys with the listed key most like each.

    Likeness is the share of common three-character substrings. Candidates are
    found through the substrings they share, so no spelling is compared with
    the whole list. Below ``least`` a spelling gets no proposal.
    """
    unknown = _unknown_spellings(raw, "category", category_lookup_key("category"), categories)
    unknown = store_table(unknown.unionByName(_unknown_spellings(raw, "country", country_lookup_key("country"), countries)), "unknown_spellings")
    rows = [("category", *item) for item in categories.items()] + [("country", *item) for item in countries.items()]
    listed = raw.sparkSession.createDataFrame(rows, "field string, nearest string, proposed string").withColumn("grams", _trigrams(F.col("nearest")))

    grams = unknown.select("field", "spelling", _trigrams(F.col("spelling")).alias("grams"))
    of_spelling = grams.select("field", "spelling", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    of_listed = listed.select("field", "nearest", "proposed", F.size("grams").alias("m"), F.explode("grams").alias("gram"))
    shared = of_spelling.join(of_listed, ["field", "gram"]).groupBy("field", "spelling", "nearest", "proposed", "n", "m").count()
    alike = shared.withColumn("similarity", F.col("count") / (F.col("n") + F.col("m") - F.col("count"))).where(F.col("similarity") >= least)
    best = alike.groupBy("field", "spelling").agg(F.min_by(F.struct("nearest", "proposed", "similarity"), F.struct(-F.col("similarity"), "nearest")).alias("best"))
    return unknown.join(best, ["field", "spelling"], "left").select("field", "spelling", "records", "first_arrival", "best.*")
