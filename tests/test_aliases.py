"""Alias proposals and the effect of new aliases, against full recomputation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from riskloom.functions.text import category_lookup_key
from riskloom.operators.aliases import alias_proposals, alias_update_impact
from riskloom.plans.pipeline import RiskRun
from riskloom.session import store_table
from riskloom.settings import CATEGORY_ALIASES, COUNTRY_ALIASES, EXAMPLE_AS_OF

EXTRA = {"supplychain": "supply_chain", "CYBER-ATTACK": "cybersecurity", "fin.": "financial", "weather": "leadership"}
SCHEMA = "spelling string, category string"


def _by_key(run):
    named = run.profiles.join(run.canonical.select("company_key", "company_name"), "company_name")
    return {r.company_key: (r.company_name, r.risk_score, r.risk_level, r.event_count) for r in named.collect()}


def test_impact_equals_two_full_runs(spark, small_tables):
    run = RiskRun.from_tables(spark, small_tables)
    raw = store_table(run.raw)
    found = alias_update_impact(run.checked, spark.createDataFrame(list(EXTRA.items()), SCHEMA), EXAMPLE_AS_OF).collect()
    # spell the categories out where the aliases apply, then run as usual
    key = category_lookup_key("category")
    spelled = reduce(lambda c, kv: F.when(key == kv[0].lower().replace("-", " "), kv[1]).otherwise(c), EXTRA.items(), F.col("category"))
    before, after = _by_key(run), _by_key(RiskRun(raw=raw.withColumn("category", spelled)))
    want = {k: (name, *before.get(k, (None,) * 4)[1:], *rest) for k, (name, *rest) in after.items() if before.get(k, (None,) * 4)[1:] != tuple(rest)}
    assert want and {r.company_key: tuple(r)[1:] for r in found} == want


def test_no_aliases_change_nothing(spark, odd_tables):
    run = RiskRun.from_tables(spark, odd_tables)
    known = spark.createDataFrame([("cyber", "financial"), (None, "financial"), ("weather", None)], SCHEMA)
    for aliases in (known.where("false"), known):
        assert alias_update_impact(run.checked, aliases, EXAMPLE_AS_OF).collect() == []


def _grams(key):
    padded = f"  {key} "
    return {padded[i : i + 3] for i in range(len(padded) - 2)}


def test_proposals_equal_a_comparison_with_the_whole_list(spark):
    values = ["supplychain", "fin.", "Weather", "cyber-secrity", "N/A", " ", None, "legal", "fraudd", "managment", "x"]
    countries = ["U.S.", "Untied States", "Germny", "none", "Atlantis", "INDIA", None, "Singapoor", ". .", "austria", "ustralia"]
    rows = [(c, n, i) for i, (c, n) in enumerate(zip(values, countries))] * 2
    raw = spark.createDataFrame(rows, "category string, country string, day int").withColumn("arrived_at", F.timestamp_seconds(F.col("day") * 86400))
    found = {(r.field, r.spelling): (r.records, r.nearest, r.proposed, r.similarity) for r in alias_proposals(raw).collect()}
    category_keys = ["supplychain", "fin.", "weather", "cyber secrity", "fraudd", "managment", "x"]
    country_keys = ["untiedstates", "germny", "atlantis", "singapoor", "austria", "ustralia"]
    assert set(found) == {("category", k) for k in category_keys} | {("country", k) for k in country_keys}
    for (field, spelling), (records, nearest, proposed, similarity) in found.items():
        listed = CATEGORY_ALIASES if field == "category" else COUNTRY_ALIASES
        likeness = {k: len(_grams(k) & _grams(spelling)) / len(_grams(k) | _grams(spelling)) for k in listed}
        best = min(listed, key=lambda k: (-likeness[k], k))
        want = (best, listed[best], likeness[best]) if likeness[best] >= 0.3 else (None, None, None)
        assert records == 2 and (nearest, proposed, similarity) == want
    assert found["category", "supplychain"][3] == 10 / 15 and found["category", "fin."][1:] == ("finance", "financial", 0.3)
