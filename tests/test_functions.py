"""Column rules on small hand-written values, odd ones included."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from riskloom.functions import text, typed


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_company_name(spark):
    got = _apply(spark, text.clean_company_name, ["  Acme  Ltd.,", ", ,", None, "Foo \tBar", "", "Acme ,"])
    assert got == ["Acme Ltd.", None, None, "Foo Bar", None, "Acme"]


def test_clean_company_name_is_idempotent(spark):
    values = ["  Acme  Ltd.,", ", Foo ,, ", "x y", "a,b"]
    once = _apply(spark, text.clean_company_name, values)
    twice = _apply(spark, text.clean_company_name, once)
    assert once == twice


def test_company_match_key(spark):
    names = ["Foo Pvt. Ltd.", "Foo Co Ltd", "Costco", "Foo Corporation", "foo co", "ACME inc.", "Ltd", "青岚物流", "Acme Limited"]
    got = _apply(spark, lambda c: text.company_match_key(text.clean_company_name(c)), names)
    assert got == ["foo", "foo co", "costco", "foo corporation", "foo", "acme", "ltd", "青岚物流", "acme"]


def test_company_key_ignores_case_spacing_and_comma(spark):
    variants = ["Acme Freight", "  ACME   freight,", "acme freight Ltd."]
    keys = set(_apply(spark, lambda c: text.company_match_key(text.clean_company_name(c)), variants))
    assert keys == {"acme freight"}


def test_standardize_category(spark):
    raw = ["CYBER_SECURITY", "supply  chain", "FRAUD", "Leadership-Change", "supplychain", "cyber attack", None, "", " legal "]
    got = _apply(spark, text.standardize_category, raw)
    assert got == ["cybersecurity", "supply_chain", "fraud_reputation", "leadership", None, None, None, None, "legal_regulatory"]


def test_standardize_country(spark):
    raw = ["U.S.A.", "N/A", "guinea-bissau", "côte d'ivoire", "NEW ZEALAND", " India ", "none", "", None, "uae"]
    got = _apply(spark, text.standardize_country, raw)
    assert got == [
        "United States", None, "Guinea-Bissau", "Côte D'Ivoire", "New Zealand", "India", None, None, None,
        "United Arab Emirates",
    ]


def test_clean_optional_text(spark):
    got = _apply(spark, text.clean_optional_text, ["  a   b ", "NULL", "None", "n/A", "", None, "Keep Case"])
    assert got == ["a b", None, None, None, None, None, "Keep Case"]


def test_coerce_severity(spark):
    raw = ["4", " 4", "+4", "04", "4.0", "4.5", "high", "true", "", "0", "7", None, "-1", "5"]
    got = _apply(spark, typed.coerce_severity, raw)
    assert got == [4, 4, 4, 4, None, None, None, None, None, None, None, None, None, 5]


def test_coerce_confidence(spark):
    raw = ["0", "1", ".5", "5e-1", "8.5e-1", "0.85", "NaN", "inf", "0.5d", "1.4", "-0.2", "1.01", "", None, "-0", "0x1p-1"]
    got = _apply(spark, typed.coerce_confidence, raw)
    assert got == [0.0, 1.0, 0.5, 0.5, 0.85, 0.85, None, None, None, None, None, None, None, None, 0.0, None]


def test_parse_published_at(spark):
    raw = [
        "2026-07-20T10:30:00Z",
        "2026-07-20 10:30:00",
        "2026/07/20 10:30",
        "20-07-2026",
        "July 3, 2026",
        "03 Jul 2026",
        "  9-3-2025 ",
        "JULY   3, 2026",
        "2026-07-20",
        "31-02-2026",
        "07/20/2026",
        "2026-07-20T10:30:00+02:00",
        "2026-07-20T10:30:00.5Z",
        "Mar 9, 2025",
        "not-a-date",
        None,
    ]
    got = _apply(spark, typed.parse_published_at, raw)
    want = [
        datetime(2026, 7, 20, 10, 30),
        datetime(2026, 7, 20, 10, 30),
        datetime(2026, 7, 20, 10, 30),
        datetime(2026, 7, 20),
        datetime(2026, 7, 3),
        datetime(2026, 7, 3),
        datetime(2025, 3, 9),
        datetime(2026, 7, 3),
    ] + [None] * 8
    assert got == want


def test_timestamps_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2026-07-20T19:45:00Z",)], "v string")
        row = df.select(F.unix_micros(typed.parse_published_at("v")).alias("t"), typed.utc_date(typed.parse_published_at("v")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.t == int(datetime(2026, 7, 20, 19, 45, tzinfo=timezone.utc).timestamp()) * 1_000_000
    assert str(row.d) == "2026-07-20"


def test_incident_key(spark):
    df = spark.createDataFrame(
        [("acme", "fraud_reputation", "  A-B  was   Reported. "), ("acme", "fraud_reputation", "a - b"), ("acme", "fraud_reputation", None)],
        "k string, c string, d string",
    )
    got = [r[0] for r in df.select(text.incident_key("k", "c", text.clean_optional_text("d"))).collect()]
    assert got == ["acme|fraud_reputation|ab was reported", "acme|fraud_reputation|a  b", "acme|fraud_reputation|"]


@pytest.mark.parametrize("value", ["Guinea-bissau", "o'NEIL", "1st avenue", "élan vital"])
def test_title_case_matches_python_rule(spark, value):
    from tests.brute_force import title

    assert _apply(spark, text.title_case, [value]) == [title(value)]


@pytest.mark.parametrize("value", ["a b", "a  b", "a\tb", "a  b", " a\x1fb \n", "　", "a \n b c", ""])
def test_squish_leaves_single_spaces_only(spark, value):
    row = spark.range(1).select(text.squish(F.lit(value)).alias("v")).first()
    assert row["v"] == " ".join(value.split())


def test_text_that_starts_like_a_null_token_is_kept(spark):
    values = ["None", "n/a", "none of these", "Nulls", "N/A."]
    row = spark.range(1).select(*[text.null_unless_text(F.lit(v)).alias(str(i)) for i, v in enumerate(values)]).first()
    assert list(row) == [None, None, *values[2:]]
