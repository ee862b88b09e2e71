"""Which records a run moves between tasks, and that repeated files still count once."""

import re
from datetime import datetime

from pyspark.sql import functions as F

from riskloom.operators.cleaning import checked_records, rejected_from_checked, validated_from_checked, without_accepted_text
from riskloom.operators.resolution import canonical_company_names, contested_records, renamed_records, with_mark
from riskloom.schemas import CSV_ROWS_TABLE, FEED_PAGES_TABLE
from riskloom.sources.csv_drops import csv_drop_files
from riskloom.sources.union import raw_event_union

LANDED = datetime(2026, 7, 1)


def _rows(spark):
    # made-up drops: a plain file, one delivered twice, one with gaps, one with both
    files = {"a": [1, 2, 3], "b": [1, 2, 1, 2], "c": [2, 5, 9], "d": [4, 1, 4, 1]}
    rows = [
        (name, n, LANDED, f"{name}{n}", "Acme Ltd", "fraud", "9" if n == 2 else "3", "0.5", "2026-07-01 10:00:00", None, "wire", f"Case {name} {n}")
        for name, numbers in files.items()
        for n in numbers
    ]
    return spark.createDataFrame(rows, CSV_ROWS_TABLE)


def test_rows_are_numbered_once_in_file_order(spark):
    raw = raw_event_union(spark.createDataFrame([], FEED_PAGES_TABLE), _rows(spark))
    found = [(r["batch"], r["pos"]) for r in raw.orderBy("ingest_order").collect()]
    assert found == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("c", 2), ("c", 5), ("c", 9), ("d", 1), ("d", 4)]
    assert [r["ingest_order"] for r in raw.orderBy("ingest_order").collect()] == list(range(1, 11))


def test_pages_and_files_are_numbered_before_records_are_read(spark):
    raw = raw_event_union(spark.createDataFrame([], FEED_PAGES_TABLE), _rows(spark))
    plan = raw._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"sum\(n\S*\) windowspec", plan)


def test_only_repeated_files_are_compared(spark):
    files = {r["file_name"]: (r["n"], r["repeated"]) for r in csv_drop_files(_rows(spark)).collect()}
    assert files == {"a": (3, False), "b": (2, True), "c": (3, False), "d": (2, True)}


def test_stored_records_keep_texts_of_rejects_only(spark):
    checked = checked_records(raw_event_union(spark.createDataFrame([], FEED_PAGES_TABLE), _rows(spark)))
    slim = without_accepted_text(checked)
    assert slim.where("reject_code IS NULL").agg(F.count("description"), F.count("published_at")).first() == (0, 0)
    for part in (validated_from_checked, rejected_from_checked):
        assert part(slim).count() > 0
        assert sorted(map(str, part(slim).collect())) == sorted(map(str, part(checked).collect()))


def test_only_reports_that_share_an_incident_are_compared(spark):
    # made-up reports: three of one incident on both sides of a 64-record word, two alone
    rows = [(1, "k"), (63, "alone"), (64, "k"), (127, "other"), (128, "k")]
    reports = spark.createDataFrame(rows, "ingest_order long, incident_key string")
    marked = with_mark(reports, contested_records(reports), "contested").where("contested")
    assert sorted(r["ingest_order"] for r in marked.collect()) == [1, 64, 128]


def test_marked_reports_are_found_without_a_shuffle(spark):
    # made-up reports, two of one incident at both ends of a stretch
    rows = [(0, "k"), (4095, "k"), (4096, "alone"), (9000, "other"), (None, "k")]
    reports = spark.createDataFrame(rows, "ingest_order long, incident_key string")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")  # as if the table of marks were large
    try:
        marked = with_mark(reports, contested_records(reports), "contested")
        assert {r["ingest_order"]: r["contested"] for r in marked.collect()} == {0: True, 4095: True, 4096: False, 9000: False, None: True}
        assert "Exchange hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)


def test_only_reports_with_another_spelling_are_renamed(spark):
    # made-up spellings of two companies
    rows = [(1, "acme", "Acme"), (2, "acme", "ACME"), (3, "acme", "Acme"), (4, "foo", "Foo")]
    reports = spark.createDataFrame(rows, "ingest_order long, company_key string, company_name string")
    marked = with_mark(reports, renamed_records(reports, canonical_company_names(reports)), "renamed").where("renamed")
    assert [r["ingest_order"] for r in marked.collect()] == [2]
