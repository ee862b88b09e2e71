"""Exact copies against a plain dictionary of texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from riskloom.llm.exact_copies import document_exact_copies, mark_exact_copies
from riskloom.session import load_table


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)


def found(df):
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect())


def test_long_texts_that_part_late_empty_texts_and_many_copies(spark):
    long = "gleich und schön " * 5000
    texts = [None, "", "a", "a ", "a", "A", long, long + "x", long + "y", long, "\x00", "\x00\x00", "b" * 32, "b" * 33, "b" * 32]
    texts += ["copied line\n"] * 200 + [long[:40000] + "z" + long[40001:]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "1 AS row", "2 AS head", "3 AS copies")
    assert found(mark_exact_copies(docs)) == expected(rows)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "t"), (1, "t"), (None, "t"), (None, "u"), (1, "v")], "doc_id long, text string")
    rows = mark_exact_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in rows) == [(0, 0, 1), (0, 1, 3), (1, 1, 1), (1, 1, 3), (1, 1, 3)]
    assert sum(r.kept for r in rows) == 3


def test_empty_table(spark):
    assert mark_exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_document_tables(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        rows = [(r.doc_id, r.text) for r in load_table(spark, tables, "documents").collect()]
        assert found(document_exact_copies(spark, tables)) == expected(rows)
