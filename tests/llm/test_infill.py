"""Fill-in-the-middle texts against a row-by-row version and an exact round trip."""

from __future__ import annotations

import hashlib
import re

from riskloom.llm.infill import fill_in_middle, restore_text
from riskloom.session import load_table

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def rearranged(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs):
    rows = {r.doc_id: r.text for r in docs.collect()}
    found = restore_text(fill_in_middle(docs)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == rearranged(r.doc_id, rows[r.doc_id])
        assert r.restored == (rows[r.doc_id] or "")
    return {r.form for r in found}


def test_odd_texts(spark):
    texts = ["", None, " ", "\n\n", "one", " two  words ", "a<P>b", "< P> <S", "<P", "é ü x y　z 𝒳 𝒴", "\x0b\x1c a\x1cb\x85c", "w " * 300_000]
    docs = spark.createDataFrame([(i, texts[i % len(texts)]) for i in range(20 * len(texts))], "doc_id long, text string")
    assert check(docs.selectExpr("*", "'x' AS form", "1 AS n")) == {"plain", "psm", "spm"}


def test_document_tables(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        check(load_table(spark, tables, "documents"))


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert fill_in_middle(spark.createDataFrame([], schema)).collect() == []
    same = fill_in_middle(spark.createDataFrame([(None, "a b c")] * 2, schema)).collect()
    assert len(same) == 2 and same[0] == same[1]
