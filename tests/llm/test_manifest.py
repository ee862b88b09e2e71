"""The manifest against a tree that is built row by row."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.llm.manifest import build_manifest, path_digest, verify_rows
from riskloom.session import load_table

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The last digest, and for each node its siblings up to there."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for leaf in members[at]:
                    proofs[leaf] += [nodes[j] for j in run if j != at]
        members = [sum((members[at] for at in run), []) for run in runs]
        nodes = [digest(*(nodes[at] for at in run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r.doc_id):
        groups[row.source].append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf_of(r) for r in groups[s]]) for s in order}
    root, upper = climb([trees[s][0] for s in order])
    return {
        (r.source, r.doc_id): (leaf_of(r), trees[s][0], root, digest(*trees[s][1][i], *upper[k]))
        for k, s in enumerate(order)
        for i, r in enumerate(groups[s])
    }


def check(docs):
    want = expected(docs.collect())
    found = verify_rows(docs, build_manifest(docs)).withColumn("proof", path_digest()).collect()
    assert len(found) == len(want)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof) == want[r.source, r.doc_id]
        assert r.verified and r.folded_root == r.root


@pytest.mark.parametrize("n", [1, 3, 4, 243, 244, 800])
def test_sources_of_many_sizes(spark, n):
    ids = F.when(F.col("id") % 7 == 0, -F.col("id") * 5003).otherwise(F.col("id") * F.col("id") * 64 + 63)
    big = spark.range(n).select(ids.alias("doc_id"), F.lit("big").alias("source"), F.lit(None).cast("string").alias("lang"), F.lit(1).cast("long").alias("n_chars"), F.lit("ü\n").alias("text"))
    others = spark.createDataFrame([(1, None, "en", 2, None), (2, "", "en", 2, ""), (3, "é", None, None, "x"), (5, "z", None, None, "x")], SCHEMA)
    check(big.unionByName(others))


def test_more_sources_than_a_block_holds(spark):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 300).alias("source"), F.lit("en").alias("lang"), F.col("id").alias("n_chars"), F.lit("t").alias("text"))
    check(docs)


def test_document_tables(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        check(load_table(spark, tables, "documents"))


def test_changed_missing_and_conflicting_rows(spark):
    rows = [(i, "s", "en", 1, f"t{i}") for i in range(5)]
    docs = spark.createDataFrame([*rows, rows[0], (1, "s", "en", 1, "other"), (None, "s", "en", 1, "nameless")], SCHEMA)
    manifest = build_manifest(docs)
    received = [*rows, rows[0], (1, "s", "en", 1, "other"), (3, "s", "en", 1, "changed"), (9, "s", "en", 1, "new"), (3, "new", "en", 1, "t3"), (None, "s", "en", 1, "nameless")]
    found = verify_rows(spark.createDataFrame(received, SCHEMA).selectExpr("*", "1 AS block", "2 AS leaf"), manifest).collect()
    assert len(found) == len(received)
    state = defaultdict(list)
    for r in found:
        state[r.source, r.doc_id].append(r.verified)
    assert state["s", 0] == [True, True] and sorted(state["s", 1]) == [False, True] and sorted(state["s", 3]) == [False, True]
    assert state["s", 2] == [True] and state["s", 9] == state["new", 3] == state["s", None] == [False]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert verify_rows(empty, build_manifest(empty)).collect() == []
