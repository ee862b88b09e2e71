"""Linkage and estimates against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.operators import graph, learning, sketches
from riskloom.plans.pipeline import RiskRun
from tests.conftest import data_dir


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(members) for members in groups.values() for n in members}


def _one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = sorted((a, b), key=len)
    return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def test_connected_components_random_graphs(spark):
    rng = random.Random(7)
    for n_nodes, n_edges in [(30, 20), (60, 80), (40, 5)]:
        nodes = [f"n{i:03d}" for i in range(n_nodes)]
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(n_edges)]
        # A long chain checks that rounds shrink the diameter.
        edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(0, 20)]
        df = spark.createDataFrame(edges, "src string, dst string")
        got = {r.node: r.component for r in graph.connected_components(df).collect()}
        touched = {x for e in edges for x in e if e[0] != e[1]}
        want = _union_find(sorted(touched), [e for e in edges if e[0] != e[1]])
        assert got == want


def test_fuzzy_clusters_on_made_up_keys(spark):
    keys = [
        "korvane freight", "korvane freigth", "korvane freighte", "korvane freighted", "korvan freight",
        "acme ltd", "acme", "abcdefgh", "abcdefgx", "abcdefxx", "zzzzzzzz", "青岚物流有限公司集团", "青岚物流有限公司集",
    ]
    df = spark.createDataFrame([(k,) for k in keys], "company_key string")
    got = {r.company_key: (r.cluster_key, r.cluster_size) for r in graph.fuzzy_company_clusters(df).collect()}
    eligible = [k for k in keys if len(k) >= 8]
    comp = _union_find(keys, [(a, b) for a in eligible for b in eligible if a < b and _one_edit(a, b)])
    sizes = Counter(comp.values())
    assert got == {k: (comp[k], sizes[comp[k]]) for k in keys}


def test_incident_link_components_match_union_find(spark):
    run = RiskRun.from_tables(spark, data_dir("odd"))
    rows = run.validated.select("origin", "batch", "page", "pos", "ingest_order", "incident_key", "event_id").collect()
    nodes = [("k", r.incident_key) for r in rows] + [("e", r.event_id) for r in rows if r.event_id is not None]
    comp = _union_find(sorted(set(nodes)), [(("k", r.incident_key), ("e", r.event_id)) for r in rows if r.event_id is not None])
    members = defaultdict(list)
    for r in rows:
        members[comp[("k", r.incident_key)]].append(r)
    want = {}
    for group in members.values():
        family = min(r.ingest_order for r in group)
        incidents = len({r.incident_key for r in group})
        for r in group:
            want[(r.origin, r.batch, r.page, r.pos)] = (family, len(group), incidents)
    got = {
        (r.origin, r.batch, r.page, r.pos): (r.family, r.family_size, r.family_incidents)
        for r in graph.incident_link_components(run.validated).collect()
    }
    assert got == want


@pytest.fixture(scope="module")
def run(spark):
    return RiskRun.from_tables(spark, data_dir("sf0.001"))


def test_approx_distinct_companies(run):
    row = sketches.approx_distinct_companies(run.validated).first()
    exact = run.validated.select("company_key").distinct().count()
    assert abs(row.companies - exact) <= 0.02 * exact
    assert row.records == run.validated.count()


def test_approx_quantiles_rank_bounds(run):
    scores = sorted(r.risk_score for r in run.profiles.collect())
    n = len(scores)
    for row in sketches.approx_score_quantiles(run.profiles).collect():
        below = sum(s < row.value for s in scores)
        at_most = sum(s <= row.value for s in scores)
        assert below <= (row.q + 0.01) * n and at_most >= (row.q - 0.01) * n


def test_heavy_hitters(run):
    counts = Counter(r.company_name for r in run.survivors.select("company_name").collect())
    n = sum(counts.values())
    got = {r.company_name: r.est_events for r in sketches.heavy_hitters(run.survivors).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def test_category_model_is_accurate(spark):
    run = RiskRun.from_tables(spark, data_dir("sf0.01"))
    proposals, accuracy = learning.category_from_description(run.validated, run.rejected)
    assert accuracy.first().accuracy >= 0.9
    expected = run.rejected.where(F.col("reject_code") == "category").where(
        F.col("description").isNotNull() & (F.trim("description") != "")
    )
    got = proposals.collect()
    assert {r.predicted for r in got} <= {
        "cybersecurity", "legal_regulatory", "financial", "supply_chain", "leadership", "fraud_reputation"
    }
    assert len(got) <= expected.count()
