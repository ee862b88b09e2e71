"""Restated history against one run per reference time over the records known then."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.plans.pipeline import RiskRun
from riskloom.plans.restatement import restated_score_history
from riskloom.session import load_table, store_table


def test_restated_runs_equal_runs_over_the_records_known_then(spark, odd_tables):
    runs = load_table(spark, odd_tables, "runs")
    today = RiskRun.from_tables(spark, odd_tables)
    raw = store_table(today.raw)
    found = {}
    for r in restated_score_history(today.validated, runs).collect():
        found.setdefault(r.run_id, []).append((r.company_name, r.risk_score, r.risk_level, r.event_count))
    completed = sorted(runs.where("status = 'completed'").select("run_id", "as_of").distinct().collect())
    assert set(found) <= {r.run_id for r in completed}
    for run in (completed[9], completed[len(completed) // 2], completed[-1]):
        then = RiskRun(raw=raw.where(F.col("arrived_at") <= F.lit(run.as_of)), as_of=run.as_of)
        want = [(r.company_name, r.risk_score, r.risk_level, r.event_count) for r in then.profiles.collect()]
        assert want and sorted(found[run.run_id]) == sorted(want)


def test_no_completed_run(spark, odd_tables):
    runs = load_table(spark, odd_tables, "runs").where("status <> 'completed'")
    validated = RiskRun.from_tables(spark, odd_tables).validated
    assert restated_score_history(validated, runs).collect() == []
