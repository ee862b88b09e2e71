"""What jobs set aside lies in the shared folder."""

from __future__ import annotations

from pathlib import Path

import pytest

from riskloom.operators.learning import category_from_description_job
from riskloom.plans import jobs
from riskloom.plans.pipeline import RiskRun
from riskloom.session import release_stored, shared_root
from riskloom.streaming.watermark import daily_category_counts_job


@pytest.fixture
def side_output(spark):
    def read(name):
        newest = max(Path(shared_root(spark)).glob(f"{name}-*"), key=lambda path: path.stat().st_mtime)
        return spark.read.parquet(str(newest))

    return read


def test_broken_exports(spark, small_tables, side_output):
    jobs.feed_export_records(spark, small_tables)
    want = sorted(map(str, jobs.broken_exports(spark, small_tables).collect()))
    assert want and sorted(map(str, side_output("broken_exports").collect())) == want


def test_late_events_and_counts_cover_all_valid_records(spark, small_tables, side_output):
    counted = sum(r.events for r in daily_category_counts_job(spark, small_tables).collect())
    late = side_output("late_events").count()
    assert late and counted + late == RiskRun.from_tables(spark, small_tables).validated.count()


def test_accuracy_outlives_intermediate_tables(spark, small_tables, side_output):
    category_from_description_job(spark, small_tables)
    release_stored(spark)
    found = side_output("category_model_accuracy").first()
    assert found.rows > 0 and 0 <= found.accuracy <= 1
