"""Streaming jobs: staged arrivals, a stop part way and a restart."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.plans.pipeline import RiskRun
from riskloom.schemas import FEED_PAGES_TABLE
from riskloom.session import new_work_dir
from riskloom.sources.csv_drops import csv_drop_records
from riskloom.sources.feed import FEED_RECORD_COLUMNS, feed_page_records
from riskloom.streaming import feed_stream, store_merge, watermark
from tests.conftest import data_dir


def _stage(table_path, order_col, target, chunks):
    """Split a table into arrival files in ``order_col`` order, oldest first."""
    table = pq.read_table(table_path).sort_by(order_col)
    os.makedirs(target, exist_ok=True)
    step = max(1, -(-table.num_rows // chunks))
    files = []
    for i in range(chunks):
        part = table.slice(i * step, step)
        path = os.path.join(target, f"part_{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return files


def _hide(files):
    """Hold files back in a sibling folder until they are due to arrive."""
    held = []
    for f in files:
        folder = os.path.dirname(f) + "_later"
        os.makedirs(folder, exist_ok=True)
        dst = os.path.join(folder, os.path.basename(f))
        os.rename(f, dst)
        held.append((dst, f))
    return held


def _reveal(held):
    for dst, f in held:
        os.rename(dst, f)


def _sorted_rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_feed_stream_restart_matches_batch(spark, tmp_path):
    src = str(tmp_path / "feed_src")
    files = _stage(os.path.join(data_dir("odd"), "feed_pages.parquet"), "fetched_at", src, 7)
    later = _hide(files[2:])
    work = new_work_dir(spark, "feed_stream_test")
    attempts = feed_stream.landed_stream(spark, src, FEED_PAGES_TABLE, max_files=1)
    query, loader = feed_stream.start_feed_ingest(attempts, f"{work}/store", f"{work}/ck")
    query.awaitTermination()
    _reveal(later)
    attempts = feed_stream.landed_stream(spark, src, FEED_PAGES_TABLE, max_files=2)
    query, loader = feed_stream.start_feed_ingest(attempts, f"{work}/store", f"{work}/ck")
    query.awaitTermination()
    got = loader.records(spark)
    want = feed_page_records(spark.read.parquet(os.path.join(data_dir("odd"), "feed_pages.parquet")))
    assert _sorted_rows(got, FEED_RECORD_COLUMNS) == _sorted_rows(want, FEED_RECORD_COLUMNS)


def test_feed_loader_replay_is_idempotent(spark, tmp_path):
    pages = spark.read.parquet(os.path.join(data_dir("sf0.001"), "feed_pages.parquet"))
    loader = feed_stream.FeedRecordLoader(str(tmp_path / "store"))
    first, second = pages.where("page = 1"), pages.where("page > 1")
    loader(first, 0)
    loader(second, 1)
    loader(second, 1)
    got = loader.records(spark)
    assert _sorted_rows(got, FEED_RECORD_COLUMNS) == _sorted_rows(feed_page_records(pages), FEED_RECORD_COLUMNS)


def test_store_merge_equals_survivors_and_replay_is_noop(spark):
    run = RiskRun.from_tables(spark, data_dir("odd"))
    store = store_merge.IncidentStore(spark, new_work_dir(spark, "store_test"), buckets=4)
    store_merge.merge_in_arrival_waves(store, run.validated, waves=3)
    first = _sorted_rows(store.current(), store_merge.STORE_COLUMNS)
    one_delivery = run.validated.where(F.col("origin") == "csv").limit(200)
    store.merge(one_delivery)
    assert _sorted_rows(store.current(), store_merge.STORE_COLUMNS) == first
    survivors = run.survivors.drop("company_name").join(
        run.validated.select("ingest_order", "company_name"), "ingest_order"
    )
    assert first == _sorted_rows(survivors, store_merge.STORE_COLUMNS)


def test_watermarked_counts_match_brute_force(spark):
    run = RiskRun.from_tables(spark, data_dir("sf0.001"))
    rows = run.validated.select("arrived_at", "published_at", "category").collect()
    arrivals = sorted({r.arrived_at for r in rows})
    previous = {t: (arrivals[i - 1] if i else None) for i, t in enumerate(arrivals)}
    want, late_count = Counter(), 0
    for r in rows:
        mark = previous[r.arrived_at] - timedelta(days=3) if previous[r.arrived_at] else None
        day = r.published_at.date()
        end = r.published_at.replace(hour=0, minute=0, second=0, microsecond=0) + timedelta(days=1)
        if mark is not None and end <= mark:
            late_count += 1
        else:
            want[(day, r.category)] += 1
    counts, late = watermark.daily_category_counts(run.validated)
    assert {(r.day, r.category): r.events for r in counts.collect()} == dict(want)
    assert late.count() == late_count


def test_first_page_that_fails_late_removes_later_pages(spark):
    """Made-up attempts: page 2 is read before the failed page 1."""
    loader = feed_stream.FeedRecordLoader(new_work_dir(spark, "late_failure"))
    body = '{"results": [{"event_id": "E1"}], "has_more": false}'
    attempts = [(2, 1, 2, 50, 1, None, 200, None, body), (1, 1, 1, 50, 1, None, 500, None, None)]
    seen = []
    for batch_id, attempt in enumerate(attempts):
        loader(spark.createDataFrame([attempt], FEED_PAGES_TABLE), batch_id)
        seen.append(loader.records(spark).count())
    assert seen == [1, 0]
