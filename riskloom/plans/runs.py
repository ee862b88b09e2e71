"""Published runs: snapshot folders plus a run history table.

A run writes every output under its own ``run_<run_id>`` folder (refusing to
touch an existing one) and appends its history row only after all writes
succeeded, so readers that take the newest completed run never see a
partial snapshot. A failed run records a ``failed`` row and re-raises. Starts
are kept in a table of their own, so the history has one row per run.

To avoid recomputing the pipeline for each output, the scored events are
written first and read back; profiles, statistics and the top list are
computed from that written table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import reports, scoring
from riskloom.plans.pipeline import RiskRun
from riskloom.plans.sinks import FORMATS, read_table, write_table, flatten_profiles
from riskloom.schemas import COMPANY_PROFILE, PROFILE_COLUMNS, RUN_HISTORY, SCORED_COLUMNS, SCORED_EVENT
from riskloom.session import load_table, new_work_dir, store_table
from riskloom.sources.exports import broken_exports


class NoSnapshotError(RuntimeError):
    """No completed run exists yet."""


def new_run_id(now: datetime | None = None) -> str:
    """Sortable UTC wall-clock id, yyyyMMddTHHmmssffffffZ."""
    return (now or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


@dataclass
class Snapshot:
    """Where a run's snapshot folders and history table live."""

    root: str

    @property
    def history_path(self) -> str:
        return f"{self.root}/runs"

    def run_dir(self, run_id: str) -> str:
        return f"{self.root}/run_{run_id}"

    @property
    def starts_path(self) -> str:
        return f"{self.root}/run_starts"

    def history(self, spark: SparkSession) -> DataFrame:
        """One row per run: its outcome, or its start while it has none."""
        rows = _read_runs(spark, self.history_path).unionByName(_read_runs(spark, self.starts_path))
        newest = F.max_by(F.struct(*RUN_HISTORY.fieldNames()), F.struct(F.col("finished_at").isNotNull(), "finished_at"))
        return rows.groupBy("run_id").agg(newest.alias("row")).select("row.*")

    def append_history(self, rows: DataFrame) -> None:
        _append_runs(rows, self.history_path)

    def append_start(self, row: DataFrame) -> None:
        """Note that a run has begun, apart from the history of outcomes."""
        _append_runs(row, self.starts_path)


def _read_runs(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(RUN_HISTORY).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], RUN_HISTORY)
        raise


def _append_runs(rows: DataFrame, path: str) -> None:
    rows.select(*RUN_HISTORY.fieldNames()).coalesce(1).write.mode("append").parquet(path)


def _history_row(spark, run_id, run_dir, started, finished, as_of, status, trigger, error=None) -> DataFrame:
    return spark.createDataFrame([(run_id, run_dir, started, finished, as_of, status, trigger, error)], RUN_HISTORY)


def publish_snapshot(
    run: RiskRun, snapshot: Snapshot, trigger: str = "manual", writer=write_table, also: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Write all outputs of ``run`` under a new run folder, then record it.

    The history shows the run as running from its start, so one that is
    killed can be found. Returns the final history row: run_id, run_dir,
    as_of, status. ``writer`` is the table writer (a test can pass one that
    fails); ``also`` names further tables that belong to the run.
    """
    spark = run.raw.sparkSession
    started = datetime.now(timezone.utc)
    run_id = new_run_id(started)
    run_dir = snapshot.run_dir(run_id)
    name = f"run_{run_id}"
    snapshot.append_start(_history_row(spark, run_id, name, started, None, run.as_of, "running", trigger))
    try:
        for table, rows in (also or {}).items():
            writer(rows, f"{run_dir}/{table}", "json", "errorifexists")
        scored_pq = f"{run_dir}/scored_events/parquet"
        writer(run.scored.select(*SCORED_COLUMNS), scored_pq, "parquet", "errorifexists")
        scored = read_table(spark, scored_pq, "parquet", SCORED_EVENT)
        profiles = scoring.company_profiles(scored, run.policy)
        profiles_pq = f"{run_dir}/company_profiles/parquet"
        writer(profiles.select(*PROFILE_COLUMNS), profiles_pq, "parquet", "errorifexists")
        profiles = read_table(spark, profiles_pq, "parquet", COMPANY_PROFILE)
        for fmt in FORMATS:
            if fmt == "parquet":
                continue
            writer(scored, f"{run_dir}/scored_events/{fmt}", fmt, "errorifexists")
            flat = flatten_profiles(profiles) if fmt == "csv" else profiles
            writer(flat, f"{run_dir}/company_profiles/{fmt}", fmt, "errorifexists")
        writer(run.rejected, f"{run_dir}/rejected_events", "parquet", "errorifexists")
        writer(run.duplicates, f"{run_dir}/incident_duplicates", "parquet", "errorifexists")
        writer(reports.score_statistics(profiles), f"{run_dir}/score_statistics", "json", "errorifexists")
        writer(reports.top_companies(profiles), f"{run_dir}/top_companies", "json", "errorifexists")
        summary = _written_summary(spark, run, run_dir, scored, profiles)
        writer(summary.coalesce(1), f"{run_dir}/ingest_summary", "json", "errorifexists")
    except Exception as err:
        snapshot.append_history(
            _history_row(spark, run_id, name, started, datetime.now(timezone.utc), run.as_of, "failed", trigger, str(err))
        )
        raise
    row = _history_row(spark, run_id, name, started, datetime.now(timezone.utc), run.as_of, "completed", trigger)
    snapshot.append_history(row)
    return row.select("run_id", "run_dir", "as_of", "status")


def _written_summary(spark, run: RiskRun, run_dir: str, scored: DataFrame, profiles: DataFrame) -> DataFrame:
    rejected = spark.read.parquet(f"{run_dir}/rejected_events")
    duplicates = spark.read.parquet(f"{run_dir}/incident_duplicates")
    from riskloom.plans.pipeline import ingest_summary

    summary = ingest_summary(run.checked, scored, rejected, duplicates, profiles)
    return summary.withColumn("raw_source", F.lit("exports" if run.used_exports else "api"))


def latest_snapshot(history: DataFrame) -> DataFrame:
    """The newest completed run; fails with NoSnapshotError when none exists."""
    completed = history.where(F.col("status") == "completed")
    latest = completed.orderBy(F.desc("run_id")).limit(1).select("run_id", "run_dir", "as_of", "finished_at")
    if latest.isEmpty():
        raise NoSnapshotError("no snapshot yet")
    return latest


@dataclass
class PublishedRun:
    """The stored tables of one run, for the functions in ``operators.reports``."""

    scored: DataFrame
    profiles: DataFrame


def latest_published_run(spark: SparkSession, snapshot: Snapshot) -> PublishedRun:
    """Open the newest completed run's tables; nothing is scored again."""
    row = latest_snapshot(snapshot.history(spark)).first()
    run_dir = f"{snapshot.root}/{row['run_dir']}"
    return PublishedRun(
        read_table(spark, f"{run_dir}/scored_events/parquet", "parquet", SCORED_EVENT),
        read_table(spark, f"{run_dir}/company_profiles/parquet", "parquet", COMPANY_PROFILE),
    )


def interrupted_runs(history: DataFrame) -> DataFrame:
    """Runs that started but never recorded an outcome."""
    return history.where((F.col("status") == "running") & F.col("finished_at").isNull())


def restart_interrupted_run(run: RiskRun, snapshot: Snapshot) -> DataFrame:
    """Publish a fresh complete run in place of interrupted ones.

    The interrupted run's folder is left as it is and, having no completed
    history row, is never chosen as latest. The new run scores at the
    interrupted run's reference time, so its outputs equal those of an
    uninterrupted run over the same input. Once it is published, all runs
    found interrupted are closed as failed. Call it only while no run is active.
    """
    spark = run.raw.sparkSession
    open_runs = store_table(interrupted_runs(snapshot.history(spark)), "interrupted_runs")
    stale = open_runs.orderBy(F.desc("run_id")).limit(1).collect()
    if stale:
        as_of = stale[0]["as_of"]
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=timezone.utc)
        run = run.at(as_of)
    row = publish_snapshot(run, snapshot, trigger="restart")
    if stale:
        closed = {"status": F.lit("failed"), "finished_at": F.current_timestamp(), "error": F.lit("interrupted")}
        snapshot.append_history(open_runs.withColumns(closed))
    replaced = stale[0]["run_id"] if stale else None
    return row.withColumn("replaces_run", F.lit(replaced).cast("string"))


def _snapshot_with_history(spark: SparkSession, tables_dir: str, name: str) -> Snapshot:
    """A fresh snapshot area whose history starts as the given runs table."""
    snap = Snapshot(new_work_dir(spark, name))
    snap.append_history(load_table(spark, tables_dir, "runs"))
    return snap


def publish_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = RiskRun.from_tables(spark, tables_dir)
    return publish_snapshot(run, _snapshot_with_history(spark, tables_dir, "publish_snapshot"))


def latest_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_snapshot(load_table(spark, tables_dir, "runs"))


def _run_and_summarise(spark: SparkSession, run: RiskRun, name: str, tables_dir: str) -> DataFrame:
    snap = Snapshot(new_work_dir(spark, name))
    row = publish_snapshot(run, snap).collect()[0]
    summary = spark.read.schema(
        "status string, received_records bigint, valid_records bigint, rejected_records bigint, "
        "duplicate_records bigint, companies_processed bigint, raw_source string"
    ).json(f"{snap.root}/{row['run_dir']}/ingest_summary")
    return summary


def risk_ingest_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run over API pages and CSV drops; returns the summary."""
    run = RiskRun.from_tables(spark, tables_dir)
    return _run_and_summarise(spark, run, "risk_ingest_run", tables_dir).drop("raw_source")


def fallback_ingest_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run with export files in place of the API.

    The published summary records ``raw_source = 'exports'`` and the run
    folder lists broken export files.
    """
    run = RiskRun.from_exports(spark, tables_dir)
    snap = Snapshot(new_work_dir(spark, "fallback_ingest_run"))
    broken = broken_exports(load_table(spark, tables_dir, "feed_exports"))
    row = publish_snapshot(run, snap, also={"broken_exports": broken}).collect()[0]
    run_dir = f"{snap.root}/{row['run_dir']}"
    summary = spark.read.schema(
        "status string, received_records bigint, valid_records bigint, rejected_records bigint, "
        "duplicate_records bigint, companies_processed bigint, raw_source string"
    ).json(f"{run_dir}/ingest_summary")
    return summary.drop("raw_source")


def latest_run_score_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a run, then explain every company's score from its stored tables."""
    snap = _snapshot_with_history(spark, tables_dir, "latest_run")
    publish_snapshot(RiskRun.from_tables(spark, tables_dir), snap)
    published = latest_published_run(spark, snap)
    return reports.score_breakdown(published.scored, published.profiles)


def ingest_run_restart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart the newest interrupted run of the given history."""
    run = RiskRun.from_tables(spark, tables_dir)
    return restart_interrupted_run(run, _snapshot_with_history(spark, tables_dir, "ingest_run_restart"))
