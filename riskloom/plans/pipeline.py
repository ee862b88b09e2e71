"""The scoring run as a bundle of lazy DataFrames.

``RiskRun`` wires sources to profiles: raw records -> checked records ->
valid records and rejects -> canonical names -> incident survivors and
duplicates -> scored events -> company profiles. Each property builds its
plan once.

Two tables are materialised as reliable checkpoints in the shared
checkpoint folder because several outputs read them: the checked records,
which hold every cleaned field, the reject code and the texts of rejects (valid records and
rejects are two filters of them, and without materialising Catalyst would
copy the cleaning expressions into each filter), and the incident
survivors, which scores, profiles, counts and reports all read. Checkpoint
files outlive the executors that wrote them and hold nothing in memory, so
a long-lived session running many jobs does not accumulate cached tables.
Runs at another reference time share them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import cleaning, resolution, scoring
from riskloom.settings import DEFAULT_POLICY, EXAMPLE_AS_OF, ScoringPolicy
from riskloom.session import store_table, load_table
from riskloom.sources.union import fallback_event_union, raw_event_union


class _Shared:
    """Materialised tables shared by runs over the same records."""

    def __init__(self, checked: DataFrame | None = None):
        self.checked = checked
        self.contested: DataFrame | None = None
        self.survivors: DataFrame | None = None


@dataclass
class RiskRun:
    """All tables of one scoring run over one set of raw records."""

    raw: DataFrame
    as_of: datetime = EXAMPLE_AS_OF
    policy: ScoringPolicy = field(default=DEFAULT_POLICY)
    used_exports: bool = False
    shared: _Shared = field(default_factory=_Shared)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, as_of: datetime = EXAMPLE_AS_OF, **kw) -> "RiskRun":
        """Run over landed API pages and CSV drops."""
        raw = raw_event_union(load_table(spark, tables_dir, "feed_pages"), load_table(spark, tables_dir, "csv_rows"))
        return cls(raw=raw, as_of=as_of, **kw)

    @classmethod
    def from_exports(cls, spark: SparkSession, tables_dir: str, as_of: datetime = EXAMPLE_AS_OF, **kw) -> "RiskRun":
        """Run for when the API is unreachable: export files stand in for pages."""
        raw = fallback_event_union(load_table(spark, tables_dir, "feed_exports"), load_table(spark, tables_dir, "csv_rows"))
        return cls(raw=raw, as_of=as_of, used_exports=True, **kw)

    def at(self, as_of: datetime) -> "RiskRun":
        """The same records scored at another reference time."""
        return RiskRun(raw=self.raw, as_of=as_of, policy=self.policy, used_exports=self.used_exports, shared=self.shared)

    @cached_property
    def checked(self) -> DataFrame:
        if self.shared.checked is None:
            self.shared.checked = store_table(cleaning.without_accepted_text(cleaning.checked_records(self.raw)))
        return self.shared.checked

    @cached_property
    def validated(self) -> DataFrame:
        return cleaning.validated_from_checked(self.checked)

    @cached_property
    def rejected(self) -> DataFrame:
        return cleaning.rejected_from_checked(self.checked)

    @cached_property
    def canonical(self) -> DataFrame:
        return resolution.canonical_company_names(self.validated)

    @cached_property
    def contested(self) -> DataFrame:
        if self.shared.contested is None:
            self.shared.contested = resolution.contested_records(self.validated)
        return self.shared.contested

    @cached_property
    def survivors(self) -> DataFrame:
        if self.shared.survivors is None:
            survivors = resolution.incident_survivors(self.validated, self.canonical, self.contested)
            self.shared.survivors = store_table(survivors)
        return self.shared.survivors

    @cached_property
    def duplicates(self) -> DataFrame:
        return resolution.incident_duplicates(self.validated, self.survivors, self.canonical, self.contested)

    @cached_property
    def scored(self) -> DataFrame:
        return scoring.scored_events(self.survivors, self.as_of, self.policy)

    @cached_property
    def levels(self) -> DataFrame:
        """Score and band of each company, for readers that need no more of its profile."""
        top = scoring.top_events(self.scored, self.policy)
        return scoring.company_risk_levels(scoring.company_risk_scores(top), self.policy)

    @cached_property
    def profiles(self) -> DataFrame:
        return scoring.company_profiles(self.scored, self.policy)

    @cached_property
    def summary(self) -> DataFrame:
        companies = self.survivors.select("company_name").distinct()
        return ingest_summary(self.checked, self.survivors, self.rejected, self.duplicates, companies)


def ingest_summary(
    raw: DataFrame, survivors: DataFrame, rejected: DataFrame, duplicates: DataFrame, companies: DataFrame
) -> DataFrame:
    """One row of run counts; valid records are counted after dedup.

    ``raw`` may be any table with one row per raw record, such as the
    materialised checked records, which avoids reading the sources again.

    The five inputs are tagged and counted in one aggregation, so each is
    scanned once and no join is needed.
    """
    parts = [
        (raw, "received_records"),
        (survivors, "valid_records"),
        (rejected, "rejected_records"),
        (duplicates, "duplicate_records"),
        (companies, "companies_processed"),
    ]
    tagged = None
    for df, name in parts:
        one = df.select(F.lit(name).alias("part"))
        tagged = one if tagged is None else tagged.unionByName(one)
    counts = tagged.agg(*[F.count_if(F.col("part") == name).alias(name) for _, name in parts])
    return counts.select(F.lit("completed").alias("status"), *[name for _, name in parts])
