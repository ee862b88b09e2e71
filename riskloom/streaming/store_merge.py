"""A persistent incident table that deliveries are merged into by key.

The store is split into hash buckets of incident_key. Merging a delivery
reads only the current version of the buckets it touches, keeps the better
report per key (more of event_id, country and source present, then lower
ingest_order) and writes those buckets as a new version; earlier versions
stay untouched, so a failed merge leaves the store as it was. The "better"
rule is a total order, so merging is associative and idempotent: replaying
a delivery changes nothing, and the final table does not depend on how
deliveries are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.resolution import completeness
from riskloom.plans.pipeline import RiskRun
from riskloom.session import new_work_dir, store_table

STORE_COLUMNS = (
    "incident_key",
    "origin",
    "batch",
    "page",
    "pos",
    "ingest_order",
    "event_id",
    "company_name",
    "company_key",
    "category",
    "severity",
    "confidence",
    "published_at",
    "country",
    "source",
    "description",
)
BUCKETS = 32


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("incident_key"), F.lit(buckets)).cast("int")


def best_per_key(rows: DataFrame) -> DataFrame:
    """The better report per incident key, whole rows kept."""
    others = [c for c in STORE_COLUMNS if c not in ("incident_key", "ingest_order")]
    ranked = F.struct(
        (3 - completeness("event_id", "country", "source")).alias("missing"),
        F.col("ingest_order"),
        *[F.col(c) for c in others],
    )
    best = rows.groupBy("incident_key").agg(F.min(ranked).alias("s"))
    return best.select("incident_key", *[F.col("s").getField(c).alias(c) for c in STORE_COLUMNS if c != "incident_key"])


class IncidentStore:
    """Versioned, bucketed incident table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root
        self.buckets = buckets
        self._version = 0

    def _stored(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.root)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def current(self, buckets: list[int] | None = None) -> DataFrame:
        """The newest version of every (or the given) bucket."""
        stored = self._stored()
        if stored is None:
            return self.spark.createDataFrame([], self._schema()).select(*STORE_COLUMNS)
        if buckets is not None:
            stored = stored.where(F.col("b").isin(buckets))
        newest = stored.groupBy("b").agg(F.max("v").alias("v"))
        return stored.join(F.broadcast(newest), ["b", "v"]).select(*STORE_COLUMNS)

    def _schema(self):
        from pyspark.sql import types as T

        types = {
            "page": T.IntegerType(),
            "pos": T.LongType(),
            "ingest_order": T.LongType(),
            "severity": T.IntegerType(),
            "confidence": T.DoubleType(),
            "published_at": T.TimestampType(),
        }
        return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in STORE_COLUMNS])

    def _next_version(self) -> int:
        stored = self._stored()
        latest = 0 if stored is None else (stored.agg(F.max("v")).first()[0] or 0)
        self._version = max(self._version, latest) + 1
        return self._version

    def merge(self, delivery: DataFrame) -> None:
        """Upsert one delivery's validated records."""
        rows = delivery.select(*STORE_COLUMNS).withColumn("b", _bucket(self.buckets))
        touched = [r["b"] for r in rows.select("b").distinct().collect()]
        if not touched:
            return
        version = self._next_version()
        existing = self.current(touched).withColumn("b", _bucket(self.buckets))
        merged = best_per_key(existing.unionByName(rows).drop("b")).withColumn("b", _bucket(self.buckets))
        merged.withColumn("v", F.lit(version)).write.mode("append").option("compression", "zstd").partitionBy("b", "v").parquet(self.root)


def deliveries(validated: DataFrame) -> DataFrame:
    """Each delivery (a pull or a CSV file) with its arrival time."""
    return validated.groupBy("origin", "batch").agg(F.min("arrived_at").alias("delivered_at"))


def merge_in_arrival_waves(store: IncidentStore, validated: DataFrame, waves: int = 4) -> None:
    """Merge deliveries in arrival order, grouped into ``waves`` merges.

    Merging a group of consecutive deliveries at once gives the same table
    as merging them one at a time, because the merge rule is associative.
    """
    # stored, so that its small size is known and the records needn't be shuffled to meet it
    arrivals = store_table(deliveries(validated).withColumn("t", F.unix_micros("delivered_at")), "deliveries")
    cuts = [i / waves for i in range(1, waves)]
    bounds = arrivals.agg(F.percentile_approx("t", cuts, 10_000).alias("b")).first()["b"] or []
    wave = F.lit(0)
    for bound in sorted(set(bounds)):
        wave = wave + (F.col("t") > F.lit(bound)).cast("int")
    tagged = validated.join(arrivals.select("origin", "batch", wave.alias("wave")), ["origin", "batch"])
    for w in range(len(set(bounds)) + 1):
        store.merge(tagged.where(F.col("wave") == w))


def incident_store_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every delivery of the tables into a fresh store; return it."""
    run = RiskRun.from_tables(spark, tables_dir)
    store = IncidentStore(spark, new_work_dir(spark, "incident_store"))
    merge_in_arrival_waves(store, run.validated)
    return store.current()
