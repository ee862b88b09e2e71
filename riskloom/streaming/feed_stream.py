"""Continuous ingest of API page-fetch attempts into feed records.

Whether a page loads depends on other attempts of its pull (earlier pages,
lower-numbered attempts), which may arrive in later batches. Each batch
therefore lands its attempts under its own batch id, then recomputes the
records of every pull bucket it touched from all attempts landed so far and
replaces those buckets of the record table. Both writes are overwrites keyed
by batch id and bucket, so a batch replayed after a failure rewrites the
same data: no record is lost or emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schemas import FEED_PAGES_TABLE
from riskloom.session import new_work_dir
from riskloom.sources.feed import FEED_RECORD_COLUMNS, feed_page_records
from riskloom.streaming.csv_stream import landed_stream, table_stream

BUCKETS = 16


def pull_bucket(buckets: int = BUCKETS):
    return F.pmod(F.xxhash64("pull_id"), F.lit(buckets)).cast("int")


class FeedRecordLoader:
    """foreachBatch handler maintaining the feed record table."""

    def __init__(self, store: str, buckets: int = BUCKETS):
        self.store = store
        self.buckets = buckets

    @property
    def attempts_path(self) -> str:
        return f"{self.store}/attempts"

    @property
    def records_path(self) -> str:
        return f"{self.store}/records"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = batch.select(*FEED_PAGES_TABLE.fieldNames()).withColumn("bucket", pull_bucket(self.buckets))
        landed.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.attempts_path}/batch_id={batch_id}")
        touched = [r["bucket"] for r in landed.select("bucket").distinct().collect()]
        if not touched:
            return
        attempts = (
            spark.read.option("basePath", self.attempts_path)
            .parquet(self.attempts_path)
            .where(F.col("bucket").isin(touched))
        )
        # An attempt landed twice (a re-delivered file) counts once.
        unique = attempts.select(*FEED_PAGES_TABLE.fieldNames()).dropDuplicates(["fetch_id"])
        records = feed_page_records(unique).withColumn(
            "bucket", pull_bucket(self.buckets)
        )
        # Only partitions present in the output are replaced. A page that fails late
        # can leave a bucket without records, so each touched one gets a row without a pull.
        marks = spark.createDataFrame([(bucket,) for bucket in touched], "bucket int")
        (
            records.unionByName(marks, allowMissingColumns=True)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(self.records_path)
        )

    def records(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.records_path).where(F.col("pull_id").isNotNull()).select(*FEED_RECORD_COLUMNS)


def start_feed_ingest(attempts: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    loader = FeedRecordLoader(store)
    writer = attempts.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), loader


def stream_feed_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the feed_pages table as a stream and return the record table."""
    work = new_work_dir(spark, "stream_feed_ingest")
    attempts = table_stream(spark, tables_dir, "feed_pages", FEED_PAGES_TABLE)
    query, loader = start_feed_ingest(attempts, f"{work}/store", f"{work}/checkpoint")
    query.awaitTermination()
    return loader.records(spark)
