"""Raw records: every source's records in one table with one identity.

A raw record is identified by (origin, batch, page, pos) and carries
``ingest_order``, its 1-based position in first-seen order: API (or
export) records first, by pull, page and position, then CSV records, by
file name and row number.

Records are never sorted to get that number. A page's records are
consecutive in the order, so each record's number is the count of records
on earlier pages plus its position; likewise a CSV row's number is the count
of API records, plus the rows of earlier files, plus its rank in its file.
Only the page table (one row per loaded page) and the file table (one row
per file) are ordered, with a distributed prefix sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.schemas import RAW_UNION_COLUMNS, RECORD_FIELDS
from riskloom.session import store_table
from riskloom.sources.csv_drops import CSV_RECORD_COLUMNS, csv_drop_files
from riskloom.sources.exports import parsed_exports
from riskloom.sources.feed import feed_records_of, loaded_pages
from riskloom.sources.ordering import with_prefix_sum


def _numbered_pages(feed_pages: DataFrame) -> DataFrame:
    """Loaded pages with ``page_offset``, the count of records on earlier pages.

    The table is slim and stored, so Spark knows its size when it plans the
    join with the pages' bodies.
    """
    return store_table(with_prefix_sum(loaded_pages(feed_pages), ["pull_id", "page"], "n_results", "page_offset"), "numbered_pages")


def _api_rows(feed_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """API records numbered from 1 in (pull_id, page, pos) order."""
    records = feed_records_of(feed_pages, pages.select("fetch_id", "pull_id", "page", "fetched_at", "page_offset"))
    return records.select(
        F.lit("api").alias("origin"),
        F.col("pull_id").cast("string").alias("batch"),
        F.col("page").cast("int").alias("page"),
        F.col("pos").cast("long").alias("pos"),
        (F.col("page_offset") + F.col("pos") + 1).alias("ingest_order"),
        F.col("fetched_at").alias("arrived_at"),
        *RECORD_FIELDS,
    )


def _export_rows(feed_exports: DataFrame) -> DataFrame:
    """Export records numbered from 1 in (file_name, pos) order."""
    files = parsed_exports(feed_exports).where(F.col("records").isNotNull())
    sized = files.withColumn("n", F.size("records").cast("long"))
    numbered = with_prefix_sum(sized, ["file_name"], "n", "file_offset")
    exploded = numbered.select(
        "file_name", "exported_at", "file_offset", F.posexplode("records").alias("pos", "r")
    )
    return exploded.select(
        F.lit("export").alias("origin"),
        F.col("file_name").alias("batch"),
        F.lit(0).alias("page"),
        F.col("pos").cast("long").alias("pos"),
        (F.col("file_offset") + F.col("pos") + 1).alias("ingest_order"),
        F.col("exported_at").alias("arrived_at"),
        *[F.col("r").getField(f).alias(f) for f in RECORD_FIELDS],
    )


def _csv_rows(csv_rows: DataFrame, before: F.Column) -> DataFrame:
    """CSV drop records numbered after ``before`` records, by (file_name, row_no).

    A file whose row numbers are contiguous ranks a row by its number; only
    files with gaps rank their rows with a per-file window. Likewise only the
    rows of files that were delivered again are compared with each other, so
    the rows of all other files are never shuffled.
    """
    files = with_prefix_sum(csv_drop_files(csv_rows), ["file_name"], "n", "file_offset").withColumn(
        "contiguous", F.col("last_row") - F.col("first_row") + 1 == F.col("n")
    )
    placed = store_table(files.select("file_name", "file_offset", "first_row", "contiguous", "repeated"), "numbered_files")

    def rows_of(chosen: str) -> DataFrame:
        return csv_rows.select(*CSV_RECORD_COLUMNS).join(placed.where(chosen), "file_name")

    by_number = (F.col("row_no") - F.col("first_row") + 1).cast("long")
    by_window = F.row_number().over(Window.partitionBy("file_name").orderBy("row_no")).cast("long")
    once = rows_of("contiguous AND NOT repeated").withColumn("rank", by_number)
    again = rows_of("contiguous AND repeated").distinct().withColumn("rank", by_number)
    gappy = rows_of("NOT contiguous").distinct().withColumn("rank", by_window)
    ranked = once.unionByName(again).unionByName(gappy)
    return ranked.select(
        F.lit("csv").alias("origin"),
        F.col("file_name").alias("batch"),
        F.lit(0).alias("page"),
        F.col("row_no").cast("long").alias("pos"),
        (before + F.col("file_offset") + F.col("rank")).alias("ingest_order"),
        F.col("landed_at").alias("arrived_at"),
        *RECORD_FIELDS,
    )


def raw_event_union(feed_pages: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """API page records followed by CSV drop records, numbered in order."""
    pages = _numbered_pages(feed_pages)
    api = _api_rows(feed_pages, pages)
    api_total = F.coalesce(pages.agg(F.sum("n_results")).scalar(), F.lit(0)).cast("long")
    return api.unionByName(_csv_rows(csv_rows, api_total)).select(*RAW_UNION_COLUMNS)


def fallback_event_union(feed_exports: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Export file records in place of API pages, then CSV drop records."""
    exports = _export_rows(feed_exports)
    export_total = F.coalesce(
        parsed_exports(feed_exports).where(F.col("records").isNotNull()).agg(F.sum(F.size("records"))).scalar(), F.lit(0)
    ).cast("long")
    return exports.unionByName(_csv_rows(csv_rows, export_total)).select(*RAW_UNION_COLUMNS)
