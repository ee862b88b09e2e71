"""Records of the CSV drops.

Landed drops arrive as rows bound by header name; a file delivered twice
repeats its rows exactly and counts once. Raw CSV files on storage are read
with the same binding, keeping quoted line breaks and doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schemas import RECORD_FIELDS
from riskloom.sources.csv_files import read_csv_fields

CSV_RECORD_COLUMNS = ("file_name", "row_no", "landed_at") + RECORD_FIELDS


def csv_drop_records(csv_rows: DataFrame) -> DataFrame:
    """One row per distinct (file_name, row_no), values as stored.

    Repeated deliveries are exact copies (equal in every column), so a
    distinct over all columns keeps one row per (file_name, row_no); it is a
    hash aggregation that combines copies before the shuffle.
    """
    return csv_rows.select(*CSV_RECORD_COLUMNS).distinct()


def csv_drop_files(csv_rows: DataFrame) -> DataFrame:
    """Per file: its ``n`` distinct rows, the first and last row number, and
    whether rows arrived more than once. Only file names and row numbers are shuffled."""
    files = csv_rows.groupBy("file_name").agg(
        F.count_distinct("row_no").alias("n"),
        F.min("row_no").alias("first_row"),
        F.max("row_no").alias("last_row"),
        F.count(F.lit(1)).alias("delivered"),
    )
    return files.withColumn("repeated", F.col("delivered") > F.col("n")).drop("delivered")


def read_csv_drop_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV drop files (header line, every value text) into drop rows.

    row_no numbers the records of each file from 1 in file order, and landed_at
    is the file's modification time.
    """
    records = read_csv_fields(spark, path, RECORD_FIELDS)
    return records.select(F.col("file_path").alias("file_name"), F.col("record_no").cast("int").alias("row_no"), "landed_at", *RECORD_FIELDS)
