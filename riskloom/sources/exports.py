"""Records of the API's JSON export files.

An export file holds one JSON array of records. Files that do not parse
give no records and are listed on their own, so a broken export is visible
rather than silently missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.json_text import parse_json_text
from riskloom.schemas import RAW_RECORD, RECORD_FIELDS

EXPORT_RECORD_COLUMNS = ("export_id", "file_name", "pos") + RECORD_FIELDS


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Export files on storage, one row each, for the functions below.

    export_id is a hash of the file's path, exported_at its modification time.
    """
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64("_metadata.file_path").alias("export_id"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("content"),
    )


def parsed_exports(exports: DataFrame) -> DataFrame:
    """Each export file with its records array, null when it does not parse."""
    # One leading byte-order mark and surrounding white space are ignored.
    text = F.regexp_replace(F.col("content"), r"^\x{FEFF}", "")
    text = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    parsed = exports.select("export_id", "file_name", "exported_at", parse_json_text(text, T.ArrayType(RAW_RECORD)).alias("records"))
    return parsed.withColumn("records", F.when(F.forall("records", lambda r: r.isNotNull()), F.col("records")))


def feed_export_records(exports: DataFrame) -> DataFrame:
    """One row per element of every export file that parses as a JSON
    array: export_id, file_name, exported_at, pos and the nine fields."""
    exploded = parsed_exports(exports).select(
        "export_id", "file_name", "exported_at", F.posexplode("records").alias("pos", "r")
    )
    return exploded.select(
        "export_id",
        "file_name",
        "exported_at",
        F.col("pos").cast("int").alias("pos"),
        *[F.col("r").getField(f).alias(f) for f in RECORD_FIELDS],
    )


def broken_exports(exports: DataFrame) -> DataFrame:
    """export_id and file_name of export files that are not a JSON array."""
    return parsed_exports(exports).where(F.col("records").isNull()).select("export_id", "file_name")
