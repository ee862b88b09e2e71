"""Writers for scored events and company profiles, and their readers.

JSON Lines keeps arrays as arrays; CSV flattens top categories into one
'; '-joined field; Parquet stores timestamps as microsecond instants so
readers can filter on them. Every format writes and reads timestamps with
an explicit UTC offset and microseconds, so a round trip keeps the instant
whatever the session time zone. JSON and CSV files are gzip-compressed, since
the text is several times the size of the data. Writes replace earlier contents; an empty
table still leaves a readable dataset with its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.pipeline import RiskRun
from riskloom.schemas import (
    COMPANY_PROFILE,
    COMPANY_PROFILE_FLAT,
    PROFILE_COLUMNS,
    SCORED_COLUMNS,
    SCORED_EVENT,
)
from riskloom.session import new_work_dir

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_TEXT_OPTIONS = {"timeZone": "UTC", "timestampFormat": TIMESTAMP_FORMAT}
_CSV_OPTIONS = {
    **_TEXT_OPTIONS,
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMATS = ("json", "csv", "parquet")


def flatten_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with top_categories joined by '; ' for flat formats."""
    return profiles.select(
        *[F.concat_ws("; ", "top_categories").alias(c) if c == "top_categories" else F.col(c) for c in PROFILE_COLUMNS]
    )


def write_table(df: DataFrame, path: str, fmt: str, mode: str = "overwrite") -> None:
    """Write one table in one format, replacing (or refusing) earlier data."""
    writer = df.write.mode(mode)
    if fmt == "json":
        writer.options(**_TEXT_OPTIONS, compression="gzip").json(path)
    elif fmt == "csv":
        writer.options(**_CSV_OPTIONS, compression="gzip").csv(path)
    elif fmt == "parquet":
        spark = df.sparkSession
        key = "spark.sql.parquet.outputTimestampType"
        previous = spark.conf.get(key, None)
        spark.conf.set(key, "TIMESTAMP_MICROS")
        try:
            writer.option("compression", "zstd").parquet(path)
        finally:
            if previous is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_table(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    """Read a table written by ``write_table`` with its declared schema."""
    if fmt == "json":
        return spark.read.schema(schema).options(**_TEXT_OPTIONS).json(path)
    if fmt == "csv":
        return spark.read.schema(schema).options(**_CSV_OPTIONS).csv(path)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unknown format {fmt!r}")


def write_scored_and_profiles(scored: DataFrame, profiles: DataFrame, out_dir: str, fmt: str, mode: str = "overwrite") -> None:
    """Write both tables in one format into two folders of ``out_dir``."""
    flat = fmt == "csv"
    write_table(scored.select(*SCORED_COLUMNS), f"{out_dir}/scored_events", fmt, mode)
    write_table(flatten_profiles(profiles) if flat else profiles.select(*PROFILE_COLUMNS), f"{out_dir}/company_profiles", fmt, mode)


def read_profiles(spark: SparkSession, out_dir: str, fmt: str) -> DataFrame:
    schema = COMPANY_PROFILE_FLAT if fmt == "csv" else COMPANY_PROFILE
    return read_table(spark, f"{out_dir}/company_profiles", fmt, schema)


def read_scored(spark: SparkSession, out_dir: str, fmt: str) -> DataFrame:
    return read_table(spark, f"{out_dir}/scored_events", fmt, SCORED_EVENT)


def _export(spark: SparkSession, tables_dir: str, fmt: str, out_dir: str | None = None) -> str:
    run = RiskRun.from_tables(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, f"export_{fmt}")
    write_scored_and_profiles(run.scored, run.profiles, out_dir, fmt)
    return out_dir


def export_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write scored events and profiles as JSON Lines; profiles read back."""
    return read_profiles(spark, _export(spark, tables_dir, "json"), "json")


def export_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write scored events and profiles as CSV; profiles read back flat."""
    return read_profiles(spark, _export(spark, tables_dir, "csv"), "csv")


def export_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write scored events and profiles as Parquet; scored events read back."""
    return read_scored(spark, _export(spark, tables_dir, "parquet"), "parquet")
