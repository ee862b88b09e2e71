"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir), works on all that the stage
before it kept, and returns a DataFrame. ``run`` writes every stage's result
as Parquet in the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import language, near_copies, packing, quality
from riskloom.session import load_table, store_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the co-trained quality classifier accepts."""
    model = quality.fit_quality(docs, load_table(spark, tables_dir, "labels"))
    scored = quality.score_quality(docs.select(F.struct("*").alias("__row"), "text", "source", "lang", "n_chars"), model)
    return scored.where(F.col("quality_score") >= quality.THRESHOLD).select("__row.*")


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    model = language.fit_languages(docs)
    found = language.identify_languages(docs.select(F.struct("*").alias("__row"), "text"), model)
    return found.where("language_known").select("__row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.one_of_each_class(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_language),
    ("near_copies", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, tables_dir), name)
    return docs
