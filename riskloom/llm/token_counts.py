"""Count every document's tokens without producing them.

Most pre-tokens of ordinary text are vocabulary entries that encode as one
token, which is proven once per vocabulary; these are only counted. The
merge loop runs for the rest.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import token_counts, tokenizer_path
from riskloom.session import load_table

TOKEN_LIMIT = 512


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of each document.

    A null text counts as empty and has no tokens.
    """
    path = vocabulary or tokenizer_path("byte_bpe_50k.json")

    @F.pandas_udf("long")
    def tokens(text: pd.Series) -> pd.Series:
        count = token_counts(path).count
        return pd.Series([count(x) for x in text], dtype="int64")

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, flagging those over 512 tokens."""
    return count_tokens(load_table(spark, tables_dir, "documents"))
