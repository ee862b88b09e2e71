"""Propose categories for records rejected as unrecognised, from their text.

A multinomial naive Bayes model over hashed word and word-pair counts of the
description is trained on valid records with Spark ML: training is one
distributed aggregation of term counts per category, and prediction is a
per-row projection, so both scale with the cluster. Hashing keeps the
model's size fixed (categories x features) whatever the vocabulary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import clean_optional_text
from riskloom.plans.pipeline import RiskRun
from riskloom.session import write_side_output

NUM_FEATURES = 1 << 18


def category_pipeline(num_features: int = NUM_FEATURES, smoothing: float = 1.0) -> Pipeline:
    """Text -> words and word pairs -> hashed counts -> naive Bayes."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc"),
            RegexTokenizer(inputCol="description", outputCol="words", pattern="[^\\p{L}\\p{N}]+", toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
            HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
            NaiveBayes(smoothing=smoothing, modelType="multinomial"),
        ]
    )


def split_rows(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (pos % 5 != 0) and evaluation rows (pos % 5 == 0) with a description."""
    described = validated.where(F.col("description").isNotNull()).select("pos", "description", "category")
    return described.where(F.col("pos") % 5 != 0), described.where(F.col("pos") % 5 == 0)


def train_category_model(validated: DataFrame) -> PipelineModel:
    train, _ = split_rows(validated)
    return category_pipeline().fit(train)


def _with_labels(model: PipelineModel, df: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(df)
    return IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)


def category_accuracy(model: PipelineModel, validated: DataFrame) -> DataFrame:
    """Share of evaluation rows whose predicted category is the true one."""
    _, evaluation = split_rows(validated)
    predicted = _with_labels(model, evaluation)
    return predicted.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted") == F.col("category")).cast("double")).alias("accuracy"),
    )


def propose_categories(model: PipelineModel, rejected: DataFrame) -> DataFrame:
    """origin, batch, page, pos and a proposed category for each record
    rejected for its category that has a description."""
    candidates = rejected.where(F.col("reject_code") == "category").select(
        "origin", "batch", "page", "pos", clean_optional_text("description").alias("description")
    )
    candidates = candidates.where(F.col("description").isNotNull()).withColumn("category", F.lit(None).cast("string"))
    scoring_model = PipelineModel(stages=model.stages[1:])
    scored = scoring_model.transform(candidates)
    labels = model.stages[0].labels
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)
    return named.select("origin", "batch", "page", "pos", "predicted")


def category_from_description(validated: DataFrame, rejected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Proposals for category rejects, and the model's evaluation accuracy."""
    model = train_category_model(validated)
    return propose_categories(model, rejected), category_accuracy(model, validated)


def category_from_description_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposals; the model's accuracy goes to the side output ``category_model_accuracy``."""
    run = RiskRun.from_tables(spark, tables_dir)
    proposals, accuracy = category_from_description(run.validated, run.rejected)
    write_side_output(accuracy, "category_model_accuracy")
    return proposals
