"""Document quality by co-training a text view and a metadata view.

Two logistic classifiers see different evidence: one the text itself, the
other only what is stored about the document (source, language, length).
Over several rounds each labels the unlabelled documents it is surest of for
the other to learn from. On labelled documents kept aside, each view's
output is calibrated and their weights in the final score are set.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.words import word_hashes
from riskloom.session import load_table

#: Training draws about this many labelled and as many unlabelled documents.
TRAINING_DOCS = 8_000
ROUNDS = 3
#: A view passes on a label only from this confidence on.
CONFIDENT = 0.97
#: Documents below this score are rejected.
THRESHOLD = 0.3
BINS = 12
_SLOTS = 64  # hashed values of each text-valued metadata column
_CLASSES = np.zeros(256, np.int64)
for _i, _members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:'", "!?"), 1):
    _CLASSES[[ord(_c) for _c in _members]] = _i
_CLASSES[128:] = 8


def text_features(text: str) -> list[float]:
    """Shares of character classes and measures of word repetition."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(9)
    for at in range(0, len(data), 1 << 20):
        counts += np.bincount(_CLASSES[data[at : at + (1 << 20)]], minlength=9)
    words = word_hashes(text)
    n = max(len(words), 1)
    repeats = float((words[1:] == words[:-1]).sum()) / n
    distinct = len(np.unique(words)) / n**0.8
    return [*(counts / max(len(data), 1)), repeats, distinct, len(data) / n, np.log1p(counts[4])]


def _bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One-hot bins of every column, as one row of 0 and 1 per document."""
    out = np.zeros((len(values), edges.shape[0] * (BINS + 1)))
    for column, own in enumerate(edges):
        at = np.searchsorted(own, values[:, column], "right")
        out[np.arange(len(values)), column * (BINS + 1) + at] = 1
    return out


def _edges(values: np.ndarray) -> np.ndarray:
    return np.quantile(values, np.linspace(0, 1, BINS + 2)[1:-1], axis=0).T


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression, the intercept last."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass
class QualityModel:
    """Both views' weights and how their calibrated outputs are combined."""

    text_edges: np.ndarray
    length_edges: np.ndarray
    text_weights: np.ndarray
    page_weights: np.ndarray
    combined: np.ndarray

    @staticmethod
    def page_matrix(pages: pd.DataFrame, length_edges: np.ndarray) -> np.ndarray:
        length = pages["n_chars"].fillna(-1).to_numpy(float)[:, None]
        out = [_bins(length, length_edges)]
        for name in ("source", "lang"):
            slots = np.zeros((len(pages), _SLOTS))
            at = [zlib.crc32(str(v).encode()) % _SLOTS if isinstance(v, str) else 0 for v in pages[name]]
            slots[np.arange(len(pages)), at] = 1
            out.append(slots)
        return np.hstack(out)

    def score(self, texts: np.ndarray, pages: pd.DataFrame) -> np.ndarray:
        """Probability of good quality."""
        by_text = _logit(_bins(texts, self.text_edges), self.text_weights)
        by_page = _logit(self.page_matrix(pages, self.length_edges), self.page_weights)
        return _sigmoid(_logit(np.column_stack([by_text, by_page]), self.combined))


def co_train(rows: pd.DataFrame, rounds: int = ROUNDS) -> QualityModel | None:
    """Fit both views on ``rows`` (features, source, lang, n_chars, quality).

    ``quality`` is 1, 0 or missing for unlabelled rows. Returns None unless
    both labels occur.
    """
    labels = rows["quality"].to_numpy(float)
    if not ((labels == 0).any() and (labels == 1).any()):
        return None
    values = np.array(rows["features"].tolist(), float)
    length = rows["n_chars"].fillna(-1).to_numpy(float)[:, None]
    text_edges, length_edges = _edges(values), _edges(length)
    views = [_bins(values, text_edges), QualityModel.page_matrix(rows, length_edges)]
    labelled = np.flatnonzero(~np.isnan(labels))
    aside = labelled[::4] if len(labelled) >= 40 else labelled
    learn = np.setdiff1d(labelled, aside) if len(labelled) >= 40 else labelled
    if len(np.unique(labels[learn])) < 2 or len(np.unique(labels[aside])) < 2:
        aside = learn = labelled
    known = [np.full(len(rows), np.nan) for _ in views]
    for own in known:
        own[learn] = labels[learn]
    free = np.isnan(labels)
    weights = []
    for turn in range(rounds + 1):
        weights = [fit_logistic(x[~np.isnan(own)], own[~np.isnan(own)]) for x, own in zip(views, known)]
        if turn == rounds:
            break
        for teacher, student in ((0, 1), (1, 0)):
            sure = _sigmoid(_logit(views[teacher], weights[teacher]))
            open_rows = free & np.isnan(known[student])
            known[student][open_rows & (sure >= CONFIDENT)] = 1
            known[student][open_rows & (sure <= 1 - CONFIDENT)] = 0
    outputs = np.column_stack([_logit(x, w)[aside] for x, w in zip(views, weights)])
    return QualityModel(text_edges, length_edges, *weights, fit_logistic(outputs, labels[aside], 0.1))


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Co-train on a bounded sample of ``docs`` and their ``labels`` (doc_id, quality)."""

    @F.pandas_udf("array<double>")
    def features(text: pd.Series) -> pd.Series:
        return pd.Series([text_features(x) for x in text])

    marked = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    slim = docs.select("doc_id").join(marked, "doc_id", "left")
    n, with_label = slim.agg(F.count(F.lit(1)), F.count("quality")).first()
    share = F.when(F.col("quality").isNull(), TRAINING_DOCS / max(n - with_label, 1)).otherwise(TRAINING_DOCS / max(with_label, 1))
    drawn = slim.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", "text", "source", "lang", "n_chars").join(F.broadcast(drawn), "doc_id")
    found = rows.select("doc_id", features(_text()).alias("features"), "source", "lang", F.col("n_chars").cast("double").alias("n_chars"), "quality")
    return co_train(found.toPandas().sort_values("doc_id", ignore_index=True))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``quality_score`` (0 to 1) to documents.

    A null or blank text scores 0. Without a model every other text scores 1.
    """

    @F.pandas_udf("double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.Series:
        blank = text.str.strip().eq("").to_numpy()
        if model is None or not len(text):
            return pd.Series(np.where(blank, 0.0, 1.0))
        values = np.array([text_features(x) for x in text])
        pages = pd.DataFrame({"source": source, "lang": lang, "n_chars": n_chars})
        return pd.Series(np.where(blank, 0.0, model.score(values, pages)))

    return docs.withColumn("quality_score", score(_text(), F.col("source").cast("string"), F.col("lang").cast("string"), F.col("n_chars").cast("double")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = load_table(spark, tables_dir, "documents")
    model = fit_quality(docs, load_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select("doc_id", "quality_score", (F.col("quality_score") >= THRESHOLD).alias("keep"))
