"""Language identification with unigram piece models over all segmentations.

Each language has its own probabilities for the pieces of one fixed public
vocabulary. A word's probability in a language is the sum over every way to
cut it into pieces, found with the forward algorithm, so no single
segmentation has to be right. Piece probabilities are fitted by expectation
maximisation on labelled documents; a text goes to the language that gives
all of its words the highest probability. Whether it is in that language at all
shows in the mean log probability of its words, which labelled documents of the
language rarely fall short of.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import tokenizer_path
from riskloom.session import load_table

UNKNOWN = "und"
#: Training uses about this many labelled documents of each language, and at most TRAINING_CHARS of each.
TRAINING_DOCS = 400
TRAINING_CHARS = 20_000
ROUNDS = 4
#: Longer letter runs are scored in parts of this many letters.
LONGEST_WORD = 24
#: Scores of at most this many units are kept for later texts, and about this much text is scored at once.
_CACHE_WORDS = 150_000
_BLOCK_CHARS = 500_000
_LETTERS = regex.compile(r"\p{L}+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_START = 0x2581  # the vocabulary's mark for the start of a word


def letter_runs(text: str) -> list[str]:
    """Lower-case letter runs of a text, long ones in parts."""
    return [run[i : i + LONGEST_WORD] for run in _LETTERS.findall(text.lower()) for i in range(0, len(run), LONGEST_WORD)]


class Pieces:
    """Letter pieces of the vocabulary, found in many words at once."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = {model.id_to_piece(i).lower() for i in range(model.vocab_size())}
        names = sorted(n for n in names if n.replace(chr(_START), "", 1).isalpha() or n == chr(_START))
        self.count = len(names)
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in sorted({len(n) for n in names}):
            own = [i for i, n in enumerate(names) if len(n) == length]
            hashes = self._hashes(np.array([[ord(c) for c in names[i]] for i in own], np.uint64))
            order = np.argsort(hashes)
            self.by_length[length] = hashes[order], np.array(own)[order]

    @staticmethod
    def _hashes(codes: np.ndarray) -> np.ndarray:
        total = np.zeros(codes.shape[0], np.uint64)
        for column in codes.T:
            total = total * _BASE + column
        return total

    def find(self, words: list[str]) -> Iterator[tuple[np.ndarray, dict[tuple[int, int], np.ndarray]]]:
        """Per word length: which words have it, and for each (start, length)
        the piece number there; ``count`` is an unknown letter, -1 no piece."""
        lengths = np.array([len(w) for w in words])
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            text = "".join([words[i] for i in rows]).encode("utf-32-le")
            codes = np.empty((len(rows), n + 1), np.uint64)
            codes[:, 0], codes[:, 1:] = _START, np.frombuffer(text, "<u4").reshape(len(rows), n)
            found, running = {}, np.zeros_like(codes)
            for length in range(1, min(n + 1, max(self.by_length)) + 1):
                running = running[:, : n + 2 - length] * _BASE + codes[:, length - 1 :]
                hashes, numbers = self.by_length.get(length, (np.zeros(0, np.uint64), None))
                if not len(hashes):
                    continue
                at = np.minimum(np.searchsorted(hashes, running), len(hashes) - 1)
                piece = np.where(hashes[at] == running, numbers[at], self.count if length == 1 else -1)
                for start in range(n + 2 - length):
                    if (piece[:, start] >= 0).any():
                        found[start, length] = piece[:, start]
            yield rows, found


@functools.lru_cache(maxsize=2)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def _forward(n: int, found: dict[tuple[int, int], np.ndarray], chances: np.ndarray) -> np.ndarray:
    """Probability of each word's first i letters, over all segmentations."""
    alpha = np.zeros((n + 1, len(next(iter(found.values()))), chances.shape[1]))
    alpha[0] = 1
    for end in range(1, n + 1):
        for length in range(1, end + 1):
            if (piece := found.get((end - length, length))) is not None:
                alpha[end] += alpha[end - length] * chances[piece]
    return alpha


@dataclass(eq=False)
class LanguageModel:
    """Piece probabilities per language; the last two rows stand for an unknown letter and for no piece."""

    languages: list[str]
    chances: np.ndarray
    vocabulary: str
    #: Per language, the median document's mean log probability of a letter run, and that of one in a hundred from below.
    levels: np.ndarray | None = None
    _known: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: list[np.ndarray] = field(default_factory=list, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_known": {}, "_scores": []}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        for rows, found in _pieces(self.vocabulary).find(words):
            n = max(start + length for start, length in found)
            out[rows] = np.log(np.maximum(_forward(n, found, self.chances)[n], 1e-300))
        return out

    def _units(self, units: list[str]) -> np.ndarray:
        """Scores of white-space separated units, with the number of letter runs in front."""
        runs = [letter_runs(unit) for unit in units]
        flat = [run for own in runs for run in own]
        out = np.zeros((len(units), len(self.languages) + 1))
        if flat:
            owner = np.repeat(np.arange(len(units)), [len(own) for own in runs])
            scores = np.column_stack([np.ones(len(flat)), self.word_scores(flat)])
            np.add.at(out, owner, scores)
        return out

    def text_scores(self, texts: list[str]) -> np.ndarray:
        """Per text: its letter runs, then its log probability in each language."""
        parts = [np.zeros((0, len(self.languages) + 1))]
        at = 0
        while at < len(texts):  # a block holds a bounded amount of text, or one document
            upto, size = at, 0
            while upto < len(texts) and (upto == at or size + len(texts[upto]) < _BLOCK_CHARS):
                size += len(texts[upto])
                upto += 1
            parts.append(self._block_scores(texts[at:upto]))
            at = upto
        return np.concatenate(parts)

    def _block_scores(self, texts: list[str]) -> np.ndarray:
        totals = np.zeros((len(texts), len(self.languages) + 1))
        known = self._known
        split = [text.split() for text in texts]
        fresh = list({unit for units in split for unit in units if unit not in known})
        scores = self._units(fresh) if fresh else np.zeros((0, totals.shape[1]))
        base = sum(map(len, self._scores))
        here = {unit: base + i for i, unit in enumerate(fresh)}
        table = np.concatenate([*self._scores, scores]) if base else scores
        for row, units in enumerate(split):
            if units:
                at = [i if (i := known.get(unit)) is not None else here[unit] for unit in units]
                totals[row] = table[at].sum(axis=0)
        if base + len(fresh) <= _CACHE_WORDS:
            self._known.update(here)
            self._scores = [table]
        return totals

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``language``, ``score``, the language's share of the total
        probability, and ``known``, whether the text is as probable as the
        language's documents are. A model without languages rejects nothing."""
        if not self.languages:
            return pd.DataFrame({"language": UNKNOWN, "score": 0.0, "known": True}, index=range(len(texts)))
        languages, scores, known = [], [], []
        for runs, *own in self.text_scores(texts.fillna("").tolist()):
            if not runs:
                languages.append(UNKNOWN)
                scores.append(0.0)
                known.append(False)
                continue
            own = np.array(own)
            shares = np.exp(own - own.max())
            languages.append(self.languages[int(own.argmax())])
            scores.append(float(1 / shares.sum()))
            known.append(bool(own.max() / runs >= self._level(int(own.argmax()), runs)))
        return pd.DataFrame({"language": languages, "score": scores, "known": known})

    def _level(self, language: int, runs: float) -> float:
        """The least mean for a text of ``runs`` letter runs; short texts vary more."""
        if self.levels is None:
            return -np.inf
        median, low = self.levels[language]
        return low - (median - low) * (0.5 + runs**-0.5) - runs**-0.5


def fit_piece_chances(words: pd.DataFrame, languages: list[str], vocabulary: str, rounds: int = ROUNDS) -> np.ndarray:
    """Piece probabilities from word counts (lang, word, n) by expectation maximisation."""
    pieces = _pieces(vocabulary)
    chances = np.zeros((pieces.count + 2, len(languages)))
    for column, language in enumerate(languages):
        own = words[words["lang"] == language]
        groups = list(pieces.find(own["word"].tolist()))
        weights = own["n"].to_numpy(float)
        p = np.full((pieces.count + 2, 1), 1 / (pieces.count + 1))
        p[-1] = 0
        for _ in range(rounds):
            counts = np.full(pieces.count + 2, 0.02)
            for rows, found in groups:
                n = max(start + length for start, length in found)
                alpha = _forward(n, found, p)[:, :, 0]
                beta = np.zeros_like(alpha)
                beta[n] = 1
                for start in range(n - 1, -1, -1):
                    for length in range(1, n - start + 1):
                        if (piece := found.get((start, length))) is not None:
                            beta[start] += p[piece, 0] * beta[start + length]
                for (start, length), piece in found.items():
                    share = alpha[start] * p[piece, 0] * beta[start + length] / np.maximum(alpha[n], 1e-300)
                    counts += np.bincount(piece % len(counts), share * weights[rows], len(counts))
            counts[-1] = 0
            p = (counts / counts.sum())[:, None]
        chances[:, column] = p[:, 0]
    return chances


def fit_languages(labelled: DataFrame, vocabulary: str | None = None) -> LanguageModel:
    """Learn the languages of ``labelled`` (doc_id, text, lang).

    Rows with a null text or language are left out. Training takes a sample
    of about TRAINING_DOCS documents of each language, of any length, and of
    a long one a stretch from its middle.
    """
    vocabulary = vocabulary or tokenizer_path("piece_bpe_32k.model")
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, 0)), vocabulary)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, TRAINING_DOCS / n)]), F.col("lang"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000
    middle = F.greatest(F.lit(0), F.floor((F.length("text") - TRAINING_CHARS) / 2)).cast("int") + 1
    stretch = F.lower(F.substring(F.col("text"), middle, F.lit(TRAINING_CHARS)))
    parts = F.explode(F.regexp_extract_all(stretch, F.lit(rf"\p{{L}}{{1,{LONGEST_WORD}}}"), F.lit(0)))
    words = usable.where(drawn).select("lang", parts.alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    languages = sorted(counts)
    model = LanguageModel(languages, fit_piece_chances(words.toPandas(), languages, vocabulary), vocabulary)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def mean(text: pd.Series, lang: pd.Series) -> pd.Series:
        totals = shared.value.text_scores(text.tolist())
        own = totals[np.arange(len(totals)), [1 + languages.index(name) for name in lang]]
        return pd.Series(np.where(totals[:, 0] > 0, own / np.maximum(totals[:, 0], 1), np.nan))

    means = usable.where(drawn).select("lang", mean(stretch, "lang").alias("mean")).toPandas().dropna().groupby("lang")["mean"]
    model.levels = np.column_stack([means.quantile(q).reindex(languages, fill_value=0.0) for q in (0.5, 0.01)])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``, ``language_score`` and ``language_known`` to documents with a ``text``.

    ``language_known`` is false for texts that no learned language explains.
    A text that is null or has no letter is ``und`` with score 0. If no language
    was learned, every text is ``und`` and counts as known.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double, known boolean")
    def predict(text: pd.Series) -> pd.DataFrame:
        return shared.value.predict(text)

    found = docs.withColumn("__language", predict(F.col("text").cast("string")))
    return found.withColumns({"language": F.col("__language.language"), "language_score": F.col("__language.score"), "language_known": F.col("__language.known")}).drop("__language")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them never serve for training."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score")
    )
