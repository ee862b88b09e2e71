"""Fingerprints of documents from the words that follow common ones.

Articles, prepositions and similar words occur throughout running text. Each
of them starts a spot signature: the common word with the next few content
words after it. The set of a text's signatures survives edits elsewhere in
the text. Two sets can only be alike if their sizes are, so sets are dealt out
by size, and similar ones are found through the rarest signatures they share.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.words import mix, word_hashes
from riskloom.session import store_table

#: Common words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be by for from in is it of on or that the this to was were with
als auf das dem den der des die ein eine für ist nicht sich und von zu
au aux dans de des du en est et la le les par pas pour qui que sur un une
al con del el es las los no para por se su y
""".split()
CHAIN = 3
_ANCHORS = np.unique(np.concatenate([word_hashes(word) for word in ANCHORS]))


def spot_signatures(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit signatures of a text.

    A text without a complete chain has one signature, of all its words or,
    without words, of its characters.
    """
    words = word_hashes(text)
    common = np.isin(words, _ANCHORS)
    content, spots = np.flatnonzero(~common), np.flatnonzero(common)
    after = np.searchsorted(content, spots)
    whole = after + CHAIN <= len(content)
    spots, after = spots[whole], after[whole]
    found = words[spots]
    for step in range(CHAIN):
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + words[content[after + step]])
    if not len(found):
        rest = words if len(words) else np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        total = np.uint64(len(rest) + 1)
        powers = np.cumprod(np.full(len(rest), 0x9E3779B97F4A7C15, np.uint64))
        found = mix(np.array([total + (mix(rest + np.uint64(1)) * powers).sum(dtype=np.uint64)], np.uint64))
    return np.unique(found)


def fingerprint(text: str | None) -> str:
    """All signatures of a text in hexadecimal: equal exactly if the sets are."""
    return spot_signatures(text).astype(">u8").tobytes().hex()


def likeness(one: np.ndarray, other: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets.

    Pairs whose sizes rule out ``least`` are 0 without a comparison.
    """
    n, m = len(one), len(other)
    if min(n, m) < max(n, m) and min(n, m) / max(n, m) < least:
        return 0.0
    shared = len(np.intersect1d(one, other, assume_unique=True))
    found = shared / (n + m - shared) if n + m else 1.0
    return found if found >= least else 0.0


def add_signatures(docs: DataFrame, column: str = "text", name: str = "signatures") -> DataFrame:
    """Add all signatures of a text column, sorted, as 8 bytes each; null counts as empty."""

    @F.pandas_udf("binary")
    def find(text: pd.Series) -> pd.Series:
        return pd.Series([spot_signatures(x).astype(">u8").tobytes() for x in text], dtype=object)

    return docs.withColumn(name, find(F.col(column).cast("string")))


def readable(signatures: str) -> Column:
    """The fingerprint of a column that ``add_signatures`` made."""
    return F.lower(F.hex(signatures))


def add_likeness(pairs: DataFrame, one: str, other: str, name: str, least: float = 0.0) -> DataFrame:
    """Add how alike two columns of signatures are; null if either is."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        sets = ((np.frombuffer(x, ">u8"), np.frombuffer(y, ">u8")) if x is not None and y is not None else None for x, y in zip(a, b))
        return pd.Series([likeness(*both, least) if both else None for both in sets], dtype="float64")

    return pairs.withColumn(name, compare(one, other))


def similar_pairs(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """All pairs of documents (doc_id, text) whose signature sets have a
    Jaccard similarity of ``least`` (above 0) or more: doc_id, the larger
    other_id, and likeness.

    Sets that similar share one of their rarest signatures, if each offers
    one more than it may lack. Equal sets are compared once for all their
    documents. Rows with a null doc_id are left out.
    """
    rows = store_table(add_signatures(docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")).select("doc_id", "signatures"), "signatures")
    sets = rows.groupBy("signatures").agg(F.min("doc_id").alias("node")).withColumn("n", (F.octet_length("signatures") / 8).cast("int"))
    sets = store_table(sets, "signature_sets")
    each = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.substring(F.col("signatures"), i * 8 + 1, F.lit(8)))
    spots = sets.select("node", "n", F.explode(each).alias("spot"))
    uses = spots.groupBy("spot").agg(F.count(F.lit(1)).alias("uses"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("uses", "spot"))
    offered = spots.join(uses, "spot").withColumn("place", place).where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1)
    # sizes that can go together are in the same band or in neighbouring ones
    band = F.floor(F.log("n") / (-math.log(least) + 1e-9))
    offered = store_table(offered.where("uses > 1").select("spot", "node", "n", band.alias("band")), "rare_signatures")
    larger = offered.select("spot", F.col("node").alias("other"), F.col("n").alias("m"), F.col("band").alias("other_band"), F.explode(F.array(F.col("band"), F.col("band") - 1)).alias("band"))
    once = (F.col("band") < F.col("other_band")) | (F.col("node") < F.col("other"))
    close = F.least("n", "m") / F.greatest("n", "m") >= least
    pairs = offered.join(larger, ["spot", "band"]).where(once & close).select("node", "other").distinct()
    both = pairs.join(sets.select("node", F.col("signatures").alias("one")), "node").join(sets.select(F.col("node").alias("other"), F.col("signatures").alias("two")), "other")
    alike = add_likeness(both, "one", "two", "likeness", least).where(F.col("likeness") >= least).select("node", "other", "likeness")
    alike = alike.unionByName(sets.select("node", F.col("node").alias("other"), F.lit(1.0).alias("likeness")))
    members = store_table(rows.join(sets, "signatures").select("doc_id", "node"), "signature_members")
    found = alike.join(members, "node").join(members.toDF("other_id", "other"), "other")
    found = found.where((F.col("node") != F.col("other")) | (F.col("doc_id") < F.col("other_id")))
    return found.select(F.least("doc_id", "other_id").alias("doc_id"), F.greatest("doc_id", "other_id").alias("other_id"), "likeness")
