"""Find near copies with order MinHash and check them by banded alignment.

A document is its sequence of five-word shingles, each labelled with its
occurrence number. A sketch takes, under one random order, the smallest few
shingles and keeps them in the order they have in the text, so documents
share a sketch only if they share those passages in the same order. Texts
with the same words are merged first; one document stands for all of them.

A sketch shared by many documents isn't expanded into pairs: its documents
are compared with a few pivots, above all the one that shares most sketches
overall, which in a family of copies is the text they were made from. Links
between pivots and documents then join into classes. Documents that share a
sketch but are in different classes by then are compared with further pivots,
and what is still apart after that with each other, so only pairs that can't
change the classes are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.words import mix, number_repeats, shingle_hashes, word_hashes
from riskloom.operators.graph import connected_components
from riskloom.session import load_table, store_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 20
#: Shingles in each sketch.
SKETCH_SIZE = 3
#: 64-bit words in a text's parity bitmap, which rules pairs out before their texts are read.
PARITY_WORDS = 32
#: Times that documents still apart are compared with new pivots before all of them meet.
PIVOT_ROUNDS = 1
#: Documents that share a sketch meet in blocks of about this many.
BLOCK_ROWS = 2_048
_ORDERS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sequence(text: str | None) -> np.ndarray:
    """Hashes of the occurrence-labelled shingles of a text, in order."""
    return number_repeats(shingle_hashes(word_hashes(text), SHINGLE_WORDS))


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """The sketches of a text."""
    chosen = np.zeros((SKETCHES, min(SKETCH_SIZE, len(shingles))), np.int64)
    for number, order in enumerate(_ORDERS):
        ranked = shingles * order
        for place in range(chosen.shape[1]):
            chosen[number, place] = ranked.argmin()
            ranked[chosen[number, place]] = _LAST
    chosen.sort(axis=1)
    keys = _ORDERS
    for at in chosen.T:
        keys = mix(keys * _ORDERS + shingles[at])
    return keys


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of shingles falls on each place.

    Two texts' bitmaps differ in at most as many bits as there are shingles that
    only one of the texts has.
    """
    places = (shingles >> np.uint64(20)) % np.uint64(64 * PARITY_WORDS)
    odd = np.bincount(places.astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared shingles of an alignment of two shingle sequences, over all their shingles.

    Texts similar enough differ in position by no more than the shingles one
    of them has alone, so only matches within that band can align.
    """
    band = int((1 - least) * (len(a) + len(b)) / (1 + least)) + 1
    if not len(a) or not len(b) or abs(len(a) - len(b)) > band:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    order = np.argsort(at_a[near])
    path = at_b[near][order]
    if len(path) > 1 and (np.diff(path) < 0).any():
        ends = np.full(len(path) + 1, np.iinfo(np.int64).max)
        longest = 0
        for position in path:  # longest increasing run of positions
            at = int(np.searchsorted(ends[: longest + 1], position))
            ends[at] = position
            longest = max(longest, at + 1)
    else:
        longest = len(path)
    return longest / (len(a) + len(b) - longest)


def _sketched(docs: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(text)
                content = hashlib.blake2b(words.tobytes() if len(words) else b"text" + (text or "").encode(), digest_size=16).digest()
                shingles = number_repeats(shingle_hashes(words, SHINGLE_WORDS))
                keys = order_sketches(shingles) if len(shingles) else np.zeros(0, np.uint64)
                rows.append((doc_id, content, len(shingles), keys.view(np.int64), parity_bitmap(shingles)))
            yield pd.DataFrame(rows, columns=["doc_id", "content", "size", "keys", "parity"]).astype({"doc_id": "Int64"})

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInPandas(sketch, "doc_id long, content binary, size long, keys array<long>, parity array<long>")


def _near_size() -> Column:
    """Whether the sizes of a text and a pivot allow them to be similar enough."""
    return F.least("size", "pivot_size") >= SIMILARITY * F.greatest("size", "pivot_size")


def _worth_comparing() -> Column:
    """Whether a text and a pivot can be similar enough, by their sizes and parity bitmaps.

    At similarity s, texts of a and b shingles have at most (a + b)(1 - s)/(1 + s)
    that only one of them has. So no similar pair is left out.
    """

    def differing(words: int) -> Column:
        bits = [F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("pivot_parity")[i])) for i in range(words)]
        return reduce(Column.__add__, bits)

    most = (F.col("size") + F.col("pivot_size")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    # a quarter of the bitmap rules out most pairs
    return _near_size() & (differing(PARITY_WORDS // 4) <= most) & (differing(PARITY_WORDS) <= most)


def _agreeing(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose parity bitmaps allow them to be similar enough.

    A bitmap is much larger than a sketch, so it is read once for each text of a
    pair and not moved with every sketch that the text has.
    """
    own = texts.select(F.col("node").alias("a"), "size", "parity")
    other = texts.select(F.col("node").alias("b"), F.col("size").alias("pivot_size"), F.col("parity").alias("pivot_parity"))
    return pairs.join(own, "a").join(other, "b").where(_worth_comparing()).select("a", "b")


def _shared_sketches(texts: DataFrame) -> DataFrame:
    """The sketches that several distinct texts have, with how much each text shares in all."""
    keyed = texts.select("node", F.explode("keys").alias("key"))
    shared = store_table(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("sharing")).where("sharing > 1"), "sketch_sizes")
    live = store_table(keyed.join(shared, "key"), "sketches")
    central = live.groupBy("node").agg(F.sum("sharing").alias("central"))
    described = texts.select("node", "copies", "size").join(central, "node")
    return store_table(live.drop("sharing").join(described, "node"), "ranked_sketches")


def _candidates(ranked: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (node, pivot) of distinct texts worth comparing."""
    own = [F.col("node").alias("pivot"), F.col("size").alias("pivot_size")]
    pivots = ranked.groupBy("key").agg(
        F.max(F.struct("central", -F.col("node"), *own)).alias("most_central"),
        F.max(F.struct("copies", -F.col("node"), *own)).alias("most_copied"),
        F.min(F.struct(*own)).alias("first"),
    )
    columns = ["pivot", "pivot_size"]
    chosen = pivots.select("key", F.explode(F.array_distinct(F.array(*[F.struct(*[F.col(f"{p}.{c}") for c in columns]) for p in ("most_central", "most_copied", "first")]))).alias("p"))
    stored = store_table(chosen.select("key", "p.*"), "pivots")
    pairs = ranked.join(stored, "key").where((F.col("node") != F.col("pivot")) & _near_size())
    return _agreeing(pairs.select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b")).distinct(), texts)


def _in_components(ranked: DataFrame, components: DataFrame) -> DataFrame:
    members = ranked.select("key", "node", "size").join(components, "node", "left")
    return members.withColumn("component", F.coalesce("component", "node"))


def _drawn_candidates(ranked: DataFrame, texts: DataFrame, components: DataFrame, number: int) -> DataFrame:
    """Pairs worth comparing of texts in different components, one of each drawn as pivot of a sketch they share."""
    members = store_table(_in_components(ranked, components), "sketch_members")
    own = F.struct(*[F.col(c).alias(f"pivot_{c}") for c in ("node", "size", "component")])
    draws = [F.min_by(own, F.xxhash64("node", F.lit(3 * number + i))) for i in range(3)]
    spread = members.groupBy("key").agg(F.array(*draws).alias("pivots"), (F.min("component") < F.max("component")).alias("several"))
    pivots = store_table(spread.where("several").select("key", F.inline(F.array_distinct("pivots"))), "pivots")
    pairs = members.join(pivots, "key").where((F.col("component") != F.col("pivot_component")) & _near_size())
    return _agreeing(pairs.select(F.greatest("node", "pivot_node").alias("a"), F.least("node", "pivot_node").alias("b")).distinct(), texts)


def _still_apart(ranked: DataFrame, texts: DataFrame, components: DataFrame, compared: DataFrame, block: int = BLOCK_ROWS) -> DataFrame:
    """Pairs worth comparing that share a sketch, lie in different components and aren't in ``compared``.

    In each sketch, texts outside its largest component meet all others. Both
    sides are dealt into blocks, so a common sketch is spread over many tasks.
    """
    members = store_table(_in_components(ranked, components), "sketch_members")
    parts = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    keys = parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("total")).where(F.col("total") > F.col("main.n"))
    blocks = [F.ceil(n / block).cast("int").alias(name) for n, name in ((F.col("total") - F.col("main.n"), "few"), (F.col("total"), "many"))]
    live = members.join(keys.select("key", F.col("main.component").alias("main"), *blocks), "key").join(texts.select("node", "parity"), "node")

    def dealt(rows: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("node"), F.col(own_count)).cast("int").alias(own)
        return rows.select("*", mine, F.explode(F.sequence(F.lit(0), F.col(other_count) - 1)).alias(other))

    outside = dealt(live.where("component <> main"), "i", "few", "j", "many").select("key", "i", "j", "node", "size", "parity", "component")
    everyone = dealt(live, "j", "many", "i", "few").select(
        "key", "i", "j", F.col("node").alias("pivot"), F.col("size").alias("pivot_size"), F.col("parity").alias("pivot_parity"),
        F.col("component").alias("pivot_component"), (F.col("component") == F.col("main")).alias("inside"),
    )
    once = (F.col("component") != F.col("pivot_component")) & (F.col("inside") | (F.col("node") > F.col("pivot")))
    pairs = outside.join(everyone, ["key", "i", "j"]).where(once & _worth_comparing())
    return pairs.select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b")).distinct().join(compared, ["a", "b"], "left_anti")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (src, dst) whose texts align well enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, shingles = None, None
        for batch in batches:
            kept = []
            for a, b, text_a, text_b in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"]):
                if b != last:
                    last, shingles = b, shingle_sequence(text_b)
                if aligned_similarity(shingle_sequence(text_a), shingles) >= SIMILARITY:
                    kept.append((a, b))
            yield pd.DataFrame(kept, columns=["src", "dst"], dtype="int64")

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    # pairs are two numbers each; while their table is small, Spark sends them to the texts and shuffles only texts to compare
    first = texts.toDF("a", "text_a").join(pairs, "a")
    second = texts.toDF("b", "text_b").join(pairs.select("b").distinct(), "b", "left_semi")
    return first.join(second, "b").mapInPandas(compare, "src long, dst long")


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id (the smallest doc_id of its class) of each document.

    Two documents are linked if their words are the same or at least 0.8 of
    their five-word shingles align; classes are what links connect. Texts
    without words, null counting as empty, match only equal texts. Repeated
    rows return one row each; rows with a null doc_id are left out.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    rows = store_table(_sketched(docs), "order_sketches")
    first = F.min_by(F.struct("size", "keys", "parity"), "doc_id").alias("first")
    texts = rows.groupBy("content").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"), first)
    texts = store_table(texts.select("content", "node", "copies", "first.*"), "distinct_texts")
    ranked = _shared_sketches(texts)
    pairs = store_table(_candidates(ranked, texts), "candidates")
    links = store_table(_verified(pairs, docs), "links")
    components = connected_components(links)
    for number in range(PIVOT_ROUNDS + 1):
        last = number == PIVOT_ROUNDS
        found = _still_apart(ranked, texts, components, pairs) if last else _drawn_candidates(ranked, texts, components, number).join(pairs, ["a", "b"], "left_anti")
        found = store_table(found, "candidates")
        if found.isEmpty():
            continue
        pairs = pairs.unionByName(found)
        more = store_table(_verified(found, docs), "links")
        if not more.isEmpty():
            known = components.select(F.col("node").alias("src"), F.col("component").alias("dst"))
            components = connected_components(known.unionByName(more))
    named = texts.select("content", "node").join(components, "node", "left")
    classes = store_table(named.select("content", F.coalesce("component", "node").alias("class_id")), "classes")
    return rows.select("doc_id", "content").join(classes, "content").select("doc_id", "class_id")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents that stay when one of each class of near copies does.

    Repeated rows of one document count as copies, so one of them stays.
    Rows without a doc_id can't be told apart and all stay.
    """
    kept = near_copy_classes(docs).where("doc_id = class_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("__rows"))
    kept = store_table(kept.withColumnRenamed("doc_id", "__kept"), "kept")
    found = docs.join(kept, F.col("doc_id") == F.col("__kept"))
    out = found.where("__rows = 1")
    if not kept.where("__rows > 1").isEmpty():
        out = out.unionByName(found.where("__rows > 1").dropDuplicates(["__kept"]))
    return out.select(*docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_copy_classes(load_table(spark, tables_dir, "documents"))
