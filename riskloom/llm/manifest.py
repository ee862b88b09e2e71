"""A tree of digests over a document table, to prove that rows are unchanged.

Every row is a leaf. The leaves of one source, in doc_id order, are hashed
three at a time until one digest is left; the sources' digests are hashed
likewise into the root. A row's place among its source's leaves comes from
bitmaps of doc_ids: one row holds the ids of a source within a span of 4,096,
with a running count before each word, so a place is a look-up and no source
is sorted. Leaves then travel to the slots of their block, where five levels
are reduced at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import store_table
from riskloom.sources.ordering import with_dense_order, with_prefix_sum

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_RUN = 3
_LEVELS = 5
_BLOCK = _RUN**_LEVELS

_SPAN_BITS = 12
_WORD_BITS = 6

_STEP = "struct<left: string, right: string>"


@dataclass(frozen=True)
class Manifest:
    """``spans``: bitmaps that give each id its place. ``blocks``: up to 243
    leaves each, the digests above them and the way up to the root."""

    spans: DataFrame
    blocks: DataFrame


def row_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value; null as ``-``."""
    parts = []
    for name in fields:
        value = F.col(name).cast("string")
        sized = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        parts.append(F.coalesce(sized, F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _tree() -> Column:
    """A key that is never null and sorts a null source before all others."""
    return F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit(""))


def _span() -> Column:
    return F.shiftright("doc_id", _SPAN_BITS)


def _word() -> Column:
    return F.shiftright("doc_id", _WORD_BITS).bitwiseAND(2 ** (_SPAN_BITS - _WORD_BITS) - 1).cast("int")


def _bit() -> Column:
    return F.col("doc_id").bitwiseAND(2**_WORD_BITS - 1).cast("int")


def _id_spans(leaves: DataFrame) -> DataFrame:
    """tree, span, words (number, bits, ids before it in the span), before (ids
    of the tree in earlier spans) and size (ids of the tree)."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bit())
    words = leaves.groupBy("tree", _span().alias("span"), _word().alias("word")).agg(F.bit_or(bit).alias("bits"))
    spans = words.groupBy("tree", "span").agg(
        F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words"), F.sum(F.bit_count("bits")).alias("ids")
    )

    def counted(word: Column, i: Column) -> Column:
        earlier = F.aggregate(F.slice("words", 1, i), F.lit(0), lambda n, w: n + F.bit_count(w["bits"]))
        return F.struct(word["word"].alias("word"), word["bits"].alias("bits"), earlier.alias("before"))

    placed = store_table(
        with_prefix_sum(spans.withColumn("words", F.transform("words", counted)), ["tree", "span"], "ids", "total"), "id_spans"
    )
    trees = placed.groupBy("tree").agg(F.min("total").alias("start"), F.sum("ids").alias("size"))
    return placed.join(trees, "tree").select("tree", "span", "words", (F.col("total") - F.col("start")).alias("before"), "size")


def _with_position(rows: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Add size and position, the number of the tree's ids below the row's own;
    null if the tree doesn't hold the id."""
    found = rows.withColumn("span", _span()).join(spans, ["tree", "span"], how)
    word = F.get(F.filter("words", lambda w: w["word"] == _word()), F.lit(0))
    found = found.withColumn("__word", word)
    bits = F.col("__word.bits")
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), _bit()))
    held = F.call_function("shiftright", bits, _bit()).bitwiseAND(1) == 1
    position = F.when(held, F.col("before") + F.col("__word.before") + F.bit_count(bits.bitwiseAND(lower)))
    return found.withColumn("position", position).drop("span", "words", "before", "__word")


def _hash_runs(nodes: Column) -> Column:
    """The digest of every three nodes in a row."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(_RUN))
    return F.transform(starts, lambda start: F.sha2(F.array_join(F.slice(nodes, start, _RUN), ""), 256))


def _reduce_blocks(nodes: DataFrame) -> DataFrame:
    """Put nodes (tree, position, digest, size) into the slots of their blocks and
    reduce each block until one digest is left."""
    slots = nodes.groupBy("tree", F.expr(f"position div {_BLOCK}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", "digest"))).alias("slots"), F.max("size").alias("size")
    )
    blocks = slots.select("tree", "block", "size", F.col("slots.digest").alias("level0"))
    for i in range(_LEVELS):
        blocks = blocks.withColumn(f"level{i + 1}", F.when(F.col("size") > _RUN**i, _hash_runs(F.col(f"level{i}"))))
    levels = F.array_compact(F.array(*[f"level{i}" for i in range(_LEVELS + 1)]))
    stored = blocks.select("tree", "block", "size", levels.alias("levels"))
    return stored.withColumn("top", F.element_at(F.element_at("levels", -1), 1))


def _reduce_trees(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of every five levels, from the leaves up. A tree ends with its
    first block whose size is at most 243."""
    stages = [store_table(_reduce_blocks(nodes), "digest_blocks")]
    while not (unfinished := stages[-1].where(F.col("size") > _BLOCK)).isEmpty():
        size = F.ceil(F.col("size") / _BLOCK)
        above = unfinished.select("tree", F.col("block").alias("position"), F.col("top").alias("digest"), size.alias("size"))
        stages.append(store_table(_reduce_blocks(above), "digest_blocks"))
    return stages


def _siblings(levels: str, slot: Column) -> Column:
    """The digests left and right of a slot's own in its run, level by level."""
    steps = []
    for i in range(_LEVELS):
        at = F.floor(slot / _RUN**i).cast("int")
        own, nodes = at % _RUN, F.get(F.col(levels), F.lit(i))
        left = F.array_join(F.slice(nodes, at - own + 1, own), "")
        right = F.array_join(F.slice(nodes, at + 2, _RUN - 1 - own), "")
        steps.append(F.when(F.size(levels) > i + 1, F.struct(left.alias("left"), right.alias("right"))))
    return F.array_compact(F.array(*steps))


def _add_paths(stages: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The lowest blocks with subroot, root and path: the siblings from the
    block's top to the root. ``ends`` holds these for the top of each tree."""
    upper = None
    for stage in reversed(stages):
        placed = stage.where(F.col("size") <= _BLOCK).join(ends, "tree")
        if upper is not None:
            parents = upper.select("tree", F.col("block").alias("parent"), F.col("levels").alias("above"), "path", "subroot", "root")
            within = stage.where(F.col("size") > _BLOCK).withColumn("parent", F.expr(f"block div {_BLOCK}")).join(parents, ["tree", "parent"])
            path = F.concat(_siblings("above", F.col("block") % _BLOCK), "path")
            placed = placed.unionByName(within.withColumn("path", path).drop("parent", "above"))
        upper = placed
    return upper


def build_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS) -> Manifest:
    """Hash all rows of ``docs`` into a manifest. It needs doc_id (an integer) and source.

    Within a source an id names one leaf: repeated rows share it, and of
    different rows with one id the smallest digest counts, so that the others
    fail verification. Rows without a doc_id can't be named and take no part.
    An empty table gives an empty manifest.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    hashed = named.select(_tree().alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), row_digest(fields).alias("digest"))
    leaves = store_table(hashed.groupBy("tree", "doc_id").agg(F.min("digest").alias("digest")), "leaves")
    spans = store_table(_id_spans(leaves), "id_spans")
    stages = _reduce_trees(_with_position(leaves, spans, "inner").drop("doc_id"))

    tops = stages[0].where(F.col("size") <= _BLOCK).select("tree", "top")
    for stage in stages[1:]:
        tops = tops.unionByName(stage.where(F.col("size") <= _BLOCK).select("tree", "top"))
    sources = store_table(with_dense_order(tops, ["tree"], "place"), "source_digests")
    n_sources = sources.count()
    source_nodes = sources.select(
        F.lit("").alias("tree"), (F.col("place") - 1).alias("position"), F.col("top").alias("digest"), F.lit(n_sources).cast("long").alias("size")
    )
    source_stages = _reduce_trees(source_nodes)
    root = source_stages[-1].select("tree", F.array().cast(f"array<{_STEP}>").alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("top").alias("root"))
    source_blocks = _add_paths(source_stages, root).select("block", F.col("levels").alias("above"), "path", "root")
    ends = (
        sources.withColumn("block", F.expr(f"(place - 1) div {_BLOCK}"))
        .join(source_blocks, "block")
        .select("tree", F.concat(_siblings("above", (F.col("place") - 1) % _BLOCK), "path").alias("path"), F.col("top").alias("subroot"), "root")
    )
    blocks = store_table(_add_paths(stages, store_table(ends, "source_paths")), "manifest")
    return Manifest(spans, blocks)


def verify_rows(received: DataFrame, manifest: Manifest, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Check rows against a manifest.

    Per row: doc_id, source, leaf (as the manifest holds it), subroot, root,
    path (siblings left and right of the row's own digest, level by level up to
    the root), folded_root (the received row's digest hashed along the path) and
    verified. A row whose id or source the manifest doesn't know has nulls there
    and isn't verified.
    """
    rows = received.select(
        "source", F.col("doc_id").cast("long").alias("doc_id"), _tree().alias("tree"), row_digest(fields).alias("received")
    )
    # without an id there is no place to look up; keep such rows out of the joins
    named, nameless = rows.where(F.col("doc_id").isNotNull()), rows.where(F.col("doc_id").isNull())
    placed = _with_position(named, manifest.spans, "left").drop("size").withColumn("block", F.expr(f"position div {_BLOCK}"))
    slot = (F.col("position") % _BLOCK).cast("int")
    found = placed.join(manifest.blocks.drop("size", "top"), ["tree", "block"], "left").select(
        "doc_id",
        "source",
        "received",
        F.get(F.get("levels", F.lit(0)), slot).alias("leaf"),
        "subroot",
        "root",
        F.concat(_siblings("levels", slot), "path").alias("path"),
    )
    found = found.unionByName(nameless.drop("tree"), allowMissingColumns=True)
    folded = F.aggregate("path", F.col("received"), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
    return (
        found.withColumn("folded_root", folded)
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
        .drop("received")
    )


def path_digest(path: str = "path") -> Column:
    """Digest of all siblings on a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)
