"""Rearrange documents so that a model learns to fill in their middle.

A text is cut between words into prefix, middle and suffix, which are then
written in another order behind marks. Where the cuts fall and which form a
document takes follow from a digest of its id, so that a rerun gives the same
output. The work on words runs on whole Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import slices
from riskloom.session import load_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# A unit is a word with the white space before it, or white space at the end.
_WORD = rb"[^\x20\x09-\x0D]+"
# A byte that UTF-8 never uses; it is set after each word to split there.
_CUT = b"\xff"


def _join_units(units: pa.Array, chosen: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The chosen units of each document, ``counts`` of them, as one text."""
    offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, units.filter(pa.array(chosen))), b"").cast(pa.string())


def _rearrange(block: pa.RecordBatch) -> pa.RecordBatch:
    text = block["text"]
    lists = pc.split_pattern(pc.replace_substring_regex(text, pattern=_WORD, replacement=rb"\0" + _CUT), pattern=_CUT)
    parents, units = pc.list_parent_indices(lists), pc.list_flatten(lists)
    filled = pc.greater(pc.binary_length(units), 0)
    parents, units = parents.filter(filled).to_numpy(), units.filter(filled)

    n = np.bincount(parents, minlength=block.num_rows)
    ordinal = np.arange(len(parents)) - (np.cumsum(n) - n)[parents]
    cuts = [block[name].to_numpy() % (n + 1) for name in ("draw1", "draw2")]
    low, high = np.minimum(*cuts), np.maximum(*cuts)
    before, after = ordinal < low[parents], ordinal >= high[parents]
    prefix = _join_units(units, before, low)
    middle = _join_units(units, ~before & ~after, high - low)
    suffix = _join_units(units, after, n - high)

    plain = pc.equal(block["form"], "plain")
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    output = pc.if_else(plain, text.cast(pa.string()), pc.if_else(pc.equal(block["form"], "psm"), psm, spm))
    none = pa.scalar(None, pa.int64())
    return pa.RecordBatch.from_arrays(
        [
            block["doc_id"],
            pa.array(n, pa.int64()),
            block["form"],
            pc.if_else(plain, none, pc.utf8_length(prefix).cast(pa.int64())),
            pc.if_else(plain, none, pc.utf8_length(middle).cast(pa.int64())),
            output,
        ],
        names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
    )


def _rearrange_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from map(_rearrange, slices(batches, "text"))


def fill_in_middle(docs: DataFrame, seed: str = "42", percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output of each row.

    ``percent`` of the documents are rearranged, and of these
    ``suffix_first_percent`` take the form ``spm`` (suffix, prefix, middle), the
    others ``psm``. A text stays ``plain`` if it is empty or null or contains a
    mark. Equal rows get equal outputs; a null doc_id counts as empty. Bytes
    that aren't UTF-8 are read as U+FFFD. Other columns of ``docs`` are ignored.
    """
    digest = F.sha2(F.concat(F.lit(seed + ":"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select("doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"), digest.alias("digest"))

    def draw(i: int) -> Column:
        return F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")

    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    form = (
        F.when((F.col("text") == "") | (draw(2) % 100 >= percent) | marked, "plain")
        .when(draw(3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    drawn = rows.select("doc_id", F.col("text").cast("binary").alias("text"), form.alias("form"), draw(0).alias("draw1"), draw(1).alias("draw2"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    return drawn.mapInArrow(_rearrange_batches, schema)


def restore_text(rearranged: DataFrame) -> DataFrame:
    """Add ``restored``: the original text, read back from output and form."""
    part = F.split("output", f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    cut = rearranged.withColumn("__parts", F.when(F.col("form") != "plain", part))
    parts = F.col("__parts")
    restored = (
        F.when(F.col("form") == "plain", F.col("output"))
        .when(F.col("form") == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )
    return cut.withColumn("restored", restored).drop("__parts")


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange all documents and read them back; texts are given by digest."""
    found = restore_text(fill_in_middle(load_table(spark, tables_dir, "documents")))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
