"""Find documents with equal texts by splitting them on successive bytes.

Texts are parted by their length and first bytes, each part again by the next
bytes, and so on. A text that is alone in its part has no copy and leaves; one
whose part has no bytes left equals all others there. Bytes are compared
themselves, never digests.

Copies within one Arrow batch are merged first, so that a text shared by a
large share of all rows goes on once per batch, not once per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import load_table, store_table

#: Bytes compared in the first split, and how much more each later one takes.
FIRST_BYTES = 32
GROWTH = 32

_MERGED = "row long, doc_id long, text_sha256 string, head long, head_id long, copies long, n_bytes long, text binary"


def _merge_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Let the row with the largest doc_id stand for its copies in the batch;
    only this row keeps the text."""
    row = batch["row"].to_numpy()
    ids = pc.fill_null(batch["doc_id"], np.iinfo(np.int64).min).to_numpy()
    code = batch["text"].dictionary_encode().indices.to_numpy()
    order = np.lexsort((row, ids, code))
    last = np.append(np.diff(code[order]) != 0, True)
    head = order[last][code]
    stands = pa.array(head == np.arange(len(head)))
    return pa.RecordBatch.from_arrays(
        [
            batch["row"],
            batch["doc_id"],
            batch["text_sha256"],
            pa.array(row[head]),
            batch["doc_id"].take(pa.array(head)),
            pa.array(np.bincount(code)[code], pa.int64()),
            pc.binary_length(batch["text"]).cast(pa.int64()),
            pc.if_else(stands, batch["text"], pa.scalar(None, pa.binary())),
        ],
        names=["row", "doc_id", "text_sha256", "head", "head_id", "copies", "n_bytes", "text"],
    )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield _merge_batch(batch)


def _split_until_equal(heads: DataFrame) -> list[DataFrame]:
    """Classes of equal texts with at least two rows in ``heads``: head,
    keep_id, keep_row and group_size of every member, a frame per split."""
    found = []
    active = heads.select("head", "doc_id", "copies", "n_bytes", F.col("text").alias("rest"), F.lit(0).cast("long").alias("part"))
    width, done = FIRST_BYTES, 0
    while True:
        part = Window.partitionBy("part", "n_bytes", "next")
        split = active.withColumn("next", F.substring("rest", 1, width)).select(
            "head",
            "doc_id",
            "copies",
            "n_bytes",
            F.substring("rest", width + 1, 2**31 - 1).alias("rest"),
            F.count(F.lit(1)).over(part).alias("members"),
            F.max(F.struct("doc_id", "head")).over(part).alias("keep"),
            F.sum("copies").over(part).alias("group_size"),
        )
        done += width
        shared = split.where("members > 1").withColumn("ended", F.col("n_bytes") <= done)
        stored = store_table(shared, "equal_bytes")
        found.append(
            stored.where("ended").select("head", F.col("keep.doc_id").alias("keep_id"), F.col("keep.head").alias("keep_row"), "group_size")
        )
        active = stored.where("not ended").select("head", "doc_id", "copies", "n_bytes", "rest", F.col("keep.head").alias("part"))
        if active.isEmpty():
            return found
        width *= GROWTH


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row.

    Texts are equal if all their bytes are; null counts as empty. Of equal texts
    the row with the largest doc_id is kept, a null doc_id being the smallest.
    Rows repeated in full are copies of which one is kept. An empty table gives
    no rows, and other columns of ``docs`` are ignored. ``text_sha256`` describes
    the text for readers; no comparison uses it.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(text, 256).alias("text_sha256"),
        text.cast("binary").alias("text"),
    )
    merged = store_table(rows.mapInArrow(_merge_batches, _MERGED), "merged_copies")
    classes = reduce(DataFrame.unionByName, _split_until_equal(merged.where("row = head")))
    # a head stands for at most one batch of rows, so no key of this join is large
    return merged.join(classes, "head", "left").select(
        "doc_id",
        F.when(F.col("keep_row").isNull(), F.col("head_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", "copies").alias("group_size"),
        (F.col("row") == F.coalesce("keep_row", "head")).alias("kept"),
        "text_sha256",
    )


def document_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of all documents are exact copies, and which one of each group stays."""
    return mark_exact_copies(load_table(spark, tables_dir, "documents"))
