"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents become pieces of at most ``capacity`` tokens. Pieces, longest
first, go into the tightest gap that holds them, as best-fit-decreasing
does, but in bulk: pieces sorted by length and gaps sorted by size are held
run-length encoded, since neither has more than ``capacity`` different
values. One round per piece length finds the successor gap for whole runs of
pieces, settles which piece gets which sequence by rank, updates the gaps
and goes on. The rounds work on counts alone, so their size depends on the
capacity and not on the data; ranks then place every piece in parallel.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.bpe import tokenizer_path, word_tokens
from riskloom.session import load_table, store_table

CAPACITY = 2048
#: Token id that closes every document.
SEPARATOR = (0).to_bytes(4, "little")
#: Ranks are counted in about this many groups, plus one per length.
RANK_GROUPS = 10_000
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, if
    asked for, the piece's token ids (``ids``, little-endian 32-bit).

    A document is its text's ids and the separator; a null or empty text is
    the separator alone. Only documents longer than ``capacity`` are cut.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, step = word_tokens(vocabulary), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokens.ids(text) + SEPARATOR
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, part) if with_ids else row)
            names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        cut, _PIECES + (", ids binary" if with_ids else "")
    )


def best_fit_runs(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where runs of equally long pieces go.

    ``counts`` holds the number of pieces of each length. Returns runs
    (length, first rank, pieces, first sequence, offset): the pieces of that
    length with ranks from ``first rank`` on go one each into consecutive
    sequences, all at the same offset.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap size -> runs of sequences (first, how many)
    sizes: list[int] = []  # gap sizes in use, ascending
    opened = 0

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if not gaps[gap]:
                bisect.insort(sizes, gap)
            gaps[gap].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, many = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, first = capacity, opened
                many = -(-left // (capacity // length))
                opened += many
            # the tightest gap stays the tightest while it still fits this length, so a sequence is filled before the next
            each = min(gap // length, left)
            used = min(many, left // each)
            for i in range(each):
                runs.append((length, rank, used, first, capacity - gap + i * length))
                rank += used
            left -= used * each
            leave(gap - each * length, first, used)
            leave(gap, first + used, many - used)
    return runs


def _ranked(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add ``rank``, from 0 without gaps among the pieces of one length.

    A length may be shared by any share of the pieces, so its pieces are
    ranked in several groups, each after the ones before it.
    """
    size = max(256, sum(counts.values()) // RANK_GROUPS)
    spread = F.lit(size).cast("long")
    total = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("__n"))
    grouped = pieces.join(F.broadcast(total), "length").withColumn(
        "__group", F.pmod(F.xxhash64("doc_id", "piece"), F.ceil(F.col("__n") / spread)).cast("int")
    )
    sizes = grouped.groupBy("length", "__group").agg(F.count(F.lit(1)).alias("__size"))
    earlier = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "__group", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy("length", "__group").orderBy("doc_id", "piece")
    return (
        grouped.withColumn("__at", F.row_number().over(within) - 1)
        .join(F.broadcast(before), ["length", "__group"])
        .withColumn("rank", F.col("__before") + F.col("__at"))
        .drop("__n", "__group", "__before", "__at")
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length, ...).

    Every length must lie between 1 and ``capacity``. Offsets of a sequence
    have no gaps. ``pieces`` is read several times and should be stored.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = np.array(sorted(best_fit_runs(counts, capacity)), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at_length = {length: np.searchsorted(runs[:, 0], [length, length + 1]) for length in counts}
        for batch in batches:
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for length, rows in batch.groupby("length").indices.items():
                own = runs[slice(*at_length[length])]
                rank = batch["rank"].to_numpy()[rows]
                run = own[np.searchsorted(own[:, 1], rank, "right") - 1]
                sequence[rows], offset[rows] = run[:, 3] + rank - run[:, 1], run[:, 4]
            yield batch.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    ranked = _ranked(pieces, counts)
    kept = [field for field in ranked.schema.fields if field.name != "rank"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return ranked.mapInPandas(place, schema + ", sequence_id long, offset long")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The finished training sequences: sequence_id, n_tokens and ``ids``
    (little-endian 32-bit), from placed pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents (doc_id, text) and place every piece of them.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    Rows that repeat are packed as often as they occur.
    """
    vocabulary = vocabulary or tokenizer_path("word_bpe_49k.json")
    return pack_pieces(store_table(tokenized_pieces(docs, vocabulary, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(load_table(spark, tables_dir, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
