"""SentencePiece encoding and decoding of documents of any length, in parallel.

Byte-pair pieces have a property that makes this exact: a row of pieces is a
text's encoding if and only if every two neighbours are what the library
makes of their joined text. So encoding is a best path between boundary
states, where a state is the piece that covers or ends at a chunk boundary,
and a step weighs 0 if allowed and minus infinity if not. Long documents are
cut into chunks. Each chunk gives a matrix of weights between its entry and
exit states; the matrices combine in the max-plus algebra, the best states
are traced back, and each chunk is then encoded on its own between them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.batches import slices
from riskloom.llm.bpe import tokenizer_path
from riskloom.session import load_table, store_table

CHUNK_CHARS = 16_384
# Texts and ids are worked on in small parts, since Python holds them several times over.
_SLICE_BYTES = 2 << 20
_ENCODED = "doc_id long, chunk int, ids array<int>"
_SPACE = "▁"


class PieceCodec:
    """Encodes stretches of text that need not start at the text's beginning."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        self.normal = {n for i, n in enumerate(names) if not self.library.is_byte(i) and not self.library.is_control(i) and not self.library.is_unknown(i)}
        self.longest = max(map(len, self.normal))
        self.bonds = {n[i : i + 2] for n in self.normal for i in range(len(n) - 1)}
        self.bytes = [bytes([int(n[3:5], 16)]) if self.library.is_byte(i) else n.replace(_SPACE, " ").encode() for i, n in enumerate(names)]
        self._lead = len(self.library.encode("\n"))

    def encode(self, stretch: str) -> list[int]:
        """Ids of a stretch that already has its leading mark, if any. A line
        break never joins its neighbours, so one in front keeps the library's own mark away."""
        return self.library.encode("\n" + stretch)[self._lead :] if stretch else []

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace")

    def states(self, text: str, at: int) -> list[tuple[int, int]]:
        """Pieces (start, end) that cover position ``at`` or end there."""
        found = []
        for start in range(max(0, at - self.longest), at):
            for end in range(at, min(len(text), start + self.longest) + 1):
                if end == start + 1 or text[start:end].replace(" ", _SPACE) in self.normal:
                    found.append((start, end))
        return found

    def _joined(self, text: str, entry: tuple[int, int], exit_: tuple[int, int]) -> bool:
        """Whether the encoding of entry.start to exit.end begins and ends with these pieces."""
        if entry[1] > exit_[0]:
            return entry == exit_
        whole = self.encode(text[entry[0] : exit_[1]])
        first, last = self.encode(text[slice(*entry)]), self.encode(text[slice(*exit_)])
        return whole[: len(first)] == first and whole[len(whole) - len(last) :] == last

    def free_cut(self, text: str, start: int, end: int, step: int) -> int | None:
        """The first position, going by ``step``, that no piece can cover."""
        for at in range(start, end, step):
            if text[at - 1 : at + 1].replace(" ", _SPACE) not in self.bonds:
                return at
        return None

    def transfer(self, text: str, entries: list[tuple[int, int]], exits: list[tuple[int, int]]) -> np.ndarray:
        """Max-plus weights from entry to exit states of a chunk."""
        out = np.full((len(entries), len(exits)), -np.inf)
        low, high = max(e[1] for e in entries) + 1, min(e[0] for e in exits)
        first = self.free_cut(text, low, high, 1)
        if first is None:
            for i, entry in enumerate(entries):
                for j, exit_ in enumerate(exits):
                    if self._joined(text, entry, exit_):
                        out[i, j] = 0
            return out
        last = self.free_cut(text, high, first - 1, -1)
        into = [self._starts(text, entry, first) for entry in entries]
        onward = [self._ends(text, last, exit_) for exit_ in exits]
        out[np.ix_(np.flatnonzero(into), np.flatnonzero(onward))] = 0
        return out

    def _starts(self, text: str, entry: tuple[int, int], upto: int) -> bool:
        own = self.encode(text[slice(*entry)])
        return self.encode(text[entry[0] : upto])[: len(own)] == own

    def _ends(self, text: str, since: int, exit_: tuple[int, int]) -> bool:
        own, whole = self.encode(text[slice(*exit_)]), self.encode(text[since : exit_[1]])
        return whole[len(whole) - len(own) :] == own


@functools.lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at every boundary on the best path through max-plus matrices."""
    weights, back = matrices[0].max(axis=0), []
    for matrix in matrices[1:]:
        through = weights[:, None] + matrix
        back.append(through.argmax(axis=0))
        weights = through.max(axis=0)
    states = [int(weights.argmax())]
    for choice in reversed(back):
        states.append(int(choice[states[-1]]))
    return states[::-1]


def _chunks(text: str, size: int, margin: int) -> Iterator[tuple[int, int, int, str]]:
    """(number, start of the context, chunk start, context) of a marked text."""
    for number, at in enumerate(range(0, len(text), size)):
        since = max(0, at - margin)
        yield number, since, at, text[since : at + size + margin]


def encode_documents(docs: DataFrame, vocabulary: str | None = None, size: int = CHUNK_CHARS) -> DataFrame:
    """Piece ids of every document: doc_id, chunk (from 0) and ids.

    A document's ids are those of its chunks in order, exactly as the library
    encodes the whole text. Null and empty texts have one chunk without ids.
    Documents of up to ``size`` characters are one chunk. Every row is encoded
    on its own, also if its doc_id is null or repeated.
    """
    path = vocabulary or tokenizer_path("piece_bpe_32k.model")
    slim = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    short, long = slim.where(F.length("text") < size), slim.where(F.length("text") >= size)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_codec(path).library
        for rows in slices(batches, "text", _SLICE_BYTES):
            ids = [np.array(library.encode(text), np.int32) for text in rows["text"].to_pylist()]
            yield _encoded(rows["doc_id"], pa.array(np.zeros(len(ids), np.int32)), ids)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = piece_codec(path)
        margin = 2 * codec.longest
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                marked, rows = " " + text, []
                count = -(-len(marked) // size)
                for number, since, at, context in _chunks(marked, size, margin):
                    upto = min(at + size, len(marked)) - since
                    entries = codec.states(context, at - since) if number else [(0, 0)]
                    exits = codec.states(context, upto) if number < count - 1 else [(upto, upto)]
                    rows.append((row, doc_id, number, context, np.array(entries).ravel(), np.array(exits).ravel(), codec.transfer(context, entries, exits).ravel()))
                    if len(rows) == 64:
                        yield table(rows)
                        rows = []
                yield table(rows)

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    columns = ["row", "doc_id", "chunk", "context", "entries", "exits", "weights"]
    parts = store_table(long.withColumn("row", F.monotonically_increasing_id()).mapInPandas(cut, "row long, doc_id long, chunk int, context string, entries array<int>, exits array<int>, weights array<double>"), "chunks")

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exits = []
            for steps in batch["steps"].to_pylist():
                exits.append(best_states([np.reshape(step["weights"], (step["n_in"], -1)) for step in steps]))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(exits, pa.list_(pa.int32()))], names=["row", "states"])

    step = F.struct("chunk", (F.size("entries") / 2).cast("int").alias("n_in"), "weights")
    documents = parts.groupBy("row").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    traced = documents.mapInArrow(trace, "row long, states array<int>").select("row", F.posexplode("states").alias("chunk", "exit"), "states")
    traced = traced.select("row", "chunk", F.when(F.col("chunk") == 0, 0).otherwise(F.get("states", F.col("chunk") - 1)).alias("entry"), "exit")

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(path)
        for rows in slices(batches, "context", _SLICE_BYTES):
            columns = [rows[name].to_pylist() for name in ("context", "start", "end")]
            ids = [np.array(codec.encode(text[start:end]), np.int32) for text, start, end in zip(*columns)]
            yield _encoded(rows["doc_id"], rows["chunk"], ids)

    start, end = F.get("entries", 2 * F.col("entry") + 1), F.get("exits", 2 * F.col("exit") + 1)
    joined = parts.join(traced, ["row", "chunk"]).select("doc_id", "chunk", "context", start.alias("start"), end.alias("end"))
    return short.mapInArrow(encode, _ENCODED).unionByName(joined.mapInArrow(between, _ENCODED))


def _encoded(doc_id: pa.Array, chunk: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
    offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
    lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))
    return pa.RecordBatch.from_arrays([doc_id, chunk, lists], names=["doc_id", "chunk", "ids"])


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``text``, the stretch of the document that each chunk's ids stand for.

    A column ``text`` that is there already is an error.
    """
    if "text" in encoded.columns:
        raise ValueError("encoded documents already have a column named text")
    path = vocabulary or tokenizer_path("piece_bpe_32k.model")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(path)
        for rows in slices(batches, "ids", _SLICE_BYTES):
            texts = [codec.decode(ids.values.to_numpy()) for ids in rows["ids"]]
            texts = [text[1:] if first == 0 else text for text, first in zip(texts, rows["chunk"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*rows.schema.names, "text"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())]))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of all documents, and the text decoded from them."""
    return decode_documents(encode_documents(load_table(spark, tables_dir, "documents")))
