"""Approximate nearest neighbours by largest inner product.

Vectors lie in the leaves of a hierarchical k-means tree. A query walks the
tree best branch first, using a priority queue, and so lists leaves from the
most promising on. How many leaves to visit is calibrated: for a sample of
queries the true neighbours are found by comparing with every vector, and
visits widen until the recall sought is reached. A query whose leaves hold too
few rows by then goes on to further ones.

The first leaves give each query enough neighbours for a floor. Further leaves
return only rows that reach it, which leaves out none of the best.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import load_table, store_table

NEIGHBOURS = 20
#: The tree is fitted on about this many vectors; visits are set with about CALIBRATION queries.
TRAINING_VECTORS = 100_000
CALIBRATION = 200
RECALL = 0.97
LEAF_ROWS = 4_096
BRANCHES = 8
#: Rows of a leaf that one task compares at once.
BLOCK_ROWS = 4_096


@dataclass
class Tree:
    """Centres of all nodes, the children of inner nodes and the numbers of leaves."""

    centres: np.ndarray
    children: list[list[int]]

    def leaves(self, query: np.ndarray, visits: int, sizes: dict[int, int] | None = None, rows: int = 0) -> list[int]:
        """The best ``visits`` leaves, best first, and further ones until they
        hold ``rows`` rows by ``sizes``."""
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < visits or held < rows):
            _, node = heapq.heappop(queue)
            own = self.children[node]
            if not own:
                found.append(node)
                held += sizes.get(node, 0) if sizes else 0
                continue
            for child, score in zip(own, self.centres[own] @ query):
                heapq.heappush(queue, (-float(score), child))
        return found

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: the nearest centre at every level."""
        at = np.zeros(len(rows), np.int64)
        open_rows = np.arange(len(rows)) if self.children[0] else np.zeros(0, np.int64)
        while len(open_rows):
            for node in np.unique(at[open_rows]):
                own = open_rows[at[open_rows] == node]
                centres = self.centres[self.children[node]]
                nearest = (rows[own] @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
                at[own] = np.array(self.children[node])[nearest]
            open_rows = open_rows[[bool(self.children[node]) for node in at[open_rows]]]
        return at


def fit_tree(rows: np.ndarray, leaf_rows: int) -> Tree:
    """Split nodes with k-means until each holds at most ``leaf_rows`` training rows."""
    draw = np.random.default_rng(7)
    centres, children, waiting = [rows.mean(axis=0)], [[]], [(0, np.arange(len(rows)))]
    while waiting:
        node, own = waiting.pop()
        if len(own) <= leaf_rows:
            continue
        parts = rows[draw.choice(own, min(BRANCHES, len(own)), replace=False)]
        for _ in range(8):
            nearest = (rows[own] @ parts.T - (parts**2).sum(axis=1) / 2).argmax(axis=1)
            parts = np.array([rows[own[nearest == i]].mean(axis=0) if (nearest == i).any() else parts[i] for i in range(len(parts))])
        groups = [own[nearest == i] for i in range(len(parts))]
        if max(map(len, groups)) == len(own):
            continue  # all rows are alike
        for group, centre in zip(groups, parts):
            if len(group):
                children[node].append(len(centres))
                waiting.append((len(centres), group))
                centres.append(rows[group].mean(axis=0))
                children.append([])
    return Tree(np.array(centres), children)


def usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to the smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _distinct(vectors: DataFrame, k: int) -> DataFrame:
    """At most k + 1 rows of each exact vector, those with the smallest ids: no other copy can be among k neighbours."""
    alike = Window.partitionBy("vector").orderBy("vec_id")
    return vectors.withColumn("__copy", F.row_number().over(alike)).where(F.col("__copy") <= k + 1).drop("__copy")


def _visits(tree: Tree, index: DataFrame, queries: pd.DataFrame, k: int, recall: float) -> int:
    """Leaves to visit so that ``queries`` find the share ``recall`` of their true neighbours."""
    wanted, names = _matrix(queries["vector"]), queries["vec_id"].to_numpy()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, leaves = batch["vec_id"].to_numpy(), batch["leaf"].to_numpy()
            scores = wanted @ _matrix(batch["vector"]).T
            scores[names[:, None] == ids[None, :]] = -np.inf
            best = [(q, leaves[i], ids[i], own[i]) for q, own in enumerate(scores) for i in _best(ids, own, k)]
            yield pd.DataFrame(best, columns=["query", "leaf", "vec_id", "score"])

    near = index.mapInPandas(compare, "query long, leaf long, vec_id long, score double")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")))
    true = ranked.where(F.col("rank") <= k).select("query", "leaf").toPandas()
    place = [{leaf: i for i, leaf in enumerate(tree.leaves(query, len(tree.centres)))} for query in wanted]
    needed = np.sort([place[q][leaf] + 1 for q, leaf in zip(true["query"], true["leaf"])])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else 1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both have vec_id and vector, of one length. A query's own row is no
    neighbour of it. Returns query_id, rank, vec_id and score, computed in
    double precision on the given vectors; ties go to the smaller vec_id.
    Unusable vectors (see ``usable``) take no part.
    """
    spark = vectors.sparkSession
    kept = store_table(_distinct(vectors.where(usable(F.col("vector"))), k), "vectors")
    queries = queries.where(usable(F.col("vector")))
    n = kept.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not n:
        return spark.createDataFrame([], schema)
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000))
    training = kept.where(drawn < TRAINING_VECTORS / n * 1_000_000).select("vector").toPandas()
    if not len(training):
        training = kept.limit(1).select("vector").toPandas()
    tree = fit_tree(_matrix(training["vector"]), max(8, LEAF_ROWS * len(training) // n))
    shared = spark.sparkContext.broadcast(tree)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=shared.value.assign(_matrix(batch["vector"]))) if len(batch) else batch.assign(leaf=0)

    index = store_table(kept.select("vec_id", "vector").mapInPandas(assign, "vec_id long, vector array<double>, leaf long"), "leaves")
    asked = queries.count()
    sample = queries.where(drawn < max(1, CALIBRATION / max(asked, 1) * 1_000_000)).select("vec_id", "vector").toPandas()
    visits = _visits(tree, index, sample, k, recall) if len(sample) else len(tree.centres)

    held = {row["leaf"]: row["count"] for row in index.groupBy("leaf").count().collect()}
    leaf_rows = spark.sparkContext.broadcast(held)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.leaves(query, visits, leaf_rows.value, k + 1) for query in _matrix(batch["vector"])] if len(batch) else []
            walked = batch.assign(leaf=pd.Series(found, dtype=object, index=batch.index)).explode("leaf").astype({"leaf": "int64"})
            rows = walked["leaf"].map(leaf_rows.value)
            yield walked.assign(first=rows.groupby(walked["vec_id"]).cumsum() - rows <= k)

    sizes = index.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    sizes = store_table(sizes, "leaf_sizes")
    members = index.join(sizes, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).drop("blocks")
    walked = queries.select("vec_id", "vector").mapInPandas(walk, "vec_id long, vector array<double>, leaf long, first boolean")
    visiting = walked.join(sizes, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    visiting = store_table(visiting, "visits")

    def compare(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        ids, found = rows["vec_id"].to_numpy(), []
        if len(ids):
            stored = _matrix(rows["vector"]).T
            for at in range(0, len(asking), 512):
                part = asking.iloc[at : at + 512]
                names, scores = part["vec_id"].to_numpy(), _matrix(part["vector"]) @ stored
                scores[names[:, None] == ids[None, :]] = -np.inf
                least = part["floor"].to_numpy()
                if len(ids) > k:
                    least = np.maximum(least, np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k])
                query, row = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                found.append(pd.DataFrame({"query_id": names[query], "vec_id": ids[row], "score": scores[query, row]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score"])

    def compared(asking: DataFrame) -> DataFrame:
        both = asking.groupBy("leaf", "block").cogroup(members.groupBy("leaf", "block"))
        return both.applyInPandas(compare, "query_id long, vec_id long, score double")

    def ranked(near: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    nearest = store_table(ranked(compared(visiting.where("first").withColumn("floor", F.lit(-np.inf)))), "first_neighbours")
    floors = nearest.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    further = visiting.where("NOT first").join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(-np.inf)))
    return ranked(nearest.drop("rank").unionByName(compared(further)))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = load_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
