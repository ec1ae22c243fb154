"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves a bounded sample again and again by a plane between two random
points.  All rows are then dealt to the leaves of all trees.  A query walks the
whole forest with one priority queue: the branch whose plane it is least on the
wrong side of comes next, whichever tree it belongs to.  The rows of the leaves
reached are ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restartcast.llm.vectors import EVERY, best_of_each, matrix, ranked, usable
from restartcast.session import reliable_checkpoint


class Forest:
    """Trees whose inner nodes are planes.  Children below zero are leaves, numbered over all trees."""

    def __init__(self, sample: np.ndarray, trees: int, leaf: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.planes, self.offsets, self.children = [], [], []
        self.leaves = 0
        self.roots = [self._grow(sample, np.arange(len(sample)), leaf, rng) for _ in range(trees)]
        self.planes = np.array(self.planes).reshape(len(self.children), sample.shape[1])
        self.offsets = np.array(self.offsets)
        self.children = np.array(self.children).reshape(-1, 2)

    def _grow(self, sample: np.ndarray, at: np.ndarray, leaf: int, rng: np.random.Generator) -> int:
        for _ in range(5 if len(at) > leaf else 0):
            a, b = sample[rng.choice(at, 2, replace=False)]
            if not (length := np.linalg.norm(a - b)):
                continue
            side = sample[at] @ ((a - b) / length)
            offset = np.median(side)
            if 0 < (right := side > offset).sum() < len(at):
                node = len(self.children)
                self.planes.append((a - b) / length)
                self.offsets.append(offset)
                self.children.append((0, 0))
                self.children[node] = self._grow(sample, at[~right], leaf, rng), self._grow(sample, at[right], leaf, rng)
                return node
        self.leaves += 1
        return -self.leaves

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree (vectors x trees)."""
        out = np.empty((len(vectors), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            node = np.full(len(vectors), root)
            while len(inner := np.flatnonzero(node >= 0)):
                here = node[inner]
                right = np.einsum("ij,ij->i", vectors[inner], self.planes[here]) > self.offsets[here]
                node[inner] = self.children[here, right.astype(int)]
            out[:, tree] = node
        return out

    def search(self, query: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves that one queue over all trees reaches."""
        side = self.planes @ query - self.offsets
        queue = [(0.0, root) for root in self.roots]
        queue.sort()
        found = []
        while queue and len(found) < visits:
            wrong, node = heappop(queue)
            while node >= 0:
                right = int(side[node] > 0)
                heappush(queue, (max(wrong, abs(side[node])), int(self.children[node, 1 - right])))
                node = int(self.children[node, right])
            found.append(node)
        return found


def fit_forest(rows: DataFrame, trees: int, cells: int, sampled: int, seed: int = 0) -> Forest | None:
    """A forest of about ``cells`` leaves a tree over at most ``sampled`` rows, those of least seeded hash; None without rows."""
    sample = rows.select("embedding", F.xxhash64(F.lit(seed), "vec_id").alias("place")).orderBy("place").limit(sampled).select("embedding").toPandas()
    return Forest(matrix(sample["embedding"]), trees, max(64, -(-len(sample) // cells)), seed) if len(sample) else None


def in_blocks(members: DataFrame, queries: DataFrame, block: int, queries_each: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``part`` and ``asked``, so that each member of a leaf meets each of its queries once.

    Groups by ``leaf``, ``part`` and ``asked`` hold about ``block`` members and ``queries_each`` queries at most.
    """
    count = lambda rows, each, name: F.broadcast(rows.groupBy("leaf").agg(F.ceil(F.count("*") / each).alias(name)))  # a row for each leaf
    sizes = count(members, block, "parts"), count(queries, queries_each, "blocks")
    place = lambda of: F.pmod(F.xxhash64("vec_id"), F.col(of))
    every = lambda of: F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))
    sized = lambda rows: rows.join(sizes[0], "leaf").join(sizes[1], "leaf")
    members = sized(members).withColumn("part", place("parts")).withColumn("asked", every("blocks"))
    queries = sized(queries).withColumn("part", every("parts")).withColumn("asked", place("blocks"))
    return members.drop("parts", "blocks"), queries.drop("parts", "blocks")


def nearest(vectors: DataFrame, k: int = 10, trees: int = 6, cells: int = 64, visits: int = 72, sampled: int = 50_000, block: int = 2048, queries_each: int = 2048) -> DataFrame:
    """About the ``k`` nearest other rows of each query by Euclidean distance.

    ``vectors`` needs ``vec_id`` and ``embedding``; further columns are
    ignored.  Queries are the rows whose id is a multiple of 100.  Vectors that
    are null, empty or zero or have a null or non-finite component take no
    part, nor do those of another length than the first of the sample.  Ties go
    to the smaller id.  ``score`` is the exact distance.

    Each tree has about ``cells`` leaves, fewer where they would hold under 64 rows, and a query reads ``visits`` leaves of
    the forest.  On vectors without any structure, the hardest case, the
    defaults find more than nine in ten of the true neighbours but read over
    half of the rows; clustered vectors allow more cells.

    A leaf of more than ``block`` rows, as many equal vectors make it, is read
    in parts; none of its rows is left out.  The queries that reach a leaf are
    dealt into blocks of about ``queries_each``, so no task holds more than one
    part and one block, whatever the number of either.  Where the leaves reached hold
    fewer than ``k`` other rows, a query gets these.
    """
    answer = "query_id long, rank int, vec_id long, score double"
    rows = vectors.where(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], answer)
    rows = rows.where(F.size("embedding") == length["length"])
    shared = vectors.sparkSession.sparkContext.broadcast(fit_forest(rows, trees, cells, sampled))

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            leaves = shared.value.leaves_of(matrix(b["embedding"]))
            yield b.loc[b.index.repeat(leaves.shape[1])].assign(leaf=leaves.ravel())

    def walked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [shared.value.search(q, visits) for q in matrix(b["embedding"])]
            yield b.loc[b.index.repeat([len(f) for f in found])].assign(leaf=[leaf for f in found for leaf in f])

    schema = "vec_id long, embedding array<double>, leaf long"
    rows = rows.withColumn("embedding", F.col("embedding").cast("array<double>"))
    members = reliable_checkpoint(rows.mapInPandas(dealt, schema))
    queries = reliable_checkpoint(rows.where(F.col("vec_id") % EVERY == 0).mapInPandas(walked, schema))
    members, queries = in_blocks(members, queries, block, queries_each)

    def ranked_leaf(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        ids, names, x = own["vec_id"].to_numpy(), asked["vec_id"].to_numpy(), matrix(own["embedding"])
        distance = np.stack([np.sqrt(((x - q) ** 2).sum(axis=1)) for q in matrix(asked["embedding"])])
        query, vector = np.nonzero(names[:, None] != ids)
        score = distance[query, vector]
        best = best_of_each(query, (score, ids[vector]), k)
        return pd.DataFrame({"query_id": names[query[best]], "vec_id": ids[vector[best]], "score": score[best]})

    keys = ("leaf", "part", "asked")
    found = members.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(ranked_leaf, "query_id long, vec_id long, score double")
    return ranked(found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), F.asc("score"), k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the ten nearest other embeddings of every hundredth one, with their distances."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"))
