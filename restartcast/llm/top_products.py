"""Exact search for the highest inner products by an impact-ordered index.

Components are whole numbers.  The index of a block of vectors holds them by
impact: all components of at least half the largest power of two first, then
those of at least a quarter, and so on.  A search adds up the products of one
impact level after the other for all its queries.  What is still to come of a
vector has a known length, which bounds how far any score can move.  A query
stops when the vectors that can still be among its best are proven few; these
are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restartcast.llm.vectors import EVERY, best_of_each, ranked, usable


class ImpactIndex:
    """The components of a block of vectors in levels of falling impact."""

    def __init__(self, vectors: np.ndarray):
        """``vectors`` has whole numbers, one vector in each row."""
        self.vectors = vectors
        size = np.abs(vectors)
        level = np.frexp(size.astype(float))[1]
        self.levels = []
        for at in sorted(set(level[size > 0].tolist()), reverse=True):
            left = np.where(level < at, vectors, 0).astype(float)
            self.levels.append((np.where(level == at, vectors, 0).astype(float), np.sqrt((left**2).sum(axis=1))))

    def search(self, queries: np.ndarray, k: int, few: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, vector and exact product of all pairs that can be among a query's ``k`` highest.

        A query stops once at most ``few * k`` vectors are left, or all levels are done.
        """
        n = len(self.vectors)
        open_, sums = np.arange(len(queries)), np.zeros((len(queries), n))
        length = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        pairs = [] if self.levels else [np.argwhere(sums == 0)]
        for step, (segment, rest) in enumerate(self.levels, 1):
            sums += queries[open_].astype(float) @ segment.T
            slack = length[open_, None] * rest * (1 + 1e-9) + 1e-6 * (1 + np.abs(sums))
            least = np.partition(sums - slack, n - k, axis=1)[:, n - k] if n > k else np.full(len(open_), -np.inf)
            possible = sums + slack >= least[:, None]
            done = (possible.sum(axis=1) <= few * k) | (step == len(self.levels))
            who, which = np.nonzero(possible & done[:, None])
            pairs.append(np.stack((open_[who], which), axis=1))
            open_, sums = open_[~done], sums[~done]
            if not len(open_):
                break
        query, vector = np.concatenate(pairs).T
        return query, vector, (queries[query] * self.vectors[vector]).sum(axis=1)


def highest_products(vectors: DataFrame, k: int = 10, scale: int = 1024, block: int = 1024, queries_each: int = 4096) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` needs ``vec_id`` and ``embedding``; further columns are
    ignored.  A component x counts as floor(``scale`` * x).  Queries are the
    rows whose id is a multiple of 100.  Vectors that are null or empty or have
    a null or non-finite component take no part; vectors of different length
    do not meet.  Ties go to the smaller id, and a query with fewer candidates
    gets them all.  Rows that repeat an id count as one row each, but never
    answer their own id.

    Blocks of about ``block`` rows each meet blocks of about ``queries_each``
    queries, so no task holds more, whatever the number of either.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", whole.alias("vector"), F.size("embedding").alias("length"))
    is_query = F.col("vec_id") % EVERY == 0
    n, asked = rows.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    blocks, query_blocks = -(-n // block) or 1, -(-asked // queries_each) or 1
    place = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    indexed = rows.withColumn("part", place(blocks)).withColumn("asked", every(query_blocks))
    queries = rows.where(is_query).withColumn("asked", place(query_blocks)).withColumn("part", every(blocks))

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, names = own["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        index = ImpactIndex(np.stack(own["vector"].to_numpy()))
        # The query's own rows are among the answers, so as many more are asked for.
        spare = int(pd.Series(ids[ids % EVERY == 0]).value_counts().max()) if (ids % EVERY == 0).any() else 0
        query, vector, score = index.search(np.stack(asked["vector"].to_numpy()), k + spare)
        other = names[query] != ids[vector]
        query, vector, score = query[other], vector[other], score[other]
        best = best_of_each(query, (-score, ids[vector]), k)
        return pd.DataFrame({"query_id": names[query[best]], "vec_id": ids[vector[best]], "score": score[best]})

    keys = ("length", "part", "asked")
    found = indexed.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    return ranked(found, F.desc("score"), k)


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten highest inner products of every hundredth embedding with all others, exact in steps of 1/1024."""
    return highest_products(spark.read.parquet(f"{folder}/embeddings.parquet"))
