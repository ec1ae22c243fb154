"""Centroid clustering on whole numbers, with products that are kept and only corrected.

Every vector keeps its exact inner product with each centroid.  When centroids
move, a product changes by the vector's components times the steps of the
centroid, and only components that the centroid changed take part.  The nearest
centroid follows from the products and the lengths, without a distance being
worked out from the start again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restartcast.session import reliable_checkpoint

#: Components must be smaller than this, so that every squared distance fits 64 bits.
LARGEST = 2.0**17
#: Rounds between two tables written to the shared folder; executors keep those in between.
WRITTEN_EVERY = 5


def _numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """An array column without nulls as a matrix of 64-bit whole numbers."""
    column = batch.column(name)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel(), kind))


def corrected(steps: np.ndarray, centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batches with their products after the centroids moved by ``steps``, and each vector's nearest one of ``centroids``."""
    lengths = (centroids**2).sum(axis=1)

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            vectors, products = _numbers(b, "vector"), _numbers(b, "products").copy()
            for c, step in enumerate(steps):
                changed = np.flatnonzero(step)
                products[:, c] += vectors[:, changed] @ step[changed]
            apart = lengths - 2 * products
            nearest = apart.argmin(axis=1)
            distance = apart[np.arange(len(apart)), nearest] + (vectors**2).sum(axis=1)
            columns = [b.column("vec_id"), b.column("vector"), _lists(products, pa.int64()), pa.array(nearest.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "products", "cluster", "distance"])

    return correct


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, components: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """The cluster of every vector after ``rounds`` of moving ``k`` centroids to the middle of their vectors.

    ``vectors`` needs ``vec_id`` and ``embedding``; further columns are
    ignored.  A component x counts as floor(``scale`` * x).  Vectors take part
    that have exactly ``components`` components, none of them null, not finite
    or of a size of 131,072 and more.  The first centroids are the vectors of
    least sha256 of ``seed:vec_id``, null ids last; with fewer than ``k``
    vectors there are as many centroids.  Ties go to the smaller number, and a
    centroid without vectors stays where it is.  Equal rows each get their row,
    and an empty table gives an empty result.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (its sums over the cluster and over all) and
    ``centroid_sha256``, of the components in decimal, joined by commas.

    The driver holds nothing but centroids and their sums.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = vectors.where((F.size("embedding") == components) & fits).select("vec_id", whole.alias("vector"))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(place.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(len(first), components)

    state = rows.withColumn("products", F.array_repeat(F.lit(0).cast("long"), max(1, len(first))))
    schema = "vec_id long, vector array<int>, products array<long>, cluster int, distance long"
    sums = [F.sum(F.col("vector")[i].cast("long")) for i in range(components)]
    steps, kept = centroids, None
    for n in range(rounds if len(first) else 0):
        state = state.mapInArrow(corrected(steps, centroids), schema)
        state = reliable_checkpoint(state) if n % WRITTEN_EVERY == WRITTEN_EVERY - 1 else state.persist()
        moved = centroids.copy()
        for c, count, *total in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
            moved[c] = [t // count for t in total]
        steps, centroids = moved - centroids, moved
        if kept is not None:
            kept.unpersist()
        kept = state
    if not len(first):
        return state.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in _RESULT.items()])
    state = reliable_checkpoint(state.mapInArrow(corrected(steps, centroids), schema).select("vec_id", "cluster", "distance"))
    if kept is not None:
        kept.unpersist()

    inertia = dict(state.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values: F.get(F.array(*values), F.col("cluster"))
    return state.select(
        "vec_id", "cluster", "distance",
        of_cluster([F.lit(int(inertia.get(c, 0))).cast("long") for c in range(len(names))]).alias("cluster_inertia"),
        F.lit(int(sum(inertia.values()))).cast("long").alias("inertia"),
        of_cluster([F.lit(n) for n in names]).alias("centroid_sha256"),
    )


_RESULT = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid_sha256": "string"}


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings of 64 components after ten rounds."""
    return cluster(spark.read.parquet(f"{folder}/embeddings.parquet"))
