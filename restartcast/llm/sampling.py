"""Bounded samples of documents to train on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


def least_hashed(docs: DataFrame, columns: list[str | Column], n: int, seed: int = 0) -> list[Row]:
    """``columns`` of at most ``n`` documents: those of least seeded hash of ``doc_id`` and ``text``.

    Tasks send the driver only hashes below a bound that somewhat more than
    ``n`` documents are expected to meet, so what it receives does not grow
    with the documents or the tasks.  Ties go by the columns.
    """
    bound = min(1.0, (1.2 * n + 100) / max(1, docs.count()))
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    near = docs.where(place <= int(bound * (2**64 - 1)) - 2**63) if bound < 1 else docs
    chosen = near.select(*columns)
    return near.select(place.alias("_place"), *columns).orderBy("_place", *chosen.columns).limit(n).drop("_place").collect()


def least_hashed_of_each(docs: DataFrame, label: str, columns: list[str | Column], n: int, seed: int = 0) -> list[Row]:
    """``label`` and ``columns`` of about ``n`` documents at most, with some of every label: those of least seeded hash.

    Labels share ``n`` equally; what a rare label leaves goes to the others.
    There is at least one document of each, however many labels there are.
    """
    counts = sorted((r["count"], r[label]) for r in docs.groupBy(label).count().collect())
    left, shares = n, []
    for i, (count, name) in enumerate(counts):
        share = min(count, max(1, left // (len(counts) - i)))
        left -= share
        bound = min(1.0, (1.2 * share + 100) / count)
        shares.append((name, share, min(int(bound * 2**64) - 2**63, 2**63 - 1)))
    if not shares:
        return []
    # A table of literals; one made from Python rows would start Python workers of its own kind, which then stay.
    limits = F.inline(F.array(*[F.struct(F.lit(name), F.lit(share).cast("long"), F.lit(bound).cast("long")) for name, share, bound in shares]))
    limits = docs.sparkSession.range(1).select(limits.alias("_label", "_share", "_bound"))
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    near = docs.join(F.broadcast(limits), F.col(label) == F.col("_label")).where(place <= F.col("_bound"))
    near = near.select("_label", "_share", place.alias("_place"), F.struct(label, *columns).alias("_row"))
    order = Window.partitionBy("_label").orderBy("_place", "_row")
    chosen = near.withColumn("_nth", F.row_number().over(order)).where("_nth <= _share")
    return chosen.orderBy("_label", "_nth").select("_row.*").collect()
