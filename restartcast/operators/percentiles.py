"""Exact percentiles without gathering all values of a column in one task.

A first pass finds, for each percentile, two values that surely enclose it.
Values outside all enclosures are then rounded down to the nearest bound, which
leaves the rank of every enclosed value as it was, and equal values are counted
together.  Only the enclosed values and a few bounds remain to be put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Share of the values enclosed on each side of a percentile, four times the rank error of the first pass.
MARGIN = 0.002
#: Up to so many values all are enclosed, as the margin could hold less than the two ranks a percentile lies between.
FEW = 10_000


def exact_percentiles(df: DataFrame, group: str, values: str, width: int, fractions: Sequence[float], few: int = FEW) -> DataFrame:
    """Percentiles of every place of an array column, per group: ``group``, ``place`` (from 0), ``q`` (array).

    They are interpolated linearly between order statistics.  NULLs are left
    out; a place without values gives no row.  ``fractions`` must ascend.  The
    enclosures, one row per group and place, are broadcast, so groups must be
    few, as training sets or variants are.
    """
    infinity = float("inf")
    sides = ", ".join(f"{min(1.0, max(0.0, f + side))}D" for f in fractions for side in (-MARGIN, MARGIN))
    places = (f"get({values}, {i})" for i in range(width))
    bounds = ", ".join(f"struct(count({v}) AS n, percentile_approx({v}, array({sides}), {int(4 / MARGIN)}) AS at)" for v in places)
    found = df.groupBy(group).agg(F.expr(f"array({bounds})").alias("found"))
    enclosures = found.select(group, F.posexplode("found").alias("place", "e")).select(group, "place", F.col("e.n").alias("n"), F.col("e.at").alias("at"))
    rows = df.select(group, F.posexplode(values).alias("place", "x")).where(F.col("x").isNotNull())
    x = F.col("x").cast("double")
    rounded = [
        F.when((F.col("n") <= few) | (x >= F.col("at")[2 * j]), F.least(x, F.when(F.col("n") > few, F.col("at")[2 * j + 1]).otherwise(infinity)))
        for j in range(len(fractions))
    ]
    counted = (
        rows.join(F.broadcast(enclosures), [group, "place"])
        .groupBy(group, "place", "n", F.greatest(F.lit(-infinity), *rounded).alias("x"))
        .agg(F.count(F.lit(1)).alias("times"))
    )
    ranked = counted.withColumn("end", F.sum("times").over(Window.partitionBy(group, "place").orderBy("x")))

    def at_rank(rank):
        return F.max(F.when((F.col("end") > rank) & (F.col("end") - F.col("times") <= rank), F.col("x")))

    ranks = [F.lit(float(f)) * (F.col("n") - 1) for f in fractions]
    picked = ranked.groupBy(group, "place").agg(
        F.array(*[F.struct(at_rank(F.floor(r)).alias("low"), at_rank(F.ceil(r)).alias("high"), F.max(r - F.floor(r)).alias("part")) for r in ranks]).alias("p")
    )
    return picked.select(group, "place", F.transform("p", lambda p: p["low"] * (1 - p["part"]) + p["high"] * p["part"]).alias("q"))
