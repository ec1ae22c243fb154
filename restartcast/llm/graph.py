"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restartcast.session import reliable_checkpoint


def _with_least(links: DataFrame) -> DataFrame:
    """Links (a, b) in which b takes the place of its group: a's smallest neighbour, a itself included, as ``least``."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and loops do
    not matter.  Returns ``node`` and ``component`` for every node that has a
    link to another one.  An empty table gives an empty result.

    Larger neighbours, then smaller ones, are hung on the smallest neighbour
    until every component is a star.  Groups are only reduced to their minimum,
    never gathered, so a node may have any number of links.  Each pass is
    written to the shared checkpoint folder.
    """
    links = reliable_checkpoint(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = hung.distinct()
        small = _with_least(hung)
        small = small.select("a", F.col("least").alias("b")).union(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = reliable_checkpoint(small.distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
