"""Fixity audit of web archives (WARC): where do two replicas of the same files differ?

Every record is hashed, and a file's records, in order of their offsets, are
hashed again by ranges of bytes.  Ranges are joined to larger ones, up to one
root for each file.  Equal roots prove equal files.  Where roots differ, only
the ranges that differ are opened, level by level, down to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restartcast.session import reliable_checkpoint


def record_digests(replica: DataFrame) -> DataFrame:
    """``file``, ``offset``, ``length`` and ``digest`` of every record; a null record has length 0 and an empty digest."""
    record = F.col("record")
    return replica.select("file", "offset", F.coalesce(F.length(record), F.lit(0)).alias("length"), F.coalesce(F.sha2(record, 256), F.lit("")).alias("digest"))


def _joined(nodes: DataFrame, at: str, width: int) -> DataFrame:
    """One node for each ``width`` of ``at`` in a file: the hash of what lies in it, in order and without repeats."""
    content = F.array_join(F.transform(F.array_sort(F.collect_set(F.struct(F.col(at).alias("at"), "digest"))), lambda n: F.concat_ws(":", n["at"], n["digest"])), ",")
    return nodes.groupBy("file", F.floor(F.col(at) / width).alias("node")).agg(F.sha2(content.cast("binary"), 256).alias("digest"))


def hash_tree(records: DataFrame, levels: int, span: int, fanout: int) -> list[DataFrame]:
    """Levels of all files' trees, from ranges of ``span`` bytes up to one root for each file."""
    tree = [reliable_checkpoint(_joined(records, "offset", span))]
    for _ in range(levels):
        tree.append(reliable_checkpoint(_joined(tree[-1], "node", fanout)))
    return tree


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of either side whose digest differs from the other's or has no match."""
    a, b = (side.withColumnRenamed("digest", name) for side, name in ((left, "left_digest"), (right, "right_digest")))
    return a.join(b, keys, "full_outer").where(~F.col("left_digest").eqNullSafe(F.col("right_digest")))


def audit_replicas(left: DataFrame, right: DataFrame, span: int = 65_536, fanout: int = 16) -> DataFrame:
    """Records in which two replicas differ.

    Each replica has a row for each record: ``file``, ``offset`` (its first
    byte in the file) and ``record`` (its bytes, header included); further
    columns are ignored, as are rows without file or offset.  Returns ``file``,
    ``offset``, ``status`` ('changed', 'missing' from the right replica or
    'added' in it), ``left_digest`` and ``right_digest``.  Rows that repeat a
    record count once.  Equal or empty replicas give an empty result.

    A range holds at most as many records as it has bytes, and a node has
    ``fanout`` children, so no task gathers more than that.
    """
    sides = [reliable_checkpoint(record_digests(side.where("file IS NOT NULL AND offset IS NOT NULL"))) for side in (left, right)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides) // span
    levels = 0
    while last:
        last, levels = last // fanout, levels + 1
    a, b = (hash_tree(side, levels, span, fanout) for side in sides)
    wrong = _differing(a[-1], b[-1], ["file", "node"]).select("file", "node")
    for lower, other in zip(a[-2::-1], b[-2::-1]):
        parent = F.floor(F.col("node") / fanout)
        opened = [level.withColumn("parent", parent).join(wrong.withColumnRenamed("node", "parent"), ["file", "parent"], "left_semi") for level in (lower, other)]
        wrong = reliable_checkpoint(_differing(*(o.drop("parent") for o in opened), ["file", "node"]).select("file", "node"))
    opened = [side.withColumn("node", F.floor(F.col("offset") / span)).join(wrong, ["file", "node"], "left_semi") for side in sides]
    found = _differing(*(o.select("file", "offset", "digest").distinct() for o in opened), ["file", "offset"])
    status = F.when(F.col("right_digest").isNull(), "missing").when(F.col("left_digest").isNull(), "added").otherwise("changed")
    return found.select("file", "offset", status.alias("status"), "left_digest", "right_digest")
