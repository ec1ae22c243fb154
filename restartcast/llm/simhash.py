"""Near-duplicate documents by SimHash fingerprints and an inverted index over their byte positions.

A fingerprint has 64 bits in eight bytes.  Two fingerprints that differ in at
most three bits differ in at most three bytes, so they share at least five
positional bytes.  The index finds pairs that share some, tallies all the
positional bytes they share, keeps those with the guaranteed five and verifies
the bit distance of these.

A list for one byte would hold 1/256 of all fingerprints.  Lists are therefore
kept for three positional bytes at once: of any six positions, such a pair
shares at least three.  A list that is still too long is divided by two more of
the remaining five positions, of which the pair shares at least two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restartcast.llm.graph import components
from restartcast.session import output_folder, reliable_checkpoint

BYTES = 8


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for null and for texts without words.

    Words are split at ASCII white space, with A-Z in lower case.  Every run of
    ``shingle`` words counts, repeats included; a shorter text is one run.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    runs = max(1, len(words) - shingle + 1)
    spans = zip(starts[:runs].tolist(), ends[-runs:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans), np.uint64, runs)
    ones = np.zeros(64, np.int64)
    for at in range(0, runs, 65536):
        ones += np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id") -> DataFrame:
    """The long column ``key`` and ``fingerprint`` (long) of every row of ``docs``."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({key: b[key], "fingerprint": np.array([fingerprint(t, shingle) for t in b["text"]], np.int64)})

    return docs.select(key, "text").mapInPandas(hashed, f"`{key}` long, fingerprint long")


def _byte(position: int) -> Column:
    return F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(F.lit(255).cast("long"))


def _key(label: int, positions: tuple[int, ...]) -> Column:
    """The bytes at some positions with a label for the positions, as one long."""
    key = F.lit(label).cast("long")
    for p in positions:
        key = F.shiftleft(key, 8).bitwiseOR(_byte(p))
    return key


def postings(prints: DataFrame, longest: int) -> DataFrame:
    """Index entries (``key``, ``fingerprint``) of distinct fingerprints; lists of over ``longest`` entries are divided."""
    sets = list(combinations(range(6), 3))
    entries = prints.select("fingerprint", F.posexplode(F.array(*[_key(i, s) for i, s in enumerate(sets)])).alias("set", "key"))
    entries = reliable_checkpoint(entries)
    long_lists = entries.groupBy("key").count().where(F.col("count") > longest).select("key")
    finer = None
    for i, s in enumerate(sets):
        rest = [p for p in range(BYTES) if p not in s]
        keys = F.array(*[_key(1024 + 10 * i + j, (*s, *more)) for j, more in enumerate(combinations(rest, 2))])
        finer = F.when(F.col("set") == i, keys) if finer is None else finer.when(F.col("set") == i, keys)
    short = entries.join(long_lists, "key", "left_anti").select("key", "fingerprint")
    divided = entries.join(long_lists, "key", "left_semi").select(F.explode(finer).alias("key"), "fingerprint")
    return short.union(divided)


def _linked(prints: np.ndarray, lists: np.ndarray, distance: int) -> np.ndarray:
    """Links that connect all near fingerprints of each list, at most one for each entry.

    Entries lie sorted by list.  Each is compared with the next, the next but
    one and so on; pairs that are connected already are not compared again.
    """
    n = len(prints)
    root = np.arange(n)
    links = []
    octets = prints.view(np.uint8).reshape(n, BYTES)
    at = np.arange(n)
    for step in range(1, n):
        at = at[at + step < n]
        at = at[lists[at] == lists[at + step]]
        if not len(at):
            break
        open_ = at[root[at] != root[at + step]]
        tally = (octets[open_] == octets[open_ + step]).sum(axis=1)
        kept = open_[tally >= BYTES - distance]
        differing = np.bitwise_count(prints[kept] ^ prints[kept + step])
        for i in kept[differing <= distance].tolist():
            a, b = i, i + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + step))
        while (root[root] != root).any():
            root = root[root]
    return np.array(links, np.int64).reshape(-1, 2)


def near_links(prints: DataFrame, distance: int = 3, longest: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints at most ``distance`` (up to 3) bits apart."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for b in batches:
            held.append(b)
            if b["key"].iloc[0] == b["key"].iloc[-1] == held[0]["key"].iloc[0]:
                continue
            whole = pd.concat(held)
            last = (whole["key"] == whole["key"].iloc[-1]).to_numpy()
            held = [whole[last]]
            yield found(whole[~last])
        if held:
            yield found(pd.concat(held))

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        prints = np.ascontiguousarray(rows["fingerprint"].to_numpy(np.int64))
        links = _linked(prints.view(np.uint64), rows["key"].to_numpy(), distance)
        return pd.DataFrame({"a": prints[links[:, 0]], "b": prints[links[:, 1]]})

    if not 0 <= distance <= 3:
        raise ValueError("the index guarantees its minimum of shared bytes for distances from 0 to 3")
    lists = postings(prints, longest).repartition("key").sortWithinPartitions("key")
    return lists.mapInPandas(search, "a long, b long")


def _with_components(prints: DataFrame, distance: int, longest: int) -> DataFrame:
    """``prints``, one row for each ``fingerprint``, with the ``component`` that near fingerprints share."""
    linked = components(near_links(prints.select("fingerprint"), distance, longest))
    members = prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return members.withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, longest: int = 20_000) -> DataFrame:
    """Fingerprint and group of every document.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.
    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``: the smallest ``doc_id`` that can be reached over links
    between fingerprints at most ``distance`` bits apart.  Null texts, empty
    texts and texts without words have the fingerprint 0 and link like others.
    Repeated rows each get their row.  An empty table gives an empty result.
    """
    hashed = reliable_checkpoint(fingerprints(docs, shingle))
    prints = reliable_checkpoint(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    members = _with_components(prints, distance, longest)
    named = members.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = reliable_checkpoint(members.join(named, "component").select("fingerprint", "component_id"))
    return hashed.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 3, longest: int = 20_000) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group, all columns kept.

    It is the row of smallest ``doc_id``, null last; of rows that repeat this
    ``doc_id``, one stays.  Rows are numbered once and written to the shared
    checkpoint folder, so that a number always means the same row.
    """
    numbered = output_folder(docs.sparkSession, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(numbered)
    rows = docs.sparkSession.read.parquet(numbered)
    hashed = reliable_checkpoint(fingerprints(rows, shingle, "_row"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    prints = reliable_checkpoint(hashed.join(rows.select("_row", "doc_id"), "_row").groupBy("fingerprint").agg(first))
    kept = _with_components(prints, distance, longest).groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(kept.select(F.col("first._row").alias("_row")), "_row", "left_semi").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, fingerprints at most three bits apart."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
