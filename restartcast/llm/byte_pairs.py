"""Byte-level byte-pair encoding and decoding with Spark's own functions.

A rank file gives each token's bytes and its number, which is also its merge
rank.  A word is an array of its bytes; folding over the array merges, again
and again, the neighbours whose joint bytes have the lowest rank.  The ranks
are a literal in the plan.  Bytes are written as the characters of the same
numbers (Latin-1), since map keys are compared fastest as strings.

Such a fold takes some hundred microseconds.  It therefore runs over the most
frequent distinct words of a corpus, whose tokens then go to the tasks that
read the texts; these merge a rarer word by the same ranks when they first
meet it.  Either way gives the same tokens.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from restartcast.llm.token_counts import merge, split_words
from restartcast.session import reliable_checkpoint

#: Marks between lists, around their entries and before values; none is a Latin-1 character.
LIST, ITEM, VALUE = "\u241e", "\u241f", "\u2192"
#: Distinct rarer words whose tokens a task remembers before it starts anew; this bounds memory and changes no result.
REMEMBERED = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their numbers from a rank file: per line the bytes in base64, a space and the number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pair_merges(ranks: dict[bytes, int]) -> dict[tuple[int, int], tuple[int, int]]:
    """For each two tokens whose joint bytes are a token too: its rank and number, which are the same."""
    merges = {}
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None:
                merges[left, right] = rank, rank
    return merges


def _lookup_table(items: dict[str, str]) -> Column:
    """A literal map from strings to strings, dealt into short lists by a checksum of the key.

    Spark searches a map from end to end, so the lists are the elements of one
    literal array, each a string of entries.  No key or value may hold the marks.
    """
    size = 1 << max(4, len(items).bit_length())
    lists = [ITEM] * size
    for key, value in items.items():
        lists[zlib.crc32(key.encode()) % size] += key + VALUE + value + ITEM
    return F.split(F.lit(LIST.join(lists)), LIST)


def _find(table: Column, key: Column) -> Column:
    entries = F.get(table, (F.crc32(key.cast("binary")) % F.size(table)).cast("int"))
    at = F.instr(entries, F.concat(F.lit(ITEM), key, F.lit(VALUE)))
    return F.when(at > 0, F.substring_index(F.substring(entries, at + F.length(key) + 2, F.lit(1 << 30)), ITEM, 1))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` standing in the plan once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _fold(ranks: Column, word: Column) -> Column:
    """Token numbers of one word: ranked merges folded over its bytes."""
    number = lambda piece: _find(ranks, piece).cast("int")
    joint = lambda a, b: number(F.concat(a, b))

    def merge(s: Column, _: Column) -> Column:
        lowest = F.array_min(F.transform(s["ranks"], lambda rank, i: rank.cast("long") * (1 << 31) + i))
        return _with((lowest % (1 << 31)).cast("int") + 1, lambda at: F.when(at > 0, merged(s, at)).otherwise(s))

    def merged(s: Column, at: Column) -> Column:
        pieces, ranks = s["pieces"], s["ranks"]
        piece = F.concat(F.get(pieces, at - 1), F.get(pieces, at))
        before = F.when(at > 1, F.array(joint(F.get(pieces, at - 2), piece))).otherwise(F.array().cast("array<int>"))
        head = lambda items, n: F.slice(items, F.lit(1), F.greatest(n, F.lit(0)))
        tail = lambda items: F.slice(items, at + 2, F.size(items))
        return F.struct(
            F.concat(head(pieces, at - 1), F.array(piece), tail(pieces)).alias("pieces"),
            F.concat(head(ranks, at - 2), before, F.array(joint(piece, F.get(pieces, at + 1))), tail(ranks)).alias("ranks"),
        )

    def folded(octets: Column) -> Column:
        first = F.transform(octets, lambda p, i: joint(p, F.get(octets, i + 1)))
        state = F.struct(octets.alias("pieces"), first.alias("ranks"))
        return F.aggregate(octets, state, merge, lambda s: F.transform(s["pieces"], lambda p: number(p)))

    latin = F.decode(F.encode(word, "UTF-8"), "ISO-8859-1")
    return _with(latin, lambda w: _with(number(w), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(_with(F.split(w, ""), folded))))


class BytePairs:
    """Encoding and decoding columns for one set of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._ranks = _lookup_table({token.decode("latin-1"): str(rank) for token, rank in ranks.items()})
        pieces = [""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            pieces[rank] = token.hex()
        self._pieces = F.split(F.lit(" ".join(pieces)), " ")

    def fold(self, word: Column) -> Column:
        """Token numbers of a column of single words."""
        return _with(self._ranks, lambda ranks: _fold(ranks, word))

    def frequent_words(self, docs: DataFrame, text: str, most: int, sampled: int) -> dict[str, bytes]:
        """Tokens (as 32-bit numbers) of the words that make up at least one in ``most`` of about ``sampled`` texts; never more than ``most``."""

        def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                found = Counter(w for t in b[text] if t for w in split_words(t) if len(w) <= 64)
                yield pd.DataFrame({"word": found.keys(), "n": found.values()}).astype({"word": object, "n": "int64"})

        every = max(1, docs.count() // sampled)
        sample = docs.select(text).where(F.pmod(F.xxhash64(text), F.lit(every)) == 0)
        counts = reliable_checkpoint(sample.mapInPandas(words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
        total = counts.agg(F.sum("n")).first()[0] or 0
        top = counts.where(F.col("n") * most >= total).select("word").repartition(12)
        return {r["word"]: np.array(r["ids"], np.int32).tobytes() for r in top.select("word", self.fold(F.col("word")).alias("ids")).collect()}

    def encode(self, docs: DataFrame, text: str = "text", frequent: int = 200_000, sampled: int = 20_000) -> DataFrame:
        """``docs`` with ``ids``, the token numbers of ``text``; null and empty texts have none.

        ``frequent`` and ``sampled`` bound the distinct words that are folded
        ahead; they change the time taken, never the result.
        """
        shared = docs.sparkSession.sparkContext.broadcast((self.ranks, self.frequent_words(docs, text, frequent, sampled)))

        def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ranks, known = shared.value
            merges = pair_merges(ranks)
            octets = [ranks[bytes([i])] for i in range(256)]
            rare: dict[str, bytes] = {}

            def tokens(word: str) -> bytes:
                symbols = [octets[b] for b in word.encode()]
                merge(symbols, merges)
                rare[word] = found = np.array([s for s in symbols if s is not None], np.int32).tobytes()
                return found

            for b in batches:
                for at in range(0, b.num_rows, 512):
                    part = b.slice(at, 512)
                    if len(rare) > REMEMBERED:
                        rare.clear()
                    ids = [b"".join([known.get(w) or rare.get(w) or tokens(w) for w in split_words(t or "")]) for t in part.column(text).to_pylist()]
                    ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                    yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "ids"])

        schema = StructType([*docs.schema.fields, StructField("ids", ArrayType(IntegerType()))])
        return docs.mapInArrow(encoded, schema)

    def decode(self, ids: Column) -> Column:
        """The bytes that token numbers stand for."""
        return F.unhex(F.array_join(_with(self._pieces, lambda pieces: F.transform(ids, lambda i: F.get(pieces, i))), ""))


def encoded_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokens of every document and a proof that they decode to its text.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.  Null
    and empty texts have no tokens.  Repeated rows each get their row.
    """
    pairs = BytePairs(read_ranks(ranks_path))
    encoded = pairs.encode(docs.select("doc_id", "text"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(pairs.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def byte_pair_encoding(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of tokens and decoded bytes of every document, by the multilingual rank file.

    ``tokenizers`` is the folder of the file; by default TOKENIZER_DIR names it.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encoded_documents(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
