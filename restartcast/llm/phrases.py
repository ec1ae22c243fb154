"""Frequent phrases by dynamic itemset counting, ranked by how strongly their parts belong together.

The corpus is dealt into shards that are scanned in turn, again and again.
Words are counted from the start.  A longer phrase is counted from the shard on
at which both its parts, without its last and without its first word, have been
seen often enough, and for one full cycle; so counts of several lengths grow in
the same scan, and each is whole once its cycle is complete.

Most phrases of a corpus occur once or twice, so while they are counted they go
by 40 bits of a hash.  A last scan counts those found frequent by their words, which
makes the result exact.  Tasks learn which phrases are frequent from a table of
fixed size: a hash points to the scan from which the phrase counts as frequent.
Phrases that share a place are counted though they need not be, which costs time
but changes no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restartcast.session import output_folder, reliable_checkpoint

#: Binary digits of the number of places in the table of frequent phrases.
PLACES = 24
#: Bytes of text that a task works on at once; a longer text makes a piece of its own.
PIECE = 4 << 20
#: Kinds of bytes: part of a word, between words, between pieces of text.
_INSIDE, _SPACE, _BREAK = range(3)
_KIND = bytes(_SPACE if b in b" \t" else _BREAK if b in b".,;:!?\n\x0b\x0c\r" else _INSIDE for b in range(256))
_BETWEEN = bytes(b for b in range(256) if _KIND[b] != _INSIDE)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The lower-case words of some texts, in order, with what is needed to count their phrases."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = bytes(memoryview(texts.buffers()[2] or b"")[ends[0] : ends[-1]])
        edges = ends - ends[0]
        kind = np.frombuffer(data.translate(_KIND), np.uint8)
        inside = kind == _INSIDE
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        # Texts lie side by side, so a word also starts and ends where a text does.
        begins, closes = (np.unique(e[(e >= 0) & (e < len(data))]) for e in (edges[:-1], edges[1:] - 1))
        first[begins], last[closes] = inside[begins], inside[closes]
        starts = np.flatnonzero(first)
        self.n = len(starts)
        per_text = np.diff(np.searchsorted(starts, edges))
        #: Whether a word and the next one lie in the same piece of text.
        self.joined = np.ones(self.n + 1, bool)
        self.joined[np.searchsorted(starts, np.flatnonzero(kind == _BREAK))] = False
        self.joined[np.cumsum(per_text)] = False
        self.joined = np.append(self.joined[1 : self.n], False)[: self.n]

        sizes = np.flatnonzero(last) - starts + 1
        spelled = data.translate(None, _BETWEEN).lower()  # of bytes, lower() changes A-Z only
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), self.n, [None, pa.py_buffer(offsets), pa.py_buffer(spelled)]).dictionary_encode()
        self.known = words.dictionary
        self.langs = langs.dictionary_encode()
        self.word, self.lang = words.indices.to_numpy(), np.repeat(self.langs.indices.to_numpy(), per_text)
        of_word = np.array([xxhash.xxh64_intdigest(w) for w in self.known.to_numpy(zero_copy_only=False)], np.uint64)
        of_lang = np.array([xxhash.xxh64_intdigest(w, 1) for w in self.langs.dictionary.to_pylist()], np.uint64)
        self.hash = of_word[self.word] ^ of_lang[self.lang]

    def hashes(self, shorter: np.ndarray | None, length: int) -> np.ndarray:
        """Hash of the phrase of ``length`` words at each position, from those of the phrases one word shorter."""
        if length == 1:
            return self.hash * _MIX
        head = shorter[: max(0, self.n - length + 1)]
        mixed = ((head ^ (head >> np.uint64(31))) + self.hash[length - 1 :]) * _MIX
        return mixed ^ (mixed >> np.uint64(29))

    def counts(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """A position of each distinct phrase of ``length`` words among those that start at ``at``, and how many there are."""
        code = self.lang[at].astype(np.int64)
        for k in range(length):
            code = pd.factorize(code * len(self.known) + self.word[at + k])[0]
        where = np.zeros(code.max(initial=-1) + 1, np.int64)
        where[code[::-1]] = at[::-1]
        return where, np.bincount(code, minlength=len(where))

    def spelled(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases at some positions, their words joined by single spaces."""
        return pc.binary_join_element_wise(*[self.known.take(pa.array(self.word[at + k])) for k in range(length)], " ")


def _in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that none has much more than ``PIECE`` bytes of text, but for single longer texts."""
    for b in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(b.column("text")), 0).to_numpy())
        cuts = np.unique(np.searchsorted(size, np.arange(PIECE, size[-1] + PIECE, PIECE)) + 1) if len(size) else []
        start = 0
        for end in cuts:
            if start < (end := min(int(end), b.num_rows)):
                yield b.slice(start, end - start)
                start = end
        if start < b.num_rows:
            yield b.slice(start)


#: Binary digits of a hash that are not kept; shorter numbers take less to shuffle, and phrases that share one are told apart in the last scan.
DROPPED = np.uint64(24)
#: A phrase's number: its hash, but for the last bits, which hold the scan it is counted from (8 bits) and its words (4).
_HASHED = pa.schema([("phrase", pa.int64()), ("n", pa.int64())])
_HASHED_SQL = "phrase long, n long"
_SPELLED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())])
_SPELLED_SQL = "lang string, phrase string, words int, n long"


def counted_in(step: int, shards: int, longest: int, frequent: bytes):
    """Counts of all phrases that are due in scan number ``step``, for ``mapInArrow`` over ``lang`` and ``text``.

    ``frequent`` holds one number for each place of the table: one more than
    the scan from which its phrases count as frequent, or 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(zlib.decompress(frequent), np.uint8)
        for b in _in_pieces(batches):
            words = Words(b.column("text"), b.column("lang"))
            hashes, together, known = None, np.ones(words.n, bool), None
            for length in range(1, min(longest, words.n) + 1):
                hashes = words.hashes(hashes, length)
                began = np.ones(words.n, np.uint8)
                if length > 1:
                    together = together[: len(hashes)] & words.joined[length - 2 : length - 2 + len(hashes)]
                    began = np.maximum(known[:-1], known[1:]) * ((known[:-1] > 0) & (known[1:] > 0) & together)
                due = (began > 0) & (step + 1 < began.astype(np.int64) + shards)
                since = (began[due] - 1).astype(np.uint64)
                code, phrase = pd.factorize(hashes[due] >> DROPPED << DROPPED | since << np.uint64(4) | np.uint64(length))
                columns = [phrase.view(np.int64), np.bincount(code, minlength=len(phrase))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_HASHED)
                if not together.any():
                    break
                known = table[hashes >> np.uint64(64 - PLACES)]

    return count


def spelled_in(longest: int, frequent: bytes):
    """Exact counts, by their words, of all phrases at marked places, and of all words of a language as the empty phrase."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(zlib.decompress(frequent), np.uint8)
        for b in _in_pieces(batches):
            words = Words(b.column("text"), b.column("lang"))
            langs = words.langs.dictionary
            yield pa.RecordBatch.from_arrays([langs, pa.array([""] * len(langs)), pa.array(np.zeros(len(langs), np.int32)), pa.array(np.bincount(words.lang, minlength=len(langs)))], schema=_SPELLED)
            hashes, together = None, np.ones(words.n, bool)
            for length in range(1, min(longest, words.n) + 1):
                hashes = words.hashes(hashes, length)
                if length > 1:
                    together = together[: len(hashes)] & words.joined[length - 2 : length - 2 + len(hashes)]
                at, n = words.counts(np.flatnonzero(together & (table[hashes >> np.uint64(64 - PLACES)] > 0)), length)
                columns = [langs.take(pa.array(words.lang[at])), words.spelled(at, length), pa.array(np.full(len(at), length, np.int32)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, schema=_SPELLED)

    return count


def _packed(table: np.ndarray) -> bytes:
    return zlib.compress(table.tobytes(), 1)


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, shards: int = 2) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; further columns are
    ignored.  A-Z count as lower case, a null language as ``und``.  Phrases do
    not reach over ``.,;:!?`` and line ends.  Overlapping occurrences all
    count, and so do repeated rows.

    Returns phrases (``lang``, ``phrase``, ``words``, ``n``) and the number of
    all words of each language (``lang``, ``n``).  Each scan reads ``docs``
    anew, so that no copy of the texts is kept; write them to a table first if
    they take long to compute.
    """
    spark, folder = docs.sparkSession, output_folder(docs.sparkSession, "phrases")
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int")
    texts = docs.where("text <> ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", shard.alias("shard"))

    since, frequent = np.zeros(1 << PLACES, np.uint8), np.zeros(1 << PLACES, np.uint8)
    open_, step, newest = None, 0, 0
    while step < newest + shards:
        scan = texts.where(F.col("shard") == step % shards).select("lang", "text")
        counts = scan.mapInArrow(counted_in(step, shards, longest, _packed(since)), _HASHED_SQL)
        counts = counts if open_ is None else counts.unionByName(open_)
        counts = counts.groupBy("phrase").agg(F.sum("n").alias("n"))
        since_scan, size = F.shiftright("phrase", 4).bitwiseAND(F.lit(255)), F.col("phrase").bitwiseAND(F.lit(15))
        complete, reached = since_scan + shards - 1 == step, F.col("n") >= least
        counts.where(~complete | reached).write.parquet(f"{folder}/scan-{step}")
        counts = spark.read.schema(_HASHED_SQL).parquet(f"{folder}/scan-{step}")
        open_ = counts.where(~complete)

        step += 1
        place = F.shiftrightunsigned("phrase", 64 - PLACES) + 1
        marks = counts.where(reached).groupBy((size < longest).alias("extends"), F.bitmap_bucket_number(place).alias("part"))
        for extends, part, bits in marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect():
            at = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")) + (part - 1) * 8 * len(bits)
            frequent[at] = 1
            free = at[since[at] == 0] if extends else at[:0]
            since[free] = step + 1
            newest = step if len(free) else newest

    found = texts.select("lang", "text").mapInArrow(spelled_in(longest, _packed(frequent)), _SPELLED_SQL)
    found = found.groupBy("lang", "phrase").agg(F.first("words").alias("words"), F.sum("n").alias("n"))
    found = reliable_checkpoint(found.where((F.col("n") >= least) | (F.col("words") == 0)))
    return found.where("words > 0"), found.where("words = 0").select("lang", "n")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, best: int = 2000, shards: int = 2, covered: int = 80) -> DataFrame:
    """Each language's ``best`` phrases of two words and more by how often their parts occur together.

    A phrase is cut into two parts where that gives the lowest score, floor of
    2,000,000 * a / (l + r), with its own count a and the counts l and r of its
    parts; of equal cuts the first one counts.  Phrases are left out that lie
    inside a longer one with at least ``covered`` percent of their count.
    Ties go to the higher count, then to the phrase that comes first by its
    bytes.  See ``frequent_phrases`` for the tables and what a phrase is.  An
    empty table gives an empty result.
    """
    found, totals = frequent_phrases(docs, least, longest, shards)
    counts = found.select("lang", "phrase", F.col("n").alias("count"))
    phrases = found.where("words > 1").withColumn("split", F.split("phrase", " "))

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), "split", cut.alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.slice("split", F.lit(1), F.col("k")).alias("left"), F.slice("split", F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.withColumn(part, F.array_join(part, " ")).join(counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    score = F.expr("CAST((2000000 * CAST(a AS DECIMAL(29, 0))) DIV (l + r) AS BIGINT)")
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("s")).select("lang", "phrase", "s.*")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda first: F.array_join(F.slice("split", first, size), " "))))
    inside = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100.0 < F.col("a") * float(covered)))

    # A language's phrases are first ranked in parts, so that no task orders them all.
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = kept.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words of each language, from all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
