"""Document likelihood by a subword lattice.

A word can be cut into the pieces of an existing vocabulary in many ways.  Its
probability is the sum over all of them, each weighted by its pieces' unigram
scores.  A forward recursion in log space gives the sum without listing them.

The vocabulary file fixes the pieces and their first scores; the scores are
then fitted to the word counts of the training documents by expected piece
counts over the same lattice.  A word seen in training has one more way: as a
whole, with its own count less a discount; the discounts together weight the
ways through the pieces.  Distinct words are scored once each.  The most
frequent ones go to the tasks that read the texts, the others are joined.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restartcast.session import reliable_checkpoint

_FACTOR = 0x9E3779B97F4A7C15
#: The end of a text is a token of its own.  Words hold no white space, so this can't be one.
END = b"\n"
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 400_000


def words_of(text: str | None) -> list[bytes]:
    """Words of a text between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _hash(piece: bytes) -> int:
    h = 0
    for b in piece:
        h = (h * _FACTOR + b + 1) % (1 << 64)
    return h


class Lattice:
    """Unigram scores of a fixed set of pieces and sums over all ways to cut words into them."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        """``pieces`` are distinct and hold every single byte; ``scores`` are natural logarithms."""
        hashes = np.array([_hash(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.pieces = [pieces[i] for i in order]
        self.keys, self.scores = hashes[order], np.asarray(scores, float)[order]
        self.lengths = sorted({len(p) for p in pieces})
        self.end = self.pieces.index(END)

    @classmethod
    def read(cls, path: str) -> Lattice:
        """Pieces of a sentencepiece file.  A piece's mark of a word start becomes a space; byte pieces become their byte."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        found: dict[bytes, float] = {END: 0.0}
        for i in range(model.get_piece_size()):
            if model.is_control(i) or model.is_unknown(i):
                continue
            text = model.id_to_piece(i)
            piece = bytes([int(text[3:5], 16)]) if model.is_byte(i) else text.replace("▁", " ").encode()
            found.setdefault(piece, model.get_score(i))
        for b in range(256):
            found.setdefault(bytes([b]), min(found.values()))
        # The file scores a piece by its place in the merge order; probabilities fall about as one over the place.
        weights = 1 / (10 - np.array(list(found.values())))
        return cls(list(found), np.log(weights / weights.sum()))

    def _steps(self, octets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For all pieces in equally long words (positions x words): end, start, the words that have them, places in the vocabulary."""
        size, n = octets.shape
        prefix = np.zeros((size + 1, n), np.uint64)
        for i in range(size):
            prefix[i + 1] = prefix[i] * np.uint64(_FACTOR) + octets[i] + np.uint64(1)
        for end in range(1, size + 1):
            for length in self.lengths:
                if length > end:
                    break
                h = prefix[end] - prefix[end - length] * np.uint64(pow(_FACTOR, length, 1 << 64))
                at = np.minimum(np.searchsorted(self.keys, h), len(self.keys) - 1)
                found = np.flatnonzero(self.keys[at] == h)
                if len(found):
                    yield end, end - length, found, at[found]

    def _batches(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Indices and octets (positions x words) of equally long words, each with a space before it."""
        lengths = np.array([len(w) for w in words])
        order = np.argsort(lengths, kind="stable")
        for size in np.unique(lengths):
            a, b = np.searchsorted(lengths[order], [size, size + 1])
            for at in range(a, b, 4096):
                own = order[at : min(at + 4096, b)]
                yield own, np.frombuffer(b"".join(b" " + words[i] for i in own), np.uint8).reshape(len(own), -1).T

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of each word's probability, summed over all its segmentations."""
        out = np.empty(len(words))
        for own, octets in self._batches(words):
            forward = np.full((len(octets) + 1, len(own)), -np.inf)
            forward[0] = 0
            for end, start, found, at in self._steps(octets):
                forward[end, found] = np.logaddexp(forward[end, found], forward[start, found] + self.scores[at])
            out[own] = forward[-1]
        return out

    def expected_pieces(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in so many of the words, over all their segmentations."""
        total = np.zeros(len(self.keys))
        for own, octets in self._batches(words):
            steps = list(self._steps(octets))
            forward = np.full((len(octets) + 1, len(own)), -np.inf)
            backward = forward.copy()
            forward[0] = backward[-1] = 0
            for end, start, found, at in steps:
                forward[end, found] = np.logaddexp(forward[end, found], forward[start, found] + self.scores[at])
            for end, start, found, at in reversed(steps):
                backward[start, found] = np.logaddexp(backward[start, found], backward[end, found] + self.scores[at])
            for end, start, found, at in steps:
                share = np.exp(forward[start, found] + self.scores[at] + backward[end, found] - forward[-1, found])
                total += np.bincount(at, share * counts[own[found]], len(total))
        return total

    def fitted(self, expected: np.ndarray, ends: int) -> Lattice:
        """The same pieces with scores from expected counts; each piece counts a little more than seen."""
        expected = expected + 0.01
        expected[self.end] += ends
        return Lattice(self.pieces, np.log(expected / expected.sum()))


def count_words(docs: DataFrame, training: Column) -> DataFrame:
    """Distinct words (``word``, binary) with ``n``, their number in all texts, and ``c``, that in training texts; END counts texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {True: Counter(), False: Counter()}
        for b in batches:
            for text, trained in zip(b["text"], b["training"]):
                counts[bool(trained)].update([*words_of(text), END])
                if sum(map(len, counts.values())) > COUNTED:
                    yield rows(counts)
                    counts = {True: Counter(), False: Counter()}
        yield rows(counts)

    def rows(counts: dict[bool, Counter]) -> pd.DataFrame:
        parts = [pd.DataFrame({"word": list(c), "n": np.array(list(c.values()), np.int64), "c": np.array(list(c.values()), np.int64) * t}) for t, c in counts.items()]
        return pd.concat(parts)

    found = docs.select("text", training.alias("training")).mapInPandas(counted, "word binary, n long, c long")
    return found.groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def fit(lattice: Lattice, counts: DataFrame, rounds: int) -> Lattice:
    """Fit the scores to the training counts of all words."""

    def expected(batches: Iterator[pd.DataFrame], lattice: Lattice) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(lattice.keys))
        for b in batches:
            total += lattice.expected_pieces(b["word"].tolist(), b["c"].to_numpy(float))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"piece": seen, "expected": total[seen]})

    ends = counts.where(F.col("word") == END).agg(F.sum("c")).first()[0] or 0
    words = counts.where((F.col("word") != END) & (F.col("c") > 0)).select("word", "c")
    for _ in range(rounds):
        found = words.mapInPandas(partial(expected, lattice=lattice), "piece long, expected double").groupBy("piece").agg(F.sum("expected").alias("expected")).toPandas()
        total = np.zeros(len(lattice.keys))
        total[found["piece"].to_numpy(int)] = found["expected"]
        lattice = lattice.fitted(total, ends)
    return lattice


def score_documents(docs: DataFrame, vocabulary_path: str, training: Column, rounds: int = 1, discount: float = 0.6, frequent: int = 500_000) -> DataFrame:
    """Log probability of every document under the lattice, and under a plain word model for comparison.

    ``docs`` needs ``doc_id`` and ``text``; ``training`` tells the rows to learn
    from.  Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (word counts,
    one added to each) and ``score`` (lattice), both to base 10.  Null and
    empty texts are a lone end.  Repeated rows each get their row.  Without
    training rows the vocabulary's own scores hold.  An empty table gives an
    empty result.  Words that make up at least one in ``frequent`` of all tokens,
    which are never more than ``frequent``, go to all tasks; this does not
    change the result.
    """
    counts = reliable_checkpoint(count_words(docs, training))
    trained = counts.where("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    lattice = Lattice.read(vocabulary_path)
    if trained[0]:
        lattice = fit(lattice, counts, rounds)
    floor = math.log10(trained[0] + trained[1] + 1)
    through_pieces = discount * trained[1] / trained[0] if trained[0] else 1.0

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            p = lattice.log_probabilities(b["word"].tolist())
            p = np.where(b["word"] == END, lattice.scores[lattice.end], p) + math.log(through_pieces)
            whole = np.log(np.maximum(b["c"] - discount, 1e-300) / max(trained[0], 1))
            yield b.assign(score=np.logaddexp(p, whole) / math.log(10), base=np.log10(b["c"] + 1.0) - floor, known=(b["c"] > 0).astype("int64"))[["word", "n", "known", "base", "score"]]

    table = reliable_checkpoint(counts.mapInPandas(scored, "word binary, n long, known long, base double, score double"))
    tokens = table.agg(F.sum("n")).first()[0] or 0
    top = table.where((F.length("word") <= 64) & (F.col("n") * frequent >= tokens)).collect()
    shared = docs.sparkSession.sparkContext.broadcast({bytes(r["word"]): (r["known"], r["base"], r["score"]) for r in top})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for b in batches:
            for at in range(0, len(b), 512):
                part, rare, sums = b.iloc[at : at + 512], [], []
                for row, doc_id, text in zip(part["row"], part["doc_id"], part["text"]):
                    words = [*words_of(text), END]
                    found = [known.get(w) for w in words]
                    if None in found:
                        rare += [(row, w, n) for w, n in Counter(w for w, f in zip(words, found) if f is None).items()]
                        found = [f for f in found if f is not None]
                    sums.append((row, doc_id, len(words), *(map(math.fsum, zip(*found)) if found else (0, 0, 0))))
                yield pd.DataFrame([(r, d, None, n, k, s, p) for r, d, n, k, s, p in sums] + [(r, None, w, n, 0, 0, 0) for r, w, n in rare], columns=columns)

    columns = ["row", "doc_id", "word", "n", "known", "base", "score"]
    schema = "row long, doc_id long, word binary, n long, known double, base double, score double"
    parts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInPandas(read, schema)
    parts = reliable_checkpoint(parts)
    sums = parts.where("word IS NULL").select("row", "doc_id", F.col("n").alias("tokens"), "known", "base", "score")
    rare = parts.where("word IS NOT NULL").select("row", "word", F.col("n").alias("times")).join(table, "word")
    rare = rare.select("row", F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("tokens"), *[(F.col(c) * F.col("times")).alias(c) for c in ("known", "base", "score")])
    return (
        sums.unionByName(rare)
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("tokens", "known", "base", "score")])
        .select(
            "doc_id",
            F.col("tokens").alias("n_tokens"),
            F.col("known").cast("long").alias("n_known"),
            F.lit(trained[0]).cast("long").alias("train_tokens"),
            F.col("base").alias("base_score"),
            "score",
        )
    )


def held_out(doc_id: Column) -> Column:
    """Documents kept from training: those whose checksum leaves 2 when divided by 7."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_likelihood(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Log probability of every document by the 32k piece vocabulary, fitted to six sevenths of the documents.

    ``tokenizers`` is the folder of the vocabulary; by default TOKENIZER_DIR names it.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = score_documents(docs, vocabulary, ~held_out(F.col("doc_id")))
    return scored.withColumn("held_out", held_out(F.col("doc_id"))).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
