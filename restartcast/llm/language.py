"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word from both ends and labels every position
with language probabilities; a document's probabilities are pooled over all
its positions.  As the state starts anew with each word, a distinct word is
read once however often it occurs.  Longer words are read in pieces.

Training runs in numpy, by backpropagation through time, on a bounded sample
of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import tee

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restartcast.llm.sampling import least_hashed_of_each

UNDETERMINED = "und"
#: Longest piece of a word that is read at once, in bytes.
PIECE = 24
#: Distinct words whose labels a task remembers before it starts anew; this bounds memory and changes no result.
REMEMBERED = 400_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class ByteTagger:
    """Two gated recurrent layers, one for each direction, and a softmax at every byte."""

    def __init__(self, languages: list[str], hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        scale = 1 / np.sqrt(hidden)
        self.p = {}
        for side in "fb":
            self.p[f"in_{side}"] = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
            self.p[f"re_{side}"] = rng.normal(0, scale, (hidden, 3 * hidden)).astype(np.float32)
            self.p[f"out_{side}"] = rng.normal(0, scale, (hidden, len(languages))).astype(np.float32)
        self.p["bias"] = np.zeros(len(languages), np.float32)

    def _run(self, octets: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States after each byte of equally long pieces (positions x pieces x hidden) and what the way back needs."""
        n, k = self.hidden, octets.shape[1]
        h, states, kept = np.zeros((k, n), np.float32), np.empty((*octets.shape, n), np.float32), []
        for t in range(len(octets)) if side == "f" else reversed(range(len(octets))):
            x, u = self.p[f"in_{side}"][octets[t]], h @ self.p[f"re_{side}"]
            gates = _sigmoid(x[:, : 2 * n] + u[:, : 2 * n])
            z, r = gates[:, :n], gates[:, n:]
            c = np.tanh(x[:, 2 * n :] + r * u[:, 2 * n :])
            kept.append((t, h, z, r, c, u[:, 2 * n :]))
            h = c + z * (h - c)
            states[t] = h
        return states, kept

    def probabilities(self, octets: np.ndarray) -> np.ndarray:
        """Language probabilities at every position (positions x pieces x languages)."""
        score = self._run(octets, "f")[0] @ self.p["out_f"] + self._run(octets, "b")[0] @ self.p["out_b"] + self.p["bias"]
        e = np.exp(score - score.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)

    def gradients(self, octets: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross entropy over all positions and its gradients, by backpropagation through time."""
        runs = {side: self._run(octets, side) for side in "fb"}
        score = runs["f"][0] @ self.p["out_f"] + runs["b"][0] @ self.p["out_b"] + self.p["bias"]
        e = np.exp(score - score.max(axis=-1, keepdims=True))
        error = e / e.sum(axis=-1, keepdims=True)
        column = np.arange(len(labels))
        loss = float(-np.log(error[:, column, labels] + 1e-9).mean())
        error[:, column, labels] -= 1
        error /= octets.size
        g = {"bias": error.sum(axis=(0, 1))}
        n = self.hidden
        for side, (states, kept) in runs.items():
            g[f"out_{side}"] = np.einsum("tkh,tkl->hl", states, error)
            back = error @ self.p[f"out_{side}"].T
            g_in, g_re = np.zeros_like(self.p[f"in_{side}"]), np.zeros_like(self.p[f"re_{side}"])
            dh = np.zeros_like(back[0])
            for t, h, z, r, c, u in reversed(kept):
                dh = dh + back[t]
                dc = dh * (1 - z) * (1 - c * c)
                dz = dh * (h - c) * z * (1 - z)
                dr = dc * u * r * (1 - r)
                np.add.at(g_in, octets[t], np.concatenate((dz, dr, dc), axis=1))
                du = np.concatenate((dz, dr, dc * r), axis=1)
                g_re += h.T @ du
                dh = dh * z + du @ self.p[f"re_{side}"].T
            g[f"in_{side}"], g[f"re_{side}"] = g_in, g_re
        return loss, g

    def fit(self, words: list[bytes], labels: np.ndarray, steps: int = 1500, batch: int = 256, rate: float = 0.01, seed: int = 0) -> ByteTagger:
        """Train on words with the number of their language, by Adam on batches of equally long pieces."""
        pieces = [(w[i : i + PIECE], label) for w, label in zip(words, labels) for i in range(0, len(w), PIECE)]
        by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in sorted({len(p) for p, _ in pieces}):
            own = [(p, label) for p, label in pieces if len(p) == size]
            octets = np.frombuffer(b"".join(p for p, _ in own), np.uint8).reshape(-1, size)
            by_length[size] = octets.T, np.array([label for _, label in own])
        rng = np.random.default_rng(seed)
        sizes = np.array(list(by_length))
        share = np.array([s * len(by_length[s][1]) for s in sizes], float)
        m, v = ({k: np.zeros_like(x) for k, x in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1 if len(pieces) else 1):
            octets, labels = by_length[rng.choice(sizes, p=share / share.sum())]
            at = rng.integers(len(labels), size=batch)
            _, g = self.gradients(octets[:, at], labels[at])
            for k, x in g.items():
                m[k] += 0.1 * (x - m[k])
                v[k] += 0.01 * (x * x - v[k])
                pace = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
                self.p[k] -= (pace * m[k] / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self

    def label_words(self, words: list[bytes]) -> np.ndarray:
        """For each word the sum of log probabilities over its positions, by language."""
        pieces = [(w[a : a + PIECE], i) for i, w in enumerate(words) for a in range(0, len(w), PIECE)]
        pieces.sort(key=lambda p: len(p[0]))
        sums = np.zeros((len(words), len(self.languages)), np.float32)
        lengths = np.array([len(p) for p, _ in pieces])
        for size in np.unique(lengths):
            a, b = np.searchsorted(lengths, [size, size + 1])
            for at in range(a, b, 4096):
                own = pieces[at : min(at + 4096, b)]
                octets = np.frombuffer(b"".join(p for p, _ in own), np.uint8).reshape(-1, size).T
                np.add.at(sums, [i for _, i in own], np.log(self.probabilities(octets) + 1e-6).sum(axis=0))
        return sums


def held_out(doc_id: Column) -> Column:
    """Documents kept from training: those whose checksum leaves 2 when divided by 4."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, sampled: int = 4000, words_each: int = 60, seed: int = 0) -> ByteTagger:
    """A tagger trained on ``words_each`` words of each of at most ``sampled`` labelled documents.

    The sample is drawn for each language from all its labelled documents, so
    that rare languages are learned as well, however many documents there are.
    Without labelled texts the tagger knows no language.
    """
    words = F.split(F.col("text"), r"[\x20\x09-\x0D]+")
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    sample = least_hashed_of_each(labelled, "lang", [F.slice(words, 1, words_each).alias("words")], sampled, seed)
    rows = [(lang, w.encode("utf-8", "replace")) for lang, own in sample for w in own if w]
    languages = sorted({lang for lang, _ in rows})
    rng, chosen, labels = np.random.default_rng(seed), [], []
    for i, language in enumerate(languages):
        own = [w for lang, w in rows if lang == language]
        chosen += [own[j] for j in rng.integers(len(own), size=min(40_000, 4 * len(own)))]
        labels += [i] * (len(chosen) - len(labels))
    return ByteTagger(languages, seed=seed).fit(chosen, np.array(labels, int), seed=seed)


def _identified(batches: Iterator[pd.DataFrame], tagger: ByteTagger) -> Iterator[pd.DataFrame]:
    number: dict[bytes, int] = {}
    table = np.zeros((0, len(tagger.languages)), np.float32)
    for b in batches:
        names, scores = [], []
        texts = b["text"].tolist()
        for at in range(0, len(texts), 256):
            part = [(t or "").encode("utf-8", "replace").split() for t in texts[at : at + 256]]
            if len(number) > REMEMBERED:
                number, table = {}, table[:0]
            if new := list({w for words in part for w in words if w not in number}):
                number.update(zip(new, range(len(number), len(number) + len(new))))
                table = np.concatenate((table, tagger.label_words(new)))
            for text, words in zip(texts[at : at + 256], part):
                if not tagger.languages or not any(map(str.isalpha, text or "")):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                pooled = table[[number[w] for w in words]].sum(axis=0, dtype=float) / sum(map(len, words))
                share = np.exp(pooled - pooled.max())
                names.append(tagger.languages[int(share.argmax())])
                scores.append(float(share.max() / share.sum()))
        yield pd.DataFrame({"doc_id": b["doc_id"], "lang_pred": names, "score": scores})


def identify(docs: DataFrame, tagger: ByteTagger) -> DataFrame:
    """Language of every document: ``doc_id``, ``lang_pred`` and ``score``.

    Only ``text`` is read for it.  ``score`` is the probability of the named
    language, pooled over all positions as a geometric mean.  Texts that are
    null or have no letter are ``und`` with score 0.  Repeated rows each get
    their row.
    """
    return docs.select("doc_id", "text").mapInPandas(partial(_identified, tagger=tagger), "doc_id long, lang_pred string, score double")


def in_known_languages(docs: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` without those that are in no language: ``und``, or no language reaches the score ``least``.

    A document without a doc_id is judged by its own row like any other.
    """
    tagger = train(docs)
    columns = docs.columns

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, texts = tee(batches)
        for b, found in zip(rows, _identified(texts, tagger)):
            yield b[((found["lang_pred"] != UNDETERMINED) & (found["score"] >= least)).to_numpy()]

    return docs.mapInPandas(kept, docs.schema).select(*columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a tagger that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = held_out(F.col("doc_id"))
    found = identify(docs, train(docs.where(~out)))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
