"""Token counts by byte-pair merging with a heap and a linked list, without making the tokens.

A word starts as its bytes.  The heap holds the ranks of neighbouring pairs;
the lowest is merged again and again until no pair has a rank.  Each merge
makes one symbol of two, so the count is the number of bytes less the merges.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

#: White space as the pattern means it, all that Unicode counts as such, and the part of it below U+02C2.
_SPACE, _LATIN_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000", r"\t-\r \x85\xa0"
#: Letters and other numbers than 0-9 below U+02C2.
_LATIN, _LATIN_NUMBER = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u02c1", r"0-9\xb2\xb3\xb9\xbc-\xbe"


def _pattern(letter: str, number: str, space: str) -> str:
    """The split pattern of byte-level tokenizers: contractions, then letters, numbers and other characters, then white space."""
    return rf"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"


_ANY = regex.compile(_pattern(r"\p{L}", r"\p{N}", _SPACE))
_LATIN_ONLY = re.compile(_pattern(_LATIN, _LATIN_NUMBER, _LATIN_SPACE))
_BEYOND = re.compile("[\u02c2-\U0010ffff]")


def split_words(text: str) -> list[str]:
    """The pieces of a text that are merged separately; texts in Latin letters take a faster pattern of the same meaning."""
    return (_ANY if _BEYOND.search(text) else _LATIN_ONLY).findall(text)


#: Distinct words whose counts a task remembers before it starts anew; this bounds memory and changes no result.
REMEMBERED = 400_000


def byte_characters() -> list[str]:
    """The character by which such tokenizers write each byte: printable ones stand for themselves, others follow from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


def read_merges(path: str) -> tuple[dict[tuple[int, int], tuple[int, int]], list[str]]:
    """Merges and special tokens of a byte-level tokenizer file.

    Symbols are numbered, bytes first.  Each pair of symbols has its rank and
    the symbol it becomes.
    """
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    number = {c: b for b, c in enumerate(byte_characters())}
    merges = {}
    for rank, pair in enumerate(content["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[number[left], number[right]] = rank, number.setdefault(left + right, len(number))
    return merges, [t["content"] for t in content["added_tokens"]]


def merge(symbols: list[int | None], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Merge the symbols of one word in place, leaving None for those merged into their left neighbour; returns the merges."""
    size = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(*merges[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapify(heap)
    done = 0
    while heap:
        _, made, i, (left, right) = heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= size or symbols[j] != right:
            continue
        symbols[i], symbols[j] = made, None
        done += 1
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            if found := merges.get(pair := (made, symbols[k])):
                heappush(heap, (*found, i, pair))
        if (h := before[i]) >= 0 and (found := merges.get(pair := (symbols[h], made))):
            heappush(heap, (*found, h, pair))
    return done


def merged_length(word: bytes, merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Number of tokens that the bytes of one word merge into: its bytes less the merges."""
    return len(word) - merge(list(word), merges)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.
    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens).  Null and empty texts have no bytes and no tokens.  The
    string of a special token counts as one token.  Repeated rows each get
    their row; an empty table gives an empty result.
    """
    merges, special = read_merges(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast(merges)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merges = shared.value
        parts = regex.compile("|".join(map(regex.escape, special))) if special else None
        known: dict[str, int] = {}

        def tokens(text: str) -> int:
            total = 0
            if parts and parts.search(text):
                pieces = parts.split(text)
                return len(pieces) - 1 + sum(map(tokens, pieces))
            for word in split_words(text):
                n = known.get(word)
                if n is None:
                    n = known[word] = merged_length(word.encode("utf-8", "replace"), merges)
                total += n
            return total

        for b in batches:
            texts = [t or "" for t in b["text"]]
            sizes = np.array([len(t.encode("utf-8", "replace")) for t in texts], np.int64)
            counts = np.zeros(len(texts), np.int64)
            for i, t in enumerate(texts):
                counts[i] = tokens(t)
                if len(known) > REMEMBERED:
                    known.clear()
            yield pd.DataFrame({"doc_id": b["doc_id"], "n_bytes": sizes, "n_tokens": counts, "over_limit": counts > limit})

    return docs.select("doc_id", "text").mapInPandas(counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document by the 50k byte-level tokenizer, and whether it exceeds a window of 512 tokens.

    ``tokenizers`` is the folder of the file; by default TOKENIZER_DIR names it.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path)
