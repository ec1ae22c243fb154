"""Test passages that occur in training documents, by a positional inverted index.

The index holds, for each term, the documents and places where it occurs.  A
passage is found by intersecting the lists of its terms, each shifted by the
term's place in the passage, rarest terms first.  How often a term occurs is
therefore counted before any list is made, and only terms that are the rarest of
some window get one: frequent words, which make up most of a corpus, need none.

Only built-in functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restartcast.operators.sizing import broadcast_if_small
from restartcast.session import reliable_checkpoint

#: What lies between words: all ASCII characters but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Rows of search terms or places that are broadcast at most.
FEW = 200_000
#: A document: its id and a hash of its text, so that rows that repeat an id are told apart.
DOC = ["doc_id", "version"]


def in_lower_case(word: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    ascii_only = F.octet_length(word) == F.length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def words_of(text: Column) -> Column:
    """The words of a text in order, their case kept; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def with_version(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text")


def occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The postings of ``terms`` (column ``term``, distinct) in documents: ``doc_id``, ``version``, ``term``, ``at`` (from 0)."""
    words = with_version(docs).select(*DOC, F.posexplode(words_of(F.col("text"))).alias("at", "word"))
    return words.select(*DOC, "at", in_lower_case(F.col("word")).alias("term")).join(broadcast_if_small(terms, FEW), "term")


def passage_windows(items: DataFrame, frequency: DataFrame, length: int) -> DataFrame:
    """Windows of items whose words all occur somewhere, with the two rarest terms of each.

    ``items`` has ``item_id`` and ``words``.  Returns ``item_id``, ``window``
    and, for both terms, ``term`` and ``place`` in the window.  A window of one
    word has it twice.
    """
    window = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0))), lambda first: F.slice("words", first + 1, length)
    )
    windows = items.where(F.size("words") > 0).select("item_id", F.explode(window).alias("window")).distinct()
    terms = windows.select("window").distinct().select("window", F.posexplode("window").alias("place", "term"))
    rated = terms.join(frequency, "term", "left").groupBy("window").agg(F.array_sort(F.collect_list(F.struct("n", "place", "term"))).alias("rated"))
    rated = rated.where(F.forall("rated", lambda t: t["n"].isNotNull()))
    second = F.coalesce(F.get("rated", F.lit(1)), F.get("rated", F.lit(0)))
    chosen = rated.select("window", F.get("rated", F.lit(0)).alias("rarest"), second.alias("second"))
    return windows.join(chosen, "window").select("item_id", "window", *[F.struct(F.col(c)["term"].alias("term"), F.col(c)["place"].alias("place")).alias(c) for c in ("rarest", "second")])


def exact_matches(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Documents in which windows of ``length`` consecutive words of an item occur.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; further columns are ignored.  An item of fewer words, but not
    none, is one window.  Returns ``doc_id``, ``version`` (a hash of the text)
    and ``matches``: an array of ``item_id``, ``at`` (the word of the document
    at which the window starts, from 0) and ``size``.  Equal rows count once.
    """
    spoken = items.select("item_id", F.transform(words_of(F.col("text")), in_lower_case).alias("words"))
    spoken = reliable_checkpoint(spoken.distinct())
    vocabulary = spoken.select(F.explode("words").alias("term")).distinct()
    frequency = occurrences(docs, vocabulary).groupBy("term").agg(F.count("*").alias("n"))
    windows = reliable_checkpoint(passage_windows(spoken, frequency, length))

    searched = windows.select(F.explode(F.array("rarest.term", "second.term")).alias("term")).distinct()
    index = reliable_checkpoint(occurrences(docs, searched).distinct())
    patterns = windows.select("window", "rarest", "second").distinct()
    candidates = index.join(broadcast_if_small(patterns, FEW), F.col("term") == F.col("rarest.term"))
    candidates = candidates.select(*DOC, (F.col("at") - F.col("rarest.place")).alias("start"), "second", "window").where("start >= 0")
    # The second list, shifted by the distance of both terms, must hold the same start.
    candidates = candidates.select("*", F.col("second.term").alias("term"), (F.col("start") + F.col("second.place")).alias("at"))
    candidates = candidates.alias("c").join(index.alias("i"), F.expr("c.doc_id <=> i.doc_id AND c.version = i.version AND c.term = i.term AND c.at = i.at"))
    found = candidates.groupBy("c.doc_id", "c.version").agg(F.collect_list(F.struct("start", "window")).alias("places"))
    found = reliable_checkpoint(found)

    keys = found.select(*DOC)
    same = lambda a, b: F.expr(f"{a}.doc_id <=> {b}.doc_id AND {a}.version = {b}.version")
    texts = with_version(docs).alias("d").join(broadcast_if_small(keys, FEW).alias("k"), same("d", "k"), "left_semi").distinct()
    texts = texts.select(*DOC, words_of(F.col("text")).alias("words"))
    in_text = lambda p: F.transform(F.slice("words", p["start"] + 1, F.size(p["window"])), in_lower_case) == p["window"]
    exact = texts.alias("t").join(found.alias("f"), same("t", "f")).select("t.doc_id", "t.version", F.explode(F.filter("places", in_text)).alias("place"))
    owners = windows.select("window", "item_id").groupBy("window").agg(F.collect_set("item_id").alias("owners"), F.max(F.col("item_id").isNull()).alias("nameless"))
    exact = exact.select(*DOC, F.col("place.start").alias("at"), F.col("place.window").alias("window")).join(broadcast_if_small(owners, FEW), "window")
    owner = F.explode(F.concat("owners", F.when(F.col("nameless"), F.array(F.lit(None))).otherwise(F.array())))
    named = exact.select(*DOC, "at", F.size("window").alias("size"), owner.alias("item_id"))
    return named.groupBy(*DOC).agg(F.collect_list(F.struct("item_id", "at", "size")).alias("matches"))


def near_matches(docs: DataFrame, items: DataFrame, within: int = 20) -> DataFrame:
    """Places where all words of an item occur within ``within`` consecutive words of a document, in any order.

    Tables are as for ``exact_matches``; items without words have no matches.
    Returns ``doc_id``, ``version``, ``item_id`` and ``at``, where the first
    such stretch around an occurrence of the item's rarest word starts.
    """
    terms = items.select("item_id", F.array_distinct(F.transform(words_of(F.col("text")), in_lower_case)).alias("terms")).where(F.size("terms") > 0)
    terms = reliable_checkpoint(terms.select("terms", "item_id").distinct())
    index = reliable_checkpoint(occurrences(docs, terms.select(F.explode("terms").alias("term")).distinct()).distinct())
    frequency = index.groupBy("term").agg(F.count("*").alias("n"))
    rated = terms.select("terms", F.explode("terms").alias("term")).distinct().join(frequency, "term", "left")
    rated = rated.groupBy("terms").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term")).alias("rarest")).where("rarest.n > 0")
    anchors = index.join(rated, F.col("term") == F.col("rarest.term")).select(*DOC, F.col("at").alias("anchor"), "terms")
    # Stretches of the document meet only the stretches beside them.
    stretch = F.floor(F.col("anchor") / within)
    anchors = anchors.withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    others = index.withColumn("stretch", F.floor(F.col("at") / within))
    meet = F.expr("a.doc_id <=> o.doc_id AND a.version = o.version AND a.stretch = o.stretch") & F.array_contains("a.terms", F.col("o.term"))
    close = anchors.alias("a").join(others.alias("o"), meet).where(F.abs(F.col("o.at") - F.col("a.anchor")) < within)
    close = close.groupBy("a.doc_id", "a.version", "a.terms", "a.anchor").agg(F.array_sort(F.collect_list(F.struct("o.at", "o.term"))).alias("close"))
    whole = lambda first: F.size(F.array_distinct(F.transform(F.filter("close", lambda o: o["at"].between(first["at"], first["at"] + within - 1)), lambda o: o["term"]))) == F.size("terms")
    starts = close.withColumn("start", F.get(F.filter("close", whole), F.lit(0))).where(F.col("start").isNotNull())
    return starts.select(*DOC, "terms", F.col("start.at").alias("at")).distinct().join(terms, "terms").select(*DOC, "item_id", "at")


def contaminated(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """How much of each document consists of test passages.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``n_items`` (items with such windows),
    ``items_sha256`` (of their ids in the order of strings, joined by commas;
    a null id counts but is not listed) and ``contaminated``.  Null and empty
    texts have no words.  Empty tables are fine on either side.
    """
    found = exact_matches(docs, items, length)
    hit = F.flatten(F.transform("matches", lambda m: F.sequence(m["at"], m["at"] + m["size"] - 1)))
    ids = F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string")))
    found = reliable_checkpoint(found.select(*DOC, F.size(F.array_distinct(hit)).alias("n_hit"), ids.alias("ids")))
    counted = docs.select("doc_id", F.xxhash64("text").alias("version"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("n_words"))
    joined = counted.alias("d").join(broadcast_if_small(found, FEW).alias("f"), F.expr("d.doc_id <=> f.doc_id AND d.version = f.version"), "left")
    n_hit, listed = F.coalesce("f.n_hit", F.lit(0)), F.coalesce("f.ids", F.array().cast("array<string>"))
    return joined.select(
        "d.doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.cast("long").alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(listed), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words and more in all documents."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
