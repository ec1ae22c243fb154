"""Mixing sources to target weights by Sainte-Lague apportionment of equal-token blocks.

A source's documents lie on a line of words in seeded order, cut into equal
blocks.  Sources get whole numbers of blocks by highest quotients.  A shard is a
stretch of one line; it gets a whole number of its source's blocks, by rounding
the running total, so that the shards' quotas add up to the source's.  The quota
takes all blocks of the shard as often as it holds them, and for the rest a run
of blocks that starts at a seeded one and goes round the shard.  Documents thus
stay whole except at the ends of runs and shards.

To find their place on the line, documents are dealt into bins by a seeded hash,
and a source's line runs through its bins in turn.  Only the sizes of bins are
summed up along it, so one source can hold any part of the corpus without
meeting in one task.

Only built-in column functions are used; the result depends on the rows and
the seed alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restartcast.session import reliable_checkpoint

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """Target words of each source from its size.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources
    in code-point order, null last, carry the weights in turn.  They divide
    ``share`` times all words by weight; no target exceeds ``cap`` times its
    source's size, and what a capped source leaves goes to the others by weight.

    With sources in order of ``cap * size / weight``, the words per unit of
    weight are largest when exactly the sources that reach their cap are set
    aside, so that level is a maximum over prefixes.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    by_cap = Window.orderBy((F.col("ceiling") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = F.sum("ceiling").over(by_cap.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("ceiling")
    left = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("ceiling", F.col("source_size") * F.lit(float(cap)))
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / left)
        .withColumn("target", F.least(F.col("ceiling"), F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def block_quotas(parts: DataFrame, block_words: int) -> DataFrame:
    """Whole blocks for each source of each shard, by highest quotients.

    ``parts`` has ``shard``, ``source``, ``part_size`` and ``part_target`` in
    words.  A shard gives out as many blocks as its targets hold; seat s of a
    source has the quotient target / (2s - 1).  Rounding at a divisor slightly
    too large and one slightly too small brackets each source's seats, so only
    about two quotients per source are ranked, however many blocks there are.
    """
    shard = Window.partitionBy("shard")
    half = F.sum(F.lit(0.5)).over(shard)
    seats = F.round(F.col("shard_target") / block_words)
    rounded = lambda total: F.floor(F.col("part_target") * F.greatest(total, F.lit(0.0)) / F.col("shard_target") + 0.5)
    bracketed = (
        parts.where("part_target > 0")
        .withColumn("shard_target", F.sum("part_target").over(shard))
        .withColumn("sure", rounded(seats - half))
        .withColumn("most", rounded(seats + half) + 1)
        .withColumn("open", seats - F.sum("sure").over(shard))
    )
    by_quotient = Window.partitionBy("shard").orderBy(F.desc("quotient"), F.col("source").asc_nulls_last(), F.col("seat"))
    return (
        bracketed.withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))))
        .withColumn("quotient", F.col("part_target") / (2 * F.col("seat") - 1))
        .withColumn("won", (F.row_number().over(by_quotient) <= F.col("open")).cast("long"))
        .groupBy("shard", "source")
        .agg(F.first("part_size").alias("part_size"), (F.first("sure") + F.sum("won")).cast("long").alias("quota"))
    )


def shard_quota(quota: Column, blocks: Column, start: Column, end: Column) -> Column:
    """Whole blocks that a shard gets of its source's ``quota`` beside all its own; the shard is blocks [start, end) of ``blocks``.

    A quota of several times the source's blocks takes every block that often;
    only the remainder is dealt to the shards, in proportion to their blocks.
    """
    until = lambda edge: F.floor((quota % blocks) * edge / blocks + 0.5)
    return until(end) - until(start)


def _with_offsets(parts: DataFrame, together: int = 1024) -> DataFrame:
    """``parts`` (``bin``, ``source``, ``part_size``) with the words of the source in earlier bins as ``offset``.

    Runs of ``together`` bins are summed up first, then the parts within each, so no task meets all parts of a source.
    """
    parts = parts.withColumn("run", F.floor(F.col("bin") / together))
    before = lambda order, size: F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col(size)
    runs = parts.groupBy("run", "source").agg(F.sum("part_size").alias("run_size"))
    runs = runs.withColumn("earlier", before(Window.partitionBy("source").orderBy("run"), "run_size"))
    parts = parts.withColumn("within", before(Window.partitionBy("run", "source").orderBy("bin"), "part_size"))
    return parts.alias("p").join(runs.alias("r"), F.expr("p.run = r.run AND p.source <=> r.source")).select(
        "p.bin", "p.source", (F.col("earlier") + F.col("within")).alias("offset")
    )


def _overlap(start: Column, end: Column) -> Column:
    """Words [from, to) of a document at [at, at + size) on its line that lie in [start, end)."""
    return F.struct(
        F.greatest(start - F.col("at"), F.lit(0)).cast("long").alias("from"),
        F.least(end - F.col("at"), F.col("size")).cast("long").alias("to"),
    )


def mix_plan(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    cap: int = 2,
    block_words: int = 16,
    shard_words: int = 100_000,
    seed: int = 42,
) -> DataFrame:
    """What the mix takes of every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; further columns are
    ignored.  One row per row of ``docs``: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``pieces`` (word ranges taken, one for each
    time) and ``taken`` (their words).  Null and empty texts have size 0 and no
    pieces.  A null source is a source of its own.  Repeated rows are mixed
    like others.  An empty table gives an empty result.
    """
    sized = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("place")
    )
    sized = reliable_checkpoint(sized)
    total = sized.agg(F.sum("size")).first()[0] or 0
    bins = max(1, -(-total // shard_words))
    sized = sized.withColumn("bin", F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(bins)))

    parts = reliable_checkpoint(sized.groupBy("bin", "source").agg(F.sum("size").alias("part_size")))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, share, cap)
    targets = reliable_checkpoint(targets)
    whole_corpus = targets.select(F.lit(0).alias("shard"), "source", F.col("source_size").alias("part_size"), F.col("target").alias("part_target"))
    blocks = F.ceil(F.col("part_size") / block_words)
    quotas = block_quotas(whole_corpus, block_words).select("source", F.least(F.col("quota"), cap * blocks).alias("quota"), blocks.alias("blocks"))
    quotas = targets.alias("t").join(quotas.alias("q"), F.expr("t.source <=> q.source"), "left").select("t.*", "q.quota", "q.blocks")
    parts = _with_offsets(parts).alias("p").join(quotas.alias("q"), F.expr("p.source <=> q.source")).select("p.bin", "p.offset", "q.*")

    line = Window.partitionBy("bin", "source").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sized.withColumn("within", F.sum("size").over(line) - F.col("size"))
    at = F.col("p.offset") + F.col("d.within")
    whole = F.struct(F.lit(0).cast("long").alias("from"), F.col("size").alias("to"))
    shard_blocks = max(1, shard_words // block_words)
    shard_of = lambda word: F.floor(word / (shard_blocks * block_words))

    def runs_in(shard: Column) -> Column:
        """The document's words in the run of blocks that a shard takes, which may go on at the shard's start."""
        start = shard * shard_blocks
        end = F.least(start + shard_blocks, F.col("blocks"))
        dealt = shard_quota(F.col("quota"), F.col("blocks"), start, end)
        first = F.when(dealt < end - start, start + F.pmod(F.xxhash64(F.lit(seed), "source", shard), end - start)).otherwise(start)
        runs = (first, F.least(first + dealt, end)), (start, first + dealt - (end - start))
        return F.array(*[_overlap(a * block_words, b * block_words) for a, b in runs])

    shards = F.sequence(shard_of(F.col("at")), shard_of(F.col("at") + F.greatest(F.col("size") - 1, F.lit(0))))
    laps = F.coalesce(F.floor(F.col("quota") / F.col("blocks")).cast("int"), F.lit(0))
    taken = F.concat(F.array_repeat(whole, laps), F.coalesce(F.flatten(F.transform(shards, runs_in)), F.array()))
    pieces = F.filter(taken, lambda p: p["from"] < p["to"])
    return (
        placed.alias("d")
        .join(parts.alias("p"), F.expr("d.bin = p.bin AND d.source <=> p.source"))
        .select("d.doc_id", "d.source", "d.size", "d.place", "p.source_size", "p.target", "p.quota", "p.blocks", at.alias("at"))
        .select("doc_id", "source", "size", "place", "source_size", "target", pieces.alias("pieces"))
        .withColumn("taken", F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["to"] - p["from"]))
    )


def words_between(text: Column, start: Column, end: Column) -> Column:
    """The part of a text from word ``start`` up to word ``end`` (exclusive, from 0), spaces inside kept."""
    body = F.regexp_replace(text, "^" + SPACES, "")
    after = lambda n: F.when(n <= 0, body).otherwise(F.coalesce(F.get(F.split(body, SPACES, (n + 1).cast("int")), n.cast("int")), F.lit("")))
    rest = after(start)
    return F.regexp_replace(F.left(rest, F.length(rest) - F.length(after(end))), SPACES + "$", "")


def mixed_documents(docs: DataFrame, seed: int = 42, **options) -> DataFrame:
    """The mix itself: one row of ``docs`` for each time a document is taken, its text cut to the words taken.

    All columns of ``docs`` are kept as they are.  Documents of which nothing
    is taken, those without words among them, are absent.
    """
    plan = mix_plan(docs, seed=seed, **options).where("taken > 0").select(
        F.col("doc_id").alias("_id"), F.col("place").alias("_place"), F.col("size").alias("_size"), "pieces"
    )
    # Equal rows share a place; each of them is paired with one row of the plan.
    nth = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(1)))
    left = docs.withColumn("_mix_place", F.xxhash64(F.lit(seed), "doc_id", "source", "text"))
    left = left.withColumn("_mix_nth", nth("doc_id", "_mix_place"))
    plan = plan.withColumn("_nth", nth("_id", "_place"))
    joined = left.join(plan, F.expr("doc_id <=> _id AND _mix_place = _place AND _mix_nth = _nth"))
    piece = F.col("_piece")
    full = (piece["from"] == 0) & (piece["to"] == F.col("_size"))
    text = F.when(full, F.col("text")).otherwise(words_between(F.col("text"), piece["from"], piece["to"]))
    return joined.withColumn("_piece", F.explode("pieces")).withColumn("text", text).select(*docs.columns)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often the words of each document enter a mix of 1.5 times the corpus, its sources weighted 3, 1, 2 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_plan(docs).select("doc_id", "size", "source_size", "target", "taken")
