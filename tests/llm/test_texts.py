"""Text operators on small made-up documents: null, empty, long and repeated texts, and columns with clashing names."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from restartcast.llm import byte_pairs, language, likelihood, mixing, personal_data, simhash, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, word string, place long, size long, key string"
PIECES = "piece_bpe_32k.model"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, rows):
    """Rows of (doc_id, text, lang, source), with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, la, s, 0, 1, "w", 2, 3, "k") for i, t, la, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    english, german = "the house of the old man was on the hill and ", "das Haus des alten Mannes war auf dem Berg und "
    rows = [(i, (english if i % 2 else german) * (1 + i % 5) + f"x{i}", "en" if i % 2 else "de", f"s{i % 3}") for i in range(60)]
    odd = [(100, None, None, None), (101, "", "en", "s1"), (102, " \t\n", None, ""), (103, "🙂 漢字 ÀÉ don't 12\x1c3", "en", None)]
    odd += [(104, english * 3000, "en", "s0"), (105, "q" * 3000, None, "s0"), (1, english * 2 + "x1", "en", "s1"), (1, english * 2 + "x1", "en", "s1")]
    return table(spark, rows + odd)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def texts_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def test_token_counts_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    special = docs.withColumn("text", F.concat("text", F.lit("<|endoftext|> a")))
    for rows in (docs, special):
        got = sorted((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(rows, tokenizer("byte_bpe_50k.json")).collect())
        assert got == sorted((i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts_of(rows))
    assert token_counts.count_tokens(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_byte_pairs_equal_the_library_and_decode(docs, empty):
    import tiktoken

    ranks = byte_pairs.read_ranks(tokenizer("byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    pairs = byte_pairs.BytePairs(ranks)
    for frequent in (5, 1000):
        got = pairs.encode(docs.select("doc_id", "text"), frequent=frequent).withColumn("decoded", pairs.decode(F.col("ids"))).collect()
        assert all(r["ids"] == library.encode_ordinary(r["text"] or "") for r in got)
        assert all(bytes(r["decoded"]).decode() == (r["text"] or "") for r in got)
    assert byte_pairs.encoded_documents(empty, tokenizer("byte_bpe_multi_50k.tiktoken")).count() == 0


def test_near_duplicates_equal_brute_force(spark, docs, empty):
    rng = np.random.default_rng(0)
    words = [f"w{k}" for k in range(300)]
    base = [" ".join(rng.choice(words, 150)) for _ in range(12)]
    near = [(1000 + i, re.sub(r"\w+$", f"end{i}", base[i % 12]), None, None) for i in range(80)]
    every = docs.union(table(spark, near))
    for longest in (3, 20_000):
        got = simhash.near_duplicates(every, longest=longest).collect()
        prints, ids = np.array([int(r["fingerprint"], 16) for r in got], np.uint64), np.array([r["doc_id"] for r in got])
        linked, label = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3, ids.copy()
        for _ in range(len(ids)):
            label = np.array([label[row].min() for row in linked])
        assert label.tolist() == [r["component_id"] for r in got]
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.one_of_each_group(every).columns == every.columns


def test_mix_meets_targets_and_repeats(docs, empty):
    plan = mixing.mix_plan(docs, block_words=4).toPandas()
    assert (plan["taken"] <= 2 * plan["size"]).all()
    sources = plan.fillna({"source": "none"}).groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert sources["target"].sum() == pytest.approx(1.5 * min(plan["size"].sum(), 1e18), rel=1e-9)
    assert (sources["taken"] - sources["target"]).abs().max() <= 0.02 * plan["size"].sum()
    again = mixing.mix_plan(docs.repartition(5), block_words=4).toPandas()
    order = ["doc_id", "size", "taken"]
    assert plan[order].sort_values(order).to_numpy().tolist() == again[order].sort_values(order).to_numpy().tolist()
    mixed = mixing.mixed_documents(docs, block_words=4)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == plan["taken"].sum()
    assert mixing.mix_plan(empty).count() == mixing.mixed_documents(empty).count() == 0


def test_mix_meets_targets_however_many_shards(spark):
    rows = [(i, "one two three", None, "short") for i in range(600)] + [(1000 + i, f"w{i} " * 100, None, "long") for i in range(200)]
    for shard_words in (100, 1000, 100_000):
        plan = mixing.mix_plan(table(spark, rows), shard_words=shard_words).toPandas()
        sources = plan.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
        assert (sources["taken"] - sources["target"]).abs().max() <= 32
        # A shard cuts documents at the two ends of its run and at its own ends only.
        shards = -(-plan.groupby("source")["size"].sum() // (shard_words // 16 * 16))
        cut = ((plan["taken"] % plan["size"]) > 0).groupby(plan["source"]).sum()
        assert (cut <= 2 * shards + 2 * (shards - 1)).all()
        other = mixing.mix_plan(table(spark, rows), shard_words=shard_words, seed=7).toPandas()
        assert other.groupby("source")["target"].first().equals(sources["target"])
        assert dict(zip(other["doc_id"], other["taken"])) != dict(zip(plan["doc_id"], plan["taken"]))


@pytest.mark.parametrize("length", [1, 7, 64, 1000])
def test_quotas_of_shards_add_up_to_their_source(spark, length):
    for blocks, quota in ((1, 2), (65, 13), (640, 639), (641, 1000), (1000, 2000)):
        start = F.col("id") * length
        shards = spark.range(-(-blocks // length)).select(start.alias("a"), F.least(start + length, F.lit(blocks)).alias("b"))
        dealt = shards.select((F.col("b") - F.col("a")).alias("own"), mixing.shard_quota(F.lit(quota), F.lit(blocks), F.col("a"), F.col("b")).alias("n")).collect()
        assert sum(r["n"] for r in dealt) == quota % blocks
        assert all(0 <= r["n"] <= r["own"] and abs(r["n"] - r["own"] * (quota % blocks) / blocks) <= 1 for r in dealt)


def test_quotas_follow_the_highest_quotients(spark):
    sizes = {"a": 530, "b": 240, "c": 99, "d": 7}
    parts = spark.createDataFrame([(0, s, n, float(n)) for s, n in sizes.items()], "shard long, source string, part_size long, part_target double")
    seats = dict.fromkeys(sizes, 0)
    for _ in range(round(sum(sizes.values()) / 10)):
        seats[max(sizes, key=lambda s: sizes[s] / (2 * seats[s] + 1))] += 1
    assert {r["source"]: r["quota"] for r in mixing.block_quotas(parts, 10).collect()} == seats


def test_lattice_sums_all_segmentations(docs, empty):
    lattice = likelihood.Lattice([bytes([i]) for i in range(256)] + [b" a", b"ab", b"bab"], np.log(np.linspace(1, 2, 259) / 400))
    score = dict(zip(lattice.pieces, lattice.scores))

    def total(word):
        return 1.0 if not word else sum(np.exp(score[word[:i]]) * total(word[i:]) for i in range(1, len(word) + 1) if word[:i] in score)

    words = [b"abab", b"b", b"ababbab", b"xyz"]
    assert np.allclose(lattice.log_probabilities(words), [np.log(total(b" " + w)) for w in words])
    expected = lattice.expected_pieces(words, np.ones(4))
    assert sum(len(p) * e for p, e in zip(lattice.pieces, expected)) == pytest.approx(sum(len(w) + 1 for w in words))
    few, many = (likelihood.score_documents(docs, tokenizer(PIECES), F.col("doc_id") % 7 != 2, frequent=k).toPandas().sort_values(["doc_id", "score"]) for k in (3, 1000))
    assert np.allclose(few.drop(columns="doc_id").astype(float), many.drop(columns="doc_id").astype(float))
    assert np.isfinite(few["score"]).all() and len(few) == docs.count()
    assert likelihood.score_documents(empty, tokenizer(PIECES), F.lit(True)).count() == 0


def test_gradients_of_the_tagger():
    tagger = language.ByteTagger(["a", "b"], hidden=3)
    tagger.p = {k: v.astype(float) for k, v in tagger.p.items()}
    octets, labels = np.array([[97, 98], [99, 97], [98, 98]], np.uint8), np.array([0, 1])
    _, g = tagger.gradients(octets, labels)
    for name, at in (("in_f", (97, 1)), ("re_b", (1, 4)), ("re_f", (0, 7)), ("out_b", (2, 1))):
        loss = []
        for step in (1e-2, -2e-2):
            tagger.p[name][at] += step
            loss.append(tagger.gradients(octets, labels)[0])
        tagger.p[name][at] += 1e-2
        assert (loss[0] - loss[1]) / 2e-2 == pytest.approx(g[name][at], abs=2e-4)


def test_languages(docs, empty):
    tagger = language.train(docs.where("doc_id < 40"))
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(docs, tagger).collect()}
    assert all(found[i][0] == ("en" if i % 2 else "de") for i in range(40, 60))
    assert found[100] == found[101] == found[102] == ("und", 0.0)
    kept = language.in_known_languages(docs)
    assert kept.columns == docs.columns and {100, 101, 102}.isdisjoint(r["doc_id"] for r in kept.collect())
    assert language.in_known_languages(empty).count() == 0


def test_personal_data(spark, docs, empty):
    # The persons, addresses and numbers are made up for this test.
    data = "Write to ann.lee@mail.example.org, call +1 (336) 555-0142 or pay 4111 1111 1111 1111 from 10.20.30.40 today"
    rows = table(spark, [(i, data.replace("ann", f"ann{i}"), "en", "s") for i in range(40)]).union(docs)
    field = personal_data.train(rows)
    base, every = personal_data.find_spans(data, field)
    assert [(personal_data.KINDS[k], data[a:b]) for a, k, b in base] == [
        ("email", "ann.lee@mail.example.org"), ("phone", "+1 (336) 555-0142"), ("card", "4111 1111 1111 1111"), ("ip", "10.20.30.40"),
    ]
    assert set(base) <= set(every)
    assert [k for _, k, _ in personal_data.find_spans("please call 336-555-0142 now", field)[1]] == [3]
    assert personal_data.find_spans("in 2024 there were 35 of 120 cases", field) == ([], [])
    assert personal_data.pattern_spans("@ a@b 999.1.1.1 +1 2 a@b.c.d") == [(21, 0, 28)]
    masked = personal_data.masked_documents(rows)
    assert masked.columns == rows.columns and masked.count() == rows.count()
    assert not masked.where("doc_id < 40 AND text LIKE '%@%'").count()
    assert personal_data.masked_documents(empty).count() == 0
    assert personal_data.find_personal_data(docs, field).count() == docs.count()


@pytest.fixture(scope="module")
def field(spark):
    # The persons, addresses and numbers are made up for this test.
    names, hosts = ("ann.lee", "bob", "c_diaz", "dora.k", "emil"), ("example.org", "mail.example.com", "example.net")
    texts = [
        f"Write to {names[i % 5]}@{hosts[i % 3]} or call +1 ({300 + i}) 555-0{100 + i} and pay 4111 1111 1111 1111 from 10.20.{i}.40 today. "
        f"We met at noon in {1950 + i}, look at the {i} houses on the hill"
        for i in range(80)
    ]
    return personal_data.train(table(spark, [(i, t, "en", "s") for i, t in enumerate(texts)]))


def test_field_learns_from_long_texts_alone(spark):
    # The addresses and numbers are made up for this test.
    lines = " ".join(f"we walked on to the next of the houses and wrote to bob{i}@example.org or rang +1 (336) 555-0{100 + i % 800} that day" for i in range(600))
    long_texts = [f"{i} {lines}" for i in range(4)]
    assert min(map(len, long_texts)) > 2 * personal_data.LONG
    field = personal_data.train(table(spark, [(i, t, "en", "s") for i, t in enumerate(long_texts)]), examples=200)
    assert field.weights.any()
    assert [k for _, k, _ in personal_data.find_spans("please call 336-555-0142 now", field)[1]] == [3]


def test_data_written_for_people_are_found_whole(field):
    # The persons, addresses and numbers are made up for this test.
    written = {
        "email": ["john @ example.com", "john at example.com", "john (at) example.com", "john[at]example[dot]com", "john at example dot com", "john at mail dot example dot com"],
        "ip": ["10 . 20 . 30 . 40", "10[.]20[.]30[.]40"],
        "card": ["4111.1111.1111.1111", "4111  1111  1111  1111"],
        "phone": ["(336) 555-0142", "336-555-0142", "336.555.0142", "001 336 555 0142"],
    }
    sentences = ("you can send it to {} before the end of the week", "{}", "the old man said that {}, was his")
    cases = [(s.format(form), [(kind, form)]) for kind, forms in written.items() for form in forms for s in sentences]
    cases += [(text, []) for text in ("we looked at the house. Then it was late", "he was at home at 5 and at work at 9", "the dot at the end")]
    found = [(text, [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.find_spans(text, field)[1]]) for text, _ in cases]
    assert [f for f, c in zip(found, cases) if f != c] == []


def test_every_number_of_a_long_list_is_found(field):
    # The numbers are made up for this test.
    numbers = [f"{336 + i % 50} 555 0{100 + i}" for i in range(400)]
    for between in ("; ", "\n"):
        text = between.join(numbers)
        assert [text[a:b] for a, _, b in personal_data.find_spans(text, field)[1]] == numbers


def test_rare_languages_are_learned(spark):
    common = {"en": "the house of the old man was on the hill and ", "de": "das Haus des alten Mannes war auf dem Berg und "}
    rows = [(i, text * 2, lang, "s") for i in range(1500) for lang, text in common.items()]
    rows += [(5000 + i, "talo oli vanhan miehen ja se seisoi kukkulalla " * 2, "fi", "s") for i in range(3)]
    docs = table(spark, rows)
    tagger = language.train(docs, sampled=60)
    assert tagger.languages == ["de", "en", "fi"]
    found = language.identify(docs.where("doc_id >= 5000 OR doc_id < 5"), tagger).groupBy("lang_pred").count().collect()
    assert {r["lang_pred"]: r["count"] for r in found} == {"de": 5, "en": 5, "fi": 3}


def test_one_row_of_each_group_stays(spark):
    rng = np.random.default_rng(1)
    a, b, c, d = (" ".join(rng.choice([f"w{k}" for k in range(300)], 80)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (3, c), (3, d), (4, d), (None, None), (None, "")]
    kept = simhash.one_of_each_group(table(spark, [(i, t, None, None) for i, t in rows])).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in kept if r["text"]), key=str) == sorted([(1, a), (None, b), (3, c), (3, d)], key=str)
    assert len(kept) == 5
