"""Phrases, test passages and clusters against brute-force versions, on small made-up rows with nulls, ties and repeats."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from restartcast.llm import clusters, contamination, phrases


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["Ab", "ab", "cd", "é", "É", "x1", "the", "the", "of", "漢", "it's"]
    rows = []
    for i in range(120):
        gaps = [rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\x0b", "\x1c"]) for _ in range(rng.randint(0, 60))]
        rows.append((i, "".join(rng.choice(words) + g for g in gaps), rng.choice(["en", "de", None]), "s", 1, "p"))
    odd = [(500, None, "en"), (501, "", "en"), (502, " ,\n", None), (503, "solo", "xx"), (None, "cd the of " * 400, "en"), (7, rows[7][1], "de"), (7, rows[7][1], "de")]
    return rows + [(*r, "s", 1, "p") for r in odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string, lang string, term string, words long, phrase string").repartition(5)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_collocations(texts, least, best):
    found, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                found[lang or "und"].update(zip(*(words[i:] for i in range(k))))
    out = {}
    for lang, f in found.items():
        longer = [p for p, a in f.items() if a >= least and len(p) > 2]
        rows = []
        for p, a in f.items():
            if a < least or len(p) < 2:
                continue
            if any(len(q) > len(p) and 100 * f[q] >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q in longer):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:best], 1):
            out[lang, rank] = (p.decode(), -a, l, r, totals[lang], -score)
    return out


@pytest.mark.parametrize("shards", [1, 3])
def test_collocations_equal_counts_by_hand(docs, texts, shards):
    got = phrases.collocations(docs, least=6, best=40, shards=shards).collect()
    assert {(r["lang"], r["rank"]): (r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in got} == expected_collocations(texts, 6, 40)


def test_collocations_do_not_depend_on_places_shared_in_the_table(docs, texts, monkeypatch):
    monkeypatch.setattr(phrases, "PLACES", 3)
    got = phrases.collocations(docs, least=6, best=40).collect()
    assert {(r["lang"], r["rank"]): r["a"] for r in got} == {k: v[1] for k, v in expected_collocations(texts, 6, 40).items()}


def test_collocations_write_counts_but_no_texts(spark, docs, monkeypatch, tmp_path):
    monkeypatch.setattr(phrases, "output_folder", lambda spark, name: str(tmp_path / name))
    phrases.frequent_phrases(docs, least=6)
    written = list((tmp_path / "phrases").iterdir())
    assert written and all(spark.read.parquet(str(table)).columns == ["phrase", "n"] for table in written)


def test_collocations_of_an_empty_table(docs):
    assert phrases.collocations(docs.limit(0)).count() == 0


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def expected_contamination(texts, items, length):
    windows = [(i, w[s : s + length]) for i, t in items for w in [words_of(t)] if w for s in range(max(len(w) - length, 0) + 1)]
    out = []
    for doc, text, *_ in texts:
        words, hit, ids = words_of(text), set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    ids.add(item)
        listed = ",".join(sorted(str(i) for i in ids if i is not None))
        out.append((doc, len(words), len(hit), len(ids), hashlib.sha256(listed.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def test_contamination_equals_a_search_by_hand(spark, docs, texts):
    items = [(i, texts[3 * i][1][5:]) for i in range(12)] + [(100, "The of THE"), (101, "solo"), (102, "never seen"), (None, "cd the of cd the"), (103, None), (104, "..."), (2, "x1 é"), (2, "x1 é")]
    table = spark.createDataFrame([(i, t, "w") for i, t in items], "item_id long, text string, window string")
    got = sorted((tuple(r) for r in contamination.contaminated(docs, table, length=4).collect()), key=str)
    assert got == expected_contamination(texts, items, 4)
    assert sum(r[-1] for r in got) > 5
    assert not any(r["contaminated"] for r in contamination.contaminated(docs, table.limit(0)).collect())
    assert contamination.contaminated(docs.limit(0), table).count() == 0


def test_near_matches_hold_all_words_in_a_stretch(spark, docs, texts):
    items = [(1, "漢 x1 it"), (2, "solo"), (3, "cd missing"), (4, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in contamination.near_matches(docs, table, within=5).collect()}
    want = set()
    for doc, text, *_ in texts:
        words = words_of(text)
        for item, t in items:
            sought = set(words_of(t))
            if sought and any(sought <= set(words[s : s + 5]) for s in range(len(words))):
                want.add((doc, item))
    assert got == want and len(want) > 5


def expected_clusters(vectors, k, rounds):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    x, centroids = np.array([*vectors.values()]), [vectors[i] for i in order]
    near = lambda: ((x[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        own = near().argmin(axis=1)
        centroids = [[int(s) // int((own == c).sum()) for s in x[own == c].sum(axis=0)] if (own == c).any() else old for c, old in enumerate(centroids)]
    distance = near()
    own = distance.argmin(axis=1)
    return {i: (int(c), int(d[c]), hashlib.sha256(",".join(map(str, map(int, centroids[c]))).encode()).hexdigest()) for i, c, d in zip(vectors, own, distance)}


def test_clusters_equal_distances_worked_out_anew(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(150, 6)) + 3 * rng.integers(0, 3, (150, 1))).astype(np.float32)
    x[20:50] = x[20]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0] * 5, 1), (903, [None] * 6, 1), (904, [float("nan")] * 6, 1), (905, [float("inf")] * 6, 1), (906, [1e30] * 6, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster int").repartition(3)
    whole = {i: np.floor(v.astype(float) * 1024).astype(int).tolist() for i, v in enumerate(x)}
    for k, rounds in ((4, 7), (2, 0)):
        got = clusters.cluster(table, k=k, rounds=rounds, components=6).toPandas()
        want = expected_clusters(whole, k, rounds)
        assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in got.itertuples()} == want
        assert (got["cluster_inertia"] == got.groupby("cluster")["distance"].transform("sum")).all()
        assert (got["inertia"] == got["distance"].sum()).all()
    few = clusters.cluster(table.where("vec_id < 2"), components=6)
    assert sorted(r["distance"] for r in few.collect()) == [0, 0]
    assert clusters.cluster(table.limit(0), components=6).count() == 0
