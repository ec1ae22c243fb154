"""Vector searches against brute force, and the fixity audit on small replicas."""

from __future__ import annotations

import numpy as np
import pytest

from restartcast.llm import fixity, neighbours, top_products


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 8)).astype(np.float32)
    x[100:400] = x[100]
    rows = [(i, v.tolist(), "part") for i, v in enumerate(x)]
    rows += [(2000, None, "a"), (2100, [], "a"), (2200, [1.0, None] * 4, "a"), (2300, [float("nan")] * 8, "a"), (2400, [0.0] * 8, "a")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, part string"), x


def test_highest_products_are_exact(vectors):
    table, x = vectors
    whole = np.vstack([np.floor(x.astype(float) * 1024).astype(int), np.zeros((1, 8), int)])
    ids = np.append(np.arange(900), 2400)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_products.highest_products(table, block=200).collect()}
    want = {}
    for q in np.flatnonzero(ids % 100 == 0):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:10]
        want |= {(ids[q], r + 1): (ids[i], score[i]) for r, i in enumerate(best)}
    assert got == want
    assert top_products.highest_products(table.limit(0)).count() == 0


def test_nearest_are_found(vectors):
    table, x = vectors
    x = x.astype(float)
    found = neighbours.nearest(table, block=100).toPandas()
    assert set(found["query_id"]) == set(range(0, 900, 100))
    hits = []
    for q, own in found.groupby("query_id"):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(900), distance)) if i != q][:10]
        hits.append(len(set(best) & set(own["vec_id"])) / 10)
        assert np.allclose(own["score"], distance[own["vec_id"]])
    assert np.mean(hits) >= 0.9
    assert neighbours.nearest(table.limit(0)).count() == 0


def test_audit_finds_the_damage_only(spark):
    # The records and their damage are made up for this test.
    rows = [(f"f{i % 3}", (i // 3) * 1000, bytes([i % 251]) * 50, "x") for i in range(300)]
    changed = [(f, o, b"?" if (f, o) == ("f1", 7000) else r, x) for f, o, r, x in rows if (f, o) != ("f2", 50_000)]
    schema = "file string, offset long, record binary, node string"
    left, right = (spark.createDataFrame(r, schema) for r in (rows + rows[:2] + [("f0", None, None, None)], changed + [("f9", 0, None, None)]))
    found = {(r["file"], r["offset"], r["status"]) for r in fixity.audit_replicas(left, right, span=2048, fanout=4).collect()}
    assert found == {("f1", 7000, "changed"), ("f2", 50_000, "missing"), ("f9", 0, "added")}
    assert fixity.audit_replicas(left, left, span=2048).count() == 0
    assert fixity.audit_replicas(left.limit(0), right.limit(0)).count() == 0


def test_queries_of_a_leaf_are_dealt_into_blocks(spark):
    members, queries = (spark.range(n).selectExpr("id AS vec_id", "0L AS leaf") for n in (1000, 3000))
    members, queries = neighbours.in_blocks(members, queries, 100, 200)
    keys = ["leaf", "part", "asked"]
    for rows, most in ((members, 200), (queries, 400)):
        assert rows.groupBy(*keys).count().agg({"count": "max"}).first()[0] <= most
    pairs = members.withColumnRenamed("vec_id", "other").join(queries, keys)
    assert pairs.count() == pairs.select("vec_id", "other").distinct().count() == 3_000_000


def test_blocks_of_queries_change_no_answer(vectors):
    table, _ = vectors
    whole, parted = (neighbours.nearest(table, queries_each=n).collect() for n in (2048, 2))
    assert sorted(whole) == sorted(parted)
