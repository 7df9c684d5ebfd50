"""Clusters, hard negatives and quality votes against brute force, on small made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendlens.llm import centroids, cover_tree, hard_negatives, neighbour_votes

ODD = [(900, 1, None), (901, 1, [float("nan")] * 8), (902, 1, [None] * 8), (903, None, [0.5] * 8), (904, 1, [float("inf")] * 8)]


@pytest.fixture(scope="module")
def points():
    """Three loose groups, one of them with many equal rows."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3, 8))[rng.integers(0, 3, 400)] + rng.normal(size=(400, 8)) * 0.4
    x[:120] = x[0]
    return [(i, int(i % 7 % 3), [float(np.float32(v)) for v in r]) for i, r in enumerate(x)]


@pytest.fixture(scope="module")
def rows(spark, points):
    return spark.createDataFrame([(*p, "more") for p in points + ODD], "id long, label int, vector array<float>, score string")


def whole(points, scale):
    return np.floor(scale * np.array([p[2] for p in points])).astype(np.int64)


def test_clusters_equal_plain_k_means(rows, points):
    x = whole(points, 1024)
    first = np.argsort([hashlib.sha256(f"3:{p[0]}".encode()).hexdigest() for p in points])[:5]
    c = x[first]
    far = lambda: np.stack([np.square(x - a).sum(axis=1) for a in c], axis=1)
    for _ in range(6):
        at = far().argmin(axis=1)
        c = np.array([x[at == k].sum(axis=0) // (at == k).sum() if (at == k).any() else c[k] for k in range(5)])
    # Row 903 has a vector but no label, which clusters do not need.
    found = centroids.cluster_vectors(rows.where("id < 900"), k=5, rounds=6, width=8).toPandas().sort_values("id")
    assert found.cluster.tolist() == far().argmin(axis=1).tolist() and found.distance.tolist() == far().min(axis=1).tolist()
    assert set(found.inertia) == {far().min(axis=1).sum()} and found.cluster_inertia.drop_duplicates().sum() == found.inertia[0]
    for k, digest in found.groupby("cluster").centroid_sha256.first().items():
        assert digest == hashlib.sha256(",".join(map(str, c[k])).encode()).hexdigest()


def test_clusters_of_few_rows(rows):
    assert centroids.cluster_vectors(rows.limit(0), width=8).count() == 0
    assert sorted(r["id"] for r in centroids.cluster_vectors(rows.where("id >= 399"), width=8).collect()) == [399, 903]
    assert centroids.cluster_vectors(rows, width=9).count() == 0


def test_nearest_rules_out_far_centroids():
    rng = np.random.default_rng(1)
    c = rng.integers(-9, 9, (200, 1)) * 500 + rng.integers(0, 300, (200, 16))
    x = c[rng.integers(0, 200, 3000)] + rng.integers(-20, 20, (3000, 16))
    found, far, computed = centroids.nearest(x, c)
    every = np.stack([np.square(x - a).sum(axis=1) for a in c], axis=1)
    assert (found == every.argmin(axis=1)).all() and (far == every.min(axis=1)).all() and computed < 0.3 * every.size


def mined(points, anchors, positives=5, negatives=3):
    ids, labels, x = np.array([p[0] for p in points]), np.array([p[1] for p in points]), whole(points, 256)
    for a in anchors:
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:positives]:
            fits = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            yield from ((ids[a], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(fits[:negatives]))


@pytest.mark.parametrize("piece", [8192, 50])
def test_hard_negatives_equal_brute_force(rows, points, monkeypatch, piece):
    monkeypatch.setattr(hard_negatives, "PIECE", piece)
    monkeypatch.setattr(hard_negatives, "BLOCK", 7)
    found = hard_negatives.mine_hard_negatives(rows.union(rows.where("id = 3")), F.col("id") % 20 == 0).collect()
    expected = set(mined(points, range(0, 400, 20)))
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert hard_negatives.mine_hard_negatives(rows.limit(0), F.col("id") % 20 == 0).count() == 0


def test_cover_tree_skips_nodes_and_finds_the_same(monkeypatch):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(40, 6))[rng.integers(0, 40, 6000)] * 200 + rng.normal(size=(6000, 6)) * 4).astype(np.int64)
    ids, labels = rng.permutation(6000), rng.integers(0, 3, 6000)
    tree = cover_tree.CoverTree(x, ids, labels, leaf=64)
    q = np.arange(0, 6000, 600)
    low, high = np.full(10, 20_000.0), np.full(10, 60_000.0)
    seen = []
    take = np.lexsort
    monkeypatch.setattr(cover_tree.np, "lexsort", lambda keys: seen.append(1) or take(keys))
    at, found, scores = tree.search(cover_tree.Searches(x[q], ids[q], labels[q], low, high, False, 4))
    for k, row in enumerate(q):
        product = x @ x[row]
        fits = np.flatnonzero((labels != labels[row]) & (product >= low[k]) & (product <= high[k]))
        best = fits[take((ids[fits], -product[fits]))][:4]
        assert found[at == k].tolist() == ids[best].tolist() and scores[at == k].tolist() == product[best].tolist()
    seen.clear()
    tree.search(cover_tree.Searches(x[:1], ids[:1], labels[:1], low[:1], high[:1], False, 4))
    assert 0 < len(seen) < 6000 / 64 / 4


def test_votes_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).withColumn("score", F.lit("clashes"))
    found = neighbour_votes.judge_quality(docs, labels).select("doc_id", "held_out", "score", "predicted").toPandas()
    assert len(found) == docs.count() and found.score.between(0, 1).all()
    known = found[found.held_out].merge(labels.toPandas(), on="doc_id")
    assert len(known) > 50 and (known.predicted == known.quality).mean() > 0.95


def test_votes_equal_a_plain_search(spark):
    texts = [("Plain words in a row, and more of them.", 1), ("ALL!! OF!! IT!! LOUD!!", 0), ("a | b | c | d", 0), ("More plain words follow here.", 1), ("same same same same", 0)]
    rows = [(i, texts[i % 5][0] + f" {i}" * (i % 3)) for i in range(40)] + [(50, None), (51, ""), (None, "Plain words.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, texts[i % 5][1]) for i in range(30)] + [(31, None), (None, 1)], "doc_id long, quality int")
    model = neighbour_votes.fit(docs, labels)
    found = {r["doc_id"]: r["score"] for r in neighbour_votes.score_quality(docs, model).collect()}
    for i, text in rows[:40]:
        place = model.place(neighbour_votes.count_terms(text.encode())[None])[0]
        near = sorted(((float(place @ v), label) for v, label in zip(model.vectors, model.labels)), reverse=True)
        votes = [(max(0, c) ** 4, label) for c, label in near if c >= near[14][0] - 1e-6]
        assert found[i] == pytest.approx(sum(w * label for w, label in votes) / sum(w for w, _ in votes), abs=1e-3)
    assert found[50] == found[51] == pytest.approx(model.labels.mean())
    assert {r["score"] for r in neighbour_votes.judge_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert neighbour_votes.judge_quality(docs.limit(0), labels).count() == 0
