"""The neighbour graph's links against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from reelstats.llm import near_vectors as nv


def clustered(rng, n, noise=0.035, width=48):
    base = rng.normal(size=(n // 3, width))
    own = rng.integers(0, n // 3, n)
    own[:n // 5] = 0  # one large group of near copies
    return base[own] / np.linalg.norm(base[own], axis=1, keepdims=True) + rng.normal(size=(n, width)) * noise


def all_links(x):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    out = unit @ unit.T >= 0.93
    np.fill_diagonal(out, False)
    return out


def test_search_finds_the_links_of_all_pairs():
    for n in (1, 2, 40, 3000):
        x = clustered(np.random.default_rng(n), max(n, 3))[:n]
        want, got = all_links(x), nv.linked(x)
        assert not (got & ~want).any()
        assert (got & want).sum() >= 0.99 * want.sum()


def test_search_alone_has_recall(monkeypatch):
    monkeypatch.setattr(nv, "RECALL", 0)  # no second, wider search
    x = clustered(np.random.default_rng(8), 4000)
    want = all_links(x)
    assert (nv.linked(x) & want).sum() >= 0.95 * want.sum()


@pytest.mark.parametrize("region", [8192, 150])
def test_components_and_counts(spark, region):
    rng = np.random.default_rng(4)
    x, labels = clustered(rng, 900).astype(np.float32), rng.integers(0, 3, 900)
    x[100] = x[101] = x[102]
    labels[100:103] = 1
    rows = [(int(i) * 3, int(label), [float(v) for v in vec], "x") for i, (label, vec) in enumerate(zip(labels, x, strict=True))]
    odd = [(5000, 1, None), (5001, 1, [0.0] * 48), (5002, None, rows[0][2]), (5003, 1, [None] + [1.0] * 47), (5004, 1, [float("nan")] * 48), (5005, 1, [1.0]), (5006, 1, [])]
    df = spark.createDataFrame(rows + [(*o, "x") for o in odd], "vec_id long, label int, embedding array<float>, region string")
    want = all_links(x.astype(float)) & (labels[:, None] == labels)
    own = np.arange(900)
    for _ in range(900):
        low = np.array([min(own[k], own[r].min(initial=900)) for k, r in enumerate(want)])
        if (low == own).all():
            break
        own = low
    got = {r.vec_id: r for r in nv.near_vector_classes(df, region=region).collect()}
    assert len(got) == len(rows) + len(odd)
    found = np.array([got[i * 3].n_links for i in range(900)])
    assert (found <= want.sum(axis=1)).all() and found.sum() >= (0.99 if region > 900 else 0.9) * want.sum()
    assert np.mean([got[i * 3].component_id == 3 * own[i] for i in range(900)]) >= 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert all(got[o[0]].n_links == 0 and got[o[0]].kept for o in odd)


def test_a_dense_group_larger_than_a_block_keeps_all_links(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=64) / 8 + rng.normal(size=(1500, 64)) * 0.033  # one group; about half of its pairs are links
    df = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(x)], "vec_id long, label int, embedding array<double>")
    want = all_links(x).sum(axis=1)
    got = {r.vec_id: r.n_links for r in nv.near_vector_classes(df, region=100).collect()}
    found = np.array([got[i] for i in range(1500)])
    assert 0.2 < want.mean() / 1500 < 0.8 and (found <= want).all() and found.sum() >= 0.999 * want.sum()
    blocks = nv._in_blocks(df.selectExpr("embedding", "vec_id AS first", "'64/1' AS space"), 100, 0.93).groupBy("a", "b").count()
    assert blocks.agg({"count": "max"}).first()[0] <= 3 * 100


def test_no_vectors(spark):
    assert nv.near_vector_classes(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0
