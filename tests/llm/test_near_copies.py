"""Dart signatures against exact similarity, and classes against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from reelstats.llm import near_copies as nc


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    for size, share in ((3, 0.5), (300, 0.8), (5000, 0.3)):
        items = rng.integers(1, 2 ** 63, size * 2).astype(np.uint64)
        wa, wb = rng.choice([0, 1, 1.25, 2.5], size * 2), rng.choice([0, 1, 1.25, 2.5], size * 2)
        wb = np.where(rng.random(size * 2) < share, wa, wb)
        want = np.minimum(wa, wb).sum() / np.maximum(wa, wb).sum()
        a = nc.dart_signature(items[wa > 0], wa[wa > 0], 4000)
        b = nc.dart_signature(items[wb > 0], wb[wb > 0], 4000)
        assert np.mean(a == b) == pytest.approx(want, abs=0.035)


def sets(text):
    w = re.findall(r"\w+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain_classes(docs):
    own, s = {i: i for i, _ in docs}, {i: sets(t) for i, t in docs}
    ids = sorted(own)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            if s[a] & s[b] and len(s[a] & s[b]) >= 0.8 * len(s[a] | s[b]) and own[a] != own[b]:
                low, high = sorted((own[a], own[b]))
                own = {k: low if v == high else v for k, v in own.items()}
    return own


@pytest.mark.parametrize("small_band", [32, 1])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, small_band):
    monkeypatch.setattr(nc, "SMALL_BAND", small_band)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([3, 40, 300])))) for i in range(60)]
    base = rng.choices(words, k=200)
    for i in range(100, 220):  # many near copies, pairs of which lie on either side of the bound
        copy = list(base)
        for k in rng.sample(range(200), rng.choice([1, 4, 7, 9])):
            copy[k] = rng.choice(words)
        docs.append((i, " ".join(copy)))
    docs += [(i, docs[rng.randrange(60)][1]) for i in range(300, 340)]
    docs += [(400, None), (401, ""), (402, " \n!"), (403, "?"), (404, "One two"), (405, "one, TWO."), (406, "w1 " * 30_000)]
    rows = nc.near_copy_classes(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, class_id string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == plain_classes(docs) and len(rows) == len(docs)
    assert all(r.kept == (r.doc_id == r.class_id) for r in rows)


def test_a_text_and_its_body_many_times_over_are_linked(spark):
    rng = random.Random(8)
    bodies = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) + " " for _ in range(12)]
    docs = [(2 * i + k, body * times) for i, body in enumerate(bodies) for k, times in enumerate((1, 1000))]
    rows = nc.near_copy_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 2 for i, _ in docs}


def test_repeated_rows_missing_ids_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "x")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.class_id or 0, r.kept) for r in nc.near_copy_classes(df).collect()) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (2, 2, True)
    ]
    assert nc.near_copy_classes(df.limit(0)).count() == 0
