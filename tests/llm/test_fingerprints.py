"""Fingerprints against plain shingle sets and a plain loop over the documents."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reelstats.llm import fingerprints as fp


def shingles(text):
    w = (text or "").split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def texts(n, seed=1):
    rng = random.Random(seed)
    words = [f"w{i}é" for i in range(300)]
    out = [" ".join(rng.choices(words, k=rng.choice([0, 1, 4, 5, 60, 900]))) for _ in range(n)]
    for i in range(0, n - 1, 7):
        w = out[i].split(" ")
        w[len(w) // 3:len(w) // 2] = ["new"]
        out[i + 1] = " ".join(w)
    return out


def test_edits_of_every_document(spark, monkeypatch):
    bucketed = fp.with_neighbour_bucket
    monkeypatch.setattr(fp, "with_neighbour_bucket", lambda d: bucketed(d, rows=6))
    rng = random.Random(0)
    ids = sorted(rng.sample(range(-50, 100_000), 50) + rng.sample(range(100_000, 100_200), 70))
    docs = list(zip(ids, texts(120), strict=True))
    docs[5] = (docs[5][0], None)
    docs[6] = (docs[6][0], "")
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, bucket string").repartition(5)
    rows = {r.doc_id: r for r in fp.fingerprint_edits(df).collect()}
    assert len(rows) == len(docs)
    prints = {}
    for k, (i, text) in enumerate(docs):
        text, after, r = text or "", docs[(k + 1) % len(docs)][1] or "", rows[i]
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for got, other in ((r.near_edited, edited), (r.near_next, after)):
            a, b = shingles(text), shingles(other)
            assert got == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0 if len(a | b) <= fp.K else 0.13)
        assert prints.setdefault(r.fingerprint, shingles(text)) == shingles(text)


def test_parts_containment_and_counts(spark):
    a, b = " ".join(f"a{i}" for i in range(3000)), " ".join(f"a{i}" for i in range(2000, 8000))
    df = spark.createDataFrame([(a, b, " ".join(f"a{i}" for i in range(8000)))], "a string, b string, c string")
    sa, sb = fp.sketch(F.col("a")), fp.sketch(F.col("b"))
    r = df.select(
        fp.containment(sa, sb).alias("inside"), fp.distinct_shingles(sb).alias("n"),
        F.size(F.array_intersect(fp.merge(sa, sb), fp.sketch(F.col("c")))).alias("same"),
    ).first()
    assert r.inside == pytest.approx(1 / 3, abs=0.12) and r.n == pytest.approx(5996, rel=0.2) and r.same >= fp.K - 1


def test_few_documents(spark):
    one = spark.createDataFrame([(3, "a b c d e f")], "doc_id long, text string")
    r = fp.fingerprint_edits(one).first()
    assert r.near_next == 1 and r.edited_sha256 == hashlib.sha256(b"a b c a b c"[:6] + b"a b c").hexdigest()
    assert fp.fingerprint_edits(one.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "x y"), (1, "z"), (1, "z"), (1, "q")], "doc_id long, text string")
    assert fp.fingerprint_edits(odd).count() == 4
