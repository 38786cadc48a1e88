"""Quality scores on made-up documents that were kept from training."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa

from reelstats.llm import quality


def test_word_rows_mark_repeats_within_a_text():
    rows, at = quality.word_rows(pa.array(["a a b", "b", "", None, "x, x"]))
    assert at.tolist() == [0, 3, 4, 4, 4, 7]
    assert rows[1] == quality.REPEATED and rows[2] == rows[3] != quality.REPEATED and rows[4] == rows[6]


def test_held_out_documents(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    docs, labels = [], []
    for i in range(1200):
        text, bad = rng.choices(words, k=rng.choice([20, 80])), i % 4
        text = [w + "~~" for w in text] if bad == 0 else [w for w in text[:6] for _ in range(9)] if bad == 1 and i % 8 == 1 else text
        docs.append((i, " ".join(text), "x"))
        labels.append((i, int(bad > 1 or bad == 1 and i % 8 != 1)))
    docs += [(3000, None, "x"), (3001, "", "x"), (3002, "ab cd " * 50_000, "x"), (None, "ab", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, score string")
    rows = quality.quality_scores(df, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    truth = dict(labels)
    assert len(rows) == len(docs)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    aside = [r for r in rows if r.held_out and r.doc_id in truth]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in aside) and len(aside) > 200
    assert np.mean([r.predicted == truth[r.doc_id] for r in aside]) >= 0.97


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    df = spark.createDataFrame([(1, "a fine day")], "doc_id long, text string")
    assert [r.score for r in quality.quality_scores(df, none).collect()] == [0.5]
    assert quality.quality_scores(df.limit(0), none).count() == 0
