"""The stages one after the other on made-up documents."""

from __future__ import annotations

import os
import random

import pytest

from reelstats.llm import stages


def test_stages_drop_cut_mix_and_pack(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = prose(70)
    docs = [(i, prose(120) + (" idiot, you pathetic clown" if i % 10 == 0 else ""), "ab"[i % 2]) for i in range(200)]
    docs += [(i, docs[i - 300][1] + " more", "a") for i in range(301, 310)] + [(i, f"{prose(60)} {passage} {prose(60)}", "b") for i in range(400, 404)]
    docs += [(500, None, "a"), (501, "", None), (None, prose(9), "a")]
    df = spark.createDataFrame([(i, t, s, len(t or ""), "x") for i, t, s in docs], "doc_id long, text string, source string, n_chars long, score string")
    spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    base = str(tmp_path)
    clean = stages.drop_toxic(spark, df, base)
    assert {r.doc_id for r in clean.collect()} == {d[0] for d in docs if "idiot" not in (d[1] or "")}
    single = stages.drop_near_copies(spark, clean, base)
    assert {r.doc_id for r in single.collect()} == {d[0] for d in docs if "idiot" not in (d[1] or "") and d[0] not in range(301, 310)}
    cut = stages.cut_repeated_passages(spark, single, base)
    assert sum(passage in (r.text or "") for r in cut.collect()) == 1
    assert all(r.n_chars == len(r.text or "") or r.text is None for r in cut.collect()) and cut.columns == df.columns
    mixed = stages.mix_by_source(spark, cut, base)
    assert mixed.columns == df.columns and mixed.count() > cut.count()
    packed = stages.pack(spark, mixed, base).collect()
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed) == mixed.count()
