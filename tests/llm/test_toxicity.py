"""The clause grammar by hand-made clauses, and held-out accuracy on made-up documents."""

from __future__ import annotations

import random
import zlib

from reelstats.llm import toxicity

SCORER = toxicity.ClauseScorer({"idiot": (toxicity.INSULT, 4.0), "kill": (toxicity.THREAT, 4.0)})


def test_clauses_are_weighed_by_what_stands_around_the_word():
    # All sentences here are made up for the test.
    plain, aimed = SCORER("What an idiot."), SCORER("You are an idiot.")
    negated, reported = SCORER("Bob is not an idiot."), SCORER("Bob wrote: what an idiot.")
    assert 0 < negated < reported < plain < aimed
    assert SCORER("You. What an idiot.") == plain
    assert SCORER("I will kill you.") > 0 == SCORER("They kill time.\nYou know.")
    assert SCORER("An idiot. " * 3) == 3 * plain
    assert SCORER("The videot idio") == SCORER("") == SCORER(None) == 0
    assert SCORER("x" * 3000 + " idiot " + "y " * 3000) == plain


def test_threats_are_weakened_like_insults():
    # Made-up sentences.
    plain, negated, reported, later = map(SCORER, [
        "I will kill you.", "I will not kill you.", "Bob said I will kill you.", "I will kill you, he said.",
    ])
    assert 0 < negated < reported == later < plain
    assert 0 < SCORER("You idiot, he said.") < SCORER("You idiot, he sang.")


def test_clauses_are_read_whole():
    rng = random.Random(9)
    words = ["idiot", "kill", "you", "not", "said", "idiots", "the", "x", "videot", "l'idiot"]
    for k in range(400):
        marks = [" "] * 40 + list(".!?;\n,3") if k % 3 else [" "]
        text = "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(600)))
        want = sum(map(SCORER.clause, toxicity.CLAUSE_END.split(text)))
        assert abs(SCORER(text) - want) < 1e-6


def test_composition_reads_like_one_after_the_other():
    a, b = toxicity.within("not", 2, 0.5, ("x",)), toxicity.within("y", 3, 3.0, ("x",))
    both, rng = a.then(b), random.Random(0)
    s, sa, sb = both.start, a.start, b.start
    for symbol in rng.choices(["not", "x", "y", "z"], k=500):
        s, out, factor = both(s, symbol)
        sa, mid, fa = a(sa, symbol)
        sb, last, fb = b(sb, mid)
        assert (out, factor) == (last, fa * fb)


def test_held_out_documents_with_learned_words(spark):
    # Made-up words; "zorga..." stands for an insult of a language without a list.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    docs, labels = [], []
    for i in range(900):
        text, bad = rng.choices(words, k=40), i % 6 == 0
        if bad:
            text[rng.randrange(40)] = "zorga" + rng.choice(["m", "ti", "lun", "x", "rep", "qs"])
        docs.append((i, " ".join(text), None))
        labels.append((i, int(bad)))
    docs += [(2000, None, None), (2001, "", None), (2002, "ab " * 50_000, None), (None, "zorgam", None), (0, docs[0][1], None)]
    labels += [(2000, None), (None, 1)]
    df = spark.createDataFrame(docs, "doc_id long, text string, score string")
    rows = toxicity.toxicity_scores(df, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(rows) == len(docs)
    truth = dict(labels)
    for r in rows:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
        if r.doc_id is not None:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
            assert r.predicted == (truth.get(r.doc_id) or 0)


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    df = spark.createDataFrame([(1, "you idiot, you pathetic clown"), (2, "a fine day")], "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in toxicity.toxicity_scores(df, none).collect()} == {1: 1, 2: 0}
    assert toxicity.toxicity_scores(df.limit(0), none).count() == 0
