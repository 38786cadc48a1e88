"""Repeated passages in made-up documents, with the rest left as it was."""

from __future__ import annotations

import random

import numpy as np

from reelstats.llm import repeated_passages as rp

RNG = random.Random(9)
WORDS = ["".join(RNG.choices("abcdeéß", k=RNG.randint(2, 9))) for _ in range(3000)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


def test_gear_hash_is_the_rolled_one():
    data = np.frombuffer(prose(60).encode(), np.uint8)
    bounds, want = np.array([0, 100, 103, len(data)]), []
    gears = [int(g) for g in rp._gears()]
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        for i in range(a, b):
            want.append(sum(gears[data[j]] << (i - j) for j in range(max(a, i - 15), i + 1)) % (1 << 32))
    place = np.concatenate([np.arange(b - a) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    assert rp.gear_hashes(data, place).tolist() == want


def test_planted_passages_are_cut_from_all_but_the_first(spark):
    passages = [prose(RNG.choice([51, 60, 200])) for _ in range(12)]
    docs, has = [], {}
    for i in range(240):
        parts, own = [prose(RNG.choice([3, 80, 400]))], []
        if i % 2:
            own = RNG.sample(range(12), 2)
            for p in own:
                parts += [passages[p], prose(RNG.choice([1, 50]))]
        docs.append((i, RNG.choice([" ", "\n"]).join(parts), i))
        has[i] = own
    docs += [(500, None, 1), (501, "", 1), (502, "x" * 100_000, 1), (503, "short one", 1), (504, "short one", 1), (None, passages[0], 1)]
    docs += [(600, "again " + passages[3] + " and " + passages[3], 1)] * 2
    df = spark.createDataFrame(docs, "doc_id long, text string, begin long").repartition(6)
    found = rp.repeated_passages(df)
    texts = {d[0]: d[1] or "" for d in docs}
    rows = found.distinct().collect()
    first = {}
    for i in range(240):
        for p in has[i]:
            first.setdefault(p, i)
    late = {i for i in range(240) if any(first[p] != i for p in has[i])}
    assert {r.doc_id for r in rows} == late | {600}
    for r in rows:
        cut = texts[r.doc_id][r.begin:r.end]
        assert len(cut.split()) == r.words and cut.strip() in texts[r.first_doc_id]
    cleaned = {r.doc_id: r for r in rp.without_passages(df, found).collect()}
    assert rp.without_passages(df, found).count() == len(docs)
    for d in docs[:240]:
        r = cleaned[d[0]]
        assert r.begin == d[2] and (r.text == d[1]) == (d[0] not in late)
        for p in has[d[0]]:
            assert (passages[p] in r.text) == (first[p] == d[0])
            if first[p] != d[0]:  # little of it is left, at its edges
                left = [w for k, w in enumerate(zip(*(passages[p].split()[j:] for j in range(4)), strict=False)) if " ".join(w) in r.text]
                assert len(left) <= 26
    assert cleaned[500].text is None and cleaned[502].text == texts[502]


def test_known_phrases_in_a_new_order_are_no_passage(spark):
    phrases = [prose(9) for _ in range(12)]
    docs = [(12 * i + j, f"{prose(9)} {a} {b} {prose(9)}") for i, a in enumerate(phrases) for j, b in enumerate(phrases)]
    docs += [(1000 + k, " ".join(RNG.sample(phrases, 12))) for k in range(5)]
    docs += [(2000, f"{docs[-1][1]} {prose(40)} {docs[-2][1]}")]
    found = rp.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(2000, 1003), (2000, 1004)}
    assert all(r.words >= 90 for r in found)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert rp.repeated_passages(none).count() == 0
