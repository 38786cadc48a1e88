"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelstats.llm.collocations import collocations


def plain(rows, most_words, least, covered, best):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(len(words), i + most_words) + 1):
                    f[lang, tuple(words[i:j])] += 1
    out = {}
    candidates = {k: v for k, v in f.items() if len(k[1]) > 1 and v >= least}
    for (lang, p), a in candidates.items():
        inside = any(
            other == lang and len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q)))
            for (other, q), b in candidates.items()
        )
        if not inside:
            cuts = [(1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return [
        (lang, rank, p.decode(), -a, left, right, n[lang], -score)
        for lang, found in out.items() for rank, (score, a, p, left, right) in enumerate(sorted(found)[:best], 1)
    ]


@pytest.mark.parametrize("covered", [100, 70])
def test_equals_a_plain_count(spark, covered):
    rng = random.Random(covered)
    pool = ["the", "The", "é", "É", "a\x01", "a", "b", "c", "new york", "new york city", "x y z u v w", " ", "ß"]
    rows = [
        (rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(pool) + rng.choice([" ", "  ", "\t", " ", " ", ", ", "\n", "?"]) for _ in range(rng.randrange(60))))
        for _ in range(150)
    ]
    rows += [("en", None), ("en", ""), (None, " .. "), ("de", "once only"), *[("fr", "same line again")] * 9]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    got = collocations(docs, least=5, covered=covered, best=40).collect()
    assert sorted(map(tuple, got)) == sorted(plain(rows, 5, 5, covered, 40))


def test_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, phrase string, f int, lang string, text string")
    assert collocations(docs).count() == 0
    assert collocations(spark.createDataFrame([(1, "x", 2, "en", "too few words")], docs.schema)).count() == 0
