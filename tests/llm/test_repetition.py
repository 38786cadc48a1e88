"""Repetition measures against a plain count on small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelstats.llm.repetition import repetition_rules


def plain(text):
    words = re.findall("[^ \t-\r]+", text or "")
    chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    seen, repeats = set(), []
    for line in lines:
        if line in seen:
            repeats.append(line)
        seen.add(line)
    covered = {}
    for n in range(5, 11):
        runs = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        count = Counter(runs)
        covered[n] = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(n)}
    failed = len(words) < 20 or 100 * len(covered[8]) > 30 * len(words)
    shares = [
        len(repeats) / max(1, len(lines)), sum(len(re.sub("[ \t-\r]", "", x)) for x in repeats) / max(1, chars),
        *(sum(len(words[i]) for i in covered[n]) / max(1, chars) for n in range(5, 11)),
    ]
    kept = not failed and all(s <= most for s, most in zip(shares, [0.3, 0.2, 0.15, 0.14, 0.13, 0.12, 0.11, 0.1], strict=True))
    return (len(words), chars, len(re.findall("[#*$%&|<>]", text or "")), len(repeats), len(covered[8]), failed, kept, *map(pytest.approx, shares))


def test_equals_a_plain_count(spark):
    rng = random.Random(5)
    texts = [None, "", "\n\n", " \n \n", "one", "one\none", "   ", "a " * 5000, "line of a few words\n" * 30]
    for _ in range(300):
        pool = ["".join(rng.choices("abcé#|", k=rng.randrange(1, 5))) for _ in range(rng.choice([2, 5, 60, 500]))]
        parts = [" ".join(rng.choices(pool, k=rng.randrange(1, 15))) for _ in range(6)]
        texts.append("".join(rng.choice(parts) + rng.choice(["\n", " ", "\r\n", "\t"]) for _ in range(rng.randrange(12))))
    rows = [(k if k % 50 else None, t, "x") for k, t in enumerate(texts)] + [(1, "", "x")] * 2
    got = repetition_rules(spark.createDataFrame(rows, "doc_id int, text string, n_words string").coalesce(2)).collect()
    assert len(got) == len(rows)
    for r, (doc_id, text, _) in zip(got, rows, strict=True):
        assert r[0] == doc_id and tuple(r[1:]) == plain(text), text


def test_empty_table(spark):
    assert repetition_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
