"""Alignment of two vocabularies against one that encodes whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from reelstats.llm.alignment import Vocabularies, align_vocabularies
from reelstats.llm.perfect_hash import PerfectHash

PARTS = [
    "the", "don't", "Haus", "été", " ", "  ", "\n", "\t ", " ", " ", "　", "…", "漢字", "🙂", "1234", "'s", "==", "<|endoftext|>", "</s>",
    "<0x41>", "ñ", "á", "İ", "\x00", "\x1c", "\x85", "”", "x.y", "straße,", "​", "ა", "ﬁ",
]


@pytest.fixture(scope="module")
def words() -> Vocabularies:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Vocabularies(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def plain(texts, words):
    aligned = []
    for text in texts:
        ids = words.encode(text) if text else None
        groups, a, b, at, bt = [], [], [], 0, 0
        if ids:
            first, second = list(ids[0]), list(ids[1])
            while first or second:
                if at <= bt and first:
                    a.append(first.pop(0))
                    at += len(words.first_bytes[a[-1]])
                else:
                    b.append(second.pop(0))
                    bt += len(words.second_bytes[b[-1]])
                if at == bt:
                    groups.append((a, b))
                    a, b = [], []
        aligned.append(groups)
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in aligned]
    count = Counter(pair for found in links for pair in set(found))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    return [(
        sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(found),
        sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found),
        hashlib.sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups).encode()).hexdigest() if groups else "",
    ) for groups, found in zip(aligned, links, strict=True)]


@pytest.mark.parametrize("most_pairs", [1 << 24, 2000])
def test_equals_whole_texts(spark, words, most_pairs):
    rng = random.Random(most_pairs)
    texts = [None, "", " ", "  ", "a", " a", "a ", "▁", "a ▁ b", "word " * 3000, "wordswithoutblanks" * 500]
    texts += ["".join(rng.choice(PARTS) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(25))) for _ in range(400)]
    rows = [(k if k % 60 else None, t, 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_best int").coalesce(3)
    got = align_vocabularies(docs, most_pairs=most_pairs).collect()
    want = [(k, *p) for (k, _, _), p in zip(rows, plain(texts, words), strict=True)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_empty_table(spark, words):
    assert align_vocabularies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_hash_numbers_each_key_once():
    rng = np.random.default_rng(3)
    keys = np.unique(rng.integers(0, 1 << 40, 50_000))
    index = PerfectHash(keys[::2])
    assert sorted(index(keys[::2])) == list(range(len(index)))
    assert (index(keys[1::2]) == -1).all()
    assert len(PerfectHash(keys[:0])(keys)) == len(keys)
