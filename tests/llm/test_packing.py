"""Packing against a per-piece best fit decreasing and direct tokenization."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.llm import packing


def one_by_one(lengths, capacity):
    rooms = []
    for x in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= x]
        if fits:
            rooms.remove(min(fits))
            rooms.append(min(fits) - x)
        else:
            rooms.append(capacity - x)
    return sorted(rooms)


def places(lengths, capacity):
    plan = packing.plan_packing(Counter(lengths), capacity)
    keys = [(int(r[0]), int(r[1])) for r in plan]
    out, seen = [], Counter()
    for x in lengths:
        n = seen[x]
        seen[x] += 1
        row = plan[max(i for i, k in enumerate(keys) if k <= (x, n))]
        assert row[0] == x
        out.append((int(row[3] + (n - row[1]) // row[2]), int(row[4] + (n - row[1]) % row[2] * x), x))
    return out


def assert_gapless(rows, capacity):
    filled = {}
    for seq, offset, length in sorted(rows):
        assert filled.get(seq, 0) == offset
        filled[seq] = offset + length
        assert filled[seq] <= capacity
    return filled


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_packs_as_well_as_placing_pieces_one_by_one(lengths):
    filled = assert_gapless(places(lengths, 20), 20)
    assert sorted(20 - x for x in filled.values()) == one_by_one(lengths, 20)


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.tokenizer_path()


def test_ids_equal_those_of_the_whole_text(vocabulary):
    import pyarrow as pa
    from tokenizers import Tokenizer

    texts = [
        "", " ", "Hello,  World. it's\tfine... don't, A.B. x,. 12,5. <|endoftext|> <|ENDOFTEXT|>", "ΟΔΟΣ ΑΣ. Ñandú, İstanbul ÉCOLE, straße ǅ क़ éá. ",
        "́a b c\x1cd", "UPPER lower MiXed, ok.", "a\nb\r\nc", "".join(chr(c) for c in range(32, 700)), " ".join(chr(c) for c in range(32, 9000)),
    ]
    got, at = packing.WordIds(vocabulary).encode(pa.array(texts))
    want = Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)
    for k, w in enumerate(want):
        assert got[at[k]:at[k + 1]].tolist() == w.ids, texts[k][:50]


def test_documents_are_packed_whole_and_without_gaps(spark, vocabulary):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices(["red", "green", "bluish", "Yellow."], k=rng.choice([1, 5, 30, 200])))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1001, ""), (None, "one two")]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, length string")
    rows = packing.pack_documents(df, vocabulary, capacity=64).collect()
    filled = assert_gapless([(r.sequence_id, r.offset, r.length) for r in rows], 64)
    model = Tokenizer.from_file(vocabulary)
    want, sizes = Counter(), []
    for doc_id, text in docs:
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for n, s in enumerate(range(0, len(ids), 64)):
            want[(doc_id, n, s, len(ids[s:s + 64]), zlib.crc32(ids[s:s + 64].tobytes()))] += 1
            sizes.append(len(ids[s:s + 64]))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    assert len(filled) == len(one_by_one(sizes, 64))


def test_sequences_can_be_built_from_the_result(spark, vocabulary):
    from tokenizers import Tokenizer

    texts = {i: " ".join(["red", "Green.", "bluish"][k % 3] for k in range(i, 2 * i)) for i in range(1, 90)}
    sequences, where = {}, {}
    for r in packing.pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), vocabulary, capacity=64).collect():
        sequences.setdefault(r.sequence_id, {})[r.offset] = r.ids
        where.setdefault(r.doc_id, {})[r.piece] = r.sequence_id, r.offset, r.length
    whole = {k: [i for _, ids in sorted(parts.items()) for i in ids] for k, parts in sequences.items()}
    model = Tokenizer.from_file(vocabulary)
    for doc_id, text in texts.items():
        got = [i for _, (k, offset, n) in sorted(where[doc_id].items()) for i in whole[k][offset:offset + n]]
        assert got == [*model.encode(text, add_special_tokens=False).ids, 0]


def test_no_documents(spark, vocabulary):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


def test_ids_are_those_of_the_tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    words, rng = packing.WordIds(packing.tokenizer_path()), random.Random(5)
    parts = ["İ.", "İ,", "ཛྷ.", "the", ".", ",", " ", "Σ", "\n", "A,"]
    texts = ["".join(rng.choice(parts) if rng.random() < 0.6 else chr(rng.randrange(0x2000)) for _ in range(8)) for _ in range(20_000)]
    ids, at = words.encode(pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[at[k]:at[k + 1]].tolist() == words.model.encode(text, add_special_tokens=False).ids, text
