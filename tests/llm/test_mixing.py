"""Mixing: targets, flow and selection against plain sums."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from reelstats.llm import mixing


def test_shares_stop_at_the_cap_and_pass_the_rest_on():
    assert mixing.capped_shares([10, 100, 100], [3, 1, 2], 300, 2) == [20.0, pytest.approx(280 / 3), pytest.approx(560 / 3)]
    assert mixing.capped_shares([], [], 0, 2) == []
    assert mixing.capped_shares([0, 4], [3, 1], 6, 2) == [0.0, 6.0]


def test_flow_meets_quotas_with_few_repeats():
    # x and y share a pattern: y's own words are too few without it.
    given = mixing.route([(("x",), 100), (("x", "y"), 50), (("y",), 20)], {"x": 100, "y": 70}, 3)
    assert given == [{"x": 100}, {"x": 0, "y": 50}, {"y": 20}]
    given = mixing.route([(("x",), 10)], {"x": 100}, 3)
    assert given == [{"x": 30}]


def test_each_source_comes_near_its_target(spark):
    rng = random.Random(1)
    docs = [(i, " ".join(["w"] * rng.choice([1, 3, 40, 400])), rng.choice(["b", "b", "b", "a", None, ""])) for i in range(800)]
    docs += [(900, None, "a"), (901, "", "a"), (902, "  \n", None), (903, "x\x0by\x0cz\x1c", "b")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = mixing.weighted_mix(df).collect()
    assert sorted(r.doc_id for r in rows) == sorted(d[0] for d in docs)
    assert rows and sorted(rows) == sorted(mixing.weighted_mix(df.repartition(7)).collect())
    text = {d[0]: d[1] or "" for d in docs}
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", text[r.doc_id]))
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for s, t in target.items():
        assert abs(taken[s] - t) <= max(5, 0.01 * t)


def test_overlapping_sources(spark):
    df = spark.createDataFrame(
        [(i, 10, s) for i, s in enumerate([["x"]] * 40 + [["x", "y"]] * 30 + [["y", None]] * 20 + [[]] * 5 + [None])],
        "doc_id long, size long, sources array<string>",
    )
    rows = mixing.mix_sources(df, {"x": 500, "y": 400, None: 100}, 2).collect()
    got = Counter(s for r in rows for s in r.taken_for)
    assert got == {"x": 50, "y": 40, None: 10}
    assert all(set(r.taken_for) <= set(r.sources or ()) and len(r.taken_for) <= 2 for r in rows)


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b c", "s")] * 9 + [(None, "d", "s")], "doc_id long, text string, source string")
    rows = mixing.weighted_mix(df).collect()
    assert len(rows) == 10 and 40 <= sum(r.taken for r in rows) <= 42
    assert mixing.weighted_mix(df.limit(0)).count() == 0
