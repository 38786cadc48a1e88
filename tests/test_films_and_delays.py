"""Film order, delays of batches, merged film entries, adjusted scores and balanced remote reads, on small tables made up here."""

from __future__ import annotations

import math
import os
import random
import uuid

import numpy as np
import pytest
from reelstats.plans.audience import audience_by_gender_age
from reelstats.plans.by_film import ratings_of_film, store_by_film, stored_by_film
from reelstats.plans.cleaning import dedup_ratings_latest, write_table
from reelstats.plans.identity import film_identity_map, merge_film_entries
from reelstats.quality.delays import add_batches, delay_quantiles, delay_summaries, start_delays
from reelstats.session import job_folder
from reelstats.sources import warehouse as wh
from reelstats.sources.releases import released

RATINGS = "user_id long, movie_id long, rating double, ts long"
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _random_ratings(rng, n, users=30, films=25):
    stars = [1.0, 2.0, 3.0, 4.0, 5.0, 2.5, None]
    return [(rng.randrange(users), min(rng.randrange(films), rng.randrange(films)), rng.choice(stars), rng.choice([None, *range(9)])) for _ in range(n)]


@pytest.mark.parametrize("n", [0, 1, 40, 900])
def test_blocks_follow_the_films(spark, n):
    rows = _random_ratings(random.Random(n), n) + [(1, 7, 4.0, 5)] * n  # half of the rows are one row repeated
    ratings, root = spark.createDataFrame(rows, RATINGS), job_folder(spark, "by_film_test")
    store_by_film(spark, ratings, root)
    stored = stored_by_film(spark, root)
    assert _rows(stored.drop("block")) == _rows(ratings)
    films = {}
    for row in stored.collect():
        films.setdefault(row["block"], []).append(row["movie_id"])
    assert all(1 <= b <= 32 and len(held) <= len(rows) / 16 + 1 for b, held in films.items())
    order = [films[b] for b in sorted(films)]
    assert all(max(a) <= min(b) for a, b in zip(order, order[1:]))
    for film in (7, 20, -1):
        assert _rows(ratings_of_film(spark, root, film)) == _rows(stored.where(f"movie_id = {film}"))


def test_a_film_opens_few_files(spark, small_dir):
    ratings, viewers = wh.ratings(spark, small_dir), wh.viewers(spark, small_dir)
    root = job_folder(spark, "by_film_test")
    store_by_film(spark, ratings, root)
    film = ratings_of_film(spark, root, 10)
    assert _rows(audience_by_gender_age(film, viewers)) == _rows(audience_by_gender_age(ratings, viewers))
    scan = film._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [block" in scan and "EqualTo(movie_id,10)" in scan
    opened = {row["block"] for row in ratings_of_film(spark, root, 10).select("block").distinct().collect()}
    assert len(opened) <= 32 * film.count() / ratings.count() + 2


def test_delays_from_summaries(spark):
    rng = random.Random(2)
    rows = [(b, rng.choice([None, b * 1000 - rng.randrange(3000)])) for b in (1, 2, 4, 5, 9) for _ in range(2000)]
    rows = [(0, None)] * 3 + rows + [(7, None)] + rows[-5:]
    feed = spark.createDataFrame(rows, "batch_no long, ts long")
    whole, steps = job_folder(spark, "delays_test"), job_folder(spark, "delays_test")
    for root in (whole, steps):
        start_delays(spark, root)
    add_batches(spark, whole, feed)
    for last in (1, 4, 4, 9):  # one delivery comes twice
        add_batches(spark, steps, feed.where(f"batch_no <= {last}"))
    delays, seen, want = [], None, {}
    for batch in sorted({b for b, _ in rows}):
        times = [t for b, t in rows if b == batch and t is not None]
        delays += [max(seen - t, 0) for t in times] if seen is not None else []
        seen = max([*times, *([] if seen is None else [seen])], default=None)
        want[batch] = sorted(delays)
    for root in (whole, steps):
        got = delay_quantiles(delay_summaries(spark, root), [0.5, 0.99], bound=2000).collect()
        assert len(got) == 2 * sum(1 for held in want.values() if held)
        for row in got:
            held, m = want[row["batch_no"]], len(want[row["batch_no"]])
            places = [i for i, d in enumerate(held, 1) if d == row["delay"]]
            assert row["n_values"] == m and min(abs(p - math.ceil(row["q"] * m)) for p in places) <= 0.005 * m + 1
            assert row["status"] == ("Success" if row["delay"] <= 2000 else "Failure")


def test_ratings_move_to_the_main_film(spark):
    films = [(3, "Heat Wave (1995)", "A"), (5, "Heat Wawe (1995)", "B"), (8, "Other Film (1995)", None), (8, "Other Film (1995)", None)]
    films = spark.createDataFrame(films, "movie_id long, title string, genres string")
    rows = _random_ratings(random.Random(5), 600, users=12, films=10)
    ratings, root = spark.createDataFrame(rows, RATINGS), job_folder(spark, "main_films_test")
    got = merge_film_entries(spark, ratings, films, root)
    main = {r["movie_id"]: r["main_id"] for r in film_identity_map(films).collect()}
    assert main == {3: 3, 5: 3, 8: 8}
    groups = {}
    for user, film, rating, ts in rows:
        groups.setdefault((user, main.get(film, film)), []).append((-1 if ts is None else ts, rating or 0, -film, rating, ts))
    want = [(*key, max(held)[3], max(held)[4], -max(held)[2], sum(-h[2] != key[1] for h in held)) for key, held in groups.items()]
    assert _rows(got) == sorted(want, key=repr)
    alone = "movie_id NOT IN (3, 5)"
    assert _rows(got.where(alone).select("user_id", "movie_id", "rating", "ts")) == _rows(dedup_ratings_latest(ratings).where(alone))
    assert sorted(r["movie_id"] for r in released(spark, root, "films").collect()) == [3, 8, 8]
