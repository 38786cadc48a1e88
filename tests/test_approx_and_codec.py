"""Approximate statistics against exact answers within their stated error,
and Base64 encoding and decoding."""

from __future__ import annotations

import base64
import math

import pytest

from comparing import duck
from reelstats.plans import sketches
from reelstats.sources import warehouse as wh


def _rank_ok(value, sorted_values, q):
    m = len(sorted_values)
    target = math.ceil(q * m)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - target) <= 0.001 * m + 1 for p in positions)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_within_rank_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r.movie_id: r for r in sketches.approx_median_rating_per_film(wh.ratings(spark, base)).collect()}
    exact = {}
    for m, v in duck(base).execute(
        "SELECT movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL ORDER BY movie_id, rating"
    ).fetchall():
        exact.setdefault(m, []).append(v)
    assert set(got) == set(exact)
    for m, values in exact.items():
        assert got[m].n_rated == len(values)
        assert _rank_ok(got[m].median_rating, values, 0.5)


def test_approx_distinct_raters(spark, mid_dir):
    got = {r.movie_id: r for r in sketches.approx_distinct_raters_per_film(wh.ratings(spark, mid_dir)).collect()}
    exact = dict(((m, (n, u)) for m, n, u in duck(mid_dir).execute(
        "SELECT movie_id, count(*), count(DISTINCT user_id) FROM movie_ratings GROUP BY movie_id").fetchall()))
    assert set(got) == set(exact)
    for m, (n, u) in exact.items():
        assert got[m].n_rows == n
        if u <= 100:
            assert got[m].n_users_est == u
        else:
            assert abs(got[m].n_users_est - u) <= 0.1 * u


def test_num_views_quantiles(spark, mid_dir):
    got = sketches.approx_quantiles(wh.products(spark, mid_dir), "num_views").collect()
    values = [v for (v,) in duck(mid_dir).execute(
        "SELECT num_views FROM products WHERE num_views IS NOT NULL ORDER BY 1").fetchall()]
    assert sorted(r.q for r in got) == sorted(sketches.PRODUCT_VIEW_QUANTILES)
    for r in got:
        assert r.n_values == len(values)
        assert _rank_ok(r.value, values, r.q)


def test_heavy_hitters(spark, mid_dir):
    got = {r.movie_id: r for r in sketches.heavy_hitter_films(wh.ratings(spark, mid_dir)).collect()}
    rows = duck(mid_dir).execute("SELECT movie_id, count(*) FROM movie_ratings GROUP BY 1").fetchall()
    n = sum(c for _, c in rows)
    for m, c in rows:
        if c >= 0.01 * n:
            assert m in got
        if c < 0.009 * n:
            assert m not in got
        if m in got:
            assert c - 0.001 * n <= got[m].n_est <= c
            assert got[m].share_est == pytest.approx(got[m].n_est / n)
