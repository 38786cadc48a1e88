"""Graph components, similarity and recommendations against brute force on
small tables, model quality, physical-plan shape, and partitioning laws."""

from __future__ import annotations

import itertools
import math
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.plans import audience, cleaning, graph, rankings, sketches
from reelstats.quality import suites
from reelstats.sources import warehouse as wh

RATINGS = "user_id long, movie_id long, rating double, ts long"


def _components_brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in edges:
        a, b = find(("u", u)), find(("m", m))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for nodes in groups.values():
        films = [n[1] for n in nodes if n[0] == "m"]
        users = [n for n in nodes if n[0] == "u"]
        for m in films:
            out[m] = (min(films), len(films), len(users))
    return out


def test_components_on_islands(spark):
    # A chain that needs several rounds, a separate island and a lone film.
    edges = [(1, 50), (1, 40), (2, 40), (2, 30), (3, 30), (3, 20), (4, 20), (4, 10),
             (7, 70), (8, 70), (8, 71), (9, 99)]
    df = spark.createDataFrame([(u, m, 3.0, 1) for u, m in edges] + [(1, 50, None, None)], RATINGS)
    got = {r.movie_id: (r.component, r.n_films, r.n_users) for r in graph.film_components(df).collect()}
    assert got == _components_brute(edges)


def test_components_search_films_alone(spark, small_dir, monkeypatch):
    searched, search = [], graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda links: searched.append(links.dtypes) or search(links))
    graph.film_components(wh.ratings(spark, small_dir))
    assert searched == [[("a", "bigint"), ("b", "bigint")]]  # plain film ids, no nodes for users


def test_audience_cube_multiplies_sums_alone(spark, small_dir):
    cube = audience.audience_cube(wh.ratings(spark, small_dir), wh.viewers(spark, small_dir))
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Expand [") == 1  # of sums per combination; films and users aren't written down 16 times


def test_star_view_joins_films_as_a_plain_table(spark, small_dir):
    tables = [read(spark, small_dir) for read in (wh.ratings, wh.viewers, wh.films, wh.age_bands, wh.occupations)]
    plan = cleaning.ratings_star_view(*tables)._jdf.queryExecution().executedPlan().toString()
    assert "(key=[movie_id" not in plan  # beside an aggregate, a popular film's ratings would stay in one task


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plans_without_python_or_global_sort(spark, mid_dir):
    plan = _plan(rankings.top_rated_films(wh.ratings(spark, mid_dir)))
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_segment_top_k_limits_before_shuffle(spark, mid_dir):
    df = rankings.top_rated_per_gender_all(wh.ratings(spark, mid_dir), wh.viewers(spark, mid_dir))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_filters_and_columns_reach_the_scan(spark, mid_dir):
    from reelstats.plans import audience

    df = audience.audience_by_gender_age(wh.ratings(spark, mid_dir), wh.viewers(spark, mid_dir))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(movie_id), EqualTo(movie_id,10)" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan


def test_quality_suite_reads_the_table_once_for_scan_metrics(spark, mid_dir):
    plan = suites.ratings_quality_suite(wh.ratings(spark, mid_dir))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("Relation [") == 1


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=1, max_value=13))
def test_results_do_not_depend_on_partitioning(spark, small_dir, n):
    ratings = wh.ratings(spark, small_dir)
    shuffled = ratings.repartition(n)
    for fn in (rankings.top_rated_films, rankings.most_watched_films, rankings.latest_ratings,
               sketches.heavy_hitter_films):
        a = sorted(map(tuple, fn(ratings).collect()), key=repr)
        b = sorted(map(tuple, fn(shuffled).collect()), key=repr)
        assert a == b
