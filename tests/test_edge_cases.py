"""Hand-built tables for the semantic decisions: ties, repeats, missing keys,
padding, damaged lines, numeric order and empty tables."""

from __future__ import annotations

import os

import pytest
from reelstats.operators.relational import conform_schema, secondary_sort
from reelstats.plans import audience, cleaning, rankings
from reelstats.plans.audience import RATING_RECORD
from reelstats.quality import checks as C
from reelstats.quality import suites
from reelstats.sources import drops

RATINGS = "user_id long, movie_id long, rating double, ts long"
USERS = "user_id long, gender string, age int, occupation_id int, zip_code string"
FILMS = "movie_id long, title string, genres string"
LINES = "source_file string, line_no long, line string"


def test_ties_go_to_smaller_movie_id(spark):
    counts = {9: 2, 10: 2, 11: 1}
    rows = [(u, m, 4.0, 1) for m in range(1, 12) for u in range(counts.get(m, 3))]
    df = spark.createDataFrame(rows, RATINGS)
    got = rankings.most_watched_films(df, k=9).collect()
    assert [r.movie_id for r in got][-1] == 9
    assert [r.rank for r in got] == list(range(1, 10))


def test_single_five_star_rating_ranks_first(spark):
    rows = [(1, 1, 5.0, 1)] + [(u, 2, 4.0, 1) for u in range(2, 50)]
    df = spark.createDataFrame(rows, RATINGS)
    first = rankings.top_rated_films(df).first()
    assert (first.movie_id, first.avg_rating) == (1, 5.0)


def test_repeated_rating_counts_twice_and_unknown_user(spark):
    ratings = spark.createDataFrame([(1, 7, 4.0, 1), (1, 7, 4.0, 1), (99, 7, 2.0, 2)], RATINGS)
    users = spark.createDataFrame([(1, "F", 25, 1, "00501"), (1, "F", 25, 1, "00501")], USERS)
    films = spark.createDataFrame([(7, "A (1990)", "Drama")], FILMS)
    assert rankings.most_watched_films(ratings).first().n_ratings == 3
    aud = audience.audience_by_gender_age(ratings, users, 7).collect()
    assert [(r.gender, r.age, r.n_ratings) for r in aud] == [("F", 25, 2)]
    by_age = rankings.most_watched_by_age(ratings, users, films, ages=(25,)).collect()
    assert [(r.movie_id, r.title, r.n_ratings) for r in by_age] == [(7, "A (1990)", 2)]


def test_all_fourteen_groups(spark):
    ages = [1, 18, 25, 35, 45, 50, 56]
    users = [(i, g, a, 0, "1") for i, (g, a) in enumerate((g, a) for g in "MF" for a in ages)]
    ratings = [(u[0], 5, 3.0, 1) for u in users]
    got = audience.audience_by_gender_age(
        spark.createDataFrame(ratings, RATINGS), spark.createDataFrame(users, USERS), 5
    )
    assert got.count() == 14


def test_missing_and_duplicate_film_titles(spark):
    ratings = spark.createDataFrame([(1, 1, 3.0, 1), (1, 2, 3.0, 1)], RATINGS)
    films = spark.createDataFrame([(1, "Alpha (1990)", "x"), (1, "ALPHA (1990)", "x")], FILMS)
    got = {r.movie_id: r.title for r in rankings.film_title_lookup(ratings, films).collect()}
    assert got == {1: "Alpha (1990)", 2: None}


def test_padded_fields_trimmed_and_extra_field_ignored(spark):
    lines = spark.createDataFrame([
        ("f", 1, " 7 ::\t42::4 ::1000000000\r"),
        ("f", 2, "7::42::4::1000000000::extra"),
        ("f", 3, '"Quote::x'),
    ], LINES)
    got = drops.valid_rating_rows(lines).collect()
    assert [(r.user_id, r.movie_id, r.rating, r.ts) for r in got] == [(7, 42, 4.0, 1000000000)] * 2
    reasons = {r.line_no: r.reason for r in drops.quarantined_rating_lines(lines).collect()}
    assert reasons == {3: "too_few_fields"}


def test_quarantine_rules_in_order(spark):
    # Damaged lines made up for this test.
    lines = spark.createDataFrame([
        ("f", 1, "   "), ("f", 2, "1::2::3"), ("f", 3, "﻿1::2::3::4"), ("f", 4, "UserID::a::b::c"),
        ("f", 5, "1::x::3::4"), ("f", 6, "1::2::4.5::4"), ("f", 7, "1::2::NaN::4"), ("f", 8, "1::2::3.0::-4"),
        ("f", 9, "0::2::3::4"), ("f", 10, "1::2::3.0::4"),
    ], LINES)
    reasons = {r.line_no: r.reason for r in drops.quarantined_rating_lines(lines).collect()}
    assert reasons == {1: "empty", 2: "too_few_fields", 3: "bad_user_id", 4: "bad_user_id",
                       5: "bad_movie_id", 6: "bad_rating", 7: "bad_rating", 8: "bad_ts", 9: "bad_user_id"}
    assert [r.rating for r in drops.valid_rating_rows(lines).collect()] == [3.0]


def test_strict_parse_fails_and_lenient_gives_null(spark):
    lines = spark.createDataFrame([("f", 1, "1::2::3::4"), ("f", 2, "1::2::five::4")], LINES)
    with pytest.raises(Exception, match="damaged ratings line f:2"):
        drops.strict_rating_rows(lines).collect()
    got = {r.line_no: r.rating for r in drops.lenient_rating_rows(lines).collect()}
    assert got == {1: 3.0, 2: None}
    ok = spark.createDataFrame([("f", 1, "1::2::-1::4"), ("f", 2, "1::2::4.5::4")], LINES)
    assert sorted(r.rating for r in drops.strict_rating_rows(ok).collect()) == [-1.0, 4.5]


def test_zip_and_title_text_unchanged(spark):
    lines = spark.createDataFrame([("f", 1, "5::F::25::3::00501"), ("f", 2, "6::M::::::")], LINES)
    got = {r.user_id: r for r in drops.classify_viewer_lines(lines).collect()}
    assert got[5].zip_code == "00501" and got[5].reason is None
    assert got[6].age is None and got[6].zip_code is None and got[6].reason is None


def test_secondary_sort_is_numeric(spark):
    df = spark.createDataFrame([(0.2, 1), (0.7, 1), (10.0, 1), (9.0, 1)], "a double, b int")
    assert [r.a for r in secondary_sort(df, "a", "b").collect()] == [10.0, 9.0, 0.7, 0.2]


def test_conform_schema_rejects_missing_and_bad_values(spark):
    df = spark.createDataFrame([(1, 2, 3.0)], "user_id long, movie_id long, rating double")
    with pytest.raises(ValueError, match="ts"):
        conform_schema(df, RATING_RECORD)
    bad = spark.createDataFrame([("x", 2, 3.0, 4)], "user_id string, movie_id long, rating double, ts long")
    with pytest.raises(Exception):
        conform_schema(bad, RATING_RECORD).collect()


def test_product_suite_finds_repeated_ids_and_negative_views(spark):
    # Products made up for the test.
    items = spark.createDataFrame([
        (21, "Kettle", "https://shop.example/kettle", "low", 40, None), (21, "Kettle", "https://shop.example/k2", "low", 41, None),
        (35, "Lamp", "http://shop.example/lamp", "high", -1, None), (36, "Rug", "ftp://shop.example/rug", "high", 7, None),
    ], "id long, product_name string, description string, priority string, num_views long, note_b64 string")
    res = {(r.constraint, r.column_name): r for r in suites.products_quality_suite(items).collect()}
    assert res[("uniqueness", "id")].status == "Failure" and res[("uniqueness", "id")].metric == pytest.approx(0.5)
    assert res[("non_negative", "num_views")].status == "Failure"
    assert res[("completeness", "product_name")].status == "Success"
    failed = {k for k, r in res.items() if r.status == "Failure"}
    assert suites.products_quality_failures(items).count() == len(failed)


def test_uniqueness_is_zero_where_every_value_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (2,)], "id long")
    assert C.run_checks(df, [C.uniqueness("id")]).first().metric == 0


def test_strict_reads_fail_whatever_is_selected(spark):
    lines = spark.createDataFrame([("f", 1, "1::2::3::4"), ("f", 2, "1::2::3")], LINES)
    bad = spark.createDataFrame([(1, 2, "abc", 4), (1, 10, "3", 4)], "user_id long, movie_id long, rating string, ts long")
    typed = conform_schema(bad, RATING_RECORD)
    for df in (drops.strict_rating_rows(lines), typed, typed.where("movie_id = 10")):
        for use in (df, df.select("ts")):
            with pytest.raises(Exception):
                use.count()


def test_empty_table_metrics_fail(spark):
    empty = spark.createDataFrame([], RATINGS)
    res = {(r.constraint, r.column_name): r for r in suites.ratings_quality_suite(empty).collect()}
    assert res[("size", None)].metric == 0.0 and res[("size", None)].status == "Failure"
    assert res[("completeness", "rating")].metric is None
    assert all(r.status == "Failure" for r in res.values())
    prof = {r.column_name: r for r in suites.column_profile(empty).collect()}
    assert set(prof) == {"user_id", "movie_id", "rating", "ts"} and all(r.n_rows == 0 and r.completeness is None for r in prof.values())


def test_uniqueness_skips_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    r = C.run_checks(df, [C.uniqueness("id")]).first()
    assert r.metric == pytest.approx(1 / 3)


def test_viewers_clean_counts_fixes(spark):
    users = spark.createDataFrame([(1, " m ", 99, 21, " 00501\t"), (2, "F", 25, 3, "")], USERS)
    got = {r.user_id: r for r in cleaning.viewers_clean(users).collect()}
    assert (got[1].gender, got[1].age, got[1].occupation_id, got[1].zip_code, got[1].n_fixed) == \
        ("M", None, None, "00501", 4)
    assert (got[2].zip_code, got[2].n_fixed) == (None, 1)


def test_films_clean_with_year(spark):
    films = spark.createDataFrame([
        (1, "  The Harbour, The (1994) ", "Drama||drama| Noir |Drama"), (2, "No Year", None),
    ], FILMS)
    got = {r.movie_id: r for r in cleaning.films_clean_with_year(films).collect()}
    assert (got[1].name, got[1].year, got[1].genres) == ("The Harbour, The", 1994, ["Drama", "drama", "Noir"])
    assert (got[2].name, got[2].year, got[2].genres) == ("No Year", None, [])


def test_read_delimited_strict_and_lenient(spark, tmp_path):
    path = os.path.join(tmp_path, "ratings.dat")
    with open(path, "w") as fh:
        fh.write("1::2::3::4\n5::6::x::8\n")
    lenient = drops.read_delimited(spark, path, drops.RATINGS_SCHEMA, on_error="null").collect()
    assert [r.rating for r in lenient] == [3.0, None]
    with pytest.raises(Exception, match="malformed line"):
        drops.read_delimited(spark, path, drops.RATINGS_SCHEMA).collect()


def test_read_drop_files_numbers_lines(spark, tmp_path):
    for name, n in (("a.dat", 3), ("b.dat", 2)):
        with open(os.path.join(tmp_path, name), "w") as fh:
            fh.write("\n".join(f"{i}::1::4::100" for i in range(1, n + 1)))
    got = drops.read_drop_files(spark, str(tmp_path)).collect()
    assert sorted((os.path.basename(r.source_file), r.line_no, r.line.split("::")[0]) for r in got) == [
        ("a.dat", 1, "1"), ("a.dat", 2, "2"), ("a.dat", 3, "3"), ("b.dat", 1, "1"), ("b.dat", 2, "2")]


def test_audience_api_equals_views(spark, small_dir):
    from reelstats.sources import warehouse as wh

    r, v = wh.ratings(spark, small_dir), wh.viewers(spark, small_dir)
    api = audience.audience_by_gender_age(r, v)
    for scope in ("session", "global"):
        sql = audience.audience_via_views(spark, r, v, scope=scope)
        assert sorted(map(tuple, sql.collect()), key=repr) == sorted(map(tuple, api.collect()), key=repr)


def test_ratings_valid_keeps_rerates(spark):
    df = spark.createDataFrame([(1, 1, 4.0, 1), (1, 1, 4.0, 1), (1, 1, 5.0, 2), (1, 2, 3.5, 1),
                                (1, 3, 4.0, None)], RATINGS)
    assert sorted(tuple(r) for r in cleaning.ratings_valid(df).collect()) == [(1, 1, 4.0, 1), (1, 1, 5.0, 2)]


def test_read_drop_files_numbers_lines_across_splits(spark, tmp_path):
    path = os.path.join(tmp_path, "big.dat")
    with open(path, "w") as fh:
        fh.write("\n".join(f"{i}::7::3::{1000 + i}" for i in range(1, 5001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = drops.read_drop_files(spark, path)
        got = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 5000
    assert all(int(r.line.split("::")[0]) == r.line_no for r in got)


def test_field_helpers(spark):
    from reelstats.functions.text import cast_fields, split_fields, trim_fields

    df = spark.createDataFrame([(" 7 ::\t42::4.0::x::extra",)], "line string")
    parts = trim_fields(split_fields(df, "line", ["u", "m", "r", "t"], "::"), ["u", "m", "r", "t"])
    lenient = cast_fields(parts, {"u": "long", "m": "long", "r": "double", "t": "long"}, on_error="null").first()
    assert (lenient.u, lenient.m, lenient.r, lenient.t) == (7, 42, 4.0, None)
    with pytest.raises(Exception, match="cannot cast t"):
        cast_fields(parts, {"t": "long"}).collect()


def test_single_constraint_checks(spark):
    df = spark.createDataFrame([(1, "high"), (2, None), (2, "x")], "id long, p string")
    assert C.check_size(df, lambda m: m == 3.0).first().status == "Success"
    assert C.check_unique(df, "id").first().metric == pytest.approx(1 / 3)
    assert C.check_contained_in(df, "p", ["high"]).first().metric == pytest.approx(2 / 3)
    assert C.check_complete(df, "p").first().status == "Failure"


@pytest.mark.parametrize("line", ["1::2::x::3", "1::2"])
def test_strict_casts_fail_whatever_is_read(spark, line):
    from reelstats.functions.text import cast_fields, split_fields

    df = spark.createDataFrame([("1::2::4::3",), (line,)], "line string")
    strict = cast_fields(split_fields(df, "line", ["u", "m", "r", "t"], "::"), {"r": "double", "t": "long"})
    for read in (strict, strict.select("u"), strict.groupBy().count()):
        with pytest.raises(Exception, match="cannot cast"):
            read.collect()
    with pytest.raises(Exception, match="cannot cast"):
        strict.count()
