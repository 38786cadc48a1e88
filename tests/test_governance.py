"""Releases, named checks, profile history, text publishing and film identity on small tables made up here."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from reelstats.plans import history, publish
from reelstats.plans.identity import film_identity_map
from reelstats.quality import checks as C
from reelstats.quality.gate import release_if_sound
from reelstats.session import job_folder
from reelstats.sources.drops import read_delimited
from reelstats.sources.releases import release, released, releases

RATINGS = "user_id long, movie_id long, rating double, ts long"
VIEWERS = "user_id long, gender string, age int, occupation_id int, zip_code string"


def _tables(spark, ratings):
    return {
        "movie_ratings": spark.createDataFrame(ratings, RATINGS),
        "viewers": spark.createDataFrame([(1, "F", 25, 3, "02139")], VIEWERS),
        "films": spark.createDataFrame([(7, "Heat (1995)", "Crime")], "movie_id long, title string, genres string"),
        "products": spark.createDataFrame([(1, 5), (2, 90)], "id long, num_views long"),
    }


def test_only_sound_tables_are_released(spark):
    root = job_folder(spark, "gate_test")
    verdict = release_if_sound(spark, _tables(spark, [(1, 7, 4.0, 10)] * 20), root).collect()
    assert {(r["check_name"], r["check_status"], r["gate_status"]) for r in verdict} == {
        ("records", "Success", "Warning"), ("links", "Success", "Warning"), ("spread", "Warning", "Warning"),
    }
    bad = release_if_sound(spark, _tables(spark, [(2, 7, 4.0, 10)] * 3), root).collect()
    assert {r["gate_status"] for r in bad} == {"Error"}
    assert releases(spark, root).count() == 1 and released(spark, root, "movie_ratings").count() == 20
    assert {r["gate_status"] for r in release_if_sound(spark, _tables(spark, []), root).collect()} == {"Error"}


def test_an_interrupted_release_leaves_the_old_one(spark):
    root = job_folder(spark, "release_test")
    assert released(spark, root, "a") is None
    one, two = spark.range(3), spark.range(5)
    assert release(spark, root, {"a": one, "b": one}) == 1
    broken = two.selectExpr("CAST(raise_error('stopped') AS long) AS id")  # stands in for a run that dies after the first table
    with pytest.raises(Exception, match="stopped"):
        release(spark, root, {"a": two, "b": broken})
    assert [released(spark, root, t).count() for t in "ab"] == [3, 3]
    assert release(spark, root, {"a": two, "b": two}) == 2
    assert [released(spark, root, t).count() for t in "ab"] == [5, 5]


def test_quantiles_of_any_share(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 101)] + [(None,)], "v double")
    for q, want in [(0.0, 1), (0.25, 25), (0.251, 26), (0.9, 90), (1.0, 100)]:
        rows = C.run_checks(df, [C.quantile("v", q, lambda m, w=want: m == w, "exact")]).collect()
        assert rows[0]["status"] == "Success"
        near = C.check_approx_quantile(df, "v", q, lambda m, w=want: (m >= w - 1) & (m <= w + 1)).collect()
        assert near[0]["status"] == "Success"
    with pytest.raises(ValueError):
        C.approx_quantile("v", 1.5, lambda m: m > 0, "> 0")


def test_drops_one_by_one_equal_all_at_once(spark):
    rng = random.Random(4)
    viewers = spark.createDataFrame([(u, "M", 25, 1, "1") for u in range(5)] * 2, VIEWERS)
    rows = [
        (f"d{d}", n, f"{rng.randrange(8)}::{rng.choice('MF')}::{rng.choice([25, 35])}::1::1" if n % 9 else "damaged")
        for d in range(4) for n in range(1, 25)
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    whole, steps = job_folder(spark, "history_test"), job_folder(spark, "history_test")
    for root in (whole, steps):
        history.start_history(spark, root, viewers)
    want = sorted(map(repr, history.merge_drops(spark, whole, lines).collect()))
    for last in ("d0", "d2", "d2", "d3"):
        got = history.merge_drops(spark, steps, lines.where(f"source_file <= '{last}'"))
    assert sorted(map(repr, got.collect())) == want
    assert releases(spark, steps).count() == 4  # the repeated drop made none
    with pytest.raises(ValueError, match="older"):
        history.merge_drops(spark, steps, lines.withColumn("source_file", lines["source_file"].substr(2, 1)))


def test_published_files_read_back_as_tables(spark):
    titles = ["Heat (1995)", "a::b", "ends with:", "two\nlines", " blanks ", "Été"]
    films = spark.createDataFrame([(k + 1, t, None if k == 4 else "Drama") for k, t in enumerate(titles)], "movie_id long, title string, genres string")
    viewers = spark.createDataFrame([(1, " f", 25, 3, None), (2, "M", 25, 3, "::"), (3, "M", 99, 3, "1")], VIEWERS)
    ratings = spark.createDataFrame([(u, m, 4.0, 5) for u in (1, 2, 3) for m in range(20)] + [(1, 99, 3.5, 5), (1, 98, None, 5)], RATINGS)
    root = job_folder(spark, "publish_test")
    lines = publish.publish_text(spark, publish.text_dataset(ratings, viewers, films), root).collect()
    assert {r["line"] for r in lines if r["file"] == "movies"} == {"1::Heat (1995)::Drama", "5::blanks::", "6::Été::Drama"}
    assert [r["line"] for r in lines if r["file"] == "users"] == ["1::F::25::3::"]
    assert spark.read.parquet(os.path.join(root, "quarantine")).count() == 4
    back = read_delimited(spark, os.path.join(root, "ratings"), ratings.schema)
    assert sorted(map(tuple, back.collect())) == [(1, m, 4.0, 5) for m in range(20)]


def test_published_lines_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    def line(k):
        made.add(1)
        return str(k)

    lines = spark.range(10).select(F.udf(line)("id").alias("line")).withColumn("readable", F.col("line") != "3")
    back = publish.publish_text(spark, {"users": lines}, job_folder(spark, "publish_once"))
    assert back.count() == 9 and made.value == 10


def test_film_identity_equals_all_pairs(spark):
    rng = random.Random(8)
    rows = []
    for k in range(300):
        name = rng.choice(["The Matrix", "matrix two", "amélie", "Solaris", "abcdef", "abcde", "!!", "漢字漢字漢字"])
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "x", "Q", "-", "é"]) + name[at + rng.randrange(2):]
        rows.append((k * 7 % 300, name + rng.choice(["", " (1999)", " (2000)"]), None))
    got = {r["movie_id"]: (r["main_id"], r["n_ids"]) for r in film_identity_map(spark.createDataFrame(rows, "movie_id long, title string, genres string")).collect()}

    def entry(title):
        found = re.fullmatch(r"(?s)(.*)\((\d{4})\)", title)
        return "".join(c for c in (found[1] if found else title).lower() if c.isalnum()), found and found[2]

    def twins(a, b):
        if a == b:
            return a != ""
        short, long_ = sorted((a, b), key=len)
        if len(short) < 6 or len(long_) - len(short) > 1:
            return False
        if len(short) == len(long_):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))

    entries = {k: entry(title) for k, title, _ in rows}
    main = {k: k for k in entries}
    links = [(a, b) for a, (x, y) in entries.items() for b, (z, w) in entries.items() if a < b and y == w and twins(x, z)]
    while True:
        before = dict(main)
        for a, b in links:
            main[a] = main[b] = min(main[a], main[b])
        if main == before:
            break
    sizes = list(main.values())
    assert got == {k: (m, sizes.count(m)) for k, m in main.items()}
