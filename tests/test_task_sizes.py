"""More ratings make more tasks, not larger ones, and the results stay the same."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats.operators import relational
from reelstats.plans import audience, genres, identity, rankings
from reelstats.quality import suites
from tests.comparing import rows_of

N_ROWS = 3000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    n = F.col("id")
    made = {
        "ratings": spark.range(N_ROWS).select(
            (n % 90).alias("user_id"), (n * 7 % 41).alias("movie_id"), (n % 5 + 1).cast("double").alias("rating"), (n + 10**9).alias("ts")
        ),
        "viewers": spark.range(80).select(
            n.alias("user_id"), F.when(n % 3 == 0, "F").when(n % 3 == 1, "M").alias("gender"),
            F.when(n % 7 > 0, F.when(n % 2 == 0, 18).otherwise(25)).alias("age"), (n % 4).cast("int").alias("occupation_id"),
        ),
        "films": spark.range(38).select(n.alias("movie_id"), F.concat(F.lit("Film "), n).alias("title"), F.lit("Drama|War").alias("genres")),
        "identity": spark.range(38).select(n.alias("movie_id"), (n - n % 2).alias("main_id")),
        "occupations": spark.range(4).select(n.cast("int").alias("occupation_id"), n.cast("string").alias("occupation")),
        "age_bands": spark.sql("SELECT 18 AS age, '18-24' AS label"),
    }
    folder = tmp_path_factory.mktemp("tables")
    for name, df in made.items():
        df.write.parquet(f"{folder}/{name}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in made}


CASES = {
    "main films": (identity.ratings_on_main_films, "ratings", "identity"),
    "column profile": (suites.column_profile, "ratings"),
    "occupations": (rankings.favourites_per_occupation, "ratings", "viewers", "occupations"),
    "audience": (audience.audience_by_gender_age_all_films, "ratings", "viewers"),
    "best per gender": (rankings.top_rated_per_gender_all, "ratings", "viewers"),
    "most watched per age": (rankings.most_watched_per_age_all, "ratings", "viewers", "films", "age_bands"),
    "best of two genders": (rankings.top_rated_by_gender, "ratings", "viewers"),
    "genres per gender": (genres.genre_popularity_by_gender, "ratings", "viewers", "films"),
    "most watched of two ages": (rankings.most_watched_by_age, "ratings", "viewers", "films"),
    "references": (suites.referential_integrity, "ratings", "viewers", "films"),
}


@pytest.mark.parametrize("case", CASES)
def test_tasks_keep_their_size(tables, monkeypatch, case):
    build, *names = CASES[case]
    inputs = [tables[name] for name in names]
    whole = rows_of(build(*inputs))
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 100)
    parted = build(*inputs)
    assert f", {N_ROWS // 100}), REPARTITION_BY_NUM" in parted._jdf.queryExecution().toString()
    assert whole and rows_of(parted) == whole
