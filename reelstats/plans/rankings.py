"""Film rankings: best rated, most watched, per segment, and the newest ratings.

Means use non-NULL ratings as stored; counts use rating rows (repeats and
NULL ratings included). Ties go to the smaller movie_id, and every list
carries a 1-based rank. Aggregates run a partial step before their shuffle,
so one very popular film costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.relational import (
    cohort_semi_join,
    count_by,
    limit_rows,
    mean_by,
    top_k,
    top_k_per_group,
)
from reelstats.plans.common import attach_titles, film_titles, rated_by
from reelstats.sources import warehouse as wh


def by_mean():
    """Highest mean first, ties to the smaller movie_id."""
    return [F.col("avg_rating").desc(), F.col("movie_id").asc()]


def by_count():
    """Most rows first, ties to the smaller movie_id."""
    return [F.col("n_ratings").desc(), F.col("movie_id").asc()]


def newest_first():
    """Newest ts first, then higher rating (NULLs last), then ids ascending."""
    return [
        F.col("ts").desc_nulls_last(),
        F.col("rating").desc_nulls_last(),
        F.col("user_id").asc(),
        F.col("movie_id").asc(),
    ]


def top_rated_films(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k films with the highest mean rating, no minimum number of ratings."""
    means = mean_by(ratings, ["movie_id"], "rating")
    return top_k(means, by_mean(), k).select("rank", "movie_id", "avg_rating")


def most_watched_films(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k films with the most rating rows."""
    counts = count_by(ratings, ["movie_id"])
    return top_k(counts, by_count(), k).select("rank", "movie_id", "n_ratings")


def top_rated_by_gender(
    ratings: DataFrame, viewers: DataFrame, genders: Sequence[str] = ("M", "F"), k: int = 10
) -> DataFrame:
    """Top k films by mean rating among ratings of users of each given gender.

    All genders are answered from one scan of the ratings: the ratings join
    the (gender-filtered) profiles once and a per-gender top-k follows.
    """
    rated = rated_by(ratings.select("user_id", "movie_id", "rating"), viewers, ["gender"])
    rated = rated.where(F.col("rating").isNotNull() & F.col("gender").isin(list(genders)))
    means = mean_by(rated, ["gender", "movie_id"], "rating")
    return top_k_per_group(means, ["gender"], by_mean(), k).select(
        "gender", "rank", "movie_id", "avg_rating"
    )


def top_rated_per_gender_all(ratings: DataFrame, viewers: DataFrame, k: int = 10) -> DataFrame:
    """Top k films by mean rating for every stored gender value at once."""
    rated = rated_by(ratings.select("user_id", "movie_id", "rating"), viewers, ["gender"])
    rated = rated.where("rating IS NOT NULL AND gender IS NOT NULL")
    stats = rated.groupBy("gender", "movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings")
    )
    return top_k_per_group(stats, ["gender"], by_mean(), k).select(
        "gender", "rank", "movie_id", "avg_rating", "n_ratings"
    )


def most_watched_by_age(
    ratings: DataFrame, viewers: DataFrame, films: DataFrame,
    ages: Sequence[int] = (18, 25), k: int = 10,
) -> DataFrame:
    """Top k films by rating rows within each given age code, with titles.

    The cohort is a distinct set of user ids, so a user listed twice never
    doubles a rating; titles are looked up after the cut to k.
    """
    kept = rated_by(ratings.select("user_id", "movie_id"), viewers, ["age"]).where(F.col("age").isin(list(ages)))
    counts = count_by(kept, ["age", "movie_id"])
    best = top_k_per_group(counts, ["age"], by_count(), k)
    return attach_titles(best, films).select("age", "rank", "movie_id", "title", "n_ratings")


def most_watched_by_one_age(
    ratings: DataFrame, viewers: DataFrame, films: DataFrame, age: int, k: int = 10
) -> DataFrame:
    """One age code's top k as a semi-join against the cohort of user ids."""
    cohort = viewers.where(F.col("age") == F.lit(age)).select("user_id")
    counts = count_by(cohort_semi_join(ratings, cohort, "user_id"), ["movie_id"])
    best = top_k(counts, by_count(), k).withColumn("age", F.lit(age))
    return attach_titles(best, films).select("age", "rank", "movie_id", "title", "n_ratings")


def most_watched_per_age_all(
    ratings: DataFrame, viewers: DataFrame, films: DataFrame, age_bands: DataFrame, k: int = 10
) -> DataFrame:
    """Top k films by rating rows for every stored age code, with labels and titles."""
    rated = rated_by(ratings.select("user_id", "movie_id"), viewers, ["age"]).where("age IS NOT NULL")
    counts = count_by(rated, ["age", "movie_id"])
    best = top_k_per_group(counts, ["age"], by_count(), k)
    labels = age_bands.select("age", F.col("label").alias("age_label"))
    return (
        attach_titles(best, films)
        .join(labels, "age", "left")
        .select("age", "age_label", "rank", "movie_id", "title", "n_ratings")
    )


def favourites_per_occupation(
    ratings: DataFrame, viewers: DataFrame, occupations: DataFrame, k: int = 10
) -> DataFrame:
    """Top k films by rating rows within each stored occupation code."""
    rated = rated_by(ratings.select("user_id", "movie_id"), viewers, ["occupation_id"])
    counts = count_by(rated.where("occupation_id IS NOT NULL"), ["occupation_id", "movie_id"])
    best = top_k_per_group(counts, ["occupation_id"], by_count(), k)
    names = occupations.select("occupation_id", "occupation")
    return best.join(names, "occupation_id", "left").select(
        "occupation_id", "occupation", "rank", "movie_id", "n_ratings"
    )


def latest_ratings(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k newest rating rows, higher rating first within one timestamp."""
    return top_k(ratings, newest_first(), k).select("rank", "user_id", "movie_id", "rating", "ts")


def sample_rows(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Any n rating rows for a quick look."""
    return limit_rows(ratings, n)


def film_title_lookup(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Every rated film with its title (NULL when unlisted) and its row count."""
    counts = count_by(ratings, ["movie_id"])
    return counts.join(film_titles(films), "movie_id", "left").select("movie_id", "title", "n_ratings")


def gender_rating_gap_per_film(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Mean rating of women and of men per film, and the gap, where both rated."""
    rated = rated_by(ratings.select("user_id", "movie_id", "rating"), viewers, ["gender"])
    rated = rated.where(F.col("rating").isNotNull() & F.col("gender").isin("F", "M"))
    is_f = F.col("gender") == "F"
    is_m = F.col("gender") == "M"
    stats = rated.groupBy("movie_id").agg(
        F.count(F.when(is_f, 1)).alias("n_f"),
        F.avg(F.when(is_f, F.col("rating"))).alias("mean_f"),
        F.count(F.when(is_m, 1)).alias("n_m"),
        F.avg(F.when(is_m, F.col("rating"))).alias("mean_m"),
    )
    return stats.where((F.col("n_f") > 0) & (F.col("n_m") > 0)).select(
        "movie_id", "n_f", "mean_f", "n_m", "mean_m", (F.col("mean_f") - F.col("mean_m")).alias("gap")
    )


# ---------------------------------------------------------------- jobs


def top_rated_films_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_rated_films(wh.ratings(spark, base_dir))


def most_watched_films_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_watched_films(wh.ratings(spark, base_dir))


def top_rated_by_gender_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_rated_by_gender(wh.ratings(spark, base_dir), wh.viewers(spark, base_dir))


def top_rated_per_gender_all_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_rated_per_gender_all(wh.ratings(spark, base_dir), wh.viewers(spark, base_dir))


def most_watched_by_age_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_watched_by_age(
        wh.ratings(spark, base_dir), wh.viewers(spark, base_dir), wh.films(spark, base_dir)
    )


def most_watched_per_age_all_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_watched_per_age_all(
        wh.ratings(spark, base_dir), wh.viewers(spark, base_dir),
        wh.films(spark, base_dir), wh.age_bands(spark, base_dir),
    )


def favourites_per_occupation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return favourites_per_occupation(
        wh.ratings(spark, base_dir), wh.viewers(spark, base_dir), wh.occupations(spark, base_dir)
    )


def latest_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_ratings(wh.ratings(spark, base_dir))


def sample_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_rows(wh.ratings(spark, base_dir))


def film_title_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return film_title_lookup(wh.ratings(spark, base_dir), wh.films(spark, base_dir))


def gender_rating_gap_per_film_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return gender_rating_gap_per_film(wh.ratings(spark, base_dir), wh.viewers(spark, base_dir))


# ------------------------------------------------ check SQL (DuckDB)

TOP_RATED_FILMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
       movie_id, avg_rating
FROM (SELECT movie_id, avg(rating) AS avg_rating FROM movie_ratings
      WHERE rating IS NOT NULL GROUP BY movie_id)
QUALIFY rank <= 10
"""

MOST_WATCHED_FILMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, n_ratings
FROM (SELECT movie_id, count(*) AS n_ratings FROM movie_ratings GROUP BY movie_id)
QUALIFY rank <= 10
"""

TOP_RATED_BY_GENDER_SQL = """
WITH p AS (SELECT DISTINCT user_id, gender FROM viewers WHERE gender IN ('M', 'F')),
m AS (SELECT p.gender, r.movie_id, avg(r.rating) AS avg_rating
      FROM movie_ratings r JOIN p USING (user_id)
      WHERE r.rating IS NOT NULL GROUP BY p.gender, r.movie_id)
SELECT gender,
       CAST(row_number() OVER (PARTITION BY gender ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
       movie_id, avg_rating
FROM m QUALIFY rank <= 10
"""

TOP_RATED_PER_GENDER_ALL_SQL = """
WITH p AS (SELECT DISTINCT user_id, gender FROM viewers WHERE gender IS NOT NULL),
m AS (SELECT p.gender, r.movie_id, avg(r.rating) AS avg_rating, count(r.rating) AS n_ratings
      FROM movie_ratings r JOIN p USING (user_id)
      WHERE r.rating IS NOT NULL GROUP BY p.gender, r.movie_id)
SELECT gender,
       CAST(row_number() OVER (PARTITION BY gender ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
       movie_id, avg_rating, n_ratings
FROM m QUALIFY rank <= 10
"""

MOST_WATCHED_BY_AGE_SQL = """
WITH c AS (SELECT DISTINCT user_id, age FROM viewers WHERE age IN (18, 25)),
n AS (SELECT c.age, r.movie_id, count(*) AS n_ratings
      FROM movie_ratings r JOIN c USING (user_id) GROUP BY c.age, r.movie_id),
t AS (SELECT movie_id, max(title) AS title FROM films GROUP BY movie_id),
b AS (SELECT age,
             CAST(row_number() OVER (PARTITION BY age ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
             movie_id, n_ratings
      FROM n QUALIFY rank <= 10)
SELECT b.age, b.rank, b.movie_id, t.title, b.n_ratings FROM b LEFT JOIN t USING (movie_id)
"""

MOST_WATCHED_PER_AGE_ALL_SQL = """
WITH p AS (SELECT DISTINCT user_id, age FROM viewers WHERE age IS NOT NULL),
n AS (SELECT p.age, r.movie_id, count(*) AS n_ratings
      FROM movie_ratings r JOIN p USING (user_id) GROUP BY p.age, r.movie_id),
t AS (SELECT movie_id, max(title) AS title FROM films GROUP BY movie_id),
b AS (SELECT age,
             CAST(row_number() OVER (PARTITION BY age ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
             movie_id, n_ratings
      FROM n QUALIFY rank <= 10)
SELECT b.age, a.label AS age_label, b.rank, b.movie_id, t.title, b.n_ratings
FROM b LEFT JOIN t USING (movie_id) LEFT JOIN age_bands a ON a.age = b.age
"""

FAVOURITES_PER_OCCUPATION_SQL = """
WITH p AS (SELECT DISTINCT user_id, occupation_id FROM viewers WHERE occupation_id IS NOT NULL),
n AS (SELECT p.occupation_id, r.movie_id, count(*) AS n_ratings
      FROM movie_ratings r JOIN p USING (user_id) GROUP BY p.occupation_id, r.movie_id),
b AS (SELECT occupation_id,
             CAST(row_number() OVER (PARTITION BY occupation_id ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
             movie_id, n_ratings
      FROM n QUALIFY rank <= 10)
SELECT b.occupation_id, o.occupation, b.rank, b.movie_id, b.n_ratings
FROM b LEFT JOIN occupations o ON o.occupation_id = b.occupation_id
"""

LATEST_RATINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST,
                                        user_id, movie_id) AS INTEGER) AS rank,
       user_id, movie_id, rating, ts
FROM movie_ratings QUALIFY rank <= 10
"""

FILM_TITLE_LOOKUP_SQL = """
WITH n AS (SELECT movie_id, count(*) AS n_ratings FROM movie_ratings GROUP BY movie_id),
t AS (SELECT movie_id, max(title) AS title FROM films GROUP BY movie_id)
SELECT n.movie_id, t.title, n.n_ratings FROM n LEFT JOIN t USING (movie_id)
"""

GENDER_RATING_GAP_PER_FILM_SQL = """
WITH p AS (SELECT DISTINCT user_id, gender FROM viewers WHERE gender IN ('F', 'M')),
s AS (SELECT r.movie_id,
             count(*) FILTER (WHERE p.gender = 'F') AS n_f,
             avg(r.rating) FILTER (WHERE p.gender = 'F') AS mean_f,
             count(*) FILTER (WHERE p.gender = 'M') AS n_m,
             avg(r.rating) FILTER (WHERE p.gender = 'M') AS mean_m
      FROM movie_ratings r JOIN p USING (user_id)
      WHERE r.rating IS NOT NULL GROUP BY r.movie_id)
SELECT movie_id, n_f, mean_f, n_m, mean_m, mean_f - mean_m AS gap
FROM s WHERE n_f > 0 AND n_m > 0
"""
