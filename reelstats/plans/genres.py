"""Genre analyses: the film list exploded to (film, genre) and genre rollups.

Ratings are first reduced to one row per film (or per film and gender)
before they meet the genre list. The join then handles film-sized inputs
instead of rating-sized ones, and a film with a huge share of the ratings is
just one pre-aggregated row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.relational import top_k_per_group
from reelstats.plans.cleaning import clean_genres, films_clean_with_year
from reelstats.plans.common import film_rows, rated_by
from reelstats.sources import warehouse as wh


def by_count():
    """Most rows first, ties to the smaller movie_id."""
    return [F.col("n_ratings").desc(), F.col("movie_id").asc()]


def film_genres_exploded(films: DataFrame, with_title: bool = False) -> DataFrame:
    """One row per (movie_id, genre) of the film list, one film row per id."""
    cols = ["movie_id", "title"] if with_title else ["movie_id"]
    return film_rows(films).select(
        *cols, F.explode(clean_genres(F.col("genres"))).alias("genre")
    )


def genre_rating_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Rating volume, mean score and film count per genre."""
    per_film = ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    joined = per_film.join(film_genres_exploded(films), "movie_id")
    return joined.groupBy("genre").agg(
        F.sum("n").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
        F.count(F.lit(1)).alias("n_films"),
    )


def genre_popularity_by_gender(ratings: DataFrame, viewers: DataFrame, films: DataFrame) -> DataFrame:
    """Rating rows per (genre, gender) of known raters."""
    rated = rated_by(ratings.select("user_id", "movie_id"), viewers, ["gender"])
    per_film = rated.groupBy("movie_id", "gender").agg(F.count(F.lit(1)).alias("n"))
    joined = per_film.join(film_genres_exploded(films), "movie_id")
    return joined.groupBy("genre", "gender").agg(F.sum("n").alias("n_ratings"))


def most_watched_per_genre(ratings: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """Top k films by rating rows within every genre."""
    per_film = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    joined = per_film.join(film_genres_exploded(films, with_title=True), "movie_id")
    return top_k_per_group(joined, ["genre"], by_count(), k).select(
        "genre", "rank", "movie_id", "title", "n_ratings"
    )


def release_decade_rating_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Rating volume and mean score per release decade of the rated films.

    The decade comes from the year at the end of the film's title; films
    with no year, or missing from the film list, form the NULL decade.
    Ratings are reduced per film before meeting the (film-sized) year list.
    """
    per_film = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("r"), F.sum("rating").alias("s")
    )
    years = films_clean_with_year(films).select("movie_id", "year")
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return (
        per_film.join(years, "movie_id", "left")
        .groupBy(decade.alias("decade"))
        .agg(
            F.count(F.lit(1)).alias("n_films"),
            F.sum("n").alias("n_ratings"),
            F.sum("r").alias("n_rated"),
            (F.sum("s") / F.sum("r")).alias("mean_rating"),
        )
    )


# ---------------------------------------------------------------- jobs


def film_genres_exploded_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return film_genres_exploded(wh.films(spark, base_dir))


def genre_rating_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_rating_stats(wh.ratings(spark, base_dir), wh.films(spark, base_dir))


def genre_popularity_by_gender_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_popularity_by_gender(
        wh.ratings(spark, base_dir), wh.viewers(spark, base_dir), wh.films(spark, base_dir)
    )


def release_decade_rating_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return release_decade_rating_stats(wh.ratings(spark, base_dir), wh.films(spark, base_dir))


def most_watched_per_genre_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_watched_per_genre(wh.ratings(spark, base_dir), wh.films(spark, base_dir))


# ------------------------------------------------ check SQL (DuckDB)

_FILM_GENRES_CTE = """
f AS (SELECT movie_id, title, genres FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id
                                     ORDER BY title DESC, genres DESC NULLS LAST) AS rn
        FROM films) WHERE rn = 1),
g AS (SELECT DISTINCT movie_id, title,
             regexp_replace(unnest(string_split(coalesce(genres, ''), '|')),
                            '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS genre
      FROM f),
fg AS (SELECT * FROM g WHERE genre <> '')
"""

FILM_GENRES_EXPLODED_SQL = "WITH " + _FILM_GENRES_CTE + "SELECT movie_id, genre FROM fg"

GENRE_RATING_STATS_SQL = "WITH " + _FILM_GENRES_CTE + """
SELECT fg.genre, count(*) AS n_ratings, avg(r.rating) AS mean_rating,
       count(DISTINCT r.movie_id) AS n_films
FROM movie_ratings r JOIN fg USING (movie_id)
WHERE r.rating IS NOT NULL GROUP BY fg.genre
"""

GENRE_POPULARITY_BY_GENDER_SQL = "WITH " + _FILM_GENRES_CTE + """
, p AS (SELECT DISTINCT user_id, gender FROM viewers)
SELECT fg.genre, p.gender, count(*) AS n_ratings
FROM movie_ratings r JOIN p USING (user_id) JOIN fg USING (movie_id)
GROUP BY fg.genre, p.gender
"""

MOST_WATCHED_PER_GENRE_SQL = "WITH " + _FILM_GENRES_CTE + """
, n AS (SELECT movie_id, count(*) AS n_ratings FROM movie_ratings GROUP BY movie_id)
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n_ratings
FROM fg JOIN n USING (movie_id) QUALIFY rank <= 10
"""

RELEASE_DECADE_RATING_STATS_SQL = """
WITH f AS (SELECT movie_id, regexp_replace(title, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t
           FROM (SELECT movie_id, max(title) AS title FROM films GROUP BY movie_id)),
y AS (SELECT movie_id,
             CASE WHEN regexp_full_match(t, '(.*)\\(([0-9]{4})\\)')
                  THEN CAST(regexp_extract(t, '\\(([0-9]{4})\\)$', 1) AS INTEGER) END AS year
      FROM f),
p AS (SELECT movie_id, count(*) AS n, count(rating) AS r, sum(rating) AS s FROM movie_ratings GROUP BY movie_id)
SELECT CAST(floor(y.year / 10) * 10 AS INTEGER) AS decade, count(*) AS n_films, sum(p.n) AS n_ratings,
       sum(p.r) AS n_rated, sum(p.s) / sum(p.r) AS mean_rating
FROM p LEFT JOIN y USING (movie_id) GROUP BY 1
"""
