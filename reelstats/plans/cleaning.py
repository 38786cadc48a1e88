"""Cleaning and conforming the warehouse tables.

De-duplication, repeat and re-rate detection, orphan detection, domain
normalisation of profiles, the film list with split year and genres, and
the wide star view joining everything. Jobs that produce a table for later
use write it under the shared checkpoint folder and return the written copy,
which also cuts the lineage for whatever reads it next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.text import strip_blanks
from reelstats.plans.common import film_rows, profiles
from reelstats.session import job_folder
from reelstats.sources import warehouse as wh

WHOLE_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]
AGE_CODES = [1, 18, 25, 35, 45, 50, 56]
GENDERS = ["M", "F"]
OCCUPATION_RANGE = (0, 20)
RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def write_table(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder of this job and read it back."""
    path = job_folder(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def dedup_ratings_latest(ratings: DataFrame) -> DataFrame:
    """One current rating per (user_id, movie_id): greatest ts, then greater rating."""
    best = F.max(F.struct(F.col("ts"), F.col("rating"))).alias("_w")
    return ratings.groupBy("user_id", "movie_id").agg(best).select(
        "user_id", "movie_id", F.col("_w.rating").alias("rating"), F.col("_w.ts").alias("ts")
    )


def exact_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Rows occurring more than once (NULLs equal), with their number of copies."""
    return (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def rerated_pairs(ratings: DataFrame) -> DataFrame:
    """(user, film) pairs with at least two distinct (rating, ts) versions.

    First the distinct versions are formed (a partial aggregate), then each
    pair is summarised; ``changed`` means two different non-NULL ratings.
    """
    versions = ratings.groupBy("user_id", "movie_id", "rating", "ts").agg(
        F.count(F.lit(1)).alias("_n")
    )
    pairs = versions.groupBy("user_id", "movie_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (F.min("rating") < F.max("rating")).alias("changed"),
    )
    return pairs.where(F.col("n_versions") >= 2).select(
        "user_id", "movie_id", "n_rows", "n_versions", "first_ts", "last_ts",
        F.coalesce(F.col("changed"), F.lit(False)).alias("changed"),
    )


def orphan_ratings(ratings: DataFrame, viewers: DataFrame, films: DataFrame) -> DataFrame:
    """Rating rows whose user or film is missing from the profile or film tables."""
    users = viewers.select("user_id").distinct().withColumn("_u", F.lit(True))
    movies = films.select("movie_id").distinct().withColumn("_m", F.lit(True))
    flagged = ratings.join(users, "user_id", "left").join(movies, "movie_id", "left").select(
        *RATING_COLUMNS,
        F.col("_u").isNull().alias("missing_user"),
        F.col("_m").isNull().alias("missing_film"),
    )
    return flagged.where(F.col("missing_user") | F.col("missing_film"))


def ratings_valid(ratings: DataFrame) -> DataFrame:
    """Whole-star, timestamped rows with exact repeats collapsed."""
    return ratings.where(F.col("rating").isin(WHOLE_STARS) & F.col("ts").isNotNull()).distinct()


def _changed(before: Column, after: Column) -> Column:
    return F.when(~before.eqNullSafe(after), 1).otherwise(0)


def viewers_clean(viewers: DataFrame) -> DataFrame:
    """Profiles normalised to the documented codes, one row per user."""
    g = F.upper(strip_blanks(F.col("gender")))
    gender = F.when(g.isin(GENDERS), g)
    age = F.when(F.col("age").isin(AGE_CODES), F.col("age"))
    lo, hi = OCCUPATION_RANGE
    occ = F.when(F.col("occupation_id").between(lo, hi), F.col("occupation_id"))
    z = strip_blanks(F.col("zip_code"))
    zip_code = F.when(z != "", z)
    n_fixed = (
        _changed(F.col("gender"), gender) + _changed(F.col("age"), age)
        + _changed(F.col("occupation_id"), occ) + _changed(F.col("zip_code"), zip_code)
    )
    return profiles(viewers).select(
        "user_id", gender.alias("gender"), age.alias("age"), occ.alias("occupation_id"),
        zip_code.alias("zip_code"), n_fixed.cast("int").alias("n_fixed"),
    )


_YEAR_SUFFIX = r"(?s)^(.*)\(([0-9]{4})\)\z"


def clean_genres(genres: Column) -> Column:
    """Genres text split on '|', items stripped, empties dropped, first-seen order."""
    items = F.transform(F.split(F.coalesce(genres, F.lit("")), r"\|", -1), lambda x: strip_blanks(x))
    return F.array_distinct(F.filter(items, lambda x: x != ""))


def films_clean_with_year(films: DataFrame) -> DataFrame:
    """One row per film with the year split from the title and genres as a list."""
    title = strip_blanks(F.col("title"))
    has_year = title.rlike(_YEAR_SUFFIX)
    name = F.when(has_year, strip_blanks(F.regexp_extract(title, _YEAR_SUFFIX, 1))).otherwise(title)
    year = F.when(has_year, F.regexp_extract(title, _YEAR_SUFFIX, 2).cast("int"))
    return film_rows(films).select(
        "movie_id", name.alias("name"), year.alias("year"), clean_genres(F.col("genres")).alias("genres")
    )


def viewers_with_labels(viewers: DataFrame, age_bands: DataFrame, occupations: DataFrame) -> DataFrame:
    """Profiles with the age-band label and occupation name attached."""
    labels = age_bands.select("age", F.col("label").alias("age_label"))
    names = occupations.select("occupation_id", "occupation")
    return (
        profiles(viewers)
        .join(labels, "age", "left")
        .join(names, "occupation_id", "left")
        .select("user_id", "gender", "age", "age_label", "occupation_id", "occupation", "zip_code")
    )


def ratings_star_view(
    ratings: DataFrame, viewers: DataFrame, films: DataFrame,
    age_bands: DataFrame, occupations: DataFrame,
) -> DataFrame:
    """Every rating with its rater's profile labels and its film's title and genres.

    The film rows are written first: joined with a plain table, the ratings of a
    very popular film are split over many tasks.
    """
    titles = write_table(films.sparkSession, film_rows(films), "film_rows")
    people = viewers_with_labels(viewers, age_bands, occupations).select(
        "user_id", "gender", "age", "age_label", "occupation", "zip_code"
    )
    return (
        ratings.join(people, "user_id", "left")
        .join(titles, "movie_id", "left")
        .select(*RATING_COLUMNS, "gender", "age", "age_label", "occupation", "zip_code",
                "title", "genres")
    )


# ---------------------------------------------------------------- jobs


def dedup_ratings_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_table(spark, dedup_ratings_latest(wh.ratings(spark, base_dir)), "dedup_ratings_latest")


def exact_duplicate_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return exact_duplicate_ratings(wh.ratings(spark, base_dir))


def rerated_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rerated_pairs(wh.ratings(spark, base_dir))


def orphan_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_ratings(wh.ratings(spark, base_dir), wh.viewers(spark, base_dir), wh.films(spark, base_dir))


def ratings_valid_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_table(spark, ratings_valid(wh.ratings(spark, base_dir)), "ratings_valid")


def viewers_clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return viewers_clean(wh.viewers(spark, base_dir))


def films_clean_with_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return films_clean_with_year(wh.films(spark, base_dir))


def viewers_with_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return viewers_with_labels(
        wh.viewers(spark, base_dir), wh.age_bands(spark, base_dir), wh.occupations(spark, base_dir)
    )


def ratings_star_view_job(spark: SparkSession, base_dir: str) -> DataFrame:
    view = ratings_star_view(
        wh.ratings(spark, base_dir), wh.viewers(spark, base_dir), wh.films(spark, base_dir),
        wh.age_bands(spark, base_dir), wh.occupations(spark, base_dir),
    )
    return write_table(spark, view, "ratings_star_view")


# ------------------------------------------------ check SQL (DuckDB)

DEDUP_RATINGS_LATEST_SQL = """
SELECT user_id, movie_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) AS rn
  FROM movie_ratings) WHERE rn = 1
"""

EXACT_DUPLICATE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts, count(*) AS n_copies
FROM movie_ratings GROUP BY ALL HAVING count(*) > 1
"""

RERATED_PAIRS_SQL = """
SELECT user_id, movie_id, count(*) AS n_rows,
       count(DISTINCT (rating, ts)) AS n_versions,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT rating) >= 2 AS changed
FROM movie_ratings GROUP BY user_id, movie_id
HAVING count(DISTINCT (rating, ts)) >= 2
"""

ORPHAN_RATINGS_SQL = """
SELECT r.*, r.user_id NOT IN (SELECT user_id FROM viewers) AS missing_user,
       r.movie_id NOT IN (SELECT movie_id FROM films) AS missing_film
FROM movie_ratings r
WHERE r.user_id NOT IN (SELECT user_id FROM viewers)
   OR r.movie_id NOT IN (SELECT movie_id FROM films)
"""

RATINGS_VALID_SQL = """
SELECT DISTINCT user_id, movie_id, rating, ts FROM movie_ratings
WHERE rating IN (1.0, 2.0, 3.0, 4.0, 5.0) AND ts IS NOT NULL
"""

VIEWERS_CLEAN_SQL = """
WITH v AS (SELECT DISTINCT * FROM viewers),
c AS (
  SELECT user_id, gender AS g0, age AS a0, occupation_id AS o0, zip_code AS z0,
         CASE WHEN upper(regexp_replace(gender, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) IN ('M', 'F')
              THEN upper(regexp_replace(gender, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) END AS gender,
         CASE WHEN age IN (1, 18, 25, 35, 45, 50, 56) THEN age END AS age,
         CASE WHEN occupation_id BETWEEN 0 AND 20 THEN occupation_id END AS occupation_id,
         nullif(regexp_replace(zip_code, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS zip_code
  FROM v)
SELECT user_id, gender, age, occupation_id, zip_code,
       CAST((g0 IS DISTINCT FROM gender)::INT + (a0 IS DISTINCT FROM age)::INT
            + (o0 IS DISTINCT FROM occupation_id)::INT + (z0 IS DISTINCT FROM zip_code)::INT AS INTEGER)
         AS n_fixed
FROM c
"""

VIEWERS_WITH_LABELS_SQL = """
SELECT v.user_id, v.gender, v.age, a.label AS age_label, v.occupation_id, o.occupation, v.zip_code
FROM (SELECT DISTINCT * FROM viewers) v
LEFT JOIN age_bands a ON a.age = v.age
LEFT JOIN occupations o ON o.occupation_id = v.occupation_id
"""

RATINGS_STAR_VIEW_SQL = """
WITH v AS (SELECT DISTINCT * FROM viewers),
f AS (SELECT movie_id, title, genres FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id
                                     ORDER BY title DESC, genres DESC NULLS LAST) AS rn
        FROM films) WHERE rn = 1)
SELECT r.user_id, r.movie_id, r.rating, r.ts, v.gender, v.age, a.label AS age_label,
       o.occupation, v.zip_code, f.title, f.genres
FROM movie_ratings r
LEFT JOIN v ON v.user_id = r.user_id
LEFT JOIN age_bands a ON a.age = v.age
LEFT JOIN occupations o ON o.occupation_id = v.occupation_id
LEFT JOIN f ON f.movie_id = r.movie_id
"""
