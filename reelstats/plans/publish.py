"""The warehouse as '::' text files: users, movies and ratings by the files' documented rules."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.text import split_literal, strip_blanks
from reelstats.plans.cleaning import WHOLE_STARS, dedup_ratings_latest, viewers_clean, write_table
from reelstats.plans.common import film_rows
from reelstats.session import job_folder
from reelstats.sources import warehouse as wh
from reelstats.sources.drops import SEP, read_lines

LEAST_RATINGS = 20


def delimited_lines(df: DataFrame, fields: list[str], sep: str = SEP) -> DataFrame:
    """``df`` with ``line``, its ``fields`` joined by ``sep``, and ``readable``.

    A NULL field is written as empty text. A line is readable if it is one line
    and splits at ``sep`` into the very fields it was made from.
    """
    texts = F.array(*(F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields))
    line = F.array_join(texts, sep)
    readable = ~line.rlike(r"[\r\n]") & (split_literal(line, sep) == texts)
    return df.withColumns({"line": line, "readable": readable})


def text_dataset(ratings: DataFrame, viewers: DataFrame, films: DataFrame, least: int = LEAST_RATINGS) -> dict[str, DataFrame]:
    """The lines of each file, with ``readable``.

    Users need known codes and ``least`` current whole-star ratings. Ratings
    belong to users with a readable line, so that no file names a missing user.
    """

    def stripped(name: str) -> Column:
        return strip_blanks(name).alias(name)

    movies = film_rows(films).select("movie_id", stripped("title"), stripped("genres"))
    rated = dedup_ratings_latest(ratings).where(F.col("rating").isin(WHOLE_STARS) & F.col("ts").isNotNull())
    rated = write_table(ratings.sparkSession, rated.withColumn("rating", F.col("rating").cast("int")), "publishable_ratings")
    active = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    known = viewers_clean(viewers).where("gender IS NOT NULL AND age IS NOT NULL AND occupation_id IS NOT NULL")
    users = delimited_lines(known.join(active, "user_id", "left_semi"), ["user_id", "gender", "age", "occupation_id", "zip_code"])
    users = write_table(ratings.sparkSession, users.select("user_id", "line", "readable"), "user_lines")
    return {
        "movies": delimited_lines(movies, ["movie_id", "title", "genres"]),
        "users": users,
        "ratings": delimited_lines(rated.join(users.where("readable"), "user_id", "left_semi"), ["user_id", "movie_id", "rating", "ts"]),
    }


def publish_text(spark: SparkSession, files: dict[str, DataFrame], root: str) -> DataFrame:
    """Writes each file as a text folder under ``root`` and the rest as table ``quarantine``; returns the lines read back."""
    rest, back = None, None
    for name, lines in files.items():
        path = os.path.join(root, name)
        lines = write_table(spark, lines.select("line", "readable"), f"{name}_lines")  # made once, read for both outputs
        lines.where("readable").select("line").write.text(path)
        unreadable = lines.where("NOT readable").select(F.lit(name).alias("file"), "line")
        written = read_lines(spark, path).select(F.lit(name).alias("file"), F.col("value").alias("line"))
        rest = unreadable if rest is None else rest.union(unreadable)
        back = written if back is None else back.union(written)
    rest.write.parquet(os.path.join(root, "quarantine"))
    return back


def publish_text_dataset_job(spark: SparkSession, base_dir: str) -> DataFrame:
    files = text_dataset(wh.ratings(spark, base_dir), wh.viewers(spark, base_dir), wh.films(spark, base_dir))
    return publish_text(spark, files, job_folder(spark, "text_dataset"))


# ------------------------------------------------ check SQL (DuckDB)

_STRIP = "'^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'"

PUBLISH_TEXT_DATASET_SQL = f"""
WITH p AS (SELECT user_id, movie_id, CAST(rating AS INTEGER) AS rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) AS rn
    FROM movie_ratings) WHERE rn = 1 AND rating IN (1, 2, 3, 4, 5) AND ts IS NOT NULL),
v AS (SELECT DISTINCT user_id, upper(regexp_replace(gender, {_STRIP})) AS gender, age, occupation_id,
             coalesce(regexp_replace(zip_code, {_STRIP}), '') AS zip FROM viewers),
u AS (SELECT user_id, concat_ws('::', user_id, gender, age, occupation_id, zip) AS line FROM v
      WHERE gender IN ('M', 'F') AND age IN (1, 18, 25, 35, 45, 50, 56) AND occupation_id BETWEEN 0 AND 20
        AND user_id IN (SELECT user_id FROM p GROUP BY user_id HAVING count(*) >= 20)
        AND NOT regexp_matches(zip, '[\\r\\n]') AND zip NOT LIKE '%::%' AND zip NOT LIKE ':%'),
f AS (SELECT movie_id, regexp_replace(title, {_STRIP}) AS title, coalesce(regexp_replace(genres, {_STRIP}), '') AS genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY title DESC, genres DESC NULLS LAST) AS rn FROM films) WHERE rn = 1)
SELECT 'movies' AS file, concat_ws('::', movie_id, title, genres) AS line FROM f
WHERE string_split(concat_ws('::', movie_id, title, genres), '::') = [CAST(movie_id AS VARCHAR), title, genres]
  AND NOT regexp_matches(title || genres, '[\\r\\n]')
UNION ALL SELECT 'users', line FROM u
UNION ALL SELECT 'ratings', concat_ws('::', user_id, movie_id, rating, ts) FROM p WHERE user_id IN (SELECT user_id FROM u)
"""
