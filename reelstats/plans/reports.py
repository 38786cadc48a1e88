"""The project's report jobs over raw ``::`` drops.

``ratings_report`` parses the ratings, users and movies drops and emits every
top-10 list in one table; ``audience_report`` answers one film's audience by
gender and age through the DataFrame API and through SQL over session and
global views, and checks that the answers agree.
"""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.plans.audience import DEFAULT_FILM, sql_over_global_views, sql_over_temp_views
from reelstats.plans.sections import ranking_sections
from reelstats.session import job_folder
from reelstats.sources import drops
from reelstats.sources import warehouse as wh


def report_users(viewer_lines: DataFrame) -> DataFrame:
    """One user per user_id from its latest valid users line."""
    return drops.latest_line_per_key(drops.report_viewer_rows(viewer_lines), "user_id", ["gender", "age"])


def ratings_report(rating_lines: DataFrame, viewer_lines: DataFrame, film_lines: DataFrame) -> DataFrame:
    """Every top-10 list of the report, as (section, rank, ...) rows."""
    ratings = drops.parsed_rating_rows(rating_lines)
    titles = drops.report_film_rows(film_lines)
    return ranking_sections(ratings, report_users(viewer_lines), titles, include_latest=True)


def skipped_line_counts(rating_lines: DataFrame, viewer_lines: DataFrame, film_lines: DataFrame) -> DataFrame:
    """How many lines of each drop kind the report skipped (one pass per drop)."""
    def count(kind: str, lines: DataFrame) -> DataFrame:
        return drops.report_line_flags(kind, lines).agg(
            F.count(F.lit(1)).alias("n_lines"), F.count_if(~F.col("_ok")).alias("n_skipped")
        ).select(F.lit(kind).alias("kind"), "n_lines", "n_skipped")
    return (
        count("ratings", rating_lines)
        .unionByName(count("users", viewer_lines))
        .unionByName(count("movies", film_lines))
    )


AUDIENCE_VIEW_QUERY = """
SELECT u.gender, u.age, count(*) AS n_ratings
FROM {prefix}report_ratings r JOIN {prefix}report_users u ON r.user_id = u.user_id
WHERE r.movie_id = {movie_id}
GROUP BY u.gender, u.age
"""


def audience_report(
    spark: SparkSession, rating_lines: DataFrame, viewer_lines: DataFrame, movie_id: int = DEFAULT_FILM
) -> DataFrame:
    """One film's audience from the drops; API and both SQL answers must agree."""
    ratings = drops.parsed_rating_rows(rating_lines).select("user_id", "movie_id")
    users = report_users(viewer_lines)
    api = (
        ratings.where(F.col("movie_id") == F.lit(movie_id)).join(users, "user_id")
        .groupBy("gender", "age").agg(F.count(F.lit(1)).alias("n_ratings"))
    )
    tables = {"report_ratings": ratings, "report_users": users}
    by_session = sql_over_temp_views(
        spark, tables, AUDIENCE_VIEW_QUERY.format(prefix="", movie_id=int(movie_id))
    )
    by_global = sql_over_global_views(
        spark, tables, AUDIENCE_VIEW_QUERY.format(prefix="global_temp.", movie_id=int(movie_id))
    )
    # Each answer holds one row per (gender, age) group: a handful of rows,
    # so the three answers are compared as collected multisets.
    expected = Counter(tuple(r) for r in api.collect())
    for other in (by_session, by_global):
        if Counter(tuple(r) for r in other.collect()) != expected:
            raise AssertionError("SQL and DataFrame answers of the audience report differ")
    return api


# ---------------------------------------------------------------- jobs


def ratings_report_from_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rl, vl, fl = (wh.rating_lines(spark, base_dir), wh.viewer_lines(spark, base_dir),
                  wh.film_lines(spark, base_dir))
    root = job_folder(spark, "ratings_report_from_files")
    skipped_line_counts(rl, vl, fl).write.parquet(os.path.join(root, "skipped"))
    ratings_report(rl, vl, fl).write.parquet(os.path.join(root, "report"))
    return spark.read.parquet(os.path.join(root, "report"))


def audience_report_from_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience_report(spark, wh.rating_lines(spark, base_dir), wh.viewer_lines(spark, base_dir))


# ------------------------------------------------ check SQL (DuckDB)

_STRIP = "'^[\\x00-\\x20]+|[\\x00-\\x20]+$'"
_NUM = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
_DROPS_CTE = f"""
rs AS (SELECT list_transform(string_split(line, '::'),
                             lambda x: regexp_replace(x, {_STRIP}, '', 'g')) AS f FROM rating_lines),
r AS (SELECT * FROM (
        SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
               CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS movie_id,
               CASE WHEN regexp_full_match(f[3], {_NUM}) THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
               CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ts,
               len(f) AS nf FROM rs)
      WHERE nf >= 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
        AND ts IS NOT NULL),
vs AS (SELECT source_file, line_no,
              list_transform(string_split(line, '::'),
                             lambda x: regexp_replace(x, {_STRIP}, '', 'g')) AS f FROM viewer_lines),
v0 AS (SELECT source_file, line_no,
              CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
              nullif(f[2], '') AS gender,
              CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age,
              len(f) AS nf FROM vs),
u AS (SELECT user_id, gender, age FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY source_file DESC, line_no DESC) AS rn
        FROM v0 WHERE nf >= 5 AND user_id IS NOT NULL AND age IS NOT NULL) WHERE rn = 1)
"""

AUDIENCE_REPORT_FROM_FILES_SQL = "WITH " + _DROPS_CTE + """
SELECT u.gender, u.age, count(*) AS n_ratings
FROM r JOIN u USING (user_id) WHERE r.movie_id = 10 GROUP BY u.gender, u.age
"""

RATINGS_REPORT_FROM_FILES_SQL = "WITH " + _DROPS_CTE + f"""
, ms AS (SELECT list_transform(string_split(line, '::'),
                               lambda x: regexp_replace(x, {_STRIP}, '', 'g')) AS f FROM film_lines),
t AS (SELECT movie_id, max(title) AS title FROM (
        SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS movie_id,
               f[2] AS title, len(f) AS nf FROM ms)
      WHERE nf >= 3 AND movie_id IS NOT NULL GROUP BY movie_id),
j AS (SELECT r.*, u.gender, u.age FROM r LEFT JOIN u USING (user_id)),
m AS (
  SELECT 'top_rated' AS section, movie_id, avg(rating) AS metric FROM j GROUP BY movie_id
  UNION ALL SELECT 'most_watched', movie_id, count(*) FROM j GROUP BY movie_id
  UNION ALL SELECT 'top_rated_M', movie_id, avg(rating) FROM j WHERE gender = 'M' GROUP BY movie_id
  UNION ALL SELECT 'top_rated_F', movie_id, avg(rating) FROM j WHERE gender = 'F' GROUP BY movie_id
  UNION ALL SELECT 'most_watched_18', movie_id, count(*) FROM j WHERE age = 18 GROUP BY movie_id
  UNION ALL SELECT 'most_watched_25', movie_id, count(*) FROM j WHERE age = 25 GROUP BY movie_id),
b AS (SELECT section,
             CAST(row_number() OVER (PARTITION BY section ORDER BY metric DESC, movie_id) AS INTEGER) AS rank,
             movie_id, CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS BIGINT) AS ts,
             CAST(metric AS DOUBLE) AS metric
      FROM m QUALIFY rank <= 10),
l AS (SELECT 'latest' AS section,
             CAST(row_number() OVER (ORDER BY ts DESC, rating DESC, user_id, movie_id) AS INTEGER) AS rank,
             movie_id, user_id, ts, rating AS metric
      FROM r QUALIFY rank <= 10),
a AS (SELECT * FROM b UNION ALL SELECT * FROM l)
SELECT a.section, a.rank, a.movie_id, a.user_id, a.ts, t.title, a.metric
FROM a LEFT JOIN t USING (movie_id)
"""
