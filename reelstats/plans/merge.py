"""Merging drops into the warehouse: profile and film upserts, change records,
incremental film statistics, and the scheduled daily batch.

Winners per key are picked with ``max(struct(source_file, line_no, ...))``,
an ordinary partial aggregate, so a key revised by many lines never makes
one task sort all of them. Upserts are anti-join plus union, which Spark
runs as one shuffle on the key.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelstats.plans.common import film_rows, profiles
from reelstats.plans.sections import ranking_sections
from reelstats.session import job_folder
from reelstats.sources import drops
from reelstats.sources import warehouse as wh

PROFILE_ATTRS = ["gender", "age", "occupation_id", "zip_code"]
FILM_ATTRS = ["title", "genres"]


def _winning_viewer_lines(viewer_lines: DataFrame) -> DataFrame:
    valid = drops.classify_viewer_lines(viewer_lines).where(F.col("reason").isNull())
    return drops.latest_line_per_key(valid, "user_id", PROFILE_ATTRS)


def upsert_viewers(viewers: DataFrame, viewer_lines: DataFrame) -> DataFrame:
    """Profiles after the drop: new users inserted, revised users replaced."""
    winners = _winning_viewer_lines(viewer_lines)
    kept = profiles(viewers, PROFILE_ATTRS).join(winners, "user_id", "left_anti")
    return kept.unionByName(winners.select("user_id", *PROFILE_ATTRS))


def viewer_line_rejects(viewer_lines: DataFrame) -> DataFrame:
    return drops.classify_viewer_lines(viewer_lines).where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "line", "reason"
    )


def upsert_films(films: DataFrame, film_lines: DataFrame) -> DataFrame:
    """Film list after the drop, one row per film."""
    valid = drops.classify_film_lines(film_lines).where(F.col("reason").isNull())
    winners = drops.latest_line_per_key(valid, "movie_id", FILM_ATTRS)
    kept = film_rows(films).join(winners, "movie_id", "left_anti")
    return kept.unionByName(winners.select("movie_id", *FILM_ATTRS))


def film_line_rejects(film_lines: DataFrame) -> DataFrame:
    return drops.classify_film_lines(film_lines).where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "line", "reason"
    )


def viewer_changes(viewers: DataFrame, viewer_lines: DataFrame) -> DataFrame:
    """Which users a drop inserts and which attributes it changes (NULL-safe)."""
    winners = _winning_viewer_lines(viewer_lines)
    current = profiles(viewers).select(
        "user_id", *[F.col(a).alias(f"_old_{a}") for a in PROFILE_ATTRS], F.lit(True).alias("_known")
    )
    both = winners.join(current, "user_id", "left")
    diffs = F.filter(
        F.array(*[
            F.when(~F.col(a).eqNullSafe(F.col(f"_old_{a}")), F.lit(a)) for a in PROFILE_ATTRS
        ]),
        lambda x: x.isNotNull(),
    )
    inserted = F.col("_known").isNull()
    out = both.select(
        "user_id",
        F.when(inserted, F.lit("insert")).otherwise(F.lit("update")).alias("change_type"),
        F.when(inserted, F.array(*[F.lit(a) for a in PROFILE_ATTRS])).otherwise(diffs)
        .alias("changed_columns"),
    )
    return out.where(F.size("changed_columns") > 0)


# ------------------------------------------------- incremental statistics


def film_stats(rows: DataFrame) -> DataFrame:
    """Mergeable per-film statistics of rated rows: count, sum, last ts."""
    return rows.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum("rating").alias("sum_rating"),
        F.max("ts").alias("last_ts"),
    )


def merge_film_stats(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Combine two statistics tables; equal to recomputing over both inputs."""
    both = stored.select("movie_id", "n_ratings", "sum_rating", "last_ts").unionByName(
        delta.select("movie_id", "n_ratings", "sum_rating", "last_ts")
    )
    return both.groupBy("movie_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("sum_rating").alias("sum_rating"),
        F.max("last_ts").alias("last_ts"),
    )


def with_mean(stats: DataFrame) -> DataFrame:
    return stats.select(
        "movie_id", "n_ratings", "sum_rating",
        (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating"), "last_ts",
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_drops_into_stats(spark: SparkSession, stats_root: str, rating_lines: DataFrame) -> DataFrame:
    """Fold drops not yet merged into the stored statistics.

    Each merge writes a new statistics version and then records the version
    and its drops in a manifest; readers use the newest recorded version.
    A merge interrupted before the manifest write leaves an unreferenced
    folder and is simply redone, and a drop already recorded is skipped.
    """
    manifest_path = os.path.join(stats_root, "manifest")
    manifest = _read_or_none(spark, manifest_path)
    if manifest is None:
        raise ValueError(f"no statistics stored under {stats_root}")
    latest = manifest.agg(F.max("version")).first()[0]
    stored = spark.read.parquet(os.path.join(stats_root, f"v{latest:08d}"))
    pending = rating_lines.join(
        manifest.where(F.col("source_file").isNotNull()).select("source_file").distinct(),
        "source_file", "left_anti",
    )
    new_files = pending.select("source_file").distinct()
    if new_files.isEmpty():
        return with_mean(stored)
    delta = film_stats(drops.valid_rating_rows(pending))
    version = latest + 1
    merge_film_stats(stored, delta).write.mode("overwrite").parquet(
        os.path.join(stats_root, f"v{version:08d}")
    )
    new_files.select(F.lit(version).alias("version"), "source_file").write.mode("append").parquet(
        manifest_path
    )
    return with_mean(spark.read.parquet(os.path.join(stats_root, f"v{version:08d}")))


def store_history_stats(spark: SparkSession, stats_root: str, ratings: DataFrame) -> None:
    """Write the statistics of the stored history as version 0."""
    film_stats(ratings).write.mode("overwrite").parquet(os.path.join(stats_root, "v00000000"))
    spark.createDataFrame([(0, None)], "version int, source_file string").write.mode(
        "overwrite"
    ).parquet(os.path.join(stats_root, "manifest"))


# ------------------------------------------------------------ daily batch


def daily_sections(
    ratings: DataFrame, viewers: DataFrame, films: DataFrame,
    rating_lines: DataFrame, viewer_lines: DataFrame, film_lines: DataFrame,
) -> DataFrame:
    """The rankings over the warehouse merged with the day's drops."""
    new_rows = drops.valid_rating_rows(rating_lines).select("user_id", "movie_id", "rating", "ts")
    all_ratings = ratings.select("user_id", "movie_id", "rating", "ts").unionByName(new_rows)
    users = upsert_viewers(viewers, viewer_lines)
    titles = upsert_films(films, film_lines).select("movie_id", "title")
    return ranking_sections(all_ratings, users, titles).select(
        "section", "rank", "movie_id", "title", "metric"
    )


def run_daily_batch(
    spark: SparkSession, base_dir: str, lake_root: str, run_date: str | None = None
) -> DataFrame:
    """Ingest the day's drops, upsert users and films, rebuild the rankings.

    Each output overwrites its ``run_date`` folder, so re-running a day replaces
    that day's output, also where the new run has no rows for it.
    """
    run_date = run_date or _dt.datetime.now(_dt.timezone.utc).date().isoformat()
    rl, vl, fl = (wh.rating_lines(spark, base_dir), wh.viewer_lines(spark, base_dir),
                  wh.film_lines(spark, base_dir))

    def put(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(_day_path(lake_root, name, run_date))

    put(drops.quarantined_rating_lines(rl), "rating_quarantine")
    put(viewer_line_rejects(vl), "viewer_quarantine")
    put(film_line_rejects(fl), "film_quarantine")
    put(upsert_viewers(wh.viewers(spark, base_dir), vl), "viewers")
    put(upsert_films(wh.films(spark, base_dir), fl), "films")
    users = _day(spark, lake_root, "viewers", run_date)
    films = _day(spark, lake_root, "films", run_date)
    put(drops.valid_rating_rows(rl).select("user_id", "movie_id", "rating", "ts"), "ratings")
    all_ratings = wh.ratings(spark, base_dir).unionByName(_day(spark, lake_root, "ratings", run_date))
    report = ranking_sections(all_ratings, users, films.select("movie_id", "title"))
    put(report.select("section", "rank", "movie_id", "title", "metric"), "rankings")
    return _day(spark, lake_root, "rankings", run_date)


def _day(spark: SparkSession, lake_root: str, name: str, run_date: str) -> DataFrame:
    return spark.read.parquet(_day_path(lake_root, name, run_date))


def _day_path(lake_root: str, name: str, run_date: str) -> str:
    return os.path.join(lake_root, name, f"run_date={run_date}")


# ---------------------------------------------------------------- jobs


def upsert_viewer_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_folder(spark, "upsert_viewer_lines")
    vl = wh.viewer_lines(spark, base_dir)
    upsert_viewers(wh.viewers(spark, base_dir), vl).write.parquet(os.path.join(root, "viewers"))
    viewer_line_rejects(vl).write.parquet(os.path.join(root, "quarantine"))
    return spark.read.parquet(os.path.join(root, "viewers"))


def upsert_film_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_folder(spark, "upsert_film_lines")
    fl = wh.film_lines(spark, base_dir)
    upsert_films(wh.films(spark, base_dir), fl).write.parquet(os.path.join(root, "films"))
    film_line_rejects(fl).write.parquet(os.path.join(root, "quarantine"))
    return spark.read.parquet(os.path.join(root, "films"))


def viewer_changes_from_drop_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return viewer_changes(wh.viewers(spark, base_dir), wh.viewer_lines(spark, base_dir))


def film_stats_incremental_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_folder(spark, "film_stats_incremental_merge")
    store_history_stats(spark, root, wh.ratings(spark, base_dir))
    return merge_drops_into_stats(spark, root, wh.rating_lines(spark, base_dir))


def daily_ratings_batch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_daily_batch(spark, base_dir, job_folder(spark, "daily_ratings_batch"))


# ------------------------------------------------ check SQL (DuckDB)

_STRIP = "'^[\\x00-\\x20]+|[\\x00-\\x20]+$'"

_VIEWER_WINNERS_CTE = f"""
s AS (SELECT source_file, line_no, line,
             list_transform(string_split(line, '::'),
                            lambda x: regexp_replace(x, {_STRIP}, '', 'g')) AS f
      FROM viewer_lines),
t AS (SELECT source_file, line_no,
             CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
             nullif(f[2], '') AS gender,
             CASE WHEN f[3] = '' THEN NULL ELSE TRY_CAST(f[3] AS INTEGER) END AS age,
             CASE WHEN f[4] = '' THEN NULL ELSE TRY_CAST(f[4] AS INTEGER) END AS occupation_id,
             nullif(f[5], '') AS zip_code,
             len(f) >= 5
               AND (f[3] = '' OR (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL))
               AND (f[4] = '' OR (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
               AS shape_ok
      FROM s),
w AS (SELECT user_id, gender, age, occupation_id, zip_code FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY source_file DESC, line_no DESC) AS rn
        FROM t WHERE shape_ok AND user_id > 0) WHERE rn = 1)
"""

UPSERT_VIEWER_LINES_SQL = "WITH " + _VIEWER_WINNERS_CTE + """
SELECT * FROM w
UNION ALL
SELECT DISTINCT v.user_id, v.gender, v.age, v.occupation_id, v.zip_code
FROM viewers v WHERE v.user_id NOT IN (SELECT user_id FROM w)
"""

VIEWER_CHANGES_FROM_DROP_SQL = "WITH " + _VIEWER_WINNERS_CTE + """
, v AS (SELECT DISTINCT user_id, gender, age, occupation_id, zip_code FROM viewers),
j AS (SELECT w.*, v.user_id IS NULL AS ins,
             list_filter([CASE WHEN w.gender IS DISTINCT FROM v.gender THEN 'gender' END,
                          CASE WHEN w.age IS DISTINCT FROM v.age THEN 'age' END,
                          CASE WHEN w.occupation_id IS DISTINCT FROM v.occupation_id THEN 'occupation_id' END,
                          CASE WHEN w.zip_code IS DISTINCT FROM v.zip_code THEN 'zip_code' END],
                         lambda x: x IS NOT NULL) AS diffs
      FROM w LEFT JOIN v USING (user_id))
SELECT user_id, CASE WHEN ins THEN 'insert' ELSE 'update' END AS change_type,
       CASE WHEN ins THEN ['gender', 'age', 'occupation_id', 'zip_code'] ELSE diffs END AS changed_columns
FROM j WHERE ins OR len(diffs) > 0
"""

UPSERT_FILM_LINES_SQL = f"""
WITH s AS (SELECT source_file, line_no,
                  list_transform(string_split(line, '::'),
                                 lambda x: regexp_replace(x, {_STRIP}, '', 'g')) AS f
           FROM film_lines),
t AS (SELECT source_file, line_no,
             CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS movie_id,
             f[2] AS title, nullif(f[3], '') AS genres, len(f) AS nf
      FROM s),
w AS (SELECT movie_id, title, genres FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY source_file DESC, line_no DESC) AS rn
        FROM t WHERE nf >= 3 AND movie_id > 0) WHERE rn = 1),
f0 AS (SELECT movie_id, title, genres FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id
                                     ORDER BY title DESC, genres DESC NULLS LAST) AS rn
        FROM films) WHERE rn = 1)
SELECT * FROM w
UNION ALL
SELECT * FROM f0 WHERE movie_id NOT IN (SELECT movie_id FROM w)
"""

FILM_STATS_INCREMENTAL_MERGE_SQL = f"""
WITH s AS (SELECT list_transform(string_split(line, '::'),
                                 lambda x: regexp_replace(x, {_STRIP}, '', 'g')) AS f
           FROM rating_lines),
t AS (SELECT CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS uid,
             CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS movie_id,
             CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
             CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ts,
             len(f) AS nf
      FROM s),
n AS (SELECT movie_id, rating, ts FROM t
      WHERE nf >= 4 AND uid > 0 AND movie_id > 0 AND rating IN (1.0, 2.0, 3.0, 4.0, 5.0)
        AND ts IS NOT NULL),
u AS (SELECT movie_id, rating, ts FROM movie_ratings WHERE rating IS NOT NULL
      UNION ALL SELECT * FROM n)
SELECT movie_id, count(*) AS n_ratings, sum(rating) AS sum_rating,
       sum(rating) / count(*) AS mean_rating, max(ts) AS last_ts
FROM u GROUP BY movie_id
"""
