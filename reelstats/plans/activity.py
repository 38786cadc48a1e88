"""Per-rater and per-film activity summaries, histograms and monthly trends.

All of these are single-pass aggregations. Distinct counts (films per user,
users per film or month) are exact: Spark plans them as a two-level
aggregate that first de-duplicates (key, value) pairs with a partial step,
so one hot film or user never funnels its raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.time import utc_day, utc_month
from reelstats.plans.common import film_titles
from reelstats.sources import warehouse as wh

WHOLE_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def _latest_struct():
    # Greatest ts first (NULL lowest), then greater rating (NULL lowest),
    # then the smaller movie_id (negated so that max picks it).
    return F.struct(
        F.col("ts"), F.col("rating"), (-F.col("movie_id")).alias("neg_movie"),
        F.col("movie_id"),
    )


def latest_rating_per_viewer(ratings: DataFrame) -> DataFrame:
    """Each rater's most recent rating row and their total row count.

    ``max(struct)`` is an ordinary partial aggregate, so a user with a very
    large history is reduced on the map side rather than sorted in one task.
    """
    agg = ratings.groupBy("user_id").agg(
        F.max(_latest_struct()).alias("_w"), F.count(F.lit(1)).alias("n_rows")
    )
    return agg.select(
        "user_id", F.col("_w.movie_id").alias("movie_id"), F.col("_w.rating").alias("rating"),
        F.col("_w.ts").alias("ts"), "n_rows",
    )


def viewer_activity_summary(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """One activity row per rater, flagged when the profile exists."""
    stats = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("movie_id").alias("n_films"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    known = viewers.select("user_id").distinct().withColumn("known", F.lit(True))
    return stats.join(known, "user_id", "left").select(
        "user_id", "n_rows", "n_films", "mean_rating", "first_ts", "last_ts",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def film_rating_summary(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """One summary row per rated film, with its title."""
    stats = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return stats.join(film_titles(films), "movie_id", "left").select(
        "movie_id", "title", "n_rows", "n_rated", "mean_rating", "min_rating", "max_rating",
        "n_users", "first_ts", "last_ts",
    )


def rating_histogram_per_film(ratings: DataFrame) -> DataFrame:
    """Star counts per film, plus counts of invalid and missing scores."""
    r = F.col("rating")
    stars = [F.count_if(r == F.lit(s)).alias(f"n_{int(s)}") for s in WHOLE_STARS]
    return ratings.groupBy("movie_id").agg(
        *stars,
        F.count_if(r.isNotNull() & ~r.isin(WHOLE_STARS)).alias("n_other"),
        F.count_if(r.isNull()).alias("n_null"),
    )


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Rating volume, active raters, films and mean score per UTC month."""
    month = F.trunc(utc_day(F.col("ts")), "month")
    return (
        ratings.where(F.col("ts").isNotNull())
        .withColumn("month", month)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("movie_id").alias("n_films"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def monthly_rater_retention(ratings: DataFrame) -> DataFrame:
    """Per month of first rating and later month: how many of the month's new raters rated again.

    Rows without a timestamp are left out. Each user is first reduced to the
    months they rated in, so repeated rows and very active users cost little.
    """
    active = ratings.where("ts IS NOT NULL").select("user_id", utc_month(F.col("ts")).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    since = active.withColumn("cohort", first).select(
        "cohort", (12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")).cast("int").alias("month_no")
    )
    counts = since.groupBy("cohort", "month_no").agg(F.count(F.lit(1)).alias("n_users"))
    size = F.max(F.when(F.col("month_no") == 0, F.col("n_users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("n_users") / F.col("cohort_size"))


def active_raters_rolling(ratings: DataFrame) -> DataFrame:
    """Per calendar day: how many users rated on it, in the week and in the four weeks that end with it.

    After a day with ratings a user stays active until a period is over or the
    user rates again. Only these beginnings and ends are counted and then added
    up day by day, so no user is counted once for each day of a period.
    """
    active = ratings.where("ts IS NOT NULL").select("user_id", utc_day(F.col("ts")).alias("day")).distinct()
    again = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    spans = active.select("day", again.alias("again"))
    periods = {"n_day": 1, "n_week": 7, "n_month": 28}
    changes = [F.struct("day", *(F.lit(1).alias(name) for name in periods))]
    for name, days in periods.items():
        end = F.least(F.date_add("day", days), F.col("again"))
        changes.append(F.struct(end.alias("day"), *(F.lit(-1 if name == other else 0).alias(other) for other in periods)))
    by_day = spans.select(F.inline(F.array(*changes))).groupBy("day").agg(*(F.sum(name).alias(name) for name in periods))
    ends = active.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # over one row a calendar day
    return days.join(by_day, "day", "left").select(
        "day", *(F.sum(F.coalesce(name, F.lit(0))).over(so_far).alias(name) for name in periods)
    )


# ---------------------------------------------------------------- jobs


def active_raters_rolling_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_raters_rolling(wh.ratings(spark, base_dir))


def monthly_rater_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_rater_retention(wh.ratings(spark, base_dir))


def latest_rating_per_viewer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_rating_per_viewer(wh.ratings(spark, base_dir))


def viewer_activity_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return viewer_activity_summary(wh.ratings(spark, base_dir), wh.viewers(spark, base_dir))


def film_rating_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return film_rating_summary(wh.ratings(spark, base_dir), wh.films(spark, base_dir))


def rating_histogram_per_film_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_histogram_per_film(wh.ratings(spark, base_dir))


def monthly_rating_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_rating_trend(wh.ratings(spark, base_dir))


# ------------------------------------------------ check SQL (DuckDB)

ACTIVE_RATERS_ROLLING_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS rated FROM movie_ratings WHERE ts IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(rated), max(rated), INTERVAL 1 DAY)) AS DATE) AS day FROM a)
SELECT day, count(DISTINCT user_id) FILTER (WHERE rated = day) AS n_day,
       count(DISTINCT user_id) FILTER (WHERE rated > day - 7) AS n_week, count(DISTINCT user_id) AS n_month
FROM d LEFT JOIN a ON rated <= day AND rated > day - 28 GROUP BY day
"""

MONTHLY_RATER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month
           FROM movie_ratings WHERE ts IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY user_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_no, count(*) AS n_users, cohort_size,
       n_users / cohort_size AS retention
FROM m JOIN c USING (user_id) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size
"""

LATEST_RATING_PER_VIEWER_SQL = """
SELECT user_id, movie_id, rating, ts, n_rows FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS n_rows,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST, movie_id) AS rn
  FROM movie_ratings) WHERE rn = 1
"""

VIEWER_ACTIVITY_SUMMARY_SQL = """
SELECT r.user_id, count(*) AS n_rows, count(DISTINCT r.movie_id) AS n_films,
       avg(r.rating) AS mean_rating, min(r.ts) AS first_ts, max(r.ts) AS last_ts,
       r.user_id IN (SELECT user_id FROM viewers) AS known
FROM movie_ratings r GROUP BY r.user_id
"""

FILM_RATING_SUMMARY_SQL = """
WITH t AS (SELECT movie_id, max(title) AS title FROM films GROUP BY movie_id)
SELECT r.movie_id, t.title, count(*) AS n_rows, count(r.rating) AS n_rated,
       avg(r.rating) AS mean_rating, min(r.rating) AS min_rating, max(r.rating) AS max_rating,
       count(DISTINCT r.user_id) AS n_users, min(r.ts) AS first_ts, max(r.ts) AS last_ts
FROM movie_ratings r LEFT JOIN t USING (movie_id) GROUP BY r.movie_id, t.title
"""

RATING_HISTOGRAM_PER_FILM_SQL = """
SELECT movie_id,
       count(*) FILTER (WHERE rating = 1.0) AS n_1,
       count(*) FILTER (WHERE rating = 2.0) AS n_2,
       count(*) FILTER (WHERE rating = 3.0) AS n_3,
       count(*) FILTER (WHERE rating = 4.0) AS n_4,
       count(*) FILTER (WHERE rating = 5.0) AS n_5,
       count(*) FILTER (WHERE rating IS NOT NULL
                        AND rating NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS n_other,
       count(*) FILTER (WHERE rating IS NULL) AS n_null
FROM movie_ratings GROUP BY movie_id
"""

MONTHLY_RATING_TREND_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_films, avg(rating) AS mean_rating
FROM movie_ratings WHERE ts IS NOT NULL GROUP BY 1
"""
