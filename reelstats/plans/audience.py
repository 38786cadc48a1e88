"""Audience of a film: its rating rows counted per gender and age code.

The same question is answered through the DataFrame API, through SQL over
session-scoped views and through SQL over application-wide (global) views;
all three give one plan shape: filter the film at the scan, join the
profiles on user_id, aggregate per (gender, age).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.time import utc_day
from reelstats.operators.relational import conform_schema, count_by
from reelstats.plans.cleaning import GENDERS, VIEWERS_CLEAN_SQL, viewers_clean, write_table
from reelstats.plans.common import profiles, rated_by
from reelstats.sources import warehouse as wh

# The film the audience examples look at.
DEFAULT_FILM = 10

RATING_RECORD = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])
USER_RECORD = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation_id", T.IntegerType()),
    T.StructField("zip_code", T.StringType()),
])


def audience_by_gender_age(ratings: DataFrame, viewers: DataFrame, movie_id: int = DEFAULT_FILM) -> DataFrame:
    """Rating rows of one film per (gender, age) of known raters."""
    film = ratings.where(F.col("movie_id") == F.lit(movie_id)).select("user_id")
    people = profiles(viewers, ["gender", "age"])
    return count_by(film.join(people, "user_id"), ["gender", "age"])


def audience_by_gender_age_all_films(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Rating rows per (film, gender, age) of known raters, for every film."""
    return count_by(rated_by(ratings.select("user_id", "movie_id"), viewers, ["gender", "age"]), ["movie_id", "gender", "age"])


CUBE_DIMENSIONS = ["gender", "age", "occupation_id", "year"]
# Where each dimension's number begins in a combination's number; the level has the first 4 bits.
_FIRST_BIT = {"gender": 4, "age": 6, "occupation_id": 12, "year": 17}
_WIDTH = {"gender": 2, "age": 6, "occupation_id": 5, "year": 47}


def _combination(level: Column) -> Column:
    """One number for a level and its values of all dimensions; NULL and left out values count as 0."""
    gender = F.array_position(F.array(*map(F.lit, GENDERS)), F.col("gender"))
    numbers = {"gender": gender, "age": F.col("age"), "occupation_id": F.col("occupation_id") + 1, "year": F.col("year")}
    number = level.cast("long")
    for name, value in numbers.items():
        number = number + F.shiftleft(F.coalesce(value.cast("long"), F.lit(0).cast("long")), _FIRST_BIT[name])
    return number


def _films_per_combination(rows: DataFrame) -> DataFrame:
    """``combination`` of every level and ``n_films``.

    A film's combinations are few, however many ratings it has. They are gathered
    once and cut to each level within the film's row.
    """

    def cut(level: int) -> Column:
        held = [name for i, name in enumerate(CUBE_DIMENSIONS) if not level & 8 >> i]
        bits = sum(((1 << _WIDTH[name]) - 1) << _FIRST_BIT[name] for name in held)
        mask = F.lit(bits - (1 << 64) if bits >= 1 << 63 else bits).cast("long")
        return F.array_distinct(F.transform("full", lambda c: c.bitwiseAND(mask) + level))

    films = rows.groupBy("movie_id").agg(F.collect_set(_combination(F.lit(0))).alias("full"))
    levels = F.flatten(F.array(*map(cut, range(1 << len(CUBE_DIMENSIONS)))))
    return films.select(F.explode(levels).alias("combination")).groupBy("combination").agg(F.count(F.lit(1)).alias("n_films"))


def audience_cube(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Ratings, users, films and mean score for every combination of gender, age, occupation and year.

    ``level`` names the dimensions of a row; the others are NULL, and so is an
    unknown value of its own dimensions. Rows without a time and unknown users
    are left out. Ratings and users are first added up per full combination, so the
    16 levels are formed from a few thousand rows. A user has one gender, age and
    occupation: users are counted from their years, once in the first of them where
    the level has no year.
    """
    people = viewers_clean(viewers).select("user_id", *CUBE_DIMENSIONS[:-1])
    dated = ratings.where("ts IS NOT NULL").select("user_id", "movie_id", "rating", F.year(utc_day(F.col("ts"))).alias("year"))
    rows = write_table(ratings.sparkSession, dated.join(people, "user_id"), "audience_ratings")
    n = F.count(F.lit(1))
    sums = rows.groupBy(*CUBE_DIMENSIONS).agg(n.alias("n"), F.count("rating").alias("n_rated"), F.sum("rating").alias("total"))
    first = F.min("year").over(Window.partitionBy("user_id")) == F.col("year")
    user_years = rows.select("user_id", *CUBE_DIMENSIONS).distinct().withColumn("first", first)
    users = user_years.groupBy(*CUBE_DIMENSIONS).agg(n.alias("n_users"), F.count_if("first").alias("n_first"))
    # The year is the last dimension: it is left out where the level's last bit is set.
    n_users = F.when(F.grouping("year") == 1, F.sum("n_first")).otherwise(F.sum("n_users"))
    cube = sums.unionByName(users, allowMissingColumns=True).cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().alias("_level"), F.sum("n").alias("n_ratings"), F.sum("n_rated").alias("n_rated"),
        F.sum("total").alias("total"), n_users.alias("n_users"),
    )
    both = cube.withColumn("combination", _combination(F.col("_level"))).join(_films_per_combination(rows), "combination")
    held = [F.when(F.col("_level").bitwiseAND(8 >> i) == 0, name) for i, name in enumerate(CUBE_DIMENSIONS)]
    return both.select(
        F.concat_ws(",", *held).alias("level"), *CUBE_DIMENSIONS, "n_ratings", "n_users", "n_films",
        F.when(F.col("n_rated") > 0, F.col("total") / F.col("n_rated")).alias("mean_rating"),
    )


AUDIENCE_SQL_TEMPLATE = """
SELECT u.gender, u.age, count(*) AS n_ratings
FROM {ratings} r
JOIN (SELECT DISTINCT user_id, gender, age FROM {users}) u ON r.user_id = u.user_id
WHERE r.movie_id = {movie_id}
GROUP BY u.gender, u.age
"""


def sql_over_temp_views(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Name tables for this session and query them in SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def sql_over_global_views(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Name tables for every session of the application (``global_temp``)."""
    for name, df in tables.items():
        df.createOrReplaceGlobalTempView(name)
    return spark.sql(sql)


def audience_via_views(
    spark: SparkSession, ratings: DataFrame, viewers: DataFrame,
    movie_id: int = DEFAULT_FILM, scope: str = "session",
) -> DataFrame:
    """The audience query in SQL, over session-scoped or global views."""
    tables = {"audience_ratings": ratings, "audience_users": viewers}
    if scope == "session":
        sql = AUDIENCE_SQL_TEMPLATE.format(
            ratings="audience_ratings", users="audience_users", movie_id=int(movie_id)
        )
        return sql_over_temp_views(spark, tables, sql)
    if scope == "global":
        sql = AUDIENCE_SQL_TEMPLATE.format(
            ratings="global_temp.audience_ratings", users="global_temp.audience_users",
            movie_id=int(movie_id),
        )
        return sql_over_global_views(spark, tables, sql)
    raise ValueError("scope must be 'session' or 'global'")


def audience_typed_records(ratings: DataFrame, viewers: DataFrame, movie_id: int = DEFAULT_FILM) -> DataFrame:
    """Bind both tables to their record types, then count the film's audience.

    Binding fails on a missing column; casts run in ANSI mode, so a value
    that cannot convert fails the job.
    """
    typed_ratings = conform_schema(ratings, RATING_RECORD)
    typed_users = conform_schema(viewers, USER_RECORD)
    return audience_by_gender_age(typed_ratings, typed_users, movie_id)


# ---------------------------------------------------------------- jobs


def audience_by_gender_age_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience_by_gender_age(wh.ratings(spark, base_dir), wh.viewers(spark, base_dir))


def audience_by_gender_age_all_films_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience_by_gender_age_all_films(wh.ratings(spark, base_dir), wh.viewers(spark, base_dir))


def audience_cube_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience_cube(wh.ratings(spark, base_dir), wh.viewers(spark, base_dir))


def audience_report_typed_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience_typed_records(
        wh.read_table(spark, base_dir, "movie_ratings"), wh.read_table(spark, base_dir, "viewers")
    )


# ------------------------------------------------ check SQL (DuckDB)

AUDIENCE_BY_GENDER_AGE_SQL = """
SELECT u.gender, u.age, count(*) AS n_ratings
FROM movie_ratings r JOIN (SELECT DISTINCT user_id, gender, age FROM viewers) u USING (user_id)
WHERE r.movie_id = 10
GROUP BY u.gender, u.age
"""

AUDIENCE_BY_GENDER_AGE_ALL_FILMS_SQL = """
SELECT r.movie_id, u.gender, u.age, count(*) AS n_ratings
FROM movie_ratings r JOIN (SELECT DISTINCT user_id, gender, age FROM viewers) u USING (user_id)
GROUP BY r.movie_id, u.gender, u.age
"""

AUDIENCE_CUBE_SQL = f"""
WITH r AS (SELECT gender, age, occupation_id, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year, user_id, movie_id, rating
           FROM movie_ratings JOIN ({VIEWERS_CLEAN_SQL}) USING (user_id) WHERE ts IS NOT NULL)
SELECT concat_ws(',', CASE WHEN grouping(gender) = 0 THEN 'gender' END, CASE WHEN grouping(age) = 0 THEN 'age' END,
                 CASE WHEN grouping(occupation_id) = 0 THEN 'occupation_id' END, CASE WHEN grouping(year) = 0 THEN 'year' END) AS level,
       gender, age, occupation_id, year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_films, avg(rating) AS mean_rating
FROM r GROUP BY CUBE (gender, age, occupation_id, year) HAVING count(*) > 0
"""
