"""The quality suites of the warehouse tables, a referential check and a
column profile of the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.relational import spread
from reelstats.quality import checks as C
from reelstats.sources import warehouse as wh

WHOLE_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]
AGE_CODES = [1, 18, 25, 35, 45, 50, 56]
OCCUPATION_CODES = list(range(0, 21))

# The product suite's declared constraints and thresholds.
PRODUCT_SIZE = 5
PRODUCT_PRIORITIES = ["high", "low"]
PRODUCT_URL_SHARE = 0.5
PRODUCT_MEDIAN_MAX = 10


def product_constraints() -> list[C.Constraint]:
    return [
        C.size(lambda m: m == float(PRODUCT_SIZE), f"== {PRODUCT_SIZE}"),
        C.completeness("id"),
        C.uniqueness("id"),
        C.completeness("product_name"),
        C.containment("priority", PRODUCT_PRIORITIES),
        C.non_negative("num_views"),
        C.url_share("description", lambda m: m >= PRODUCT_URL_SHARE, f">= {PRODUCT_URL_SHARE}"),
        C.approx_median("num_views", lambda m: m <= PRODUCT_MEDIAN_MAX, f"<= {PRODUCT_MEDIAN_MAX}"),
    ]


def products_quality_suite(products: DataFrame) -> DataFrame:
    return C.run_checks(products, product_constraints())


def products_quality_failures(products: DataFrame) -> DataFrame:
    return C.failed_constraints(products_quality_suite(products))


def ratings_quality_suite(ratings: DataFrame) -> DataFrame:
    return C.run_checks(ratings, [
        C.size(lambda m: m > 0, "> 0"),
        C.completeness("user_id"),
        C.completeness("movie_id"),
        C.completeness("rating"),
        C.completeness("ts"),
        C.containment("rating", WHOLE_STARS),
        C.non_negative("ts"),
    ])


def viewers_quality_suite(viewers: DataFrame) -> DataFrame:
    return C.run_checks(viewers, [
        C.completeness("user_id"),
        C.completeness("zip_code"),
        C.uniqueness("user_id"),
        C.containment("gender", ["M", "F"]),
        C.containment("age", AGE_CODES),
        C.containment("occupation_id", OCCUPATION_CODES),
    ])


def films_quality_suite(films: DataFrame) -> DataFrame:
    return C.run_checks(films, [
        C.completeness("movie_id"),
        C.completeness("title"),
        C.completeness("genres"),
        C.uniqueness("movie_id"),
    ])


def stock_quality_suite(stock: DataFrame) -> DataFrame:
    return C.run_checks(stock, [
        C.uniqueness("id"),
        C.completeness("name"),
        C.completeness("quantity"),
        C.non_negative("quantity"),
    ])


def referential_integrity(ratings: DataFrame, viewers: DataFrame, films: DataFrame) -> DataFrame:
    """Share of rating rows whose user and film exist, judged as constraints."""
    n_rows = max(ratings.count(), viewers.count())
    users = spread(viewers.select("user_id"), n_rows, "user_id").distinct().withColumn("_u", F.lit(1))
    movies = films.select("movie_id").distinct().withColumn("_m", F.lit(1))
    # Only one row a film meets the film list.
    per_film = spread(ratings.select("user_id", "movie_id"), n_rows, "user_id").join(users, "user_id", "left").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_u").isNull()).alias("miss_u")
    )
    sums = {"n": F.col("n"), "miss_u": F.col("miss_u"), "miss_m": F.when(F.col("_m").isNull(), F.col("n"))}
    totals = per_film.join(movies, "movie_id", "left").agg(
        *[F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name) for name, value in sums.items()]
    )

    def row(col: str, missing: str):
        metric = F.try_divide((F.col("n") - F.col(missing)).cast("double"), F.col("n"))
        return F.struct(
            F.lit("references").alias("constraint"), F.lit(col).alias("column_name"),
            metric.alias("metric"), F.col(missing).alias("n_missing"),
            F.when(F.coalesce(metric == 1.0, F.lit(False)), F.lit("Success"))
            .otherwise(F.lit("Failure")).alias("status"),
        )

    return totals.select(F.inline(F.array(row("user_id", "miss_u"), row("movie_id", "miss_m"))))


PROFILE_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def column_profile(df: DataFrame, columns: list[str] = PROFILE_COLUMNS) -> DataFrame:
    """Completeness, distinct values and range of every column; one row each for an empty table too."""
    stats = spread(df.select(*columns), df.count(), *columns).agg(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(c).isNull()).alias("n_null"),
            F.count_distinct(c).alias("n_distinct"), F.min(c).cast("double").alias("min_value"),
            F.max(c).cast("double").alias("max_value"), F.avg(c).alias("mean_value"),
        ) for c in columns
    ]).alias("_columns")).select(F.inline("_columns"))
    return stats.select(
        "column_name", "n_rows", "n_null",
        F.try_divide((F.col("n_rows") - F.col("n_null")).cast("double"), F.col("n_rows")).alias("completeness"),
        "n_distinct", "min_value", "max_value", "mean_value",
    )


# ---------------------------------------------------------------- jobs


def products_quality_suite_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return products_quality_suite(wh.products(spark, base_dir))


def products_quality_failures_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return products_quality_failures(wh.products(spark, base_dir))


def ratings_quality_suite_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings_quality_suite(wh.ratings(spark, base_dir))


def viewers_quality_suite_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return viewers_quality_suite(wh.viewers(spark, base_dir))


def films_quality_suite_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return films_quality_suite(wh.films(spark, base_dir))


def stock_quality_suite_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock_quality_suite(wh.warehouse_stock(spark, base_dir))


def referential_integrity_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return referential_integrity(wh.ratings(spark, base_dir), wh.viewers(spark, base_dir),
                                 wh.films(spark, base_dir))


def ratings_column_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_profile(wh.ratings(spark, base_dir))


# ------------------------------------------------ check SQL (DuckDB)


def _suite_sql(table: str, metric_rows: list[str]) -> str:
    body = "\nUNION ALL ".join(metric_rows)
    return f"""
WITH m AS (SELECT * FROM ({body}) AS t("constraint", column_name, metric, ok)),
s AS (SELECT *, coalesce(ok, false) AS good FROM m)
SELECT "constraint", column_name, metric,
       CASE WHEN good THEN 'Success' ELSE 'Failure' END AS status,
       CASE WHEN bool_and(good) OVER () THEN 'Success' ELSE 'Error' END AS suite_status
FROM s
"""


def _completeness(t: str, c: str) -> str:
    return (f"SELECT 'completeness' AS \"constraint\", '{c}' AS column_name, "
            f"count({c}) / nullif(count(*), 0)::DOUBLE AS metric, "
            f"count({c}) / nullif(count(*), 0)::DOUBLE = 1 AS ok FROM {t}")


def _uniqueness(t: str, c: str) -> str:
    return (f"SELECT 'uniqueness', '{c}', x, x = 1 FROM (SELECT sum(CASE WHEN n = 1 THEN 1 ELSE 0 END)"
            f" / nullif(sum(n), 0)::DOUBLE AS x FROM (SELECT {c}, count(*) AS n FROM {t} "
            f"WHERE {c} IS NOT NULL GROUP BY {c}))")


def _containment(t: str, c: str, allowed: str) -> str:
    return (f"SELECT 'containment', '{c}', x, x = 1 FROM (SELECT count(*) FILTER (WHERE {c} IS NULL "
            f"OR {c} IN ({allowed})) / nullif(count(*), 0)::DOUBLE AS x FROM {t})")


def _non_negative(t: str, c: str) -> str:
    return (f"SELECT 'non_negative', '{c}', x, x = 1 FROM (SELECT count(*) FILTER (WHERE {c} IS NULL "
            f"OR {c} >= 0) / nullif(count(*), 0)::DOUBLE AS x FROM {t})")


RATINGS_QUALITY_SUITE_SQL = _suite_sql("movie_ratings", [
    "SELECT 'size', CAST(NULL AS VARCHAR), count(*)::DOUBLE, count(*) > 0 FROM movie_ratings",
    _completeness("movie_ratings", "user_id"), _completeness("movie_ratings", "movie_id"),
    _completeness("movie_ratings", "rating"), _completeness("movie_ratings", "ts"),
    _containment("movie_ratings", "rating", "1.0, 2.0, 3.0, 4.0, 5.0"),
    _non_negative("movie_ratings", "ts"),
])

VIEWERS_QUALITY_SUITE_SQL = _suite_sql("viewers", [
    _completeness("viewers", "user_id"), _completeness("viewers", "zip_code"),
    _uniqueness("viewers", "user_id"),
    _containment("viewers", "gender", "'M', 'F'"),
    _containment("viewers", "age", "1, 18, 25, 35, 45, 50, 56"),
    _containment("viewers", "occupation_id", ", ".join(str(i) for i in OCCUPATION_CODES)),
])

FILMS_QUALITY_SUITE_SQL = _suite_sql("films", [
    _completeness("films", "movie_id"), _completeness("films", "title"),
    _completeness("films", "genres"), _uniqueness("films", "movie_id"),
])

STOCK_QUALITY_SUITE_SQL = _suite_sql("warehouse_stock", [
    _uniqueness("warehouse_stock", "id"), _completeness("warehouse_stock", "name"),
    _completeness("warehouse_stock", "quantity"), _non_negative("warehouse_stock", "quantity"),
])

REFERENTIAL_INTEGRITY_CHECK_SQL = """
WITH f AS (SELECT count(*) AS n,
                  count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM viewers)) AS mu,
                  count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM films)) AS mm
           FROM movie_ratings)
SELECT 'references' AS "constraint", 'user_id' AS column_name, (n - mu) / nullif(n, 0)::DOUBLE AS metric,
       mu AS n_missing, CASE WHEN n > 0 AND mu = 0 THEN 'Success' ELSE 'Failure' END AS status FROM f
UNION ALL
SELECT 'references', 'movie_id', (n - mm) / nullif(n, 0)::DOUBLE, mm,
       CASE WHEN n > 0 AND mm = 0 THEN 'Success' ELSE 'Failure' END FROM f
"""

RATINGS_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null,
       count({c}) / nullif(count(*), 0)::DOUBLE AS completeness, count(DISTINCT {c}) AS n_distinct,
       min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value, avg({c})::DOUBLE AS mean_value
FROM movie_ratings"""
    for c in PROFILE_COLUMNS
)
