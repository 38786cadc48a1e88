"""Release gate: the warehouse tables go out together, and only if they are sound."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelstats.quality import checks as C
from reelstats.session import job_folder
from reelstats.sources import warehouse as wh
from reelstats.sources.releases import release

LEAST_SHARE = 0.95
RESULT_COLUMNS = [
    "check_name", "level", "constraint", "table_name", "column_name", "metric", "status", "check_status", "gate_status",
]


def warehouse_checks(viewers: DataFrame, films: DataFrame) -> list[C.Check]:
    """What must hold before a release (Error), and what someone should look at (Warning)."""

    def known(col: str, targets: DataFrame) -> C.Constraint:
        return C.references(col, [targets], lambda m: m >= LEAST_SHARE, f">= {LEAST_SHARE}")

    return [
        C.Check("records", "Error", {"movie_ratings": [C.share_present("rating", LEAST_SHARE), C.share_present("ts", LEAST_SHARE)]}),
        C.Check("links", "Error", {"movie_ratings": [known("user_id", viewers), known("movie_id", films)]}),
        C.Check("spread", "Warning", {
            "movie_ratings": [C.quantile("rating", 0.25, lambda m: m >= 3, ">= 3")],
            "products": [C.quantile("num_views", 0.9, lambda m: m <= 50, "<= 50")],
        }),
    ]


def release_if_sound(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Verifies ``tables`` and releases all of them under ``root`` unless a check of level Error fails.

    Returns the verdict, one row per constraint, which is kept either way. After
    a failure the release before stays the newest.
    """
    path = os.path.join(job_folder(spark, "quality_gate"), "verdict")
    C.verify(tables, warehouse_checks(tables["viewers"], tables["films"])).write.parquet(path)
    verdict = spark.read.parquet(path).select(*RESULT_COLUMNS)
    if verdict.first()["gate_status"] != "Error":
        release(spark, root, tables)
    return verdict


def warehouse_quality_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = {
        "movie_ratings": wh.ratings(spark, base_dir), "viewers": wh.viewers(spark, base_dir),
        "films": wh.films(spark, base_dir), "products": wh.products(spark, base_dir),
    }
    return release_if_sound(spark, tables, job_folder(spark, "warehouse_release"))


# ------------------------------------------------ check SQL (DuckDB)

WAREHOUSE_QUALITY_GATE_SQL = """
WITH m AS (
  SELECT 'records' AS check_name, 'Error' AS level, 'completeness' AS "constraint", 'movie_ratings' AS table_name,
         'rating' AS column_name, count(rating) / nullif(count(*), 0) AS metric, 0.95 AS low, NULL AS high FROM movie_ratings
  UNION ALL SELECT 'records', 'Error', 'completeness', 'movie_ratings', 'ts', count(ts) / nullif(count(*), 0), 0.95, NULL FROM movie_ratings
  UNION ALL SELECT 'links', 'Error', 'references', 'movie_ratings', 'user_id',
         count(*) FILTER (user_id IN (SELECT user_id FROM viewers)) / nullif(count(*), 0), 0.95, NULL FROM movie_ratings
  UNION ALL SELECT 'links', 'Error', 'references', 'movie_ratings', 'movie_id',
         count(*) FILTER (movie_id IN (SELECT movie_id FROM films)) / nullif(count(*), 0), 0.95, NULL FROM movie_ratings
  UNION ALL SELECT 'spread', 'Warning', 'quantile', 'movie_ratings', 'rating', quantile_disc(rating, 0.25), 3, NULL FROM movie_ratings
  UNION ALL SELECT 'spread', 'Warning', 'quantile', 'products', 'num_views', quantile_disc(num_views, 0.9), NULL, 50 FROM products),
s AS (SELECT *, coalesce(metric >= coalesce(low, metric) AND metric <= coalesce(high, metric), false) AS ok FROM m),
c AS (SELECT *, bool_and(ok) OVER (PARTITION BY check_name) AS check_ok FROM s)
SELECT check_name, level, "constraint", table_name, column_name, CAST(metric AS DOUBLE) AS metric,
       CASE WHEN ok THEN 'Success' ELSE 'Failure' END AS status, CASE WHEN check_ok THEN 'Success' ELSE level END AS check_status,
       CASE WHEN bool_or(NOT ok AND level = 'Error') OVER () THEN 'Error' WHEN bool_or(NOT ok) OVER () THEN 'Warning' ELSE 'Success' END
         AS gate_status
FROM c
"""
