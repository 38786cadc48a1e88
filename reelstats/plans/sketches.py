"""Approximate statistics that stay cheap on the whole table.

* Medians and quantiles use Spark's ``percentile_approx`` (a mergeable
  Greenwald-Khanna summary) with relative rank error 1/10000.
* Distinct raters per film use a Theta sketch with 4096 nominal entries:
  exact while a film has fewer distinct users than that, and about 1.6%
  relative standard error beyond.
* Heavy hitters are counted exactly with a partial aggregate per film;
  the share threshold compares against the row count from a scalar subquery.

All of these aggregate on the map side first, so one film holding a large
share of the rows costs a single partial state per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources import warehouse as wh

QUANTILE_ACCURACY = 10_000
THETA_LG_NOMINAL_ENTRIES = 12
PRODUCT_VIEW_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
HEAVY_HITTER_SHARE = 0.01


def approx_median_rating_per_film(ratings: DataFrame) -> DataFrame:
    """Approximate median of the non-NULL ratings of every film."""
    return ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.percentile_approx("rating", 0.5, QUANTILE_ACCURACY).alias("median_rating"),
        F.count(F.lit(1)).alias("n_rated"),
    )


def approx_distinct_raters_per_film(ratings: DataFrame) -> DataFrame:
    """Row count and estimated distinct raters of every film."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", THETA_LG_NOMINAL_ENTRIES)).alias("n_users_est"),
    )


def approx_quantiles(df: DataFrame, col: str, qs: list[float] = PRODUCT_VIEW_QUANTILES) -> DataFrame:
    """Approximate quantiles of a numeric column, one row per q."""
    summary = df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(col, qs, QUANTILE_ACCURACY).alias("_v"), F.count(F.lit(1)).alias("n_values")
    )
    return summary.select(
        F.posexplode("_v").alias("_i", "value"), "n_values"
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "value", "n_values")


def heavy_hitter_films(ratings: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Films holding at least ``share`` of all rating rows, with their counts."""
    total = ratings.agg(F.count(F.lit(1)))
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_est"))
    n = total.scalar()
    return counts.where(F.col("n_est") >= F.lit(share) * n).select(
        "movie_id", "n_est", (F.col("n_est") / n).alias("share_est")
    )


def approx_median_rating_per_film_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_median_rating_per_film(wh.ratings(spark, base_dir))


def approx_distinct_raters_per_film_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_raters_per_film(wh.ratings(spark, base_dir))


def approx_num_views_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_quantiles(wh.products(spark, base_dir), "num_views")


def approx_heavy_hitter_films_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return heavy_hitter_films(wh.ratings(spark, base_dir))
