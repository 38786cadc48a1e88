"""Connected components of the user-film rating graph.

Nodes are users and films (separate id spaces); an edge joins a user to
every film they rated. A component is named by its smallest movie_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.components import connected_components
from reelstats.plans.cleaning import write_table
from reelstats.sources import warehouse as wh


def film_components(ratings: DataFrame) -> DataFrame:
    """Per film: its component (least movie_id) and the component's film and user counts.

    A user links all films they rated to the least of them. So only films have to
    be searched; a user belongs to the component of that film.
    """
    spark = ratings.sparkSession
    users = write_table(spark, ratings.groupBy("user_id").agg(F.min("movie_id").alias("hub")), "film_hubs")
    links = ratings.select("user_id", F.col("movie_id").alias("a")).join(users, "user_id").select("a", F.col("hub").alias("b"))
    groups = connected_components(links).select(F.col("node").alias("movie_id"), "component")
    n_users = users.groupBy(F.col("hub").alias("movie_id")).agg(F.count(F.lit(1)).alias("n"))
    films = ratings.select("movie_id").distinct().join(groups, "movie_id", "left").join(n_users, "movie_id", "left")
    films = write_table(spark, films.select("movie_id", F.coalesce("component", "movie_id").alias("component"), "n"), "film_components")
    sizes = films.groupBy("component").agg(F.count(F.lit(1)).alias("n_films"), F.sum("n").alias("n_users"))
    return films.join(sizes, "component").select("movie_id", "component", "n_films", "n_users")


def rater_film_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return film_components(wh.ratings(spark, base_dir))
