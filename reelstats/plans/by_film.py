"""The ratings table stored in film order, so that a question about one film reads a small part of it.

Rows get their place in the order of films and are cut into blocks of equal
size. A film with very many ratings fills several blocks in a row. A small
index keeps the least and greatest film of each block; readers open only the
blocks that can hold their film, and the Parquet statistics of a block, sorted
by film as well, let them skip most of the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.ordering import with_global_position
from reelstats.session import job_folder
from reelstats.sources import warehouse as wh

BLOCKS = 32
_STORED = "user_id long, movie_id long, rating double, ts long, block int"


def store_by_film(spark: SparkSession, ratings: DataFrame, root: str, blocks: int = BLOCKS) -> None:
    """Writes ``ratings`` under ``root`` in ``blocks`` blocks of equal size that follow the films."""
    placed = with_global_position(ratings.select(*wh.RATINGS_COLUMNS), [F.col("movie_id"), F.col("user_id")])
    n_rows = ratings.count()
    block = F.ceil(F.col("pos") * blocks / F.lit(max(n_rows, 1))).cast("int")
    # Each task holds a run of the order, so it writes to one block or to a few neighbours.
    stored = placed.select(*wh.RATINGS_COLUMNS, block.alias("block")).sortWithinPartitions("block", "movie_id")
    stored.write.partitionBy("block").parquet(os.path.join(root, "ratings"))
    ranges = stored_by_film(spark, root).groupBy("block").agg(F.min("movie_id").alias("first_film"), F.max("movie_id").alias("last_film"))
    ranges.write.parquet(os.path.join(root, "index"))


def stored_by_film(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the stored table with their block."""
    return spark.read.schema(_STORED).parquet(os.path.join(root, "ratings"))


def ratings_of_film(spark: SparkSession, root: str, movie_id: int) -> DataFrame:
    """One film's rows of the stored table; other blocks aren't opened."""
    index = spark.read.parquet(os.path.join(root, "index"))
    held = index.where(F.lit(movie_id).between(F.col("first_film"), F.col("last_film"))).select("block")
    blocks = [row["block"] for row in held.collect()]  # at most one row a block
    return stored_by_film(spark, root).where(F.col("block").isin(blocks) & (F.col("movie_id") == movie_id))


def ratings_table_by_film_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_folder(spark, "ratings_table_by_film")
    store_by_film(spark, wh.ratings(spark, base_dir), root)
    return stored_by_film(spark, root)
