"""Readers for the warehouse tables (one Parquet dataset per table).

Every reader selects an explicit column list so that Catalyst prunes the
scan to the columns a job needs and pushes its filters into Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RATINGS_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
VIEWERS_COLUMNS = ["user_id", "gender", "age", "occupation_id", "zip_code"]
FEED_COLUMNS = ["batch_no", *RATINGS_COLUMNS]
FILMS_COLUMNS = ["movie_id", "title", "genres"]
LINES_COLUMNS = ["source_file", "line_no", "line"]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_ratings").select(*RATINGS_COLUMNS)


def viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "viewers").select(*VIEWERS_COLUMNS)


def films(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "films").select(*FILMS_COLUMNS)


def occupations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "occupations").select("occupation_id", "occupation")


def age_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "age_bands").select("age", "label", "min_age", "max_age")


def rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rating_lines").select(*LINES_COLUMNS)


def viewer_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "viewer_lines").select(*LINES_COLUMNS)


def film_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "film_lines").select(*LINES_COLUMNS)


def pair_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pair_lines").select("line")


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "products").select(
        "id", "product_name", "description", "priority", "num_views", "note_b64"
    )


def rating_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rating_feed").select(*FEED_COLUMNS)


def warehouse_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "warehouse_stock").select(
        "id", "name", "quantity", "updated_at"
    )
