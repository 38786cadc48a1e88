"""The project's ranking report as one table of sections.

All segment rankings come from a single pass: the ratings join the profiles
once (left join, so ratings by unknown users still count where they should),
one aggregate per film computes every section's metric with conditional
aggregates, the metrics are unpivoted to (section, film, metric) rows, and a
per-section top-k picks the winners. Titles are attached after the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.relational import top_k, top_k_per_group
from reelstats.plans.common import attach_titles

SECTION_COLUMNS = ["section", "rank", "movie_id", "user_id", "ts", "title", "metric"]


def newest_first():
    """Newest ts first, then higher rating (NULLs last), then ids ascending."""
    return [
        F.col("ts").desc_nulls_last(),
        F.col("rating").desc_nulls_last(),
        F.col("user_id").asc(),
        F.col("movie_id").asc(),
    ]


def ranking_sections(
    ratings: DataFrame,
    users: DataFrame,
    titles: DataFrame,
    genders: tuple[str, ...] = ("M", "F"),
    ages: tuple[int, ...] = (18, 25),
    k: int = 10,
    include_latest: bool = False,
) -> DataFrame:
    """Top-k sections: top_rated, most_watched, top_rated_<gender>, most_watched_<age>.

    ``users`` must hold one row per user_id. Means use non-NULL ratings,
    counts use rows. With ``include_latest`` a ``latest`` section (newest
    rows, metric = rating) is added.
    """
    people = users.select("user_id", "gender", "age")
    joined = ratings.select("user_id", "movie_id", "rating", "ts").join(people, "user_id", "left")
    r = F.col("rating")
    aggs: list[Column] = [
        F.count(F.lit(1)).alias("n_all"), F.count(r).alias("n_rated"), F.sum(r).alias("s_all"),
    ]
    for g in genders:
        is_g = F.col("gender") == F.lit(g)
        aggs += [F.count(F.when(is_g, r)).alias(f"n_{g}"), F.sum(F.when(is_g, r)).alias(f"s_{g}")]
    for a in ages:
        aggs.append(F.count(F.when(F.col("age") == F.lit(a), 1)).alias(f"c_{a}"))
    per_film = joined.groupBy("movie_id").agg(*aggs)

    def entry(name: str, metric: Column, ok: Column) -> Column:
        return F.struct(F.lit(name).alias("section"), metric.cast("double").alias("metric"), ok.alias("ok"))

    entries = [
        entry("top_rated", F.col("s_all") / F.col("n_rated"), F.col("n_rated") > 0),
        entry("most_watched", F.col("n_all"), F.col("n_all") > 0),
    ]
    entries += [
        entry(f"top_rated_{g}", F.col(f"s_{g}") / F.col(f"n_{g}"), F.col(f"n_{g}") > 0) for g in genders
    ]
    entries += [entry(f"most_watched_{a}", F.col(f"c_{a}"), F.col(f"c_{a}") > 0) for a in ages]
    long = per_film.select("movie_id", F.explode(F.array(*entries)).alias("e")).where("e.ok").select(
        "movie_id", "e.section", "e.metric"
    )
    order = [F.col("metric").desc(), F.col("movie_id").asc()]
    best = top_k_per_group(long, ["section"], order, k).select(
        "section", "rank", "movie_id", F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("bigint").alias("ts"), "metric",
    )
    if include_latest:
        newest = top_k(ratings.select("user_id", "movie_id", "rating", "ts"), newest_first(), k).select(
            F.lit("latest").alias("section"), "rank", "movie_id", "user_id", "ts",
            F.col("rating").alias("metric"),
        )
        best = best.unionByName(newest)
    return attach_titles(best, titles).select(*SECTION_COLUMNS)
