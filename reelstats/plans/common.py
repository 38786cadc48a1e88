"""Shared steps of the analyses: profile de-duplication, ratings with profiles and title lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.relational import greatest_per_key, spread

PROFILE_COLUMNS = ["gender", "age", "occupation_id", "zip_code"]


def profiles(viewers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per user_id with the given profile columns (all by default).

    Repeated profile rows are identical copies, so the needed columns are
    projected first and de-duplicated with a hash aggregate on all of them.
    """
    return viewers.select("user_id", *(PROFILE_COLUMNS if columns is None else columns)).distinct()


def rated_by(ratings: DataFrame, viewers: DataFrame, columns: list[str]) -> DataFrame:
    """The ratings of known users, with the given profile columns.

    Both tables are spread by user alike, so each task joins about a million ratings
    however many there are.
    """
    n_rows = max(ratings.count(), viewers.count())
    people = profiles(spread(viewers.select("user_id", *columns), n_rows, "user_id"), columns)
    return spread(ratings, n_rows, "user_id").join(people, "user_id")


def film_titles(films: DataFrame) -> DataFrame:
    """One (movie_id, title) per film: the greatest title by code point."""
    return films.groupBy("movie_id").agg(F.max("title").alias("title"))


def film_rows(films: DataFrame) -> DataFrame:
    """One (movie_id, title, genres) per film: greatest title, then greatest genres."""
    return greatest_per_key(films, "movie_id", "title", "genres")


def attach_titles(df: DataFrame, films: DataFrame) -> DataFrame:
    """Late title lookup for a small result (a top-k list).

    The film list is first cut to the ids of ``df`` with a semi-join, so only
    those films are aggregated; films without a title keep a NULL title.
    """
    wanted = df.select("movie_id").distinct()
    titles = film_titles(films.join(wanted, "movie_id", "left_semi"))
    return df.join(titles, "movie_id", "left")
