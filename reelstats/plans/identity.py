"""Films entered more than once: found by name and year, one typing error apart.

Two names of one length differ in one character if they are equal without it,
and a name with one character too many equals the shorter one without it. So
each name is written down once for every character left out, and equal entries
meet in one group. All members of a group are twins of its first name; no pairs
are formed or compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.operators.components import connected_components
from reelstats.operators.relational import spread
from reelstats.plans.cleaning import films_clean_with_year, write_table
from reelstats.session import job_folder
from reelstats.sources import warehouse as wh
from reelstats.sources.releases import release, released

LEAST_CHARACTERS = 6


def twin_links(names: DataFrame, least: int = LEAST_CHARACTERS) -> DataFrame:
    """Links ``a``, ``b`` between ids of ``names`` (``id``, ``year``, ``folded``) that are one character apart.

    Names are distinct per year. Links connect all twins, but not every two of
    them directly. A name without one character is kept as its digest, as long
    names would else be written hundreds of times.
    """
    size = F.length("folded")

    def without(k: Column) -> Column:
        rest = F.concat(F.substring("folded", F.lit(1), k - 1), F.substring("folded", k + 1, size))
        return F.struct(k.alias("place"), F.md5(rest).alias("rest"))

    left_out = F.transform(F.sequence(F.lit(1), size), without)
    long_enough = names.where(size >= least)
    entries = long_enough.select("id", "year", size.alias("size"), F.inline(left_out))
    replaced = entries.select("id", "year", "size", "place", "rest", F.col("id").alias("hub"))
    # Place 0 gathers names that may have one character more than the name of its own length.
    longer = entries.where(F.col("size") > least).select("id", "year", (F.col("size") - 1).alias("size"), F.lit(0).alias("place"), "rest", F.lit(None).cast("long").alias("hub"))
    shorter = long_enough.select("id", "year", size.alias("size"), F.lit(0).alias("place"), F.md5("folded").alias("rest"), F.col("id").alias("hub"))
    group = Window.partitionBy("year", "size", "place", "rest")
    linked = replaced.union(longer).union(shorter).select(F.col("id").alias("a"), F.min("hub").over(group).alias("b"))
    return linked.where("a <> b").distinct()


def film_identity_map(films: DataFrame) -> DataFrame:
    """Every film id with ``main_id``, the least id of all entries of that film, and ``n_ids``, their number.

    Names are compared in lower case and by letters and digits alone. Films are
    the same if their years are equal, or both unknown, and their names are equal
    or, from six characters on, one character apart; what is the same as a third
    film is the same film too. Names without any letter or digit match nothing.
    """
    folded = F.regexp_replace(F.lower("name"), r"[^\p{L}\p{N}]", "")
    own = films_clean_with_year(films).select("movie_id", "year", folded.alias("folded"))
    spelt = Window.partitionBy("year", "folded")
    known = F.when(F.col("folded") != "", F.min("movie_id").over(spelt)).otherwise(F.col("movie_id"))
    entries = write_table(films.sparkSession, own.withColumn("id", known), "film_names")
    links = twin_links(entries.where("id = movie_id").select("id", "year", "folded"))
    groups = connected_components(links).select(F.col("node").alias("id"), "component")
    mapped = entries.join(groups, "id", "left").select("movie_id", F.coalesce("component", "id").alias("main_id"))
    return mapped.withColumn("n_ids", F.count(F.lit(1)).over(Window.partitionBy("main_id")))


def ratings_on_main_films(ratings: DataFrame, identity: DataFrame) -> DataFrame:
    """Each user's latest rating of each film after all its entries became one.

    ``identity`` maps film ids to their main id, as ``film_identity_map`` does;
    other ids stay. Of a user's rows for one film the newest counts, then the
    better rating, then the smaller former id (``from_movie_id``). ``n_moved``
    counts the user's rows whose id changed.
    """
    others = identity.where("movie_id <> main_id").select("movie_id", "main_id")
    moved = ratings.join(others, "movie_id", "left").withColumn("main_id", F.coalesce("main_id", "movie_id"))
    moved = spread(moved, ratings.count(), "user_id")
    newest = F.max(F.struct("ts", "rating", (-F.col("movie_id")).alias("id"))).alias("r")
    best = moved.groupBy("user_id", "main_id").agg(newest, F.count_if(F.col("movie_id") != F.col("main_id")).alias("n_moved"))
    return best.select(
        "user_id", F.col("main_id").alias("movie_id"), "r.rating", "r.ts", (-F.col("r.id")).alias("from_movie_id"), "n_moved"
    )


def merge_film_entries(spark: SparkSession, ratings: DataFrame, films: DataFrame, root: str) -> DataFrame:
    """Releases ``movie_ratings`` on main films and ``films`` without the other entries together; returns the former."""
    identity = write_table(spark, film_identity_map(films), "film_identity")
    main = films.join(identity.where("movie_id = main_id"), "movie_id", "left_semi")
    release(spark, root, {"movie_ratings": ratings_on_main_films(ratings, identity), "films": main})
    return released(spark, root, "movie_ratings")


def ratings_on_main_films_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_folder(spark, "ratings_on_main_films")
    return merge_film_entries(spark, wh.ratings(spark, base_dir), wh.films(spark, base_dir), root)


def film_identity_map_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return film_identity_map(wh.films(spark, base_dir))
