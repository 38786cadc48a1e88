"""Re-runs, restarts and incremental merges: nothing lost, nothing doubled."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from pyspark.sql import functions as F

from reelstats.plans import merge
from reelstats.sources import drops
from reelstats.sources import warehouse as wh
from reelstats.streaming import jobs

LINES = "source_file string, line_no long, line string"
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_film_stats_merge_equals_recompute_and_is_idempotent(spark, small_dir, tmp_path):
    root = str(tmp_path / "stats")
    ratings, lines = wh.ratings(spark, small_dir), wh.rating_lines(spark, small_dir)
    merge.store_history_stats(spark, root, ratings)
    once = merge.merge_drops_into_stats(spark, root, lines)
    twice = merge.merge_drops_into_stats(spark, root, lines)
    full = merge.with_mean(merge.film_stats(
        ratings.unionByName(drops.valid_rating_rows(lines).select("user_id", "movie_id", "rating", "ts"))))
    assert _sorted(once) == _sorted(full) == _sorted(twice)


def test_daily_batch_rerun_replaces(spark, small_dir, tmp_path):
    lake = str(tmp_path / "daily")
    a = _sorted(merge.run_daily_batch(spark, small_dir, lake, run_date="2004-12-01"))
    again = merge.run_daily_batch(spark, small_dir, lake, run_date="2004-12-01")
    assert a == _sorted(again)
    assert again.groupBy("section").count().where("count > 10").count() == 0
    assert {r.section for r in again.select("section").distinct().collect()} == {
        "top_rated", "most_watched", "top_rated_M", "top_rated_F", "most_watched_18", "most_watched_25"}


def test_upserts_leave_one_row_per_key(spark, mid_dir):
    users = merge.upsert_viewers(wh.viewers(spark, mid_dir), wh.viewer_lines(spark, mid_dir))
    assert users.count() == users.select("user_id").distinct().count()
    films = merge.upsert_films(wh.films(spark, mid_dir), wh.film_lines(spark, mid_dir))
    assert films.count() == films.select("movie_id").distinct().count()


def _stage(spark, df, landing, chunks):
    numbered = df.withColumn("_r", F.monotonically_increasing_id())
    cuts = numbered.agg(F.percentile_approx("_r", [i / chunks for i in range(1, chunks)])).first()[0]
    edges = [None, *cuts, None]
    for i in range(chunks):
        part = numbered
        if edges[i] is not None:
            part = part.where(F.col("_r") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("_r") <= edges[i + 1])
        part.drop("_r").coalesce(1).write.parquet(os.path.join(landing, f"chunk={i:04d}"))


def test_streams_resume_after_stop(spark, small_dir, tmp_path):
    ratings = wh.ratings(spark, small_dir)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    _stage(spark, ratings.limit(0).unionByName(ratings), landing, 4)
    source = os.path.join(landing, "*")
    # Stop after one micro-batch, then resume until everything has landed.
    jobs.running_film_stats(spark, source, root, trigger={"once": True})
    stats = jobs.running_film_stats(spark, source, root)
    want = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"), F.max("ts").alias("last_ts"))
    assert _sorted(stats) == _sorted(want)
    jobs.dedup_rating_stream(spark, source, root, trigger={"once": True})
    distinct = jobs.dedup_rating_stream(spark, source, root)
    assert _sorted(distinct) == _sorted(ratings.distinct())
    monitor = jobs.rating_quality_monitor(spark, source, root).first()
    assert monitor.n_rows == ratings.count()


# Ratings made up for this test; the second file repeats rows of the first and adds late ones.
STREAM_FILES = [
    [(1, 7, 4.0, 10), (1, 7, 4.0, 10), (2, 7, None, 20), (2, 8, 3.0, 86400)],
    [(1, 7, 4.0, 10), (2, 7, None, 20), (3, 7, 5.0, 30), (2, 9, 1.0, None), (2, 9, 1.0, None)],
]
STREAM_CASES = [
    (jobs.daily_rating_counts, [(dt.date(1970, 1, 1), 6, 3, 1), (dt.date(1970, 1, 2), 1, 1, 1)]),
    (jobs.dedup_rating_stream, sorted({row for rows in STREAM_FILES for row in rows}, key=repr)),
    (jobs.daily_top_films, [(dt.date(1970, 1, 1), 1, 7, 6), (dt.date(1970, 1, 2), 1, 8, 1)]),
]


@pytest.mark.parametrize("job,want", STREAM_CASES)
def test_streams_keep_seen_rows_in_tables(spark, tmp_path, job, want):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    for i, rows in enumerate(STREAM_FILES):
        spark.createDataFrame(rows, jobs.RATINGS_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"chunk={i}"))
        found = job(spark, os.path.join(landing, "*"), root)
    assert _sorted(found) == want
    assert not list((tmp_path / "state" / "_checkpoints").glob("*/state"))  # no state store that holds every row in executors


def test_stream_ingest_matches_batch(spark, small_dir, tmp_path):
    lines = wh.rating_lines(spark, small_dir)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    _stage(spark, lines, landing, 3)
    jobs.ingest_line_stream(spark, os.path.join(landing, "*"), root, trigger={"once": True})
    got = jobs.ingest_line_stream(spark, os.path.join(landing, "*"), root)
    assert _sorted(got) == _sorted(drops.valid_rating_rows(lines))
