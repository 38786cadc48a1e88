"""Structured Streaming jobs over landing folders of ratings and raw lines.

Every job reads new files with a fixed schema, keeps its progress in a
checkpoint folder under ``root`` and writes through exactly-once sinks, so
stopping and restarting it at any point yields the same final tables. The
helpers run a stream with ``availableNow`` (consume what has landed, then
stop); a long-running deployment passes a processing-time trigger instead.

Small state (one row per film) lives in Spark's state store. State that grows
with the ratings (rows, users and films seen) lives in the written tables, which
each batch joins like any other table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.time import utc_day
from reelstats.operators.relational import top_k_per_group
from reelstats.session import ensure_checkpoint_dir
from reelstats.sources import drops
from reelstats.streaming.sinks import AppendTable, FirstSeenTable, TotalsTable, UpsertTable

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])
LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
WHOLE_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def _landing(spark: SparkSession, schema: T.StructType, files_per_batch: int | None):
    """A reader of landed files; a batch takes all that have landed unless ``files_per_batch`` bounds it."""
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader


def rating_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Rating events landing as Parquet files under ``source``."""
    return _landing(spark, RATINGS_SCHEMA, files_per_batch).parquet(source)


def line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw drop lines ``(source_file, line_no, line)`` landing under ``source``."""
    return _landing(spark, LINES_SCHEMA, files_per_batch).parquet(source)


def _run(df: DataFrame, root: str, name: str, sink, mode: str = "update", trigger: dict | None = None):
    writer = (df.writeStream.outputMode(mode)
              .option("checkpointLocation", os.path.join(root, "_checkpoints", name)))
    query = writer.foreachBatch(sink).trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    return query


def ingest_line_stream(spark: SparkSession, source: str, root: str, trigger: dict | None = None) -> DataFrame:
    """Continuous ingest: valid lines to the ratings table, the rest to quarantine."""
    valid = AppendTable(os.path.join(root, "ratings"))
    rejected = AppendTable(os.path.join(root, "quarantine"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = drops.classify_rating_lines(batch)
        valid(classified.where(F.col("reason").isNull()).select(
            "source_file", "line_no", "user_id", "movie_id", "rating", "ts"), batch_id)
        rejected(classified.where(F.col("reason").isNotNull()).select(
            "source_file", "line_no", "line", "reason"), batch_id)

    _run(line_stream(spark, source), root, "ingest", sink, mode="append", trigger=trigger)
    return valid.read(spark)


def running_film_stats(spark: SparkSession, source: str, root: str, trigger: dict | None = None) -> DataFrame:
    """Per-film counts, mean and last ts kept current as ratings stream in."""
    stats = rating_stream(spark, source).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"),
        F.max("ts").alias("last_ts"),
    )
    table = UpsertTable(os.path.join(root, "film_stats"), ["movie_id"])
    _run(stats, root, "film_stats", table, trigger=trigger)
    return table.read(spark)


def _days(spark: SparkSession, source: str) -> DataFrame:
    return rating_stream(spark, source).where(F.col("ts").isNotNull()).withColumn("day", utc_day(F.col("ts")))


def daily_rating_counts(spark: SparkSession, source: str, root: str, trigger: dict | None = None) -> DataFrame:
    """Rows, distinct users and distinct films per UTC day; late rows count in their day.

    The (day, user) and (day, film) pairs seen so far are tables. Each batch
    adds its new pairs to them and their numbers to the days.
    """
    days = TotalsTable(os.path.join(root, "daily_counts"), ["day"])
    pairs = {
        "n_users": ("user_id", FirstSeenTable(os.path.join(root, "daily_users"))),
        "n_films": ("movie_id", FirstSeenTable(os.path.join(root, "daily_films"))),
    }

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
        for name, (key, seen) in pairs.items():
            seen(batch.select("day", key), batch_id)
            new = seen.added(batch.sparkSession, batch_id).groupBy("day").agg(F.count(F.lit(1)).alias(name))
            counts = counts.join(new, "day", "left")
        days(counts.na.fill(0), batch_id)

    _run(_days(spark, source), root, "daily_counts", sink, mode="append", trigger=trigger)
    return days.read(spark).select("day", "n_rows", "n_users", "n_films")


def daily_counts_with_watermark(
    spark: SparkSession, source: str, root: str, lateness: str = "7 days", trigger: dict | None = None
) -> DataFrame:
    """Daily counts that close a day once the watermark passes it.

    Rows arriving after their day closed (event time older than the newest
    event seen minus ``lateness``) are dropped; the stream's progress
    reports how many (``numRowsDroppedByWatermark``).
    """
    events = _days(spark, source).withColumn("event_time", F.timestamp_seconds("ts"))
    closed = (events.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.to_date(F.col("w.start")).alias("day"), "n_rows"))
    table = AppendTable(os.path.join(root, "closed_days"))
    _run(closed, root, "closed_days", table, mode="append", trigger=trigger)
    return table.read(spark)


def daily_top_films(spark: SparkSession, source: str, root: str, k: int = 10,
                    trigger: dict | None = None) -> DataFrame:
    """The k most-rated films of each UTC day from counts maintained by the stream."""
    table = TotalsTable(os.path.join(root, "day_film_counts"), ["day", "movie_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        table(batch.groupBy("day", "movie_id").agg(F.count(F.lit(1)).alias("n_ratings")), batch_id)

    _run(_days(spark, source), root, "day_film_counts", sink, mode="append", trigger=trigger)
    order = [F.col("n_ratings").desc(), F.col("movie_id").asc()]
    return top_k_per_group(table.read(spark), ["day"], order, k).select("day", "rank", "movie_id", "n_ratings")


def _counters(df: DataFrame) -> DataFrame:
    r = F.col("rating")
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(r.isNull()).alias("n_null_rating"),
        F.count_if(r.isNotNull() & ~r.isin(WHOLE_STARS)).alias("n_bad_rating"),
        F.count_if(F.col("ts").isNull()).alias("n_null_ts"),
    )


def rating_quality_monitor(spark: SparkSession, source: str, root: str,
                           trigger: dict | None = None) -> DataFrame:
    """Running quality counters, plus an alert row for every batch with damaged rows."""
    totals = UpsertTable(os.path.join(root, "quality_totals"), ["scope"])
    alerts = AppendTable(os.path.join(root, "quality_alerts"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = _counters(batch).withColumn("scope", F.lit("all")).checkpoint(eager=True)
        previous = totals.current(batch.sparkSession)
        running = counts if previous is None else previous.unionByName(counts).groupBy("scope").agg(
            *[F.sum(c).alias(c) for c in ("n_rows", "n_null_rating", "n_bad_rating", "n_null_ts")]
        )
        alerts(counts.where((F.col("n_null_rating") + F.col("n_bad_rating") + F.col("n_null_ts")) > 0)
               .withColumn("batch_id", F.lit(batch_id)), batch_id)
        totals(running, batch_id)

    ensure_checkpoint_dir(spark)
    _run(rating_stream(spark, source), root, "quality", sink, mode="append", trigger=trigger)
    return totals.read(spark).select(
        "n_rows", "n_null_rating", "n_bad_rating", "n_null_ts",
        F.try_divide((F.col("n_rows") - F.col("n_null_rating")).cast("double"), F.col("n_rows"))
        .alias("completeness_rating"),
    )


def dedup_rating_stream(spark: SparkSession, source: str, root: str, trigger: dict | None = None) -> DataFrame:
    """Each distinct rating row delivered once, however far apart its copies arrive.

    A copy may arrive at any later time, so each batch is compared with all
    rows delivered before.
    """
    table = FirstSeenTable(os.path.join(root, "distinct_ratings"))
    _run(rating_stream(spark, source), root, "dedup", table, mode="append", trigger=trigger)
    return table.read(spark)
