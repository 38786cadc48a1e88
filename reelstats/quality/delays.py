"""How late ratings arrive, answered from one small summary per batch.

Each batch leaves its greatest time and a KLL sketch of its delays. Sketches
merge, so the delays of all batches up to any point, and any quantile of them,
come from the summaries; no batch is read twice.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.session import job_folder
from reelstats.sources import warehouse as wh

QUANTILES = (0.5, 0.9, 0.95, 0.99)
LATENESS_BOUND_S = 7 * 86400
# Ranks are off by about 0.1 % of the values; up to this many values they are exact.
SKETCH_SIZE = 4096
_SUMMARY = "batch_no long, last_ts long, n_delays long, sketch binary"


def delay_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The stored summaries, one row per batch."""
    return spark.read.schema(_SUMMARY).parquet(os.path.join(root, "summaries"))


def start_delays(spark: SparkSession, root: str) -> None:
    """Begins an empty store of summaries under ``root``."""
    spark.createDataFrame([], _SUMMARY).write.parquet(os.path.join(root, "summaries"))


def add_batches(spark: SparkSession, root: str, feed: DataFrame) -> None:
    """Stores the summaries of the batches in ``feed`` (``batch_no``, ``ts``) that are newer than the stored ones.

    A row's delay is the time by which it lies behind the newest row of all
    earlier batches, 0 if it doesn't. Rows without a time have none, nor have
    those before which no time is known. A batch that is stored already is
    skipped, so a repeated delivery changes nothing.
    """
    last_batch, last_ts = delay_summaries(spark, root).agg(F.max("batch_no"), F.max("last_ts")).first()
    new = feed if last_batch is None else feed.where(F.col("batch_no") > last_batch)
    earlier = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)  # over one row a batch
    newest = new.groupBy("batch_no").agg(F.max("ts").alias("last_ts"))
    seen = F.greatest(F.max("last_ts").over(earlier), F.lit(last_ts).cast("long"))
    delay = F.when(F.col("ts").isNotNull() & F.col("seen").isNotNull(), F.greatest(F.col("seen") - F.col("ts"), F.lit(0)))
    late = new.join(newest.select("batch_no", seen.alias("seen")), "batch_no").select("batch_no", "ts", delay.alias("delay"))
    summaries = late.groupBy("batch_no").agg(
        F.max("ts").alias("last_ts"), F.count("delay").alias("n_delays"), F.kll_sketch_agg_bigint("delay", SKETCH_SIZE).alias("sketch")
    )
    # One file, so that a run cut short adds all of its batches or none.
    summaries.repartition(1).write.mode("append").parquet(os.path.join(root, "summaries"))


def delay_quantiles(summaries: DataFrame, quantiles: Sequence[float] = QUANTILES, bound: int = LATENESS_BOUND_S) -> DataFrame:
    """After each batch: quantiles of all delays so far, and whether they keep to the ``bound`` in seconds."""
    so_far = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    merged = summaries.where("n_delays > 0").select("batch_no", "n_delays", "sketch").select(
        "batch_no", F.sum("n_delays").over(so_far).alias("n_values"), F.kll_merge_agg_bigint("sketch").over(so_far).alias("sketch")
    )
    # Batches without delays repeat the state before them.
    states = summaries.select("batch_no").join(merged, "batch_no", "left").select(
        "batch_no", *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("n_values", "sketch"))
    ).where("n_values > 0")
    answers = [F.struct(F.lit(q).alias("q"), "n_values", F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias("delay")) for q in quantiles]
    answered = states.select("batch_no", F.inline(F.array(*answers)))
    return answered.withColumn("status", F.when(F.col("delay") <= bound, "Success").otherwise("Failure"))


def rating_delay_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_folder(spark, "rating_delay_check")
    start_delays(spark, root)
    add_batches(spark, root, wh.rating_feed(spark, base_dir).select("batch_no", "ts"))
    return delay_quantiles(delay_summaries(spark, root))
