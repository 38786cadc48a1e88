"""Session helpers: where jobs keep lineage cuts and written tables.

Jobs that write intermediate or final tables put them under the shared
folder named by ``spark.checkpoint.dir``. On a cluster that setting must
point at storage every executor can reach (HDFS, S3, ...); it is read from
the session and never overridden. Only a local-mode session without the
setting gets a private folder of its own, so tests and laptops work.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    value = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not value:
        try:
            value = spark.conf.get(_CHECKPOINT_KEY, None)
        except Exception:
            value = None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only in local mode."""
    value = _configured_dir(spark)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    value = tempfile.mkdtemp(prefix="reelstats-ckpt-")
    spark.sparkContext.setCheckpointDir(value)
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has somewhere to write."""
    value = _configured_dir(spark)
    root = checkpoint_root(spark)
    if value is None or not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), "jobs", job, uuid.uuid4().hex)


def lake_folder(spark: SparkSession, name: str) -> str:
    """A stable folder for a table kept between runs (state, merged tables)."""
    return os.path.join(checkpoint_root(spark), "lake", name)
