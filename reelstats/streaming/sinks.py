"""Exactly-once table sinks for ``foreachBatch``.

Structured Streaming replays a micro-batch with the same batch id after a
failure. These sinks make every write idempotent per batch id: a batch's
output goes to a folder named after the batch, and a batch is recorded in
the sink's commit log only after its write succeeds. A replayed batch that
was already committed is skipped; one that was not is rewritten in place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class _CommitLog:
    def __init__(self, root: str):
        self.path = os.path.join(root, "_commits")

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        log = _read_or_none(spark, self.path)
        return log is not None and not log.where(F.col("batch_id") == batch_id).isEmpty()

    def latest(self, spark: SparkSession) -> int | None:
        log = _read_or_none(spark, self.path)
        return None if log is None else log.agg(F.max("batch_id")).first()[0]

    def record(self, spark: SparkSession, batch_id: int) -> None:
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(self.path)


class AppendTable:
    """Appends each micro-batch as its own folder; replays overwrite that folder."""

    def __init__(self, root: str):
        self.root = root
        self.log = _CommitLog(root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.log.committed(spark, batch_id):
            return
        batch.write.mode("overwrite").parquet(os.path.join(self.root, "data", f"batch={batch_id}"))
        self.log.record(spark, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        path = os.path.join(self.root, "data")
        return spark.read.option("basePath", path).parquet(path).drop("batch")


class FirstSeenTable(AppendTable):
    """Appends the rows of each micro-batch that no earlier batch held, each once.

    The table itself is the memory of all rows seen, so it is read in every
    batch, and nothing has to be kept in executors between batches. NULLs are equal.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = _read_or_none(batch.sparkSession, os.path.join(self.root, "data"))
        earlier = None if rows is None else rows.where(F.col("batch") < batch_id).select(*batch.columns)
        super().__call__(batch.distinct() if earlier is None else batch.subtract(earlier), batch_id)

    def added(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that came with this batch."""
        return spark.read.parquet(os.path.join(self.root, "data", f"batch={batch_id}"))


class UpsertTable:
    """Keeps one row per key: each micro-batch replaces the rows of its keys.

    Every batch writes a complete new version (previous version minus the
    batch's keys, plus the batch), so readers always see a consistent table.
    """

    def __init__(self, root: str, keys: list[str]):
        self.root = root
        self.keys = keys
        self.log = _CommitLog(root)

    def _version(self, batch_id: int) -> str:
        return os.path.join(self.root, "versions", f"{batch_id:012d}")

    def current(self, spark: SparkSession) -> DataFrame | None:
        latest = self.log.latest(spark)
        return None if latest is None else spark.read.parquet(self._version(latest))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.log.committed(spark, batch_id):
            return
        previous = self.current(spark)
        merged = batch if previous is None else self._merged(previous, batch)
        merged.write.mode("overwrite").parquet(self._version(batch_id))
        self.log.record(spark, batch_id)

    def _merged(self, previous: DataFrame, batch: DataFrame) -> DataFrame:
        return previous.join(batch.select(*self.keys), self.keys, "left_anti").unionByName(batch)

    def read(self, spark: SparkSession) -> DataFrame:
        table = self.current(spark)
        if table is None:
            raise ValueError(f"no batch committed under {self.root}")
        return table


class TotalsTable(UpsertTable):
    """Keeps the sums per key: each micro-batch, with one row per key, is added to what its keys have."""

    def _merged(self, previous: DataFrame, batch: DataFrame) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in batch.columns if c not in self.keys]
        return previous.unionByName(batch).groupBy(*self.keys).agg(*sums)
