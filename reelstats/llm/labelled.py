"""Labelled documents: the fold kept from training and a bounded training sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """``text`` and ``label`` of about ``rows_per_class`` labelled documents of either class at most.

    Which rows are taken depends on a hash of their ids alone. Rows whose label
    is neither 0 nor 1 are left out.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_y"))
    sizes = {r["_y"]: r["count"] for r in known.groupBy("_y").count().collect()}
    share = F.lit(0.0)
    for y, n in sizes.items():
        share = F.when(F.col("_y") == y, F.lit(rows_per_class / n)).otherwise(share)
    taken = known.where(F.pmod(F.xxhash64("_id", F.lit(7)), F.lit(1 << 30)) < share * (1 << 30))
    # Bounded by rows_per_class.
    return docs.join(F.broadcast(taken), docs["doc_id"] == F.col("_id")).select("text", F.col("_y").alias(label))
