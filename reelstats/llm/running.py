"""Running totals in a fixed shuffled order, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_total_before(
    df: DataFrame, group: Sequence[str], ids: Sequence[str], amount: str,
    name: str = "before", seed: int = 0, buckets: int = 256,
) -> DataFrame:
    """``df`` with ``name``: the sum of ``amount`` over the earlier rows of the same group.

    Rows of a group are ordered by a seeded hash of ``ids``, so the order is
    random but the same in every run. A group is cut into ``buckets`` along
    that order: each task adds up one bucket, and the totals of earlier buckets
    (at most ``buckets`` numbers a group) are added after. A group with a third
    of all rows is so spread over many tasks. ``group`` columns must not be
    null. ``df`` is read twice: pass a written table, not a long computation.
    """
    spread = F.xxhash64(*ids, F.lit(seed))
    keyed = df.withColumns({"_spread": spread, "_bucket": F.pmod(spread, F.lit(buckets))})
    earlier = Window.partitionBy(*group, "_bucket").orderBy("_spread", *ids).rowsBetween(Window.unboundedPreceding, -1)
    earlier_buckets = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy(*group, "_bucket").agg(F.sum(amount).alias("_sum")).select(
        *group, "_bucket", F.coalesce(F.sum("_sum").over(earlier_buckets), F.lit(0)).alias("_offset")
    )
    within = F.coalesce(F.sum(amount).over(earlier), F.lit(0))
    return (
        keyed.withColumn("_within", within).join(offsets, [*group, "_bucket"])
        .select(*df.columns, (F.col("_within") + F.col("_offset")).alias(name))
    )
