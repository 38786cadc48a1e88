"""Relational building blocks: projection, filters, joins, aggregates, top-k.

Each function takes and returns DataFrames and only composes built-in
operators, so Catalyst keeps the whole plan: filters reach the Parquet scan,
aggregates run a partial (map-side) step before their shuffle, and a top-k
becomes ``TakeOrderedAndProject`` instead of a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows that one task sorts or adds up at a time.
ROWS_PER_TASK = 1_000_000

def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Keep and reorder columns."""
    return df.select(*cols)


def filter_expr(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Keep rows matching a SQL predicate string or a Column."""
    return df.where(predicate)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Keep one segment: rows whose ``col`` equals ``value`` exactly."""
    return df.where(F.col(col) == F.lit(value))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind a table to a record type by column name.

    A missing column is an error; extra columns are dropped. A value that does
    not convert fails the job, whichever columns are used later and whether or
    not the session casts strictly.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing columns for record type: {', '.join(missing)}")
    cast = [f for f in schema.fields if df.schema[f.name].dataType != f.dataType]
    for f in cast:
        value = F.col(f.name)
        fail = F.raise_error(F.concat(F.lit(f"{f.name} does not convert: "), value.cast("string")))
        df = df.where(F.when(value.isNotNull() & value.try_cast(f.dataType).isNull(), fail.cast("boolean")).otherwise(True))
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) if f in cast else f.name for f in schema.fields])


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Equi-join keeping matching rows only."""
    return left.join(right, on, "inner")


def cohort_semi_join(facts: DataFrame, cohort: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Keep fact rows whose key is in the cohort; never multiplies rows."""
    return facts.join(cohort, on, "left_semi")


def greatest_per_key(dim: DataFrame, key: str, value: str, *tiebreak: str) -> DataFrame:
    """One row per key: the greatest ``value`` (by code point), ties by ``tiebreak``."""
    best = F.max(F.struct(F.col(value), *[F.col(c) for c in tiebreak])).alias("_best")
    return dim.groupBy(key).agg(best).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in (value, *tiebreak)]
    )


def lookup_join(df: DataFrame, dim: DataFrame, on: str, cols: Sequence[str]) -> DataFrame:
    """Attach ``cols`` of a dimension by key, NULL where the key is missing.

    The dimension is first reduced to one row per key (greatest value), so a
    key listed twice never duplicates a fact row.
    """
    first, *rest = list(cols)
    return df.join(greatest_per_key(dim, on, first, *rest), on, "left")


def mean_by(df: DataFrame, keys: Sequence[str], value: str, name: str = "avg_rating") -> DataFrame:
    """Mean of non-NULL ``value`` per key; keys with no value are left out."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.avg(value).alias(name))
    )


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n_ratings") -> DataFrame:
    """Row count per single or composite key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def spread(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df`` by ``keys`` in partitions for ``n_rows`` rows: more rows make more tasks, not larger ones.

    Up to ``ROWS_PER_TASK`` rows stay as they are.
    """
    if n_rows <= ROWS_PER_TASK:
        return df
    return df.repartition(max(-(-n_rows // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism), *keys)


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The set of keys present."""
    return df.select(*keys).distinct()


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task
    keeps its own k best rows and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int = 10,
    rank_col: str = "rank",
) -> DataFrame:
    """The first k rows of every group with a 1-based rank.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so each map task forwards at most k rows per group
    even when one group is very large.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w).cast("int"))
        .where(F.col(rank_col) <= k)
    )


def secondary_sort(df: DataFrame, first: str, second: str, descending: bool = True,
                   *tiebreak: Column) -> DataFrame:
    """Total numeric order on one key then a second, keeping whole rows.

    Planned as a range exchange plus a sort of each range, so no task holds
    more than its range.
    """
    if descending:
        order = [F.col(first).desc_nulls_last(), F.col(second).desc_nulls_last()]
    else:
        order = [F.col(first).asc_nulls_first(), F.col(second).asc_nulls_first()]
    return df.orderBy(*order, *tiebreak)


def limit_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows, in no promised order."""
    return df.limit(n)
