"""A first draft of a verification suite, taken from what a table holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.plans.cleaning import write_table
from reelstats.sources import warehouse as wh

LEAST_SHARE, FREQUENT = 0.9, 0.1


def suggest_checks(df: DataFrame, least: float = LEAST_SHARE, frequent: float = FREQUENT) -> DataFrame:
    """The constraints that at least the share ``least`` of each column's rows already keeps.

    completeness: rows with a value. uniqueness: of these, those whose value no
    other row has. non_negative, for numbers only: those with a value of 0 or
    more. containment: those with a frequent value, one that the share
    ``frequent`` of them has; ``allowed_values`` lists these as text, in order.
    The table is read once: all columns' values are counted together.
    """
    numbers = [f.name for f in df.schema if isinstance(f.dataType, T.NumericType)]
    cells = df.select(F.inline(F.array(*(
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"),
            (F.col(f"`{c}`") >= 0 if c in numbers else F.lit(None).cast("boolean")).alias("positive"),
        ) for c in df.columns
    ))))
    counts = cells.groupBy("column_name", "value", "positive").agg(F.count(F.lit(1)).alias("n"))
    counts = write_table(df.sparkSession, counts, "value_counts")
    filled = F.when(F.col("value").isNotNull(), F.col("n"))

    def of_filled(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, filled)), F.lit(0))

    totals = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(filled), F.lit(0)).alias("filled"), of_filled(F.col("n") == 1).alias("single"),
        of_filled(F.col("positive")).alias("positive"), F.count("positive").alias("numbers"),
    )
    # One row per column meets all values; at most 1 / frequent values of a column are frequent.
    common = counts.where("value IS NOT NULL").join(F.broadcast(totals.select("column_name", "filled")), "column_name")
    common = common.where(F.col("n") >= frequent * F.col("filled")).groupBy("column_name").agg(
        F.sum("n").alias("in_common"), F.array_sort(F.collect_list("value")).alias("common")
    )

    def found(name: str, part: Column, whole: Column, values: Column) -> Column:
        return F.struct(
            F.lit(name).alias("constraint"), F.try_divide(part.cast("double"), whole.cast("double")).alias("share"), values.alias("allowed_values")
        )

    none, col = F.lit(None).cast("array<string>"), F.col
    tried = totals.join(common, "column_name", "left").select("column_name", F.inline(F.array(
        found("completeness", col("filled"), col("rows"), none),
        found("uniqueness", col("single"), col("filled"), none),
        found("non_negative", F.when(col("numbers") > 0, col("positive")), col("filled"), none),
        found("containment", col("in_common"), col("filled"), col("common")),
    )))
    return tried.where(F.col("share") >= least)


def suggest_product_checks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return suggest_checks(wh.products(spark, base_dir))


# ------------------------------------------------ check SQL (DuckDB)

_COLUMN_SQL = """
SELECT '{0}' AS column_name, {1} AS number, CAST("{0}" AS VARCHAR) AS value, count(*) AS n FROM products GROUP BY "{0}"
"""

SUGGEST_PRODUCT_CHECKS_SQL = "WITH c AS (" + " UNION ALL ".join(
    _COLUMN_SQL.format(name, name in ("id", "num_views"))
    for name in ("id", "product_name", "description", "priority", "num_views", "note_b64")
) + """),
t AS (SELECT column_name, any_value(number) AS number, sum(n) AS n_rows, sum(n) FILTER (value IS NOT NULL) AS filled FROM c GROUP BY 1),
f AS (SELECT c.*, t.filled, t.n_rows, 10 * n >= t.filled AS frequent FROM c JOIN t USING (column_name)),
v AS (SELECT * FROM f WHERE value IS NOT NULL),
r AS (
  SELECT column_name, 'completeness' AS "constraint", filled / n_rows AS share, NULL AS allowed_values FROM t
  UNION ALL SELECT column_name, 'uniqueness', coalesce(sum(n) FILTER (n = 1), 0) / any_value(filled), NULL FROM v GROUP BY 1
  UNION ALL SELECT column_name, 'non_negative', coalesce(sum(n) FILTER (value NOT LIKE '-%'), 0) / any_value(filled), NULL
            FROM v WHERE number GROUP BY 1
  UNION ALL SELECT column_name, 'containment', sum(n) / any_value(filled), list(value ORDER BY value) FROM v WHERE frequent GROUP BY 1)
SELECT column_name, "constraint", CAST(share AS DOUBLE) AS share, allowed_values FROM r WHERE share >= 0.9
"""
