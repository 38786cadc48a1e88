"""Literal records as a table: small code lists and hand-written rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Age-bucket codes of the users file and their labels.
AGE_BAND_ROWS = [
    (1, "Under 18"),
    (18, "18-24"),
    (25, "25-34"),
    (35, "35-44"),
    (45, "45-49"),
    (50, "50-55"),
    (56, "56+"),
]
AGE_BAND_SCHEMA = T.StructType([
    T.StructField("age", T.IntegerType(), False),
    T.StructField("label", T.StringType(), False),
])


def from_records(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType | str) -> DataFrame:
    """Rows (NULLs allowed) as a DataFrame with a fixed schema, no inference."""
    return spark.createDataFrame(list(rows), schema)


def age_band_codes(spark: SparkSession) -> DataFrame:
    """The seven age-bucket codes with their labels, for joining to profiles."""
    return from_records(spark, AGE_BAND_ROWS, AGE_BAND_SCHEMA)
