"""Tables that change together: written aside first, then released in one step.

A release is a new folder with all its tables and one line in the list of
releases. Readers take the newest line, so they see all tables of a release or
all of the one before it. A run that ends before the line is written leaves a
folder that nobody reads.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_LIST_SCHEMA = "version long, folder string, merged array<string>"


def releases(spark: SparkSession, root: str) -> DataFrame:
    """The releases under ``root``: ``version``, ``folder`` and the drops ``merged`` by each; none if nothing was released."""
    path = os.path.join(root, "releases")
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], _LIST_SCHEMA)
    return spark.read.schema(_LIST_SCHEMA).parquet(path)


def release(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], merged: Sequence[str] = ()) -> int:
    """Writes ``tables`` and makes them the newest release; returns its version, from 1.

    ``merged`` names what this release took in, for jobs that must not take
    anything in twice. One run at a time may release under a ``root``.
    """
    version = (releases(spark, root).agg(F.max("version")).first()[0] or 0) + 1
    folder = f"{version:08d}-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(os.path.join(root, "tables", folder, name))
    line = spark.createDataFrame([(version, folder, list(merged))], _LIST_SCHEMA).coalesce(1)
    line.write.mode("append").parquet(os.path.join(root, "releases"))  # one file: there or not
    return version


def released(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Table ``name`` of the newest release, or None before the first."""
    newest = releases(spark, root).orderBy(F.desc("version")).first()
    return newest and spark.read.parquet(os.path.join(root, "tables", newest["folder"], name))
