"""Written intermediate tables: one computation, read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.session import job_folder
from reelstats.sources.warehouse import read_table


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a Parquet table of this run in the cluster's shared folder.

    Later steps read the table, so a lost executor never sets off the
    computation behind it again.
    """
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents").select("doc_id", "text")
