"""Corpus preparation in stages: each takes documents and returns those that go on.

A stage is a function of (spark, docs, base_dir). ``docs`` has at least
``doc_id`` and ``text``; other columns are handed on. ``base_dir`` holds the
tables besides the documents, such as the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import tables
from reelstats.llm.labelled import held_out
from reelstats.llm.mixing import weighted_mix
from reelstats.llm.near_copies import near_copy_classes
from reelstats.llm.packing import pack_documents
from reelstats.llm.repeated_passages import repeated_passages, without_passages
from reelstats.llm.toxicity import train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str, reject: float = 0.7) -> DataFrame:
    """Leaves out documents with a toxicity score of ``reject`` or more."""
    labels = tables.read_table(spark, base_dir, "labels").select("doc_id", "toxic").where(~held_out(3, 1))
    score = train_toxicity(docs, labels)
    return docs.where(score(docs["text"]) < reject)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each class of near copies; rows without an id all stay."""
    dropped = near_copy_classes(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; ``n_chars``, if there, follows the text."""
    passages = tables.written(repeated_passages(docs), "repeated_passages")
    cut = without_passages(docs, passages)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def mix_by_source(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Brings the sources to their target sizes: documents are left out or appear twice."""
    mix = weighted_mix(docs).where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    counted = mix.groupBy("_id").agg(F.max("_copies").alias("_copies"))
    taken = docs.join(counted, docs["doc_id"].eqNullSafe(counted["_id"]))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*(docs[c] for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of every document in pieces, and where these go in the training sequences."""
    return pack_documents(docs)
