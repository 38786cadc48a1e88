"""Prepares the documents table for training a language model, stage by stage.

Each stage's result is written and read again as the next one's documents, so a
run can be taken up after any stage and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.llm import stages
from reelstats.llm.tables import read_table, written

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near copies", stages.drop_near_copies),
    ("repeated passages", stages.cut_repeated_passages),
    ("source mix", stages.mix_by_source),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``; returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
