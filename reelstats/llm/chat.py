"""Chat training examples from every participant's point of view.

A dialogue of several people gives one example for each of them: that speaker's
turns become the assistant's, which the model learns, and all others speak as
users under their names. Spark column expressions do all of the work.

An example holds the whole dialogue, so that every reply is learned with all that
was said before it. For models with a short context, dialogues can be cut into
sections, each an example of its own. A section has an example for everyone who
speaks in it; others would have nothing to learn there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import tables

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
NARRATORS = ("system",)


def _plain(text: Column) -> Column:
    """``text`` without anything that could pass for a turn's marker."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, narrators: tuple = NARRATORS, section: int | None = None) -> DataFrame:
    """One training example for each dialogue and speaker in it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``.
    Returns ``conv_id``, ``section``, ``speaker``, ``text`` (the rendered
    dialogue), ``messages`` (role, name, content, train) and ``train_spans``:
    where in ``text``, in characters, what the model learns begins and ends - the
    speaker's words with the mark that closes the turn. ``section`` is 0 for all,
    unless dialogues are to be cut at every so many turn numbers.

    ``narrators`` set the scene: they stay as they are and get no example. A
    turn without a role is an unnamed user's. Null texts are empty turns. Turns
    with the same number, repeated rows among them, are all kept, ordered by
    role and text; turns without a number come first. A dialogue in which only
    narrators or unnamed people speak gives no example.
    """
    number = F.coalesce(F.floor(F.col("turn") / section), F.lit(0)) if section else F.lit(0)
    said = turns.select(
        "conv_id", number.cast("long").alias("section"),
        F.struct("turn", F.col("role").alias("who"), F.col("text").alias("said")).alias("t"),
    )
    sections = said.groupBy("conv_id", "section").agg(F.sort_array(F.collect_list("t")).alias("t"))
    people = F.array_distinct(F.filter(F.col("t.who"), lambda w: w.isNotNull() & ~w.isin(*narrators)))
    seen = sections.select("conv_id", "section", "t", F.explode(people).alias("speaker"))

    def message(t: Column) -> Column:
        own, narrates = t["who"].eqNullSafe(F.col("speaker")), F.coalesce(t["who"].isin(*narrators), F.lit(False))
        return F.struct(
            F.when(own, "assistant").when(narrates, t["who"]).otherwise("user").alias("role"),
            F.when(~own & ~narrates, t["who"]).alias("name"), _plain(t["said"]).alias("content"), own.alias("train"),
        )

    def head(m: Column) -> Column:
        name = F.regexp_replace(_plain(m["name"]), r"\s+", "_")
        return F.concat(F.lit(OPEN), m["role"], F.when(m["name"].isNotNull(), F.concat(F.lit(" name="), name)).otherwise(""), F.lit("\n"))

    def located(done: Column, m: Column) -> Column:
        begin = done["at"] + F.length(head(m))
        end = begin + F.length(m["content"]) + len(CLOSE)
        spans = F.when(m["train"], F.concat(done["spans"], F.array(F.struct(begin.alias("begin"), end.alias("end"))))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))
    rotated = seen.select("conv_id", "section", "speaker", F.transform("t", message).alias("messages"))
    return rotated.select(
        "conv_id", "section", "speaker",
        F.array_join(F.transform("messages", lambda m: F.concat(head(m), m["content"], F.lit(CLOSE))), "").alias("text"),
        "messages", F.aggregate("messages", start, located)["spans"].alias("train_spans"),
    )


def rotate_perspectives_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rotate_perspectives(tables.read_table(spark, base_dir, "conversations").select("conv_id", "turn", "role", "text"))
