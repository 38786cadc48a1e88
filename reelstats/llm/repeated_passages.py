"""Passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over the bytes of a text: each byte shifts the hash and adds a
random number of its own, so the value depends on the last few bytes alone. A
chunk ends at a word whose hash is the least among its neighbours. Where a
passage stands in a text or what precedes it doesn't move the cuts inside it,
so equal passages have equal chunks. Cutting at least values rather than at a
fixed pattern keeps chunks between a few words and a dozen or so.

Single chunks repeat by chance, the more so the larger the corpus is. What Spark
matches by digest are therefore windows: chunks in a row that together are long
enough for a passage. A document that has a window has all its words in that order.
Overlapping windows from one document make a passage, which is cut from all
documents but the first that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm import tables
from reelstats.llm.chunks import slices
from reelstats.llm.near_copies import mixed

NEIGHBOURS = 2
PASSAGE_WORDS = 50


def _gears() -> np.ndarray:
    return np.random.default_rng(17).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray, place: np.ndarray, reach: int = 16) -> np.ndarray:
    """The rolling hash after each byte, over the last ``reach`` bytes of its text.

    ``place`` is each byte's place in its text. The sum over the window builds up
    by doubling, which needs no loop over the bytes.
    """
    value, span = _gears()[data], 1
    while span < reach:
        before = np.where(place[span:] >= span, value[:-span], np.uint32(0))
        value[span:] += before << np.uint32(span)
        span *= 2
    return value


def chunk_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the chunks of the texts in ``data``, and of which text each is.

    ``bounds`` are the texts' limits. White space after a word belongs to it.
    """
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(data)) - np.repeat(bounds[:-1], sizes)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    stops = np.flatnonzero(blank[:-1] & ~blank[1:] & (text[:-1] == text[1:])) if len(data) else np.zeros(0, np.int64)
    # The hash at the word's last byte: white space after it may differ in length.
    last = np.maximum.accumulate(np.where(blank, 0, np.arange(len(data))))[stops] if len(stops) else stops
    value = gear_hashes(data, place)[last].astype(np.int64) if len(stops) else stops
    # Texts are set apart by high values, so that no word sees another text's.
    apart = np.arange(len(stops)) + (text[stops] + 1) * NEIGHBOURS
    padded = np.full((apart[-1] if len(apart) else 0) + NEIGHBOURS + 1, 1 << 33)
    padded[apart] = value
    least = np.ones(len(stops), bool)
    for k in range(1, NEIGHBOURS + 1):
        least &= (value < padded[apart - k]) & (value <= padded[apart + k])
    some = np.flatnonzero(sizes)
    ends = np.concatenate([stops[least] + 1, bounds[1:][some]])
    owner = np.concatenate([text[stops[least]], some])
    order = np.argsort(ends, kind="stable")
    return ends[order], owner[order]


def windows(begins: np.ndarray, ends: np.ndarray, owner: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last chunk of the shortest runs of chunks with ``least`` words or more.

    ``begins`` and ``ends`` count the words before and up to the end of each chunk, and
    ``owner`` is its text. Every chunk begins a window and ends one, as far as its text
    has the words, so the windows inside a longer run cover all of it.
    """
    n, each = len(begins), np.arange(len(begins))
    last = np.searchsorted(ends, begins + least, "left")
    first = np.searchsorted(begins, ends - least, "right") - 1
    a, b = np.concatenate([each[last < n], first[first >= 0]]), np.concatenate([last[last < n], each[first >= 0]])
    pairs = np.unique((a * n + b)[owner[a] == owner[b]])
    return pairs // max(n, 1), pairs % max(n, 1)


def joint_digests(digests: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One digest for each run of chunks, of their ``digests`` in order."""
    total = np.zeros(len(first), np.uint64)
    for k in range(int((last - first).max(initial=-1)) + 1):
        some = np.flatnonzero(first + k <= last)
        total[some] = mixed(total[some] * np.uint64(0x9E3779B97F4A7C15) + digests[first[some] + k])
    return total


def content_windows(docs: DataFrame, least: int) -> DataFrame:
    """The windows of ``least`` words in all texts: ``doc_id``, ``chunk`` (the first one's number, from 0), ``begin`` and
    ``end`` in characters, ``words_before`` it in the text, its ``words``, and ``digest`` of its chunks without white space at their ends."""
    names = ["doc_id", "chunk", "begin", "end", "words_before", "words", "digest"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=2 << 20):
                texts = pc.fill_null(part.column("text"), "").cast(pa.binary())
                raw = b"".join(texts.to_pylist())
                data = np.frombuffer(raw, np.uint8)
                bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))])
                ends, owner = chunk_ends(data, bounds)
                if not len(ends):
                    continue
                first = np.concatenate([[True], owner[1:] != owner[:-1]])
                begins = np.where(first, bounds[owner], np.concatenate([[0], ends[:-1]]))
                number = np.arange(len(ends)) - np.maximum.accumulate(np.where(first, np.arange(len(ends)), 0))
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                blank = (data == 32) | ((data >= 9) & (data <= 13))
                apart = np.concatenate([[True], blank[:-1]])
                apart[begins[first]] = True
                words = np.concatenate([[0], np.cumsum(~blank & apart)])
                digest = np.array([xxhash.xxh3_64_intdigest(raw[a:b].rstrip()) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)], np.uint64)
                a, b = windows(words[begins], words[ends], owner, least)
                digest = joint_digests(digest, a, b)
                begins, ends, owner, number = begins[a], ends[b], owner[a], number[a]
                base = bounds[owner]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(owner)), pa.array(number.astype(np.int32)),
                    pa.array((chars[begins] - chars[base]).astype(np.int32)), pa.array((chars[ends] - chars[base]).astype(np.int32)),
                    pa.array((words[begins] - words[base]).astype(np.int32)), pa.array((words[ends] - words[begins]).astype(np.int32)), pa.array(digest.view(np.int64)),
                ], names=names)

    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, T.IntegerType()) for n in names[1:6]), T.StructField("digest", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that an earlier document, or the same one earlier on, has too.

    Returns ``doc_id``, ``begin`` and ``end`` (characters from 0), ``words``, and
    the ``first_doc_id`` that has the passage, by least id. The chunks at a
    passage's edges hold text from around it and don't match, so windows of half of
    ``passage_words`` are compared, which finds passages of ``passage_words``.
    Passages of one document don't overlap: where two from different documents
    do, the second begins where the first ends.
    Rows with one id are one document; rows without an id or text have none.
    """
    found = content_windows(docs.where("doc_id IS NOT NULL AND text IS NOT NULL"), passage_words // 2)
    firsts = found.groupBy("digest").agg(F.min(F.struct("doc_id", "chunk")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = found.join(firsts, "digest").where(F.struct("doc_id", "chunk") != F.col("first")).withColumn("first_doc_id", F.col("first.doc_id"))
    row = F.col("chunk") - F.dense_rank().over(Window.partitionBy("doc_id", "first_doc_id").orderBy("chunk"))
    runs = again.withColumn("run", row).groupBy("doc_id", "first_doc_id", "run").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"),
        F.min("words_before").alias("words_before"), F.max(F.col("words_before") + F.col("words")).alias("words_up_to"),
    )
    before = Window.partitionBy("doc_id").orderBy("begin", "end", "first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    apart = runs.select(
        "doc_id", F.greatest("begin", F.max("end").over(before)).alias("begin"), "end",
        (F.col("words_up_to") - F.greatest("words_before", F.max("words_up_to").over(before))).alias("words"), "first_doc_id",
    )
    return apart.where("begin < end")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the ``passages`` (doc_id, begin, end) cut from their texts; other columns stay as they are."""
    cuts = passages.groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("_cuts"))
    joined = docs.join(cuts, docs["doc_id"] == cuts["_id"], "left")
    n = F.size("_cuts")

    def kept(i):  # what stands between cut i and the one before
        low = F.when(i == 0, 0).otherwise(F.col("_cuts")[i - 1]["end"])
        high = F.when(i == n, F.length(docs["text"])).otherwise(F.col("_cuts")[i]["begin"])
        return F.substring(docs["text"], low + 1, high - low)

    text = F.when(F.col("_id").isNull(), docs["text"]).otherwise(F.array_join(F.transform(F.sequence(F.lit(0), n), kept), ""))
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeated_passages(tables.documents(spark, base_dir))
