"""Phrases whose words meet more often than chance, from sorted streams of counts.

Phrases are counted one length after the other. A phrase can only be frequent
if both phrases that are one word shorter are, so the words of a text are
looked up in a bit map of those, and few rare phrases ever reach the shuffle.

The counts are then laid out as two streams. In prefix order, by the words
from the first on, every beginning of a phrase comes before the phrase, with
nothing of its length between them: the last count seen of each length is that
of the phrase's own beginning. Suffix order, by the words from the last on,
gives the counts of its ends in the same way. The streams are merged phrase by
phrase, and each phrase tells its two shorter neighbours how often it extends
them. The empty phrase heads both streams; its count is that of all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm import tables
from reelstats.llm.chunks import slices
from reelstats.llm.words import Words, hashes, mixed, separators

KINDS = separators(b" \t", b".,;:!?\n\v\f\r")
#: Bits of the largest map of frequent phrases (16 MB); a fuller map lets more rare ones pass, never fewer frequent ones.
MOST_BITS = 1 << 27

#: Of all cuts of a phrase after its first k words the one with the lowest score. Decimals hold the products exactly.
LOWEST_CUT = """
array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
    'score', cast(1000 * f AS decimal(18, 0)) * cast(starts[0] AS decimal(18, 0))
        div (cast(starts[k] AS decimal(18, 0)) * cast(ends[size(words) - k] AS decimal(18, 0))),
    'k', k, 'l', starts[k], 'r', ends[size(words) - k], 'n', starts[0]
)))
"""


def phrase_hashes(words: Words, langs: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on, and of their language."""
    each = hashes(words.distinct)[words.codes]
    total = langs[words.row][:max(0, len(words) - length + 1)]
    for k in range(length):
        total = mixed(total ^ each[k:k + len(total)])
    return total


def numbered(high: np.ndarray, low: np.ndarray, n_low: int) -> np.ndarray:
    """Numbers for pairs: equal ones for equal pairs."""
    return np.unique(high * n_low + low, return_inverse=True)[1]


def count_phrases(docs: DataFrame, length: int, known: np.ndarray | None, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of the phrases of ``length`` words found at least ``least`` times.

    ``known`` is a bit map that holds at least the frequent phrases one word
    shorter. With single words comes the empty phrase, whatever its count.
    """
    bits = docs.sparkSession.sparkContext.broadcast(known) if known is not None else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, most=4 << 20):
                langs = rows.column("lang").dictionary_encode()
                words = Words(rows.column("text"), KINDS, lower=True)
                lang, n_langs = langs.indices.to_numpy().astype(np.int64), len(langs.dictionary)
                lang_hashes = hashes(langs.dictionary)[lang]
                at = np.arange(len(words) - length + 1)
                at = at[words.section[at] == words.section[at + length - 1]]
                if bits is not None:
                    shorter = phrase_hashes(words, lang_hashes, length - 1)
                    place = shorter & np.uint64(8 * len(bits.value) - 1)
                    frequent = bits.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
                    at = at[(frequent[at] & frequent[at + 1]) == 1]
                key = lang[words.row[at]]
                for k in range(length):
                    key = numbered(key, words.codes[at + k], len(words.distinct))
                _, one, n = np.unique(key, return_index=True, return_counts=True)
                one = at[one]
                parts = [words.distinct.take(pa.array(words.codes[one + k])) for k in range(length)]
                phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
                found = lang[words.row[one]]
                if length == 1:
                    totals = np.bincount(lang[words.row], minlength=n_langs)
                    phrases = pa.concat_arrays([phrases, pa.array([""] * n_langs, pa.large_string())])
                    found, n = np.concatenate([found, np.arange(n_langs)]), np.concatenate([n, totals])
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(found)), phrases.cast(pa.string()), pa.array(n)], names=["lang", "phrase", "f"]
                )

    return docs.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("phrase") == ""))


def bit_map(phrases: DataFrame, length: int, most_bits: int = MOST_BITS) -> np.ndarray:
    """The hashes of ``phrases`` of ``length`` words as set bits, about 16 bits for each phrase."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            words = Words(rows.column("phrase"), KINDS)
            own = phrase_hashes(words, hashes(rows.column("lang")), length)[words.first[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64))], names=["hash"])

    size = min(most_bits, 1 << max(16, (16 * phrases.count()).bit_length()))
    bit = F.col("hash").bitwiseAND(F.lit(size - 1))
    filled = phrases.select("lang", "phrase").mapInArrow(hashed, "hash long").groupBy(F.shiftright(bit, 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(hash & 31 AS int))")).alias("bits")
    ).toPandas()  # bounded by most_bits / 32 rows
    words = np.zeros(size // 32, "<u4")
    words[filled["word"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    return words.view(np.uint8)


def frequent_phrases(docs: DataFrame, most_words: int = 5, least: int = 100) -> DataFrame:
    """``lang``, ``words`` and ``f`` of all phrases of up to ``most_words`` words with a count of ``least`` or more."""
    tables_, known = [], None
    for length in range(1, most_words + 1):
        counts = tables.written(count_phrases(docs, length, known, least), "phrase_counts")
        tables_.append(counts)
        known = bit_map(counts.where("phrase <> ''"), length)
    every = tables_[0]
    for counts in tables_[1:]:
        every = every.union(counts)
    words = F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " "))
    return every.select("lang", words.alias("words"), "f")


def with_beginnings(counts: DataFrame, order: Column, most_words: int, name: str) -> DataFrame:
    """``counts`` with ``name``: the counts of each phrase's beginnings of 0, 1, ... words along ``order``.

    The stream is sorted over all partitions. Each is read on its own; what
    the last phrases of earlier ones were comes from one row a partition.
    """
    stream = counts.withColumn("_order", order).repartitionByRange("lang", "_order").withColumn("_part", F.spark_partition_id())
    stream = tables.written(stream, "phrase_stream")
    lengths = range(most_words)
    place = F.struct("lang", "_order")

    def of_length(k: int, value: Column) -> Column:
        return F.when(F.size("_order") == k, value)

    lasts = stream.groupBy("_part").agg(*(F.max_by("f", of_length(k, place)).alias(f"_{k}") for k in lengths))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    lasts = lasts.select("_part", *(F.last(f"_{k}", ignorenulls=True).over(earlier).alias(f"_{k}") for k in lengths))
    so_far = Window.partitionBy("_part").orderBy("lang", "_order").rowsBetween(Window.unboundedPreceding, 0)
    seen = [F.last(of_length(k, F.col("f")), ignorenulls=True).over(so_far).alias(f"_here_{k}") for k in lengths]
    return stream.select("*", *seen).join(F.broadcast(lasts), "_part").select(
        *counts.columns, F.array(*(F.coalesce(f"_here_{k}", f"_{k}") for k in lengths)).alias(name)
    )


def collocations(
    docs: DataFrame, most_words: int = 5, least: int = 100, covered: int = 100, best: int = 2000
) -> DataFrame:
    """The ``best`` phrases of each language by how much oftener they occur than their parts by chance.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty). A-Z are
    lower-cased; ``.,;:!?`` and line ends separate phrases, blanks and tabs words.
    ``a`` is the count of a phrase of 2 to ``most_words`` words, at least
    ``least``; ``l`` and ``r`` are those of its two parts at the cut with the
    lowest ``score``, floor(1000 * a * n / (l * r)) for ``n`` words in all (of
    equal ones, the first cut). A phrase is left out if a longer one that holds
    it has ``covered`` percent of its count. Equal scores are ordered by ``a``,
    then by phrase. An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = frequent_phrases(texts, most_words, least)
    by_prefix = with_beginnings(counts, F.col("words"), most_words, "starts")
    by_suffix = with_beginnings(counts, F.reverse("words"), most_words, "ends").select("lang", "words", "ends")
    merged = tables.written(by_prefix.join(by_suffix.hint("merge"), ["lang", "words"]).where(F.size("words") > 1), "phrases")

    size = F.size("words")
    extends = [
        merged.where((size > 2) & (100 * F.col("f") >= covered * F.element_at(counted, size))).select("lang", F.slice("words", first, size - 1).alias("words"))
        for counted, first in ((F.col("starts"), 1), (F.col("ends"), 2))
    ]
    free = merged.join(extends[0].union(extends[1]).hint("merge"), ["lang", "words"], "left_anti")

    ranked = free.withColumn("cut", F.expr(LOWEST_CUT)).select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return ranked.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def collocations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return collocations(tables.read_table(spark, base_dir, "documents"))
