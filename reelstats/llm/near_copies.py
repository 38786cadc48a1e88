"""Near-copy classes of documents by MinHash with hashed darts.

DartMinHash (Christiani, "DartMinHash: Fast Sketching for Weighted Sets"): a
document is a region with an area for every five-word shingle, of one size however
often the text repeats it. The same random darts fly at all documents. Each dart has a
time and one of the signature's coordinates, and the earliest dart to hit the
region at a coordinate is its value there. Two documents agree at a coordinate
as often as their sets of shingles are similar, and only about k log k darts are
thrown however large the document is.

Signatures are cut into bands. Documents that share a band are candidates, and
an exact comparison of the shingle sets decides. A band's documents are first
compared with the one that shares most bands with others, so that a large group of
copies costs a few comparisons for each member. Only documents of a band that are
then still in different classes are compared with all others of the band; no
candidate is left out.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm import tables
from reelstats.llm.chunks import ChunkCodes, slices
from reelstats.operators.components import connected_components

WORDS, SIMILAR = 5, 0.8
BANDS, ROWS = 25, 4
#: Larger bands are compared in blocks of so many documents, smaller ones pair by pair.
SMALL_BAND, BLOCK = 32, 2048
TOKEN = re.compile(r"\w+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


class WordCodes(ChunkCodes):
    """Hashes of the lower-case words of a chunk."""

    def __missing__(self, chunk: str) -> bytes:
        codes = self[chunk] = array("I", [zlib.crc32(t.encode()) for t in TOKEN.findall(chunk.lower())]).tobytes()
        return codes


_WORDS = WordCodes(300_000)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(codes: np.ndarray, words: int = WORDS) -> np.ndarray:
    """Hashes of the runs of ``words`` words; one for a shorter text, none without words."""
    n, codes = min(words, len(codes)), codes.astype(np.uint64)
    if not n:
        return codes
    total = codes[:len(codes) - n + 1].copy()
    for k in range(1, n):
        total = total * _ODD + codes[k:len(codes) - n + 1 + k]
    return mixed(total + np.uint64(n))


#: Chance of at most so many darts in an area of one.
_DARTS = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1, n + 1), dtype=float) for n in range(20)])


def dart_signature(items: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """``size`` values that two weighted sets share as often as they are similar.

    ``items`` are distinct 64-bit hashes, with ``weights`` above 0. Areas are
    cut into cells of weight one and time one, each with its own few darts.
    """
    cells = np.ceil(weights).astype(np.int64)
    which = np.repeat(np.arange(len(items)), cells)
    layer = np.arange(len(which)) - np.repeat(np.cumsum(cells) - cells, cells)
    part = np.minimum(1.0, weights[which] - layer)
    base = mixed(items[which] + layer.astype(np.uint64) * _ODD)
    until = size * (np.log(size) + 4) / weights.sum()
    while True:
        times = np.arange(int(np.ceil(until)), dtype=np.uint64)
        cell = mixed(base[:, None] ^ mixed(times + _ODD)).ravel()
        hits = np.searchsorted(_DARTS, (cell >> np.uint64(11)) * 2.0 ** -53)
        one = np.repeat(np.arange(len(cell)), hits)
        nth = np.arange(len(one)) - np.repeat(np.cumsum(hits) - hits, hits)
        dart = mixed(cell[one] + (nth + 1).astype(np.uint64) * _ODD)
        level = (mixed(dart) >> np.uint64(11)) * 2.0 ** -53
        # Time (whole and fraction) in the high bits, so the least value is the earliest dart.
        when = ((one % len(times)).astype(np.uint64) << np.uint64(40)) | (dart >> np.uint64(24))
        struck = (level < part[one // len(times)]) & (when < np.uint64(until * 2.0 ** 40))
        first = np.full(size, np.iinfo(np.uint64).max)
        np.minimum.at(first, (mixed(dart + _ODD)[struck] % np.uint64(size)).astype(np.int64), when[struck])
        if first.max() < np.iinfo(np.uint64).max:
            return first
        until *= 2  # a coordinate without a dart: throw longer


def band_keys(signature: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One hash for each run of ``rows`` values, different from band to band."""
    parts = signature.reshape(-1, rows)
    key = np.arange(len(parts), dtype=np.uint64)
    for k in range(rows):
        key = mixed(key * _ODD + parts[:, k])
    return key.view(np.int64)


def weighted_shingles(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles, all of weight one: links compare plain sets, so repeats must not part two signatures."""
    items = np.unique(shingles(codes))
    return items, np.ones(len(items))


def _signed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``copy`` (a hash that equal texts share) and ``bands`` of the texts with words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                codes, at = _WORDS.encode(pc.fill_null(part.column("text"), ""))
                some = np.flatnonzero(np.diff(at))
                keys = [band_keys(dart_signature(*weighted_shingles(codes[at[k]:at[k + 1]]), BANDS * ROWS)) for k in some]
                flat = pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS), flat)
                yield pa.RecordBatch.from_arrays([part.column(c).take(pa.array(some)) for c in ("doc_id", "copy")] + [bands], names=["doc_id", "copy", "bands"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("copy", T.StringType()), T.StructField("bands", T.ArrayType(T.LongType()))])
    return docs.select("doc_id", "text", F.md5(F.encode("text", "UTF-8")).alias("copy")).mapInArrow(sign, schema)


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """``id`` and the distinct 32-bit shingle hashes of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                codes, at = _WORDS.encode(pc.fill_null(part.column("text"), ""))
                sets = [np.unique(shingles(codes[a:b]).astype(np.uint32)).view(np.int32) for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.list_(pa.int32()))], names=["id", "items"])

    schema = T.StructType([T.StructField("id", docs.schema["doc_id"].dataType), T.StructField("items", T.ArrayType(T.IntegerType()))])
    return docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(cut, schema)


def _similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle ``sets`` have a Jaccard similarity of ``least`` or more."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("items").alias("y")), "b"
    )
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(shared >= least * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _first_links(strays: pd.DataFrame, others: pd.DataFrame, least: float) -> pd.DataFrame:
    """For each class of ``others``, a link to each of the ``strays`` that has one."""
    items, owner = np.concatenate(strays["items"].to_list()), np.repeat(np.arange(len(strays)), strays["items"].map(len))
    order = np.argsort(items, kind="stable")
    items, owner, sizes = items[order], owner[order], strays["items"].map(len).to_numpy()
    found = {}
    for one, own, other in zip(others["id"], others["own"], others["items"], strict=True):
        low, high = np.searchsorted(items, other, "left"), np.searchsorted(items, other, "right")
        n = high - low
        at = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        shared = np.bincount(owner[at], minlength=len(sizes))
        for k in np.flatnonzero(shared >= least * (sizes + len(other) - shared)):
            if strays["id"].iat[k] != one:
                found.setdefault((k, own), (strays["id"].iat[k], one))
    return pd.DataFrame(list(found.values()), columns=["a", "b"])


def _similar_in_blocks(members: DataFrame, sets: DataFrame, least: float, block: int = BLOCK) -> DataFrame:
    """Links of the documents outside a group's main class to the group's other classes.

    ``members`` has ``main`` (the group), ``id`` and ``own`` (its class). Blocks of
    these documents meet blocks of all members, so a task holds two blocks however
    large the group is, and gives out a link for each class met, not all pairs.
    """
    members = members.distinct().join(sets, "id")
    strays = F.col("own") != F.col("main")
    sizes = members.groupBy("main").agg(F.ceil(F.count_if(strays) / block).alias("rows"), F.ceil(F.count(F.lit(1)) / block).alias("cols"))
    members = members.join(sizes, "main")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one of its own blocks, once for every block of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s"))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))

    key = ["main", "row", "col"]
    columns = [*key, "id", "own", "items"]
    left, right = dealt(members.where(strays), "row", "col").select(*columns), dealt(members, "col", "row").select(*(F.col(c).alias(c) for c in columns))
    id_type = members.schema["id"].dataType
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(
        lambda a, b: _first_links(a, b, least) if len(a) and len(b) else pd.DataFrame({"a": [], "b": []}),
        T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)]),
    )


def near_copy_classes(docs: DataFrame, least: float = SIMILAR) -> DataFrame:
    """``doc_id``, ``class_id`` and ``kept`` for every row of ``docs`` (doc_id, text).

    Documents are linked if the sets of their five-word shingles, of lower-case
    words, have a similarity of ``least`` or more; a class is what links
    join, named after its least id, which is ``kept``. Texts of fewer words are
    one shingle. Null texts and texts without words are like no other. Rows
    with one id are one document. Rows without an id are classes of their own
    (``class_id`` null) and kept.
    """
    docs = docs.select("doc_id", "text")
    signed = tables.written(_signed(docs.where("doc_id IS NOT NULL")), "dart_signatures")
    copies = signed.groupBy("copy").agg(F.min("doc_id").alias("first"))
    firsts = signed.join(copies.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    banded = tables.written(firsts.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band")), "bands")

    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = tables.written(banded.join(shared, "band"), "shared_bands")
    # These ids grow with the corpus, so the join is never left to a broadcast.
    ids = shared.select(F.col("id").alias("doc_id")).distinct().hint("merge")
    sets = tables.written(_shingle_sets(docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])), "shingle_sets")
    # An original shares more bands with its copies than they do with each other, so the best known document leads its bands.
    known = shared.groupBy("id").agg(F.sum("n").alias("known"))
    pivots = shared.join(known, "id").groupBy("band").agg(F.max(F.struct("known", "id")).alias("p"))
    pairs = tables.written(
        shared.join(pivots.select("band", F.col("p.id").alias("pivot")), "band").where("id != pivot")
        .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct(), "pivot_pairs",
    )
    links = tables.written(_similar(pairs, sets, least), "links")
    classes = connected_components(links)

    # Bands whose documents are in several classes: compare what isn't in the band's main class with the others.
    member = shared.join(classes, F.col("id") == F.col("node"), "left").select("band", "n", "id", F.coalesce("component", "id").alias("own"))
    mixed_bands = member.groupBy("band").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.mode("own", True).alias("main")).where("low != high")
    member = tables.written(member.join(mixed_bands.select("band", "main"), "band"), "mixed_bands")
    small = member.where(F.col("n") <= SMALL_BAND)
    rest = small.where("own != main").select("band", F.col("id").alias("other"), F.col("own").alias("other_own"))
    more = (
        small.join(rest, "band").where("own != other_own").select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
        .distinct().join(pairs, ["a", "b"], "left_anti")
    )
    more = _similar(tables.written(more, "band_pairs"), sets, least)
    more = more.unionAll(_similar_in_blocks(member.where(F.col("n") > SMALL_BAND).select("main", "id", "own"), sets, least))
    same_text = signed.join(copies, "copy").where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    classes = connected_components(links.unionAll(more).unionAll(same_text))
    found = docs.select("doc_id").join(classes, F.col("doc_id") == F.col("node"), "left")
    class_id = F.coalesce("component", "doc_id")
    return found.select("doc_id", class_id.alias("class_id"), F.coalesce(F.col("doc_id") == class_id, F.lit(True)).alias("kept"))


def near_copy_classes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_copy_classes(tables.documents(spark, base_dir))
