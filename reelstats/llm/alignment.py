"""Tokens of two vocabularies aligned over the same bytes, and how well each pair is attested.

Where a token of either vocabulary ends at the same byte, a group ends; tokens
of one group are linked. Neither vocabulary joins text across a single blank
between two words, so a text's tokens are those of its chunks between such
blanks, and equal chunks are aligned once a batch.

A first pass over the documents counts for each pair of linked ids how many
documents hold it. The distinct pairs get a minimal perfect hash, so the counts
are dense vectors, which tasks fill and a tree of sums brings together. A
second pass aligns the documents again and looks the counts up.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm import tables
from reelstats.llm.chunks import slices
from reelstats.llm.packing import tokenizer_path
from reelstats.llm.perfect_hash import PerfectHash
from reelstats.llm.words import distinct, strings_of, text_bytes

#: Ids of the second vocabulary are below this, so that a pair is one number.
SECOND_IDS = 1 << 20
#: Pairs whose counts tasks hold at once: about 400 MB.
MOST_PAIRS = 1 << 24
BLOCK = 1 << 16
#: How byte-level vocabularies split text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each of ``begins`` on, ``sizes`` of them, all in a row."""
    stops = np.cumsum(sizes)
    return np.repeat(begins - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)


class Vocabularies:
    """Encodes with both vocabularies and knows the bytes of their tokens."""

    def __init__(self, first_file: str, second_file: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(first_file)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=second_file)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that byte-level entries show as themselves
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for token, k in self.first.get_vocab().items():
            self.first_bytes[k] = bytes(byte_of[c] for c in token)
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        ]
        # Ids follow the order of merges, so they serve as ranks.
        self.quick = Encoding("bytes", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            b: k for k, b in enumerate(self.first_bytes) if k not in self.first.get_added_tokens_decoder()
        })
        self.first_sizes = np.array([len(b) for b in self.first_bytes])
        self.second_sizes = np.array([len(b) for b in self.second_bytes])

    def first_ids(self, text: str) -> list[int]:
        """As ``first`` encodes; the quicker library may know fewer characters, so it gets only old alphabets."""
        if text.isascii() or max(text) < "\u0530":
            return self.quick.encode_ordinary(text)
        return self.first.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Both vocabularies' ids of a blank and ``text``, or None if the second's bytes differ from it.

        Those of the byte-level one never do.
        """
        b = self.second.encode(text)
        if b"".join(map(self.second_bytes.__getitem__, b)) != (" " + text).encode():
            return None
        return self.first_ids(" " + text), b

    def encode_all(self, chunks: list[str], run: int = 256) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all chunks in a row, and which chunks have none."""
        first, second, without = [], [], np.zeros(len(chunks), bool)
        for at in range(0, len(chunks), run):
            part = chunks[at:at + run]
            if not any(not c or c[-1].isspace() for c in part) and (ids := self.encode(" ".join(part))):
                first.append(ids[0])
                second.append(ids[1])
            elif run > 1:
                a, b, missing = self.encode_all(part, run // 16 or 1)
                first.append(a)
                second.append(b)
                without[at:at + run] = missing
            elif ids := self.encode(part[0]):
                first.append(ids[0])
                second.append(ids[1])
            else:
                without[at] = True
        return *(np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64) for ids in (first, second)), without


def split_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The texts' chunks in a row, and where each text's begin and the last ends.

    A blank ends a chunk if the character before it is surely no white space:
    ASCII above the blank, or of two or more bytes that don't begin as white space does.
    """
    data, bounds = text_bytes(texts)
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    cuts = np.flatnonzero(data == 32)
    cuts = cuts[~edge[cuts] & ~edge[cuts + 1]]  # a first or last blank has nothing to part
    one, two, three = (data[cuts - k] for k in (1, 2, 3))
    ascii_, wide = (one > 32) & (one < 127), one >= 128
    cuts = cuts[ascii_ | (wide & (two >= 195) & (two < 224)) | (wide & (two >= 128) & (two < 192) & (three > 227))]
    others = np.ones(len(data), bool)
    others[cuts] = False
    first = np.searchsorted(cuts, bounds) + np.arange(len(bounds))
    begins = np.sort(np.concatenate([bounds[:-1], cuts + 1]))
    ends = np.append(begins[1:] - 1, 0)
    ends[first[1:] - 1] = bounds[1:]
    return strings_of(data[others], ends - begins).dictionary_encode(), first


def joined(values: pa.Array, bounds: np.ndarray, mark: str) -> pa.Array:
    """The strings between each two of ``bounds`` as one, with ``mark`` between them."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), values), pa.scalar(mark, pa.large_string()))


class Alignments:
    """How each chunk met so far is aligned; a process keeps this between batches.

    ``pairs`` are the linked pairs of all chunks in a row, those of the k-th from
    ``links[k]`` on. ``sizes`` has each chunk's tokens of either vocabulary, groups
    and links, ``shown`` its groups as text, ``valid`` whether it has tokens.
    With ``limit`` chunks the tables start anew.
    """

    def __init__(self, files: tuple[str, str], limit: int = 1_000_000):
        self.words, self.limit = Vocabularies(*files), limit
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.pairs, self.links, self.sizes = np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros((4, 0), np.int64)
        self.valid, self.shown = np.zeros(0, bool), pa.array([], pa.large_string())

    def __call__(self, chunks: pa.Array) -> np.ndarray:
        """The places of ``chunks`` in the tables."""
        if len(self.places) > self.limit:
            self._clear()
        chunks = chunks.to_numpy(zero_copy_only=False).tolist()
        if new := [c for c in chunks if c not in self.places]:
            self._learn(new)
        return np.fromiter(map(self.places.__getitem__, chunks), np.int64, len(chunks))

    def _learn(self, chunks: list[str]) -> None:
        a, b, without = self.words.encode_all(chunks)
        lengths = np.where(without, 0, 1 + pc.binary_length(pa.array(chunks, pa.large_string())).to_numpy())
        a_ends, b_ends = np.cumsum(self.words.first_sizes[a]), np.cumsum(self.words.second_sizes[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        # Where each group's tokens end, and where each chunk's groups begin.
        a_at, b_at = np.searchsorted(a_ends, ends, "right"), np.searchsorted(b_ends, ends, "right")
        a_n, b_n = np.diff(a_at, prepend=0), np.diff(b_at, prepend=0)
        groups = np.concatenate([[0], np.searchsorted(ends, np.cumsum(lengths), "right")])
        per_a = np.repeat(b_n, a_n)
        pairs = np.repeat(a, per_a) * SECOND_IDS + b[ranges(np.repeat(b_at - b_n, a_n), per_a)]

        def of_chunks(sums: np.ndarray) -> np.ndarray:
            return np.concatenate([[0], sums])[groups]

        def tokens(ids: np.ndarray, at: np.ndarray) -> pa.Array:
            return joined(pa.array(ids).cast(pa.large_string()), np.concatenate([[0], at]), ",")

        links = of_chunks(np.cumsum(a_n * b_n))
        sizes = np.stack([np.diff(of_chunks(a_at)), np.diff(of_chunks(b_at)), np.diff(groups), np.diff(links)])
        both = pc.binary_join_element_wise(tokens(a, a_at), tokens(b, b_at), pa.scalar("|", pa.large_string()))
        self.places.update(zip(chunks, range(len(self.places), len(self.places) + len(chunks)), strict=True))
        self.pairs = np.concatenate([self.pairs, pairs])
        self.links = np.concatenate([self.links, self.links[-1] + links[1:]])
        self.sizes = np.concatenate([self.sizes, sizes], 1)
        self.valid = np.append(self.valid, ~without)
        self.shown = pa.concat_arrays([self.shown, joined(both, groups, ";")])


@lru_cache(1)
def alignments(*files: str) -> Alignments:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Alignments(files)


class Texts:
    """All texts of a batch as places of their chunks in ``table``."""

    def __init__(self, texts: pa.Array, table: Alignments):
        chunks, self.first = split_chunks(texts)
        self.table, self.different = table, table(chunks.dictionary)
        self.place = self.different[chunks.indices.to_numpy()]
        self.valid = (self._sums(~table.valid) == 0) & (np.diff(text_bytes(texts)[1]) > 0)

    def _sums(self, of_chunk: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(of_chunk[self.place], dtype=np.int64)])[self.first])

    def totals(self, of_chunk: np.ndarray) -> np.ndarray:
        """Each text's sum of a number that its chunks have; 0 for texts without tokens."""
        return np.where(self.valid, self._sums(of_chunk), 0)

    def digests(self) -> list[str]:
        every = joined(self.table.shown.take(pa.array(self.place)), self.first, ";")
        return [hashlib.sha256(s.as_buffer()).hexdigest() if ok else "" for s, ok in zip(every, self.valid, strict=True)]

    def links_of(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many links the chunks at ``place`` have, and their pairs in a row."""
        n = self.table.sizes[3, place]
        return n, self.table.pairs[ranges(self.table.links[place], n)]

    def pairs_by_text(self) -> np.ndarray:
        """The distinct pairs of each text, those of all texts in a row."""
        text, most = np.repeat(np.arange(len(self.valid)), np.diff(self.first)), len(self.table.valid)
        held = distinct((text * most + self.place)[self.valid[text]])
        n, pairs = self.links_of(held % most)
        ids = SECOND_IDS * len(self.table.words.first_sizes)
        return distinct(np.repeat(held // most, n) * ids + pairs) % ids


def count_pairs(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """``pair`` and ``n``: in how many documents of a task's batches a pair is linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

        for batch in batches:
            for rows in slices(batch):
                new, n = np.unique(Texts(rows.column("text"), alignments(*files)).pairs_by_text(), return_counts=True)
                both, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                pairs, counts = both, np.bincount(place, np.concatenate([counts, n]), len(both)).astype(np.int64)
                if len(pairs) > 4_000_000:
                    yield out()
                    pairs, counts = pairs[:0], counts[:0]
        yield out()

    return docs.select("text").mapInArrow(count, "pair long, n long")


def summed_counts(partial: DataFrame, index: PerfectHash, branches: int = 16) -> np.ndarray:
    """The sums of ``n`` by the number of their ``pair``, as dense vectors added up in a tree."""
    hashed = partial.sparkSession.sparkContext.broadcast(index)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(-(-len(hashed.value) // BLOCK) * BLOCK, np.int64)
        for batch in batches:
            np.add.at(counts, hashed.value(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        blocks = [k for k in range(len(counts) // BLOCK) if counts[k * BLOCK:(k + 1) * BLOCK].any()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks, pa.int32()), pa.array([counts[k * BLOCK:(k + 1) * BLOCK].tobytes() for k in blocks], pa.binary())],
            names=["block", "counts"],
        )

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BLOCK, np.int64)
        for data in frame["counts"]:
            total += np.frombuffer(data, np.int64)
        return pd.DataFrame({"block": frame["block"].iloc[:1].astype("int32"), "counts": [total.tobytes()]})

    vectors = partial.mapInArrow(fill, "block int, counts binary").withColumn("branch", F.pmod(F.spark_partition_id(), F.lit(branches)))
    vectors = vectors.groupBy("block", "branch").applyInPandas(add, "block int, counts binary")
    vectors = vectors.groupBy("block").applyInPandas(add, "block int, counts binary")
    total = np.zeros(-(-len(index) // BLOCK) * BLOCK, np.int64)
    for row in vectors.toLocalIterator():
        total[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(row["counts"], np.int64)
    return total[:len(index)]


MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
LOOKED_UP = ["n_best", "count_sum"]


def align_vocabularies(
    docs: DataFrame, first_file: str | None = None, second_file: str | None = None, most_pairs: int = MOST_PAIRS
) -> DataFrame:
    """Sizes and attestation of each document's alignment; one row for every row of ``docs`` (``doc_id``, ``text``).

    ``first_file`` is a byte-level vocabulary, read with a blank before the
    text, ``second_file`` one of pieces that adds this blank itself. ``n_links``
    counts linked token pairs, ``count_sum`` adds up how many documents hold
    each link's pair of ids, ``n_best`` counts the links whose pair no other of
    its first id outdoes. ``groups_sha256`` is the digest of the groups as
    ``a1,a2|b1;a3|b2``. Null and empty texts, and texts that a vocabulary can't
    give back byte by byte, have no tokens: zeros and an empty digest.

    Tasks hold the counts of ``most_pairs`` pairs at once. If there are more,
    their first ids are dealt to as many rounds as that takes, each of which
    reads the documents again.
    """
    files = (first_file or tokenizer_path("byte_bpe_50k.json"), second_file or tokenizer_path("piece_bpe_32k.model"))
    partial = tables.written(count_pairs(docs, files), "linked_pairs")
    distinct = tables.written(partial.select("pair").distinct(), "distinct_pairs")
    rounds = max(1, -(-distinct.count() * 5 // (4 * most_pairs)))
    share = F.pmod(F.xxhash64(F.shiftright("pair", 20)), F.lit(rounds))
    result = docs.select("doc_id", "text")
    for k in range(rounds):
        index = PerfectHash(distinct.where(share == k).toPandas()["pair"].to_numpy(np.int64))  # bounded by most_pairs
        counts = summed_counts(partial.where(share == k), index)
        result = look_up(result, files, index, counts, last=k == rounds - 1)
        if k < rounds - 1:
            result = tables.written(result, "aligned")
    return result


def look_up(docs: DataFrame, files: tuple[str, str], index: PerfectHash, counts: np.ndarray, last: bool) -> DataFrame:
    """Aligns ``docs`` again and adds what ``counts`` says of their links to earlier rounds' figures."""
    first_ids = index.keys // SECOND_IDS
    highest = np.zeros(int(first_ids.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, first_ids, counts)
    shared = docs.sparkSession.sparkContext.broadcast((index, np.append(counts, 0), np.append(counts == highest[first_ids], False)))
    before = [c for c in LOOKED_UP if c in docs.columns]
    schema = T.StructType([
        docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in MEASURES + LOOKED_UP),
        T.StructField("groups_sha256", T.StringType()) if last else docs.schema["text"],
    ])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, counts, best = shared.value
        for batch in batches:
            for rows in slices(batch):
                texts = Texts(rows.column("text"), table := alignments(*files))
                n, pairs = texts.links_of(texts.different)
                number, found = index(pairs), []  # pairs of other rounds get the last place, which counts nothing
                for of_link in (best, counts):
                    sums = np.zeros(len(table.valid), np.int64)
                    sums[texts.different] = np.diff(np.concatenate([[0], np.cumsum(of_link[number])])[np.concatenate([[0], np.cumsum(n)])])
                    found.append(texts.totals(sums))
                if before:
                    found = [new + rows.column(c).to_numpy() for c, new in zip(LOOKED_UP, found, strict=True)]
                sizes = [texts.totals(n) for n in table.sizes]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *(pa.array(n, pa.int64()) for n in (*sizes, *found)),
                     pa.array(texts.digests(), pa.string()) if last else rows.column("text")], names=schema.names,
                )

    return docs.select("doc_id", "text", *before).mapInArrow(look, schema)


def align_vocabularies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return align_vocabularies(tables.documents(spark, base_dir))
