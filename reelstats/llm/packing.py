"""Best-fit-decreasing packing of tokenized documents into fixed-length sequences.

Best fit decreasing takes the longest piece first and puts it into the fullest
open sequence that still holds it. Pieces of one length are interchangeable,
and so are sequences with the same room left. The packing is therefore planned
from the count of pieces per length alone (at most ``capacity`` numbers, for
any corpus), with a segment tree over the room left that finds the tightest
open sequence in logarithmic time. The plan says for the n-th piece of each
length where it goes; Spark numbers the pieces and looks their places up. The
result is that of packing all documents of the corpus in one go, not of packing
parts of it apart.
"""

from __future__ import annotations

import os
import unicodedata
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
from reelstats.llm.running import with_total_before

CAPACITY = 2048


def lowered(word: str) -> str:
    """``word`` in lower case if that changes its letters one by one, as the vocabulary's normalizer does."""
    low = word.lower()
    return low if len(low) == len(word) and "\u03a3" not in word else word


class WordIds(ChunkCodes):
    """Token ids of space-separated chunks of text.

    The vocabulary's pre-tokenizer never joins text across white space, so a
    text's ids are those of its chunks in a row.
    """

    def __init__(self, path: str, limit: int = 1_200_000):
        super().__init__(limit)
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        ends = [i for t, i in self.model.get_vocab().items() if t.endswith("</w>")]
        self.ends_word = np.zeros(self.model.get_vocab_size(), bool)
        self.ends_word[ends] = True

    def __missing__(self, chunk: str) -> bytes:
        # A few letters end in an accent once they are normalized, which joins the mark.
        if chunk[-1:] in (",", ".") and unicodedata.normalize("NFC", chunk[-2:-1]).lower()[-1:].isalpha():
            return self[chunk[:-1]] + self[chunk[-1]]
        if chunk.isalpha() and lowered(chunk) != chunk:
            return self[lowered(chunk)]
        ids = self[chunk] = array("I", self.model.encode(chunk, add_special_tokens=False).ids).tobytes()
        return ids

    def learn(self, chunks: list[str]) -> None:
        """Encode new plain words together, which is quicker than one by one."""
        super().learn(chunks)
        plain = {lowered(c.rstrip(",.")) for c in chunks if c not in self}
        plain = [c for c in plain if c not in self and c.isalpha()]
        for k in range(0, len(plain), 1000):
            words = plain[k:k + 1000]
            ids = np.array(self.model.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
            stops = np.flatnonzero(self.ends_word[ids]) + 1
            if len(stops) == len(words):  # else some word has several parts; it is encoded alone later
                data, ends = ids.tobytes(), (4 * stops).tolist()
                self.update(zip(words, (data[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return super().encode(pc.replace_substring(texts, "\n", " "))


_WORD_IDS: dict[str, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens.

    A document is its text's ids and then ``end_id``; a null text counts as
    empty. Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    ids before the piece), ``length``, ``ids_crc32`` over the piece's ids as
    little-endian 32-bit numbers, and, unless only places are wanted, the ``ids``.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
        *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else []),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = _WORD_IDS.get(tokenizer_file) or _WORD_IDS.setdefault(tokenizer_file, WordIds(tokenizer_file))
        last = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, at = words.encode(pc.fill_null(rows.column("text"), ""))
                owner, piece, start, length, crc, parts = [], [], [], [], [], []
                for k in range(rows.num_rows):
                    data = ids[at[k]:at[k + 1]].tobytes() + last
                    for n, begin in enumerate(range(0, len(data), 4 * capacity)):
                        part = data[begin:begin + 4 * capacity]
                        owner.append(k)
                        piece.append(n)
                        start.append(begin // 4)
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
                        if with_ids:
                            parts.append(part)
                own_ids = [pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4"))
                )] if with_ids else []
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()), *own_ids,
                ], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class OpenSequences:
    """Runs of open sequences by the room they have left, in a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        at = self.leaves + room
        while at:
            self.filled[at] += change
            at //= 2

    def add(self, room: int, first: int, n: int) -> None:
        if room and n:
            self.runs[room].append((first, n))
            self._count(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self.runs[room].pop()

    def tightest(self, least: int) -> int | None:
        """The smallest room of at least ``least`` that an open sequence has."""
        at = self.leaves + least
        if self.filled[at]:
            return least
        while at > 1 and (at % 2 or not self.filled[at + 1]):
            at //= 2
        if at <= 1:
            return None
        at += 1
        while at < self.leaves:
            at = 2 * at + (not self.filled[2 * at])
        return at - self.leaves


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best fit decreasing over ``counts`` pieces per length.

    Returns rows (length, rank, each, sequence, offset), ordered by length and rank: from
    the piece numbered ``rank`` among those of its length on, ``each`` pieces go into every
    sequence, from number ``sequence`` on, the first at ``offset``.
    """
    still_open, plan, made = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = still_open.tightest(length)
            if room is None:
                room, first, n = capacity, made, -(-left // (capacity // length))
                made += n
            else:
                first, n = still_open.take(room)
            each = room // length
            full = min(n, left // each)
            plan.append((length, rank, each, first, capacity - room))
            still_open.add(room - each * length, first, full)
            rank, left = rank + full * each, left - full * each
            if full < n and left:  # fewer pieces than one more sequence holds
                still_open.add(room - left * length, first + full, 1)
                full, left = full + 1, 0
            if room < capacity:
                still_open.add(room, first + full, n - full)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed by best fit decreasing.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and
    should be a written table. Rows that are equal in all of these are packed
    one by one. An empty table gives an empty result.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_packing(counts, capacity)
    keys = (plan[:, 0] << 45) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows = plan[np.searchsorted(keys, (length.to_numpy() << 45) + rank.to_numpy(), "right") - 1]
        nth = rank.to_numpy() - rows[:, 1]
        return pd.DataFrame({"sequence_id": rows[:, 3] + nth // rows[:, 2], "offset": rows[:, 4] + nth % rows[:, 2] * rows[:, 0]})

    ranked = with_total_before(pieces.withColumn("_one", F.lit(1)), ["length"], ["doc_id", "piece"], "_one", "_rank")
    placed = ranked.withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """The pieces of all documents, and where each goes in sequences of ``capacity`` tokens.

    A sequence is the ``ids`` of its pieces in the order of their ``offset``.
    Only documents longer than a sequence are cut. See `token_pieces` and
    `pack_pieces` for the columns; other columns of ``docs`` are left out.
    """
    pieces = tables.written(token_pieces(docs, tokenizer_file or tokenizer_path(), capacity=capacity, with_ids=with_ids), "token_pieces")
    return pack_pieces(pieces, capacity)


def pack_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places and checksums of the pieces, without their ids."""
    return pack_documents(tables.documents(spark, base_dir), with_ids=False)
