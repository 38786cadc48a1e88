"""Quality rules on repetition: how much of a text lies in lines and word runs that it repeats.

Rolling hashes give a number for every run of 5 to 10 words, each length from
the one before. A run is repeated if its number occurs twice in a text. Only
where a shorter run is repeated can a longer one be, so most texts are sorted
once. What counts are the characters inside repeated runs, each once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstats.llm import tables
from reelstats.llm.chunks import slices
from reelstats.llm.words import FACTOR, Words, distinct, hashes, mixed, separators, text_bytes

KINDS = separators(b" \t\v\f\r", b"\n")
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Largest share of a text's word characters that may lie in repeated runs of so many words.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's lines that may be repeats of earlier ones, and of its characters inside them.
LINE_LIMIT, LINE_CHARS_LIMIT = 0.30, 0.20
BASE_RUN, BASE_SHARE, BASE_WORDS = 8, 30, 20


def twice(values: np.ndarray) -> np.ndarray:
    """Which ``values`` occur more than once."""
    ordered = np.sort(values)
    repeated = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(repeated, values), len(repeated) - 1)
    return repeated[place] == values


def repeated_runs(words: Words, lengths: range) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, which words lie in a run of so many words that their text has twice or more."""
    value, n = hashes(words.distinct)[words.codes], len(words)
    rolling, at = mixed(words.row.astype(np.uint64)), np.arange(n)
    stop = words.first[1:][words.row]
    for length in range(1, lengths[-1] + 1):
        # One more word: the number of the run so far moves up, the new word comes in below.
        inside = at + length <= stop[at]
        at, rolling = at[inside], rolling[inside]
        rolling = rolling * np.uint64(FACTOR) + value[at + length - 1]
        if length in lengths:
            found = twice(mixed(rolling))
            at, rolling = at[found], rolling[found]
            edges = np.bincount(at, minlength=n + 1) - np.bincount(at + length, minlength=n + 1)
            yield length, np.cumsum(edges)[:n] > 0


def measured(texts: pa.Array) -> dict[str, np.ndarray]:
    """All measures of each text; shares are 0 where a text has no words."""
    data, bounds = text_bytes(texts)
    words = Words(texts, KINDS)

    def total(amounts: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(amounts, dtype=np.int64)])[edges])

    chars = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
    out = {
        "n_words": np.diff(words.first), "word_chars": total(chars, words.first), "n_symbols": total(SYMBOLS[data], bounds),
    }
    most = np.maximum(out["word_chars"], 1)
    for length, covered in repeated_runs(words, range(min(RUN_LIMITS), max(RUN_LIMITS) + 1)):
        out[f"run_{length}"] = total(chars * covered, words.first) / most
        if length == BASE_RUN:
            out["n_repeat_words"] = total(covered, words.first)

    # A line's number is that of its words' section.
    lines = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), "\n").flatten().dictionary_encode().indices.to_numpy()
    filled, first_word = np.unique(words.section, return_index=True)
    row = words.row[first_word]
    repeat = np.ones(len(filled), bool)
    repeat[np.unique(row * (len(lines) + 1) + lines[filled], return_index=True)[1]] = False
    line_chars = total(chars, np.append(first_word, len(words)))
    out["n_dup_lines"] = np.bincount(row, repeat, len(texts)).astype(np.int64)
    out["dup_lines"] = out["n_dup_lines"] / np.maximum(np.bincount(row, minlength=len(texts)), 1)
    out["dup_line_chars"] = np.bincount(row, repeat * line_chars, len(texts)) / most
    return out


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["dup_lines", "dup_line_chars", *(f"run_{n}" for n in RUN_LIMITS)]


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (``doc_id``, ``text``), whole texts.

    ``n_symbols`` counts ``#*$%&|<>``; ``n_dup_lines`` the lines with a word
    that equal an earlier line; ``n_repeat_words`` the words in runs of eight
    that occur twice or more. ``base_failed``: under 20 words, or more than 30 %
    of them in such runs. ``kept``: not so, and all shares are within their
    limits: ``dup_lines`` of the lines, ``dup_line_chars`` of the characters in
    them, ``run_5`` to ``run_10`` of the characters in repeated runs. Null and
    empty texts have no words and fail. Repeated rows each get their own row.
    """
    schema = T.StructType([
        docs.select("doc_id").schema["doc_id"], *(T.StructField(c, T.LongType()) for c in COUNTS),
        T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType()),
        *(T.StructField(c, T.DoubleType()) for c in SHARES),
    ])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                m = measured(rows.column("text"))
                failed = (m["n_words"] < BASE_WORDS) | (100 * m["n_repeat_words"] > BASE_SHARE * m["n_words"])
                kept = ~failed & (m["dup_lines"] <= LINE_LIMIT) & (m["dup_line_chars"] <= LINE_CHARS_LIMIT)
                for length, limit in RUN_LIMITS.items():
                    kept &= m[f"run_{length}"] <= limit
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *(pa.array(m[c], pa.int64()) for c in COUNTS), pa.array(failed), pa.array(kept),
                     *(pa.array(m[c], pa.float64()) for c in SHARES)], names=schema.names,
                )

    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def repetition_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return repetition_rules(tables.documents(spark, base_dir))
