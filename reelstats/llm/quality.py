"""Quality scores from random-indexing word vectors and a small network.

Random indexing (Kanerva et al.; Sahlgren): every word has a fixed sparse
random index vector, and its word vector is the sum of the index vectors of the
words around it over the whole corpus. One pass of adding builds the vectors,
in parts that Spark sums up. A document is the mean of its words' vectors; a
two-layer network, trained on labelled documents, turns it into a probability,
which a temperature fitted on rows set aside calibrates.

Words are hashed to a fixed number of rows, so the model has the same size for
any corpus. Runs of symbols are words too, and a word that repeats the one
before counts as a word of its own, for both tell prose from noise.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import tables
from reelstats.llm.chunks import ChunkCodes, slices
from reelstats.llm.labelled import held_out, labelled_sample

ROWS, WIDTH, NONZERO, WINDOW = 1 << 14, 64, 4, 2
REPEATED = 0
TOKEN = re.compile(r"\w+|[^\w\s]+")


class HashedWords(ChunkCodes):
    """Words and symbol runs of a chunk as rows of the word-vector table."""

    def __missing__(self, chunk: str) -> bytes:
        codes = self[chunk] = array("I", [1 + zlib.crc32(t.encode()) % (ROWS - 1) for t in TOKEN.findall(chunk)]).tobytes()
        return codes


_WORDS = HashedWords(300_000)


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the texts' words, and where each text's begin and end."""
    codes, at = _WORDS.encode(pc.fill_null(texts, ""))
    again = np.zeros(len(codes), bool)
    again[1:] = codes[1:] == codes[:-1]
    again[at[:-1][at[:-1] < len(codes)]] = False
    return np.where(again, REPEATED, codes).astype(np.int64), at


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero entries of every row's index vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, WIDTH, (ROWS, NONZERO)), rng.choice([-1.0, 1.0], (ROWS, NONZERO))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit word vectors from the contexts in all of ``docs``' texts, each with its own index vector added."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (place, sign), total = index_vectors(), np.zeros(ROWS * WIDTH)
        for batch in batches:
            for part in slices(batch):
                rows, at = word_rows(part.column("text"))
                text = np.repeat(np.arange(len(at) - 1), np.diff(at))
                for gap in range(1, WINDOW + 1):
                    near = text[gap:] == text[:-gap]
                    a, b = rows[:-gap][near], rows[gap:][near]
                    for word, other in ((a, b), (b, a)):
                        for k in range(NONZERO):
                            total += np.bincount(word * WIDTH + place[other, k], sign[other, k], ROWS * WIDTH)
        total = total.reshape(ROWS, WIDTH)
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype(np.int32)), *(pa.array(total[seen, k].astype(np.float32)) for k in range(WIDTH))], names=["row", *columns]
        )

    columns = [f"v{k}" for k in range(WIDTH)]
    parts = docs.select("text").mapInArrow(add_up, "row int, " + ", ".join(f"{c} float" for c in columns))
    summed = parts.groupBy("row").agg(*(F.sum(c).cast("float").alias(c) for c in columns)).toPandas()  # at most ROWS rows
    vectors = np.zeros((ROWS, WIDTH), np.float32)
    vectors[summed["row"]] = summed[columns].to_numpy()
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    place, sign = index_vectors()
    np.add.at(vectors, (np.arange(ROWS)[:, None], place), sign / NONZERO)
    return vectors


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros where there is no word."""
    out, batch = [], pa.RecordBatch.from_arrays([texts], names=["text"])
    for part in slices(batch, most=1 << 20):
        rows, at = word_rows(part.column("text"))
        sums = np.zeros((len(at) - 1, WIDTH), np.float32)
        some = np.flatnonzero(np.diff(at))
        if len(some):
            sums[some] = np.add.reduceat(vectors[rows], at[:-1][some], axis=0)
        out.append(sums / np.maximum(np.diff(at), 1)[:, None])
    return np.concatenate(out) if out else np.zeros((0, WIDTH), np.float32)


class Network:
    """Two layers with a calibrated output, trained by Adam on cross-entropy."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 3000, seed: int = 5):
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(y))
        aside, own = order[:len(y) // 5], order[len(y) // 5:]
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - self.mean) / self.scale
        self.w = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        m, v = [np.zeros_like(w) for w in self.w], [np.zeros_like(w) for w in self.w]
        for t in range(1, steps + 1):
            some = rng.choice(own, min(len(own), 256))
            inner = np.tanh(x[some] @ self.w[0] + self.w[1])
            error = (1 / (1 + np.exp(-np.clip(inner @ self.w[2] + self.w[3], -30, 30))) - y[some]) / len(some)
            back = np.outer(error, self.w[2]) * (1 - inner ** 2)
            slopes = [x[some].T @ back + 1e-3 * self.w[0], back.sum(axis=0), inner.T @ error + 1e-3 * self.w[2], error.sum(keepdims=True)]
            for k, g in enumerate(slopes):
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g ** 2
                self.w[k] -= 0.005 * (m[k] / (1 - 0.9 ** t)) / (np.sqrt(v[k] / (1 - 0.999 ** t)) + 1e-8)
        logit, truth = self._logit(x[aside]), y[aside]
        loss = lambda temperature: np.mean(np.logaddexp(0, np.where(truth == 1, -1, 1) * logit / temperature)) if len(truth) else 0
        self.temperature = min(np.geomspace(0.5, 8, 40), key=loss)

    def _logit(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.w[0] + self.w[1]) @ self.w[2] + self.w[3]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logit((x - self.mean) / self.scale) / self.temperature, -30, 30)))


def train_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = 8_000) -> Callable[[Column], Column]:
    """Fits word vectors on all ``docs`` and the network on ``labels`` (doc_id, quality); returns text to score.

    At most about ``rows_per_class`` labelled documents of either kind are
    used. Without both kinds every text scores 0.5. Null texts count as empty.
    """
    vectors = word_vectors(docs)

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(pooled(pa.array(texts, pa.string()), vectors)), dtype=object)

    sample = labelled_sample(docs, labels, "quality", rows_per_class).select(features("text").alias("x"), "quality").toPandas()
    if sample["quality"].nunique() < 2:
        return lambda text: F.lit(0.5)
    network = Network(np.stack(sample["x"].to_numpy()).astype(float), sample["quality"].to_numpy(float))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(network(pooled(pa.array(texts, pa.string()), vectors)), dtype=float)

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, accept: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (label 1 likelier when higher) and ``predicted`` of every row of ``docs``."""
    score = train_quality(docs, labels.where(~held_out(folds, fold)))
    scored = docs.select("doc_id", held_out(folds, fold).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= accept).cast("int"))


def quality_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_scores(tables.documents(spark, base_dir), tables.read_table(spark, base_dir, "labels").select("doc_id", "quality"))
