"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon turns the words of a clause into symbols: insult, threat, target,
negation, reporting verb, other. Small transducers rewrite and weigh the
symbols one after the other - a negated insult counts little, a reported one
half, one aimed at a target more - and are composed into a single machine. A
threat keeps what was said before it until its target follows. Since "you idiot,
he said" reports as well, a second machine reads the clause from its end. Only clauses with an insult or a threat are read;
an Aho-Corasick automaton finds them. A document's score is the sum over its
matched clauses, turned into a probability.

The insults are a short list of common ones and word beginnings that labelled
documents show to be toxic, which also covers languages without a list.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import tables
from reelstats.llm.labelled import held_out, labelled_sample

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult", "threat", "target", "negation", "report", "other"

#: Common insults, with the threats and function words of the same four languages.
INSULTS = """idiot moron imbecile stupid loser scum trash clown worthless pathetic disgusting dumbass bastard
dummkopf trottel arschloch vollidiot imbécile crétin connard salaud estúpido imbécil gilipollas cabrón""".split()
THREATS = "kill murder strangle shoot stab hurt destroy umbringen töten assassiner matarte".split()
WORDS = {
    TARGET: "you your yourself he she they him her them u du dich dir ihr sie tu toi vous te tú usted ustedes".split(),
    NEGATION: "not no never isn't aren't wasn't don't nobody nicht kein keine nie pas jamais nunca jamás".split(),
    REPORT: "said says wrote writes quoted called reported claimed sagte schrieb dit écrit dijo escribió".split(),
}
CLAUSE_END = re.compile(r"[.!?;\n]")
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
PREFIXES = range(4, 13)


class Transducer:
    """A deterministic weighted transducer: ``step(state, symbol)`` gives next state, output symbol and factor."""

    def __init__(self, step: Callable, start=0):
        self.start, self.arcs, self.step = start, {}, step

    def __call__(self, state, symbol: str) -> tuple:
        arc = self.arcs.get((state, symbol))
        if arc is None:
            arc = self.arcs[state, symbol] = self.step(state, symbol)
        return arc

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one writes."""

        def step(state, symbol):
            a, out, factor = self(state[0], symbol)
            b, out, more = other(state[1], out)
            return (a, b), out, factor * more

        return Transducer(step, (self.start, other.start))


def within(opener: str, words: int, factor: float, of: tuple = (INSULT, THREAT)) -> Transducer:
    """Weighs ``of`` by ``factor`` up to ``words`` words after ``opener``."""

    def step(left, symbol):
        if symbol == opener:
            return words, symbol, 1.0
        return max(0, left - 1), symbol, factor if left and symbol in of else 1.0

    return Transducer(step)


def threats_need_targets(words: int = 3) -> Transducer:
    """A threat counts once its target follows; until then it is an ordinary word."""

    def step(left, symbol):
        if symbol == THREAT:
            return words, OTHER, 1.0
        if symbol == TARGET and left:
            return 0, THREAT, 1.0
        return max(0, left - 1), symbol, 1.0

    return Transducer(step)


def grammar() -> Transducer:
    return (
        within(NEGATION, 4, 0.2).then(within(REPORT, 12, 0.5)).then(within(TARGET, 5, 1.5)).then(threats_need_targets())
    )


def reported_after() -> Transducer:
    """Reads a clause from its end: weighs insults and threats by a reporting verb that follows."""
    return within(REPORT, 4, 0.5)


class ClauseScorer:
    """Scores texts by the clauses that the grammar matches. ``weights``: word beginning to (symbol, weight)."""

    def __init__(self, weights: dict[str, tuple[str, float]]):
        import ahocorasick

        self.weights, self.machine, self.backwards, self.finder = weights, grammar(), reported_after(), ahocorasick.Automaton()
        self.symbols = {w: s for s, words in WORDS.items() for w in words}
        self.lengths = sorted({len(w) for w in weights}, reverse=True)
        for w in weights:
            self.finder.add_word(w, len(w))
        self.finder.make_automaton()

    def clause(self, text: str) -> float:
        read = []
        for word in TOKEN.findall(text):
            found = next((self.weights[word[:n]] for n in self.lengths if word[:n] in self.weights), None)
            read.append(found or (self.symbols.get(word, OTHER), 0.0))
        after, state = [], self.backwards.start
        for symbol, _ in reversed(read):
            state, _, factor = self.backwards(state, symbol)
            after.append(factor)
        total, state, threat = 0.0, self.machine.start, 0.0
        for (symbol, weight), later in zip(read, reversed(after), strict=True):
            state, out, factor = self.machine(state, symbol)
            if symbol == THREAT:
                threat = weight * factor * later
            if out == INSULT:
                total += weight * factor * later
            elif out == THREAT:  # its target is reached
                total += threat
        return total

    def __call__(self, text: str | None) -> float:
        text, total, done = (text or "").lower(), 0.0, 0
        if not self.weights:
            return total
        for end, length in self.finder.iter(text):
            begin = end - length + 1
            if begin < done or begin and text[begin - 1].isalpha():
                continue
            # From the last clause end before the word to the first after it.
            for found in CLAUSE_END.finditer(text, done, begin):
                done = found.end()
            stop = CLAUSE_END.search(text, end)
            clause = text[done:stop.start() if stop else len(text)]
            done += len(clause)
            total += self.clause(clause)
        return total


def _beginnings(text: str | None) -> set[str]:
    words = {w for w in TOKEN.findall((text or "").lower()) if len(w) >= PREFIXES[0]}
    return {w[:n] for w in words for n in PREFIXES if n <= len(w)}


def learn_lexicon(train: DataFrame) -> dict[str, tuple[str, float]]:
    """Weights of the listed insults and of word beginnings that mark toxic rows of ``train`` (text, toxic).

    A beginning is kept if chance hardly explains how often it meets toxic
    rather than clean documents. Near copies count once: a document's family is
    the least hash of its words. Beginnings too rare to be kept even if no clean
    document had them stay out of the driver.
    """

    def in_toxic(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = defaultdict(set)
        for frame in frames:
            for text in frame["text"]:
                found = _beginnings(text)
                family = min((zlib.crc32(b.encode()) for b in found), default=0)
                for b in found:
                    seen[b].add(family)
        if seen:
            yield pd.DataFrame({"b": list(seen), "families": [list(v) for v in seen.values()]})

    sizes = {r["toxic"]: r["count"] for r in train.groupBy("toxic").count().collect()}
    p, n = sizes.get(1, 0), sizes.get(0, 0)
    found = tables.written(
        train.where("toxic = 1").select("text").mapInPandas(in_toxic, "b string, families array<long>")
        .groupBy("b").agg(F.size(F.array_distinct(F.flatten(F.collect_list("families")))).alias("n")).where("n >= 4"),
        "toxic_beginnings",
    )
    rate, bar = (p + 1) / (p + n + 2), math.log(found.count() + 1) + 5
    telling = found.where((F.col("n") * -math.log(rate) > bar) | F.col("b").isin(INSULTS + THREATS))
    toxic = {r["b"]: r["n"] for r in telling.collect()}
    wanted = set(toxic) | set(INSULTS) | set(THREATS)

    def in_clean(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(_beginnings(text) & wanted)
        if seen:
            yield pd.DataFrame({"b": list(seen), "n": list(seen.values())})

    clean = {
        r["b"]: r["n"] for r in train.where("toxic = 0").select("text").mapInPandas(in_clean, "b string, n long")
        .groupBy("b").agg(F.sum("n").alias("n")).collect()
    }

    def surprise(b: str) -> float:
        k, m = toxic[b], toxic[b] + clean.get(b, 0)
        return 0.0 if k / m <= rate else k * math.log(k / m / rate) + ((m - k) * math.log((1 - k / m) / (1 - rate)) if m > k else 0)

    marked = {b for b in toxic if surprise(b) > bar and toxic[b] > 9 * clean.get(b, 0)}
    # Of beginnings that hold each other: the shortest that no single longer one stands for.
    longer = Counter()
    for b in marked:
        longer[b[:-1]] = max(longer[b[:-1]], toxic[b])
    kept: set[str] = set()
    for b in sorted(marked, key=len):
        if longer[b] < 0.9 * toxic[b] and not any(b[:k] in kept for k in range(PREFIXES[0], len(b))):
            kept.add(b)

    def weight(b: str) -> float:
        return max(0.1, math.log((toxic.get(b, 0) + 1) / (p + 10) / ((clean.get(b, 0) + 0.1) / (n + 10))))

    listed = {w: (s, weight(w) if p and n else 3.0) for s, words in ((INSULT, INSULTS), (THREAT, THREATS)) for w in words}
    return listed | {b: (INSULT, weight(b)) for b in kept}


def fit_logistic(x: np.ndarray, y: np.ndarray, decay: float = 1e-3, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression by Newton's method."""
    features, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (p - y) / len(y) + decay * w
        bend = (features * (p * (1 - p))[:, None]).T @ features / len(y) + decay * np.eye(2)
        w -= np.linalg.solve(bend, slope)
    return float(w[0]), float(w[1])


def squashed(total: np.ndarray) -> np.ndarray:
    return np.log1p(np.asarray(total, float))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 12_000) -> Callable[[Column], Column]:
    """Fits lexicon and scale on ``labels`` (doc_id, toxic); returns text to score.

    The score is 0 to 1. Null and empty texts score as texts without a match.
    Without labels of both kinds the listed words decide.
    """
    train = tables.written(labelled_sample(docs, labels, "toxic", rows_per_class), "toxicity_train")
    weights = learn_lexicon(train)

    @F.pandas_udf("double")
    def total(texts: pd.Series) -> pd.Series:
        scorer = ClauseScorer(weights)
        return texts.map(scorer).astype(float) if len(texts) else pd.Series([], dtype=float)

    fitted = train.select(total("text").alias("x"), "toxic").toPandas()
    slope, offset = 3.0, -3.0
    if fitted["toxic"].nunique() == 2:
        slope, offset = fit_logistic(squashed(fitted["x"]), fitted["toxic"].to_numpy(float))
    if slope <= 0:
        slope, offset = 3.0, -3.0
    return lambda text: 1 / (1 + F.exp(-(slope * F.log1p(total(text)) + offset)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, reject: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``reject`` on) of every row of ``docs``."""
    score = train_toxicity(docs, labels.where(~held_out(folds, fold)))
    scored = docs.select("doc_id", held_out(folds, fold).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= reject).cast("int"))


def toxicity_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return toxicity_scores(tables.documents(spark, base_dir), tables.read_table(spark, base_dir, "labels").select("doc_id", "toxic"))
