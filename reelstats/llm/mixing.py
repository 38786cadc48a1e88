"""Mixing of overlapping sources to target sizes by min-cost flow.

Documents with the same set of sources are alike to the mix, so the flow runs
between these membership patterns and the sources, not between documents.
Words flow from a pattern into the quotas of its sources; the first use of a
pattern's words costs least and each repetition costs more, so the cheapest
flow meets the quotas with as few repeats as it can, spread evenly. Spark adds
up the patterns and then picks the documents: laid end to end in a seeded
order, a pattern's documents fill the stretches that the flow gave each source.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm import tables
from reelstats.llm.running import with_total_before

WORD = r"[^\x20\x09-\x0D]+"
SPARES = 3


def capped_shares(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """``total`` shared by ``weights``, none above ``most`` times its size; the excess is shared again."""
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        rest = total - sum(targets[i] for i in range(len(sizes)) if i not in free)
        weight = sum(weights[i] for i in sorted(free))
        over = {i for i in free if rest * weights[i] / weight > most * sizes[i]}
        for i in over or free:
            targets[i] = float(most * sizes[i]) if over else rest * weights[i] / weight
        free = free - over if over else set()
    return targets


class Network:
    """Cheapest flow by successive shortest paths; arcs are [to, room, cost, twin]."""

    def __init__(self, nodes: int):
        self.arcs: list[list[list]] = [[] for _ in range(nodes)]

    def arc(self, a: int, b: int, room: int, cost: int = 0) -> list:
        there, back = [b, room, cost, None], [a, 0, -cost, None]
        there[3], back[3] = back, there
        self.arcs[a].append(there)
        self.arcs[b].append(back)
        return there

    def run(self, source: int, sink: int) -> None:
        while True:
            cost, by, queue, waits = {source: 0}, {}, deque([source]), {source}
            while queue:
                a = queue.popleft()
                waits.discard(a)
                for arc in self.arcs[a]:
                    if arc[1] and cost[a] + arc[2] < cost.get(arc[0], float("inf")):
                        cost[arc[0]], by[arc[0]] = cost[a] + arc[2], arc
                        if arc[0] not in waits:
                            waits.add(arc[0])
                            queue.append(arc[0])
            if sink not in by:
                return
            path, at = [], sink
            while at != source:
                path.append(by[at])
                at = by[at][3][0]
            flow = min(arc[1] for arc in path)
            for arc in path:
                arc[1] -= flow
                arc[3][1] += flow


def route(patterns: list[tuple[tuple, int]], quotas: dict, repeats: int) -> list[dict]:
    """Words that each pattern gives each of its sources.

    ``patterns`` are (sources, words); a pattern gives at most ``repeats``
    times its words, and the k-th use of a word costs k.
    """
    names = list(quotas)
    at = {s: 1 + len(patterns) + k for k, s in enumerate(names)}
    sink = 1 + len(patterns) + len(names)
    net, given = Network(sink + 1), []
    for p, (sources, words) in enumerate(patterns):
        for k in range(repeats):
            net.arc(0, 1 + p, words, k + 1)
        given.append({s: net.arc(1 + p, at[s], repeats * words) for s in sources if s in at})
    for s in names:
        net.arc(at[s], sink, quotas[s])
    net.run(0, sink)
    return [{s: arc[3][1] for s, arc in g.items()} for g in given]


def mix_sources(docs: DataFrame, quotas: dict, repeats: int = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes each document, and for which of its sources.

    ``docs`` is a written table with ``doc_id``, ``size`` (long, from 0) and
    ``sources`` (array; a null in it is a source of its own, a null array none).
    ``quotas`` has the words each source should give. Returns ``doc_id``,
    ``size``, ``sources`` and ``taken_for``: the source of each copy taken, at
    most ``repeats``. Documents are taken whole, in an order that ``seed`` and
    the ids alone decide. Equal rows are taken one by one. What a source lacks
    since whole documents don't fill it up is made good from a few spare
    documents of each magnitude. The number of distinct source sets has to fit
    the driver; the number of documents doesn't matter.
    """
    keyed = docs.select("doc_id", "size", "sources", F.coalesce(F.to_json(F.array_sort(F.array_distinct("sources"))), F.lit("")).alias("_pattern"))
    found = keyed.groupBy("_pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("words")).orderBy("_pattern").collect()
    given = route([(tuple(dict.fromkeys(r["sources"] or ())), r["words"]) for r in found], quotas, repeats)
    stretches, ends = {}, {}
    for r, flows in zip(found, given, strict=True):
        at, own = 0, []
        for s, words in flows.items():
            if words:
                own.append((at, at + words, s))
                at += words
        stretches[r["_pattern"]], ends[r["_pattern"]] = own, r["words"]
    source_type = docs.schema["sources"].dataType.elementType
    lines = docs.sparkSession.createDataFrame(
        [(p, ends[p], own) for p, own in stretches.items()],
        T.StructType([
            T.StructField("_pattern", T.StringType()), T.StructField("_words", T.LongType()),
            T.StructField("_own", T.ArrayType(T.StructType([T.StructField("low", T.LongType()), T.StructField("high", T.LongType()), T.StructField("source", source_type)]))),
        ]),
    )
    placed = with_total_before(keyed, ["_pattern"], ["doc_id"], "size", "_at", seed).join(lines, "_pattern")
    # Copy k of a document lies k times the pattern's words further on; it is taken where it lies within one stretch.
    copies = ", ".join(f"filter(_own, x -> size > 0 AND _at + {k} * _words >= x.low AND _at + {k} * _words + size <= x.high)" for k in range(repeats))
    taken = tables.written(
        placed.select("doc_id", "size", "sources", "_pattern", "_at", F.expr(f"transform(flatten(array({copies})), x -> struct(x.source AS source))").alias("_for")), "mix"
    )
    return _filled_up(taken, stretches, repeats, seed).select(
        "doc_id", "size", "sources", F.transform("_for", lambda x: x["source"]).alias("taken_for")
    )


def _filled_up(taken: DataFrame, stretches: dict, repeats: int, seed: int) -> DataFrame:
    """``taken`` with one more copy of some spare documents where a stretch isn't full."""
    got = taken.select("_pattern", "size", F.explode("_for").alias("f")).groupBy("_pattern", F.col("f.source").alias("source")).agg(F.sum("size").alias("words"))
    got = {(r["_pattern"], r["source"]): r["words"] for r in got.collect()}
    order = F.struct(F.xxhash64("doc_id", F.lit(seed + 1)), "_at", "size")
    spare = (
        taken.where((F.size("_for") < repeats) & (F.col("size") > 0))
        .groupBy("_pattern", F.floor(F.log2("size")).alias("magnitude"), F.pmod(F.xxhash64("doc_id"), F.lit(SPARES)).alias("part"))
        .agg(F.min(order).alias("d")).select("_pattern", "d._at", "d.size")
    )
    spares: dict = {}
    for r in spare.collect():
        spares.setdefault(r["_pattern"], []).append((r["size"], r["_at"]))
    more = []
    for pattern, own in stretches.items():
        left = sorted(spares.get(pattern, ()), reverse=True)
        for low, high, source in own:
            lack = high - low - got.get((pattern, source), 0)
            for one in list(left):
                if one[0] <= lack:
                    lack -= one[0]
                    left.remove(one)
                    more.append((pattern, one[1], (source,)))
    schema = T.StructType([
        T.StructField("_pattern", T.StringType()), T.StructField("_at", T.LongType()),
        T.StructField("_more", taken.schema["_for"].dataType.elementType),
    ])
    # At most a few documents for each source set and magnitude; where one begins on its line tells it from all others.
    extra = F.broadcast(taken.sparkSession.createDataFrame(more, schema))
    joined = taken.join(extra, (F.col("size") > 0) & (taken["_pattern"] == extra["_pattern"]) & (taken["_at"] == extra["_at"]), "left")
    return joined.select("doc_id", "size", "sources", F.when(F.col("_more").isNull(), F.col("_for")).otherwise(F.concat("_for", F.array("_more"))).alias("_for"))


def weighted_mix(docs: DataFrame, weights: tuple = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """A mix of ``share`` times all words, weighted by source.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Sources in code point
    order, null last, take ``weights`` in turn; none gives more than ``most``
    times its words. Returns per row ``doc_id``, ``size`` (words), ``source``,
    ``source_size``, ``target`` (its source's) and ``taken`` (words, with
    repeats). A null text has no words; an empty table gives an empty result.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = tables.written(docs.select("doc_id", words.alias("size"), F.array("source").alias("sources")), "document_sizes")
    found = {r["s"]: r["words"] for r in sized.groupBy(F.col("sources")[0].alias("s")).agg(F.sum("size").alias("words")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    sizes = [found[s] for s in names]
    targets = capped_shares(sizes, [weights[k % len(weights)] for k in range(len(names))], share * sum(sizes), most)
    mixed = mix_sources(sized, {s: round(t) for s, t in zip(names, targets, strict=True)}, most, seed)
    per_source = docs.sparkSession.createDataFrame(
        list(zip(names, sizes, targets, strict=True)), "_source string, source_size long, target double"
    )
    return mixed.join(per_source, F.col("sources")[0].eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", F.col("_source").alias("source"), "source_size", "target",
        (F.col("size") * F.size("taken_for")).alias("taken"), F.size("taken_for").alias("copies"),
    )


def weighted_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weighted_mix(tables.read_table(spark, base_dir, "documents").select("doc_id", "text", "source"))
