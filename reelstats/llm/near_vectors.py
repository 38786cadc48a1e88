"""Near-duplicate embeddings through a robust-pruned neighbour graph.

As in DiskANN's Vamana, the vectors of a region are nodes of one flat graph. It
is built on overlapping clusters: in each, a node links to near candidates, but
not to one that an already chosen neighbour lies closer to, which leaves short
and long links. The clusters' adjacency lists are joined, and every vector is
then looked up by a greedy search from the clusters' medoids that widens for as
long as much of what it sees is within range. An exact count for a sample of
the vectors audits the search, which is repeated with a wider beam where it
missed links. Cosines are checked in double precision.

A label with more vectors than one task should hold is cut into blocks of nearby
vectors. Each block is searched as above, and each two blocks that are near enough to
hold links are compared pair by pair, so no link is lost between them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm import tables
from reelstats.operators.components import connected_components

SIMILAR = 0.93
REGION, MOST_REGIONS = 8192, 4096
CLUSTER, CANDIDATES, RANDOM, DEGREE, SLACK = 1024, 48, 16, 24, 1.2
BEAM, AUDITED, RECALL = 32, 64, 0.99


def pruned_neighbours(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Up to ``DEGREE`` neighbours of each unit vector, -1 where there are fewer."""
    n = len(x)
    near = x @ x.T
    np.fill_diagonal(near, -2)
    width = min(CANDIDATES, n - 1)
    found = np.argpartition(-near, width - 1, axis=1)[:, :width] if width else np.zeros((n, 0), np.int64)
    found = np.concatenate([found, rng.integers(0, n, (n, RANDOM))], axis=1)
    sims = np.take_along_axis(near, found, axis=1)
    order = np.argsort(-sims, axis=1, kind="stable")
    found, sims = np.take_along_axis(found, order, axis=1), np.take_along_axis(sims, order, axis=1)
    open_, rows = sims > -2, np.arange(n)
    out = np.full((n, DEGREE), -1)
    for k in range(DEGREE):
        pick, some = open_.argmax(axis=1), open_.any(axis=1)
        chosen = found[rows, pick]
        out[some, k] = chosen[some]
        closer = SLACK * (1 - near[chosen[:, None], found]) <= 1 - sims
        open_ &= ~closer & (found != chosen[:, None])
    return out


def graph(x: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The joined adjacency lists of overlapping clusters, and the clusters' medoids."""
    k = -(-2 * len(x) // CLUSTER)
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(3):
        own = (x @ centres.T).argmax(axis=1)
        for c in range(k):
            if (own == c).any():
                centre = x[own == c].sum(axis=0)
                centres[c] = centre / max(np.linalg.norm(centre), 1e-12)
    close = np.argsort(-(x @ centres.T), axis=1)[:, :2]
    lists, medoids = [], []
    for c in range(k):
        members = np.flatnonzero((close == c).any(axis=1))
        if len(members):
            medoids.append(members[(x[members] @ centres[c]).argmax()])
            # A cluster of very many alike is linked in parts; the random links between clusters join them.
            for part in np.array_split(rng.permutation(members), -(-len(members) // (2 * CLUSTER))):
                own = pruned_neighbours(x[part], rng)
                lists.append((np.repeat(part, DEGREE), np.where(own < 0, -1, part[own]).ravel()))
    a, b = (np.concatenate([part[i] for part in lists]) for i in (0, 1))
    a, b = np.concatenate([a, np.arange(len(x))]), np.concatenate([b, rng.integers(0, len(x), len(x))])
    pairs = np.unique(a[b >= 0] * len(x) + b[b >= 0])
    a, b = pairs // len(x), pairs % len(x)
    starts = np.searchsorted(a, np.arange(len(x) + 1))
    joined = np.full((len(x), max(1, np.diff(starts).max())), -1)
    joined[a, np.arange(len(a)) - starts[a]] = b
    return joined, np.array(medoids)


def range_search(x: np.ndarray, links: np.ndarray, medoids: np.ndarray, queries: np.ndarray, least: float, beam: int) -> np.ndarray:
    """For each query (a node), which nodes the search finds with a similarity of ``least`` or more."""
    seen = np.full((len(queries), len(x)), -2.0, np.float32)
    done = np.zeros(seen.shape, bool)
    starts = np.concatenate([np.tile(medoids, (len(queries), 1)), queries[:, None]], axis=1)
    rows = np.arange(len(queries))
    seen[rows[:, None], starts] = np.einsum("qsd,qd->qs", x[starts], x[queries])
    while len(rows):
        beam = min(beam, len(x))
        now = seen[rows]
        best = np.argpartition(-now, beam - 1, axis=1)[:, :beam]
        value = np.where(done[rows[:, None], best], -2, np.take_along_axis(now, best, axis=1))
        step = np.argsort(-value, axis=1)[:, :max(4, beam // 8)]
        value, nodes = np.take_along_axis(value, step, axis=1), np.take_along_axis(best, step, axis=1)
        q, at = np.nonzero(value > -2)
        if not len(q):  # the beam is exhausted; it widens where half of it is within range
            rows = rows[(now >= least).sum(axis=1) > beam // 2] if beam < len(x) else rows[:0]
            beam *= 2
            if beam > len(x) // 32:  # comparing with all nodes takes less time and memory than so wide a search
                seen[rows] = x[queries[rows]] @ x.T
                break
            continue
        nodes = nodes[q, at]
        done[rows[q], nodes] = True
        to = links[nodes]
        q = np.repeat(rows[q], to.shape[1])
        to = to.ravel()
        new = to >= 0
        q, to = q[new], to[new]
        new = seen[q, to] == -2
        q, to = q[new], to[new]
        seen[q, to] = np.einsum("ij,ij->i", x[queries[q]], x[to])
    return seen >= least - 1e-5


def linked(vectors: np.ndarray, least: float = SIMILAR, seed: int = 3) -> np.ndarray:
    """Which of the nonzero ``vectors`` have a cosine of ``least`` or more, as a symmetric matrix."""
    exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    x, n, rng = exact.astype(np.float32), len(vectors), np.random.default_rng(seed)
    links, medoids = graph(x, rng)
    audit = rng.choice(n, min(n, AUDITED), replace=False)
    truth, beam = exact[audit] @ exact.T >= least, BEAM
    while True:
        found = np.zeros((n, n), bool)
        for k in range(0, n, 256):
            found[k:k + 256] = range_search(x, links, medoids, np.arange(k, min(n, k + 256)), least, beam)
        found |= found.T
        if (found[audit] & truth).sum() >= RECALL * truth.sum() or beam >= n:
            break
        beam *= 4
    for k in range(0, n, 256):
        a, b = np.nonzero(found[k:k + 256])
        for part in range(0, len(a), 1 << 18):
            i, j = a[part:part + (1 << 18)] + k, b[part:part + (1 << 18)]
            found[i, j] = np.einsum("ij,ij->i", exact[i], exact[j]) >= least
    np.fill_diagonal(found, False)
    return found | found.T


def crossing(rows: np.ndarray, cols: np.ndarray, least: float = SIMILAR) -> np.ndarray:
    """Which of the nonzero vectors ``rows`` have a cosine of ``least`` or more with which of ``cols``."""
    rows, cols = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (rows, cols))
    found = np.zeros((len(rows), len(cols)), bool)
    for k in range(0, len(rows), 256):
        found[k:k + 256] = rows[k:k + 256] @ cols.T >= least
    return found


def _totals(found: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """The sum of ``copies`` over each row's links, a few rows at a time as numbers need more room than the links."""
    return np.concatenate([found[k:k + 256] @ copies for k in range(0, len(found), 256)])


def _leaders(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column, a row that links lead to: the same for all that are linked; -1 without links."""
    rows, cols = np.full(found.shape[0], -1), np.full(found.shape[1], -1)
    for k in np.flatnonzero(found.any(axis=1)):
        step = np.array([k]) if rows[k] < 0 else np.zeros(0, np.int64)
        while len(step):
            rows[step] = k
            across = np.flatnonzero(found[step].any(axis=0) & (cols < 0))
            cols[across] = k
            step = np.flatnonzero(found[:, across].any(axis=1) & (rows < 0))
    return rows, cols


def _between_blocks(frame: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between two blocks, or within one, as a count for each vector and one that links lead to."""
    one = frame["block"] == frame["a"]
    same = frame["a"].iloc[0] == frame["b"].iloc[0]
    rows = frame[one].sort_values("first", ignore_index=True)
    cols = rows if same else frame[~one].sort_values("first", ignore_index=True)
    if not len(rows) or not len(cols):
        return pd.DataFrame({"first": frame["first"], "links": 0, "towards": frame["first"]})
    x, y = (np.stack(side["embedding"].to_numpy()).astype(np.float64) for side in (rows, cols))
    found = linked(x, least) if same else crossing(x, y, least)
    sides = []
    for side, leader, links in zip(
        (rows, cols), _leaders(found),
        (_totals(found, cols["copies"].to_numpy(np.int64)), 0 if same else _totals(found.T, rows["copies"].to_numpy(np.int64))), strict=True,
    ):
        towards = np.where(leader < 0, side["first"], rows["first"].to_numpy()[leader])
        sides.append(pd.DataFrame({"first": side["first"], "links": links, "towards": towards}))
    return pd.concat(sides)


def _block_pairs(located: DataFrame, centres: dict[str, np.ndarray], region: int, least: float) -> list[tuple]:
    """For each block (space, region, part): its number, and the pairs of blocks to compare that it is in.

    Two vectors are no further apart than ``least`` allows only if their regions'
    centres are no further apart than that and both regions' radii.
    """
    blocks: dict[str, list[tuple]] = {}
    for r in located.groupBy("space", "near.region").agg(F.count(F.lit(1)).alias("n"), F.max("near.angle").alias("radius")).collect():
        if r["space"] in centres:
            parts = -(-r["n"] // region)
            blocks.setdefault(r["space"], []).extend((r["region"], part, parts, r["radius"]) for part in range(parts))
    out = []
    for space, own in blocks.items():
        at, radius = np.array([b[0] for b in own]), np.array([b[3] for b in own])
        for k, (place, part, parts, _) in enumerate(own):
            apart = np.arccos(np.clip(centres[space][at] @ centres[space][place], -1, 1))
            meets = np.flatnonzero(apart <= radius + radius[k] + np.arccos(np.clip(least, -1, 1)) + 1e-3)
            pairs = [(min(k, m), max(k, m)) for m in {k, *meets.tolist()}]
            out.append((space, place, part, parts, k, pairs))
    return out


def _in_blocks(distinct: DataFrame, region: int, least: float) -> DataFrame:
    """``distinct`` with its ``block``, once for each pair of blocks (``a``, ``b``) to compare.

    A ``space`` (label and length) of up to ``region`` vectors is one block. A larger
    one is cut into regions around sampled vectors, and those into blocks of about ``region``.
    """
    sizes = {r["space"]: r["count"] for r in distinct.groupBy("space").count().collect()}
    many = {space: min(MOST_REGIONS, -(-n // region)) for space, n in sizes.items() if n > region}
    if not many:
        return distinct.withColumns({name: F.lit(0) for name in ("block", "a", "b")})
    share = F.lit(0.0)
    for space, k in many.items():
        share = F.when(F.col("space") == space, F.lit(k / sizes[space])).otherwise(share)
    drawn = distinct.where(F.pmod(F.xxhash64("first"), F.lit(1 << 30)) < share * (1 << 30)).select("space", "embedding").toPandas()
    centres = {}
    for space in many:
        own = drawn.loc[drawn["space"] == space, "embedding"]
        c = np.stack(own.to_numpy()).astype(np.float64) if len(own) else np.ones((1, int(space.split("/")[0])))
        centres[space] = c / np.linalg.norm(c, axis=1, keepdims=True)

    @F.pandas_udf("region int, angle double")
    def near(spaces: pd.Series, vectors: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(spaces), 2))
        for space in set(spaces) & set(centres):
            rows = np.flatnonzero(spaces == space)
            x = np.stack(vectors.to_numpy()[rows]).astype(np.float64)
            scores = x @ centres[space].T / np.linalg.norm(x, axis=1, keepdims=True)
            out[rows] = np.column_stack([scores.argmax(axis=1), np.arccos(np.clip(scores.max(axis=1), -1, 1))])
        return pd.DataFrame({"region": out[:, 0].astype(np.int32), "angle": out[:, 1]})

    located = distinct.withColumn("near", near("space", "embedding"))
    meets = distinct.sparkSession.createDataFrame(
        _block_pairs(located, centres, region, least), "_space string, _region int, _part long, _parts long, block int, pairs array<struct<a:int,b:int>>"
    )
    part = F.pmod(F.xxhash64("first", F.lit(7)), F.col("_parts"))
    alone = F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))
    placed = located.join(F.broadcast(meets), (F.col("space") == F.col("_space")) & (F.col("near.region") == F.col("_region")) & (part == F.col("_part")), "left")
    return placed.select(*distinct.columns, F.coalesce("block", F.lit(0)).alias("block"), F.explode(F.coalesce("pairs", alone)).alias("p")).select("*", "p.a", "p.b").drop("p")


def near_vector_classes(vectors: DataFrame, least: float = SIMILAR, region: int = REGION) -> DataFrame:
    """Links and components of ``vectors`` (vec_id, label, embedding), compared within equal labels.

    Returns for every row ``vec_id``, ``n_links`` (other vectors with a cosine
    of ``least`` or more), ``component_id`` (the least id that links lead to) and
    ``kept`` (whether that is its own). Rows with a null label, or whose vector is
    null, zero or holds null or non-finite numbers, have no links; nor have
    vectors of different lengths. Equal vectors are searched once and count each.
    """
    single = vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType())
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & sound)
    key = ["label", "embedding"]
    distinct = tables.written(usable.groupBy(*key).agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct_vectors")
    space = F.concat(F.size("embedding"), F.lit("/"), F.col("label").cast("string"))
    placed = _in_blocks(distinct.withColumn("space", space), region, least)
    id_type = vectors.schema["vec_id"].dataType
    schema = T.StructType([T.StructField("first", id_type), T.StructField("links", T.LongType()), T.StructField("towards", id_type)])
    found = tables.written(
        placed.groupBy("space", "a", "b").applyInPandas(lambda frame: _between_blocks(frame, least), schema), "vector_links"
    )
    classes = connected_components(found.select("first", "towards"), "first", "towards")
    per_vector = (
        distinct.join(found.groupBy("first").agg(F.sum("links").alias("links")), "first")
        .join(classes, F.col("first") == F.col("node"), "left")
        .select(*key, F.coalesce("component", "first").alias("component"), (F.col("links") + F.col("copies") - 1).alias("links"))
    )
    component = F.coalesce("component", "vec_id")
    linked_rows = usable.join(per_vector, key).select("vec_id", F.col("links").alias("n_links"), component.alias("component_id"))
    others = rows.where(~F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & sound, F.lit(False)))
    both = linked_rows.unionAll(others.select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return both.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_vector_classes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_vector_classes(tables.read_table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding"))
