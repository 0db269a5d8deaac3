"""Approximate nearest neighbours by cosine over one navigable small-world graph per shard.

Each shard of distinct vectors gets a layered graph: every vector is in the
bottom layer, one in ``LINKS`` of each layer is also in the next. A vector links
to near ones that are not near each other, so links lead in different
directions. Layers are stored as flat arrays of neighbour numbers. A search
walks from the top layer down, keeps the best places seen so far, and ends when
none of them has an unvisited neighbour. Every shard answers every query and
the answers are merged.

Equal vectors are one graph node that keeps the smallest of its ids, so a
vector that a third of all rows share neither clogs the graph nor hides ties.
Scores are the exact cosine of the original vectors in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.storage import stored

LINKS = 16
SHARD_ROWS = 5000
QUERY_BLOCK = 20_000
TOGETHER = 500
_DIMENSION = 1 << 32


def _link(x: np.ndarray, width: int) -> np.ndarray:
    """Up to ``width`` neighbours of each unit vector, padded with -1: the nearest that are nearer to it than to each other, then who links to it."""
    n = len(x)
    reach = min(3 * LINKS, n - 1)
    if reach < 1:
        return np.full((n, 1), -1, np.int32)
    chosen = np.full((n, width // 2), -1, np.int64)
    for low in range(0, n, 256):
        rows = np.arange(low, min(low + 256, n))
        near = x[rows] @ x.T
        near[np.arange(len(rows)), rows] = -np.inf
        at = np.argpartition(-near, reach - 1, axis=1)[:, :reach]
        score = np.take_along_axis(near, at, 1)
        order = np.argsort(-score, axis=1, kind="stable")
        at, score = np.take_along_axis(at, order, 1), np.take_along_axis(score, order, 1)
        between = np.einsum("icd,ied->ice", x[at], x[at])
        kept = np.zeros(at.shape, bool)
        for c in range(reach):
            closest = np.where(kept[:, :c], between[:, c, :c], -np.inf).max(axis=1, initial=-np.inf)
            kept[:, c] = (score[:, c] > closest) & (kept.sum(1) < width // 2)
        rank = np.cumsum(kept, axis=1) - 1
        r, c = np.nonzero(kept)
        chosen[rows[r], rank[r, c]] = at[r, c]
    a, b = np.repeat(np.arange(n), chosen.shape[1]), chosen.ravel()
    a, b = a[b >= 0], b[b >= 0]
    pairs = np.unique(np.concatenate([a * n + b, b * n + a]))
    a, b = pairs // n, pairs % n
    order = np.lexsort([-np.einsum("id,id->i", x[a], x[b]), a])
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    out = np.full((n, width), -1, np.int32)
    out[a[place < width], place[place < width]] = b[place < width]
    return out


def build_graph(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the bottom up: members of the layer, and their neighbours as numbers within the layer."""
    layers, members = [], np.arange(len(x))
    while True:
        layers.append((members, _link(x[members], 3 * LINKS if len(layers) == 0 else 2 * LINKS)))
        if len(members) <= 2 * LINKS:
            return layers
        members = members[np.random.default_rng(len(layers)).permutation(len(members))[: len(members) // LINKS + 1]]
        members.sort()


def search_graph(x: np.ndarray, layers, queries: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` best members found for each unit query, padded with -1."""
    places = None
    for depth in range(len(layers) - 1, -1, -1):
        members, links = layers[depth]
        if places is None:
            start = np.tile(np.arange(min(len(members), LINKS)), (len(queries), 1))
        else:
            start = np.where(places >= 0, np.searchsorted(members, np.maximum(places, 0)), -1)
        found = _walk(x[members], links, queries, start, width if depth == 0 else LINKS)
        places = np.where(found >= 0, members[np.maximum(found, 0)], -1)
    return places


def _walk(x, links, queries, start, width):
    count, rows = len(queries), np.arange(len(queries))[:, None]
    visited = np.zeros((count, len(x) + 1), bool)

    def meet(at):
        at = np.where(np.take_along_axis(visited, at, 1), -1, at)
        at = -np.sort(-at, axis=1)
        at[:, 1:][at[:, 1:] == at[:, :-1]] = -1
        visited[rows, at] = True
        visited[:, -1] = False
        return at, np.where(at >= 0, np.einsum("qd,qnd->qn", queries, x[np.maximum(at, 0)]), -np.inf)

    best, score = meet(start)
    opened = np.zeros(best.shape, bool)
    while True:
        waiting = np.where(opened | (best < 0), -np.inf, score)
        if not np.isfinite(waiting).any():
            return best
        take = np.argsort(-waiting, axis=1, kind="stable")[:, :4]
        usable = np.isfinite(np.take_along_axis(waiting, take, 1))
        np.put_along_axis(opened, take, np.take_along_axis(opened, take, 1) | usable, 1)
        next_at = np.where(usable[:, :, None], links[np.maximum(np.take_along_axis(best, take, 1), 0)], -1).reshape(count, -1)
        new, new_score = meet(next_at)
        best, score, opened = np.hstack([best, new]), np.hstack([score, new_score]), np.hstack([opened, np.zeros(new.shape, bool)])
        order = np.argsort(-score, axis=1, kind="stable")[:, :width]
        best, score, opened = (np.take_along_axis(v, order, 1) for v in (best, score, opened))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return (x / np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(x).max(axis=1, keepdims=True)).astype(np.float32)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(np.float64), b.astype(np.float64)
    return np.einsum("qd,qnd->qn", a, b) / np.linalg.norm(a, axis=-1)[:, None] / np.linalg.norm(b, axis=-1)


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has a direction: not null, all components finite numbers, not all zero."""
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col(column).isNotNull()).where(finite & F.exists(column, lambda v: v != 0))


_GRAPH = "shard long, vectors binary, ids array<array<long>>, members array<binary>, links array<binary>"


def build_index(vectors: DataFrame, keep: int) -> tuple[DataFrame, int]:
    """One row for each shard with its vectors and graph, and the number of shards.

    Each distinct vector keeps its ``keep`` smallest ids. Vectors of different
    lengths never share a shard.
    """
    spot = F.xxhash64("embedding")
    order = Window.partitionBy("spot", "embedding").orderBy("vec_id")
    rows = usable(vectors).where("vec_id is not null").select("vec_id", "embedding", spot.alias("spot"))
    first = rows.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= keep)
    distinct = stored(first.groupBy("spot", "embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")
    shards = max(1, -(-distinct.count() // SHARD_ROWS))

    def build(key, frame: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(frame["embedding"].to_numpy())
        layers = build_graph(_unit(x))
        return pd.DataFrame(
            {
                "shard": [key[0]], "vectors": [x.astype("<f8").tobytes()], "ids": [list(frame["ids"])],
                "members": [[m.astype("<i8").tobytes() for m, _ in layers]], "links": [[n.astype("<i4").tobytes() for _, n in layers]],
            }
        )

    shard = F.size("embedding").cast("long") * _DIMENSION + F.pmod("spot", F.lit(shards))
    return stored(distinct.withColumn("shard", shard).groupBy("shard").applyInPandas(build, _GRAPH), "graph"), shards


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, width: int = 96) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest other vectors, nearest first, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``. Vectors without a direction
    take no part. ``width`` places are kept during a search; more find more.
    Queries meet the shards in blocks of about ``QUERY_BLOCK``, so a task holds one shard and one block.
    """
    index, shards = build_index(vectors, k + 1)
    asked = usable(queries).where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    sent = asked.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "part": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))})
    sent = sent.withColumn("shard", F.size("embedding").cast("long") * _DIMENSION + F.col("part")).drop("part")

    def search(key, asked: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(graph):
            row = graph.iloc[0]
            x = np.frombuffer(row["vectors"], "<f8").reshape(len(row["ids"]), -1)
            unit = _unit(x)
            layers = []
            for m, n in zip(row["members"], row["links"]):
                m = np.frombuffer(m, "<i8")
                layers.append((m, np.frombuffer(n, "<i4").reshape(len(m), -1)))
            for low in range(0, len(asked), TOGETHER):
                part = asked[low : low + TOGETHER]
                q = np.stack(part["embedding"].to_numpy())
                found = search_graph(unit, layers, _unit(q), width)[:, : k + 8]
                score = np.where(found >= 0, _cosines(q, x[np.maximum(found, 0)]), -np.inf)
                for query, places, scores in zip(part["vec_id"], found, score):
                    near = sorted((-s, i) for p, s in zip(places, scores) if p >= 0 for i in row["ids"][p] if i != query)[:k]
                    out += [(query, i, -s) for s, i in near]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = sent.groupBy("shard", "block").cogroup(graphs.groupBy("shard", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
