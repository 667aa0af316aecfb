"""Approximate nearest neighbours by learned partitions.

From a bounded sample of the vectors a graph of nearest neighbours is built and
cut into balanced parts that keep neighbours together.  A small classifier
learns to tell a vector's part.  It assigns every vector to its most probable
part and sends a query to several most probable ones, as many as the sample
shows are needed.  There the query is compared with every vector by the true
measure.

Parts are cut into blocks of bounded size, so a vector that occurs very often
fills several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, functions as F

# Vectors to learn from, and of these at least so many for each part.
SAMPLE = 6000
SAMPLE_PER_PART = 150
# Vectors for each part, while the sample allows it.
PART_VECTORS = 2500
GRAPH_NEIGHBOURS = 10
# Share of the sample's own neighbours that the parts searched must hold.
COVERAGE = 0.97
BLOCK = 4096
HIDDEN = 128


def vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``column`` that are vectors of ``size`` finite components, not all zero: their places and values."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    good = (lists.value_lengths() if hasattr(lists, "value_lengths") else pa.compute.list_value_length(lists)).fill_null(-1).to_numpy() == size
    place = np.flatnonzero(good)
    flat = lists.take(pa.array(place)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    good = np.isfinite(flat).all(axis=1) & flat.any(axis=1)
    return place[good], flat[good]


def _usable(size: int) -> Column:
    """Whether ``vector`` is one that ``vectors`` returns."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return (F.size("vector") == size) & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)


def _graph(points: np.ndarray, k: int) -> np.ndarray:
    """For each point the ``k`` others with the largest inner product."""
    out = np.empty((len(points), k), np.int64)
    for at in range(0, len(points), 512):
        scores = points[at : at + 512] @ points.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        out[at : at + 512] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(points: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Cut the graph into parts of nearly equal size with few links between them."""
    part = np.zeros(len(points), np.int64)
    # Start from halves along the widest direction of each part, then move points to their neighbours.
    for level in range(round(math.log2(parts))):
        for p in range(1 << level):
            own = np.flatnonzero(part == p)
            centred = points[own] - points[own].mean(axis=0)
            widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own[np.argsort(centred @ widest, kind="stable")[len(own) // 2 :]]] = p + (1 << level)
    most = math.ceil(1.1 * len(points) / parts)
    source = np.repeat(np.arange(len(points)), graph.shape[1])
    for _ in range(12):
        near = np.zeros((len(points), parts), np.int32)
        np.add.at(near, (source, part[graph.ravel()]), 1)
        np.add.at(near, (graph.ravel(), part[source]), 1)
        best = near.argmax(axis=1)
        gain = near[np.arange(len(points)), best] - near[np.arange(len(points)), part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[best[i]] < most:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
                moved += 1
        if not moved:
            break
    return part


class Classifier:
    """A network with one hidden layer, trained by gradient steps with momentum."""

    def __init__(self, points: np.ndarray, labels: np.ndarray, parts: int):
        draw = np.random.default_rng(6)
        self.scale = 1 / max(np.sqrt((points**2).mean()), 1e-300)
        shapes = (points.shape[1], HIDDEN), (HIDDEN,), (HIDDEN, parts), (parts,)
        self.weights = [draw.normal(size=s) / math.sqrt(s[0]) if len(s) == 2 else np.zeros(s) for s in shapes]
        speed = [np.zeros(s) for s in shapes]
        for epoch in range(30):
            order = draw.permutation(len(points))
            for batch in np.array_split(order, max(1, len(order) // 128)):
                x = points[batch] * self.scale
                hidden = np.maximum(x @ self.weights[0] + self.weights[1], 0)
                error = self._softmax(hidden @ self.weights[2] + self.weights[3])
                error[np.arange(len(batch)), labels[batch]] -= 1
                error /= len(batch)
                back = error @ self.weights[2].T * (hidden > 0)
                for w, v, step in zip(self.weights, speed, (x.T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                    v *= 0.9
                    v -= 0.1 * (1 - epoch / 30) * (step + 1e-4 * w)
                    w += v

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def ranked(self, points: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` most probable parts of each point, most probable first."""
        hidden = np.maximum(points * self.scale @ self.weights[0] + self.weights[1], 0)
        return np.argsort(-(hidden @ self.weights[2] + self.weights[3]), axis=1, kind="stable")[:, :n]


@dataclass
class Partitioning:
    """How vectors are dealt to parts, and how many parts a query must search."""

    size: int
    parts: int = 1
    searched: int = 1
    classifier: Classifier | None = None

    def ranked(self, points: np.ndarray, n: int) -> np.ndarray:
        return self.classifier.ranked(points, n) if self.classifier else np.zeros((len(points), 1), np.int64)


def learn(sample: np.ndarray, count: int) -> Partitioning:
    """Learn to partition ``count`` vectors from a sample of them."""
    if len(sample) < 2:
        return Partitioning(sample.shape[1])
    parts = 1 << max(1, round(math.log2(min(count / PART_VECTORS, len(sample) / SAMPLE_PER_PART))))
    graph = _graph(sample, min(GRAPH_NEIGHBOURS, len(sample) - 1))
    # What the classifier is judged on it must not have learned from.
    learned = np.arange(len(sample)) % 5 > 0
    labels = balanced_parts(sample, graph, parts)
    classifier = Classifier(sample[learned], labels[learned], parts)
    ranks = classifier.ranked(sample, parts)
    home, judged = ranks[:, 0], np.flatnonzero(~learned)
    rank_of = np.argsort(ranks[judged], axis=1)
    found = np.bincount(np.take_along_axis(rank_of, home[graph[judged]], axis=1).ravel(), minlength=parts)
    searched = int(np.searchsorted(np.cumsum(found) / found.sum(), COVERAGE)) + 1
    return Partitioning(sample.shape[1], parts, min(searched, parts), classifier)


def _dealt(batches: Iterator[pa.RecordBatch], model: Broadcast, blocks: dict[int, int] | None) -> Iterator[pa.RecordBatch]:
    """Vectors with their part; with ``blocks`` (by part) also as queries to every block they must search."""
    for batch in batches:
        place, points = vectors(batch.column("vector"), model.value.size)
        ids = batch.column("id").take(pa.array(place))
        vector = batch.column("vector").take(pa.array(place)).cast(pa.list_(pa.float64()))
        home = model.value.ranked(points, 1)[:, 0]
        if blocks is None:
            yield pa.record_batch([pa.array(home)], ["part"])
            continue
        key = ids.to_numpy()
        own = np.array([blocks[p] for p in range(model.value.parts)])
        firsts = np.cumsum(own) - own
        yield pa.record_batch([pa.array(firsts[home] + key // 20 % own[home]), pa.array(np.zeros(len(key), np.bool_)), ids, vector], ["block", "is_query", "id", "vector"])
        asks = np.flatnonzero(batch.column("is_query").to_numpy(zero_copy_only=False)[place])
        targets = model.value.ranked(points[asks], model.value.searched)
        for rank in range(targets.shape[1]):
            n = own[targets[:, rank]]
            row = np.repeat(asks, n)
            block = np.repeat(firsts[targets[:, rank]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            take = pa.array(row)
            yield pa.record_batch([pa.array(block), pa.array(np.ones(len(row), np.bool_)), ids.take(take), vector.take(take)], ["block", "is_query", "id", "vector"])


def _compared(batches: Iterator[pa.RecordBatch], k: int, size: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` of each block for each query sent there; a block's vectors come before its queries."""
    block, ids, held = None, [], []
    for batch in batches:
        blocks, is_query = batch.column("block").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.concatenate([[True], (blocks[1:] != blocks[:-1]) | (is_query[1:] != is_query[:-1]), [True]]))
        for start, end in zip(edges[:-1], edges[1:]):
            own = batch.column("id").to_numpy()[start:end]
            points = batch.column("vector").slice(start, end - start).flatten().to_numpy().reshape(-1, size)
            if blocks[start] != block:
                block, ids, held = blocks[start], [], []
            if not is_query[start]:
                ids.append(own)
                held.append(points)
                continue
            if not ids:
                continue
            ids, held = [np.concatenate(ids)], [np.concatenate(held)]
            for at in range(0, len(own), 256):
                yield _best(own[at : at + 256], points[at : at + 256], ids[0], held[0], k)


def _best(queries: np.ndarray, points: np.ndarray, ids: np.ndarray, held: np.ndarray, k: int) -> pa.RecordBatch:
    scores = points @ held.T
    scores[queries[:, None] == ids] = -np.inf
    least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    # A matrix product rounds equal vectors differently; the final scores are summed one way for all.
    slack = 1e-9 * np.maximum(np.abs(least), 1)
    q, v = np.nonzero((scores >= np.where(np.isfinite(least), least - slack, -np.finfo(np.float64).max)[:, None]) & np.isfinite(scores))
    exact = np.concatenate([(points[q[i : i + 65536]] * held[v[i : i + 65536]]).sum(axis=1) for i in range(0, len(q), 65536)] or [np.zeros(0)])
    order = np.lexsort((ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    first = np.searchsorted(q, np.arange(len(queries)))
    keep = np.arange(len(q)) - first[q] < k
    return pa.record_batch([pa.array(queries[q[keep]]), pa.array(ids[v[keep]]), pa.array(exact[keep])], ["query_id", "vec_id", "score"])


def nearest(
    table: DataFrame, is_query: str, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For each row for which ``is_query`` holds, the ``k`` others with the largest inner product found.

    Returns ``query_id, rank`` (from 1)``, vec_id, score``; equal scores go to the
    smaller id, and scores are inner products of the vectors in double precision.

    Vectors that are NULL, zero, of unusual length or hold NULL or a number that
    isn't finite take no part, nor do rows without an id.  Rows that repeat an id
    never find each other and count as one neighbour, by the best of their scores.  With fewer than ``k`` others all of them
    are returned.  Other columns are ignored.
    """
    spark = table.sparkSession
    rows = table.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.expr(is_query).alias("is_query"), F.col(vector_column).alias("vector")
    )
    usual = rows.filter("size(vector) > 0").groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").limit(1).collect()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not usual:
        return empty
    size, count = usual[0]["size"], usual[0]["n"]
    # The least hashes are spread over the whole table, however it is stored, and are the same on every run.
    sample = rows.filter(_usable(size)).orderBy(F.xxhash64("id", "vector")).select("vector").limit(SAMPLE).toArrow()
    _, points = vectors(sample.column("vector"), size)
    if not len(points):
        return empty
    model = learn(points, count)
    sent = spark.sparkContext.broadcast(model)
    sizes = rows.mapInArrow(partial(_dealt, model=sent, blocks=None), "part long").groupBy("part").count().collect()
    held = {p: 0 for p in range(model.parts)} | {r["part"]: r["count"] for r in sizes}
    # Even the smallest parts together must hold enough neighbours besides the query itself.
    fewest = np.cumsum(sorted(held.values()))
    model.searched = min(max(model.searched, int(np.searchsorted(fewest, k + 1)) + 1), model.parts)
    sent = spark.sparkContext.broadcast(model)
    blocks = {p: max(1, -(-n // BLOCK)) for p, n in held.items()}
    found = (
        rows.mapInArrow(partial(_dealt, model=sent, blocks=blocks), "block long, is_query boolean, id long, vector array<double>")
        .repartition("block")
        .sortWithinPartitions("block", "is_query")
        .mapInArrow(partial(_compared, k=k, size=size), "query_id long, vec_id long, score double")
    )
    # Rows that repeat a query's or a neighbour's id find the same pair again.
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
