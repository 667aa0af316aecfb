"""Near-duplicate documents by b-bit MinHash.

1. Every text becomes a set of word shingles; equal sets are one class, so
   exact copies cost nothing further.
2. A class gets the minima of many hash functions over its set.  Bands of
   minima are hashed into bucket keys, then only the low bits of each minimum
   are kept, packed into a short signature.
3. Classes that share a bucket are compared by counting equal bits; the count,
   corrected for bits that agree by chance, estimates the similarity.  Pairs
   clearly below the threshold are out.
4. What remains falls into small candidate groups.  There the full shingle
   sets are compared exactly, and only true links count.

Buckets and candidate groups that outgrow a task are cut into blocks, and
blocks meet pairwise, so no link is lost and no task holds a whole group.
From each block only a spanning forest of its links leaves the task, never
all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlift.llm.components import components
from ledgerlift.llm.words import mix, shingles, slices
from ledgerlift.session import run_folder
from ledgerlift.sinks.files import write_and_read

# At similarity 0.8 two sets share none of 48 bands of 6 minima once in two million pairs.
BAND_ROWS = 6
BANDS = 48
LOW_BITS = 2
# Signatures in a block of one bucket; members and shingles in a block of one candidate group.
BUCKET_BLOCK = 4096
GROUP_BLOCK = 4096
GROUP_BLOCK_SHINGLES = 500_000

_SKETCH = "set_key binary, n_shingles long, signature binary, bands array<long>"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    hashes, bounds = shingles(texts, width)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _set_key(members: np.ndarray) -> bytes:
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest()


def _minima(sets: list[np.ndarray], n: int) -> np.ndarray:
    """For each non-empty set, the minimum of ``n`` hash functions over its members."""
    draw = np.random.default_rng(8)
    factors = draw.integers(0, 1 << 31, n, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 1 << 32, n, np.uint32)
    out = np.empty((len(sets), n), np.uint32)
    low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    for i in range(n):
        out[:, i] = np.minimum.reduceat(low * factors[i] + shifts[i], starts)
    return out


def pack_signature(minima: np.ndarray) -> np.ndarray:
    """The low bits of every minimum: one row of bytes per set, one bit plane after another."""
    spread = mix(minima.astype(np.uint64))
    planes = [np.packbits((spread >> np.uint64(bit)).astype(np.uint8) & 1, axis=1) for bit in range(LOW_BITS)]
    return np.concatenate(planes, axis=1)


def estimate(signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity estimated from packed signatures, corrected for low bits equal by chance."""
    n = BANDS * BAND_ROWS
    differ = np.bitwise_or.reduce((signatures ^ others).reshape(*np.broadcast_shapes(signatures.shape, others.shape)[:-1], LOW_BITS, -1), axis=-2)
    equal = 1 - np.bitwise_count(differ).sum(axis=-1, dtype=np.int64) / n
    chance = 0.5**LOW_BITS
    return (equal - chance) / (1 - chance)


def least_estimate(percent: int) -> float:
    """The threshold less five standard deviations of the estimate at the threshold."""
    chance = 0.5**LOW_BITS
    equal = chance + (1 - chance) * percent / 100
    return percent / 100 - 5 * math.sqrt(equal * (1 - equal) / (BANDS * BAND_ROWS)) / (1 - chance)


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(part.column("text"), width)
            filled = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            signatures, bands = list(keys), list(keys)
            if filled:
                minima = _minima([sets[i] for i in filled], BANDS * BAND_ROWS)
                packed = pack_signature(minima)
                band = np.zeros((len(filled), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for row in range(BAND_ROWS):
                    band = mix(band + minima[:, row::BAND_ROWS])
                for at, i in enumerate(filled):
                    keys[i] = _set_key(sets[i])
                    signatures[i] = packed[at].tobytes()
                    bands[i] = band[at].view(np.int64)
            yield pa.record_batch(
                [
                    part.column("id"),
                    pa.array(keys, pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(signatures, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["id", "set_key", "n_shingles", "signature", "bands"],
            )


def _forest(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``size`` members the first member of its component.

    ``linked(x, rest)`` says which of the members ``rest`` are linked to ``x``.
    A member is asked once, and only about members not reached yet.
    """
    root = np.arange(size)
    rest = np.arange(1, size)
    first, frontier = 0, [0]
    while len(rest):
        if not frontier:
            first, rest = rest[0], rest[1:]
            frontier = [first]
            continue
        found = linked(frontier.pop(), rest)
        root[rest[found]] = first
        frontier.extend(rest[found])
        rest = rest[~found]
    return root


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Whole runs of rows with equal ``key`` from batches sorted by it, many runs at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last, cut = keys[-1], batch.num_rows
        if keys[0] == last:
            cut = 0
        else:
            cut = int(np.flatnonzero(np.asarray(keys.to_numpy(zero_copy_only=False) != last.as_py()))[-1]) + 1
        if held and held[-1].column(key)[-1] != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    return edges[:-1], edges[1:]


def _links(a: list, b: list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])


def _similar_signatures(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links that span the classes of each bucket whose estimate reaches ``least``."""
    for table in _groups(batches, "bucket"):
        nodes = table.column("set_key").to_pylist()
        packed = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(nodes), -1)
        starts, ends = _runs(table.column("bucket").to_numpy())
        head = np.repeat(starts, ends - starts)
        near = np.empty(len(nodes), np.bool_)
        for at in range(0, len(nodes), 1 << 16):
            near[at : at + (1 << 16)] = estimate(packed[at : at + (1 << 16)], packed[head[at : at + (1 << 16)]]) >= least
        root = np.where(near, head, -1)
        for i in np.flatnonzero(~np.logical_and.reduceat(near, starts)):
            own = packed[starts[i] : ends[i]]
            root[starts[i] : ends[i]] = starts[i] + _forest(len(own), lambda x, rest: estimate(own[x], own[rest]) >= least)
        joined = np.flatnonzero(root != np.arange(len(nodes)))
        yield _links([nodes[i] for i in joined], [nodes[i] for i in root[joined]])


def _similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its component by true similarity."""
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders = owner[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(shingle))])

    def linked(x: int, rest: np.ndarray) -> np.ndarray:
        own = shingle[bounds[x] : bounds[x + 1]]
        n = first[own + 1] - first[own]
        at = np.arange(n.sum()) + np.repeat(first[own] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
        common = np.bincount(holders[at], minlength=len(sets))[rest]
        return 100 * common >= percent * (sizes[x] + sizes[rest] - common)

    return _forest(len(sets), linked)


def _verified(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links that span the truly similar classes of each candidate group."""
    for table in _groups(batches, "bucket"):
        nodes = table.column("set_key").to_pylist()
        starts, ends = _runs(table.column("bucket").to_numpy())
        a, b = [], []
        for start, end in zip(starts, ends):
            rows = table.slice(start, end - start).select(["text"]).to_batches()
            sets = [s for row in rows for part in slices(row, "text") for s in shingle_sets(part.column("text"), width)]
            # Rows that repeat an id may bring a class twice, or another text.
            own = {node: s for node, s in zip(nodes[start:end], sets) if _set_key(s) == node}
            names = list(own)
            for i, root in enumerate(_similar_sets(list(own.values()), percent)):
                if i != root:
                    a.append(names[i])
                    b.append(names[root])
        yield _links(a, b)


def _in_blocks(members: DataFrame, blocks: Column, *keys: str) -> DataFrame:
    """Cut each group of ``members`` into ``blocks`` parts and let every two parts meet under one ``bucket``."""
    own = F.pmod(F.xxhash64("set_key"), F.col("_blocks"))
    return (
        members.withColumn("_blocks", F.greatest(F.lit(1), blocks.cast("long")))
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .withColumn("bucket", F.xxhash64(*keys, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .drop("_blocks", "_own", "_other", *keys)
    )


def near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets are alike.

    Two documents are linked if the intersection of their sets of ``width``-word
    shingles has at least ``percent`` hundredths of the size of their union.
    Returns a row for each row of ``documents``: the id, ``n_shingles`` (size of
    its set), ``component_id`` (the least id reachable over links, itself
    included) and ``kept`` (whether the id is the component's).

    A NULL text is an empty one; texts without words are linked with nothing.
    Texts with fewer than ``width`` words have their whole sequence as the only
    shingle.  Rows that repeat an id and its text share one fate.  A row without
    an id is linked with nothing: its ``component_id`` is NULL and it is kept.
    Other columns are ignored.  An empty table gives an empty result.
    """
    folder = run_folder(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {_SKETCH}"
    sketches = texts.mapInArrow(partial(_sketches, width=width), schema)
    sketches = sketches.withColumn("set_key", F.when(F.col("id").isNotNull(), F.col("set_key")))
    sketches = write_and_read(sketches, f"{folder}/sketches")
    classes = write_and_read(
        sketches.filter("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("id").alias("least_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("bands").alias("bands")),
        f"{folder}/classes",
    )

    bands = classes.select("set_key", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = _in_blocks(bands.join(shared, "band"), F.ceil(F.col("n") / BUCKET_BLOCK), "band").drop("n")
    members = members.join(classes.select("set_key", "signature"), "set_key")
    candidates = (
        members.select("bucket", "set_key", "signature")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_similar_signatures, least=least_estimate(percent)), "a binary, b binary")
    )
    groups = components(candidates)

    sized = groups.join(classes.select(F.col("set_key").alias("node"), "n_shingles"), "node")
    totals = sized.groupBy("root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.greatest(F.col("n") / GROUP_BLOCK, F.col("total") / GROUP_BLOCK_SHINGLES))
    members = _in_blocks(groups.join(totals, "root").withColumnRenamed("node", "set_key"), blocks, "root").drop("n", "total")
    # The text of its least id stands for a class.
    members = members.join(classes.select("set_key", F.col("least_id").alias("id")), "set_key")
    verified = (
        texts.join(members, "id")
        .select("bucket", "set_key", "text")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_verified, width=width, percent=percent), "a binary, b binary")
    )
    linked = components(verified)

    reached = linked.join(classes.select(F.col("set_key").alias("node"), "least_id"), "node")
    least = reached.groupBy("root").agg(F.min("least_id").alias("component"))
    found = linked.join(least, "root").select(F.col("node").alias("set_key"), "component")
    labels = classes.select("set_key", "least_id").join(found, "set_key", "left")
    labels = labels.select("set_key", F.coalesce("component", "least_id").alias("component"))
    component = F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component"))
    return (
        sketches.select("id", "set_key", "n_shingles")
        .join(labels, "set_key", "left")
        .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
    )
