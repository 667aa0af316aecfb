"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A test item of forty words hardly changes the similarity between itself and a
document of twenty thousand.  So items are partitioned by size, in powers of
two of their number of shingles, and each partition looks at documents through
windows of twice its size, half overlapping: any passage as long as the item
lies whole in some window, and the similarity of the two has a lower bound
that is the same for every partition.  An item and a window that agree in any
of the MinHash minima are a candidate, and the candidate counts only if the
document holds enough of the item's shingles, compared exactly.

The items are a stated set of queries.  They are sent to the tasks in blocks
of bounded size, each of which is matched against all documents; documents
are read where they lie and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from ledgerlift.llm.words import shingles, slices

# Chance of missing an item that a document holds to the threshold.
MISS = 1e-6
# Shingles of the items sent to the tasks at once.
BLOCK_SHINGLES = 1_000_000
# Shingles of documents whose minima are held at once, and the longest stretch of one document.
SPAN = 1 << 16


def _hashed(low: np.ndarray, i: int) -> np.ndarray:
    """The i-th of the MinHash functions."""
    draw = np.random.default_rng(i)
    return low * np.uint32(2 * draw.integers(1 << 31) + 1) + np.uint32(draw.integers(1 << 32))


def _low(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


@dataclass
class _Partition:
    """Items of one size class: their minima in order, and which item has each."""

    size: int
    minima: np.ndarray
    items: np.ndarray
    seen: np.ndarray


class Items:
    """A block of test items, ready to be looked for."""

    def __init__(self, ids: list, texts: list[str | None], width: int, percent: int):
        hashes, bounds = shingles(pa.array(texts, pa.large_string()), width)
        found = [(i, np.unique(hashes[a:b])) for i, a, b in zip(ids, bounds[:-1], bounds[1:]) if b > a]
        self.ids = [i for i, _ in found]
        self.sets = [s for _, s in found]
        self.width, self.percent = width, percent
        # A window has at most four times the item's shingles, so the share of a hash function
        # that meets is at least a fifth of the share of the item that is there.
        self.functions = math.ceil(5 * math.log(1 / MISS) / (percent / 100))
        self.partitions: list[_Partition] = []
        classes = np.array([math.ceil(math.log2(len(s))) for s in self.sets])
        for c in np.unique(classes):
            items = np.flatnonzero(classes == c)
            low = _low(np.concatenate([self.sets[i] for i in items]))
            starts = np.cumsum([0] + [len(self.sets[i]) for i in items[:-1]])
            minima = np.stack([np.minimum.reduceat(_hashed(low, i), starts) for i in range(self.functions)])
            order = np.argsort(minima, axis=1)
            seen = np.zeros((self.functions, 1 << 16), np.bool_)
            np.put_along_axis(seen, (minima >> np.uint32(16)).astype(np.int64), True, axis=1)
            self.partitions.append(_Partition(1 << int(c), np.take_along_axis(minima, order, 1), items[order], seen))

    def _candidates(self, low: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Pairs (row, item) that agree in a minimum, over stretches of shingles of the given rows."""
        size = self.partitions[0].size
        blocks = -(-(ends - starts) // size)
        of = np.repeat(np.arange(len(starts)), blocks)
        bounds = np.concatenate([[0], np.cumsum(blocks)])
        begin = starts[of] + (np.arange(len(of)) - bounds[of]) * size
        laid = low[np.minimum(begin + np.arange(size)[:, None], ends[of] - 1)]
        minima = np.stack([_hashed(laid, i).min(axis=0) for i in range(self.functions)])
        for part in self.partitions:
            while size < part.size:  # two blocks of a stretch make one of twice the size
                left = np.concatenate([np.arange(a, b, 2) for a, b in zip(bounds[:-1], bounds[1:])])
                right = np.minimum(left + 1, bounds[of[left] + 1] - 1)
                minima, of = np.minimum(minima[:, left], minima[:, right]), of[left]
                bounds = np.searchsorted(of, np.arange(len(starts) + 1))
                size *= 2
            following = np.minimum(np.arange(len(of)) + 1, bounds[of + 1] - 1)
            windows = np.minimum(minima, minima[:, following])
            for i, values in enumerate(windows):
                at = np.flatnonzero(part.seen[i][values >> np.uint32(16)])
                first = np.searchsorted(part.minima[i], values[at], "left")
                n = np.searchsorted(part.minima[i], values[at], "right") - first
                if n.any():
                    item = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    yield np.stack([np.repeat(rows[of[at]], n), part.items[i][item]], axis=1)

    def matches(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """(position of the text, position of the item, shingles in common) of every match."""
        hashes, bounds = shingles(texts, self.width)
        if not self.partitions or not len(hashes):
            return []
        low = _low(hashes)
        step = SPAN - 2 * self.partitions[-1].size if SPAN > 4 * self.partitions[-1].size else SPAN
        overlap = 2 * self.partitions[-1].size
        stretches = [
            (at, min(at + step + overlap, int(b)), row)
            for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))
            for at in range(int(a), max(int(a) + 1, int(b) - overlap), step)
            if b > a
        ]
        pairs, held, total = [], [], 0
        for stretch in [*stretches, None]:
            if held and (stretch is None or total + stretch[1] - stretch[0] > SPAN):
                pairs += list(self._candidates(low, *np.array(held).T))
                held, total = [], 0
            if stretch:
                held.append(stretch)
                total += stretch[1] - stretch[0]
        out, last, own = [], -1, hashes
        for row, item in np.unique(np.concatenate(pairs), axis=0) if pairs else []:
            if row != last:
                last, own = row, np.unique(hashes[bounds[row] : bounds[row + 1]])
            wanted = self.sets[item]
            common = int((own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted).sum())
            if 100 * common >= self.percent * len(wanted):
                out.append((int(row), int(item), common))
        return out


def _blocks(items: DataFrame, width: int, percent: int) -> Iterator[Broadcast]:
    """The items in blocks of at most BLOCK_SHINGLES (or a single longer item), sent to the executors."""
    context = items.sparkSession.sparkContext
    ids, texts, total = [], [], 0
    for row in items.toLocalIterator():
        size = len((row[1] or "").split())
        if ids and total + size > BLOCK_SHINGLES:
            yield context.broadcast(Items(ids, texts, width, percent))
            ids, texts, total = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        total += size
    yield context.broadcast(Items(ids, texts, width, percent))


def _found(batches: Iterator[pa.RecordBatch], block: Broadcast, item_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    items = block.value
    for batch in batches:
        for part in slices(batch, "text"):
            rows = items.matches(part.column("text"))
            sizes = [len(items.sets[i]) for _, i, _ in rows]
            columns = [
                part.column("id").take(pa.array([r for r, _, _ in rows], pa.int64())),
                pa.array([items.ids[i] for _, i, _ in rows], item_type),
                pa.array(sizes, pa.int64()),
                pa.array([n / size for (_, _, n), size in zip(rows, sizes)], pa.float64()),
            ]
            yield pa.record_batch(columns, ["id", "item", "n_shingles", "containment"])


def find_items(
    documents: DataFrame,
    items: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """List the test items that documents hold.

    A document holds an item if at least ``percent`` hundredths of the item's
    distinct ``width``-word shingles occur in it, in any order and place.
    Returns a row for each such pair: the ids, ``n_shingles`` of the item and
    ``containment`` (the share found).

    NULL texts are empty; an empty document holds nothing and an empty item is
    nowhere.  An item with fewer than ``width`` words is found only where it is
    the whole text.  Rows that repeat an id give repeated pairs.  Other columns
    are ignored; empty tables give an empty result.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = items.select(item_column, text_column)
    kind = items.schema[item_column].dataType
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item {kind.simpleString()}, n_shingles long, containment double"
    item_type = {"int": pa.int32(), "bigint": pa.int64()}.get(kind.simpleString(), pa.string())
    found = [texts.mapInArrow(partial(_found, block=b, item_type=item_type), schema) for b in _blocks(items, width, percent)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.withColumnsRenamed({"id": id_column, "item": item_column})


def _clean(batches: Iterator[pa.RecordBatch], block: Broadcast, text_column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, text_column):
            keep = np.ones(part.num_rows, np.bool_)
            keep[[row for row, _, _ in block.value.matches(part.column(text_column))]] = False
            yield part.filter(pa.array(keep))


def without_items(
    documents: DataFrame, items: DataFrame, width: int = 5, percent: int = 80, text_column: str = "text"
) -> DataFrame:
    """The documents, all columns unchanged, that hold none of the items (see ``find_items``)."""
    for block in _blocks(items.select(F.lit(None).alias("id"), text_column), width, percent):
        documents = documents.mapInArrow(partial(_clean, block=block, text_column=text_column), documents.schema)
    return documents
