"""Importance resampling: draw documents that read like a target collection.

Words and runs of words are hashed to a fixed number of buckets.  A bucket that
is more frequent in the target than in the corpus gains, and a document weighs
the mean gain of its features.  Adding Gumbel noise to the weights and taking
the highest sums draws documents without replacement, with odds that follow
their weights.

A table of 256 bytes lower-cases A-Z and blanks all ASCII characters but
letters and digits, so that ``bytes.split`` yields the words.  The CRC-32 of a
run of words seeds that of the run one word longer, and counters are summed by
task, then by Spark.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlift.llm.words import slices
from ledgerlift.operators.order import rank_within
from ledgerlift.session import run_folder
from ledgerlift.sinks.files import write_and_read

WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
# Bytes of a text split at once, and hashes counted before they are folded into buckets.
STRETCH = 1 << 20
MOST_HASHES = 1 << 20


def run_hashes(text: bytes, longest: int) -> Iterator[list[int]]:
    """The CRC-32 of every run of 1 to ``longest`` words joined by a space, in lists by length and stretch of text.

    Runs of one word always come first in a stretch.
    """
    raw = text.translate(WORDS)
    start, before = 0, []
    while start < len(raw):
        end = raw.find(b" ", start + STRETCH)
        end = len(raw) if end < 0 else end
        # Runs that end in this stretch may begin with the last words of the one before.
        words = before + raw[start:end].split()
        hashes = list(map(crc32, words))
        yield hashes[len(before) :]
        for more in range(1, longest):
            hashes = list(map(crc32, [b" " + word for word in words[more:]], hashes))
            yield hashes[max(len(before) - more, 0) :]
        start, before = end, words[max(len(words) - longest + 1, 0) :]


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for part in slices(batch, "text"):
        for text in part.column("text").cast(pa.large_binary()):
            yield text.as_py() or b""


def _counted(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    seen, counts = Counter(), Counter()

    def fold() -> None:
        for value, n in seen.items():
            counts[value % buckets] += n
        seen.clear()

    for batch in batches:
        for text in _texts(batch):
            for hashes in run_hashes(text, longest):
                seen.update(hashes)
                if len(seen) > MOST_HASHES:
                    fold()
    fold()
    yield pa.record_batch([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], ["bucket", "n"])


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts (column ``text``) fall into each bucket."""
    counts = texts.select("text").mapInArrow(partial(_counted, longest=longest, buckets=buckets), "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row per bucket at most
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, floored, with add-one smoothing."""
    buckets = len(corpus)
    of_corpus, of_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    gains = [math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target))) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array(gains, np.int64)


def gumbel(seed: int, key: int | str | None) -> int:
    """Noise of a document: a thousandfold Gumbel draw that only the seed and its id decide, floored."""
    uniform = (int(sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
    return math.floor(-1000 * math.log(-math.log(uniform)))


def _weighed(batches: Iterator[pa.RecordBatch], gains: np.ndarray, longest: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in _texts(batch):
            words, features, gain = 0, 0, 0
            for i, hashes in enumerate(run_hashes(text, longest)):
                words += len(hashes) if i % longest == 0 else 0
                features += len(hashes)
                gain += int(gains[np.array(hashes, np.int64) % len(gains)].sum())
            rows.append((words, features, gain // features if features else 0))
        words, features, weights = (pa.array(column, pa.int64()) for column in zip(*rows)) if rows else (pa.array([], pa.int64()),) * 3
        noise = [gumbel(seed, key) for key in batch.column("id").to_pylist()]
        scores = pa.array([w + g for w, g in zip(weights.to_pylist(), noise)], pa.int64())
        yield pa.record_batch([batch.column("id"), words, features, weights, scores], ["id", "n_words", "n_features", "weight", "score"])


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of those with ``least_words``.

    Features are all runs of 1 to ``longest`` words.  Returns a row per document:
    the id, ``n_words``, ``n_features``, ``weight``, ``score`` (weight plus noise)
    and ``rank`` in descending order of score, ties to the smaller id, for the
    documents drawn; others have none.

    A NULL text has no features and weight 0; without an id a document takes the
    noise of an empty one and comes last among ties.  Rows that repeat an id are
    drawn one by one.  An empty target or corpus gives the same gain to every
    bucket it leaves empty.  Other columns are ignored, and an empty table gives
    an empty result.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(
        bucket_counts(texts, longest, buckets), bucket_counts(target.select(F.col(text_column).alias("text")), longest, buckets)
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long, score long"
    weighed = texts.mapInArrow(partial(_weighed, gains=gains, longest=longest, seed=seed), schema)
    # The row's number parts rows that are alike, so that many copies can be sorted by several tasks.
    stored = write_and_read(weighed.withColumn("row", F.monotonically_increasing_id()), run_folder(documents.sparkSession, "resampling"))

    enough = F.col("n_words") >= least_words
    drawn = stored.filter(enough).count() * percent // 100
    ranked = rank_within(stored.filter(enough), [], [F.desc("score"), F.col("id").asc_nulls_last(), F.col("row")], name="rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = stored.filter(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("row").withColumnRenamed("id", id_column)
