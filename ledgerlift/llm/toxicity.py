"""Toxicity by logistic regression over hashed word n-grams and skip-grams.

The features of a text are its distinct words, pairs of neighbouring words and
pairs with one word between them, each known by a 64-bit hash.  FTRL-proximal
steps give every feature a learning rate of its own and leave all but the
telling ones at exactly zero, so the model is a short sorted list of hashes and
weights that goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlift.llm.words import mix, slices, word_hashes

# Labelled rows to learn from, at most: those with the least hashes of their ids.
SAMPLE = 10_000
# Sampled texts that must hold a feature for it to be learned.
LEAST_TEXTS = 5
RATE, SMOOTHING, L1 = 3.0, 0.1, 8.0
PASSES = 4

# Words consist of ASCII letters and digits and of all other characters.
IN_WORD = bytes(48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122 or c >= 128 for c in range(256))
NEXT, SKIP = np.uint64(0x5BD1E9955BD1E995), np.uint64(0x2545F4914F6CDD1D)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all features of the texts, repeats included, and the text each belongs to."""
    words, bounds = word_hashes(texts, IN_WORD)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found, owners = [words], [text_of]
    for gap, salt in (1, NEXT), (2, SKIP):
        together = text_of[gap:] == text_of[:-gap]
        found.append(mix(mix(words[:-gap] ^ salt) + words[gap:])[together])
        owners.append(text_of[gap:][together])
    return np.concatenate(found), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """Hashes of the features that count, ascending, with their weights."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        total = np.full(len(texts), self.bias)
        if len(self.hashes):
            found, owner = features(texts)
            place = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            known = self.hashes[place] == found
            # A feature counts once for each text, however often it occurs.
            once = np.unique(owner[known] * len(self.hashes) + place[known])
            total += np.bincount(once // len(self.hashes), self.weights[once % len(self.hashes)], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def train(rows: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """Learn weights from the distinct feature hashes of each text and its label, 0 or 1."""
    if not rows:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    ends = np.cumsum([len(row) for row in rows])
    hashes, place, texts = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    common = texts >= LEAST_TEXTS
    place = np.where(common[place], (np.cumsum(common) - 1)[place], -1)
    hashes = hashes[common]
    # The last coordinate is the bias, which every text has.
    known = [np.append(own[own >= 0], len(hashes)) for own in np.split(place, ends[:-1])]
    z, n = np.zeros(len(hashes) + 1), np.zeros(len(hashes) + 1)
    l1 = np.full(len(z), L1)
    l1[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1[at], 0)
        return -shrunk * RATE / (SMOOTHING + np.sqrt(n[at]))

    draw = np.random.default_rng(13)
    for _ in range(PASSES):
        for i in draw.permutation(len(known)):
            at = known[i]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -500, 500))) - labels[i]
            squares = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / RATE * w
            n[at] = squares
    final = weights(slice(None))
    telling = np.flatnonzero(final[:-1])
    return ToxicityModel(hashes[telling], final[telling], float(final[-1]))


def _learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on all rows of the task; the bias comes as a row without a feature."""
    rows, labels = [], []
    for batch in batches:
        for part in slices(batch, "text"):
            found, owner = features(part.column("text"))
            order = np.argsort(owner, kind="stable")
            rows += [np.unique(own) for own in np.split(found[order], np.searchsorted(owner[order], np.arange(1, part.num_rows)))]
            labels += part.column("label").to_pylist()
    model = train(rows, np.array(labels))
    feature = pa.array([*model.hashes.view(np.int64).tolist(), None], pa.int64())
    yield pa.record_batch([feature, pa.array([*model.weights.tolist(), model.bias])], ["feature", "weight"])


def fit(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample: int = SAMPLE,
) -> ToxicityModel:
    """Learn from the texts of at most ``sample`` labelled documents which features tell toxic ones.

    ``labels`` has ids with 1 (toxic) or 0; rows without an id or a label teach
    nothing, and of an id with several labels each counts.  Without rows to
    learn from every text scores a half.
    """
    usable = labels.filter(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1))
    key = F.col(id_column)
    picked = usable.select(key.alias("id"), F.col(label_column).cast("double").alias("label")).orderBy(F.xxhash64("id"), "id", "label").limit(sample)
    texts = documents.select(key.alias("id"), F.col(text_column).alias("text"))
    # The sample's ids go to the texts, so only its own texts are moved.
    rows = texts.join(F.broadcast(picked), "id").withColumn("pick", F.xxhash64("id", "text"))
    one = rows.repartition(1).sortWithinPartitions("pick", "label").select("text", "label")
    learned = one.mapInArrow(_learned, "feature long, weight double").toArrow()
    known = learned.filter(learned.column("feature").is_valid())
    bias = learned.filter(learned.column("feature").is_null()).column("weight").to_pylist()
    return ToxicityModel(known.column("feature").to_numpy().view(np.uint64), known.column("weight").to_numpy(), *bias[:1])


def _scored(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield pa.record_batch([part.column("id"), pa.array(model.scores(part.column("text")))], ["id", "score"])


def score(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every whole text: the id, ``score`` (0 to 1, higher if more likely toxic) and ``predicted``, 1 from ``threshold`` on.

    A NULL text scores as an empty one, by how common toxic documents are.
    Repeated rows stay, other columns are ignored, and an empty table gives an
    empty result.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, score double"
    scored = texts.mapInArrow(partial(_scored, model=model), schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int")).withColumnRenamed("id", id_column)
