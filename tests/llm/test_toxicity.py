"""Toxicity: features against a plain count, and accuracy on rows held out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerlift.llm import toxicity
from ledgerlift.llm.queries import toxic_documents


def test_features_are_words_pairs_and_skips():
    texts = pa.array(["A b, c d", None, "a B", "c", "b c"])
    found, owner = toxicity.features(texts)
    counts = [len(found[owner == i]) for i in range(5)]
    assert counts == [4 + 3 + 2, 0, 2 + 1, 1, 2 + 1]
    first = set(found[owner == 0].tolist())
    assert set(found[owner == 2].tolist()) <= first and set(found[owner == 4].tolist()) <= first
    # Words, pairs and skips differ even where they hold the same words.
    assert len(first) == 9


def test_learns_words_that_tell_and_leaves_the_rest_at_zero():
    draw = np.random.default_rng(1)
    # Every text has 30 of 500 common words; made-up words 900 to 904 mark the toxic ones.
    labels = (np.arange(1500) % 8 == 0).astype(float)
    rows = [np.unique(np.append(draw.integers(0, 500, 30), 900 + draw.integers(0, 5, 2) if y else [])).astype(np.uint64) for y in labels]
    model = toxicity.train(rows, labels)
    assert {900, 901, 902, 903, 904} <= set(model.hashes.tolist()) and len(model.hashes) < 60
    assert all(w > 3 for h, w in zip(model.hashes, model.weights) if h >= 900) and model.bias < -2


def test_accuracy_on_held_out_documents(spark, mid_folder):
    folder = mid_folder.replace("sf0.01", "sf0.1")
    got = toxic_documents(spark, folder)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = got.collect()
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    found = [r.predicted for r in rows if r.held_out and toxic.get(r.doc_id) == 1]
    clean = [r.predicted for r in rows if r.held_out and toxic.get(r.doc_id) == 0]
    # Rare words of the smaller languages are seen too seldom to be learned from so few rows.
    assert len(found) > 100 and np.mean(found) > 0.7 and np.mean(clean) < 0.005


def test_odd_rows(spark):
    # Made-up texts; "zork" stands for a toxic word.
    docs = [(i, f"word{i % 9} here and there {'zork' if i % 4 == 0 else ''}", "x") for i in range(400)]
    docs += [(1000, None, None), (1001, "", "y"), (None, "and there zork", "z"), (1002, "and there zork " * 100_000, "z"), (0, docs[0][1], "again")]
    table = spark.createDataFrame(docs, "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None), (7, 9), (1000, 0)], "doc_id long, toxic int")
    model = toxicity.fit(table, labels)
    scores = {(r.doc_id, r.predicted) for r in toxicity.score(table, model).collect()}
    assert {(4, 1), (5, 0), (1000, 0), (1001, 0), (1002, 1), (None, 1), (0, 1)} <= scores
    assert toxicity.score(table, model).count() == len(docs)
    assert toxicity.score(table.limit(0), model).collect() == []
    nothing = toxicity.fit(table.limit(0), labels)
    assert {(r.score, r.predicted) for r in toxicity.score(table, nothing).collect()} == {(0.5, 0)}
