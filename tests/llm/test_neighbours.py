"""Nearest neighbours: recall and scores against brute force."""

from __future__ import annotations

import numpy as np

from ledgerlift.llm import neighbours
from ledgerlift.llm.neighbours import nearest


def brute_force(ids, points, k):
    out = {}
    for q in np.flatnonzero(ids % 20 == 0):
        scores = (points * points[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[q]][:k]
        out[int(ids[q])] = [(int(ids[i]), scores[i]) for i in order]
    return out


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_recall_with_learned_parts(spark, mid_folder, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_VECTORS", 600)
    table = spark.read.parquet(f"{mid_folder.replace('sf0.01', 'sf0.1')}/embeddings.parquet")
    rows = table.collect()
    ids, points = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)
    want, got = brute_force(ids, points, 20), by_query(nearest(table, "vec_id % 20 = 0").collect())
    assert got.keys() == want.keys()
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]
    assert np.mean(hits) >= 0.9
    true = {(q, i): s for q in want for i, s in want[q]}
    assert all(abs(true[q, i] - s) < 1e-12 for q in got for i, s in got[q] if (q, i) in true)


def test_sample_is_spread_over_usable_vectors(spark, monkeypatch):
    """Vectors made up for the test: unusable ones stored first, then two clusters one after the other."""
    monkeypatch.setattr(neighbours, "SAMPLE", 40)
    seen = []
    monkeypatch.setattr(neighbours, "learn", lambda points, count: seen.append(points) or neighbours.Partitioning(points.shape[1]))
    odd = [None, [0.0, 0.0], [float("nan"), 1.0], [None, 1.0], [float("-inf"), 1.0]]
    rows = [(i, odd[i % 5]) for i in range(200)] + [(i, [1.0, i / 400] if i < 300 else [-1.0, i / 400]) for i in range(200, 400)]
    table = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), "vec_id long, embedding array<float>")
    assert nearest(table, "vec_id % 20 = 0").count() == 10 * 20
    nearest(table.repartition(3), "vec_id % 20 = 0")
    assert len(seen[0]) == 40 and 10 <= (seen[0][:, 0] > 0).sum() <= 30
    assert (seen[0] == seen[1]).all()


def test_small_table_is_exact_with_ties_and_odd_vectors(spark, monkeypatch):
    """Vectors made up for the test: copies, opposite, missing, zero, infinite and short ones."""
    monkeypatch.setattr(neighbours, "BLOCK", 7)
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.normal(size=3)], 1) for i in range(1, 60)] + [(i, [1.0, 2.0, 3.0], 2) for i in range(60, 100)]
    odd = [(100, None, 0), (120, [0.0, 0.0, 0.0], 0), (140, [1.0, None, 2.0], 0), (160, [float("inf"), 1.0, 1.0], 0), (180, [1.0], 0), (None, [1.0, 1.0, 1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, block int").repartition(5)
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(np.float64)
    got, want = by_query(nearest(table, "vec_id % 20 = 0").collect()), brute_force(ids, points, 20)
    assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in want.items()}
    assert nearest(table.limit(0), "vec_id % 20 = 0").collect() == []
    assert nearest(table.filter("vec_id = 20"), "vec_id % 20 = 0").collect() == []


def test_repeated_rows_and_small_tables(spark):
    """Vectors made up for the test: each query twice, and tables with fewer candidates than asked for."""
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(300)]
    table = spark.createDataFrame(rows + [r for r in rows if r[0] % 20 == 0], "vec_id long, embedding array<double>")
    got = by_query(nearest(table, "vec_id % 20 = 0").collect())
    assert len(got) == 15 and all(len({i for i, _ in found}) == len(found) == 20 for found in got.values())
    for size in (2, 3, 15):
        few = nearest(spark.createDataFrame(rows[:size], "vec_id long, embedding array<double>"), "vec_id % 20 = 0").collect()
        assert sorted(r.vec_id for r in few) == list(range(1, size))
