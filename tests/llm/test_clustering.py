"""Centroid clustering against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from ledgerlift.llm.clustering import Centroids, cluster


def plain_clusters(rows: list[tuple[int, list[float]]], clusters: int, rounds: int) -> tuple[list[tuple[int, int, int]], list[list[int]]]:
    points = [(key, [math.floor(256 * x) for x in vector]) for key, vector in rows]
    by_hash = sorted(points, key=lambda p: (hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p for _, p in by_hash[:clusters]]

    def nearest(p: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        owner = [nearest(p)[1] for _, p in points]
        for i in set(owner):
            own = [p for (_, p), o in zip(points, owner) if o == i]
            centroids[i] = [sum(column) // len(own) for column in zip(*own)]
    return [(key, nearest(p)[1], nearest(p)[0]) for key, p in points], centroids


def test_equals_comparing_with_every_centroid(spark):
    draw = np.random.default_rng(11)
    near = draw.normal(size=(6, 5))[draw.integers(0, 6, 400)] + draw.normal(size=(400, 5)) / 4
    rows = [(i, v.tolist()) for i, v in enumerate(near)]
    # Copies and equally near points make ties.
    rows += [(400 + i, [float(round(x)) for x in near[i].tolist()]) for i in range(100)] + [(500 + i, [1.0] * 5) for i in range(60)]
    found, centroids = cluster(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), clusters=25, rounds=4, size=5)
    expected, expected_centroids = plain_clusters(rows, 25, 4)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert centroids.tolist() == expected_centroids


def test_ties_go_to_the_smaller_number():
    points = np.array([[0, 0], [4, 0], [0, 4], [4, 4], [4, 0]])
    number, distance = Centroids(points).nearest(np.array([[2, 2], [3, 2], [4, 0], [9, 9]]))
    assert number.tolist() == [0, 1, 1, 3] and distance.tolist() == [8, 5, 0, 50]


def test_odd_rows(spark):
    good = [(1, [1.0, 2.0]), (2, [1.5, 2.0]), (2, [9.0, 2.0]), (None, [0.0, 0.0])]
    odd = [(3, None), (4, []), (5, [1.0]), (6, [None, 1.0]), (7, [math.nan, 1.0]), (8, [math.inf, 1.0]), (9, [1e300, 0.0]), (10, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame([(*r, "x", 0) for r in good + odd], "vec_id long, embedding array<double>, point string, cluster int")
    found, centroids = cluster(table, clusters=3, size=2)
    assert sorted((r.vec_id or 0 for r in found.collect())) == [0, 1, 2, 2] and len(centroids) == 3
    assert found.columns == ["vec_id", "cluster", "distance"]
    few, centroids = cluster(table, clusters=40, size=2)
    assert len(centroids) == 4 and {r.distance for r in few.collect()} == {0}
    for empty in table.limit(0), table.filter("vec_id = 3"):
        found, centroids = cluster(empty, size=2)
        assert found.collect() == [] and len(centroids) == 0 and found.columns == ["vec_id", "cluster", "distance"]
