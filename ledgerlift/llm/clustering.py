"""Centroid clustering of integer vectors with Orchard's search.

Every centroid has a list of the others, nearest first.  A point walks the list
of the nearest centroid it knows.  Where it finds a nearer one it goes on with
that one's list, past those it has visited.  By the triangle inequality no
centroid further from the current one than twice the point's own distance can
be nearer, so there the walk ends.

Components are integers, so distances and means are exact and the result does
not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlift.session import run_folder
from ledgerlift.sinks.files import write_and_read

# Components lie between plus and minus this, so that squared distances fit 64 bits.
MOST = 1 << 26
# Cells of the table of visited centroids that a task holds at once.
VISITS = 1 << 22


class Centroids:
    """Centroids, and for each the numbers of all in order of distance from it."""

    def __init__(self, points: np.ndarray):
        self.points = points
        gaps = np.stack([((points - p) ** 2).sum(axis=1) for p in points])
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each point, the first of equally near ones, and the squared distance."""
        count = len(self.points)
        number = np.zeros(len(points), np.int64)
        distance = ((points - self.points[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(points), count), np.bool_)
        visited[:, 0] = True
        place = np.zeros(len(points), np.int64)
        walking = np.arange(len(points))
        while True:
            walking = walking[place[walking] < count]
            # A gap strictly beyond twice the distance ends the walk; in squares, without leaving 64 bits.
            gap = self.gaps[number[walking], place[walking]]
            walking = walking[(gap - 1) // 4 < distance[walking]]
            if not len(walking):
                return number, distance
            met = self.order[number[walking], place[walking]]
            place[walking] += 1
            new = ~visited[walking, met]
            point, met = walking[new], met[new]
            visited[point, met] = True
            found = ((points[point] - self.points[met]) ** 2).sum(axis=1)
            nearer = (found < distance[point]) | ((found == distance[point]) & (met < number[point]))
            point = point[nearer]
            number[point], distance[point], place[point] = met[nearer], found[nearer], 0


def _assigned(batches: Iterator[pa.RecordBatch], centroids: Centroids) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of the batches with their points, and each point's centroid and distance."""
    count, size = centroids.points.shape
    rows = max(VISITS // count, 1)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            points = part.column("point").flatten().to_numpy().reshape(-1, size).astype(np.int64)
            yield part, points, *centroids.nearest(points)


def _summed(batches: Iterator[pa.RecordBatch], centroids: Centroids) -> Iterator[pa.RecordBatch]:
    """One row for each cluster and component: the sum over the task's vectors, and their number."""
    count, size = centroids.points.shape
    sums, members = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
    for _, points, number, _ in _assigned(batches, centroids):
        members += np.bincount(number, minlength=count)
        for cluster in np.unique(number):
            sums[cluster] += points[number == cluster].sum(axis=0)
    cluster, component = (axis.ravel() for axis in np.indices((count, size)))
    yield pa.record_batch(
        [pa.array(cluster), pa.array(component), pa.array(sums.ravel()), pa.array(members[cluster])],
        ["cluster", "component", "total", "n"],
    )


def _labelled(batches: Iterator[pa.RecordBatch], centroids: Centroids) -> Iterator[pa.RecordBatch]:
    for part, _, number, distance in _assigned(batches, centroids):
        yield pa.record_batch([part.column("id"), pa.array(number, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])


def _moved(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Every centroid at the floored mean of the vectors nearest to it; those without vectors stay."""
    sums = vectors.select("point").mapInArrow(partial(_summed, centroids=centroids), "cluster long, component long, total long, n long")
    sums = sums.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    points = centroids.points.copy()
    for row in sums.filter("n > 0").collect():  # a row for each component of each centroid at most
        points[row["cluster"], row["component"]] = int(row["total"]) // row["n"]
    return Centroids(points)


def _usable(vector: Column, size: int, scale: int) -> Column:
    # NULL, NaN and infinite components fail the comparison.
    within = lambda x: F.coalesce(F.abs(x.cast("double")) * scale < MOST, F.lit(False))
    return (F.size(vector) == size) & F.forall(vector, within)


def cluster(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    size: int = 64,
    scale: int = 256,
    seed: int = 2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors around ``clusters`` centroids and return the vectors' clusters and the centroids.

    Components count as the floor of ``scale`` times their value.  The first
    centroids are the vectors whose seeded hash of the id is least; each of
    ``rounds`` rounds moves every centroid to the floored mean of its vectors.

    The table has a row per vector: the id, ``cluster`` (the centroid's number)
    and ``distance`` (squared).  Equally near centroids go to the smaller number.
    Vectors that are NULL, don't have ``size`` components or hold one that is
    NULL, not finite or, scaled, ``MOST`` or more take no part.  With fewer
    vectors than clusters each is a first centroid, and without any both results
    are empty.  Vectors without an id are clustered, but are the last to become a
    first centroid.  Rows that repeat an id count separately; other columns are
    ignored.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "clusters")
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    kept = vectors.filter(_usable(F.col(vector_column), size, scale)).select(F.col(id_column).alias("id"), whole.alias("point"))
    kept = write_and_read(kept, f"{folder}/vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = [row["point"] for row in kept.orderBy(draw.asc_nulls_last(), "point").limit(clusters).collect()]
    schema = f"id {kept.schema['id'].dataType.simpleString()}, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_column), np.zeros((0, size), np.int64)
    centroids = Centroids(np.array(first, np.int64))
    for _ in range(rounds):
        centroids = _moved(kept, centroids)
    found = write_and_read(kept.mapInArrow(partial(_labelled, centroids=centroids), schema), f"{folder}/found")
    return found.withColumnRenamed("id", id_column), centroids.points
