"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlift.session import run_folder
from ledgerlift.sinks.files import write_and_read


def _upper_to_least(links: DataFrame) -> DataFrame:
    """Link the neighbours above each node to the least of its neighbours and itself."""
    least = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
    return links.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b")).distinct()


def _lower_to_least(links: DataFrame) -> DataFrame:
    """Link each node and its neighbours below to the least of these."""
    moved = links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")
    return moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node of ``links`` (columns ``a`` and ``b``).

    ``root`` is the least node of the component; the roots are included.
    Links where ``a = b`` and NULLs count for nothing; no links give no rows.
    Each step is a pair of joins on the node, its result is written to the
    shared folder, and steps go on until the links stay the same, which takes
    about the logarithm of the longest path.  No step joins or separates components.

    ``a`` is always the larger node of a link, so a step needs the links only one
    way round.  Its plan stays small, and with it the memory that planning takes.
    """
    folder = run_folder(links.sparkSession, "components")
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = write_and_read(links.distinct(), f"{folder}/0")
    step, seen = 0, None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, step = state, step + 1
        links = write_and_read(_lower_to_least(_upper_to_least(links)), f"{folder}/{step}")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return write_and_read(links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots), f"{folder}/nodes")
