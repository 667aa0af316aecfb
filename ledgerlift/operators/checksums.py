"""Find the rows that differ between two tables by checksums of key ranges.

Keys are dealt to ranges of their hash.  Each side is reduced to a row count and
a checksum for every range, for which only hashes of rows are moved.  Only ranges
that differ are looked at again, key by key, so equal tables are never joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _distinct_hash(side: DataFrame, key: str) -> DataFrame:
    """One hash for each distinct row, its key and the hash of the key."""
    return side.select(F.col(key).alias("key"), F.xxhash64(F.col(key)).alias("_place"), F.sha2(F.to_json(F.struct(*side.columns), {"ignoreNullFields": "false"}), 256).alias("_row")).distinct()


def range_checksums(side: DataFrame, key: str, ranges: int) -> DataFrame:
    """Distinct rows and an order-independent checksum of every range of hashed keys that has rows."""
    part = F.conv(F.substring("_row", 1, 15), 16, 10).cast("decimal(20,0)")
    rows = _distinct_hash(side, key).withColumn("range_no", F.pmod("_place", F.lit(ranges)).cast("int"))
    return rows.groupBy("range_no").agg(F.count("*").alias("rows"), F.sum(part).cast("decimal(38,0)").alias("checksum"))


def differing_ranges(checksums: DataFrame) -> DataFrame:
    """Ranges whose checksum or count is not the same on both sides (column ``side``), as ``range_no``."""
    sides = checksums.groupBy("range_no").agg(
        F.count("*").alias("n"), F.count_distinct("rows", "checksum").alias("kinds")
    )
    return sides.filter("n < 2 or kinds > 1").select("range_no")


def changed_keys(source: DataFrame, target: DataFrame, key: str, ranges: int, differing: DataFrame) -> DataFrame:
    """Keys in the ``differing`` ranges whose sets of rows are not the same: ``key, difference``.

    Both sides have the same columns.  The ranges are a bounded list, so it is sent
    to the rows rather than the rows to it.
    """
    def suspects(side: DataFrame, name: str) -> DataFrame:
        in_range = side.withColumn("range_no", F.pmod(F.xxhash64(F.col(key)), F.lit(ranges)).cast("int"))
        kept = in_range.join(F.broadcast(differing), "range_no", "left_semi").drop("range_no")
        return _distinct_hash(kept, key).withColumn("side", F.lit(name))

    rows = suspects(source, "source").unionByName(suspects(target, "target"))
    # A row on both sides counts twice; a key differs if any of its rows doesn't.
    by_row = rows.groupBy("key", "_row").agg(F.count_if(F.col("side") == "source").alias("s"), F.count_if(F.col("side") == "target").alias("t"))
    by_key = by_row.groupBy("key").agg(F.sum("s").alias("s"), F.sum("t").alias("t"), F.bool_or(F.col("s") != F.col("t")).alias("differs"))
    difference = F.when(F.col("t") == 0, "missing_in_core").when(F.col("s") == 0, "unexpected_in_core").otherwise("changed")
    return by_key.filter("differs").select("key", difference.alias("difference"))
