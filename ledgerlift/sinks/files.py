"""Parquet writes that hand back what was stored."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F

# Characters that stand as %XX in the name of a partition's folder.
ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as parquet in parallel (no coalescing to one file)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_and_read(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` and return the stored table as read back.

    Reading back proves the write and cuts the lineage: later stages start
    from the stored files, not from a recomputation of the inputs.  The schema
    is the one written, as a partitioned table without rows has no file to tell it.
    """
    write_parquet(df, path, mode, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_part(df: DataFrame, path: str, part: Mapping[str, str]) -> DataFrame:
    """Store ``df`` as one partition of the table at ``path`` and return that partition.

    ``part`` names the partition's columns and values, which ``df`` may hold too.
    Whatever the partition held before is gone, also if ``df`` has no rows; other
    partitions stay as they are.
    """
    folder = "/".join([path, *(f"{k}={ESCAPED.sub(lambda c: f'%{ord(c[0]):02X}', v)}" for k, v in part.items())])
    return write_and_read(df.drop(*part), folder).withColumns({k: F.lit(v) for k, v in part.items()})


def publish_kafka(
    messages: DataFrame, bootstrap_servers: str, key: str | None = None, order: str | None = None
) -> None:
    """Send messages (``topic``, optional key column, ``value``) to a Kafka cluster as UTF-8.

    Keying postings by account keeps one account's requests in one topic
    partition.  With ``order`` (for example the rank column) each key's
    messages are written by one task in that order, so consumers see them in
    rank order; a topic partition is consumed serially in any case.
    """
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    if key and order:
        messages = messages.repartition(F.col(key)).sortWithinPartitions(F.col(key), F.col(order))
    (
        messages.select(F.col("topic"), key_col.alias("key"), F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
