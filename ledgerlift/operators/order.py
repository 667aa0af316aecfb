"""Ordered positions that stay exact and balanced under skewed keys.

``rank_within`` numbers rows 1..n inside each key (or over the whole table
when no key is given) in a stated order.  A plain window partitioned by the
key would put a hot key, such as a settlement account holding a third of all
transfers, in one task.  Here the rows are range-partitioned on the full
sort key, so a hot key is spread over many partitions; each partition
numbers its rows in one Arrow pass; the result is checkpointed so retries
see the same numbering; and a per-partition summary (one row per partition)
gives the offsets of keys that continue from earlier partitions.  That
summary is bounded by the partition count, so it is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F, types as T


def _local_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append to each row its number inside its run of equal keys, and in the partition.

    All other columns pass through untouched.
    """
    last_key, carry, row = None, 0, 0
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        keys = batch.column("_rk")
        starts = np.ones(n, dtype=bool)
        starts[0] = keys[0].as_py() != last_key
        starts[1:] = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
        idx = np.arange(n)
        run_start = np.maximum.accumulate(np.where(starts, idx, 0))
        local = idx - run_start + 1
        if not starts[0]:
            local = np.where(run_start == 0, local + carry, local)
        last_key, carry = keys[-1].as_py(), int(local[-1])
        yield batch.append_column("_local", pa.array(local)).append_column("_row", pa.array(idx + row))
        row += n


# Target bytes of one range partition.
RANGE_PARTITION_BYTES = 128 * 1024 * 1024


def range_partitions(df: DataFrame) -> int:
    """Range partitions for ``df``: at least the shuffle setting, and about one
    per ``RANGE_PARTITION_BYTES`` of input read by the plan.

    The input size is the sum of the optimizer's estimates for the plan's
    leaves (the scanned tables); joins are not multiplied in, and leaves of
    unknown size are left out.  Nothing is executed.
    """
    spark = df.sparkSession
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    unknown = int(spark.conf.get("spark.sql.defaultSizeInBytes").rstrip("bB"))
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total = 0
    for i in range(leaves.length()):
        size = int(str(leaves.apply(i).stats().sizeInBytes()))
        if size < unknown:
            total += size
    return max(base, -(-total // RANGE_PARTITION_BYTES))


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key.

    ``order`` are sort expressions (with their NULL placement); keys sort
    ascending.  With no keys the position is global.  Rows tied on the whole
    order get distinct, arbitrary positions.
    """
    spark = df.sparkSession
    rk = F.to_json(F.struct(*[F.col(k) for k in keys])) if keys else F.lit("")
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    n_parts = partitions or range_partitions(df)
    # The text of the key is made after the shuffle, which needs not carry it.
    ranged = (
        df.repartitionByRange(n_parts, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_rk", rk)
        .withColumn("_pid", F.spark_partition_id())
    )
    schema = T.StructType(
        ranged.schema.fields
        + [T.StructField("_local", T.LongType(), False), T.StructField("_row", T.LongType(), False)]
    )
    numbered = ranged.mapInArrow(_local_numbers, schema).checkpoint(eager=True)

    summary = numbered.groupBy("_pid").agg(
        F.min_by("_rk", "_row").alias("first"),
        F.max_by("_rk", "_row").alias("last"),
        F.max_by("_local", "_row").alias("last_local"),
    )
    rows = sorted(summary.collect(), key=lambda r: r["_pid"])  # one row per partition
    offsets = []
    run_key, run_total = None, 0
    for r in rows:
        off = run_total if r["first"] == run_key else 0
        if off:
            offsets.append((r["_pid"], r["first"], off))
        if r["first"] == r["last"]:
            run_key, run_total = r["first"], off + r["last_local"]
        else:
            run_key, run_total = r["last"], r["last_local"]

    if not offsets:
        out = numbered.withColumn(name, F.col("_local").cast("long"))
    else:
        table = spark.createDataFrame(offsets, "_opid int, _ork string, _off long")
        out = numbered.join(
            F.broadcast(table), (F.col("_pid") == F.col("_opid")) & (F.col("_rk") == F.col("_ork")), "left"
        ).withColumn(name, (F.col("_local") + F.coalesce(F.col("_off"), F.lit(0))).cast("long"))
    return out.drop("_rk", "_pid", "_local", "_row", "_opid", "_ork", "_off")


def first_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in a stated order (top-k per task, then merged)."""
    return df.orderBy(*order).limit(n)
