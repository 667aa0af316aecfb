"""Skew-safe ranking equals a plain window, whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import Window, functions as F

from ledgerlift.operators.keys import flag_by_any_element
from ledgerlift.operators.order import rank_within


def _transfers(spark):
    # A hot account holding most rows, a few small ones, NULL sequence numbers
    # and a NULL account key.
    rows = [("HOT", i if i % 97 else None, f"T{i:06d}") for i in range(3000)]
    rows += [(f"A{k}", k * 10 + j, f"U{k}-{j}") for k in range(40) for j in range(k % 5)]
    rows += [(None, 1, "N1"), (None, None, "N2")]
    return spark.createDataFrame(rows, "account string, seq long, tx string")


def _brute(df):
    w = Window.partitionBy("account").orderBy(F.col("seq").asc_nulls_last(), F.col("tx").asc())
    return sorted((tuple(r) for r in df.withColumn("position", F.row_number().over(w).cast("long")).collect()), key=repr)


def test_rank_within_matches_window_for_any_partition_count(spark):
    df = _transfers(spark)
    expected = _brute(df)
    for parts in (1, 3, 16, 64):
        got = rank_within(df, ["account"], [F.col("seq").asc_nulls_last(), F.col("tx").asc()], partitions=parts)
        assert sorted((tuple(r) for r in got.select("account", "seq", "tx", "position").collect()), key=repr) == expected


def test_global_rank_is_dense_and_ordered(spark):
    ids = spark.createDataFrame([(f"C{i:05d}",) for i in range(1234)], "id string").repartition(9)
    got = rank_within(ids, [], [F.col("id").asc()], partitions=11).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 1235))
    assert [r["id"] for r in got] == sorted(r["id"] for r in got)


def test_any_element_flag_matches_python(spark):
    # Made-up stakeholder lists, including empty, NULL and unknown ids.
    accounts = spark.createDataFrame(
        [("a1", ["c1", "c2"]), ("a2", ["c2", "c9"]), ("a3", ["c9"]), ("a4", []), ("a5", None), ("a1", ["c1", "c2"])],
        "id string, stakeholder_ids array<string>",
    )
    customers = spark.createDataFrame([("c1",), ("c2",), (None,)], "id string")
    got = sorted((tuple(r) for r in flag_by_any_element(accounts, "stakeholder_ids", customers, "id").select("id", "matched").collect()), key=repr)
    assert got == [("a1", True), ("a1", True), ("a2", True), ("a3", False), ("a4", False), ("a5", False)]
