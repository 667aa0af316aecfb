"""Sinks: reruns are safe, other partitions survive, manifests are stable."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlift.operators import cutover as CUT
from ledgerlift.plans.gates import gate_and_archive
from ledgerlift.sinks import tables as TB
from ledgerlift.sinks.keyed import KeyedTable
from ledgerlift.sinks.layers import Layers


def _rows(spark):
    return spark.createDataFrame(
        [("a", "x", 1), ("b", None, 2), ("b", None, 2), ("c", "", 3)], "id string, v string, n int"
    )


def test_history_rerun_keeps_one_copy_and_other_runs(spark):
    path = tempfile.mkdtemp(prefix="hist-") + "/h"
    df = _rows(spark)
    TB.history_snapshot(df, path, "run-1")
    TB.history_snapshot(df.limit(1), path, "run-2")
    again = TB.history_snapshot(df, path, "run-1")
    assert again.count() == 4
    assert spark.read.parquet(path).filter(F.col("snapshot_run") == "run-2").count() == 1


def test_land_partitioned_replaces_only_its_partition(spark):
    path = tempfile.mkdtemp(prefix="land-") + "/l"
    df = _rows(spark)
    TB.land_partitioned(df, path, "2026-02-27", "legacy_core", "account")
    TB.land_partitioned(df, path, "2026-02-28", "legacy_core", "account")
    back = TB.land_partitioned(df.limit(2), path, "2026-02-28", "legacy_core", "account")
    assert back.count() == 2
    assert spark.read.parquet(path).filter(F.col("cob_date") == "2026-02-27").count() == 4


def test_upsert_is_idempotent_and_rewrites_only_touched_buckets(spark):
    """Rows made up for the test, some without a key and some that repeat one."""
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="ups-") + "/t", "k", buckets=16)
    schema = "k string, v int"
    old = [(f"k{i}", i) for i in range(200)] + [("k1", 1), ("k5", 50), (None, 9), (None, 9)]
    new = [("k5", -5), ("k5", -6), ("new", 1), (None, 7)]
    assert sorted(map(tuple, table.upsert(spark.createDataFrame(old, schema)).collect()), key=str) == sorted(old, key=str)
    before = table._latest()["folders"]
    want = sorted([r for r in old if r[0] != "k5"] + new, key=str)
    for _ in range(2):
        assert sorted(map(tuple, table.upsert(spark.createDataFrame(new, schema)).collect()), key=str) == want
    after = table._latest()["folders"]
    assert 1 <= sum(after[b] != before.get(b) for b in after) <= 3
    assert table.upsert(spark.createDataFrame([], schema)).count() == len(want)


def test_failed_upsert_leaves_the_table(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="ups-") + "/t", "k")
    assert table.upsert(spark.createDataFrame([], "k int, v int")).collect() == []
    table.upsert(spark.createDataFrame([(1, 1), (2, 2)], "k int, v int"))
    broken = spark.createDataFrame([(1, 10), (3, 0)], "k int, v int").withColumn("v", F.when(F.col("v") > 0, F.col("v")).otherwise(F.raise_error(F.lit("made up for the test")).cast("int")))
    with pytest.raises(Exception, match="made up for the test"):
        table.upsert(broken)
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 2)]


def test_drop_lands_with_its_manifest(spark):
    path = tempfile.mkdtemp(prefix="drop-") + "/d"
    df = _rows(spark)
    got = {r["table_name"]: r for r in TB.land_with_manifest({"a": df, "b": df.limit(0)}, path).collect()}
    assert (got["a"]["row_count"], got["b"]["row_count"], got["b"]["checksum"]) == (4, 0, 0)
    assert TB.manifest(spark.read.parquet(f"{path}/a"), "a").first() == got["a"] == spark.read.parquet(f"{path}/_manifest").filter("table_name = 'a'").first()


def test_only_entities_that_pass_their_gate_are_archived(spark):
    """Keys made up for the test: all customers arrived, and one account in three."""
    keys = lambda ids: spark.createDataFrame([(i,) for i in ids], "id string")
    layers = Layers(spark, tempfile.mkdtemp(prefix="gate-"))
    tables = {"customer": (keys("abb"), keys("ab")), "account": (keys("xyz"), keys("x"))}
    for _ in range(2):
        gates = {r["entity"]: r["status"] for r in gate_and_archive(layers, tables, "run-1", 0.5).collect()}
        assert gates == {"customer": "ok", "account": "error"}
    assert sorted(map(tuple, layers.read("history", "customer").collect())) == [("a", "run-1"), ("b", "run-1")]
    assert not os.path.exists(layers.path("history", "account"))
    assert layers.read("control", "logs_table").count() == 4


def test_evolving_append_reads_union_of_columns(spark):
    path = tempfile.mkdtemp(prefix="evo-") + "/e"
    TB.append_evolving(spark.createDataFrame([("a", 1)], "id string, n int"), path)
    out = TB.append_evolving(spark.createDataFrame([("b", 2, "x")], "id string, n int, extra string"), path)
    assert out.columns == ["id", "n", "extra"]
    assert sorted(map(tuple, out.collect())) == [("a", 1, None), ("b", 2, "x")]


def test_manifest_ignores_order_counts_repeats_and_sees_changes(spark):
    df = _rows(spark)
    base = TB.manifest(df, "t").first()
    shuffled = TB.manifest(df.repartition(3).orderBy(F.rand(7)), "t").first()
    assert (base["row_count"], base["checksum"]) == (4, shuffled["checksum"])
    fewer = TB.manifest(df.dropDuplicates(), "t").first()
    assert fewer["checksum"] != base["checksum"]
    null_to_blank = df.withColumn("v", F.coalesce("v", F.lit("")))
    assert TB.manifest(null_to_blank, "t").first()["checksum"] != base["checksum"]


def test_three_way_verdict(spark):
    side = lambda keys: spark.createDataFrame([("account", k) for k in keys], "entity string, key string")
    held = {"d1": ["a", "b", "x", None], "d2": ["a", "a"], "d3": ["x"]}
    rows = [(d, "account", k) for d, keys in held.items() for k in keys]
    warehouse = spark.createDataFrame(rows, "day string, entity string, key string")
    found = {r["day"]: r for r in CUT.three_way(side(["a", "a", "b", None]), side(["a", "b", "y"]), warehouse, 0.9).collect()}
    assert {d: (r["warehouse_keys"], r["matched_keys"], r["verdict"]) for d, r in found.items()} == {
        "d1": (3, 2, "go"), "d2": (1, 1, "no-go"), "d3": (1, 0, "no-go")
    }
    assert {(r["legacy_keys"], r["core_keys"]) for r in found.values()} == {(2, 3)}
