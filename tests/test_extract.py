"""Chunked extraction: every row falls in exactly one range, NULL times included."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlift.sources import extract


def test_jdbc_predicates_partition_the_table(spark, odd_folder):
    df = spark.read.parquet(os.path.join(odd_folder, "legacy_account.parquet"))
    bounds = extract.time_bounds(df, "creation_timestamp")
    preds = extract.jdbc_predicates("creation_timestamp", bounds, 3)
    assert len(preds) == 4 and preds[-1] == "creation_timestamp IS NULL"
    counts = [df.filter(p).count() for p in preds]
    assert sum(counts) == df.count()
    chunked = df.withColumn("chunk", extract.chunk_of("creation_timestamp", bounds, 3))
    by_chunk = {r["chunk"]: r["count"] for r in chunked.groupBy("chunk").count().collect()}
    assert [by_chunk.get(i, 0) for i in range(4)] == counts


def test_single_instant_and_all_null_tables(spark):
    same = spark.createDataFrame([("a", "2024-01-01 00:00:00"), ("b", "2024-01-01 00:00:00"), ("c", None)], "id string, t string")
    same = same.withColumn("t", F.to_timestamp("t"))
    plan = {r["chunk"]: r["rows"] for r in extract.plan_time_chunks(same, "t").collect()}
    assert plan == {0: 2, 1: 0, 2: 0, 3: 1}
    nulls = spark.createDataFrame([("a", None)], "id string, t timestamp")
    assert {r["chunk"]: r["rows"] for r in extract.plan_time_chunks(nulls, "t").collect()} == {0: 0, 1: 0, 2: 0, 3: 1}


def test_extract_fails_on_empty_source(spark):
    empty = spark.createDataFrame([], "id string, creation_timestamp timestamp")
    with pytest.raises(extract.CountMismatch):
        extract.extract_in_chunks(empty, tempfile.mkdtemp(prefix="extract-") + "/raw")


def test_landed_csv_files_gate_and_fail_on_malformed_records(spark):
    from ledgerlift.plans.gates import landed_gates

    land = tempfile.mkdtemp(prefix="landed-csv-")
    rows = [("CUS1", "a"), (None, "b"), ("CUS3", "c"), ("CUS3", "c")]
    spark.createDataFrame(rows, "id string, name string").coalesce(2).write.option("header", "true").csv(f"{land}/customer")
    gate = landed_gates(
        spark, land, fmt="csv", landed=(("customer", "customer", "id"),), path_of=lambda f, t: f"{f}/{t}"
    ).first()
    assert (gate["records_ok"], gate["records_error"], gate["status"]) == (4, 1, "ok")

    bad = tempfile.mkdtemp(prefix="landed-bad-")
    with open(f"{bad}/part-0.csv", "w") as fh:
        # A made-up file whose second record has more fields than the header.
        fh.write("id,amount\nCUS1,10\nCUS2,20,surplus,fields\n")
    with pytest.raises(Exception):
        from ledgerlift.sources.landing import read_landed

        read_landed(spark, bad, "csv").collect()
