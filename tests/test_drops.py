"""Drops: even key ranges, profiles that are merged, and columns that change their type."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from ledgerlift.operators import profiles as P
from ledgerlift.plans import raw
from ledgerlift.sinks.tables import append_widening, read_widened, wider_type
from ledgerlift.sources import extract
from ledgerlift.sources.tables import read_table


def check_ranges(rows: list, keys: list, ranges: int) -> None:
    filled = sorted(k for k in keys if k is not None)
    found = sorted((r for r in rows if r.lower is not None), key=lambda r: r.range_no)
    assert sum(r.rows for r in rows) == len(keys) and len(found) <= 2 * ranges
    assert [r.range_no for r in rows if r.lower is None] == ([len(found)] if len(filled) < len(keys) else [])
    assert all(a.upper < b.lower for a, b in zip(found, found[1:]))
    for r in found:
        assert r.rows == sum(r.lower <= k <= r.upper for k in filled)
        assert r.lower == r.upper or r.rows <= 1.2 * len(filled) / ranges


def test_even_ranges_of_transfers(spark, mid_folder):
    keys = [r[0] for r in read_table(spark, mid_folder, "flat_posting").select("target_account_id").collect()]
    check_ranges(raw.extract_even_ranges(spark, mid_folder).collect(), keys, 16)


def test_even_ranges_with_a_hot_key(spark, tmp_path):
    keys = ["m"] * 700 + [f"k{i % 90:02}" for i in range(900)] + ["é", "z", None, None]
    for i, some in enumerate((keys, ["a"] * 5, [None], [])):
        copy = extract.extract_in_even_ranges(spark.createDataFrame([(k,) for k in some], "key string"), f"{tmp_path}/{i}", "key", 8)
        bounds = copy.groupBy("range_no").agg(F.min("key").alias("lower"), F.max("key").alias("upper"), F.count("*").alias("rows"))
        check_ranges(bounds.collect(), some, 8)


def check_profile(row, values: list) -> None:
    filled = sorted((v for v in values if v is not None), key=lambda v: (math.isnan(v), v))
    assert (row.rows, row.nulls) == (len(values), len(values) - len(filled))
    if not filled:
        assert (row.minimum, row.maximum, row.distinct_values, row.p25, row.p50, row.p75) == (None, None, 0, None, None, None)
        return
    assert row.minimum == filled[0] and (row.maximum == filled[-1] or math.isnan(row.maximum) and math.isnan(filled[-1]))
    distinct = len(set(map(str, (v + 0.0 for v in filled))))
    assert abs(row.distinct_values - distinct) <= max(1, 0.05 * distinct)
    for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        below = sum(x < v for x in filled) if not math.isnan(v) else sum(not math.isnan(x) for x in filled)
        up_to = sum(x <= v for x in filled) if not math.isnan(v) else len(filled)
        assert up_to > below and below / len(filled) <= q + 0.01 and up_to / len(filled) >= q - 0.01


def test_merged_profiles_equal_that_of_all_rows(spark, mid_folder):
    rows = read_table(spark, mid_folder, "balances_ca").collect()
    got = raw.profile_columns(spark, mid_folder).collect()
    assert len(got) == 4
    for row in got:
        check_profile(row, [r[row.column_name] for r in rows])


def test_profiles_of_odd_columns(spark):
    rows = [(i % 3, float(i % 50), None, float("nan") if i % 2 else 1.0, -0.0 if i % 2 else 0.0) for i in range(1000)]
    table = spark.createDataFrame(rows, "d int, a double, b double, c double, e double")
    for row in P.combined(P.profile_by_drop(table, F.col("d"), ["a", "b", "c", "e"])).collect():
        check_profile(row, [r["dabce".index(row.column_name)] for r in rows])


def test_changing_types_are_read_back_as_they_came(spark, mid_folder):
    want = read_table(spark, mid_folder, "flat_posting").select("transaction_id", "account_sequence_number")
    got = raw.write_changing_types(spark, mid_folder)
    assert got.columns == want.columns and got.exceptAll(want).count() == 0 and got.count() == want.count()


def test_widening_keeps_every_value(spark):
    assert [wider_type(*p) for p in (("int", "bigint"), ("bigint", "tinyint"), ("float", "double"), ("bigint", "double"), ("date", "void"))] == ["bigint", "bigint", "double", "string", "date"]
    path = tempfile.mkdtemp(prefix="wide-") + "/t"
    append_widening(spark.createDataFrame([(1, "a")], "n int, s string"), path)
    append_widening(spark.createDataFrame([(2**40, True)], "n long, flag boolean"), path)
    assert read_widened(spark, path).dtypes == [("n", "bigint"), ("s", "string"), ("flag", "boolean")]
    out = append_widening(spark.createDataFrame([("007", None)], "n string, flag boolean"), path)
    append_widening(spark.createDataFrame([(3, "b")], "n int, s string"), path)
    assert sorted((r.n, r.s, r.flag) for r in read_widened(spark, path).collect()) == [("007", None, None), ("1", "a", None), (str(2**40), None, True), ("3", "b", None)]
    assert out.count() == 3
