"""Versions valid on a day, stretches of days, and differences found by checksums."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from ledgerlift.operators import checksums as C
from ledgerlift.operators import history as H
from ledgerlift.plans import arrived
from ledgerlift.sources.tables import read_table

DAY = dt.timedelta(days=1)


def test_versions_never_reach_back(spark):
    day = lambda n: dt.date(2026, 3, n)
    versions = [("a", day(2), "x", "1"), ("a", day(5), "x", "2"), ("a", day(5), "w", "9"), ("b", day(9), "x", "3")]
    rows = [("a", day(1)), ("a", day(2)), ("a", day(4)), ("a", day(5)), ("a", day(8)), ("a", day(8)), ("b", day(8)), ("c", day(8)), (None, day(8)), ("a", None)]
    got = H.valid_at(
        spark.createDataFrame(rows, "code string, opened date"), "code", "opened",
        spark.createDataFrame(versions, "code string, valid_from date, product string, version string"), "valid_from", ["product", "version"],
    ).collect()
    want = [max(((v[1], *v[2:]) for v in versions if at and v[0] == code and v[1] <= at), default=(None, None, None))[1:] for code, at in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(str((*row, *found)) for row, found in zip(rows, want))


def test_product_versions_equal_a_plain_lookup(spark, mid_folder):
    codes = {r.id: r.legacy_product_code for r in read_table(spark, mid_folder, "legacy_account").collect()}
    versions = read_table(spark, mid_folder, "product_code_map").collect()
    rows = arrived.recon_product_versions(spark, mid_folder).collect()
    for r in rows:
        found = [(v.valid_from, v.product, v.smart_contract_version_id) for v in versions if v.legacy_product_code == codes.get(r.account_id) and v.valid_from <= r.opened_on]
        assert r.expected_version == (max(found)[2] if found else None)
        assert r.status == ("unmapped" if not found else "equal" if r.actual_version == r.expected_version else "different")
    assert len(rows) > 100


def test_days_are_rebuilt_from_stretches(spark, mid_folder):
    days = read_table(spark, mid_folder, "warehouse_snapshot")
    present = {(r.snapshot_day, r.entity, r.key) for r in days.collect() if r.key is not None}
    history = arrived.warehouse_intervals(spark, mid_folder)
    rows = history.collect()
    spread = [(r.first_day + i * DAY, r.entity, r.key) for r in rows for i in range(r.days)]
    assert len(spread) == len(set(spread)) and set(spread) == present
    assert all((r.last_day - r.first_day).days + 1 == r.days and (r.last_day + DAY, r.entity, r.key) not in present for r in rows)
    latest = {e: max(d for d, of, _ in present if of == e) for e in ("account", "customer")}
    assert all(r.is_current == (r.last_day == latest[r.entity]) for r in rows)
    some = dt.date(2026, 3, 4)
    assert {tuple(r) for r in H.on_day(history, "2026-03-04").collect()} == {(e, k) for d, e, k in present if d == some}


def test_changed_customers_equal_plain_sets(spark, mid_folder):
    sides = [defaultdict(set), defaultdict(set)]
    for r in read_table(spark, mid_folder, "legacy_customer").collect():
        sides[0][r.id].add((r.first_name, r.email_address, "CUSTOMER_STATUS_ACTIVE" if r.status == "Active" else r.status))
    for r in read_table(spark, mid_folder, "core_customer").collect():
        sides[1][r.external_customer_id].add((r.first_name, r.email_address, r.status))
    source, target = sides
    want = {
        k: "missing_in_core" if k not in target else "unexpected_in_core" if k not in source else "changed"
        for k in source.keys() | target.keys() if source.get(k) != target.get(k)
    }
    rows = arrived.recon_changed_customers(spark, mid_folder).collect()
    assert {r.key: r.difference for r in rows} == want and len(rows) == len(want) and len(set(want.values())) == 3


def test_equal_ranges_are_not_looked_at(spark):
    rows = [(f"k{i}", i) for i in range(500)]
    left = spark.createDataFrame(rows + rows[:9], "key string, v int")
    right = spark.createDataFrame(rows[::-1][1:] + [("k499", -1)], "key string, v int")
    sums = C.range_checksums(left, "key", 64).union(C.range_checksums(right, "key", 64))
    differing = C.differing_ranges(sums)
    assert differing.count() == 1
    assert [tuple(r) for r in C.changed_keys(left, right, "key", 64, differing).collect()] == [("k499", "changed")]
    same = C.range_checksums(left, "key", 64)
    assert C.differing_ranges(same.union(same)).count() == 0
