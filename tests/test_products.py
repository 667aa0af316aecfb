"""Savings, overdraft and loan staging, promotion of all products, and the migration run."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlift.operators.keys import drop_known, select_by_any_element
from ledgerlift.operators.quality import with_key_counts
from ledgerlift.plans import migration, products as P
from ledgerlift.sinks.layers import Layers


@pytest.mark.parametrize("job", [P.stage_posting_od, P.stage_posting_loan, P.stage_posting_sa])
def test_legs_balance_per_asset(spark, mid_folder, job):
    rows = job(spark, mid_folder).collect()
    assert rows
    for row in rows:
        totals = defaultdict(lambda: [Decimal(0), Decimal(0)])
        for leg in row["legs"]:
            if leg["account_address"] == "INTERNAL_CONTRA" and leg["asset"] == "PRODUCT_CONFIGURATION" and job is P.stage_posting_sa:
                continue  # the savings rate tracker is a lone leg by design
            totals[leg["asset"]][0 if leg["credit"] else 1] += abs(leg["amount"])
        for credit, debit in totals.values():
            assert credit == debit


def test_overdraft_rows_follow_rate_rows(spark, mid_folder):
    staged = P.stage_account_od(spark, mid_folder).collect()
    assert staged
    rates = P.parameters_and_children(spark, mid_folder, "OD")[1]["fixed_interest_rate"].collect()
    known = {(r.start_date and str(r.start_date), r.end_date and str(r.end_date), None if r.rate is None else round(r.rate, 4)) for r in rates}
    for row in staged:
        doc = json.loads(row["parameter_values"])
        # A field that the rate row leaves NULL is left out of the document.
        rate = json.loads(doc["fixed_interest_rate"]["string_value"])
        assert (rate.get("start_date"), rate.get("end_date"), rate.get("rate")) in known
        dates = json.loads(doc["original_due_interest_dates"]["string_value"])
        assert dates == sorted(dates)


def test_loans_keep_their_principal(spark, mid_folder):
    params, _ = P.parameters_and_children(spark, mid_folder, "LOAN")
    wanted = {(r.account_id, Decimal(repr(r.principal))) for r in params.filter("principal > 100000000").collect()}
    staged = P.stage_account_loan(spark, mid_folder).collect()
    found = {(r["id"], json.loads(r["parameter_values"])["principal"]["decimal_value"]) for r in staged}
    large = {(i, Decimal(p)) for i, p in found if p and Decimal(p) > 100_000_000}
    assert large and large <= wanted
    assert large == {(i, p) for i, p in wanted if i in {r["id"] for r in staged}}


def test_promotion_holds_every_product(spark, mid_folder):
    union = P.union_products(spark, mid_folder)
    assert {r["product"] for r in union.select("product").distinct().collect()} == {"CA", "SA", "OD", "LOAN"}
    promoted = P.promote_all_accounts(spark, mid_folder)
    current = migration.promote_account(spark, mid_folder)
    assert current.exceptAll(promoted.select(*current.columns)).count() == 0
    assert promoted.count() == union.drop("product").distinct().filter("id IS NOT NULL").count() > current.count()


def test_deposits(spark, mid_folder):
    deposits = spark.read.parquet(f"{mid_folder}/deposit.parquet")
    promoted = P.promote_deposit(spark, mid_folder)
    assert promoted.count() == deposits.distinct().filter("id IS NOT NULL").count() > 0


def test_run_stops_at_a_failed_gate(spark, small_folder):
    layers = Layers.fresh(spark, "migration_test")
    rows = {(r.stage, r.entity): r for r in P.migrate(spark, small_folder, layers, "run", 2.0).collect()}
    assert len(rows) == 9
    assert {r.status for (stage, _), r in rows.items() if stage == "STAGING"} == {"error"}
    assert {(r.status, r.records_ok) for (stage, _), r in rows.items() if stage != "STAGING"} == {("skipped", None)}
    log = [r.stage for r in layers.read("control", "logs_table").orderBy("execution_timestamp").collect()]
    assert log[0] == "START" and log[-1] == "STOP" and len(log) == 11
    assert not os.path.exists(layers.path("migration", "customer").removeprefix("file:"))


def test_rerun_leaves_one_copy(spark, small_folder):
    layers = Layers.fresh(spark, "migration_test")
    first = sorted(P.migrate(spark, small_folder, layers, "run", 0.1).collect())
    assert {r.status for r in first} == {"ok"}
    tables = [("control", "dq_fails"), ("migration", "aux_account"), ("history", "account"), ("history", "posting")]
    sizes = [layers.read(*t).count() for t in tables]
    assert all(sizes)
    assert sorted(P.migrate(spark, small_folder, layers, "run", 0.1).collect()) == first
    assert [layers.read(*t).count() for t in tables] == sizes


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("product", ["CA", "SA", "OD", "LOAN"])
def test_staging_broadcasts_no_table_that_grows_with_accounts(spark, small_folder, product):
    plan = plan_of(P.staged_accounts(spark, small_folder)[product])
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_known_keys_are_not_broadcast(spark):
    accounts = spark.createDataFrame([("a", ["x", "y"]), ("b", ["z"]), (None, ["y"])], "id string, owners array<string>")
    known = spark.createDataFrame([("y",), ("b",), (None,)], "key string")
    owned, new = select_by_any_element(accounts, "owners", known, "key"), drop_known(accounts, "id", known, "key")
    assert "Broadcast" not in plan_of(owned) + plan_of(new)
    assert {r.id for r in owned.collect()} == {r.id for r in new.collect()} == {"a", None}


def test_counts_of_keys_are_not_broadcast(spark):
    counted = with_key_counts(spark.createDataFrame([("a",), ("a",), (None,)], "id string"), ["id"])
    assert "Broadcast" not in plan_of(counted)
    assert sorted(map(str, (r["_count_id"] for r in counted.collect()))) == ["2", "2", "None"]


def test_balances_are_not_broadcast(spark, small_folder):
    assert all("Broadcast" not in plan_of(df) for df in P.staged_postings(spark, small_folder, "run").values())
