"""Small hand-built examples of each rule, including odd rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlift.operators import accounts as ACC
from ledgerlift.operators import messages as M
from ledgerlift.operators import postings as PST
from ledgerlift.operators import quality as Q
from ledgerlift.operators.conform import stage_rows
from ledgerlift.operators.keys import flag_by_any_element


def test_timestamps_are_cut_not_rounded(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 987000),), (None,)], "source_create_timestamp timestamp")
    assert [r[0] for r in stage_rows(df).collect()] == ["2024-01-02 03:04:05", None]


def test_parameter_document_keeps_nulls_and_empty_children(spark):
    params = spark.createDataFrame(
        [("p1", "a1", 10.0, None)], "id string, account_id string, minimum_balance double, denomination string"
    )
    spec = ACC.ProductSpec("T", [ACC.Parameter("denomination", ACC.STRING), ACC.Parameter("minimum_balance", ACC.DECIMAL)])
    doc = params.select(ACC.encode_parameters(params, spec, {"blockade": F.lit("[]")}).alias("d")).first()["d"]
    assert json.loads(doc) == {
        "denomination": {"string_value": None},
        "minimum_balance": {"decimal_value": "10.0000"},
        "blockade": {"string_value": "[]"},
    }


def test_current_account_legs(spark):
    row = spark.createDataFrame(
        [("b1", 100.0, 5.0, 0.0, -2.0)],
        "posting_instruction_batch_id string, default_balance double, accrued_interest_payable double,"
        " inactive_day_count double, utlised_overdraft double",
    )
    legs = [(r["account"], r["account_address"], r["credit"], r["amount"]) for r in PST.explode_legs(row, PST.CA_LEGS).orderBy("leg_no").collect()]
    assert legs == [
        ("target", "DEFAULT", True, Decimal("100.0000")),
        ("branch_internal_account", "DEFAULT", False, Decimal("100.0000")),
        ("target", "ACCRUED_INTEREST_PAYABLE", True, Decimal("5.0000")),
        ("target", "UTILISED_OVERDRAFT", False, Decimal("-2.0000")),
        ("target", "INTERNAL_CONTRA", False, Decimal("3.0000")),
    ]


def test_zero_and_offsetting_balances_give_no_contra(spark):
    rows = spark.createDataFrame(
        [("zero", 0.0, 0.0, 0.0, 0.0), ("offset", 0.0, 5.0, -5.0, 0.0), ("null", None, 1.0, 1.0, 1.0)],
        "posting_instruction_batch_id string, default_balance double, accrued_interest_payable double,"
        " inactive_day_count double, utlised_overdraft double",
    )
    legs = PST.explode_legs(rows, PST.CA_LEGS).collect()
    assert {r["posting_instruction_batch_id"] for r in legs} == {"offset"}
    assert [r["account_address"] for r in legs] == ["ACCRUED_INTEREST_PAYABLE", "INACTIVE_DAY_COUNT"]


def test_any_known_stakeholder_matches_once(spark):
    # Made-up customers 1 and 2 and stakeholder lists [1,2], [2,9], [9], [].
    accounts = spark.createDataFrame([("a", ["1", "2"]), ("b", ["2", "9"]), ("c", ["9"]), ("d", [])], "id string, stakeholder_ids array<string>")
    customers = spark.createDataFrame([("1",), ("2",)], "id string")
    got = {r["id"]: r["matched"] for r in flag_by_any_element(accounts, "stakeholder_ids", customers, "id").collect()}
    assert got == {"a": True, "b": True, "c": False, "d": False}


def test_rules_null_semantics(spark):
    df = spark.createDataFrame([(None, None), ("", "2024-02-30"), ("VND", "2024-02-29"), ("V1D", None)], "c string, d string")
    rules = [
        Q.ColumnLength("c", op="=", limit=3),
        Q.ColumnMatches("c", pattern="[a-zA-Z]*"),
        Q.IsComplete("c"),
        Q.ColumnIsDate("d"),
        Q.IsComplete("missing", optional=True),
    ]
    rows = Q.evaluate(df, rules).collect()
    by_c = {r["c"]: r for r in rows}
    assert by_c[None]["rules_pass"] == ['ColumnDataType "d" = "Date"']
    assert by_c[""]["rules_fail"] == ['ColumnLength "c" = 3', 'ColumnDataType "d" = "Date"']
    assert by_c["VND"]["outcome"] == "Passed" and by_c["VND"]["rules_skip"] == ['IsComplete "missing"']
    assert by_c["V1D"]["rules_fail"] == ['ColumnValues "c" matches "[a-zA-Z]*"']


def test_unique_fails_every_copy(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "id string")
    got = sorted((r["id"] or "", r["outcome"]) for r in Q.evaluate(df, [Q.IsUnique("id")]).collect())
    assert got == [("", "Failed"), ("x", "Failed"), ("x", "Failed"), ("y", "Passed")]


def test_transfer_routing_and_custom_legs(spark):
    # Made-up transfers covering both kinds, odd credit flags and bad amounts.
    rows = [
        ("t1", "Hard_Settlement", "TRUE", " -12.345 ", "VND", "ACC1", "GL1", "CR", "DR", "CBM", "PC"),
        ("t2", "custom_instruction", "yes", "7", "VND", "ACC1", "GL1", "CR", "DR", "CBM", "PC"),
        ("t3", "custom_instruction", "true", "1,250.00", "VND", "ACC1", "GL1", "CR", "DR", "CBM", "PC"),
        ("t4", "transfer", "true", "1", "VND", "ACC1", "GL1", "CR", "DR", "CBM", "PC"),
        ("t5", None, "true", "1", "VND", "ACC1", "GL1", "CR", "DR", "CBM", "PC"),
    ]
    df = spark.createDataFrame(
        rows,
        "transaction_id string, transaction_type string, credit string, amount string, denomination string,"
        " target_account_id string, internal_account_id string, credit_account_address string,"
        " debit_account_address string, asset string, phase string",
    )
    routes = {r["transaction_id"]: (r["route"], r["reason"]) for r in M.route_transfers(df).collect()}
    assert routes == {
        "t1": ("hard_settlement", None),
        "t2": ("custom_instruction", None),
        "t3": ("rejected", "bad_amount"),
        "t4": ("rejected", "unknown_type"),
        "t5": ("rejected", "unknown_type"),
    }
    t1 = df.filter("transaction_id = 't1'").select(M.absolute_amount(F.col("amount")).alias("a")).first()["a"]
    assert t1 == Decimal("12.35")
    legs = df.filter("transaction_id = 't2'").select(M.settlement_legs(df).alias("l")).first()["l"]
    assert [(l["credit"], l["account_id"], l["account_address"]) for l in legs] == [(True, "GL1", "DR"), (False, "ACC1", "CR")]


def test_listed_versions_open_at_load_time(spark):
    rows = spark.createDataFrame(
        [("a", "pv-1", ["c"], "A", "OPEN", "2020-01-02 03:04:05", "2020-01-03", "VND", '{"x":{"string_value":"1"}}'),
         ("b", "pv-2", ["c"], "B", "OPEN", "2020-01-02 03:04:05", None, None, None)],
        "id string, smart_contract_version_id string, stakeholder_ids array<string>, alias string, status string,"
        " source_create_timestamp string, source_open_timestamp string, permitted_denominations string,"
        " parameter_values string",
    )
    out = {r["id"]: r for r in M.account_resource_columns(rows, "run", "2026-03-02T06:00:00Z", ("pv-2",)).collect()}
    assert out["a"]["source_create_timestamp"] == "2020-01-02T03:04:05Z"
    assert out["a"]["source_open_timestamp"] == "2020-01-03T00:00:00Z"
    assert out["a"]["permitted_denominations"] == ["VND"] and out["a"]["parameters"] == {"x": {"string_value": "1"}}
    assert out["b"]["source_create_timestamp"] == "2026-03-02T06:00:00Z"
    assert out["b"]["account_opening_date"] == "2020-01-02 03:04:05"
    assert out["b"]["permitted_denominations"] == []
