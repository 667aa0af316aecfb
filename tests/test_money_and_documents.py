"""Amounts are never lost silently, and documents hold what the core expects.

All rows are made up for the tests, the broken values too.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerlift.operators import accounts as A, messages as M, postings as P, replies as R
from ledgerlift.operators.order import rank_within
from ledgerlift.plans.migration import stage_product_accounts
from ledgerlift.sinks.layers import Layers
from ledgerlift.sinks.tables import manifest

ACCOUNT = "id string, status string, source_create_timestamp timestamp, source_open_timestamp timestamp, source_close_timestamp timestamp, creation_timestamp timestamp"


def parameter_rows(spark, spec, rows):
    """Parameter rows with the given values; every other parameter is NULL."""
    kinds = {A.DECIMAL: "double", A.ENUMERATION: "string", A.STRING: "string"}
    schema = "id string, account_id string, " + ", ".join(f"{p.name} {kinds[p.wrapper]}" for p in spec.parameters)
    return spark.createDataFrame([(i, a, *[own.get(p.name) for p in spec.parameters]) for i, a, own in rows], schema)


def test_a_large_loan_keeps_its_principal_and_schedules(spark):
    params = parameter_rows(spark, A.LOAN, [("p1", "a1", {"principal": 250_000_000.0, "denomination": "VND", "write_off": "NO"})])
    children = {
        "auto_rollover_interest_schedule_plan": spark.createDataFrame([], "parameter_values_id string, base_rate_code string, spread_rate double, update_date date"),
        "fixed_interest_rate": spark.createDataFrame([("p1", None, None, 7.25)], "parameter_values_id string, start_date date, end_date date, rate double"),
        "original_due_interest_dates": spark.createDataFrame([("p1", dt.date(2026, 5, 1)), ("p1", dt.date(2026, 4, 1))], "parameter_values_id string, due_date date"),
        "original_due_principal_records": spark.createDataFrame([("p1", 125_000_000.5, dt.date(2026, 6, 1))], "parameter_values_id string, due_principal_amount double, original_due_principal_date date"),
    }
    staged = A.stage_accounts(spark.createDataFrame([("a1", "Active", None, None, None, None)], ACCOUNT), params, children, A.LOAN)
    document = json.loads(staged.first().parameter_values)
    assert list(document) == [p.name for p in A.LOAN.parameters] + [c.name for c in A.LOAN.children]
    assert document["principal"] == {"decimal_value": "250000000.0000"}
    assert document["denomination"] == {"string_value": "VND"} and document["write_off"] == {"enumeration_value": "NO"}
    assert json.loads(document["original_due_interest_dates"]["string_value"]) == ["2026-04-01", "2026-05-01"]
    due = json.loads(document["original_due_principal_records"]["string_value"])
    assert [float(d["due_principal_amount"]) for d in due] == [125_000_000.5]
    assert A.decimal_overflows(params, A.LOAN).count() == 0


def test_a_savings_document_names_every_parameter(spark):
    params = parameter_rows(spark, A.SAVINGS, [("p1", "a1", {"minimum_balance": 900_000_000.0, "days_in_year": "365"})])
    children = {
        "blockade": spark.createDataFrame([], "parameter_values_id string, blockade_id long, start date, end date, block_amount double"),
        "withdrawal_tracker": spark.createDataFrame([("p1", dt.date(2026, 4, 1), 5.5), ("p1", dt.date(2026, 4, 1), 1.0)], "parameter_values_id string, withdrawal_date date, amount double"),
    }
    document = json.loads(A.stage_accounts(spark.createDataFrame([("a1", "x", None, None, None, None)], ACCOUNT), params, children, A.SAVINGS).first().parameter_values)
    assert len(document) == 34
    assert document["minimum_balance"]["decimal_value"] == "900000000.0000" and document["days_in_year"]["enumeration_value"] == "365"
    assert document["blockade"]["string_value"] == "[]"
    assert {k: float(v) for k, v in json.loads(document["withdrawal_tracker"]["string_value"]).items()} == {"2026-04-01": 6.5}


def test_overdrafts_without_children_are_rejected_not_lost(spark):
    params = parameter_rows(spark, A.OVERDRAFT, [(f"p{i}", f"a{i}", {}) for i in range(4)])
    children = {
        "fixed_interest_rate": spark.createDataFrame([("p0", None, None, 1.0), ("p1", None, None, 1.0)], "parameter_values_id string, start_date date, end_date date, rate double"),
        "original_due_interest_dates": spark.createDataFrame([("p0", dt.date(2026, 4, 1)), ("p2", dt.date(2026, 4, 1))], "parameter_values_id string, due_date date"),
    }
    accounts = spark.createDataFrame([(f"a{i}", "x", None, None, None, None) for i in range(4)], ACCOUNT)
    layers = Layers.fresh(spark, "overdraft-rejects")
    staged = stage_product_accounts(spark, accounts, params, children, "OD", layers)
    rejects = {r.id: r.missing for r in layers.read("control", "account_rejects_od").collect()}
    assert [r.id for r in staged.collect()] == ["a0"]
    assert rejects == {"a1": ["original_due_interest_dates"], "a2": ["fixed_interest_rate"], "a3": ["fixed_interest_rate", "original_due_interest_dates"]}


@pytest.mark.parametrize("bad", [float("nan"), float("inf"), 1e30])
def test_balances_that_are_no_amount_are_rejected_whole(spark, bad):
    columns = "posting_instruction_batch_id string, default_balance double, accrued_interest_payable double, inactive_day_count double, utlised_overdraft double"
    balances = spark.createDataFrame([("b1", 100.0, bad, 3.0, 2.0), ("b2", 100.0, 5.0, 3.0, 2.0)], columns)
    batches = spark.createDataFrame([(b, "c", "cb", "t", "acc", "VND") for b in ("b1", "b2")], "id string, client_id string, client_batch_id string, client_transaction_id string, target_account_id string, denomination string")
    staged = P.stage_postings(batches, balances, P.CA_LEGS, "run").collect()
    assert sorted((r.legs is None, r.reject_reason) for r in staged) == [
        (False, None),
        (True, "balance is no amount: accrued_interest_payable"),
    ]
    assert {r.posting_instruction_batch_id for r in P.explode_legs(balances, P.CA_LEGS).collect()} == {"b2"}


def test_large_numbers_survive_ranking_next_to_null(spark):
    rows = [("a", 9007199254740993, ["x"]), ("a", None, None), ("a", 5, [])]
    ranked = rank_within(spark.createDataFrame(rows, "k string, seq long, more array<string>"), ["k"], [F.col("seq").asc_nulls_last()])
    assert [(r.seq, r.position, r.more) for r in sorted(ranked.collect(), key=lambda r: r.position)] == [(5, 1, []), (9007199254740993, 2, ["x"]), (None, 3, None)]


def test_only_one_json_object_is_parsable(spark):
    texts = {
        '{"a":1}': True, '\n {"a":{"b":[1]}} \t': True, "{}": True,
        '{"a":1} trailing': False, '{"a":1}{"a":2}': False, '{"a":1},{"a":2}': False, "{'a':1}": False, "NaN": False,
        "[1]": False, '"x"': False, "": False, "null": False, '{"a":': False,
        """{"a":"it's","b'":"\\\\"}""": True, """{"a":"\\"'"}""": True, """{"a":"x",'b':1}""": False,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "value string").withColumn("ok", R.is_json_object(F.col("value")))
    assert {r.value: r.ok for r in rows.collect()} == texts


def test_a_microsecond_changes_the_manifest(spark):
    moments = [dt.datetime(2026, 3, 2, 1, 2, 3, micro) for micro in (456_001, 456_002)]
    sums = {manifest(spark.createDataFrame([(m,)], "at timestamp"), "t").first().checksum for m in moments}
    assert len(sums) == 2


def test_posting_requests_carry_instants(spark):
    columns = (
        "transaction_id string, client_id string, client_batch_id string, client_transaction_id string, transaction_type string, credit string, "
        "amount string, denomination string, target_account_id string, internal_account_id string, credit_account_address string, "
        "debit_account_address string, asset string, phase string, batch_details string, account_sequence_number string, "
        "value_timestamp string, booking_timestamp string, source_insert_timestamp string"
    )
    row = lambda t, kind, inserted: (t, "c", "b", t, kind, "true", "12.5", "VND", "acc", "int", "DEFAULT", "DEFAULT", "M", "P", '{"k":"v"}', "1", "2026-03-01", "2026-02-28", inserted)
    sent, _ = M.posting_messages(spark.createDataFrame([row("t1", "hard_settlement", None), row("t2", "custom_instruction", "2026-01-05")], columns), "run", "2026-03-02")
    for r in sent.collect():
        request = json.loads(r.value)
        batch = request["posting_instruction_batch"]
        assert (batch["value_timestamp"], batch["booking_timestamp"]) == ("2026-03-01T00:00:00Z", "2026-02-28T00:00:00Z")
        assert request["source_insert_timestamp"] == {"t1": "2026-03-02T00:00:00Z", "t2": "2026-01-05T00:00:00Z"}[r.client_transaction_id]
        assert [k for k in ("inbound_hard_settlement", "custom_instruction") if k in batch["posting_instructions"][0]] == [r.kind]
