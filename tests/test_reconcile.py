"""Reconciliation helpers beyond the SQL-checked reports."""

from __future__ import annotations

import os
from ledgerlift.plans import reconciliation


def test_schema_diff_flags_missing_and_extra_columns(spark, small_folder):
    rows = {(r["entity"], r["column_name"]): r for r in reconciliation.recon_schema(spark, small_folder).collect()}
    last = rows[("customer", "last_name")]
    assert (last["in_source"], last["in_target"], last["target_type"]) == (True, False, None)
    run = rows[("customer", "global_reconciliator_id")]
    assert (run["in_source"], run["in_target"], run["source_type"]) == (False, True, None)
    assert {r["compatible"] for r in rows.values()} == {False}
    assert rows[("account", "permitted_denominations")]["source_type"] == "string"
    assert rows[("account", "permitted_denominations")]["target_type"] == "array<string>"
