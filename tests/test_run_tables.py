"""Jobs of a run add their outcomes to shared tables, and a rerun adds none twice."""

from __future__ import annotations

from ledgerlift.plans import replies
from ledgerlift.sinks.layers import Layers

JOBS = {
    "reconciliation_customer": ["customers_loaded", "resources_failed", "batches_rejected", "resources_dead_lettered"],
    "reconciliation_account": ["accounts_opened", "resources_failed", "batches_rejected", "resources_dead_lettered"],
    "reconciliation_posting_instruction_batch": ["postings_accepted", "postings_rejected", "postings_dead_lettered"],
    "master_customer": ["customers_loaded"],
    "master_account": ["accounts_opened"],
    "master_posting_instruction_batch": ["postings_accepted"],
    "master_account_balance": ["account_balances"],
    "reply_rejects": ["reply_rejects"],
}


def test_outcomes_accumulate_once(spark, mid_folder):
    rows = {job: getattr(replies, job)(spark, mid_folder).count() for job in sorted({j for jobs in JOBS.values() for j in jobs})}
    run = Layers.of_run(spark, replies.RUN_ID)
    counts = {table: run.read("replies", table).groupBy("recorded_by").count().collect() for table in JOBS}
    for table, found in counts.items():
        assert {r.recorded_by for r in found} <= set(JOBS[table])
        if len(JOBS[table]) == 1:
            assert sum(r["count"] for r in found) == rows[JOBS[table][0]]
    failed = [r["count"] for t in ("reconciliation_customer", "reconciliation_account") for r in counts[t] if r.recorded_by == "resources_failed"]
    assert sum(failed) == rows["resources_failed"]
    replies.resources_failed(spark, mid_folder)
    again = run.read("replies", "reconciliation_customer").count()
    assert again == sum(r["count"] for r in counts["reconciliation_customer"])
