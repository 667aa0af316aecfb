"""The run log: START first, every gate, STOP last, earlier runs untouched."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlift.plans import gates


def test_log_brackets_every_gate_row(spark, small_folder):
    log = gates.run_audit_log(spark, small_folder).collect()
    stages = [r["stage"] for r in sorted(log, key=lambda r: r["execution_timestamp"])]
    assert stages[0] == "START" and stages[-1] == "STOP"
    start = next(r for r in log if r["stage"] == "START")["execution_timestamp"]
    stop = next(r for r in log if r["stage"] == "STOP")["execution_timestamp"]
    middle = [r for r in log if r["stage"] not in ("START", "STOP")]
    assert all(start <= r["execution_timestamp"] <= stop for r in middle)
    assert sorted(r["stage"] for r in middle) == sorted(["RAW"] * 4 + ["STAGING"] * 2 + ["MIGRATION"] * 3)
    assert {r["global_migration_id"] for r in log} == {"mig-0302-7f3a"}


def test_gate_statuses_follow_the_threshold(spark):
    from ledgerlift.operators import gates as G

    counts = spark.createDataFrame([(10, 5), (10, 4), (0, 0)], "up long, good long")
    rows = G.gate_row(counts, "r", "STAGING", "customer", 0.5).orderBy(F.col("records_ok").desc(), "ratio").collect()
    assert [(r["status"], r["records_ok"], r["records_error"]) for r in rows] == [
        ("error", 10, 6), ("ok", 10, 5), ("error", 0, 0)
    ]


def test_load_decisions_cover_every_entity_and_follow_the_rule(spark, mid_folder):
    from ledgerlift.plans import replies

    rows = {r["entity"]: r for r in replies.load_status_all(spark, mid_folder).collect()}
    assert set(rows) == {"customer", "account", "posting"}
    single = replies.load_status(spark, mid_folder).first()
    assert rows["customer"].asDict() == single.asDict()
    for r in rows.values():
        if r["code"] == 400:
            assert r["next_step"] == "wait" and r["status"] is None
        elif r["eligible"] <= r["answered"]:
            assert r["code"] == 200 and r["status"] == ("ok" if r["eligible"] <= r["loaded"] else "error")
        else:
            assert (r["code"], r["status"], r["next_step"]) == (404, "error", "resend")
        assert r["records_error"] == r["eligible"] - r["loaded"]
