"""Load messages: exact batches, stable ids, one request per resource."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from ledgerlift.operators import messages as M
from ledgerlift.operators.conform import dedupe_by_whole_row
from ledgerlift.operators.keys import drop_known, keep_known
from ledgerlift.plans import loading


def test_customer_messages_hold_each_customer_once_in_full_batches(spark, mid_folder):
    msgs = loading.customer_load_messages(spark, mid_folder).orderBy("batch_no").collect()
    ids = [i for m in msgs for i in m["resource_ids"]]
    assert len(ids) == len(set(ids))
    assert ids == sorted(ids)
    assert all(m["n_resources"] == 200 for m in msgs[:-1]) and 0 < msgs[-1]["n_resources"] <= 200
    body = json.loads(msgs[0]["value"])
    res = body["resource_batch"]["resources"][0]
    assert res["customer_resource"] == {
        "status": "CUSTOMER_STATUS_ACTIVE",
        "additional_details": {"global_reconciliator_id": "mig-0302-7f3a"},
    }
    assert [r["id"] for r in body["resource_batch"]["resources"]] == msgs[0]["resource_ids"]


def test_message_ids_repeat_on_rerun_and_differ_across_messages(spark, small_folder):
    first = {r["batch_no"]: json.loads(r["value"]) for r in loading.customer_load_messages(spark, small_folder).collect()}
    again = {r["batch_no"]: json.loads(r["value"]) for r in loading.customer_load_messages(spark, small_folder).collect()}
    assert first == again
    request_ids = [v["request_id"] for v in first.values()]
    assert len(set(request_ids)) == len(request_ids)


def test_batches_do_not_depend_on_partitioning(spark):
    ids = spark.createDataFrame([(f"C{i:05d}",) for i in range(450)], "id string")
    one = M.assign_batches(ids.coalesce(1), "id", 200).collect()
    many = M.assign_batches(ids.repartition(7), "id", 200, ).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    sizes = Counter(r["batch_no"] for r in one)
    assert sizes == {0: 200, 1: 200, 2: 50}


def test_empty_input_gives_no_message(spark):
    ids = spark.createDataFrame([], "id string")
    batched = M.assign_batches(ids, "id", 200)
    msgs = M.pack_messages(batched, "id", M.customer_resource(F.col("id"), "run"), "run", 1, "t")
    assert msgs.count() == 0


def test_account_messages_send_each_pending_account_once(spark, mid_folder):
    msgs = loading.account_load_messages(spark, mid_folder).orderBy("batch_no").collect()
    ids = [i for m in msgs for i in m["resource_ids"]]
    assert ids and len(ids) == len(set(ids)) and ids == sorted(ids)
    assert all(m["n_resources"] == 50 for m in msgs[:-1])
    pending = loading.pending_accounts(spark, mid_folder).select("id").collect()
    assert sorted(ids) == sorted(r["id"] for r in pending)
    acct = json.loads(msgs[0]["value"])["resource_batch"]["resources"][0]["account_resource"]
    assert acct["account"]["details"]["global_reconciliator_id"] == "mig-0302-7f3a"
    assert isinstance(acct["create_options"]["parameter_values"], dict)


def test_posting_messages_rank_per_account_and_account_for_every_row(spark, mid_folder):
    sent = loading.posting_load_messages(spark, mid_folder)
    eligible = loading.eligible_transfers(spark, mid_folder).count()
    _, rejected = M.posting_messages(loading.eligible_transfers(spark, mid_folder), "mig-0302-7f3a", "2026-03-02")
    rows = sent.collect()
    assert len(rows) + rejected.count() == eligible
    by_key: dict[str, list] = {}
    for r in rows:
        by_key.setdefault(r["key"], []).append((r["rank"], r["seq"], r["client_transaction_id"]))
    for items in by_key.values():
        items.sort()
        assert [i[0] for i in items] == list(range(1, len(items) + 1))
        assert [i[1:] for i in items] == sorted(i[1:] for i in items)


def test_retry_messages_are_single_resource_and_unique(spark, mid_folder):
    rows = loading.retry_load_messages(spark, mid_folder).collect()
    keys = [(r["entity"], r["resource_id"]) for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        body = json.loads(r["value"])
        assert r["attempt"] == 2
        assert [x["id"] for x in body["resource_batch"]["resources"]] == [r["resource_id"]]


def test_transfers_of_a_frequent_account_are_neither_sorted_nor_compared_in_one_task(spark, small_folder):
    plan = loading.eligible_transfers(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "Broadcast" not in plan
    assert "hashpartitioning(_row" in plan


def test_repeats_are_dropped_after_filters_by_key(spark):
    # Transfers made up for the test: most are on one account, some lack a batch.
    rows = [("hot", f"b{i % 5}", i) for i in range(40)] * 2 + [("hot", None, 1), ("hot", None, 1), ("new", "b1", 1), (None, "b1", 2)]
    transfers = spark.createDataFrame(rows, "account string, batch string, n int")
    known = spark.createDataFrame([("hot",), ("hot",), (None,)], "alias string")
    accepted = spark.createDataFrame([("b0",), ("b0",), (None,)], "batch string")
    left = drop_known(keep_known(transfers, "account", known, "alias"), "batch", accepted, "batch")
    kept = dedupe_by_whole_row(left)
    assert kept.schema == transfers.schema
    expected = {r for r in rows if r[0] == "hot" and r[1] != "b0"}
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))
