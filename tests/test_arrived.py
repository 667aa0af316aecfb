"""What reached the core, against plain loops over the same rows."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerlift.operators import arrived as A
from ledgerlift.operators import replies as E
from ledgerlift.plans import arrived, migration, products, replies
from ledgerlift.sources.tables import read_table


def number(text: str | None, places: str) -> Decimal | None:
    plain = text is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text.strip(" "), re.A)
    return Decimal(text.strip(" ")).quantize(Decimal(places), ROUND_HALF_UP) if plain else None


def test_opening_balances_equal_a_plain_comparison(spark, mid_folder):
    sent = defaultdict(Decimal)
    jobs = (migration.stage_posting_ca, products.stage_posting_sa, products.stage_posting_od, products.stage_posting_loan)
    for row in {repr(r): r for job in jobs for r in job(spark, mid_folder).collect()}.values():
        for leg in row.legs:
            if leg.asset == "COMMERCIAL_BANK_MONEY" and leg.account_id == row.target_account_id:
                sent[leg.account_id, leg.account_address, leg.denomination] += abs(leg.amount) * (1 if leg.credit else -1)
    latest = {}
    for r in replies.account_balances(spark, mid_folder).collect():
        if r.asset == "COMMERCIAL_BANK_MONEY" and r.phase == "POSTING_PHASE_COMMITTED":
            # All value times have the same form, so their order is that of the text.
            key, state = (r.account_id, r.account_address, r.denomination), (r.value_time or "", r.event_id or "", r.id or "", r.amount or "")
            latest[key] = max(latest.get(key, state), state)
    got = {(r.account_id, r.account_address, r.denomination): r for r in arrived.recon_opening_balances(spark, mid_folder).collect()}
    assert got.keys() == sent.keys() | latest.keys() and sent.keys() & latest.keys()
    for key, r in got.items():
        actual = number(latest[key][3], "0.0001") if key in latest else None
        assert (r.expected, r.actual) == (sent.get(key), actual)
        if key not in latest or key not in sent:
            assert r.status == ("unexpected_in_core" if key in latest else "missing_in_core") and r.difference is None
        else:
            assert r.status == ("equal" if r.difference == 0 else "different") and r.difference == actual - sent[key]


def test_redelivered_and_late_balances_change_nothing(spark):
    leg = "struct<credit:boolean,amount:decimal(28,4),denomination:string,account_id:string,account_address:string,asset:string,phase:string>"
    money = lambda credit, amount, currency=None: (credit, Decimal(amount), currency, "a", "DEFAULT", "COMMERCIAL_BANK_MONEY", "x")
    staged = spark.createDataFrame([("a", [money(True, "-5"), money(False, "2")]), ("b", [money(True, "9")])], f"target_account_id string, legs array<{leg}>")
    balance = lambda event, time, amount: ("a", "DEFAULT", None, "COMMERCIAL_BANK_MONEY", "POSTING_PHASE_COMMITTED", event, "i", time, amount)
    rows = [balance("1", "2026-03-02T10:00:00Z", "3.00"), balance("2", "2026-03-02T09:59:59.9Z", "7"), balance("9", None, "8")]
    schema = "account_id string, account_address string, denomination string, asset string, phase string, event_id string, id string, value_time string, amount string"
    once = [tuple(r) for r in A.opening_balances(staged, spark.createDataFrame(rows, schema)).collect()]
    again = [tuple(r) for r in A.opening_balances(staged, spark.createDataFrame(rows[::-1] * 3, schema)).collect()]
    assert once == again == [("a", "DEFAULT", None, Decimal(3), Decimal(3), Decimal(0), "equal")]


def test_replayed_transfers_equal_a_plain_match(spark, mid_folder):
    refused = {(r.client_batch_id, r.id) for job in (replies.postings_rejected, replies.postings_dead_lettered) for r in job(spark, mid_folder).collect()}
    accepted = defaultdict(set)
    cents = lambda text: None if number(text, "0.01") is None else abs(number(text, "0.01"))
    for r in replies.postings_accepted(spark, mid_folder).collect():
        accepted[r.client_batch_id, r.client_transaction_id].add(cents(r.amount))
    want = defaultdict(lambda: [0, 0, 0, 0, Decimal(0), Decimal(0), 0])
    for t in read_table(spark, mid_folder, "flat_posting").distinct().collect():
        key, amount, of = (t.client_batch_id, t.client_transaction_id), cents(t.amount), want[t.target_account_id, t.denomination]
        outcome = 3 if None in key else 1 if key in accepted else 2 if key in refused else 3
        of[0] += 1
        of[outcome] += 1
        of[4] += amount or 0
        if outcome == 1:
            of[5] += amount or 0
            of[6] += amount is None or amount not in accepted[key]
    got = {(r[0], r[1]): list(r[2:]) for r in arrived.recon_replayed_transfers(spark, mid_folder).collect()}
    assert got == dict(want) and sum(v[1] for v in got.values()) and sum(v[2] for v in got.values())


def test_redelivered_replies_change_nothing(spark):
    transfers = spark.createDataFrame([("a", "VND", "b1", "t1", "5"), ("a", "VND", "b1", "t2", "6"), ("a", "VND", None, "t3", "x")], "target_account_id string, denomination string, client_batch_id string, client_transaction_id string, amount string")
    accepted = spark.createDataFrame([("b1", "t1", "5.00"), ("b1", "t1", "4"), (None, "t3", "1")], "client_batch_id string, client_transaction_id string, amount string")
    refused = accepted.select("client_batch_id", "client_transaction_id")
    rows = [A.replayed_transfers(transfers, a, r).collect() for a, r in ((accepted, refused), (accepted.union(accepted), refused.union(refused)))]
    assert rows[0] == rows[1] and tuple(rows[0][0])[2:] == (3, 1, 0, 2, Decimal(11), Decimal(5), 0)


def test_traced_accounts_equal_plain_sets(spark, mid_folder):
    read = lambda name: read_table(spark, mid_folder, name)
    staged = {r.id for r in products.union_products(spark, mid_folder).select("id").collect()}
    customers = {r[0] for r in read("core_customer").select("external_customer_id").collect()}
    core = {r.alias for r in read("core_account").collect()}
    days = read("warehouse_snapshot").filter("entity = 'account'").collect()
    kept = {r.key for r in days if r.snapshot_day == max(d.snapshot_day for d in days)}
    owners = defaultdict(set)
    for r in read("legacy_account").collect():
        owners[r.id] |= set(r.stakeholder_ids or [])
    events = E.outcome_events(read("reply_event"))
    failures = defaultdict(list)
    for of in (E.resources_failed, E.batches_rejected, E.resources_dead_lettered):
        for r in of(events).filter("resource_type = 'ACCOUNT_RESOURCE'").collect():
            failures[r.id].append((tuple(r["_message"]), r.migration_status))
    rows = arrived.trace_accounts(spark, mid_folder).collect()
    assert len(rows) == len(owners) and {r.account_id for r in rows} == set(owners)
    for r in rows:
        i = r.account_id
        flags = [i in staged, bool(owners[i] & customers), i in core, i in kept]
        assert [r.staged, r.customer_loaded, r.in_core, r.in_warehouse] == flags
        assert r.stopped_at == dict(zip(flags[::-1], ["in_warehouse", "in_core", "customer_loaded", "staged"])).get(False)
        assert r.last_failure == (max(failures[i])[1] if i in failures else None)
    assert len({r.stopped_at for r in rows}) == 5


def test_outcomes_of_a_message_equal_its_rows(spark, mid_folder):
    """Arrivals told from the message alone are those of the outcome rows made of it."""
    events = E.outcome_events(read_table(spark, mid_folder, "reply_event"))
    kind = F.when(F.col("resource_type") == "ACCOUNT_RESOURCE", "account").otherwise("customer")
    of = lambda rows, entity: rows.select(entity.alias("entity"), "global_reconciliator_id", "_arrival")
    want = of(E.customers_loaded(events), F.lit("customer")).union(of(E.accounts_opened(events), F.lit("account")))
    for rows in (E.resources_failed(events), E.batches_rejected(events), E.resources_dead_lettered(events)):
        want = want.union(of(rows, kind))
    for rows in (E.postings_accepted(events), E.postings_rejected(events), E.postings_dead_lettered(events)):
        want = want.union(of(rows, F.lit("posting")))
    want = want.union(of(E.account_balances(events).withColumn("global_reconciliator_id", F.lit(None)), F.lit("account_balance")))
    assert set(map(tuple, E.outcome_arrivals(events).collect())) == set(map(tuple, want.collect()))
