"""Load jobs: build and publish request messages for customers, accounts, transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlift.operators import messages as M
from ledgerlift.operators import replies as E
from ledgerlift.operators.conform import dedupe_by_whole_row
from ledgerlift.operators.keys import drop_known, keep_known, select_by_any_element
from ledgerlift.plans.migration import PROMOTED_CURRENT_ACCOUNTS_SQL, promoted_accounts, staged_current_accounts
from ledgerlift.plans.quality import PROMOTED_CUSTOMERS_SQL, promoted_customers
from ledgerlift.plans.replies import (
    _ACCOUNT_OUTCOME_IDS,
    _CUSTOMER_OUTCOME_IDS,
    POSTINGS_ACCEPTED_SQL,
    parsed_outcome_events,
)
from ledgerlift.sinks.layers import Layers
from ledgerlift.sources.tables import read_table

RUN_ID = "mig-0302-7f3a"
RUN_DATE = "2026-03-02"
CUSTOMER_BATCH = 200
ACCOUNT_BATCH = 50
RUN_DATE = "2026-03-02"


def publish(layers: Layers, messages: DataFrame, name: str) -> DataFrame:
    """Publish messages to a folder (one table per message stream) and read them back.

    For a broker, pass the same frame to ``ledgerlift.sinks.files.publish_kafka``.
    """
    return layers.replace(messages, "outbox", name)


def customer_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Each migrated customer as an active load resource of the run."""
    ids = promoted_customers(read_table(spark, folder, "legacy_customer"), RUN_ID)
    return ids.select("id", F.lit(M.CUSTOMER_ACTIVE).alias("status"), F.lit(RUN_ID).alias("global_reconciliator_id"))


def account_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Each migrated account row as a load resource with ISO dates and parameters."""
    return M.account_resource_columns(promoted_accounts(staged_current_accounts(spark, folder), RUN_ID), RUN_ID)


def batch_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Core customer ids assigned to batches of 200 in id order."""
    ids = read_table(spark, folder, "core_customer").select("id")
    return M.assign_batches(ids, "id", CUSTOMER_BATCH)


def customer_load_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every migrated customer packed into requests of at most 200 resources."""
    ids = promoted_customers(read_table(spark, folder, "legacy_customer"), RUN_ID).select("id")
    batched = M.assign_batches(ids, "id", CUSTOMER_BATCH)
    messages = M.pack_messages(batched, "id", M.customer_resource(F.col("id"), RUN_ID), RUN_ID, 1, M.RESOURCE_TOPIC)
    return publish(Layers.fresh(spark, "customer_load_messages"), messages, "customer_requests")


def pending_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Migrated accounts with a loaded stakeholder and not yet in the core, one per id."""
    migrated = promoted_accounts(staged_current_accounts(spark, folder), RUN_ID)
    eligible = select_by_any_element(migrated, "stakeholder_ids", read_table(spark, folder, "core_customer"), "external_customer_id")
    pending = drop_known(eligible, "id", read_table(spark, folder, "core_account"), "alias")
    return M.first_row_per_key(pending, "id", "parameter_values")


def account_load_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Pending accounts packed into requests of at most 50 resources."""
    resources = M.account_resource_columns(pending_accounts(spark, folder), RUN_ID)
    batched = M.assign_batches(resources, "id", ACCOUNT_BATCH)
    messages = M.pack_messages(batched, "id", M.account_resource(), RUN_ID, 1, M.RESOURCE_TOPIC)
    return publish(Layers.fresh(spark, "account_load_messages"), messages, "account_requests")


def hard_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound or outbound hard settlements from transfers of that type."""
    df = read_table(spark, folder, "flat_posting")
    routed = M.route_transfers(df).filter(F.col("route") == "hard_settlement")
    return routed.select(
        "client_transaction_id",
        M.transfer_kind(F.col("transaction_type"), F.col("credit")).alias("kind"),
        M.absolute_amount(F.col("amount")).alias("amount"),
        "denomination",
        "target_account_id",
        "internal_account_id",
        F.coalesce(F.col("source_insert_timestamp"), F.lit(RUN_DATE)).alias("source_insert_timestamp"),
    )


def custom_instructions(spark: SparkSession, folder: str) -> DataFrame:
    """Two-leg custom instructions from transfers of that type."""
    df = read_table(spark, folder, "flat_posting")
    routed = M.route_transfers(df).filter(F.col("route") == "custom_instruction")
    return routed.select("client_transaction_id", M.settlement_legs(routed).alias("legs"))


def posting_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every transfer routed to settlement, custom instruction or rejects."""
    layers = Layers.fresh(spark, "posting_requests")
    routed = M.route_transfers(read_table(spark, folder, "flat_posting")).select("transaction_id", "route", "reason")
    stored = layers.replace(routed, "control", "transfer_routes")
    layers.replace(stored.filter(F.col("route") == "rejected"), "control", "transfer_rejects")
    return stored


def eligible_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transfers on loaded accounts whose batch the core has not accepted.

    Repeats are dropped last, when rows are no longer dealt by account: one
    account may hold a large share of all transfers.
    """
    on_loaded = keep_known(read_table(spark, folder, "flat_posting"), "target_account_id", read_table(spark, folder, "core_account"), "alias")
    accepted = E.postings_accepted(E.outcome_events(read_table(spark, folder, "reply_event")))
    accepted = accepted.filter(F.col("global_reconciliator_id") == RUN_ID)
    return dedupe_by_whole_row(drop_known(on_loaded, "client_batch_id", accepted, "client_batch_id"))


def posting_load_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One posting request per eligible transfer, ranked per account; rejects stored."""
    layers = Layers.fresh(spark, "posting_load_messages")
    sent, rejected = M.posting_messages(eligible_transfers(spark, folder), RUN_ID, RUN_DATE)
    layers.replace(rejected, "control", "posting_rejects")
    return publish(layers, sent, "posting_requests")


def retry_load_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and accounts with no reply at all in the run, one per message."""
    events = parsed_outcome_events(spark, folder)
    customers = promoted_customers(read_table(spark, folder, "legacy_customer"), RUN_ID).select("id")
    customers = drop_known(customers, "id", E.customer_outcome_ids(events, RUN_ID), "id")
    accounts = promoted_accounts(staged_current_accounts(spark, folder), RUN_ID)
    accounts = drop_known(accounts, "id", E.account_outcome_ids(events, RUN_ID), "id")
    accounts = drop_known(accounts, "id", read_table(spark, folder, "core_account"), "alias")
    accounts = M.account_resource_columns(M.first_row_per_key(accounts, "id", "parameter_values"), RUN_ID)
    c = M.single_messages(customers, "id", M.customer_resource(F.col("id"), RUN_ID), RUN_ID, 2).select(
        F.lit("customer").alias("entity"), "resource_id", F.lit(2).alias("attempt"), "value"
    )
    a = M.single_messages(accounts, "id", M.account_resource(), RUN_ID, 2).select(
        F.lit("account").alias("entity"), "resource_id", F.lit(2).alias("attempt"), "value"
    )
    return publish(Layers.fresh(spark, "retry_load_messages"), c.unionByName(a), "retry_requests")


CUSTOMER_RESOURCES_SQL = f"""
SELECT id, 'CUSTOMER_STATUS_ACTIVE' AS status, 'mig-0302-7f3a' AS global_reconciliator_id FROM ({PROMOTED_CUSTOMERS_SQL})
"""

_ISO = ("strftime(coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%Y-%m-%d')), "
        "'%Y-%m-%dT%H:%M:%SZ')")

ACCOUNT_RESOURCES_SQL = f"""
SELECT id, smart_contract_version_id, stakeholder_ids, alias, status,
  {_ISO.format(c='source_create_timestamp')} AS source_create_timestamp,
  {_ISO.format(c='source_open_timestamp')} AS source_open_timestamp,
  source_create_timestamp AS account_opening_date,
  CASE WHEN permitted_denominations IS NULL THEN []::VARCHAR[] ELSE [permitted_denominations] END AS permitted_denominations,
  'mig-0302-7f3a' AS global_reconciliator_id,
  CAST(CAST(parameter_values AS JSON) AS MAP(VARCHAR, MAP(VARCHAR, VARCHAR))) AS parameters
FROM ({PROMOTED_CURRENT_ACCOUNTS_SQL})
"""

CUSTOMER_BATCH_SLOTS_SQL = """
SELECT id, (row_number() OVER (ORDER BY id) - 1) // 200 AS batch_no,
       CAST((row_number() OVER (ORDER BY id) - 1) % 200 AS INT) AS slot
FROM core_customer
"""

_AMOUNT_OK = r"regexp_full_match(trim(amount), '[+-]?[0-9]+(\.[0-9]+)?')"

HARD_SETTLEMENTS_SQL = f"""
SELECT client_transaction_id,
  CASE WHEN lower(credit) = 'true' THEN 'inbound_hard_settlement' ELSE 'outbound_hard_settlement' END AS kind,
  CAST(abs(TRY_CAST(trim(amount) AS DECIMAL(38,2))) AS DECIMAL(28,2)) AS amount,
  denomination, target_account_id, internal_account_id,
  coalesce(source_insert_timestamp, '2026-03-02') AS source_insert_timestamp
FROM flat_posting WHERE lower(transaction_type) = 'hard_settlement' AND coalesce({_AMOUNT_OK}, false)
"""

CUSTOM_INSTRUCTION_LEGS_SQL = f"""
WITH f AS (SELECT *, CAST(abs(TRY_CAST(trim(amount) AS DECIMAL(38,2))) AS DECIMAL(28,2)) AS a,
                  coalesce(lower(credit) = 'true', false) AS c
           FROM flat_posting WHERE lower(transaction_type) = 'custom_instruction' AND coalesce({_AMOUNT_OK}, false))
SELECT client_transaction_id, [
  struct_pack(credit := true, amount := a, denomination := denomination,
              account_id := CASE WHEN c THEN target_account_id ELSE internal_account_id END,
              account_address := CASE WHEN c THEN credit_account_address ELSE debit_account_address END,
              asset := asset, phase := phase),
  struct_pack(credit := false, amount := a, denomination := denomination,
              account_id := CASE WHEN c THEN internal_account_id ELSE target_account_id END,
              account_address := CASE WHEN c THEN debit_account_address ELSE credit_account_address END,
              asset := asset, phase := phase)] AS legs
FROM f
"""

TRANSFER_ROUTES_SQL = f"""
SELECT transaction_id,
  CASE WHEN lower(transaction_type) IN ('hard_settlement', 'custom_instruction') AND coalesce({_AMOUNT_OK}, false)
       THEN lower(transaction_type) ELSE 'rejected' END AS route,
  CASE WHEN NOT coalesce(lower(transaction_type) IN ('hard_settlement', 'custom_instruction'), false) THEN 'unknown_type'
       WHEN NOT coalesce({_AMOUNT_OK}, false) THEN 'bad_amount' END AS reason
FROM flat_posting
"""

CUSTOMER_MESSAGE_BATCHES_SQL = f"""
WITH r AS (SELECT id, (row_number() OVER (ORDER BY id) - 1) AS p FROM ({PROMOTED_CUSTOMERS_SQL}))
SELECT 'core.migration.resource-requests' AS topic, CAST(p // 200 AS INT) AS batch_no, CAST(count(*) AS INT) AS n_resources,
  list(id ORDER BY p) AS resource_ids, NULL AS value
FROM r GROUP BY p // 200
"""

# The statements below state everything but the message text (which carries
# hashed ids); tests compare them with the value column left out.

PENDING_TRANSFER_REQUESTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM flat_posting),
acc AS ({POSTINGS_ACCEPTED_SQL}),
e AS (SELECT * FROM d
      WHERE EXISTS (SELECT 1 FROM core_account c WHERE c.alias = d.target_account_id)
        AND NOT EXISTS (SELECT 1 FROM acc WHERE acc.global_reconciliator_id = 'mig-0302-7f3a'
                        AND acc.client_batch_id = d.client_batch_id)),
k AS (
  SELECT *,
    CASE WHEN lower(transaction_type) = 'hard_settlement'
              THEN CASE WHEN lower(credit) = 'true' THEN 'inbound_hard_settlement' ELSE 'outbound_hard_settlement' END
         WHEN lower(transaction_type) = 'custom_instruction' THEN 'custom_instruction' END AS kind,
    CASE WHEN {_AMOUNT_OK} THEN CAST(abs(TRY_CAST(trim(amount) AS DECIMAL(38,2))) AS DECIMAL(28,2)) END AS amt,
    CASE WHEN regexp_full_match(trim(account_sequence_number), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(account_sequence_number) AS BIGINT) END AS seq,
    CASE WHEN regexp_full_match(value_timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(value_timestamp AS DATE) END AS vdate
  FROM e)
SELECT 'core.postings.posting-requests' AS topic, target_account_id AS key, client_transaction_id, kind, amt AS amount, seq,
  CAST(row_number() OVER (PARTITION BY target_account_id ORDER BY seq, client_transaction_id NULLS LAST) AS INT) AS rank,
  NULL AS value
FROM k WHERE kind IS NOT NULL AND amt IS NOT NULL AND vdate IS NOT NULL AND seq IS NOT NULL
"""

_PENDING_ACCOUNT_IDS = f"""
  SELECT DISTINCT a.id FROM ({PROMOTED_CURRENT_ACCOUNTS_SQL}) a
  WHERE EXISTS (SELECT 1 FROM core_customer c WHERE list_contains(a.stakeholder_ids, c.external_customer_id))
    AND NOT EXISTS (SELECT 1 FROM core_account k WHERE k.alias = a.id)"""

ACCOUNT_MESSAGE_BATCHES_SQL = f"""
WITH r AS (SELECT id, (row_number() OVER (ORDER BY id) - 1) AS p FROM ({_PENDING_ACCOUNT_IDS}))
SELECT 'core.migration.resource-requests' AS topic, CAST(p // 50 AS INT) AS batch_no, CAST(count(*) AS INT) AS n_resources,
  list(id ORDER BY p) AS resource_ids, NULL AS value
FROM r GROUP BY p // 50
"""

RETRY_RESOURCES_SQL = f"""
WITH outcomes AS ({_CUSTOMER_OUTCOME_IDS}),
acct AS ({_ACCOUNT_OUTCOME_IDS})
SELECT 'customer' AS entity, p.id AS resource_id, 2 AS attempt, NULL AS value FROM ({PROMOTED_CUSTOMERS_SQL}) p
WHERE p.id NOT IN (SELECT id FROM outcomes WHERE run = 'mig-0302-7f3a' AND id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'account', a.id, 2, NULL FROM ({PROMOTED_CURRENT_ACCOUNTS_SQL}) a
WHERE a.id NOT IN (SELECT id FROM acct WHERE run = 'mig-0302-7f3a' AND id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM core_account k WHERE k.alias = a.id)
"""
