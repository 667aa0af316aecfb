"""Batch jobs over the core's landed reply topics.

Each outcome job reads the landed replies, keeps the events that belong to
a migration run and are final, and projects one outcome table.  The
streaming job in ``ledgerlift.streaming.replies`` uses the same functions
per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlift.operators import reconcile as R
from ledgerlift.operators import replies as E
from ledgerlift.operators.keys import drop_known, keep_known, select_by_any_element
from ledgerlift.operators.conform import dedupe_by_whole_row
from ledgerlift.plans.migration import promoted_accounts, staged_current_accounts
from ledgerlift.plans.quality import PROMOTED_CUSTOMERS_SQL, promoted_customers
from ledgerlift.sinks.layers import Layers
from ledgerlift.sources.tables import read_table

RUN_ID = "mig-0302-7f3a"
IDLE_AS_OF = "2026-03-07 03:00:00"


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return E.outcome_events(read_table(spark, folder, "reply_event"))


def parsed_outcome_events(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome events parsed once and checkpointed, for jobs that branch many ways.

    Without this each branch (every outcome route) would scan and parse the
    replies again; the checkpoint also pins the parse against executor loss.
    """
    return _events(spark, folder).drop("key", "value").checkpoint(eager=True)


def classify_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event type, status and resource type of every parsable reply."""
    return E.classify(E.parse(read_table(spark, folder, "reply_event"))).select(*E.CLASSIFIED_COLUMNS)


def filter_migration_events(spark: SparkSession, folder: str) -> DataFrame:
    """Replies that belong to a migration run."""
    c = E.classify(E.parse(read_table(spark, folder, "reply_event")))
    return c.filter(E.migration_event(c)).select(*E.CLASSIFIED_COLUMNS)


def filter_terminal_events(spark: SparkSession, folder: str) -> DataFrame:
    """Replies whose status is final."""
    c = E.classify(E.parse(read_table(spark, folder, "reply_event")))
    return c.filter(E.terminal_event()).select(*E.CLASSIFIED_COLUMNS)


def _recorded(
    spark: SparkSession, job: str, rows: DataFrame, tables: dict[str, Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Store a job's rows, add them to the run's shared ``tables`` and return them.

    A shared table keeps each job's rows in a partition of their own, so jobs
    add to one another's rows and a rerun replaces its own.
    """
    stored = Layers.fresh(spark, job).replace(rows, "replies", job)
    run = Layers.of_run(spark, RUN_ID)
    for table, of in tables.items():
        run.replace_part(of(stored), "replies", table, {"recorded_by": job})
    return E.public(stored)


# Outcomes of resources go to the reconciliation table of their type.
RESOURCE_TABLES = {
    "reconciliation_customer": lambda rows: E.reconciliation_rows(rows.filter("resource_type = 'CUSTOMER_RESOURCE'")),
    "reconciliation_account": lambda rows: E.reconciliation_rows(rows.filter("resource_type = 'ACCOUNT_RESOURCE'")),
}
POSTING_TABLES = {
    "reconciliation_posting_instruction_batch": lambda rows: E.reconciliation_rows(rows, "client_batch_id"),
}


def customers_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Customers the core reports as loaded; master rows stored alongside."""
    tables = {"reconciliation_customer": E.reconciliation_rows, "master_customer": E.master_customers}
    return _recorded(spark, "customers_loaded", E.customers_loaded(_events(spark, folder)), tables)


def resources_failed(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and accounts the core failed to load."""
    return _recorded(spark, "resources_failed", E.resources_failed(_events(spark, folder)), RESOURCE_TABLES)


def batches_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """One row per identified resource of a rejected resource batch."""
    return _recorded(spark, "batches_rejected", E.batches_rejected(_events(spark, folder)), RESOURCE_TABLES)


def accounts_opened(spark: SparkSession, folder: str) -> DataFrame:
    """Master account rows of accounts the core reports open."""
    tables = {
        "master_account": E.public,
        "reconciliation_account": lambda rows: E.reconciliation_rows(E.account_reconciliation(rows)),
    }
    return _recorded(spark, "accounts_opened", E.accounts_opened(_events(spark, folder)), tables)


def resources_dead_lettered(spark: SparkSession, folder: str) -> DataFrame:
    """Every resource of a dead-lettered resource batch, as failed."""
    return _recorded(spark, "resources_dead_lettered", E.resources_dead_lettered(_events(spark, folder)), RESOURCE_TABLES)


def postings_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Master posting rows of accepted posting batches."""
    tables = {
        "master_posting_instruction_batch": E.public,
        "reconciliation_posting_instruction_batch": lambda rows: E.reconciliation_rows(
            E.posting_reconciliation(rows), "client_batch_id"
        ),
    }
    return _recorded(spark, "postings_accepted", E.postings_accepted(_events(spark, folder)), tables)


def postings_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Posting batches the core did not accept, with the reason in one text."""
    return _recorded(spark, "postings_rejected", E.postings_rejected(_events(spark, folder)), POSTING_TABLES)


def postings_dead_lettered(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-lettered posting requests, as failed."""
    return _recorded(spark, "postings_dead_lettered", E.postings_dead_lettered(_events(spark, folder)), POSTING_TABLES)


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Master balance rows of migrated balance events."""
    c = E.classify(E.parse(read_table(spark, folder, "reply_event")))
    balances = E.account_balances(c.filter(E.migration_event(c)))
    return _recorded(spark, "account_balances", balances, {"master_account_balance": E.public})


def reply_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Replies that cannot be parsed or routed, kept instead of stopping."""
    rejects = E.rejects(E.parse(read_table(spark, folder, "reply_event")))
    return _recorded(spark, "reply_rejects", rejects, {"reply_rejects": E.public})


def idle_markers(spark: SparkSession, folder: str) -> DataFrame:
    """(entity, run) pairs whose replies have stopped by the as-of time."""
    layers = Layers.fresh(spark, "idle_markers")
    markers = E.idle_markers(E.outcome_arrivals(parsed_outcome_events(spark, folder)), IDLE_AS_OF)
    return layers.append(markers, "control", "retry_policy")


def decide_load(entity: str, eligible: DataFrame, loaded: DataFrame, answered: DataFrame, idle: DataFrame) -> DataFrame:
    """One decision row from eligible rows, loaded and answered keys, and idle markers.

    No idle marker: 400, wait.  Every eligible row answered: 200, done ('ok'
    when all loaded, else 'error').  Otherwise 404, resend.  The four inputs
    hold an ``id`` column; they are tagged, unioned and counted in one pass.
    """
    tagged = (
        eligible.select(F.lit("E").alias("k"), F.col("id").cast("string").alias("id"))
        .unionByName(loaded.select(F.lit("M").alias("k"), F.col("id").cast("string").alias("id")))
        .unionByName(answered.select(F.lit("A").alias("k"), F.col("id").cast("string").alias("id")))
        .unionByName(idle.select(F.lit("I").alias("k"), F.lit(None).cast("string").alias("id")))
    )
    counts = tagged.agg(
        F.count_if(F.col("k") == "E").alias("eligible"),
        F.count_distinct(F.when(F.col("k") == "M", F.col("id"))).alias("loaded"),
        F.count_distinct(F.when(F.col("k") == "A", F.col("id"))).alias("answered"),
        (F.count_if(F.col("k") == "I") > 0).alias("_idle"),
    )
    e, m, a, idle_flag = F.col("eligible"), F.col("loaded"), F.col("answered"), F.col("_idle")
    code = F.when(~idle_flag, 400).when(e <= a, 200).otherwise(404)
    status = F.when(~idle_flag, F.lit(None)).when((e <= a) & (e <= m), "ok").otherwise("error")
    step = F.when(~idle_flag, "wait").when(e <= a, "done").otherwise("resend")
    return counts.select(
        F.lit(entity).alias("entity"), "eligible", "loaded", "answered",
        code.cast("int").alias("code"), status.cast("string").alias("status"), step.alias("next_step"),
        (e - m).alias("records_error"),
    )


def _idle_for(markers: DataFrame, entity: str) -> DataFrame:
    return markers.filter((F.col("entity") == entity) & (F.col("global_reconciliator_id") == RUN_ID))


def _log_decisions(spark: SparkSession, job: str, decisions: DataFrame) -> DataFrame:
    layers = Layers.fresh(spark, job)
    stored = layers.replace(decisions, "control", "load_status")
    log = stored.filter(F.col("code").isin(200, 404)).select(
        F.lit(RUN_ID).alias("global_migration_id"), F.lit("LOAD").alias("stage"), "entity", "status",
        F.col("eligible").alias("records_ok"), "records_error", F.current_timestamp().alias("execution_timestamp"),
    )
    layers.append(log, "control", "logs_table")
    return stored


def customer_decision(spark: SparkSession, folder: str, events: DataFrame, markers: DataFrame) -> DataFrame:
    eligible = promoted_customers(read_table(spark, folder, "legacy_customer"), RUN_ID).select("id")
    loaded = E.customers_loaded(events).filter(F.col("global_reconciliator_id") == RUN_ID).select("id")
    answered = E.customer_outcome_ids(events, RUN_ID)
    return decide_load("customer", eligible, loaded, answered, _idle_for(markers, "customer"))


def load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the customer load of the run is done, done with rejects, or needs a resend."""
    events = parsed_outcome_events(spark, folder)
    markers = E.idle_markers(E.outcome_arrivals(events), IDLE_AS_OF)
    return _log_decisions(spark, "load_status", customer_decision(spark, folder, events, markers))


def load_status_all(spark: SparkSession, folder: str) -> DataFrame:
    """Load decisions for customers, accounts and postings of the run.

    Accounts are eligible when a stakeholder is a loaded customer; postings
    when their target account is loaded.  Loaded accounts are counted by
    their legacy id (the alias the core stores), loaded postings by batch.
    """
    events = parsed_outcome_events(spark, folder)
    markers = E.idle_markers(E.outcome_arrivals(events), IDLE_AS_OF).checkpoint(eager=True)
    customer = customer_decision(spark, folder, events, markers)

    accounts = promoted_accounts(staged_current_accounts(spark, folder), RUN_ID)
    eligible_accounts = select_by_any_element(
        accounts, "stakeholder_ids", read_table(spark, folder, "core_customer"), "external_customer_id"
    ).select("id")
    loaded_accounts = E.accounts_opened(events).filter(F.col("global_reconciliator_id") == RUN_ID).select(F.col("alias").alias("id"))
    account = decide_load(
        "account", eligible_accounts, loaded_accounts, E.account_outcome_ids(events, RUN_ID), _idle_for(markers, "account")
    )

    transfers = dedupe_by_whole_row(read_table(spark, folder, "flat_posting"))
    eligible_postings = keep_known(transfers, "target_account_id", read_table(spark, folder, "core_account"), "alias")
    accepted = E.postings_accepted(events).filter(F.col("global_reconciliator_id") == RUN_ID)
    answered = (
        E.posting_reconciliation(accepted).select("id", "global_reconciliator_id")
        .unionByName(E.postings_rejected(events).select("id", "global_reconciliator_id"))
        .unionByName(E.postings_dead_lettered(events).select("id", "global_reconciliator_id"))
        .filter(F.col("global_reconciliator_id") == RUN_ID)
        .select("id")
    )
    posting = decide_load(
        "posting", eligible_postings.select(F.col("client_transaction_id").alias("id")),
        accepted.select(F.col("client_batch_id").alias("id")), answered, _idle_for(markers, "posting"),
    )
    return _log_decisions(spark, "load_status_all", customer.unionByName(account).unionByName(posting))


def select_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers on loaded accounts whose batch the core has not accepted in the run."""
    flat = read_table(spark, folder, "flat_posting").select("transaction_id", "client_batch_id", "target_account_id")
    aliases = read_table(spark, folder, "core_account")
    on_loaded = keep_known(flat, "target_account_id", aliases, "alias")
    accepted = E.postings_accepted(_events(spark, folder)).filter(F.col("global_reconciliator_id") == RUN_ID)
    return drop_known(on_loaded, "client_batch_id", accepted, "client_batch_id")


def select_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Migrated customers that got no reply of any kind in the run."""
    promoted = promoted_customers(read_table(spark, folder, "legacy_customer"), RUN_ID).select("id")
    return drop_known(promoted, "id", E.customer_outcome_ids(parsed_outcome_events(spark, folder), RUN_ID), "id")


_REPLIES = """
  SELECT topic, "partition", "offset", value, arrival_timestamp,
    CASE topic
      WHEN 'core.migration.resource-migrated' THEN 'RESOURCE_MIGRATED'
      WHEN 'core.migration.resource-batch-response' THEN 'RESOURCE_BATCH_RESPONSE'
      WHEN 'core.accounts.account-updated' THEN 'ACCOUNT_UPDATED_EVENT'
      WHEN 'core.migration.resources-dlq' THEN 'DLQ'
      WHEN 'core.postings.posting-response' THEN 'POSTING_RESPONSE'
      WHEN 'core.postings.postings-dlq' THEN 'DLQ_POSTINGS'
      WHEN 'core.balances.account-balance' THEN 'ACCOUNT_BALANCE_EVENT' END AS event_type,
    coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS parsable
  FROM reply_event"""


def _kind_sql(path: str) -> str:
    return (f"CASE WHEN json_extract(value, '{path}') IS NULL THEN NULL "
            f"WHEN json_extract(value, '{path}.account_resource') IS NOT NULL THEN 'ACCOUNT_RESOURCE' "
            f"ELSE 'CUSTOMER_RESOURCE' END")


def _run_sql(path: str) -> str:
    return (f"coalesce(json_extract_string(value, '{path}.customer_resource.additional_details.global_reconciliator_id'), "
            f"json_extract_string(value, '{path}.account_resource.account.details.global_reconciliator_id'))")


CLASSIFIED = f"""
  SELECT *,
    CASE event_type
      WHEN 'RESOURCE_MIGRATED' THEN json_extract_string(value, '$.resource_migrated.vault_resource_loaded.resource_status')
      WHEN 'RESOURCE_BATCH_RESPONSE' THEN json_extract_string(value, '$.status')
      WHEN 'ACCOUNT_UPDATED_EVENT' THEN CASE WHEN json_extract(value, '$.account_created') IS NOT NULL
           THEN json_extract_string(value, '$.account_created.account.status')
           ELSE json_extract_string(value, '$.account_updated.account.status') END
      WHEN 'POSTING_RESPONSE' THEN json_extract_string(value, '$.posting_instruction_batch.status')
      WHEN 'DLQ' THEN 'NOT_STATUS' WHEN 'DLQ_POSTINGS' THEN 'NOT_STATUS'
      WHEN 'ACCOUNT_BALANCE_EVENT' THEN 'DEFAULT' END AS event_status,
    CASE event_type
      WHEN 'RESOURCE_MIGRATED' THEN {_kind_sql('$.resource_migrated.resource')}
      WHEN 'RESOURCE_BATCH_RESPONSE' THEN {_kind_sql('$.resources[0]')}
      WHEN 'DLQ' THEN {_kind_sql('$.resource_batch.resources[0]')}
      WHEN 'ACCOUNT_UPDATED_EVENT' THEN 'ACCOUNT_RESOURCE'
      WHEN 'POSTING_RESPONSE' THEN 'POSTING_RESOURCE' WHEN 'DLQ_POSTINGS' THEN 'POSTING_RESOURCE'
      WHEN 'ACCOUNT_BALANCE_EVENT' THEN 'ACCOUNT_BALANCE_RESOURCE' END AS resource_type,
    CASE event_type
      WHEN 'RESOURCE_MIGRATED' THEN {_run_sql('$.resource_migrated.resource')}
      WHEN 'RESOURCE_BATCH_RESPONSE' THEN {_run_sql('$.resources[0]')}
      WHEN 'DLQ' THEN {_run_sql('$.resource_batch.resources[0]')}
      WHEN 'ACCOUNT_UPDATED_EVENT' THEN CASE WHEN json_extract(value, '$.account_created') IS NULL
           THEN json_extract_string(value, '$.account_updated.account.details.global_reconciliator_id') END
      WHEN 'POSTING_RESPONSE' THEN json_extract_string(value, '$.posting_instruction_batch.batch_details.global_reconciliator_id')
      WHEN 'DLQ_POSTINGS' THEN json_extract_string(value, '$.posting_instruction_batch.batch_details.global_reconciliator_id')
    END AS filter_run,
    CASE WHEN json_extract_string(value, '$.migrated') = 'true' THEN true ELSE false END AS is_migrated
  FROM ({_REPLIES}) WHERE parsable"""

_MIGRATION = ("CASE WHEN event_type = 'ACCOUNT_BALANCE_EVENT' THEN is_migrated "
              "ELSE coalesce(filter_run IS NOT NULL AND filter_run <> '', false) END")
_TERMINAL = ("NOT coalesce(event_status IN ('ACCOUNT_STATUS_OPENING', 'RESOURCE_STATUS_PENDING', "
             "'RESOURCE_BATCH_STATUS_PENDING') OR (event_type = 'RESOURCE_MIGRATED' AND event_status = "
             "'RESOURCE_STATUS_LOADED' AND resource_type = 'ACCOUNT_RESOURCE'), false)")
OUTCOME_EVENTS = f"SELECT * FROM ({CLASSIFIED}) WHERE {_MIGRATION} AND {_TERMINAL}"

CLASSIFIED_EVENTS_SQL = f'SELECT topic, "partition", "offset", event_type, event_status, resource_type FROM ({CLASSIFIED})'
MIGRATION_EVENTS_SQL = f'SELECT topic, "partition", "offset", event_type, event_status, resource_type FROM ({CLASSIFIED}) WHERE {_MIGRATION}'
TERMINAL_EVENTS_SQL = f'SELECT topic, "partition", "offset", event_type, event_status, resource_type FROM ({CLASSIFIED}) WHERE {_TERMINAL}'

_MS = "date_trunc('millisecond', TRY_CAST(json_extract_string(value, '{p}') AS TIMESTAMPTZ))"
_L = "$.resource_migrated.vault_resource_loaded"

CUSTOMERS_LOADED_SQL = f"""
SELECT json_extract_string(value, '{_L}.id') AS id,
  coalesce(json_extract_string(value, '{_L}.customer_resource.additional_details.global_reconciliator_id'),
           'global_reconciliator_id_VALUE_NOT_PRESENT') AS global_reconciliator_id,
  json_extract_string(value, '{_L}.resource_batch_id') AS resource_batch_id,
  coalesce(json_extract_string(value, '{_L}.resource_status'), '') || ' '
    || coalesce(json_extract_string(value, '{_L}.status_message'), '') AS migration_status,
  {_MS.format(p='$.timestamp')} AS migration_timestamp,
  now() AS reconciliation_timestamp
FROM ({OUTCOME_EVENTS})
WHERE event_type = 'RESOURCE_MIGRATED' AND resource_type = 'CUSTOMER_RESOURCE' AND event_status = 'RESOURCE_STATUS_LOADED'
"""

RESOURCES_FAILED_SQL = f"""
SELECT resource_type, json_extract_string(value, '{_L}.id') AS id,
  coalesce({_run_sql(_L)}, 'global_reconciliator_id_VALUE_NOT_PRESENT') AS global_reconciliator_id,
  json_extract_string(value, '{_L}.resource_batch_id') AS resource_batch_id,
  coalesce(json_extract_string(value, '{_L}.resource_status'), '') || ': '
    || coalesce(json_extract_string(value, '{_L}.status_message'), '') AS migration_status,
  {_MS.format(p='$.timestamp')} AS migration_timestamp,
  now() AS reconciliation_timestamp
FROM ({OUTCOME_EVENTS})
WHERE event_type = 'RESOURCE_MIGRATED' AND event_status = 'RESOURCE_STATUS_FAILED'
"""

_R = "r"
BATCHES_REJECTED_SQL = f"""
WITH x AS (SELECT *, unnest(json_extract(value, '$.resources[*]')) AS r FROM ({OUTCOME_EVENTS})
           WHERE event_type = 'RESOURCE_BATCH_RESPONSE')
SELECT resource_type, json_extract_string(r, '$.id') AS id,
  coalesce(json_extract_string(r, '$.customer_resource.additional_details.global_reconciliator_id'),
           json_extract_string(r, '$.account_resource.account.details.global_reconciliator_id'),
           'global_reconciliator_id_VALUE_NOT_PRESENT') AS global_reconciliator_id,
  json_extract_string(value, '$.id') AS resource_batch_id,
  coalesce(json_extract_string(value, '$.status'), '') || ': at least one '
    || coalesce(json_extract_string(value, '$.validation_error'), '') AS migration_status,
  {_MS.format(p='$.last_updated_timestamp')} AS migration_timestamp,
  now() AS reconciliation_timestamp
FROM x WHERE json_extract_string(r, '$.id') IS NOT NULL AND json_extract_string(r, '$.id') <> ''
"""

_A = "$.account_updated.account"
ACCOUNTS_OPENED_SQL = f"""
SELECT json_extract_string(value, '{_A}.id') AS id,
  json_extract_string(value, '{_A}.smart_contract_version_id') AS smart_contract_version_id,
  CAST(json_extract(value, '{_A}.stakeholder_ids') AS VARCHAR[]) AS stakeholder_ids,
  json_extract_string(value, '{_A}.alias') AS alias, json_extract_string(value, '{_A}.status') AS status,
  json_extract_string(value, '{_A}.source_create_timestamp') AS source_create_timestamp,
  json_extract_string(value, '{_A}.source_open_timestamp') AS source_open_timestamp,
  CAST(json_extract(value, '{_A}.permitted_denominations') AS VARCHAR[]) AS permitted_denominations,
  CAST(json_extract(value, '{_A}.details') AS VARCHAR) AS details,
  json_extract_string(value, '{_A}.processing_group_id') AS processing_group_id,
  '{{}}' AS parameter_values,
  coalesce(json_extract_string(value, '{_A}.details.global_reconciliator_id'), 'global_reconciliator_id_VALUE_NOT_PRESENT')
    AS global_reconciliator_id
FROM ({OUTCOME_EVENTS})
WHERE event_type = 'ACCOUNT_UPDATED_EVENT' AND event_status = 'ACCOUNT_STATUS_OPEN'
"""

RESOURCES_DEAD_LETTERED_SQL = f"""
WITH x AS (SELECT *, unnest(json_extract(value, '$.resource_batch.resources[*]')) AS r FROM ({OUTCOME_EVENTS})
           WHERE event_type = 'DLQ')
SELECT resource_type, json_extract_string(r, '$.id') AS id,
  coalesce(json_extract_string(r, '$.customer_resource.additional_details.global_reconciliator_id'),
           json_extract_string(r, '$.account_resource.account.details.global_reconciliator_id'),
           'global_reconciliator_id_VALUE_NOT_PRESENT') AS global_reconciliator_id,
  json_extract_string(value, '$.resource_batch.id') AS resource_batch_id,
  'DLQ: wrong request format or invalid enum values at least in one resource within the batch' AS migration_status,
  now() AS migration_timestamp, now() AS reconciliation_timestamp
FROM x
"""

_B = "$.posting_instruction_batch"
_I = "$.posting_instruction_batch.posting_instructions[0]"
POSTINGS_ACCEPTED_SQL = f"""
SELECT json_extract_string(value, '{_B}.client_id') AS client_id,
  json_extract_string(value, '{_B}.client_batch_id') AS client_batch_id,
  json_extract_string(value, '{_I}.client_transaction_id') AS client_transaction_id,
  json_extract_string(value, '{_I}.committed_postings[0].amount') AS amount,
  json_extract_string(value, '{_I}.committed_postings[0].denomination') AS denomination,
  json_extract_string(value, '{_I}.committed_postings[0].account_id') AS creditor_account_id,
  json_extract_string(value, '{_I}.committed_postings[1].account_id') AS debitor_account_id,
  CASE WHEN json_extract(value, '{_I}.inbound_hard_settlement') IS NOT NULL THEN 'False'
       WHEN json_extract(value, '{_I}.outbound_hard_settlement') IS NOT NULL THEN 'True' ELSE '' END AS credit,
  json_extract_string(value, '{_I}.committed_postings[0].account_address') AS account_address,
  json_extract_string(value, '{_I}.committed_postings[0].asset') AS asset,
  json_extract_string(value, '{_I}.committed_postings[0].phase') AS phase,
  json_extract_string(value, '{_B}.value_timestamp') AS value_timestamp,
  json_extract_string(value, '{_B}.booking_timestamp') AS booking_timestamp,
  json_extract_string(value, '{_B}.source_insertion_timestamp') AS source_insert_timestamp,
  coalesce(json_extract_string(value, '{_B}.batch_details.external_transaction_id'),
           'external_transaction_id_VALUE_NOT_PRESENT') AS external_transaction_id,
  json_extract_string(value, '$.account_sequence_number') AS account_sequence_number,
  coalesce(json_extract_string(value, '{_B}.batch_details.global_reconciliator_id'),
           'global_reconciliator_id_VALUE_NOT_PRESENT') AS global_reconciliator_id,
  json_extract_string(value, '{_B}.id') AS posting_instruction_batch_id,
  json_extract_string(value, '$.target_account_id') AS target_account_id
FROM ({OUTCOME_EVENTS})
WHERE event_type = 'POSTING_RESPONSE' AND event_status = 'POSTING_INSTRUCTION_BATCH_STATUS_ACCEPTED'
"""

POSTINGS_REJECTED_SQL = f"""
SELECT json_extract_string(value, '{_I}.client_transaction_id') AS id,
  coalesce(json_extract_string(value, '{_B}.batch_details.global_reconciliator_id'),
           'global_reconciliator_id_VALUE_NOT_PRESENT') AS global_reconciliator_id,
  json_extract_string(value, '{_B}.client_batch_id') AS client_batch_id,
  coalesce(event_status, '') || '; ' || coalesce(json_extract_string(value, '{_B}.error.message'), '') || '; '
    || coalesce(CAST(json_extract(value, '{_I}.posting_violations') AS VARCHAR), '') AS migration_status,
  now() AS migration_timestamp, now() AS reconciliation_timestamp
FROM ({OUTCOME_EVENTS})
WHERE event_type = 'POSTING_RESPONSE' AND event_status IS DISTINCT FROM 'POSTING_INSTRUCTION_BATCH_STATUS_ACCEPTED'
"""

POSTINGS_DEAD_LETTERED_SQL = f"""
SELECT json_extract_string(value, '{_I}.client_transaction_id') AS id,
  coalesce(json_extract_string(value, '{_B}.batch_details.global_reconciliator_id'),
           'global_reconciliator_id_VALUE_NOT_PRESENT') AS global_reconciliator_id,
  json_extract_string(value, '{_B}.client_batch_id') AS client_batch_id,
  'DLQ: wrong request format or invalid enum values' AS migration_status,
  now() AS migration_timestamp, now() AS reconciliation_timestamp
FROM ({OUTCOME_EVENTS}) WHERE event_type = 'DLQ_POSTINGS'
"""

ACCOUNT_BALANCE_ROWS_SQL = f"""
WITH x AS (SELECT *, unnest(json_extract(value, '$.balances[*]')) AS b
           FROM ({CLASSIFIED}) WHERE {_MIGRATION} AND event_type = 'ACCOUNT_BALANCE_EVENT')
SELECT json_extract_string(value, '$.event_id') AS event_id, json_extract_string(b, '$.id') AS id,
  json_extract_string(b, '$.account_id') AS account_id, json_extract_string(b, '$.account_address') AS account_address,
  json_extract_string(b, '$.phase') AS phase, json_extract_string(b, '$.asset') AS asset,
  json_extract_string(b, '$.denomination') AS denomination,
  json_extract_string(b, '$.posting_instruction_batch_id') AS posting_instruction_batch_id,
  json_extract_string(b, '$.value_time') AS value_time, json_extract_string(b, '$.amount') AS amount,
  json_extract_string(b, '$.total_debit') AS total_debit, json_extract_string(b, '$.total_credit') AS total_credit,
  json_extract_string(value, '$.timestamp') AS timestamp,
  json_extract_string(value, '$.related_resource.type') AS related_resource_type,
  json_extract_string(value, '$.related_resource.id') AS related_resource_id,
  json_extract_string(value, '$.related_resource.sequence_number') AS sequence_number,
  is_migrated AS migrated
FROM x WHERE json_extract_string(b, '$.posting_instruction_batch_id') IS NOT NULL
  AND json_extract_string(b, '$.posting_instruction_batch_id') <> ''
"""

_ROUTED = """(
  (event_type = 'RESOURCE_MIGRATED' AND resource_type = 'CUSTOMER_RESOURCE' AND event_status = 'RESOURCE_STATUS_LOADED')
  OR (event_type = 'RESOURCE_MIGRATED' AND event_status = 'RESOURCE_STATUS_FAILED')
  OR event_type = 'RESOURCE_BATCH_RESPONSE'
  OR (event_type = 'ACCOUNT_UPDATED_EVENT' AND event_status = 'ACCOUNT_STATUS_OPEN')
  OR event_type IN ('DLQ', 'POSTING_RESPONSE', 'DLQ_POSTINGS', 'ACCOUNT_BALANCE_EVENT'))"""

REPLY_REJECTS_SQL = f"""
SELECT topic, "partition", "offset", 'malformed' AS reason, value FROM ({_REPLIES}) WHERE NOT parsable
UNION ALL
SELECT topic, "partition", "offset", 'unrouted' AS reason, value FROM ({OUTCOME_EVENTS})
WHERE NOT coalesce({_ROUTED}, false)
"""


def posting_field_report(flat_posting: DataFrame, accepted: DataFrame) -> DataFrame:
    """Currency of each replayed transfer against the core's accepted posting."""
    source = R.CompareSpec(key="transaction_id", columns=("currency",), renames=(("denomination", "currency"),))
    target = R.CompareSpec(key="external_transaction_id", columns=("currency",), renames=(("denomination", "currency"),))
    return R.recon_entity(flat_posting, accepted, source, target, "posting-0302")


def recon_posting_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Currency report of accepted transfers, written to a parquet folder."""
    layers = Layers.fresh(spark, "recon_posting_fields")
    report = posting_field_report(read_table(spark, folder, "flat_posting"), E.postings_accepted(_events(spark, folder)))
    return layers.replace(report, "reports", "posting")


_ARRIVALS = f"""
  SELECT 'customer' AS entity,
    coalesce(json_extract_string(value, '{_L}.customer_resource.additional_details.global_reconciliator_id'),
             'global_reconciliator_id_VALUE_NOT_PRESENT') AS run, arrival_timestamp
  FROM ({OUTCOME_EVENTS})
  WHERE event_type = 'RESOURCE_MIGRATED' AND resource_type = 'CUSTOMER_RESOURCE' AND event_status = 'RESOURCE_STATUS_LOADED'
  UNION ALL
  SELECT CASE WHEN resource_type = 'ACCOUNT_RESOURCE' THEN 'account' ELSE 'customer' END,
    coalesce({_run_sql(_L)}, 'global_reconciliator_id_VALUE_NOT_PRESENT'), arrival_timestamp
  FROM ({OUTCOME_EVENTS}) WHERE event_type = 'RESOURCE_MIGRATED' AND event_status = 'RESOURCE_STATUS_FAILED'
  UNION ALL
  SELECT CASE WHEN resource_type = 'ACCOUNT_RESOURCE' THEN 'account' ELSE 'customer' END,
    coalesce(json_extract_string(r, '$.customer_resource.additional_details.global_reconciliator_id'),
             json_extract_string(r, '$.account_resource.account.details.global_reconciliator_id'),
             'global_reconciliator_id_VALUE_NOT_PRESENT'), arrival_timestamp
  FROM (SELECT *, unnest(json_extract(value, '$.resources[*]')) AS r FROM ({OUTCOME_EVENTS})
        WHERE event_type = 'RESOURCE_BATCH_RESPONSE')
  WHERE json_extract_string(r, '$.id') IS NOT NULL AND json_extract_string(r, '$.id') <> ''
  UNION ALL
  SELECT 'account', coalesce(json_extract_string(value, '{_A}.details.global_reconciliator_id'),
                             'global_reconciliator_id_VALUE_NOT_PRESENT'), arrival_timestamp
  FROM ({OUTCOME_EVENTS}) WHERE event_type = 'ACCOUNT_UPDATED_EVENT' AND event_status = 'ACCOUNT_STATUS_OPEN'
  UNION ALL
  SELECT CASE WHEN resource_type = 'ACCOUNT_RESOURCE' THEN 'account' ELSE 'customer' END,
    coalesce(json_extract_string(r, '$.customer_resource.additional_details.global_reconciliator_id'),
             json_extract_string(r, '$.account_resource.account.details.global_reconciliator_id'),
             'global_reconciliator_id_VALUE_NOT_PRESENT'), arrival_timestamp
  FROM (SELECT *, unnest(json_extract(value, '$.resource_batch.resources[*]')) AS r FROM ({OUTCOME_EVENTS})
        WHERE event_type = 'DLQ')
  UNION ALL
  SELECT 'posting', coalesce(json_extract_string(value, '{_B}.batch_details.global_reconciliator_id'),
                             'global_reconciliator_id_VALUE_NOT_PRESENT'), arrival_timestamp
  FROM ({OUTCOME_EVENTS}) WHERE event_type IN ('POSTING_RESPONSE', 'DLQ_POSTINGS')
  UNION ALL
  SELECT 'account_balance', NULL, arrival_timestamp
  FROM (SELECT *, unnest(json_extract(value, '$.balances[*]')) AS b
        FROM ({CLASSIFIED}) WHERE {_MIGRATION} AND event_type = 'ACCOUNT_BALANCE_EVENT')
  WHERE json_extract_string(b, '$.posting_instruction_batch_id') IS NOT NULL
    AND json_extract_string(b, '$.posting_instruction_batch_id') <> ''"""

IDLE_ENTITY_RUNS_SQL = f"""
SELECT entity, run AS global_reconciliator_id, max(arrival_timestamp) + INTERVAL 90 SECOND AS execution_timestamp
FROM ({_ARRIVALS}) GROUP BY entity, run
HAVING max(arrival_timestamp) + INTERVAL 90 SECOND <= TIMESTAMPTZ '2026-03-07 03:00:00+00'
"""

_CUSTOMER_OUTCOME_IDS = f"""
  SELECT json_extract_string(value, '{_L}.id') AS id,
    coalesce(json_extract_string(value, '{_L}.customer_resource.additional_details.global_reconciliator_id'),
             'global_reconciliator_id_VALUE_NOT_PRESENT') AS run
  FROM ({OUTCOME_EVENTS})
  WHERE event_type = 'RESOURCE_MIGRATED' AND resource_type = 'CUSTOMER_RESOURCE' AND event_status = 'RESOURCE_STATUS_LOADED'
  UNION ALL
  SELECT json_extract_string(value, '{_L}.id'), coalesce({_run_sql(_L)}, 'global_reconciliator_id_VALUE_NOT_PRESENT')
  FROM ({OUTCOME_EVENTS}) WHERE event_type = 'RESOURCE_MIGRATED' AND event_status = 'RESOURCE_STATUS_FAILED'
    AND resource_type = 'CUSTOMER_RESOURCE'
  UNION ALL
  SELECT json_extract_string(r, '$.id'),
    coalesce(json_extract_string(r, '$.customer_resource.additional_details.global_reconciliator_id'),
             json_extract_string(r, '$.account_resource.account.details.global_reconciliator_id'),
             'global_reconciliator_id_VALUE_NOT_PRESENT')
  FROM (SELECT *, unnest(json_extract(value, '$.resources[*]')) AS r FROM ({OUTCOME_EVENTS})
        WHERE event_type = 'RESOURCE_BATCH_RESPONSE' AND resource_type = 'CUSTOMER_RESOURCE')
  WHERE json_extract_string(r, '$.id') IS NOT NULL AND json_extract_string(r, '$.id') <> ''
  UNION ALL
  SELECT json_extract_string(r, '$.id'),
    coalesce(json_extract_string(r, '$.customer_resource.additional_details.global_reconciliator_id'),
             json_extract_string(r, '$.account_resource.account.details.global_reconciliator_id'),
             'global_reconciliator_id_VALUE_NOT_PRESENT')
  FROM (SELECT *, unnest(json_extract(value, '$.resource_batch.resources[*]')) AS r FROM ({OUTCOME_EVENTS})
        WHERE event_type = 'DLQ' AND resource_type = 'CUSTOMER_RESOURCE')"""

_ACCOUNT_OUTCOME_IDS = f"""
  SELECT json_extract_string(value, '{_L}.id') AS id, coalesce({_run_sql(_L)}, 'global_reconciliator_id_VALUE_NOT_PRESENT') AS run
  FROM ({OUTCOME_EVENTS}) WHERE event_type = 'RESOURCE_MIGRATED' AND event_status = 'RESOURCE_STATUS_FAILED'
    AND resource_type = 'ACCOUNT_RESOURCE'
  UNION ALL
  SELECT json_extract_string(r, '$.id'),
    coalesce(json_extract_string(r, '$.customer_resource.additional_details.global_reconciliator_id'),
             json_extract_string(r, '$.account_resource.account.details.global_reconciliator_id'),
             'global_reconciliator_id_VALUE_NOT_PRESENT')
  FROM (SELECT *, unnest(json_extract(value, '$.resources[*]')) AS r FROM ({OUTCOME_EVENTS})
        WHERE event_type = 'RESOURCE_BATCH_RESPONSE' AND resource_type = 'ACCOUNT_RESOURCE')
  WHERE json_extract_string(r, '$.id') IS NOT NULL AND json_extract_string(r, '$.id') <> ''
  UNION ALL
  SELECT json_extract_string(value, '{_A}.alias'),
    coalesce(json_extract_string(value, '{_A}.details.global_reconciliator_id'), 'global_reconciliator_id_VALUE_NOT_PRESENT')
  FROM ({OUTCOME_EVENTS}) WHERE event_type = 'ACCOUNT_UPDATED_EVENT' AND event_status = 'ACCOUNT_STATUS_OPEN'
  UNION ALL
  SELECT json_extract_string(r, '$.id'),
    coalesce(json_extract_string(r, '$.customer_resource.additional_details.global_reconciliator_id'),
             json_extract_string(r, '$.account_resource.account.details.global_reconciliator_id'),
             'global_reconciliator_id_VALUE_NOT_PRESENT')
  FROM (SELECT *, unnest(json_extract(value, '$.resource_batch.resources[*]')) AS r FROM ({OUTCOME_EVENTS})
        WHERE event_type = 'DLQ' AND resource_type = 'ACCOUNT_RESOURCE')"""

CUSTOMERS_WITHOUT_REPLY_SQL = f"""
SELECT p.id FROM ({PROMOTED_CUSTOMERS_SQL}) p
WHERE p.id NOT IN (SELECT id FROM ({_CUSTOMER_OUTCOME_IDS}) WHERE run = 'mig-0302-7f3a' AND id IS NOT NULL)
"""

PENDING_TRANSFERS_SQL = f"""
WITH acc AS ({POSTINGS_ACCEPTED_SQL})
SELECT f.transaction_id, f.client_batch_id, f.target_account_id FROM flat_posting f
WHERE EXISTS (SELECT 1 FROM core_account c WHERE c.alias = f.target_account_id)
  AND NOT EXISTS (SELECT 1 FROM acc WHERE acc.global_reconciliator_id = 'mig-0302-7f3a'
                  AND acc.client_batch_id = f.client_batch_id)
"""

POSTING_CURRENCY_REPORT_SQL = f"""
WITH s AS (SELECT DISTINCT transaction_id AS k, denomination AS c FROM flat_posting),
t AS (SELECT DISTINCT external_transaction_id AS k, denomination AS c FROM ({POSTINGS_ACCEPTED_SQL}))
SELECT s.k AS key, 'currency:' || coalesce(s.c, '') AS OriginField, 'currency:' || coalesce(t.c, '') AS targetField,
  CASE WHEN coalesce(s.c, '') = coalesce(t.c, '') THEN 100.0 ELSE 0.0 END AS result,
  CASE WHEN coalesce(s.c, '') = coalesce(t.c, '') THEN 'currency:  '
       ELSE 'currency: currency: Origen -> ' || coalesce(s.c, '') || ', Destino -> ' || coalesce(t.c, '') END AS detailError,
  'posting-0302' AS r_report_id
FROM s JOIN t ON s.k = t.k
"""

LOAD_STATUS_SQL = f"""
WITH e AS (SELECT count(*) AS n FROM ({PROMOTED_CUSTOMERS_SQL})),
m AS (SELECT count(DISTINCT id) AS n FROM ({_CUSTOMER_OUTCOME_IDS}) x WHERE run = 'mig-0302-7f3a' AND id IN (
        SELECT json_extract_string(value, '{_L}.id') FROM ({OUTCOME_EVENTS})
        WHERE event_type = 'RESOURCE_MIGRATED' AND resource_type = 'CUSTOMER_RESOURCE'
          AND event_status = 'RESOURCE_STATUS_LOADED'
          AND coalesce(json_extract_string(value, '{_L}.customer_resource.additional_details.global_reconciliator_id'),
                       'global_reconciliator_id_VALUE_NOT_PRESENT') = 'mig-0302-7f3a')),
a AS (SELECT count(DISTINCT id) AS n FROM ({_CUSTOMER_OUTCOME_IDS}) WHERE run = 'mig-0302-7f3a'),
i AS (SELECT count(*) > 0 AS idle FROM ({IDLE_ENTITY_RUNS_SQL}) WHERE entity = 'customer'
        AND global_reconciliator_id = 'mig-0302-7f3a')
SELECT 'customer' AS entity, e.n AS eligible, m.n AS loaded, a.n AS answered,
  CAST(CASE WHEN NOT i.idle THEN 400 WHEN e.n <= a.n THEN 200 ELSE 404 END AS INT) AS code,
  CASE WHEN NOT i.idle THEN NULL WHEN e.n <= a.n AND e.n <= m.n THEN 'ok' ELSE 'error' END AS status,
  CASE WHEN NOT i.idle THEN 'wait' WHEN e.n <= a.n THEN 'done' ELSE 'resend' END AS next_step,
  e.n - m.n AS records_error
FROM e, m, a, i
"""
