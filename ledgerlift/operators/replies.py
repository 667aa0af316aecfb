"""Reply events of the target core: parse, classify, filter and route.

Every reply topic is decoded with one declared schema (a union of the
bodies of all seven topics), so a batch or a micro-batch is classified and
routed by column expressions alone.  The same functions serve the batch
jobs and the streaming job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlift.functions.dates import cut_to_millis

# Reply topic to event type.
TOPIC_EVENT_TYPES = {
    "core.migration.resource-migrated": "RESOURCE_MIGRATED",
    "core.migration.resource-batch-response": "RESOURCE_BATCH_RESPONSE",
    "core.accounts.account-updated": "ACCOUNT_UPDATED_EVENT",
    "core.migration.resources-dlq": "DLQ",
    "core.postings.posting-response": "POSTING_RESPONSE",
    "core.postings.postings-dlq": "DLQ_POSTINGS",
    "core.balances.account-balance": "ACCOUNT_BALANCE_EVENT",
}

# Statuses that are not final outcomes.
NON_FINAL_STATUSES = ("ACCOUNT_STATUS_OPENING", "RESOURCE_STATUS_PENDING", "RESOURCE_BATCH_STATUS_PENDING")
NOT_PRESENT = "global_reconciliator_id_VALUE_NOT_PRESENT"
RESOURCE_DLQ_STATUS = "DLQ: wrong request format or invalid enum values at least in one resource within the batch"
POSTING_DLQ_STATUS = "DLQ: wrong request format or invalid enum values"

_ACCOUNT = (
    "struct<id:string, smart_contract_version_id:string, stakeholder_ids:array<string>, alias:string, status:string,"
    " permitted_denominations:array<string>, details:map<string,string>, processing_group_id:string,"
    " source_create_timestamp:string, source_open_timestamp:string>"
)
_RESOURCE_FIELDS = (
    "id:string, customer_resource:struct<status:string, additional_details:struct<global_reconciliator_id:string>>,"
    f" account_resource:struct<account:{_ACCOUNT}, create_options:struct<parameter_values:string>>"
)
_RESOURCE = f"struct<{_RESOURCE_FIELDS}>"
_LOADED = f"struct<{_RESOURCE_FIELDS}, resource_status:string, status_message:string, resource_batch_id:string>"
_SETTLEMENT = "struct<amount:string, denomination:string, target_account:struct<account_id:string>, internal_account_id:string>"
_LEG = "struct<credit:boolean, amount:string, denomination:string, account_id:string, account_address:string, asset:string, phase:string>"
_INSTRUCTION = (
    f"struct<client_transaction_id:string, inbound_hard_settlement:{_SETTLEMENT}, outbound_hard_settlement:{_SETTLEMENT},"
    f" custom_instruction:string, instruction_details:string, committed_postings:array<{_LEG}>, posting_violations:string>"
)
_BATCH = (
    "struct<id:string, client_id:string, client_batch_id:string, status:string, insertion_timestamp:string,"
    " value_timestamp:string, booking_timestamp:string, source_insertion_timestamp:string,"
    " batch_details:struct<global_reconciliator_id:string, external_transaction_id:string>,"
    f" error:struct<type:string, message:string>, posting_instructions:array<{_INSTRUCTION}>>"
)
_BALANCE = (
    "struct<id:string, account_id:string, account_address:string, phase:string, asset:string, denomination:string,"
    " posting_instruction_batch_id:string, value_time:string, amount:string, total_debit:string, total_credit:string>"
)
# One schema covering the bodies of every reply topic.
REPLY_BODY_SCHEMA = (
    "timestamp string, id string, status string, last_updated_timestamp string, validation_error string,"
    f" resources array<{_RESOURCE}>,"
    f" resource_migrated struct<resource:{_RESOURCE}, vault_resource_loaded:{_LOADED}>,"
    f" account_updated struct<account:{_ACCOUNT}>, account_created struct<account:{_ACCOUNT}>,"
    f" request_id string, resource_batch struct<id:string, resources:array<{_RESOURCE}>>,"
    f" account_sequence_number string, target_account_id string, source_insert_timestamp string,"
    f" posting_instruction_batch {_BATCH},"
    f" event_id string, migrated boolean, related_resource struct<type:string, id:string, sequence_number:string>,"
    f" balances array<{_BALANCE}>, _corrupt_record string"
)
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

KEY_COLUMNS = ("topic", "partition", "offset")
CLASSIFIED_COLUMNS = ("topic", "partition", "offset", "event_type", "event_status", "resource_type")


def message_order() -> Column:
    """Sorts messages by arrival, those that arrive together by their place in the topics."""
    return F.struct("arrival_timestamp", *KEY_COLUMNS)


def _kind(resource: Column) -> Column:
    return F.when(resource.isNull(), F.lit(None)).when(
        resource["account_resource"].isNotNull(), F.lit("ACCOUNT_RESOURCE")
    ).otherwise(F.lit("CUSTOMER_RESOURCE"))


def resource_run_id(resource: Column) -> Column:
    """Run id of a resource: customer additional details or account details."""
    return F.coalesce(
        resource["customer_resource"]["additional_details"]["global_reconciliator_id"],
        resource["account_resource"]["account"]["details"]["global_reconciliator_id"],
    )


def is_json_object(value: Column) -> Column:
    """True when the text is exactly one JSON object; one that repeats a key counts.

    In brackets and followed by a number the text must make an array of two,
    which rules out anything before or after the object.  Counting the elements
    builds no values, so it costs little beside parsing the body.  It takes text
    in single quotes too, so these may only stand within double quotes.
    """
    elements = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]")))
    unquoted = F.regexp_replace(F.regexp_replace(value, r"(?s)\\.", ""), '"[^"]*"', "")
    double_quoted = ~value.contains("'") | ~unquoted.contains("'")
    return F.coalesce(F.ltrim(value, F.lit(" \t\n\r")).startswith("{") & (elements == 2) & double_quoted, F.lit(False))


def parse(replies: DataFrame) -> DataFrame:
    """Add ``body`` (parsed value), ``event_type`` and ``parsable``.

    The reader of the body is lenient about what surrounds or quotes an object,
    so whether the value is one is decided apart from it.  An object with an
    ill-typed field counts as parsable.
    """
    mapping = F.create_map(*[x for kv in TOPIC_EVENT_TYPES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    parsed = replies.withColumns(
        {"event_type": mapping[F.col("topic")], "body": F.from_json(F.col("value"), REPLY_BODY_SCHEMA, PARSE_OPTIONS)}
    )
    return parsed.withColumn("parsable", is_json_object(F.col("value")))


def classify(parsed: DataFrame) -> DataFrame:
    """Add event status and resource type to parsable events (others dropped)."""
    return with_status(parsed.filter("parsable"))


def with_status(parsed: DataFrame) -> DataFrame:
    """Add event status and resource type to every message."""
    b = F.col("body")
    et = F.col("event_type")
    account_event = F.when(b["account_created"].isNotNull(), b["account_created"]["account"]["status"]).otherwise(
        b["account_updated"]["account"]["status"]
    )
    status = (
        F.when(et == "RESOURCE_MIGRATED", b["resource_migrated"]["vault_resource_loaded"]["resource_status"])
        .when(et == "RESOURCE_BATCH_RESPONSE", b["status"])
        .when(et == "ACCOUNT_UPDATED_EVENT", account_event)
        .when(et == "POSTING_RESPONSE", b["posting_instruction_batch"]["status"])
        .when(et.isin("DLQ", "DLQ_POSTINGS"), F.lit("NOT_STATUS"))
        .when(et == "ACCOUNT_BALANCE_EVENT", F.lit("DEFAULT"))
    )
    rtype = (
        F.when(et == "RESOURCE_MIGRATED", _kind(b["resource_migrated"]["resource"]))
        .when(et == "RESOURCE_BATCH_RESPONSE", _kind(F.get(b["resources"], 0)))
        .when(et == "DLQ", _kind(F.get(b["resource_batch"]["resources"], 0)))
        .when(et == "ACCOUNT_UPDATED_EVENT", F.lit("ACCOUNT_RESOURCE"))
        .when(et.isin("POSTING_RESPONSE", "DLQ_POSTINGS"), F.lit("POSTING_RESOURCE"))
        .when(et == "ACCOUNT_BALANCE_EVENT", F.lit("ACCOUNT_BALANCE_RESOURCE"))
    )
    return parsed.withColumns({"event_status": status, "resource_type": rtype})


def migration_event(classified: DataFrame) -> Column:
    """True for events of a migration run (non-empty run id; migrated balances)."""
    b = F.col("body")
    et = F.col("event_type")
    run = (
        F.when(et == "RESOURCE_MIGRATED", resource_run_id(b["resource_migrated"]["resource"]))
        .when(et == "RESOURCE_BATCH_RESPONSE", resource_run_id(F.get(b["resources"], 0)))
        .when(et == "DLQ", resource_run_id(F.get(b["resource_batch"]["resources"], 0)))
        .when(
            (et == "ACCOUNT_UPDATED_EVENT") & b["account_created"].isNull(),
            b["account_updated"]["account"]["details"]["global_reconciliator_id"],
        )
        .when(et.isin("POSTING_RESPONSE", "DLQ_POSTINGS"), b["posting_instruction_batch"]["batch_details"]["global_reconciliator_id"])
    )
    has_run = run.isNotNull() & (run != F.lit(""))
    balance = (et == "ACCOUNT_BALANCE_EVENT") & F.coalesce(b["migrated"], F.lit(False))
    return F.coalesce(F.when(et == "ACCOUNT_BALANCE_EVENT", balance).otherwise(has_run), F.lit(False))


def terminal_event() -> Column:
    """True unless the status is not final (NULL status is kept)."""
    st, et, rt = F.col("event_status"), F.col("event_type"), F.col("resource_type")
    pending = st.isin(*NON_FINAL_STATUSES)
    loaded_account = (et == "RESOURCE_MIGRATED") & (st == "RESOURCE_STATUS_LOADED") & (rt == "ACCOUNT_RESOURCE")
    return ~F.coalesce(pending | loaded_account, F.lit(False))


def outcome_events(replies: DataFrame) -> DataFrame:
    """Parsed, classified events that pass both filters."""
    c = classify(parse(replies))
    return c.filter(migration_event(c) & terminal_event())


def routed() -> Column:
    """True when an event that passed both filters matches an outcome route."""
    et, st, rt = F.col("event_type"), F.col("event_status"), F.col("resource_type")
    return F.coalesce(
        ((et == "RESOURCE_MIGRATED") & (rt == "CUSTOMER_RESOURCE") & (st == "RESOURCE_STATUS_LOADED"))
        | ((et == "RESOURCE_MIGRATED") & (st == "RESOURCE_STATUS_FAILED"))
        | (et == "RESOURCE_BATCH_RESPONSE")
        | ((et == "ACCOUNT_UPDATED_EVENT") & (st == "ACCOUNT_STATUS_OPEN"))
        | et.isin("DLQ", "POSTING_RESPONSE", "DLQ_POSTINGS", "ACCOUNT_BALANCE_EVENT"),
        F.lit(False),
    )


def _run_or_placeholder(run: Column) -> Column:
    return F.coalesce(run, F.lit(NOT_PRESENT))


def _instant(text: Column) -> Column:
    return cut_to_millis(text.try_cast("timestamp"))


def customers_loaded(events: DataFrame) -> DataFrame:
    L = F.col("body.resource_migrated.vault_resource_loaded")
    rows = events.filter(
        (F.col("event_type") == "RESOURCE_MIGRATED")
        & (F.col("resource_type") == "CUSTOMER_RESOURCE")
        & (F.col("event_status") == "RESOURCE_STATUS_LOADED")
    )
    return rows.select(
        L["id"].alias("id"),
        _run_or_placeholder(L["customer_resource"]["additional_details"]["global_reconciliator_id"]).alias("global_reconciliator_id"),
        L["resource_batch_id"].alias("resource_batch_id"),
        F.concat(F.coalesce(L["resource_status"], F.lit("")), F.lit(" "), F.coalesce(L["status_message"], F.lit(""))).alias(
            "migration_status"
        ),
        _instant(F.col("body.timestamp")).alias("migration_timestamp"),
        F.current_timestamp().alias("reconciliation_timestamp"),
        L["customer_resource"]["status"].alias("_customer_status"),
        F.col("arrival_timestamp").alias("_arrival"),
    )


def master_customers(loaded: DataFrame) -> DataFrame:
    return loaded.select("id", F.col("_customer_status").alias("status"), "global_reconciliator_id")


def resources_failed(events: DataFrame) -> DataFrame:
    L = F.col("body.resource_migrated.vault_resource_loaded")
    rows = events.filter((F.col("event_type") == "RESOURCE_MIGRATED") & (F.col("event_status") == "RESOURCE_STATUS_FAILED"))
    return rows.select(
        "resource_type",
        L["id"].alias("id"),
        _run_or_placeholder(resource_run_id(L)).alias("global_reconciliator_id"),
        L["resource_batch_id"].alias("resource_batch_id"),
        F.concat(F.coalesce(L["resource_status"], F.lit("")), F.lit(": "), F.coalesce(L["status_message"], F.lit(""))).alias(
            "migration_status"
        ),
        _instant(F.col("body.timestamp")).alias("migration_timestamp"),
        F.current_timestamp().alias("reconciliation_timestamp"),
        F.col("arrival_timestamp").alias("_arrival"),
        message_order().alias("_message"),
    )


def batches_rejected(events: DataFrame) -> DataFrame:
    rows = events.filter(F.col("event_type") == "RESOURCE_BATCH_RESPONSE")
    exploded = rows.select("*", F.explode(F.col("body.resources")).alias("r")).filter(
        F.col("r.id").isNotNull() & (F.col("r.id") != "")
    )
    return exploded.select(
        "resource_type",
        F.col("r.id").alias("id"),
        _run_or_placeholder(resource_run_id(F.col("r"))).alias("global_reconciliator_id"),
        F.col("body.id").alias("resource_batch_id"),
        F.concat(
            F.coalesce(F.col("body.status"), F.lit("")), F.lit(": at least one "), F.coalesce(F.col("body.validation_error"), F.lit(""))
        ).alias("migration_status"),
        _instant(F.col("body.last_updated_timestamp")).alias("migration_timestamp"),
        F.current_timestamp().alias("reconciliation_timestamp"),
        F.col("arrival_timestamp").alias("_arrival"),
        message_order().alias("_message"),
    )


def accounts_opened(events: DataFrame) -> DataFrame:
    A = F.col("body.account_updated.account")
    rows = events.filter((F.col("event_type") == "ACCOUNT_UPDATED_EVENT") & (F.col("event_status") == "ACCOUNT_STATUS_OPEN"))
    return rows.select(
        A["id"].alias("id"),
        A["smart_contract_version_id"].alias("smart_contract_version_id"),
        A["stakeholder_ids"].alias("stakeholder_ids"),
        A["alias"].alias("alias"),
        A["status"].alias("status"),
        A["source_create_timestamp"].alias("source_create_timestamp"),
        A["source_open_timestamp"].alias("source_open_timestamp"),
        A["permitted_denominations"].alias("permitted_denominations"),
        F.to_json(A["details"]).alias("details"),
        A["processing_group_id"].alias("processing_group_id"),
        F.lit("{}").alias("parameter_values"),
        _run_or_placeholder(A["details"]["global_reconciliator_id"]).alias("global_reconciliator_id"),
        _instant(F.col("body.timestamp")).alias("_migration_timestamp"),
        F.col("arrival_timestamp").alias("_arrival"),
    )


def reconciliation_rows(outcomes: DataFrame, batch_column: str = "resource_batch_id") -> DataFrame:
    """Outcome rows in the layout of the reconciliation tables, with their arrival time."""
    return outcomes.select(
        "id", "global_reconciliator_id", batch_column, "migration_status",
        "migration_timestamp", "reconciliation_timestamp", F.col("_arrival").alias("arrival_timestamp"),
    )


def account_reconciliation(opened: DataFrame) -> DataFrame:
    """The reconciliation_account side output of opened accounts."""
    return opened.select(
        F.col("alias").alias("id"),
        "global_reconciliator_id",
        F.lit(None).cast("string").alias("resource_batch_id"),
        F.col("status").alias("migration_status"),
        F.col("_migration_timestamp").alias("migration_timestamp"),
        F.current_timestamp().alias("reconciliation_timestamp"),
        "_arrival",
    )


def resources_dead_lettered(events: DataFrame) -> DataFrame:
    rows = events.filter(F.col("event_type") == "DLQ")
    exploded = rows.select("*", F.explode(F.col("body.resource_batch.resources")).alias("r"))
    now = F.current_timestamp()
    return exploded.select(
        "resource_type",
        F.col("r.id").alias("id"),
        _run_or_placeholder(resource_run_id(F.col("r"))).alias("global_reconciliator_id"),
        F.col("body.resource_batch.id").alias("resource_batch_id"),
        F.lit(RESOURCE_DLQ_STATUS).alias("migration_status"),
        now.alias("migration_timestamp"),
        now.alias("reconciliation_timestamp"),
        F.col("arrival_timestamp").alias("_arrival"),
        message_order().alias("_message"),
    )


def postings_accepted(events: DataFrame) -> DataFrame:
    B = F.col("body.posting_instruction_batch")
    rows = events.filter(
        (F.col("event_type") == "POSTING_RESPONSE") & (F.col("event_status") == "POSTING_INSTRUCTION_BATCH_STATUS_ACCEPTED")
    )
    I = F.get(B["posting_instructions"], 0)
    C0 = F.get(I["committed_postings"], 0)
    C1 = F.get(I["committed_postings"], 1)
    credit = (
        F.when(I["inbound_hard_settlement"].isNotNull(), F.lit("False"))
        .when(I["outbound_hard_settlement"].isNotNull(), F.lit("True"))
        .otherwise(F.lit(""))
    )
    return rows.select(
        B["client_id"].alias("client_id"),
        B["client_batch_id"].alias("client_batch_id"),
        I["client_transaction_id"].alias("client_transaction_id"),
        C0["amount"].alias("amount"),
        C0["denomination"].alias("denomination"),
        C0["account_id"].alias("creditor_account_id"),
        C1["account_id"].alias("debitor_account_id"),
        credit.alias("credit"),
        C0["account_address"].alias("account_address"),
        C0["asset"].alias("asset"),
        C0["phase"].alias("phase"),
        B["value_timestamp"].alias("value_timestamp"),
        B["booking_timestamp"].alias("booking_timestamp"),
        B["source_insertion_timestamp"].alias("source_insert_timestamp"),
        F.coalesce(B["batch_details"]["external_transaction_id"], F.lit("external_transaction_id_VALUE_NOT_PRESENT")).alias("external_transaction_id"),
        F.col("body.account_sequence_number").alias("account_sequence_number"),
        _run_or_placeholder(B["batch_details"]["global_reconciliator_id"]).alias("global_reconciliator_id"),
        B["id"].alias("posting_instruction_batch_id"),
        F.col("body.target_account_id").alias("target_account_id"),
        F.col("arrival_timestamp").alias("_arrival"),
    )


def posting_reconciliation(accepted: DataFrame) -> DataFrame:
    """The reconciliation row of an accepted posting batch."""
    return accepted.select(
        F.col("client_transaction_id").alias("id"),
        "global_reconciliator_id",
        "client_batch_id",
        F.lit("POSTING_INSTRUCTION_BATCH_STATUS_ACCEPTED").alias("migration_status"),
        F.current_timestamp().alias("migration_timestamp"),
        F.current_timestamp().alias("reconciliation_timestamp"),
        "_arrival",
    )


def postings_rejected(events: DataFrame) -> DataFrame:
    B = F.col("body.posting_instruction_batch")
    I = F.get(B["posting_instructions"], 0)
    rows = events.filter(
        (F.col("event_type") == "POSTING_RESPONSE")
        & ~F.coalesce(F.col("event_status") == "POSTING_INSTRUCTION_BATCH_STATUS_ACCEPTED", F.lit(False))
    )
    status = F.concat(
        F.coalesce(F.col("event_status"), F.lit("")),
        F.lit("; "),
        F.coalesce(B["error"]["message"], F.lit("")),
        F.lit("; "),
        F.coalesce(I["posting_violations"], F.lit("")),
    )
    now = F.current_timestamp()
    return rows.select(
        I["client_transaction_id"].alias("id"),
        _run_or_placeholder(B["batch_details"]["global_reconciliator_id"]).alias("global_reconciliator_id"),
        B["client_batch_id"].alias("client_batch_id"),
        status.alias("migration_status"),
        now.alias("migration_timestamp"),
        now.alias("reconciliation_timestamp"),
        F.col("arrival_timestamp").alias("_arrival"),
    )


def postings_dead_lettered(events: DataFrame) -> DataFrame:
    B = F.col("body.posting_instruction_batch")
    I = F.get(B["posting_instructions"], 0)
    rows = events.filter(F.col("event_type") == "DLQ_POSTINGS")
    now = F.current_timestamp()
    return rows.select(
        I["client_transaction_id"].alias("id"),
        _run_or_placeholder(B["batch_details"]["global_reconciliator_id"]).alias("global_reconciliator_id"),
        B["client_batch_id"].alias("client_batch_id"),
        F.lit(POSTING_DLQ_STATUS).alias("migration_status"),
        now.alias("migration_timestamp"),
        now.alias("reconciliation_timestamp"),
        F.col("arrival_timestamp").alias("_arrival"),
    )


def account_balances(events: DataFrame) -> DataFrame:
    rows = events.filter(F.col("event_type") == "ACCOUNT_BALANCE_EVENT")
    exploded = rows.select("*", F.explode(F.col("body.balances")).alias("x")).filter(
        F.col("x.posting_instruction_batch_id").isNotNull() & (F.col("x.posting_instruction_batch_id") != "")
    )
    fields = ["id", "account_id", "account_address", "phase", "asset", "denomination", "posting_instruction_batch_id",
              "value_time", "amount", "total_debit", "total_credit"]
    return exploded.select(
        F.col("body.event_id").alias("event_id"),
        *[F.col(f"x.{f}").alias(f) for f in fields],
        F.col("body.timestamp").alias("timestamp"),
        F.col("body.related_resource.type").alias("related_resource_type"),
        F.col("body.related_resource.id").alias("related_resource_id"),
        F.col("body.related_resource.sequence_number").alias("sequence_number"),
        F.col("body.migrated").alias("migrated"),
        F.col("arrival_timestamp").alias("_arrival"),
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Malformed messages, and messages that pass both filters but match no route."""
    malformed = parsed.filter(~F.col("parsable")).select(*KEY_COLUMNS, F.lit("malformed").alias("reason"), "value")
    c = classify(parsed)
    unrouted = c.filter(migration_event(c) & terminal_event() & ~routed()).select(
        *KEY_COLUMNS, F.lit("unrouted").alias("reason"), "value"
    )
    return malformed.unionByName(unrouted)


def public(df: DataFrame) -> DataFrame:
    """Drop helper columns (those starting with '_')."""
    return df.select(*[c for c in df.columns if not c.startswith("_")])


def customer_outcome_ids(events: DataFrame, run_id: str) -> DataFrame:
    """Ids of every customer outcome row of a run (loaded, failed, rejected, dead-lettered)."""
    frames = [
        customers_loaded(events).select("id", "global_reconciliator_id"),
        resources_failed(events).filter(F.col("resource_type") == "CUSTOMER_RESOURCE").select("id", "global_reconciliator_id"),
        batches_rejected(events).filter(F.col("resource_type") == "CUSTOMER_RESOURCE").select("id", "global_reconciliator_id"),
        resources_dead_lettered(events).filter(F.col("resource_type") == "CUSTOMER_RESOURCE").select("id", "global_reconciliator_id"),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.filter(F.col("global_reconciliator_id") == run_id).select("id")


def account_outcome_ids(events: DataFrame, run_id: str) -> DataFrame:
    """Legacy ids of every account outcome row of a run."""
    frames = [
        resources_failed(events).filter(F.col("resource_type") == "ACCOUNT_RESOURCE").select("id", "global_reconciliator_id"),
        batches_rejected(events).filter(F.col("resource_type") == "ACCOUNT_RESOURCE").select("id", "global_reconciliator_id"),
        account_reconciliation(accounts_opened(events)).select("id", "global_reconciliator_id"),
        resources_dead_lettered(events).filter(F.col("resource_type") == "ACCOUNT_RESOURCE").select("id", "global_reconciliator_id"),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.filter(F.col("global_reconciliator_id") == run_id).select("id")


def arrivals_of_message(classified: DataFrame) -> Column:
    """The distinct (``entity``, ``global_reconciliator_id``, ``at``) for which a classified message yields outcome rows.

    Empty where it yields none, so that a stream keeps such messages until its
    clock has seen them.
    """
    b, et, st, rt = (F.col(c) for c in ("body", "event_type", "event_status", "resource_type"))
    loaded, account = b["resource_migrated"]["vault_resource_loaded"], b["account_updated"]["account"]
    kind = F.when(rt == "ACCOUNT_RESOURCE", F.lit("account")).otherwise(F.lit("customer"))

    def arrival(entity: Column, run: Column) -> Column:
        return F.struct(entity.alias("entity"), run.alias("global_reconciliator_id"), F.col("arrival_timestamp").alias("at"))

    def of_resources(resources: Column) -> Column:
        return F.transform(resources, lambda r: arrival(kind, _run_or_placeholder(resource_run_id(r))))

    filled = lambda text: text.isNotNull() & (text != "")
    customer_run = loaded["customer_resource"]["additional_details"]["global_reconciliator_id"]
    found = (
        F.when((et == "RESOURCE_MIGRATED") & (st == "RESOURCE_STATUS_FAILED"), F.array(arrival(kind, _run_or_placeholder(resource_run_id(loaded)))))
        .when(et == "RESOURCE_MIGRATED", F.array(arrival(F.lit("customer"), _run_or_placeholder(customer_run))))
        .when(et == "RESOURCE_BATCH_RESPONSE", of_resources(F.filter(b["resources"], lambda r: filled(r["id"]))))
        .when(et == "DLQ", of_resources(b["resource_batch"]["resources"]))
        .when(et == "ACCOUNT_UPDATED_EVENT", F.array(arrival(F.lit("account"), _run_or_placeholder(account["details"]["global_reconciliator_id"]))))
        .when(
            et.isin("POSTING_RESPONSE", "DLQ_POSTINGS"),
            F.array(arrival(F.lit("posting"), _run_or_placeholder(b["posting_instruction_batch"]["batch_details"]["global_reconciliator_id"]))),
        )
        .when(
            F.exists(b["balances"], lambda x: filled(x["posting_instruction_batch_id"])),
            F.array(arrival(F.lit("account_balance"), F.lit(None).cast("string"))),
        )
    )
    outcome = migration_event(classified) & terminal_event() & routed()
    return F.array_distinct(F.when(outcome, found))


def outcome_arrivals(events: DataFrame) -> DataFrame:
    """(entity, run id, arrival) of every message that yields an outcome row."""
    arrivals = events.select(F.explode(arrivals_of_message(events)).alias("x"))
    return arrivals.select("x.entity", "x.global_reconciliator_id", F.col("x.at").alias("_arrival"))


def idle_markers(arrivals: DataFrame, as_of: str, gap_seconds: int = 90) -> DataFrame:
    """(entity, run) pairs whose replies stopped at or before ``as_of``.

    Arrivals split into sessions at gaps over ``gap_seconds``; the last
    session of a pair always ends ``gap_seconds`` after the pair's latest
    arrival, so one partial-aggregated max per pair gives that end without
    sorting a pair's arrivals (a hot run stays cheap).
    """
    ends = arrivals.groupBy("entity", "global_reconciliator_id").agg(
        (F.max("_arrival") + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")).alias("execution_timestamp")
    )
    return ends.filter(F.col("execution_timestamp") <= F.to_timestamp(F.lit(as_of)))
