"""Load request messages for the target core.

Resources are built with nested structs and serialised once with
``to_json``.  Batches are exact and independent of partitioning: positions
come from the skew-safe ``rank_within``, each batch is a group of at most
``size`` resources, and request and batch ids are hashes of run, attempt
and batch content, so a retried task or a rerun repeats the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerlift.functions.dates import strict_date
from ledgerlift.functions.ids import stable_uuid
from ledgerlift.functions.numbers import TRANSFER_DECIMAL, parse_amount, parse_integer
from ledgerlift.functions.text import ISO_INSTANT_TEXT
from ledgerlift.operators.order import rank_within

CUSTOMER_ACTIVE = "CUSTOMER_STATUS_ACTIVE"
RESOURCE_TOPIC = "core.migration.resource-requests"
POSTING_TOPIC = "core.postings.posting-requests"
PARAMETERS_TYPE = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))


def customer_resource(id_col: Column, run_id: str) -> Column:
    """{id, customer_resource: {status, additional_details: {global_reconciliator_id}}}."""
    return F.struct(
        id_col.alias("id"),
        F.struct(
            F.lit(CUSTOMER_ACTIVE).alias("status"),
            F.struct(F.lit(run_id).alias("global_reconciliator_id")).alias("additional_details"),
        ).alias("customer_resource"),
    )


def iso_instant(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or bare 'yyyy-MM-dd' text as 'yyyy-MM-ddTHH:mm:ssZ'."""
    ts = F.coalesce(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    return F.date_format(ts, ISO_INSTANT_TEXT)


def account_resource_columns(
    accounts: DataFrame, run_id: str, load_time: str | None = None, load_time_versions: tuple[str, ...] = ()
) -> DataFrame:
    """Account rows as load-resource columns (flat), one row per input row.

    Accounts of the product versions in ``load_time_versions`` are opened at
    ``load_time`` (ISO text given by the caller) instead of their source
    dates; the original creation date always stays in account_opening_date.
    """
    def dated(column: str) -> Column:
        iso = iso_instant(F.col(column))
        if load_time and load_time_versions:
            return F.when(F.col("smart_contract_version_id").isin(*load_time_versions), F.lit(load_time)).otherwise(iso)
        return iso

    return accounts.select(
        "id",
        "smart_contract_version_id",
        "stakeholder_ids",
        "alias",
        "status",
        dated("source_create_timestamp").alias("source_create_timestamp"),
        dated("source_open_timestamp").alias("source_open_timestamp"),
        F.col("source_create_timestamp").alias("account_opening_date"),
        F.when(F.col("permitted_denominations").isNull(), F.array().cast("array<string>"))
        .otherwise(F.array(F.col("permitted_denominations")))
        .alias("permitted_denominations"),
        F.lit(run_id).alias("global_reconciliator_id"),
        F.from_json(F.col("parameter_values"), PARAMETERS_TYPE).alias("parameters"),
    )


def account_resource(r: DataFrame | None = None) -> Column:
    """The nested account resource from the flat resource columns."""
    return F.struct(
        F.col("id").alias("id"),
        F.struct(
            F.struct(
                F.col("smart_contract_version_id").alias("smart_contract_version_id"),
                F.col("stakeholder_ids").alias("stakeholder_ids"),
                F.col("alias").alias("alias"),
                F.col("status").alias("status"),
                F.col("source_create_timestamp").alias("source_create_timestamp"),
                F.col("source_open_timestamp").alias("source_open_timestamp"),
                F.col("permitted_denominations").alias("permitted_denominations"),
                F.struct(
                    F.col("global_reconciliator_id").alias("global_reconciliator_id"),
                    F.col("account_opening_date").alias("account_opening_date"),
                ).alias("details"),
            ).alias("account"),
            F.struct(F.col("parameters").alias("parameter_values")).alias("create_options"),
        ).alias("account_resource"),
    )


def first_row_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the one first in ``order`` (partial aggregation, skew-safe)."""
    others = [c for c in df.columns if c not in (key, order)]
    picked = df.groupBy(key).agg(F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in [order, *others]]).select(*df.columns)


def assign_batches(resources: DataFrame, key: str, size: int) -> DataFrame:
    """Add ``batch_no`` and ``slot``: position ``p`` in key order, ``p div size``, ``p mod size``."""
    ranked = rank_within(resources, [], [F.col(key).asc()], name="_pos")
    p = F.col("_pos") - 1
    return ranked.withColumn("batch_no", F.floor(p / size).cast("long")).withColumn("slot", (p % size).cast("int")).drop("_pos")


def pack_messages(batched: DataFrame, key: str, resource: Column, run_id: str, attempt: int, topic: str) -> DataFrame:
    """Group each batch's resources (at most ``size``) into one request message."""
    items = F.collect_list(F.struct(F.col("slot"), F.col(key).alias("_id"), resource.alias("_res")))
    by_slot = F.array_sort(
        items, lambda a, b: F.when(a["slot"] < b["slot"], -1).when(a["slot"] > b["slot"], 1).otherwise(0)
    )
    grouped = batched.groupBy("batch_no").agg(by_slot.alias("_items"))
    ids = F.transform("_items", lambda x: x["_id"])
    batch_id = stable_uuid(F.lit(run_id), F.lit(attempt), F.lit("batch"), F.col("batch_no"), F.array_join(ids, ","))
    request_id = stable_uuid(F.lit(run_id), F.lit(attempt), F.lit("request"), F.col("batch_no"), F.array_join(ids, ","))
    value = F.to_json(
        F.struct(
            request_id.alias("request_id"),
            F.struct(batch_id.alias("id"), F.transform("_items", lambda x: x["_res"]).alias("resources")).alias("resource_batch"),
        )
    )
    return grouped.select(
        F.lit(topic).alias("topic"),
        F.col("batch_no").cast("int").alias("batch_no"),
        F.size("_items").cast("int").alias("n_resources"),
        ids.alias("resource_ids"),
        value.alias("value"),
    )


def single_messages(resources: DataFrame, key: str, resource: Column, run_id: str, attempt: int) -> DataFrame:
    """One request per resource (batch size 1), as used by retries."""
    rid = stable_uuid(F.lit(run_id), F.lit(attempt), F.lit("request"), F.col(key))
    bid = stable_uuid(F.lit(run_id), F.lit(attempt), F.lit("batch"), F.col(key))
    value = F.to_json(
        F.struct(rid.alias("request_id"), F.struct(bid.alias("id"), F.array(resource).alias("resources")).alias("resource_batch"))
    )
    return resources.select(F.col(key).alias("resource_id"), value.alias("value"))


def transfer_kind(type_col: Column, credit_col: Column) -> Column:
    """inbound/outbound hard settlement or custom instruction; NULL for other types."""
    t = F.lower(type_col)
    return (
        F.when(t == "hard_settlement", F.when(F.lower(credit_col) == "true", "inbound_hard_settlement").otherwise("outbound_hard_settlement"))
        .when(t == "custom_instruction", "custom_instruction")
    )


def absolute_amount(amount_col: Column) -> Column:
    return F.abs(parse_amount(amount_col, T.DecimalType(38, 2))).try_cast(TRANSFER_DECIMAL)


def settlement_legs(df: DataFrame) -> Column:
    """[credit leg, debit leg] of a custom instruction; the target uses the credit address."""
    amount = absolute_amount(F.col("amount"))
    credit = F.coalesce(F.lower(F.col("credit")) == "true", F.lit(False))

    def leg(is_credit: bool, on_target: Column) -> Column:
        account = F.when(on_target, F.col("target_account_id")).otherwise(F.col("internal_account_id"))
        address = F.when(on_target, F.col("credit_account_address")).otherwise(F.col("debit_account_address"))
        return F.struct(
            F.lit(is_credit).alias("credit"), amount.alias("amount"), F.col("denomination").alias("denomination"),
            account.alias("account_id"), address.alias("account_address"), F.col("asset").alias("asset"),
            F.col("phase").alias("phase"),
        )

    return F.array(leg(True, credit), leg(False, ~credit))


def posting_instruction(df: DataFrame) -> Column:
    """The instruction of a transfer: a hard settlement or a two-leg custom instruction."""
    kind = transfer_kind(F.col("transaction_type"), F.col("credit"))
    amount_text = absolute_amount(F.col("amount")).cast("string")
    settlement = F.struct(
        amount_text.alias("amount"),
        F.col("denomination").alias("denomination"),
        F.struct(F.col("target_account_id").alias("account_id")).alias("target_account"),
        F.col("internal_account_id").alias("internal_account_id"),
    )
    legs = F.transform(settlement_legs(df), lambda l: l.withField("amount", l["amount"].cast("string")))
    custom = F.struct(
        legs.alias("postings"),
        F.struct(F.lit("").alias("description")).alias("instruction_details"),
        F.lit(True).alias("override_all_restrictions"),
    )
    return F.struct(
        F.col("client_transaction_id").alias("client_transaction_id"),
        F.when(kind == "inbound_hard_settlement", settlement).alias("inbound_hard_settlement"),
        F.when(kind == "outbound_hard_settlement", settlement).alias("outbound_hard_settlement"),
        F.when(kind == "custom_instruction", custom).alias("custom_instruction"),
    )


def _instant(day: Column) -> Column:
    """A valid day as the ISO instant of its start in UTC; other text as it is."""
    return F.coalesce(F.date_format(strict_date(day), "yyyy-MM-dd'T'00:00:00'Z'"), day)


def posting_request(df: DataFrame, run_id: str, attempt: int, run_date: str) -> Column:
    """The posting request JSON of one transfer; absent instruction kinds are omitted.

    Times are ISO instants; a transfer without an insert time was inserted on ``run_date``.
    """
    batch = F.struct(
        F.col("client_id").alias("client_id"),
        F.col("client_batch_id").alias("client_batch_id"),
        F.array(posting_instruction(df)).alias("posting_instructions"),
        F.from_json(F.col("batch_details"), T.MapType(T.StringType(), T.StringType())).alias("batch_details"),
        _instant(F.col("value_timestamp")).alias("value_timestamp"),
        _instant(F.col("booking_timestamp")).alias("booking_timestamp"),
    )
    return F.to_json(
        F.struct(
            stable_uuid(F.lit(run_id), F.lit(attempt), F.col("transaction_id"), F.col("client_transaction_id")).alias("request_id"),
            batch.alias("posting_instruction_batch"),
            _instant(F.coalesce("source_insert_timestamp", F.lit(run_date))).alias("source_insert_timestamp"),
            F.col("account_sequence_number").alias("account_sequence_number"),
            F.col("target_account_id").alias("target_account_id"),
        )
    )


def route_transfers(df: DataFrame) -> DataFrame:
    """Add ``route`` and ``reason``: settlement, custom instruction or rejected."""
    t = F.lower(F.col("transaction_type"))
    known = t.isin("hard_settlement", "custom_instruction")
    parsed = parse_amount(F.col("amount"), T.DecimalType(38, 2)).isNotNull()
    route = F.when(F.coalesce(known, F.lit(False)) & parsed, t).otherwise(F.lit("rejected"))
    reason = F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_type")).when(~parsed, F.lit("bad_amount"))
    return df.withColumn("route", route).withColumn("reason", reason)


def posting_messages(transfers: DataFrame, run_id: str, run_date: str, attempt: int = 1) -> tuple[DataFrame, DataFrame]:
    """(sent, rejected) posting requests of eligible transfers.

    Sent rows carry the key (account), kind, absolute amount, numeric
    sequence and rank within the key; rejected rows carry a reason.
    """
    kind = transfer_kind(F.col("transaction_type"), F.col("credit"))
    amount = absolute_amount(F.col("amount"))
    seq = parse_integer(F.col("account_sequence_number"))
    reason = (
        F.when(kind.isNull(), F.lit("unknown_type"))
        .when(amount.isNull(), F.lit("bad_amount"))
        .when(strict_date(F.col("value_timestamp")).isNull(), F.lit("bad_value_timestamp"))
        .when(seq.isNull(), F.lit("bad_sequence_number"))
    )
    # Both outputs read one materialisation of the tagged transfers, so the
    # upstream selection runs once and a lost executor cannot split them.
    tagged = transfers.withColumns(
        {"_reason": reason, "_kind": kind, "_amount": amount, "_seq": seq, "_value": posting_request(transfers, run_id, attempt, run_date)}
    ).checkpoint(eager=True)
    rejected = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason").drop(
        "_kind", "_amount", "_seq", "_value"
    )
    ok = tagged.filter(F.col("_reason").isNull()).select(
        F.lit(POSTING_TOPIC).alias("topic"),
        F.col("target_account_id").alias("key"),
        "client_transaction_id",
        F.col("_kind").alias("kind"),
        F.col("_amount").alias("amount"),
        F.col("_seq").alias("seq"),
        F.col("_value").alias("value"),
    )
    ranked = rank_within(ok, ["key"], [F.col("seq").asc(), F.col("client_transaction_id").asc_nulls_last()], name="rank")
    sent = ranked.select("topic", "key", "client_transaction_id", "kind", "amount", "seq", F.col("rank").cast("int"), "value")
    return sent, rejected
