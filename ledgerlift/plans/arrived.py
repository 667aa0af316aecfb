"""Jobs that check what reached the core: money, transfers, accounts and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlift.operators import arrived as A
from ledgerlift.operators import checksums as C
from ledgerlift.operators import history as H
from ledgerlift.operators import replies as E
from ledgerlift.operators.aggregates import union_all
from ledgerlift.operators.conform import dedupe_rows, recode_values
from ledgerlift.plans import products
from ledgerlift.plans.migration import POSTING_COLUMNS
from ledgerlift.plans.replies import RUN_ID, parsed_outcome_events
from ledgerlift.session import run_folder
from ledgerlift.sinks.files import write_and_read
from ledgerlift.sinks.layers import Layers
from ledgerlift.sources.tables import read_table


def recon_opening_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Opening legs sent for all products against the latest balances the core reports."""
    staged = union_all([rows.select(*POSTING_COLUMNS) for rows in products.staged_postings(spark, folder, RUN_ID).values()])
    staged = dedupe_rows(staged.filter(F.col("legs").isNotNull()))
    classified = E.classify(E.parse(read_table(spark, folder, "reply_event")))
    return A.opening_balances(staged, E.account_balances(classified.filter(E.migration_event(classified))))


def recon_replayed_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """How many replayed transfers, and how much money, the core accepted, refused or left unanswered."""
    events = parsed_outcome_events(spark, folder)
    refused = E.postings_rejected(events).unionByName(E.postings_dead_lettered(events))
    refused = refused.select("client_batch_id", F.col("id").alias("client_transaction_id"))
    transfers = dedupe_rows(read_table(spark, folder, "flat_posting"), "target_account_id", "denomination", *A.REPLY_KEY, "amount")
    return A.replayed_transfers(transfers, E.postings_accepted(events), refused)


def trace_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every legacy account, the first step of the migration it did not reach, and the core's latest complaint.

    Accounts that stopped are stored whole for repair.
    """
    legacy = read_table(spark, folder, "legacy_account")
    named = lambda df, column: df.select(F.col(column).alias("account_id"))
    owners = legacy.select("id", F.explode("stakeholder_ids").alias("owner")).distinct()
    loaded = read_table(spark, folder, "core_customer").select(F.col("external_customer_id").alias("owner"))
    snapshots = read_table(spark, folder, "warehouse_snapshot").filter("entity = 'account'")
    latest = snapshots.agg(F.max("snapshot_day")).first()[0]
    events = parsed_outcome_events(spark, folder)
    failures = [of(events) for of in (E.resources_failed, E.batches_rejected, E.resources_dead_lettered)]
    traced = A.steps_reached(
        named(legacy, "id"),
        {
            "staged": named(union_all([rows.select("id") for rows in products.staged_accounts(spark, folder).values()]), "id"),
            "customer_loaded": named(owners.join(loaded, "owner", "left_semi"), "id"),
            "in_core": named(read_table(spark, folder, "core_account"), "alias"),
            "in_warehouse": named(snapshots.filter(F.col("snapshot_day") == F.lit(latest).cast("date")), "key"),
        },
        union_all(
            [
                f.filter("resource_type = 'ACCOUNT_RESOURCE'").select(
                    F.col("id").alias("account_id"), F.col("_message").alias("at"), F.col("migration_status").alias("status")
                )
                for f in failures
            ]
        ),
    )
    layers = Layers.fresh(spark, "trace_accounts")
    traced = layers.replace(traced, "control", "account_trace")
    stopped = traced.filter("stopped_at is not null").select(F.col("account_id").alias("id"), "stopped_at", "last_failure")
    layers.replace(legacy.join(stopped, "id"), "control", "stopped_account")
    return traced


def recon_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the core opened each account under the product version valid on that day."""
    opened = E.accounts_opened(E.outcome_events(read_table(spark, folder, "reply_event"))).select(
        F.col("alias").alias("account_id"),
        F.to_date("_migration_timestamp").alias("opened_on"),
        F.col("smart_contract_version_id").alias("actual_version"),
    )
    codes = read_table(spark, folder, "legacy_account").groupBy(F.col("id").alias("account_id")).agg(F.max("legacy_product_code").alias("legacy_product_code"))
    versions = read_table(spark, folder, "product_code_map")
    valid = H.valid_at(
        opened.join(codes, "account_id", "left"), "legacy_product_code", "opened_on", versions, "valid_from", ["product", "smart_contract_version_id"]
    ).withColumnRenamed("smart_contract_version_id", "expected_version")
    status = (
        F.when(F.col("expected_version").isNull(), "unmapped")
        .when(F.col("expected_version") == F.col("actual_version"), "equal")
        .otherwise("different")
    )
    return valid.select("account_id", "opened_on", "legacy_product_code", "expected_version", "actual_version", status.alias("status"))


def warehouse_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse's daily key snapshots as unbroken stretches of days per key."""
    return H.stretches(read_table(spark, folder, "warehouse_snapshot"), ["entity", "key"], "snapshot_day", "entity")


# Ranges of hashed keys that are compared by checksum, about one for each thousand customers of a million.
CHECKSUM_RANGES = 1024


def recon_changed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that are missing on either side or differ, found by checksums of key ranges.

    The checksums of both sides are stored as evidence.
    """
    compared = ["first_name", "email_address", "status"]
    source = recode_values(read_table(spark, folder, "legacy_customer"), {"status": ("Active", "CUSTOMER_STATUS_ACTIVE")})
    source = source.select(F.col("id").alias("key"), *compared)
    target = read_table(spark, folder, "core_customer").select(F.col("external_customer_id").alias("key"), *compared)
    sums = union_all(
        [C.range_checksums(side, "key", CHECKSUM_RANGES).withColumn("side", F.lit(name)) for name, side in (("legacy", source), ("core", target))]
    )
    sums = write_and_read(sums, f"{run_folder(spark, 'recon_changed_customers')}/checksums")
    return C.changed_keys(source, target, "key", CHECKSUM_RANGES, C.differing_ranges(sums))
