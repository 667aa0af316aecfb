"""Storage jobs: history, upsert, evolving append, partitioned landing, manifests,
quarantine and the cutover comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlift.operators import cutover as CUT
from ledgerlift.session import run_folder
from ledgerlift.sinks import tables as TB
from ledgerlift.sinks.files import write_and_read
from ledgerlift.sinks.keyed import KeyedTable
from ledgerlift.sources.tables import read_table

RUN_ID = "mig-0302-7f3a"
UPSERT_RUN = "mig-0305-c41d"
MANIFEST_TABLES = ("legacy_customer", "legacy_account", "flat_posting")
CUTOVER_THRESHOLD = 0.95


def history_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the core account export under the run id (its partition only)."""
    path = f"{run_folder(spark, 'history_snapshot')}/core_account_history"
    return TB.history_snapshot(read_table(spark, folder, "core_account"), path, RUN_ID)


def write_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a run's core accounts by alias into the accounts of earlier runs."""
    core = read_table(spark, folder, "core_account")
    table = KeyedTable(spark, f"{run_folder(spark, 'write_upsert')}/account", "alias")
    table.upsert(core.filter(F.col("global_reconciliator_id") != UPSERT_RUN))
    return table.upsert(core.filter(F.col("global_reconciliator_id") == UPSERT_RUN))


def write_evolving(spark: SparkSession, folder: str) -> DataFrame:
    """Append customers in two batches, the second with an extra column."""
    core = read_table(spark, folder, "core_customer")
    path = f"{run_folder(spark, 'write_evolving')}/customer"
    first = core.filter(F.col("global_reconciliator_id") == RUN_ID).drop("email_address")
    TB.append_evolving(first, path)
    second = core.filter(F.col("global_reconciliator_id") != RUN_ID).select(*first.columns, "email_address")
    return TB.append_evolving(second, path)


def land_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Land the account extract under its close-of-business date, system and entity."""
    path = f"{run_folder(spark, 'land_partitioned')}/landing"
    return TB.land_partitioned(read_table(spark, folder, "legacy_account"), path, "2026-02-28", "legacy_core", "account")


def build_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Land a drop of tables with a manifest: row count and order-independent checksum of each."""
    drop = {t: read_table(spark, folder, t) for t in MANIFEST_TABLES}
    return TB.land_with_manifest(drop, run_folder(spark, "build_manifest"))


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy accounts split into kept, excluded (closed) and quarantined rows."""
    judged = CUT.quarantine(read_table(spark, folder, "legacy_account"))
    return write_and_read(judged, run_folder(spark, "quarantine_rows"), partition_by=("disposition",)).select(*judged.columns)


def cutover_three_way(spark: SparkSession, folder: str) -> DataFrame:
    """Daily go/no-go of customers and accounts: legacy system, core and the warehouse's daily snapshot."""
    def keys(entity: str, table: str, key: str) -> DataFrame:
        return read_table(spark, folder, table).select(F.lit(entity).alias("entity"), F.col(key).alias("key"))

    legacy = keys("customer", "legacy_customer", "id").unionByName(keys("account", "legacy_account", "id"))
    core = keys("customer", "core_customer", "external_customer_id").unionByName(keys("account", "core_account", "alias"))
    warehouse = read_table(spark, folder, "warehouse_snapshot").withColumnRenamed("snapshot_day", "day")
    return CUT.three_way(legacy, core, warehouse, CUTOVER_THRESHOLD)


CORE_ACCOUNT_HISTORY_SQL = "SELECT *, 'mig-0302-7f3a' AS snapshot_run FROM core_account"

UPSERTED_ACCOUNTS_SQL = """
SELECT * FROM core_account
WHERE global_reconciliator_id <> 'mig-0305-c41d'
  AND alias NOT IN (SELECT alias FROM core_account WHERE global_reconciliator_id = 'mig-0305-c41d')
UNION ALL
SELECT * FROM core_account WHERE global_reconciliator_id = 'mig-0305-c41d'
"""

EVOLVED_CUSTOMERS_SQL = """
SELECT id, external_customer_id, first_name, status, global_reconciliator_id, CAST(NULL AS VARCHAR) AS email_address
FROM core_customer WHERE global_reconciliator_id = 'mig-0302-7f3a'
UNION ALL
SELECT id, external_customer_id, first_name, status, global_reconciliator_id, email_address
FROM core_customer WHERE global_reconciliator_id <> 'mig-0302-7f3a'
"""

LANDED_ACCOUNTS_SQL = """
SELECT *, DATE '2026-02-28' AS cob_date, 'legacy_core' AS source_system, 'account' AS entity FROM legacy_account
"""

QUARANTINE_DISPOSITIONS_SQL = """
SELECT *,
  CASE WHEN coalesce(upper(trim(status)) = 'CLOSED', false) THEN 'excluded'
       WHEN NOT coalesce(permitted_denominations IN ('VND', 'USD', 'EUR', 'JPY'), false) OR status IS NULL THEN 'quarantined'
       ELSE 'kept' END AS disposition,
  CASE WHEN coalesce(upper(trim(status)) = 'CLOSED', false) THEN []::VARCHAR[]
       ELSE list_filter([CASE WHEN NOT coalesce(permitted_denominations IN ('VND', 'USD', 'EUR', 'JPY'), false)
                              THEN 'currency' END,
                         CASE WHEN status IS NULL THEN 'status' END], lambda x: x IS NOT NULL) END AS reasons
FROM legacy_account
"""
