"""Stage gates of a batch migration and the run's audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlift.operators import gates as G
from ledgerlift.operators.aggregates import union_all
from ledgerlift.plans.conform import staged_customers
from ledgerlift.plans.migration import (
    PROMOTED_CURRENT_ACCOUNTS_SQL,
    STAGED_CURRENT_ACCOUNTS,
    promoted_accounts,
    staged_current_accounts,
)
from ledgerlift.plans.quality import PROMOTED_CUSTOMERS_SQL, PROMOTED_LOANS_SQL, promoted_customers, promoted_loans
from ledgerlift.sinks.layers import Layers
from ledgerlift.sinks.tables import history_snapshot
from ledgerlift.sources.landing import read_landed, register_landed
from ledgerlift.sources.tables import read_table, table_path

RUN_ID = "mig-0302-7f3a"
THRESHOLD = 0.5
# Landed entities: (entity, raw table, key column).
LANDED = (
    ("customer", "legacy_customer", "id"),
    ("account", "legacy_account", "id"),
    ("posting", "flat_posting", "transaction_id"),
    ("loan", "flat_loan", "account_id"),
)
LOG_COLUMNS = ("global_migration_id", "stage", "entity", "status", "records_ok", "records_error", "execution_timestamp")


def landed_gates(
    spark: SparkSession, folder: str, run_id: str = RUN_ID, threshold: float = THRESHOLD, fmt: str = "parquet",
    landed: tuple = LANDED, path_of=table_path,
) -> DataFrame:
    """Register each landed folder as a raw table and gate raw ids on file records.

    File records are counted from the files themselves; an unreadable file
    fails the read (corrupt files are never ignored) instead of counting as
    empty.
    """
    rows = []
    for entity, table, key in landed:
        path = path_of(folder, table)
        files = read_landed(spark, path, fmt)
        registered = register_landed(spark, path, f"raw_{entity}", fmt)
        counts = G.count_pair(files.select(F.lit(1).alias("_one")), "_one", registered, key)
        rows.append(G.gate_row(counts, run_id, "RAW", entity, threshold))
    return union_all(rows)


def raw_staging_gates(spark: SparkSession, folder: str, run_id: str = RUN_ID, threshold: float = THRESHOLD) -> DataFrame:
    legacy_customer = read_table(spark, folder, "legacy_customer")
    legacy_account = read_table(spark, folder, "legacy_account")
    customer = G.gate_row(
        G.count_pair(legacy_customer, "id", staged_customers(legacy_customer), "id"), run_id, "STAGING", "customer", threshold
    )
    account = G.gate_row(
        G.count_pair(legacy_account, "id", staged_current_accounts(spark, folder), "id"), run_id, "STAGING", "account", threshold
    )
    return customer.unionByName(account)


def staged_and_promoted(spark: SparkSession, folder: str, run_id: str = RUN_ID) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Customers and current accounts as staged and as promoted."""
    legacy_customer = read_table(spark, folder, "legacy_customer")
    accounts = staged_current_accounts(spark, folder)
    return {
        "customer": (staged_customers(legacy_customer), promoted_customers(legacy_customer, run_id)),
        "account": (accounts, promoted_accounts(accounts, run_id)),
    }


def staging_migration_gates(tables: dict[str, tuple[DataFrame, DataFrame]], run_id: str = RUN_ID, threshold: float = THRESHOLD) -> DataFrame:
    """For each entity, whether enough of its staged rows reached the migration table."""
    return union_all([
        G.gate_row(G.reached_rows(staged, "id", promoted, "id"), run_id, "MIGRATION", entity, threshold)
        for entity, (staged, promoted) in tables.items()
    ])


def loan_coverage_gate(spark: SparkSession, folder: str, run_id: str = RUN_ID, threshold: float = THRESHOLD) -> DataFrame:
    flat_loan = read_table(spark, folder, "flat_loan")
    counts = G.key_coverage(flat_loan, "account_id", promoted_loans(flat_loan), "id")
    return G.gate_row(counts, run_id, "MIGRATION", "loan", threshold)


def _logged(layers: Layers, gates: DataFrame) -> DataFrame:
    """Append gate rows to the log; return them as stored."""
    stored = layers.replace(gates, "control", "gates")
    layers.append(stored.select(*LOG_COLUMNS[:-1], F.current_timestamp().alias("execution_timestamp")), "control", "logs_table")
    return stored


def land_files_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Raw gate per landed entity, appended to the log."""
    return _logged(Layers.fresh(spark, "land_files_gate"), landed_gates(spark, folder))


def gate_raw_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-to-staging gate for customers and current accounts, appended to the log."""
    return _logged(Layers.fresh(spark, "gate_raw_staging"), raw_staging_gates(spark, folder))


def gate_and_archive(layers: Layers, tables: dict[str, tuple[DataFrame, DataFrame]], run_id: str, threshold: float) -> DataFrame:
    """Store the promoted tables, gate and log them, then archive those whose gate is 'ok' under the run."""
    stored = {e: (staged, layers.replace(promoted, "migration", e)) for e, (staged, promoted) in tables.items()}
    gates = _logged(layers, staging_migration_gates(stored, run_id, threshold))
    for row in gates.filter("status = 'ok'").collect():  # a row for each entity
        history_snapshot(stored[row["entity"]][1], layers.path("history", row["entity"]), run_id)
    return gates


def gate_staging_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Staging-to-migration gate for customers and current accounts; what passes goes to history."""
    layers = Layers.fresh(spark, "gate_staging_migration")
    return gate_and_archive(layers, staged_and_promoted(spark, folder), RUN_ID, THRESHOLD)


def gate_loan_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of distinct staged loan keys that reached the migration accounts."""
    return _logged(Layers.fresh(spark, "gate_loan_key_coverage"), loan_coverage_gate(spark, folder))


def run_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The run's log: START, every batch gate row in stage order, then STOP.

    Each row is appended by its own write, stamped with the time of that
    write, so START precedes every gate row and STOP follows them.
    """
    layers = Layers.fresh(spark, "run_audit_log")
    marker = spark.range(1).select(
        F.lit(RUN_ID).alias("global_migration_id"),
        F.lit("START").alias("stage"),
        F.lit(None).cast("string").alias("entity"),
        F.lit("START").alias("status"),
        F.lit(None).cast("long").alias("records_ok"),
        F.lit(None).cast("long").alias("records_error"),
    )
    layers.append(marker.withColumn("execution_timestamp", F.current_timestamp()), "control", "logs_table")
    for gates in (
        landed_gates(spark, folder),
        raw_staging_gates(spark, folder),
        staging_migration_gates(staged_and_promoted(spark, folder)),
        loan_coverage_gate(spark, folder),
    ):
        stamped = gates.select(*LOG_COLUMNS[:-1], F.current_timestamp().alias("execution_timestamp"))
        layers.append(stamped, "control", "logs_table")
    stop = marker.withColumn("stage", F.lit("STOP")).withColumn("status", F.lit("STOP"))
    log = layers.append(stop.withColumn("execution_timestamp", F.current_timestamp()), "control", "logs_table")
    return log.filter(F.col("global_migration_id") == RUN_ID).select(*LOG_COLUMNS)


def recon_run_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the run loaded any rows into each core export."""
    run_id = "mig-0305-c41d"
    frames = [
        read_table(spark, folder, t)
        .agg(F.count_if(F.col("global_reconciliator_id") == run_id).alias("run_rows"))
        .select(F.lit(t).alias("table_name"), "run_rows", (F.col("run_rows") > 0).alias("loaded"))
        for t in ("core_customer", "core_account")
    ]
    return frames[0].unionByName(frames[1])


def _gate_sql(up: str, good: str, stage: str, entity: str, source: str) -> str:
    return f"""
SELECT 'mig-0302-7f3a' AS global_migration_id, '{stage}' AS stage, '{entity}' AS entity,
  CASE WHEN up > 0 AND (good::DOUBLE / up) >= 0.5 THEN 'ok' ELSE 'error' END AS status,
  up AS records_ok, up - good AS records_error,
  CASE WHEN up > 0 THEN good::DOUBLE / up ELSE 0.0 END AS ratio
FROM (SELECT {up} AS up, {good} AS good FROM {source})"""


LANDED_FILE_GATES_SQL = " UNION ALL ".join(
    _gate_sql("count(*)", f"count({key})", "RAW", entity, table) for entity, table, key in LANDED
)

RAW_STAGING_GATES_SQL = (
    _gate_sql("(SELECT count(id) FROM legacy_customer)", "(SELECT count(id) FROM legacy_customer)", "STAGING", "customer",
              "(SELECT 1)")
    + " UNION ALL "
    + _gate_sql("(SELECT count(id) FROM legacy_account)", f"(SELECT count(id) FROM ({STAGED_CURRENT_ACCOUNTS}))",
                "STAGING", "account", "(SELECT 1)")
)

STAGING_MIGRATION_GATES_SQL = (
    _gate_sql("(SELECT count(*) FROM legacy_customer)",
              f"(SELECT count(*) FROM legacy_customer WHERE id IN (SELECT id FROM ({PROMOTED_CUSTOMERS_SQL})))",
              "MIGRATION", "customer", "(SELECT 1)")
    + " UNION ALL "
    + _gate_sql(f"(SELECT count(*) FROM ({STAGED_CURRENT_ACCOUNTS}))",
                f"(SELECT count(*) FROM ({STAGED_CURRENT_ACCOUNTS}) s WHERE s.id IN (SELECT id FROM ({PROMOTED_CURRENT_ACCOUNTS_SQL})))",
                "MIGRATION", "account", "(SELECT 1)")
)

LOAN_KEY_COVERAGE_SQL = _gate_sql(
    "(SELECT count(DISTINCT account_id) FROM flat_loan)",
    f"(SELECT count(DISTINCT account_id) FROM flat_loan WHERE account_id IN (SELECT id FROM ({PROMOTED_LOANS_SQL})))",
    "MIGRATION", "loan", "(SELECT 1)",
)

RUN_LOADED_SQL = """
SELECT 'core_customer' AS table_name, count(*) FILTER (WHERE global_reconciliator_id = 'mig-0305-c41d') AS run_rows,
       count(*) FILTER (WHERE global_reconciliator_id = 'mig-0305-c41d') > 0 AS loaded FROM core_customer
UNION ALL
SELECT 'core_account', count(*) FILTER (WHERE global_reconciliator_id = 'mig-0305-c41d'),
       count(*) FILTER (WHERE global_reconciliator_id = 'mig-0305-c41d') > 0 FROM core_account
"""
