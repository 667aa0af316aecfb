"""Staging and promotion of all products, and the batch migration end to end.

Savings, overdraft and loan inputs come in one extract each for parameters and
balances; the records of a product are picked from it by the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlift.operators import accounts as ACC
from ledgerlift.operators import gates as G
from ledgerlift.operators import postings as PST
from ledgerlift.operators import quality as Q
from ledgerlift.operators.aggregates import union_all
from ledgerlift.operators.conform import dedupe_rows
from ledgerlift.plans import migration as MIG
from ledgerlift.plans.conform import staged_customers
from ledgerlift.plans.gates import LOG_COLUMNS, THRESHOLD
from ledgerlift.plans.quality import RUN_ID, customer_candidates, promote
from ledgerlift.sinks.layers import Layers
from ledgerlift.sinks.tables import history_snapshot
from ledgerlift.sources.tables import read_table

# The column of the parameter extract that holds a product's parameters.
PARAMETER_COLUMNS = {"SA": "savings", "OD": "overdraft", "LOAN": "loan"}
TERM_DEPOSIT_VERSION = "pv-td-0021"


def parameters_and_children(spark: SparkSession, folder: str, product: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """A product's parameter rows, and its child tables by name."""
    if product == "CA":
        return read_table(spark, folder, "parameter_values_ca"), {"blockade": read_table(spark, folder, "blockade_ca")}
    extract = read_table(spark, folder, "product_parameters").filter(F.col("product") == product)
    params = extract.filter("record = 'parameters'").select("id", "account_id", f"{PARAMETER_COLUMNS[product]}.*")
    children = {
        c.name: extract.filter(F.col("record") == c.name).select(
            F.col("id").alias("parameter_values_id"), *(c.fields or [name for name in (c.key, c.value) if name])
        )
        for c in ACC.PRODUCTS[product].children
    }
    return params, children


def balances(spark: SparkSession, folder: str, product: str) -> DataFrame:
    """A product's wide opening-balance rows."""
    if product == "CA":
        return read_table(spark, folder, "balances_ca")
    rows = read_table(spark, folder, "product_balances").filter(F.col("product") == product)
    return rows.select("posting_instruction_batch_id", *PST.balance_columns(PST.LEG_SPECS[product]))


def _stage_accounts(spark: SparkSession, folder: str, product: str) -> DataFrame:
    params, children = parameters_and_children(spark, folder, product)
    return MIG.stage_product_accounts(spark, read_table(spark, folder, "legacy_account"), params, children, product)


def stage_account_sa(spark: SparkSession, folder: str) -> DataFrame:
    """Staged savings accounts with their blockades and withdrawals."""
    return _stage_accounts(spark, folder, "SA")


def stage_account_od(spark: SparkSession, folder: str) -> DataFrame:
    """Staged overdrafts, one row per fixed rate; those without a rate or due date are listed as rejects."""
    return _stage_accounts(spark, folder, "OD")


def stage_account_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Staged loans with their rate and repayment schedules."""
    return _stage_accounts(spark, folder, "LOAN")


def _stage_postings(spark: SparkSession, folder: str, product: str) -> DataFrame:
    batches = read_table(spark, folder, "posting_instruction_batch")
    return MIG.stage_product_postings(spark, batches, balances(spark, folder, product), product)


def stage_posting_sa(spark: SparkSession, folder: str) -> DataFrame:
    """Savings opening balances as legs.

    All legs balance but the rate tracker, which the core takes without a
    counterpart.
    """
    return _stage_postings(spark, folder, "SA")


def stage_posting_od(spark: SparkSession, folder: str) -> DataFrame:
    """Overdraft opening balances as balanced legs."""
    return _stage_postings(spark, folder, "OD")


def stage_posting_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Loan opening balances as balanced legs."""
    return _stage_postings(spark, folder, "LOAN")


def staged_accounts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The staged accounts of every product."""
    accounts = read_table(spark, folder, "legacy_account")
    return {
        name: ACC.stage_accounts(accounts, *parameters_and_children(spark, folder, name), spec) for name, spec in ACC.PRODUCTS.items()
    }


def staged_postings(spark: SparkSession, folder: str, run_id: str) -> dict[str, DataFrame]:
    """The opening balances of every product as legs, with the reason where there are none."""
    batches = read_table(spark, folder, "posting_instruction_batch")
    return {name: PST.stage_postings(batches, balances(spark, folder, name), spec, run_id) for name, spec in PST.LEG_SPECS.items()}


def store_all_accounts(layers: Layers, folder: str) -> DataFrame:
    """Replace the staging account table with the accounts of all products."""
    staged = staged_accounts(layers.spark, folder)
    return layers.replace(MIG.union_products(staged), "staging", "account", partition_by=("product",))


def store_all_postings(layers: Layers, folder: str, run_id: str) -> DataFrame:
    """Replace the staging posting table with the opening balances of all products; return those with legs."""
    staged = staged_postings(layers.spark, folder, run_id)
    stored = layers.replace(MIG.union_products(staged), "staging", "posting", partition_by=("product",))
    return stored.filter(F.col("reject_reason").isNull()).select(*MIG.POSTING_COLUMNS)


def union_products(spark: SparkSession, folder: str) -> DataFrame:
    """The staging account table with the accounts of all four products."""
    return store_all_accounts(Layers.fresh(spark, "union_products"), folder)


def promote_accounts(layers: Layers, staged: DataFrame, run_id: str = RUN_ID) -> DataFrame:
    """Replace the migration account table with the staged accounts that have an id."""
    evaluated = Q.evaluate(MIG.account_candidates(staged.drop("product")), Q.ACCOUNT_RULES)
    return promote(layers, evaluated, "aux_account", MIG.account_columns(run_id), F.col("alias"), "account", run_id)


def promote_all_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts of all four products, promoted from the one staging table."""
    layers = Layers.fresh(spark, "promote_all_accounts")
    return promote_accounts(layers, store_all_accounts(layers, folder))


def promote_deposit(spark: SparkSession, folder: str) -> DataFrame:
    """Term deposits in the migration account layout, with a gate on how many keys arrived."""
    layers = Layers.fresh(spark, "promote_deposit")
    deposits = read_table(spark, folder, "deposit")
    columns = [
        "id",
        F.col("product_version_id").alias("smart_contract_version_id"),
        "stakeholder_ids",
        "alias",
        "status",
        F.col("start_validity_date").alias("source_create_timestamp"),
        F.col("start_date").alias("source_open_timestamp"),
        F.lit(None).cast("date").alias("source_close_timestamp"),
        F.col("current_notional_ccy_id").alias("permitted_denominations"),
        F.lit(RUN_ID).alias("global_migration_id"),
        "parameter_values",
    ]
    evaluated = Q.evaluate(MIG.account_candidates(deposits), Q.ACCOUNT_RULES)
    promoted = promote(layers, evaluated, "aux_account", columns, F.col("id"), "deposit", RUN_ID, mode="append")
    arrived = promoted.filter(F.col("smart_contract_version_id") == TERM_DEPOSIT_VERSION)
    _log(layers, G.gate_row(G.key_coverage(deposits, "id", arrived, "id"), RUN_ID, "MIGRATION", "deposit", THRESHOLD))
    return promoted


def _log(layers: Layers, rows: DataFrame) -> None:
    layers.append(rows.select(*LOG_COLUMNS[:-1], F.current_timestamp().alias("execution_timestamp")), "control", "logs_table")


STAGE_ROWS = "global_migration_id string, stage string, entity string, status string, records_ok long, records_error long"
ENTITIES = ("customer", "account", "posting")


def migrate(spark: SparkSession, folder: str, layers: Layers, run_id: str, threshold: float) -> DataFrame:
    """Stage, promote and archive customers, accounts and opening postings.

    Each stage ends with a row per entity, which goes to the run's log.  Unless
    all of them are 'ok' the stages after it are skipped and their tables stay
    as they were.  A rerun replaces the run's tables and adds to its log.
    """
    raw = {
        "customer": (read_table(spark, folder, "legacy_customer"), "id"),
        "account": (read_table(spark, folder, "legacy_account"), "id"),
        "posting": (read_table(spark, folder, "posting_instruction_batch"), "client_transaction_id"),
    }
    staged: dict[str, DataFrame] = {}
    promoted: dict[str, DataFrame] = {}

    def stage() -> DataFrame:
        staged["customer"] = layers.replace(staged_customers(raw["customer"][0]), "staging", "customer")
        staged["account"] = store_all_accounts(layers, folder)
        staged["posting"] = store_all_postings(layers, folder, run_id)
        counts = {e: G.count_pair(rows, key, staged[e], key) for e, (rows, key) in raw.items()}
        return union_all([G.gate_row(c, run_id, "STAGING", e, threshold) for e, c in counts.items()])

    def promote_staged() -> DataFrame:
        customers = Q.evaluate(customer_candidates(raw["customer"][0]), Q.CUSTOMER_RULES)
        columns = ["id", F.lit(run_id).alias("global_migration_id")]
        promoted["customer"] = promote(layers, customers, "customer", columns, F.col("id"), "customer", run_id)
        promoted["account"] = promote_accounts(layers, staged["account"], run_id)
        promoted["posting"] = MIG.promote_postings(layers, staged["posting"], run_id)
        transaction = F.get_json_object("posting_instruction", "$.client_transaction_id").alias("client_transaction_id")
        keyed = promoted | {"posting": promoted["posting"].select(transaction)}
        counts = {e: G.reached_rows(staged[e], key, keyed[e], key) for e, (_, key) in raw.items()}
        return union_all([G.gate_row(c, run_id, "MIGRATION", e, threshold) for e, c in counts.items()])

    def archive() -> DataFrame:
        kept = {e: history_snapshot(rows, layers.path("history", e), run_id).count() for e, rows in promoted.items()}
        return spark.createDataFrame([(run_id, "HISTORY", e, "ok", n, 0) for e, n in kept.items()], STAGE_ROWS)

    def marker(name: str) -> DataFrame:
        return spark.createDataFrame([(run_id, name, None, name, None, None)], STAGE_ROWS)

    _log(layers, marker("START"))
    done: list[tuple] = []
    for name, step in (("STAGING", stage), ("MIGRATION", promote_staged), ("HISTORY", archive)):
        if all(row[3] == "ok" for row in done):
            rows = [tuple(r) for r in step().select(*LOG_COLUMNS[:-1]).collect()]  # one row per entity
        else:
            rows = [(run_id, name, entity, "skipped", None, None) for entity in ENTITIES]
        _log(layers, spark.createDataFrame(rows, STAGE_ROWS))
        done += rows
    _log(layers, marker("STOP"))
    return spark.createDataFrame(done, STAGE_ROWS)


def run_migration(spark: SparkSession, folder: str) -> DataFrame:
    """The batch migration end to end: what each stage did with each entity."""
    return migrate(spark, folder, Layers.of_run(spark, RUN_ID), RUN_ID, THRESHOLD)
