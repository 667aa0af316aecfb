"""Conforming jobs: timestamps, decimals, NULL filters, specs, renames, text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.operators import conform as C
from ledgerlift.session import run_folder
from ledgerlift.sinks.files import write_and_read
from ledgerlift.sources.tables import read_table

# Current-account parameters that are rates or amounts, cast to decimal(12,4).
CA_DECIMAL_COLUMNS = ("margin_interest_rate", "minimum_balance", "minimum_balance_requirement", "overdraft_original_limit")

# Loan columns mapped into the migration account layout.
LOAN_MAPPING = (
    C.ColumnMapping("account_id", "id", "string"),
    C.ColumnMapping("smart_contract_version_id", "smart_contract_version_id", "string"),
    C.ColumnMapping("stakeholder_ids", "stakeholder_ids", "array<string>"),
    C.ColumnMapping("alias", "alias", "string"),
    C.ColumnMapping("status", "status", "string"),
    C.ColumnMapping("source_create_timestamp", "source_create_timestamp", "timestamp"),
    C.ColumnMapping("source_open_timestamp", "source_open_timestamp", "timestamp"),
    C.ColumnMapping("denomination", "permitted_denominations", "string"),
    C.ColumnMapping("parameter_values", "parameter_values", "string"),
    C.ColumnMapping("first_unpaid_op_date", "first_unpaid_op_date", "date"),
    C.ColumnMapping(None, "global_migration_id", "string"),
)

# Renames of the core customer export, applied in this order.
CUSTOMER_RENAMES = (
    ("external_customer_id", "customer_key"),
    ("first_name", "given_name"),
    ("tax_number", "tax_id"),
    ("given_name", "first_given_name"),
)


def staged_customers(legacy_customer: DataFrame) -> DataFrame:
    """Raw customers as staged: no extract stamp, second-precision times."""
    return C.stage_rows(legacy_customer)


def stage_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the staging customer table from raw customers and read it back."""
    staged = staged_customers(read_table(spark, folder, "legacy_customer"))
    return write_and_read(staged, f"{run_folder(spark, 'stage_customer')}/staging/customer")


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Account source timestamps as second-precision text."""
    df = read_table(spark, folder, "legacy_account")
    return C.normalize_timestamps(df).select("id", *C.SOURCE_TIMESTAMPS)


def cast_decimals(spark: SparkSession, folder: str) -> DataFrame:
    """Current-account rates and amounts as decimal(12,4), listing overflows."""
    df = read_table(spark, folder, "parameter_values_ca").select("id", *CA_DECIMAL_COLUMNS)
    return C.cast_decimals(df, CA_DECIMAL_COLUMNS).select("id", *CA_DECIMAL_COLUMNS, "cast_failed")


def require_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Posting batches that have a transaction id and a target account."""
    return C.require_not_null(read_table(spark, folder, "posting_instruction_batch"), ["client_transaction_id", "target_account_id"])


def filter_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Active accounts opened between 2020-01-01 and 2024-12-31 inclusive."""
    return C.filter_spec(
        read_table(spark, folder, "legacy_account"),
        condition="status = 'ACTIVE'",
        date_column="source_open_timestamp",
        start="2020-01-01",
        end="2024-12-31",
    )


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Core customers with columns renamed by an ordered map."""
    return C.rename_columns(read_table(spark, folder, "core_customer"), CUSTOMER_RENAMES)


def apply_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Loan contracts in the migration account layout."""
    return C.apply_mapping(read_table(spark, folder, "flat_loan"), LOAN_MAPPING)


def recode_values(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy status 'Active' as the core's active status, other values kept."""
    df = read_table(spark, folder, "legacy_customer").select("id", "status")
    return C.recode_values(df, {"status": ("Active", "CUSTOMER_STATUS_ACTIVE")})


def canonical_strings(spark: SparkSession, folder: str) -> DataFrame:
    """The core account export as text, NULL as ''."""
    return C.canonical_strings(read_table(spark, folder, "core_account"))


def stamp_run(spark: SparkSession, folder: str) -> DataFrame:
    """Customers stamped with entity and the run id of the execution."""
    return C.stamp_run(read_table(spark, folder, "legacy_customer"), "customer", "exec:global-migration:mig-0302-7f3a")


UTC_SECOND = "strftime(timezone('UTC', {c}), '%Y-%m-%d %H:%M:%S')"

STAGED_CUSTOMERS_SQL = f"""
SELECT id, external_customer_id, first_name, last_name, email_address, status,
       {UTC_SECOND.format(c='source_create_timestamp')} AS source_create_timestamp
FROM legacy_customer
"""

ACCOUNT_TIMESTAMP_TEXT_SQL = f"""
SELECT id, {UTC_SECOND.format(c='source_create_timestamp')} AS source_create_timestamp,
       {UTC_SECOND.format(c='source_open_timestamp')} AS source_open_timestamp,
       {UTC_SECOND.format(c='source_close_timestamp')} AS source_close_timestamp
FROM legacy_account
"""

CA_DECIMAL_PARAMETERS_SQL = """
SELECT id,
  TRY_CAST(margin_interest_rate AS DECIMAL(12,4)) AS margin_interest_rate,
  TRY_CAST(minimum_balance AS DECIMAL(12,4)) AS minimum_balance,
  TRY_CAST(minimum_balance_requirement AS DECIMAL(12,4)) AS minimum_balance_requirement,
  TRY_CAST(overdraft_original_limit AS DECIMAL(12,4)) AS overdraft_original_limit,
  list_filter([
    CASE WHEN margin_interest_rate IS NOT NULL AND TRY_CAST(margin_interest_rate AS DECIMAL(12,4)) IS NULL THEN 'margin_interest_rate' END,
    CASE WHEN minimum_balance IS NOT NULL AND TRY_CAST(minimum_balance AS DECIMAL(12,4)) IS NULL THEN 'minimum_balance' END,
    CASE WHEN minimum_balance_requirement IS NOT NULL AND TRY_CAST(minimum_balance_requirement AS DECIMAL(12,4)) IS NULL
         THEN 'minimum_balance_requirement' END,
    CASE WHEN overdraft_original_limit IS NOT NULL AND TRY_CAST(overdraft_original_limit AS DECIMAL(12,4)) IS NULL
         THEN 'overdraft_original_limit' END], lambda x: x IS NOT NULL) AS cast_failed
FROM parameter_values_ca
"""

POSTABLE_BATCHES_SQL = """
SELECT * FROM posting_instruction_batch WHERE client_transaction_id IS NOT NULL AND target_account_id IS NOT NULL
"""

ACTIVE_ACCOUNTS_OPENED_2020_2024_SQL = """
SELECT * FROM legacy_account
WHERE status = 'ACTIVE'
  AND CAST(timezone('UTC', source_open_timestamp) AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
"""

RENAMED_CORE_CUSTOMERS_SQL = """
SELECT id, external_customer_id AS customer_key, first_name AS first_given_name, email_address, status,
       global_reconciliator_id
FROM core_customer
"""

LOANS_AS_ACCOUNTS_SQL = """
SELECT account_id AS id, smart_contract_version_id, stakeholder_ids, alias, status,
  CAST(source_create_timestamp AS TIMESTAMP) AS source_create_timestamp,
  CAST(source_open_timestamp AS TIMESTAMP) AS source_open_timestamp,
  denomination AS permitted_denominations, parameter_values,
  CASE WHEN regexp_full_match(first_unpaid_op_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(first_unpaid_op_date AS DATE) END AS first_unpaid_op_date,
  CAST(NULL AS VARCHAR) AS global_migration_id
FROM flat_loan
"""

RECODED_STATUS_SQL = """
SELECT id, CASE WHEN status = 'Active' THEN 'CUSTOMER_STATUS_ACTIVE' ELSE status END AS status FROM legacy_customer
"""

CORE_ACCOUNTS_AS_TEXT_SQL = f"""
SELECT coalesce(id, '') AS id, coalesce(alias, '') AS alias,
  coalesce(smart_contract_version_id, '') AS smart_contract_version_id,
  coalesce('[' || array_to_string(stakeholder_ids, ', ') || ']', '') AS stakeholder_ids,
  coalesce('[' || array_to_string(permitted_denominations, ', ') || ']', '') AS permitted_denominations,
  coalesce(status, '') AS status,
  coalesce({UTC_SECOND.format(c='source_open_timestamp')}, '') AS source_open_timestamp,
  coalesce(global_reconciliator_id, '') AS global_reconciliator_id
FROM core_account
"""

STAMPED_CUSTOMERS_SQL = """
SELECT *, 'customer' AS entity, 'mig-0302-7f3a' AS global_migration_id FROM legacy_customer
"""
