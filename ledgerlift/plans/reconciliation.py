"""Reconciliation jobs between the legacy extracts and the core's exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlift.operators import reconcile as R
from ledgerlift.session import run_folder
from ledgerlift.sinks.files import write_and_read
from ledgerlift.sources.tables import read_table

CUSTOMER_REPORT_ID = "customer-0302"
ACCOUNT_REPORT_ID = "account-0302"
POSTING_REPORT_ID = "posting-0302"

# Customer comparison: legacy id against the core's external id; the legacy
# 'Active' status is the core's CUSTOMER_STATUS_ACTIVE.
CUSTOMER_SOURCE = R.CompareSpec(
    key="id",
    columns=("first_name", "email_address", "status"),
    recode={"status": ("Active", "CUSTOMER_STATUS_ACTIVE")},
)
CUSTOMER_TARGET = R.CompareSpec(key="external_customer_id", columns=("first_name", "email_address", "status"))

ACCOUNT_COLUMNS = ("stakeholder_ids", "permitted_denominations", "source_open_timestamp")
ACCOUNT_SOURCE = R.CompareSpec(key="id", columns=ACCOUNT_COLUMNS)
ACCOUNT_TARGET = R.CompareSpec(key="alias", columns=ACCOUNT_COLUMNS)


def customer_field_report(legacy_customer: DataFrame, core_customer: DataFrame) -> DataFrame:
    """Score each customer present on both sides by its equal fields."""
    return R.recon_entity(legacy_customer, core_customer, CUSTOMER_SOURCE, CUSTOMER_TARGET, CUSTOMER_REPORT_ID)


def account_field_report(legacy_account: DataFrame, core_account: DataFrame) -> DataFrame:
    """Score each account on stakeholders, currencies and open time.

    The legacy currency is a scalar; it is compared as a one-element list.
    """
    as_list = F.when(F.col("permitted_denominations").isNotNull(), F.array(F.col("permitted_denominations")))
    return R.recon_entity(
        legacy_account,
        core_account,
        ACCOUNT_SOURCE,
        ACCOUNT_TARGET,
        ACCOUNT_REPORT_ID,
        source_shape={"permitted_denominations": as_list},
    )


LOAN_REPORT_ID = "loan-0302"
LOAN_COLUMNS = ("stakeholder_ids", "permitted_denominations")
LOAN_SOURCE = R.CompareSpec(key="account_id", columns=LOAN_COLUMNS, renames=(("denomination", "permitted_denominations"),))
LOAN_TARGET = R.CompareSpec(key="alias", columns=LOAN_COLUMNS)


def loan_field_report(flat_loan: DataFrame, core_account: DataFrame) -> DataFrame:
    """Score each loan contract against the core account holding it.

    The loan currency is a scalar; it is compared as a one-element list.
    """
    as_list = F.when(F.col("permitted_denominations").isNotNull(), F.array(F.col("permitted_denominations")))
    return R.recon_entity(
        flat_loan, core_account, LOAN_SOURCE, LOAN_TARGET, LOAN_REPORT_ID, source_shape={"permitted_denominations": as_list}
    )


DEPOSIT_REPORT_ID = "deposit-0302"
DEPOSIT_SOURCE = R.CompareSpec(key="id", columns=LOAN_COLUMNS, renames=(("current_notional_ccy_id", "permitted_denominations"),))
DEPOSIT_TARGET = R.CompareSpec(key="id", columns=LOAN_COLUMNS)


def expected_core_deposits(deposit: DataFrame) -> DataFrame:
    """The deposits as the core holds them: open ones, with a list of stakeholders and a clean currency code.

    The core exports no deposits, so they are derived from the rules by which it loads them.
    """
    currency = F.translate(F.trim("current_notional_ccy_id"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    held = deposit.filter(F.col("id").isNotNull() & ~F.col("status").eqNullSafe("CLOSED"))
    return held.select(
        "id",
        F.coalesce("stakeholder_ids", F.array().cast("array<string>")).alias("stakeholder_ids"),
        F.array(F.coalesce(currency, F.lit(""))).alias("permitted_denominations"),
    )


def recon_deposit_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Deposit field report (stakeholders and currency), written to a parquet folder."""
    deposit = read_table(spark, folder, "deposit")
    as_list = F.when(F.col("permitted_denominations").isNotNull(), F.array(F.col("permitted_denominations")))
    report = R.recon_entity(
        deposit, expected_core_deposits(deposit), DEPOSIT_SOURCE, DEPOSIT_TARGET, DEPOSIT_REPORT_ID, source_shape={"permitted_denominations": as_list}
    )
    return _stored_report(spark, report, "recon_deposit_fields")


def _stored_report(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    return write_and_read(report, f"{run_folder(spark, name)}/report")


def recon_customer_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Customer field report, written to a parquet folder and read back."""
    report = customer_field_report(read_table(spark, folder, "legacy_customer"), read_table(spark, folder, "core_customer"))
    return _stored_report(spark, report, "recon_customer_fields")


def recon_account_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Account field report, written to a parquet folder and read back."""
    report = account_field_report(read_table(spark, folder, "legacy_account"), read_table(spark, folder, "core_account"))
    return _stored_report(spark, report, "recon_account_fields")


def recon_loan_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Loan field report (stakeholders and currency), written to a parquet folder."""
    report = loan_field_report(read_table(spark, folder, "flat_loan"), read_table(spark, folder, "core_account"))
    return _stored_report(spark, report, "recon_loan_fields")


PAIRS = (("customer", "legacy_customer", "core_customer"), ("account", "legacy_account", "core_account"))


def recon_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and extra columns per legacy/core table pair."""
    frames = [
        R.recon_schema(spark, entity, read_table(spark, folder, s), read_table(spark, folder, t))
        for entity, s, t in PAIRS
    ]
    return frames[0].unionByName(frames[1])


def recon_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each legacy table against its core counterpart."""
    frames = [
        R.recon_row_counts(entity, read_table(spark, folder, s), read_table(spark, folder, t))
        for entity, s, t in PAIRS
    ]
    return frames[0].unionByName(frames[1])


def recon_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy customers whose id the core does not know."""
    return R.recon_discrepancies(
        read_table(spark, folder, "legacy_customer"), read_table(spark, folder, "core_customer"), "id", "external_customer_id"
    )


CUSTOMER_FIELD_REPORT_SQL = """
WITH s0 AS (
  SELECT DISTINCT id, first_name, email_address,
         CASE WHEN status = 'Active' THEN 'CUSTOMER_STATUS_ACTIVE' ELSE status END AS status
  FROM legacy_customer),
s AS (SELECT id AS k, coalesce(first_name, '') AS a, coalesce(email_address, '') AS b, coalesce(status, '') AS c FROM s0),
t0 AS (SELECT DISTINCT external_customer_id, first_name, email_address, status FROM core_customer),
t AS (SELECT external_customer_id AS k, coalesce(first_name, '') AS a, coalesce(email_address, '') AS b,
             coalesce(status, '') AS c FROM t0)
SELECT s.k AS key,
  'first_name:' || s.a || '|email_address:' || s.b || '|status:' || s.c AS OriginField,
  'first_name:' || t.a || '|email_address:' || t.b || '|status:' || t.c AS targetField,
  round(100.0 * (CAST(s.a = t.a AS INT) + CAST(s.b = t.b AS INT) + CAST(s.c = t.c AS INT)) / 3.0, 2) AS result,
  (CASE WHEN s.a = t.a THEN 'first_name:  ' ELSE 'first_name: first_name: Origen -> ' || s.a || ', Destino -> ' || t.a END)
  || '|' || (CASE WHEN s.b = t.b THEN 'email_address:  '
                  ELSE 'email_address: email_address: Origen -> ' || s.b || ', Destino -> ' || t.b END)
  || '|' || (CASE WHEN s.c = t.c THEN 'status:  ' ELSE 'status: status: Origen -> ' || s.c || ', Destino -> ' || t.c END)
  AS detailError,
  'customer-0302' AS r_report_id
FROM s JOIN t ON s.k = t.k
"""

ACCOUNT_FIELD_REPORT_SQL = """
WITH s0 AS (
  SELECT DISTINCT id, stakeholder_ids,
         CASE WHEN permitted_denominations IS NULL THEN NULL ELSE [permitted_denominations] END AS permitted_denominations,
         source_open_timestamp
  FROM legacy_account),
s AS (SELECT id AS k,
        coalesce('[' || array_to_string(stakeholder_ids, ', ') || ']', '') AS a,
        coalesce('[' || array_to_string(permitted_denominations, ', ') || ']', '') AS b,
        coalesce(strftime(timezone('UTC', source_open_timestamp), '%Y-%m-%d %H:%M:%S'), '') AS c
      FROM s0),
t0 AS (SELECT DISTINCT alias, stakeholder_ids, permitted_denominations, source_open_timestamp FROM core_account),
t AS (SELECT alias AS k,
        coalesce('[' || array_to_string(stakeholder_ids, ', ') || ']', '') AS a,
        coalesce('[' || array_to_string(permitted_denominations, ', ') || ']', '') AS b,
        coalesce(strftime(timezone('UTC', source_open_timestamp), '%Y-%m-%d %H:%M:%S'), '') AS c
      FROM t0)
SELECT s.k AS key,
  'stakeholder_ids:' || s.a || '|permitted_denominations:' || s.b || '|source_open_timestamp:' || s.c AS OriginField,
  'stakeholder_ids:' || t.a || '|permitted_denominations:' || t.b || '|source_open_timestamp:' || t.c AS targetField,
  round(100.0 * (CAST(s.a = t.a AS INT) + CAST(s.b = t.b AS INT) + CAST(s.c = t.c AS INT)) / 3.0, 2) AS result,
  (CASE WHEN s.a = t.a THEN 'stakeholder_ids:  '
        ELSE 'stakeholder_ids: stakeholder_ids: Origen -> ' || s.a || ', Destino -> ' || t.a END)
  || '|' || (CASE WHEN s.b = t.b THEN 'permitted_denominations:  '
        ELSE 'permitted_denominations: permitted_denominations: Origen -> ' || s.b || ', Destino -> ' || t.b END)
  || '|' || (CASE WHEN s.c = t.c THEN 'source_open_timestamp:  '
        ELSE 'source_open_timestamp: source_open_timestamp: Origen -> ' || s.c || ', Destino -> ' || t.c END)
  AS detailError,
  'account-0302' AS r_report_id
FROM s JOIN t ON s.k = t.k
"""


ROW_COUNT_COMPARISON_SQL = """
SELECT 'customer' AS entity, (SELECT count(*) FROM legacy_customer) AS source_count,
       (SELECT count(*) FROM core_customer) AS target_count,
       (SELECT count(*) FROM legacy_customer) - (SELECT count(*) FROM core_customer) AS difference,
       (SELECT count(*) FROM legacy_customer) = (SELECT count(*) FROM core_customer) AS match
UNION ALL
SELECT 'account', (SELECT count(*) FROM legacy_account), (SELECT count(*) FROM core_account),
       (SELECT count(*) FROM legacy_account) - (SELECT count(*) FROM core_account),
       (SELECT count(*) FROM legacy_account) = (SELECT count(*) FROM core_account)
"""

CUSTOMERS_MISSING_FROM_CORE_SQL = """
SELECT * FROM legacy_customer l
WHERE l.id IS NULL OR NOT EXISTS (SELECT 1 FROM core_customer c WHERE c.external_customer_id = l.id)
"""

LOAN_FIELD_REPORT_SQL = """
WITH s0 AS (
  SELECT DISTINCT account_id, stakeholder_ids,
         CASE WHEN denomination IS NULL THEN NULL ELSE [denomination] END AS permitted_denominations
  FROM flat_loan),
s AS (SELECT account_id AS k,
        coalesce('[' || array_to_string(stakeholder_ids, ', ') || ']', '') AS a,
        coalesce('[' || array_to_string(permitted_denominations, ', ') || ']', '') AS b
      FROM s0),
t0 AS (SELECT DISTINCT alias, stakeholder_ids, permitted_denominations FROM core_account),
t AS (SELECT alias AS k,
        coalesce('[' || array_to_string(stakeholder_ids, ', ') || ']', '') AS a,
        coalesce('[' || array_to_string(permitted_denominations, ', ') || ']', '') AS b
      FROM t0)
SELECT s.k AS key,
  'stakeholder_ids:' || s.a || '|permitted_denominations:' || s.b AS OriginField,
  'stakeholder_ids:' || t.a || '|permitted_denominations:' || t.b AS targetField,
  round(100.0 * (CAST(s.a = t.a AS INT) + CAST(s.b = t.b AS INT)) / 2.0, 2) AS result,
  (CASE WHEN s.a = t.a THEN 'stakeholder_ids:  '
        ELSE 'stakeholder_ids: stakeholder_ids: Origen -> ' || s.a || ', Destino -> ' || t.a END)
  || '|' || (CASE WHEN s.b = t.b THEN 'permitted_denominations:  '
        ELSE 'permitted_denominations: permitted_denominations: Origen -> ' || s.b || ', Destino -> ' || t.b END)
  AS detailError,
  'loan-0302' AS r_report_id
FROM s JOIN t ON s.k = t.k
"""
