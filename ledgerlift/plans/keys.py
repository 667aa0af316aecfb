"""Jobs that nest children, join products and split rows by key membership."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlift.operators import keys as K
from ledgerlift.operators import nest as N
from ledgerlift.operators.chain import ChainStep, join_chain as chain
from ledgerlift.session import run_folder
from ledgerlift.sinks.files import write_and_read
from ledgerlift.sources.tables import read_table

BLOCKADE_FIELDS = ("blockade_id", "start", "end", "block_amount")
MAPPING_AS_OF = dt.date(2026, 3, 2)


def nest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Blockades of each parameter row as a JSON array in a fixed order."""
    return N.nest_records(read_table(spark, folder, "blockade_ca"), "parameter_values_id", BLOCKADE_FIELDS, "blockade")


def nest_sorted_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Blockade start dates of each parameter row, in date order."""
    return N.nest_sorted_dates(read_table(spark, folder, "blockade_ca"), "parameter_values_id", "start", "dates")


def nest_map(spark: SparkSession, folder: str) -> DataFrame:
    """Blocked amount per start date of each parameter row, as a text map."""
    df = read_table(spark, folder, "blockade_ca")
    return N.nest_map(df, "parameter_values_id", F.date_format("start", "yyyy-MM-dd"), "block_amount", "tracker")


def attach_children(spark: SparkSession, folder: str) -> DataFrame:
    """Each current-account parameter row with its sorted blockades."""
    params = read_table(spark, folder, "parameter_values_ca").select("id", "account_id")
    blockades = read_table(spark, folder, "blockade_ca")
    out = N.attach_nested(params, "id", blockades, "parameter_values_id", BLOCKADE_FIELDS, "blockades")
    return out.withColumn("n_blockades", F.size("blockades").cast("int"))


def join_product_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current accounts, selected by pairing accounts with their parameter rows."""
    a = read_table(spark, folder, "legacy_account")
    p = read_table(spark, folder, "parameter_values_ca")
    return K.join_product_rows(a.select("id", "alias", "legacy_product_code"), p.select(F.col("id").alias("pid"), "account_id")).select(
        F.col("id").alias("account_id"), F.col("pid").alias("parameter_values_id"), "alias", "legacy_product_code"
    )


def _split_and_store(spark: SparkSession, flagged: DataFrame, job: str, matched_table: str, orphan_table: str) -> DataFrame:
    """Write matched rows and orphans as two tables in one pass; read both back.

    The tables are the ``table=<name>`` folders under the job's folder.
    """
    base = run_folder(spark, job)
    named = flagged.withColumn("table", F.when(F.col("matched"), F.lit(matched_table)).otherwise(F.lit(orphan_table)))
    return write_and_read(named, base, partition_by=("table",))


def split_orphans_by_array(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with a known customer among their stakeholders, and orphans."""
    accounts = read_table(spark, folder, "legacy_account").select("id", "alias", "stakeholder_ids")
    customers = read_table(spark, folder, "legacy_customer")
    flagged = K.flag_by_any_element(accounts, "stakeholder_ids", customers, "id")
    stored = _split_and_store(spark, flagged, "split_orphans_by_array", "aux_account", "orphan_account")
    return stored.select("id", "alias", F.col("matched").cast("boolean"))


def split_orphans_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Posting batches whose target account is in the core, and orphans."""
    batches = read_table(spark, folder, "posting_instruction_batch").select("id", "target_account_id")
    flagged = K.flag_by_key(batches, "target_account_id", read_table(spark, folder, "core_account"), "alias")
    stored = _split_and_store(spark, flagged, "split_orphans_by_key", "aux_posting_instruction_batch", "orphan_posting")
    return stored.select("id", "target_account_id", F.col("matched").cast("boolean"))


def select_eligible(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with at least one stakeholder the core has loaded."""
    return K.select_by_any_element(
        read_table(spark, folder, "legacy_account"), "stakeholder_ids", read_table(spark, folder, "core_customer"), "external_customer_id"
    )


def except_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loan keys that are not core account aliases."""
    return K.except_keys(read_table(spark, folder, "flat_loan"), "account_id", read_table(spark, folder, "core_account"), "alias")


def map_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts mapped to a target product; unmapped accounts stored apart."""
    accounts = read_table(spark, folder, "legacy_account").select("id", "legacy_product_code")
    mapped = K.map_product_codes(accounts, read_table(spark, folder, "product_code_map"), MAPPING_AS_OF)
    base = run_folder(spark, "map_product_codes")
    named = mapped.withColumn("table", F.when(F.col("mapped"), F.lit("account_product")).otherwise(F.lit("unmapped_account")))
    stored = write_and_read(named, base, partition_by=("table",))
    return stored.select("id", "legacy_product_code", "product", "mapped_version", "mapped")


def join_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy accounts joined to the core's accounts and the product lookup."""
    return chain(
        read_table(spark, folder, "legacy_account"),
        [
            ChainStep(read_table(spark, folder, "core_account"), "id", "alias", "left", renames=(("id", "core_id"),)),
            ChainStep(read_table(spark, folder, "product_code_map"), "legacy_product_code", "legacy_product_code", "left"),
        ],
    )


BLOCKADES_AS_JSON_SQL = """
SELECT parameter_values_id,
  CAST(to_json(list(struct_pack(blockade_id, "start", "end", block_amount)
       ORDER BY blockade_id NULLS FIRST, "start" NULLS FIRST, "end" NULLS FIRST, block_amount NULLS FIRST)) AS VARCHAR) AS blockade,
  CAST(count(*) AS INT) AS n
FROM blockade_ca GROUP BY parameter_values_id
"""

BLOCKADE_START_DATES_SQL = """
SELECT parameter_values_id, CAST(to_json(list(strftime("start", '%Y-%m-%d') ORDER BY "start")) AS VARCHAR) AS dates
FROM blockade_ca WHERE "start" IS NOT NULL GROUP BY parameter_values_id
"""

BLOCKED_AMOUNT_BY_DATE_SQL = """
WITH k AS (
  SELECT parameter_values_id AS p, "start" AS s, sum(CAST(block_amount AS DECIMAL(28,4))) AS v
  FROM blockade_ca GROUP BY 1, 2)
SELECT p AS parameter_values_id,
  map_from_entries(coalesce(
    list(struct_pack(k := strftime(s, '%Y-%m-%d'), v := CAST(coalesce(v, CAST(0 AS DECIMAL(38,4))) AS VARCHAR)) ORDER BY s)
      FILTER (WHERE s IS NOT NULL), [])) AS tracker
FROM k GROUP BY p
"""

PARAMETER_ROWS_WITH_BLOCKADES_SQL = """
WITH n AS (
  SELECT parameter_values_id,
         list(struct_pack(blockade_id, "start", "end", block_amount)
              ORDER BY blockade_id NULLS FIRST, "start" NULLS FIRST, "end" NULLS FIRST, block_amount NULLS FIRST) AS b
  FROM blockade_ca GROUP BY parameter_values_id)
SELECT p.id, p.account_id, coalesce(n.b, []) AS blockades, CAST(len(coalesce(n.b, [])) AS INT) AS n_blockades
FROM parameter_values_ca p LEFT JOIN n ON p.id = n.parameter_values_id
"""

CURRENT_ACCOUNT_PAIRS_SQL = """
SELECT a.id AS account_id, p.id AS parameter_values_id, a.alias, a.legacy_product_code
FROM legacy_account a JOIN parameter_values_ca p ON a.id = p.account_id
"""

ACCOUNTS_WITH_KNOWN_STAKEHOLDER_SQL = """
SELECT a.id, a.alias,
  EXISTS (SELECT 1 FROM legacy_customer c WHERE c.id IS NOT NULL AND list_contains(a.stakeholder_ids, c.id)) AS matched
FROM legacy_account a
"""

BATCHES_WITH_LOADED_ACCOUNT_SQL = """
SELECT b.id, b.target_account_id,
  EXISTS (SELECT 1 FROM core_account c WHERE c.alias = b.target_account_id) AS matched
FROM posting_instruction_batch b
"""

ACCOUNTS_WITH_LOADED_STAKEHOLDER_SQL = """
SELECT a.* FROM legacy_account a
WHERE EXISTS (SELECT 1 FROM core_customer c WHERE list_contains(a.stakeholder_ids, c.external_customer_id))
"""

LOAN_KEYS_NOT_IN_CORE_SQL = """
SELECT account_id FROM flat_loan EXCEPT SELECT alias FROM core_account
"""

ACCOUNT_PRODUCT_MAPPING_SQL = """
WITH w AS (
  SELECT legacy_product_code AS code, max(struct_pack(valid_from, product, smart_contract_version_id)) AS v
  FROM product_code_map WHERE valid_from <= DATE '2026-03-02' GROUP BY legacy_product_code)
SELECT a.id, a.legacy_product_code, w.v.product AS product, w.v.smart_contract_version_id AS mapped_version,
       w.code IS NOT NULL AS mapped
FROM legacy_account a LEFT JOIN w ON a.legacy_product_code = w.code
"""

ACCOUNT_CORE_PRODUCT_CHAIN_SQL = """
SELECT a.id, a.legacy_product_code, a.source_create_timestamp, a.source_close_timestamp, a.creation_timestamp,
  c.id AS core_id, c.alias, c.stakeholder_ids, c.permitted_denominations, c.status, c.source_open_timestamp,
  c.global_reconciliator_id, m.product, m.smart_contract_version_id, m.valid_from
FROM legacy_account a
LEFT JOIN core_account c ON a.id = c.alias
LEFT JOIN product_code_map m ON a.legacy_product_code = m.legacy_product_code
"""
