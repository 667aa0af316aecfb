"""Account and posting staging, and their promotion to the migration layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlift.operators import accounts as ACC
from ledgerlift.operators import postings as PST
from ledgerlift.operators import quality as Q
from ledgerlift.operators.conform import dedupe_rows
from ledgerlift.plans.quality import RUN_ID, promote
from ledgerlift.sinks.layers import Layers
from ledgerlift.sources.tables import read_table

STAGED_ACCOUNT_COLUMNS = [
    "id", "smart_contract_version_id", "stakeholder_ids", "alias", "status",
    "source_create_timestamp", "source_open_timestamp", "permitted_denominations",
]


def staged_current_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Current-account documents from accounts, parameter rows and blockades."""
    return ACC.stage_accounts(
        read_table(spark, folder, "legacy_account"),
        read_table(spark, folder, "parameter_values_ca"),
        {"blockade": read_table(spark, folder, "blockade_ca")},
        ACC.CURRENT_ACCOUNT,
    )


def encode_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Each current-account parameter row as one typed JSON document."""
    params = read_table(spark, folder, "parameter_values_ca")
    return params.select("id", "account_id", ACC.encode_parameters(params, ACC.CURRENT_ACCOUNT).alias("parameter_values"))


def store_staged_accounts(layers: Layers, staged: DataFrame, product: str) -> DataFrame:
    """Replace this product's rows of the staging account table; read them back.

    The table is partitioned by product, so rerunning one never touches the others.
    """
    return layers.replace_part(staged, "staging", "account", {"product": product}).drop("product")


def stage_account_ca(spark: SparkSession, folder: str) -> DataFrame:
    """Staged current accounts, stored by product, with decimal overflows reported."""
    layers = Layers.fresh(spark, "stage_account_ca")
    params = read_table(spark, folder, "parameter_values_ca")
    layers.replace(ACC.decimal_overflows(params, ACC.CURRENT_ACCOUNT), "control", "decimal_overflow_ca")
    return store_staged_accounts(layers, staged_current_accounts(spark, folder), "CA")


def account_candidates(staged: DataFrame) -> DataFrame:
    return dedupe_rows(staged).filter(F.col("id").isNotNull())


def promoted_accounts(staged: DataFrame, run_id: str = RUN_ID) -> DataFrame:
    """The migration account rows of staged accounts (lazy)."""
    evaluated = Q.evaluate(account_candidates(staged), Q.ACCOUNT_RULES)
    return Q.gate(evaluated).select(*account_columns(run_id))


def account_columns(run_id: str) -> list:
    return [*STAGED_ACCOUNT_COLUMNS, F.lit(run_id).alias("global_migration_id"), "parameter_values"]


def promote_account(spark: SparkSession, folder: str) -> DataFrame:
    """Staged current accounts promoted to the migration account table."""
    layers = Layers.fresh(spark, "promote_account")
    evaluated = Q.evaluate(account_candidates(staged_current_accounts(spark, folder)), Q.ACCOUNT_RULES)
    return promote(layers, evaluated, "aux_account", account_columns(RUN_ID), F.col("alias"), "account", RUN_ID)


def staged_current_postings(spark: SparkSession, folder: str, run_id: str = RUN_ID) -> DataFrame:
    """Every batch/balance pair with legs, or a reject reason."""
    return PST.stage_postings(
        read_table(spark, folder, "posting_instruction_batch"), read_table(spark, folder, "balances_ca"), PST.CA_LEGS, run_id
    )


POSTING_COLUMNS = ["client_id", "client_batch_id", "client_transaction_id", "target_account_id", "legs", "batch_details"]


def stage_posting_ca(spark: SparkSession, folder: str) -> DataFrame:
    """Current-account opening balances as legs; rejects stored with a reason.

    Accepted and rejected rows are written in one pass, partitioned by
    disposition, then the accepted rows are appended to staging.
    """
    layers = Layers.fresh(spark, "stage_posting_ca")
    staged = staged_current_postings(spark, folder).withColumn(
        "disposition", F.when(F.col("reject_reason").isNull(), F.lit("staged")).otherwise(F.lit("rejected"))
    )
    stored = layers.replace(staged, "staging", "posting_ca_outcome", partition_by=("disposition",))
    accepted = stored.filter(F.col("disposition") == "staged").select(*POSTING_COLUMNS)
    return accepted


def posting_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged batch's legs wrapped in its instruction document."""
    staged = staged_current_postings(spark, folder).filter(F.col("legs").isNotNull())
    return staged.select(
        "client_transaction_id",
        "target_account_id",
        PST.instruction_document(F.col("legs"), F.col("client_transaction_id"), F.col("target_account_id")).alias("posting_instruction"),
        "batch_details",
    )


def balances_to_legs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per leg of each complete current-account balance row."""
    return PST.explode_legs(read_table(spark, folder, "balances_ca"), PST.CA_LEGS)


def promote_postings(layers: Layers, staged: DataFrame, run_id: str = RUN_ID) -> DataFrame:
    """Replace the migration batch table with the staged postings that are complete."""
    evaluated = Q.evaluate(dedupe_rows(staged), Q.POSTING_RULES)
    columns = [
        "client_id", "client_batch_id", "target_account_id", "batch_details",
        PST.instruction_document(F.col("legs"), F.col("client_transaction_id"), F.col("target_account_id")).alias("posting_instruction"),
    ]
    return promote(layers, evaluated, "aux_posting_instruction_batch", columns, F.col("client_transaction_id"), "posting", run_id)


def promote_posting(spark: SparkSession, folder: str) -> DataFrame:
    """Staged postings promoted with their instruction documents."""
    staged = staged_current_postings(spark, folder).filter(F.col("legs").isNotNull()).select(*POSTING_COLUMNS)
    return promote_postings(Layers.fresh(spark, "promote_posting"), staged)


_CA_PARAMETER_DOC = """json_object(
    'accrual_precision', json_object('decimal_value', CAST(p.accrual_precision AS VARCHAR)),
    'application_precision', json_object('decimal_value', CAST(p.application_precision AS VARCHAR)),
    'apply_interest_and_skip_end_of_day', json_object('enumeration_value', p.apply_interest_and_skip_end_of_day),
    'denomination', json_object('string_value', p.denomination),
    'deposit_non_term_interest_code', json_object('string_value', p.deposit_non_term_interest_code),
    'interest_application_day', json_object('decimal_value', CAST(p.interest_application_day AS VARCHAR)),
    'interest_application_frequency', json_object('enumeration_value', p.interest_application_frequency),
    'interest_resolve_type', json_object('string_value', p.interest_resolve_type),
    'margin_interest_rate', json_object('decimal_value', CAST(TRY_CAST(p.margin_interest_rate AS DECIMAL(12,4)) AS VARCHAR)),
    'minimum_balance', json_object('decimal_value', CAST(TRY_CAST(p.minimum_balance AS DECIMAL(12,4)) AS VARCHAR)),
    'minimum_balance_requirement',
      json_object('decimal_value', CAST(TRY_CAST(p.minimum_balance_requirement AS DECIMAL(12,4)) AS VARCHAR)),
    'overdraft_account_id', json_object('string_value', p.overdraft_account_id),
    'overdraft_original_limit',
      json_object('decimal_value', CAST(TRY_CAST(p.overdraft_original_limit AS DECIMAL(12,4)) AS VARCHAR)),
    'overdraft_limit_block', json_object('enumeration_value', p.overdraft_limit_block),
    'account_status_requested_by', json_object('enumeration_value', p.account_status_requested_by)
    {extra})"""

CA_PARAMETER_DOCUMENTS_SQL = f"""
SELECT p.id, p.account_id, CAST({_CA_PARAMETER_DOC.format(extra='')} AS VARCHAR) AS parameter_values FROM parameter_values_ca p
"""

_UTC = "strftime(timezone('UTC', a.{c}), '%Y-%m-%d %H:%M:%S')"

STAGED_CURRENT_ACCOUNTS = f"""
  WITH n AS (
    SELECT parameter_values_id,
           to_json(list(struct_pack(blockade_id, "start", "end", block_amount)
                ORDER BY blockade_id NULLS FIRST, "start" NULLS FIRST, "end" NULLS FIRST, block_amount NULLS FIRST)) AS b
    FROM blockade_ca GROUP BY parameter_values_id),
  d AS (
    SELECT p.account_id,
      CAST({_CA_PARAMETER_DOC.format(extra=", 'blockade', json_object('string_value', coalesce(CAST(n.b AS VARCHAR), '[]'))")}
        AS VARCHAR) AS parameter_values
    FROM parameter_values_ca p LEFT JOIN n ON p.id = n.parameter_values_id)
  SELECT a.id, a.smart_contract_version_id, a.legacy_product_code, a.stakeholder_ids, a.alias, a.status,
    a.permitted_denominations, {_UTC.format(c='source_create_timestamp')} AS source_create_timestamp,
    {_UTC.format(c='source_open_timestamp')} AS source_open_timestamp,
    {_UTC.format(c='source_close_timestamp')} AS source_close_timestamp, d.parameter_values
  FROM legacy_account a JOIN d ON a.id = d.account_id"""

STAGED_CURRENT_ACCOUNTS_SQL = STAGED_CURRENT_ACCOUNTS

PROMOTED_CURRENT_ACCOUNTS_SQL = f"""
SELECT id, smart_contract_version_id, stakeholder_ids, alias, status, source_create_timestamp,
  source_open_timestamp, permitted_denominations, 'mig-0302-7f3a' AS global_migration_id, parameter_values
FROM (SELECT DISTINCT * FROM ({STAGED_CURRENT_ACCOUNTS}) WHERE id IS NOT NULL)
"""

_LEG = ("struct_pack(credit := {credit}, amount := {amount}, denomination := {denom}, account_id := {account}, "
        "account_address := '{address}', asset := 'COMMERCIAL_BANK_MONEY', phase := 'POSTING_PHASE_COMMITTED')")


def _ca_legs(target: str, denom: str, internal: str) -> str:
    items = [
        f"CASE WHEN d <> 0 THEN {_LEG.format(credit='d > 0', amount='d', denom=denom, account=target, address='DEFAULT')} END",
        f"CASE WHEN d <> 0 THEN {_LEG.format(credit='NOT (d > 0)', amount='d', denom=denom, account=internal, address='DEFAULT')} END",
        f"CASE WHEN v1 <> 0 THEN {_LEG.format(credit='v1 > 0', amount='v1', denom=denom, account=target, address='ACCRUED_INTEREST_PAYABLE')} END",
        f"CASE WHEN v2 <> 0 THEN {_LEG.format(credit='v2 > 0', amount='v2', denom=denom, account=target, address='INACTIVE_DAY_COUNT')} END",
        f"CASE WHEN v3 <> 0 THEN {_LEG.format(credit='v3 > 0', amount='v3', denom=denom, account=target, address='UTILISED_OVERDRAFT')} END",
        f"CASE WHEN t <> 0 THEN {_LEG.format(credit='t < 0', amount='t', denom=denom, account=target, address='INTERNAL_CONTRA')} END",
    ]
    return f"list_filter([{', '.join(items)}], lambda x: x IS NOT NULL)"


_BALANCES = """
    SELECT b.*, CAST(default_balance AS DECIMAL(28,4)) AS d, CAST(accrued_interest_payable AS DECIMAL(28,4)) AS v1,
      CAST(inactive_day_count AS DECIMAL(28,4)) AS v2, CAST(utlised_overdraft AS DECIMAL(28,4)) AS v3,
      CAST(accrued_interest_payable AS DECIMAL(28,4)) + CAST(inactive_day_count AS DECIMAL(28,4))
        + CAST(utlised_overdraft AS DECIMAL(28,4)) AS t
    FROM balances_ca b
    WHERE default_balance IS NOT NULL AND accrued_interest_payable IS NOT NULL AND inactive_day_count IS NOT NULL
      AND utlised_overdraft IS NOT NULL"""

STAGED_CURRENT_POSTINGS = f"""
  WITH p AS (SELECT * FROM posting_instruction_batch WHERE client_transaction_id IS NOT NULL AND target_account_id IS NOT NULL),
  b AS ({_BALANCES})
  SELECT p.client_id, p.client_batch_id, p.client_transaction_id, p.target_account_id,
    {_ca_legs('p.target_account_id', 'p.denomination', "'branch_internal_account'")} AS legs,
    CAST(json_object('global_migration_id', 'mig-0302-7f3a', 'account_id', p.target_account_id, 'context', 'migration')
      AS VARCHAR) AS batch_details
  FROM p JOIN b ON p.id = b.posting_instruction_batch_id"""

STAGED_CURRENT_POSTINGS_SQL = STAGED_CURRENT_POSTINGS

BALANCE_LEGS_SQL = f"""
WITH b AS ({_BALANCES}),
l AS (SELECT posting_instruction_batch_id, {_ca_legs("'target'", 'NULL', "'branch_internal_account'")} AS legs FROM b),
e AS (SELECT posting_instruction_batch_id, unnest(generate_series(0, len(legs) - 1)) AS i, legs FROM l WHERE len(legs) > 0)
SELECT posting_instruction_batch_id, CAST(i AS INT) AS leg_no, legs[i + 1].account_id AS account,
  legs[i + 1].account_address AS account_address, legs[i + 1].credit AS credit,
  CAST(legs[i + 1].amount AS DECIMAL(28,4)) AS amount
FROM e
"""

_INSTRUCTION = """json_object(
    'client_transaction_id', client_transaction_id,
    'custom_instruction', json_object('postings', to_json(list_transform(legs, lambda l: struct_pack(
        credit := l.credit, amount := CAST(CAST(l.amount AS DECIMAL(38,4)) AS VARCHAR), denomination := l.denomination,
        account_id := l.account_id, account_address := l.account_address, asset := l.asset, phase := l.phase)))),
    'instruction_details', json_object('originating_account_id', target_account_id),
    'override', json_object('restrictions', json_object('all', true, 'restriction_set_ids', json('[]'))))"""

POSTING_INSTRUCTIONS_SQL = f"""
SELECT client_transaction_id, target_account_id, CAST({_INSTRUCTION} AS VARCHAR) AS posting_instruction, batch_details
FROM ({STAGED_CURRENT_POSTINGS})
"""

PROMOTED_POSTINGS_SQL = f"""
SELECT client_id, client_batch_id, target_account_id, batch_details, CAST({_INSTRUCTION} AS VARCHAR) AS posting_instruction
FROM (SELECT DISTINCT * FROM ({STAGED_CURRENT_POSTINGS}))
WHERE client_id IS NOT NULL AND target_account_id IS NOT NULL
"""


def stage_product_accounts(
    spark: SparkSession, accounts: DataFrame, params: DataFrame, children: dict[str, DataFrame], product: str,
    layers: Layers | None = None,
) -> DataFrame:
    """Stage one product's accounts from its parameter and child tables.

    ``product`` is CA, SA, OD or LOAN; children are keyed by the nested
    parameter name of that product (for example ``withdrawal_tracker``).
    """
    spec = ACC.PRODUCTS[product]
    layers = layers or Layers.fresh(spark, f"stage_account_{product.lower()}")
    layers.replace(ACC.decimal_overflows(params, spec), "control", f"decimal_overflow_{product.lower()}")
    rejects = ACC.without_children(accounts, params, children, spec)
    layers.replace(rejects, "control", f"account_rejects_{product.lower()}")
    return store_staged_accounts(layers, ACC.stage_accounts(accounts, params, children, spec), product)


def stage_product_postings(
    spark: SparkSession, batches: DataFrame, balances: DataFrame, product: str, run_id: str = RUN_ID,
    layers: Layers | None = None,
) -> DataFrame:
    """Stage one product's opening balances as legs; rejects stored with a reason."""
    layers = layers or Layers.fresh(spark, f"stage_posting_{product.lower()}")
    staged = PST.stage_postings(batches, balances, PST.LEG_SPECS[product], run_id).withColumn(
        "disposition", F.when(F.col("reject_reason").isNull(), F.lit("staged")).otherwise(F.lit("rejected"))
    )
    stored = layers.replace(staged, "staging", f"posting_{product.lower()}_outcome", partition_by=("disposition",))
    return stored.filter(F.col("disposition") == "staged").select(*POSTING_COLUMNS)


def union_products(staged: dict[str, DataFrame]) -> DataFrame:
    """All products' staged accounts as the one staging table promotion reads."""
    frames = [df.withColumn("product", F.lit(p)) for p, df in staged.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def posting_leg_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Double-entry check of staged current-account instructions, per asset."""
    staged = staged_current_postings(spark, folder).filter(F.col("legs").isNotNull())
    return PST.leg_balance(staged)


LEG_BALANCE_SQL = f"""
WITH s AS ({STAGED_CURRENT_POSTINGS}),
e AS (SELECT client_transaction_id, target_account_id, legs, unnest(list_distinct(list_transform(legs, lambda l: l.asset))) AS asset
      FROM s)
SELECT client_transaction_id, target_account_id, asset,
  CAST(coalesce(list_sum(list_transform(list_filter(legs, lambda l: l.asset = asset AND l.credit), lambda l: abs(l.amount))), 0)
       AS DECIMAL(38,4)) AS credit_total,
  CAST(coalesce(list_sum(list_transform(list_filter(legs, lambda l: l.asset = asset AND NOT l.credit), lambda l: abs(l.amount))), 0)
       AS DECIMAL(38,4)) AS debit_total,
  coalesce(list_sum(list_transform(list_filter(legs, lambda l: l.asset = asset AND l.credit), lambda l: abs(l.amount))), 0)
    = coalesce(list_sum(list_transform(list_filter(legs, lambda l: l.asset = asset AND NOT l.credit), lambda l: abs(l.amount))), 0)
    AS balanced
FROM e
"""
