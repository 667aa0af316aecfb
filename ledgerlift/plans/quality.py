"""Quality jobs: single rules, evaluation, gate, audit, metrics, promotion.

Promotion evaluates a ruleset once, stores the evaluated rows, and reads
them back for both the gate (what is promoted) and the audit (every row),
so the rules never run twice and a lost executor never changes a verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlift.operators import quality as Q
from ledgerlift.operators.conform import dedupe_rows
from ledgerlift.plans.conform import staged_customers
from ledgerlift.sinks.layers import Layers
from ledgerlift.sources.tables import read_table

RUN_ID = "mig-0302-7f3a"
LOAN_AS_OF = "2026-03-07 00:00:00"

# Customer evaluation rules: promotion rules plus e-mail and an optional tax number.
CUSTOMER_EVALUATION_RULES = Q.CUSTOMER_RULES + [Q.IsComplete("email_address"), Q.IsComplete("tax_number", optional=True)]
# Required account columns.
ACCOUNT_REQUIRED = ("id", "smart_contract_version_id", "status", "stakeholder_ids")
# Loan date columns that must hold real calendar days.
LOAN_DATE_TEXT_COLUMNS = ("fec_proposed_date", "first_unpaid_op_date", "block_date", "original_maturity_date")


def _outcome_flags(df: DataFrame, rules: list[Q.Rule], names: list[str]) -> DataFrame:
    prepared, outcomes = Q.rule_outcomes(df, rules)
    return prepared, [(o == F.lit(Q.PASSED)).alias(n) for o, n in zip(outcomes, names)]


def dq_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts flagged when any required column is NULL."""
    df = read_table(spark, folder, "legacy_account")
    prepared, flags = _outcome_flags(df, [Q.IsComplete(c) for c in ACCOUNT_REQUIRED], [f"_{c}" for c in ACCOUNT_REQUIRED])
    passed = F.lit(True)
    for f in flags:
        passed = passed & f
    return prepared.select("id", "alias", passed.alias("passed"))


def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Customers flagged when their id occurs more than once (or is NULL)."""
    df = read_table(spark, folder, "legacy_customer").select("id", "first_name")
    prepared, flags = _outcome_flags(df, [Q.IsUnique("id")], ["passed"])
    return prepared.select("id", "first_name", *flags)


def dq_length(spark: SparkSession, folder: str) -> DataFrame:
    """Customer id lengths in characters, checked against 36."""
    df = read_table(spark, folder, "legacy_customer").select("id")
    prepared, flags = _outcome_flags(df, [Q.ColumnLength("id", op="<=", limit=36)], ["passed"])
    return prepared.select("id", F.length(F.coalesce("id", F.lit(""))).cast("int").alias("id_length"), *flags)


def dq_temporal(spark: SparkSession, folder: str) -> DataFrame:
    """Loan dates that must lie before or after the as-of time."""
    df = read_table(spark, folder, "flat_loan")
    rules = [
        Q.ColumnValuesBefore("source_create_timestamp", as_of=LOAN_AS_OF),
        Q.ColumnValuesBefore("source_open_timestamp", as_of=LOAN_AS_OF),
        Q.ColumnValuesAfter("next_repayment_date", as_of=LOAN_AS_OF),
        Q.ColumnValuesAfter("real_maturity_date", as_of=LOAN_AS_OF),
    ]
    prepared, flags = _outcome_flags(df, rules, ["created_in_past", "opened_in_past", "repayment_in_future", "maturity_in_future"])
    return prepared.select("account_id", *flags)


def dq_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Loan currency codes that are letters only, as a whole-value match."""
    df = read_table(spark, folder, "flat_loan").select("account_id", "denomination")
    prepared, flags = _outcome_flags(df, [Q.ColumnMatches("denomination", pattern="[a-zA-Z]*")], ["passed"])
    return prepared.select("account_id", "denomination", *flags)


def dq_type(spark: SparkSession, folder: str) -> DataFrame:
    """Loan date text columns checked for real 'yyyy-MM-dd' days."""
    df = read_table(spark, folder, "flat_loan")
    prepared, flags = _outcome_flags(
        df, [Q.ColumnIsDate(c) for c in LOAN_DATE_TEXT_COLUMNS], [f"{c}_ok" for c in LOAN_DATE_TEXT_COLUMNS]
    )
    return prepared.select("account_id", *flags)


def evaluated_customers(legacy_customer: DataFrame) -> DataFrame:
    return Q.evaluate(legacy_customer, CUSTOMER_EVALUATION_RULES)


def dq_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row with its passed, failed and skipped rules and verdict."""
    return evaluated_customers(read_table(spark, folder, "legacy_customer"))


def dq_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows whose verdict is not Failed."""
    return Q.gate(evaluated_customers(read_table(spark, folder, "legacy_customer")))


def dq_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of every evaluated customer, appended to dq_fails."""
    layers = Layers.fresh(spark, "dq_audit")
    audit = Q.audit(evaluated_customers(read_table(spark, folder, "legacy_customer")), F.col("id"), RUN_ID, "customer")
    return layers.append(audit, "control", "dq_fails")


def evaluated_loans(flat_loan: DataFrame) -> DataFrame:
    """Deduplicated loans with an account id: the rows the loan rules judge."""
    return dedupe_rows(flat_loan).filter(F.col("account_id").isNotNull())


def dq_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Passed, failed and skipped counts per loan rule, stored for monitoring."""
    layers = Layers.fresh(spark, "dq_metrics")
    counts = Q.metrics(evaluated_loans(read_table(spark, folder, "flat_loan")), Q.loan_rules(LOAN_AS_OF))
    return layers.replace(counts.withColumn("rule_order", F.col("rule_order").cast("int")), "control", "dq_metrics")


def _dry_run(spark: SparkSession, rows: DataFrame, rules: list[Q.Rule], id_col: str, entity: str, job: str) -> DataFrame:
    layers = Layers.fresh(spark, job)
    audit = Q.audit(Q.evaluate(rows, rules), F.col(id_col), RUN_ID, entity)
    return layers.append(audit, "control", "dq_fails")


def dq_dry_run_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every staged customer row without promoting any."""
    rows = staged_customers(read_table(spark, folder, "legacy_customer"))
    return _dry_run(spark, rows, Q.CUSTOMER_DRY_RUN_RULES, "external_customer_id", "customer", "dq_dry_run_customer")


def dq_dry_run_account(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every raw account row; rules on absent columns are skipped."""
    rows = read_table(spark, folder, "legacy_account")
    return _dry_run(spark, rows, Q.ACCOUNT_DRY_RUN_RULES, "alias", "account", "dq_dry_run_account")


def dq_dry_run_posting(spark: SparkSession, folder: str) -> DataFrame:
    """Audit deduplicated transfers for completeness of the posting fields."""
    rows = dedupe_rows(read_table(spark, folder, "flat_posting"))
    return _dry_run(spark, rows, Q.POSTING_DRY_RUN_RULES, "client_transaction_id", "posting", "dq_dry_run_posting")


def dq_dry_run_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Audit deduplicated loans against the thirteen loan rules."""
    rows = evaluated_loans(read_table(spark, folder, "flat_loan"))
    return _dry_run(spark, rows, Q.loan_rules(LOAN_AS_OF), "account_id", "loan", "dq_dry_run_loan")


def dq_dry_run_deposit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit deduplicated term deposits that have an id, without promoting any."""
    rows = dedupe_rows(read_table(spark, folder, "deposit")).filter(F.col("id").isNotNull())
    return _dry_run(spark, rows, [Q.IsComplete("id")], "id", "deposit", "dq_dry_run_deposit")


def customer_candidates(legacy_customer: DataFrame) -> DataFrame:
    """Staged customers with exact repeats reduced to one and NULL ids dropped."""
    return dedupe_rows(staged_customers(legacy_customer)).filter(F.col("id").isNotNull())


def promoted_customers(legacy_customer: DataFrame, run_id: str = RUN_ID) -> DataFrame:
    """The migration customer rows (id, run id), as a lazy plan."""
    evaluated = Q.evaluate(customer_candidates(legacy_customer), Q.CUSTOMER_RULES)
    return Q.gate(evaluated).select("id", F.lit(run_id).alias("global_migration_id"))


def promote(layers: Layers, evaluated: DataFrame, table: str, columns: list, audit_id, entity: str, run_id: str, mode: str = "replace") -> DataFrame:
    """Store the evaluation once, then write the gate's rows and every audit row."""
    stored = layers.replace(evaluated, "control", f"{entity}_evaluation")
    promoted = Q.gate(stored).select(*columns)
    out = layers.replace(promoted, "migration", table) if mode == "replace" else layers.append(promoted, "migration", table)
    # A rerun replaces the audit rows of its run and entity.
    audit = Q.audit(stored, audit_id, run_id, entity)
    layers.replace_part(audit, "control", "dq_fails", {"global_migration_id": run_id, "entity": entity})
    return out


def promote_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers that pass length, uniqueness and completeness rules."""
    layers = Layers.fresh(spark, "promote_customer")
    evaluated = Q.evaluate(customer_candidates(read_table(spark, folder, "legacy_customer")), Q.CUSTOMER_RULES)
    return promote(
        layers, evaluated, "customer", ["id", F.lit(RUN_ID).alias("global_migration_id")], F.col("id"), "customer", RUN_ID
    )


def loan_account_columns(run_id: str = RUN_ID) -> list:
    """Loan columns in the migration account layout."""
    return [
        F.col("account_id").alias("id"),
        "smart_contract_version_id",
        "stakeholder_ids",
        "alias",
        "status",
        "source_create_timestamp",
        "source_open_timestamp",
        F.col("denomination").alias("permitted_denominations"),
        F.lit(run_id).alias("global_migration_id"),
        "parameter_values",
    ]


def promoted_loans(flat_loan: DataFrame) -> DataFrame:
    """Loans passing the thirteen rules, in the migration account layout (lazy)."""
    evaluated = Q.evaluate(evaluated_loans(flat_loan), Q.loan_rules(LOAN_AS_OF))
    return Q.gate(evaluated).select(*loan_account_columns())


def promote_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Loans passing the thirteen loan rules, appended to the migration accounts."""
    layers = Layers.fresh(spark, "promote_loan")
    evaluated = Q.evaluate(evaluated_loans(read_table(spark, folder, "flat_loan")), Q.loan_rules(LOAN_AS_OF))
    return promote(layers, evaluated, "aux_account", loan_account_columns(), F.col("account_id"), "loan", RUN_ID, mode="append")


def missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers whose id did not reach the migration table."""
    legacy = read_table(spark, folder, "legacy_customer")
    staged = staged_customers(legacy)
    migrated = promoted_customers(legacy).select(F.col("id").alias("_mid"))
    return staged.join(migrated, staged["id"] == migrated["_mid"], "left_anti").select("id", "first_name")


def _lists_sql(pairs: list[tuple[str, str]]) -> str:
    """SQL for the pass and fail lists from (flag column, rule text) pairs."""
    passed = ", ".join(f"CASE WHEN {f} THEN '{t}' END" for f, t in pairs)
    failed = ", ".join(f"CASE WHEN NOT {f} THEN '{t}' END" for f, t in pairs)
    return f"concat_ws(', ', {passed}) AS rules_pass, concat_ws(', ', {failed}) AS rules_fail"


STAGED_CUSTOMER_ROWS = """
  SELECT id, external_customer_id, first_name, last_name, email_address, status,
         strftime(timezone('UTC', source_create_timestamp), '%Y-%m-%d %H:%M:%S') AS source_create_timestamp
  FROM legacy_customer"""

LOAN_FLAGS = """
  SELECT *,
    coalesce(CAST(source_create_timestamp AS TIMESTAMP) < TIMESTAMP '2026-03-07 00:00:00', false) AS r1,
    coalesce(CAST(source_open_timestamp AS TIMESTAMP) < TIMESTAMP '2026-03-07 00:00:00', false) AS r2,
    coalesce(CAST(real_maturity_date AS TIMESTAMP) > TIMESTAMP '2026-03-07 00:00:00', false) AS r3,
    coalesce(CAST(max_maturity_date AS TIMESTAMP) > TIMESTAMP '2026-03-07 00:00:00', false) AS r4,
    coalesce(CAST(next_repayment_date AS TIMESTAMP) > TIMESTAMP '2026-03-07 00:00:00', false) AS r5,
    coalesce(regexp_full_match(denomination, '[a-zA-Z]*'), false) AS r6,
    length(coalesce(denomination, '')) = 3 AS r7,
    stakeholder_ids IS NOT NULL AS r8,
    (fec_proposed_date IS NULL OR (regexp_full_match(fec_proposed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       AND TRY_CAST(fec_proposed_date AS DATE) IS NOT NULL)) AS r9,
    (first_unpaid_op_date IS NULL OR (regexp_full_match(first_unpaid_op_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       AND TRY_CAST(first_unpaid_op_date AS DATE) IS NOT NULL)) AS r10,
    (block_date IS NULL OR (regexp_full_match(block_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       AND TRY_CAST(block_date AS DATE) IS NOT NULL)) AS r11,
    (original_maturity_date IS NULL OR (regexp_full_match(original_maturity_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       AND TRY_CAST(original_maturity_date AS DATE) IS NOT NULL)) AS r12,
    account_id IS NOT NULL AS r13
  FROM (SELECT DISTINCT * FROM flat_loan WHERE account_id IS NOT NULL)"""

# Loan rule texts, in order, paired with their flag columns above.
LOAN_RULE_TEXTS = [
    ("r1", 'ColumnValues "source_create_timestamp" < now()'),
    ("r2", 'ColumnValues "source_open_timestamp" < now()'),
    ("r3", 'ColumnValues "real_maturity_date" > now()'),
    ("r4", 'ColumnValues "max_maturity_date" > now()'),
    ("r5", 'ColumnValues "next_repayment_date" > now()'),
    ("r6", 'ColumnValues "denomination" matches "[a-zA-Z]*"'),
    ("r7", 'ColumnLength "denomination" = 3'),
    ("r8", 'IsComplete "stakeholder_ids"'),
    ("r9", 'ColumnDataType "fec_proposed_date" = "Date"'),
    ("r10", 'ColumnDataType "first_unpaid_op_date" = "Date"'),
    ("r11", 'ColumnDataType "block_date" = "Date"'),
    ("r12", 'ColumnDataType "original_maturity_date" = "Date"'),
    ("r13", 'IsComplete "account_id"'),
]
LOAN_ALL_PASS = " AND ".join(f for f, _ in LOAN_RULE_TEXTS)

ACCOUNT_COMPLETENESS_SQL = """
SELECT id, alias, (id IS NOT NULL AND smart_contract_version_id IS NOT NULL AND status IS NOT NULL
                   AND stakeholder_ids IS NOT NULL) AS passed
FROM legacy_account
"""

CUSTOMER_ID_UNIQUENESS_SQL = """
WITH c AS (SELECT id, count(*) AS n FROM legacy_customer WHERE id IS NOT NULL GROUP BY id)
SELECT l.id, l.first_name, (l.id IS NOT NULL AND coalesce(c.n, 0) = 1) AS passed
FROM legacy_customer l LEFT JOIN c ON l.id = c.id
"""

CUSTOMER_ID_LENGTH_SQL = """
SELECT id, CAST(length(coalesce(id, '')) AS INT) AS id_length, length(coalesce(id, '')) <= 36 AS passed
FROM legacy_customer
"""

LOAN_DATES_VS_AS_OF_SQL = """
SELECT account_id,
  coalesce(CAST(source_create_timestamp AS TIMESTAMP) < TIMESTAMP '2026-03-07 00:00:00', false) AS created_in_past,
  coalesce(CAST(source_open_timestamp AS TIMESTAMP) < TIMESTAMP '2026-03-07 00:00:00', false) AS opened_in_past,
  coalesce(CAST(next_repayment_date AS TIMESTAMP) > TIMESTAMP '2026-03-07 00:00:00', false) AS repayment_in_future,
  coalesce(CAST(real_maturity_date AS TIMESTAMP) > TIMESTAMP '2026-03-07 00:00:00', false) AS maturity_in_future
FROM flat_loan
"""

LOAN_CURRENCY_LETTERS_SQL = """
SELECT account_id, denomination, coalesce(regexp_full_match(denomination, '[a-zA-Z]*'), false) AS passed FROM flat_loan
"""

LOAN_DATE_TEXT_VALIDITY_SQL = """
SELECT account_id,
  (fec_proposed_date IS NULL OR (regexp_full_match(fec_proposed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
     AND TRY_CAST(fec_proposed_date AS DATE) IS NOT NULL)) AS fec_proposed_date_ok,
  (first_unpaid_op_date IS NULL OR (regexp_full_match(first_unpaid_op_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
     AND TRY_CAST(first_unpaid_op_date AS DATE) IS NOT NULL)) AS first_unpaid_op_date_ok,
  (block_date IS NULL OR (regexp_full_match(block_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
     AND TRY_CAST(block_date AS DATE) IS NOT NULL)) AS block_date_ok,
  (original_maturity_date IS NULL OR (regexp_full_match(original_maturity_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
     AND TRY_CAST(original_maturity_date AS DATE) IS NOT NULL)) AS original_maturity_date_ok
FROM flat_loan
"""

_CUSTOMER_EVAL_FLAGS = """
  SELECT l.*,
    length(coalesce(l.id, '')) <= 36 AS r1,
    (l.id IS NOT NULL AND coalesce(c.n, 0) = 1) AS r2,
    l.id IS NOT NULL AS r3,
    l.email_address IS NOT NULL AS r4
  FROM legacy_customer l LEFT JOIN (SELECT id, count(*) AS n FROM legacy_customer WHERE id IS NOT NULL GROUP BY id) c
    ON l.id = c.id"""

CUSTOMER_RULE_LISTS_SQL = f"""
WITH e AS ({_CUSTOMER_EVAL_FLAGS})
SELECT id, external_customer_id, first_name, last_name, email_address, status, source_create_timestamp, creation_timestamp,
  list_filter([CASE WHEN r1 THEN 'ColumnLength "id" <= 36' END, CASE WHEN r2 THEN 'IsUnique "id"' END,
               CASE WHEN r3 THEN 'IsComplete "id"' END, CASE WHEN r4 THEN 'IsComplete "email_address"' END],
              lambda x: x IS NOT NULL) AS rules_pass,
  list_filter([CASE WHEN NOT r1 THEN 'ColumnLength "id" <= 36' END, CASE WHEN NOT r2 THEN 'IsUnique "id"' END,
               CASE WHEN NOT r3 THEN 'IsComplete "id"' END, CASE WHEN NOT r4 THEN 'IsComplete "email_address"' END],
              lambda x: x IS NOT NULL) AS rules_fail,
  ['IsComplete "tax_number"'] AS rules_skip,
  CASE WHEN r1 AND r2 AND r3 AND r4 THEN 'Passed' ELSE 'Failed' END AS outcome
FROM e
"""

CUSTOMERS_NOT_FAILED_SQL = f"SELECT * FROM ({CUSTOMER_RULE_LISTS_SQL}) WHERE outcome <> 'Failed'"

CUSTOMER_AUDIT_ROWS_SQL = f"""
WITH e AS ({_CUSTOMER_EVAL_FLAGS})
SELECT coalesce(id, 'EMPTY') AS id, 'mig-0302-7f3a' AS global_migration_id, 'customer' AS entity,
  {_lists_sql([("r1", 'ColumnLength "id" <= 36'), ("r2", 'IsUnique "id"'), ("r3", 'IsComplete "id"'),
               ("r4", 'IsComplete "email_address"')])},
  'IsComplete "tax_number"' AS rules_skip,
  CASE WHEN r1 AND r2 AND r3 AND r4 THEN 'Passed' ELSE 'Failed' END AS result
FROM e
"""

LOAN_RULE_COUNTS_SQL = f"""
WITH e AS ({LOAN_FLAGS}),
t AS (SELECT {", ".join(f"count(*) FILTER (WHERE {f}) AS p_{f}, count(*) FILTER (WHERE NOT {f}) AS f_{f}" for f, _ in LOAN_RULE_TEXTS)} FROM e)
{" UNION ALL ".join(f"SELECT '{t}' AS rule, {i + 1} AS rule_order, p_{f} AS passed, f_{f} AS failed, CAST(0 AS BIGINT) AS skipped FROM t"
                    for i, (f, t) in enumerate(LOAN_RULE_TEXTS))}
"""

CUSTOMER_DRY_RUN_AUDIT_SQL = f"""
WITH s AS ({STAGED_CUSTOMER_ROWS}),
e AS (
  SELECT s.external_customer_id, length(coalesce(s.id, '')) <= 36 AS r1, (s.id IS NOT NULL AND coalesce(c.n, 0) = 1) AS r2,
         s.id IS NOT NULL AS r3, true AS r4
  FROM s LEFT JOIN (SELECT id, count(*) AS n FROM s WHERE id IS NOT NULL GROUP BY id) c ON s.id = c.id)
SELECT coalesce(external_customer_id, 'EMPTY') AS id, 'mig-0302-7f3a' AS global_migration_id, 'customer' AS entity,
  {_lists_sql([("r1", 'ColumnLength "id" <= 36'), ("r2", 'IsUnique "id"'), ("r3", 'IsComplete "id"'), ("r4", 'IsString "id"')])},
  '' AS rules_skip,
  CASE WHEN r1 AND r2 AND r3 AND r4 THEN 'Passed' ELSE 'Failed' END AS result
FROM e
"""

ACCOUNT_DRY_RUN_AUDIT_SQL = f"""
WITH e AS (SELECT alias, id IS NOT NULL AS r1, status IS NOT NULL AS r3, stakeholder_ids IS NOT NULL AS r4 FROM legacy_account)
SELECT coalesce(alias, 'EMPTY') AS id, 'mig-0302-7f3a' AS global_migration_id, 'account' AS entity,
  {_lists_sql([("r1", 'IsComplete "id"'), ("r3", 'IsComplete "status"'), ("r4", 'IsComplete "stakeholder_ids"')])},
  'IsComplete "product_version_id"' AS rules_skip,
  CASE WHEN r1 AND r3 AND r4 THEN 'Passed' ELSE 'Failed' END AS result
FROM e
"""

POSTING_DRY_RUN_AUDIT_SQL = f"""
WITH e AS (
  SELECT client_transaction_id, client_id IS NOT NULL AS r1, target_account_id IS NOT NULL AS r2,
         client_transaction_id IS NOT NULL AS r3, amount IS NOT NULL AS r4, denomination IS NOT NULL AS r5,
         value_timestamp IS NOT NULL AS r6, booking_timestamp IS NOT NULL AS r7
  FROM (SELECT DISTINCT * FROM flat_posting))
SELECT coalesce(client_transaction_id, 'EMPTY') AS id, 'mig-0302-7f3a' AS global_migration_id, 'posting' AS entity,
  {_lists_sql([("r1", 'IsComplete "client_id"'), ("r2", 'IsComplete "account_id"'), ("r3", 'IsComplete "client_transaction_id"'),
               ("r4", 'IsComplete "amount"'), ("r5", 'IsComplete "currency"'), ("r6", 'IsComplete "value_timestamp"'),
               ("r7", 'IsComplete "booking_timestamp"')])},
  '' AS rules_skip,
  CASE WHEN r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 THEN 'Passed' ELSE 'Failed' END AS result
FROM e
"""

LOAN_DRY_RUN_AUDIT_SQL = f"""
WITH e AS ({LOAN_FLAGS})
SELECT account_id AS id, 'mig-0302-7f3a' AS global_migration_id, 'loan' AS entity,
  {_lists_sql(LOAN_RULE_TEXTS)},
  '' AS rules_skip,
  CASE WHEN {LOAN_ALL_PASS} THEN 'Passed' ELSE 'Failed' END AS result
FROM e
"""

PROMOTED_CUSTOMERS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({STAGED_CUSTOMER_ROWS}) WHERE id IS NOT NULL),
c AS (SELECT id, count(*) AS n FROM r GROUP BY id)
SELECT r.id, 'mig-0302-7f3a' AS global_migration_id FROM r JOIN c ON r.id = c.id
WHERE length(r.id) <= 36 AND c.n = 1
"""

PROMOTED_LOANS_SQL = f"""
WITH e AS ({LOAN_FLAGS})
SELECT account_id AS id, smart_contract_version_id, stakeholder_ids, alias, status, source_create_timestamp,
       source_open_timestamp, denomination AS permitted_denominations, 'mig-0302-7f3a' AS global_migration_id,
       parameter_values
FROM e WHERE {LOAN_ALL_PASS}
"""

CUSTOMERS_NOT_MIGRATED_SQL = f"""
WITH s AS ({STAGED_CUSTOMER_ROWS}), m AS ({PROMOTED_CUSTOMERS_SQL})
SELECT s.id, s.first_name FROM s WHERE s.id IS NULL OR s.id NOT IN (SELECT id FROM m)
"""
