"""Raw-layer jobs: counting, bounds, chunk planning, profiling and reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ledgerlift.operators import aggregates as A
from ledgerlift.operators import profiles as P
from ledgerlift.operators.conform import dedupe_rows as drop_repeats
from ledgerlift.functions.numbers import parse_integer
from ledgerlift.operators.order import first_rows, rank_within
from ledgerlift.session import run_folder
from ledgerlift.sinks.files import write_and_read
from ledgerlift.sinks.tables import append_widening
from ledgerlift.sources import extract, scan
from ledgerlift.sources.tables import read_table, table_path

# Raw tables and the key each one is counted by.
RAW_KEYS = (
    ("legacy_customer", "id"),
    ("legacy_account", "id"),
    ("flat_posting", "transaction_id"),
    ("flat_loan", "account_id"),
)
# Staged source tables whose creation time plans chunked extraction.
CHUNKED_TABLES = ("legacy_customer", "legacy_account", "parameter_values_ca", "posting_instruction_batch", "balances_ca")
PROFILED_TABLES = ("legacy_customer", "legacy_account", "flat_posting", "flat_loan", "reply_event")

BALANCES_CA_SCHEMA = T.StructType(
    [
        T.StructField("posting_instruction_batch_id", T.StringType()),
        T.StructField("default_balance", T.DoubleType()),
        T.StructField("accrued_interest_payable", T.DoubleType()),
        T.StructField("inactive_day_count", T.DoubleType()),
        T.StructField("utlised_overdraft", T.DoubleType()),
        T.StructField("creation_timestamp", T.TimestampType()),
    ]
)


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All rows and non-NULL keys of each raw table."""
    return A.union_all([A.count_rows(read_table(spark, folder, t), k, t) for t, k in RAW_KEYS])


def timestamp_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest extract time of each staged source table."""
    return A.union_all(
        [A.timestamp_bounds(read_table(spark, folder, t), "creation_timestamp", t) for t in CHUNKED_TABLES]
    )


def extract_time_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The three creation-time ranges of the account extract and the NULL chunk."""
    return extract.plan_time_chunks(read_table(spark, folder, "legacy_account"), "creation_timestamp", 3)


def extract_source_table(spark: SparkSession, folder: str) -> DataFrame:
    """Copy legacy customers to a raw folder in time chunks, proving the counts."""
    out = f"{run_folder(spark, 'extract_source_table')}/raw/legacy_customer"
    return extract.extract_in_chunks(read_table(spark, folder, "legacy_customer"), out, "creation_timestamp", 3)


def count_distinct_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and exact distinct loaded account aliases per run."""
    return A.count_distinct_by_run(read_table(spark, folder, "core_account"), "global_reconciliator_id", "alias", "distinct_aliases")


def extract_even_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the transfers in about 16 account ranges of nearly equal size; the bounds and rows of each."""
    source = read_table(spark, folder, "flat_posting")
    copy = extract.extract_in_even_ranges(source, f"{run_folder(spark, 'extract_even_ranges')}/flat_posting", "target_account_id", 16)
    key = F.col("target_account_id")
    return copy.groupBy("range_no").agg(F.min(key).alias("lower"), F.max(key).alias("upper"), F.count("*").alias("rows"))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the opening balances of each day's drop, then combine the stored profiles."""
    columns = ["default_balance", "accrued_interest_payable", "inactive_day_count", "utlised_overdraft"]
    profiles = P.profile_by_drop(read_table(spark, folder, "balances_ca"), F.to_date("creation_timestamp"), columns)
    stored = write_and_read(profiles, f"{run_folder(spark, 'profile_columns')}/profiles", partition_by=("drop",))
    return P.combined(stored)


def write_changing_types(spark: SparkSession, folder: str) -> DataFrame:
    """Append transfers whose sequence number arrives as int, long and text to one table."""
    path = f"{run_folder(spark, 'write_changing_types')}/flat_posting"
    number = F.col("account_sequence_number")
    rows = read_table(spark, folder, "flat_posting").select("transaction_id", number)
    small, large = (F.coalesce(number.rlike(p), F.lit(False)) for p in (r"^(0|[1-9][0-9]?)\z", r"^[1-9][0-9]{2,17}\z"))
    append_widening(rows.filter(small).withColumn("account_sequence_number", number.cast("int")), path)
    append_widening(rows.filter(large).withColumn("account_sequence_number", number.cast("bigint")), path)
    return append_widening(rows.filter(~small & ~large), path)


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, text payload bytes and chunk-column presence per raw table."""
    return A.union_all([A.profile_table(read_table(spark, folder, t), t) for t in PROFILED_TABLES])


def scan_parquet_or_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current-account balances folder, or nothing when it is absent."""
    return scan.scan_parquet_or_empty(spark, table_path(folder, "balances_ca"), BALANCES_CA_SCHEMA)


def scan_spec(spark: SparkSession, folder: str) -> DataFrame:
    """The customer fields a comparison spec names, for customers with a status."""
    return scan.scan_spec(
        read_table(spark, folder, "legacy_customer"),
        ["id", "first_name", "email_address", "status"],
        condition="status IS NOT NULL",
    )


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers with exact repeated rows reduced to one."""
    return drop_repeats(read_table(spark, folder, "flat_posting"))


def order_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's transfers numbered by numeric sequence number.

    Positions hold per account; the settlement account's many rows are
    spread across tasks by the range-partitioned ranking.
    """
    needed = ("target_account_id", "transaction_id", "client_transaction_id", "account_sequence_number")
    rows = drop_repeats(read_table(spark, folder, "flat_posting"), *needed).filter(F.col("target_account_id").isNotNull())
    rows = rows.select(
        "target_account_id", "transaction_id", "client_transaction_id",
        parse_integer(F.col("account_sequence_number")).alias("seq"),
    )
    ranked = rank_within(
        rows,
        ["target_account_id"],
        [F.col("seq").asc_nulls_last(), F.col("transaction_id").asc_nulls_last(), F.col("client_transaction_id").asc_nulls_last()],
    )
    return ranked.select("target_account_id", "transaction_id", "seq", F.col("position").cast("int"))


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A 1,000-row customer preview, by id (NULL ids last)."""
    df = read_table(spark, folder, "legacy_customer")
    return first_rows(df, 1000, [F.col(c).asc_nulls_last() for c in df.columns])


RAW_ROW_AND_KEY_COUNTS_SQL = """
SELECT 'legacy_customer' AS table_name, count(*) AS row_count, count(id) AS key_count FROM legacy_customer
UNION ALL SELECT 'legacy_account', count(*), count(id) FROM legacy_account
UNION ALL SELECT 'flat_posting', count(*), count(transaction_id) FROM flat_posting
UNION ALL SELECT 'flat_loan', count(*), count(account_id) FROM flat_loan
"""

EXTRACT_TIME_BOUNDS_SQL = """
SELECT 'legacy_customer' AS table_name, min(creation_timestamp) AS min_ts, max(creation_timestamp) AS max_ts,
       count(*) FILTER (WHERE creation_timestamp IS NULL) AS null_rows FROM legacy_customer
UNION ALL SELECT 'legacy_account', min(creation_timestamp), max(creation_timestamp),
       count(*) FILTER (WHERE creation_timestamp IS NULL) FROM legacy_account
UNION ALL SELECT 'parameter_values_ca', min(creation_timestamp), max(creation_timestamp),
       count(*) FILTER (WHERE creation_timestamp IS NULL) FROM parameter_values_ca
UNION ALL SELECT 'posting_instruction_batch', min(creation_timestamp), max(creation_timestamp),
       count(*) FILTER (WHERE creation_timestamp IS NULL) FROM posting_instruction_batch
UNION ALL SELECT 'balances_ca', min(creation_timestamp), max(creation_timestamp),
       count(*) FILTER (WHERE creation_timestamp IS NULL) FROM balances_ca
"""

ACCOUNT_TIME_CHUNKS_SQL = """
WITH b AS (SELECT epoch_us(min(creation_timestamp)) AS lo, epoch_us(max(creation_timestamp)) AS hi FROM legacy_account),
tagged AS (
  SELECT CASE WHEN creation_timestamp IS NULL THEN 3
              WHEN b.hi = b.lo THEN 0
              ELSE least(2, CAST(floor(3 * (epoch_us(creation_timestamp) - b.lo) / (b.hi - b.lo)) AS INT)) END AS chunk
  FROM legacy_account, b),
counts AS (SELECT chunk, count(*) AS n FROM tagged GROUP BY chunk),
chunks AS (SELECT * FROM (VALUES (0), (1), (2), (3)) v(chunk))
SELECT c.chunk,
  CASE WHEN c.chunk < 3 THEN make_timestamp(b.lo + (c.chunk * (b.hi - b.lo)) // 3) END AS lower,
  CASE WHEN c.chunk = 2 THEN make_timestamp(b.hi)
       WHEN c.chunk < 2 THEN make_timestamp(b.lo + ((c.chunk + 1) * (b.hi - b.lo)) // 3) END AS upper,
  coalesce(n, 0) AS rows
FROM chunks c CROSS JOIN b LEFT JOIN counts USING (chunk)
"""

CUSTOMER_EXTRACT_CHUNKS_SQL = """
WITH b AS (SELECT epoch_us(min(creation_timestamp)) AS lo, epoch_us(max(creation_timestamp)) AS hi FROM legacy_customer)
SELECT l.*,
  CASE WHEN creation_timestamp IS NULL THEN 3
       WHEN b.hi = b.lo THEN 0
       ELSE least(2, CAST(floor(3 * (epoch_us(creation_timestamp) - b.lo) / (b.hi - b.lo)) AS INT)) END AS chunk
FROM legacy_customer l, b
"""

DISTINCT_ALIASES_BY_RUN_SQL = """
SELECT global_reconciliator_id, count(*) AS rows, count(DISTINCT alias) AS distinct_aliases
FROM core_account GROUP BY global_reconciliator_id
"""

BALANCES_FOLDER_SQL = "SELECT * FROM balances_ca"

CUSTOMER_SPEC_FIELDS_SQL = "SELECT id, first_name, email_address, status FROM legacy_customer WHERE status IS NOT NULL"

DISTINCT_TRANSFERS_SQL = "SELECT DISTINCT * FROM flat_posting"

TRANSFER_POSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM flat_posting WHERE target_account_id IS NOT NULL),
s AS (SELECT target_account_id, transaction_id, client_transaction_id,
             CASE WHEN regexp_full_match(trim(account_sequence_number), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(account_sequence_number) AS BIGINT) END AS seq FROM d)
SELECT target_account_id, transaction_id, seq,
  CAST(row_number() OVER (PARTITION BY target_account_id
       ORDER BY seq NULLS LAST, transaction_id NULLS LAST, client_transaction_id NULLS LAST) AS INT) AS position
FROM s
"""

CUSTOMER_PREVIEW_SQL = """
SELECT * FROM legacy_customer
ORDER BY id NULLS LAST, external_customer_id NULLS LAST, first_name NULLS LAST, last_name NULLS LAST,
         email_address NULLS LAST, status NULLS LAST, source_create_timestamp NULLS LAST, creation_timestamp NULLS LAST
LIMIT 1000
"""

# String columns, column counts and stamp presence of the profiled tables.
_PROFILED = (
    ("legacy_customer", ("id", "external_customer_id", "first_name", "last_name", "email_address", "status"), 8, True),
    ("legacy_account", ("id", "smart_contract_version_id", "legacy_product_code", "alias", "status", "permitted_denominations"), 11, True),
    (
        "flat_posting",
        (
            "transaction_id", "client_id", "client_batch_id", "client_transaction_id", "transaction_type", "credit", "amount",
            "denomination", "target_account_id", "internal_account_id", "credit_account_address", "debit_account_address",
            "asset", "phase", "batch_details", "account_sequence_number", "value_timestamp", "booking_timestamp",
            "source_insert_timestamp",
        ),
        19,
        False,
    ),
    (
        "flat_loan",
        (
            "account_id", "smart_contract_version_id", "alias", "status", "denomination", "parameter_values",
            "fec_proposed_date", "first_unpaid_op_date", "block_date", "original_maturity_date",
        ),
        17,
        False,
    ),
    ("reply_event", ("topic", "key", "value"), 6, False),
)

TABLE_PROFILES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({n} AS INT) AS column_count, "
    f"CAST(coalesce(sum({' + '.join(f'coalesce(strlen({c}), 0)' for c in cols)}), 0) AS BIGINT) AS string_bytes, "
    f"{str(stamp).lower()} AS has_creation_timestamp FROM {t}"
    for t, cols, n, stamp in _PROFILED
)
