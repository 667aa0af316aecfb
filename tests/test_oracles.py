"""Every query with an SQL statement of its result is checked against DuckDB.

The SQL constants live beside each job in the library; here each job runs
on the small, the odd (NULLs, repeats, repeated keys) and the mid folder.
"""

from __future__ import annotations

import pytest

from ledgerlift.plans import conform as con
from ledgerlift.plans import gates as gat
from ledgerlift.plans import keys as key
from ledgerlift.plans import loading as load
from ledgerlift.plans import migration as mig
from ledgerlift.plans import quality as qual
from ledgerlift.plans import raw
from ledgerlift.plans import reconciliation as rec
from ledgerlift.plans import replies as rep
from ledgerlift.plans import storage as sto

from .oracle import assert_same

CASES = [
    (rec.recon_customer_fields, rec.CUSTOMER_FIELD_REPORT_SQL, ()),
    (rec.recon_account_fields, rec.ACCOUNT_FIELD_REPORT_SQL, ()),
    (rec.recon_loan_fields, rec.LOAN_FIELD_REPORT_SQL, ()),
    (rec.recon_row_counts, rec.ROW_COUNT_COMPARISON_SQL, ()),
    (rec.recon_discrepancies, rec.CUSTOMERS_MISSING_FROM_CORE_SQL, ()),
    (raw.count_rows, raw.RAW_ROW_AND_KEY_COUNTS_SQL, ()),
    (raw.timestamp_bounds, raw.EXTRACT_TIME_BOUNDS_SQL, ()),
    (raw.extract_time_chunks, raw.ACCOUNT_TIME_CHUNKS_SQL, ()),
    (raw.extract_source_table, raw.CUSTOMER_EXTRACT_CHUNKS_SQL, ()),
    (raw.count_distinct_by_run, raw.DISTINCT_ALIASES_BY_RUN_SQL, ()),
    (raw.scan_parquet_or_empty, raw.BALANCES_FOLDER_SQL, ()),
    (raw.profile_table, raw.TABLE_PROFILES_SQL, ()),
    (raw.scan_spec, raw.CUSTOMER_SPEC_FIELDS_SQL, ()),
    (raw.dedupe_rows, raw.DISTINCT_TRANSFERS_SQL, ()),
    (raw.order_postings, raw.TRANSFER_POSITIONS_SQL, ()),
    (raw.limit_rows, raw.CUSTOMER_PREVIEW_SQL, ()),
    (con.stage_customer, con.STAGED_CUSTOMERS_SQL, ()),
    (con.normalize_timestamps, con.ACCOUNT_TIMESTAMP_TEXT_SQL, ()),
    (con.cast_decimals, con.CA_DECIMAL_PARAMETERS_SQL, ()),
    (con.require_not_null, con.POSTABLE_BATCHES_SQL, ()),
    (con.filter_spec, con.ACTIVE_ACCOUNTS_OPENED_2020_2024_SQL, ()),
    (con.rename_columns, con.RENAMED_CORE_CUSTOMERS_SQL, ()),
    (con.apply_mapping, con.LOANS_AS_ACCOUNTS_SQL, ()),
    (con.recode_values, con.RECODED_STATUS_SQL, ()),
    (con.canonical_strings, con.CORE_ACCOUNTS_AS_TEXT_SQL, ()),
    (con.stamp_run, con.STAMPED_CUSTOMERS_SQL, ()),
    (key.nest_records, key.BLOCKADES_AS_JSON_SQL, ("blockade",)),
    (key.nest_sorted_dates, key.BLOCKADE_START_DATES_SQL, ("dates",)),
    (key.nest_map, key.BLOCKED_AMOUNT_BY_DATE_SQL, ()),
    (key.attach_children, key.PARAMETER_ROWS_WITH_BLOCKADES_SQL, ()),
    (key.join_product_rows, key.CURRENT_ACCOUNT_PAIRS_SQL, ()),
    (key.split_orphans_by_array, key.ACCOUNTS_WITH_KNOWN_STAKEHOLDER_SQL, ()),
    (key.split_orphans_by_key, key.BATCHES_WITH_LOADED_ACCOUNT_SQL, ()),
    (key.select_eligible, key.ACCOUNTS_WITH_LOADED_STAKEHOLDER_SQL, ()),
    (key.except_keys, key.LOAN_KEYS_NOT_IN_CORE_SQL, ()),
    (key.map_product_codes, key.ACCOUNT_PRODUCT_MAPPING_SQL, ()),
    (key.join_chain, key.ACCOUNT_CORE_PRODUCT_CHAIN_SQL, ()),
    (qual.dq_complete, qual.ACCOUNT_COMPLETENESS_SQL, ()),
    (qual.dq_unique, qual.CUSTOMER_ID_UNIQUENESS_SQL, ()),
    (qual.dq_length, qual.CUSTOMER_ID_LENGTH_SQL, ()),
    (qual.dq_temporal, qual.LOAN_DATES_VS_AS_OF_SQL, ()),
    (qual.dq_pattern, qual.LOAN_CURRENCY_LETTERS_SQL, ()),
    (qual.dq_type, qual.LOAN_DATE_TEXT_VALIDITY_SQL, ()),
    (qual.dq_evaluate, qual.CUSTOMER_RULE_LISTS_SQL, ()),
    (qual.dq_gate, qual.CUSTOMERS_NOT_FAILED_SQL, ()),
    (qual.dq_audit, qual.CUSTOMER_AUDIT_ROWS_SQL, ()),
    (qual.dq_metrics, qual.LOAN_RULE_COUNTS_SQL, ()),
    (qual.dq_dry_run_customer, qual.CUSTOMER_DRY_RUN_AUDIT_SQL, ()),
    (qual.dq_dry_run_account, qual.ACCOUNT_DRY_RUN_AUDIT_SQL, ()),
    (qual.dq_dry_run_posting, qual.POSTING_DRY_RUN_AUDIT_SQL, ()),
    (qual.dq_dry_run_loan, qual.LOAN_DRY_RUN_AUDIT_SQL, ()),
    (qual.promote_customer, qual.PROMOTED_CUSTOMERS_SQL, ()),
    (qual.promote_loan, qual.PROMOTED_LOANS_SQL, ()),
    (qual.missing_keys, qual.CUSTOMERS_NOT_MIGRATED_SQL, ()),
    (mig.encode_parameters, mig.CA_PARAMETER_DOCUMENTS_SQL, ("parameter_values",)),
    (mig.stage_account_ca, mig.STAGED_CURRENT_ACCOUNTS_SQL, ("parameter_values",)),
    (mig.promote_account, mig.PROMOTED_CURRENT_ACCOUNTS_SQL, ("parameter_values",)),
    (mig.stage_posting_ca, mig.STAGED_CURRENT_POSTINGS_SQL, ("batch_details",)),
    (mig.balances_to_legs, mig.BALANCE_LEGS_SQL, ()),
    (mig.posting_envelope, mig.POSTING_INSTRUCTIONS_SQL, ("posting_instruction", "batch_details")),
    (mig.promote_posting, mig.PROMOTED_POSTINGS_SQL, ("posting_instruction", "batch_details")),
    (mig.posting_leg_balance, mig.LEG_BALANCE_SQL, ()),
    (gat.land_files_gate, gat.LANDED_FILE_GATES_SQL, ()),
    (gat.gate_raw_staging, gat.RAW_STAGING_GATES_SQL, ()),
    (gat.gate_staging_migration, gat.STAGING_MIGRATION_GATES_SQL, ()),
    (gat.gate_loan_key_coverage, gat.LOAN_KEY_COVERAGE_SQL, ()),
    (gat.recon_run_loaded, gat.RUN_LOADED_SQL, ()),
    (rep.classify_events, rep.CLASSIFIED_EVENTS_SQL, ()),
    (rep.filter_migration_events, rep.MIGRATION_EVENTS_SQL, ()),
    (rep.filter_terminal_events, rep.TERMINAL_EVENTS_SQL, ()),
    (rep.accounts_opened, rep.ACCOUNTS_OPENED_SQL, ("details",)),
    (rep.postings_accepted, rep.POSTINGS_ACCEPTED_SQL, ()),
    (rep.account_balances, rep.ACCOUNT_BALANCE_ROWS_SQL, ()),
    (rep.reply_rejects, rep.REPLY_REJECTS_SQL, ()),
    (rep.idle_markers, rep.IDLE_ENTITY_RUNS_SQL, ()),
    (rep.select_retry, rep.CUSTOMERS_WITHOUT_REPLY_SQL, ()),
    (rep.select_pending, rep.PENDING_TRANSFERS_SQL, ()),
    (rep.recon_posting_fields, rep.POSTING_CURRENCY_REPORT_SQL, ()),
    (rep.load_status, rep.LOAD_STATUS_SQL, ()),
    (load.customer_resources, load.CUSTOMER_RESOURCES_SQL, ()),
    (load.account_resources, load.ACCOUNT_RESOURCES_SQL, ("parameters",)),
    (load.batch_resources, load.CUSTOMER_BATCH_SLOTS_SQL, ()),
    (load.hard_settlements, load.HARD_SETTLEMENTS_SQL, ()),
    (load.custom_instructions, load.CUSTOM_INSTRUCTION_LEGS_SQL, ()),
    (load.posting_requests, load.TRANSFER_ROUTES_SQL, ()),
    (sto.history_snapshot, sto.CORE_ACCOUNT_HISTORY_SQL, ()),
    (sto.write_upsert, sto.UPSERTED_ACCOUNTS_SQL, ()),
    (sto.write_evolving, sto.EVOLVED_CUSTOMERS_SQL, ()),
    (sto.land_partitioned, sto.LANDED_ACCOUNTS_SQL, ()),
    (sto.quarantine_rows, sto.QUARANTINE_DISPOSITIONS_SQL, ()),
]

# Queries stamped with processing time: compared on every other column.
TIMED = ["reconciliation_timestamp"]
TIMED_CASES = [
    (rep.customers_loaded, rep.CUSTOMERS_LOADED_SQL, (), TIMED),
    (rep.resources_failed, rep.RESOURCES_FAILED_SQL, (), TIMED),
    (rep.batches_rejected, rep.BATCHES_REJECTED_SQL, (), TIMED),
    (rep.resources_dead_lettered, rep.RESOURCES_DEAD_LETTERED_SQL, (), TIMED + ["migration_timestamp"]),
    (rep.postings_rejected, rep.POSTINGS_REJECTED_SQL, (), TIMED + ["migration_timestamp"]),
    (rep.postings_dead_lettered, rep.POSTINGS_DEAD_LETTERED_SQL, (), TIMED + ["migration_timestamp"]),
    (load.customer_load_messages, load.CUSTOMER_MESSAGE_BATCHES_SQL, (), ["value"]),
    (load.account_load_messages, load.ACCOUNT_MESSAGE_BATCHES_SQL, (), ["value"]),
    (load.posting_load_messages, load.PENDING_TRANSFER_REQUESTS_SQL, (), ["value"]),
    (load.retry_load_messages, load.RETRY_RESOURCES_SQL, (), ["value"]),
]


@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder", "mid_folder"])
def test_matches_sql(spark, request, which, job, sql, json_cols):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, json_columns=json_cols)


@pytest.mark.parametrize("job,sql,json_cols,ignore", TIMED_CASES, ids=[c[0].__name__ for c in TIMED_CASES])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder", "mid_folder"])
def test_matches_sql_apart_from_processing_time(spark, request, which, job, sql, json_cols, ignore):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, json_columns=json_cols, ignore=ignore)
