"""Each job against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from feedloom.plans import audits, extract, files, incoming, market, profiles, runs, transform, upkeep
from tests.compare import duck, rows_equal

CASES = {
    "recent_month_folders": (files.recent_month_folders, files.RECENT_MONTH_FOLDERS_SQL),
    "first_files_per_folder": (files.first_files_per_folder, files.FIRST_FILES_PER_FOLDER_SQL),
    "select_feed_files": (files.select_feed_files, files.SELECTED_FEED_FILES_SQL),
    "unseen_feed_files": (files.unseen_feed_files, files.UNSEEN_FEED_FILES_SQL),
    "lookback_bounds": (files.lookback_bounds, files.LOOKBACK_BOUNDS_SQL),
    "ensure_warehouse_table": (files.ensure_warehouse_table, files.WAREHOUSE_TABLE_DECLARATION_SQL),
    "history_in_window": (extract.history_in_window, extract.HISTORY_IN_WINDOW_SQL),
    "extract_new_postings": (extract.extract_new_postings, extract.NEW_POSTINGS_OF_SELECTED_FILES_SQL),
    "unknown_feed_rows": (extract.unknown_feed_rows, extract.UNKNOWN_FEED_ROWS_SQL),
    "quarantine_corrupt_records": (extract.quarantine_corrupt_records, extract.CORRUPT_RECORDS_SQL),
    "read_selected_feed": (extract.read_selected_feed, extract.SELECTED_FEED_RECORDS_SQL),
    "staged_delta_roundtrip": (extract.staged_delta_roundtrip, extract.NEW_RECORDS_OF_SELECTED_FILES_SQL),
    "null_counts_wide": (profiles.null_counts_wide, profiles.FEED_NULL_COUNTS_WIDE_SQL),
    "incoming_line_rejects": (extract.incoming_line_rejects, extract.INCOMING_LINE_REJECTS_SQL),
    "parse_incoming_lines": (extract.parse_incoming_lines, extract.PARSED_INCOMING_LINES_SQL),
    "null_counts_by_column": (profiles.null_counts_by_column, profiles.FEED_NULL_COUNTS_SQL),
    "null_percentages": (profiles.null_percentages, profiles.FEED_NULL_PERCENTAGES_SQL),
    "top_null_columns": (profiles.top_null_columns, profiles.TOP_NULL_COLUMNS_SQL),
    "feed_null_profile": (profiles.feed_null_profile, profiles.NOTEBOOK_FILE_NULL_PROFILE_SQL),
    "null_percentages_by_folder": (profiles.null_percentages_by_folder, profiles.NULL_PERCENTAGES_BY_FOLDER_SQL),
    "posting_versions": (audits.posting_versions, audits.POSTING_VERSIONS_SQL),
    "late_feed_rows": (audits.late_feed_rows, audits.LATE_FEED_ROWS_SQL),
    "discarded_posting_updates": (audits.discarded_posting_updates, audits.DISCARDED_POSTING_UPDATES_SQL),
    "warehouse_duplicate_keys": (audits.warehouse_duplicate_keys, audits.WAREHOUSE_DUPLICATE_KEYS_SQL),
    "stage_row_counts": (audits.stage_row_counts, audits.STAGE_ROW_COUNTS_SQL),
    "normalize_postings": (transform.normalize_postings, transform.KEPT_POSTING_VERSIONS_SQL),
    "scheduled_feed_load": (runs.scheduled_feed_load, runs.SCHEDULED_LOAD_SQL),
    "trial_month_load": (runs.trial_month_load, runs.TRIAL_MONTH_LOAD_SQL),
    "load_clean_postings": (runs.load_clean_postings, runs.WHOLE_FEED_LOAD_SQL),
    "window_miss_reloads": (audits.window_miss_reloads, audits.WINDOW_MISS_RELOADS_SQL),
    "feed_row_reconciliation": (audits.feed_row_reconciliation, runs.SCHEDULED_RUN_OUTCOMES_SQL),
    "incoming_batch_load": (incoming.incoming_batch_load, incoming.INCOMING_LOAD_SQL),
    "contract_violations": (transform.contract_violations, transform.CONTRACT_BREACHES_SQL),
    "cleaned_null_profile": (transform.cleaned_null_profile, transform.CLEANED_NULL_PROFILE_SQL),
    "clipped_values_report": (audits.clipped_values_report, audits.CLIPPED_VALUES_SQL),
    "load_ledger_gaps": (audits.load_ledger_gaps, audits.LOAD_LEDGER_GAPS_SQL),
    "salary_benchmarks": (market.salary_benchmarks, market.SALARY_BENCHMARKS_SQL),
    "open_postings_by_month": (market.open_postings_by_month, market.OPEN_POSTINGS_BY_MONTH_SQL),
    "skill_demand_by_profession": (market.skill_demand_by_profession, market.SKILL_DEMAND_BY_PROFESSION_SQL),
    "hiring_campaigns": (market.hiring_campaigns, market.HIRING_CAMPAIGNS_SQL),
    "website_delivery_changes": (audits.website_delivery_changes, audits.WEBSITE_DELIVERIES_SQL),
    "posting_change_history": (upkeep.posting_change_history, upkeep.POSTING_CHANGE_HISTORY_SQL),
    "repair_duplicate_loads": (upkeep.repair_duplicate_loads, upkeep.REPAIRED_DUPLICATES_SQL),
    "add_undeclared_fields": (upkeep.add_undeclared_fields, upkeep.ADDED_FIELDS_SQL),
    "unexpected_fields_report": (extract.unexpected_fields_report, extract.UNDECLARED_FIELDS_SQL),
}
# Two versions of one key with equal date and sequence number are interchangeable;
# the odd tables hold such a pair whose payloads differ, which moves a NULL count.
TIE_SENSITIVE = {"cleaned_null_profile"}
# The load checks restate the standard contract's widths, so they hold for it only.
STANDARD_CONTRACT_ONLY = {
    "scheduled_feed_load", "trial_month_load", "load_clean_postings", "window_miss_reloads",
    "feed_row_reconciliation",
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), scale)
    if scale == "odd" and name in STANDARD_CONTRACT_ONLY:
        pytest.skip("the odd tables change the contract's widths")
    if scale == "odd" and name in TIE_SENSITIVE:
        pytest.skip("the odd tables hold versions tied on date and sequence number")
    job, sql = CASES[name]
    got = job(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    ok, why = rows_equal(got, want)
    assert ok, f"{name} at {scale}: {why}"
