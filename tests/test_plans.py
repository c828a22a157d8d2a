"""Tests that every query with an exact result matches its reference SQL on realistic, edge-case and empty tables."""

import pytest

from billmill.plans import (
    clients,
    clients_sql,
    history,
    history_sql,
    ledger,
    ledger_sql,
    orders,
    orders_sql,
    quality,
    quality_sql,
    share,
    share_sql,
    sheets,
    sheets_sql,
    values,
    values_sql,
)
from tests.support import assert_matches_sql, settings

QUERIES = {
    orders.billing_cycle_run: orders_sql.CONSOLIDATED_NEW_ORDERS,
    orders.new_order_intake: orders_sql.NEW_ORDERS,
    orders.scheduled_order_delivery: orders_sql.ORDER_DELIVERIES,
    orders.order_report_detail: orders_sql.NEW_ORDER_DETAIL,
    orders.order_report_summary: orders_sql.NEW_ORDER_SUMMARIES,
    orders.order_workbook_export: orders_sql.ORDER_WORKBOOKS,
    orders.billing_summary: orders_sql.UNREPORTED_TOTALS,
    orders.order_key_clean: orders_sql.LINE_ORDER_NUMBERS,
    orders.new_orders_anti: orders_sql.LINES_NOT_IN_LEDGER,
    orders.stored_order_lines: orders_sql.LINES_IN_LEDGER,
    orders.missing_orders: orders_sql.ORDERS_NOT_IN_LEDGER,
    orders.order_exists_flag: orders_sql.ORDERS_PER_FILE,
    orders.dedup_natural_key: orders_sql.DEDUPLICATED_LINES,
    orders.exclude_clients: orders_sql.ORDER_OUTPUTS,
    orders.extract_counts: orders_sql.FILE_COUNTS,
    orders.extract_row_accounting: orders_sql.LINE_OUTCOMES,
    orders.extract_archive: orders_sql.ARCHIVE_OUTCOMES,
    ledger.scan_ledger: ledger_sql.LEDGER_ROWS,
    ledger.ledger_bulk_load: ledger_sql.LOADED_ROWS,
    ledger.ledger_append: ledger_sql.APPENDED_LEDGER,
    ledger.ledger_upsert: ledger_sql.MERGED_LEDGER,
    ledger.ledger_mirror_sync: ledger_sql.MIRRORED_ORDERS,
    ledger.delete_by_key: ledger_sql.UNDELETED_ROWS,
    ledger.ledger_apply_edits: ledger_sql.EDITED_ROWS,
    ledger.ledger_rebuild: ledger_sql.REBUILT_ORDERS,
    ledger.distinct_orders: ledger_sql.STORED_ORDERS,
    ledger.query_filter: ledger_sql.YEAR_END_ROWS,
    ledger.format_cells: ledger_sql.LEDGER_AS_TEXT,
    ledger.billing_summary_total: ledger_sql.LEDGER_TOTALS,
    ledger.union_by_name: ledger_sql.LINE_HISTORY,
    ledger.datamart_load: ledger_sql.MART_IDS,
    ledger.client_datamart_fanout: ledger_sql.CLIENT_SLICE_SIZES,
    share.file_inventory: share_sql.STAGING_INVENTORY,
    share.client_from_filename: share_sql.FILE_NAME_PARTS,
    share.accrued_billing: share_sql.GROSS_BY_FOLDER,
    share.merge_staged_orders: share_sql.NUMBERED_STAGED_LINES,
    share.route_client_month: share_sql.FILING_TARGETS,
    share.client_folder_provisioning: share_sql.NEEDED_FOLDERS,
    share.consolidated_report_detail: share_sql.CONSOLIDATED_LINES,
    share.consolidated_report_summary: share_sql.CONSOLIDATED_SUMMARIES,
    share.consolidation_refresh: share_sql.CONSOLIDATION_STATES,
    share.client_workbook_export: share_sql.CLIENT_WORKBOOKS,
    share.reconcile_totals: share_sql.RECONCILIATION,
    share.misfiled_reports: share_sql.MISFILED_REPORTS,
    sheets.header_promotion: sheets_sql.CAPTIONED_CELLS,
    sheets.normalize_name_extract: sheets_sql.FIELD_NAMES,
    sheets.normalize_name_strict: sheets_sql.STRICT_FIELD_NAMES,
    sheets.missing_columns: sheets_sql.MISSING_FIELDS,
    sheets.upload_validation: sheets_sql.UPLOAD_VALIDATION_RESULTS,
    sheets.upload_landing: sheets_sql.LANDED_UPLOADS,
    values.parse_br_number: values_sql.PARSED_AMOUNTS,
    values.parse_date_br: values_sql.PARSED_DATES,
    values.format_cnpj: values_sql.FORMATTED_TAX_IDS,
    values.format_brl: values_sql.FORMATTED_AMOUNTS,
    values.placeholders_to_null: values_sql.LINES_WITHOUT_PLACEHOLDERS,
    quality.extract_quarantine: quality_sql.LINE_VALIDATION_ERRORS,
    quality.extract_validation: quality_sql.FILE_VALIDATION_RESULTS,
    quality.extract_column_profile: quality_sql.COLUMN_PROFILES,
    quality.extract_ledger_drift: quality_sql.DRIFTED_ORDERS,
    quality.extract_resend_diff: quality_sql.RESEND_CHANGES,
    quality.ledger_report_coverage: quality_sql.REPORT_COVERAGE,
    quality.line_amount_audit: quality_sql.AMOUNT_MISMATCHES,
    quality.misaddressed_orders: quality_sql.MISADDRESSED_ORDERS,
    clients.sanitize_client_names: clients_sql.SAFE_NAMES,
    clients.client_enrichment: clients_sql.ENRICHED_LINES,
    clients.client_data_on_order_date: clients_sql.ENTRIES_ON_ORDER_DATE,
    clients.client_folder_collisions: clients_sql.FOLDER_COLLISIONS,
    clients.client_identity_groups: clients_sql.IDENTITY_GROUPS,
    clients.fuzzy_client_match: clients_sql.CLOSEST_FOLDERS,
    clients.near_duplicate_client_names: clients_sql.SIMILAR_NAME_PAIRS,
    history.client_monthly_statement: history_sql.MONTHLY_STATEMENTS,
    history.client_billing_bridge: history_sql.BILLING_BRIDGE,
    history.top_clients_by_month: history_sql.TOP_CLIENTS,
    history.unbilled_order_aging: history_sql.UNBILLED_ORDERS,
    history.late_billing_by_month: history_sql.BILLING_DELAYS,
    history.equipment_double_billing: history_sql.OVERLAPPING_ORDERS,
    history.equipment_billing_gaps: history_sql.BILLING_GAPS,
    history.equipment_billed_after_swap: history_sql.BILLED_AFTER_REPLACEMENT,
    history.equipment_replacement_chains: history_sql.REPLACEMENT_CHAINS,
}
parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES, ids=lambda query: query.__name__
)


@parametrize_queries
def test_realistic_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, QUERIES[query])


@parametrize_queries
def test_edge_case_tables_in_dst_time_zone(spark, awkward_dir, query):
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, QUERIES[query])


@parametrize_queries
def test_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, QUERIES[query])
