"""Plans for the report share: staging inventory, report routing and monthly client consolidation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from billmill.jobs.export import WorkbookExport
from billmill.jobs.share import (
    Consolidations,
    FiledReports,
    OrderWorkbooks,
    merge_staged,
    write_inventory,
)
from billmill.operators import share
from billmill.operators.sheets import (
    ORDER_REPORT_SHEET,
    SUMMARY_SHEET,
    extract_stated_totals,
)
from billmill.operators.summaries import reconcile, with_formatted_amounts
from billmill.sources.inputs import read_input, read_inputs
from billmill.sources.tables import Table
from billmill.workspace import resolve_output_folder

SHARE_TABLES = ("share_files", "report_lines")


def file_inventory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """List the order files in the staging area with their sizes and timestamps.

    Writes the result to ``inventory_{yyyyMMdd_HHmmss}``, using ``run_time`` (default: now) as the suffix.
    """
    files_df = read_input(spark, data_dir, "share_files")
    return write_inventory(
        files_df, resolve_output_folder(spark, output), run_time or datetime.now()
    )


def client_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order number and client from report file names, their only source for older files.

    ``12_AB_C.xlsx`` yields order 12, ``client_full`` ``AB_C`` and ``client_short`` ``AB``.
    """
    return share.parse_file_names(read_input(spark, data_dir, "share_files"))


def share_workbook_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the Excel order reports on the share as report lines, skipping unreadable files.

    Columns are matched by header, and numeric cells use their stored values. Lines are written to
    ``report_lines`` in ``output``, so that folder can be used as the consolidation's data directory.
    Reports with a missing or corrupt detail sheet are recorded in ``unread_reports``.
    """
    workbooks = OrderWorkbooks(
        *read_inputs(spark, data_dir, "share_files", "share_workbooks")
    )
    return workbooks.land(resolve_output_folder(spark, output))


def workbook_summary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each order workbook's client-facing summary totals against the sum of its detail lines.

    Totals diverge when lines are edited after the summary is generated. Returns one row per workbook that has
    lines, with both sets of totals and a ``status``: ``ok``, ``differs``, or ``no_total`` if no total is readable.
    """
    files_df, contents_df = read_inputs(
        spark, data_dir, "share_files", "share_workbooks"
    )
    workbooks = OrderWorkbooks(
        files_df, contents_df, (ORDER_REPORT_SHEET.name, SUMMARY_SHEET)
    )
    return share.audit_summaries(
        workbooks.reports, workbooks.lines, extract_stated_totals(workbooks.books.rows)
    )


def accrued_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the gross amount billed to date for each folder of order reports.

    Consolidated reports are excluded to avoid double counting. ``unread_count`` is the number of
    lines omitted from the sum because their gross amount is missing or unparseable.
    """
    return share.sum_gross_by_folder(*read_inputs(spark, data_dir, *SHARE_TABLES))


def merge_staged_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine all staged order reports into a single table for review.

    ``position`` is a consecutive, 1-based row number in listing order. Overwrites the
    ``staged_orders`` table.
    """
    target_table = Table(spark, f"{resolve_output_folder(spark, output)}/staged_orders")
    return merge_staged(*read_inputs(spark, data_dir, *SHARE_TABLES), target_table)


def route_client_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route staged order reports to their client and month folders, replacing older copies.

    The client comes from the file name and the month from the modification time. Lines are written
    to ``filed_reports``, leaving other reports unchanged. Returns each staged report's
    ``target_folder`` and whether it ``replaces`` an existing file.
    """
    filed_reports = FiledReports(
        spark, f"{resolve_output_folder(spark, output)}/filed_reports"
    )
    targets_df = filed_reports.file_staged(*read_inputs(spark, data_dir, *SHARE_TABLES))
    return targets_df.select(
        "share_id",
        "file_name",
        "client",
        "month_year",
        "target_folder",
        "replaces",
        "line_count",
    )


def client_folder_provisioning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the client and month folders required by the inbox extracts, and whether each exists.

    Overwrites the ``client_months`` table. ``client_exists`` is false for a client that is new to
    the share, which often indicates a misspelled name.
    """
    required_folders_df = share.get_required_folders(
        *read_inputs(spark, data_dir, "extract_files", "extract_lines", "share_files")
    )
    return Table(
        spark, f"{resolve_output_folder(spark, output)}/client_months"
    ).replace(required_folders_df)


def consolidated_report_detail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate filed reports into one client-facing detail report per client and month.

    Tax IDs are formatted for display, and each report is named after the client on its first line.
    Overwrites ``consolidated_detail``. Reports with no readable lines are recorded in ``skipped_reports``.
    """
    return Consolidations(spark, resolve_output_folder(spark, output)).write_details(
        *read_inputs(spark, data_dir, *SHARE_TABLES)
    )


def consolidated_report_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate each client's monthly consolidation by project, site and contract, with a grand total.

    Lines missing any grouping key are excluded; :func:`reconcile_totals` reports the excluded amounts.
    Overwrites ``consolidated_summary`` with the ``GROUP`` rows and one ``TOTAL`` row per folder.
    """
    consolidations = Consolidations(spark, resolve_output_folder(spark, output))
    return consolidations.write_summaries(
        *read_inputs(spark, data_dir, *SHARE_TABLES)
    ).drop("line_count")


def consolidation_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally rebuild consolidations that are missing or older than their order reports.

    Only the affected folders are overwritten in ``consolidated_detail``.
    Returns each folder's ``state`` (``missing``, ``stale`` or ``current``) and ``lines_written``.
    """
    return Consolidations(spark, resolve_output_folder(spark, output)).refresh_details(
        *read_inputs(spark, data_dir, *SHARE_TABLES)
    )


def client_workbook_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each client's monthly consolidation as an Excel workbook with detail and summary sheets.

    Files contain the output of :func:`consolidated_report_detail`, are named by ``report_name``, and replace
    earlier consolidations in ``workbooks/{client}/{month}``. A folder that exceeds the sheet row limit is split
    across workbooks. Returns one row per consolidation, with its row counts and both totals formatted as BRL.
    """
    export = WorkbookExport(f"{resolve_output_folder(spark, output)}/workbooks")
    exported_df = export.share_consolidations(
        *read_inputs(spark, data_dir, *SHARE_TABLES)
    )
    return with_formatted_amounts(exported_df).select(
        "folder", "detail_rows", "summary_rows", "gerado_text", "faturado_text"
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the summary and detail totals of each consolidation.

    Summaries exclude lines missing a project, site or contract, so the summary total can be lower
    than the detail total. A folder is ``balanced`` if its excluded amounts are zero.
    """
    return reconcile(
        share.compute_filed_subtotals(*read_inputs(spark, data_dir, *SHARE_TABLES)),
        ["folder"],
    )


def misfiled_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order reports stored in another client's folder, before they are sent to the wrong client.

    Returns each misfiled report with both client names, its line count and its ordered amount.
    """
    return share.find_misfiled_reports(*read_inputs(spark, data_dir, *SHARE_TABLES))
