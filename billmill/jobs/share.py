"""Jobs that file, merge and consolidate the order reports on the file share."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnull, length, lit, when

from billmill.functions import paths
from billmill.jobs.export import WorkbookExport
from billmill.operators.joins import join_lookup
from billmill.operators.latest import keep_latest
from billmill.operators.numbering import number_lines
from billmill.operators.share import (
    build_consolidated_detail,
    get_consolidation_states,
    get_filed_reports,
    compute_filed_subtotals,
    resolve_filing_targets,
    list_workbooks,
    get_report_lines,
    find_reports_without_lines,
    get_staged_reports,
    with_line_counts,
)
from billmill.operators.sheets import (
    ORDER_REPORT_SHEET,
    filter_data_sheet,
    report_lines,
)
from billmill.operators.summaries import summarize_with_totals
from billmill.schema import REPORT_LINES
from billmill.session import WHOLE_FILE_SETTINGS, default_settings
from billmill.sources.inputs import get_input_path
from billmill.sources.layout import TableLayout
from billmill.sources.listings import list_share, read_report_lines
from billmill.sources.tables import KeyedTable, Table
from billmill.sources.workbook_reader import read_workbooks
from billmill.workspace import materialize, run_concurrently

FOLDER_LAYOUT = TableLayout(partition_by=["month_year"], cluster_by=["folder"])
FOLDER_LINES_LAYOUT = TableLayout(
    partition_by=["month_year"], cluster_by=["folder"], sort_by=["share_id", "row_no"]
)


def write_inventory(share: DataFrame, output: str, run_time: datetime) -> DataFrame:
    """Write the staging area's file listing to a table named with the run timestamp."""
    return Table(
        share.sparkSession, f"{output}/inventory_{run_time:%Y%m%d_%H%M%S}"
    ).replace(list_workbooks(share))


def merge_staged(share: DataFrame, lines: DataFrame, target_table: Table) -> DataFrame:
    """Overwrite ``target_table`` with the lines of all staged reports, numbered by ``position`` in listing order."""
    return target_table.replace(
        number_lines(
            get_report_lines(get_staged_reports(share), lines), "share_id", "position"
        )
    )


def refresh_workbooks(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Rebuild each folder's consolidated workbook on the file share at ``root`` if it is missing or stale.

    Only the order reports in those folders are parsed. Reports with no lines are recorded in the
    ``skipped_reports`` table under ``output``. Returns one row per consolidation written.
    """
    share = materialize(list_share(spark, root), "share-listing")
    reports = _get_reports_in_folders(
        _get_outdated_folders(get_consolidation_states(share)), share
    )
    lines = materialize(read_report_lines(root, reports), "report-lines")
    Consolidations(spark, output).skipped.replace(
        find_reports_without_lines(reports, lines)
    )
    return WorkbookExport(f"{root}/{paths.REPORTS}").share_consolidations(
        reports, lines
    )


class FiledReports:
    """Table of report lines filed in client and month folders, keyed by ``folder`` and ``file_name``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, ("folder", "file_name"), layout=FOLDER_LINES_LAYOUT
        )

    def take_over(self, share: DataFrame, lines: DataFrame) -> None:
        """Bootstrap the table from the reports already filed on the share. No-op if the table exists."""
        if not self.table.exists():
            self._put(get_filed_reports(share), lines)

    def file_staged(self, share: DataFrame, lines: DataFrame) -> DataFrame:
        """Upsert the staged reports and return the target folder of each.

        A report overwrites any report with the same name in the target folder, even if it has no lines.
        """
        targets = materialize(
            with_line_counts(resolve_filing_targets(share), lines), "filing"
        )
        self._put(targets.withColumn("folder", col("target_folder")), lines)
        return targets

    def _put(self, reports: DataFrame, lines: DataFrame) -> None:
        keys = self.table.keys
        order_by = ("modified_at", "share_id")
        latest_reports = keep_latest(reports.select(*keys, *order_by), keys, order_by)
        self.table.put(
            _with_month(get_report_lines(latest_reports, lines, *keys)),
            clearing=reports,
        )


class OrderWorkbooks:
    """A share's order reports, parsed once from the ``content`` fetched for each ``share_id``."""

    def __init__(
        self,
        share: DataFrame,
        contents: DataFrame,
        sheets: Sequence[str] = (ORDER_REPORT_SHEET.name,),
    ):
        self.reports = share.filter(paths.is_order_report("file_name"))
        fetched = contents.filter(length("content") > 0).join(
            self.reports, "share_id", "left_semi"
        )
        self._fetched = fetched.withColumnRenamed("share_id", "workbook_id")
        self.books = read_workbooks(self._fetched, sheets)
        self.lines = report_lines(self.books.rows)

    def land(self, output: str) -> DataFrame:
        """Overwrite the ``report_lines`` and ``unread_reports`` tables under ``output`` and return the lines."""
        spark = self.reports.sparkSession
        with default_settings(spark, WHOLE_FILE_SETTINGS):
            Table(spark, f"{output}/unread_reports").replace(self.unread())
        return Table(
            spark, get_input_path(output, "report_lines"), REPORT_LINES
        ).replace(self.lines)

    def unread(self) -> DataFrame:
        """Return reports with no detail sheet and the ``reason``: ``no_content``, ``unreadable`` or ``no_sheet``."""
        sheet_name = ORDER_REPORT_SHEET.name
        read_errors = self.books.unreadable.filter(
            coalesce("sheet_name", lit(sheet_name)) == sheet_name
        )
        reason = (
            when(isnull("fetched"), "no_content")
            .when(isnull("error"), "no_sheet")
            .otherwise("unreadable")
        )
        return (
            self.reports.withColumn("workbook_id", col("share_id"))
            .join(
                filter_data_sheet(self.books.sheets, ORDER_REPORT_SHEET),
                "workbook_id",
                "left_anti",
            )
            .join(
                self._fetched.select("workbook_id", lit(True).alias("fetched")),
                "workbook_id",
                "left",
            )
            .join(read_errors, "workbook_id", "left")
            .select("share_id", "folder", "file_name", reason.alias("reason"), "error")
        )


class Consolidations:
    """Consolidated ``detail`` and ``summary`` tables by client and month folder, plus ``skipped`` empty reports."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.detail = KeyedTable(
            spark,
            f"{output}/consolidated_detail",
            ["folder"],
            layout=FOLDER_LINES_LAYOUT,
        )
        self.summary = Table(
            spark, f"{output}/consolidated_summary", layout=FOLDER_LAYOUT
        )
        self.skipped = Table(spark, f"{output}/skipped_reports")

    def write_details(self, share: DataFrame, lines: DataFrame) -> DataFrame:
        """Rebuild the detail table for all folders and return its rows."""
        reports = get_filed_reports(share)
        detail, _ = run_concurrently(
            self.spark,
            lambda: self.detail.replace(
                _with_month(build_consolidated_detail(reports, lines))
            ),
            lambda: self.skipped.replace(find_reports_without_lines(reports, lines)),
        )
        return detail.drop("month_year")

    def write_summaries(self, share: DataFrame, lines: DataFrame) -> DataFrame:
        """Rebuild the summary table for all folders and return its rows."""
        summaries = summarize_with_totals(
            compute_filed_subtotals(share, lines), ["folder"]
        )
        return self.summary.replace(_with_month(summaries)).drop("month_year")

    def refresh_details(self, share: DataFrame, lines: DataFrame) -> DataFrame:
        """Upsert detail rows for missing and stale folders only. Return each folder's state and ``lines_written``."""
        states = materialize(get_consolidation_states(share), "folder-states")
        outdated_folders = _get_outdated_folders(states)
        reports = _get_reports_in_folders(outdated_folders, share)
        written_lines = self.detail.put(
            _with_month(build_consolidated_detail(reports, lines)),
            clearing=outdated_folders,
        )
        line_counts = written_lines.groupBy("folder").agg(
            count("*").alias("lines_written")
        )
        return states.join(line_counts, "folder", "left").fillna({"lines_written": 0})


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month_year", paths.folder_month("folder"))


def _get_outdated_folders(states: DataFrame) -> DataFrame:
    return states.filter("state != 'current'").select("folder")


def _get_reports_in_folders(folders: DataFrame, share: DataFrame) -> DataFrame:
    return join_lookup(get_filed_reports(share), folders, ["folder"], "left_semi")
