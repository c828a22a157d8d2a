"""Export reports as Excel workbooks with a detail sheet and a summary sheet.

A report that exceeds the sheet row limit is split into multiple workbooks (volumes), written in parallel.
Each volume has its own summary and total, followed by the grand total for the whole report. Report
exports return one row per report, regardless of splitting, with its keys, ``workbooks``,
``detail_rows``, ``summary_rows`` and both totals.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from billmill.functions import paths
from billmill.functions.columns import ColumnOrName
from billmill.operators.joins import join_lookup
from billmill.operators.numbering import number_lines
from billmill.operators.share import (
    get_filed_reports,
    get_report_lines,
    with_formatted_tax_ids,
    with_report_names,
)
from billmill.operators.sheets import ORDER_REPORT_SHEET, SUMMARY_SHEET
from billmill.operators.summaries import (
    to_partial_aggregates,
    compute_subtotals,
    summarize_with_totals,
)
from billmill.schema import (
    REPORT_CAPTIONS,
    SUMMARY_AMOUNT_FIELDS,
    SUMMARY_CAPTIONS,
    SUMMARY_KEYS,
)
from billmill.sources.files import Folder
from billmill.sources.listings import list_folders, move_to_superseded
from billmill.sources.workbook_writer import MAX_SHEET_ROWS, Sheet, write_workbooks
from billmill.workspace import materialize, materialize_with_metrics, new_run_folder

VOLUME_MARKER = "~volume"
GRAND_TOTAL_LABEL = "TOTAL GERAL"

# In the worst case, a volume's summary has one row per line, plus the header and two total rows.
MAX_VOLUME_LINES = MAX_SHEET_ROWS - 3
# Reserve space in the file name for the volume marker, volume number and extension.
MAX_STEM_BYTES = paths.MAX_NAME_BYTES - 25


class ReportKind(NamedTuple):
    """A report's detail sheet name and file ``family`` key. New files supersede same-family files in their folder."""

    sheet: str
    family: Callable[[ColumnOrName], Column]


def _volume_stem(file_name: ColumnOrName) -> Column:
    """Return the file name stem for a report's additional volumes, given the name of any of its volumes."""
    return paths.safe_file_name(
        regexp_replace(file_name, rf"({VOLUME_MARKER}\d+)?\.xlsx\z", ""), MAX_STEM_BYTES
    )


CONSOLIDATION = ReportKind(
    "RELATÓRIO",
    lambda name: when(paths.is_consolidation(name), paths.CONSOLIDATION_PREFIX),
)
ORDER_REPORT = ReportKind(
    ORDER_REPORT_SHEET.name,
    lambda name: when(paths.is_data_file(name), _volume_stem(name)),
)


@dataclass(frozen=True)
class WorkbookExport:
    """Writes workbooks under ``folder``, overwriting files with the same name.

    Stale report volumes, and consolidations with a different name in the same folder, are moved to
    that folder's ``superseded`` subfolder.
    """

    folder: str
    lines_per_workbook: int = MAX_SHEET_ROWS - 1

    def share_consolidations(self, share: DataFrame, lines: DataFrame) -> DataFrame:
        """Write one consolidation per share ``folder`` with report lines, named after its first line's client."""
        path_segments = (
            paths.folder_client("folder"),
            substring_index("folder", "/", -1),
            col("report_name"),
        )
        reports = with_report_names(get_filed_reports(share), lines)
        reports = materialize(
            reports.select(
                "share_id", "folder", _report_path(*path_segments).alias("report")
            ),
            "named-reports",
        )
        detail = with_formatted_tax_ids(
            get_report_lines(reports, lines, "folder", "report")
        )
        partial_aggs = get_report_lines(
            reports, compute_subtotals(lines, ["share_id"]), "folder", "report"
        )
        return self._write(detail, partial_aggs, ["folder"], "share_id", CONSOLIDATION)

    def cycle_consolidations(self, detail: DataFrame) -> DataFrame:
        """Write ``{client}/{month}/CONSOLIDADO_{client}.xlsx`` for each client and month in the billing cycle."""
        keys = ["client_folder", "month_year"]
        detail = detail.withColumn(
            "report", _report_path(*keys, paths.consolidation_name("client_folder"))
        )
        return self._write(
            detail, to_partial_aggregates(detail), keys, "file_id", CONSOLIDATION
        )

    def orders(self, detail: DataFrame) -> DataFrame:
        """Write ``{client}/{month}/{order}_{client}.xlsx`` for each order in the billing cycle."""
        keys = ["order_number", "client_folder", "month_year"]
        file_name = concat(
            concat_ws("_", "order_number", "client_folder"), lit(paths.WORKBOOK_SUFFIX)
        )
        detail = detail.withColumn(
            "report", _report_path("client_folder", "month_year", file_name)
        )
        return self._write(
            detail, to_partial_aggregates(detail), keys, "file_id", ORDER_REPORT
        )

    def deliveries(self, detail: DataFrame) -> DataFrame:
        """Write a workbook for each order in ``detail``, using its ``target_path`` unchanged."""
        detail = detail.withColumn("report", col("target_path"))
        return self._write(
            detail,
            to_partial_aggregates(detail),
            ["order_number"],
            "file_id",
            ORDER_REPORT,
        )

    def any_table(self, df: DataFrame, name: str) -> DataFrame:
        """Export a DataFrame of scalar columns to ``{name}-{part}.xlsx`` files, with column names as headers.

        The rows are staged as Parquet files that each fit in one sheet, and each file is converted
        to a workbook. Returns each workbook's ``path`` and ``row_counts``.
        """
        spark = df.sparkSession
        staging_path = new_run_folder(df.sparkSession, "sheets")
        df.hint("rebalance").write.option(
            "maxRecordsPerFile", self.lines_per_workbook
        ).parquet(staging_path)
        part_id = regexp_replace(
            "_metadata.file_name", r"\Apart-(\d+)-.*c(\d+)\..*", "$1-$2"
        )
        rows_with_paths = spark.read.parquet(staging_path).select(
            "*",
            concat(lit(f"{name}-"), part_id, lit(paths.WORKBOOK_SUFFIX)).alias("path"),
            col("_metadata.row_index").alias("_row"),
        )
        sheet = Sheet(
            ORDER_REPORT_SHEET.name,
            rows_with_paths,
            {column: column for column in df.columns},
            ["_row"],
        )
        return materialize(write_workbooks([sheet], self.folder), "workbooks")

    def _write(
        self,
        detail: DataFrame,
        partial_aggs: DataFrame,
        keys: list[str],
        id_column: str,
        kind: ReportKind,
    ) -> DataFrame:
        """Write one report per ``keys``, ordered by ``id_column`` and row. ``report`` is the first volume's path."""
        summary = summarize_with_totals(
            partial_aggs.withColumn("lines", col("line_count")),
            [*keys, "report"],
            ["lines"],
        )
        summary, metrics = materialize_with_metrics(
            summary, "workbook-summaries", longest=F.max("lines")
        )
        reports = summary.groupBy(*keys, "report").agg(
            F.max("lines").alias("lines"),
            count_if(col("row_kind") == "GROUP").alias("summary_rows"),
            *(
                F.max(when(col("row_kind") == "TOTAL", col(name))).alias(name)
                for name in SUMMARY_AMOUNT_FIELDS
            ),
        )
        detail, summary = (
            df.withColumn("path", col("report"))
            for df in (detail, summary.drop(*keys, "lines"))
        )
        if (metrics["longest"] or 0) > min(self.lines_per_workbook, MAX_VOLUME_LINES):
            detail, summary = self._in_volumes(detail, summary, reports, id_column)

        label = when(col("row_kind") == "GROUP", col("projeto")).otherwise(
            col("row_kind")
        )
        sheets = [
            Sheet(kind.sheet, detail, REPORT_CAPTIONS, (id_column, "row_no")),
            Sheet(
                SUMMARY_SHEET,
                summary.withColumn("projeto", label),
                SUMMARY_CAPTIONS,
                ("row_kind", *SUMMARY_KEYS),
            ),
        ]
        is_first_export = Folder(detail.sparkSession, self.folder).is_empty(".")
        written = materialize(write_workbooks(sheets, self.folder), "workbooks")
        if not is_first_export:
            self._supersede_others(written, kind)

        volumes = written.join(summary.filter("row_kind = 'TOTAL'"), "path").groupBy(
            "report"
        )
        counts = volumes.agg(
            count("*").alias("workbooks"),
            F.sum(col("row_counts")[0]).alias("detail_rows"),
        )
        receipts = counts.join(reports, "report")
        return receipts.select(
            *keys, "workbooks", "detail_rows", "summary_rows", *SUMMARY_AMOUNT_FIELDS
        )

    def _in_volumes(
        self, detail: DataFrame, summary: DataFrame, reports: DataFrame, id_column: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return detail and summary rows with oversized reports split into volumes. Only their lines are numbered."""
        is_oversized = (col("lines") > self.lines_per_workbook) | (
            col("summary_rows") > MAX_SHEET_ROWS - 2
        )
        oversized_reports = materialize(
            reports.filter(is_oversized).select("report", *SUMMARY_AMOUNT_FIELDS),
            "long-reports",
        )
        lines_to_split = join_lookup(detail, oversized_reports, ["report"], "left_semi")
        volume = ceil(col("position") / min(self.lines_per_workbook, MAX_VOLUME_LINES))
        folder, name = _split_path("report")
        volume_path = format_string(
            f"%s/%s{VOLUME_MARKER}%d{paths.WORKBOOK_SUFFIX}",
            folder,
            _volume_stem(name),
            volume,
        )
        volume_detail = number_lines(
            lines_to_split, id_column, "position", within=["report"]
        )
        volume_detail = volume_detail.withColumn(
            "path", when(volume > 1, volume_path).otherwise(col("report"))
        )
        volume_detail = materialize(volume_detail.drop("position"), "volumes")

        volume_summary = summarize_with_totals(
            to_partial_aggregates(volume_detail), ["report", "path"]
        )
        grand_totals = (
            volume_detail.select("report", "path")
            .distinct()
            .join(oversized_reports, "report")
        )
        volume_summary = volume_summary.unionByName(
            grand_totals.withColumn("row_kind", lit(GRAND_TOTAL_LABEL)),
            allowMissingColumns=True,
        )
        detail, summary = (
            join_lookup(df, oversized_reports, ["report"], "left_anti")
            for df in (detail, summary)
        )
        return detail.unionByName(volume_detail), summary.unionByName(volume_summary)

    def _supersede_others(self, written: DataFrame, kind: ReportKind) -> None:
        current = written.select(*_split_path("path")).toDF("folder", "file_name")
        existing = list_folders(self.folder, current).filter("NOT is_folder")
        current, existing = (
            files.withColumn("family", kind.family("file_name"))
            for files in (current, existing)
        )
        candidates = existing.join(current, ["folder", "family"], "left_semi")
        move_to_superseded(
            self.folder,
            materialize(
                candidates.join(current, ["folder", "file_name"], "left_anti"),
                "outdated",
            ),
        )


def _split_path(path: str) -> tuple[Column, Column]:
    return regexp_replace(path, r"/[^/]*+\z", ""), substring_index(path, "/", -1)


def _report_path(
    client: ColumnOrName, month: ColumnOrName, file_name: Column
) -> Column:
    """Build a report's path, sanitizing only the segments that are not valid file names."""
    file_name = coalesce(
        file_name, lit(paths.CONSOLIDATION_PREFIX + paths.WORKBOOK_SUFFIX)
    )
    sanitized_name = concat(paths.safe_file_name(file_name), lit(paths.WORKBOOK_SUFFIX))
    file_name = when(paths.is_valid_file_name(file_name), file_name).otherwise(
        sanitized_name
    )
    return concat_ws(
        "/", paths.safe_file_name(client), paths.safe_file_name(month), file_name
    )
