"""List, file and consolidate order reports on the report share."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    min_by,
    when,
)

from billmill.functions import paths
from billmill.functions.dates import format_timestamp, month_key
from billmill.functions.numbers import amount_or_zero, parse_amount, total
from billmill.functions.tax_ids import format_tax_ids_within
from billmill.functions.text import file_form
from billmill.operators.joins import join_lookup
from billmill.operators.orders import filter_accepted_files
from billmill.operators.summaries import compute_subtotals
from billmill.schema import REPORT_FIELDS, REPORT_TAX_ID_FIELDS


def get_staged_reports(share: DataFrame) -> DataFrame:
    """Return the reports in the staging folder that are waiting to be filed."""
    return share.filter(
        (col("folder") == paths.STAGING) & paths.is_data_file("file_name")
    )


def get_filed_reports(share: DataFrame) -> DataFrame:
    """Return the order reports in client/month folders."""
    return share.filter(
        paths.is_client_month_folder("folder") & paths.is_order_report("file_name")
    )


def get_report_lines(
    reports: DataFrame, lines: DataFrame, *report_columns: str
) -> DataFrame:
    """Return the lines of the given reports, with ``report_columns`` joined from each report."""
    return join_lookup(lines, reports.select("share_id", *report_columns), ["share_id"])


def get_filed_lines(share: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of the reports from :func:`get_filed_reports`, with their ``folder``."""
    return get_report_lines(get_filed_reports(share), lines, "folder")


def compute_filed_subtotals(share: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute subtotals for :func:`get_filed_lines`, aggregating before the join to avoid shuffling lines."""
    return get_filed_lines(share, compute_subtotals(lines, ["share_id"]))


def with_line_counts(
    reports: DataFrame, lines: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add each report's ``line_count`` (zero if it has no lines) and any extra ``aggregates`` over its lines."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    counts = lines.groupBy("share_id").agg(count("*").alias("line_count"), *agg_exprs)
    return reports.join(counts, "share_id", "left").fillna({"line_count": 0})


def find_reports_without_lines(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the reports that are empty or could not be read."""
    return reports.join(lines.select("share_id").distinct(), "share_id", "left_anti")


def list_workbooks(share: DataFrame, root: str = paths.STAGING) -> DataFrame:
    """List the workbooks under ``root`` recursively, with their size and human-readable timestamps."""
    return share.filter(
        paths.is_within("folder", root) & paths.is_data_file("file_name")
    ).select(
        "share_id",
        col("file_name").alias("filename"),
        concat_ws("/", "folder", "file_name").alias("full_path_file"),
        col("size_bytes").alias("file_size"),
        format_timestamp("created_at").alias("create_date"),
        format_timestamp("modified_at").alias("modified_date"),
    )


def parse_file_names(share: DataFrame) -> DataFrame:
    """Parse the order number and client from each workbook's file name. A name without ``_`` has no client."""
    has_client = col("file_name").contains("_")
    return share.filter(paths.is_data_file("file_name")).select(
        "share_id",
        "file_name",
        paths.named_order("file_name").alias("order_number"),
        when(has_client, paths.named_client("file_name")).alias("client_full"),
        when(has_client, paths.named_client_short("file_name")).alias("client_short"),
    )


def sum_gross_by_folder(share: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum the gross value of the order reports in each folder, and count the missing or unparseable amounts."""
    amounts = lines.select("share_id", parse_amount("valor_bruto").alias("gross"))
    reports = share.filter(paths.is_order_report("file_name"))
    return (
        with_line_counts(
            reports, amounts, readable=count("gross"), gross=F.sum("gross")
        )
        .groupBy("folder")
        .agg(
            count("*").alias("file_count"),
            F.sum("line_count").alias("line_count"),
            F.sum(col("line_count") - coalesce("readable", lit(0))).alias(
                "unread_count"
            ),
            total("gross").alias("total_valor_bruto"),
        )
    )


def resolve_filing_targets(share: DataFrame) -> DataFrame:
    """Resolve each staged report's ``target_folder`` and flag whether it ``replaces`` an existing file."""
    existing = share.select(
        col("folder").alias("target_folder"), "file_name", lit(True).alias("replaces")
    ).distinct()
    targets = (
        get_staged_reports(share)
        .withColumns(
            {
                "client": paths.named_client("file_name"),
                "month_year": month_key("modified_at"),
            }
        )
        .withColumn("target_folder", paths.client_month_folder("client", "month_year"))
    )
    return join_lookup(
        targets, existing, ["target_folder", "file_name"], "left"
    ).fillna({"replaces": False})


def with_report_names(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a ``report_name`` derived from each folder's first line. Reports in folders without lines are dropped."""
    client_names = lines.groupBy("share_id").agg(
        min_by("nome_do_cliente", "row_no").alias("client_name")
    )
    report_names = (
        reports.join(client_names, "share_id")
        .groupBy("folder")
        .agg(
            paths.consolidation_name(min_by("client_name", "share_id")).alias(
                "report_name"
            )
        )
    )
    return join_lookup(reports, report_names, ["folder"])


def with_formatted_tax_ids(lines: DataFrame) -> DataFrame:
    """Format the tax ids in report lines for display in a consolidated report."""
    return lines.withColumns(
        {field: format_tax_ids_within(field) for field in REPORT_TAX_ID_FIELDS}
    )


def build_consolidated_detail(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the detail lines of each folder's consolidated report, deriving its name from the folder's first line."""
    detail = with_formatted_tax_ids(
        get_report_lines(
            with_report_names(reports, lines), lines, "folder", "report_name"
        )
    )
    return detail.select("folder", "report_name", "share_id", "row_no", *REPORT_FIELDS)


def audit_summaries(
    reports: DataFrame, lines: DataFrame, stated_totals: DataFrame
) -> DataFrame:
    """Reconcile the detail totals of each non-empty report with the totals stated in its summary."""
    is_summarized = col("projeto").isNotNull() & col("obra").isNotNull()
    detail_totals = lines.groupBy("share_id").agg(
        count("*").alias("line_count"),
        total(when(is_summarized, col("valor_total_gerado"))).alias("detail_gerado"),
        total(when(is_summarized, col("vlr_total_faturamento"))).alias(
            "detail_faturado"
        ),
    )
    status = (
        when(expr("stated_gerado IS NULL OR stated_faturado IS NULL"), "no_total")
        .when(
            expr("stated_gerado = detail_gerado AND stated_faturado = detail_faturado"),
            "ok",
        )
        .otherwise("differs")
    )
    joined = (
        reports.select("share_id", "folder", "file_name")
        .join(detail_totals, "share_id")
        .join(stated_totals, "share_id", "left")
    )
    return joined.withColumn("status", status)


def get_consolidation_states(share: DataFrame) -> DataFrame:
    """Classify the consolidated report of each folder with order reports as ``missing``, ``stale`` or ``current``."""
    is_report = paths.is_order_report("file_name")
    reported_at = F.max(when(is_report, col("modified_at")))
    consolidated_at = F.max(
        when(paths.is_consolidation("file_name"), col("modified_at"))
    )
    state = when(consolidated_at.isNull(), "missing").when(
        reported_at > consolidated_at, "stale"
    )
    return (
        share.filter(paths.is_client_month_folder("folder"))
        .groupBy("folder")
        .agg(
            count_if(is_report).alias("report_count"),
            state.otherwise("current").alias("state"),
        )
        .filter("report_count > 0")
    )


def find_misfiled_reports(share: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the filed reports whose file name and folder disagree on the client, with line counts and totals."""
    misfiled = (
        get_filed_reports(share)
        .select(
            "share_id",
            "folder",
            "file_name",
            paths.folder_client("folder").alias("folder_client"),
            paths.named_client("file_name").alias("name_client"),
        )
        .filter("folder_client != name_client")
    )
    misfiled_totals = with_line_counts(
        misfiled, lines, valor_total_gerado=F.sum("valor_total_gerado")
    )
    return misfiled_totals.withColumn(
        "valor_total_gerado", amount_or_zero("valor_total_gerado")
    )


def get_required_folders(
    files: DataFrame, lines: DataFrame, share: DataFrame
) -> DataFrame:
    """Return the client/month folders that the inbox files require, flagging those that exist on the share."""
    client_names = lines.select("file_id", "nome_do_cliente").distinct()
    months = filter_accepted_files(files).select(
        "file_id", month_key("received_at").alias("month_year")
    )
    required = (
        join_lookup(client_names, months, ["file_id"])
        .select(file_form("nome_do_cliente").alias("client_folder"), "month_year")
        .filter("client_folder != ''")
        .distinct()
        .withColumn("folder", paths.client_month_folder("client_folder", "month_year"))
    )
    folders = (
        share.filter(col("folder").startswith(f"{paths.REPORTS}/"))
        .select("folder")
        .distinct()
    )
    clients = folders.select(
        paths.folder_client("folder").alias("client_folder")
    ).distinct()
    required = join_lookup(
        required,
        clients.withColumn("client_exists", lit(True)),
        ["client_folder"],
        "left",
    )
    required = join_lookup(
        required, folders.withColumn("folder_exists", lit(True)), ["folder"], "left"
    )
    return required.fillna(False)
