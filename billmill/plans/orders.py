"""Order queries: detect new orders in the inbox, build their reports and reconcile line counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from billmill.jobs.archive import ExtractArchive
from billmill.jobs.cycle import CLIENT_MONTH_KEYS, BillingCycle
from billmill.jobs.delivery import OrderDelivery
from billmill.jobs.export import WorkbookExport
from billmill.jobs.intake import Intake
from billmill.operators import orders, reports, summaries
from billmill.operators.orders import DELIVERY_KEY, LINE_KEY
from billmill.plans.ledger import working_ledger
from billmill.schema import (
    REPORT_CAPTIONS,
    REPORT_SOURCE_FIELDS,
    SUMMARY_KEYS,
    sort_in_ledger_order,
)
from billmill.sources.inputs import (
    read_input,
    read_inputs,
    read_full_extracts,
    read_full_extract_lines,
)
from billmill.sources.layout import TableLayout
from billmill.sources.tables import Table
from billmill.workspace import materialize, resolve_output_folder

INBOX_AND_LEDGER = ("extract_files", "extract_lines", "billed_ledger")


def billing_cycle_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the billing cycle end to end, from the inbox to the consolidations sent to clients.

    Writes a detail and a summary for each new order, organized by client and month, and adds them to
    the client's monthly consolidation. Stores the orders in the ledger and marks the extracts as
    processed. An interrupted run can be restarted. See :class:`BillingCycle` for the output tables.

    Returns the consolidated summaries: line count and ordered and invoiced amounts per client
    folder, month, project, site and contract.
    """
    output = resolve_output_folder(spark, output)
    cycle = BillingCycle(spark, working_ledger(spark, data_dir, output), output)
    cycle.run(*read_full_extracts(spark, data_dir))
    return cycle.consolidations()


def new_order_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest inbox orders that are not yet in the ledger, so that each is billed exactly once.

    Writes their full lines to ``order_lines``, writes lines without a valid order number to
    ``rejected_lines``, and appends the orders to the ledger. A rerun finds no new orders.

    Returns one row per new order, with its source file, line count and client, folder and report
    names. The client is taken from the order's first line.
    """
    output = resolve_output_folder(spark, output)
    intake = Intake(spark, working_ledger(spark, data_dir, output), output)
    intake.run(*read_full_extracts(spark, data_dir))
    return intake.orders.read().drop("month_year")


def scheduled_order_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new orders, format their reports and deliver each to the best-matching client folder.

    The archive folders were named manually, so clients are fuzzy matched to them by edit distance.
    An unmatched client gets a folder named after it. Reports are written to ``delivered_detail``
    and orders to the ledger. A failed run is retried once, resuming from the failed step.

    Returns one row per new order, with the ``target_path`` of its report.
    """
    output = resolve_output_folder(spark, output)
    folders = read_input(spark, data_dir, "client_folders")
    delivery = OrderDelivery(
        spark, working_ledger(spark, data_dir, output), output, folders
    )
    delivery.run_with_retry(*read_full_extracts(spark, data_dir))
    output_columns = (
        "order_number",
        "line_count",
        "output_name",
        "client_name",
        "matched",
        "target_path",
    )
    return delivery.deliveries.read().select(*output_columns)


def order_report_detail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the 29-column detail report for new orders, which the client reviews before invoicing.

    Parses the two totals and four dates, formats tax ids and defaults a missing contract to ``0``.
    The lines are written to ``report_detail`` with client-facing captions as column names, sorted by
    order, and returned with their field names. If required columns are missing from the extract
    table, the error lists all of them.
    """
    files, ledger = read_inputs(spark, data_dir, "extract_files", "billed_ledger")
    lines = read_input(spark, data_dir, "extract_lines", required=REPORT_SOURCE_FIELDS)
    new_orders = materialize(
        orders.get_new_orders(files, lines, ledger).select(*DELIVERY_KEY), "new-orders"
    )
    detail = reports.rename_to_captions(
        reports.report_detail(orders.get_order_lines(new_orders, lines), keep=LINE_KEY)
    )
    layout = TableLayout(sort_by=[REPORT_CAPTIONS["pedido_faturamento"], "row_no"])
    table = Table(
        spark, f"{resolve_output_folder(spark, output)}/report_detail", layout=layout
    )
    return reports.rename_from_captions(table.replace(detail))


def order_report_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each new order's summary sheet: ordered and invoiced amounts by project, site and contract.

    Lines without a project or site are excluded. Every order has one ``TOTAL`` row in addition to
    its ``GROUP`` rows, and both amounts are also formatted as BRL. The rows are written to
    ``report_summary``, sorted by order, and returned.
    """
    files, lines, ledger = read_inputs(spark, data_dir, *INBOX_AND_LEDGER)
    subtotals = orders.filter_by_orders(
        orders.get_new_orders(files, lines, ledger),
        reports.compute_order_subtotals(lines),
    )
    order_summaries = summaries.summarize_with_totals(subtotals, ["order_number"]).drop(
        "line_count"
    )
    layout = TableLayout(sort_by=["order_number", "row_kind", *SUMMARY_KEYS])
    table = Table(
        spark, f"{resolve_output_folder(spark, output)}/report_summary", layout=layout
    )
    return table.replace(summaries.with_formatted_amounts(order_summaries))


def order_workbook_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each new order's report as an Excel workbook that can be sent to the client.

    The files are ``workbooks/{client}/{month}/{order}_{client}.xlsx``, with a detail sheet and a
    summary sheet. Returns one row per order, with each sheet's row count and both totals.
    """
    files, lines, ledger = read_inputs(spark, data_dir, *INBOX_AND_LEDGER)
    lines = orders.get_order_lines(
        orders.get_new_orders(files, lines, ledger), lines, *CLIENT_MONTH_KEYS
    )
    detail = reports.report_detail(
        lines, keep=("order_number", *CLIENT_MONTH_KEYS, *LINE_KEY)
    )
    return WorkbookExport(f"{resolve_output_folder(spark, output)}/workbooks").orders(
        materialize(detail, "order-detail")
    )


def billing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unreported amounts by project, site and contract, across all clients.

    Includes every line whose order is not in the ledger, regardless of source file. Lines
    without a project or site are excluded, and a missing contract defaults to ``0``.
    """
    lines, ledger = read_inputs(spark, data_dir, "extract_lines", "billed_ledger")
    unreported = orders.filter_not_in_ledger(
        reports.compute_order_subtotals(lines), ledger
    )
    return summaries.summarize(unreported).drop("line_count")


def order_key_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract lines that have a valid order number, with that number parsed as an integer.

    Spreadsheets add zero padding, spaces or a decimal part, so the raw text is unusable as a join key.
    """
    lines = orders.filter_valid_orders(read_input(spark, data_dir, "extract_lines"))
    return lines.select(*LINE_KEY, "pedido_faturamento", "order_number")


def new_orders_anti(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the extract lines, across all files, whose order is not yet in the ledger.

    The full lines are written unchanged to ``new_lines``. Returns the fields used by reports.
    """
    lines = read_full_extract_lines(spark, data_dir)
    ledger = read_input(spark, data_dir, "billed_ledger")
    table = Table(spark, f"{resolve_output_folder(spark, output)}/new_lines")
    new_lines = table.replace(
        orders.filter_not_in_ledger(orders.filter_valid_orders(lines), ledger)
    )
    return new_lines.select(
        *LINE_KEY, *sort_in_ledger_order(REPORT_SOURCE_FIELDS), "order_number"
    )


def stored_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract lines that intake will skip because their order is already in the ledger."""
    lines, ledger = read_inputs(spark, data_dir, "extract_lines", "billed_ledger")
    matched_lines = orders.filter_in_ledger(orders.filter_valid_orders(lines), ledger)
    return matched_lines.select(
        *LINE_KEY,
        "order_number",
        "codigo_cliente",
        "id_equipamento",
        "vlr_total_pedido",
    )


def missing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of order numbers that appear in an inbox file but not in the ledger."""
    lines, ledger = read_inputs(spark, data_dir, "extract_lines", "billed_ledger")
    return orders.get_order_numbers(lines).join(
        orders.get_order_numbers(ledger), "order_number", "left_anti"
    )


def order_exists_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each order in each inbox file exists in the ledger.

    All orders are checked in a single join. Returns one row per file and order, with its
    ``line_count`` in that file and ``in_ledger``.
    """
    lines, ledger = read_inputs(spark, data_dir, "extract_lines", "billed_ledger")
    return orders.flag_in_ledger(
        orders.aggregate_orders_per_file(lines).drop("client_name"), ledger
    )


def dedup_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate extract lines by order number and equipment id, keeping the latest.

    The ERP duplicates lines and sends corrected files, so the last row of the latest file takes
    precedence. ``copies`` is the number of input lines per key. Lines without an equipment id are all kept.
    """
    output_columns = (
        "id_equipamento",
        "codigo_cliente",
        "vlr_total_pedido",
        "vlr_total_faturamento",
    )
    lines = read_input(spark, data_dir, "extract_lines").select(
        *LINE_KEY, "pedido_faturamento", *output_columns
    )
    return orders.deduplicate_lines(lines).select(
        *LINE_KEY, "order_number", *output_columns, "copies"
    )


def exclude_clients(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    by_hand: Sequence[str] = ("teste",),
) -> DataFrame:
    """Assign an output file name to each order, excluding clients whose reports are prepared manually.

    An order is excluded if the client name on its first line exactly matches an entry in ``by_hand``.
    Excluded orders are listed for analysts in the ``by_hand=true`` partition of the ``order_outputs``
    table. Returns all other orders.
    """
    table = Table(
        spark,
        f"{resolve_output_folder(spark, output)}/order_outputs",
        layout=TableLayout(partition_by=["by_hand"]),
    )
    order_outputs = table.replace(
        orders.order_outputs(read_input(spark, data_dir, "extract_lines"), by_hand)
    )
    return order_outputs.filter("NOT by_hand").drop("by_hand")


def extract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, orders and new orders in each inbox file.

    Each file is counted independently, regardless of its name. Empty files have zero counts.
    """
    return orders.compute_file_counts(*read_inputs(spark, data_dir, *INBOX_AND_LEDGER))


def extract_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts for each file, to verify that intake does not silently drop lines.

    Each line gets the first outcome that applies: ``ignored`` (its file is not an extract), ``rejected``
    (no valid order number), ``stored`` (order already in the ledger), ``resent`` (order in an earlier
    extract) or ``accepted``. A file's five counts sum to its ``lines_in``.
    """
    return orders.count_line_outcomes(*read_inputs(spark, data_dir, *INBOX_AND_LEDGER))


def extract_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mark the inbox extracts as processed, so that later runs skip them.

    They are tracked in the ``archive`` table. Returns every file with its ``outcome``: ``archived``,
    ``replaced`` (superseded by a later file with the same name) or ``left`` (not an extract).
    """
    files = read_input(spark, data_dir, "extract_files")
    archive = ExtractArchive(spark, f"{resolve_output_folder(spark, output)}/archive")
    archive.process(files)
    return archive.outcomes(files)
