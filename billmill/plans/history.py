"""Billing history queries: client statements, unbilled and late orders, and equipment history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billmill.operators import equipment, statements
from billmill.operators.orders import get_new_orders
from billmill.sources.inputs import read_input, read_inputs


def client_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered, invoiced and open amounts per client and month.

    Ledger rows are grouped by the month their order was issued. ``open_to_date`` is the running
    total of the client's open amounts.
    """
    return statements.build_monthly_statements(
        read_input(spark, data_dir, "billed_ledger")
    )


def client_billing_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each client's month-over-month change in ordered amount.

    The difference is split into equipment that was ``added``, equipment that was ``removed``, and
    the ``changed`` amount of equipment billed in both months. A client whose amount drops to zero
    still gets a row for that month, unless it is after the ledger's last month.
    """
    return statements.build_billing_bridge(read_input(spark, data_dir, "billed_ledger"))


def top_clients_by_month(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each month's top clients by gross value, which are candidates for manually prepared reports.

    Ties are broken by client code in ascending order, so ranks are unique.
    """
    return statements.rank_top_clients(
        read_input(spark, data_dir, "billed_ledger"), places
    )


def unbilled_order_aging(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 7, 31)
) -> DataFrame:
    """List unbilled ledger orders so that the oldest and largest can be followed up.

    An order is unbilled if none of its rows has an invoice number. Its age is the number of days
    from its earliest issue date to ``run_date``.
    """
    return statements.find_unbilled_orders(
        read_input(spark, data_dir, "billed_ledger"), run_date
    )


def late_billing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new orders by service month and order month to show billing delays.

    The service month is the month in which a line's billing period starts. Lines without a valid
    period or issue date are excluded.
    """
    files, lines, ledger = read_inputs(
        spark, data_dir, "extract_files", "extract_lines", "billed_ledger"
    )
    return statements.summarize_billing_delays(
        get_new_orders(files, lines, ledger), lines
    )


def equipment_double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equipment billed by two different orders for overlapping periods, in extracts or the ledger.

    Returns one row per equipment id and order pair, with the longest overlap between their periods in days.
    """
    return equipment.find_double_billing(_read_equipment_history(spark, data_dir))


def equipment_billing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between equipment billing periods, which indicate lost rental revenue.

    Returns one row per equipment id and range of unbilled days between its first and last billed day.
    """
    return equipment.find_billing_gaps(_read_equipment_history(spark, data_dir))


def equipment_billed_after_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equipment still billed to a client after it was replaced.

    If a later swap reinstates the equipment, billing is valid again from that date. Returns one row per
    client, equipment id, order and swap, with the first day, last day and number of days billed while replaced.
    """
    return equipment.find_billing_after_replacement(
        _read_equipment_history(spark, data_dir)
    )


def equipment_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each billed equipment id through its replacement chain to the equipment originally delivered.

    Returns each id's ``original_id`` and the number of ``swaps`` since. Both are null, and
    ``in_loop`` is true, if the chain contains a cycle.
    """
    return equipment.resolve_replacement_chains(
        _read_equipment_history(spark, data_dir)
    )


def _read_equipment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return equipment.build_equipment_history(
        *read_inputs(spark, data_dir, "extract_lines", "billed_ledger")
    )
