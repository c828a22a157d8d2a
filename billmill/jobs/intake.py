"""Ingest new orders from the inbox into the ledger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from billmill.jobs.archive import ExtractArchive
from billmill.jobs.ledger import prepare_order_lines, prepare_orders
from billmill.operators.joins import anti_join_history
from billmill.operators.ledger import scan_order_range
from billmill.operators.orders import (
    get_first_deliveries,
    filter_rows_by_accepted_files,
    get_order_lines,
    filter_not_in_ledger,
    filter_invalid_orders,
)
from billmill.operators.places import has_row_positions, filter_by_position
from billmill.schema import BILLING_FIELDS, require_columns
from billmill.session import (
    FEW_WIDE_ROWS_SETTINGS,
    changed_settings,
    default_settings,
    get_scan_split_settings,
)
from billmill.sources.layout import TableLayout
from billmill.sources.tables import Batch, Table
from billmill.workspace import materialize, materialize_with_metrics, run_concurrently

ORDER_LAYOUT = TableLayout(sort_by=["order_number"])


class Intake:
    """Finds orders that are not yet in the ledger, publishes them under ``output``, and then commits them.

    Each order is read from the earliest extract that contains it, so resending a file never causes
    duplicate billing. Each batch writes ``orders``, ``rejected_lines`` (lines without a valid order number),
    the output of :meth:`publish`, the ledger and the ``archive``, in that order. Every write is
    atomic and happens exactly once per batch, so restarting a run that was interrupted at any point
    produces the same tables as an uninterrupted run.
    """

    def __init__(self, spark: SparkSession, ledger: Table, output: str):
        self.spark = spark
        self.ledger = ledger
        self.output = output
        self.archive = ExtractArchive(spark, f"{output}/archive")
        self.rejected_lines = self.table("rejected_lines")
        self.orders = self.table("orders", ORDER_LAYOUT)

    def table(self, name: str, layout: TableLayout | None = None) -> Table:
        """Return the table ``name`` in the output folder."""
        return Table(self.spark, f"{self.output}/{name}", layout=layout)

    def run(self, files: DataFrame, lines: DataFrame) -> None:
        """Ingest the extracts in ``files`` that have not been processed yet."""
        require_columns(lines, BILLING_FIELDS)
        with default_settings(self.spark, get_scan_split_settings(self.spark)):
            self.archive.process(
                files,
                lambda batch_files, batch: self._run_pass(batch_files, lines, batch),
            )

    def join_lines(
        self, orders: DataFrame, lines: DataFrame, batch: Batch
    ) -> DataFrame:
        """Join the new orders to their full extract lines, producing the input for :meth:`publish`.

        By default, the lines are appended to ``order_lines`` with their client folder and output name.
        """
        order_lines = get_order_lines(orders, lines, "client_folder", "output_name")
        return self.table("order_lines", ORDER_LAYOUT).append(order_lines, batch)

    def publish(self, orders: DataFrame, order_lines: DataFrame, batch: Batch) -> None:
        """Hook for writing outputs derived from the new orders and their lines. No-op by default."""

    def _run_pass(self, files: DataFrame, lines: DataFrame, batch: Batch) -> None:
        is_resumed = self.orders.last_batch(batch.writer) >= batch.number
        # File ids increase in arrival order, so this filter lets scans skip lines from earlier batches.
        lines = lines.filter(
            col("file_id") >= lit(files.agg(F.min("file_id")).first()[0])
        )
        if not has_row_positions(lines):
            lines = materialize(lines, "pass-lines")
        orders = self._record_new_orders(files, lines, batch)
        self._record_rejected_lines(files, lines, batch)
        order_lines = self.join_lines(orders, lines, batch)

        def prepare_ledger_rows() -> Callable[[], DataFrame]:
            if is_resumed:
                return prepare_order_lines(self.ledger, self._unstored(order_lines))
            return prepare_orders(self.ledger, orders, lines)

        commit_orders, _ = run_concurrently(
            self.spark,
            prepare_ledger_rows,
            lambda: self.publish(orders, order_lines, batch),
        )
        commit_orders()

    def _unstored(self, order_lines: DataFrame) -> DataFrame:
        """Return lines not yet in the ledger, since an interrupted batch may already have committed its orders."""
        return materialize(
            filter_not_in_ledger(order_lines, self.ledger.read()), "unstored-lines"
        )

    def _record_rejected_lines(
        self, files: DataFrame, lines: DataFrame, batch: Batch
    ) -> None:
        invalid_lines = filter_by_position(
            filter_invalid_orders(lines),
            ["file_id"],
            lambda df: filter_rows_by_accepted_files(df, files),
        )
        with changed_settings(self.spark, FEW_WIDE_ROWS_SETTINGS):
            self.rejected_lines.append(invalid_lines, batch)

    def _record_new_orders(
        self, files: DataFrame, lines: DataFrame, batch: Batch
    ) -> DataFrame:
        range_aggs = {"lowest": F.min("order_number"), "highest": F.max("order_number")}
        incoming_orders, order_range = materialize_with_metrics(
            get_first_deliveries(files, lines), "delivered-orders", **range_aggs
        )
        existing_orders = scan_order_range(self.ledger.read(), **order_range)
        return self.orders.append(
            anti_join_history(incoming_orders, existing_orders, ["order_number"]), batch
        )
