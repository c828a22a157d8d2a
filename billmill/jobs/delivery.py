"""Deliver reports for new orders to the client archive, whose folders are named manually."""

import logging
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, forall, isnotnull, lit, size, split, when

from billmill.functions import paths
from billmill.jobs.export import WorkbookExport
from billmill.jobs.intake import ORDER_LAYOUT, Intake
from billmill.operators.folder_match import match_folders
from billmill.operators.joins import join_lookup
from billmill.operators.orders import LINE_KEY, get_order_lines
from billmill.operators.reports import report_detail
from billmill.operators.summaries import with_formatted_amounts
from billmill.sources.layout import TableLayout
from billmill.sources.listings import list_client_folders
from billmill.sources.tables import Batch, Table

RETRY_DELAY_SECONDS = 30
TARGET_KEYS = ("target", "target_path")
TARGET_LAYOUT = TableLayout(cluster_by=["target"], sort_by=["target_path", "row_no"])

log = logging.getLogger(__name__)


def resolve_delivery_targets(orders: DataFrame, folders: DataFrame) -> DataFrame:
    """Parse each order's client from its report name, and add the client's ``target`` folder and the full path."""
    orders = orders.withColumn("client_name", paths.named_client_short("output_name"))
    matches = match_folders(orders.select("client_name").dropna().distinct(), folders)
    targets = matches.select(
        "client_name", "matched", col("target_folder").alias("target")
    )
    return (
        join_lookup(orders, targets, ["client_name"], "left")
        .fillna({"matched": False})
        .withColumn(
            "target_path",
            concat("target", lit("/"), "client_name", lit("/"), "output_name"),
        )
    )


class OrderDelivery(Intake):
    """An intake job that formats each order's report and routes it to the closest match in ``folders``."""

    def __init__(
        self, spark: SparkSession, ledger: Table, output: str, folders: DataFrame
    ):
        super().__init__(spark, ledger, output)
        self.folders = folders
        self.deliveries = self.table("deliveries", ORDER_LAYOUT)
        self.delivered_detail = self.table("delivered_detail", TARGET_LAYOUT)

    def join_lines(
        self, orders: DataFrame, lines: DataFrame, batch: Batch
    ) -> DataFrame:
        """Resolve and record each new order's delivery target, and return its lines with the target columns."""
        deliveries = self.deliveries.append(
            resolve_delivery_targets(orders, self.folders), batch
        )
        return get_order_lines(deliveries, lines, *TARGET_KEYS)

    def publish(self, orders: DataFrame, order_lines: DataFrame, batch: Batch) -> None:
        """Write the new orders' detail rows, clustered by target, and pass them to :meth:`hand_over`."""
        detail = report_detail(
            order_lines, keep=(*TARGET_KEYS, "order_number", *LINE_KEY)
        )
        self.hand_over(self.delivered_detail.append(detail, batch), batch)

    def hand_over(self, detail: DataFrame, batch: Batch) -> None:
        """Hook for extra delivery steps before the batch's orders are committed to the ledger. No-op by default."""

    def run_with_retry(
        self,
        files: DataFrame,
        lines: DataFrame,
        delay_seconds: float = RETRY_DELAY_SECONDS,
    ) -> None:
        """Run the job, retrying once from the failed step. Errors caused by invalid input are not retried."""
        try:
            self.run(files, lines)
        except (ValueError, AnalysisException):
            raise
        except Exception:
            log.exception(
                "delivery failed; trying once more in %s seconds", delay_seconds
            )
            time.sleep(delay_seconds)
            self.run(files, lines)


class WorkbookDelivery(OrderDelivery):
    """A delivery job that writes an Excel workbook to each ``target_path`` under ``client_archive``.

    ``receipts`` records what was written for each order. Orders with an invalid file system path are
    also listed in ``undelivered_orders``; their detail rows are still written to ``delivered_detail``.
    """

    def __init__(
        self, spark: SparkSession, ledger: Table, output: str, client_archive: str
    ):
        super().__init__(
            spark, ledger, output, list_client_folders(spark, client_archive)
        )
        self.workbooks = WorkbookExport(client_archive)
        self.receipts = self.table("receipts", ORDER_LAYOUT)
        self.undelivered = self.table("undelivered_orders")

    def hand_over(self, detail: DataFrame, batch: Batch) -> None:
        """Write the workbooks and record each order's delivery status."""
        segments = split("target_path", "/")
        is_valid_path = (size(segments) == 3) & forall(
            segments, lambda segment: paths.is_valid_file_name(segment)
        )
        written = self.workbooks.deliveries(detail.filter(is_valid_path))
        receipts = (
            detail.select("order_number", "target_path")
            .distinct()
            .join(written, "order_number", "left")
        )
        receipts = self.receipts.append(
            receipts.withColumn("delivered", isnotnull("workbooks")), batch
        )
        self.undelivered.append(
            receipts.filter("NOT delivered").select("order_number", "target_path"),
            batch,
        )

    def outcomes(self) -> DataFrame:
        """Return each order's path and ``delivered`` flag, plus row counts and both totals in reais if delivered."""
        receipts = with_formatted_amounts(self.receipts.read())
        formatted_totals = (
            when(col("delivered"), col(name)).alias(name)
            for name in ("gerado_text", "faturado_text")
        )
        return receipts.select(
            "order_number",
            "target_path",
            "delivered",
            "detail_rows",
            "summary_rows",
            *formatted_totals
        )
