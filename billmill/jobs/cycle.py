"""Billing cycle job that builds order reports and monthly consolidated client reports from the inbox."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from billmill.functions.numbers import total
from billmill.jobs.intake import Intake
from billmill.operators.joins import join_lookup
from billmill.operators.orders import LINE_KEY, get_order_lines
from billmill.operators.reports import report_detail
from billmill.operators.summaries import to_partial_aggregates, summarize_with_totals
from billmill.schema import SUMMARY_AMOUNT_FIELDS
from billmill.sources.layout import TableLayout
from billmill.sources.tables import Batch, KeyedTable, Table

CLIENT_MONTH_KEYS = ("client_folder", "month_year")
CLIENT_LAYOUT = TableLayout(partition_by=["month_year"], cluster_by=["client_folder"])
CLIENT_ORDER_LAYOUT = TableLayout(
    partition_by=["month_year"], cluster_by=["client_folder"], sort_by=["order_number"]
)


class Report(NamedTuple):
    """The detail and summary sheets of a report."""

    detail: DataFrame
    summary: DataFrame


class BillingCycle(Intake):
    """Intake job that publishes reports partitioned by month and clustered by client.

    ``order_detail`` and ``order_summary`` hold each order's two sheets. Detail rows are co-located by
    month and client, so they also serve as the consolidated detail behind ``consolidated_summary``.
    Orders belong to the month in which their extract arrived. Each pass writes only its own lines
    and the summaries of the affected clients and months.
    """

    def __init__(self, spark: SparkSession, ledger: Table, output: str):
        super().__init__(spark, ledger, output)
        self.order_detail = self.table("order_detail", CLIENT_ORDER_LAYOUT)
        self.order_summary = self.table("order_summary", CLIENT_ORDER_LAYOUT)
        self.consolidated_summary = KeyedTable(
            spark,
            f"{output}/consolidated_summary",
            CLIENT_MONTH_KEYS,
            layout=CLIENT_LAYOUT,
        )

    def join_lines(
        self, orders_df: DataFrame, lines_df: DataFrame, batch: Batch
    ) -> DataFrame:
        """Return the new orders' full lines with client and month added. Each report selects only the columns it needs."""
        return get_order_lines(orders_df, lines_df, *CLIENT_MONTH_KEYS)

    def publish(
        self, orders_df: DataFrame, order_lines_df: DataFrame, batch: Batch
    ) -> None:
        """Write reports for the new orders and merge them into the consolidated client summaries.

        Summaries are aggregated from the written detail rows, so each line is joined and parsed only once.
        """
        order_keys = (*CLIENT_MONTH_KEYS, "order_number")
        detail_df = report_detail(order_lines_df, keep=(*order_keys, *LINE_KEY))
        written_df = self.order_detail.append(detail_df, batch)
        summaries_df = self.order_summary.append(
            summarize_with_totals(to_partial_aggregates(written_df), order_keys), batch
        )
        merge_summaries(
            self.consolidated_summary, summaries_df.drop("order_number"), batch
        )

    def order_report(self, order_number: int) -> Report:
        """Return the report for a single order."""
        predicate = col("order_number") == order_number
        return Report(
            self.order_detail.read().filter(predicate),
            self.order_summary.read().filter(predicate),
        )

    def client_report(self, client_folder: str | None, month_year: str) -> Report:
        """Return a client's consolidated report for the given ``MM-yyyy`` month."""
        predicate = col("client_folder").eqNullSafe(client_folder) & (
            col("month_year") == month_year
        )
        return Report(
            self.order_detail.read().filter(predicate),
            self.consolidated_summary.read().filter(predicate),
        )

    def order_totals(self) -> DataFrame:
        """Aggregate all written detail rows into line counts and amount totals per order, file and client folder."""
        grouped = to_partial_aggregates(self.order_detail.read()).groupBy(
            "order_number", "file_id", "client_folder"
        )
        return grouped.agg(
            count("*").alias("line_count"),
            *(total(name).alias(name) for name in SUMMARY_AMOUNT_FIELDS),
        )

    def consolidations(self) -> DataFrame:
        """Return all stored consolidated summaries, excluding total rows."""
        return (
            self.consolidated_summary.read()
            .filter("row_kind = 'GROUP'")
            .drop("row_kind")
        )


def merge_summaries(table: KeyedTable, partials_df: DataFrame, batch: Batch) -> None:
    """Merge partial aggregates into the stored summaries and recompute totals for the affected keys."""
    if table.exists():
        affected_keys_df = partials_df.select(*table.keys).distinct()
        existing_df = join_lookup(
            table.read(), affected_keys_df, table.keys, "left_semi", null_is_key=True
        )
        partials_df = partials_df.unionByName(existing_df, allowMissingColumns=True)
    table.put(summarize_with_totals(partials_df, table.keys), batch)
