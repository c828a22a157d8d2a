"""Streaming aggregation of report lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from billmill.jobs.cycle import merge_summaries
from billmill.operators.joins import join_lookup
from billmill.operators.share import get_filed_reports
from billmill.operators.summaries import compute_subtotals, summarize
from billmill.schema import (
    LONG,
    REPORT_AMOUNT_FIELDS,
    SHARE_FILES,
    SUMMARY_AMOUNT_FIELDS,
    SUMMARY_KEYS,
    TEXT,
    TOTAL,
    build_schema,
)
from billmill.sources.tables import Batch, KeyedTable, Table
from billmill.streaming.runner import StreamConfig
from billmill.workspace import materialize_with_metrics

FOLDER_SUMMARIES = build_schema(
    **dict.fromkeys(("folder", "row_kind", *SUMMARY_KEYS), TEXT),
    line_count=LONG,
    **dict.fromkeys(SUMMARY_AMOUNT_FIELDS, TOTAL),
)


def open_summaries(spark: SparkSession, output: str) -> KeyedTable:
    """Open the ``folder_summaries`` table in ``output``, with each folder's group subtotals and total."""
    return KeyedTable(spark, f"{output}/folder_summaries", ["folder"], FOLDER_SUMMARIES)


def consolidate_lines(
    lines_df: DataFrame,
    list_share_files: Callable[[], DataFrame],
    summaries_table: KeyedTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Incrementally update each client's monthly summary as order reports are filed.

    Lines may arrive arbitrarily late, so the totals are stored in the table rather than in streaming
    state. Each batch is merged exactly once and rewrites only the affected folders.
    Subtotals for files missing from the share listing have no folder and go to ``{summaries_table.path}_unlisted``.
    """
    unlisted_table = Table(summaries_table.spark, f"{summaries_table.path}_unlisted")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        subtotals_df = join_lookup(
            compute_subtotals(batch_df, ["share_id"]),
            list_share_files(),
            ["share_id"],
            "left",
        )
        subtotals_df, metrics = materialize_with_metrics(
            subtotals_df, "summary-additions", unlisted=count_if(isnull("folder"))
        )
        if metrics["unlisted"]:
            unlisted_table.append(
                subtotals_df.filter("folder IS NULL").drop(*SHARE_FILES.names[1:]),
                batch,
            )
        merge_summaries(
            summaries_table,
            summarize(get_filed_reports(subtotals_df), ["folder"]),
            batch,
        )

    return config.start(
        lines_df.select("share_id", *SUMMARY_KEYS, *REPORT_AMOUNT_FIELDS), process_batch
    )
