"""Streaming jobs over extract lines.

Orders may be billed months late and may reappear at any time, so these jobs use no watermark. History
is stored in tables; the only streaming state is one small counter per file.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from billmill.jobs.intake import Intake
from billmill.operators.joins import anti_join_history
from billmill.operators.orders import get_order_numbers, filter_valid_orders
from billmill.operators.quality import validate_order_column
from billmill.schema import LONG, TEXT, build_schema
from billmill.sources.tables import Batch, KeyedTable, Table
from billmill.streaming.runner import StreamConfig
from billmill.workspace import materialize_with_metrics

ANNOUNCED_ORDERS = build_schema(order_number=LONG)
EXTRACT_ARRIVALS = build_schema(file_id=LONG, line_count=LONG, lines_taken=LONG)
FILE_VERDICTS = build_schema(
    file_id=LONG, line_count=LONG, empty_orders=LONG, verdict=TEXT
)


def open_arrivals(spark: SparkSession, output: str) -> KeyedTable:
    """Open ``extract_arrivals`` in ``output``, which tracks each streamed file's ``line_count`` and ``lines_taken``.

    ``lines_taken`` is null until the file is listed, and is less than ``line_count`` if lines arrived after ingestion.
    """
    return KeyedTable(
        spark, f"{output}/extract_arrivals", ["file_id"], EXTRACT_ARRIVALS
    )


def run_intake(
    lines_df: DataFrame,
    read_extracts: Callable[[], tuple[DataFrame, DataFrame]],
    intake: Intake,
    config: StreamConfig,
) -> StreamingQuery:
    """Run ``intake``, such as the billing cycle, on the files referenced by each micro-batch.

    A batch may end in the middle of an extract, so the files are read in full from the files and lines
    returned by ``read_extracts()``. Files that are not listed yet are deferred to a later batch. The intake's
    archive makes batch replays idempotent, and :func:`open_arrivals` shows whether any lines were not ingested.
    """
    arrivals_table = open_arrivals(intake.spark, intake.output)

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        (files_df, stored_lines_df), arrivals_df = (
            read_extracts(),
            arrivals_table.read(),
        )
        newly_listed_df = (
            arrivals_df.filter("lines_taken IS NULL")
            .join(files_df, "file_id", "left_semi")
            .select("file_id")
        )
        pending_df, metrics = materialize_with_metrics(
            newly_listed_df.union(batch_df).distinct(), "due", first=F.min("file_id")
        )
        stored_lines_df = stored_lines_df.filter(
            col("file_id") >= lit(metrics["first"])
        )
        intake.run(files_df.join(pending_df, "file_id", "left_semi"), stored_lines_df)

        counts_df = (
            stored_lines_df.groupBy("file_id")
            .agg(count("*").alias("line_count"))
            .join(pending_df, "file_id", "left_semi")
        )
        counts_df = counts_df.join(
            arrivals_df.drop("line_count"), "file_id", "left"
        ).join(files_df, "file_id", "left")
        ingested_count = coalesce(
            "lines_taken", when(isnotnull("file_name"), col("line_count"))
        )
        arrivals_table.put(counts_df.withColumn("lines_taken", ingested_count))

    return config.start(lines_df.select("file_id"), process_batch)


def open_announced(spark: SparkSession, output: str) -> Table:
    """Open the ``announced_orders`` table in ``output``."""
    return Table(spark, f"{output}/announced_orders", ANNOUNCED_ORDERS)


def announce_new_orders(
    lines_df: DataFrame,
    ledger_df: DataFrame,
    announced_table: Table,
    config: StreamConfig,
) -> StreamingQuery:
    """Append each ``order_number`` missing from the ledger to ``announced_table``, exactly once.

    Orders are deduplicated against the target table, so a replayed batch adds nothing.
    """

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        known_orders_df = (
            filter_valid_orders(ledger_df)
            .select("order_number")
            .union(announced_table.read())
        )
        announced_table.append(
            anti_join_history(
                get_order_numbers(batch_df), known_orders_df, ["order_number"]
            )
        )

    return config.start(lines_df.select("pedido_faturamento"), process_batch)


def open_verdicts(spark: SparkSession, output: str) -> KeyedTable:
    """Open the ``file_verdicts`` table in ``output``, with one validation result per file."""
    return KeyedTable(spark, f"{output}/file_verdicts", ["file_id"], FILE_VERDICTS)


def validate_extracts(
    lines_df: DataFrame, results_table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Validate that every line of each file has an order, and upsert the result per file.

    A late line can invalidate an earlier ``ok``. Each batch writes results only for the files it references.
    """
    return config.start(
        validate_order_column(lines_df),
        lambda updates_df, _: results_table.put(updates_df),
        mode="update",
    )
