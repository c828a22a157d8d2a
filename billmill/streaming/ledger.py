"""Streaming jobs that update the ledger and its derived tables. Each batch writes only the affected files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from billmill.jobs.ledger import save_id_high_water_mark
from billmill.operators.latest import keep_latest
from billmill.operators.ledger import (
    apply_net_edits,
    to_ledger_rows,
    filter_by_client,
    compute_net_edits,
    filter_valid_natural_keys,
)
from billmill.operators.orders import LINE_KEY, NATURAL_KEY
from billmill.operators.places import filter_by_position, with_places
from billmill.schema import BILLING_FIELDS, INT, LONG, build_schema, get_ledger_types
from billmill.sources.tables import Batch, KeyedTable, Table
from billmill.streaming.runner import StreamConfig
from billmill.workspace import materialize

CURRENT_LINES = build_schema(
    order_number=LONG, file_id=LONG, row_no=INT, **get_ledger_types(BILLING_FIELDS)
)


def open_current_lines(ledger_df: DataFrame, output: str) -> KeyedTable:
    """Open ``current_lines`` in ``output``, with one row per order and equipment item. Seed it from the ledger if new."""
    current_table = KeyedTable(
        ledger_df.sparkSession, f"{output}/current_lines", NATURAL_KEY, CURRENT_LINES
    )
    if not current_table.exists():
        valid_df = filter_valid_natural_keys(ledger_df.select("id", *BILLING_FIELDS))
        current_table.put(
            filter_by_position(
                valid_df,
                [*NATURAL_KEY, "id"],
                lambda df: keep_latest(df, NATURAL_KEY, ["id"]),
            )
        )
    return current_table


def upsert_lines(
    lines_df: DataFrame, current_table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert extract lines into ``current_table``. A line replaces only rows from the ledger or from earlier lines.

    For Parquet sources, only the keys are sorted and shuffled.
    """
    key_cols = list(NATURAL_KEY)

    def filter_newer_lines(incoming_df: DataFrame) -> DataFrame:
        latest_df = materialize(
            keep_latest(incoming_df, key_cols, LINE_KEY), "newest-lines"
        )
        # For small batches, Spark broadcasts the keys and scans the table without a shuffle.
        existing_df = (
            current_table.read()
            .filter(col("file_id").isNotNull())
            .join(latest_df.select(key_cols), key_cols, "left_semi")
        )
        joined_df = latest_df.join(
            existing_df.select(*key_cols, struct(*LINE_KEY).alias("held")),
            key_cols,
            "left",
        )
        return joined_df.filter(
            col("held").isNull() | (struct(*LINE_KEY) > col("held"))
        ).drop("held")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        upserts_df = filter_by_position(
            filter_valid_natural_keys(batch_df),
            [*key_cols, *LINE_KEY],
            filter_newer_lines,
        )
        current_table.put(to_ledger_rows(upserts_df), batch)

    return config.start(with_places(lines_df), process_batch)


def apply_edit_requests(
    edits_df: DataFrame, ledger_table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Apply update and delete requests to the ledger, tolerating late and duplicate requests.

    Streaming state holds the net effect of all requests for a row, so a late request cannot undo a newer one.
    """

    def process_batch(net_edits_df: DataFrame, batch: Batch) -> None:
        net_edits_df = materialize(net_edits_df, "net-edits")
        edited_df = apply_net_edits(ledger_table.read(), net_edits_df, only_edited=True)
        ledger_table.put(edited_df, batch, clearing=net_edits_df.filter("deleted"))

    save_id_high_water_mark(ledger_table)
    return config.start(compute_net_edits(edits_df), process_batch, mode="update")


def append_to_mart(
    ledger_df: DataFrame, client_code: str, mart_table: Table, config: StreamConfig
) -> StreamingQuery:
    """Append the client's new ledger rows to its data mart, deduplicating by id."""

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        mart_table.append_missing(batch_df.dropDuplicates(["id"]), ["id"])

    return config.start(filter_by_client(ledger_df, client_code), process_batch)
