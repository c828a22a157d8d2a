"""Ledger and data mart queries. Queries that modify the ledger operate on the ``ledger`` table in ``output``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from billmill.functions.numbers import order_number
from billmill.jobs import ledger as jobs
from billmill.jobs.datamart import BucketedClientMart, load_mart, open_mart
from billmill.operators.ledger import (
    get_ids_to_delete,
    summarize_invoicing_by_order,
    with_update_counts,
)
from billmill.operators.orders import (
    LINE_KEY,
    NATURAL_KEY,
    get_order_numbers,
    filter_valid_orders,
)
from billmill.operators.reports import select_summary_input
from billmill.operators.reshape import format_as_text, union_sources_by_name
from billmill.operators.summaries import to_partial_aggregates, summarize_with_totals
from billmill.schema import (
    EDITABLE_FIELDS,
    LEDGER,
    LEDGER_LISTING_COLUMNS,
    LOADED_FIELDS,
)
from billmill.sources.database import DatabaseTable
from billmill.sources.inputs import (
    has_input,
    get_input_path,
    read_input,
    read_inputs,
    read_full_extracts,
    read_full_extract_lines,
)
from billmill.sources.tables import KeyedTable, Table
from billmill.workspace import materialize, resolve_output_folder

MART_CLIENT_CODE = "633"
YEAR_END_FILTER = (
    "data_de_faturamento BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'"
    " AND (quantidade > 1 OR contrato_legado IS NULL)"
)
UPSERT_OUTPUT_FIELDS = (
    "codigo_cliente",
    "nf_de_faturamento",
    "vlr_total_pedido",
    "vlr_total_faturamento",
)


def working_ledger(
    spark: SparkSession, data_dir: str, output: str | None
) -> KeyedTable:
    """Open the ledger in the output folder, seeded from the ``billed_ledger`` input if present and otherwise empty."""
    seed_path = (
        get_input_path(data_dir, "billed_ledger")
        if has_input(spark, data_dir, "billed_ledger")
        else None
    )
    return jobs.open_ledger(
        spark, f"{resolve_output_folder(spark, output)}/ledger", seed_path
    )


def scan_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: Table | DatabaseTable | None = None,
) -> DataFrame:
    """Write the ledger to a store with its 75-column schema and read all rows back.

    ``store`` is a Parquet table or a table in an existing SQL database, and defaults to ``ledger``
    in ``output``. It is created if it does not exist, and only missing rows are inserted.
    """
    store = store or Table(
        spark, f"{resolve_output_folder(spark, output)}/ledger", LEDGER
    )
    jobs.copy_missing_rows(read_input(spark, data_dir, "billed_ledger"), store)
    return store.read().select(*LEDGER_LISTING_COLUMNS)


def ledger_bulk_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bulk load full extracts into a new ledger, e.g. for the initial backfill of billing history.

    Every line is stored with a unique id, regardless of its order number. Placeholders and
    unparseable dates and counts become null. Extract fields with no matching ledger column are
    logged. Returns the loaded fields as stored, with their source file and row.
    """
    ledger = jobs.open_ledger(spark, f"{resolve_output_folder(spark, output)}/ledger")
    jobs.bulk_load(ledger, *read_full_extracts(spark, data_dir))
    return ledger.read().select(*LINE_KEY, *LOADED_FIELDS)


def ledger_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new orders to the ledger, running the append twice to show that it is idempotent.

    Returns every stored row with its ``origin``: ``ledger`` with its id as ``source_id``, or
    ``extract`` with its source file and row.
    """
    ledger = working_ledger(spark, data_dir, output)
    files, lines = read_full_extracts(spark, data_dir)
    jobs.append_new_orders(ledger, files, lines)
    jobs.append_new_orders(ledger, files, lines)
    return ledger.read().select(
        when(col("file_id").isNull(), "ledger").otherwise("extract").alias("origin"),
        coalesce("file_id", "id").alias("source_id"),
        coalesce("row_no", lit(0)).alias("row_no"),
        "pedido_faturamento",
        "codigo_cliente",
        "id_equipamento",
        "vlr_total_pedido",
    )


def ledger_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert corrected extract lines into the ledger, leaving one row per order number and equipment id.

    For each key, the latest extract line replaces the latest stored row and keeps that row's id.
    Rows without a valid order number or an equipment id go to ``set_aside``. A failed upsert leaves
    the ledger unchanged. Returns each key with its ``outcome``: ``inserted``, ``updated`` or ``kept``.
    """
    output = resolve_output_folder(spark, output)
    lines = read_full_extract_lines(spark, data_dir)
    merged = jobs.upsert(
        working_ledger(spark, data_dir, output), lines, f"{output}/set_aside"
    )
    existing_id = when(col("outcome") != "inserted", col("id")).alias("ledger_id")
    return filter_valid_orders(merged).select(
        *NATURAL_KEY, "outcome", existing_id, *UPSERT_OUTPUT_FIELDS
    )


def delete_by_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply delete requests to the ledger and return the remaining rows.

    Duplicate requests and unknown ids are ignored. The delete is atomic: readers see it only
    after the new ledger has been fully written.
    """
    ids = get_ids_to_delete(read_input(spark, data_dir, "ledger_edits"))
    return jobs.delete_rows(working_ledger(spark, data_dir, output), ids).select(
        *LEDGER_LISTING_COLUMNS
    )


def ledger_apply_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply pending update and delete requests, which is how invoices are recorded in the ledger.

    A delete takes precedence over any later request. Invoice number, date and amount each take
    the latest non-null value among the updates. Returns these fields for the remaining rows,
    with the number of distinct updates.
    """
    edits = read_input(spark, data_dir, "ledger_edits")
    edited = jobs.apply_edits(working_ledger(spark, data_dir, output), edits)
    return with_update_counts(
        edited.select("id", "pedido_faturamento", *EDITABLE_FIELDS), edits
    )


def ledger_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Truncate the ledger and reload it from the inbox, e.g. to recover from a bad load.

    Each order is loaded from the earliest extract that contains it. Returns each order's line count
    before and after, the latter taken from the written table, so that lost orders can be detected.
    """
    ledger = working_ledger(spark, data_dir, output)
    before = (
        filter_valid_orders(ledger.read())
        .groupBy("order_number")
        .agg(count("*").alias("lines_before"))
    )
    rebuilt = filter_valid_orders(
        jobs.rebuild(ledger, *read_full_extracts(spark, data_dir))
    )
    after = rebuilt.groupBy("order_number").agg(
        count("*").alias("lines_after"), F.min("file_id").alias("file_id")
    )
    return before.join(after, "order_number", "full").fillna(
        0, ["lines_before", "lines_after"]
    )


def ledger_mirror_sync(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mirror: KeyedTable | DatabaseTable | None = None,
) -> DataFrame:
    """Sync the ledger to a mirror in another store after applying pending edits, and again after a rebuild.

    ``mirror`` is a keyed table or a table in an existing SQL database, and defaults to ``mirror`` in
    ``output``, seeded from the ledger. Each sync applies inserts, updates and deletes atomically.
    Returns a per-order summary of the mirror after each ``stage``: ``edited`` and ``rebuilt``.
    """
    output = resolve_output_folder(spark, output)
    ledger = working_ledger(spark, data_dir, output)
    if mirror is None:
        mirror = KeyedTable(spark, f"{output}/mirror", ["id"], LEDGER)
        jobs.copy_missing_rows(ledger.read(), mirror)

    def sync_and_summarize(stage: str) -> DataFrame:
        jobs.sync_mirror(ledger.read(), mirror)
        return materialize(
            summarize_invoicing_by_order(mirror.read()).select(
                lit(stage).alias("stage"), "*"
            ),
            stage,
        )

    jobs.apply_edits(ledger, read_input(spark, data_dir, "ledger_edits"))
    edited_summary = sync_and_summarize("edited")
    jobs.rebuild(ledger, *read_full_extracts(spark, data_dir))
    return edited_summary.union(sync_and_summarize("rebuilt"))


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct normalized order numbers in the ledger."""
    return get_order_numbers(read_input(spark, data_dir, "billed_ledger"))


def query_filter(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    condition: Column | str = YEAR_END_FILTER,
) -> DataFrame:
    """Filter the ledger by an ad hoc ``condition``.

    The condition is a Column or SQL expression over any ledger fields, and is pushed down to the scan.
    Writes the full rows to ``matching_rows`` and returns their main columns.
    """
    matching = read_input(spark, data_dir, "billed_ledger").filter(condition)
    return (
        Table(spark, f"{resolve_output_folder(spark, output)}/matching_rows")
        .replace(matching)
        .select(*LEDGER_LISTING_COLUMNS)
    )


def format_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Format the ledger as text for export: trimmed strings, plain numbers and day-first dates.

    Nulls are preserved and the id remains numeric. Writes all columns to ``ledger_text`` and
    returns the main ones.
    """
    formatted = format_as_text(
        read_input(spark, data_dir, "billed_ledger"), keep=["id"]
    )
    return (
        Table(spark, f"{resolve_output_folder(spark, output)}/ledger_text")
        .replace(formatted)
        .select(*LEDGER_LISTING_COLUMNS)
    )


def billing_summary_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full ledger by project, site and contract, with one grand total.

    Rows without a project or site are excluded from both the ``GROUP`` rows and the ``TOTAL`` row.
    """
    partial_aggregates = to_partial_aggregates(
        select_summary_input(read_input(spark, data_dir, "billed_ledger"))
    )
    return summarize_with_totals(partial_aggregates).drop("line_count")


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union extract, ledger and report lines into one history, to trace an order across all three.

    Columns are matched by name and are null where missing from a source. ``origin``, ``source_id``
    and ``row_no`` identify the source row.
    """
    lines, ledger, report_lines = read_inputs(
        spark, data_dir, "extract_lines", "billed_ledger", "report_lines"
    )
    history = union_sources_by_name(
        extract=lines.withColumnRenamed("file_id", "source_id"),
        ledger=ledger.withColumnRenamed("id", "source_id").withColumn("row_no", lit(0)),
        report=report_lines.withColumnRenamed("share_id", "source_id"),
    )
    common_columns = (
        "origin",
        "source_id",
        "row_no",
        "pedido_faturamento",
        "codigo_cliente",
        "id_equipamento",
    )
    return history.select(
        *common_columns,
        "email",
        "vlr_total_pedido",
        "status_de_cobranca",
        "creat_at",
        "valor_total_gerado",
    )


def datamart_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    client_code: str = MART_CLIENT_CODE,
) -> DataFrame:
    """Load one client's ledger rows into that client's data mart.

    The ``mart`` table is created if it does not exist, and missing rows are inserted atomically.
    ``client_code`` must match exactly. Returns the ids in the mart.
    """
    mart = open_mart(spark, f"{resolve_output_folder(spark, output)}/mart")
    load_mart(mart, read_input(spark, data_dir, "billed_ledger"), client_code)
    return mart.read().select("id", "codigo_cliente")


def client_datamart_fanout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the ledger by client in a single run, avoiding one scan per client.

    Overwrites ``client_slices``, from which :class:`BucketedClientMart` can read each client separately.
    Returns each client's line count, order count and id range, computed from the written data.
    """
    mart = BucketedClientMart(
        spark, f"{resolve_output_folder(spark, output)}/client_slices"
    )
    return (
        mart.replace(read_input(spark, data_dir, "billed_ledger"))
        .groupBy("codigo_cliente")
        .agg(
            count("*").alias("line_count"),
            count_distinct(order_number("pedido_faturamento")).alias("order_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
