"""CLI commands. Each function's parameters define its options, and its docstring is used as help text."""

import os
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billmill import catalog
from billmill.jobs import ledger as ledger_jobs
from billmill.jobs.cycle import BillingCycle
from billmill.jobs.datamart import load_mart, open_mart
from billmill.jobs.delivery import WorkbookDelivery
from billmill.jobs.export import WorkbookExport
from billmill.jobs.intake import Intake
from billmill.jobs.landing import ingest_drops, ingest_folder, ingest_uploads
from billmill.jobs.ledger import open_ledger
from billmill.jobs.scoring import PriceAnomalyDetector
from billmill.jobs.share import refresh_workbooks, write_inventory
from billmill.operators.orders import filter_not_in_ledger, filter_valid_orders
from billmill.schema import (
    EXTRACT_LINES,
    LEDGER,
    LEDGER_EDITS,
    REPORT_LINES,
    UPLOAD_ROWS,
)
from billmill.sources.csv_drops import create_csv_writer
from billmill.sources.database import DatabaseTable
from billmill.sources.inbox import Inbox
from billmill.sources.inputs import get_input_path, read_input
from billmill.sources.listings import list_share, read_report_lines
from billmill.sources.tables import Table
from billmill.streaming.ledger import (
    apply_edit_requests,
    append_to_mart,
    open_current_lines,
    upsert_lines,
)
from billmill.streaming.orders import (
    announce_new_orders,
    open_announced,
    open_verdicts,
    run_intake,
    validate_extracts,
)
from billmill.streaming.reports import consolidate_lines, open_summaries
from billmill.streaming.runner import StreamConfig, read_parquet_stream

# Read database credentials from the environment to keep them out of process listings.
CREDENTIAL_ENV_VARS = {"user": "BILLMILL_DB_USER", "password": "BILLMILL_DB_PASSWORD"}


def receive(
    spark: SparkSession,
    inbox: str,
    workbooks: str | None = None,
    uploads: str | None = None,
    drops: str | None = None,
    month: str | None = None,
) -> None:
    """Ingest new Excel extracts, uploaded sheets and CSV drops into the inbox, recording any rejected files."""
    target_inbox = Inbox(spark, inbox)
    received_at = datetime.now() if month is None else datetime.strptime(month, "%m-%Y")
    if not (workbooks or uploads or drops):
        raise catalog.ParameterError(
            "name at least one of --workbooks, --uploads and --drops"
        )
    if workbooks:
        ingest_folder(workbooks, target_inbox)
    if uploads:
        ingest_uploads(
            spark.read.schema(UPLOAD_ROWS).parquet(uploads), target_inbox, received_at
        )
    if drops:
        ingest_drops(drops, target_inbox, received_at)


def intake(spark: SparkSession, inbox: str, ledger: str, output: str) -> None:
    """Write new orders to the output folder and add them to the ledger."""
    Intake(spark, open_ledger(spark, ledger), output).run(
        *Inbox(spark, inbox).extracts()
    )


def cycle(spark: SparkSession, inbox: str, ledger: str, output: str) -> None:
    """Run one billing cycle: build order and consolidated reports, update the ledger and archive the extracts."""
    BillingCycle(spark, open_ledger(spark, ledger), output).run(
        *Inbox(spark, inbox).extracts()
    )


def deliver(
    spark: SparkSession, inbox: str, ledger: str, output: str, archive: str
) -> None:
    """Ingest new orders and write each order's Excel report to the best-matching client archive folder."""
    job = WorkbookDelivery(spark, open_ledger(spark, ledger), output, archive)
    job.run_with_retry(*Inbox(spark, inbox).extracts())


def export(spark: SparkSession, output: str, to: str, month: str | None = None) -> None:
    """Export the billing cycle's order and consolidated reports as Excel workbooks."""
    detail_df = Table(spark, f"{output}/order_detail").read()
    detail_df = (
        detail_df if month is None else detail_df.filter(col("month_year") == month)
    )
    WorkbookExport(to).orders(detail_df)
    WorkbookExport(to).cycle_consolidations(detail_df)


def inventory(spark: SparkSession, share: str, output: str) -> None:
    """List the workbooks in the share's staging area."""
    write_inventory(list_share(spark, share), output, datetime.now()).show(
        truncate=False
    )


def consolidate(spark: SparkSession, share: str, output: str) -> None:
    """Merge the order workbooks in each client/month folder whose consolidated report is missing or stale."""
    refresh_workbooks(spark, share, output).show(truncate=False)


def share_import(spark: SparkSession, share: str, data: str) -> None:
    """Import Excel reports from a file share into new share_files and report_lines input tables."""
    list_share(spark, share).write.parquet(get_input_path(data, "share_files"))
    read_report_lines(share, read_input(spark, data, "share_files")).write.parquet(
        get_input_path(data, "report_lines")
    )


def ledger_start(spark: SparkSession, ledger: str, source: str) -> None:
    """Initialize the ledger from existing Parquet data without copying it."""
    open_ledger(spark, ledger, start_from=source)


def ledger_load(spark: SparkSession, inbox: str, ledger: str) -> None:
    """Append all inbox extract lines to the ledger, skipping previously loaded lines."""
    ledger_jobs.bulk_load(open_ledger(spark, ledger), *Inbox(spark, inbox).extracts())


def ledger_upsert(spark: SparkSession, inbox: str, ledger: str, output: str) -> None:
    """Upsert the latest inbox lines into the ledger by order and equipment, quarantining rows missing either key."""
    ledger_jobs.upsert(
        open_ledger(spark, ledger), Inbox(spark, inbox).lines(), f"{output}/set_aside"
    )


def ledger_rebuild(spark: SparkSession, inbox: str, ledger: str) -> None:
    """Overwrite the ledger with the orders in the inbox."""
    ledger_jobs.rebuild(open_ledger(spark, ledger), *Inbox(spark, inbox).extracts())


def ledger_edit(spark: SparkSession, ledger: str, edits: str) -> None:
    """Apply a backlog of update and delete requests to the ledger."""
    ledger_jobs.apply_edits(
        open_ledger(spark, ledger), spark.read.schema(LEDGER_EDITS).parquet(edits)
    )


def ledger_delete(spark: SparkSession, ledger: str, ids: Sequence[int]) -> None:
    """Delete a small number of ledger rows by ID without rewriting the remaining rows."""
    ledger_jobs.delete_rows_in_place(open_ledger(spark, ledger), ids)


def ledger_clear(spark: SparkSession, ledger: str) -> None:
    """Truncate the ledger, preserving its schema."""
    ledger_jobs.clear(open_ledger(spark, ledger))


def ledger_pull(spark: SparkSession, ledger: str, url: str, table: str) -> None:
    """Copy rows from a SQL database table into the ledger, skipping existing IDs."""
    ledger_jobs.copy_missing_rows(
        _open_database_ledger(spark, url, table).read(), open_ledger(spark, ledger)
    )


def ledger_push(spark: SparkSession, ledger: str, url: str, table: str) -> None:
    """Sync the ledger to a SQL database table, applying inserts, updates and deletes in one transaction."""
    if not Table(spark, ledger).exists():
        raise catalog.ParameterError(
            f"there is no ledger at {ledger}, so a push would empty the database table"
        )
    ledger_jobs.sync_mirror(
        open_ledger(spark, ledger).read(), _open_database_ledger(spark, url, table)
    )


def datamart(spark: SparkSession, ledger: str, mart: str, client: str) -> None:
    """Append a client's new ledger rows to its data mart."""
    load_mart(open_mart(spark, mart), open_ledger(spark, ledger).read(), client)


def train_prices(spark: SparkSession, ledger: str, output: str) -> None:
    """Fit and save unit price baselines from the ledger."""
    PriceAnomalyDetector(spark, output).train(open_ledger(spark, ledger).read())


def check_prices(spark: SparkSession, inbox: str, ledger: str, output: str) -> None:
    """Check orders not yet in the ledger against the saved unit price baselines and show outliers."""
    lines_df = filter_not_in_ledger(
        filter_valid_orders(Inbox(spark, inbox).lines()),
        open_ledger(spark, ledger).read(),
    )
    PriceAnomalyDetector(spark, output).check(lines_df).filter("suspect").show()


def watch(
    spark: SparkSession, inbox: str, ledger: str, output: str, every: str | None = None
) -> None:
    """Run the billing cycle as a streaming query that processes only new extracts."""
    source_inbox = Inbox(spark, inbox)
    job = BillingCycle(spark, open_ledger(spark, ledger), output)
    run_intake(
        _read_lines_stream(source_inbox),
        source_inbox.extracts,
        job,
        _build_schedule(output, "cycle", every),
    ).awaitTermination()


def watch_orders(
    spark: SparkSession, inbox: str, ledger: str, output: str, every: str | None = None
) -> None:
    """Append each incoming order to announced_orders exactly once, skipping orders in the ledger at startup."""
    lines_df = _read_lines_stream(Inbox(spark, inbox))
    ledger_df = open_ledger(spark, ledger).read()
    announced_table = open_announced(spark, output)
    announce_new_orders(
        lines_df, ledger_df, announced_table, _build_schedule(output, "orders", every)
    ).awaitTermination()


def watch_verdicts(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> None:
    """Validate that every line in each file has an order number, and stream the results to file_verdicts."""
    lines_df = _read_lines_stream(Inbox(spark, inbox))
    validation_table = open_verdicts(spark, output)
    validate_extracts(
        lines_df, validation_table, _build_schedule(output, "verdicts", every)
    ).awaitTermination()


def watch_corrections(
    spark: SparkSession, inbox: str, ledger: str, output: str, every: str | None = None
) -> None:
    """Seed current_lines from the ledger, then upsert the latest incoming row per order and equipment."""
    current_lines_table = open_current_lines(open_ledger(spark, ledger).read(), output)
    upsert_lines(
        _read_lines_stream(Inbox(spark, inbox)),
        current_lines_table,
        _build_schedule(output, "corrections", every),
    ).awaitTermination()


def watch_edits(
    spark: SparkSession, ledger: str, edits: str, output: str, every: str | None = None
) -> None:
    """Apply a stream of update and delete requests, handling late and duplicate requests."""
    requests_df = read_parquet_stream(spark, edits, LEDGER_EDITS)
    apply_edit_requests(
        requests_df, open_ledger(spark, ledger), _build_schedule(output, "edits", every)
    ).awaitTermination()


def watch_reports(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> None:
    """Update folder_summaries as new files arrive in the report_lines folder."""
    lines_df = read_parquet_stream(
        spark, get_input_path(data, "report_lines"), REPORT_LINES
    )
    read_share_files = partial(read_input, spark, data, "share_files")
    summaries_table = open_summaries(spark, output)
    consolidate_lines(
        lines_df,
        read_share_files,
        summaries_table,
        _build_schedule(output, "reports", every),
    ).awaitTermination()


def watch_mart(
    spark: SparkSession, source: str, mart: str, client: str, every: str | None = None
) -> None:
    """Stream ledger rows from an append-only folder into a client's data mart."""
    if Table(spark, source).exists():
        raise catalog.ParameterError(
            f"{source} also holds replaced and deleted rows; follow it with datamart instead"
        )
    source_df = read_parquet_stream(spark, source, LEDGER)
    append_to_mart(
        source_df, client, open_mart(spark, mart), _build_schedule(mart, "feed", every)
    ).awaitTermination()


def compact(spark: SparkSession, table: str) -> None:
    """Compact a table's small files and print the folders it no longer references."""
    target_table = Table(spark, table)
    target_table.compact()
    for folder in target_table.unused_folders():
        print(folder)


def query(
    spark: SparkSession,
    name: str,
    data: str,
    to: str | None = None,
    file_format: str = "parquet",
    param: Sequence[str] = (),
) -> None:
    """Run a built-in query and write the result to a folder or show its first rows."""
    query_fn = catalog.get_builtin_queries()[name]
    result_df = query_fn(spark, data, **catalog.parse_parameters(query_fn, param))
    if to is None:
        result_df.show()
    elif file_format == "xlsx":
        WorkbookExport(to).any_table(result_df, name)
    elif file_format == "csv":
        create_csv_writer(result_df).save(to)
    else:
        result_df.write.parquet(to)


def queries(name: str | None = None) -> None:
    """List the built-in queries, or describe one by name."""
    builtin_queries = catalog.get_builtin_queries()
    print(
        catalog.describe_query(builtin_queries[name])
        if name
        else catalog.format_query_list(builtin_queries)
    )


def _read_lines_stream(inbox: Inbox) -> DataFrame:
    return read_parquet_stream(inbox.spark, inbox.lines_path, EXTRACT_LINES)


def _build_schedule(folder: str, stream_name: str, every: str | None) -> StreamConfig:
    return StreamConfig(f"{folder}/_progress/{stream_name}", every)


def _open_database_ledger(spark: SparkSession, url: str, table: str) -> DatabaseTable:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return DatabaseTable(spark, url, table, LEDGER, credentials)
