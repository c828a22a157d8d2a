"""Check that streaming results match the batch jobs regardless of micro-batch boundaries and replays."""

import random

import pyarrow.parquet as pq
import pytest

from billmill.jobs.cycle import BillingCycle
from billmill.jobs.datamart import open_mart
from billmill.jobs.intake import Intake
from billmill.jobs.ledger import open_ledger
from billmill.operators.orders import NATURAL_KEY
from billmill.plans import ledger_sql, orders_sql, quality_sql, share_sql
from billmill.plans.ledger import UPSERT_OUTPUT_FIELDS, working_ledger
from billmill.schema import EDITABLE_FIELDS, INPUT_TABLES
from billmill.sources.inputs import read_input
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
    open_arrivals,
    open_verdicts,
    run_intake,
    validate_extracts,
)
from billmill.streaming.reports import consolidate_lines, open_summaries
from billmill.streaming.runner import StreamConfig, read_parquet_stream
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_extract_file,
    make_extract_line,
    read_rows,
    table,
    values,
)


class FailBeforeCheckpoint(StreamConfig):
    """Force a replay by failing after a micro-batch is processed but before it is committed to the checkpoint."""

    def start(self, stream_df, process_batch, mode="append"):
        def process_then_fail(batch_df, batch):
            process_batch(batch_df, batch)
            raise RuntimeError("made-up stop")

        return super().start(stream_df, process_then_fail, mode)


@pytest.fixture
def deliver(spark, tmp_path, awkward_dir):
    """Return a function that streams a table in three micro-batches and replays the second."""

    def stream_table(table_name, start_query, get_batch_id=None):
        rng = random.Random(4)
        rows = read_rows(awkward_dir, table_name)
        batch_ids = [
            get_batch_id(row) if get_batch_id else rng.randrange(3) for row in rows
        ]
        input_dir = tmp_path / "arrivals"
        checkpoint = f"{tmp_path}/progress"
        input_dir.mkdir()
        stream_df = read_parquet_stream(spark, str(input_dir), INPUT_TABLES[table_name])
        for batch_id in range(3):
            batch_rows = [
                row
                for row, row_batch_id in zip(rows, batch_ids)
                if row_batch_id == batch_id
            ]
            pq.write_table(
                make_arrow_table(table_name, batch_rows),
                input_dir / f"{batch_id}.parquet",
            )
            if batch_id == 1:
                with pytest.raises(Exception, match="made-up stop"):
                    start_query(
                        stream_df, FailBeforeCheckpoint(checkpoint)
                    ).awaitTermination()
            start_query(stream_df, StreamConfig(checkpoint)).awaitTermination()

    return stream_table


def test_billing_cycle(spark, tmp_path, awkward_dir, deliver):
    files = read_input(spark, awkward_dir, "extract_files")
    cycle = BillingCycle(spark, working_ledger(spark, awkward_dir, tmp_path), tmp_path)

    def read_extracts():
        return files, spark.read.parquet(f"{tmp_path}/arrivals")

    deliver(
        "extract_lines",
        lambda lines, config: run_intake(lines, read_extracts, cycle, config),
        get_batch_id=lambda line: (line["file_id"] > 10) + (line["file_id"] > 20),
    )
    assert_matches_sql(
        cycle.consolidations(), awkward_dir, orders_sql.CONSOLIDATED_NEW_ORDERS
    )
    ledger_orders = cycle.ledger.read().select("pedido_faturamento")
    assert_matches_sql(
        ledger_orders,
        awkward_dir,
        f"SELECT pedido_faturamento FROM ({ledger_sql.APPENDED_LEDGER})",
    )


def test_extract_spanning_batches_is_fully_ingested_and_skipped_lines_are_reported(
    spark, tmp_path
):
    input_dir = tmp_path / "arrivals"
    extract_files = [make_extract_file(1)]
    intake = Intake(spark, open_ledger(spark, tmp_path / "ledger"), tmp_path)
    stream_df = read_parquet_stream(
        spark, str(input_dir), INPUT_TABLES["extract_lines"], files_per_batch=1
    )

    def read_extracts():
        return table(spark, "extract_files", extract_files), spark.read.parquet(
            str(input_dir)
        )

    def write_and_ingest(**lines_by_file):
        for name, lines in lines_by_file.items():
            pq.write_table(
                make_arrow_table("extract_lines", lines), input_dir / f"{name}.parquet"
            )
        run_intake(
            stream_df, read_extracts, intake, StreamConfig(f"{tmp_path}/progress")
        ).awaitTermination()
        return values(intake.ledger.read(), "file_id", "row_no"), values(
            open_arrivals(spark, tmp_path).read()
        )

    ledger_rows, counts = write_and_ingest(
        a=[make_extract_line(1, 1, "7")],
        b=[make_extract_line(1, 2, "7"), make_extract_line(2, 1, "8")],
    )
    assert (ledger_rows, counts) == ([(1, 1), (1, 2)], [(1, 2, 2), (2, 1, None)])
    extract_files.append(make_extract_file(2))
    ledger_rows, counts = write_and_ingest(late=[make_extract_line(1, 3, "7")])
    assert (ledger_rows, counts) == ([(1, 1), (1, 2), (2, 1)], [(1, 3, 2), (2, 1, 1)])


def test_append_to_mart_deduplicates_within_a_batch(spark, tmp_path):
    mart = open_mart(spark, tmp_path / "mart")
    rows = [{"id": 1, "codigo_cliente": "633"}] * 2
    stream_df = read_parquet_stream(
        spark, f"{tmp_path}/arrivals", INPUT_TABLES["billed_ledger"]
    )
    pq.write_table(
        make_arrow_table("billed_ledger", rows), tmp_path / "arrivals/rows.parquet"
    )
    append_to_mart(
        stream_df, "633", mart, StreamConfig(f"{tmp_path}/progress")
    ).awaitTermination()
    assert values(mart.read(), "id") == [1]


def test_new_orders(spark, tmp_path, awkward_dir, deliver):
    ledger = read_input(spark, awkward_dir, "billed_ledger")
    announced_orders = open_announced(spark, tmp_path)
    deliver(
        "extract_lines",
        lambda lines, config: announce_new_orders(
            lines, ledger, announced_orders, config
        ),
    )
    assert_matches_sql(
        announced_orders.read(), awkward_dir, orders_sql.ORDERS_NOT_IN_LEDGER
    )


def test_extract_validation(spark, tmp_path, awkward_dir, deliver):
    validation_results = open_verdicts(spark, tmp_path)
    deliver(
        "extract_lines",
        lambda lines, config: validate_extracts(lines, validation_results, config),
    )
    assert_matches_sql(
        validation_results.read(), awkward_dir, quality_sql.FILE_VALIDATION_RESULTS
    )


def test_ledger_upsert(spark, tmp_path, awkward_dir, deliver):
    current_lines = open_current_lines(
        read_input(spark, awkward_dir, "billed_ledger"), tmp_path
    )
    deliver(
        "extract_lines",
        lambda lines, config: upsert_lines(lines, current_lines, config),
    )
    expected_sql = (
        f"SELECT * EXCLUDE (outcome, ledger_id) FROM ({ledger_sql.MERGED_LEDGER})"
    )
    assert_matches_sql(
        current_lines.read().select(*NATURAL_KEY, *UPSERT_OUTPUT_FIELDS),
        awkward_dir,
        expected_sql,
    )


def test_ledger_edits(spark, tmp_path, awkward_dir, deliver):
    ledger = working_ledger(spark, awkward_dir, tmp_path)
    deliver(
        "ledger_edits", lambda edits, config: apply_edit_requests(edits, ledger, config)
    )
    expected_sql = f"SELECT * EXCLUDE (update_count) FROM ({ledger_sql.EDITED_ROWS})"
    reloaded_df = Table(spark, ledger.path).read()
    assert_matches_sql(
        reloaded_df.select("id", "pedido_faturamento", *EDITABLE_FIELDS),
        awkward_dir,
        expected_sql,
    )


def test_consolidation(spark, tmp_path, awkward_dir, deliver):
    share_files = read_input(spark, awkward_dir, "share_files")
    summaries = open_summaries(spark, tmp_path)
    deliver(
        "report_lines",
        lambda lines, config: consolidate_lines(
            lines, lambda: share_files, summaries, config
        ),
    )
    assert_matches_sql(
        summaries.read().drop("line_count"),
        awkward_dir,
        share_sql.CONSOLIDATED_SUMMARIES,
    )


def test_mart_feed(spark, tmp_path, awkward_dir, deliver):
    mart = open_mart(spark, tmp_path / "mart")
    deliver(
        "billed_ledger",
        lambda stream_df, config: append_to_mart(stream_df, "633", mart, config),
    )
    assert_matches_sql(
        mart.read(), awkward_dir, "FROM billed_ledger WHERE codigo_cliente = '633'"
    )


def test_late_line_updates_validation_result_in_polling_stream(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    validation_results = open_verdicts(spark, tmp_path)
    observed_rows = []
    lines = read_parquet_stream(
        spark, str(input_dir), INPUT_TABLES["extract_lines"], files_per_batch=1
    )
    query = validate_extracts(
        lines,
        validation_results,
        StreamConfig(f"{tmp_path}/progress", every="100 milliseconds"),
    )
    try:
        for row_no, order in enumerate(["7", ""]):
            pq.write_table(
                make_arrow_table(
                    "extract_lines", [make_extract_line(1, row_no, order)]
                ),
                tmp_path / "draft",
            )
            (tmp_path / "draft").rename(input_dir / f"{row_no}.parquet")
            # The first call may return after a trigger that started before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
            observed_rows += values(validation_results.read())
    finally:
        query.stop()
    assert observed_rows == [(1, 1, 0, "ok"), (1, 2, 1, "empty_orders")]
