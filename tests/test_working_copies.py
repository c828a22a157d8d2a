"""Tests that jobs write full rows only to their target tables, never to intermediate storage."""

import pytest

from billmill import workspace
from billmill.jobs.cycle import BillingCycle
from billmill.jobs.delivery import OrderDelivery
from billmill.jobs.ledger import open_ledger
from billmill.sources.inbox import Inbox
from billmill.streaming.orders import run_intake
from billmill.streaming.runner import StreamConfig, read_parquet_stream
from tests.support import (
    make_extract_file,
    make_extract_line,
    shuffled_by_writes,
    table,
    values,
)


@pytest.fixture
def inbox(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox")
    lines = [
        make_extract_line(1, row_no, order, tes=str(row_no))
        for row_no, order in enumerate(["7", "-", "8"])
    ]
    inbox.add(
        table(spark, "extract_files", [make_extract_file(1)]),
        table(spark, "extract_lines", lines).coalesce(1),
    )
    return inbox


@pytest.fixture
def copied(monkeypatch):
    """Record the names of the columns written to intermediate storage."""
    written_columns = set()
    original_writer = workspace.parquet_writer
    monkeypatch.setattr(
        workspace,
        "parquet_writer",
        lambda df: written_columns.update(df.columns) or original_writer(df),
    )
    return written_columns


def test_billing_cycle_does_not_stage_or_shuffle_full_rows(
    spark, tmp_path, inbox, copied
):
    ledger = open_ledger(spark, tmp_path / "ledger")
    with shuffled_by_writes(spark) as shuffled_columns:
        BillingCycle(spark, ledger, tmp_path).run(*inbox.extracts())
    assert values(ledger.read(), "id", "tes") == [(1, "0"), (2, "2")]
    assert "tes" not in copied | shuffled_columns


def test_order_delivery_does_not_stage_full_rows(spark, tmp_path, inbox, copied):
    ledger = open_ledger(spark, tmp_path / "ledger")
    OrderDelivery(spark, ledger, tmp_path, table(spark, "client_folders", [])).run(
        *inbox.extracts()
    )
    assert values(ledger.read(), "tes") == ["0", "2"] and "tes" not in copied


def test_streaming_billing_cycle_does_not_stage_full_rows(
    spark, tmp_path, inbox, copied
):
    cycle = BillingCycle(spark, open_ledger(spark, tmp_path / "ledger"), tmp_path)
    lines_df = read_parquet_stream(spark, inbox.lines_path, inbox.lines().schema)
    run_intake(
        lines_df, inbox.extracts, cycle, StreamConfig(f"{tmp_path}/progress")
    ).awaitTermination()
    assert values(cycle.ledger.read(), "tes") == ["0", "2"] and "tes" not in copied
