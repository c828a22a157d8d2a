"""Tests that a run parallelizes wide rows across all cores and avoids redundant work on them."""

from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from billmill.jobs.cycle import BillingCycle
from billmill.jobs.ledger import open_ledger
from billmill.sources.inbox import Inbox
from billmill.sources.tables import Table
from billmill.streaming.orders import run_intake
from billmill.streaming.runner import StreamConfig, read_parquet_stream
from tests.support import make_extract_file, make_extract_line, settings, table, values


class Write(NamedTuple):
    plan: str
    files: list[str]
    splits: int


@pytest.fixture(scope="module")
def writes(spark, tmp_path_factory):
    """Stream one extract through the billing cycle and return the write details captured for each table."""
    base_dir = tmp_path_factory.mktemp("cycle")
    writes_by_table = {}
    original_write = Table._write
    inbox = Inbox(spark, base_dir / "inbox")
    lines = [
        make_extract_line(1, row, order)
        for row, order in enumerate(["7", "-", "007.0"])
    ]
    inbox.add(
        table(spark, "extract_files", [make_extract_file(1)]),
        table(spark, "extract_lines", lines).coalesce(1),
    )

    def spy_write(target_table, manifest, df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        min_partitions = int(spark.conf.get("spark.sql.files.minPartitionNum", "1"))
        writes_by_table[Path(target_table.path).name] = Write(
            plan, df.inputFiles(), min_partitions
        )
        return original_write(target_table, manifest, df)

    cycle = BillingCycle(spark, open_ledger(spark, base_dir / "ledger"), base_dir)
    stream = read_parquet_stream(spark, inbox.lines_path, inbox.lines().schema)
    with settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", spy_write)
        original_conf = spark.conf.getAll
        run_intake(
            stream, inbox.extracts, cycle, StreamConfig(f"{base_dir}/progress")
        ).awaitTermination()
        assert spark.conf.getAll == original_conf
    assert values(cycle.consolidations(), "line_count", "valor_total_gerado") == [
        (2, 20)
    ]
    assert values(cycle.ledger.read(), "order_number", "pedido_faturamento") == [
        (7, "7"),
        (7, "7"),
    ]
    assert values(cycle.rejected_lines.read(), "pedido_faturamento") == ["-"]
    return writes_by_table


def test_single_wide_file_is_split_across_partitions(spark, tmp_path):
    text_exprs = (f"string(id + {n}) AS text{n}" for n in range(30))
    stored_df = Table(spark, tmp_path).append(
        spark.range(80_000, numPartitions=1).selectExpr("id", *text_exprs)
    )
    with settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "8",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert (
            max(values(stored_df.groupBy(spark_partition_id()).count(), "count"))
            <= 20_000
        )


def test_input_splits_exceed_default_parallelism(spark, writes):
    assert (
        min(writes["ledger"].splits, writes["order_detail"].splits)
        > spark.sparkContext.defaultParallelism
    )


def test_summaries_are_aggregated_from_detail_table(writes):
    files = writes["order_summary"].files
    assert files and all("/order_detail/" in file for file in files)


def test_rejected_lines_use_vectorized_scan(writes):
    scan = next(
        node
        for node in writes["rejected_lines"].plan.splitlines()
        if "FileScan parquet [file_id" in node
    )
    assert "Batched: true" in scan
