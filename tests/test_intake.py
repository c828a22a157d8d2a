"""Tests for the intake, billing cycle and delivery jobs: outputs, failure recovery and idempotency."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from billmill.jobs.cycle import BillingCycle
from billmill.jobs.delivery import OrderDelivery, WorkbookDelivery
from billmill.jobs.intake import Intake
from billmill.jobs.ledger import (
    delete_rows_in_place,
    get_id_high_water_mark,
    open_ledger,
)
from billmill.operators.ledger import scan_order_range
from billmill.operators.reports import report_detail
from billmill.plans import orders
from billmill.schema import REPORT_CAPTIONS, MissingColumnsError
from billmill.sources.files import Folder
from billmill.sources.inbox import Inbox
from billmill.sources.tables import Table
from tests.support import (
    make_arrow_table,
    make_extract_file,
    make_extract_line,
    get_file_mtimes,
    settings,
    table,
    values,
    write_tables,
)
from tests.workbooks import read_cells

FILES = [
    make_extract_file(1),
    make_extract_file(2),
    make_extract_file(3, "~$lock.xlsx"),
]
LINES = [
    make_extract_line(1, 3, "7"),
    make_extract_line(1, 4, "007.0", nome_do_cliente="OTHER", projeto=None),
    make_extract_line(1, 5, "N/D"),
    make_extract_line(2, 3, "7"),
    make_extract_line(2, 4, "8", nome_do_cliente=None),
    make_extract_line(3, 3, "9"),
    make_extract_line(4, 3, "8"),
    make_extract_line(4, 4, "10", vlr_total_pedido="-2,50"),
]
LATER_FILES = [*FILES, make_extract_file(4)]


@pytest.fixture
def inbox(spark):
    return lambda files=FILES: (
        table(spark, "extract_files", files),
        table(spark, "extract_lines", LINES),
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return open_ledger(spark, f"{tmp_path}/ledger")


def fail_commit_once(monkeypatch, table_name, commit):
    """Make the given table commit fail on its first attempt, after its data has been written."""
    original_publish = Folder.publish_text
    failures = []

    def flaky_publish(folder, name, text):
        if (
            folder.path.endswith(f"/{table_name}")
            and name.endswith(f"{commit}.json")
            and not failures
        ):
            failures.append(name)
            raise OSError("made-up stop")
        original_publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish_text", flaky_publish)
    return failures


def test_intake_creates_missing_ledger_and_is_idempotent(
    spark, tmp_path, inbox, ledger
):
    intake = Intake(spark, ledger, tmp_path)
    intake.run(*inbox())
    order_lines = values(
        intake.table("order_lines").read(),
        "order_number",
        "file_id",
        "row_no",
        "output_name",
    )
    assert order_lines == [
        (7, 1, 3, "7_ALFA S A .xlsx"),
        (7, 1, 4, "7_ALFA S A .xlsx"),
        (8, 2, 4, None),
    ]
    assert values(intake.rejected_lines.read(), "pedido_faturamento") == ["N/D"]
    assert values(ledger.read(), "pedido_faturamento") == ["7", "7", "8"]
    assert values(intake.archive.processed(), "file_id") == [1, 2]

    mtimes = get_file_mtimes(tmp_path)
    intake.run(*inbox())
    assert get_file_mtimes(tmp_path) == mtimes

    other_intake = Intake(spark, ledger, tmp_path / "elsewhere")
    other_intake.run(*inbox(LATER_FILES))
    assert values(other_intake.orders.read(), "order_number") == [10]
    assert len(set(values(ledger.read(), "id"))) == 4


@pytest.mark.parametrize(
    ("table_name", "commit"),
    [
        ("archive", 1),
        ("rejected_lines", 1),
        ("orders", 1),
        ("order_detail", 1),
        ("order_summary", 1),
        ("consolidated_summary", 1),
        ("ledger", 1),
        ("archive", 2),
    ],
)
def test_failed_cycle_resumes_after_new_files_arrive(
    spark, tmp_path, inbox, ledger, monkeypatch, table_name, commit
):
    fail_commit_once(monkeypatch, table_name, commit)
    with pytest.raises(OSError, match="made-up stop"):
        BillingCycle(spark, ledger, tmp_path).run(*inbox())
    assert ledger.exists() == (commit == 2)

    cycle = BillingCycle(spark, ledger, tmp_path)
    cycle.run(*inbox(LATER_FILES))
    expected_keys = [(1, 3), (1, 4), (2, 4), (4, 4)]
    for output_table in (cycle.order_detail, ledger):
        assert values(output_table.read(), "file_id", "row_no") == expected_keys
    assert values(cycle.rejected_lines.read(), "file_id", "row_no") == [(1, 5)]
    assert values(cycle.order_summary.read(), "order_number") == [7, 7, 8, 8, 10, 10]
    summaries = cycle.consolidated_summary.read()
    assert values(
        summaries, "client_folder", "row_kind", "line_count", "valor_total_gerado"
    ) == [
        (None, "GROUP", 1, 10),
        (None, "TOTAL", 1, 10),
        ("ALFA S A ", "GROUP", 2, Decimal("7.50")),
        ("ALFA S A ", "TOTAL", 2, Decimal("7.50")),
    ]
    assert values(cycle.archive.processed(), "file_id") == [1, 2, 4]


def test_reads_single_order_or_client_report(spark, tmp_path, inbox, ledger):
    cycle = BillingCycle(spark, ledger, tmp_path)
    cycle.run(*inbox([*FILES, make_extract_file(4, month=2)]))
    report = cycle.order_report(7)
    assert values(report.detail, "file_id", "row_no") == [(1, 3), (1, 4)]
    assert values(report.summary, "row_kind", "valor_total_gerado") == [
        ("GROUP", 10),
        ("TOTAL", 10),
    ]
    assert values(
        cycle.client_report("ALFA S A ", "02-2024").detail, "order_number"
    ) == [10]
    assert values(cycle.client_report(None, "01-2024").summary, "row_kind") == [
        "GROUP",
        "TOTAL",
    ]


def test_late_arriving_file_is_ingested(spark, tmp_path, inbox, ledger):
    intake = Intake(spark, ledger, tmp_path)
    intake.run(*inbox([make_extract_file(4)]))
    intake.run(*inbox(LATER_FILES))
    assert values(intake.orders.read(), "order_number", "file_id") == [
        (7, 1),
        (8, 4),
        (10, 4),
    ]


def test_failed_delivery_is_retried_once(spark, tmp_path, inbox, ledger, monkeypatch):
    folders = table(
        spark, "client_folders", [{"folder_id": 1, "folder_name": "Alfa S/A"}]
    )
    delivery = OrderDelivery(spark, ledger, tmp_path, folders)
    failures = fail_commit_once(monkeypatch, "delivered_detail", 1)
    delivery.run_with_retry(*inbox(), delay_seconds=0)
    assert failures
    delivered_paths = values(delivery.delivered_detail.read(), "target_path")
    assert delivered_paths == [None, *["Alfa SA/ALFA S A /7_ALFA S A .xlsx"] * 2]
    assert ledger.read().count() == 3


def test_missing_columns_error_is_not_retried(spark, tmp_path, inbox, ledger):
    files, lines = inbox()
    delivery = OrderDelivery(
        spark, ledger, tmp_path, table(spark, "client_folders", [])
    )
    with pytest.raises(MissingColumnsError):
        delivery.run_with_retry(files, lines.drop("obra"), delay_seconds=None)


def test_delivers_workbooks_to_existing_folders_and_records_invalid_paths(
    spark, tmp_path, inbox, ledger
):
    target = tmp_path / "clients/Alfa SA/ALFA S A /7_ALFA S A .xlsx"
    target.parent.mkdir(parents=True)
    for path in (
        target,
        target.with_name("6_ALFA.xlsx"),
        tmp_path / "clients/ALFA S A",
    ):
        path.write_text("earlier file")
    delivery = WorkbookDelivery(spark, ledger, tmp_path, str(tmp_path / "clients"))
    delivery.run(*inbox())
    assert values(delivery.outcomes()) == [
        (7, "Alfa SA/ALFA S A /7_ALFA S A .xlsx", True, 2, 1, "R$ 10,00", "R$ 0,00"),
        (8, None, False, None, None, None, None),
    ]
    sheets = read_cells(target.read_bytes())
    assert {name: len(rows) for name, rows in sheets.items()} == {
        "CONSOLIDADO": 3,
        "SÍNTESE": 3,
    }
    assert target.with_name("6_ALFA.xlsx").read_text() == "earlier file"
    assert (
        values(delivery.undelivered.read(), "order_number") == [8]
        and ledger.read().count() == 3
    )


def test_cycle_reads_full_rows_once_and_avoids_ledger_scan_on_next_run(
    spark, tmp_path, inbox, ledger, monkeypatch
):
    files, lines = inbox([make_extract_file(2)])
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda text: read_count.add(1) or text)
    lines = lines.filter("file_id = 2").withColumn(
        "equipamento", counting_udf("equipamento")
    )
    BillingCycle(spark, ledger, tmp_path).run(files, lines)
    assert read_count.value == 2

    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = (
            scan_order_range(ledger.read(), 100, 200)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert "Or(IsNull(order_number),And(GreaterThanOrEqual(order_number,100)" in plan
    monkeypatch.delattr(Table, "read")
    assert get_id_high_water_mark(ledger) == 2


def test_error_lists_all_missing_report_columns(inbox):
    with pytest.raises(MissingColumnsError) as exc_info:
        report_detail(inbox()[1].drop("obra", "vlr_total_pedido", "email"))
    assert exc_info.value.missing == ["obra", "vlr_total_pedido"]


@pytest.mark.parametrize(
    "query", [orders.order_report_detail, orders.billing_cycle_run]
)
def test_missing_extract_columns_raise_instead_of_reading_as_null(
    spark, tmp_path, query
):
    data_dir = write_tables(tmp_path, extract_files=FILES)
    pq.write_table(
        make_arrow_table("extract_lines", LINES).drop(["obra", "indexador"]),
        tmp_path / "extract_lines.parquet",
    )
    with pytest.raises(MissingColumnsError, match="obra, indexador"):
        query(spark, data_dir)


def test_queries_reflect_ledger_creation_and_updates(spark, tmp_path):
    for name, rows in (("extract_files", FILES), ("extract_lines", LINES)):
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    assert values(orders.new_order_intake(spark, tmp_path), "order_number") == [7, 8]

    ledger = open_ledger(spark, tmp_path / "billed_ledger.parquet")
    Intake(spark, ledger, tmp_path / "output").run(*Inbox(spark, tmp_path).extracts())
    assert values(orders.missing_orders(spark, tmp_path)) == [9, 10]
    delete_rows_in_place(
        ledger, values(ledger.read().filter("pedido_faturamento = '8'"), "id")
    )
    assert values(orders.new_order_intake(spark, tmp_path), "order_number") == [8]


def test_numeric_amounts_are_preserved(inbox):
    lines = (
        inbox()[1]
        .drop("vlr_total_pedido")
        .selectExpr("*", "1234.5D AS vlr_total_pedido")
    )
    assert set(values(report_detail(lines), "valor_total_gerado")) == {
        Decimal("1234.50")
    }


def test_side_outputs(spark, tmp_path, awkward_dir):
    orders.order_report_detail(spark, awkward_dir, tmp_path)
    assert Table(spark, tmp_path / "report_detail").read().columns[2:] == list(
        REPORT_CAPTIONS.values()
    )
    orders.new_orders_anti(spark, awkward_dir, tmp_path)
    assert len(Table(spark, tmp_path / "new_lines").read().columns) == 80


def test_orders_of_manually_processed_clients_are_flagged_and_excluded(spark, tmp_path):
    names = ["teste", "ALFA SA", "Teste", None]
    lines = [
        make_extract_line(1, n, str(n), nome_do_cliente=name)
        for n, name in enumerate(names)
    ]
    data_dir = write_tables(tmp_path, extract_lines=lines)
    included_orders = orders.exclude_clients(
        spark, data_dir, tmp_path, by_hand=["teste", "ALFA SA"]
    )
    manual_orders = Table(spark, tmp_path / "order_outputs").read().filter("by_hand")
    assert set(values(manual_orders, "client_name")) == {"teste", "ALFA SA"}
    assert values(included_orders, "output_name") == [None, "projeto_2_Teste.xlsx"]
