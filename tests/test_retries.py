"""Tests that retrying partially completed tasks, as after executor loss, does not drop or duplicate rows."""

from pyspark import TaskContext

from billmill.jobs.cycle import BillingCycle
from billmill.plans import ledger_sql, orders_sql, share_sql
from billmill.plans.ledger import working_ledger
from billmill.plans.share import client_workbook_export
from billmill.sources import workbook_writer
from billmill.sources.inputs import read_inputs
from tests.support import assert_matches_sql, values
from tests.workbooks import read_cells


def fail_first_attempt(generate_batches):
    """Wrap a batch generator so that the first task attempt fails after yielding all its batches."""

    def flaky_generator(*args):
        yield from generate_batches(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return flaky_generator


def test_billing_cycle_tolerates_task_retries(spark, tmp_path, awkward_dir):
    files, lines = read_inputs(spark, awkward_dir, "extract_files", "extract_lines")
    cycle = BillingCycle(spark, working_ledger(spark, awkward_dir, tmp_path), tmp_path)
    cycle.run(
        files,
        lines.repartition(3, "row_no").mapInArrow(
            fail_first_attempt(iter), lines.schema
        ),
    )

    assert_matches_sql(
        cycle.consolidations(), awkward_dir, orders_sql.CONSOLIDATED_NEW_ORDERS
    )
    ledger_df = cycle.ledger.read()
    expected_sql = f"SELECT pedido_faturamento FROM ({ledger_sql.APPENDED_LEDGER})"
    assert_matches_sql(
        ledger_df.select("pedido_faturamento"), awkward_dir, expected_sql
    )
    assert len(set(values(ledger_df, "id"))) == ledger_df.count()


def test_workbook_export_tolerates_task_retries(
    spark, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        workbook_writer,
        "_write_files",
        fail_first_attempt(workbook_writer._write_files),
    )
    result = client_workbook_export(spark, awkward_dir, tmp_path)

    assert_matches_sql(result, awkward_dir, share_sql.CLIENT_WORKBOOKS)
    workbooks = [
        read_cells(path.read_bytes()) for path in tmp_path.rglob("*") if path.is_file()
    ]
    assert sorted(len(workbook["RELATÓRIO"]) - 1 for workbook in workbooks) == values(
        result, "detail_rows"
    )
