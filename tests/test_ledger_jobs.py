"""Tests for the tables written by the ledger and data mart jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from billmill.jobs import ledger as jobs
from billmill.jobs.datamart import BucketedClientMart, load_mart, open_mart
from billmill.jobs.quarantine import Quarantine
from billmill.operators.ledger import get_ids_to_delete
from billmill.operators.orders import contains_order
from billmill.plans.ledger import (
    format_cells,
    query_filter,
    scan_ledger,
    working_ledger,
)
from billmill.schema import EXTRACT_ONLY_FIELDS, LEDGER
from billmill.sources.inputs import read_input, read_inputs
from billmill.sources.tables import KeyedTable, Table
from billmill.workspace import materialize
from tests.support import (
    assert_matches_sql,
    make_extract_file,
    make_extract_line,
    with_injected_failure,
    get_file_mtimes,
    shuffled_by_writes,
    table,
    values,
)


def test_bulk_load_assigns_contiguous_ids_and_skips_loaded_lines(spark, tmp_path):
    ledger = jobs.open_ledger(spark, tmp_path)
    files = table(spark, "extract_files", [make_extract_file(1)])
    lines = table(
        spark,
        "extract_lines",
        [make_extract_line(1, row, "-", tes="610") for row in range(20)],
    ).repartition(3)
    assert jobs.bulk_load(ledger, files, lines.filter("row_no < 15")) == list(
        EXTRACT_ONLY_FIELDS
    )
    jobs.bulk_load(ledger, files, lines)
    assert values(ledger.read(), "id") == list(range(1, 21))
    assert set(values(ledger.read(), "pedido_faturamento", "tes")) == {(None, None)}


def test_upsert_preserves_ids_and_quarantines_null_key_rows_once(spark, tmp_path):
    ledger = jobs.open_ledger(spark, tmp_path / "ledger")
    existing_rows = [
        {"id": 1, "pedido_faturamento": "7", "id_equipamento": "A"},
        {
            "id": 2,
            "pedido_faturamento": "07",
            "id_equipamento": "A",
            "creat_at": date(2023, 8, 1),
            "tes": "old",
        },
        {"id": 3, "pedido_faturamento": "7"},
    ]
    ledger.append(table(spark, "billed_ledger", existing_rows))
    lines = [
        make_extract_line(1, row, "7", id_equipamento=equipment)
        for row, equipment in enumerate(["A", "B", None])
    ]
    for _ in range(2):
        jobs.upsert(ledger, table(spark, "extract_lines", lines), tmp_path)
        updated, inserted = values(
            ledger.read(), "id", "id_equipamento", "creat_at", "tes"
        )
        assert updated == (2, "A", date(2023, 8, 1), None)
        assert inserted[0] > 3
        assert values(Table(spark, tmp_path / "ledger_rows").read(), "id") == [3]
        assert values(Table(spark, tmp_path / "extract_lines").read(), "row_no") == [2]


def test_delete_preserves_all_columns_and_is_atomic(spark, tmp_path, awkward_dir):
    ledger = working_ledger(spark, awkward_dir, tmp_path)
    ids = get_ids_to_delete(read_input(spark, awkward_dir, "ledger_edits"))
    with pytest.raises(Exception, match="made-up failure"):
        jobs.delete_rows(ledger, with_injected_failure(ids))
    assert_matches_sql(
        ledger.read().select(*LEDGER.names), awkward_dir, "FROM billed_ledger"
    )
    jobs.delete_rows(ledger, ids)
    jobs.delete_rows(ledger, ids)
    expected_sql = "FROM billed_ledger ANTI JOIN ledger_edits ON id = ledger_id AND edit_kind = 'delete'"
    assert_matches_sql(ledger.read().select(*LEDGER.names), awkward_dir, expected_sql)


def test_deleted_ids_are_not_reused(spark, tmp_path):
    ledger = jobs.open_ledger(spark, tmp_path)
    inbox = table(spark, "extract_files", [make_extract_file(1)]), table(
        spark, "extract_lines", [make_extract_line(1, 3, "7")]
    )
    ids = values(jobs.append_new_orders(ledger, *inbox), "id")
    assert contains_order(ledger.read(), 7)
    jobs.delete_rows(ledger, ledger.read())
    assert not contains_order(ledger.read(), 7)
    ids += values(jobs.append_new_orders(ledger, *inbox), "id")
    jobs.clear(ledger)
    ids += values(jobs.rebuild(ledger, *inbox), "id")
    assert len(set(ids)) == 3


def test_mirror_sync_applies_all_change_types_and_is_idempotent(spark, tmp_path):
    mirror = KeyedTable(spark, tmp_path, ["id"], LEDGER)
    before = table(
        spark, "billed_ledger", [{"id": 1}, {"id": 2}, {"id": 3, "tes": "a"}, {"id": 4}]
    )
    after = table(
        spark,
        "billed_ledger",
        [{"id": 1}, {"id": 2, "tes": ""}, {"id": 3, "natureza": "a"}, {"id": 5}],
    )
    assert jobs.sync_mirror(before, mirror) == 4
    with pytest.raises(Exception, match="made-up failure"):
        jobs.sync_mirror(with_injected_failure(after), mirror)
    assert values(mirror.read()) == values(before)
    assert jobs.sync_mirror(after, mirror) == 4 and values(mirror.read()) == values(
        after
    )
    mtimes = get_file_mtimes(tmp_path)
    assert jobs.sync_mirror(after, mirror) == 0 and get_file_mtimes(tmp_path) == mtimes


def test_rebuild_and_mirror_sync_do_not_shuffle_full_rows(spark, tmp_path):
    ledger = jobs.open_ledger(spark, tmp_path / "ledger")
    mirror = KeyedTable(spark, tmp_path / "copy", ["id"], LEDGER)
    mirror.append(ledger.append(table(spark, "billed_ledger", [{"id": 5}])))
    lines = [
        make_extract_line(1, row, "7" if row % 3 else "-", tes=str(row))
        for row in range(9000)
    ]
    lines = materialize(table(spark, "extract_lines", lines).coalesce(2), "lines")
    with shuffled_by_writes(spark) as shuffled_columns:
        jobs.rebuild(
            ledger, table(spark, "extract_files", [make_extract_file(1)]), lines
        )
        assert jobs.sync_mirror(ledger.read(), mirror) == 6001
    assert values(mirror.read(), "id") == list(range(6, 6006))
    assert values(mirror.read(), "tes") == sorted(
        str(row) for row in range(9000) if row % 3
    )
    assert "tes" not in shuffled_columns


def test_ledger_queries_write_full_rows(spark, tmp_path, awkward_dir):
    scan_ledger(spark, awkward_dir, tmp_path)
    scan_ledger(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        Table(spark, tmp_path / "ledger").read(), awkward_dir, "FROM billed_ledger"
    )
    query_filter(spark, awkward_dir, tmp_path, col("tes") == "a")
    matching_df = Table(spark, tmp_path / "matching_rows").read()
    assert_matches_sql(matching_df, awkward_dir, "FROM billed_ledger WHERE tes = 'a'")
    format_cells(spark, awkward_dir, tmp_path)
    assert Table(spark, tmp_path / "ledger_text").read().columns == LEDGER.names


def test_mart_load_is_atomic_and_skips_loaded_rows(spark, tmp_path):
    rows = [
        {"id": row_id, "codigo_cliente": code}
        for row_id, code in enumerate(["633", " 633", None, "633"])
    ]
    ledger = table(spark, "billed_ledger", rows)
    mart = open_mart(spark, tmp_path)
    load_mart(mart, ledger.filter("id < 3"), "633")
    with pytest.raises(Exception, match="made-up failure"):
        load_mart(mart, with_injected_failure(ledger), "633")
    assert values(mart.read(), "id") == [0]
    load_mart(mart, ledger, "633")
    assert values(mart.read(), "id") == [0, 3]


def test_client_mart_read_prunes_partitions(spark, tmp_path, awkward_dir):
    for rows_per_bucket in (10**6, 7):
        BucketedClientMart(spark, tmp_path).replace(
            read_input(spark, awkward_dir, "billed_ledger"), rows_per_bucket
        )
    mart = BucketedClientMart(spark, tmp_path)
    for code in ("633", " 633", "", "x/1"):
        assert_matches_sql(
            mart.read(code),
            awkward_dir,
            f"FROM billed_ledger WHERE codigo_cliente = '{code}'",
        )
    plan = mart.read("633")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
    assert "EqualTo(codigo_cliente,633)" in plan


def test_every_line_is_either_clean_or_quarantined(spark, tmp_path, sample_dir):
    quarantine = Quarantine(spark, tmp_path)
    quarantine.sort_out(*read_inputs(spark, sample_dir, "extract_lines"))
    clean = quarantine.clean()
    quarantined = quarantine.quarantined()
    assert not clean.isEmpty()
    assert quarantined.agg(F.min(size("faults"))).first()[0] == 1
    assert_matches_sql(
        clean.union(quarantined.drop("faults")), sample_dir, "FROM extract_lines"
    )
