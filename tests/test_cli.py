"""End-to-end CLI tests, from ingesting Excel extracts to exporting Excel reports."""

import os
import shutil
from pathlib import Path

import pytest

from billmill import commands
from billmill.catalog import get_public_functions, get_builtin_queries
from billmill.cli import main
from billmill.jobs.ledger import open_ledger
from billmill.plans import ledger_sql, orders_sql, quality_sql, share_sql
from billmill.schema import LEDGER
from billmill.sources.csv_drops import create_csv_writer
from billmill.sources.files import Folder
from billmill.sources.inbox import Inbox
from billmill.sources.tables import KeyedTable, Table
from tests.support import (
    assert_matches_sql,
    make_extract_file,
    make_extract_line,
    get_file_mtimes,
    run_sql,
    table,
    values,
)
from tests.workbooks import read_cells, build_sheet_xml, build_workbook

CAPTIONS = [
    "Pedido Faturamento",
    "Codigo Cliente",
    "Nome do Cliente",
    "Projeto",
    "Obra",
    "Vlr. Total Pedido",
]
MID_MARCH_TIMESTAMP = 1_710_500_000
MERGED_KEYS_SQL = (
    f"SELECT * EXCLUDE (outcome, ledger_id) FROM ({ledger_sql.MERGED_LEDGER})"
)


def run(command, **options):
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def write_extract_file(path, *lines, minute=0):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        build_workbook(
            {"2-Resultado": build_sheet_xml(dict(enumerate([CAPTIONS, *lines], 2)))}
        )
    )
    os.utime(path, (MID_MARCH_TIMESTAMP, MID_MARCH_TIMESTAMP + 60 * minute))


def write_report_file(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    headers = [
        "PROJETO",
        "OBRA",
        "CONTRATO LEGADO",
        "VALOR TOTAL GERADO",
        "NOME DO CLIENTE",
    ]
    lines = ([*line, path.stem.partition("_")[2]] for line in lines)
    path.write_bytes(
        build_workbook(
            {"CONSOLIDADO": build_sheet_xml(dict(enumerate([headers, *lines], 1)))}
        )
    )


def read_summary_total(path):
    *_, total_row = read_cells(path.read_bytes())["SÍNTESE"].values()
    return total_row[4][1]


@pytest.mark.parametrize("command", ["cycle", "watch"])
def test_pipeline_builds_client_workbooks_from_extracts(spark, tmp_path, command):
    mail_dir = tmp_path / "mail"
    paths = {name: tmp_path / name for name in ("inbox", "ledger", "output")}
    run(command, **paths)
    write_extract_file(mail_dir / "a b.xlsx", [7, "633", "ALFA", "P", "1", 1234.5])
    write_extract_file(mail_dir / "~$a b.xlsx", [9, "633", "ALFA", "P", "1", 1])
    run("receive", workbooks=mail_dir, inbox=paths["inbox"])
    run(command, **paths)
    write_extract_file(
        mail_dir / "a b.xlsx",
        [7, "633", "ALFA", "P", "1", 1],
        ["8", "633", "ALFA", "P", "1", "0,50"],
        minute=1,
    )
    run("receive", workbooks=mail_dir, inbox=paths["inbox"])
    run(command, **paths)
    run("export", output=paths["output"], to=tmp_path / "reports", month="02-2024")
    assert not (tmp_path / "reports").exists()
    run("export", output=paths["output"], to=tmp_path / "reports")
    run("datamart", ledger=paths["ledger"], mart=tmp_path / "mart", client="633")

    assert values(Inbox(spark, paths["inbox"]).files(), "file_id") == [1, 2, 3]
    folder = tmp_path / "reports/ALFA/03-2024"
    assert sorted(path.name for path in folder.iterdir()) == [
        "7_ALFA.xlsx",
        "8_ALFA.xlsx",
        "CONSOLIDADO_ALFA.xlsx",
    ]
    total_row = read_cells((folder / "CONSOLIDADO_ALFA.xlsx").read_bytes())["SÍNTESE"][
        3
    ]
    assert total_row == {1: (False, "TOTAL"), 4: (True, "1235.00"), 5: (True, "0.00")}
    assert values(Table(spark, tmp_path / "mart").read(), "vlr_total_pedido") == [
        "0,50",
        "1.234,50",
    ]


def test_partial_inbox_write_is_invisible_until_recovered(spark, tmp_path, monkeypatch):
    inbox = Inbox(spark, tmp_path)
    original_move = Folder.move
    files_df = table(spark, "extract_files", [make_extract_file(1)])

    def fail_on_lines_move(folder, name, new_name):
        if "extract_lines" in name:
            raise OSError("made-up stop")
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(Folder, "move", fail_on_lines_move)
        inbox.add(
            files_df, table(spark, "extract_lines", [make_extract_line(1, 3, "7")])
        )
    assert inbox.files().isEmpty()
    inbox.finish_drops()
    assert values(inbox.files(), "file_id") == values(inbox.lines(), "file_id") == [1]


def test_ledger_commands(spark, tmp_path, awkward_dir):
    def run_and_count(command, **options):
        run(command, ledger=tmp_path, **options)
        return open_ledger(spark, tmp_path).read().count()

    initial_count = run_and_count(
        "ledger-start", source=f"{awkward_dir}/billed_ledger.parquet"
    )
    assert (
        0
        < run_and_count("ledger-edit", edits=f"{awkward_dir}/ledger_edits.parquet")
        < initial_count
    )
    assert (
        run_and_count("ledger-delete", ids=99) - run_and_count("ledger-delete", ids=100)
        == 1
    )
    assert run_and_count("ledger-clear") == 0
    assert (
        run_and_count("ledger-load", inbox=awkward_dir)
        > run_and_count("ledger-rebuild", inbox=awkward_dir)
        > 0
    )


def test_ledger_edits_upsert_and_compaction(spark, tmp_path, awkward_dir, capsys):
    paths = {"ledger": tmp_path / "ledger", "output": tmp_path / "output"}
    ledger = open_ledger(spark, paths["ledger"], f"{awkward_dir}/billed_ledger.parquet")
    run("watch-edits", edits=tmp_path / "edits", **paths)
    shutil.copy(f"{awkward_dir}/ledger_edits.parquet", tmp_path / "edits")
    run("watch-edits", edits=tmp_path / "edits", **paths)
    run("compact", table=paths["ledger"])
    assert_matches_sql(
        ledger.read().select("id"),
        awkward_dir,
        f"SELECT id FROM ({ledger_sql.EDITED_ROWS})",
    )

    run("ledger-upsert", inbox=awkward_dir, **paths)
    run("compact", table=paths["ledger"])
    unused_folders = capsys.readouterr().out.split()
    assert unused_folders and not any(
        folder in path
        for folder in unused_folders
        for path in ledger.read().inputFiles()
    )
    assert set(values(ledger.read(), "outcome")) == {"inserted", "updated", "kept"}


@pytest.mark.parametrize(
    ("command", "options", "written", "sql"),
    [
        (
            "watch-orders",
            ["inbox", "ledger", "output"],
            "announced_orders",
            orders_sql.ORDERS_NOT_IN_LEDGER,
        ),
        (
            "watch-verdicts",
            ["inbox", "output"],
            "file_verdicts",
            quality_sql.FILE_VALIDATION_RESULTS,
        ),
        (
            "watch-corrections",
            ["inbox", "ledger", "output"],
            "current_lines",
            MERGED_KEYS_SQL,
        ),
        (
            "watch-reports",
            ["data", "output"],
            "folder_summaries",
            share_sql.CONSOLIDATED_SUMMARIES,
        ),
        ("watch-mart", ["source", "mart", "client"], "mart", ledger_sql.MART_IDS),
    ],
    ids=["orders", "verdicts", "corrections", "reports", "mart"],
)
def test_streaming_commands_process_all_available_input(
    spark, tmp_path, awkward_dir, command, options, written, sql
):
    data_dir = tmp_path / "data"
    for path in Path(awkward_dir).iterdir():
        (data_dir / path.name).mkdir(parents=True)
        shutil.copy(path, data_dir / path.name)
    source = data_dir / "billed_ledger.parquet"
    run("ledger-start", ledger=tmp_path / "ledger", source=source)
    option_values = {
        "inbox": data_dir,
        "data": data_dir,
        "source": source,
        "output": tmp_path,
        "client": "633",
    }
    run(
        command,
        **{option: option_values.get(option, tmp_path / option) for option in options},
    )
    columns = run_sql(awkward_dir, sql).column_names
    assert_matches_sql(
        Table(spark, tmp_path / written).read().select(*columns), awkward_dir, sql
    )


def test_ledger_database_round_trip(spark, tmp_path, awkward_dir, monkeypatch):
    # Fake the database with a Parquet table. The URL and credentials are dummy values.
    captured_credentials = []

    def create_fake_table(session, url, name, schema, login):
        captured_credentials.append(login)
        return KeyedTable(session, tmp_path / name, ["id"], schema)

    monkeypatch.setattr(commands, "DatabaseTable", create_fake_table)
    monkeypatch.setenv("BILLMILL_DB_USER", "analyst")
    monkeypatch.setenv("BILLMILL_DB_PASSWORD", "made-up")
    run(
        "ledger-start",
        ledger=tmp_path / "here",
        source=f"{awkward_dir}/billed_ledger.parquet",
    )
    for command, ledger in [
        ("ledger-push", "here"),
        ("ledger-push", "here"),
        ("ledger-pull", "there"),
    ]:
        run(
            command,
            ledger=tmp_path / ledger,
            url="jdbc:postgresql://db.example/billing",
            table="billed",
        )
    assert captured_credentials[0] == {"user": "analyst", "password": "made-up"}
    assert_matches_sql(
        Table(spark, tmp_path / "there", LEDGER).read(),
        awkward_dir,
        "FROM billed_ledger",
    )


def test_check_prices_uses_saved_model(spark, tmp_path, sample_dir):
    paths = {"ledger": tmp_path / "ledger", "output": tmp_path}
    run(
        "ledger-start",
        ledger=paths["ledger"],
        source=f"{sample_dir}/billed_ledger.parquet",
    )
    run("train-prices", **paths)
    run("check-prices", inbox=sample_dir, **paths)
    line_count, outlier_count, median_error = (
        Table(spark, tmp_path / "price_errors").read().first()
    )
    assert 0 < outlier_count < line_count / 10
    assert median_error < 0.15


def test_consolidates_and_imports_excel_reports_from_file_share(spark, tmp_path):
    share_dir = tmp_path / "share"
    alfa_dir = share_dir / "reports/ALFA/03-2024"
    beta_dir = share_dir / "reports/BETA/03-2024"
    write_report_file(alfa_dir / "7_ALFA.xlsx", ["P", "1", "0", 10.5])
    write_report_file(alfa_dir / "8_ALFA.xlsx", ["P", "1", "0", "1.000,00"])
    write_report_file(beta_dir / "9_BETA.xlsx", ["Q", "1", "0", 3])
    # Simulate a corrupt workbook.
    (beta_dir / "10_BETA.xlsx").write_bytes(b"no workbook")
    run("consolidate", share=share_dir, output=tmp_path)
    assert read_summary_total(alfa_dir / "CONSOLIDADO_ALFA.xlsx") == "1010.50"
    assert values(Table(spark, tmp_path / "skipped_reports").read(), "file_name") == [
        "10_BETA.xlsx"
    ]

    mtimes_before = get_file_mtimes(alfa_dir)
    write_report_file(beta_dir / "10_BETA.xlsx", ["Q", "1", "0", 4])
    run("consolidate", share=share_dir, output=tmp_path)
    assert read_summary_total(beta_dir / "CONSOLIDADO_BETA.xlsx") == "7.00"
    assert get_file_mtimes(alfa_dir) == mtimes_before

    run("share-import", share=share_dir, data=tmp_path / "data")
    totals = values(
        get_builtin_queries()["reconcile_totals"](spark, tmp_path / "data"),
        "folder",
        "detail_gerado",
    )
    assert totals == [("reports/ALFA/03-2024", 1010.5), ("reports/BETA/03-2024", 7)]


def test_folders_with_long_or_hidden_names_are_consolidated_in_place(spark, tmp_path):
    folders = [
        tmp_path / "share/reports" / client / "03-2024"
        for client in ("ç" * 105, "_A~B")
    ]
    for folder in folders:
        write_report_file(folder / "7_ALFA.xlsx", ["P", "1", "0", 3])
    run("consolidate", share=tmp_path / "share", output=tmp_path)
    assert [
        read_summary_total(folder / "CONSOLIDADO_ALFA.xlsx") for folder in folders
    ] == ["3.00"] * 2


def test_uploads_and_csv_drops_are_ingested_once_and_delivered(spark, tmp_path):
    rows = [
        (1, 2, CAPTIONS),
        (1, 3, ["7", "633", "ALFA", "P", "1", "1,00"]),
        (2, 2, CAPTIONS),
        (2, 3, []),
    ]
    rows = [
        {"upload_id": n, "sheet_name": "2-Resultado", "row_no": row_no, "cells": cells}
        for n, row_no, cells in rows
    ]
    table(spark, "upload_rows", rows).write.parquet(f"{tmp_path}/uploads")
    lines = [
        make_extract_line(1, row_no, order, nome_do_cliente="ALFA")
        for row_no, order in enumerate("78")
    ]
    create_csv_writer(table(spark, "extract_lines", lines)).save(f"{tmp_path}/drops")
    paths = {name: tmp_path / name for name in ("inbox", "ledger", "output", "archive")}
    for _ in range(2):
        run(
            "receive",
            inbox=paths["inbox"],
            uploads=tmp_path / "uploads",
            drops=tmp_path / "drops",
            month="07-2024",
        )
    inbox_files = values(Inbox(spark, paths["inbox"]).files(), "file_id", "file_name")
    assert inbox_files == [(1, "upload/1.xlsx"), (2, "drop/1.xlsx")]
    assert values(
        Table(spark, paths["inbox"] / "refused_uploads").read(), "upload_id"
    ) == [2]

    (paths["archive"] / "Alfa").mkdir(parents=True)
    run("deliver", **paths)
    assert [
        read_summary_total(paths["archive"] / f"Alfa/ALFA/{order}_ALFA.xlsx")
        for order in "78"
    ] == ["1.00", "10.00"]


def test_watch_mart_rejects_versioned_ledger(spark, tmp_path, capsys):
    run("ledger-clear", ledger=tmp_path / "ledger")
    with pytest.raises(SystemExit):
        run(
            "watch-mart",
            source=tmp_path / "ledger",
            mart=tmp_path / "mart",
            client="633",
        )
    assert "datamart" in capsys.readouterr().err


def test_queries_run_by_name(spark, tmp_path, sample_dir):
    assert "working_ledger" not in get_builtin_queries()
    run("query", name="distinct_orders", data=sample_dir, to=tmp_path / "orders")
    assert spark.read.parquet(f"{tmp_path}/orders").columns == ["order_number"]
    run(
        "query",
        name="top_clients_by_month",
        data=sample_dir,
        to=tmp_path / "top",
        param="places=2",
    )
    assert set(values(spark.read.parquet(f"{tmp_path}/top"), "place")) == {1, 2}


def test_query_results_match_across_output_formats(spark, tmp_path, sample_dir):
    for file_format in ("parquet", "csv", "xlsx"):
        run(
            "query",
            name="distinct_orders",
            data=sample_dir,
            to=tmp_path / file_format,
            file_format=file_format,
        )
    expected = values(spark.read.parquet(f"{tmp_path}/parquet"))
    assert (
        values(spark.read.csv(f"{tmp_path}/csv", "order_number bigint", header=True))
        == expected
    )
    (path,) = (tmp_path / "xlsx").iterdir()
    header, *order_numbers = (
        cells[1][1] for cells in read_cells(path.read_bytes())["CONSOLIDADO"].values()
    )
    assert (path.name, header) == ("distinct_orders-00000-000.xlsx", "order_number")
    assert sorted(map(int, order_numbers)) == expected


@pytest.mark.parametrize(
    ("options", "hint"),
    [
        ({"name": "nonsense"}, "billing_summary"),
        ({"name": "unbilled_order_aging", "param": "day=1"}, "run_date"),
        ({"name": "unbilled_order_aging", "param": "run_date=tomorrow"}, "tomorrow"),
    ],
)
def test_invalid_query_or_parameter_exits_with_hint(
    spark, sample_dir, capsys, options, hint
):
    with pytest.raises(SystemExit):
        run("query", data=sample_dir, **options)
    assert hint in capsys.readouterr().err


def test_queries_are_listed_and_described(capsys):
    run("queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_builtin_queries()
    )
    run("queries", name="datamart_load")
    assert "--param client_code=" in capsys.readouterr().out


def test_all_queries_and_commands_are_documented():
    root = Path(__file__).parents[1]
    query_docs = (root / "docs/queries.md").read_text()
    readme = (root / "README.md").read_text()
    assert [
        name for name in get_builtin_queries() if f"`{name}`" not in query_docs
    ] == []
    assert [
        name
        for name in get_public_functions(commands)
        if f"`{name.replace('_', '-')}`" not in readme
    ] == []
