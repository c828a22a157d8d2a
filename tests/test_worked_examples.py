"""Query tests on small synthetic inputs, with hand-computed results covering nulls, ties and boundaries."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from billmill.plans import clients, history, orders, quality, share, sheets
from tests.support import (
    make_extract_file,
    make_extract_line,
    make_share_file,
    values,
    write_tables,
)

ALFA = "reports/ALFA/01-2024"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: values(
        query(spark, write_tables(tmp_path, **tables))
    )


def make_numbered_rows(key, fields, *rows):
    """Build row dicts from tuples of ``fields`` values, numbering the ``key`` column from 1."""
    return [
        {key: number, **dict(zip(fields.split(), row))}
        for number, row in enumerate(rows, 1)
    ]


def lines(fields, *rows):
    return make_numbered_rows("row_no", f"file_id pedido_faturamento {fields}", *rows)


def test_statement_skips_empty_months_and_carries_balance_forward(run):
    ledger = make_numbered_rows(
        "id",
        "codigo_cliente emissao_pedido vlr_total_pedido vlr_total_faturamento",
        ("1", date(2024, 1, 1), "1.000,005", "400"),
        ("1", date(2024, 1, 31), "R$ 5", None),
        ("1", date(2024, 3, 1), None, "700"),
        (" 1", date(2024, 3, 1), None, None),
        (None, date(2024, 1, 1), "9", "9"),
        ("1", None, "9", "9"),
    )
    assert run(history.client_monthly_statement, billed_ledger=ledger) == [
        (" 1", date(2024, 3, 1), 1, 0, 0, 0, 0),
        (
            "1",
            date(2024, 1, 1),
            2,
            Decimal("1000.01"),
            400,
            Decimal("600.01"),
            Decimal("600.01"),
        ),
        ("1", date(2024, 3, 1), 1, 0, 700, -700, Decimal("-99.99")),
    ]


def test_late_billing_counts_calendar_months_and_skips_invalid_dates(run):
    extract_lines = lines(
        "periodo_de_faturamento emissao_pedido vlr_total_pedido",
        (1, "1", "31/12/2023 a 31/12/2023", "01/01/2024", "2"),
        (1, "01", "01/12/2023 a 15/02/2024", "31/01/2024", "3"),
        (1, "2", "01/03/2024 a 31/03/2024", "29/02/2024", None),
        (1, "3", "02/03/2024 a 01/03/2024", "01/04/2024", "9"),
        (1, "3", "01/03/2024 a 31/03/2024", "30/02/2024", "9"),
        (1, "4", "01/03/2024 a 31/03/2024", "01/04/2024", "9"),
    )
    other_tables = {
        "extract_files": [make_extract_file(1)],
        "billed_ledger": [{"id": 1, "pedido_faturamento": "4.0"}],
    }
    assert run(
        history.late_billing_by_month, extract_lines=extract_lines, **other_tables
    ) == [
        (date(2023, 12, 1), date(2024, 1, 1), 1, 1, 2, 5),
        (date(2024, 3, 1), date(2024, 2, 1), -1, 1, 1, 0),
    ]


def test_billing_gaps_ignore_nested_and_adjacent_periods_but_detect_leap_day(run):
    extract_lines = lines(
        "id_equipamento periodo_de_faturamento",
        (1, None, "a", "01/01/2024 a 31/01/2024"),
        (1, None, "A", "05/01/2024 a 06/01/2024"),
        (1, None, "\tA ", "01/02/2024 a 28/02/2024"),
        (1, None, "A", "01/03/2024 a 29/02/2024"),
        (1, None, "nan", "01/01/2024 a 02/01/2024"),
        (1, None, "nan", "01/05/2024 a 02/05/2024"),
    )
    ledger = [
        {
            "id": 1,
            "id_equipamento": "A",
            "periodo_de_faturamento": "01/03/2024 a 31/03/2024",
        }
    ]
    gaps = run(
        history.equipment_billing_gaps,
        extract_lines=extract_lines,
        billed_ledger=ledger,
    )
    assert gaps == [("A", date(2024, 2, 29), date(2024, 2, 29), 1)]


def test_drift_compares_only_latest_file_per_order(run):
    extract_lines = lines(
        "vlr_total_pedido",
        (1, "1", "9"),
        (2, "1", "5"),
        (1, "2", "x"),
        (1, "3", "1,01"),
        (1, "4", "7"),
    )
    ledger = make_numbered_rows(
        "id",
        "pedido_faturamento vlr_total_pedido",
        ("01", "5,00"),
        ("2", None),
        ("2", "0"),
        ("3", "2"),
    )
    assert run(
        quality.extract_ledger_drift, extract_lines=extract_lines, billed_ledger=ledger
    ) == [
        (2, 1, 1, 2, 0, 0, 0),
        (3, 1, 1, 1, Decimal("1.01"), 2, Decimal("-0.99")),
    ]


def test_resent_extract_is_compared_with_previous_version(run):
    files = [
        make_extract_file(file_id, name)
        for file_id, name in enumerate(["a.xlsx", "A.xlsx", "a.xlsx", "a.xlsx"], 1)
    ]
    original_rows = [
        (1, "7", "P", "1"),
        (1, "7", "P", "2"),
        (1, "7", "Q", "5"),
        (1, "7", None, "9"),
        (1, "x", "P", "9"),
    ]
    resent_rows = [
        (2, "7", "P", "8"),
        (3, "07", "P", "3"),
        (3, "7", "Q", None),
        (3, "7", "p", None),
    ]
    extract_lines = lines(
        "id_equipamento vlr_total_pedido", *original_rows, *resent_rows
    )
    assert run(
        quality.extract_resend_diff, extract_files=files, extract_lines=extract_lines
    ) == [
        (3, 7, "Q", 1, "changed", 5, 0),
        (3, 7, "p", 1, "added", None, 0),
        (4, 7, "P", 3, "removed", 3, None),
        (4, 7, "Q", 3, "removed", 0, None),
        (4, 7, "p", 3, "removed", 0, None),
    ]


def test_row_accounting_uses_first_matching_outcome(run):
    result = run(
        orders.extract_row_accounting,
        extract_files=[
            make_extract_file(1, "~$a.xlsx"),
            make_extract_file(2),
            make_extract_file(3),
        ],
        extract_lines=lines(
            "",
            (1, "7"),
            (1, None),
            (2, "7"),
            (2, "8"),
            (2, "-1"),
            (3, "7.5"),
            (3, "8"),
            (4, "9"),
        ),
        billed_ledger=[{"id": 1, "pedido_faturamento": " 8 "}],
    )
    assert result == [
        (1, 2, 2, 0, 0, 0, 0),
        (2, 3, 0, 1, 1, 0, 1),
        (3, 2, 0, 0, 1, 1, 0),
        (4, 1, 1, 0, 0, 0, 0),
    ]


def test_column_profile_distinguishes_nulls_placeholders_and_empty_strings(run):
    sites = [None, "", "-", "-", "NaT", "NAN", "\U0001f600ação"]
    result = run(
        quality.extract_column_profile,
        extract_lines=lines("obra", *((1, "1", site) for site in sites)),
    )
    profiles = {name: tuple(counts) for name, *counts in result}
    assert (len(profiles), profiles["obra"], profiles["email"]) == (
        77,
        (1, 3, 1, 5, 5),
        (7, 0, 0, 0, None),
    )


def test_coverage_counts_only_lines_from_filed_order_reports(run):
    files = [
        make_share_file(1, ALFA, "9_A.xlsx"),
        make_share_file(2, ALFA, "x.xlsx"),
        make_share_file(3, ALFA, "CONSOLIDADO.xlsx"),
    ]
    files.append(make_share_file(4, "reports/01-OLD/01-2024", "1_A.xlsx"))
    report_rows = [
        (3, "1"),
        (4, "1"),
        (1, "2"),
        (2, "2"),
        (1, "3"),
        (2, "3"),
        (1, "4"),
        (1, "4"),
        (1, "05"),
        (1, None),
    ]
    result = run(
        quality.ledger_report_coverage,
        share_files=files,
        report_lines=make_numbered_rows(
            "row_no", "share_id pedido_faturamento", *report_rows
        ),
        billed_ledger=make_numbered_rows("id", "pedido_faturamento", *"1345"),
    )
    assert result == [
        (1, 1, 0, 0, "no_report"),
        (2, 0, 2, 2, "no_ledger"),
        (3, 1, 2, 2, "filed_twice"),
        (4, 1, 2, 1, "lines_differ"),
        (5, 1, 1, 1, "ok"),
    ]


def test_report_is_misfiled_unless_client_name_matches_folder_exactly(run):
    names = [
        "1_ALFA.old.xlsx",
        "ALFA.xlsx",
        "2_Alfa.xlsx",
        "3_ALFA_B.xlsx",
        "~$4_B.xlsx",
    ]
    result = run(
        share.misfiled_reports,
        share_files=[
            make_share_file(share_id, ALFA, name) for share_id, name in enumerate(names)
        ],
        report_lines=make_numbered_rows(
            "row_no", "share_id valor_total_gerado", (2, Decimal(4)), (2, None)
        ),
    )
    assert result == [
        (2, ALFA, names[2], "ALFA", "Alfa", 2, 4),
        (3, ALFA, names[3], "ALFA", "ALFA_B", 0, 0),
    ]


def test_folder_collisions_ignore_non_numeric_codes_and_placeholder_names(run):
    client_rows = [
        ("1", "A.B"),
        ("1", "A B"),
        ("01", "A /B"),
        ("2 ", "A B"),
        ("3", "a b"),
        ("4", "-"),
        ("5", "-"),
    ]
    extract_lines = lines(
        "codigo_cliente nome_do_cliente",
        *((1, None, *client) for client in client_rows),
    )
    assert run(clients.client_folder_collisions, extract_lines=extract_lines) == [
        ("A B", "01", 1, 2),
        ("A B", "1", 2, 2),
    ]


def test_client_exists_only_if_its_folder_has_subfolders(run):
    client_rows = [
        (1, "ALFA"),
        (2, "AL/FA"),
        (1, "ALF"),
        (1, "?"),
        (1, None),
        (3, "BETA"),
    ]
    result = run(
        share.client_folder_provisioning,
        extract_files=[
            make_extract_file(1),
            make_extract_file(2, month=2),
            make_extract_file(3, "a.XLSX"),
        ],
        extract_lines=lines(
            "nome_do_cliente", *((file_id, None, name) for file_id, name in client_rows)
        ),
        share_files=[
            make_share_file(1, ALFA, "a"),
            make_share_file(2, "reports/ALF", "a"),
        ],
    )
    assert result == [
        ("ALF", "01-2024", "reports/ALF/01-2024", False, False),
        ("ALFA", "01-2024", ALFA, True, True),
        ("ALFA", "02-2024", "reports/ALFA/02-2024", True, False),
    ]


def test_enrichment_fills_missing_values_from_latest_register_record_only(run):
    branch_key = {"codigo_cliente": "1", "loja_cliente": "01"}
    noon = datetime(2024, 1, 1, 12)
    versions = (noon, "OLD", "1"), (noon, "NEW", None), (None, "UNDATED", "3")
    register = [
        row | branch_key
        for row in make_numbered_rows(
            "record_id", "updated_at nome_do_cliente cnpj_do_cliente", *versions
        )
    ]
    blank_fields = {"nome_do_cliente": "nan", "cnpj_do_cliente": "", "email": " "}
    extract_lines = [
        make_extract_line(1, 1, "7", **blank_fields, **branch_key),
        make_extract_line(1, 2, "7", **blank_fields),
        make_extract_line(1, 3, "x"),
    ]
    result = run(
        clients.client_enrichment, extract_lines=extract_lines, client_register=register
    )
    assert result == [(1, 1, 7, 2, "NEW", None, " "), (1, 2, 7, None, None, None, " ")]


def test_accrued_billing_counts_unparsed_amounts_and_empty_files(run):
    files = [
        make_share_file(1, "staging", "1_A.xlsx"),
        make_share_file(2, "staging/x", "2_A.xlsx"),
    ]
    amounts = (1, "1,234,56"), (1, "-,005"), (1, "R$ 1"), (1, None), (3, "9")
    result = run(
        share.accrued_billing,
        share_files=[*files, make_share_file(3, "staging", "CONSOLIDADO_A.xlsx")],
        report_lines=make_numbered_rows("row_no", "share_id valor_bruto", *amounts),
    )
    assert result == [
        ("staging", 1, 4, 2, Decimal("1234.55")),
        ("staging/x", 1, 0, 0, 0),
    ]


def test_upload_validation_returns_first_matching_status(run):
    order_caption = "Pedido Faturamento"
    uploads = {
        2: {3: [], 4: [order_caption]},
        3: {
            2: ["x", order_caption, order_caption],
            3: ["a"],
            4: ["a", "", "7"],
            5: ["a", "7"],
        },
        4: {1: [], 2: [order_caption], 3: ["-"]},
        5: {2: [order_caption]},
    }
    rows = [
        {
            "upload_id": 1,
            "sheet_name": "2-resultado",
            "row_no": 2,
            "cells": [order_caption],
        }
    ] + [
        {
            "upload_id": upload_id,
            "sheet_name": "2-Resultado",
            "row_no": row_no,
            "cells": cells,
        }
        for upload_id, sheet in uploads.items()
        for row_no, cells in sheet.items()
    ]
    assert run(sheets.upload_validation, upload_rows=rows) == [
        (1, "no_sheet", None, None, False),
        (2, "no_column", 2, None, False),
        (3, "empty_orders", 3, 2, False),
        (4, "ok", 1, 0, True),
        (5, "ok", 0, 0, True),
    ]
