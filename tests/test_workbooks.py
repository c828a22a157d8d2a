"""Tests for reading, ingesting and writing Excel files. The corrupt files are synthetic test data."""

import re
import zipfile
from contextlib import suppress
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from billmill.jobs.export import WorkbookExport
from billmill.jobs.landing import LandingZone, ingest_workbooks
from billmill.plans import sheets
from billmill.plans.ledger import distinct_orders
from billmill.plans.share import client_workbook_export
from billmill.schema import REPORT_CAPTIONS, REPORT_FIELDS, SUMMARY_CAPTIONS
from billmill.sources.inbox import Inbox
from billmill.sources.inputs import read_input
from billmill.sources.listings import list_share, read_report_lines
from billmill.sources.tables import Table
from billmill.sources.workbook_reader import read_workbooks
from tests.support import (
    assert_matches_sql,
    reference_parse_amount,
    reference_parse_date,
    reference_field_name,
    read_rows,
    make_share_file,
    table,
    values,
)
from tests.workbooks import read_cells, build_sheet_xml, build_workbook

CAPTIONS = [
    "Pedido Faturamento",
    "CNPJ do Cliente",
    "Vlr. Total Pedido",
    "Data de Faturamento",
    "Obra",
    "OBRA",
]


def create_mailed_workbooks_df(spark, *contents):
    metadata = {"file_name": "a.xlsx", "received_at": datetime(2024, 1, 1)}
    rows = [
        {"workbook_id": n, "content": content, **metadata}
        for n, content in enumerate(contents)
    ]
    return table(spark, "mailed_workbooks", rows)


def get_row_values(sheet):
    return [[value for _, value in cells.values()] for cells in sheet.values()]


def get_readable_workbooks(files):
    readable = {}
    for file in files:
        with suppress(zipfile.BadZipFile):
            readable[file["workbook_id"]] = read_cells(file["content"] or b"")
    return readable


def reference_order_lines(rows):
    """Yield the expected order lines for one sheet returned by ``read_cells``."""

    def parse_cell(field, is_number, value):
        if value is not None and field.startswith("vlr"):
            return (
                Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if is_number
                else reference_parse_amount(value)
            )
        if value is not None and field.startswith("data"):
            return (
                date(1899, 12, 30) + timedelta(int(float(value)))
                if is_number
                else reference_parse_date(value)
            )
        return value.zfill(14) if is_number and field.startswith("cnpj") else value

    header_row = 4 if (False, "Pedido Faturamento") in rows.get(4, {}).values() else 2
    columns = {
        reference_field_name(caption): col_no
        for col_no, (_, caption) in reversed(rows.get(header_row, {}).items())
    }
    for row_no, cells in rows.items():
        fields = ("pedido_faturamento", *sheets.WORKBOOK_FIELDS)
        order, *other_values = (
            parse_cell(field, *cells.get(columns.get(field), (False, None)))
            for field in fields
        )
        if row_no > header_row and (
            order_match := re.fullmatch(r" *([0-9]{1,18})(\.[0-9]*)? *", order or "")
        ):
            yield row_no, int(order_match[1]), *other_values


def test_ingested_lines_match_reference_reader(spark, large_dir):
    files = read_rows(large_dir, "mailed_workbooks")
    extracts = get_readable_workbooks(
        file for file in files if re.fullmatch(r"(?!~\$).*\.xlsx", file["file_name"])
    )
    expected = [
        (workbook_id, *line)
        for workbook_id, workbook in sorted(extracts.items())
        for line in reference_order_lines(workbook.get("2-Resultado", {}))
    ]
    assert values(sheets.workbook_landing(spark, large_dir)) == expected != []


def test_cell_scan_matches_reference_reader(spark, tmp_path, sample_dir):
    files = read_rows(sample_dir, "mailed_workbooks")
    readable = get_readable_workbooks(files)
    assert values(sheets.workbook_cell_scan(spark, sample_dir, tmp_path)) == sorted(
        (workbook_id, name, row_no, col_no, *cell)
        for workbook_id, workbook in readable.items()
        for name, rows in workbook.items()
        for row_no, cells in rows.items()
        for col_no, cell in cells.items()
    )
    unreadable_ids = sorted({file["workbook_id"] for file in files} - readable.keys())
    assert (
        values(Table(spark, tmp_path / "unreadable_files").read(), "workbook_id")
        == unreadable_ids
    )


def test_reads_all_cell_types(spark):
    shared_strings = "<si><t/></si><si><r><t> a</t></r><r><rPr/><t>&amp;b_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    sheet_xml = (
        '<row r="3"><c r="B3" t="s"><v>0</v></c><c r="C3" s="1"/><c r="AA3" t="s"><v>1</v></c></row>'
        '<row><c><v>1.50E3</v></c><c t="str"><f>A1</f><v>x</v></c><c t="b"><v>1</v></c><c><f>A1</f></c></row>'
    )
    cells_df = read_workbooks(
        create_mailed_workbooks_df(
            spark, build_workbook({"P&L": sheet_xml, "empty": ""}, shared_strings)
        )
    ).cells()
    assert values(cells_df.drop("workbook_id")) == [
        ("P&L", 3, 2, False, ""),
        ("P&L", 3, 27, False, " a&b\r"),
        ("P&L", 4, 1, True, "1.50E3"),
        ("P&L", 4, 2, False, "x"),
        ("P&L", 4, 3, False, "1"),
    ]


def test_corrupt_file_yields_no_rows(spark):
    valid_xml = build_sheet_xml({1: ["a"]})
    corrupt_files = [
        None,
        b"no workbook",
        build_workbook({"a": valid_xml})[:-30],
        build_workbook({"a": valid_xml, "b": valid_xml + "<row>"}),
        build_workbook({"a": valid_xml + '<row><c t="s"><v>5</v></c></row>'}),
        build_workbook({"a": '<row><c r="ZZZ1"><v>1</v></c></row>'}),
    ]
    workbooks = read_workbooks(
        create_mailed_workbooks_df(
            spark, build_workbook({"a": valid_xml}), *corrupt_files
        )
    )
    assert (
        values(workbooks.cells(), "workbook_id")
        == values(workbooks.sheets, "workbook_id")
        == [0]
    )
    assert values(workbooks.unreadable, "workbook_id") == [1, 2, 3, 4, 5, 6]


def test_landing_casts_cells_and_records_rejected_files(spark, tmp_path):
    data_rows = {
        5: [7, 345678000190, 1234.505, 45352.5, 1, "right"],
        6: ["8.0", "190", "1.234,5", "31/02/2024"],
    }
    data_rows[7] = CAPTIONS
    files_df = create_mailed_workbooks_df(
        spark,
        build_workbook(
            {
                "2-Resultado": build_sheet_xml(
                    {2: ["Filtros"], 3: [1], 4: CAPTIONS, **data_rows}
                )
            }
        ),
        build_workbook({"2-Resultado": build_sheet_xml({2: CAPTIONS[1:], 3: [1]})}),
        build_workbook({"2-Resultado": ""}),
        build_workbook({"Resultado": build_sheet_xml({2: CAPTIONS, **data_rows})}),
        b"no workbook",
    )
    landing = LandingZone(spark, tmp_path)
    fields = [
        "cnpj_do_cliente",
        "vlr_total_pedido",
        "data_de_faturamento",
        "obra",
        "projeto",
    ]
    assert values(landing.land_workbooks(files_df, fields)) == [
        (0, 5, 7, "00345678000190", Decimal("1234.51"), date(2024, 3, 1), "1", None),
        (0, 6, 8, "190", Decimal("1234.50"), None, None, None),
    ]
    expected_reasons = [
        (1, "no_order_column"),
        (2, "no_header"),
        (3, "no_sheet"),
        (4, "unreadable"),
    ]
    assert values(landing.rejected.read(), "workbook_id", "reason") == expected_reasons


def test_misspelled_erp_headers_map_to_correct_fields(spark, tmp_path):
    captions = [
        "Pedido Faturamento",
        "Class. Faturaento",
        "Cobra ?",
        None,
        "Centro de Custos",
        "Loja Faturameto",
    ]
    inbox = Inbox(spark, tmp_path)
    ingest_workbooks(
        create_mailed_workbooks_df(
            spark,
            build_workbook(
                {"2-Resultado": build_sheet_xml({2: captions, 3: [7, *"abxcd"]})}
            ),
        ),
        inbox,
    )
    assert values(
        inbox.lines(),
        "class_faturamento",
        "cobra",
        "centro_de_custo",
        "loja_faturamento",
    ) == [tuple("abcd")]


def test_uploads_without_order_column_are_rejected(spark, tmp_path, awkward_dir):
    sheets.upload_landing(spark, awkward_dir, tmp_path)
    rejected_df = (
        LandingZone(spark, tmp_path).rejected.read().filter("reason != 'no_sheet'")
    )
    blocked_df = sheets.missing_columns(spark, awkward_dir).filter("blocks_intake")
    assert values(rejected_df, "upload_id") == values(blocked_df, "upload_id") != []


def test_workbook_billing_cycle_totals_match_ingested_lines(spark, sample_dir):
    existing_orders = set(values(distinct_orders(spark, sample_dir)))
    new_lines = [
        line
        for line in sheets.workbook_landing(spark, sample_dir).collect()
        if line.order_number not in existing_orders
    ]
    first_workbook_by_order = {
        line.order_number: line.workbook_id
        for line in sorted(new_lines, key=lambda line: -line.workbook_id)
    }
    expected = {}
    for line in new_lines:
        if line.workbook_id == first_workbook_by_order[
            line.order_number
        ] and None not in (line.projeto, line.obra):
            count, total_amount = expected.get(line.projeto, (0, 0))
            expected[line.projeto] = (
                count + 1,
                total_amount + (line.vlr_total_pedido or 0),
            )
    billed_df = (
        sheets.workbook_billing_cycle(spark, sample_dir)
        .groupBy("projeto")
        .sum("line_count", "valor_total_gerado")
    )
    assert (
        {project: tuple(sums) for project, *sums in billed_df.collect()}
        == expected
        != {}
    )


def test_exported_workbook_round_trips(spark, tmp_path):
    keys = {"obra": "1", "contrato_legado": "0"}
    text = ' <a href="x">&amp;\r\n\tção😀 '
    first_line = {
        "projeto": "B",
        "valor_total_gerado": Decimal("-1.50"),
        "quantidade": 2,
        "equipamento": text,
        **keys,
    }
    first_line |= {"nome_do_cliente": "\tAlfa S/A", "cnpj_do_cliente": "12345678000190"}
    lines = [
        {
            "share_id": 2,
            "row_no": 2,
            "projeto": "A",
            "valor_total_gerado": Decimal(5),
            **keys,
        },
        {"share_id": 1, "row_no": 3, "valor_total_gerado": Decimal(100)},
        {
            "share_id": 1,
            "row_no": 2,
            "data_de_ativacao": date(2024, 3, 1),
            "data_base_reajuste": date.min,
            **first_line,
        },
    ]
    share_files_df = table(
        spark,
        "share_files",
        [make_share_file(n, "reports/A B/01-2024", f"{n}_A.xlsx") for n in (1, 2)],
    )
    export = WorkbookExport(f"{tmp_path}/out put")
    export.share_consolidations(share_files_df, table(spark, "report_lines", lines[:1]))
    export.share_consolidations(share_files_df, table(spark, "report_lines", lines))

    (path,) = tmp_path.rglob("*.xlsx")
    assert path == tmp_path / "out put/A B/01-2024/CONSOLIDADO_Alfa_S_A.xlsx"
    assert len(list(path.parent.glob("superseded/CONSOLIDADO.xlsx.*"))) == 1
    workbook = read_cells(path.read_bytes())
    assert list(workbook) == ["RELATÓRIO", "SÍNTESE"]
    assert get_row_values(workbook["RELATÓRIO"])[0] == list(REPORT_CAPTIONS.values())
    assert {
        REPORT_FIELDS[col_no - 1]: value
        for col_no, (_, value) in workbook["RELATÓRIO"][2].items()
    } == {
        **{field: str(value) for field, value in first_line.items()},
        "cnpj_do_cliente": "12.345.678/0001-90",
        "data_de_ativacao": "45352",
        "data_base_reajuste": "01/01/0001",
    }
    assert get_row_values(workbook["RELATÓRIO"])[2:] == [
        ["100.00"],
        ["A", "1", "5.00", "0"],
    ]
    assert get_row_values(workbook["SÍNTESE"]) == [
        list(SUMMARY_CAPTIONS.values()),
        ["A", "1", "0", "5.00", "0.00"],
        ["B", "1", "0", "-1.50", "0.00"],
        ["TOTAL", "3.50", "0.00"],
    ]


def test_invalid_xml_characters_round_trip(spark, tmp_path):
    texts = [
        "\x00",
        "a\x01b",
        "\x0b_x000B_",
        "_x0041_x0042_",
        "_x0041\x02",
        "\uffff",
        "",
    ]
    lines = [
        {"share_id": 1, "row_no": n, "codigo_cliente": text}
        for n, text in enumerate(texts)
    ]
    share_files_df = table(
        spark, "share_files", [make_share_file(1, "reports/A/01-2024", "1_A.xlsx")]
    )
    WorkbookExport(str(tmp_path)).share_consolidations(
        share_files_df, table(spark, "report_lines", lines)
    )
    cells_df = read_workbooks(
        create_mailed_workbooks_df(spark, next(tmp_path.rglob("*.xlsx")).read_bytes())
    ).cells()
    detail_df = cells_df.filter("sheet_name = 'RELATÓRIO' AND row_no > 1")
    assert values(detail_df, "row_no", "value") == list(enumerate(texts, 2))


def test_large_report_is_split_into_volumes(spark, tmp_path):
    share_files = [
        make_share_file(n, f"reports/{'AAB'[n]}/01-2024", f"{n}_A.xlsx")
        for n in range(3)
    ]
    defaults = {"obra": "1", "contrato_legado": "0", "valor_total_gerado": Decimal(1)}
    lines = [
        {
            "share_id": n // 12,
            "row_no": n,
            "codigo_cliente": str(n),
            "projeto": f"P{n // 8}",
            **defaults,
        }
        for n in range(26)
    ]
    export = WorkbookExport(str(tmp_path), lines_per_workbook=10)
    result_df = export.share_consolidations(
        table(spark, "share_files", share_files), table(spark, "report_lines", lines)
    )
    assert values(result_df) == [
        ("reports/A/01-2024", 3, 24, 3, 24, 0),
        ("reports/B/01-2024", 1, 2, 1, 2, 0),
    ]
    workbooks = [
        read_cells(path.read_bytes()) for path in sorted(tmp_path.glob("A/*/*.xlsx"))
    ]
    assert [
        row[0]
        for workbook in workbooks
        for row in get_row_values(workbook["RELATÓRIO"])[1:]
    ] == list(map(str, range(24)))
    assert [
        [(row[0], row[-2]) for row in get_row_values(workbook["SÍNTESE"])[1:]]
        for workbook in workbooks
    ] == [
        [("P0", "8.00"), ("P1", "2.00"), ("TOTAL", "10.00"), ("TOTAL GERAL", "24.00")],
        [("P1", "6.00"), ("P2", "4.00"), ("TOTAL", "10.00"), ("TOTAL GERAL", "24.00")],
        [("P2", "4.00"), ("TOTAL", "4.00"), ("TOTAL GERAL", "24.00")],
    ]

    export.share_consolidations(
        table(spark, "share_files", share_files),
        table(spark, "report_lines", lines[:10]),
    )
    remaining_paths = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.rglob("*.xlsx")
    )
    assert remaining_paths == [
        "A/01-2024/CONSOLIDADO.xlsx",
        "B/01-2024/CONSOLIDADO.xlsx",
    ]


def test_reexporting_smaller_order_removes_only_its_stale_volumes(spark, tmp_path):
    def export_orders(**line_counts):
        lines = [
            {"share_id": share_id, "row_no": row_no, "obra": f"T/C/{name}.xlsx"}
            for share_id, (name, count) in enumerate(line_counts.items())
            for row_no in range(count)
        ]
        delivery_exprs = (
            "share_id AS file_id",
            "share_id AS order_number",
            "obra AS target_path",
        )
        WorkbookExport(str(tmp_path), 2).deliveries(
            table(spark, "report_lines", lines).selectExpr("*", *delivery_exprs)
        )

    max_length_name = "x" * 250
    export_orders(other=3, **{max_length_name: 5})
    assert len(list(tmp_path.rglob("*.xlsx"))) == 5
    export_orders(**{max_length_name: 2})
    assert {path.stem for path in tmp_path.rglob("*.xlsx")} == {
        "other",
        "other~volume2",
        max_length_name,
    }


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_order_workbooks_round_trip_through_file_share(spark, tmp_path, request, data):
    data_dir = request.getfixturevalue(data)
    path_columns = {
        "client_folder": lit("A"),
        "month_year": lit("01-2024"),
        "order_number": col("share_id") % 50,
    }
    detail_df = (
        read_input(spark, data_dir, "report_lines")
        .withColumns(path_columns)
        .withColumnRenamed("share_id", "file_id")
    )
    WorkbookExport(str(tmp_path)).orders(detail_df)
    lines_df = read_report_lines(str(tmp_path), list_share(spark, str(tmp_path)))
    assert_matches_sql(
        lines_df.select(*REPORT_FIELDS),
        data_dir,
        f"SELECT {', '.join(REPORT_FIELDS)} FROM report_lines",
    )


def test_large_table_is_split_into_workbooks(spark, tmp_path):
    WorkbookExport(str(tmp_path), lines_per_workbook=10).any_table(
        spark.range(25), "ids"
    )
    workbooks = [
        get_row_values(read_cells(path.read_bytes())["CONSOLIDADO"])[1:]
        for path in tmp_path.iterdir()
    ]
    assert sorted(map(len, workbooks)) == [5, 10, 10]
    assert sorted(int(value) for rows in workbooks for (value,) in rows) == list(
        range(25)
    )


def test_folder_names_cannot_cause_path_traversal_or_collisions(
    spark, tmp_path, awkward_dir
):
    row_counts = values(
        client_workbook_export(spark, awkward_dir, tmp_path / "a/b"), "detail_rows"
    )
    paths = list(tmp_path.rglob("*.xlsx"))
    assert all(path.parents[2] == tmp_path / "a/b/workbooks" for path in paths)
    assert (
        sorted(len(read_cells(path.read_bytes())["RELATÓRIO"]) - 1 for path in paths)
        == row_counts
    )
