"""Tests for ingesting and auditing order workbooks from the file share. The corrupt files are synthetic."""

import re
import zipfile
import zlib
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.parsers.expat import ExpatError

from billmill.plans.share import (
    reconcile_totals,
    share_workbook_landing,
    workbook_summary_audit,
)
from billmill.schema import REPORT_FIELDS, REPORT_LINES
from billmill.sources.tables import Table
from tests.support import (
    reference_parse_amount,
    reference_parse_date,
    reference_field_name,
    read_rows,
    make_share_file,
    values,
    write_tables,
)
from tests.workbooks import read_cells, build_sheet_xml, build_workbook

DETAIL_SHEET_XML = build_sheet_xml(
    {
        1: ["PROJETO", "Obra", "OBRA", "VALOR TOTAL GERADO", "VALOR BRUTO"],
        2: ["P", 1, "ignored", -12.345, 1234.5],
        3: [],
        4: [None, "1", None, "1.000,00"],
        6: [""],
    }
)


def reference_read_sheet(content, sheet_name):
    try:
        return read_cells(content or b"", only=sheet_name).get(sheet_name, {})
    except (zipfile.BadZipFile, zlib.error, ExpatError):
        return {}


def reference_parse_value(field, is_number, value):
    type_name = REPORT_LINES[field].dataType.typeName()
    if value is None:
        return None
    if type_name == "decimal":
        return (
            Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if is_number
            else reference_parse_amount(value)
        )
    if type_name == "date":
        return (
            date(1899, 12, 30) + timedelta(int(float(value)))
            if is_number
            else reference_parse_date(value)
        )
    if type_name == "integer":
        return int(float(value)) if re.fullmatch(r"-?[0-9]{1,9}(\.0)?", value) else None
    return value.zfill(14) if is_number and field.startswith("cnpj") else value


def reference_report_lines(content):
    rows = reference_read_sheet(content, "CONSOLIDADO")
    col_no_by_field = {
        reference_field_name(header): col_no
        for col_no, (_, header) in reversed(rows.pop(1, {}).items())
    }
    return {
        row_no: {
            field: reference_parse_value(
                field, *cells.get(col_no_by_field.get(field), (False, None))
            )
            for field in REPORT_FIELDS
        }
        for row_no, cells in rows.items()
    }


def read_order_workbooks(data_dir):
    file_names = {
        row["share_id"]: row["file_name"] for row in read_rows(data_dir, "share_files")
    }
    workbooks = sorted(
        (row["share_id"], row["content"])
        for row in read_rows(data_dir, "share_workbooks")
    )
    return [
        workbook
        for workbook in workbooks
        if re.fullmatch(
            r"(?s)(?!~\$|CONSOLIDADO).*\.xlsx", file_names.get(workbook[0], "")
        )
    ]


def test_ingested_lines_match_reference_implementation(spark, sample_dir):
    expected = [
        (share_id, row_no, *line.values())
        for share_id, content in read_order_workbooks(sample_dir)
        for row_no, line in reference_report_lines(content).items()
    ]
    assert values(share_workbook_landing(spark, sample_dir)) == expected != []


def test_audit_matches_reference_implementation(spark, sample_dir):
    expected = []
    amount_fields = ("valor_total_gerado", "vlr_total_faturamento")
    for share_id, content in read_order_workbooks(sample_dir):
        if lines := reference_report_lines(content).values():
            valid_lines = [
                line for line in lines if None not in (line["projeto"], line["obra"])
            ]
            computed_totals = [
                sum(line[name] or 0 for line in valid_lines) for name in amount_fields
            ]
            *_, last_row = {}, *reference_read_sheet(content, "SÍNTESE").values()
            cells = (last_row.get(col_no, (False, "")) for col_no in (4, 5))
            reported_totals = [
                reference_parse_value(
                    amount_fields[0], is_number, text.replace("R$ ", "")
                )
                for is_number, text in cells
            ]
            status = (
                "no_total"
                if None in reported_totals
                else "ok" if reported_totals == computed_totals else "differs"
            )
            expected.append(
                (share_id, len(lines), *computed_totals, *reported_totals, status)
            )
    assert (
        values(workbook_summary_audit(spark, sample_dir).drop("folder", "file_name"))
        == expected
    )
    assert {row[-1] for row in expected} == {"ok", "differs", "no_total"}


def test_corruption_is_isolated_per_sheet_and_all_unread_files_are_reported(
    spark, tmp_path
):
    summary_xml = build_sheet_xml(
        {1: ["PROJETO"], 4: [None, None, None, "-R$ 12,35", 0], 5: []}
    )
    contents = [
        build_workbook({"SÍNTESE": summary_xml, "CONSOLIDADO": DETAIL_SHEET_XML}),
        build_workbook(
            {"SÍNTESE": summary_xml + "<row", "CONSOLIDADO": DETAIL_SHEET_XML}
        ),
        build_workbook(
            {
                "CONSOLIDADO": build_sheet_xml({2: ["no captions"]}),
                "SÍNTESE": summary_xml,
            }
        ),
        build_workbook(
            {"CONSOLIDADO": DETAIL_SHEET_XML + "<row", "SÍNTESE": summary_xml}
        ),
        build_workbook({"Consolidado": DETAIL_SHEET_XML}),
        b"no workbook",
        None,
    ]
    data_dir = write_tables(
        tmp_path / "data",
        share_files=[
            make_share_file(n, "reports/A/01-2024", f"{n}_A.xlsx") for n in range(8)
        ],
        share_workbooks=[
            {"share_id": n, "content": content} for n, content in enumerate(contents)
        ],
    )
    ingested_df = share_workbook_landing(spark, data_dir, tmp_path)
    assert values(
        ingested_df.filter("share_id = 1"),
        "row_no",
        "projeto",
        "obra",
        "valor_total_gerado",
        "valor_bruto",
    ) == [
        (2, "P", "1", Decimal("-12.35"), "1234.5"),
        (4, None, "1", 1000, None),
        (6, "", None, None, None),
    ]
    unread_reports = values(
        Table(spark, tmp_path / "unread_reports").read(), "share_id", "reason"
    )
    assert unread_reports == list(
        enumerate(
            ["unreadable", "no_sheet", "unreadable", "no_content", "no_content"], 3
        )
    )
    audit = values(
        workbook_summary_audit(spark, data_dir), "share_id", "line_count", "status"
    )
    assert audit == [(0, 3, "ok"), (1, 3, "no_total"), (2, 1, "differs")]

    (tmp_path / "share_files.parquet").write_bytes(
        (tmp_path / "data/share_files.parquet").read_bytes()
    )
    assert values(reconcile_totals(spark, str(tmp_path)), "line_count") == [7]
