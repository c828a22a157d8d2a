"""Check that package parts and cell addresses shared across workbooks are computed once per task."""

from unittest.mock import Mock

import pyarrow as pa

from billmill.sources import workbook_reader, workbook_writer
from tests.workbooks import read_cells, build_sheet_xml, build_workbook


def test_static_package_parts_are_built_once(tmp_path, monkeypatch):
    monkeypatch.setattr(
        workbook_writer, "_package_parts", Mock(wraps=workbook_writer._package_parts)
    )
    paths = ["a/1.xlsx", "a/2.xlsx", "b/1.xlsx"]
    batch = pa.record_batch(
        {"path": paths, "sheet": [0] * 3, "xml": ['<c r="A<>"><v>7</v></c>'] * 3}
    )
    list(
        workbook_writer._write_files(
            tmp_path.as_uri(), {"first": ["N"], "second": ["M"]}, [batch]
        )
    )
    expected = {
        "first": {1: {1: (False, "N")}, 2: {1: (True, "7")}},
        "second": {1: {1: (False, "M")}},
    }
    assert [read_cells((tmp_path / path).read_bytes()) for path in paths] == [
        expected
    ] * 3
    assert workbook_writer._package_parts.call_count == 1


def test_small_and_large_sheets_parse_identically_and_cell_addresses_are_cached(
    monkeypatch,
):
    monkeypatch.setattr(workbook_reader, "ADDRESS", Mock(wraps=workbook_reader.ADDRESS))
    sheet_xml = build_sheet_xml({2: ["a", None, 5]})
    contents = [
        build_workbook({"s": padding + sheet_xml}) for padding in ("", " " * 300_000)
    ]
    (parsed_batch,) = workbook_reader._parse_batches(
        None, [pa.record_batch({"workbook_id": [1, 2], "content": contents})]
    )
    assert parsed_batch["cells"].to_pylist() == [None, ["a", None, "5"]] * 2
    assert workbook_reader.ADDRESS.fullmatch.call_count == 2
