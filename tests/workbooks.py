"""Test helpers that build and read small Excel files independently of the library's reader and writer."""

import io
import re
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_sheet_xml(rows):
    """Build sheet XML from ``{row_no: [value, ...]}``. Numbers become numeric cells and None values are skipped."""

    def build_cell_xml(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def build_row_cells(row_no):
        return "".join(
            build_cell_xml(f"{letter}{row_no}", value)
            for letter, value in zip("ABCDEFGHIJ", rows[row_no])
        )

    return "".join(
        f'<row r="{row_no}">{build_row_cells(row_no)}</row>' for row_no in rows
    )


def build_workbook(sheets, shared_strings=""):
    """Return the bytes of an XLSX file built from ``{sheet name: sheet XML}`` and the given shared string items."""

    def build_relationships_xml(relationships):
        entries = "".join(
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        return f'<Relationships xmlns="urn:package">{entries}</Relationships>'

    sheet_entries = "".join(
        f'<sheet name="{escape(name)}" r:id="s{n}"/>' for n, name in enumerate(sheets)
    )
    sheet_relationships = [
        (f"s{n}", "worksheet", f"/xl/page{n}.xml") for n in range(len(sheets))
    ]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "_rels/.rels",
            build_relationships_xml([("b", "officeDocument", "xl/workbook.xml")]),
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            build_relationships_xml(
                [*sheet_relationships, ("t", "sharedStrings", "sharedStrings.xml")]
            ),
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {SPREADSHEET_XMLNS}>{shared_strings}</sst>"
        )
        for n, sheet_xml in enumerate(sheets.values()):
            archive.writestr(
                f"xl/page{n}.xml",
                f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{sheet_xml}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def read_cells(content, only=None):
    """Parse XLSX bytes into ``{sheet name: {row_no: {col_no: (is_number, value)}}}``. Every cell must have an address."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag):
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target")
        for rel in relationships
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        if only not in (None, sheet.getAttribute("name")):
            continue
        rows = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(targets[sheet.getAttribute("r:id")], "c"):
            letters, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            col_no = sum(
                (ord(letter) - 64) * 26**position
                for position, letter in enumerate(reversed(letters))
            )
            cell_type = cell.getAttribute("t")
            value = (
                shared_strings[int(get_text(cell, "v"))]
                if cell_type == "s"
                else get_text(cell, "t") + get_text(cell, "v")
            )
            rows.setdefault(int(row_no), {})[col_no] = (cell_type == "", value)
    return sheets
