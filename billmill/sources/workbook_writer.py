"""Distributed writer for Excel workbooks.

Spark sorts the rows by file and sheet before rendering them as XML. Tasks stream the XML into ZIP
archives, so no workbook is ever held in memory. Each file is moved to its final path only once
complete, which makes retried and speculative tasks safe.
"""

import io
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial, reduce
from itertools import batched, chain, groupby, starmap
from operator import itemgetter
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    datediff,
    lit,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

from billmill.functions.columns import matches, replace
from billmill.functions.dates import EXCEL_EPOCH, format_date
from billmill.operators.partitions import repartition_by_keys
from billmill.sources.files import Folder, get_executor_file_system
from billmill.workspace import ship_code_to_executors

MAX_SHEET_ROWS = 1_048_576
ROWS_PER_CHUNK = 2048

# Placeholder for the row number in rendered cells. Angle brackets are escaped in values, so it cannot collide.
ROW_NUMBER_PLACEHOLDER = "<>"

# Characters that are not allowed in XML. Workbooks encode them as _xHHHH_.
ILLEGAL_XML_CHARS = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")

# Excel date serials are correct only from this date on; earlier dates are written as text.
MIN_EXCEL_DATE = "1900-03-01"

# Identifiers defined by the Office Open XML standard (ECMA-376).
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Cell style indexes in STYLES_XML: white-on-red headers, day-first dates, and BRL amounts.
CAPTION_STYLE, DATE_STYLE, AMOUNT_STYLE = 1, 2, 3
STYLES_XML = (
    f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
    '<numFmt numFmtId="165" formatCode="&quot;R$&quot; #,##0.00"/></numFmts>'
    '<fonts><font><sz val="11"/></font><font><b/><sz val="10"/><color rgb="FFFFFFFF"/></font></fonts>'
    '<fills><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>'
    '<fill><patternFill patternType="solid"><fgColor rgb="FFFF0000"/></patternFill></fill></fills>'
    "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
    '<cellXfs><xf/><xf fontId="1" fillId="2" applyFont="1" applyFill="1"/><xf numFmtId="164" applyNumberFormat="1"/>'
    '<xf numFmtId="165" applyNumberFormat="1"/></cellXfs></styleSheet>'
)


class Sheet(NamedTuple):
    """A sheet written to every workbook, with the columns named in ``captions``, sorted by ``order``.

    ``rows`` must also have a ``path`` column with each row's output file, relative to the target folder.
    """

    name: str
    rows: DataFrame
    captions: dict[str, str]
    order: Sequence[str]


class _Template(NamedTuple):
    """Content shared by all files in an export: zipped static parts, their ZIP entries, and each sheet's header XML."""

    packed: bytes
    entries: list[zipfile.ZipInfo]
    openings: list[str]


def write_workbooks(sheets: Sequence[Sheet], folder: str) -> DataFrame:
    """Write workbooks and return one row per file, with its ``path`` and per-sheet ``row_counts``.

    The write is lazy: it runs when the result is evaluated, and overwrites files of the same name.
    """
    spark = sheets[0].rows.sparkSession
    ship_code_to_executors()
    # Each sheet has its own sort and value columns, which are null in the other sheets' rows.
    sheet_dfs = [
        sheet.rows.select(
            "path",
            lit(index).alias("sheet"),
            struct(*sheet.order).alias(f"order{index}"),
            struct(*sheet.captions).alias(f"values{index}"),
        )
        for index, sheet in enumerate(sheets)
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sheet_dfs
    )
    sorted_df = repartition_by_keys(combined_df, "path").sortWithinPartitions(
        "path", "sheet", *(f"order{n}" for n in range(len(sheets)))
    )
    cells = (
        _build_cell_xml(col(f"values{index}")[field.name], field.dataType, col_no)
        for index in range(len(sheets))
        for col_no, field in enumerate(combined_df.schema[f"values{index}"].dataType, 1)
    )
    captions = {sheet.name: list(sheet.captions.values()) for sheet in sheets}
    write_partition = partial(_write_files, Folder(spark, folder).uri(), captions)
    xml_df = sorted_df.select("path", "sheet", concat_ws("", *cells).alias("xml"))
    return xml_df.mapInArrow(write_partition, "path string, row_counts array<bigint>")


def _column_number_to_letters(number: int) -> str:
    return (
        _column_number_to_letters((number - 1) // 26)
        + chr(ord("A") + (number - 1) % 26)
        if number
        else ""
    )


def _build_cell_xml(value: Column, data_type: DataType, col_no: int) -> Column:
    """Return the cell's XML, or null for a null value."""
    tag_prefix = f'<c r="{_column_number_to_letters(col_no)}{ROW_NUMBER_PLACEHOLDER}"'

    def build_number_cell(content: Column, style: int = 0) -> Column:
        return concat(
            lit(f'{tag_prefix} s="{style}"><v>'),
            content.cast("string"),
            lit("</v></c>"),
        )

    def build_text_cell(content: Column) -> Column:
        return concat(
            lit(f'{tag_prefix} t="inlineStr"><is><t xml:space="preserve">'),
            content,
            lit("</t></is></c>"),
        )

    if isinstance(data_type, DateType):
        date_serial = datediff(value, lit(EXCEL_EPOCH.isoformat()))
        return when(
            value >= MIN_EXCEL_DATE, build_number_cell(date_serial, DATE_STYLE)
        ).otherwise(build_text_cell(format_date(value)))
    if isinstance(data_type, DecimalType):
        return build_number_cell(value, AMOUNT_STYLE)
    return (
        build_number_cell(value)
        if isinstance(data_type, IntegralType)
        else build_text_cell(_escape_xml(value.cast("string")))
    )


def _escape_xml(text: Column) -> Column:
    escaped = regexp_replace(text, "_(?=x[0-9a-fA-F]{4})", "_x005F_")
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ("\r", "&#13;"),
    ):
        escaped = replace(escaped, character, entity)
    return when(matches(text, r"[^&<>_\r]*+"), text).otherwise(escaped)


def _build_row_xml(row_no: int, cells: str) -> str:
    if not cells.isprintable():
        cells = ILLEGAL_XML_CHARS.sub(lambda match: f"_x{ord(match[0]):04X}_", cells)
    return (
        f'<row r="{row_no}">{cells.replace(ROW_NUMBER_PLACEHOLDER, str(row_no))}</row>'
    )


def _write_files(
    uri: str, captions: dict[str, list[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream one partition's sorted (path, sheet, xml) rows into their workbook files."""
    file_system, root = get_executor_file_system(uri)
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    template = _build_template(captions)
    create_dir = lru_cache(1)(file_system.create_dir)

    def write_file(path: str, file_rows: Iterable[tuple]) -> dict:
        parent = posixpath.dirname(f"{root}/{path}")
        temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        create_dir(parent)
        with file_system.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
            row_counts = _write_archive(stream, template, file_rows)
        file_system.move(temp_path, f"{root}/{path}")
        return {"path": path, "row_counts": row_counts}

    for results in batched(
        (write_file(*file_group) for file_group in groupby(rows, itemgetter(0))),
        ROWS_PER_CHUNK,
    ):
        yield pa.RecordBatch.from_pylist(list(results))


def _build_template(captions: dict[str, list[str]]) -> _Template:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in _package_parts(list(captions)).items():
            archive.writestr(name, xml)
        # Capture the bytes before closing the archive appends the ZIP central directory.
        return _Template(
            buffer.getvalue(),
            archive.infolist(),
            list(map(_build_sheet_header_xml, captions.values())),
        )


def _build_sheet_header_xml(captions: list[str]) -> str:
    """Return a sheet's XML up to and including the header row."""
    header = "".join(
        f'<c r="{_column_number_to_letters(col_no)}1" s="{CAPTION_STYLE}" t="inlineStr"><is><t>{escape(caption)}</t></is></c>'
        for col_no, caption in enumerate(captions, 1)
    )
    widths = (
        f'<cols><col min="1" max="{len(captions)}" width="25" customWidth="1"/></cols>'
    )
    return f'<worksheet xmlns="{SPREADSHEET_NS}">{widths}<sheetData>{_build_row_xml(1, header)}'


def _write_archive(
    stream: pa.NativeFile, template: _Template, rows: Iterable[tuple]
) -> list[int]:
    """Write one workbook and return each sheet's row count. Empty sheets still get a header row."""
    headers, row_counts = template.openings, {}
    stream.write(template.packed)
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        archive.filelist.extend(template.entries)
        for index, sheet_rows in groupby(rows, itemgetter(1)):
            row_counts[index] = _write_sheet(
                archive, index, headers[index], map(itemgetter(2), sheet_rows)
            )
        return [
            row_counts.get(index) or _write_sheet(archive, index, header_xml, ())
            for index, header_xml in enumerate(headers)
        ]


def _write_sheet(
    archive: zipfile.ZipFile, index: int, header_xml: str, rows: Iterable[str]
) -> int:
    """Write the sheet's header and rows, and return the number of data rows."""
    chunks = batched(
        chain([header_xml], starmap(_build_row_xml, enumerate(rows, 2))), ROWS_PER_CHUNK
    )
    first_chunk, row_count = next(chunks), 0
    with archive.open(
        f"xl/worksheets/sheet{index + 1}.xml",
        "w",
        force_zip64=len(first_chunk) == ROWS_PER_CHUNK,
    ) as part:
        for chunk in chain([first_chunk], chunks):
            row_count += len(chunk)
            if row_count > MAX_SHEET_ROWS:
                raise ValueError(f"a sheet cannot hold more than {MAX_SHEET_ROWS} rows")
            part.write("".join(chunk).encode())
        part.write(b"</sheetData></worksheet>")
    return row_count - 1


def _package_parts(sheet_names: list[str]) -> dict[str, str]:
    """Return the static package parts by path: content types, relationships, workbook and styles."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="rId{n}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for n, (kind, target) in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{PACKAGE_NS}/relationships">{"".join(relationships)}</Relationships>'

    numbered_sheets = list(enumerate(sheet_names, 1))
    parts = [("worksheet", f"worksheets/sheet{n}.xml") for n, _ in numbered_sheets] + [
        ("styles", "styles.xml")
    ]
    content_types = "".join(
        f'<Override PartName="/xl/{target}" ContentType="{MEDIA_TYPE}.{kind}+xml"/>'
        for kind, target in [("sheet.main", "workbook.xml"), *parts]
    )
    sheets = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in numbered_sheets
    )
    rels_content_type = '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    return {
        "[Content_Types].xml": f'<Types xmlns="{PACKAGE_NS}/content-types">{rels_content_type}{content_types}</Types>',
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(*parts),
        "xl/styles.xml": STYLES_XML,
    }
