"""Parse Excel files into sheet rows.

Tasks only unzip the files and parse their XML row by row. Header detection, type conversion and
all other processing happen in :mod:`billmill.operators.sheets`.
"""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, count_if, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType

from billmill.operators.joins import join_lookup
from billmill.operators.partitions import repartition_by_keys
from billmill.schema import INT, LONG, TEXT, build_schema
from billmill.session import WHOLE_FILE_SETTINGS, default_settings
from billmill.workspace import (
    materialize,
    materialize_with_metrics,
    ship_code_to_executors,
)

MAX_COLUMNS = 16_384
ROWS_PER_BATCH = 4096
ADDRESS_CACHE_SIZE = 1 << 16

# XML parts below this size are parsed in one call, which is much faster than incremental parsing.
STREAMING_THRESHOLD_BYTES = 1 << 18

# Besides data rows, each sheet emits a marker record with a null ``row_no``, and each failure a record with ``error``.
PARSED_RECORD_SCHEMA = build_schema(
    workbook_id=LONG,
    sheet_name=TEXT,
    row_no=INT,
    cells=ArrayType(TEXT),
    are_numbers=ArrayType(BooleanType()),
    error=TEXT,
)

# Exceptions raised by corrupt archives, missing parts, and malformed XML or cell addresses.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    OverflowError,
    RuntimeError,
)

ADDRESS = re.compile(r"([A-Z]{1,3})([0-9]{1,7})")
ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

AddressParser = Callable[[str], tuple[int, int] | None]


class _Record(NamedTuple):
    sheet_name: str | None
    row_no: int | None = None
    cells: list[str | None] | None = None
    are_numbers: list[bool] | None = None
    error: str | None = None


class ParsedWorkbooks(NamedTuple):
    """The parsed content of many files. Each file is either fully in ``rows`` and ``sheets`` or in ``unreadable``."""

    rows: DataFrame
    sheets: DataFrame
    unreadable: DataFrame

    def cells(self) -> DataFrame:
        """Return one row per non-null cell."""
        explode_expr = posexplode(arrays_zip("cells", "are_numbers"))
        exploded_df = self.rows.select(
            "workbook_id", "sheet_name", "row_no", explode_expr
        )
        return exploded_df.select(
            "workbook_id",
            "sheet_name",
            "row_no",
            (col("pos") + 1).alias("col_no"),
            col("col.are_numbers").alias("is_number"),
            col("col.cells").alias("value"),
        ).where(col("value").isNotNull())


def read_workbooks(
    files_df: DataFrame, only: Sequence[str] | None = None
) -> ParsedWorkbooks:
    """Parse the ``content`` of each ``workbook_id`` once, recording unreadable files instead of failing.

    If ``only`` is given, just those sheets are read, and a corrupt sheet does not invalidate the others.
    Parsing a file costs far more than shuffling its compressed bytes, so the files are repartitioned evenly first.
    """
    ship_code_to_executors()
    contents_df = repartition_by_keys(
        files_df.select("workbook_id", "content"), "workbook_id"
    )
    has_error = col("error").isNotNull()
    has_sheet_error = has_error & col("sheet_name").isNotNull()
    parsed_df = contents_df.mapInArrow(
        partial(_parse_batches, only), PARSED_RECORD_SCHEMA
    )
    with default_settings(files_df.sparkSession, WHOLE_FILE_SETTINGS):
        records_df, metrics = materialize_with_metrics(
            parsed_df, "workbooks", half_read=count_if(has_sheet_error)
        )
    valid_df = records_df.where(~has_error).drop("error")
    if metrics["half_read"]:
        join_keys = ["workbook_id"] if only is None else ["workbook_id", "sheet_name"]
        partially_parsed_df = materialize(
            records_df.where(has_sheet_error).select(join_keys), "half-read-workbooks"
        )
        valid_df = join_lookup(valid_df, partially_parsed_df, join_keys, "left_anti")
    return ParsedWorkbooks(
        rows=valid_df.where(col("row_no").isNotNull()),
        sheets=valid_df.where(col("row_no").isNull()).select(
            "workbook_id", "sheet_name"
        ),
        unreadable=records_df.where(has_error).select(
            "workbook_id", "sheet_name", "error"
        ),
    )


def _parse_batches(
    only: Sequence[str] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(PARSED_RECORD_SCHEMA)
    files = (
        file
        for batch in batches
        for file in zip(batch["workbook_id"].to_pylist(), batch["content"])
    )
    parse_address = lru_cache(ADDRESS_CACHE_SIZE)(_parse_cell_address)
    records = (
        (workbook_id, *record)
        for workbook_id, content in files
        for record in _parse_workbook(content.as_py() or b"", only, parse_address)
    )
    for chunk in batched(records, ROWS_PER_BATCH):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def _parse_workbook(
    content: bytes, only: Sequence[str] | None, parse_address: AddressParser
) -> Iterator[_Record]:
    """Yield one workbook's records as they are parsed. Error records include the failing sheet's name, if any."""
    sheets = []
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_part)
        shared_strings = (
            list(map(_text, _iter_elements(archive, parts["sharedStrings"], "si")))
            if "sharedStrings" in parts
            else []
        )
        for sheet in _iter_elements(archive, workbook_part, "sheet"):
            attributes = {
                key.rpartition("}")[2]: value for key, value in sheet.attrib.items()
            }
            sheets.append((attributes["name"], attributes["id"]))
    except CORRUPT_FILE_ERRORS as error:
        yield _Record(None, error=f"{type(error).__name__}: {error}")
        return
    for sheet_name, relationship_id in (
        sheet for sheet in sheets if only is None or sheet[0] in only
    ):
        try:
            yield _Record(sheet_name)
            row_no = 0
            for row in _iter_elements(archive, parts[relationship_id], "row"):
                row_no, cells, are_numbers = _row(
                    row, row_no + 1, shared_strings, parse_address
                )
                yield _Record(sheet_name, row_no, cells, are_numbers)
        except CORRUPT_FILE_ERRORS as error:
            yield _Record(sheet_name, error=f"{type(error).__name__}: {error}")
            if only is None:
                return


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Yield the elements of ``part`` with local tag ``name``. Large parts are streamed, clearing each element after use."""
    suffix = "}" + name
    with archive.open(part) as stream:
        if archive.getinfo(part).file_size < STREAMING_THRESHOLD_BYTES:
            root = ElementTree.fromstring(stream.read(STREAMING_THRESHOLD_BYTES))
            yield from [
                element for element in root.iter() if element.tag.endswith(suffix)
            ]
            return
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the parts that ``part`` references, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for relationship in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = parts[
            relationship.attrib["Type"].rpartition("/")[2]
        ] = target
    return parts


def _text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string item, excluding phonetic guides."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        text = item[0].text or ""
    else:
        runs = (
            run
            for child in item
            for run in (child if child.tag.endswith("}r") else [child])
        )
        text = "".join(run.text or "" for run in runs if run.tag.endswith("}t"))
    return (
        ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_letters_to_number(letters: str) -> int:
    return (
        _column_letters_to_number(letters[:-1]) * 26 + ord(letters[-1]) - ord("A") + 1
        if letters
        else 0
    )


def _parse_cell_address(address: str) -> tuple[int, int] | None:
    match = ADDRESS.fullmatch(address)
    return (_column_letters_to_number(match[1]), int(match[2])) if match else None


def _row(
    row: ElementTree.Element,
    row_no: int,
    shared_strings: list[str],
    parse_address: AddressParser,
) -> tuple[int, list, list]:
    """Return a row's number, values and numeric flags. Rows and cells without an address follow the previous one."""
    row_no = int(row.get("r", row_no))
    col_no = 0
    values = {}
    numeric_columns = set()
    for cell in row:
        col_no, row_no = parse_address(cell.get("r", "")) or (col_no + 1, row_no)
        cell_type = cell.get("t", "n")
        for child in cell:
            if child.tag.endswith("}is"):
                values[col_no] = _text(child)
            elif child.tag.endswith("}v") and (child.text or cell_type == "str"):
                values[col_no] = (
                    shared_strings[int(child.text)]
                    if cell_type == "s"
                    else child.text or ""
                )
                if cell_type == "n":
                    numeric_columns.add(col_no)
    columns = range(1, max(values, default=0) + 1)
    if len(columns) > MAX_COLUMNS or not 0 < row_no < 2**31:
        raise ValueError("a cell lies outside the sheet")
    return (
        row_no,
        [values.get(column) for column in columns],
        [column in numeric_columns for column in columns],
    )
