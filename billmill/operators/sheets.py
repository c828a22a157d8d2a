"""Parse raw sheets by detecting the header row and reading cells by caption.

Input rows have ``sheet_name``, ``row_no`` and ``cells``, plus an ``id_column`` that identifies the
file. The header row and column order can vary between files, so headers are treated as data and
joined to the rows. This lets a single job process any number of files.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructField, StructType

from billmill.functions.columns import replace
from billmill.functions.dates import format_date, parse_date, sheet_date
from billmill.functions.numbers import format_amount, parse_amount, parse_count
from billmill.functions.tax_ids import restore_leading_zeros
from billmill.functions.text import field_name, strict_field_name
from billmill.operators.joins import join_lookup
from billmill.schema import (
    AMOUNT_TYPE,
    AMOUNT_FIELDS,
    DATE,
    DATE_FIELDS,
    FIELD_ALIASES,
    INT,
    REPORT_FIELDS,
    REPORT_LINES,
    SUMMARY_KEYS,
    TAX_ID_FIELDS,
)

ORDER_CAPTION = "Pedido Faturamento"
ORDER_FIELD = "pedido_faturamento"


class SheetLayout(NamedTuple):
    """Name and header row of a data sheet. ``lower_header_row`` takes precedence if it has the order caption."""

    name: str
    header_row: int
    lower_header_row: int | None = None


# The ERP puts the header below a title row, or two rows lower when it also prints its filters.
EXTRACT_SHEET = SheetLayout("2-Resultado", header_row=2, lower_header_row=4)
ORDER_REPORT_SHEET = SheetLayout("CONSOLIDADO", header_row=1)
SUMMARY_SHEET = "SÍNTESE"


def filter_data_sheet(
    rows: DataFrame, layout: SheetLayout = EXTRACT_SHEET
) -> DataFrame:
    """Return the rows of the sheet that contains the order lines."""
    return rows.filter(col("sheet_name") == layout.name)


def extract_headers(
    rows: DataFrame, id_column: str, layout: SheetLayout = EXTRACT_SHEET
) -> DataFrame:
    """Return the ``header_row``, ``captions`` and field ``names`` of each data sheet that has a header."""
    is_header = col("row_no") == layout.header_row
    if layout.lower_header_row is not None:
        is_header |= (col("row_no") == layout.lower_header_row) & array_contains(
            "cells", ORDER_CAPTION
        )
    return (
        filter_data_sheet(rows, layout)
        .filter(is_header)
        .groupBy(id_column)
        .agg(
            F.max("row_no").alias("header_row"),
            max_by("cells", "row_no").alias("captions"),
        )
        .withColumn(
            "names", transform(transform("captions", field_name), _canonical_field_name)
        )
    )


def get_captioned_cells(rows: DataFrame, id_column: str) -> DataFrame:
    """Return one row per non-null cell below the header, with its column caption."""
    data_rows = _filter_below_header(
        filter_data_sheet(rows), extract_headers(rows, id_column), id_column
    )
    cells = data_rows.select(
        id_column, "row_no", "header_row", posexplode(arrays_zip("captions", "cells"))
    )
    return cells.select(
        id_column,
        "row_no",
        (col("pos") + 1).alias("col_no"),
        "header_row",
        col("col.captions").alias("caption"),
        col("col.cells").alias("value"),
    ).filter(col("value").isNotNull())


def map_captions_to_fields(
    rows: DataFrame, id_column: str, strict: bool = False
) -> DataFrame:
    """Return one row per caption, with its field ``name`` and whether that name ``collides`` within the header."""
    normalize = strict_field_name if strict else field_name
    return (
        extract_headers(rows, id_column)
        .select(id_column, posexplode("captions").alias("pos", "caption"))
        .filter(col("caption").isNotNull())
        .select(
            id_column,
            (col("pos") + 1).alias("col_no"),
            "caption",
            normalize("caption").alias("name"),
        )
        .withColumn(
            "collides", count("*").over(Window.partitionBy(id_column, "name")) > 1
        )
    )


def find_missing_fields(
    rows: DataFrame, id_column: str, required: Sequence[str]
) -> DataFrame:
    """Return one row per data sheet and missing required field, with the field in ``column_name``."""
    sheets = (
        filter_data_sheet(rows)
        .select(id_column)
        .distinct()
        .join(extract_headers(rows, id_column), id_column, "left")
    )
    missing = array_except(lit(list(required)), coalesce("names", array()))
    return sheets.select(id_column, explode(missing).alias("column_name"))


def extract_text_fields(
    rows: DataFrame, id_column: str, fields: Sequence[str]
) -> DataFrame:
    """Extract one string column per field from the data rows. Fields missing from a sheet or row are null."""
    column_indices = col("places")
    cells = (
        get("cells", column_indices[index]).alias(field)
        for index, field in enumerate(fields)
    )
    return _with_column_indices(rows, id_column, fields, EXTRACT_SHEET).select(
        id_column, "row_no", *cells
    )


def extract_typed_fields(
    rows: DataFrame,
    id_column: str,
    schema: StructType,
    layout: SheetLayout = EXTRACT_SHEET,
    respell_numbers: bool = True,
) -> DataFrame:
    """Extract fields like :func:`extract_text_fields`, typed by ``schema``. Requires an ``are_numbers`` column.

    If ``respell_numbers`` is set, a numeric cell in a string column is formatted the way the ERP formats
    that field in text cells. Otherwise it keeps its stored digits.
    """
    cells = (
        _cell_value(field, col("places")[index], respell_numbers).alias(field.name)
        for index, field in enumerate(schema)
    )
    return _with_column_indices(rows, id_column, schema.names, layout).select(
        id_column, "row_no", *cells
    )


def report_lines(rows: DataFrame, respell_numbers: bool = False) -> DataFrame:
    """Extract the non-empty rows from the detail sheets of order workbooks as a ``report_lines`` table."""
    schema = StructType([REPORT_LINES[name] for name in REPORT_FIELDS])
    lines = extract_typed_fields(
        rows.filter(size("cells") > 0),
        "workbook_id",
        schema,
        ORDER_REPORT_SHEET,
        respell_numbers,
    )
    return lines.withColumnRenamed("workbook_id", "share_id")


def extract_stated_totals(rows: DataFrame) -> DataFrame:
    """Extract the two totals from the last non-empty row of each workbook's summary sheet. ``R$`` is optional."""
    summary_rows = rows.filter(
        (col("sheet_name") == SUMMARY_SHEET) & (size("cells") > 0)
    )
    cleaned_rows = summary_rows.withColumn(
        "cells", transform("cells", lambda cell: replace(cell, "R$ "))
    )
    amounts = (
        max_by(
            _cell_value(StructField(name, AMOUNT_TYPE), lit(column_index)), "row_no"
        ).alias(name)
        for column_index, name in enumerate(
            ("stated_gerado", "stated_faturado"), len(SUMMARY_KEYS)
        )
    )
    return cleaned_rows.groupBy(col("workbook_id").alias("share_id")).agg(*amounts)


def validate_uploads(rows: DataFrame, id_column: str) -> DataFrame:
    """Check that each file is ready for reporting: the header is in the default row and every line has an order."""
    on_sheet = col("sheet_name") == EXTRACT_SHEET.name
    is_header = on_sheet & (col("row_no") == EXTRACT_SHEET.header_row)
    is_data = on_sheet & (col("row_no") > EXTRACT_SHEET.header_row)
    order_columns = (
        rows.filter(is_header)
        .select(
            id_column,
            array_position("cells", ORDER_CAPTION).cast("int").alias("order_col"),
        )
        .filter("order_col > 0")
    )
    order_is_empty = coalesce(try_element_at("cells", "order_col"), lit("")) == ""
    has_sheet = bool_or(on_sheet)
    order_col = F.max("order_col")
    empty_orders = count_if(is_data & order_is_empty)
    status = (
        when(~has_sheet, "no_sheet")
        .when(order_col.isNull(), "no_column")
        .when(empty_orders > 0, "empty_orders")
        .otherwise("ok")
    )
    return (
        join_lookup(rows, order_columns, [id_column], "left")
        .groupBy(id_column)
        .agg(
            status.alias("verdict"),
            when(has_sheet, count_if(is_data)).alias("data_rows"),
            when(order_col.isNotNull(), empty_orders).alias("empty_orders"),
            order_col.eqNullSafe(1).alias("order_first"),
        )
    )


def _canonical_field_name(name: Column) -> Column:
    alias_map = map_from_arrays(
        lit(list(FIELD_ALIASES)), lit(list(FIELD_ALIASES.values()))
    )
    return coalesce(alias_map[name], name)


def _filter_below_header(
    sheet_rows: DataFrame, sheet_headers: DataFrame, id_column: str
) -> DataFrame:
    return join_lookup(sheet_rows, sheet_headers, [id_column]).filter(
        "row_no > header_row"
    )


def _with_column_indices(
    rows: DataFrame, id_column: str, fields: Sequence[str], layout: SheetLayout
) -> DataFrame:
    """Return the data rows with a ``places`` array: the index of each field's leftmost column, or -1 if missing."""
    column_indices = transform(
        lit(list(fields)),
        lambda field: (array_position("names", field) - 1).cast("int"),
    )
    sheet_headers = extract_headers(rows, id_column, layout).select(
        id_column, "header_row", column_indices.alias("places")
    )
    if layout.lower_header_row is not None:
        return _filter_below_header(
            filter_data_sheet(rows, layout), sheet_headers, id_column
        )
    # When the header row is fixed, the rows below it are data even if the header is blank.
    data_rows = filter_data_sheet(rows, layout).filter(
        col("row_no") > layout.header_row
    )
    return join_lookup(data_rows, sheet_headers, [id_column], "left")


def _cell_value(
    field: StructField, column_index: Column, respell_numbers: bool = False
) -> Column:
    """Parse a cell. Numeric cells keep their value: parsed as Brazilian-format text, 1234.5 would become 12345."""
    cell = get("cells", column_index)
    is_number = get("are_numbers", column_index)
    if field.dataType == INT:
        return parse_count(cell)
    if field.dataType == AMOUNT_TYPE:
        return when(is_number, cell.try_cast(AMOUNT_TYPE)).otherwise(parse_amount(cell))
    if field.dataType == DATE:
        return when(is_number, sheet_date(cell)).otherwise(parse_date(cell))
    if respell_numbers and field.name in AMOUNT_FIELDS:
        return when(is_number, format_amount(cell.try_cast(AMOUNT_TYPE))).otherwise(
            cell
        )
    if respell_numbers and field.name in DATE_FIELDS:
        return when(is_number, format_date(sheet_date(cell))).otherwise(cell)
    if field.name in TAX_ID_FIELDS:
        return when(is_number, restore_leading_zeros(cell)).otherwise(cell)
    return cell
