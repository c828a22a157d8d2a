"""Convert extract lines to the layout, data types and captions of the client report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from billmill.functions.dates import parse_date
from billmill.functions.numbers import order_number, parse_amount
from billmill.functions.tax_ids import format_tax_ids_within
from billmill.operators.orders import DELIVERY_KEY, filter_valid_orders
from billmill.operators.summaries import compute_subtotals
from billmill.schema import (
    AMOUNT_TYPE,
    DATE_FIELDS,
    REPORT_AMOUNT_FIELDS,
    REPORT_CAPTIONS,
    REPORT_SOURCE_FIELDS,
    REPORT_SOURCE_MAPPING,
    REPORT_TAX_ID_FIELDS,
    SUMMARY_KEYS,
    require_columns,
)

DEFAULT_CONTRACT = "0"


def _report_column(field: str, dtypes: dict[str, str]) -> Column | str:
    """Build the column for a report field. Only strings are parsed, so typed amounts and dates keep their value."""
    source = REPORT_SOURCE_MAPPING[field]
    is_string = dtypes[source] == "string"
    if field in REPORT_AMOUNT_FIELDS:
        value = parse_amount(source) if is_string else col(source).try_cast(AMOUNT_TYPE)
    elif field in DATE_FIELDS and is_string:
        value = parse_date(source)
    elif field in REPORT_TAX_ID_FIELDS:
        value = format_tax_ids_within(source)
    elif field == "contrato_legado":
        value = coalesce(source, lit(DEFAULT_CONTRACT))
    elif field == "pedido_faturamento":
        value = (
            col("order_number") if "order_number" in dtypes else order_number(source)
        )
    else:
        return field
    return value.alias(field)


def report_detail(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project extract or ledger lines to the 29-column client layout, preceded by the ``keep`` columns."""
    require_columns(lines, REPORT_SOURCE_FIELDS)
    dtypes = dict(lines.dtypes)
    return lines.select(
        *keep, *(_report_column(field, dtypes) for field in REPORT_SOURCE_MAPPING)
    )


def select_summary_input(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select only the :func:`report_detail` columns that summaries need."""
    fields = (*SUMMARY_KEYS, *REPORT_AMOUNT_FIELDS)
    require_columns(lines, (REPORT_SOURCE_MAPPING[field] for field in fields))
    dtypes = dict(lines.dtypes)
    return lines.select(*keep, *(_report_column(field, dtypes) for field in fields))


def compute_order_subtotals(lines: DataFrame) -> DataFrame:
    """Aggregate the valid extract lines into subtotals for each ``file_id`` and ``order_number``."""
    return compute_subtotals(
        select_summary_input(filter_valid_orders(lines), keep=DELIVERY_KEY),
        DELIVERY_KEY,
    )


def rename_to_captions(detail: DataFrame) -> DataFrame:
    """Rename the report columns to their client-facing captions."""
    return detail.toDF(*(REPORT_CAPTIONS.get(name, name) for name in detail.columns))


def rename_from_captions(detail: DataFrame) -> DataFrame:
    """Rename captions back to field names, reversing :func:`rename_to_captions`."""
    caption_to_field = {caption: field for field, caption in REPORT_CAPTIONS.items()}
    return detail.toDF(*(caption_to_field.get(name, name) for name in detail.columns))
