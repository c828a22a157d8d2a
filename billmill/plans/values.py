"""Plans for parsing and formatting field values in extracts and reports."""

from pyspark.sql import DataFrame, SparkSession

from billmill.functions import numbers
from billmill.functions.dates import month_key, parse_date
from billmill.functions.tax_ids import format_tax_id, format_tax_ids_within
from billmill.operators.orders import LINE_KEY
from billmill.operators.reshape import nullify_placeholders
from billmill.schema import REPORT_SOURCE_FIELDS
from billmill.sources.inputs import read_input, read_full_extract_lines
from billmill.sources.tables import Table
from billmill.workspace import resolve_output_folder


def parse_br_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the Brazilian-formatted amounts in each extract line as exact decimals.

    ``7.002.045,19`` becomes 7002045.19. Anything other than a plain number, such as ``R$ 1,00``, becomes null.
    """
    fields = (
        "valor_unitario",
        "valor_bruto",
        "vlr_total_pedido",
        "vlr_total_faturamento",
    )
    amount_cols = (numbers.parse_amount(field).alias(field) for field in fields)
    return read_input(spark, data_dir, "extract_lines").select(*LINE_KEY, *amount_cols)


def parse_date_br(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the day-first dates in each extract line and derive the order month used in folder names.

    Only valid calendar dates in ``dd/MM/yyyy`` format are parsed. Other values become null without raising.
    """
    date_cols = (
        parse_date(field).alias(field)
        for field in ("emissao_pedido", "data_de_faturamento", "data_de_ativacao")
    )
    parsed_df = read_input(spark, data_dir, "extract_lines").select(
        *LINE_KEY, *date_cols
    )
    return parsed_df.withColumn("month_year", month_key("emissao_pedido"))


def format_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client tax ID (CNPJ) of each extract line in the three formats used by reports.

    ``cnpj_exact`` and ``cnpj_dot`` format strings of exactly 14 digits, with ``-`` or ``.`` before
    the check digits. ``cnpj_anywhere`` formats every 14-digit sequence within the string.
    """
    return read_input(spark, data_dir, "extract_lines").select(
        *LINE_KEY,
        format_tax_id("cnpj_do_cliente").alias("cnpj_exact"),
        format_tax_id("cnpj_do_cliente", check_separator=".").alias("cnpj_dot"),
        format_tax_ids_within("cnpj_do_cliente").alias("cnpj_anywhere"),
    )


def format_brl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format both amounts of each report line as ``R$ 1.234,56``, regardless of the system locale."""
    return read_input(spark, data_dir, "report_lines").select(
        "share_id",
        "row_no",
        numbers.format_brl("valor_total_gerado").alias("gerado_text"),
        numbers.format_brl("vlr_total_faturamento").alias("faturado_text"),
    )


def placeholders_to_null(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace the export placeholders ``-``, ``nan`` and ``NaT`` with nulls so they are not counted as values.

    Writes the report source fields of each extract line to ``cleaned_lines`` and returns them.
    """
    lines_df = read_full_extract_lines(spark, data_dir).select(
        *LINE_KEY, *REPORT_SOURCE_FIELDS
    )
    return Table(
        spark, f"{resolve_output_folder(spark, output)}/cleaned_lines"
    ).replace(nullify_placeholders(lines_df))
