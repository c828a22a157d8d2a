"""Data quality checks for client-visible billing errors: amount mismatches and misaddressed reports."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
)

from billmill.functions.numbers import parse_amount, parse_count
from billmill.functions.text import file_form, is_blank
from billmill.operators.orders import (
    DELIVERY_KEY,
    LINE_KEY,
    filter_by_orders,
    filter_valid_orders,
)
from billmill.schema import AMOUNT_TYPE

# Rent is priced monthly and prorated on a 30-day month.
DAYS_PER_MONTH = 30
ROUNDING_TOLERANCE = Decimal("0.01")

# Fields used in the ERP's price calculations. The index is a percentage, formatted as an amount.
PRICE_AMOUNT_FIELDS = (
    "valor_de_origem",
    "indice_aplicado",
    "valor_unitario",
    "valor_bruto",
    "desconto",
    "acrescimo",
    "vlr_total_pedido",
)
PRICE_COUNT_FIELDS = ("quantidade", "dias_de_locacao")


def find_amount_mismatches(lines: DataFrame) -> DataFrame:
    """Return one row per extract line and amount that differs from its recomputed value by more than a cent.

    The unit price is the original price adjusted by the applied index. The gross amount is the unit price
    times the quantity, prorated by days. The order amount is the gross amount minus discount plus surcharge.
    A check is skipped if the amount or any of its inputs cannot be parsed.
    """
    parsed = lines.select(
        *LINE_KEY,
        *(parse_amount(field).alias(field) for field in PRICE_AMOUNT_FIELDS),
        *(parse_count(field).alias(field) for field in PRICE_COUNT_FIELDS),
    )
    rent_for_days = col("valor_unitario") * col("quantidade") * col("dias_de_locacao")
    rules = {
        "valor_unitario": try_divide(
            col("valor_de_origem") * (col("indice_aplicado") + 100), lit(100)
        ),
        "valor_bruto": try_divide(rent_for_days, lit(DAYS_PER_MONTH)),
        "vlr_total_pedido": col("valor_bruto") - col("desconto") + col("acrescimo"),
    }
    checks = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("stated"),
            rule.try_cast(AMOUNT_TYPE).alias("expected"),
        )
        for name, rule in rules.items()
    ]
    comparisons = parsed.select(*LINE_KEY, inline(array(*checks)))
    return comparisons.filter(
        F.abs(col("stated") - col("expected")) > ROUNDING_TOLERANCE
    )


def find_misaddressed_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find orders whose report folder, taken from the first line, differs from that of most lines with a client name.

    Return ``order_number``, the first line's ``client_folder``, the most frequent folder (``usual_folder``)
    with its count (``usual_lines``), and ``line_count``. Blank names do not count towards any folder,
    and ties are broken by first occurrence.
    """
    per_folder = (
        filter_valid_orders(lines)
        .groupBy(*DELIVERY_KEY, file_form("nome_do_cliente").alias("folder"))
        .agg(
            count("*").alias("lines"),
            count_if(~is_blank("nome_do_cliente")).alias("votes"),
            F.min("row_no").alias("first_row"),
        )
    )
    per_order = (
        filter_by_orders(orders, per_folder)
        .groupBy("order_number")
        .agg(
            min_by("folder", "first_row").alias("client_folder"),
            min_by("folder", struct(-col("votes"), "first_row")).alias("usual_folder"),
            F.max("votes").alias("usual_lines"),
            F.sum("lines").alias("line_count"),
            (2 * min_by("votes", "first_row") < F.sum("votes")).alias("is_outvoted"),
        )
    )
    return per_order.filter("is_outvoted").drop("is_outvoted")
