"""Aggregations of ordered and invoiced amounts over time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    col,
    count,
    datediff,
    desc,
    explode,
    lit,
    months_between,
    row_number,
    trunc,
    when,
)

from billmill.functions.dates import is_period, parse_date, period_bounds
from billmill.functions.numbers import parse_amount, total
from billmill.functions.text import equipment_id, is_blank, is_digits
from billmill.operators.orders import (
    DELIVERY_KEY,
    filter_by_orders,
    filter_valid_orders,
)
from billmill.schema import TOTAL


def _aggregate_by_client_month(
    ledger: DataFrame, *extra_keys: str, **amount_cols: str
) -> DataFrame:
    """Count lines and sum amounts by client, order month and ``extra_keys``.

    ``amount_cols`` maps each output column to the string column to parse and sum.
    """
    return (
        ledger.filter(
            col("codigo_cliente").isNotNull() & col("emissao_pedido").isNotNull()
        )
        .withColumns(
            {name: parse_amount(source) for name, source in amount_cols.items()}
        )
        .groupBy(
            "codigo_cliente",
            trunc("emissao_pedido", "month").alias("order_month"),
            *extra_keys
        )
        .agg(
            count("*").alias("line_count"),
            *(total(name).alias(name) for name in amount_cols)
        )
    )


def build_monthly_statements(ledger: DataFrame) -> DataFrame:
    """Return ordered, invoiced and open amounts per client and month.

    The running total is computed after aggregation, so its window has only one row per month.
    """
    monthly_totals = _aggregate_by_client_month(
        ledger,
        valor_total_gerado="vlr_total_pedido",
        valor_total_faturado="vlr_total_faturamento",
    )
    running_window = Window.partitionBy("codigo_cliente").orderBy("order_month")
    open_amount = (col("valor_total_gerado") - col("valor_total_faturado")).cast(TOTAL)
    return monthly_totals.withColumns(
        {
            "open_amount": open_amount,
            "open_to_date": F.sum(open_amount).over(running_window).cast(TOTAL),
        }
    )


def build_billing_bridge(ledger: DataFrame) -> DataFrame:
    """Break down each client's month-over-month change in ordered amount, up to the ledger's last month.

    ``previous_amount`` plus ``added`` (equipment new this month) minus ``removed`` (equipment no longer
    billed) plus ``changed`` (equipment billed in both months) equals ``amount``. Rows without an
    equipment id count as a single item. Each monthly total is exploded into its own month and the next,
    so an aggregation can compare the two without a window over a client's entire history.
    """
    equipment_lines = ledger.withColumn("piece", equipment_id("id_equipamento"))
    month_over_month = (
        _aggregate_by_client_month(equipment_lines, "piece", ordered="vlr_total_pedido")
        .withColumn("months_on", explode(lit([0, 1])))
        .groupBy(
            "codigo_cliente",
            "piece",
            add_months("order_month", col("months_on")).alias("order_month"),
        )
        .agg(
            F.sum(when(col("months_on") == 1, col("ordered"))).alias("before"),
            F.sum(when(col("months_on") == 0, col("ordered"))).alias("now"),
        )
    )
    previous = col("before").cast(TOTAL)
    current = col("now").cast(TOTAL)
    return (
        month_over_month.groupBy("codigo_cliente", "order_month")
        .agg(
            count(current).alias("piece_count"),
            total(previous).alias("previous_amount"),
            total(when(previous.isNull(), current)).alias("added"),
            total(when(current.isNull(), previous)).alias("removed"),
            total(current - previous).alias("changed"),
            total(current).alias("amount"),
        )
        .filter(col("order_month") <= ledger.select(F.max("emissao_pedido")).scalar())
    )


def rank_top_clients(ledger: DataFrame, top_n: int) -> DataFrame:
    """Return each month's top clients by gross value. Spark applies the ``top_n`` limit per task before ranking."""
    rank_window = Window.partitionBy("order_month").orderBy(
        desc("total_valor_bruto"), "codigo_cliente"
    )
    return (
        _aggregate_by_client_month(
            ledger.filter(is_digits("codigo_cliente")), total_valor_bruto="valor_bruto"
        )
        .select(
            "order_month",
            row_number().over(rank_window).alias("place"),
            "codigo_cliente",
            "total_valor_bruto",
        )
        .filter(col("place") <= top_n)
    )


def find_unbilled_orders(ledger: DataFrame, run_date: date) -> DataFrame:
    """Return ledger orders that have no invoice number on any line, with their age as of ``run_date``."""
    return (
        filter_valid_orders(ledger)
        .withColumn("open", is_blank("nf_de_faturamento"))
        .withColumn("amount", when(col("open"), parse_amount("vlr_total_pedido")))
        .groupBy("order_number")
        .agg(
            count("*").alias("line_count"),
            F.min("emissao_pedido").alias("issued_on"),
            datediff(lit(run_date.isoformat()), F.min("emissao_pedido")).alias(
                "age_days"
            ),
            total("amount").alias("open_amount"),
            bool_and("open").alias("open"),
        )
        .filter("open")
        .drop("open")
    )


def summarize_billing_delays(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the order count, line count and ordered amount per service month and order month."""
    period_start, _ = period_bounds("periodo_de_faturamento")
    month_cols = {
        "service_month": trunc(period_start, "month"),
        "order_month": trunc(parse_date("emissao_pedido"), "month"),
    }
    order_totals = (
        filter_valid_orders(lines)
        .filter(is_period("periodo_de_faturamento"))
        .withColumns({**month_cols, "amount": parse_amount("vlr_total_pedido")})
        .dropna(subset="order_month")
        .groupBy(*DELIVERY_KEY, *month_cols)
        .agg(count("*").alias("lines"), F.sum("amount").alias("amount"))
    )
    return (
        filter_by_orders(orders, order_totals)
        .groupBy(*month_cols)
        .agg(
            months_between("order_month", "service_month")
            .cast("int")
            .alias("months_late"),
            count("*").alias("order_count"),
            F.sum("lines").alias("line_count"),
            total("amount").alias("valor_total_gerado"),
        )
    )
