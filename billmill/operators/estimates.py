"""Single-pass approximate aggregations using mergeable sketches, whose size is bounded regardless of group size."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
    xxhash64,
)

from billmill.functions.numbers import order_number, parse_amount
from billmill.schema import AMOUNT_TYPE

# 2**13 HyperLogLog registers give a standard error near 1.2%; small sets are counted almost exactly.
HLL_LG_CONFIG_K = 13

# The KLL sketch is exact up to this many values; beyond that, the rank error is about 0.3%.
KLL_SKETCH_SIZE = 1000

PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_client_counts(lines: DataFrame) -> DataFrame:
    """Return the exact line count and approximate distinct order and equipment counts per client."""

    def estimate_distinct(value: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(value, HLL_LG_CONFIG_K))

    # Hash the ids because the sketch ignores empty strings, which must count as a value here.
    equipment_hash = when(col("id_equipamento").isNotNull(), xxhash64("id_equipamento"))
    return (
        lines.filter(col("codigo_cliente").isNotNull())
        .select(
            "codigo_cliente",
            order_number("pedido_faturamento").alias("order"),
            equipment_hash.alias("equipment"),
        )
        .groupBy("codigo_cliente")
        .agg(
            count("*").alias("line_count"),
            estimate_distinct(col("order")).alias("approx_orders"),
            estimate_distinct(col("equipment")).alias("approx_equipment"),
        )
    )


def estimate_price_quantiles(lines: DataFrame) -> DataFrame:
    """Return the count of priced lines and the approximate 5th, 50th and 95th unit price percentiles per product.

    Prices are sketched as integer cents, so every quantile is exactly one of the product's prices.
    """
    cent = lit(Decimal("0.01"))
    quantiles = (
        (kll_sketch_get_quantile_bigint("sketch", lit(rank)) * cent)
        .cast(AMOUNT_TYPE)
        .alias(name)
        for name, rank in PRICE_QUANTILES.items()
    )
    return (
        lines.filter(col("produto").isNotNull())
        .select(
            "produto",
            (parse_amount("valor_unitario") * 100).cast("bigint").alias("cents"),
        )
        .groupBy("produto")
        .agg(
            count("cents").alias("line_count"),
            kll_sketch_agg_bigint("cents", KLL_SKETCH_SIZE).alias("sketch"),
        )
        .filter("line_count > 0")
        .select("produto", "line_count", *quantiles)
    )
