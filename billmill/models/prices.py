"""Learn typical unit prices from the ledger and flag price outliers in new lines.

The model stores median prices at several levels of granularity. A line's expected price is the median
of its most specific group in the model. Medians make the model robust to mistyped ledger prices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    substring_index,
    trim,
)

from billmill.functions.numbers import parse_amount
from billmill.operators.joins import join_lookup

OUTLIER_FACTOR = 3
MEDIAN_ACCURACY = 1000

# Minimum number of lines required to use the median for a product and contract term.
MIN_LINES_PER_TERM = 5


def _group_keys_by_level() -> dict[str, Column]:
    """Return the grouping key for each model level, most specific first. A key is null if any of its inputs is."""
    return {
        "product_term": concat("produto", lit("\t"), "prazo_do_contrato"),
        "product": col("produto"),
        "equipment_kind": substring_index(trim("equipamento"), " ", 1),
        "all": lit(""),
    }


def filter_priced_lines(lines: DataFrame) -> DataFrame:
    """Parse the unit price into ``price`` and keep the lines where it is positive."""
    return lines.withColumn("price", parse_amount("valor_unitario")).filter("price > 0")


def train_price_model(ledger: DataFrame) -> DataFrame:
    """Compute each group's approximate median price. Return ``level``, ``group``, ``lines`` and ``usual_price``."""
    level_keys = (
        struct(lit(level).alias("level"), key.alias("group"))
        for level, key in _group_keys_by_level().items()
    )
    median = percentile_approx(col("price").cast("double"), 0.5, MEDIAN_ACCURACY)
    return (
        filter_priced_lines(ledger)
        .select("price", inline(array(*level_keys)))
        .filter(col("group").isNotNull())
        .groupBy("level", "group")
        .agg(count("*").alias("lines"), median.alias("usual_price"))
        .filter((col("level") != "product_term") | (col("lines") >= MIN_LINES_PER_TERM))
    )


def flag_price_outliers(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``expected_price`` and the outlier flag ``suspect`` to the lines from :func:`filter_priced_lines`."""
    priced_lines = filter_priced_lines(lines)
    group_keys = _group_keys_by_level()
    for level, key in group_keys.items():
        medians = model.filter(col("level") == level).select(
            "group", col("usual_price").alias(level)
        )
        if level == "all":
            priced_lines = priced_lines.withColumn(
                level, medians.select(F.max(level)).scalar()
            )
        else:
            priced_lines = join_lookup(
                priced_lines.withColumn("group", key), medians, ["group"], "left"
            )
    price = col("price").cast("double")
    expected = coalesce(*group_keys)
    is_outlier = (price > expected * OUTLIER_FACTOR) | (
        price < expected / OUTLIER_FACTOR
    )
    return priced_lines.select(
        *lines.columns,
        "price",
        expected.alias("expected_price"),
        is_outlier.eqNullSafe(True).alias("suspect")
    )


def price_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the counts of ``lines`` and ``suspects``, and the ``median_relative_error``."""
    relative_error = F.abs(col("expected_price") - col("price")) / col("price")
    return predictions.agg(
        count("*").alias("lines"),
        count_if("suspect").alias("suspects"),
        percentile_approx(relative_error, 0.5, MEDIAN_ACCURACY).alias(
            "median_relative_error"
        ),
    )
