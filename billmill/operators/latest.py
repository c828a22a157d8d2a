"""Deduplication to the latest row per key. Rows are reduced map-side, so hot keys do not skew the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, max_by, row_number, struct


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, treating nulls as oldest.

    Spark rewrites the rank filter as a window group limit, which it applies before and after the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def keep_latest_with_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like :func:`keep_latest`, but also compute ``aggregates`` over all rows of each key in the same shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        df.groupBy(*keys)
        .agg(latest, *agg_exprs)
        .select(*keys, "_latest.*", *aggregates)
    )
