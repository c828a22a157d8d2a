"""Aggregations for the summary sheet: line counts, ordered and invoiced amounts by project, site and contract.

Summaries are built from *partial aggregates*: rows with the three summary keys, a ``line_count`` and
both amounts. A partial aggregate can be a detail line, a subtotal or a row of an earlier summary. This
allows lines to be pre-aggregated before joins and stored summaries to be updated incrementally with new orders.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit, when

from billmill.functions.numbers import format_brl, total
from billmill.schema import SUMMARY_AMOUNT_FIELDS, SUMMARY_KEYS


def to_partial_aggregates(detail: DataFrame) -> DataFrame:
    """Convert each report detail line to a partial aggregate."""
    return detail.withColumnRenamed(
        "vlr_total_faturamento", "valor_total_faturado"
    ).withColumn("line_count", lit(1))


def compute_subtotals(detail: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate detail lines by ``group_keys``, project, site and contract, keeping null keys."""
    return (
        to_partial_aggregates(detail)
        .groupBy(*group_keys, *SUMMARY_KEYS)
        .agg(*_sum_expressions())
    )


def summarize(partials: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate by ``group_keys``, project, site and contract, excluding rows with a null summary key."""
    return (
        partials.filter(_has_summary_keys())
        .groupBy(*group_keys, *SUMMARY_KEYS)
        .agg(*_sum_expressions())
    )


def summarize_with_totals(
    partials: DataFrame,
    group_keys: Sequence[str] = (),
    extra_measures: Sequence[str] = (),
) -> DataFrame:
    """Return :func:`summarize` results as ``GROUP`` rows plus a ``TOTAL`` row per ``group_keys``, in one shuffle.

    A report whose rows are all excluded still gets a zero total. ``TOTAL`` rows in the input have null summary
    keys, so they are not double-counted. ``extra_measures`` are summed over all rows, including excluded ones.
    """
    has_keys = _has_summary_keys()
    measures = (
        when(has_keys, col(name)).otherwise(0).alias(name)
        for name in ("line_count", *SUMMARY_AMOUNT_FIELDS)
    )
    partials = partials.select(*group_keys, *SUMMARY_KEYS, *measures, *extra_measures)
    if not group_keys:
        # Grouping sets produce no grand total for an empty input, so add a placeholder row with a zero count.
        placeholder = partials.sparkSession.range(1, numPartitions=1).select(
            lit(0).alias("line_count")
        )
        partials = partials.unionByName(placeholder, allowMissingColumns=True)
    row_kind = when(grouping(SUMMARY_KEYS[0]) == 1, "TOTAL").otherwise("GROUP")
    return (
        partials.groupingSets(
            [[*group_keys, *SUMMARY_KEYS], list(group_keys)], *group_keys, *SUMMARY_KEYS
        )
        .agg(
            row_kind.alias("row_kind"),
            *_sum_expressions(),
            *(F.sum(name).alias(name) for name in extra_measures),
        )
        .filter((col("row_kind") == "TOTAL") | has_keys)
        .select(
            *group_keys,
            "row_kind",
            *SUMMARY_KEYS,
            "line_count",
            *SUMMARY_AMOUNT_FIELDS,
            *extra_measures,
        )
    )


def with_formatted_amounts(summary: DataFrame) -> DataFrame:
    """Add the ordered and invoiced totals as BRL currency strings."""
    return summary.withColumns(
        {
            "gerado_text": format_brl("valor_total_gerado"),
            "faturado_text": format_brl("valor_total_faturado"),
        }
    )


def reconcile(partials: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Split each report's detail totals into the amounts included in and dropped from its summary."""
    has_keys = _has_summary_keys()
    dropped_count = F.sum(when(has_keys, 0).otherwise(col("line_count")))
    amount_totals = [
        total(when(condition, col(f"valor_total_{amount}"))).alias(f"{prefix}_{amount}")
        for amount in ("gerado", "faturado")
        for prefix, condition in (
            ("detail", lit(True)),
            ("summary", has_keys),
            ("dropped", ~has_keys),
        )
    ]
    return (
        partials.groupBy(*group_keys)
        .agg(
            F.sum("line_count").alias("line_count"),
            dropped_count.alias("dropped_count"),
            *amount_totals,
        )
        .withColumn(
            "balanced", (col("dropped_gerado") == 0) & (col("dropped_faturado") == 0)
        )
    )


def _has_summary_keys() -> Column:
    return reduce(operator.and_, (col(key).isNotNull() for key in SUMMARY_KEYS))


def _sum_expressions() -> list[Column]:
    return [
        F.sum("line_count").alias("line_count"),
        *(total(name).alias(name) for name in SUMMARY_AMOUNT_FIELDS),
    ]
