"""Data quality checks on extracts, and reconciliation of extracts, the ledger and the filed reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    length,
    lit,
    max_by,
    posexplode,
    shiftright,
    struct,
    when,
)

from billmill.functions.dates import parse_date
from billmill.functions.numbers import is_order_number, parse_amount, total
from billmill.functions.text import PLACEHOLDERS, is_blank
from billmill.operators.orders import NATURAL_KEY, filter_valid_orders
from billmill.operators.share import get_filed_lines
from billmill.schema import (
    DATE_FIELDS,
    REPORT_AMOUNT_FIELDS,
    REPORT_FIELDS,
    REPORT_SOURCE_MAPPING,
    TOTAL,
)

# Limits a window partition over a range of ids, or of subranges, to a few million rows.
ID_RANGE_BITS = 21


def with_validation_errors(lines: DataFrame) -> DataFrame:
    """Add a ``faults`` array with the ``column_name``, ``value`` and ``reason`` of each value a report would lose."""
    checks = [
        (field, "missing", col(field).isNull())
        for field in ("pedido_faturamento", "projeto", "obra")
    ]
    checks.append(
        ("pedido_faturamento", "bad_order", ~is_order_number("pedido_faturamento"))
    )
    for field in (REPORT_SOURCE_MAPPING[name] for name in REPORT_AMOUNT_FIELDS):
        checks.append(
            (field, "bad_amount", ~is_blank(field) & parse_amount(field).isNull())
        )
    for field in (name for name in REPORT_FIELDS if name in DATE_FIELDS):
        checks.append(
            (field, "bad_date", ~is_blank(field) & parse_date(field).isNull())
        )

    def build_error(field: str, reason: str) -> Column:
        return struct(
            lit(field).alias("column_name"),
            col(field).alias("value"),
            lit(reason).alias("reason"),
        )

    errors = array(
        *(
            when(is_invalid, build_error(field, reason))
            for field, reason, is_invalid in checks
        )
    )
    return lines.withColumn("faults", array_compact(errors))


def validate_order_column(lines: DataFrame) -> DataFrame:
    """Check that the order column is non-empty on every line of each file. Supports streaming DataFrames."""
    empty_count = count_if(coalesce("pedido_faturamento", lit("")) == "")
    return (
        lines.groupBy("file_id")
        .agg(count("*").alias("line_count"), empty_count.alias("empty_orders"))
        .withColumn(
            "verdict", when(col("empty_orders") == 0, "ok").otherwise("empty_orders")
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the null, placeholder, empty and distinct counts and the maximum length of each string column.

    The table is scanned once. Values are pre-aggregated and then shuffled by column and value,
    so neither a whole column nor a frequent value is skewed onto one task.
    """
    column_names = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(list(columns))).alias("pos", "name")
    )
    value_counts = (
        df.select(posexplode(array(*columns)).alias("pos", "value"))
        .groupBy("pos", "value")
        .count()
    )
    value = col("value")

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    metrics = value_counts.groupBy("pos").agg(
        count_where(value.isNull()).alias("null_count"),
        count_where(value.isin(*PLACEHOLDERS)).alias("placeholder_count"),
        count_where(value == "").alias("empty_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
    )
    count_columns = ["null_count", "placeholder_count", "empty_count", "distinct_count"]
    profile = column_names.join(metrics, "pos", "left").fillna(0, count_columns)
    return profile.select(
        col("name").alias("column_name"), *count_columns, "max_length"
    )


def _with_order_amounts(df: DataFrame) -> DataFrame:
    return filter_valid_orders(df).withColumn(
        "amount", parse_amount("vlr_total_pedido")
    )


def find_ledger_drift(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ledger orders whose line count or ordered amount differs from their latest extract."""
    extract_totals = (
        _with_order_amounts(lines)
        .groupBy("order_number", "file_id")
        .agg(count("*").alias("lines"), total("amount").alias("amount"))
        .groupBy("order_number")
        .agg(
            F.max("file_id").alias("file_id"),
            max_by("lines", "file_id").alias("extract_count"),
            max_by("amount", "file_id").alias("extract_total"),
        )
    )
    ledger_totals = (
        _with_order_amounts(ledger)
        .groupBy("order_number")
        .agg(count("*").alias("ledger_count"), total("amount").alias("ledger_total"))
    )
    return (
        extract_totals.join(ledger_totals, "order_number")
        .filter("extract_count != ledger_count OR extract_total != ledger_total")
        .select(
            "order_number",
            "file_id",
            "extract_count",
            "ledger_count",
            "extract_total",
            "ledger_total",
        )
        .withColumn(
            "difference", (col("extract_total") - col("ledger_total")).cast(TOTAL)
        )
    )


def find_resent_files(files: DataFrame) -> DataFrame:
    """Pair each resent ``file_id`` with the ``previous_file_id`` that has the same file name.

    Partitioning by name alone would put all files of a fixed-name export in one window partition. To avoid
    that skew, link consecutive files within id ranges, then link range boundaries within successively wider ranges.
    """
    bounds = files.select(
        "file_name", col("file_id").alias("first"), col("file_id").alias("last")
    )
    links = []
    for id_range in (
        shiftright("first", ID_RANGE_BITS),
        shiftright("first", 2 * ID_RANGE_BITS),
        lit(0),
    ):
        bounds = bounds.withColumn("range", id_range)
        previous_id = lag("last").over(
            Window.partitionBy("file_name", "range").orderBy("first")
        )
        links.append(
            bounds.select(
                col("first").alias("file_id"), previous_id.alias("previous_file_id")
            )
        )
        bounds = bounds.groupBy("file_name", "range").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    return reduce(DataFrame.union, links).filter(col("previous_file_id").isNotNull())


def diff_resent_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the amounts that each resent file ``added``, ``removed`` or ``changed``, by order and equipment id."""
    file_pairs = find_resent_files(files).select(
        col("file_id").alias("resent_id"),
        "previous_file_id",
        explode(array("file_id", "previous_file_id")).alias("file_id"),
    )
    paired_lines = _with_order_amounts(
        lines.filter(col("id_equipamento").isNotNull()).join(file_pairs, "file_id")
    )

    def sum_file_amount(file_column: str) -> Column:
        return F.sum(
            when(col("file_id") == col(file_column), coalesce("amount", lit(0)))
        ).cast(TOTAL)

    old = col("old_amount")
    new = col("new_amount")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        paired_lines.groupBy("resent_id", "previous_file_id", *NATURAL_KEY)
        .agg(
            sum_file_amount("previous_file_id").alias("old_amount"),
            sum_file_amount("resent_id").alias("new_amount"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            col("resent_id").alias("file_id"),
            *NATURAL_KEY,
            "previous_file_id",
            change_kind.alias("change_kind"),
            old,
            new
        )
    )


def check_report_coverage(
    ledger: DataFrame, share: DataFrame, report_lines: DataFrame
) -> DataFrame:
    """Check that each stored or filed order has exactly one report, with the same line count as the ledger."""
    ledger_counts = (
        filter_valid_orders(ledger)
        .groupBy("order_number")
        .agg(count("*").alias("ledger_count"))
    )
    counts_per_report = (
        filter_valid_orders(report_lines).groupBy("share_id", "order_number").count()
    )
    filed_counts = (
        get_filed_lines(share, counts_per_report)
        .groupBy("order_number")
        .agg(F.sum("count").alias("report_count"), count("*").alias("file_count"))
    )
    status = (
        when(col("file_count") == 0, "no_report")
        .when(col("ledger_count") == 0, "no_ledger")
        .when(col("file_count") > 1, "filed_twice")
        .when(col("ledger_count") != col("report_count"), "lines_differ")
        .otherwise("ok")
    )
    return (
        ledger_counts.join(filed_counts, "order_number", "full")
        .fillna(0)
        .withColumn("status", status)
    )
