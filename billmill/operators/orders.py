"""Order operations on extracts: validating order numbers, detecting new orders, and selecting their lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from billmill.functions.dates import month_key
from billmill.functions.numbers import is_order_number, order_number, integer_part
from billmill.functions.paths import PROCESSED, is_data_file, workbook_name
from billmill.functions.text import ascii_form, file_form
from billmill.operators.joins import join_lookup
from billmill.operators.latest import keep_latest_with_aggregates

LINE_KEY = ("file_id", "row_no")
DELIVERY_KEY = ("file_id", "order_number")
NATURAL_KEY = ("order_number", "id_equipamento")


def filter_valid_orders(df: DataFrame) -> DataFrame:
    """Keep rows with a valid order number and add the parsed value as ``order_number``."""
    valid_df = df.filter(is_order_number("pedido_faturamento"))
    return valid_df.withColumn("order_number", integer_part("pedido_faturamento"))


def filter_invalid_orders(df: DataFrame) -> DataFrame:
    """Return the rows that :func:`filter_valid_orders` drops."""
    return df.filter(~is_order_number("pedido_faturamento").eqNullSafe(True))


def get_order_numbers(df: DataFrame) -> DataFrame:
    """Return the distinct valid order numbers in extract, ledger or report lines."""
    return filter_valid_orders(df).select("order_number").distinct()


def filter_not_in_ledger(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep rows whose ``order_number`` is not in the ledger."""
    return join_lookup(df, get_order_numbers(ledger), ["order_number"], "left_anti")


def filter_in_ledger(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep rows whose ``order_number`` is in the ledger."""
    return join_lookup(df, get_order_numbers(ledger), ["order_number"], "left_semi")


def contains_order(ledger: DataFrame, number: int) -> bool:
    """Return whether the ledger contains the given order. The scan stops at the first match."""
    return not ledger.filter(order_number("pedido_faturamento") == number).isEmpty()


def flag_in_ledger(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a non-null ``in_ledger`` flag indicating whether the row's order is in the ledger."""
    ledger_orders = get_order_numbers(ledger).withColumn("in_ledger", lit(True))
    return join_lookup(df, ledger_orders, ["order_number"], "left").fillna(
        {"in_ledger": False}
    )


def filter_accepted_files(files: DataFrame) -> DataFrame:
    """Keep inbox files that are extracts, excluding lock files and other formats."""
    return files.filter(is_data_file("file_name"))


def filter_rows_by_accepted_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Keep rows whose ``file_id`` belongs to an accepted file."""
    return join_lookup(
        df, filter_accepted_files(files).select("file_id"), ["file_id"], "left_semi"
    )


def aggregate_orders_per_file(lines: DataFrame) -> DataFrame:
    """Return one row per file and valid order, with its ``line_count`` and the ``client_name`` from its first line."""
    return (
        filter_valid_orders(lines)
        .groupBy(*DELIVERY_KEY)
        .agg(
            count("*").alias("line_count"),
            min_by("nome_do_cliente", "row_no").alias("client_name"),
        )
    )


def get_first_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per order from the earliest accepted file containing it, with its report folder and file name.

    Duplicates of an order in later files are ignored.
    """
    file_months = filter_accepted_files(files).select(
        "file_id", month_key("received_at").alias("month_year")
    )
    first_file_aggs = (
        min_by(name, "file_id").alias(name)
        for name in ("line_count", "client_name", "month_year")
    )
    return (
        join_lookup(aggregate_orders_per_file(lines), file_months, ["file_id"])
        .groupBy("order_number")
        .agg(F.min("file_id").alias("file_id"), *first_file_aggs)
        .withColumn("client_folder", file_form("client_name"))
        .withColumn("output_name", workbook_name("order_number", "client_folder"))
    )


def get_new_orders(files: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the orders from :func:`get_first_deliveries` that are not in the ledger."""
    return get_first_deliveries(files, lines).join(
        get_order_numbers(ledger), "order_number", "left_anti"
    )


def filter_by_orders(orders: DataFrame, df: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep rows that match ``orders`` on ``file_id`` and ``order_number``, adding ``extra_cols`` from ``orders``."""
    return join_lookup(
        df,
        orders.select(*DELIVERY_KEY, *extra_cols),
        DELIVERY_KEY,
        "inner" if extra_cols else "left_semi",
    )


def get_order_lines(orders: DataFrame, lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each order's lines from its source file, with ``order_number`` and ``extra_cols`` from ``orders``."""
    return filter_by_orders(orders, filter_valid_orders(lines), *extra_cols)


def get_new_order_lines(
    files: DataFrame, lines: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the lines of the orders from :func:`get_new_orders`."""
    return get_order_lines(get_new_orders(files, lines, ledger), lines)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the latest valid line per order and equipment id, with the number of occurrences in ``copies``.

    Lines with a null equipment id are never duplicates, so their position is added to the deduplication key.
    """
    fallback_key = when(col("id_equipamento").isNull(), struct(*LINE_KEY))
    keyed_lines = filter_valid_orders(lines).withColumn("_own", fallback_key)
    return keep_latest_with_aggregates(
        keyed_lines, [*NATURAL_KEY, "_own"], LINE_KEY, copies=count("*")
    ).drop("_own")


def order_outputs(
    lines: DataFrame, manual_clients: Sequence[str], prefix: str = "projeto"
) -> DataFrame:
    """Return one row per order across all files, with its output name and a ``by_hand`` flag for ``manual_clients``."""
    first_client_name = min_by("nome_do_cliente", struct(*LINE_KEY))
    return (
        filter_valid_orders(lines)
        .groupBy("order_number")
        .agg(first_client_name.alias("client_name"), count("*").alias("line_count"))
        .withColumn(
            "output_name",
            workbook_name(lit(prefix), "order_number", ascii_form("client_name")),
        )
        .withColumn(
            "by_hand", col("client_name").isin(list(manual_clients)).eqNullSafe(True)
        )
    )


def _count_order_lines(lines: DataFrame) -> DataFrame:
    """Count lines per file and order, grouping invalid order numbers under a null ``order_number``."""
    return lines.groupBy(
        "file_id", order_number("pedido_faturamento").alias("order_number")
    ).agg(count("*").alias("lines"), count("pedido_faturamento").alias("keyed"))


def compute_file_counts(
    files: DataFrame, lines: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Count lines, orders and new orders for every listed file, without deduplicating across files."""
    is_valid = col("order_number").isNotNull()
    counts = (
        flag_in_ledger(_count_order_lines(lines), ledger)
        .groupBy("file_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("keyed").alias("keyed_count"),
            F.sum(when(is_valid, col("lines"))).alias("valid_count"),
            count_if(is_valid).alias("order_count"),
            count_if(is_valid & ~col("in_ledger")).alias("new_order_count"),
        )
    )
    return (
        files.select("file_id", "file_name").join(counts, "file_id", "left").fillna(0)
    )


def count_line_outcomes(
    files: DataFrame, lines: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Count each file's lines by ingestion outcome: ignored, rejected, already stored, resent or accepted."""
    accepted_files = filter_accepted_files(files).select(
        "file_id", col("file_id").alias("accepted_id")
    )
    counts = join_lookup(_count_order_lines(lines), accepted_files, ["file_id"], "left")
    orders = flag_in_ledger(
        counts.groupBy("order_number").agg(F.min("accepted_id").alias("first_id")),
        ledger,
    )
    outcome = (
        when(col("accepted_id").isNull(), "ignored")
        .when(col("order_number").isNull(), "rejected")
        .when(col("in_ledger"), "stored")
        .when(col("first_id") < col("file_id"), "resent")
        .otherwise("accepted")
    )
    outcome_aggs = (
        F.sum(when(col("fate") == name, col("lines")).otherwise(0)).alias(name)
        for name in ("ignored", "rejected", "stored", "resent", "accepted")
    )
    classified = join_lookup(counts, orders, ["order_number"], "left").withColumn(
        "fate", outcome
    )
    return classified.groupBy("file_id").agg(
        F.sum("lines").alias("lines_in"), *outcome_aggs
    )


def get_archive_outcomes(files: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Label each file as ``archived``, ``replaced`` by a later file with the same name, or ``left`` in the inbox."""
    latest_ids = processed_files.groupBy("file_name").agg(
        F.max("file_id").alias("newest_id")
    )
    archived = join_lookup(processed_files, latest_ids, ["file_name"]).select(
        "file_id",
        when(col("newest_id") > col("file_id"), "replaced")
        .otherwise("archived")
        .alias("outcome"),
        concat(lit(f"{PROCESSED}/"), "file_name").alias("archive_path"),
    )
    return (
        files.select("file_id", "file_name")
        .join(archived, "file_id", "left")
        .fillna({"outcome": "left"})
    )
