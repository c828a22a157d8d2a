"""Data quality queries: validate extracts and reconcile the extracts, ledger and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from billmill.jobs.quarantine import Quarantine
from billmill.jobs.scoring import OrderDigest, PriceAnomalyDetector
from billmill.operators import audits, quality
from billmill.operators.estimates import (
    estimate_client_counts,
    estimate_price_quantiles,
)
from billmill.operators.orders import (
    LINE_KEY,
    get_new_orders,
    filter_not_in_ledger,
    filter_valid_orders,
)
from billmill.schema import EXTRACT_FIELDS
from billmill.sources.inputs import read_input, read_inputs, read_full_extract_lines
from billmill.workspace import resolve_output_folder


def extract_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine extract lines whose values a report would silently drop, recording every failure reason.

    A line fails validation for a ``missing`` order, project or site, a ``bad_order``, a ``bad_amount``
    or a ``bad_date``. The ``checked_lines`` table contains each line once, marked clean or quarantined.
    Returns one row per line and failing column.
    """
    quarantine = Quarantine(
        spark, f"{resolve_output_folder(spark, output)}/checked_lines"
    )
    quarantine.sort_out(read_full_extract_lines(spark, data_dir))
    return quarantine.quarantined().select(*LINE_KEY, inline("faults"))


def extract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each inbox file for lines with an empty order number, so that a faulty export can be rerun."""
    return quality.validate_order_column(read_input(spark, data_dir, "extract_lines"))


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every extract column before a load, to detect changes in the ERP export.

    Returns each column's null, placeholder, empty string and exact distinct counts, and its maximum length.
    """
    return quality.profile_columns(
        read_input(spark, data_dir, "extract_lines"), EXTRACT_FIELDS
    )


def extract_ledger_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders that the ERP has re-exported with different line counts or amounts.

    Intake skips orders already in the ledger, so such corrections would go unnoticed. Each
    order's latest file is compared with its ledger rows by line count and ordered amount.
    """
    return quality.find_ledger_drift(
        *read_inputs(spark, data_dir, "extract_lines", "billed_ledger")
    )


def extract_resend_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff extracts that were resent under the same file name.

    Each file is compared with the previous file of the same name. Returns the (order, equipment)
    keys that were ``added``, ``removed`` or ``changed``, with the old and new ordered amounts.
    """
    return quality.diff_resent_files(
        *read_inputs(spark, data_dir, "extract_files", "extract_lines")
    )


def ledger_report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ledger orders and filed reports match one-to-one and have equal line counts.

    Returns each order from either side with its counts and the first ``status`` that applies:
    ``no_report``, ``no_ledger``, ``filed_twice``, ``lines_differ`` or ``ok``.
    """
    return quality.check_report_coverage(
        *read_inputs(spark, data_dir, "billed_ledger", "share_files", "report_lines")
    )


def line_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extract lines with inconsistent amounts before they reach the client.

    Unit price, gross amount and ordered amount are each recomputed from the line's other fields.
    Returns one row per line and amount where ``stated`` and ``expected`` differ by more than a cent.
    """
    return audits.find_amount_mismatches(read_input(spark, data_dir, "extract_lines"))


def misaddressed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new orders whose report would be filed under a client name that differs from most of their lines.

    A report is routed by the client on the order's first line, so a blank or misspelled name there
    excludes the whole order from the client's consolidation. Returns each such order's assigned
    folder and most frequent folder.
    """
    files, lines, ledger = read_inputs(
        spark, data_dir, "extract_files", "extract_lines", "billed_ledger"
    )
    return audits.find_misaddressed_orders(get_new_orders(files, lines, ledger), lines)


def approx_client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct order and equipment counts for each client in the extracts.

    Line counts are exact. The estimates use HyperLogLog sketches with about 1% error and need
    a single shuffle of sketches, whereas exact counts would shuffle every distinct value.
    """
    return estimate_client_counts(read_input(spark, data_dir, "extract_lines"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate unit price quantiles for each product, to help identify outliers.

    ``p05``, ``p50`` and ``p95`` are observed prices for the product, within 1% of the true rank.
    """
    return estimate_price_quantiles(read_input(spark, data_dir, "extract_lines"))


def approx_order_prefilter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prefilter incoming orders against a compact ledger digest, so that most new orders need no lookup.

    The digest uses 12 bits per stored order and is saved as ``order_digest``. ``maybe_stored`` has
    no false negatives and a false positive rate of about 0.4%.
    """
    lines, ledger = read_inputs(spark, data_dir, "extract_lines", "billed_ledger")
    digest = OrderDigest(spark, resolve_output_folder(spark, output))
    digest.build(ledger)
    return digest.screen(lines)


def unit_price_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a unit price model on the ledger and flag price anomalies in orders not yet stored.

    A line is ``suspect`` if priced above three times or below a third of its ``expected_price``. Writes
    ``price_model`` for later runs, the scored lines to ``price_checks`` and their error metrics to ``price_errors``.
    """
    lines, ledger = read_inputs(spark, data_dir, "extract_lines", "billed_ledger")
    detector = PriceAnomalyDetector(spark, resolve_output_folder(spark, output))
    detector.train(ledger)
    return detector.check(
        filter_not_in_ledger(filter_valid_orders(lines), ledger)
    ).withColumnRenamed("price", "valor_unitario")
