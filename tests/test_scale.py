"""Check physical plans for scalability: column pruning, no cross joins, and skew join handling."""

import re

import pytest
from pyspark.sql.functions import col, expr, md5, when

from billmill.operators.clients import enrich_client_data, join_register_as_of
from billmill.operators.joins import anti_join_history
from billmill.operators.latest import keep_latest
from billmill.operators.ledger import upsert_lines
from billmill.operators.numbering import number_lines
from billmill.operators.orders import (
    get_new_order_lines,
    filter_not_in_ledger,
    filter_valid_orders,
)
from billmill.operators.partitions import ensure_parallelism
from billmill.operators.sheets import validate_uploads
from billmill.plans import (
    clients,
    history,
    ledger,
    orders,
    quality,
    share,
    sheets,
    values,
)
from billmill.sources.inputs import read_input
from billmill.sources.workbook_writer import Sheet, write_workbooks
from tests.support import make_extract_file, settings, table

# Simulate large tables on small data: disable auto broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(df):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)", get_physical_plan(df))
    ]


@pytest.mark.parametrize(
    "query",
    [
        orders.billing_summary,
        orders.dedup_natural_key,
        orders.extract_row_accounting,
        ledger.billing_summary_total,
        share.accrued_billing,
        sheets.header_promotion,
        sheets.missing_columns,
        values.parse_br_number,
        values.parse_date_br,
        quality.extract_column_profile,
        quality.extract_resend_diff,
        clients.fuzzy_client_match,
        clients.sanitize_client_names,
        history.late_billing_by_month,
        history.equipment_billing_gaps,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, sample_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python",
        get_physical_plan(query(spark, sample_dir)),
    )


def test_scans_prune_unused_columns(spark, sample_dir):
    assert get_scanned_columns(orders.order_exists_flag(spark, sample_dir)) == [
        ["file_id", "pedido_faturamento"],
        ["pedido_faturamento"],
    ]


def test_summary_with_grand_total_uses_one_scan_and_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(ledger.billing_summary_total(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit.*10, Partial",
        get_physical_plan(history.top_clients_by_month(spark, sample_dir)),
    )


def test_keep_latest_drops_older_versions_before_shuffle(spark, sample_dir):
    register = read_input(spark, sample_dir, "client_register")
    assert re.search(
        r"WindowGroupLimit.*1, Partial",
        get_physical_plan(keep_latest(register, ["codigo_cliente"], ["record_id"])),
    )


@pytest.mark.parametrize(
    "query",
    [
        orders.billing_summary,
        orders.extract_counts,
        share.accrued_billing,
        share.reconcile_totals,
        quality.ledger_report_coverage,
        quality.misaddressed_orders,
        history.late_billing_by_month,
    ],
    ids=lambda query: query.__name__,
)
def test_lines_are_aggregated_before_shuffle(spark, sample_dir, query):
    with settings(spark, LARGE_SCALE_SETTINGS):
        stages = get_physical_plan(query(spark, sample_dir)).split("Exchange")
    line_scans = [stage for stage in stages if "_lines.parquet" in stage]
    assert line_scans and all(
        "Aggregate(" in stage.partition("FileScan")[0] for stage in line_scans
    )


def test_line_numbering_avoids_single_partition(spark, sample_dir):
    numbered_df = number_lines(
        read_input(spark, sample_dir, "report_lines"), "share_id", "n"
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_large_history_is_filtered_by_broadcast_semi_join_before_shuffle(spark):
    plan = get_physical_plan(
        anti_join_history(
            spark.range(10),
            spark.range(10**12).selectExpr("id % 999999999 AS id"),
            ["id"],
        )
    )
    from_join_to_scan = re.search(
        r"BroadcastHashJoin[^\n]*LeftSemi(.*)Range \(0, 1000000000000", plan, re.DOTALL
    )[1]
    assert "Exchange" not in from_join_to_scan


def test_ensure_parallelism_repartitions_only_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        ensure_parallelism(spark.range(100, numPartitions=cores), "id")
    )
    assert ensure_parallelism(
        spark.range(100, numPartitions=1), "id"
    ).rdd.getNumPartitions() == (cores if cores >= 4 else 1)


def skewed_lines(spark):
    """Generate skewed lines where a third of the rows share the same file, order and client."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    string_columns = (
        "pedido_faturamento",
        "codigo_cliente",
        "loja_cliente",
        "nome_do_cliente",
        "cnpj_do_cliente",
    )
    return spark.range(60_000, numPartitions=8).select(
        key.alias("file_id"),
        col("id").cast("int").alias("row_no"),
        md5(col("id").cast("string")).alias("email"),
        *(key.cast("string").alias(name) for name in string_columns),
    )


def anti_join(lines):
    return filter_not_in_ledger(
        filter_valid_orders(lines), lines.filter("row_no % 50 = 1 AND file_id > 0")
    )


def order_lines(lines):
    files = table(lines.sparkSession, "extract_files", [make_extract_file(0)])
    return get_new_order_lines(files, lines, lines.filter("row_no = 1"))


def register_lookup(lines):
    return enrich_client_data(
        lines,
        lines.filter("row_no < 900").selectExpr(
            "*", "row_no AS record_id", "row_no AS updated_at"
        ),
    )


def dated_register_lookup(lines):
    lines = lines.withColumn("day", expr("DATE '2024-01-01'"))
    register = lines.filter("row_no < 900").selectExpr(
        "*", "row_no AS record_id", "day AS updated_at"
    )
    return join_register_as_of(lines, "day", register)


def sheet_verdicts(lines):
    cell_expr = "if(row_no = 2, 'Pedido Faturamento', email)"
    sheet_df = lines.selectExpr(
        "file_id",
        "row_no",
        "'2-Resultado' AS sheet_name",
        f"array({cell_expr}) AS cells",
    )
    return validate_uploads(sheet_df, "file_id")


@pytest.mark.parametrize(
    "job",
    [anti_join, order_lines, register_lookup, dated_register_lookup, sheet_verdicts],
)
def test_hot_key_triggers_skew_join(spark, job):
    with settings(spark, LARGE_SCALE_SETTINGS):
        result = job(skewed_lines(spark))
        result.collect()
        assert "skew=true" in get_physical_plan(result)


def test_upsert_does_not_sort_or_shuffle_unchanged_rows(spark, sample_dir):
    ledger_df, lines = (
        read_input(spark, sample_dir, name)
        for name in ("billed_ledger", "extract_lines")
    )
    assert not re.search(
        "Sort|Exchange hash",
        get_physical_plan(upsert_lines(ledger_df, lines, highest_id=10**6)),
    )


def test_workbook_rows_are_rendered_after_shuffle(spark, tmp_path):
    df = spark.range(3).selectExpr("'a.xlsx' AS path", "string(id) AS name")
    post_shuffle, _, pre_shuffle = get_physical_plan(
        write_workbooks([Sheet("a", df, {"name": "N"}, ["name"])], str(tmp_path))
    ).partition("Exchange")
    assert (
        "inlineStr" in post_shuffle
        and "Range" in pre_shuffle
        and "inlineStr" not in pre_shuffle
    )
