"""Tests that approximations stay within their error bounds and models generalize to unseen data."""

from bisect import bisect_left, bisect_right
from datetime import datetime
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql.functions import col, count_if, lit, when

from billmill.jobs.scoring import FolderRecommender
from billmill.operators.digest import build_bloom_filter, screen
from billmill.operators.estimates import (
    PRICE_QUANTILES,
    estimate_client_counts,
    estimate_price_quantiles,
)
from billmill.plans import clients, quality
from billmill.plans.common_sql import (
    IS_IN_LEDGER,
    VALID_LEDGER,
    VALID_LINES,
    parse_amount,
    order_number,
)
from billmill.sources.tables import Table
from tests.support import make_extract_line, read_rows, run_sql, values, write_tables

PRICE = parse_amount("valor_unitario")


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_keyed_by_first_column(data_dir, sql):
    return {
        key: rest
        for key, *rest in (row.values() for row in run_sql(data_dir, sql).to_pylist())
    }


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = query_keyed_by_first_column(
        data_dir,
        f"""SELECT codigo_cliente, count(*) AS lines, count(DISTINCT {order_number()}) AS orders,
            count(DISTINCT id_equipamento) FROM extract_lines WHERE codigo_cliente IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        client_code: counts
        for client_code, *counts in quality.approx_client_counts(
            spark, data_dir
        ).collect()
    }
    assert actual.keys() == exact.keys()
    for client_code, (line_count, *estimates) in actual.items():
        assert line_count == exact[client_code][0]
        assert estimates == pytest.approx(exact[client_code][1:], rel=0.05)


def test_approx_distinct_counts_for_high_cardinality_and_all_null_groups(spark):
    nullable_id = when(col("id") > 0, (col("id") % 150_000).cast("string"))
    client_code = when(col("id") > 0, "huge").otherwise("blank")
    lines_df = spark.range(300_001).select(client_code, nullable_id, nullable_id)
    blank_row, huge_row = values(
        estimate_client_counts(
            lines_df.toDF("codigo_cliente", "pedido_faturamento", "id_equipamento")
        )
    )
    assert blank_row == ("blank", 1, 0, 0)
    assert huge_row[1:] == pytest.approx((300_000, 150_000, 150_000), rel=0.05)


def test_approx_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = query_keyed_by_first_column(
        data_dir,
        f"""SELECT produto, list(price ORDER BY price) FROM (SELECT produto, {PRICE} AS price FROM extract_lines)
        WHERE produto IS NOT NULL AND price IS NOT NULL GROUP BY ALL""",
    )
    actual = quality.approx_price_quantiles(spark, data_dir).collect()
    assert sorted(row.produto for row in actual) == sorted(exact)
    for row in actual:
        (prices,) = exact[row.produto]
        assert row.line_count == len(prices)
        for name, quantile in PRICE_QUANTILES.items():
            min_rank = bisect_left(prices, row[name]) + 1
            max_rank = bisect_right(prices, row[name])
            tolerance = 0.01 * len(prices) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(prices) <= max_rank + tolerance
            )


def test_approx_price_quantiles_for_high_volume_product(spark):
    lines_df = spark.range(500_000).select(
        lit("a").alias("produto"), col("id").cast("string").alias("valor_unitario")
    )
    actual = [float(price) for price in estimate_price_quantiles(lines_df).first()[2:]]
    assert actual == pytest.approx([25_000, 250_000, 475_000], abs=5000)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path, data_dir
):
    exact = query_keyed_by_first_column(
        data_dir, f"SELECT DISTINCT order_number, {IS_IN_LEDGER} FROM {VALID_LINES}"
    )
    actual = dict(quality.approx_order_prefilter(spark, data_dir, tmp_path).collect())
    assert actual.keys() == exact.keys()
    assert all(actual[order] for order, (is_stored,) in exact.items() if is_stored)
    false_positive_flags = [
        actual[order] for order, (is_stored,) in exact.items() if not is_stored
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5
    order_count = run_sql(
        data_dir, f"SELECT DISTINCT order_number FROM {VALID_LEDGER}"
    ).num_rows
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        <= 2 * order_count + 1024
    )


@pytest.mark.parametrize("count", [0, 1, 200_000])
def test_bloom_filter_accuracy_across_sizes(spark, count):
    orders_df = spark.range(count + 50_000).toDF("order_number")
    is_stored = col("order_number") < count
    candidates_df = screen(
        orders_df, build_bloom_filter(orders_df.filter(is_stored), count)
    ).filter("maybe_stored")
    true_positives, false_positives = candidates_df.agg(
        count_if(is_stored), count_if(~is_stored)
    ).first()
    assert true_positives == count
    assert false_positives <= 500


def test_folder_model_accuracy_on_held_out_months(spark, tmp_path, large_dir):
    labels = {
        row["choice_id"]: row["folder_id"]
        for row in read_rows(large_dir, "folder_choices")
    }
    predictions = values(
        clients.folder_match_model(spark, large_dir, tmp_path),
        "choice_id",
        "predicted_folder_id",
    )
    correct = [
        folder_id == labels[choice_id]
        for choice_id, folder_id in predictions
        if labels[choice_id] is not None
    ]
    assert sum(correct) / len(correct) >= 0.85
    assert values(Table(spark, tmp_path / "filing_accuracy").read()) == [
        (len(correct), sum(correct) / len(correct))
    ]


def test_folder_model_learns_aliases_without_label_leakage(spark, tmp_path):
    # "Zeta" is at edit distance 1 from "Beta". "Omicron" has no close match, and its only valid label is held out.
    train_rows = [("Alfanumeria Obras Ltda", 1)] * 3 + [
        ("Beta Ltda", 2),
        ("Omicron", 99),
        ("Omicron", None),
        (None, 2),
    ]
    test_rows = [("ALFANUMRIA SAÚDE", 2)] * 9 + [
        ("gama sa", 2),
        ("Omicron", 2),
        ("Zeta", 3),
        ("", 2),
        (None, 2),
    ]
    dated_rows = [(*choice, 5) for choice in train_rows] + [
        (*choice, 6) for choice in test_rows
    ]
    choices = [
        {
            "choice_id": n,
            "client_name": name,
            "folder_id": folder_id,
            "filed_at": datetime(2024, month, 1),
        }
        for n, (name, folder_id, month) in enumerate(dated_rows)
    ]
    folders = [
        {"folder_id": n, "folder_name": name}
        for n, name in enumerate(["Conta 17", "BETA", "Gama"], 1)
    ]
    data_dir = write_tables(tmp_path, folder_choices=choices, client_folders=folders)
    predictions_df = clients.folder_match_model(spark, data_dir, tmp_path)
    expected = [
        ("", 1),
        *[("ALFANUMRIA SAÚDE", 1)] * 9,
        ("Omicron", 1),
        ("Zeta", 2),
        ("gama sa", 3),
    ]
    assert values(predictions_df, "client_name", "predicted_folder_id") == expected

    suggestions_df = FolderRecommender(spark, tmp_path).suggest(
        spark.createDataFrame([("GAMA S/A",)], ["client_name"])
    )
    assert values(suggestions_df) == [("GAMA S/A", 3)]


def test_price_model_accuracy_on_new_lines(spark, tmp_path, large_dir):
    predictions = quality.unit_price_model(spark, large_dir, tmp_path).collect()
    new_lines = run_sql(
        large_dir,
        f"SELECT file_id, row_no FROM {VALID_LINES} WHERE NOT {IS_IN_LEDGER} AND {PRICE} > 0",
    )
    assert sorted(row[:2] for row in predictions) == sorted(
        tuple(row.values()) for row in new_lines.to_pylist()
    )
    median_error = median(
        abs(row.expected_price / float(row.valor_unitario) - 1) for row in predictions
    )
    assert median_error <= 0.05
    metrics = Table(spark, tmp_path / "price_errors").read().first()
    assert metrics.median_relative_error == pytest.approx(median_error, abs=0.002)


@pytest.mark.parametrize("trained", [True, False])
def test_price_model_handles_unseen_products(spark, tmp_path, trained):
    train_rows = [
        ("A", "30,00"),
        ("A", "30,00"),
        ("A", "3.000,00"),
        ("A", "-5"),
        *[("B", "60,00")] * 4,
    ]
    test_rows = [
        ("A", "90,00"),
        ("A", "90,01"),
        ("A", "10,00"),
        ("A", "9,99"),
        ("C", "1"),
        (None, "60"),
    ]
    test_rows += [("A", "0"), ("A", "x")]
    ledger = [
        {"id": n, "produto": product, "valor_unitario": price}
        for n, (product, price) in enumerate(train_rows)
    ]
    lines = [
        make_extract_line(1, n, "7", produto=product, valor_unitario=price)
        for n, (product, price) in enumerate(test_rows)
    ]
    data_dir = write_tables(
        tmp_path, billed_ledger=ledger * trained, extract_lines=lines
    )
    actual = values(quality.unit_price_model(spark, data_dir))
    expected = [
        (30, False),
        (30, True),
        (30, False),
        (30, True),
        (60, True),
        (60, False),
    ]
    assert [row[3:] for row in actual] == (expected if trained else [(None, False)] * 6)
    assert actual[1][2] == Decimal("90.01")
