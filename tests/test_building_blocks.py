"""Edge-case tests for joins, row numbering, graph algorithms and interval overlaps against Python references."""

import random
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from billmill.operators.equipment import find_double_billing
from billmill.operators.graphs import find_connected_components, find_terminal_nodes
from billmill.operators.joins import anti_join_history, join_lookup, join_salted
from billmill.operators.numbering import number_lines
from tests.support import values


def test_null_safe_lookup_join_is_opt_in(spark):
    df = spark.createDataFrame([(None,), (1,)], "key int")
    assert values(join_lookup(df, df, ["key"])) == [1]
    assert values(join_lookup(df, df, ["key"], null_is_key=True)) == [None, 1]


def test_anti_join_keeps_batch_rows_missing_from_history(spark):
    batch_df = spark.createDataFrame([(None,), (1,), (2,), (2,)], "key int")
    history_df = spark.createDataFrame([(None,), (1,), (1,), (3,)], "key int")
    assert values(anti_join_history(batch_df, history_df, ["key"])) == [None, 2, 2]


@pytest.mark.parametrize(
    ("probes_per_salt", "partners_per_salt"), [(100, 4), (3, 100), (3, 4), (100, 100)]
)
def test_salted_join_matches_unsalted_join(spark, probes_per_salt, partners_per_salt):
    left_df = spark.range(30).select((col("id") % 3).alias("key"), col("id").alias("a"))
    right_df = spark.range(40).select(
        (col("id") > 1).cast("bigint").alias("key"), col("id").alias("b")
    )
    joined_df = join_salted(
        left_df, right_df, ["key"], probes_per_salt, partners_per_salt
    )
    assert values(joined_df) == values(left_df.join(right_df, "key"))


@pytest.mark.parametrize(
    ("probe_count", "partner_count"), [(2000, 3), (3, 2000), (200, 200)]
)
def test_salted_join_spreads_hot_key_across_partitions(
    spark, probe_count, partner_count
):
    left_df = spark.createDataFrame(
        [("hot", n) for n in range(probe_count)], ["key", "a"]
    )
    right_df = spark.createDataFrame(
        [("hot", n) for n in range(partner_count)], ["key", "b"]
    )
    partition_counts_df = (
        join_salted(left_df, right_df, ["key"], 20, 20)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(values(partition_counts_df, "count")) < probe_count * partner_count / 3


def test_line_numbers_are_consecutive_across_full_id_range(spark):
    ids = [-(2**63), -(2**40), -1, 0, 1, 65535, 65536, 2**32, 2**48, 2**63 - 1]
    rows = [
        (group, file, row)
        for group in ("a", None)
        for file in ids
        for row in (-(2**31), -1, 0, 65536, 2**31 - 1)
    ]
    lines_df = spark.createDataFrame(
        random.Random(1).sample(rows, len(rows)),
        "group string, file bigint, row_no int",
    )
    line_numbers = {
        tuple(row[:3]): row.n
        for row in number_lines(lines_df, "file", "n", within=["group"]).collect()
    }
    assert [line_numbers[row] for row in rows] == [*range(1, 51)] * 2


def test_line_numbering_handles_single_large_file(spark):
    lines_df = spark.range(200_000).select(
        "id", lit(7).alias("file"), (col("id") * 3).cast("int").alias("row_no")
    )
    assert number_lines(lines_df, "file", "n").filter("n = id + 1").count() == 200_000


def test_terminal_nodes_with_long_chains_and_cycles(spark):
    rng = random.Random(2)
    edges = {node: node + 1 for node in range(70)} | {
        100 + node: 100 + (node + 1) % 8 for node in range(8)
    }
    edges |= {node: rng.randrange(200, 420) for node in range(200, 400)} | {
        90: 100,
        91: 92,
        92: 91,
    }

    def traverse(node):
        for hops in range(len(edges) + 1):
            if node not in edges:
                return node, hops
            node = edges[node]
        return None, None

    terminals_df = find_terminal_nodes(
        spark.createDataFrame(list(edges.items()), "node int, target int")
    )
    assert values(terminals_df) == [(node, *traverse(node)) for node in sorted(edges)]


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_in_path_star_and_random_graphs(spark, seed):
    rng = random.Random(seed)
    path = rng.sample(range(150), 150) if seed == 1 else range(150)
    edges = [
        *zip(path, path[1:]),
        *((999, node) for node in range(900, 960)),
        (998, 998),
    ]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)]
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components |= dict.fromkeys(merged, merged)
    components_df = find_connected_components(
        spark.createDataFrame(edges, "node int, other int")
    )
    assert values(components_df) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def test_double_billing_detects_overlaps_from_one_day_to_full_date_range(spark):
    rng = random.Random(3)
    periods = [("A", 1, date.min, date.max), ("B", 2, date(1969, 1, 1), date.max)]
    for _ in range(300):
        start = date(1965, 1, 1) + timedelta(rng.randrange(4000))
        end = start + timedelta(rng.choice([0, 1, 30, 31, 32, 33, 1023, 1024, 40_000]))
        periods.append((rng.choice("AAB"), rng.randrange(150), start, end))
    expected = {}
    for (equipment_id, a, a_start, a_end), (
        other_equipment_id,
        b,
        b_start,
        b_end,
    ) in combinations(sorted(periods), 2):
        overlap_days = (min(a_end, b_end) - max(a_start, b_start)).days + 1
        if (
            equipment_id == other_equipment_id
            and a != b
            and overlap_days > expected.get((equipment_id, a, b), 0)
        ):
            expected[equipment_id, a, b] = overlap_days
    rows = [
        (equipment_id, str(order), f"{a:%d/%m}/{a.year:04} a {b:%d/%m/%Y}")
        for equipment_id, order, a, b in periods
    ]
    history_df = spark.createDataFrame(
        rows, ["id_equipamento", "pedido_faturamento", "periodo_de_faturamento"]
    )
    assert values(find_double_billing(history_df)) == sorted(
        (*key, days) for key, days in expected.items()
    )
