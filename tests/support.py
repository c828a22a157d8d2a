"""Helpers for building small test inputs and comparing results."""

import re
import unicodedata
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.pandas.types import to_arrow_schema

from billmill.schema import INPUT_TABLES
from billmill.sources.layout import TableLayout


def make_arrow_table(name, rows):
    """Build the named input table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def write_tables(folder, **tables):
    """Write every input table to the folder as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir, name, *columns):
    return pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns) or None
    ).to_pylist()


def make_extract_file(file_id, name=None, month=1):
    received_at = datetime(2024, month, 5)
    return {
        "file_id": file_id,
        "file_name": name or f"{file_id}.xlsx",
        "received_at": received_at,
        "size_bytes": 1,
    }


def make_extract_line(file_id, row_no, order, **fields):
    defaults = {
        "nome_do_cliente": "ALFA S.A.",
        "projeto": "P",
        "obra": "1",
        "vlr_total_pedido": "10,00",
    }
    return {
        "file_id": file_id,
        "row_no": row_no,
        "pedido_faturamento": order,
        **defaults,
        **fields,
    }


def make_share_file(share_id, folder, name, day=1):
    timestamps = dict.fromkeys(("created_at", "modified_at"), datetime(2024, 1, day))
    return {
        "share_id": share_id,
        "folder": folder,
        "file_name": name,
        "size_bytes": 1,
        **timestamps,
    }


def values(df, *columns):
    """Collect DataFrame columns as a list of tuples (scalars for a single column), sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def with_injected_failure(df):
    """Add a filter that raises an error when the DataFrame is evaluated."""
    return df.where(raise_error(lit("made-up failure")).isNull())


def get_file_mtimes(folder):
    """Map each file under the folder, recursively, to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark, chosen):
    """Temporarily override the Spark session configuration. A value of None unsets the key."""

    def apply_conf(conf):
        for key, value in conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    original_conf = {key: spark.conf.get(key, None) for key in chosen}
    apply_conf(chosen)
    try:
        yield
    finally:
        apply_conf(original_conf)


@contextmanager
def shuffled_by_writes(spark):
    """Collect the names of columns shuffled by table writes, with automatic broadcast joins disabled."""
    shuffled_columns = set()
    original_writer = TableLayout.writer

    def visit(node):
        if node.nodeName() == "Exchange":
            shuffled_columns.update(node.schema().fieldNames())
        for index in range(node.children().size()):
            visit(node.children().apply(index))

    def spy_writer(layout, df):
        plan = df._jdf.queryExecution().executedPlan()
        visit(plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)
        return original_writer(layout, df)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), patch.object(
        TableLayout, "writer", spy_writer
    ):
        yield shuffled_columns


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that column names, types and rows match the DuckDB query result, ignoring row order."""

    def to_multiset(arrow_table):
        columns = (column.to_pylist() for column in arrow_table.columns)
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in zip(*columns)
        )

    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def reference_parse_amount(text):
    integer_part, comma, fraction = text.strip(" ").replace(".", "").rpartition(",")
    number = integer_part.replace(",", "") + "." + fraction if comma else fraction
    if re.fullmatch(r"-?[0-9]*\.?[0-9]*", number) and re.search("[0-9]", number):
        return Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


def reference_parse_date(text):
    try:
        return (
            datetime.strptime(text, "%d/%m/%Y").date()
            if re.fullmatch("[0-9/]{10}", text)
            else None
        )
    except ValueError:
        return None


def reference_field_name(header):
    normalized = header.lower().replace(" ", "_").replace(".", "").replace("-", "")
    return "".join(
        char
        for char in unicodedata.normalize("NFD", normalized)
        if not unicodedata.combining(char)
    )


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, right in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (left != right)
            )
    return row[-1]
