"""Tests that filtering wide rows by file position gives the same results as a regular join."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

from billmill.operators import places
from billmill.operators.latest import keep_latest
from billmill.sources.tables import KeyedTable
from billmill.workspace import materialize
from tests.support import shuffled_by_writes, values


@pytest.fixture
def wide(spark):
    text_exprs = (f"string(id + {n}) AS text{n}" for n in range(30))
    return materialize(
        spark.range(9000, numPartitions=2).selectExpr(
            "id", "nullif(id % 7, 0) AS key", *text_exprs
        ),
        "wide",
    )


def test_replacing_keys_does_not_shuffle_retained_rows(spark, tmp_path, wide):
    keyed_table = KeyedTable(spark, tmp_path, ["key"])
    keyed_table.put(wide)
    with shuffled_by_writes(spark) as shuffled_columns:
        keyed_table.put(wide.filter("id < 2"))
    assert values(keyed_table.read(), "id", "text29") == [
        (n, str(n + 29)) for n in range(9000) if n < 2 or n % 7 > 1
    ]
    assert "text29" not in shuffled_columns
    first_file = next(tmp_path.glob("data/_version=1/*/*.parquet"))
    assert pq.read_metadata(first_file).row_group(0).column(0).compression == "ZSTD"


def test_filter_distinguishes_rows_with_same_position(wide):
    exploded_df = wide.filter("id < 2").withColumn("copy", explode(lit([1, 2])))
    result = places.filter_by_position(
        exploded_df, ["id", "copy"], lambda df: keep_latest(df, ["id"], ["copy"])
    )
    assert values(result, "id", "copy") == [(0, 2), (1, 2)]


def test_filter_falls_back_when_max_blocks_is_exceeded(wide, monkeypatch):
    monkeypatch.setattr(places, "MAX_BLOCKS", 1)
    assert values(
        places.filter_by_position(wide, ["id"], lambda df: df.filter("id % 2 = 0")),
        "id",
    ) == [*range(0, 9000, 2)]
