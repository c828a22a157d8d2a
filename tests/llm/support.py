"""Small test corpora and helpers. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = "ba be bo da de di ka ke ko la le li lo ma me mi na ne no ra re ri ro sa se so ta te ti to va ve".split()

# Covers nulls in every column, blank texts, a duplicate row, a duplicate id, non-BMP characters and a long text.
EDGE_CASE_ROWS = [
    (9001, None, "web"),
    (9002, "", None),
    (9003, " \t\n ", "web"),
    (None, "a text without an id", "web"),
    (None, None, None),
    (9004, "the same row twice", "books"),
    (9004, "the same row twice", "books"),
    (9005, "one id with one text", "books"),
    (9005, "one id with quite another text", "web"),
    (9006, "İstanbul \U0001f600 straße\x00 日本語のテキスト", "books"),
    (9007, " ".join(f"long{n % 5003}" for n in range(120_000)), "web"),
]

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = "size copies draw fingerprint row row_key term score word _key0 _CONTENT0 a.b".split()


def generate_text(rng: Random, word_count: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(word_count)
    )


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text, source)`` tuples. ``source`` defaults to ``web`` if omitted."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, (*row, "web"))) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def with_clashing_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_columns_preserved(result_df, source_df):
    """Assert that the result starts with the source columns and that the clashing columns keep their values."""
    assert result_df.columns[: len(source_df.columns)] == source_df.columns
    rows = result_df.collect()
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
