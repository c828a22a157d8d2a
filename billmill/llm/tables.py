"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from billmill.schema import require_columns
from billmill.sources.inputs import get_input_path

# Columns required by the operators. Extra columns are allowed.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "source"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all its columns, reporting any missing required columns."""
    df = spark.read.parquet(get_input_path(data_dir, table_name))
    require_columns(df, REQUIRED_COLUMNS[table_name])
    return df
