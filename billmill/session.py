"""Spark session setup for the CLI and Spark settings for the library's writes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

MAX_NARROW_COLUMNS = 24

SPLITS_PER_CORE = 3

# Billing lines have 30 to 80 columns. At that width, whole-stage codegen emits a method so large
# that the JVM JIT-compiles it late or never, so fall back to per-expression codegen.
# Concurrent output writers avoid the sort before a write to a small number of partitions.
WIDE_ROW_SETTINGS = {
    "spark.sql.codegen.maxFields": str(MAX_NARROW_COLUMNS),
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

# Per-expression codegen builds every row before filtering. Whole-stage codegen is faster for selective filters.
FEW_WIDE_ROWS_SETTINGS = {"spark.sql.codegen.maxFields": "100"}

# Dictionary encoding is the most expensive part of writing wide rows. Zstandard compresses the same
# repeated values faster and produces smaller files. Row groups are capped because they cannot be split
# across tasks, and a default 128 MB row group would hold about two million lines.
WIDE_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "20000",
}

# Spark reads Parquet in batches of thousands of rows, which takes gigabytes when each row holds a whole file.
WHOLE_FILE_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "16"}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression slows down micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run generates more classes than the default cache size of 100, so later runs would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Isolated class loaders would make every stream recompile them too. No job adds classes to a session.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description at each AQE step, by default listing every column of every operator.
    "spark.sql.ui.explainMode": "simple",
    **WIDE_ROW_SETTINGS,
}


def build_session(
    app_name: str = "billmill", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with AQE enabled. The master and sizing come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_width(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core.

    Spark's default of 200 is meant for clusters, so it is ignored in local mode.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return num_cores
    return max(num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def get_scan_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that split a scan into several tasks per core to reduce idle time from stragglers."""
    return {
        "spark.sql.files.minPartitionNum": str(
            SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
        )
    }


def is_wide(rows: DataFrame) -> bool:
    """Return whether ``rows`` has more than ``MAX_NARROW_COLUMNS`` columns, as billing lines do."""
    return len(rows.columns) > MAX_NARROW_COLUMNS


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer, applying ``WIDE_FILE_OPTIONS`` if ``rows`` is wide and no session codec is set."""
    has_codec = (
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
        is not None
    )
    writer = rows.write.format("parquet")
    return (
        writer.options(**WIDE_FILE_OPTIONS)
        if is_wide(rows) and not has_codec
        else writer
    )


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply ``settings`` to actions run in this context, skipping keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply all ``settings`` to actions run in this context, restoring the previous values on exit."""
    previous_settings = {
        key: value
        for key in settings
        if (value := spark.conf.get(key, None)) not in (None, settings[key])
    }
    for key in previous_settings:
        spark.conf.set(key, settings[key])
    try:
        with default_settings(spark, settings):
            yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)
