"""Helpers for seeded sampling, row numbering and row replication that leave other columns unchanged."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from billmill.functions.columns import ColumnOrName
from billmill.operators.joins import join_lookup
from billmill.session import shuffle_width
from billmill.workspace import materialize, materialize_with_metrics


def unique_column_name(df: DataFrame, stem: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    candidates = (f"_{stem}{suffix}" for suffix in itertools.count())
    return next(
        name
        for name in candidates
        if not any(existing.endswith(name) for existing in existing_names)
    )


def seeded_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Return a uniform value in (0, 1) that depends only on the seed and keys, so it is stable across task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / 2**52


def seeded_sample(
    df: DataFrame, max_rows: int, seed: int, key: str, total_rows: int | None = None
) -> DataFrame:
    """Return a uniform sample of at most ``max_rows`` rows that does not depend on the partitioning.

    If ``total_rows`` is given, rows are prefiltered so that tasks emit only likely candidates, not ``max_rows`` each.
    """
    random_value = seeded_uniform(seed, key)
    candidates = (
        df.filter(random_value < (2 * max_rows + 100) / total_rows)
        if total_rows
        else df
    )
    return candidates.orderBy(random_value, key).limit(max_rows)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add a 0-based global row number in the given order as ``output_col``. Also return the row count.

    Each range partition is numbered by its own task; only the partition sizes are collected to the driver.
    """
    part_col = unique_column_name(df, "part")
    num_partitions = shuffle_width(df.sparkSession)
    partitioned = materialize(
        df.repartitionByRange(num_partitions, *order_by).withColumn(
            part_col, spark_partition_id()
        ),
        "ranges",
    )
    sizes = dict(partitioned.groupBy(part_col).count().collect())
    offsets = list(
        itertools.accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    offset = lit(offsets).cast("array<bigint>")[col(part_col)]
    row_number = offset + F.row_number().over(
        Window.partitionBy(part_col).orderBy(*order_by)
    )
    return (
        partitioned.withColumn(output_col, row_number - 1).drop(part_col),
        offsets[-1],
    )


def row_key(*content_cols: str) -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. Rows with equal keys are interchangeable."""
    return struct(
        "doc_id",
        xxhash64(*content_cols, *(isnull(name) for name in content_cols)).alias(
            "content"
        ),
    )


def replicate_rows(
    docs: DataFrame, key: Column, all_keys: DataFrame, copy_counts: DataFrame
) -> DataFrame:
    """Replicate each document according to ``copy_counts`` (``row_key``, ``copies``), dropping those not listed.

    ``all_keys`` holds the ``row_key`` of every row of ``docs``, which avoids an extra scan of the texts.
    Only keys that do not need exactly one copy per row are joined, so texts are not shuffled while those are few.
    Copies are split evenly among rows with the same key, and one of those rows supplies the remainder.
    """
    key_col, per_row_col, remainder_col = (
        unique_column_name(docs, stem) for stem in ("key", "each", "spare")
    )
    input_counts = all_keys.selectExpr("row_key", "1 AS held", "0 AS copies")
    combined_counts = input_counts.union(
        copy_counts.selectExpr("row_key", "0 AS held", "copies")
    )
    copies_per_key = combined_counts.groupBy(col("row_key").alias(key_col)).agg(
        expr("sum(copies) div sum(held)").alias(per_row_col),
        expr("sum(copies) % sum(held)").alias(remainder_col),
    )
    has_remainder = col(remainder_col) > 0
    overrides, metrics = materialize_with_metrics(
        copies_per_key.filter((col(per_row_col) != 1) | has_remainder),
        "copies",
        uneven=count_if(has_remainder),
    )

    def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
        return df.withColumn(
            key_col, explode(array_repeat(lit(0), times.cast("int")))
        ).drop(key_col, per_row_col, remainder_col)

    keyed = docs.withColumn(key_col, key)
    replicated = repeat_rows(
        join_lookup(keyed, overrides, [key_col], "left"), coalesce(per_row_col, lit(1))
    )
    if not metrics["uneven"]:
        return replicated
    remainder_rows = join_lookup(
        keyed, overrides.filter(has_remainder), [key_col]
    ).dropDuplicates([key_col])
    return replicated.union(repeat_rows(remainder_rows, col(remainder_col)))
