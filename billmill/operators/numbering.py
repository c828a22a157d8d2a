"""Gapless row numbering without shuffling all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    row_number,
    sequence,
    shiftright,
)

from billmill.operators.joins import join_lookup
from billmill.operators.places import (
    ROW_POSITION_COLUMNS,
    RowFilter,
    join_row_bitmaps,
    build_row_bitmaps,
    bitmap_rank,
)
from billmill.workspace import materialize

# A block holds at most 2**16 lines, and a range at most 2**21 files or subranges.
BLOCK_BITS = 16
RANGE_BITS = 21


def number_lines(
    lines: DataFrame, file_id_col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``, a 1-based row number partitioned by ``within`` and ordered by file id, then ``row_no``.

    Each (``file_id_col``, ``row_no``) pair must be unique. Lines are counted in blocks of adjacent row
    numbers, and the counts are rolled up into progressively wider file id ranges. A line's number is
    its rank in its block plus its offset at each level. Every window partition has a bounded size,
    and the result depends only on the keys, so it is deterministic across task retries.
    """
    block_keys = [*within, file_id_col, "_block"]
    lines = lines.withColumn("_block", shiftright("row_no", BLOCK_BITS))
    offsets = _with_block_offsets(
        lines.groupBy(*block_keys).agg(count("*").alias("_lines")), file_id_col, within
    )
    ranked_df = lines.withColumn(
        output_col, row_number().over(Window.partitionBy(*block_keys).orderBy("row_no"))
    )
    return (
        join_lookup(
            ranked_df,
            offsets.select(*block_keys, "_before"),
            block_keys,
            null_is_key=True,
        )
        .withColumn(output_col, col("_before") + col(output_col))
        .drop("_block", "_before")
    )


def number_stored_rows(
    df: DataFrame, output_col: str, start_after: int
) -> tuple[DataFrame, int]:
    """Number an unfiltered Parquet scan from ``start_after + 1``, returning the DataFrame and the last number.

    ``output_col`` is derived from each row's index in its file, so it needs no shuffle of the rows and
    is deterministic across task retries. Only one count per file is collected and broadcast.
    """
    indexed_df = df.selectExpr(
        "*", "_metadata.file_path AS _path", "_metadata.row_index AS _place"
    )
    offsets, last_number = _compute_file_offsets(
        indexed_df.groupBy("_path").count(), start_after
    )
    numbered_df = indexed_df.join(broadcast(offsets), "_path").withColumn(
        output_col, col("_before") + col("_place") + 1
    )
    return numbered_df.drop("_path", "_place", "_before"), last_number


def filter_and_number_rows(
    df: DataFrame,
    columns: Sequence[str],
    row_filter: RowFilter,
    output_col: str,
    start_after: int,
) -> tuple[DataFrame, int]:
    """Filter rows like :func:`billmill.operators.places.filter_by_position`, then number them.

    Numbering works as in :func:`number_stored_rows` but uses each row's bitmap rank, so the filtered
    rows are materialized only when bitmaps cannot be built.
    """
    bitmaps = build_row_bitmaps(df, columns, row_filter)
    if bitmaps is None:
        return number_stored_rows(
            materialize(row_filter(df).drop(*ROW_POSITION_COLUMNS), "picked-rows"),
            output_col,
            start_after,
        )
    offsets, last_number = _compute_file_offsets(
        bitmaps.groupBy("_marked_file").agg(F.sum("_marked_rows")), start_after
    )
    bitmaps = bitmaps.join(broadcast(offsets), "_marked_file")
    numbered_df = join_row_bitmaps(df, bitmaps, "inner").withColumn(
        output_col, col("_before") + bitmap_rank() + 1
    )
    return numbered_df.drop(*ROW_POSITION_COLUMNS, *bitmaps.columns), last_number


def _compute_file_offsets(
    file_counts: DataFrame, start_after: int
) -> tuple[DataFrame, int]:
    """Convert per-file row counts to cumulative offsets (``_before``), returning them and the last row number."""
    sorted_counts = file_counts.toArrow().sort_by(file_counts.columns[0])
    *offsets, last_number = accumulate(
        sorted_counts[1].to_pylist(), initial=start_after
    )
    return (
        file_counts.sparkSession.createDataFrame(
            sorted_counts.set_column(1, "_before", pa.array(offsets, pa.int64()))
        ),
        last_number,
    )


def _with_block_offsets(
    blocks: DataFrame, file_id_col: str, within: Sequence[str]
) -> DataFrame:
    """Add ``_before``, the sum of ``_lines`` over all preceding blocks."""

    def sum_preceding_lines(partition_col: str, *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*within, partition_col)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_lines").over(window) - col("_lines")

    def count_lines_by(*range_cols: str) -> DataFrame:
        return blocks.groupBy(*within, *range_cols).agg(F.sum("_lines").alias("_lines"))

    range_shifts = {
        "_narrow": RANGE_BITS,
        "_wide": 2 * RANGE_BITS,
        "_sign": 3 * RANGE_BITS,
    }
    blocks = blocks.withColumns(
        {name: shiftright(file_id_col, bits) for name, bits in range_shifts.items()}
    )
    narrow_offsets = count_lines_by("_wide", "_narrow").select(
        *within, "_narrow", sum_preceding_lines("_wide", "_narrow").alias("_in_wide")
    )
    # Negative id ranges (sign -1) precede all others, so they are counted in both `_half` partitions.
    wide_offsets = (
        count_lines_by("_sign", "_wide")
        .withColumn("_half", explode(sequence("_sign", lit(0))))
        .withColumn("_overall", sum_preceding_lines("_half", "_wide"))
        .filter("_half = _sign")
        .select(*within, "_wide", "_overall")
    )
    offsets = blocks.withColumn(
        "_in_narrow", sum_preceding_lines("_narrow", file_id_col, "_block")
    )
    offsets = join_lookup(
        offsets, narrow_offsets, [*within, "_narrow"], null_is_key=True
    )
    offsets = join_lookup(offsets, wide_offsets, [*within, "_wide"], null_is_key=True)
    return offsets.withColumn(
        "_before", col("_in_narrow") + col("_in_wide") + col("_overall")
    )
