"""Filter wide Parquet rows without shuffling them.

A shuffled billing line takes several times the space of a stored one, so joins and rankings run on
a few columns plus each row's *position*: its file and its row index in that file. The selected
positions are recorded in bitmaps, which a second scan uses to filter the full rows.
"""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from billmill.session import is_wide
from billmill.workspace import materialize_with_metrics

ROW_POSITION_COLUMNS = FILE_KEY, FILE_ROW = "_file_key", "_file_row"

# A bitmap word covers 2**6 consecutive rows, and a block covers 2**12.
WORD_BITS, BLOCK_BITS = 6, 12
# A block takes up to 1.3 kB, so this caps the broadcast at 65 MB, or about 200 million rows.
MAX_BLOCKS = 50_000

RowFilter = Callable[[DataFrame], DataFrame]


def with_places(rows: DataFrame) -> DataFrame:
    """Add ``ROW_POSITION_COLUMNS`` if the rows are read from Parquet files. Supports streaming DataFrames."""
    if FILE_KEY in rows.columns:
        return rows
    try:
        metadata = rows.metadataColumn("_metadata")
        return rows.withColumns(
            {FILE_KEY: xxhash64(metadata["file_path"]), FILE_ROW: metadata["row_index"]}
        )
    except AnalysisException:
        return rows


def has_row_positions(rows: DataFrame) -> bool:
    """Return whether :func:`with_places` can determine the row positions."""
    return FILE_KEY in with_places(rows).columns


def filter_by_position(
    rows: DataFrame, columns: Sequence[str], row_filter: RowFilter
) -> DataFrame:
    """Return the result of ``row_filter(rows)``. The filter may only drop rows and only read ``columns``.

    ``rows`` is evaluated several times. If it is narrow or bitmaps cannot be built, the filter is applied directly.
    """
    bitmaps = build_row_bitmaps(rows, columns, row_filter) if is_wide(rows) else None
    filtered = (
        row_filter(rows)
        if bitmaps is None
        else join_row_bitmaps(rows, bitmaps, "left_semi")
    )
    return filtered.drop(*ROW_POSITION_COLUMNS)


def build_row_bitmaps(
    rows: DataFrame, columns: Sequence[str], row_filter: RowFilter
) -> DataFrame | None:
    """Build bitmap blocks for the rows that pass ``row_filter``, each with ``_marked_file`` and ``_marked_rows``.

    Return None if row positions are missing or not unique, or if there are too many blocks to broadcast.
    """
    rows = with_places(rows)
    if FILE_KEY not in rows.columns:
        return None
    selected = row_filter(rows.select(*columns, *ROW_POSITION_COLUMNS)).select(
        *ROW_POSITION_COLUMNS, lit(True).alias("chosen")
    )
    positions = selected.union(rows.select(*ROW_POSITION_COLUMNS, lit(False)))
    words = positions.groupBy(
        col(FILE_KEY).alias("_marked_file"),
        shiftright(FILE_ROW, WORD_BITS).alias("word"),
    ).agg(
        bit_or(when(col("chosen"), _shift_to_row_bit()).otherwise(0)).alias("bits"),
        (
            ~count_if(~col("chosen")).eqNullSafe(
                F.bit_count(bit_or(_shift_to_row_bit()))
            )
        ).alias("_shared"),
    )
    bit_count = F.bit_count("bits")
    word_index = _word_index(col("word"))
    cumulative_window = (
        Window.partitionBy("_marked_file")
        .orderBy("word")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    words = words.filter("bits != 0 OR _shared").withColumn(
        "before", F.sum(bit_count).over(cumulative_window) - bit_count
    )
    blocks = words.groupBy(
        "_marked_file",
        shiftright("word", BLOCK_BITS - WORD_BITS).alias("_marked_block"),
    ).agg(
        map_from_entries(collect_list(struct(word_index, "bits"))).alias("_marks"),
        map_from_entries(collect_list(struct(word_index, "before"))).alias(
            "_marks_before"
        ),
        F.sum(bit_count).alias("_marked_rows"),
        bool_or("_shared").alias("_shared"),
    )
    bitmaps, metrics = materialize_with_metrics(
        blocks, "marks", blocks=count("*"), shared=bool_or("_shared")
    )
    return (
        None
        if metrics["shared"] or metrics["blocks"] > MAX_BLOCKS
        else bitmaps.drop("_shared")
    )


def join_row_bitmaps(rows: DataFrame, bitmaps: DataFrame, how: str) -> DataFrame:
    """Join each row whose bit is set to its block from :func:`build_row_bitmaps`."""
    in_file = col(FILE_KEY) == col("_marked_file")
    in_block = shiftright(FILE_ROW, BLOCK_BITS) == col("_marked_block")
    is_bit_set = _lookup_by_word("_marks").bitwiseAND(_shift_to_row_bit()) != 0
    return with_places(rows).join(
        broadcast(bitmaps), in_file & in_block & is_bit_set, how
    )


def bitmap_rank() -> Column:
    """Return the number of selected rows that precede a row in its file. Requires an inner :func:`join_row_bitmaps`."""
    lower_bits_mask = bitwise_not(_shift_to_row_bit(-1))
    return _lookup_by_word("_marks_before") + F.bit_count(
        _lookup_by_word("_marks").bitwiseAND(lower_bits_mask)
    )


def _shift_to_row_bit(mask: int = 1) -> Column:
    """Shift ``mask`` left by the row's bit offset within its word."""
    return expr(f"shiftleft({mask}L, int({FILE_ROW} % {1 << WORD_BITS}))")


def _word_index(word: Column) -> Column:
    return (word % (1 << (BLOCK_BITS - WORD_BITS))).cast("tinyint")


def _lookup_by_word(map_column: str) -> Column:
    return try_element_at(map_column, _word_index(shiftright(FILE_ROW, WORD_BITS)))
