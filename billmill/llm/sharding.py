"""Size-balanced sharding, with split points at the quantiles of a size-weighted sample of keys.

A document's key is a seeded hash, so sharding also randomises the order of the corpus. Its high bits depend
only on the text, which co-locates duplicate texts unless there are too many of them. The key space is split
into many ranges per shard, their exact sizes are computed, and oversized ranges are sampled and split again.
Consecutive ranges are then merged into shards. Each range is sorted by one task, so a session with many
shuffle partitions splits the ranges further, which does not change any row's shard or slot.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    least,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from billmill.llm.rows import unique_column_name, seeded_uniform
from billmill.session import shuffle_width
from billmill.workspace import materialize_with_metrics, ship_code_to_executors

# Number of low key bits that distinguish documents with the same text.
ID_BITS = 22
SAMPLES_PER_RANGE = 16

# Target size of a range as a fraction of its maximum size.
RANGE_FILL_FACTOR = 0.25

# A range with at most this many rows is never split on row count alone.
SMALL_RANGE_ROWS = 200


@dataclass(frozen=True)
class _KeyRanges:
    """The non-empty key ranges in order, each with its lowest and highest key, size in bytes and row count."""

    lowest: np.ndarray
    highest: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    def overfull(self, max_bytes: float, max_rows: float) -> np.ndarray:
        """Return a mask of the ranges that exceed either limit and contain more than one key."""
        return ((self.sizes > max_bytes) | (self.counts > max_rows)) & (
            self.lowest < self.highest
        )


def stored_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus one for the record terminator, treating null as empty."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def assign_shards(
    docs: DataFrame, shards: int = 16, tolerance: float = 0.05, seed: int = 0
) -> DataFrame:
    """Add ``shard``, from 0 to ``shards`` - 1, and ``slot``, a contiguous 0-based row number within the shard.

    A shard's byte size differs from the mean by at most ``tolerance`` times the mean, or by one document if
    that is larger. Duplicate texts are only separated if they exceed that margin or a range's row limit.
    Rows with the same ``doc_id`` and ``text`` are treated as one document and get consecutive slots.

    Nulls are treated as ordinary values, and empty input gives an empty result. Existing ``shard`` and ``slot``
    columns are replaced and all others are preserved. About ``64 * shards / tolerance`` sampled keys are
    collected to the driver, or 64 per shuffle partition if that is more.
    """
    if shards < 1 or not 0 < tolerance <= 1:
        raise ValueError(
            "shards must be at least 1, and tolerance above 0 and at most 1"
        )
    key = _shard_key(seed)
    keyed = docs.select(key.alias("key"), stored_size().alias("size"))
    coarse_ranges, ranges = _fit_ranges(
        keyed, [tolerance / shards, 1 / shuffle_width(docs.sparkSession)], seed
    )
    midpoints = np.cumsum(coarse_ranges.sizes) - coarse_ranges.sizes / 2
    midpoints = midpoints[
        np.searchsorted(coarse_ranges.lowest[1:], ranges.lowest, side="right")
    ]
    shard_ids = (midpoints * shards / max(ranges.sizes.sum(), 1)).astype(np.int64)
    row_offsets = np.cumsum(ranges.counts) - ranges.counts
    slot_offsets = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]

    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "place")
    range_info = _look_up_range(
        key_col, ranges.lowest, shard=shard_ids, slot=slot_offsets
    )
    with_range = docs.withColumn(key_col, key).withColumn(range_col, range_info)
    rank = row_number().over(Window.partitionBy(range_col).orderBy(key_col, "doc_id"))
    shard_columns = {
        "shard": col(range_col)["shard"].cast("int"),
        "slot": col(range_col)["slot"] + rank - 1,
    }
    return with_range.withColumns(shard_columns).drop(key_col, range_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _shard_key(seed: int) -> Column:
    text_prefix = shiftleft(
        shiftrightunsigned(xxhash64(lit(seed), "text"), ID_BITS + 2), ID_BITS
    )
    return text_prefix + shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - ID_BITS)


def _look_up_range(key: str, lowest: np.ndarray, **fields: np.ndarray) -> Column:
    """Binary-search for the range containing the key and return its ``fields`` as a struct."""

    def search(keys: pa.Array) -> pa.Array:
        indices = np.searchsorted(lowest[1:], keys.to_numpy(), side="right")
        return pa.StructArray.from_arrays(
            [pa.array(values[indices]) for values in fields.values()], list(fields)
        )

    ship_code_to_executors()
    return arrow_udf(search, ", ".join(f"{name} bigint" for name in fields))(key)


def _fit_ranges(
    keyed: DataFrame, parts: Sequence[float], seed: int
) -> Iterator[_KeyRanges]:
    """For each fraction in ``parts``, split until no splittable range exceeds that fraction of all bytes or rows."""
    keyed, metrics = materialize_with_metrics(
        keyed, "shard-keys", **_range_aggregations(), largest=F.max("size")
    )
    max_doc_size = metrics.pop("largest") or 1
    ranges = _KeyRanges(
        **{name: np.array([value or 0], np.int64) for name, value in metrics.items()}
    )
    for fraction in parts:
        max_bytes = fraction * max(ranges.sizes.sum(), 1)
        max_rows = max(fraction * ranges.counts.sum(), SMALL_RANGE_ROWS)
        while (
            is_oversized := ranges.overfull(max(max_bytes, max_doc_size), max_rows)
        ).any():
            load_factors = np.maximum(
                ranges.sizes / max_bytes, ranges.counts / max_rows
            )
            pieces = (
                np.ceil(load_factors / RANGE_FILL_FACTOR).astype(np.int64)
                * is_oversized
            )
            split_points = _compute_split_points(
                ranges, pieces, *_weighted_sample(keyed, ranges, pieces, seed)
            )
            ranges = _collect_range_stats(
                keyed, np.union1d(ranges.lowest, split_points)
            )
        yield ranges


def _range_aggregations() -> dict[str, Column]:
    return {
        "lowest": F.min("key"),
        "highest": F.max("key"),
        "sizes": F.sum("size"),
        "counts": F.count("*"),
    }


def _collect_range_stats(keyed: DataFrame, lowest: np.ndarray) -> _KeyRanges:
    grouped = keyed.withColumn(
        "range", _look_up_range("key", lowest, start=lowest)
    ).groupBy("range.start")
    stats = (
        grouped.agg(*(expr.alias(name) for name, expr in _range_aggregations().items()))
        .toArrow()
        .sort_by("lowest")
    )
    return _KeyRanges(
        **{name: stats[name].to_numpy() for name in _range_aggregations()}
    )


def _weighted_sample(
    keyed: DataFrame, ranges: _KeyRanges, pieces: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted, size-weighted sample of keys from the ranges to split, and the bytes each key represents."""
    with_range = keyed.withColumn(
        "range", _look_up_range("key", ranges.lowest, pieces=pieces, size=ranges.sizes)
    )
    probability = least(
        col("size") / col("range.size") * col("range.pieces") * SAMPLES_PER_RANGE,
        lit(1.0),
    )
    sampled = with_range.withColumn("chance", probability).filter(
        seeded_uniform(seed, "key") < col("chance")
    )
    key_weights = (
        sampled.groupBy("key")
        .agg(F.sum(col("size") / col("chance")).alias("weight"))
        .toArrow()
        .sort_by("key")
    )
    return key_weights["key"].to_numpy(), key_weights["weight"].to_numpy()


def _compute_split_points(
    ranges: _KeyRanges, pieces: np.ndarray, keys: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted quantiles of each range's sample, plus its highest key to guarantee a split.

    A range with several distinct texts is split before and after the text at each quantile. Duplicates of a
    text are only separated when the range contains no other text.
    """
    split_points = []
    for lowest, highest, count in zip(
        ranges.lowest[pieces > 0], ranges.highest[pieces > 0], pieces[pieces > 0]
    ):
        in_range = slice(*np.searchsorted(keys, [lowest, highest + 1]))
        candidates = np.append(keys[in_range], highest)
        cum_weights = np.cumsum(np.append(weights[in_range], 1))
        quantiles = np.append(
            candidates[
                np.searchsorted(
                    cum_weights, np.arange(1, count) * cum_weights[-1] / count
                )
            ],
            highest,
        )
        if lowest >> ID_BITS == highest >> ID_BITS:
            split_points.append(quantiles)
        else:
            split_points += [
                quantiles >> ID_BITS << ID_BITS,
                ((quantiles >> ID_BITS) + 1) << ID_BITS,
            ]
    return np.concatenate(split_points)
