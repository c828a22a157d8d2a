"""A sharded Bloom filter of order numbers, stored as a table with one row per shard.

All bits for an order number fall in the same shard. The filter is built with a group-by and queried
with a join, so it never has to fit on one machine.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    col,
    conv,
    explode,
    forall,
    lit,
    octet_length,
    pmod,
    shiftright,
    substr,
    substring,
    xxhash64,
)

from billmill.operators.joins import join_lookup

# 12 bits per order and 6 hash functions give a false positive rate of about 0.4%.
BITS_PER_ORDER = 12
NUM_HASHES = 6
MAX_SHARD_BYTES = 1024


def _shard_id(shard_count: int) -> Column:
    return pmod(xxhash64("order_number"), lit(shard_count))


def _bit_positions(shard_bytes: int | Column) -> list[Column]:
    return [
        pmod(xxhash64("order_number", lit(salt)), lit(shard_bytes) * 8)
        for salt in range(NUM_HASHES)
    ]


def build_bloom_filter(orders: DataFrame, order_count: int) -> DataFrame:
    """Build a Bloom filter (``shard``, ``shards``, ``bits``) for ``order_count`` distinct ``order_number`` values."""
    total_bytes = max(8, math.ceil(order_count * BITS_PER_ORDER / 8))
    shard_count = math.ceil(total_bytes / MAX_SHARD_BYTES)
    shard_bytes = math.ceil(total_bytes / shard_count)
    # Shuffling the order numbers first is far cheaper than shuffling a partial bitmap per task and shard.
    by_shard = orders.withColumn("shard", _shard_id(shard_count)).repartition("shard")
    return (
        by_shard.select(
            "shard", explode(array(*_bit_positions(shard_bytes))).alias("bit")
        )
        .groupBy("shard")
        .agg(
            lit(shard_count).alias("shards"),
            substring(bitmap_construct_agg("bit"), 1, shard_bytes).alias("bits"),
        )
    )


def screen(orders: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_stored``: whether the Bloom filter might contain ``order_number``. There are no false negatives."""
    shard_count = bloom_filter.agg(F.max("shards")).first()[0] or 1

    def is_set(bit: Column) -> Column:
        byte = substr("bits", shiftright(bit, 3).cast("int") + 1, lit(1))
        return (
            bit_get(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
        )

    might_contain = col("bits").isNotNull() & forall(
        array(*_bit_positions(octet_length("bits"))), is_set
    )
    joined = join_lookup(
        orders.withColumn("shard", _shard_id(shard_count)),
        bloom_filter,
        ["shard"],
        "left",
    )
    return joined.select(*orders.columns, might_contain.alias("maybe_stored"))
