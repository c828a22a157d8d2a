"""Joins that stay evenly distributed when join keys are skewed.

None of them forces a broadcast. Spark broadcasts a side only when its size is below the session's
``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from billmill.operators.partitions import repartition_by_keys
from billmill.workspace import materialize_with_metrics

# Each pair of salts produces at most about 25 million joined rows.
PROBE_ROWS_PER_SALT = 50_000
BUILD_ROWS_PER_SALT = 500


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_is_key: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
    and the next operator does not reuse the join's partitioning. A plain join next to an aggregation on
    the same key fails both conditions. Null-safe equality has its own hash partitioning, so it meets both.

    Null keys never match unless ``null_is_key`` is set.
    """
    if not null_is_key:
        has_key = reduce(operator.and_, (col(key).isNotNull() for key in keys))
        lookup = lookup.filter(has_key)
        df = df.filter(has_key) if how in ("inner", "left_semi") else df
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def anti_join_history(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose ``keys`` are not in ``history``, which may be far larger.

    Spark cannot broadcast the left side of an anti join, so a plain one would shuffle the whole
    history for every small batch. The history is first semi-joined to the batch's keys, which takes
    only a scan when there are few of them. ``batch`` is evaluated twice and should be cheap to read.
    """
    keys = list(keys)
    existing_keys = (
        history.select(keys)
        .distinct()
        .join(batch.select(keys).distinct(), keys, "left_semi")
    )
    return join_lookup(batch, existing_keys, keys, "left_anti")


def join_salted(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    probe_rows_per_salt: int = PROBE_ROWS_PER_SALT,
    build_rows_per_salt: int = BUILD_ROWS_PER_SALT,
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys to spread them across tasks.

    Each side of a skewed key is hashed into buckets of about the given size, and each bucket is joined
    to every bucket of the other side. This is needed when a join's output is much larger than its
    input, because AQE sees only input sizes. The two sides must share no columns other than the keys.
    """
    all_keys = probe_df.select(*keys, lit(True).alias("_is_probe")).union(
        build_df.select(*keys, lit(False))
    )
    bucket_counts = all_keys.groupBy(*keys).agg(
        ceil(count_if("_is_probe") / probe_rows_per_salt).alias("_probe_parts"),
        ceil(count_if(~col("_is_probe")) / build_rows_per_salt).alias("_partner_parts"),
    )
    is_skewed = greatest("_probe_parts", "_partner_parts") > 1
    skewed_keys, metrics = materialize_with_metrics(
        bucket_counts.filter(is_skewed), "crowded-keys", keys=count("*")
    )
    if not metrics["keys"]:
        return join_without_broadcast(probe_df, build_df, keys)

    salt_cols = ["_probe_salt", "_partner_salt"]

    def add_salts(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_buckets, other_num_buckets = (
            coalesce(f"_{side}_parts", lit(1)) for side in (this_side, other_side)
        )
        df = (
            join_lookup(df, skewed_keys, keys, "left")
            .filter(other_num_buckets > 0)
            .withColumn(f"_{this_side}_salt", pmod(xxhash64(*df.columns), num_buckets))
            .withColumn(
                f"_{other_side}_salt", explode(sequence(lit(0), other_num_buckets - 1))
            )
            .drop("_probe_parts", "_partner_parts")
        )
        return repartition_by_keys(df, *keys, *salt_cols)

    joined = join_without_broadcast(
        add_salts(probe_df, "probe", "partner"),
        add_salts(build_df, "partner", "probe"),
        [*keys, *salt_cols],
    )
    return joined.drop(*salt_cols)


def join_without_broadcast(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Force a sort-merge inner join to avoid broadcasting exploded inputs, whose size Spark underestimates."""
    return left.join(right.hint("merge"), list(keys))
