"""Repartitioning helpers for stages that are compute-heavy relative to their input size."""

from pyspark.sql import Column, DataFrame

from billmill.session import shuffle_width

# Repartition for parallelism only if the input would use at most this fraction of the cores.
IDLE_CORE_FRACTION = 0.25


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` across all cores.

    The partition count is explicit so that adaptive query execution does not coalesce the partitions.
    """
    return df.repartition(shuffle_width(df.sparkSession), *keys)


def ensure_parallelism(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan by ``keys`` if it has so few splits that most cores would be idle.

    Larger inputs are returned unchanged to avoid a shuffle.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    num_splits = scan.select(*keys).rdd.getNumPartitions()
    return (
        scan.repartition(num_cores, *keys)
        if 0 < num_splits <= num_cores * IDLE_CORE_FRACTION
        else scan
    )
