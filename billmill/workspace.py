"""Intermediate storage that survives executor loss, and helpers for jobs with multiple writes."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

import billmill
from billmill.session import (
    WIDE_ROW_SETTINGS,
    default_settings,
    is_local,
    parquet_writer,
)

# Thread-local Spark property, inherited by child threads.
_TEMP_FOLDER_KEY = "billmill.passingFolder"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="billmill-")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/billmill/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[None]:
    """Redirect :func:`materialize` to a temporary folder that is deleted on exit, so streams do not accumulate files."""
    sc = spark.sparkContext
    temp_folder = new_run_folder(spark, "passing")
    previous_folder = sc.getLocalProperty(_TEMP_FOLDER_KEY)
    sc.setLocalProperty(_TEMP_FOLDER_KEY, temp_folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_TEMP_FOLDER_KEY, previous_folder)
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new run folder."""
    return str(output) if output is not None else new_run_folder(spark, "output")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so a later join broadcasts the result only if it is actually small.
    """
    spark = rows.sparkSession
    temp_folder = spark.sparkContext.getLocalProperty(_TEMP_FOLDER_KEY)
    path = (
        f"{temp_folder}/{label}-{uuid.uuid4().hex}"
        if temp_folder
        else new_run_folder(spark, label)
    )
    with default_settings(spark, WIDE_ROW_SETTINGS):
        parquet_writer(rows).save(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results.

    All actions finish before the first failure is raised, so no write is still running during a retry.
    """
    with default_settings(spark, WIDE_ROW_SETTINGS), ThreadPoolExecutor(
        len(actions)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ship_code_to_executors() -> None:
    """Pickle this package's code by value with each task, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(billmill)
