"""Parallelism helpers for inputs and jobs that would otherwise leave cores idle."""

import gc
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tallygrad.sources.filesystem import SharedPath

_MAX_CONCURRENT_JOBS = 8
# Spark's minimum file split size. Smaller inputs can skip the check for non-empty partitions.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_PARTITION_BYTES = 64 << 10


def repartition_if_needed(scan: DataFrame, row_id: str) -> DataFrame:
    """Repartition a Parquet scan if it has so few row groups that most cores would be idle.

    Inputs with many files or row groups, including all large inputs, are returned unchanged.
    """
    spark = scan.sparkSession
    files = scan.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(files) >= cores:
        return scan
    n_bytes = sum(SharedPath(spark, unquote(file)).size() for file in files)
    if (
        n_bytes > cores * _MIN_SPLIT_BYTES // 2
        and 2 * scan.select(spark_partition_id()).distinct().count() > cores
    ):
        return scan
    n_partitions = min(cores, n_bytes // _MIN_PARTITION_BYTES)
    return scan.repartition(n_partitions, row_id) if n_partitions > 1 else scan


def choose_partition_count(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Choose one partition per core, adjusted to keep between `min_rows` and `max_rows` rows in each."""
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, n_rows // min_rows),
        math.ceil(n_rows / max_rows),
    )


def freeze_worker_gc() -> None:
    """Exclude already loaded objects from garbage collection, once per Python worker.

    Workers run GC after every task, and traversing NumPy, pandas and Arrow objects often takes longer
    than a step of an iterative trainer. Objects allocated by later tasks are collected as usual.
    """
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()


def apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    key: str,
    n_tasks: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup `left` and `right` by the integer column `key` and apply `func` to each group.

    Consecutive keys go to different tasks. Hash-partitioning a few large groups would put several in
    one task and leave others idle.
    """

    def apply_group(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        freeze_worker_gc()
        return func(left_rows, right_rows)

    # toDF assigns new expression IDs to the columns, which cogroup needs when both sides share a source.
    left_groups, right_groups = (
        df.toDF(*df.columns).repartitionById(n_tasks, key).groupBy(key)
        for df in (left, right)
    )
    return left_groups.cogroup(right_groups).applyInArrow(apply_group, schema)


def run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Call `func(item)` for each item in a thread pool, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
