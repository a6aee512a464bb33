"""Sharding for gradient descent: examples are hashed, partitioned by shard, sorted and materialized."""

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
)

from tallygrad.functions.hashing import seeded_random_bits
from tallygrad.functions.vectors import literal_array
from tallygrad.operators.logistic.passes import with_hashes
from tallygrad.operators.logistic.settings import SHARD_SIZE
from tallygrad.plans.joins import lookup_join
from tallygrad.plans.parallel import choose_partition_count
from tallygrad.plans.scratch import materialize

_MIN_TASK_EXAMPLES = 500
_MAX_TASK_EXAMPLES = 1_000_000
# Only the largest files are bin-packed into tasks. The rest are small or numerous enough to hash-partition.
_MAX_BIN_PACKED_FILES = 1000


def _n_tasks(examples: DataFrame, n_examples: int) -> int:
    return choose_partition_count(
        examples.sparkSession, n_examples, _MIN_TASK_EXAMPLES, _MAX_TASK_EXAMPLES
    )


def _assign_files_to_tasks(files: DataFrame, n_tasks: int) -> Column:
    """Return each file's task ID, greedily assigning files to the least-loaded task, largest first."""
    loads = [(0, task) for task in range(n_tasks)]
    tasks = {}
    for name, n_examples in (
        files.select("file_name", "n")
        .orderBy(desc("n"), "file_name")
        .take(_MAX_BIN_PACKED_FILES)
    ):
        load, tasks[name] = loads[0]
        heapq.heapreplace(loads, (load + n_examples, tasks[name]))
    task_by_file = map_from_arrays(
        literal_array(tasks, "string"), literal_array(tasks.values(), "int")
    )
    return coalesce(try_element_at(task_by_file, col("file_name")), F.hash("file_name"))


def _partition_shards(examples: DataFrame, n_tasks: int, order: Sequence) -> DataFrame:
    sorted_df = (
        with_hashes(examples)
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("shard", *order)
    )
    return materialize(sorted_df.select("shard", "shard_size", "hashes", "y"))


def shard_at_random(
    examples: DataFrame,
    example_id: Sequence[str],
    seed: int,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Randomly assign examples to shuffled shards of about `shard_size` rows, regardless of source file.

    Sharding depends only on the IDs and the seed, so the model is reproducible across clusters.
    """
    n_examples = examples.count()
    n_shards = max(1, n_examples // shard_size)
    shard = pmod(seeded_random_bits(seed, "shard", *example_id), lit(n_shards))
    sharded = examples.withColumns(
        {
            "shard": shard,
            "shard_size": lit(shard_size),
            "task": (shard % 2**31).cast("int"),
        }
    )
    n_tasks = min(n_shards, _n_tasks(examples, n_examples))
    return _partition_shards(
        sharded, n_tasks, [seeded_random_bits(seed, "order", *example_id), *example_id]
    )


def shard_by_file(
    examples: DataFrame, order: str, pass_sizes: DataFrame | None = None
) -> DataFrame:
    """Create one shard per `file_name`, sorted by the `order` column.

    Each file is processed sequentially, so the largest file is the bottleneck of a pass. Prefer
    `shard_at_random` unless file boundaries matter. A file is a single pass unless `pass_sizes` has
    `(file_name, pass_size)` rows for it, in which case its `shard_size` is the largest `pass_size` (at least 1).
    """
    files = (
        examples.groupBy("file_name")
        .agg(count("*").alias("n"))
        .withColumn("shard_size", col("n"))
    )
    if pass_sizes is not None:
        overrides = pass_sizes.groupBy("file_name").agg(
            greatest(F.max("pass_size"), lit(1)).alias("stated")
        )
        files = files.join(overrides, "file_name", "left").withColumn(
            "shard_size", coalesce("stated", "n")
        )
    files = materialize(files)
    n_tasks = _n_tasks(examples, files.agg(F.sum("n")).first()[0] or 0)
    files = files.select(
        "file_name", "shard_size", _assign_files_to_tasks(files, n_tasks).alias("task")
    )
    sharded = lookup_join(examples, files, ["file_name"], order).withColumn(
        "shard", col("file_name")
    )
    return _partition_shards(sharded, n_tasks, [order])


def shard_without_shuffle(hashed: DataFrame) -> DataFrame:
    """Shard hashed examples within their existing partitions, for updates independent of grouping and order."""
    return materialize(
        hashed.withColumn(
            "shard", expr(f"monotonically_increasing_id() div {10 * SHARD_SIZE}")
        )
    )
