"""Skew-tolerant joins between a fact table and a lookup table of any size."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, NumericType, StringType

from tallygrad.plans.scratch import materialize

# Spark compares its broadcast threshold with compressed file sizes. Sizes here are uncompressed.
_COMPRESSION_FACTOR = 4
_SAMPLE_FRACTION = 0.02
_MAX_HOT_KEYS = 1000
_MAX_FACT_ROWS_PER_TASK = 1_000_000
_MAX_PARTITION_KEYS = 100_000


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in uncompressed bytes, or a negative value if broadcasts are disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return (
        _COMPRESSION_FACTOR
        * int(number)
        * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
    )


def _bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + nvl(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType):
        if isinstance(data_type.elementType, NumericType):
            return f"24 + 8 * nvl(array_size({expr}), 0)"
        element_bytes = _bytes_sql("item", data_type.elementType)
        return f"24 + nvl(aggregate({expr}, 0, (so_far, item) -> so_far + {element_bytes}), 0)"
    return "8"


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return F.expr(
        " + ".join(_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema)
    )


def fits_broadcast(df: DataFrame, more_bytes_per_row: int = 0) -> bool:
    """Check whether `df` is within the session's broadcast threshold. Runs one job to measure its size."""
    limit = get_broadcast_threshold(df.sparkSession)
    return (
        limit >= 0
        and (df.agg(F.sum(estimate_row_bytes(df) + more_bytes_per_row)).first()[0] or 0)
        <= limit
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join `facts` to `lookup`, which must have at most one row per key and be cheap to read twice.

    The lookup table is broadcast if its measured size allows, which avoids shuffling the facts. Otherwise
    both sides are shuffled, and hot keys are salted using the `row_id` column of `facts`.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, row_id, how)


def materialize_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint `df` partitioned and sorted by `keys`, so joins on those keys do not shuffle or sort it again."""
    conf = df.sparkSession.conf
    n_partitions = max(
        int(conf.get("spark.sql.shuffle.partitions")),
        math.ceil(df.count() / _MAX_PARTITION_KEYS),
    )
    aqe_enabled = conf.get("spark.sql.adaptive.enabled")
    # Disable AQE because checkpointing an adaptive plan loses its partitioning metadata.
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return materialize(
            df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
        )
    finally:
        conf.set("spark.sql.adaptive.enabled", aqe_enabled)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str,
    in_place: bool = False,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to spread their fact rows across tasks.

    Sampling is used only to detect hot keys and to decide whether the facts need more tasks than the
    session has shuffle partitions; every row is joined. The salt is a hash of `row_id`, so
    partitioning is deterministic across task retries.

    Set `in_place` to reuse the partitioning of a table from `materialize_by_keys`. Only its hot rows are then
    shuffled, unless the facts need more tasks than it has partitions. This reads both sides a second time.
    """
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if in_place:
        n_partitions = lookup.rdd.getNumPartitions()
    key_hash = xxhash64(*(col(key).cast(facts.schema[key].dataType) for key in keys))
    top_key_counts = (
        facts.select(key_hash.alias("key_hash"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .count()
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS + 1)
    )
    n_sampled = max((n for _, n in top_key_counts), default=0)
    n_tasks = max(
        n_partitions, math.ceil(n_sampled / _SAMPLE_FRACTION / _MAX_FACT_ROWS_PER_TASK)
    )
    hot_keys = [
        key
        for key, n in top_key_counts
        if key is not None and 4 * n * n_tasks > n_sampled
    ]

    def merge_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if n_tasks > n_partitions:
            left, right = (side.repartition(n_tasks, *on) for side in (left, right))
        # Force a sort-merge join: Spark can badly underestimate a derived table's size and broadcast it.
        return left.join(right.hint("merge"), on, how)

    if not hot_keys:
        return merge_join(facts, lookup, list(keys))

    is_hot = key_hash.isin(hot_keys)

    def salt_and_join(left: DataFrame, right: DataFrame) -> DataFrame:
        n_salts = when(is_hot, 4 * n_tasks).otherwise(1).cast("bigint")
        salted_facts = left.withColumn("_salt", pmod(xxhash64(row_id), n_salts))
        salted_lookup = right.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return merge_join(salted_facts, salted_lookup, [*keys, "_salt"]).drop("_salt")

    if in_place:
        return merge_join(facts.filter(~is_hot), lookup, list(keys)).union(
            salt_and_join(facts.filter(is_hot), lookup.filter(is_hot))
        )
    return salt_and_join(facts, lookup)
