"""Vector and sketch aggregation, always with map-side partial aggregation before the shuffle."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    flatten,
    sort_array,
    spark_partition_id,
    struct,
)

from tallygrad.plans.parallel import freeze_worker_gc

# Each element gets its own aggregate. Wider vectors are summed in chunks to stay within codegen limits.
_MAX_SUM_COLUMNS = 48

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14
_N_MERGE_GROUPS = 256

_SLICE_LENGTH = 1 << 16
_FAN_IN = 32
_MAX_COLLECTED_BYTES = 64 << 20
_PARTIAL_SCHEMA = "slice_no int, source int, data binary"


def merge_group_key() -> Column:
    """Return a grouping key for merging sketches in two stages, so that no single task merges them all."""
    return (spark_partition_id() % _N_MERGE_GROUPS).alias("team")


def sum_vectors(
    df: DataFrame, keys: Sequence[str], column: str, width: int
) -> DataFrame:
    """Sum arrays of length `width` element-wise for each key. Null arrays are treated as zeros."""
    zero = f"cast(0 as {df.schema[column].dataType.elementType.simpleString()})"
    if width == 0:
        return (
            df.select(*keys)
            .distinct()
            .withColumn(column, expr(f"array_repeat({zero}, 0)"))
        )
    if width <= _MAX_SUM_COLUMNS:
        sums = ", ".join(f"nvl(sum(get({column}, {k})), {zero})" for k in range(width))
        return df.groupBy(*keys).agg(expr(f"array({sums})").alias(column))
    n_chunks = math.ceil(width / _MAX_SUM_COLUMNS)
    chunk_size = math.ceil(width / n_chunks)
    chunks = df.select(
        *keys,
        column,
        expr(f"explode(sequence(1, {width}, {chunk_size}))").alias("_start"),
    )
    chunks = chunks.withColumn(column, F.slice(column, "_start", chunk_size))
    chunk_sums = sum_vectors(chunks, [*keys, "_start"], column, chunk_size)
    sorted_chunks = sort_array(collect_list(struct("_start", column)))[column]
    return chunk_sums.groupBy(*keys).agg(
        F.slice(flatten(sorted_chunks), 1, width).alias(column)
    )


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Aggregate each partition into a vector of size `length` and return the element-wise sum.

    Partial sums are tree-reduced per vector slice on the executors until they are small enough
    to collect. The summation order is fixed, so the result is bitwise reproducible.
    """

    def emit_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        slices = np.array_split(
            aggregate_partition(batches), math.ceil(length / _SLICE_LENGTH)
        )
        slice_nos = pa.array(range(len(slices)), pa.int32())
        yield pa.record_batch(
            {"slice_no": slice_nos, "data": [values.tobytes() for values in slices]}
        )

    def merge(partials: pa.Table) -> pa.Table:
        first = partials.slice(0, 1)
        return pa.table(
            {
                "slice_no": first["slice_no"],
                "source": first["parent"],
                "data": [_merge_partial_sums(partials).tobytes()],
            }
        )

    partials = df.mapInArrow(emit_partials, "slice_no int, data binary").withColumn(
        "source", spark_partition_id()
    )
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > 1 and (
        n_partitions > _FAN_IN**2 or n_partitions * length * 8 > _MAX_COLLECTED_BYTES
    ):
        with_parent = partials.withColumn("parent", expr(f"int(source div {_FAN_IN})"))
        partials = with_parent.groupBy("slice_no", "parent").applyInArrow(
            merge, _PARTIAL_SCHEMA
        )
        n_partitions = math.ceil(n_partitions / _FAN_IN)
    collected = partials.toArrow()
    return _merge_partial_sums(collected) if collected.num_rows else np.zeros(length)


def _merge_partial_sums(partials: pa.Table) -> np.ndarray:
    slice_nos = partials["slice_no"].to_numpy()
    data = partials["data"]
    sums: dict[int, np.ndarray] = {}
    for row in np.lexsort((partials["source"].to_numpy(), slice_nos)):
        sums[slice_nos[row]] = sums.get(slice_nos[row], 0.0) + np.frombuffer(
            data[row].as_buffer()
        )
    return np.concatenate(list(sums.values()))
