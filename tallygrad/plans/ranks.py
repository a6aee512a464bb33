"""Row positions, running totals and top-k over groups of any size.

A plain window function sends a whole group to one task. Here, rows are instead range-partitioned
into evenly sized slices that are processed independently. Only one summary row per slice and
group goes through a window to compute the slice offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallygrad.plans.joins import lookup_join
from tallygrad.plans.scratch import materialize

Order = Sequence[Column | str]


def _range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep partitions consistent across both reads.
    ordered = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return materialize(
        ordered.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def with_position(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add `position` (the row's 0-based index within its group) and `group_size`.

    `order` must be unique within each group, and the keys must not be null.
    """
    sorted_df = _range_partition_and_sort(df, keys, order)
    group_window = Window.partitionBy(*keys)
    offsets = (
        sorted_df.groupBy("_slice", *keys)
        .agg(F.min("_row").alias("_first"), count("*").alias("_size"))
        .select(
            "_slice",
            *keys,
            (
                _sum_preceding("_size", group_window.orderBy("_slice"))
                - F.col("_first")
            ).alias("_shift"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    return lookup_join(
        sorted_df, materialize(offsets), ["_slice", *keys], "_row"
    ).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias("position"), "group_size"
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, value_cols: Sequence[str]
) -> DataFrame:
    """For each value column v, add `running_v` (inclusive cumulative sum) and `total_v` (group total).

    `order` must be unique within each group, and the keys must not be null.
    """
    sorted_df = _range_partition_and_sort(df, keys, order)
    group_window = Window.partitionBy(*keys)
    offsets = (
        sorted_df.groupBy("_slice", *keys)
        .agg(*(F.sum(col).alias(col) for col in value_cols))
        .select(
            "_slice",
            *keys,
            *(
                _sum_preceding(col, group_window.orderBy("_slice")).alias(
                    f"_before_{col}"
                )
                for col in value_cols
            ),
            *(
                F.sum(col).over(group_window).alias(f"total_{col}")
                for col in value_cols
            ),
        )
    )
    slice_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lookup_join(
        sorted_df, materialize(offsets), ["_slice", *keys], "_row"
    ).select(
        *df.columns,
        *(
            (F.col(f"_before_{col}") + F.sum(col).over(slice_window)).alias(
                f"running_{col}"
            )
            for col in value_cols
        ),
        *(f"total_{col}" for col in value_cols),
    )


def top_k(df: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in `place`.

    Spark limits each group to `k` rows in every map task, so skewed groups are reduced before
    the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)
