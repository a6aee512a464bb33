"""Operations on the sparse ratings matrix: entries, shape, id indexing and cumulative batch statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
    when,
    xxhash64,
)

from tallygrad.functions.numeric import total
from tallygrad.plans.joins import (
    get_broadcast_threshold,
    estimate_row_bytes,
    salted_join,
)
from tallygrad.plans.ranks import with_position
from tallygrad.plans.sums import HLL_BITS, merge_group_key

USERS, MOVIES = "w", "h"
ID_COLUMNS = {USERS: "user_id", MOVIES: "movie_id"}


def filter_complete_entries(ratings: DataFrame) -> DataFrame:
    """Return the rows with a non-null user, movie and rating. Duplicate user-movie pairs are kept."""
    return ratings.filter(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
    )


def explode_sides(**pairs: tuple[str, str]) -> Column:
    """Return a generator expression that explodes an entry into a user row and a movie row, `(side, id, ...)`.

    Each keyword argument adds a column; its value names the source columns for the user row and the movie row.
    """
    pairs = {
        "side": (f"'{USERS}'", f"'{MOVIES}'"),
        "id": ("bigint(user_id)", "bigint(movie_id)"),
        **pairs,
    }
    user_row, movie_row = (
        ", ".join(f"{pair[i]} AS {name}" for name, pair in pairs.items())
        for i in (0, 1)
    )
    return expr(f"inline(array(struct({user_row}), struct({movie_row})))")


def filter_side(table: DataFrame, side: str) -> DataFrame:
    """Return the user or movie rows of a table keyed by `(side, id)`, dropping `side`."""
    return table.filter(f"side = '{side}'").drop("side")


def is_user_flag() -> Column:
    """Encode `side` as the boolean `is_user`, so that it can be packed into a bundle."""
    return (col("side") == USERS).alias("is_user")


def side_from_flag() -> Column:
    """Decode `is_user` back to `side`; the inverse of `is_user_flag`."""
    return when(col("is_user"), USERS).otherwise(MOVIES).alias("side")


def find_large_sides(table: DataFrame) -> set[str]:
    """Return the sides of a table keyed by `(side, id)` whose estimated size exceeds the broadcast threshold."""
    bytes_by_side = dict(
        table.groupBy("side")
        .agg(F.sum(estimate_row_bytes(table.drop("side"))))
        .collect()
    )
    return {
        side
        for side in ID_COLUMNS
        if bytes_by_side.get(side, 0) > get_broadcast_threshold(table.sparkSession)
    }


def join_sides(
    ratings: DataFrame,
    table: DataFrame,
    how: str = "inner",
    large_sides: set[str] | None = None,
    materialized_sides: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Join each rating to its user row and movie row in a table keyed by `(side, id)`.

    Each non-key column c of the table is added as `user_c` and `movie_c`. Large sides are joined
    first, so that the columns of a broadcast side are never shuffled. When looping over tables of the
    same size, call `find_large_sides` once and pass the result. When reusing the same table, also shuffle
    each large side once with `materialize_by_keys` and pass the results, keyed by side, as `materialized_sides`.
    """
    large_sides = find_large_sides(table) if large_sides is None else large_sides
    materialized_sides = materialized_sides or {}
    for side in sorted(ID_COLUMNS, key=lambda side: side not in large_sides):
        join_key = ID_COLUMNS[side]
        lookup_df = materialized_sides.get(side, filter_side(table, side))
        lookup_df = lookup_df.toDF(
            *(join_key.removesuffix("id") + name for name in lookup_df.columns)
        )
        if side in large_sides:
            ratings = salted_join(
                ratings,
                lookup_df,
                [join_key],
                "rating_id",
                how,
                in_place=side in materialized_sides,
            )
        else:
            ratings = ratings.join(broadcast(lookup_df), join_key, how)
    return ratings


def entry_counts(entries: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the entries of each user and movie, returning `(side, id, n)` after any `group_cols`."""
    return (
        entries.select(*group_cols, explode_sides())
        .groupBy(*group_cols, "side", "id")
        .agg(count("*").alias("n"))
    )


def distinct_ids(entries: DataFrame) -> DataFrame:
    """Return `(side, id)` for every user and movie that has an entry."""
    return entries.select(explode_sides()).distinct()


def shape(entries: DataFrame) -> DataFrame:
    """Return one row with the entry, cell, user and movie counts, the maximum ids and the density."""
    cells = entries.groupBy("user_id", "movie_id").agg(count("*").alias("n"))
    stats = cells.agg(
        total("n").alias("n_entries"),
        count("*").alias("n_cells"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        F.max("user_id").alias("max_user_id"),
        F.max("movie_id").alias("max_movie_id"),
    )
    return stats.withColumn(
        "density",
        try_divide("n_cells", col("n_users").cast("double") * col("n_movies")),
    )


def cumulative_batch_stats(entries: DataFrame) -> DataFrame:
    """Return, per batch, the cumulative entry count and approximate distinct counts of users, movies and cells.

    Each batch is aggregated into three fixed-size HyperLogLog sketches, so the window runs over only those.
    """
    sketch_inputs = {
        "users": col("user_id"),
        "movies": col("movie_id"),
        "cells": xxhash64("user_id", "movie_id"),
    }
    sketch_aggs = [
        hll_sketch_agg(value, HLL_BITS).alias(name)
        for name, value in sketch_inputs.items()
    ]
    sketches = (
        entries.groupBy("batch_no", merge_group_key())
        .agg(count("*").alias("n"), *sketch_aggs)
        .groupBy("batch_no")
        .agg(
            F.sum("n").alias("n"),
            *(hll_union_agg(name).alias(name) for name in sketch_inputs),
        )
    )
    window = Window.orderBy("batch_no")
    return sketches.select(
        "batch_no",
        F.sum("n").over(window).alias("n_entries"),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(window)).alias(
                f"approx_{name}"
            )
            for name in sketch_inputs
        ),
    )


def index_ids(entries: DataFrame) -> DataFrame:
    """Return `(side, id, idx)`, assigning each side's ids contiguous zero-based indices in ascending order."""
    indexed = with_position(distinct_ids(entries), ["side"], ["id"])
    return indexed.select("side", "id", col("position").alias("idx"))


def recode(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Return `(rating_id, user_idx, movie_idx, rating)`, mapping ids through a materialized result of `index_ids`."""
    return join_sides(entries, index).select(
        "rating_id", "user_idx", "movie_idx", "rating"
    )


def is_latest_batch(ratings: DataFrame) -> Column:
    """Return a predicate that matches the rows with the highest `batch_no` in `ratings`."""
    return col("batch_no").eqNullSafe(ratings.agg(F.max("batch_no")).first()[0])
