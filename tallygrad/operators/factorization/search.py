"""Exact top-k search by dot product between two tables of vectors `(id, vec)`.

Results are `(id, place, match_id, score)`, ranked by descending score and then ascending `match_id`. Both
tables are partitioned into groups of bounded size, and each pair of groups forms a *tile*, searched by one
task. The cross product is never materialized as rows: a tile emits only its top k per query. Nothing is
broadcast.
"""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    lit,
    sqrt,
)

from tallygrad.functions.hashing import seeded_random_int
from tallygrad.functions.vectors import build_array, dot
from tallygrad.operators.factorization.factors import get_rank
from tallygrad.operators.factorization.tile import MATCH_SCHEMA, search_tile
from tallygrad.plans.parallel import apply_cogrouped, choose_partition_count
from tallygrad.plans.ranks import top_k

MAX_TILE_SIDE = 1 << 16
MAX_TASK_TILES = 4

_MIN_TILE_SIDE = 2048
_MAX_TILE_BANS = 1 << 17
_MAX_TILE_MATCHES = 1 << 17
# Hashing fills tiles unevenly, so a tile counts as skewed only above this multiple of the per-tile exclusion limit.
_SKEW_FACTOR = 1.5
_MAX_CROWDED_TILES = 1000


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Scale the vectors to unit length, so that dot products are cosines. Zero vectors are dropped."""
    rank = get_rank(vectors)
    with_max_abs = vectors.withColumn(
        "peak", greatest(array_max("vec"), -array_min("vec"))
    ).filter("peak > 0")
    # Divide by the largest absolute value first, so that the squares neither overflow nor underflow.
    scaled = with_max_abs.select(
        "id", build_array(rank, "vec[{k}] / peak").alias("vec")
    )
    with_norm = scaled.withColumn("length", sqrt(dot("vec", "vec", rank)))
    return with_norm.select("id", build_array(rank, "vec[{k}] / length").alias("vec"))


def explode_range(n: int) -> Column:
    """Return a generator expression that emits one row for each integer from 0 to `n` - 1."""
    return expr(f"explode(sequence(0, {n - 1}))")


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    banned: DataFrame,
    n_tasks: int,
    k: int,
    tolerance: float = 0.0,
) -> DataFrame:
    """Run a top-`k` search within each tile. All three inputs must have a `tile` column."""

    def search(vectors: pa.Table, tile_exclusions: pa.Table) -> pa.Table:
        is_query = vectors["is_query"]
        return search_tile(
            vectors.filter(is_query),
            vectors.filter(pc.invert(is_query)),
            tile_exclusions,
            k,
            tolerance,
        )

    # Exclusions are the most numerous rows. As a separate cogroup input, they are shuffled without a vector column.
    query_rows = queries.select("tile", lit(True).alias("is_query"), "id", "vec")
    candidate_rows = candidates.select(
        "tile", lit(False).alias("is_query"), "id", "vec"
    )
    exclusions = banned.select("tile", "id", "match_id")
    return apply_cogrouped(
        query_rows.union(candidate_rows),
        exclusions,
        "tile",
        n_tasks,
        search,
        MATCH_SCHEMA,
    )


def _refine_grid(
    n_rows: int, n_columns: int, n_tiles: int, sizes: tuple[int, int], k: int
) -> tuple[int, int]:
    """Grow the grid to `n_tiles` tiles by adding either rows or columns, whichever shuffles less data.

    Each grid row replicates all candidates. Each grid column replicates all queries and emits `k` matches per query.
    """
    n_queries, n_candidates = sizes
    taller_grid = max(n_rows, min(n_queries, math.ceil(n_tiles / n_columns))), n_columns
    wider_grid = n_rows, max(n_columns, math.ceil(n_tiles / n_rows))
    if wider_grid[1] > n_candidates:
        return taller_grid
    return min(
        taller_grid,
        wider_grid,
        key=lambda grid: grid[0] * n_candidates + grid[1] * n_queries * (1 + k),
    )


def _deduplicate_skewed_exclusions(
    exclusions: DataFrame, n_exclusions: int
) -> DataFrame:
    """Deduplicate the exclusions in skewed tiles. Elsewhere duplicates are harmless and not worth a shuffle."""
    skew_threshold = _SKEW_FACTOR * _MAX_TILE_BANS
    if n_exclusions <= skew_threshold:
        return exclusions
    skewed_tiles = (
        exclusions.groupBy("tile")
        .count()
        .filter(col("count") > skew_threshold)
        .take(_MAX_CROWDED_TILES + 1)
    )
    if not skewed_tiles:
        return exclusions
    if len(skewed_tiles) > _MAX_CROWDED_TILES:
        return exclusions.distinct()
    is_skewed = col("tile").isin([row.tile for row in skewed_tiles])
    return exclusions.filter(~is_skewed).union(exclusions.filter(is_skewed).distinct())


def best_matches(
    queries: DataFrame,
    candidates: DataFrame,
    banned: DataFrame,
    k: int,
    tolerance: float = 0.0,
    max_side: int = MAX_TILE_SIDE,
    rescan_bans: bool = False,
) -> DataFrame:
    """Return each query's top `k` candidates, excluding the `banned` pairs `(id, match_id)`.

    Scores within `tolerance` of each other are treated as ties. Deduplicating `banned` costs an extra shuffle. If it
    is cheap to rescan, set `rescan_bans` to detect skewed tiles first and deduplicate only their exclusions.
    """
    spark = queries.sparkSession
    sizes = (queries.count(), candidates.count())
    vectors_per_core = math.ceil(max(sizes) / spark.sparkContext.defaultParallelism)
    tile_side = min(max(vectors_per_core, _MIN_TILE_SIDE), max_side)
    n_rows, n_columns = (max(1, math.ceil(size / tile_side)) for size in sizes)
    # A tile holds `k` matches per query, so allow many queries per tile only if that avoids replicating many candidates.
    n_rows = max(
        n_rows, math.ceil(sizes[0] / max(1, _MAX_TILE_MATCHES // max(1, k), sizes[1]))
    )
    # Exclusions also use memory, and a few queries with long histories can have many of them.
    n_exclusions = banned.count()
    n_rows, n_columns = _refine_grid(
        n_rows, n_columns, math.ceil(n_exclusions / _MAX_TILE_BANS), sizes, k
    )

    def assign_tiles(df: DataFrame, row: Column, column: Column) -> DataFrame:
        grid_df = df.withColumn("row", row).withColumn("column", column)
        return grid_df.select(
            *df.columns, (col("row") * n_columns + col("column")).alias("tile")
        )

    query_row = seeded_random_int(n_rows, 0, "row", "id")
    exclusion_column = seeded_random_int(n_columns, 0, "column", "match_id")
    if rescan_bans:
        exclusions = _deduplicate_skewed_exclusions(
            assign_tiles(banned, query_row, exclusion_column), n_exclusions
        )
    else:
        exclusions = assign_tiles(banned.distinct(), query_row, exclusion_column)
    matches = search_tiles(
        assign_tiles(queries.select("id", "vec"), query_row, explode_range(n_columns)),
        assign_tiles(
            candidates.select("id", "vec"),
            explode_range(n_rows),
            seeded_random_int(n_columns, 0, "column", "id"),
        ),
        exclusions,
        choose_partition_count(spark, n_rows * n_columns, 1, MAX_TASK_TILES),
        k,
        tolerance,
    )
    return matches if n_columns == 1 else merge_matches(matches, k, tolerance)


def merge_matches(matches: DataFrame, k: int, tolerance: float) -> DataFrame:
    """Merge the per-tile matches into each query's overall top `k`."""
    sort_cols = [desc("score"), "match_id"]
    if tolerance:
        score_window = Window.partitionBy("id").orderBy(*sort_cols)
        starts_new_tier = lag("score").over(score_window) - col("score") > tolerance
        matches = matches.withColumn("is_drop", starts_new_tier).withColumn(
            "tier", count_if("is_drop").over(score_window)
        )
        sort_cols = ["tier", "match_id"]
    return top_k(matches, ["id"], sort_cols, k).select(
        "id", "place", "match_id", "score"
    )
