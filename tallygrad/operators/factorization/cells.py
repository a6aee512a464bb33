"""Exact cosine nearest neighbours without scoring every pair (Lu, Shen, Chen and Ooi, VLDB 2012).

Each vector is assigned to the Voronoi *cell* of its nearest pivot. Searching that cell gives a lower bound
on the cosine of its neighbours, and only the cells whose boundary is within that bound are then probed. The
pivots are a bounded sample and affect only performance: the results match those of `search.best_matches`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit, sequence

from tallygrad.functions.arrays import vectors_to_matrix
from tallygrad.functions.hashing import seeded_random_int, seeded_random_bits
from tallygrad.functions.vectors import literal_array
from tallygrad.operators.factorization.search import (
    MAX_TASK_TILES,
    MAX_TILE_SIDE,
    best_matches,
    merge_matches,
)
from tallygrad.operators.factorization.tile import MATCH_SCHEMA, search_tile
from tallygrad.plans.parallel import apply_cogrouped, choose_partition_count
from tallygrad.plans.scratch import materialize

CELL_SIZE = 1024

# Below the minimum, nearly all cells are adjacent, so few can be pruned.
_MIN_CELLS, _MAX_CELLS = 32, 8192
_VECTOR_BATCH_SIZE = 256
# Much larger than the rounding error of a cosine, so that rounding never causes a cell to be pruned.
_EPSILON = 1e-9
_NO_THRESHOLD = -2.0


def _batch_slices(n_vectors: int) -> Iterator[slice]:
    return (
        slice(start, start + _VECTOR_BATCH_SIZE)
        for start in range(0, n_vectors, _VECTOR_BATCH_SIZE)
    )


def _find_candidate_cells(
    pivots: np.ndarray,
    vectors: np.ndarray,
    own_cells: np.ndarray,
    thresholds: np.ndarray,
) -> pa.Array:
    """For each unit vector, return the other cells that may contain a match with a cosine at or above its threshold.

    Pruning relies on each cell lying entirely beyond the hyperplane that bisects its pivot and the vector's own pivot.
    """
    rows = np.arange(len(vectors))
    cosines = vectors @ pivots.T
    radii = np.sqrt(2 - 2 * thresholds + _EPSILON)
    pivot_dists = np.sqrt(2 - 2 * pivots[own_cells] @ pivots.T + _EPSILON)
    is_candidate = (
        cosines[rows, own_cells, None] - cosines
        <= radii[:, None] * pivot_dists + _EPSILON
    )
    is_candidate[rows, own_cells] = False
    offsets = np.append(0, is_candidate.sum(axis=1).cumsum())
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.nonzero(is_candidate)[1].astype(np.int32)
    )


def _cell_sizes(df: DataFrame, n_cells: int) -> np.ndarray:
    counts = dict(df.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(n_cells)], float)


def _search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    splits: np.ndarray,
    k: int,
    tolerance: float,
) -> DataFrame:
    """Match each query `(id, vec, cell, bar)` to the other vectors in that cell, keeping scores of at least `bar`.

    `splits` holds each cell's query and candidate counts divided by the tile side, so a large cell has many tiles.
    """
    shapes = np.ceil(splits).clip(1).astype(int)
    offsets = np.append(0, shapes.prod(axis=0).cumsum())
    offset, n_rows, n_columns = (
        literal_array(values.tolist(), "int")[col("cell")]
        for values in (offsets, *shapes)
    )

    def assign_tiles(df: DataFrame, row: Column, column: Column) -> DataFrame:
        grid_df = df.withColumn("row", row).withColumn("column", column)
        return grid_df.select(
            *df.columns, (offset + col("row") * n_columns + col("column")).alias("tile")
        )

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        ids = tile_queries["id"].combine_chunks()
        matches = search_tile(
            tile_queries,
            tile_candidates,
            pa.table({"id": ids, "match_id": ids}),
            k,
            tolerance,
        )
        return matches.filter(
            pc.greater_equal(
                matches["score"],
                tile_queries["bar"].take(pc.index_in(matches["id"], ids)),
            )
        )

    all_rows, all_columns = (
        explode(sequence(lit(0), n - 1)) for n in (n_rows, n_columns)
    )
    tiled_queries = assign_tiles(
        queries, seeded_random_int(n_rows, 0, "row", "id"), all_columns
    )
    tiled_candidates = assign_tiles(
        candidates, all_rows, seeded_random_int(n_columns, 0, "column", "id")
    )
    n_tasks = choose_partition_count(
        queries.sparkSession, int(offsets[-1]), 1, MAX_TASK_TILES
    )
    return apply_cogrouped(
        tiled_queries, tiled_candidates, "tile", n_tasks, search, MATCH_SCHEMA
    )


def exact_neighbours(
    unit_vecs: DataFrame,
    k: int,
    tolerance: float = 0.0,
    cell_size: int = CELL_SIZE,
    max_side: int = MAX_TILE_SIDE,
) -> DataFrame:
    """Return the `k` nearest neighbours of each unit vector `(id, vec)` as `(id, place, match_id, score)`.

    If probing would score more than half of all pairs, as with few vectors or random high-dimensional
    ones, this falls back to a full search, which gives the same result more cheaply.
    """

    def run_full_search() -> DataFrame:
        return best_matches(
            unit_vecs,
            unit_vecs,
            unit_vecs.select("id", col("id").alias("match_id")),
            k,
            tolerance,
            max_side,
        )

    n_vectors = unit_vecs.count()
    n_cells = min(n_vectors // cell_size, _MAX_CELLS)
    if n_cells < _MIN_CELLS:
        return run_full_search()
    pivots = vectors_to_matrix(
        unit_vecs.orderBy(seeded_random_bits(0, "pivot", "id"))
        .limit(n_cells)
        .toArrow()["vec"]
    )

    @arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        matrix = vectors_to_matrix(vectors)
        nearest_pivots = [
            (matrix[rows] @ pivots.T).argmax(axis=1)
            for rows in _batch_slices(len(matrix))
        ]
        return pa.array(np.concatenate(nearest_pivots), pa.int32())

    @arrow_udf("array<int>")
    def find_cells_to_probe(
        vectors: pa.Array, own_cells: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        columns = (
            vectors_to_matrix(vectors),
            own_cells.to_numpy(),
            thresholds.to_numpy(),
        )
        batches = [
            _find_candidate_cells(pivots, *(column[rows] for column in columns))
            for rows in _batch_slices(len(vectors))
        ]
        return pa.concat_arrays(batches)

    members = materialize(
        unit_vecs.select("id", "vec", assign_cell("vec").alias("cell"))
    )
    n_members = _cell_sizes(members, n_cells)
    local_queries = members.withColumn("bar", lit(_NO_THRESHOLD))
    local_matches = materialize(
        _search_cells(
            local_queries,
            members,
            np.array([n_members, n_members]) / max_side,
            k,
            tolerance,
        )
    )

    thresholds = local_matches.filter(col("place") == k).select(
        "id", (col("score") - tolerance - _EPSILON).alias("bar")
    )
    with_thresholds = members.join(thresholds.hint("merge"), "id", "left").fillna(
        _NO_THRESHOLD, "bar"
    )
    probes = with_thresholds.withColumn(
        "cell", explode(find_cells_to_probe("vec", "cell", "bar"))
    )
    n_probes = _cell_sizes(probes, n_cells)
    if n_probes @ n_members > n_vectors**2 / 2:
        return run_full_search()
    probe_matches = _search_cells(
        probes, members, np.array([n_probes, n_members]) / max_side, k, tolerance
    )
    return merge_matches(local_matches.union(probe_matches), k, tolerance)
