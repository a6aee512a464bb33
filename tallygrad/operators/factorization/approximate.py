"""Approximate top-k searches that compare each vector with a subset of the others. Output is as in `search`.

The subset size needed depends on the data. Each search therefore first computes exact results for a seeded
sample of its queries, then picks the cheapest setting that reaches the target recall on that sample. Vectors
without any structure, such as high-rank random ones, may require falling back to exact search.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, arrow_udf, col, expr, posexplode

from tallygrad.functions.arrays import vectors_to_matrix, matrix_to_vectors
from tallygrad.functions.hashing import seeded_random_int, seeded_random_bits
from tallygrad.functions.vectors import literal_array
from tallygrad.operators.factorization.search import (
    MAX_TILE_SIDE,
    best_matches,
    explode_range,
    search_tiles,
    normalize_vectors,
)
from tallygrad.operators.factorization.tile import MATCH_SCHEMA, rank_top_k, search_tile
from tallygrad.plans.joins import lookup_join
from tallygrad.plans.parallel import choose_partition_count
from tallygrad.plans.ranks import with_position
from tallygrad.plans.scratch import materialize
from tallygrad.plans.sums import sum_over_partitions

_MIN_TASK_VECTORS, _MAX_TASK_VECTORS = 500, 50_000
_MIN_PROBES, _MAX_PROBES = 32, 1000
_MAX_CURVE_DIMS = 12
_N_TEST_QUERIES = 400
_SCORE_BATCH_SIZE = 1 << 22


def _sample_vectors(vectors: DataFrame, n: int, seed: int, salt: str) -> DataFrame:
    return materialize(
        vectors.select("id", "vec")
        .orderBy(seeded_random_bits(seed, salt, "id"))
        .limit(n)
    )


def _filter_by_ids(vectors: DataFrame, ids: np.ndarray) -> DataFrame:
    return vectors.filter(
        f"id IN ({', '.join(f'{identifier}L' for identifier in np.unique(ids)) or 'NULL'})"
    )


def _estimate_shortlist_size(
    test_queries: DataFrame,
    probe_vecs: np.ndarray,
    candidates: DataFrame,
    banned: DataFrame,
    k: int,
    recall: float,
) -> int:
    """Estimate the per-probe shortlist size needed to reach the target `recall` on the test queries."""
    query_table = test_queries.toArrow().sort_by("id")
    ground_truth = best_matches(
        test_queries, candidates, _filter_by_ids(banned, query_table["id"]), k
    ).toArrow()
    if not ground_truth.num_rows:
        return 0
    matches = (
        _filter_by_ids(candidates, ground_truth["match_id"]).toArrow().sort_by("id")
    )
    probe_indices = (vectors_to_matrix(query_table["vec"]) @ probe_vecs.T).argmax(
        axis=1
    )[np.searchsorted(query_table["id"], ground_truth["id"])]
    match_vecs = vectors_to_matrix(matches["vec"])[
        np.searchsorted(matches["id"], ground_truth["match_id"])
    ]
    thresholds = np.vecdot(match_vecs, probe_vecs[probe_indices])

    def count_meeting_thresholds(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(len(thresholds))
        chunk_size = _SCORE_BATCH_SIZE // len(thresholds)
        for vectors in (
            vectors_to_matrix(batch["vec"]) for batch in batches if batch.num_rows
        ):
            for start in range(0, len(vectors), chunk_size):
                counts += (
                    (vectors[start : start + chunk_size] @ probe_vecs.T)[
                        :, probe_indices
                    ]
                    >= thresholds
                ).sum(axis=0)
        return counts

    return 1 + math.ceil(
        np.quantile(
            sum_over_partitions(
                candidates.select("vec"), count_meeting_thresholds, len(thresholds)
            ),
            recall,
        )
    )


def shortlist_matches(
    queries: DataFrame,
    candidates: DataFrame,
    banned: DataFrame,
    k: int,
    recall: float = 0.96,
    seed: int = 0,
) -> DataFrame:
    """Approximate `best_matches` at roughly the target `recall`, replacing misses with the next best matches found.

    A query's ranking depends only on its direction. A few queries are sampled as probes and get an
    exact shortlist; every query then searches the shortlist of the probe closest in direction.
    Queries left with fewer than `k` matches after excluding `banned` pairs fall back to exact search.
    """
    n_queries = queries.count()
    n_candidates = candidates.count()
    unit_queries = normalize_vectors(queries)
    probes = _sample_vectors(
        unit_queries,
        min(max(math.isqrt(n_queries) // 4, _MIN_PROBES), _MAX_PROBES),
        seed,
        "probe",
    )
    probe_table = probes.toArrow().sort_by("id")
    if not probe_table.num_rows:
        return best_matches(queries, candidates, banned, k)
    probe_vecs = vectors_to_matrix(probe_table["vec"])
    test_queries = _sample_vectors(unit_queries, _N_TEST_QUERIES, seed, "test")
    shortlist_size = max(
        20 * k,
        _estimate_shortlist_size(
            test_queries, probe_vecs, candidates, banned, k, recall
        ),
    )
    if shortlist_size > max(20 * k, min(n_candidates // 2, MAX_TILE_SIDE)):
        return best_matches(queries, candidates, banned, k)

    @arrow_udf("int")
    def find_nearest_probe(vectors: pa.Array) -> pa.Array:
        return pa.array(
            (vectors_to_matrix(vectors) @ probe_vecs.T).argmax(axis=1), pa.int32()
        )

    # Allocate enough tiles per probe for worst-case skew, where one probe is nearest to every query.
    tiles_per_probe = math.ceil(n_queries / MAX_TILE_SIDE)
    tile = find_nearest_probe("vec") * tiles_per_probe + seeded_random_int(
        tiles_per_probe, seed, "part", "id"
    )
    tiled_queries = materialize(queries.select("id", "vec", tile.alias("tile")))
    tiled_banned = lookup_join(
        banned.distinct(), tiled_queries.drop("vec"), ["id"], "match_id"
    )

    probe_index = (
        array_position(
            literal_array(probe_table["id"].to_pylist(), "bigint"), col("id")
        )
        - 1
    )
    shortlists = best_matches(probes, candidates, banned.limit(0), shortlist_size)
    tiled_candidates = (
        shortlists.select(probe_index.alias("probe_no"), col("match_id").alias("id"))
        .join(candidates, "id")
        .withColumn("part", explode_range(tiles_per_probe))
        .selectExpr("id", "vec", f"int(probe_no * {tiles_per_probe} + part) AS tile")
    )
    n_partitions = choose_partition_count(
        queries.sparkSession, n_queries, _MIN_TASK_VECTORS, MAX_TILE_SIDE
    )
    approx_matches = materialize(
        search_tiles(tiled_queries, tiled_candidates, tiled_banned, n_partitions, k)
    )

    fallback_queries = materialize(
        tiled_queries.join(approx_matches.filter(col("place") == k), "id", "anti")
    )
    if fallback_queries.isEmpty():
        return approx_matches
    exact_matches = best_matches(
        fallback_queries,
        candidates,
        banned.distinct().join(fallback_queries, "id", "semi"),
        k,
    )
    return approx_matches.join(fallback_queries, "id", "anti").union(exact_matches)


def _z_order_keys(unit_vectors: np.ndarray, n_curves: int, seed: int) -> np.ndarray:
    """Compute each unit vector's key on `n_curves` randomly rotated and shifted Z-order curves."""
    rng = np.random.default_rng(seed)
    n_axes = min(unit_vectors.shape[1], _MAX_CURVE_DIMS)
    n_bits = min(62 // n_axes, 30)
    keys = np.zeros((n_curves, len(unit_vectors)), np.int64)
    for key in keys:
        axes, _ = np.linalg.qr(rng.standard_normal((unit_vectors.shape[1], n_axes)))
        unit_cube_coords = (unit_vectors @ axes + 1) / 4 + rng.uniform(0, 0.49, n_axes)
        cells = (unit_cube_coords * 2**n_bits).astype(np.int64)
        for bit in range(n_bits):
            key |= ((cells >> bit) & 1) @ (1 << (bit * n_axes + np.arange(n_axes)))
    return keys.T


def _brute_force_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    return best_matches(
        queries, candidates, queries.select("id", col("id").alias("match_id")), k
    )


def _tune_run_count(
    unit_vectors: DataFrame,
    positions: DataFrame,
    n_runs: int,
    k: int,
    recall: float,
    seed: int,
) -> int:
    """Reduce `n_runs` until sampled vectors share a run with at least the fraction `recall` of their true neighbours."""
    ground_truth = _brute_force_neighbours(
        _sample_vectors(unit_vectors, _N_TEST_QUERIES, seed, "test"), unit_vectors, k
    ).toArrow()
    ids, pair_indices = np.unique(
        [ground_truth["id"], ground_truth["match_id"]], return_inverse=True
    )
    position_table = (
        _filter_by_ids(positions, ids).select("id", "curve", "along").toArrow()
    )
    pair_positions = (
        position_table["along"]
        .to_numpy()[np.lexsort((position_table["curve"], position_table["id"]))]
        .reshape(len(ids), -1)[pair_indices]
    )
    # Duplicate vectors are adjacent on every curve, and any of them is as good a match as those in the ground truth.
    is_duplicate = np.isclose(ground_truth["score"], 1, rtol=0, atol=1e-12)
    while (
        n_runs > 1
        and np.mean(
            is_duplicate | np.equal(*np.floor(pair_positions * n_runs)).any(axis=1)
        )
        < recall
    ):
        n_runs = n_runs * 3 // 4
    return n_runs


def approximate_neighbours(
    vectors: DataFrame,
    k: int,
    n_curves: int = 5,
    run_length: int = 1024,
    recall: float = 0.9,
    seed: int = 0,
) -> DataFrame:
    """Find each vector's `k` nearest neighbours by cosine similarity, at roughly the target `recall`.

    The vectors are sorted along a space-filling curve and split into equal-length runs, which are
    searched exactly. Neighbours separated on one curve can share a run on another; any still missed
    are replaced by the next best matches found. Runs adapt to data density, so dense regions or many
    duplicates produce more runs, not larger ones. Runs are `run_length` long, or longer if needed
    to reach the target recall.
    """

    @arrow_udf("array<bigint>")
    def compute_curve_keys(unit_vectors: pa.Array) -> pa.Array:
        return matrix_to_vectors(
            _z_order_keys(vectors_to_matrix(unit_vectors), n_curves, seed)
        )

    def search_run(run: pa.Table) -> pa.Table:
        matches = search_tile(
            run, run, pa.table({"id": run["id"], "match_id": run["id"]}), k
        )
        match_lists = {
            name: matrix_to_vectors(matches[name].to_numpy().reshape(run.num_rows, -1))
            for name in ("match_id", "score")
        }
        return pa.table({"id": np.sort(run["id"]), **match_lists})

    def merge_top_k(match_lists: pa.Table) -> pa.Table:
        ids = np.repeat(
            match_lists["id"].to_numpy(), pc.list_value_length(match_lists["score"])
        )
        return rank_top_k(
            ids,
            *(
                np.asarray(pc.list_flatten(match_lists[name]))
                for name in ("match_id", "score")
            ),
            k,
        )

    keyed_vectors = materialize(
        normalize_vectors(vectors).withColumn("keys", compute_curve_keys("vec"))
    )
    n_vectors = keyed_vectors.count()
    n_partitions = choose_partition_count(
        vectors.sparkSession, n_vectors, _MIN_TASK_VECTORS, _MAX_TASK_VECTORS
    )
    per_curve = keyed_vectors.select(
        "id", "vec", posexplode("keys").alias("curve", "key")
    )
    positions = with_position(per_curve, ["curve"], ["key", "id"]).withColumn(
        "along", expr("position / group_size")
    )
    n_runs = max_runs = max(1, n_vectors // max(run_length, 2 * k))
    if max_runs > 1:
        n_runs = _tune_run_count(keyed_vectors, positions, max_runs, k, recall, seed)
    if n_runs < max_runs and (n_runs <= n_curves or n_vectors > n_runs * MAX_TILE_SIDE):
        return _brute_force_neighbours(keyed_vectors, keyed_vectors, k)
    return (
        positions.selectExpr(
            "id", "vec", f"int(curve * {n_runs} + floor(along * {n_runs})) AS run"
        )
        .repartitionById(n_partitions, "run")
        .groupBy("run")
        .applyInArrow(
            search_run, "id bigint, match_id array<bigint>, score array<double>"
        )
        .withColumn("part", seeded_random_int(n_partitions, seed, "part", "id"))
        .repartitionById(n_partitions, "part")
        .groupBy("part")
        .applyInArrow(merge_top_k, MATCH_SCHEMA)
    )
