"""Tests for factorization shuffle volume, storage and peak memory, using synthetic ratings and vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tallygrad.operators.factorization import recommend, search
from tallygrad.operators.factorization.factors import random_factors
from tallygrad.operators.factorization.gradients import apply_batch_step
from tallygrad.operators.factorization.matrix import distinct_ids, entry_counts
from tallygrad.plans.scratch import materialize
from tests.helpers import assert_same_rows, collect_rows, traffic

N_USERS, N_MOVIES = 3000, 12


def make_sparse_ratings(spark, ratings_per_user: int = 1):
    rng = np.random.default_rng(7)
    n_entries = ratings_per_user * N_USERS
    columns = {
        "rating_id": rng.permutation(n_entries) - n_entries // 2,
        "user_id": np.arange(n_entries) % N_USERS,
        "movie_id": rng.integers(N_MOVIES, size=n_entries),
        "rating": rng.integers(1, 6, n_entries),
        "batch_no": rng.integers(10, size=n_entries),
    }
    return spark.createDataFrame(pa.table(columns))


def model_bytes(rank: int) -> int:
    return 8 * rank * (N_USERS + N_MOVIES)


@pytest.fixture
def largest_tile(monkeypatch) -> dict[str, int]:
    """Record the maximum query and exclusion counts per tile in the most recent search."""
    max_sizes = {}
    original_search_tiles = search.search_tiles

    def search_tiles_spy(queries, candidates, exclusions, *args):
        for name, df in (("queries", queries), ("bans", exclusions)):
            max_sizes[name] = max(
                size for _, size in df.groupBy("tile").count().collect()
            )
        return original_search_tiles(queries, candidates, exclusions, *args)

    monkeypatch.setattr(search, "search_tiles", search_tiles_spy)
    return max_sizes


def test_tile_exclusion_limit_splits_tiles_without_changing_results(
    spark, monkeypatch, largest_tile
):
    ratings = make_sparse_ratings(spark, 4)
    model = materialize(random_factors(distinct_ids(ratings), 3, 0))
    expected = collect_rows(recommend.evaluate_ranking(ratings, model, 3))
    assert largest_tile["bans"] <= 3 * expected[0][0]
    monkeypatch.setattr(search, "_MAX_TILE_BANS", 200)
    assert_same_rows(recommend.evaluate_ranking(ratings, model, 3), expected)
    assert largest_tile["bans"] < 300


def test_tile_match_limit_splits_users_across_tiles_for_small_catalog(
    spark, monkeypatch, largest_tile
):
    ratings = make_sparse_ratings(spark)
    model = materialize(random_factors(distinct_ids(ratings), 3, 0))
    expected = sorted(collect_rows(recommend.recommend_movies(ratings, model, 5)))
    monkeypatch.setattr(search, "_MAX_TILE_MATCHES", 1000)
    assert (
        sorted(collect_rows(recommend.recommend_movies(ratings, model, 5))) == expected
    )
    assert largest_tile["queries"] < 300


def test_batch_step_shuffles_model_once(spark, like_large_data):
    ratings = materialize(make_sparse_ratings(spark))
    model = materialize(random_factors(entry_counts(ratings), 16, 0))
    with traffic(spark) as metrics:
        updated_factors = collect_rows(apply_batch_step(model, ratings, 16, 0.01, 1.0))
    assert sum(row[3] for row in updated_factors) == 4 * N_USERS
    assert 0 < metrics["shuffled_bytes"] < 2 * model_bytes(16)
