"""Test shuffle volume and edge cases in the movie audience search. All ratings and vectors are synthetic."""

import numpy as np
import pytest

from tallygrad.operators.factorization import search
from tallygrad.operators.factorization.factors import FACTOR_SCHEMA
from tallygrad.operators.factorization.recommend import recommend_users
from tallygrad.plans.scratch import create_small_df
from tests.helpers import assert_same_rows, collect_rows, traffic

K, TILE_BANS = 3, 500
# Small integer factors keep the scores exact and produce many ties.
USER_FACTORS = dict(
    enumerate(
        np.random.default_rng(0).integers(-9, 10, (2000, 2)).astype(float).tolist(), -1
    )
)
MOVIE_FACTORS = {
    -1: [1.0, 2.0],
    0: [0.0, 0.0],
    1: [-3.0, 1.0],
    2: [2.0, 0.0],
    3: [-1.0, -1.0],
    4: [4.0, -5.0],
}
RATED_PAIRS = [
    (user, movie)
    for user in USER_FACTORS
    for movie in MOVIE_FACTORS
    if (user + movie) % 2
]


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(search, "_MAX_TILE_BANS", TILE_BANS)


def run_movie_audiences(
    spark, rated_pairs, user_factors=USER_FACTORS, movie_factors=MOVIE_FACTORS
) -> list[tuple]:
    factor_rows = [("w", *row) for row in user_factors.items()] + [
        ("h", *row) for row in movie_factors.items()
    ]
    ratings = create_small_df(spark, rated_pairs, "user_id bigint, movie_id bigint")
    return collect_rows(
        recommend_users(ratings, create_small_df(spark, factor_rows, FACTOR_SCHEMA), K)
    )


def compute_brute_force_audiences(
    rated_pairs, user_factors=USER_FACTORS, movie_factors=MOVIE_FACTORS
) -> list[tuple]:
    seen, rows = set(rated_pairs), []
    for movie, vec in movie_factors.items():
        scores = {
            user: float(np.dot(vec, user_factors[user]))
            for user in user_factors
            if (user, movie) not in seen
        }
        top_users = sorted(
            scores.items(), key=lambda user_score: (-user_score[1], user_score[0])
        )[:K]
        rows += [
            (movie, rank, *user_score) for rank, user_score in enumerate(top_users, 1)
        ]
    return rows


def test_ratings_and_user_vectors_are_shuffled_once(spark):
    with traffic(spark) as metrics:
        actual = run_movie_audiences(spark, RATED_PAIRS)
    assert_same_rows(actual, compute_brute_force_audiences(RATED_PAIRS))
    assert 0 < metrics["shuffled_rows"] < 1.1 * (len(RATED_PAIRS) + len(USER_FACTORS))


@pytest.mark.parametrize("max_crowded_tiles", [0, 1000])
def test_duplicate_ratings_do_not_exceed_tile_exclusion_limit(
    spark, monkeypatch, max_crowded_tiles
):
    exclusion_counts = []
    original_search_tiles = search.search_tiles

    def search_tiles_spy(queries, candidates, exclusions, *args):
        exclusion_counts.extend(
            n for _, n in exclusions.groupBy("tile").count().collect()
        )
        return original_search_tiles(queries, candidates, exclusions, *args)

    monkeypatch.setattr(search, "search_tiles", search_tiles_spy)
    monkeypatch.setattr(search, "_MAX_CROWDED_TILES", max_crowded_tiles)
    rated_pairs = RATED_PAIRS + [(0, movie) for movie in MOVIE_FACTORS] * 300
    assert_same_rows(
        run_movie_audiences(spark, rated_pairs),
        compute_brute_force_audiences(rated_pairs),
    )
    assert max(exclusion_counts) <= TILE_BANS


def test_handles_null_ids_unknown_ids_and_duplicate_ratings(spark):
    rated_by_all_but_one = [(user, 4) for user in USER_FACTORS if user != 2]
    rated_by_all = [(user, 3) for user in USER_FACTORS]
    rated_pairs = (
        RATED_PAIRS
        + rated_by_all_but_one
        + rated_by_all
        + [(None, 1), (2, None), (None, None), (9999, 1), (2, 9999)] * 800
    )
    assert_same_rows(
        run_movie_audiences(spark, rated_pairs),
        compute_brute_force_audiences(rated_pairs),
    )


@pytest.mark.parametrize(
    "tables",
    [
        ([], USER_FACTORS, MOVIE_FACTORS),
        (RATED_PAIRS, {}, MOVIE_FACTORS),
        (RATED_PAIRS, USER_FACTORS, {}),
    ],
)
def test_handles_empty_input_table(spark, tables):
    assert_same_rows(
        run_movie_audiences(spark, *tables), compute_brute_force_audiences(*tables)
    )
