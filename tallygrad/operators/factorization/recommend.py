"""Recommendations and nearest neighbours from a factor model."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, element_at, least, lit, log2

from tallygrad.functions.numeric import total
from tallygrad.functions.vectors import literal_array
from tallygrad.operators.factorization.approximate import (
    approximate_neighbours,
    shortlist_matches,
)
from tallygrad.operators.factorization.cells import exact_neighbours
from tallygrad.operators.factorization.factors import filter_known_entries
from tallygrad.operators.factorization.matrix import (
    MOVIES,
    USERS,
    is_latest_batch,
    filter_side,
)
from tallygrad.operators.factorization.search import best_matches, normalize_vectors
from tallygrad.plans.scratch import materialize

# Cosines within this tolerance are treated as ties, so that scaling a vector cannot change a ranking.
COSINE_TOLERANCE = 1e-12


def _rated_pairs(ratings: DataFrame, query_col: str, match_col: str) -> DataFrame:
    return ratings.selectExpr(
        f"bigint({query_col}) AS id", f"bigint({match_col}) AS match_id"
    ).dropna()


def recommend_movies(
    ratings: DataFrame, factors: DataFrame, k: int, exact: bool = True
) -> DataFrame:
    """Return each user's top `k` movies as `(user_id, place, movie_id, score)`, excluding pairs in `ratings`."""
    search = best_matches if exact else shortlist_matches
    matches = search(
        filter_side(factors, USERS),
        filter_side(factors, MOVIES),
        _rated_pairs(ratings, "user_id", "movie_id"),
        k,
    )
    return matches.toDF("user_id", "place", "movie_id", "score")


def recommend_users(ratings: DataFrame, factors: DataFrame, k: int) -> DataFrame:
    """Return each movie's top `k` users as `(movie_id, place, user_id, score)`, excluding pairs in `ratings`."""
    rated = _rated_pairs(ratings, "movie_id", "user_id")
    matches = best_matches(
        filter_side(factors, MOVIES),
        filter_side(factors, USERS),
        rated,
        k,
        rescan_bans=True,
    )
    return matches.toDF("movie_id", "place", "user_id", "score")


def nearest_neighbours(vectors: DataFrame, k: int, exact: bool = True) -> DataFrame:
    """Return the `k` nearest neighbours of each non-zero vector `(id, vec)` as `(id, place, other_id, cosine)`."""
    if exact:
        matches = exact_neighbours(
            materialize(normalize_vectors(vectors)), k, COSINE_TOLERANCE
        )
    else:
        matches = approximate_neighbours(vectors, k)
    return matches.toDF("id", "place", "other_id", "cosine")


def evaluate_ranking(
    ratings: DataFrame, factors: DataFrame, k: int, min_rating: int = 4
) -> DataFrame:
    """Compute hit rate, recall and NDCG of top-`k` recommendations, using the latest batch as the holdout set.

    A movie is relevant to a user who rated it at least `min_rating` in that batch and had not rated it before.
    """
    is_holdout = is_latest_batch(ratings)
    seen = _rated_pairs(ratings.filter(~is_holdout), "user_id", "movie_id")
    positives = filter_known_entries(
        ratings.filter(is_holdout & (col("rating") >= min_rating)), factors
    )
    relevant = materialize(
        _rated_pairs(positives, "user_id", "movie_id")
        .distinct()
        .join(seen, ["id", "match_id"], "anti")
    )
    users = materialize(
        filter_side(factors, USERS).join(relevant.select("id").distinct(), "id", "semi")
    )
    recommendations = best_matches(
        users, filter_side(factors, MOVIES), seen.join(users, "id", "semi"), k
    )

    per_user = (
        relevant.join(recommendations, ["id", "match_id"], "left")
        .groupBy("id")
        .agg(
            count("*").alias("n_relevant"),
            count("place").alias("n_listed"),
            total(1 / log2(col("place") + 1)).alias("gain"),
        )
    )
    ideal_dcg = literal_array(
        accumulate(1 / math.log2(position + 1) for position in range(1, k + 1)),
        "double",
    )
    return per_user.agg(
        count("*").alias("n_users"),
        avg(least("n_listed", lit(1))).alias("hit_rate"),
        avg(col("n_listed") / col("n_relevant")).alias("recall"),
        avg(
            col("gain") / element_at(ideal_dcg, least("n_relevant", lit(k)).cast("int"))
        ).alias("ndcg"),
    )
