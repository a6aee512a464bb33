"""Fold in new users by solving exactly for their vectors with the movie vectors held fixed."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, element_at, lit

from tallygrad.errors import SettingsError
from tallygrad.functions.arrays import vectors_to_matrix, matrix_to_vectors
from tallygrad.operators.factorization.factors import get_rank
from tallygrad.operators.factorization.matrix import (
    MOVIES,
    USERS,
    filter_complete_entries,
    filter_side,
)
from tallygrad.plans.joins import lookup_join
from tallygrad.plans.sums import sum_vectors


def fold_in_users(
    ratings: DataFrame, factors: DataFrame, regularization: float
) -> DataFrame:
    """Return `(side, id, vec, n_entries)` for each user without a vector who rated a movie that has one.

    Each vector is the solution of a ridge regression. The normal equations are sums over the user's entries,
    so Spark can use partial aggregation and a user with very many entries does not cause task skew.
    """
    if regularization <= 0:
        raise SettingsError(
            f"folding in needs a positive regularization, not {regularization}"
        )
    rank = get_rank(factors)
    existing_users = filter_side(factors, USERS).select(
        col("id").alias("user_id"), lit(True).alias("is_stored")
    )
    movies = filter_side(factors, MOVIES).select(
        col("id").alias("movie_id"), col("vec").alias("h")
    )
    flagged_entries = lookup_join(
        filter_complete_entries(ratings),
        existing_users,
        ["user_id"],
        "rating_id",
        "left",
    )
    new_user_entries = lookup_join(
        flagged_entries.filter("is_stored IS NULL"), movies, ["movie_id"], "rating_id"
    )

    rows, columns = np.triu_indices(rank)
    upper_triangle = "flatten(transform(h, (x, i) -> transform(slice(h, i + 1, size(h)), y -> x * y)))"
    terms = f"concat({upper_triangle}, transform(h, x -> x * rating), array(1D))"
    entry_terms = new_user_entries.selectExpr("user_id AS id", f"{terms} AS sums")

    @arrow_udf("array<double>")
    def solve_ridge(sums: pa.Array) -> pa.Array:
        products, rhs, _ = np.split(vectors_to_matrix(sums), [len(rows), -1], axis=1)
        gram_matrices = np.empty((len(sums), rank, rank))
        gram_matrices[:, rows, columns] = gram_matrices[:, columns, rows] = products
        return matrix_to_vectors(
            np.linalg.solve(
                gram_matrices + regularization * np.eye(rank), rhs[..., None]
            )[..., 0]
        )

    return sum_vectors(entry_terms, ["id"], "sums", len(rows) + rank + 1).select(
        lit(USERS).alias("side"),
        "id",
        solve_ridge("sums").alias("vec"),
        element_at("sums", -1).cast("bigint").alias("n_entries"),
    )
