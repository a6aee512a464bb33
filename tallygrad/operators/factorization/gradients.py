"""Gradients of the regularized squared error, and a single batch gradient descent step."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode

from tallygrad.functions.arrays import vectors_to_matrix, matrix_to_vectors
from tallygrad.functions.vectors import build_array
from tallygrad.operators.factorization.factors import (
    filter_known_entries,
    with_entry_counts,
    with_predictions,
)
from tallygrad.operators.factorization.matrix import (
    filter_complete_entries,
    entry_counts,
)
from tallygrad.operators.factorization.user_groups import UserGroups, known_rows
from tallygrad.plans.scratch import materialize
from tallygrad.plans.sums import sum_vectors


def _squared_error_gradient(prediction: Column) -> Column:
    return -2 * (col("rating") - prediction)


def entry_gradients(
    ratings: DataFrame, factors: DataFrame, regularization: float
) -> DataFrame:
    """Return the prediction and the user and movie gradients for each entry and factor."""
    factors_with_counts = materialize(
        with_entry_counts(factors, filter_known_entries(ratings, factors))
    )
    predictions = with_predictions(
        filter_complete_entries(ratings), factors_with_counts
    )
    exploded = predictions.select("*", posexplode("user_vec").alias("factor_no", "w"))
    error_grad = _squared_error_gradient(col("prediction"))
    w = col("w")
    h = col("movie_vec")[col("factor_no")]
    return exploded.select(
        "rating_id",
        "factor_no",
        "prediction",
        (error_grad * h + 2 * regularization * w / col("user_n")).alias("grad_w"),
        (error_grad * w + 2 * regularization * h / col("movie_n")).alias("grad_h"),
    )


def _sum_gradients(entries: pa.Table, vectors: pa.Table, rank: int) -> np.ndarray:
    """Return one row per vector: the sum of its entries' squared-error gradients, followed by the entry count."""
    entries, rows = known_rows(entries, vectors)
    grad_sums = np.zeros((vectors.num_rows, rank + 1))
    if entries.num_rows:
        by_factor = vectors_to_matrix(vectors["vec"]).T
        with np.errstate(over="ignore", invalid="ignore"):
            error_grads = -2 * (
                entries["rating"].to_numpy()
                - sum(values[rows].prod(axis=0) for values in by_factor)
            )
            for factor_no, values in enumerate(by_factor):
                grad_sums[:, factor_no] = np.bincount(
                    rows.ravel(),
                    (error_grads * values[rows[::-1]]).ravel(),
                    len(grad_sums),
                )
        grad_sums[:, rank] = np.bincount(rows.ravel(), minlength=len(grad_sums))
    return grad_sums


def apply_batch_step(
    factors: DataFrame,
    entries: DataFrame,
    rank: int,
    step_size: float,
    regularization: float,
) -> DataFrame:
    """Apply one gradient descent step to each vector referenced by `entries`, using its mean gradient.

    `factors` must include `n`, each vector's cumulative entry count, which is incremented in the result.
    A user's gradients are summed in the task that holds the user's vector, so the model is shuffled only once.
    """

    def sum_local_gradients(group: pa.Table, vectors: pa.Table) -> pa.Table:
        grad_sums = matrix_to_vectors(_sum_gradients(group, vectors, rank))
        # Spark rejects a result whose array elements are declared non-nullable, as the input's may be.
        fields = {name: vectors[name] for name in columns} | {
            "vec": vectors["vec"].cast(grad_sums.type),
            "pull": grad_sums,
        }
        return pa.table(fields).filter(~vectors["is_shared"].to_numpy())

    def sum_shared_gradients(group: pa.Table, vectors: pa.Table) -> pa.Table:
        grad_sums = _sum_gradients(group, vectors, rank)
        has_shared_gradient = vectors["is_shared"].to_numpy() & (grad_sums[:, rank] > 0)
        return (
            vectors.select(keys)
            .append_column("pull", matrix_to_vectors(grad_sums))
            .filter(has_shared_gradient)
        )

    factors = factors.selectExpr(
        "side",
        "bigint(id) AS id",
        "cast(vec AS array<double>) AS vec",
        "bigint(n) AS n",
    )
    entries = entries.selectExpr(
        "rating_id", "user_id", "movie_id", "double(rating) AS rating"
    )
    groups = UserGroups(entries, entry_counts(entries), factors)
    keys = ["side", "id"]
    columns = factors.columns
    local = groups.apply(
        sum_local_gradients,
        "side string, id bigint, vec array<double>, n bigint, pull array<double>",
    )
    shared = sum_vectors(
        groups.apply(
            sum_shared_gradients, "side string, id bigint, pull array<double>"
        ),
        keys,
        "pull",
        rank + 1,
    )
    with_gradients = local.unionByName(groups.shared.join(shared, keys, "left"))
    gradient = f"pull[{{k}}] / pull[{rank}] + {2.0 * regularization}D * vec[{{k}}] / n"
    updated_vec = build_array(
        rank,
        f"vec[{{k}}] - if(nvl(pull[{rank}], 0) = 0, 0D, {float(step_size)}D * ({gradient}))",
    )
    with_counts = with_gradients.withColumn(
        "n", expr(f"n + nvl(bigint(pull[{rank}]), 0)")
    )
    return with_counts.select("side", "id", updated_vec.alias("vec"), "n")
