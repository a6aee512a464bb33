"""Distributed preconditioned conjugate gradient solver for models too large to broadcast.

The model is stored as a DataFrame and trained to convergence. Margins are linear in the weights, so
the line search needs only two numbers per example and label, and no join. Only a few aggregates per
label are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    concat,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    zip_with,
)

from tallygrad.errors import DivergenceError
from tallygrad.functions.vectors import build_array, literal_array
from tallygrad.operators.corpus import with_buckets
from tallygrad.operators.labels import LabelSet
from tallygrad.operators.linear import sum_feature_weights
from tallygrad.plans.scratch import ScratchTable, materialize
from tallygrad.plans.sums import sum_vectors

# Candidate multiples of the Newton step evaluated by the line search.
_STEP_MULTIPLIERS = np.array([2, 1.5, 1.2, 1, 0.7, 0.3, 0.03, 0])
_LOG_LOSS_SQL = "greatest({m}, 0) + log1p(exp(-abs({m}))) - y[{{k}}] * ({m})"


@dataclass(frozen=True)
class SolverResult:
    """A weight table, with each label's objective and an upper bound on its optimality gap."""

    weights: DataFrame
    n_passes: int
    objectives: np.ndarray
    gaps: np.ndarray


def _sum_terms(df: DataFrame, width: int, *terms: str) -> np.ndarray:
    """Sum each SQL term over all rows into a terms x labels array. `{k}` in a term is the label index."""
    terms_df = df.select(
        concat(*(build_array(width, term) for term in terms)).alias("terms")
    )
    return np.reshape(
        sum_vectors(terms_df, [], "terms", width * len(terms)).first()[0],
        (len(terms), width),
    )


def _per_label_literal(values: np.ndarray) -> Column:
    return literal_array(values.tolist(), "double")


def _line_search(
    train_df: DataFrame, model: DataFrame, n_examples: int, width: int, strength: float
) -> np.ndarray:
    """Return each label's step size along `direction`. `slope` is the change in margin per unit step."""
    dot_terms = (
        f"{name}[{{k}}] * direction[{{k}}]"
        for name in ("gradient", "weight", "direction")
    )
    gradient_dot_dir, weight_dot_dir, dir_sq_norm = _sum_terms(model, width, *dot_terms)
    (curvature,) = (
        _sum_terms(train_df, width, "pow(slope[{k}] / cosh(margin[{k}] / 2), 2) / 4")
        / n_examples
    )
    newton_step = -gradient_dot_dir / np.maximum(
        curvature + 2 * strength * dir_sq_norm, np.finfo(float).tiny
    )
    loss_terms = (
        _LOG_LOSS_SQL.format(
            m=f"margin[{{k}}] + {multiplier}D * newton[{{k}}] * slope[{{k}}]"
        )
        for multiplier in _STEP_MULTIPLIERS
    )
    steps = _STEP_MULTIPLIERS[:, None] * newton_step
    objectives = (
        _sum_terms(
            train_df.withColumn("newton", _per_label_literal(newton_step)),
            width,
            *loss_terms,
        )
        / n_examples
    )
    objectives += strength * steps * (2 * weight_dot_dir + steps * dir_sq_norm)
    return steps[objectives.argmin(axis=0), np.arange(width)]


def solve(
    examples: DataFrame,
    labels: LabelSet,
    n_buckets: int,
    strength: float,
    tolerance: float,
    max_passes: int,
) -> SolverResult:
    """Minimize mean log loss plus `strength` times the squared L2 norm of the weights, to within `tolerance`."""
    width = len(labels)
    zeros = array_repeat(lit(0.0), len(labels))
    hashed_df = with_buckets(
        examples.select(monotonically_increasing_id().alias("id"), "y", "tokens"),
        n_buckets,
    )
    train_df = ScratchTable(hashed_df).read().withColumn("margin", zeros)
    n_examples = max(1, train_df.count())
    counts = (
        train_df.select("id", explode("features").alias("feature"))
        .groupBy("id", "feature")
        .count()
    )
    # Precondition with the inverse Hessian diagonal at zero to balance frequent and rare words.
    preconditioner = 1 / (F.sum(col("count") ** 2) / (4 * n_examples) + 2 * strength)
    model = counts.groupBy("feature").agg(preconditioner.alias("scale"))
    model = model.withColumns(dict.fromkeys(["weight", "gradient", "direction"], zeros))
    prev_scaled_sq_norm = np.inf

    for pass_no in range(1, max_passes + 1):
        errors = train_df.select(
            build_array(width, "(1 + tanh(margin[{k}] / 2)) / 2 - y[{k}]").alias(
                "error"
            ),
            "features",
        )
        errors = sum_vectors(
            errors.withColumn("feature", explode("features")),
            ["feature"],
            "error",
            width,
        )
        gradient = build_array(
            width, f"error[{{k}}] / {n_examples} + {2 * strength}D * weight[{{k}}]"
        )
        model = model.join(errors.hint("merge"), "feature").withColumns(
            {"gradient": gradient, "last": model.gradient}
        )
        model = materialize(model.drop("error"))
        scaled_terms = (
            f"scale * gradient[{{k}}] * {name}[{{k}}]" for name in ("gradient", "last")
        )
        scaled_sq_norm, scaled_dot_prev, gradient_sq_norm, weight_sq_norm = _sum_terms(
            model, width, *scaled_terms, "pow(gradient[{k}], 2)", "pow(weight[{k}], 2)"
        )
        if np.all((gaps := gradient_sq_norm / (4 * strength)) <= tolerance):
            objectives = (
                _sum_terms(train_df, width, _LOG_LOSS_SQL.format(m="margin[{k}]"))[0]
                / n_examples
                + strength * weight_sq_norm
            )
            weights = model.select(
                "feature",
                inline(arrays_zip(labels.as_array().alias("label"), "weight")),
            )
            return SolverResult(
                weights.selectExpr("label", "feature AS bucket_no", "weight"),
                pass_no,
                objectives,
                gaps,
            )

        beta = _per_label_literal(
            np.maximum(scaled_sq_norm - scaled_dot_prev, 0)
            / np.maximum(prev_scaled_sq_norm, np.finfo(float).tiny)
        )
        direction = build_array(
            width, "carry[{k}] * direction[{k}] - scale * gradient[{k}]"
        )
        model = (
            model.withColumn("carry", beta)
            .withColumn("direction", direction)
            .drop("carry")
        )
        prev_scaled_sq_norm = scaled_sq_norm
        directions = model.select("feature", col("direction").alias("weights"))
        slopes = sum_feature_weights(
            train_df.select("id", "features"), directions, width
        ).toDF("id", "slope")
        train_df = materialize(train_df.drop("slope").join(slopes.hint("merge"), "id"))
        step = _per_label_literal(
            _line_search(train_df, model, n_examples, width, strength)
        )
        train_df = _apply_step(train_df, "margin", "slope", step)
        model = _apply_step(model, "weight", "direction", step)
    raise DivergenceError(
        f"no optimum within {max_passes} passes; raise the strength or the tolerance"
    )


def _apply_step(
    df: DataFrame, value_col: str, direction_col: str, step: Column
) -> DataFrame:
    deltas = zip_with(
        direction_col, step, lambda direction, step_size: direction * step_size
    )
    return df.withColumn(
        value_col, zip_with(value_col, deltas, lambda value, delta: value + delta)
    )
