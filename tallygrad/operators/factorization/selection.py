"""Model selection for stratified gradient descent: hyperparameters and the number of iterations."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, flatten, when

from tallygrad.functions.numeric import finite_or_null, total
from tallygrad.functions.vectors import literal_array
from tallygrad.operators.factorization.blocks import CyclicBlocks
from tallygrad.operators.factorization.evaluation import rmse
from tallygrad.operators.factorization.factors import (
    filter_known_entries,
    with_entry_counts,
)
from tallygrad.operators.factorization.lineup import errors_of_models
from tallygrad.operators.factorization.matrix import (
    filter_complete_entries,
    entry_counts,
    is_latest_batch,
)
from tallygrad.operators.factorization.settings import DescentSettings, TaskLimits
from tallygrad.operators.factorization.stratified import StratifiedDescent
from tallygrad.plans.scratch import materialize


def _pad_missing_models(errors: DataFrame, n_models: int) -> DataFrame:
    model_numbers = errors.sparkSession.range(n_models, numPartitions=1).select(
        col("id").cast("int").alias("model_no")
    )
    return errors.unionByName(model_numbers, allowMissingColumns=True)


def loss_curve(
    ratings: DataFrame,
    factors: DataFrame,
    blocks: CyclicBlocks,
    iterations: int,
    settings: DescentSettings,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return the error on all entries after each iteration of stratified descent. Iteration 0 is the input model."""
    training = filter_known_entries(ratings, factors)
    entries = filter_complete_entries(ratings)
    initial = materialize(
        with_entry_counts(factors.select("side", "id", "vec"), training)
    )
    descent = StratifiedDescent(training, initial, blocks, range(iterations), limits)
    snapshots, update_counts = descent.history(initial, range(iterations), settings)
    errors = materialize(
        errors_of_models(entries, entry_counts(entries), snapshots, len(update_counts))
    )
    descent.drop()
    by_model = _pad_missing_models(errors, len(update_counts)).groupBy("model_no")
    return by_model.agg(
        total("n_entries").alias("n_entries"),
        total("squared_error").alias("squared_error"),
    ).select(
        col("model_no").alias("iteration"),
        literal_array(update_counts, "bigint")[col("model_no")].alias("n_updates"),
        "squared_error",
        rmse("squared_error", "n_entries").alias("rmse"),
    )


def sweep_hyperparameters(
    ratings: DataFrame,
    factors: DataFrame,
    blocks: CyclicBlocks,
    candidates: Sequence[DescentSettings],
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return each candidate's training and holdout RMSE after one epoch of stratified descent; null if it diverges."""
    is_holdout = is_latest_batch(ratings)
    training = filter_known_entries(ratings.filter(~is_holdout), factors)
    initial = materialize(
        with_entry_counts(factors.select("side", "id", "vec"), training)
    )
    epoch = range(blocks.count)
    replicated = initial.withColumn(
        "vec", flatten(array_repeat("vec", len(candidates)))
    )
    descent = StratifiedDescent(training, replicated, blocks, epoch, limits)
    models, _ = descent.run(replicated, epoch, 0, *candidates)

    entries = filter_complete_entries(ratings)
    models = models if descent.stores_results else materialize(models)
    errors = materialize(
        errors_of_models(
            entries, entry_counts(entries), models, len(candidates), is_holdout
        )
    )
    descent.drop()
    errors = _pad_missing_models(errors, len(candidates))
    finite_rmse = finite_or_null(rmse("squared_error", "n_entries"))
    per_model = errors.groupBy("model_no").agg(
        F.max(when(~col("held_out"), finite_rmse)).alias("train_rmse"),
        F.max(when(col("held_out"), finite_rmse)).alias("holdout_rmse"),
    )
    param_grid = literal_array(
        map(asdict, candidates), "struct<step_exponent: double, regularization: double>"
    )
    return per_model.withColumn("tried", param_grid[col("model_no")]).select(
        "tried.*", "train_rmse", "holdout_rmse"
    )
