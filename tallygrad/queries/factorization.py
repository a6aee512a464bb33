"""Training, evaluation and inference queries for matrix factorization of the ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallygrad.functions.hashing import seeded_random_int
from tallygrad.jobs import factorization as jobs
from tallygrad.operators.factorization import evaluation, factors, recommend, selection
from tallygrad.operators.factorization.averaged import AveragingSettings
from tallygrad.operators.factorization.blocks import CyclicBlocks
from tallygrad.operators.factorization.factors import explode_factors
from tallygrad.operators.factorization.gradients import entry_gradients
from tallygrad.operators.factorization.holdout import HoldoutExperiment
from tallygrad.operators.factorization.matrix import MOVIES, USERS, distinct_ids
from tallygrad.operators.factorization.settings import DescentSettings
from tallygrad.operators.factorization.stratified import stratum_updates
from tallygrad.plans.scratch import new_scratch_path
from tallygrad.queries.inputs import (
    SEED,
    STORED_RANK,
    read_entries,
    read_factors,
    read_ratings,
    read_vectors,
    write_and_read_back,
)
from tallygrad.sources import dense_csv
from tallygrad.sources.archive import restore_files
from tallygrad.sources.filesystem import SharedPath
from tallygrad.sources.tables import read_table
from tallygrad.streaming.factorization import (
    ErrorMonitor,
    FactorUpdater,
    OnlineFactorization,
)
from tallygrad.streaming.replay import N_REPLAY_ROUNDS, replay_rows

_SETTINGS = DescentSettings()
_BLOCKS = CyclicBlocks(10)


def _read_ratings_and_model(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_ratings(spark, folder), read_factors(spark, folder)


def _model_store(spark: SparkSession, folder: str) -> SharedPath:
    model_path = new_scratch_path(spark, "factors")
    jobs.store_factors(read_factors(spark, folder), model_path)
    return model_path


def factorized_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Factorize the rating CSV files at rank 100 and read back the dense W and H matrices."""
    input_path = restore_files(read_table(spark, folder, "rating_lines"))
    output_path = new_scratch_path(spark, "factorization")
    jobs.factorize(
        spark, input_path, output_path / USERS, output_path / MOVIES, seed=SEED
    )

    def to_factor_rows(
        cells: DataFrame, side: str, id_col: str, factor_col: str
    ) -> DataFrame:
        return cells.select(
            lit(side).alias("side"),
            col(id_col).alias("id"),
            (col(factor_col) - 1).cast("int").alias("factor_no"),
            col("cell").alias("factor_value"),
        )

    w = dense_csv.read_matrix(spark, output_path / USERS)
    h = dense_csv.read_wide_matrix(spark, output_path / MOVIES)
    return to_factor_rows(w, USERS, "line_no", "field_no").union(
        to_factor_rows(h, MOVIES, "field_no", "line_no")
    )


def swept_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Train the stored model for one more epoch over all ten strata."""
    trained = jobs.continue_training(
        *_read_ratings_and_model(spark, folder), new_scratch_path(spark, "factors")
    )
    return explode_factors(trained.drop("n"))


def factors_from_dealt_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Train for 50 iterations on randomly reassigned, equal-sized blocks.

    Return the vectors that have rating entries, along with their block assignments.
    """
    output_path = new_scratch_path(spark, "factors")
    trained = jobs.continue_training(
        *_read_ratings_and_model(spark, folder),
        output_path,
        iterations=50,
        deal_seed=SEED
    )
    columns = "side", "id", "vec", "n AS n_entries", "array_join(blocks, '') AS blocks"
    return explode_factors(trained.filter("n > 0").selectExpr(*columns))


def starting_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a seeded random vector for every user and movie."""
    return explode_factors(
        factors.random_factors(
            distinct_ids(read_entries(spark, folder)), STORED_RANK, SEED
        )
    )


def gradients(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each entry's prediction and regularized gradients using the stored model."""
    return entry_gradients(
        *_read_ratings_and_model(spark, folder), _SETTINGS.regularization
    )


def first_stratum_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vectors updated by one iteration of stratified SGD."""
    ratings, model = _read_ratings_and_model(spark, folder)
    entries = factors.filter_known_entries(ratings, model)
    return explode_factors(
        stratum_updates(
            entries, factors.with_entry_counts(model, entries), _BLOCKS, _SETTINGS
        )
    )


def merged_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the workers' latest valid vectors into the stored model."""
    merged = jobs.apply_updates(
        read_table(spark, folder, "factor_updates"),
        _model_store(spark, folder),
        STORED_RANK,
    )
    return explode_factors(merged.select("side", "id", "vec", "origin"))


def exported_w(spark: SparkSession, folder: str) -> DataFrame:
    """Write the user vectors as rows of the dense matrix W and read it back."""
    output_path = new_scratch_path(spark, "w")
    dense_csv.write_vectors_as_rows(
        read_vectors(spark, folder, "user_factors"), STORED_RANK, output_path
    )
    return dense_csv.read_matrix(spark, output_path)


def exported_h(spark: SparkSession, folder: str) -> DataFrame:
    """Write the movie vectors as columns of the dense matrix H and read it back."""
    output_path = new_scratch_path(spark, "h")
    dense_csv.write_vectors_as_columns(
        read_vectors(spark, folder, "movie_factors"), STORED_RANK, output_path
    )
    return dense_csv.read_wide_matrix(spark, output_path)


def imported_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the stored model through dense W and H files to check which vectors an export preserves."""
    export_path = new_scratch_path(spark, "matrices")
    jobs.export_matrices(
        read_factors(spark, folder), export_path / USERS, export_path / MOVIES
    )
    return explode_factors(
        jobs.import_matrices(
            spark, export_path / USERS, export_path / MOVIES, export_path / "model"
        )
    )


def objective(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored model's squared error, regularization penalty and objective."""
    return evaluation.objective(
        *_read_ratings_and_model(spark, folder), _SETTINGS.regularization
    )


def loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the error after each of 20 training iterations, starting from the stored model."""
    return selection.loss_curve(
        *_read_ratings_and_model(spark, folder), _BLOCKS, 20, _SETTINGS
    )


def settings_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute training and holdout error for six combinations of step exponent and regularization."""
    param_grid = [
        DescentSettings(beta, regularization)
        for beta in (0.6, 0.8, 0.9)
        for regularization in (0.1, 1.0)
    ]
    errors = selection.sweep_hyperparameters(
        *_read_ratings_and_model(spark, folder), _BLOCKS, param_grid
    )
    return errors.withColumnsRenamed(
        {"step_exponent": "beta", "regularization": "strength"}
    )


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store a rank-8 model on the earlier batches, then predict the ratings in the latest batch."""
    experiment = HoldoutExperiment(read_ratings(spark, folder), SEED)
    return experiment.predict(
        write_and_read_back(
            experiment.train(AveragingSettings(rank=8, seed=SEED), iterations=4),
            "factors",
        )
    )


def rank_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute training and holdout error at ranks from 10 to 100, to choose the number of factors."""
    experiment = HoldoutExperiment(read_ratings(spark, folder), SEED)
    return experiment.rank_sweep(
        [10, 20, 50, 100], AveragingSettings(seed=SEED), iterations=4
    )


def early_stopped_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Train with early stopping, then write and return the best model with its iteration and holdout RMSE."""
    experiment = HoldoutExperiment(read_ratings(spark, folder), SEED)
    best = experiment.train_until_no_gain(AveragingSettings(seed=SEED))
    metric_cols = {
        "best_iteration": lit(best.iteration),
        "holdout_rmse": lit(best.holdout_rmse).cast("double"),
    }
    return explode_factors(
        write_and_read_back(best.factors.withColumns(metric_cols), "factors")
    )


def predicted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored model's prediction for every logged rating, or the reason it is unavailable."""
    return factors.predict_ratings(*_read_ratings_and_model(spark, folder))


def error_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored model's error for users and movies bucketed by rating count."""
    return evaluation.error_by_activity(*_read_ratings_and_model(spark, folder))


def error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of the stored model's absolute error per batch."""
    return evaluation.error_quantiles(
        *_read_ratings_and_model(spark, folder), [50, 90, 99]
    )


def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the top 10 unrated movies for each user."""
    return write_and_read_back(
        recommend.recommend_movies(*_read_ratings_and_model(spark, folder), 10),
        "recommendations",
    )


def shortlisted_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top 10 unrated movies per user without scoring every user-movie pair."""
    return recommend.recommend_movies(
        *_read_ratings_and_model(spark, folder), 10, exact=False
    )


def movie_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 users for each movie by predicted rating, excluding those who have rated it."""
    return recommend.recommend_users(*_read_ratings_and_model(spark, folder), 20)


def ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate top-10 recommendations against the movies users rated highly in the latest batch."""
    return recommend.evaluate_ranking(*_read_ratings_and_model(spark, folder), 10)


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of each movie by cosine similarity."""
    neighbours = recommend.nearest_neighbours(
        read_vectors(spark, folder, "movie_factors"), 10
    )
    return neighbours.withColumnsRenamed(
        {"id": "movie_id", "other_id": "other_movie_id"}
    )


def similar_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find 10 approximate nearest neighbours of each user by cosine similarity, without comparing all pairs."""
    neighbours = recommend.nearest_neighbours(
        read_vectors(spark, folder, "user_factors"), 10, exact=False
    )
    return neighbours.withColumnsRenamed({"id": "user_id", "other_id": "other_user_id"})


def folded_in_users(spark: SparkSession, folder: str) -> DataFrame:
    """Fold in users missing from the stored model and return their vectors."""
    new_user_factors = jobs.add_new_users(
        read_ratings(spark, folder),
        _model_store(spark, folder),
        _SETTINGS.regularization,
    )
    return explode_factors(
        new_user_factors.select(col("id").alias("user_id"), "vec", "n_entries")
    )


def streamed_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the vector updates as an out-of-order stream and return the final serving model."""
    job = FactorUpdater(
        spark,
        new_scratch_path(spark, "stream"),
        read_factors(spark, folder),
        STORED_RANK,
    )
    replay_rows(
        job,
        read_table(spark, folder, "factor_updates"),
        seeded_random_int(N_REPLAY_ROUNDS, SEED, "arrival", "update_id"),
    )
    return explode_factors(job.state().select("side", "id", "vec", "update_id"))


def streamed_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored model with one gradient step per batch of streamed ratings."""
    job = OnlineFactorization(
        spark, new_scratch_path(spark, "stream"), read_factors(spark, folder), _SETTINGS
    )
    replay_rows(job, read_ratings(spark, folder).drop("rated_at"), col("batch_no"))
    return explode_factors(job.factors().drop("n"))


def streamed_daily_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored model's daily coverage and error from a stream of ratings."""
    job = ErrorMonitor(
        spark, new_scratch_path(spark, "stream"), read_factors(spark, folder)
    )
    replay_rows(job, read_ratings(spark, folder), col("batch_no"))
    return job.state().drop("squared_error")
