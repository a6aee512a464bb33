"""Test matrix factorization against hand-computed values, sequential SGD and holdout error."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tallygrad.operators.factorization.factors import (
    FACTOR_SCHEMA,
    filter_known_entries,
    random_factors,
    with_entry_counts,
)
from tallygrad.operators.factorization.fold_in import fold_in_users
from tallygrad.operators.factorization.matrix import entry_counts
from tallygrad.queries import factorization
from tallygrad.queries.inputs import read_factors, read_ratings
from tests.brute_force import Factors
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.tables import edge_case_rows, write

ENTRY_SCHEMA = "rating_id long, user_id long, movie_id long, rating double"


def test_first_stratum_matches_sequential_sgd(spark, folder):
    model = Factors(folder)
    update_counts = model.counts(model.train_stratum(model.entries, 0))
    expected = [
        (*row, update_counts[row[:2]])
        for row in model.factor_rows()
        if row[:2] in update_counts
    ]
    assert_same_rows(factorization.first_stratum_updates(spark, folder), expected)


def test_one_epoch_matches_sequential_sgd(spark, folder):
    model = Factors(folder)
    for stratum in range(10):
        model.train_stratum(model.entries, stratum)
    assert_same_rows(factorization.swept_factors(spark, folder), model.factor_rows())


def test_training_with_balanced_block_assignments_matches_sequential_sgd(spark, odd):
    rows = collect_rows(factorization.factors_from_dealt_blocks(spark, odd))
    model = Factors(odd)
    assignments = {row[:2]: row[5] for row in rows}
    counts = model.counts(model.entries)
    assert assignments.keys() == counts.keys() and len(
        set(assignments.values())
    ) == len(assignments)
    for iteration in range(50):
        for side in "wh":
            block_ids = [
                int(blocks[iteration])
                for key, blocks in assignments.items()
                if key[0] == side
            ]
            assert np.ptp(np.bincount(block_ids, minlength=10)) <= 1
        stratum = defaultdict(list)
        for entry in model.entries:
            user_block, movie_block = (
                assignments[key][iteration] for key in model.keys(entry)
            )
            if user_block == movie_block:
                stratum[user_block].append(entry)
        model.train_blocks(list(stratum.values()), counts)
    assert_same_rows(
        rows,
        [
            (*row, counts[row[:2]], assignments[row[:2]])
            for row in model.factor_rows()
            if row[:2] in assignments
        ],
    )


def test_loss_curve(spark, odd):
    model, expected = Factors(odd), []
    for iteration in range(21):
        expected.append(
            (
                iteration,
                model.n_updates,
                model.squared_error(model.entries),
                model.rmse(model.entries),
            )
        )
        model.train_stratum(model.entries, iteration % 10)
    assert_same_rows(factorization.loss_curve(spark, odd), expected)


def test_hyperparameter_sweep(spark, odd):
    expected = []
    for beta in (0.6, 0.8, 0.9):
        for regularization in (0.1, 1.0):
            model = Factors(odd)
            training, holdout = (
                [
                    entry
                    for entry in model.entries
                    if (entry["batch_no"] == 11) == is_holdout
                ]
                for is_holdout in (False, True)
            )
            with np.errstate(all="ignore"):
                for stratum in range(10):
                    model.train_stratum(
                        training, stratum, beta=beta, strength=regularization
                    )
                errors = [model.rmse(training), model.rmse(holdout)]
            expected.append(
                (
                    beta,
                    regularization,
                    *(error if math.isfinite(error) else None for error in errors),
                )
            )
    assert_same_rows(factorization.settings_sweep(spark, odd), expected, 1e-7)


def test_online_training(spark, odd, like_large_data):
    model = Factors(odd)
    model.train_online()
    assert_same_rows(factorization.streamed_factors(spark, odd), model.factor_rows())


def test_fold_in_solves_ridge_regression_per_new_user(spark, odd, like_large_data):
    model = Factors(odd)
    ratings_by_user = defaultdict(list)
    expected = []
    for row in model.ratings:
        user, movie = model.keys(row)
        if (
            None not in (row["user_id"], row["rating"])
            and user not in model.vectors
            and movie in model.vectors
        ):
            ratings_by_user[row["user_id"]].append(
                (model.vectors[movie], row["rating"])
            )
    for user_id, pairs in ratings_by_user.items():
        h, ratings = zip(*pairs)
        w, *_ = np.linalg.lstsq(np.vstack([h, np.eye(8)]), [*ratings, *[0] * 8])
        expected += [
            (user_id, factor_no, value, len(pairs)) for factor_no, value in enumerate(w)
        ]
    assert len(ratings_by_user) > 2
    assert_same_rows(factorization.folded_in_users(spark, odd), expected)


def test_fold_in_with_high_rank(spark):
    h = np.random.default_rng(0).random((3, 100))
    factors = spark.createDataFrame(
        [("h", n, vec) for n, vec in enumerate(h.tolist())], FACTOR_SCHEMA
    )
    ratings = spark.createDataFrame(
        [(n, 7, n, n + 1.0) for n in range(3)], ENTRY_SCHEMA
    )
    ((_, user_id, vec, n_entries),) = collect_rows(fold_in_users(ratings, factors, 0.5))
    assert (user_id, n_entries) == (7, 3)
    assert vec == pytest.approx(
        np.linalg.solve(h.T @ h + 0.5 * np.eye(100), h.T @ [1, 2, 3])
    )


def test_holdout_predictions_outperform_mean_baseline(spark, medium):
    entries = [
        row
        for row in read_table_rows(medium, "ratings")
        if None not in (row["user_id"], row["movie_id"], row["rating"])
    ]
    latest_batch = max(row["batch_no"] for row in entries)
    training = [row for row in entries if row["batch_no"] < latest_batch]
    counts = Factors(medium).counts(training)
    mean = np.mean([row["rating"] for row in training])
    predictions = {
        row[0]: row[1:]
        for row in collect_rows(factorization.holdout_predictions(spark, medium))
    }
    errors = []
    for row in (row for row in entries if row["batch_no"] == latest_batch):
        (is_known, prediction), support = predictions.pop(row["rating_id"]), min(
            counts[key] for key in Factors.keys(row)
        )
        assert is_known == (support > 0)
        assert is_known or prediction == pytest.approx(mean)
        if support >= 20:
            errors.append((prediction - row["rating"], mean - row["rating"]))
    model_rmse, baseline_rmse = np.sqrt(np.mean(np.square(errors), axis=0))
    assert not predictions
    assert model_rmse < 0.75 * baseline_rmse


def test_holdout_ratings_do_not_leak_into_predictions(spark, odd, tmp_path):
    ratings = [
        (*row[:3], 99, *row[4:]) if row[5] == 11 and row[3] else row
        for row in edge_case_rows()["ratings"]
    ]
    predictions = sorted(collect_rows(factorization.holdout_predictions(spark, odd)))
    assert predictions and all(math.isfinite(row[2]) for row in predictions)
    assert (
        sorted(
            collect_rows(
                factorization.holdout_predictions(
                    spark, write(tmp_path, {"ratings": ratings})
                )
            )
        )
        == predictions
    )


def make_low_rank_ratings(spark, scale: float = 1.0):
    """Generate noisy rank-3 ratings, skewed so one user and one movie each have about a third of the entries."""
    rng = np.random.default_rng(3)
    w = rng.uniform(0, 2, (200, 3))
    h = rng.uniform(0, 2, (150, 3))
    users, movies = (
        rng.integers(0, len(factors), 12_000) * (rng.random(12_000) > 1 / 3)
        for factors in (w, h)
    )
    values = scale * ((w[users] * h[movies]).sum(axis=1) + rng.normal(0, 0.3, 12_000))
    df = spark.createDataFrame(
        zip(range(12_000), users.tolist(), movies.tolist(), values.tolist()),
        ENTRY_SCHEMA,
    )
    return df.withColumn("batch_no", (col("rating_id") % 10).cast("int"))


def test_rank_sweep(spark, sample):
    rows = collect_rows(factorization.rank_sweep(spark, sample))
    rating_std = np.std(
        [
            row["rating"]
            for row in read_table_rows(sample, "ratings")
            if row["rating"] is not None
        ]
    )
    assert [row[0] for row in rows] == [10, 20, 50, 100]
    assert all(
        train_rmse < holdout_rmse < rating_std
        for _, train_rmse, holdout_rmse, _ in rows
    )
    assert [row for row in rows if row[3]] == [min(rows, key=lambda row: row[2])]


def test_early_stopped_model_covers_training_ids(spark, odd):
    training = [
        row
        for row in Factors(odd).ratings
        if row["batch_no"] < 11
        and None not in (*map(row.get, ("user_id", "movie_id", "rating")),)
    ]
    rows = collect_rows(factorization.early_stopped_factors(spark, odd))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, k) for key in Factors(odd).counts(training) for k in range(8)
    )
    assert all(math.isfinite(row[3]) for row in rows)
    assert len({row[4:] for row in rows}) == 1


def test_no_training_entries(spark, barren):
    initial_factors = Factors(barren).factor_rows()
    assert_same_rows(factorization.swept_factors(spark, barren), initial_factors)
    assert_same_rows(factorization.streamed_factors(spark, barren), initial_factors)
    assert_same_rows(
        factorization.loss_curve(spark, barren), [(n, 0, 0.0, None) for n in range(21)]
    )
    assert [
        row[2:] for row in collect_rows(factorization.settings_sweep(spark, barren))
    ] == [(None, None)] * 6
    assert collect_rows(factorization.holdout_predictions(spark, barren)) == [
        (1, False, None)
    ]
    for query in (
        "first_stratum_updates",
        "folded_in_users",
        "early_stopped_factors",
        "factorized_matrices",
    ):
        assert collect_rows(getattr(factorization, query)(spark, barren)) == []
