"""Test logistic regression training against hand-computed values and sequential or exact solvers."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import array

from tallygrad.errors import SettingsError
from tallygrad.operators.corpus import parse_labeled_examples
from tallygrad.operators.labels import LANGUAGES, LabelSet
from tallygrad.operators.logistic import descent, models, optimum, schedules, updates
from tallygrad.operators.logistic.scoring import RegressionScorer
from tallygrad.operators.logistic.settings import RegressionSettings
from tallygrad.operators.logistic.shards import shard_at_random, shard_by_file
from tallygrad.queries import logistic
from tallygrad.queries.inputs import read_examples, read_languages
from tallygrad.queries.text_sql import documents_sql
from tests import brute_force
from tests.brute_force import Corpus
from tests.helpers import assert_same_rows, collect_rows, run_sql, session_settings

ONE_PASS = RegressionSettings(n_buckets=10, passes=1)
TWO_LABELS = LabelSet.of("de", "fr")


def build_labeled_examples(spark, labels=TWO_LABELS, files="aa"):
    lines = [(1, files[0], "de,fr\ta a b"), (2, files[1], "fr\tb c")]
    return parse_labeled_examples(
        spark.createDataFrame(lines, "line_id long, file_name string, raw_line string"),
        labels,
    )


def build_weight_rows(de_weights, fr_weights):
    return [
        (label, bucket, float(weight))
        for label, weights in (("de", de_weights), ("fr", fr_weights))
        for bucket, weight in zip((7, 8, 9), weights)
    ]


@pytest.mark.parametrize(
    "files, expected",
    [
        (
            "aa",
            build_weight_rows([0.45, -0.053007, -0.278007], [0.45, 0.446993, 0.221993]),
        ),
        ("ab", build_weight_rows([0.25, 0, -0.125], [0.25, 0.25, 0.125])),
    ],
)
def test_sgd_matches_hand_computed_weights(spark, files, expected):
    shards = shard_by_file(build_labeled_examples(spark, files=files), "line_id")
    assert_same_rows(descent.train(shards, TWO_LABELS, ONE_PASS), expected, 1e-6)


def test_legacy_schedule_matches_hand_computed_weights(spark):
    shards = shard_by_file(build_labeled_examples(spark, LANGUAGES), "line_id")
    weights = descent.train(
        shards, LANGUAGES, ONE_PASS, [schedules.LegacyRateSchedule(0.5)]
    )
    rows = [row for row in collect_rows(weights) if row[0] in TWO_LABELS.names]
    assert_same_rows(
        rows,
        build_weight_rows(
            [0.258875, 0.079278, -0.050159], [0.279303, 0.185063, 0.045412]
        ),
        1e-6,
    )


def test_single_example_minibatches_match_sequential_sgd(spark):
    weights = spark.createDataFrame(
        [], "label string, bucket_no int, weight double, last_step bigint"
    )
    for line_id in (1, 2):
        example = build_labeled_examples(spark).filter(f"line_id = {line_id}")
        weights = updates.minibatch_step(
            weights, example, "line_id", TWO_LABELS, ONE_PASS
        )
    final_weights = updates.apply_pending_decay(weights, ONE_PASS).drop("last_step")
    assert_same_rows(
        final_weights,
        descent.train(
            shard_by_file(build_labeled_examples(spark), "line_id"),
            TWO_LABELS,
            ONE_PASS,
        ),
    )

    test_df = spark.createDataFrame(
        [(1, ["a", "c"]), (2, []), (3, ["a"] * 99)], "id int, tokens array<string>"
    )
    scores = (
        RegressionScorer(final_weights, TWO_LABELS, 10)
        .predict(test_df)
        .filter("label = 'de'")
        .select("id", "probability")
    )
    assert_same_rows(scores, [(1, 0.542893), (2, 0.5), (3, 0.9999999979388463)], 1e-6)


def test_sharded_training(spark, odd, like_large_data):
    corpus = Corpus(odd)
    assert_same_rows(
        logistic.sharded_weights(spark, odd),
        corpus.weight_rows(brute_force.sharded_models(corpus, 3)[-1]),
    )


def test_loss_curve(spark, folder):
    corpus = Corpus(folder)
    expected = [
        (pass_no, label, loss, loss + 0.1 * squared_norm)
        for pass_no, weights in enumerate(brute_force.sharded_models(corpus, 20))
        for label, loss, squared_norm in zip(
            corpus.labels, corpus.log_loss(weights), (weights**2).sum(axis=0)
        )
    ]
    assert expected[0][2:] == pytest.approx((math.log(2), math.log(2)))
    assert_same_rows(logistic.loss_curve(spark, folder), expected)


def test_legacy_scores(spark, folder):
    corpus = Corpus(folder)
    test_corpus = Corpus(
        folder, "abstract_test_lines", buckets=corpus.buckets, any_labels=True
    )
    assert_same_rows(
        logistic.legacy_scores(spark, folder),
        test_corpus.score_rows(brute_force.legacy_model(corpus)),
    )


def test_legacy_scores_on_multi_pass_files(spark, folder):
    corpus = Corpus(folder, "abstract_pass_lines")
    test_corpus = Corpus(
        folder, "abstract_test_lines", buckets=corpus.buckets, any_labels=True
    )
    assert_same_rows(
        logistic.legacy_pass_scores(spark, folder),
        test_corpus.score_rows(brute_force.legacy_model(corpus)),
    )


def test_shards_train_independently_across_arrow_batch_boundaries(spark, odd):
    corpus = Corpus(odd)
    labels = read_languages(spark, odd)
    shards = shard_by_file(read_examples(spark, odd, labels), "line_id")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        weights = descent.train(
            shards,
            labels,
            RegressionSettings(),
            [schedules.LegacyRateSchedule(0.5, pass_size=11)],
        )
    assert_same_rows(
        weights, corpus.weight_rows(brute_force.legacy_model(corpus, pass_size=11))
    )


def test_model_averaging_over_random_shards_approximates_optimum(spark, medium):
    corpus = Corpus(medium)
    labels = read_languages(spark, medium)
    shards = shard_at_random(
        read_examples(spark, medium, labels), ["line_id"], seed=0, shard_size=150
    )
    assert shards.select("shard").distinct().count() > 5
    weights_by_key = {
        row[:2]: row[2]
        for row in collect_rows(descent.train(shards, labels, RegressionSettings()))
    }
    weights = np.array(
        [
            [weights_by_key[label, bucket] for label in corpus.labels]
            for bucket in corpus.buckets
        ]
    )
    scores, expected = (
        brute_force.sigmoid(corpus.x @ w)
        for w in (weights, brute_force.exact_minimizer(corpus, 0.1))
    )
    assert np.abs(scores - expected).mean() < 0.025


def test_legacy_comparison(spark, odd):
    corpus = Corpus(odd)
    test_corpus = Corpus(odd, "abstract_test_lines", buckets=corpus.buckets)
    models = {
        "legacy": brute_force.legacy_model(corpus),
        "regular": brute_force.sharded_models(corpus, 3)[-1],
    }
    expected = [
        (name, *pair)
        for name, weights in models.items()
        for pair in zip(test_corpus.labels, test_corpus.log_loss(weights))
    ]
    assert_same_rows(
        logistic.legacy_comparison(spark, odd).select(
            "method", "lang_code", "log_loss"
        ),
        expected,
    )


def test_online_training_and_progressive_loss(spark, odd):
    corpus = Corpus(odd)
    weights, losses = brute_force.online_regression(corpus)
    assert_same_rows(logistic.streamed_weights(spark, odd), corpus.weight_rows(weights))
    assert_same_rows(logistic.progressive_loss(spark, odd), losses)


def test_twenty_passes_approximate_optimum(spark, medium):
    corpus = Corpus(medium)
    test_corpus = Corpus(
        medium, "abstract_test_lines", buckets=corpus.buckets, any_labels=True
    )
    expected = {
        (line, label): p
        for line, label, p in test_corpus.score_rows(
            brute_force.exact_minimizer(corpus, 0.1)
        )
    }
    scores = {
        (line, label): p
        for line, label, p in collect_rows(logistic.trained_scores(spark, medium))
    }
    assert scores.keys() == expected.keys()
    assert np.mean([abs(scores[key] - expected[key]) for key in expected]) < 0.025


def test_fit_converges_to_optimum(spark, folder):
    corpus = Corpus(folder)
    weights_by_key = {
        (label, bucket): weight
        for label, bucket, weight in collect_rows(
            logistic.optimal_weights(spark, folder)
        )
    }
    weights = np.array(
        [
            [weights_by_key.pop((label, bucket)) for label in corpus.labels]
            for bucket in corpus.buckets
        ]
    )
    assert not weights_by_key
    assert (
        max(
            corpus.objective(weights, 0.1)
            - corpus.objective(brute_force.exact_minimizer(corpus, 0.1), 0.1)
        )
        < 5e-5
    )


def test_fitting_labels_in_groups_matches_joint_fit(spark, odd, monkeypatch):
    labels = read_languages(spark, odd)
    joint_fit = optimum.fit(read_examples(spark, odd, labels), labels, 100, 0.1)
    monkeypatch.setattr(optimum, "MAX_BROADCAST_WEIGHTS", 200)
    grouped_fit = optimum.fit(read_examples(spark, odd, labels), labels, 100, 0.1)
    assert_same_rows(grouped_fit.weights, joint_fit.weights)
    assert_same_rows(grouped_fit.report, joint_fit.report)


def evaluate_exact_minimizer(data_dir, n_buckets, regularization):
    corpus = Corpus(data_dir, n_buckets=n_buckets)
    test_corpus = Corpus(data_dir, "abstract_test_lines", n_buckets, corpus.buckets)
    return (
        len(corpus.buckets),
        test_corpus.y.size,
        test_corpus.log_loss(
            brute_force.exact_minimizer(corpus, regularization)
        ).mean(),
    )


def test_grid_search_converges_when_dictionary_exceeds_broadcast_limit(spark, odd):
    labels = read_languages(spark, odd)
    train_df, test_df = (
        read_examples(spark, odd, labels, name)
        for name in ("abstract_lines", "abstract_test_lines")
    )
    ((*_, n_used, n_pairs, loss, _),) = collect_rows(
        optimum.grid_search(train_df, test_df, labels, [1 << 22], [0.1])
    )
    assert (n_used, n_pairs, loss) == pytest.approx(
        evaluate_exact_minimizer(odd, 1 << 22, 0.1), rel=0.003
    )


def test_regularization_sweep(spark, folder):
    rows = collect_rows(logistic.regularization_sweep(spark, folder))
    assert [row[0] for row in rows] == [0.001, 0.01, 0.1, 1.0]
    for regularization, n_pairs, loss, is_best in rows:
        _, expected_n_pairs, expected_loss = evaluate_exact_minimizer(
            folder, 10_000, regularization
        )
        assert (n_pairs, loss) == (
            expected_n_pairs,
            pytest.approx(expected_loss, rel=0.003),
        )
        assert is_best == (loss == min(row[2] for row in rows))


def test_dictionary_size_sweep(spark, folder):
    rows = collect_rows(logistic.dictionary_size_sweep(spark, folder))
    assert [row[0] for row in rows] == [10, 100, 1000, 10_000, 100_000]
    for n_buckets, n_used, loss in rows:
        expected_n_used, _, expected_loss = evaluate_exact_minimizer(
            folder, n_buckets, 0.1
        )
        assert (n_used, loss) == (
            expected_n_used,
            pytest.approx(expected_loss, rel=0.002),
        )


def test_topic_classifier_is_accurate_on_holdout_stories(spark, medium):
    true_topics = dict(
        collect_rows(
            run_sql(
                medium,
                f"SELECT line_id, topics FROM {documents_sql('news_test_lines')}",
            )
        )
    )
    scores = defaultdict(dict)
    for line_id, topic, probability in collect_rows(
        logistic.topic_probabilities(spark, medium)
    ):
        assert 0 < probability < 1
        scores[line_id][topic] = probability
    assert scores.keys() == true_topics.keys()
    assert (
        np.mean(
            [
                max(scores[line], key=scores[line].get) in topics
                for line, topics in true_topics.items()
                if topics
            ]
        )
        > 0.8
    )


def test_topic_classifier_gives_same_score_for_same_bag_of_words(spark, odd):
    tokens = dict(
        collect_rows(
            run_sql(
                odd, f"SELECT line_id, tokens FROM {documents_sql('news_test_lines')}"
            )
        )
    )
    rows = collect_rows(logistic.topic_probabilities(spark, odd))
    scores = defaultdict(set)
    assert sorted(row[:2] for row in rows) == sorted(
        product(tokens, ["ACAT", "BCAT", "CAT", "CCAT", "EMPTYCAT"])
    )
    for line_id, topic, probability in rows:
        scores[topic, *sorted(tokens[line_id])].add(probability)
    assert all(len(values) == 1 for values in scores.values())
    assert scores["ACAT",] == {0.5}


def test_no_training_examples(spark, barren):
    for query in (
        logistic.sharded_weights,
        logistic.loss_curve,
        logistic.optimal_weights,
        logistic.topic_probabilities,
    ):
        assert collect_rows(query(spark, barren)) == []
    assert (
        collect_rows(logistic.streamed_weights(spark, barren))
        == collect_rows(logistic.progressive_loss(spark, barren))
        == []
    )
    assert {
        row[1:] for row in collect_rows(logistic.regularization_sweep(spark, barren))
    } == {(0, None, False)}
    assert {
        row[1:] for row in collect_rows(logistic.dictionary_size_sweep(spark, barren))
    } == {(0, None)}
    assert_same_rows(
        logistic.legacy_scores(spark, barren),
        [(1, code, 0.5) for code in ("de", "fr", "ga")],
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"rate": 5.0},
        {"regularization": -0.1},
        {"rate": math.nan},
        {"n_buckets": 0},
        {"passes": 0},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(SettingsError):
        RegressionSettings(**settings)


def test_training_matches_reference_when_model_exceeds_broadcast_limit(
    spark, odd, like_large_data, monkeypatch
):
    monkeypatch.setattr(models, "MAX_BROADCAST_WEIGHTS", 0)
    corpus = Corpus(odd)
    labels = read_languages(spark, odd)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        weights = logistic.sharded_weights(spark, odd)
    assert_same_rows(
        weights, corpus.weight_rows(brute_force.sharded_models(corpus, 3)[-1])
    )
    assert_same_rows(
        logistic.streamed_weights(spark, odd),
        corpus.weight_rows(brute_force.online_regression(corpus)[0]),
    )

    shards = shard_by_file(read_examples(spark, odd, labels), "line_id")
    curve = descent.compute_loss_curve(
        shards, labels, RegressionSettings(passes=1)
    ).filter("pass_no = 1")
    expected = corpus.objective(brute_force.sharded_models(corpus, 1)[-1], 0.1)
    assert_same_rows(curve.select("label", "objective"), zip(corpus.labels, expected))


def test_training_with_billion_buckets_and_shard_without_tokens(spark):
    examples = build_labeled_examples(spark).unionByName(
        build_labeled_examples(spark, files="bb").withColumn("tokens", array())
    )
    weights = descent.train(
        shard_by_file(examples, "line_id"),
        TWO_LABELS,
        RegressionSettings(10**9, passes=1),
    )
    expected = build_weight_rows(
        [0.45, -0.053007, -0.278007], [0.45, 0.446993, 0.221993]
    )
    assert_same_rows(
        weights,
        [(label, 90 + bucket, weight / 2) for label, bucket, weight in expected],
        1e-6,
    )
