"""Logistic regression queries that predict from an article's abstract which languages it is translated into."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, lit

from tallygrad.jobs import logistic as jobs
from tallygrad.operators.bayes.classifier import TIE_TOLERANCE, score_one_vs_rest
from tallygrad.operators.corpus import encode_targets
from tallygrad.operators.labels import LabelSet, union_label_groups
from tallygrad.operators.logistic import (
    descent,
    evaluation,
    optimum,
    schedules,
    updates,
)
from tallygrad.operators.logistic.scoring import RegressionScorer
from tallygrad.operators.logistic.settings import N_BUCKETS, RegressionSettings
from tallygrad.operators.logistic.shards import shard_by_file
from tallygrad.plans.scratch import materialize, new_scratch_path
from tallygrad.queries.inputs import (
    rename_label_to_language,
    read_documents,
    read_examples,
    read_languages,
    read_stories,
    read_weights,
    write_and_read_back,
)
from tallygrad.sources.archive import archived_line_ids, restore_files
from tallygrad.sources.tables import read_table
from tallygrad.streaming.logistic import LabelTagger, OnlineRegression
from tallygrad.streaming.replay import replay_lines, replay_rows

_SETTINGS = RegressionSettings()
_THREE_PASSES = RegressionSettings(passes=3)


def _load_stored_model(spark: SparkSession, folder: str) -> RegressionScorer:
    return RegressionScorer(read_weights(spark, folder), read_languages(spark, folder))


def _read_test_examples(
    spark: SparkSession, folder: str, languages: LabelSet
) -> DataFrame:
    return read_examples(spark, folder, languages, "abstract_test_lines").select(
        "line_id", "y", "tokens"
    )


def _test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    model = _load_stored_model(spark, folder)
    return model.predict(_read_test_examples(spark, folder, model.labels))


def _run_training_job(
    job, spark: SparkSession, folder: str, table: str = "abstract_lines"
) -> DataFrame:
    train_df = read_table(spark, folder, table)
    test_df = read_table(spark, folder, "abstract_test_lines")
    scores = job(
        spark,
        restore_files(train_df),
        restore_files(test_df),
        new_scratch_path(spark, "regression"),
        labels=read_languages(spark, folder),
        line_ids=archived_line_ids(test_df),
    )
    return rename_label_to_language(scores.select("line_id", "label", "probability"))


def trained_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the abstract files for 20 passes, and score the test files."""
    return _run_training_job(jobs.train_and_score, spark, folder)


def legacy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train one model per abstract file in legacy mode, and score the test files with the averaged model."""
    return _run_training_job(jobs.train_and_score_legacy, spark, folder)


def legacy_pass_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Like `legacy_scores`, but on files of concatenated passes, across which the legacy rate decay compounds."""
    pass_sizes = (
        read_table(spark, folder, "abstract_pass_lines")
        .select("file_name", "pass_size")
        .distinct()
    )
    job = partial(jobs.train_and_score_legacy, pass_sizes=pass_sizes)
    return _run_training_job(job, spark, folder, "abstract_pass_lines")


def stored_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test files with the stored model, and write score files in line order."""
    test_df = read_table(spark, folder, "abstract_test_lines")
    model = _load_stored_model(spark, folder)
    output_path = new_scratch_path(spark, "scores")
    scores = jobs.score(
        spark,
        model,
        restore_files(test_df),
        output_path,
        line_ids=archived_line_ids(test_df),
    )
    return rename_label_to_language(
        scores.select("line_id", "label", "margin", "probability")
    )


def rate_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regular and legacy learning rates for every step of three passes."""
    return schedules.rate_schedule(
        read_examples(spark, folder, read_languages(spark, folder)),
        "line_id",
        _THREE_PASSES,
    )


def lazily_decayed_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored weights with lazy decay applied to the features that occur in the abstracts."""
    documents = read_documents(spark, folder, "abstract_lines")
    return rename_label_to_language(
        updates.decay_active_weights(read_weights(spark, folder), documents, _SETTINGS)
    )


def finished_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all pending decay to the stored weights and write the result to a table."""
    return rename_label_to_language(
        write_and_read_back(
            updates.apply_pending_decay(read_weights(spark, folder), _SETTINGS),
            "weights",
        )
    )


def stepped_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored weights after one gradient step over all abstracts."""
    languages = read_languages(spark, folder)
    examples = read_examples(spark, folder, languages)
    return rename_label_to_language(
        updates.minibatch_step(
            read_weights(spark, folder), examples, "line_id", languages, _SETTINGS
        )
    )


def sharded_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Train for three passes with one shard per file and write the weights to a table."""
    languages = read_languages(spark, folder)
    shards = shard_by_file(read_examples(spark, folder, languages), "line_id")
    return rename_label_to_language(
        write_and_read_back(descent.train(shards, languages, _THREE_PASSES), "weights")
    )


def loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the training loss and objective over 20 passes with one shard per file."""
    languages = read_languages(spark, folder)
    shards = shard_by_file(read_examples(spark, folder, languages), "line_id")
    return rename_label_to_language(
        descent.compute_loss_curve(shards, languages, _SETTINGS)
    )


def legacy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare per-language test metrics for legacy training and three regular passes, to assess a migration."""
    languages = read_languages(spark, folder)
    shards = shard_by_file(read_examples(spark, folder, languages), "line_id")
    test_examples = _read_test_examples(spark, folder, languages)

    def train_and_evaluate(
        method: str, pass_schedules: list[schedules.Schedule]
    ) -> DataFrame:
        model = RegressionScorer(
            descent.train(shards, languages, _SETTINGS, pass_schedules), languages
        )
        return evaluation.compute_confusion_metrics(
            model.predict(test_examples)
        ).select(lit(method).alias("method"), "*")

    legacy_metrics = train_and_evaluate(
        "legacy", [schedules.LegacyRateSchedule(_SETTINGS.rate)]
    )
    return rename_label_to_language(
        legacy_metrics.union(
            train_and_evaluate(
                "regular", schedules.build_constant_rate_schedules(_THREE_PASSES)
            )
        )
    )


def optimal_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit weights that minimize the regularized loss, and save them with a report of passes and objective values."""
    languages = read_languages(spark, folder)
    fit = optimum.fit(
        read_examples(spark, folder, languages),
        languages,
        N_BUCKETS,
        _SETTINGS.regularization,
    )
    write_and_read_back(fit.report, "fit-report")
    return rename_label_to_language(write_and_read_back(fit.weights, "weights"))


def _run_grid_search(
    spark: SparkSession, folder: str, sizes: list[int], strengths: list[float]
) -> DataFrame:
    languages = read_languages(spark, folder)
    examples = read_examples(spark, folder, languages)
    test_examples = _read_test_examples(spark, folder, languages)
    return optimum.grid_search(examples, test_examples, languages, sizes, strengths)


def regularization_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test loss at four L2 strengths to tune regularization."""
    losses = _run_grid_search(spark, folder, [N_BUCKETS], [0.001, 0.01, 0.1, 1.0])
    return losses.select("strength", "n_pairs", "test_log_loss", "is_best")


def dictionary_size_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test loss at five hash bucket counts to show the trade-off between memory and model quality."""
    losses = _run_grid_search(
        spark, folder, [10, 100, 1000, 10_000, 100_000], [_SETTINGS.regularization]
    )
    return losses.select("n_buckets", "buckets_used", "test_log_loss")


def topic_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one logistic regression per news topic, save the weights and label set, and score the test stories.

    Tokens are deduplicated within each story so that a few very long stories do not dominate the loss.
    """
    n_buckets, l2_strength = 1 << 15, 0.01
    stories, test_stories = (
        read_stories(spark, folder, table).withColumn(
            "tokens", array_distinct("tokens")
        )
        for table in ("news_lines", "news_test_lines")
    )
    fits = []

    def fit_and_predict(topics: LabelSet) -> DataFrame:
        fit = optimum.fit(
            encode_targets(stories, "topics", topics),
            topics,
            n_buckets,
            l2_strength,
            tolerance=1e-3,
        )
        fits.append({"labels": materialize(fit.report), "weights": fit.weights})
        return RegressionScorer(fit.weights, topics, n_buckets).predict(
            test_stories.select("line_id", "tokens")
        )

    predictions = union_label_groups(
        map(fit_and_predict, LabelSet.groups_in(stories, "topics"))
    )
    for name in ("labels", "weights"):
        write_and_read_back(reduce(DataFrame.union, (fit[name] for fit in fits)), name)
    return predictions.select("line_id", col("label").alias("topic"), "probability")


def confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored model's confusion matrix, accuracy and log loss per language on the test abstracts."""
    return rename_label_to_language(
        evaluation.compute_confusion_metrics(_test_predictions(spark, folder))
    )


def area_under_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored model's exact ROC AUC per language."""
    return rename_label_to_language(
        evaluation.compute_roc_auc(
            _test_predictions(spark, folder), read_languages(spark, folder)
        )
    )


def calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stored model's predicted probabilities with observed positive rates, in ten bins per language."""
    return rename_label_to_language(
        evaluation.compute_calibration(_test_predictions(spark, folder))
    )


def best_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Find the probability threshold that maximizes F1 for each language."""
    return rename_label_to_language(
        evaluation.find_best_thresholds(_test_predictions(spark, folder))
    )


def suggested_translations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 untranslated articles per language by predicted probability."""
    return rename_label_to_language(
        evaluation.top_scoring_negatives(
            _test_predictions(spark, folder), "line_id", 100
        )
    )


def strongest_words(spark: SparkSession, folder: str) -> DataFrame:
    """Map each language's top 20 hash buckets by absolute weight back to corpus words."""
    documents = read_documents(spark, folder, "abstract_lines")
    return rename_label_to_language(
        evaluation.top_weighted_words(
            read_weights(spark, folder), documents, N_BUCKETS, 20
        )
    )


def comparison_with_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Count test abstracts per language classified correctly by Naive Bayes, the stored model, both or neither."""
    model = _load_stored_model(spark, folder)
    test_examples = _read_test_examples(spark, folder, model.labels)
    bayes_decisions = score_one_vs_rest(
        read_examples(spark, folder, model.labels),
        test_examples.drop("y"),
        model.labels,
    ).select(
        "line_id",
        col("topic").alias("label"),
        (col("log_odds") > TIE_TOLERANCE).alias("nb"),
    )
    decisions = (
        model.predict(test_examples)
        .withColumn("lr", col("probability") > 0.5)
        .join(bayes_decisions, ["line_id", "label"])
    )
    return rename_label_to_language(
        evaluation.compare_decisions(decisions, "nb", "lr", model.labels)
    )


def _run_online_training(spark: SparkSession, folder: str) -> OnlineRegression:
    job = OnlineRegression(
        spark, new_scratch_path(spark, "stream"), read_languages(spark, folder)
    )
    replay_lines(job, read_table(spark, folder, "abstract_lines"))
    return job


def streamed_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the abstract files and return the weights after one gradient step per batch."""
    return rename_label_to_language(_run_online_training(spark, folder).weights())


def progressive_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return the online model's loss on each batch, measured before training on that batch."""
    return rename_label_to_language(_run_online_training(spark, folder).losses())


def streamed_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the test abstracts and return the languages predicted by the stored model."""
    job = LabelTagger(
        spark, new_scratch_path(spark, "stream"), _load_stored_model(spark, folder)
    )
    replay_rows(job, read_table(spark, folder, "abstract_test_lines"), col("batch_no"))
    return job.tags()
