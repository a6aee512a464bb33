"""Classifier evaluation: precision and recall, smoothing sweeps and cross-validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    size,
    try_divide,
    when,
    zip_with,
)

from tallygrad.functions.vectors import literal_array
from tallygrad.operators.bayes.classifier import (
    TopicGroup,
    TopicModel,
    classify,
    sum_word_log_weights,
    topic_scores,
    word_log_weights,
)
from tallygrad.operators.bayes.counts import train_counts, word_counts
from tallygrad.operators.labels import pivot_labels
from tallygrad.plans.joins import lookup_join
from tallygrad.plans.scratch import materialize
from tallygrad.sources.count_files import CORPUS, DOCS, TOKENS


def _filter_labeled(documents: DataFrame) -> DataFrame:
    return documents.filter(size("topics") > 0)


def _compute_accuracy(predictions: DataFrame, group_col: str) -> DataFrame:
    counts = predictions.groupBy(group_col).agg(
        count("topics").alias("n_lines"),
        count_if(array_contains("topics", col("topic"))).alias("n_correct"),
    )
    return counts.withColumn("accuracy", try_divide("n_correct", "n_lines"))


def precision_and_recall(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Compute per-topic precision and recall, with their underlying counts, over the labeled documents."""
    predictions = classify(_filter_labeled(documents), model).withColumnRenamed(
        "topic", "guess"
    )
    per_topic = predictions.withColumn(
        "topic", explode(array_union("topics", array("guess")))
    )
    is_actual = array_contains("topics", col("topic"))
    is_predicted = col("guess") == col("topic")
    return (
        per_topic.filter(col("topic").isNotNull())
        .groupBy("topic")
        .agg(
            count_if(is_actual).alias("n_listed"),
            count_if(is_predicted).alias("n_predicted"),
            count_if(is_actual & is_predicted).alias("n_correct"),
        )
        .withColumn("precision_score", try_divide("n_correct", "n_predicted"))
        .withColumn("recall_score", try_divide("n_correct", "n_listed"))
    )


def smoothing_sweep(
    documents: DataFrame, model: TopicModel, alphas: Sequence[float]
) -> DataFrame:
    """Compute accuracy for each smoothing constant, evaluating all of them in the same pass over the documents."""
    exploded_alphas = posexplode(literal_array(map(float, alphas), "double")).alias(
        "at", "alpha"
    )

    def score_group(group: TopicGroup) -> DataFrame:
        width = len(group.topics)
        log_weights = concat(*(word_log_weights(width, alpha) for alpha in alphas))
        sums = sum_word_log_weights(
            _filter_labeled(documents), group.words, log_weights, width * len(alphas)
        ).select("*", exploded_alphas)
        alpha_evidence = F.slice("evidence", col("at") * width + 1, width)
        return sums.withColumn(
            "scores", model.scores(group, alpha_evidence, col("alpha"))
        ).drop("evidence")

    predictions = model.best_topics(score_group).select("alpha", "topics", "topic")
    default_rows = documents.sparkSession.range(1).select(exploded_alphas).drop("at")
    return _compute_accuracy(
        predictions.unionByName(default_rows, allowMissingColumns=True), "alpha"
    )


def cross_validate(documents: DataFrame, fold_col: str, id_col: str) -> DataFrame:
    """Compute accuracy for each fold in `fold_col`, using a model trained on all other folds.

    Counts are additive, so that model is the full model minus the held-out fold's counts. The
    corpus is scanned twice, regardless of the number of folds.
    """
    counts = materialize(
        train_counts(documents, by=[fold_col]).filter(col("kind") != CORPUS)
    )
    full_model = TopicModel.from_counts(counts.drop(fold_col))
    # A word has one row per fold here, so neither this window nor the joins on words have a hot key.
    fold_words = word_counts(counts).select(fold_col, "word").distinct()
    fold_words = fold_words.withColumn(
        "is_known", count("*").over(Window.partitionBy("word")) > 1
    )
    held_out = _filter_labeled(documents).select(id_col, fold_col, "topics", "tokens")

    def get_totals(kind: str) -> Column:
        return get(collect_list(when(col("kind") == kind, col("n"))), 0)

    def score_group(group: TopicGroup) -> DataFrame:
        fold_counts = pivot_labels(
            counts, [fold_col, "kind", "word"], "topic", "n", group.topics
        ).withColumnRenamed("n", "own")
        kind, width = col("kind"), len(group.topics)
        overall_n = (
            when(kind == DOCS, group.n_docs)
            .when(kind == TOKENS, group.n_tokens)
            .otherwise(col("n"))
        )
        out_of_fold_n = zip_with(
            overall_n, "own", lambda n_total, n_fold: n_total - n_fold
        )
        training_counts = fold_counts.join(group.words, "word", "left").join(
            fold_words, [fold_col, "word"], "left"
        )
        training_counts = materialize(
            training_counts.select(
                fold_col, "kind", "word", "is_known", out_of_fold_n.alias("n")
            )
        )
        training_totals = training_counts.groupBy(fold_col).agg(
            get_totals(DOCS).alias("n_docs"),
            get_totals(TOKENS).alias("n_tokens"),
            (full_model.vocabulary - count_if(~col("is_known"))).alias("vocabulary"),
        )
        sums = sum_word_log_weights(
            held_out,
            training_counts.filter("is_known"),
            word_log_weights(width, 1.0),
            width,
            [fold_col],
        )
        scores = topic_scores(
            *map(col, ("evidence", "n_known", "n_docs", "n_tokens", "vocabulary")),
            lit(1.0)
        )
        return lookup_join(
            sums, materialize(training_totals), [fold_col], id_col
        ).select(id_col, fold_col, "topics", scores.alias("scores"))

    return _compute_accuracy(full_model.best_topics(score_group), fold_col)
